"""Batch jobs and the published queries built from the operators."""

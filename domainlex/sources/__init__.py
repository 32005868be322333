"""Readers and writers: stored tables, manifests, landed JSON lines and lexicon files."""

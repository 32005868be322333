"""Column expressions shared by the operators."""

from domainlex.functions.text import (
    clean_text, strip_whitespace, tokens, non_empty_token_count, review_key,
    file_stem, category_from_stem, category_from_path, last_path_segment,
)
from domainlex.functions.metrics import (
    ratio, recall, precision, accuracy, f1, with_metrics, confusion_aggregates,
)

__all__ = [
    "clean_text", "strip_whitespace", "tokens", "non_empty_token_count", "review_key",
    "file_stem", "category_from_stem", "category_from_path", "last_path_segment",
    "ratio", "recall", "precision", "accuracy", "f1", "with_metrics", "confusion_aggregates",
]

"""Column expressions shared by the operators: hashing, labels and feature values."""

from gleaner.functions.hashing import row_hash
from gleaner.functions.labels import (
    NEGATIVE,
    POSITIVE,
    UNLABELED,
    int_label,
    label_from_spellings,
)
from gleaner.functions.features import feature_value, filled_features

__all__ = [
    "row_hash",
    "POSITIVE",
    "NEGATIVE",
    "UNLABELED",
    "int_label",
    "label_from_spellings",
    "feature_value",
    "filled_features",
]

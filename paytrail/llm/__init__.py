"""Operators for building language-model training data: deduplication, filtering, mixing, scoring and token output."""

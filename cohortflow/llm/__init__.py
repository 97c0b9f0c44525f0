"""Operators that clean, deduplicate, screen and pack text corpora for language-model training."""

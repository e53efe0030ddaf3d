"""Operators for preparing language-model training data from a text corpus."""

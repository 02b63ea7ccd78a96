"""Preparation of text corpora for language-model training: language, quality, duplicates, leaks, privacy, tokens."""

"""Corpus preparation for language-model training: filters, duplicates, tokens and packing."""

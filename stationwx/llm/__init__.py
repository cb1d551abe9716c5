"""Preparing text corpora for language-model training: deduplication, filtering,
decontamination, tokenizing, chat formatting, scoring and web archives."""

"""Preparing text corpora for language-model training: deduplication,
decontamination, filtering, mixing, web archives, privacy, chat rendering,
language-model scoring and token counts."""

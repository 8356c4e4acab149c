"""Preparing text collections for language-model training: filtering, deduplication,
decontamination, tokenising and scoring of documents."""

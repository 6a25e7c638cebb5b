"""Corpus preparation for language-model training: filtering, de-duplication, packing and storage."""

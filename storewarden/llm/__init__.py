"""Preparation of language-model training text: quality, deduplication, decontamination, privacy, mixing and sharding."""

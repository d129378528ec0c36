"""Preparation of text corpora for training language models: cleaning, deduplication, selection and packing."""

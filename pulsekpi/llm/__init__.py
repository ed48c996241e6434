"""Preparation of text corpora for model training: filtering, deduplication, mixing, formatting and token output."""

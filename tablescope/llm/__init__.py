"""Preparing text for training language models: deduplication, filtering, extraction, packing and file formats."""

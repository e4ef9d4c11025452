"""Preparing text for language-model training: scoring, de-duplication, counting, packing and formatting."""

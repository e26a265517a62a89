"""Preparing text for language-model training: counting, filtering, de-duplicating and packing."""

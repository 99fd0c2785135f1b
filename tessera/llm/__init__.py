"""Operators that prepare text collections for training language models: scoring, cleaning, near-duplicate
search, formatting, packing and retrieval. Nothing outside this subpackage depends on it."""

"""Shared utilities for the corpus operators: Arrow batches, words, token ids, vectors, joins and tiles."""

"""Operators that prepare LLM training data from web pages, text and embeddings.

Nothing else in the library depends on this package.
"""

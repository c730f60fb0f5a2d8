"""Byte-level BPE encoding and decoding, with a segment tree that orders the merges."""

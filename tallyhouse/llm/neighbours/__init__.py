"""Approximate nearest neighbour search using shifted Hilbert curves."""

"""Near-duplicate text detection using BagMinHash signatures, verified against shingle multisets."""

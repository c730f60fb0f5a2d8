from __future__ import annotations

import random

import pytest

from tallyhouse.llm.common import joins


@pytest.fixture
def chance() -> random.Random:
    return random.Random(7)


@pytest.fixture
def as_at_scale(many_partitions, monkeypatch):
    """Treat every table as too large to broadcast."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)

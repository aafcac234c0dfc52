"""Additional fixtures for the corpus tests."""

import pytest

from claimloom.operators.joins import join_lookup


@pytest.fixture
def as_if_large(as_if_large, monkeypatch):
    """Also disable lookup table broadcasts, since a large corpus's lookup tables would be too big to broadcast."""
    monkeypatch.setattr(join_lookup, "__defaults__", (0,))

"""Fixtures for the corpus operators."""

import pytest

from meterhouse.llm import tables


@pytest.fixture
def no_broadcasts(monkeypatch, session_with):
    """Disable broadcast joins by treating every table as too large to broadcast."""
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 0)
    session_with({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcasts")

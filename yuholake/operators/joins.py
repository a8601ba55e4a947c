"""Joins of wide rows against a set of keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys up to this many are broadcast: about 100 MB of short texts.
MAX_BROADCAST_KEYS = 1_000_000


def broadcast_if_small(keys: DataFrame, max_rows: int = MAX_BROADCAST_KEYS) -> tuple[DataFrame, int]:
    """``keys`` marked for broadcast if it has at most ``max_rows`` rows, and the number of its rows.

    A broadcast key set leaves wide rows (archives, payloads) where they are;
    a larger one is joined by a shuffle.
    """
    n = keys.count()
    return (F.broadcast(keys) if n <= max_rows else keys), n

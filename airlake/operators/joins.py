"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest key set broadcast to every executor: 2 million keys is a few tens
# of megabytes. Larger sets go through a shuffled join instead.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``small`` marked for broadcast when it has at most ``max_rows`` rows.

    The rows are counted first; a larger input is returned as it is and the
    join it takes part in shuffles.
    """
    return F.broadcast(small) if small.count() <= max_rows else small


def semi_join_checked(big: DataFrame, keys: DataFrame, on: list[str],
                      max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``big`` restricted to rows whose ``on`` columns appear in ``keys``.

    ``keys`` is a dimension-sized set (a sensor catalog, a list of pulls). It
    is counted first; when it has at most ``max_rows`` rows it is broadcast,
    so the big side is filtered where it is read and never shuffled. Beyond
    that bound the join is an ordinary shuffled semi-join.
    """
    distinct_keys = keys.select(*on).distinct()
    return big.join(broadcast_if_small(distinct_keys, max_rows), on, "left_semi")

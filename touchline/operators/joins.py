"""Helpers that place rows over the cluster.

Most joins carry no broadcast hint: adaptive execution measures the small side when it is
computed and broadcasts it only if it fits, and splits skewed partitions otherwise.
:func:`checked_broadcast` is for joins whose other side holds page sources, which should
not be shuffled to find that out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.session import scratch_root

BROADCAST_KEYS = 2_000_000
PAGE_PARTITIONS = "touchline.page.partitions"


def checked_broadcast(keys: DataFrame, max_rows: int | None = None) -> DataFrame:
    """A narrow key table, computed once and marked for broadcast if it has few enough rows.

    The rows are checkpointed, not cached: a later job over the same paths reads its input
    afresh.
    """
    scratch_root(keys.sparkSession)
    keys = keys.checkpoint()
    return F.broadcast(keys) if keys.count() <= (BROADCAST_KEYS if max_rows is None else max_rows) else keys


def spread(pages: DataFrame) -> DataFrame:
    """``pages`` dealt over as many partitions as the session setting ``touchline.page.partitions`` says.

    Without the setting, pages keep their file splits and are not shuffled.  Set it for a
    table of few splits, whose pages would otherwise be read by few tasks.  Rows are dealt
    round-robin, so a hot key cannot land in one partition; streams are returned as they are.
    """
    partitions = pages.sparkSession.conf.get(PAGE_PARTITIONS, None)
    return pages if partitions is None or pages.isStreaming else pages.repartition(int(partitions))

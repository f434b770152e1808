"""The deterministic split of documents into learning and held-out rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def remainder(doc_id: Column, parts: int) -> Column:
    """crc32 of the id's decimal text modulo ``parts``; a null id gives -1."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts, F.lit(-1))


def sample_rank(doc_id: Column) -> Column:
    """A number from 0 to 1 fixed by the id, for drawing a reproducible sample."""
    return F.pmod(F.xxhash64(doc_id), F.lit(1 << 30)) / float(1 << 30)

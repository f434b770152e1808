"""Surrogate keys for the model tables.

Ids are computed from the rows themselves, so every table that refers to a row
computes the same id without a lookup join, and a rerun over the same staging
rows gives the same ids:

* a dimension row's id hashes its natural key (league; season; league, season
  and team name);
* a fact row (player, match) has no natural key and may repeat exactly, so its id
  hashes all of its columns plus its copy number among identical rows.

Copy numbers come from counting identical rows (a partial aggregate, so a huge
group of copies is combined on the map side) and expanding the counts again.  A
group with more than ``chunk_rows`` copies is first cut into chunks that are
spread over the cluster, so no single task expands a hot group alone.

Few rows repeat as a rule.  Of a stored table, :func:`with_row_id_of_stored` first
finds those that may, from one number per row, and counts only them.

Ids are 64-bit hashes; the model checks (``model_invariants``) report any id that
occurs twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.joins import BROADCAST_KEYS
from touchline.session import scratch_root

DEFAULT_CHUNK_ROWS = 1 << 20


def natural_key(*cols: Column) -> Column:
    """64-bit id of a tuple of columns.

    Each column is hashed together with its null flag, so ('a', null) and
    (null, 'a') get different ids even though the hash skips null values.
    """
    parts: list[Column] = []
    for c in cols:
        parts.extend([c, c.isNull()])
    return F.xxhash64(*parts)


def competition_id(league: Column) -> Column:
    return natural_key(league)


def season_id(season: Column) -> Column:
    return natural_key(season)


def team_id(league: Column, season: Column, name: Column) -> Column:
    return natural_key(league, season, name)


def number_copies(df: DataFrame, ordinal_col: str = "copy_no",
                  chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """``df`` with one more column numbering identical rows 1..n.

    Every input row appears exactly once in the output; rows that are identical in
    all columns get distinct numbers.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    copies = F.col("_copies")

    common = counted.filter(copies <= chunk_rows).select(
        *cols, F.explode(F.sequence(F.lit(1).cast("long"), copies)).alias(ordinal_col)
    )

    chunk = F.col("_chunk")
    hot = (
        counted.filter(copies > chunk_rows)
        .select(*cols, copies, F.explode(F.sequence(F.lit(0).cast("long"), F.floor((copies - 1) / chunk_rows))).alias("_chunk"))
        .repartition(chunk, *cols)
        .select(
            *cols,
            F.explode(
                F.sequence(chunk * chunk_rows + 1, F.least(copies, (chunk + 1) * chunk_rows))
            ).alias(ordinal_col),
        )
    )
    return common.unionByName(hot)


def with_row_id(df: DataFrame, id_col: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """``df`` with a row id that hashes all columns and the row's copy number."""
    cols = df.columns
    numbered = number_copies(df, "_copy_no", chunk_rows)
    return numbered.select(
        natural_key(*[F.col(c) for c in cols], F.col("_copy_no")).alias(id_col), *cols
    )


def with_row_id_of_stored(df: DataFrame, id_col: str, max_repeated: int = BROADCAST_KEYS) -> DataFrame:
    """:func:`with_row_id` of a stored ``df``, which is read several times; gives the same ids.

    Only rows whose hash occurs more than once are shuffled whole.  All are, if more than
    ``max_repeated`` hashes do.
    """
    cols = df.columns
    scratch_root(df.sparkSession)
    row_hash = natural_key(*[F.col(c) for c in cols]).alias("_hash")
    repeated = (
        df.groupBy(row_hash).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("_hash").checkpoint()
    )
    found = repeated.count()
    if found > max_repeated:
        return with_row_id(df, id_col)
    first_copy = natural_key(*[F.col(c) for c in cols], F.lit(1).cast("long")).alias(id_col)
    if not found:
        return df.select(first_copy, *cols)
    hashed, repeated = df.select("*", row_hash), F.broadcast(repeated)
    single = hashed.join(repeated, "_hash", "left_anti").select(first_copy, *cols)
    several = with_row_id(hashed.join(repeated, "_hash", "left_semi").select(*cols), id_col)
    return single.unionByName(several.checkpoint())

"""Staging rows of each league season as CSV records with the season's own columns.

Which columns a league season has depends on its pages: expected goals, for example, exist
only for newer seasons and higher tiers.  A column without any value is left out of the
file.  For match files all matches of the pages count, so a column that only cup matches
fill stays, although a league file holds no value in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators import pages as P
from touchline.sources.sinks import CSV_WRITE_OPTIONS

PLAYERS, MATCHES = "players", "matches"


def season_rows(chosen: DataFrame, targets: DataFrame) -> dict[str, DataFrame]:
    """Rows of the chosen page tables with their league season and ``in_file``.

    ``in_file`` is false for matches of other competitions, which only decide on columns.
    """
    league_match = F.coalesce(F.col("Comp").contains(F.col("League")), F.lit(False))
    return {
        PLAYERS: P.tag_with_links(P.squad_rows_of_chosen(chosen), targets).withColumn("in_file", F.lit(True)),
        MATCHES: P.tag_with_links(P.fixture_rows_of_chosen(chosen), targets).withColumn("in_file", league_match),
    }


def column_report(rows: DataFrame, file: str, columns: list[str]) -> DataFrame:
    """One row per league season and column of its file: file, column_name, filled and rows.

    Only pages that contribute a row to the file decide on its columns.
    """
    in_file = F.col("in_file")
    per_page = rows.groupBy("league_season_id", "page_id").agg(
        F.count_if(in_file).alias("rows"),
        *[F.count(c).alias(f"any_{c}") for c in columns],
        *[F.count(F.when(in_file, F.col(c))).alias(f"own_{c}") for c in columns],
    ).filter("rows > 0")
    totals = per_page.groupBy("league_season_id").agg(*[F.sum(c).alias(c) for c in per_page.columns[2:]])
    return totals.select("league_season_id", "rows", F.inline(F.array(*[
        F.struct(F.lit(i).alias("place"), F.lit(c).alias("column_name"), F.col(f"own_{c}").alias("filled"), F.col(f"any_{c}").alias("present"))
        for i, c in enumerate(columns)]))).filter("present > 0").select(
            "league_season_id", F.lit(file).alias("file"), "place", "column_name", "filled", "rows")


def _field(column: str) -> Column:
    """One CSV field, quoted as by the other writers: null is nothing, an empty text two quotes."""
    text = F.date_format(column, CSV_WRITE_OPTIONS["timestampNTZFormat"]) if column == "ScrapedAt" else F.col(column)
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), "").when((text == "") | text.rlike('[",\\r\\n]'), quoted).otherwise(text)


def csv_records(rows: DataFrame, report: DataFrame, columns: list[str]) -> DataFrame:
    """Header and records of every file: league_season_id, file, their order and the record."""
    kept = report.groupBy("league_season_id", "file").agg(F.array_sort(F.collect_list(F.struct("place", "column_name"))).alias("kept"))
    order = ["Team", "page_id", "row_no"]
    header = kept.select("league_season_id", "file", *[F.lit(None).cast(t).alias(c) for c, t in zip(order, ("string", "long", "int"), strict=True)],
                         F.array_join("kept.column_name", ",").alias("record"))
    fields = rows.filter("in_file").select("league_season_id", *order, F.array(*map(_field, columns)).alias("fields"))
    records = fields.join(kept, "league_season_id").select(
        "league_season_id", "file", *order,
        F.array_join(F.transform("kept", lambda k: F.get("fields", k["place"])), ",").alias("record"))
    return header.unionByName(records)


FILE_COLUMNS = {PLAYERS: schemas.SQUAD_ROWS.fieldNames(), MATCHES: schemas.FIXTURE_ROWS.fieldNames()}

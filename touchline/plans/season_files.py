"""The crawl's hand-over: two CSV files for every league season."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from touchline.operators import pages as P
from touchline.operators import season_files as S
from touchline.session import new_scratch_dir
from touchline.sources import tables as src


def write_season_files(pages: DataFrame, league_seasons: DataFrame, folder: str) -> DataFrame:
    """Write the players and matches found for every league season as headed CSV.

    The files lie in ``folder/league_season_id=<id>/file=players`` and ``.../file=matches``; a
    league season without rows has none.  Each is written by one task: a file holds the squads
    or matches of one season.  Returns the columns of every file with their number of values.
    """
    targets = P.followed_team_pages(pages, league_seasons).persist(StorageLevel.MEMORY_AND_DISK)
    chosen = P.target_tables(pages, targets).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        reports, records = [], []
        for file, rows in S.season_rows(chosen, targets).items():
            columns = S.FILE_COLUMNS[file]
            reports.append(S.column_report(rows, file, columns).checkpoint())
            records.append(S.csv_records(rows, reports[-1], columns))
        both = records[0].unionByName(records[1])
        key = ["league_season_id", "file"]
        ordered = both.repartition(*key).sortWithinPartitions(*key, "Team", "page_id", "row_no")  # nulls, so headers, come first
        ordered.select(*key, "record").write.option("maxRecordsPerFile", 0).partitionBy(*key).text(folder)
        return reports[0].unionByName(reports[1]).drop("place")
    finally:
        chosen.unpersist()
        targets.unpersist()


def season_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the CSV files of all league seasons to a fresh folder; the columns of every file."""
    folder = os.path.join(new_scratch_dir(spark, "season-files"), "files")
    return write_season_files(src.site_pages(spark, data_dir), src.league_seasons(spark, data_dir), folder)

"""Readers for the crawl tables, always with an explicit schema.

Every input is read with its declared schema (never inferred), so a file with an
extra or reordered column still yields the expected columns and types, and Parquet
column pruning and filter pushdown apply to each scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchline import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def squad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging player rows (all text plus the fetch time)."""
    return read_parquet(spark, table_path(data_dir, "squad_rows"), schemas.SQUAD_ROWS)


def fixture_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging match rows (all text plus the fetch time)."""
    return read_parquet(spark, table_path(data_dir, "fixture_rows"), schemas.FIXTURE_ROWS)


def site_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored page fetches: one row per fetch with status and page source."""
    return read_parquet(spark, table_path(data_dir, "site_pages"), schemas.SITE_PAGES)


def league_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The league seasons followed, with the URL of each league page."""
    return read_parquet(spark, table_path(data_dir, "league_seasons"), schemas.LEAGUE_SEASONS)


def results_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored fetches of the league seasons' results grids."""
    return read_parquet(spark, table_path(data_dir, "results_grids"), schemas.RESULTS_GRIDS)


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None):
    """A Parquet table as a stream of appended files, oldest file first.

    ``path`` may be a folder of files or a single file; a single file is read
    through its folder with a file-name filter, since a stream source is a folder.
    """
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))

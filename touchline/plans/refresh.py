"""Keeping extracted staging rows up to date without parsing known pages again."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions import html as H
from touchline.operators import pages as P
from touchline.session import new_scratch_dir, scratch_root
from touchline.sources import tables as src
from touchline.sources.page_store import ParsedPages
from touchline.sources.sinks import write_if_rows

FIRST_RUN_BEFORE = "2023-01-01 00:00:00"


def _anchors(pages: DataFrame) -> DataFrame:
    return P.usable_pages(pages).select("page_id", H.anchors(H.visible_markup(F.col("html"))).alias("anchors"))


def _tables(pages: DataFrame) -> DataFrame:
    return P.chosen_tables(P.usable_pages(pages))


def refresh_staging_rows(pages: DataFrame, league_seasons: DataFrame, store_dir: str, out_dir: str) -> DataFrame:
    """Write the complete staging player and match rows of all pages, parsing only new page sources.

    ``store_dir`` keeps the parsed content between runs (see :mod:`touchline.sources.page_store`);
    ``out_dir``, a new folder for each run, receives ``squad_rows`` and ``fixture_rows``, each only
    if it has rows.  They equal a full extraction's.

    Returns one row per team link: its newest usable fetch (``page_id``), the players and matches
    extracted, and ``source``: 'known' if an earlier run had parsed the same page source, else
    'new'.  Page and source are null for a link whose page was never fetched.
    """
    spark = pages.sparkSession
    scratch_root(spark)
    latest = P.newest_usable_fetches(pages).checkpoint()

    league_content = ParsedPages(spark, store_dir, "links", _anchors)
    index_pages = P.league_pages(league_seasons, latest).checkpoint()
    league_content.add(pages, index_pages)
    anchors = league_content.of(index_pages).select("page_id", F.posexplode("anchors").alias("link_pos", "a"))
    links = P.team_links_of_anchors(anchors.select("page_id", "link_pos", "a.href", "a.text"), index_pages).checkpoint()

    team_content = ParsedPages(spark, store_dir, "tables", _tables)
    known = team_content.fetches().select("digest").distinct().withColumn("source", F.lit("known")).checkpoint()
    targets = P.team_page_targets(pages, links, latest).checkpoint()
    team_content.add(pages, targets)
    chosen = team_content.of(targets)

    staged = {}
    for name, rows_of, schema in (("squad_rows", P.squads_of_targets, schemas.SQUAD_ROWS),
                                  ("fixture_rows", P.fixtures_of_targets, schemas.FIXTURE_ROWS)):
        path = os.path.join(out_dir, name)
        written = write_if_rows(rows_of(pages, targets, chosen), path)
        staged[name] = spark.read.schema(schema).parquet(path) if written else spark.createDataFrame([], schema)

    sources = targets.select("league_season_id", "text", "page_id").join(team_content.fetches(), "page_id").join(
        known, "digest", "left").select("league_season_id", "text", "page_id", F.coalesce("source", F.lit("new")).alias("source"))
    report = P.extraction_report(links, staged["squad_rows"], staged["fixture_rows"])
    return report.join(sources, ["league_season_id", "text"], "left").select(
        "league_season_id", "text", "page_id", "players", "matches", "source")


def refresh_staging(spark: SparkSession, data_dir: str, since: str = FIRST_RUN_BEFORE) -> DataFrame:
    """Extract the pages fetched before ``since``, then bring the staging rows up to date with all pages.

    Returns the second run's report.
    """
    pages, league_seasons = src.site_pages(spark, data_dir), src.league_seasons(spark, data_dir)
    store = new_scratch_dir(spark, "parsed-pages")
    earlier = pages.filter(F.col("fetched_at") < F.lit(since).cast("timestamp_ntz"))
    refresh_staging_rows(earlier, league_seasons, store, new_scratch_dir(spark, "staging"))
    return refresh_staging_rows(pages, league_seasons, store, new_scratch_dir(spark, "staging"))

"""League standings kept current while page fetches arrive.

Every micro-batch reads its own page sources once and keeps what they hold, so no page is read
again.  The state folder has two tables:

* ``pages``: fetch, problem, anchors (league pages only) and match table of every page.  Each batch writes
  its own partition, which a replay of the batch replaces;
* ``standings``: wins, draws and losses per league season and team name.

A batch touches a league season if it brings its league page or a page that it links to.
Only the groups of those league seasons (see :mod:`touchline.sources.partitioned`) are counted
again, always from the newest fetch of every page.  So
fetches may arrive in any order: an older one changes nothing, a team page waits for
its league page, and a page that is no longer linked stops counting.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline import schemas
from touchline.functions import html as H
from touchline.operators import pages as P
from touchline.operators.fetches import fetch_problem, latest_fetch_rows, usable_fetch
from touchline.operators.joins import checked_broadcast, spread
from touchline.session import scratch_root
from touchline.sources.partitioned import (
    GROUP,
    LEAGUE_SEASON,
    exists,
    group_of,
    read_partitions,
    with_league_season,
    write_partitions,
)
from touchline.sources.tables import read_stream

BATCH = "batch_id"
SEASON = ["competition", "season"]


class PageStandings:
    """``foreachBatch`` handler that turns page fetches into counts per league season.

    ``count`` maps the newest match rows of league seasons to rows with League, Season and the
    columns of ``counts_schema``.
    """

    def __init__(self, state_dir: str, league_seasons: DataFrame, count: Callable[[DataFrame], DataFrame], counts_schema: StructType):
        self.pages_path = os.path.join(state_dir, "pages")
        self.standings_path = os.path.join(state_dir, "standings")
        self.league_seasons, self.count, self.counts_schema = league_seasons, count, counts_schema

    def _parsed(self, pages: DataFrame) -> DataFrame:
        league_urls = checked_broadcast(self.league_seasons.select(F.col("index_url").alias("url"), F.lit(True).alias("of_league")).distinct())
        usable = usable_fetch(pages)
        held = spread(pages).join(league_urls, "url", "left").select(
            *pages.columns, usable.alias("usable"), fetch_problem().alias("reason"),
            F.when(usable & F.col("of_league"), H.anchors(H.visible_markup(F.col("html")))).alias("anchors"))
        return P.chosen_tables(held, ("url", "fetched_at", "http_status", "usable", "reason", "anchors"), ("fixture",))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        scratch_root(spark)
        parsed = self._parsed(batch.select(*schemas.SITE_PAGES.fieldNames()))
        own_partition = os.path.join(self.pages_path, f"{BATCH}={batch_id}")
        parsed.write.mode("overwrite").parquet(own_partition)
        kept = spark.read.schema(parsed.schema).parquet(self.pages_path).filter("usable")
        arrived = spark.read.schema(parsed.schema).parquet(own_partition).filter("usable").select("url").distinct()

        index_pages = P.league_pages(self.league_seasons, _newest(kept.filter(F.col("anchors").isNotNull()))).checkpoint()
        anchors = kept.join(index_pages.select("page_id").distinct(), "page_id", "left_semi").select(
            "page_id", F.posexplode("anchors").alias("link_pos", "a")).select("page_id", "link_pos", "a.href", "a.text")
        links = P.team_links_of_anchors(anchors, index_pages).checkpoint()

        touched = self.league_seasons.join(arrived.withColumnRenamed("url", "index_url"), "index_url", "left_semi").select(group_of(*SEASON)).union(
            links.join(arrived.withColumnRenamed("url", "team_url"), "team_url", "left_semi").select(group_of(*SEASON))).distinct().checkpoint()
        if touched.isEmpty():
            return
        links = links.withColumn(GROUP, group_of(*SEASON)).join(touched, GROUP, "left_semi").drop(GROUP)
        linked = kept.join(links.select(F.col("team_url").alias("url")).distinct(), "url", "left_semi")
        targets = P.team_page_targets(linked, links, _newest(linked)).checkpoint()
        newest = linked.join(targets.select("page_id").distinct(), "page_id", "left_semi")
        counts = self.count(latest_fetch_rows(P.fixtures_of_targets(newest, targets, newest)))
        write_partitions(counts.select(*self.counts_schema.fieldNames(), *LEAGUE_SEASON), self.standings_path, touched)

    def counts(self, spark: SparkSession) -> DataFrame:
        """Counts of all league seasons; empty before the first match."""
        schema = with_league_season(self.counts_schema)
        if not exists(spark, self.standings_path):
            return spark.createDataFrame([], schema)
        return read_partitions(spark, self.standings_path, schema)

    def errors(self, spark: SparkSession) -> DataFrame:
        """Fetches that yielded no data, with the reason."""
        return spark.read.parquet(self.pages_path).filter("reason IS NOT NULL").select(
            "page_id", "url", "fetched_at", "http_status", "reason")


def _newest(kept: DataFrame) -> DataFrame:
    """The newest fetch of every URL; of equal times the larger page id."""
    return kept.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("f")).select("url", "f.page_id", "f.fetched_at")


def start_page_standings_stream(spark: SparkSession, pages_path: str, handler: PageStandings, checkpoint_path: str,
                                available_now: bool = True, max_files_per_trigger: int | None = None):
    """Stream page fetches through ``handler``; with ``available_now`` it stops once all that has arrived is processed."""
    writer = read_stream(spark, pages_path, schemas.SITE_PAGES, max_files_per_trigger).writeStream.foreachBatch(handler)
    writer = writer.option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()

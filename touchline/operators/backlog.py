"""Which league and team pages a crawl should fetch next, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators import pages as P
from touchline.operators.cleaning import parsed_date
from touchline.operators.fetches import latest_page_fetches
from touchline.session import scratch_root

# In the order in which they apply.
REASONS = ("missing", "failed", "no_data", "outdated")


def fetch_backlog(pages: DataFrame, league_seasons: DataFrame, today: str) -> DataFrame:
    """League and team pages that need fetching, with the first reason that applies.

    * 'missing': the URL was never fetched;
    * 'failed': no fetch of it is usable;
    * 'no_data': its newest usable fetch gives no team link (league page) or no league match (team page);
    * 'outdated': it lists a league match dated before ``today`` (yyyy-MM-dd) without a result.

    A URL appears once per league season, however many links lead to it.
    """
    scratch_root(pages.sparkSession)
    fetched = latest_page_fetches(pages).select("url", "page_id", "fetched_at").checkpoint()
    latest = fetched.filter(F.col("page_id").isNotNull())
    links = P.team_links(pages, league_seasons, latest).checkpoint()
    targets = P.team_page_targets(pages, links, latest).checkpoint()

    overdue = F.col("Result").isNull() & F.coalesce(parsed_date(F.col("Date")) < F.lit(today).cast("date"), F.lit(False))
    listed = P.tag_with_links(P.fixture_rows_of_chosen(P.target_tables(pages, targets)), targets).filter(
        F.col("Comp").contains(F.col("League")))
    team_data = listed.groupBy("league_season_id", "page_id").agg(F.max(overdue).alias("overdue"))
    league_data = links.select("league_season_id").distinct().join(league_seasons, "league_season_id").join(
        latest.withColumnRenamed("url", "index_url"), "index_url").select("league_season_id", "page_id", F.lit(False).alias("overdue"))

    def judged(urls: DataFrame, data: DataFrame) -> DataFrame:
        reason = (F.when(~F.col("was_fetched"), 0).when(F.col("page_id").isNull(), 1)
                  .when(F.col("overdue").isNull(), 2).when(F.col("overdue"), 3))
        return urls.distinct().join(fetched.withColumn("was_fetched", F.lit(True)), "url", "left").withColumn(
            "was_fetched", F.coalesce("was_fetched", F.lit(False))).join(
            data, ["league_season_id", "page_id"], "left").select("league_season_id", "url", "fetched_at", reason.alias("reason"))

    both = judged(league_seasons.select("league_season_id", F.col("index_url").alias("url")), league_data).unionByName(
        judged(links.select("league_season_id", F.col("team_url").alias("url")), team_data))
    first = both.filter(F.col("reason").isNotNull()).groupBy("league_season_id", "url").agg(
        F.min("reason").alias("reason"), F.max("fetched_at").alias("last_fetched"))
    return first.select("league_season_id", "url", F.get(F.array(*map(F.lit, REASONS)), F.col("reason")).alias("reason"), "last_fetched")

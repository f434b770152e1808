"""Choosing the fetch that counts: newest team-season fetch, newest usable page fetch.

A team season page can be fetched many times (one club is fetched very often), so
the newest fetch is never found with a window over all rows of a team season,
which would put every fetch of a hot club into one task.  Instead the newest fetch
time per team season is a partial aggregate (combined map-side), and rows are kept
by a semi join on the full fetch key (team season and fetch time): a broadcast when the
times turn out small, or a shuffle join whose keys spread a hot club's fetches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.html import is_blank, visible_markup
from touchline.operators.joins import checked_broadcast, spread
from touchline.schemas import TEAM_SEASON


def latest_fetch_times(staging: DataFrame, keys: list[str] = TEAM_SEASON,
                       time_col: str = "ScrapedAt") -> DataFrame:
    """One row per team season with the time of its newest fetch."""
    return staging.groupBy(*keys).agg(F.max(time_col).alias(time_col))


def latest_fetch_rows(staging: DataFrame, keys: list[str] = TEAM_SEASON,
                      time_col: str = "ScrapedAt", times: DataFrame | None = None) -> DataFrame:
    """Rows of ``staging`` that belong to the newest fetch of their team season.

    ``times``: the keys and fetch times of ``staging``, if fewer rows that hold every newest one are at hand.
    """
    latest = checked_broadcast(latest_fetch_times(staging if times is None else times, keys, time_col))
    return staging.join(latest, on=[*keys, time_col], how="left_semi").select(*staging.columns)


def usable_fetch(pages: DataFrame) -> Column:
    """A fetch is usable when it returned 200 and stored a page source."""
    return (F.col("http_status") == 200) & F.col("html").isNotNull()


def latest_page_fetches(pages: DataFrame) -> DataFrame:
    """Per URL: the newest usable fetch (ties: larger page_id) and fetch counts.

    Columns url, page_id, fetched_at (both null without a usable fetch), fetches
    (all rows of the URL) and failed (rows that are not usable).
    """
    usable = usable_fetch(pages)
    best = F.max(F.when(usable, F.struct(F.col("fetched_at"), F.col("page_id"))))
    return (
        pages.groupBy("url")
        .agg(
            best.alias("_best"),
            F.count(F.lit(1)).alias("fetches"),
            F.count_if(~usable).alias("failed"),
        )
        .select(
            "url",
            F.col("_best.page_id").alias("page_id"),
            F.col("_best.fetched_at").alias("fetched_at"),
            "fetches",
            "failed",
        )
    )


def fetch_problem() -> Column:
    """Why a fetch yields no data, null when nothing is wrong; the first reason that applies.

    'status' (not 200), 'empty' (no page source, or only white space), 'no_table'
    (no <table> element outside comments, scripts and styles).
    """
    html = F.col("html")
    return (
        F.when(F.col("http_status") != 200, F.lit("status"))
        .when(html.isNull() | is_blank(html), F.lit("empty"))
        .when(~visible_markup(html).rlike(r"(?i)<table\b"), F.lit("no_table"))
    )


def page_fetch_errors(pages: DataFrame) -> DataFrame:
    """Fetches that yield no data, each with its :func:`fetch_problem` as ``reason``."""
    return (
        spread(pages).select("page_id", "url", "fetched_at", "http_status", fetch_problem().alias("reason"))
        .filter(F.col("reason").isNotNull())
    )

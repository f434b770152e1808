"""Results-grid pages of league seasons: official scores and the names a club goes by.

A grid page lists the clubs as links, then one table with a row per home club and a
column per away club.  Each league season counts by its newest usable fetch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import html as H
from touchline.operators.fetches import usable_fetch
from touchline.operators.model import HOME_VENUE, team_keys

SCORE = r"\A([0-9]+):([0-9]+)\z"


def newest_grids(grids: DataFrame) -> DataFrame:
    """(competition, season, html) of the newest usable fetch; ties go to the larger grid_id."""
    return grids.filter(usable_fetch(grids)).groupBy("competition", "season").agg(
        F.max_by("html", F.struct("fetched_at", "grid_id")).alias("html"))


def official_results(grids: DataFrame) -> DataFrame:
    """Every score of the grids: competition, season, home, away, goals_home, goals_away."""
    def grid(tables: Column) -> Column:
        return F.try_element_at(F.filter(
            F.transform(tables, lambda t: H.row_values(H.row_markups(t))),
            lambda rows: F.coalesce(F.array_contains(F.try_element_at(rows, F.lit(1)), "Home"), F.lit(False)),
        ), F.lit(1))

    rows = (
        newest_grids(grids)
        .select("competition", "season", grid(H.table_markups(H.visible_markup(F.col("html")))).alias("rows"))
        .select("competition", "season", F.try_element_at("rows", F.lit(1)).alias("header"),
                F.posexplode("rows").alias("row_no", "cells"))
        .filter("row_no > 0")
    )
    home = F.try_element_at("cells", F.array_position("header", "Home").cast("int"))
    cells = rows.select("competition", "season", "header", home.alias("home"),
                        F.array_position("header", "Ground").alias("ground"), F.posexplode("cells").alias("i", "score"))
    goals = [F.regexp_extract("score", SCORE, g).cast("int") for g in (1, 2)]
    return cells.filter((F.col("ground") > 0) & (F.col("i") >= F.col("ground")) & F.col("score").rlike(SCORE)).select(
        "competition", "season", "home", F.try_element_at("header", F.col("i") + 1).alias("away"),
        goals[0].alias("goals_home"), goals[1].alias("goals_away"))


def results_grid_audit(grids: DataFrame, clean_fixtures: DataFrame) -> DataFrame:
    """Official results without a home listing ('missing') or listed with other scores only ('different')."""
    match = ["competition", "season", "home", "away"]
    listed = clean_fixtures.filter(F.col("venue") == HOME_VENUE).select(
        F.col("League").alias("competition"), F.col("Season").alias("season"), F.col("Team").alias("home"),
        F.col("Opponent").alias("away"), F.col("butsmarques").alias("goals_home"), F.col("butsconcedes").alias("goals_away"))
    unconfirmed = official_results(grids).join(listed, [*match, "goals_home", "goals_away"], "left_anti")
    known = listed.select(*match).distinct().withColumn("known", F.lit(True))
    return unconfirmed.join(known, match, "left").select(
        *match, "goals_home", "goals_away", F.when(F.col("known"), "different").otherwise("missing").alias("status"))


def team_alias_resolution(grids: DataFrame, clean_fixtures: DataFrame) -> DataFrame:
    """The first link text of the club behind every team name of a league season.

    Links with the same target show names of one club.  Null when no link shows the name.
    """
    season = ["League", "Season"]
    links = newest_grids(grids).select(
        F.col("competition").alias("League"), F.col("season").alias("Season"),
        F.posexplode(H.anchors(H.visible_markup(F.col("html")))).alias("i", "link"),
    ).select(*season, "i", "link.href", "link.text").filter("href IS NOT NULL AND text != ''")
    target = links.groupBy(*season, F.col("text").alias("name")).agg(F.min(F.struct("i", "href"))["href"].alias("href"))
    first = links.groupBy(*season, "href").agg(F.min(F.struct("i", "text"))["text"].alias("link_text"))
    return team_keys(clean_fixtures).join(target.join(first, [*season, "href"]), [*season, "name"], "left").select(
        *season, "name", "link_text")

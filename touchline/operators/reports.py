"""Dashboard-facing reports built on the analyses: chart series, shares, estimates.

Row positions of a sorted result are computed without gathering it into one
partition: a sorted DataFrame's partitions are ranges in order, so each row's
position is the rows of all earlier partitions plus its place in its own.  Only
one count per partition reaches a (tiny) window.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators import analyses as A
from touchline.operators.model import LeagueModel
from touchline.session import scratch_root

# Analysis -> (label column, measures) of the dashboard's bar charts.
CHARTS = {
    "top_scorers": ("nomjoueur", ["total_buts"]),
    "most_decisive": ("nomjoueur", ["total_decisif"]),
    "most_disciplined": ("nomjoueur", ["total_cartons"]),
    "team_goals": ("nomequipe", ["buts_marques"]),
    "team_goal_averages": ("nomequipe", ["moyenne_buts_marques", "moyenne_buts_concedes"]),
    "standings": ("nomequipe", ["points"]),
    "best_defences": ("nomequipe", ["buts_concedes"]),
    "top_scorer_per_team": ("nomequipe", ["max_buts"]),
    "matches_played": ("nomequipe", ["total_matchs"]),
}


def with_positions(sorted_df: DataFrame, col: str = "position") -> DataFrame:
    """``sorted_df`` (the output of an orderBy) with 1-based positions in its order.

    The frame is checkpointed so that counting and numbering see the same partitions.
    """
    scratch_root(sorted_df.sparkSession)
    tagged = sorted_df.select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")
    ).checkpoint()
    per_part = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_part.select("_pid", "_first", F.coalesce(before, F.lit(0)).alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), on="_pid")
        .withColumn(col, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("int"))
        .drop("_pid", "_mid", "_first", "_offset")
    )


def chart_series(model: LeagueModel) -> DataFrame:
    """Long-form (analysis, position, label, series, value) behind every bar chart.

    The player rankings find the persisted totals by their equal plan.
    """
    parts = []
    totals = A.player_totals(model).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, (label, measures) in CHARTS.items():
            result = with_positions(getattr(A, name)(model))
            parts.append(
                result.select(
                    F.lit(name).alias("analysis"), "position", F.col(label).alias("label"),
                    F.inline(F.array(*[
                        F.struct(F.lit(m).alias("series"), F.col(m).cast("double").alias("value")) for m in measures
                    ])),
                )
            )
    finally:
        totals.unpersist()
    return reduce(DataFrame.unionByName, parts)


def nationality_share(model: LeagueModel, team: str | None = None) -> DataFrame:
    """Nationality breakdown with each group's share of its team name's players.

    The window is over (team, nationality) groups, so a team's partition holds at
    most one row per nationality.
    """
    breakdown = A.nationality_breakdown(model, team)
    total = F.sum("nombre_joueurs").over(Window.partitionBy("nomequipe"))
    return breakdown.withColumn("share", F.col("nombre_joueurs") / total).orderBy(
        F.col("nomequipe").asc_nulls_first(), F.col("nombre_joueurs").desc(), F.col("nationalite").asc_nulls_first()
    )


# Relative standard deviation of the distinct-count sketch: 1% keeps estimates
# well inside 5% of the true count.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: errors stay below n / 10,000 ranks.
QUANTILE_ACCURACY = 10_000


def approx_distinct_players_by_nation(clean_squads: DataFrame) -> DataFrame:
    """Estimated distinct player names per nationality (null is a group), by sketch."""
    return clean_squads.groupBy("nationalite").agg(
        F.approx_count_distinct("nomjoueur", DISTINCT_RSD).cast("long").alias("approx_players")
    )


def approx_goal_quantiles(model: LeagueModel) -> DataFrame:
    """Estimated median and 90th percentile of goals scored per result row, per team name."""
    q = F.percentile_approx("butsmarques", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        A.team_results(model).groupBy("nomequipe").agg(q.alias("q"))
        .select("nomequipe", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))
    )


def mirrored_listing_conflicts(clean_fixtures: DataFrame) -> DataFrame:
    """Matches whose home and away listings disagree on the score or the outcome.

    A home listing (Team A, Opponent B) and an away listing (Team B', Opponent A')
    of one league season and date are the same match when one side's names agree
    exactly (B = B' or A = A'), which tolerates a club's short name on the other
    page.  Reported: both listings' scores and codes, and the kind of conflict.
    """
    home = clean_fixtures.filter(F.col("venue") == "Home").select(
        "League", "Season", "date_match", "round",
        F.col("Team").alias("home_team"), F.col("Opponent").alias("home_listed_opponent"),
        F.col("butsmarques").alias("home_gf"), F.col("butsconcedes").alias("home_ga"),
        F.col("result").alias("home_result"),
    )
    away = clean_fixtures.filter(F.col("venue") == "Away").select(
        "League", "Season", "date_match",
        F.col("Team").alias("away_team"), F.col("Opponent").alias("away_listed_opponent"),
        F.col("butsmarques").alias("away_gf"), F.col("butsconcedes").alias("away_ga"),
        F.col("result").alias("away_result"),
    )
    keys = ["League", "Season", "date_match"]
    by_away_name = home.join(
        away, on=[*[home[k] == away[k] for k in keys], home["home_listed_opponent"] == away["away_team"]]
    )
    by_home_name = home.join(
        away, on=[*[home[k] == away[k] for k in keys], away["away_listed_opponent"] == home["home_team"]]
    )
    cols = [home[k] for k in keys] + [
        "round", "home_team", "away_team", "home_gf", "home_ga", "home_result", "away_gf", "away_ga", "away_result",
    ]
    pairs = by_away_name.select(*cols).unionByName(by_home_name.select(*cols)).distinct()
    mirrored = {"W": "L", "L": "W", "D": "D"}
    expected_away = F.coalesce(*[F.when(F.col("home_result") == k, F.lit(v)) for k, v in mirrored.items()])
    score_differs = (F.col("home_gf") != F.col("away_ga")) | (F.col("home_ga") != F.col("away_gf"))
    outcome_differs = ~F.coalesce(expected_away == F.col("away_result"), F.lit(False))
    kind = (
        F.when(score_differs & outcome_differs, F.lit("score_and_outcome"))
        .when(score_differs, F.lit("score"))
        .when(outcome_differs, F.lit("outcome"))
    )
    return pairs.withColumn("conflict", kind).filter(F.col("conflict").isNotNull())

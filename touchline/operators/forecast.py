"""Chances of a win, draw or loss, learned from earlier results.

A multinomial logistic regression with one effect for every home team and one for every away
team.  Effects are pulled towards zero, so a team with few matches is forecast close to an
average one.  Older results weigh less.  Team names are hashed into a fixed number of
slots, so the model's size doesn't grow with the data.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.text import contains_text
from touchline.operators.cleaning import parsed_date
from touchline.operators.fetches import latest_fetch_rows
from touchline.operators.model import HOME_VENUE

RESULTS = ("W", "D", "L")
MATCH = ["League", "Season", "date_match", "Team", "Opponent"]
TEAM_SLOTS = 1 << 16
EFFECT_SPREAD = 0.5  # expected standard deviation of team effects, in log odds
HALF_LIFE_DAYS = 730


def match_forecast(fixture_rows: DataFrame, start: str, effect_spread: float = EFFECT_SPREAD,
                   half_life_days: float = HALF_LIFE_DAYS) -> DataFrame:
    """Chances of every league match dated ``start`` (yyyy-MM-dd) or later, from the home team's side.

    Home listings of the newest fetches count; those without a readable date or a team are left
    out.  Only listings dated before ``start`` are learned from.  One made-up match of each
    outcome between unnamed teams is learned as well: every chance is above zero, and without any
    earlier match all three are equal.
    """
    listings = latest_fetch_rows(fixture_rows).filter(
        contains_text(F.col("Comp"), F.col("League")) & (F.col("Venue") == HOME_VENUE)
        & F.col("Team").isNotNull() & F.col("Opponent").isNotNull()
    ).select("League", "Season", parsed_date(F.col("Date")).alias("date_match"), "Team", "Opponent", "Result")
    first_day = F.lit(start).cast("date")

    outcome = F.array_position(F.array(*map(F.lit, RESULTS)), F.col("Result")) - 1
    age = F.date_diff(first_day, F.col("date_match"))
    played = listings.filter((F.col("date_match") < first_day) & F.col("Result").isin(*RESULTS)).select(
        "Team", "Opponent", outcome.cast("double").alias("outcome"), F.pow(F.lit(0.5), age / half_life_days).alias("weight"))
    unnamed = fixture_rows.sparkSession.range(len(RESULTS)).select(
        F.lit(None).cast("string").alias("Team"), F.lit(None).cast("string").alias("Opponent"),
        F.col("id").cast("double").alias("outcome"), F.lit(1.0).alias("weight"))
    lessons = played.unionByName(unnamed)

    teams = FeatureHasher(inputCols=["Team", "Opponent"], outputCol="teams", numFeatures=TEAM_SLOTS)
    total_weight = lessons.agg(F.sum("weight")).first()[0]
    model = LogisticRegression(
        family="multinomial", featuresCol="teams", labelCol="outcome", weightCol="weight", probabilityCol="chances",
        standardization=False, regParam=1 / (effect_spread ** 2 * total_weight),
    ).fit(teams.transform(lessons))

    coming = listings.filter(F.col("date_match") >= first_day).select(*MATCH).distinct()
    chances = vector_to_array("chances")
    return model.transform(teams.transform(coming)).select(
        *MATCH, chances[0].alias("p_win"), chances[1].alias("p_draw"), chances[2].alias("p_loss"))

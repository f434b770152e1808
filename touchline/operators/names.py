"""Suggestions for team names that no followed team goes by."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEASON = ["League", "Season"]
# Two texts without a common pair of neighbouring characters are less similar than this.
PAIRS_DECIDE_FROM = 0.5


def _similarity(a: Column, b: Column) -> Column:
    """1 − edits / length of the longer text, in any case of letters."""
    a, b = F.lower(a), F.lower(b)
    return 1 - F.levenshtein(a, b) / F.greatest(F.length(a), F.length(b))


def _character_pairs(name: Column) -> Column:
    """Different pairs of neighbouring characters, with a mark before and after the text."""
    marked = F.concat(F.lit("\u0002"), F.lower(name), F.lit("\u0003"))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(marked) - 1), lambda i: F.substring(marked, i, F.lit(2))))


def closest_team_names(clean_fixtures: DataFrame) -> DataFrame:
    """For every opponent name that is no team of its league season, the most similar team there.

    Teams that have met the name are left out, since no club plays itself.  ``score`` runs from
    0 to 1 (the same but for case); of equal scores the first name by code point wins.  Both
    are null where no team is left.

    Names are compared with the teams that share a pair of neighbouring characters.  An edit
    changes at most two of a text's n + 1 pairs, so texts without a common pair differ by more
    than half: a score of 0.5 found among the compared teams can't be beaten.  Only names
    without such a score are compared with every team of their league season.
    """
    met = clean_fixtures.select(*SEASON, "Team", F.col("Opponent").alias("name")).distinct()
    teams = met.select(*SEASON, "Team").distinct()
    names = met.select(*SEASON, "name").distinct().join(teams.withColumnRenamed("Team", "name"), [*SEASON, "name"], "left_anti")

    def best(candidates: DataFrame) -> DataFrame:
        scored = candidates.join(met, [*SEASON, "name", "Team"], "left_anti").select(
            *SEASON, "name", F.struct((-_similarity(F.col("name"), F.col("Team"))).alias("distance"), "Team").alias("c"))
        return scored.groupBy(*SEASON, "name").agg(F.min("c").alias("c")).select(
            *SEASON, "name", F.col("c.Team").alias("closest"), (-F.col("c.distance")).alias("score"))

    def with_pairs(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*SEASON, name, F.explode(_character_pairs(F.col(name))).alias("pair"))

    sharing = with_pairs(names, "name").join(with_pairs(teams, "Team"), [*SEASON, "pair"]).select(*SEASON, "name", "Team").distinct()
    decided = best(sharing).filter(F.col("score") >= PAIRS_DECIDE_FROM)
    others = names.join(decided, [*SEASON, "name"], "left_anti")
    compared = others.join(best(others.join(teams, SEASON)), [*SEASON, "name"], "left")
    return decided.unionByName(compared)

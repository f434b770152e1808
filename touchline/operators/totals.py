"""Match counts for every combination of competition, season and team, from additive partial results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.model import LeagueModel

LEVELS = ["nomcompetition", "annee", "nomequipe"]


def season_totals(model: LeagueModel) -> DataFrame:
    """Distinct matches per competition and season: of every team name, and of all (null name).

    A match belongs to one competition and season, so these counts can be added up across
    them; across teams they can't, since a match has two.  That is why the count of all is kept.
    """
    places = model.match.join(model.competition, F.col("id_competition") == F.col("idcompetition")).join(
        model.saison, "id_saison").select(F.col("idmatch_").alias("idmatch"), "nomcompetition", "annee")
    sides = model.resultatmatch.join(model.equipe.select("idequipe", "nomequipe"), "idequipe").select("idmatch", "nomequipe")
    played = places.join(sides.distinct(), "idmatch")  # a club listed against itself plays one match
    by_team = played.groupBy(*LEVELS).agg(F.count("*").alias("matchs"))
    every = places.groupBy("nomcompetition", "annee").agg(F.count("*").alias("matchs")).withColumn("nomequipe", F.lit(None).cast("string"))
    return by_team.unionByName(every)


def match_totals(partial: DataFrame) -> DataFrame:
    """All eight kinds of totals, null standing for all, from :func:`season_totals` alone."""
    either = lambda c: F.array(F.col(c), F.lit(None).cast("string"))
    rows = partial.select("nomequipe", "matchs", "annee", F.explode(either("nomcompetition")).alias("nomcompetition")).select(
        "nomequipe", "matchs", "nomcompetition", F.explode(either("annee")).alias("annee"))
    return rows.groupBy(*LEVELS).agg(F.sum("matchs").alias("matchs"))

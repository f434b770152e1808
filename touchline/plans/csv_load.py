"""Loading the league model from staging CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators.model import LeagueModel
from touchline.plans.load import load_league_model
from touchline.sources.sinks import read_staging_csv


def load_model_from_csv(spark: SparkSession, squad_csv: str, fixture_csv: str, model_dir: str) -> DataFrame:
    """Load headed CSV files of player and match rows into the seven tables under ``model_dir``.

    Header names may be padded with spaces.  All rows are validated before the first write,
    and earlier contents are replaced.  Returns :func:`team_totals` of the stored model.
    """
    squads = read_staging_csv(spark, squad_csv, schemas.SQUAD_ROWS)
    fixtures = read_staging_csv(spark, fixture_csv, schemas.FIXTURE_ROWS)
    load_league_model(spark, squads, fixtures, model_dir).collect()
    return team_totals(LeagueModel.read(spark, model_dir))


def team_totals(model: LeagueModel) -> DataFrame:
    """Players, their goals, results and goals for and against of every team season; 0 without rows."""
    players = model.joueur.join(model.statistiquejoueur.select("idjoueur", "buts"), "idjoueur", "left").groupBy(
        F.col("id_equipe").alias("idequipe")).agg(F.count("*").alias("joueurs"), F.sum("buts").alias("buts"))
    results = model.resultatmatch.groupBy("idequipe").agg(
        F.count("*").alias("resultats"), F.sum("butsmarques").alias("buts_marques"), F.sum("butsconcedes").alias("buts_concedes"))
    teams = model.equipe.join(model.competition, "idcompetition").join(
        model.saison.withColumnRenamed("id_saison", "idsaison"), "idsaison")
    counts = ("joueurs", "buts", "resultats", "buts_marques", "buts_concedes")
    return teams.join(players, "idequipe", "left").join(results, "idequipe", "left").select(
        "nomcompetition", "annee", "nomequipe", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])

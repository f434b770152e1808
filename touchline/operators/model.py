"""The seven-table league model built from cleaned staging rows.

* ``competition`` and ``saison``: one row per league name and per season text.
* ``equipe``: one team per (league, season, name), where names come from both
  sides of every cleaned match listing, before the home filter, so a club whose
  page was never followed still exists as an opponent.
* ``joueur`` and ``statistiquejoueur``: one player and one statistics row per
  cleaned player row, without deduplication (a repeated row is two players).
* ``match``: one match per home listing, so a match listed by both clubs counts
  once; ``resultatmatch``: each match mirrored into one row per side.

Foreign keys are computed from natural keys (see :mod:`touchline.operators.keys`),
so building the facts needs no join against the dimensions.  The only join is the
check that every player's team exists, made on distinct team keys.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators.keys import competition_id, season_id, team_id, with_row_id, with_row_id_of_stored

# Outcome label of the listing club for its result code, and the label of the other side.
OUTCOME_LABELS = {"W": "Victoire", "D": "Nul", "L": "Défaite"}
OPPOSITE_CODE = {"W": "L", "D": "D", "L": "W"}
HOME_VENUE = "Home"


@dataclass
class LeagueModel:
    """The seven model tables as DataFrames."""

    competition: DataFrame
    saison: DataFrame
    equipe: DataFrame
    joueur: DataFrame
    match: DataFrame
    resultatmatch: DataFrame
    statistiquejoueur: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    @classmethod
    def read(cls, spark: SparkSession, model_dir: str) -> LeagueModel:
        """The model stored under ``model_dir`` (one Parquet folder per table)."""
        from touchline.sources.model_store import read_model_table

        return cls(**{name: read_model_table(spark, model_dir, name) for name in schemas.MODEL_TABLES})


def competition_table(clean_fixtures: DataFrame) -> DataFrame:
    """One row per distinct league name of the cleaned match listings."""
    return clean_fixtures.select("League").distinct().select(
        competition_id(F.col("League")).alias("idcompetition"),
        F.col("League").alias("nomcompetition"),
    )


def saison_table(clean_fixtures: DataFrame) -> DataFrame:
    """One row per distinct season text of the cleaned match listings."""
    return clean_fixtures.select("Season").distinct().select(
        season_id(F.col("Season")).alias("id_saison"),
        F.col("Season").alias("annee"),
    )


def team_keys(clean_fixtures: DataFrame) -> DataFrame:
    """Distinct (League, Season, name) over both sides of every listing."""
    return (
        clean_fixtures.select("League", "Season", F.explode(F.array("Team", "Opponent")).alias("name"))
        .distinct()
    )


def equipe_table(clean_fixtures: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One team per league, season and exact name (``carry``: League and/or Season kept too)."""
    return equipe_of_keys(team_keys(clean_fixtures), carry)


def equipe_of_keys(keys: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """:func:`equipe_table` from the :func:`team_keys` of its listings."""
    return keys.select(
        team_id(F.col("League"), F.col("Season"), F.col("name")).alias("idequipe"),
        F.col("name").alias("nomequipe"),
        competition_id(F.col("League")).alias("idcompetition"),
        season_id(F.col("Season")).alias("idsaison"),
        *carry,
    )


def unknown_player_teams(clean_squads: DataFrame, clean_fixtures: DataFrame) -> DataFrame:
    """(League, Season, Team) of player rows whose team is not a model team, with counts."""
    player_teams = clean_squads.groupBy("League", "Season", "Team").agg(F.count(F.lit(1)).alias("players"))
    known = team_keys(clean_fixtures).withColumnRenamed("name", "Team")
    return player_teams.join(known, on=["League", "Season", "Team"], how="left_anti")


def keyed_players(clean_squads: DataFrame, stored: bool = False) -> DataFrame:
    """Cleaned player rows with their player id and team id (``stored``: the rows are read from a stored table)."""
    return (with_row_id_of_stored if stored else with_row_id)(clean_squads, "idjoueur").withColumn(
        "id_equipe", team_id(F.col("League"), F.col("Season"), F.col("Team"))
    )


def _require_known_teams(players: DataFrame, clean_squads: DataFrame, clean_fixtures: DataFrame) -> DataFrame:
    """``players`` unchanged, but reading it fails when any player's team is unknown.

    The check is an uncorrelated scalar subquery, computed once per query.
    """
    unknown = unknown_player_teams(clean_squads, clean_fixtures).agg(F.count(F.lit(1))).scalar()
    check = F.when(unknown == 0, F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("players of unknown teams: "), unknown.cast("string"), F.lit(" team seasons")))
    )
    return players.filter(check)


def joueur_table(keyed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    return keyed.select("idjoueur", "nomjoueur", "position", "nationalite", "id_equipe", *carry)


def statistiquejoueur_table(keyed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One statistics row per player; the stats id is the player's id (a 1:1 table)."""
    return keyed.select(
        F.col("idjoueur").alias("idstats"), "idjoueur",
        "buts", "passesdecisives", "nbmatchesplayed", "cartonsjaunes", "cartonsrouges", *carry,
    )


def home_listings(clean_fixtures: DataFrame) -> DataFrame:
    return clean_fixtures.filter(F.col("venue") == HOME_VENUE)


def keyed_home_matches(clean_fixtures: DataFrame) -> DataFrame:
    """Home listings with their match id."""
    return with_row_id(home_listings(clean_fixtures), "idmatch_")


def match_table(keyed_home: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    league, season = F.col("League"), F.col("Season")
    return keyed_home.select(
        "idmatch_", "date_match", "heure", "round", "venue",
        team_id(league, season, F.col("Team")).alias("idteamhome"),
        team_id(league, season, F.col("Opponent")).alias("idteam__away"),
        competition_id(league).alias("id_competition"),
        season_id(season).alias("id_saison"),
        *carry,
    )


def outcome_label(code: Column, opposite: bool = False) -> Column:
    """Outcome label for a W/D/L code (of the other side when ``opposite``); other codes fail."""
    out = None
    for c, label in OUTCOME_LABELS.items():
        target = OUTCOME_LABELS[OPPOSITE_CODE[c]] if opposite else label
        out = F.when(code == c, F.lit(target)) if out is None else out.when(code == c, F.lit(target))
    return out.otherwise(
        F.raise_error(F.concat(F.lit("unknown outcome code '"), F.coalesce(code, F.lit("NULL")), F.lit("'")))
    )


def resultatmatch_table(keyed_home: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Two result rows per match, made in one pass over the home listings."""
    league, season = F.col("League"), F.col("Season")
    home = F.struct(
        natural_key_side(F.col("idmatch_"), 0).alias("idresultat"),
        F.col("idmatch_").alias("idmatch"),
        team_id(league, season, F.col("Team")).alias("idequipe"),
        F.col("butsmarques").alias("butsmarques"),
        F.col("butsconcedes").alias("butsconcedes"),
        outcome_label(F.col("result")).alias("resultat"),
    )
    away = F.struct(
        natural_key_side(F.col("idmatch_"), 1).alias("idresultat"),
        F.col("idmatch_").alias("idmatch"),
        team_id(league, season, F.col("Opponent")).alias("idequipe"),
        F.col("butsconcedes").alias("butsmarques"),
        F.col("butsmarques").alias("butsconcedes"),
        outcome_label(F.col("result"), opposite=True).alias("resultat"),
    )
    return keyed_home.select(*carry, F.inline(F.array(home, away))).select(
        "idresultat", "idmatch", "idequipe", "butsmarques", "butsconcedes", "resultat", *carry
    )


def natural_key_side(match_id: Column, side: int) -> Column:
    return F.xxhash64(match_id, F.lit(side))


def build_model(clean_squads: DataFrame, clean_fixtures: DataFrame) -> LeagueModel:
    """All seven tables from cleaned player rows and cleaned match listings (lazy)."""
    players = keyed_players(clean_squads)
    players = _require_known_teams(players, clean_squads, clean_fixtures)
    home = keyed_home_matches(clean_fixtures)
    return LeagueModel(
        competition=competition_table(clean_fixtures),
        saison=saison_table(clean_fixtures),
        equipe=equipe_table(clean_fixtures),
        joueur=joueur_table(players),
        match=match_table(home),
        resultatmatch=resultatmatch_table(home),
        statistiquejoueur=statistiquejoueur_table(players),
    )


def build_match_model(clean_fixtures: DataFrame) -> LeagueModel:
    """The model's team, match and result tables from match listings alone (no players)."""
    spark = clean_fixtures.sparkSession
    home = keyed_home_matches(clean_fixtures)
    return LeagueModel(
        competition=competition_table(clean_fixtures),
        saison=saison_table(clean_fixtures),
        equipe=equipe_table(clean_fixtures),
        joueur=spark.createDataFrame([], schemas.JOUEUR),
        match=match_table(home),
        resultatmatch=resultatmatch_table(home),
        statistiquejoueur=spark.createDataFrame([], schemas.STATISTIQUEJOUEUR),
    )

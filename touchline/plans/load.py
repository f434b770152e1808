"""The strict model load: staging rows in, seven validated tables out.

The load validates every kept staging row first and writes nothing when anything would
fail; the failures are only listed if there are any.  The cleaned player and match
rows are stored in a temporary folder while the seven tables are written, so cleaning
runs once per load, not once per table.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators.audits import FAILURE_COLUMNS, checked_team_keys, newest_load_failures
from touchline.operators.cleaning import typed_fixture_rows, typed_squad_rows
from touchline.operators.fetches import latest_fetch_rows
from touchline.operators.keys import with_row_id_of_stored
from touchline.operators.model import (
    competition_table,
    equipe_of_keys,
    home_listings,
    joueur_table,
    keyed_players,
    match_table,
    resultatmatch_table,
    saison_table,
    statistiquejoueur_table,
)
from touchline.schemas import TEAM_SEASON
from touchline.session import temporary_folder
from touchline.sources.model_store import read_model_table, write_model_table

# How many failing rows are quoted in the error of a failed load.
QUOTED_FAILURES = 20


class LoadValidationError(ValueError):
    """The staging rows hold values the strict load cannot store."""


def validate_newest(newest_squads: DataFrame, newest_fixtures: DataFrame, teams: DataFrame) -> None:
    """Raise :class:`LoadValidationError` quoting the first failures of newest-fetch rows, if any.

    Sorted failures are found by all tasks at once; a limit alone would try one partition after another.
    """
    failures = newest_load_failures(newest_squads, newest_fixtures, teams)
    bad = failures.orderBy(*FAILURE_COLUMNS).limit(QUOTED_FAILURES).collect()
    if bad:
        lines = "; ".join(f"{r.reason} {r.value!r} ({r.table_name} {r.League} {r.Season} {r.Team})" for r in bad)
        raise LoadValidationError(f"staging rows would fail the load: {lines}")


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def loadable_rows(newest_squads: DataFrame, newest_fixtures: DataFrame,
                  placeholder_stats: bool = False) -> Iterator[tuple[DataFrame, DataFrame, DataFrame]]:
    """Team names, keyed players and keyed home matches of newest-fetch rows, kept until the block ends.

    Raises :class:`LoadValidationError` if any row would fail the load.
    """
    checked = checked_team_keys(newest_fixtures).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with temporary_folder(newest_squads.sparkSession, "cleaned-rows") as folder:
            teams = checked.drop("fails")
            players = _stored(typed_squad_rows(newest_squads, placeholder_stats), os.path.join(folder, "players"))
            strangers = players.select(*TEAM_SEASON).distinct().join(
                teams.withColumnRenamed("name", "Team"), on=TEAM_SEASON, how="left_anti")
            if checked.filter("fails").select("League").unionByName(strangers.select("League")).count():
                validate_newest(newest_squads, newest_fixtures, teams)
            home = _stored(home_listings(typed_fixture_rows(newest_fixtures)), os.path.join(folder, "home"))
            yield teams, keyed_players(players, stored=True), with_row_id_of_stored(home, "idmatch_")
    finally:
        checked.unpersist()


def load_league_model(spark: SparkSession, squad_rows: DataFrame, fixture_rows: DataFrame,
                      model_dir: str, placeholder_stats: bool = False) -> DataFrame:
    """Validate both staging tables, then replace the seven tables under ``model_dir``.

    Returns (table_name, rows) read back from the stored tables.  Nothing is
    written when validation fails.  The seven writes are not one transaction;
    rerunning after a stop rewrites all of them with the same rows and ids.
    """
    _validate_and_write(squad_rows, fixture_rows, model_dir, placeholder_stats)
    return stored_table_rows(spark, model_dir)


def _validate_and_write(squad_rows: DataFrame, fixture_rows: DataFrame, model_dir: str,
                        placeholder_stats: bool) -> None:
    with loadable_rows(latest_fetch_rows(squad_rows), latest_fetch_rows(fixture_rows), placeholder_stats) as rows:
        teams, players, home = rows
        tables = {
            "competition": competition_table(teams),
            "saison": saison_table(teams),
            "equipe": equipe_of_keys(teams),
            "joueur": joueur_table(players),
            "match": match_table(home),
            "resultatmatch": resultatmatch_table(home),
            "statistiquejoueur": statistiquejoueur_table(players),
        }
        for name, df in tables.items():
            write_model_table(df, model_dir, name)


def stored_table_rows(spark: SparkSession, model_dir: str, names=tuple(schemas.MODEL_TABLES)) -> DataFrame:
    """(table_name, rows) of the stored model tables."""
    parts = [
        read_model_table(spark, model_dir, n).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(n).alias("table_name"), "rows"
        )
        for n in names
    ]
    return reduce(DataFrame.unionByName, parts)

"""Merging staging batches into a stored model, by groups of league seasons.

The store under ``store_dir`` holds

* ``staging/squad_rows`` and ``staging/fixture_rows``: the newest fetch of every
  team season seen so far, each row tagged with the batch that brought it;
* ``model/<table>``: the seven model tables.

Everything except ``competition`` and ``saison`` is partitioned by groups of league
seasons (see :mod:`touchline.sources.partitioned`): a team season's rows, and every
model row derived from them, live in its league season's group, because the teams of
a league season come from all of that season's listings.  A batch therefore only
rewrites the groups it touches, including those left without rows; the two small
dimensions are rebuilt from the stored teams.

Merging batch ``b``:

1. newest fetches per team season over (stored rows of the touched groups,
   minus rows an earlier attempt of ``b`` stored) + (rows of ``b``);
   a late older fetch drops out, rows of one fetch split over batches stay
   together, replaying ``b`` gives the same rows;
2. the merged rows are written to a scratch folder and validated as a strict
   load would; on any failure nothing in the store changes;
3. the model of the touched groups is built from the merged rows and
   written over those partitions, then the merged staging rows.

Model ids are computed from row content, so the stored model equals what a full
load over all merged rows gives.  A stop at any point is repaired by merging the
same batch again.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline import schemas
from touchline.operators.keys import competition_id, season_id
from touchline.operators.model import (
    LeagueModel,
    equipe_of_keys,
    joueur_table,
    match_table,
    resultatmatch_table,
    statistiquejoueur_table,
)
from touchline.plans.load import loadable_rows
from touchline.operators.joins import checked_broadcast
from touchline.session import temporary_folder
from touchline.sources.partitioned import (
    BATCH_COL,
    LEAGUE_SEASON,
    group_of,
    merged_newest_fetches,
    read_partitions,
    tagged_schema,
    with_league_season,
    write_partitions,
)


# Tables without partitions, rebuilt from the stored teams by every merge.
SMALL_DIMENSIONS = ("competition", "saison")


def _stored_model_schema(name: str) -> StructType:
    return with_league_season(schemas.MODEL_TABLES[name])


def _staging_path(store_dir: str, name: str) -> str:
    return os.path.join(store_dir, "staging", name)


def _model_path(store_dir: str, name: str) -> str:
    return os.path.join(store_dir, "model", name)


def _model_of_league_seasons(teams: DataFrame, players: DataFrame, home: DataFrame) -> dict[str, DataFrame]:
    """The partitioned model tables, each with its League and Season columns."""
    carry = tuple(LEAGUE_SEASON)
    return {
        "equipe": equipe_of_keys(teams, carry),
        "joueur": joueur_table(players, carry),
        "match": match_table(home, carry),
        "resultatmatch": resultatmatch_table(home, carry),
        "statistiquejoueur": statistiquejoueur_table(players, carry),
    }


def merge_staging_batch(spark: SparkSession, squad_batch: DataFrame, fixture_batch: DataFrame,
                        store_dir: str, batch_id: int) -> DataFrame:
    """Merge one batch of staging rows into the store; returns (table_name, rows) of the model."""
    _merge_batch(spark, squad_batch, fixture_batch, store_dir, batch_id)
    return stored_model_rows(spark, store_dir)


def _merge_batch(spark: SparkSession, squad_batch: DataFrame, fixture_batch: DataFrame,
                 store_dir: str, batch_id: int) -> None:
    touched = checked_broadcast(
        squad_batch.select(group_of()).unionByName(fixture_batch.select(group_of())).distinct()
    )
    with temporary_folder(spark, f"merge-{batch_id}") as scratch:
        merged = {}
        for name, schema, batch in (("squad_rows", schemas.SQUAD_ROWS, squad_batch),
                                    ("fixture_rows", schemas.FIXTURE_ROWS, fixture_batch)):
            path = os.path.join(scratch, name)
            merged_newest_fetches(
                spark, _staging_path(store_dir, name), schema, batch, batch_id, touched
            ).write.parquet(path)
            merged[name] = spark.read.schema(tagged_schema(schema)).parquet(path)
        squads = merged["squad_rows"].drop(BATCH_COL)
        fixtures = merged["fixture_rows"].drop(BATCH_COL)
        with loadable_rows(squads, fixtures) as rows:
            for name, df in _model_of_league_seasons(*rows).items():
                typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.MODEL_TABLES[name].fields]
                write_partitions(df.select(*typed, *LEAGUE_SEASON), _model_path(store_dir, name), touched)
        for name in ("squad_rows", "fixture_rows"):
            write_partitions(merged[name], _staging_path(store_dir, name), touched)

    teams = read_partitions(spark, _model_path(store_dir, "equipe"), _stored_model_schema("equipe"))
    teams.select("League").distinct().select(
        competition_id(F.col("League")).alias("idcompetition"), F.col("League").alias("nomcompetition")
    ).write.mode("overwrite").parquet(_model_path(store_dir, "competition"))
    teams.select("Season").distinct().select(
        season_id(F.col("Season")).alias("id_saison"), F.col("Season").alias("annee")
    ).write.mode("overwrite").parquet(_model_path(store_dir, "saison"))


def read_store_model(spark: SparkSession, store_dir: str) -> LeagueModel:
    """The merged model, with the declared columns of each table."""
    tables = {}
    for name, schema in schemas.MODEL_TABLES.items():
        path = _model_path(store_dir, name)
        if name in SMALL_DIMENSIONS:
            tables[name] = spark.read.schema(schema).parquet(path)
        else:
            tables[name] = read_partitions(spark, path, _stored_model_schema(name)).select(*schema.fieldNames())
    return LeagueModel(**tables)


def stored_model_rows(spark: SparkSession, store_dir: str) -> DataFrame:
    """(table_name, rows) of the merged model."""
    model = read_store_model(spark, store_dir).tables()
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
             for n, df in model.items()]
    return reduce(DataFrame.unionByName, parts)

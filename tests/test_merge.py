"""Merging staging batches equals a full load over everything merged, in any order, with replays."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, spark_rows
from touchline import schemas
from touchline.operators.model import LeagueModel
from touchline.plans.load import LoadValidationError, load_league_model
from touchline.plans.merge import merge_staging_batch, read_store_model
from touchline.sources import tables as src


def _by_year(df, years):
    return df.filter(F.year("ScrapedAt").isin(years))


def _assert_same_model(spark, store_dir, squads, fixtures):
    full_dir = tempfile.mkdtemp(prefix="full-load-")
    load_league_model(spark, squads, fixtures, full_dir).collect()
    full = LeagueModel.read(spark, full_dir).tables()
    merged = read_store_model(spark, store_dir).tables()
    for name in schemas.MODEL_TABLES:
        assert_same_rows(spark_rows(merged[name]), spark_rows(full[name]))


def test_batches_in_any_order_with_replay(spark, small_dir):
    squads, fixtures = src.squad_rows(spark, small_dir), src.fixture_rows(spark, small_dir)
    years = sorted(r[0] for r in squads.select(F.year("ScrapedAt")).union(fixtures.select(F.year("ScrapedAt"))).distinct().collect())
    # Newest years first, so older fetches arrive late; one batch is replayed.
    order = list(reversed(years))
    store = tempfile.mkdtemp(prefix="merge-store-")
    for i, y in enumerate(order):
        merge_staging_batch(spark, _by_year(squads, [y]), _by_year(fixtures, [y]), store, i)
        if i == 1:
            merge_staging_batch(spark, _by_year(squads, [y]), _by_year(fixtures, [y]), store, i)
    _assert_same_model(spark, store, squads, fixtures)


def test_partial_merge_equals_load_of_merged_rows(spark, odd_dir):
    squads, fixtures = src.squad_rows(spark, odd_dir), src.fixture_rows(spark, odd_dir)
    first = F.col("Team") < "M"
    store = tempfile.mkdtemp(prefix="merge-store-")
    merge_staging_batch(spark, squads.filter(first), fixtures.filter(first), store, 0)
    merge_staging_batch(spark, squads.filter(~first), fixtures.filter(~first), store, 1)
    _assert_same_model(spark, store, squads, fixtures)


def test_invalid_batch_changes_nothing(spark, small_dir):
    squads, fixtures = src.squad_rows(spark, small_dir), src.fixture_rows(spark, small_dir)
    store = tempfile.mkdtemp(prefix="merge-store-")
    merge_staging_batch(spark, squads, fixtures, store, 0)
    before = {n: spark_rows(df) for n, df in read_store_model(spark, store).tables().items()}
    # A made-up newer fetch of one team season whose league row has an unreadable score.
    row = fixtures.filter(F.col("Comp") == F.col("League")).limit(1).collect()[0].asDict()
    row.update(GF="1 (4)", ScrapedAt=row["ScrapedAt"].replace(year=2030))
    bad = spark.createDataFrame([row], schemas.FIXTURE_ROWS)
    with pytest.raises(LoadValidationError):
        merge_staging_batch(spark, squads.limit(0), bad, store, 1)
    after = {n: spark_rows(df) for n, df in read_store_model(spark, store).tables().items()}
    assert before == after


def test_newer_fetch_without_league_matches_empties_its_season(spark, small_dir):
    squads, fixtures = src.squad_rows(spark, small_dir), src.fixture_rows(spark, small_dir)
    league, season = fixtures.filter(F.col("Comp") == F.col("League")).select("League", "Season").first()
    of_season = (F.col("League") == league) & (F.col("Season") == season)
    fixtures = fixtures.filter(of_season)
    # A made-up later fetch of every club that lists cup matches only.
    later = fixtures.withColumn("Comp", F.lit("Cup")).withColumn("ScrapedAt", F.lit("2031-01-01").cast("timestamp_ntz"))
    store = tempfile.mkdtemp(prefix="merge-store-")
    merge_staging_batch(spark, squads.limit(0), fixtures, store, 0)
    assert read_store_model(spark, store).match.count() > 0
    merge_staging_batch(spark, squads.limit(0), later, store, 1)
    assert {n: df.count() for n, df in read_store_model(spark, store).tables().items()} == dict.fromkeys(schemas.MODEL_TABLES, 0)
    _assert_same_model(spark, store, squads.limit(0), fixtures.unionByName(later))

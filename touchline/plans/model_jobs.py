"""Jobs that clean staging rows and build, store and check the league model.

Each job takes a session and the folder holding the crawl tables
(``<data_dir>/<table>.parquet``) and returns a DataFrame.

The analyses run over the stored model, as a dashboard would: :func:`stored_model`
loads it once per session and input version into a fresh folder below the
session's shared scratch folder, and later calls read those tables.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import audits
from touchline.operators.cleaning import clean_fixture_rows as _clean_fixtures
from touchline.operators.cleaning import clean_squad_rows as _clean_squads
from touchline.operators.model import LeagueModel, build_match_model, build_model
from touchline.plans.load import load_league_model as _load
from touchline.session import new_scratch_dir
from touchline.sources import tables as src

_STORED: dict[tuple, str] = {}
_LOCK = threading.Lock()


def _input_version(spark: SparkSession, data_dir: str) -> tuple:
    """A digest of the names, sizes and modification times of both staging tables' files.

    Spark lists the files and digests the listing; no file content is read.
    """
    paths = [src.table_path(data_dir, name) for name in ("squad_rows", "fixture_rows")]
    files = spark.read.format("binaryFile").load(paths)
    digest = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return tuple(files.agg(F.count("*"), F.sum(digest)).first())


def stored_model(spark: SparkSession, data_dir: str, placeholder_stats: bool = False) -> LeagueModel:
    """The model of ``data_dir``'s staging tables, loaded once per session and input version."""
    squads, fixtures = src.squad_rows(spark, data_dir), src.fixture_rows(spark, data_dir)
    key = (spark.sparkContext.applicationId, placeholder_stats, (data_dir, *_input_version(spark, data_dir)))
    with _LOCK:
        model_dir = _STORED.get(key)
        if model_dir is None:
            model_dir = new_scratch_dir(spark, "league-model")
            _load(spark, squads, fixtures, model_dir, placeholder_stats).collect()
            _STORED[key] = model_dir
    return LeagueModel.read(spark, model_dir)


def lazy_model(spark: SparkSession, data_dir: str, placeholder_stats: bool = False) -> LeagueModel:
    """The model of ``data_dir``'s staging tables as one lazy plan, nothing stored."""
    squads, fixtures = src.squad_rows(spark, data_dir), src.fixture_rows(spark, data_dir)
    return build_model(_clean_squads(squads, placeholder_stats), _clean_fixtures(fixtures))


def match_model(spark: SparkSession, data_dir: str) -> LeagueModel:
    """The team and match tables as one lazy plan over the match rows alone."""
    return build_match_model(_clean_fixtures(src.fixture_rows(spark, data_dir)))


def clean_squad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed player records of the newest fetch of every team season."""
    return _clean_squads(src.squad_rows(spark, data_dir))


def clean_fixture_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed league match listings of the newest fetch of every team season."""
    return _clean_fixtures(src.fixture_rows(spark, data_dir))


def dim_competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The competition table: one row per league name."""
    return match_model(spark, data_dir).competition


def dim_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The season table: one row per season text."""
    return match_model(spark, data_dir).saison


def dim_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The team table: one team per league, season and name, from both sides of the listings."""
    return match_model(spark, data_dir).equipe


def dim_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player table: one player per cleaned player row; fails on an unknown team."""
    return lazy_model(spark, data_dir).joueur


def player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics table: five counters per player."""
    return lazy_model(spark, data_dir).statistiquejoueur


def fact_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The match table: one match per home listing."""
    return match_model(spark, data_dir).match


def match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result table: each match mirrored into one row per side."""
    return match_model(spark, data_dir).resultatmatch


def load_league_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and store the seven tables in a fresh folder; rows per stored table."""
    model_dir = new_scratch_dir(spark, "league-model")
    return _load(spark, src.squad_rows(spark, data_dir), src.fixture_rows(spark, data_dir), model_dir)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the five main tables of the stored model."""
    return audits.table_counts(stored_model(spark, data_dir))


def model_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the model's laws in the stored model."""
    return audits.model_invariants(stored_model(spark, data_dir))


def load_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept staging row that would fail the strict load, with its reason."""
    return audits.load_failures(src.squad_rows(spark, data_dir), src.fixture_rows(spark, data_dir))


def orphan_team_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team seasons whose players have no team in the model."""
    return audits.orphan_team_players(src.squad_rows(spark, data_dir), src.fixture_rows(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column of both staging tables, before cleaning."""
    return audits.null_profile({
        "squad_rows": src.squad_rows(spark, data_dir),
        "fixture_rows": src.fixture_rows(spark, data_dir),
    })


def latest_team_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest fetch of every team season page over both staging tables."""
    return audits.latest_team_fetches(src.squad_rows(spark, data_dir), src.fixture_rows(spark, data_dir))

"""Jobs for exports, round trips, chart data, estimates and quarantine reports."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators import analyses as A
from touchline.operators import audits, reports, totals
from touchline.operators.cleaning import clean_fixture_rows, clean_squad_rows
from touchline.operators.model import LeagueModel
from touchline.plans.analysis_jobs import DEFAULT_TEAM
from touchline.plans.load import load_league_model
from touchline.plans.model_jobs import lazy_model, match_model, stored_model
from touchline.session import new_scratch_dir
from touchline.sources import tables as src
from touchline.sources.partitioned import LEAGUE_SEASON, read_partitions, write_partitions
from touchline.sources.sinks import export_csv_files, export_single_csv, read_csv_text, write_csv_text, write_if_rows


def result_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standings, also written as one headed CSV file in result order."""
    result = A.standings(stored_model(spark, data_dir))
    export_single_csv(result, new_scratch_dir(spark, "export"), "standings.csv")
    return result


DOWNLOADS = (
    A.top_scorers, A.most_decisive, A.most_disciplined, A.nationality_breakdown, A.team_goals, A.team_goal_averages,
    A.standings, A.best_defences, A.top_scorer_per_team, A.matches_played,
)


def analysis_downloads(spark: SparkSession, data_dir: str, team: str = DEFAULT_TEAM) -> DataFrame:
    """Every dashboard analysis as CSV files, for all teams and for ``team``; returns their records."""
    model = stored_model(spark, data_dir)
    results = {(f.__name__, choice or "All Teams"): f(model, choice) for f in DOWNLOADS for choice in (None, team)}
    return export_csv_files(results, new_scratch_dir(spark, "downloads"))


def staging_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging player rows written as headed CSV and read back with the explicit schema."""
    rows = src.squad_rows(spark, data_dir)
    path = os.path.join(new_scratch_dir(spark, "csv"), "squad_rows")
    if not write_csv_text(rows, path):
        return spark.createDataFrame([], schemas.SQUAD_ROWS)
    return read_csv_text(spark, path, schemas.SQUAD_ROWS)


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven tables stored and read back; per table its rows and whether they came back equal."""
    squads, fixtures = src.squad_rows(spark, data_dir), src.fixture_rows(spark, data_dir)
    model_dir = new_scratch_dir(spark, "league-model")
    load_league_model(spark, squads, fixtures, model_dir).collect()
    written = lazy_model(spark, data_dir).tables()
    read_back = LeagueModel.read(spark, model_dir).tables()
    parts = []
    for name, schema in schemas.MODEL_TABLES.items():
        cols = schema.fieldNames()
        w = written[name].select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        r = read_back[name].select(*cols)
        # Both sides are counted in one pass: equal rows must come as often on either.
        sides = r.select("*", F.lit(1).alias("_read"), F.lit(1).alias("_more")).unionByName(
            w.select("*", F.lit(0).alias("_read"), F.lit(-1).alias("_more")))
        rows = sides.groupBy(*cols).agg(F.sum("_read").alias("_read"), F.sum("_more").alias("_more"))
        parts.append(
            rows.agg(
                F.sum("_read").cast("long").alias("rows"), (F.count_if(F.col("_more") != 0) == 0).alias("same")
            ).select(F.lit(name).alias("table_name"), F.coalesce("rows", F.lit(0)).alias("rows"),
                     F.coalesce("same", F.lit(True)).alias("same"))
        )
    return reduce(DataFrame.unionByName, parts)


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form numbers behind the dashboard's bar charts."""
    return reports.chart_series(stored_model(spark, data_dir))


def nationality_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each nationality's share of its team name's players."""
    return reports.nationality_share(stored_model(spark, data_dir))


def approx_distinct_players_by_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct player names per nationality over all leagues and seasons."""
    return reports.approx_distinct_players_by_nation(clean_squad_rows(src.squad_rows(spark, data_dir)))


def approx_goal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of goals scored per match, per team name."""
    return reports.approx_goal_quantiles(stored_model(spark, data_dir))


def mirrored_listing_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches whose two club listings disagree on score or outcome."""
    return reports.mirrored_listing_conflicts(clean_fixture_rows(src.fixture_rows(spark, data_dir)))


def staging_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows cleaning drops per team fetch and reason; the dropped rows go to a quarantine table."""
    quarantine, counts = audits.staging_rejects(src.squad_rows(spark, data_dir), src.fixture_rows(spark, data_dir))
    write_if_rows(quarantine, os.path.join(new_scratch_dir(spark, "quarantine"), "staging_rejects"))
    return counts


def match_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches per competition, season and team and all their totals, from stored partial counts.

    The partial counts are stored by groups of league seasons; a later run need only replace
    the groups of those that changed.
    """
    folder = new_scratch_dir(spark, "match-counts")
    names = dict(zip(LEAGUE_SEASON, totals.LEVELS, strict=False))
    partial = totals.season_totals(match_model(spark, data_dir)).withColumnsRenamed({name: c for c, name in names.items()})
    write_partitions(partial, folder)
    stored = read_partitions(spark, folder, partial.schema)
    return totals.match_totals(stored.withColumnsRenamed(names))

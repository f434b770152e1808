"""Exports, round trips, chart data, estimates and listing conflicts."""

from __future__ import annotations

import csv
import dataclasses
import math
import os
import tempfile
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duckdb_rows, spark_rows
from touchline import schemas
from touchline.operators import analyses as A
from touchline.operators import audits, reports
from touchline.plans import analysis_jobs, model_jobs, report_jobs
from touchline.plans import duckdb_sql as sql
from touchline.sources import sinks
from touchline.sources import tables as src
from touchline.operators.cleaning import drop_all_null_columns
from touchline.sources.sinks import export_single_csv, read_csv_text, read_staging_csv, write_csv_text


@pytest.fixture(params=["small", "odd"])
def data_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_staging_csv_roundtrip_is_exact(spark, data_dir):
    back = report_jobs.staging_csv_roundtrip(spark, data_dir)
    assert back.schema == schemas.SQUAD_ROWS
    assert_same_rows(spark_rows(back), spark_rows(src.squad_rows(spark, data_dir)))


def test_csv_text_keeps_awkward_values(spark):
    # Made-up rows with commas, quotes, apostrophes, line breaks, padding, empty text and nulls.
    values = ["FW,MF", 'say "hi"', "O'Name", "two\nlines", " padded ", "", None, "Ñico Frosley", "a\r\nb"]
    rows = [tuple([v] + [f"c{i}" for i in range(15)] + ["T", "L", "2024-2025", datetime(2024, 1, 2, 3, 4, 5, 123456)])
            for v in values]
    df = spark.createDataFrame(rows, schemas.SQUAD_ROWS)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "out")
    assert write_csv_text(df, path)
    assert_same_rows(spark_rows(read_csv_text(spark, path, schemas.SQUAD_ROWS)), spark_rows(df))
    empty_path = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "none")
    assert not write_csv_text(df.limit(0), empty_path)
    assert not os.path.exists(empty_path)


def test_single_csv_export(spark, small_dir):
    result = analysis_jobs.standings(spark, small_dir)
    folder = tempfile.mkdtemp(prefix="export-test-")
    path = export_single_csv(result, folder, "standings.csv")
    with open(path, newline="", encoding="utf-8") as fh:
        lines = list(csv.reader(fh))
    assert lines[0] == ["nomequipe", "victoires", "nuls", "defaites", "points"]
    assert [tuple(r) for r in lines[1:]] == [tuple(str(x) for x in r) for r in result.collect()]
    raw = open(path, encoding="utf-8").read()
    assert raw.startswith("nomequipe,victoires,nuls,defaites,points\n")
    plain = [r for r in result.collect() if not any(ch in r.nomequipe for ch in ',"\n\r')]
    assert all(f"\n{r.nomequipe}," in raw for r in plain)


def test_model_roundtrip_is_same(spark, data_dir):
    got = spark_rows(report_jobs.model_roundtrip(spark, data_dir))
    assert_same_rows(got, duckdb_rows(data_dir, sql.MODEL_ROUNDTRIP_SQL))


def test_nationality_share(spark, data_dir):
    got = report_jobs.nationality_share(spark, data_dir)
    assert_same_rows(spark_rows(got), duckdb_rows(data_dir, sql.NATIONALITY_SHARE_SQL), ordered=True)
    sums = got.groupBy("nomequipe").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums)


def test_staging_rejects(spark, data_dir):
    got = report_jobs.staging_rejects(spark, data_dir)
    assert_same_rows(spark_rows(got), duckdb_rows(data_dir, sql.STAGING_REJECTS_SQL))


def test_chart_series_follows_results(spark, small_dir):
    model = model_jobs.stored_model(spark, small_dir)
    series = report_jobs.chart_series(spark, small_dir).collect()
    by_analysis = {}
    for r in series:
        by_analysis.setdefault(r.analysis, []).append(r)
    for name, (label, measures) in reports.CHARTS.items():
        rows = getattr(A, name)(model).collect()
        expected = sorted(
            (i + 1, row[label], m, float(row[m])) for i, row in enumerate(rows) for m in measures
        )
        got = sorted((r.position, r.label, r.series, r.value) for r in by_analysis.get(name, []))
        assert got == expected, name


def test_chart_series_adds_player_totals_once_and_keeps_nothing_cached(spark, small_dir, monkeypatch):
    model = model_jobs.stored_model(spark, small_dir)
    plans, number = [], reports.with_positions

    def numbered(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return number(df)

    monkeypatch.setattr(reports, "with_positions", numbered)
    before = set(spark.sparkContext._jsc.getPersistentRDDs())
    assert reports.chart_series(model).count() > 0
    assert sum("InMemoryTableScan" in p for p in plans) == 3
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= before


def test_positions_over_many_partitions(spark):
    df = spark.range(0, 1000, numPartitions=7).select((F.col("id") * 7919 % 1000).alias("v")).orderBy("v")
    got = [(r.position, r.v) for r in reports.with_positions(df).collect()]
    assert sorted(got) == [(i + 1, i) for i in range(1000)]


def test_approx_distinct_within_tolerance(spark, data_dir):
    got = {r.nationalite: r.approx_players for r in report_jobs.approx_distinct_players_by_nation(spark, data_dir).collect()}
    exact = dict(duckdb_rows(data_dir, sql.CLEAN_SQUAD_ROWS_SQL.replace(
        "SELECT * FROM clean_s", "SELECT nationalite, count(DISTINCT nomjoueur) FROM clean_s GROUP BY ALL")))
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (2 if n < 40 else 0.05 * n), (k, got[k], n)


def test_approx_quantiles_within_tolerance(spark, data_dir):
    got = {r.nomequipe: (r.p50, r.p90) for r in report_jobs.approx_goal_quantiles(spark, data_dir).collect()}
    rows = duckdb_rows(data_dir, sql._CLEAN + "SELECT nomequipe, list(butsmarques ORDER BY butsmarques) FROM results GROUP BY ALL")
    assert set(got) == {r[0] for r in rows}
    for name, values in rows:
        n = len(values)
        tol = max(1, int(0.01 * n))
        for q, v in zip((0.5, 0.9), got[name]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= tol, (name, q, v)


def test_mirrored_listing_conflicts(spark):
    # Made-up listings: one match agrees, one disagrees on the score, one on the outcome,
    # one is paired only through the home side's exact name (short name on the other page).
    rows = [
        ("2024-08-17", "H", "W", 2, 1, "Alder", "Birch"), ("2024-08-17", "A", "L", 1, 2, "Birch", "Alder"),
        ("2024-08-24", "H", "D", 1, 1, "Cedar", "Dune"), ("2024-08-24", "A", "D", 2, 2, "Dune", "Cedar"),
        ("2024-08-31", "H", "W", 3, 0, "Elm", "Fir Utd"), ("2024-08-31", "A", "W", 0, 3, "Fir United", "Elm"),
    ]
    df = spark.createDataFrame(
        [(datetime.strptime(d, "%Y-%m-%d").date(), "15:00", "Week", "Home" if v == "H" else "Away", r, gf, ga, t, o, "L1", "2024-2025")
         for d, v, r, gf, ga, t, o in rows],
        schemas.CLEAN_FIXTURE_ROWS,
    )
    got = {(r.home_team, r.away_team): r.conflict for r in reports.mirrored_listing_conflicts(df).collect()}
    assert got == {("Cedar", "Dune"): "score", ("Elm", "Fir United"): "outcome"}


def test_staging_csv_with_padded_header(spark):
    # A made-up staging file from another tool: padded header names, a missing column, an extra one.
    folder = tempfile.mkdtemp(prefix="csv-header-")
    with open(os.path.join(folder, "rows.csv"), "w", encoding="utf-8") as fh:
        fh.write("Player, Nation ,Pos,Age,Extra,Team,League,Season,ScrapedAt\n")
        fh.write('Ana Díaz,es ESP,"FW,MF",24,x,Alder,L1,2024-2025,2024-10-01T12:00:00\n')
    rows = read_staging_csv(spark, folder, schemas.SQUAD_ROWS).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.Player, r.Nation, r.Pos, r.Age, r.Team) == ("Ana Díaz", "es ESP", "FW,MF", "24", "Alder")
    assert r.Performance_Gls is None and r.ScrapedAt == datetime(2024, 10, 1, 12, 0, 0)


def test_drop_all_null_columns(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, None, None)], "x int, y string, z string")
    assert drop_all_null_columns(df).columns == ["x", "z"]
    assert drop_all_null_columns(df, keep=("y",)).columns == ["x", "y", "z"]


def test_csv_text_is_cut_into_files_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "CSV_ROWS_PER_FILE", 30)
    rows = spark.range(200).repartition(1).select(F.format_string("line %d\nmore", "id").alias("text"))
    sinks.write_csv_text(rows, str(tmp_path / "csv"))
    assert len(list((tmp_path / "csv").glob("*.csv"))) == 7
    assert_same_rows(spark_rows(sinks.read_csv_text(spark, str(tmp_path / "csv"), rows.schema)), spark_rows(rows))


def test_references_are_counted_by_row_and_shuffled_by_value(spark, small_dir):
    model = dataclasses.replace(model_jobs.stored_model(spark, small_dir))
    match = model.match
    model.match = match.withColumn("id_saison", F.col("id_saison") * 0 - 5)  # a season that doesn't exist
    found = audits.model_invariants(model)
    plan = spark._jvm.PythonSQLUtils.explainString(found._jdf.queryExecution(), "simple")
    assert {r[0]: r.violations for r in found.collect()}["foreign_keys"] == match.count()
    assert plan.count("LeftAnti") == 10 and plan.count("keys=[_ref#") >= 20

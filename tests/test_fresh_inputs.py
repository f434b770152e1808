"""Inputs are read afresh, and awkward page markup is read in full.

All markup and rows here are made up for the tests.
"""

from __future__ import annotations

import os
import shutil
from datetime import timedelta

from pyspark.sql import functions as F

from tests.conftest import spark_rows
from touchline import schemas
from touchline.functions import html as H
from touchline.functions.text import is_decimal_number
from touchline.operators.cleaning import parsed_date, parsed_goals, typed_fixture_rows
from touchline.plans import analysis_jobs, model_jobs
from touchline.sources import tables as src
from touchline.sources.sinks import export_single_csv


def test_newer_fetch_in_a_replaced_file_counts(spark, small_dir, tmp_path):
    for name in ("squad_rows", "fixture_rows"):
        shutil.copyfile(os.path.join(small_dir, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    before = spark_rows(model_jobs.clean_fixture_rows(spark, str(tmp_path)))
    standings = spark_rows(analysis_jobs.standings(spark, str(tmp_path)))
    table = src.fixture_rows(spark, small_dir).toPandas()
    newer = table[table.ScrapedAt == table.groupby(["League", "Season", "Team"]).ScrapedAt.transform("max")].copy()
    newer["ScrapedAt"] += timedelta(days=900)
    newer = newer[newer.Result == "W"]
    newer["GF"], newer["GA"] = "9", "0"
    spark.createDataFrame(newer, src.schemas.FIXTURE_ROWS).toPandas().to_parquet(tmp_path / "fixture_rows.parquet", coerce_timestamps="us")
    after = spark_rows(model_jobs.clean_fixture_rows(spark, str(tmp_path)))
    assert after and after != before
    assert spark_rows(analysis_jobs.standings(spark, str(tmp_path))) != standings


def test_match_tables_need_no_player_rows(spark, small_dir, tmp_path):
    shutil.copyfile(os.path.join(small_dir, "fixture_rows.parquet"), tmp_path / "fixture_rows.parquet")
    assert model_jobs.dim_competitions(spark, str(tmp_path)).count() > 0
    assert model_jobs.match_results(spark, str(tmp_path)).count() > 0


def test_awkward_anchors(spark):
    cases = {
        "<a href=/en/squads/x?season=2024>A</a>": ("/en/squads/x?season=2024", "A"),
        '<a title="see href=foo" href="/x">B</a>': ("/x", "B"),
        '<a href="/y">Kova&ccaron;i&cacute; 5 < 6 > 3</a>': ("/y", "Kovačić 5 < 6 > 3"),
        '<a href="/z">&#0000000065;&nope;</a>': ("/z", "A&nope;"),
    }
    df = spark.createDataFrame([(m,) for m in cases], "markup string")
    found = {r.markup: [tuple(a) for a in r.a] for r in df.select("markup", H.anchors(F.col("markup")).alias("a")).collect()}
    assert found == {m: [a] for m, a in cases.items()}


def test_long_text_after_a_stray_bracket(spark):
    df = spark.createDataFrame([('<a href="/x">a < ' + "b " * 100_000 + "</a>",)], "markup string")
    assert df.select(F.length(H.anchors(F.col("markup"))[0]["text"])).first()[0] == 200_003


def test_numbers_end_with_the_text(spark):
    df = spark.createDataFrame([("3",), ("3\n",)], "v string")
    assert [r[0] for r in df.select(is_decimal_number(F.col("v"))).collect()] == [True, False]


def test_export_keeps_all_rows_whatever_the_file_limit(spark, tmp_path):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "2")
    try:
        path = export_single_csv(spark.range(5).orderBy("id"), str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    with open(path) as lines:
        assert lines.read().split() == ["id", "0", "1", "2", "3", "4"]


def test_dates_and_goals_of_listings_are_parsed_once(spark):
    plan = typed_fixture_rows(spark.createDataFrame([], schemas.FIXTURE_ROWS))._jdf.queryExecution().analyzed().toString()
    assert plan.lower().count("rlike") == 3  # the date and the goals of both sides


def test_odd_dates_and_goals(spark):
    """Texts made up for the test."""
    dates = {"2020-02-29": "2020-02-29", "2019-02-29": None, "2020-01-01\n": None, " 2020-01-01": None, "2020-1-1": None, "": None, None: None}
    goals = {"3": 3, "-2.7": -2, "+1.0": 1, " 3": None, "3\n": None, "1.": None, "99999999999": None, "": None, None: 0}
    for parse, expected in ((lambda c: parsed_date(c).cast("string"), dates), (parsed_goals, goals)):
        df = spark.createDataFrame([(v,) for v in expected], "v string")
        assert {r[0]: r[1] for r in df.select("v", parse(F.col("v"))).collect()} == expected

"""Paths that only large data takes, forced on small inputs: hot copy groups, unbroadcast joins."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, spark_rows
from touchline.operators import analyses as A
from touchline.operators.cleaning import clean_fixture_rows, clean_squad_rows
from touchline.operators.keys import number_copies, with_row_id, with_row_id_of_stored
from touchline.operators.model import build_model
from touchline.sources import tables as src


def _check_numbering(rows, numbered):
    got = Counter()
    seen = {}
    for *values, no in numbered:
        got[tuple(values)] += 1
        seen.setdefault(tuple(values), []).append(no)
    assert got == Counter(rows)
    for key, nos in seen.items():
        assert sorted(nos) == list(range(1, len(nos) + 1)), key


def test_hot_copy_group_is_split_and_complete(spark):
    # One group of copies holds most rows; with chunks of 7 it is cut into many chunks.
    rows = [("hot", None)] * 500 + [("a", 1), ("a", 1), ("b", None), (None, 2)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(3)
    numbered = [tuple(r) for r in number_copies(df, "no", chunk_rows=7).collect()]
    _check_numbering(rows, numbered)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["x", "y", None]), st.integers(0, 3)), min_size=0, max_size=60),
       st.integers(1, 5))
def test_numbering_and_ids_property(spark, rows, chunk):
    df = spark.createDataFrame(rows, "k string, v int")
    numbered = [tuple(r) for r in number_copies(df, "no", chunk_rows=chunk).collect()]
    _check_numbering(rows, numbered)
    ids = [r.rid for r in with_row_id(df, "rid", chunk_rows=chunk).collect()]
    assert len(ids) == len(set(ids)) == len(rows)


def test_ids_of_stored_rows_are_the_same(spark):
    rows = [("a", 1)] * 3 + [("b", None)] * 2 + [("c", 2), (None, 2), (None, None)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(3)
    expected = spark_rows(with_row_id(df, "rid"))
    assert_same_rows(spark_rows(with_row_id_of_stored(df, "rid")), expected)
    assert_same_rows(spark_rows(with_row_id_of_stored(df, "rid", max_repeated=1)), expected)


def test_rows_without_copies_get_ids_where_they_are(spark):
    df = spark.range(100).select(F.col("id").cast("string").alias("k"))
    plan = with_row_id_of_stored(df, "rid")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_ids_do_not_depend_on_partitioning(spark, small_dir):
    squads = src.squad_rows(spark, small_dir)
    a = with_row_id(clean_squad_rows(squads), "id")
    b = with_row_id(clean_squad_rows(squads.repartition(7, "Player")), "id")
    assert_same_rows(spark_rows(a), spark_rows(b))


def test_results_equal_without_broadcasts(spark, small_dir):
    squads, fixtures = src.squad_rows(spark, small_dir), src.fixture_rows(spark, small_dir)
    model = build_model(clean_squad_rows(squads), clean_fixture_rows(fixtures))
    expected = {n: spark_rows(getattr(A, n)(model)) for n in ("standings", "top_scorers", "top_scorer_per_team")}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        unbroadcast = build_model(clean_squad_rows(squads), clean_fixture_rows(fixtures))
        for n, rows in expected.items():
            assert spark_rows(getattr(A, n)(unbroadcast)) == rows, n
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_standings_plan_prunes_and_aggregates_partially(spark, small_dir):
    from touchline.plans.model_jobs import stored_model

    df = A.standings(stored_model(spark, small_dir))
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "partial_count" in plan
    blocks = plan.split("\n\n")
    scans = [b for b in blocks if "Scan parquet" in b and "resultatmatch" in b]
    assert scans and all("ReadSchema: struct<idequipe:bigint,resultat:string>" in b for b in scans)

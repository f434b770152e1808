"""Streams and comparisons read their rows no more often than the result needs."""

from __future__ import annotations

from touchline.plans import report_jobs


def _must_not_run(*_args, **_kwargs):
    raise AssertionError("rows are copied first")


def test_stored_tables_are_compared_in_one_pass(spark, small_dir):
    result = report_jobs.model_roundtrip(spark, small_dir)
    assert "replicaterows" not in result._jdf.queryExecution().optimizedPlan().toString().lower()
    assert all(r.same for r in result.collect())

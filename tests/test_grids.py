"""Results grids, league positions and downloads against plain recounts."""

from __future__ import annotations

import os
import re
import tempfile
from collections import defaultdict

import pytest

from tests import html_oracle as O
from touchline.operators import analyses as A
from touchline.plans import model_jobs, report_jobs
from touchline.sources import tables as src
from touchline.sources.sinks import export_csv_files


@pytest.fixture(params=["small", "odd"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def _newest_pages(spark, data_dir):
    newest = {}
    for g in src.results_grids(spark, data_dir).collect():
        if g.http_status == 200 and g.html is not None:
            key, age = (g.competition, g.season), (g.fetched_at is not None, g.fetched_at, g.grid_id)
            if key not in newest or age > newest[key][0]:
                newest[key] = (age, g.html)
    return {key: O.read_page(page) for key, (_, page) in newest.items()}


def test_downloads_hold_every_analysis_in_order(spark, small_dir):
    records = report_jobs.analysis_downloads(spark, small_dir).collect()
    files = defaultdict(dict)
    for r in records:
        files[r.analysis, r.choice][r.record_no] = r.record
    assert len(files) == 20 and all(sorted(f) == list(range(len(f))) for f in files.values())
    standings = A.standings(model_jobs.stored_model(spark, small_dir)).collect()
    got = files["standings", "All Teams"]
    assert [got[i] for i in range(1, len(got))] == [",".join(map(str, r)) for r in standings]


def test_csv_files_are_complete_and_ordered(spark):
    # Made-up rows over many partitions, with a comma, a quote, an empty text and a null.
    rows = [(i, ['a,b', 'say "x"', "", None][i % 4], i / 4) for i in range(100)]
    df = spark.createDataFrame(rows, "n int, t string, d double").repartition(7).orderBy("n")
    folder = os.path.join(tempfile.mkdtemp(prefix="downloads-"), "out")
    export_csv_files({("made up", "all"): df, ("made up", "none"): df.filter("n < 0")}, folder)
    lines = {}
    for path, _, names in os.walk(os.path.join(folder, "files")):
        parts = [n for n in names if n.startswith("part-")]
        if parts:
            assert len(parts) == 1
            with open(os.path.join(path, parts[0]), encoding="utf-8") as f:
                lines[path.rsplit("=", 1)[1]] = f.read().split("\n")[:-1]
    text = ['"a,b"', '"say ""x"""', '""', ""]
    assert lines == {"all": ["n,t,d"] + [f"{i},{text[i % 4]},{i / 4}" for i in range(100)], "none": ["n,t,d"]}

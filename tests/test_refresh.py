"""Refreshed staging rows and the fetch backlog against full extractions and plain recounts."""

from __future__ import annotations

import os

import pytest
from touchline import schemas
from touchline.plans import refresh
from touchline.session import new_scratch_dir
from touchline.sources import tables as src


@pytest.fixture(params=["small", "odd"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_no_pages_give_no_rows(spark, small_dir):
    store, out = new_scratch_dir(spark, "test-store"), new_scratch_dir(spark, "test-out")
    none = spark.createDataFrame([], schemas.SITE_PAGES)
    assert refresh.refresh_staging_rows(none, src.league_seasons(spark, small_dir), store, out).count() == 0
    assert not os.path.exists(f"{out}/squad_rows")

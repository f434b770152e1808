"""Page extraction compared with an independent parser, on stored pages and on made-up edge cases."""

from __future__ import annotations

import os
from datetime import datetime

import duckdb
import pytest

from tests import html_oracle as O
from touchline import schemas
from touchline.operators import fetches


def _usable_pages(data_dir):
    con = duckdb.connect()
    path = os.path.join(data_dir, "site_pages.parquet")
    return con.execute(
        f"SELECT page_id, url, fetched_at, http_status, html FROM read_parquet('{path}') "
        "WHERE http_status = 200 AND html IS NOT NULL"
    ).fetchall()


@pytest.fixture(params=["small", "odd"])
def pages_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def _pages_df(spark, rows):
    return spark.createDataFrame(rows, schemas.SITE_PAGES)


# A made-up team page with the awkward parts of real ones.
EDGE_PAGE = """<html><head><script>var t = "<table><tr><th>Player</th></tr><tr><td>Ghost</td></tr></table>";</script>
<style>td { color: red }</style></head><body>
<!-- <table><tr><th>Player</th></tr><tr><td>Hidden</td></tr></table> -->
<table class="decoy"><thead><tr><th>Rank</th><th>Player of the Month</th></tr></thead>
<tbody><tr><td>1</td><td>Nominee</td></tr></tbody></table>
<table><thead><tr><th colspan="2"></th><th colspan="2">Playing Time</th><th colspan="2">Performance</th><th>Per 90 Minutes</th></tr>
<tr><th>Player</th><th>Nation</th><th>MP</th><th>Min</th><th>Gls</th><th>G+A</th><th>G+A</th></tr></thead>
<tbody><tr><th><a href="/p/1">Ana  O&#39;Ch&eacute;ra &amp; Co</a></th><td><span>es</span> ESP</td><td>3</td><td>1,084</td><td> 2 </td><td></td><td>0.5</td></tr>
<tr><th>Player</th><td>Nation</td><td>MP</td><td>Min</td><td>Gls</td><td>G+A</td><td>G+A</td></tr>
<tr><th></th><td>xx</td><td>1</td><td>1</td><td>1</td><td>1</td><td>1</td></tr>
<tr><td>Bo<td>se SWE<td>1<td>90<td>0<td>0<td>0</tr>
</tbody><tfoot><tr><th>Squad Total</th><td></td><td>4</td></tr><tr><th>Opponent TOTAL</th><td></td><td>4</td></tr></tfoot></table>
<table><caption>Next</caption><tr><th>Date</th><th>Opponent</th></tr><tr><td>TBD</td><td>TBD</td></tr></table>
<table><tr><th>Date</th><th>Comp</th><th>Venue</th><th>Result</th><th>GF</th><th>GA</th><th>Opponent</th></tr>
<tr><td>2024-08-17</td><td><a href="/c">Alpha League</a></td><td>Home</td><td>W</td><td>2</td><td>1</td><td>Cedar &amp; Sons</td></tr>
<tr><td>Date</td><td>Comp</td><td>Venue</td><td>Result</td><td>GF</td><td>GA</td><td>Opponent</td></tr>
<tr><td>2024-09-01</td><td>Alpha Cup</td><td>Neutral</td><td>W</td><td>1 (4)</td><td>1 (3)</td><td>Dune</td></tr>
<tr><td></td><td>Alpha League</td><td>Away</td><td></td><td></td><td></td><td>Elm</td></tr>
</table></body></html>"""

# A made-up league page: two texts for one href, padded texts, other seasons, no href, commented link.
EDGE_INDEX = """<html><body><a href="/en/">Home</a> <a>no link</a>
<table><tr><td><a href="/en/squads/aa/2024-2025/Alder-Stats">Alder</a></td></tr></table>
<a href="/en/squads/aa/2024-2025/Alder-Stats">
   Alder Utd </a><a href="/en/squads/bb/2024-2025/Birch-Stats">Birch</a>
<a href="/en/squads/bb/2024-2025/Birch-Stats">Birch</a><a href="/en/squads/bb/2023-2024/Birch-Stats">Birch 2023</a>
<a href="/en/squads/cc/2024-2025/"></a><!-- <a href="/en/squads/dd/2024-2025/Old-Stats">Old</a> -->
<a href='https://other.example/en/squads/ee/2024-2025/Elm-Stats'>Elm</a></body></html>"""


def test_fetch_errors_reasons(spark):
    pages = _pages_df(spark, [
        (1, "u1", datetime(2024, 1, 1), 429, "Too many requests"),
        (2, "u2", datetime(2024, 1, 1), 503, None),
        (3, "u3", datetime(2024, 1, 1), 200, None),
        (4, "u4", datetime(2024, 1, 1), 200, "  \n "),
        (5, "u5", datetime(2024, 1, 1), 200, "<p>maintenance</p><!-- <table></table> -->"),
        (6, "u6", datetime(2024, 1, 1), 200, "<TABLE><tr><td>x</td></tr></TABLE>"),
    ])
    got = {r.page_id: r.reason for r in fetches.page_fetch_errors(pages).collect()}
    assert got == {1: "status", 2: "status", 3: "empty", 4: "empty", 5: "no_table"}


# A made-up page: a layout table around a match table with a table in a cell and a date over two rows.
NESTED_PAGE = """<table id=layout><tr><td>Season <table><tr><th>Date</th><th>Comp</th><th>Venue</th><th>Opponent</th></tr>
<tr><td rowspan="2">2024-08-17</td><td>Alpha League</td><td>Home<table><tr><td>Seats</td><td>9</td></tr></table></td><td>Elm</td></tr>
<tr><td>Alpha Cup</td><td>Away</td><td>Dune</td></tr>
<tr><td>2024-08-24</td><td rowspan=0 colspan=2>Alpha League</td><td>Fir</td></tr><tr></tr><tr><td>2024-08-31</td><td>Oak</td></tr>
</table> end</td><td>side</td></tr><tr><td>last row</td></tr></table><table><tr><td>open"""

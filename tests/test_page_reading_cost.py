"""What reading a page may compute: patterns cost most of the time, so none may run twice on the same text."""

from __future__ import annotations

from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions import html as H


def _plan(df) -> str:
    return df._jdf.queryExecution().analyzed().toString()


def test_a_row_is_split_into_cells_once(spark):
    pages = spark.createDataFrame([], schemas.SITE_PAGES)
    assert _plan(pages.select(H.row_values(F.array("html")).alias("v"))).count("(?i)<t[dh]") == 1


def test_cells_closed_and_spanned_in_any_way(spark):
    # Markup made up for the test.
    row = ('<td>1</td><td> 2 </TD ><th scope="row">A &amp; <b>B</b></th><td title="</td>">3</td><td>4'
           '<td COLSPAN=2>5</td><td> 6 </td><td></td><td><span>s</span></td>')
    got = spark.createDataFrame([(row,)], "r string").select(H.row_values(F.array("r"))[0].alias("v")).first().v
    assert got == ["1", "2", "A & B", "3", "4", "5", "5", "6", None, "s"]


def test_a_page_of_white_space_is_blank(spark):
    texts = ["", " \n  \x1c", " a ", "​"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(H.is_blank(F.col("t")).alias("b")).collect()
    assert [r.b for r in got] == [True, True, False, False]

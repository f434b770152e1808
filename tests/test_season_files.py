"""CSV files per league season: complete rows, and only columns that hold a value.

The pages of the second test are made up.
"""

from __future__ import annotations

import csv
import os
from datetime import datetime

from touchline import schemas
from touchline.plans.season_files import write_season_files


def _read_files(folder: str) -> dict[tuple[int, str], list[dict]]:
    """Rows of every file; an empty field is None."""
    files = {}
    for path, _, names in os.walk(folder):
        parts = [n for n in names if n.startswith("part-")]
        if parts:
            assert len(parts) == 1
            season, kind = (p.split("=")[1] for p in path.split(os.sep)[-2:])
            with open(os.path.join(path, parts[0]), encoding="utf-8", newline="") as f:
                files[int(season), kind] = [{k: v or None for k, v in row.items()} for row in csv.DictReader(f)]
    return files


def _page(matches: str) -> str:
    players = "<table><tr><th></th><th></th><th></th></tr><tr><th>Player</th><th>Nation</th><th>Age</th></tr><tr><td>A, B</td><td></td><td>20</td></tr></table>"
    head = "".join(f"<th>{c}</th>" for c in ("Date", "Comp", "Venue", "Result", "Opponent", "xG", "Poss"))
    return f"<html>{players}<table><tr>{head}</tr>{matches}</table></html>"


def test_a_column_filled_by_cup_matches_stays(spark, tmp_path):
    row = lambda *cells: "<tr>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr>"
    league, cup = row("2024-01-01", "Top League", "Home", "W", "Y", "", ""), row("2024-02-01", "Cup", "Home", "W", "Y", "1.5", "")
    undated = row("", "Cup", "Home", "", "", "", "60")
    url = "http://made.up/2023-2024/squads/{}/x"
    links = "".join(f'<a href="{url.format(k)}">Team {k}</a>' for k in (1, 2))
    pages = [(1, "http://made.up/i", links), (2, url.format(1), _page(league + cup + undated)), (3, url.format(2), _page(row("2024-03-01", "Cup", "Away", "L", "Z", "", "70")))]
    spark_pages = spark.createDataFrame([(i, u, datetime(2024, 5, 1), 200, h) for i, u, h in pages], schemas.SITE_PAGES)
    seasons = spark.createDataFrame([(7, "Top League", "X", 1, "2023-2024", "http://made.up/i")], schemas.LEAGUE_SEASONS)
    report = {(r.file, r.column_name): (r.filled, r.rows) for r in write_season_files(spark_pages, seasons, str(tmp_path / "files")).collect()}
    always = ("Team", "League", "Season", "ScrapedAt")
    assert report == {("matches", c): (1, 1) for c in ("Date", "Comp", "Venue", "Result", "Opponent", *always)} | {
        ("matches", "xG"): (0, 1)} | {("players", c): (2, 2) for c in ("Player", "Age", *always)}
    files = _read_files(str(tmp_path / "files"))
    assert files[7, "matches"][0]["xG"] is None and {r["Player"] for r in files[7, "players"]} == {"A, B"}

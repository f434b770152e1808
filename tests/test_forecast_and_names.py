"""Closest team names against a comparison of all names; forecasts against their laws.

Clubs, results and names in the small cases are made up.
"""

from __future__ import annotations

import math
import os
from collections import defaultdict
from datetime import datetime

import pytest

from tests.conftest import assert_same_rows, spark_rows
from touchline import schemas
from touchline.operators.forecast import match_forecast
from touchline.operators.names import closest_team_names

LISTINGS = "League string, Season string, Team string, Opponent string"


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _closest(listings):
    teams, met = defaultdict(set), defaultdict(set)
    for league, season, team, opponent in listings:
        teams[league, season].add(team)
        met[league, season, opponent].add(team)
    out = []
    for (league, season, name), known in met.items():
        if name in teams[league, season]:
            continue
        scores = [(-(1 - _edits(name.lower(), t.lower()) / max(len(name), len(t))), t) for t in teams[league, season] - known]
        score, closest = min(scores, default=(None, None))
        out.append((league, season, name, closest, None if score is None else -score))
    return out


def test_names_without_common_letters_ties_and_nobody_left(spark):
    listings = [
        ("L", "1", "Abc", "Xyz"), ("L", "1", "Def", "Abc"), ("L", "1", "Dég", "Def"),  # nothing in common
        ("L", "1", "Abc", "DEX"), ("L", "1", "Abc", "DEX"),  # a tie, and a repeated row
        ("L", "1", "Abc", ""), ("L", "1", "Abc", "q b"),
        ("M", "1", "Solo", "Sola"),  # its only team has met the name
    ]
    rows = spark_rows(closest_team_names(spark.createDataFrame(listings, LISTINGS)))
    assert_same_rows(rows, _closest(listings))
    assert ("M", "1", "Sola", None, None) in rows
    assert closest_team_names(spark.createDataFrame([], LISTINGS)).count() == 0


def _fixtures(spark, matches):
    """Staging rows of home listings (date, team, opponent, result) of one made-up league."""
    empty = dict.fromkeys(schemas.FIXTURE_ROWS.fieldNames())
    rows = [empty | {"Date": d, "Comp": "L", "League": "L", "Season": "1", "Venue": "Home", "Team": t, "Opponent": o,
                     "Result": r, "ScrapedAt": datetime(2024, 1, 1)} for d, t, o, r in matches]
    return spark.createDataFrame([tuple(r.values()) for r in rows], schemas.FIXTURE_ROWS)


def test_stronger_teams_get_better_chances(spark):
    played = [("2023-09-01", "Strong", "Weak", "W"), ("2023-09-02", "Weak", "Strong", "L"), ("2023-09-03", "Other", "Weak", "D")] * 20
    coming = [("2024-01-01", "Strong", "Weak", None), ("2024-01-02", "Weak", "Strong", "W"), ("2024-01-03", "New", "Newer", None)]
    unreadable = [("soon", "Strong", "Weak", None)]
    rows = {r.Team: r for r in match_forecast(_fixtures(spark, played + coming + coming + unreadable), "2024-01-01").collect()}
    assert len(rows) == 3
    assert rows["Strong"].p_win > rows["New"].p_win > rows["Weak"].p_win
    for r in rows.values():
        assert min(r.p_win, r.p_draw, r.p_loss) > 0 and abs(r.p_win + r.p_draw + r.p_loss - 1) < 1e-9


def test_without_earlier_matches_all_outcomes_are_equally_likely(spark):
    (row,) = match_forecast(_fixtures(spark, [("2024-01-01", "A", "B", "W")]), "2024-01-01").collect()
    assert all(abs(p - 1 / 3) < 1e-6 for p in row[-3:])

"""A small hand-made league whose every analysis result is worked out by hand.

All names and numbers are made up for the test.  The player rows include a
decimal age, a range age, a repeated header row, a row without a player, junk and
fractional card counts; the match rows include a mirrored listing, a null score, an
unplayed match and an away-only listing.
"""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest

from tests.conftest import spark_rows
from touchline import schemas
from touchline.operators import analyses as A
from touchline.operators import audits
from touchline.operators.model import LeagueModel
from touchline.plans.load import LoadValidationError, load_league_model

LEAGUE, SEASON = "Test League", "2024-2025"
AT = datetime(2025, 1, 1, 12, 0, 0)

# Player, Nation, Pos, Age, Gls, Ast, MP, CrdY, CrdR, Team
PLAYERS = [
    ("Ana", "es ESP", "FW,MF", "24", "3", "1", "2", "1", "0", "Alder"),
    ("Bo", "se SWE", "FW", "27.0", "3", "0", "2", None, None, "Alder"),
    ("Cy", None, "GK", "31", "0", "0", "2", "x", "1", "Alder"),
    ("Di", "ng NGA", "FW", "22", "2", "2", "2", "2.9", "0", "O'Birch"),
    ("Ed", "kr KOR", "DF", "19", "0", "1", "1", "0", "0", "O'Birch"),
    ("Flo", "ie IRL", "MF", "25-123", "1", "0", "1", "0", "0", "Cedar"),
    ("Player", "Nation", "Pos", "Age", "Gls", "Ast", "MP", "CrdY", "CrdR", "Cedar"),
    (None, "fr FRA", "DF", "20", "0", "0", "0", "0", "0", "Cedar"),
]

# Date, Time, Venue, Result, GF, GA, Opponent, Team
MATCHES = [
    ("2024-08-17", "15:00", "Home", "W", "4", "1", "O'Birch", "Alder"),
    ("2024-08-17", "15:00", "Away", "L", "1", "4", "Alder", "O'Birch"),
    ("2024-08-24", "12:30", "Home", "D", "1.0", "1.0", "Cedar", "O'Birch"),
    ("2024-08-31", None, "Home", "L", None, "2", "Alder", "Cedar"),
    ("2024-09-14", "15:00", "Home", None, None, None, "Cedar", "Alder"),
    ("2024-09-21", "15:00", "Away", "W", "2", "0", "Dune", "Cedar"),
]


def _squads(spark, rows=PLAYERS):
    out = []
    for p, n, pos, age, gls, ast, mp, y, r, team in rows:
        cells = {"Player": p, "Nation": n, "Pos": pos, "Age": age, "Performance_Gls": gls, "Performance_Ast": ast,
                 "Playing_Time_MP": mp, "Performance_CrdY": y, "Performance_CrdR": r}
        out.append(tuple(cells.get(c) for c in schemas.SQUAD_COLUMNS) + (team, LEAGUE, SEASON, AT))
    return spark.createDataFrame(out, schemas.SQUAD_ROWS)


def _fixtures(spark, rows=MATCHES):
    out = []
    for d, t, venue, res, gf, ga, opp, team in rows:
        cells = {"Date": d, "Time": t, "Comp": LEAGUE, "Round": "Week", "Venue": venue, "Result": res,
                 "GF": gf, "GA": ga, "Opponent": opp}
        out.append(tuple(cells.get(c) for c in schemas.FIXTURE_COLUMNS) + (team, LEAGUE, SEASON, AT))
    return spark.createDataFrame(out, schemas.FIXTURE_ROWS)


@pytest.fixture(scope="module")
def model(spark):
    d = tempfile.mkdtemp(prefix="worked-example-")
    load_league_model(spark, _squads(spark), _fixtures(spark), d).collect()
    return LeagueModel.read(spark, d)


def _names(rows, *idx):
    return [tuple(r[i] for i in idx) for r in rows]


def test_table_counts(model):
    got = dict(spark_rows(audits.table_counts(model)))
    assert got == {"equipe": 4, "joueur": 5, "resultatmatch": 6, "match": 3, "statistiquejoueur": 5}


def test_team_list(model):
    assert [r[0] for r in spark_rows(A.team_list(model))] == ["Alder", "Cedar", "Dune", "O'Birch"]


def test_player_rankings(model):
    assert _names(spark_rows(A.top_scorers(model)), 0, 4) == [("Ana", 3), ("Bo", 3), ("Di", 2), ("Cy", 0), ("Ed", 0)]
    assert _names(spark_rows(A.most_decisive(model)), 0, 4) == [("Ana", 4), ("Di", 4), ("Bo", 3), ("Ed", 1), ("Cy", 0)]
    assert _names(spark_rows(A.most_disciplined(model)), 0, 4, 5, 6) == [
        ("Bo", 0, 0, 0), ("Ed", 0, 0, 0), ("Ana", 1, 1, 0), ("Cy", 1, 0, 1), ("Di", 2, 2, 0)]


def test_nationality_breakdown(model):
    assert spark_rows(A.nationality_breakdown(model)) == [
        ("Alder", None, 1), ("Alder", "es ESP", 1), ("Alder", "se SWE", 1),
        ("O'Birch", "kr KOR", 1), ("O'Birch", "ng NGA", 1)]


def test_team_analyses(model):
    assert spark_rows(A.team_goals(model)) == [("Alder", 6), ("O'Birch", 2), ("Cedar", 1)]
    assert spark_rows(A.team_goal_averages(model)) == [("Alder", 3.0, 0.5), ("O'Birch", 1.0, 2.5), ("Cedar", 0.5, 1.5)]
    assert spark_rows(A.standings(model)) == [("Alder", 2, 0, 0, 6), ("Cedar", 0, 1, 1, 1), ("O'Birch", 0, 1, 1, 1)]
    assert spark_rows(A.best_defences(model)) == [("Alder", 1), ("Cedar", 3), ("O'Birch", 5)]
    assert spark_rows(A.matches_played(model)) == [("Alder", 2), ("Cedar", 2), ("O'Birch", 2)]


def test_home_away_standings(model):
    assert spark_rows(A.home_away_standings(model)) == [
        ("Alder", "home", 1, 0, 0, 3, 4, 1), ("Alder", "away", 1, 0, 0, 3, 2, 0),
        ("Cedar", "home", 0, 0, 1, 0, 0, 2), ("Cedar", "away", 0, 1, 0, 1, 1, 1),
        ("O'Birch", "home", 0, 1, 0, 1, 1, 1), ("O'Birch", "away", 0, 0, 1, 0, 1, 4)]


def test_top_scorer_per_team(spark, model):
    assert spark_rows(A.top_scorer_per_team(model)) == [("Alder", "Ana", 3), ("Alder", "Bo", 3), ("O'Birch", "Di", 2)]
    assert spark_rows(A.top_scorer_per_team(model, "O'Birch")) == [("O'Birch", "Di", 2)]
    d = tempfile.mkdtemp(prefix="worked-example-placeholder-")
    load_league_model(spark, _squads(spark), _fixtures(spark), d, placeholder_stats=True).collect()
    rows = spark_rows(A.top_scorer_per_team(LeagueModel.read(spark, d)))
    assert sorted(rows) == sorted([("Alder", n, 0) for n in ("Ana", "Bo", "Cy")] + [("O'Birch", n, 0) for n in ("Di", "Ed")])


def test_unknown_team_filter_gives_nothing(model):
    assert spark_rows(A.standings(model, "alder")) == []
    assert spark_rows(A.standings(model, "O'Birch")) == [("O'Birch", 0, 1, 1, 1)]


@pytest.mark.parametrize("change", ["bad_date", "bad_goals", "bad_result", "unknown_team"])
def test_strict_load_fails_and_writes_nothing(spark, change):
    players, matches = list(PLAYERS), list(MATCHES)
    if change == "bad_date":
        matches[0] = ("soon",) + matches[0][1:]
    elif change == "bad_goals":
        matches[0] = matches[0][:4] + ("1 (4)",) + matches[0][5:]
    elif change == "bad_result":
        matches[0] = matches[0][:3] + ("X",) + matches[0][4:]
    else:
        players.append(("Gus", "de GER", "FW", "30", "1", "0", "1", "0", "0", "Nowhere"))
    d = tempfile.mkdtemp(prefix="worked-example-bad-")
    with pytest.raises(LoadValidationError, match=change):
        load_league_model(spark, _squads(spark, players), _fixtures(spark, matches), d)
    assert os.listdir(d) == []

"""Laws that tie the analyses to each other, checked on the small and odd table sets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from touchline.operators import analyses as A
from touchline.operators import audits
from touchline.plans.model_jobs import stored_model


@pytest.fixture(params=["small", "odd"])
def model(request, spark, small_dir, odd_dir):
    return stored_model(spark, small_dir if request.param == "small" else odd_dir)


def test_record_adds_up_to_matches_played(model):
    record = {r.nomequipe: r.victoires + r.nuls + r.defaites for r in A.standings(model).collect()}
    played = {r.nomequipe: r.total_matchs for r in A.matches_played(model).collect()}
    assert record == played


def test_goals_and_outcomes_balance(model):
    scored = sum(r.buts_marques for r in A.team_goals(model).collect())
    conceded = sum(r.buts_concedes for r in A.best_defences(model).collect())
    assert scored == conceded
    table = A.standings(model).agg(F.sum("victoires").alias("w"), F.sum("defaites").alias("l")).collect()[0]
    assert table.w == table.l


def test_model_laws_hold(model):
    assert all(r.ok for r in audits.model_invariants(model).collect())


def test_one_team_equals_filtered_league(model):
    team = A.standings(model).first().nomequipe
    assert A.standings(model, team).collect() == [r for r in A.standings(model).collect() if r.nomequipe == team]

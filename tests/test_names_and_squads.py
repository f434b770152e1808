"""Clubs under several names, squad spells and prepared rankings against plain recounts.

Links and names of the chain test are made up.
"""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import product

import pytest
from touchline.operators import analyses as A
from touchline.operators.clubs import connected_names
from touchline.plans import analysis_jobs, report_jobs
from touchline.plans.model_jobs import match_model, stored_model


def _groups(links: list[tuple[str, str]]) -> dict[str, str]:
    label = {n: n for pair in links for n in pair}
    for _ in label:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_chains_of_names_end_at_the_smallest(spark):
    links = [(f"n{i:03}", f"n{i + 1:03}") for i in range(60)] + [("x", "x"), ("z", "y"), ("y", "w")]
    rows = connected_names(spark.createDataFrame(links, "a string, b string")).collect()
    assert {r.name: r.club for r in rows} == _groups(links) and len(rows) == 65
    assert connected_names(spark.createDataFrame([], "a string, b string")).count() == 0


def test_prepared_rankings_equal_single_ones(spark, small_dir):
    model = stored_model(spark, small_dir)
    found = defaultdict(list)
    for r in sorted(analysis_jobs.rankings_every_choice(spark, small_dir).collect(), key=lambda r: r.rang):
        found[r.analysis, r.choice].append(tuple(r)[2:])
    teams = {r.nomequipe for r in A.player_lines(model).select("nomequipe").distinct().collect()}
    assert set(found) == {(a, c) for a in ("top_scorers", "most_decisive", "most_disciplined") for c in (*teams, A.ALL_TEAMS)}
    for analysis in ("top_scorers", "most_decisive", "most_disciplined"):
        for choice in (None, *sorted(teams)[:2]):
            rows = [(i + 1, *r, *[None] * (7 - len(r))) for i, r in enumerate(map(tuple, getattr(A, analysis)(model, choice).collect()))]
            assert found[analysis, choice or A.ALL_TEAMS] == rows


def test_totals_count_a_match_once(spark, odd_dir):
    model = match_model(spark, odd_dir)
    teams = {r.idequipe: r.nomequipe for r in model.equipe.collect()}
    leagues = {r.idcompetition: r.nomcompetition for r in model.competition.collect()}
    years = {r.id_saison: r.annee for r in model.saison.collect()}
    expected = defaultdict(int)
    for m in model.match.collect():
        names = {teams[m.idteamhome], teams[m.idteam__away], None}
        for league, year, name in product((leagues[m.id_competition], None), (years[m.id_saison], None), names):
            expected[league, year, name] += 1
    rows = report_jobs.match_totals(spark, odd_dir).collect()
    assert {(r.nomcompetition, r.annee, r.nomequipe): r.matchs for r in rows} == expected and len(rows) == len(expected)

"""Each job's result equals its DuckDB statement over the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duckdb_rows, spark_rows
from touchline.plans import analysis_jobs as aj
from touchline.plans import duckdb_sql as sql
from touchline.plans import model_jobs as mj

# name: (job, statement, compare in order)
CASES = {
    "clean_squad_rows": (mj.clean_squad_rows, sql.CLEAN_SQUAD_ROWS_SQL, False),
    "clean_fixture_rows": (mj.clean_fixture_rows, sql.CLEAN_FIXTURE_ROWS_SQL, False),
    "load_league_model": (mj.load_league_model, sql.LOAD_LEAGUE_MODEL_SQL, False),
    "table_counts": (mj.table_counts, sql.TABLE_COUNTS_SQL, False),
    "model_invariants": (mj.model_invariants, sql.MODEL_INVARIANTS_SQL, False),
    "load_failures": (mj.load_failures, sql.LOAD_FAILURES_SQL, False),
    "orphan_team_players": (mj.orphan_team_players, sql.ORPHAN_TEAM_PLAYERS_SQL, False),
    "null_profile": (mj.null_profile, sql.NULL_PROFILE_SQL, False),
    "latest_team_fetches": (mj.latest_team_fetches, sql.LATEST_TEAM_FETCHES_SQL, False),
    "team_list": (aj.team_list, sql.TEAM_LIST_SQL, True),
    "top_scorers": (aj.top_scorers, sql.TOP_SCORERS_SQL, True),
    "most_decisive": (aj.most_decisive, sql.MOST_DECISIVE_SQL, True),
    "most_disciplined": (aj.most_disciplined, sql.MOST_DISCIPLINED_SQL, True),
    "nationality_breakdown": (aj.nationality_breakdown, sql.NATIONALITY_BREAKDOWN_SQL, True),
    "team_goals": (aj.team_goals, sql.TEAM_GOALS_SQL, True),
    "team_goal_averages": (aj.team_goal_averages, sql.TEAM_GOAL_AVERAGES_SQL, True),
    "standings": (aj.standings, sql.STANDINGS_SQL, True),
    "best_defences": (aj.best_defences, sql.BEST_DEFENCES_SQL, True),
    "top_scorer_per_team": (aj.top_scorer_per_team, sql.TOP_SCORER_PER_TEAM_SQL, True),
    "matches_played": (aj.matches_played, sql.MATCHES_PLAYED_SQL, True),
    "standings_by_league_season": (aj.standings_by_league_season, sql.STANDINGS_BY_LEAGUE_SEASON_SQL, True),
    "top_scorer_per_team_placeholder": (aj.top_scorer_per_team_placeholder, sql.TOP_SCORER_PER_TEAM_PLACEHOLDER_SQL, True),
    "top_scorers_one_team": (aj.top_scorers_one_team, sql.TOP_SCORERS_ONE_TEAM_SQL, True),
    "most_decisive_one_team": (aj.most_decisive_one_team, sql.MOST_DECISIVE_ONE_TEAM_SQL, True),
    "most_disciplined_one_team": (aj.most_disciplined_one_team, sql.MOST_DISCIPLINED_ONE_TEAM_SQL, True),
    "nationality_breakdown_one_team": (aj.nationality_breakdown_one_team, sql.NATIONALITY_BREAKDOWN_ONE_TEAM_SQL, True),
    "team_goals_one_team": (aj.team_goals_one_team, sql.TEAM_GOALS_ONE_TEAM_SQL, True),
    "team_goal_averages_one_team": (aj.team_goal_averages_one_team, sql.TEAM_GOAL_AVERAGES_ONE_TEAM_SQL, True),
    "standings_one_team": (aj.standings_one_team, sql.STANDINGS_ONE_TEAM_SQL, True),
    "best_defences_one_team": (aj.best_defences_one_team, sql.BEST_DEFENCES_ONE_TEAM_SQL, True),
    "top_scorer_per_team_one_team": (aj.top_scorer_per_team_one_team, sql.TOP_SCORER_PER_TEAM_ONE_TEAM_SQL, True),
    "matches_played_one_team": (aj.matches_played_one_team, sql.MATCHES_PLAYED_ONE_TEAM_SQL, True),
    "home_away_standings": (aj.home_away_standings, sql.HOME_AWAY_STANDINGS_SQL, True),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, small_dir, name):
    job, statement, ordered = CASES[name]
    assert_same_rows(spark_rows(job(spark, small_dir)), duckdb_rows(small_dir, statement), ordered)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd_dir, name):
    job, statement, ordered = CASES[name]
    assert_same_rows(spark_rows(job(spark, odd_dir)), duckdb_rows(odd_dir, statement), ordered)

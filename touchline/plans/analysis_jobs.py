"""The dashboard analyses as jobs over the stored model.

Every analysis exists for the whole league and for one chosen team name.  The
one-team jobs take ``team``; their default is the club the dashboard opens on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import analyses as A
from touchline.plans.model_jobs import stored_model

# The team the dashboard selects when it opens.
DEFAULT_TEAM = "Club Aurenna United"


def team_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct team names, the choices of the team filter."""
    return A.team_list(stored_model(spark, data_dir))


def top_scorers(spark: SparkSession, data_dir: str, team: str | None = None) -> DataFrame:
    """The ten players with the most goals."""
    return A.top_scorers(stored_model(spark, data_dir), team)


def most_decisive(spark: SparkSession, data_dir: str, team: str | None = None) -> DataFrame:
    """The ten players with the most goals plus assists."""
    return A.most_decisive(stored_model(spark, data_dir), team)


def most_disciplined(spark: SparkSession, data_dir: str, team: str | None = None) -> DataFrame:
    """The ten players with the fewest cards."""
    return A.most_disciplined(stored_model(spark, data_dir), team)


def nationality_breakdown(spark: SparkSession, data_dir: str, team: str | None = None) -> DataFrame:
    """Player rows per team name and nationality."""
    return A.nationality_breakdown(stored_model(spark, data_dir), team)


def team_goals(spark: SparkSession, data_dir: str, team: str | None = None) -> DataFrame:
    """Goals scored per team name."""
    return A.team_goals(stored_model(spark, data_dir), team)


def team_goal_averages(spark: SparkSession, data_dir: str, team: str | None = None) -> DataFrame:
    """Mean goals scored and conceded per match, per team name."""
    return A.team_goal_averages(stored_model(spark, data_dir), team)


def standings(spark: SparkSession, data_dir: str, team: str | None = None) -> DataFrame:
    """Wins, draws, losses and points per team name."""
    return A.standings(stored_model(spark, data_dir), team)


def best_defences(spark: SparkSession, data_dir: str, team: str | None = None) -> DataFrame:
    """Goals conceded per team name, fewest first."""
    return A.best_defences(stored_model(spark, data_dir), team)


def top_scorer_per_team(spark: SparkSession, data_dir: str, team: str | None = None) -> DataFrame:
    """Top scorer or scorers of every team season, ties kept."""
    return A.top_scorer_per_team(stored_model(spark, data_dir), team)


def matches_played(spark: SparkSession, data_dir: str, team: str | None = None) -> DataFrame:
    """Distinct matches per team name."""
    return A.matches_played(stored_model(spark, data_dir), team)


def standings_by_league_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """League table of every competition and season."""
    return A.standings_by_league_season(stored_model(spark, data_dir))


def top_scorer_per_team_placeholder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top scorers per team season over a model loaded with the original placeholder statistics."""
    return A.top_scorer_per_team(stored_model(spark, data_dir, placeholder_stats=True))


def top_scorers_one_team(spark: SparkSession, data_dir: str, team: str = DEFAULT_TEAM) -> DataFrame:
    return top_scorers(spark, data_dir, team)


def most_decisive_one_team(spark: SparkSession, data_dir: str, team: str = DEFAULT_TEAM) -> DataFrame:
    return most_decisive(spark, data_dir, team)


def most_disciplined_one_team(spark: SparkSession, data_dir: str, team: str = DEFAULT_TEAM) -> DataFrame:
    return most_disciplined(spark, data_dir, team)


def nationality_breakdown_one_team(spark: SparkSession, data_dir: str, team: str = DEFAULT_TEAM) -> DataFrame:
    return nationality_breakdown(spark, data_dir, team)


def team_goals_one_team(spark: SparkSession, data_dir: str, team: str = DEFAULT_TEAM) -> DataFrame:
    return team_goals(spark, data_dir, team)


def team_goal_averages_one_team(spark: SparkSession, data_dir: str, team: str = DEFAULT_TEAM) -> DataFrame:
    return team_goal_averages(spark, data_dir, team)


def standings_one_team(spark: SparkSession, data_dir: str, team: str = DEFAULT_TEAM) -> DataFrame:
    return standings(spark, data_dir, team)


def best_defences_one_team(spark: SparkSession, data_dir: str, team: str = DEFAULT_TEAM) -> DataFrame:
    return best_defences(spark, data_dir, team)


def top_scorer_per_team_one_team(spark: SparkSession, data_dir: str, team: str = DEFAULT_TEAM) -> DataFrame:
    return top_scorer_per_team(spark, data_dir, team)


def matches_played_one_team(spark: SparkSession, data_dir: str, team: str = DEFAULT_TEAM) -> DataFrame:
    return matches_played(spark, data_dir, team)


def home_away_standings(spark: SparkSession, data_dir: str, team: str | None = None) -> DataFrame:
    """Standings per team name split into home and away results."""
    return A.home_away_standings(stored_model(spark, data_dir), team)


def rankings_every_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three top-ten player rankings of all teams and of every single team."""
    return A.rankings_every_choice(stored_model(spark, data_dir))

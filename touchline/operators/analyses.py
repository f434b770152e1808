"""The league analyses: rankings of players and teams over a league model.

Every analysis takes a :class:`LeagueModel` and an optional team name.  The team
filter compares the name exactly (case, accents, apostrophes and spaces count) and
is applied to the team table before any join, grouping, ranking or limit, so the
other tables are only read for that team.

Grouping grain follows the model: player rankings group by player id (namesakes
stay apart); team totals group by team name (one name's seasons merge); the top
scorer per team compares players within one team id (one answer per season).
Orderings end with tie-breakers on the remaining output columns, so every result,
and every top-k cut, is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.model import LeagueModel

PLAYER_COLUMNS = ["nomjoueur", "position", "nationalite", "nomequipe"]
TOP_K = 10
POINTS_PER_WIN = 3
POINTS_PER_DRAW = 1
WIN, DRAW, LOSS = "Victoire", "Nul", "Défaite"


def _teams(model: LeagueModel, team: str | None) -> DataFrame:
    equipe = model.equipe
    if team is not None:
        equipe = equipe.filter(F.col("nomequipe") == F.lit(team))
    return equipe


def _asc(name: str) -> Column:
    return F.col(name).asc_nulls_first()


def _desc(name: str) -> Column:
    return F.col(name).desc_nulls_last()


def team_results(model: LeagueModel, team: str | None = None) -> DataFrame:
    """Result rows joined to their team (inner join, so teams without results vanish)."""
    teams = _teams(model, team).select("idequipe", "nomequipe")
    return model.resultatmatch.join(teams, on="idequipe", how="inner")


def player_lines(model: LeagueModel, team: str | None = None) -> DataFrame:
    """Players joined to their statistics row and their team (inner joins)."""
    teams = (
        _teams(model, team).select(F.col("idequipe").alias("id_equipe"), "nomequipe")
    )
    return model.joueur.join(teams, on="id_equipe", how="inner").join(
        model.statistiquejoueur.drop("idstats"), on="idjoueur", how="inner"
    )


def player_totals(model: LeagueModel, team: str | None = None) -> DataFrame:
    """Per player: goals, goals plus assists (``decisive``), cards, and yellow and red ones."""
    total = lambda *columns: F.sum(sum(map(F.col, columns[1:]), F.col(columns[0]))).cast("long")
    return player_lines(model, team).groupBy("idjoueur", *PLAYER_COLUMNS).agg(
        total("buts").alias("goals"), total("buts", "passesdecisives").alias("decisive"),
        total("cartonsjaunes", "cartonsrouges").alias("cards"), total("cartonsjaunes").alias("yellow"), total("cartonsrouges").alias("red"))


def _player_ranking(model: LeagueModel, team: str | None, measures: dict[str, str],
                    order: Column, k: int) -> DataFrame:
    totals = player_totals(model, team).select(*PLAYER_COLUMNS, *[F.col(c).alias(n) for n, c in measures.items()])
    ties = [_asc(c) for c in PLAYER_COLUMNS] + [_asc(n) for n in list(measures)[1:]]
    return totals.orderBy(order, *ties).limit(k)


def top_scorers(model: LeagueModel, team: str | None = None, k: int = TOP_K) -> DataFrame:
    """The k players with the most goals (sum over their statistics rows)."""
    return _player_ranking(model, team, {"total_buts": "goals"}, _desc("total_buts"), k)


def most_decisive(model: LeagueModel, team: str | None = None, k: int = TOP_K) -> DataFrame:
    """The k players with the most goals plus assists."""
    return _player_ranking(model, team, {"total_decisif": "decisive"}, _desc("total_decisif"), k)


def most_disciplined(model: LeagueModel, team: str | None = None, k: int = TOP_K) -> DataFrame:
    """The k players with the fewest cards, yellow and red weighing the same."""
    measures = {"total_cartons": "cards", "jaunes": "yellow", "rouges": "red"}
    return _player_ranking(model, team, measures, _asc("total_cartons"), k)


ALL_TEAMS = "All Teams"


def rankings_every_choice(model: LeagueModel, k: int = TOP_K) -> DataFrame:
    """The three player rankings for the whole league and for every team name, in one plan.

    Rows (analysis, choice, rang, player columns, total, jaunes, rouges).  Each player counts
    for the choice of all teams and for that of the team.  The first ``k`` of all teams are
    among the first ``k`` of the single teams, so each ranking sorts a player once, by team, and only
    those first ones are ranked for every choice.
    """
    players = player_totals(model)
    no_cards = F.lit(None).cast("long")
    order = [_asc(c) for c in ("first", *PLAYER_COLUMNS, "jaunes", "rouges")]

    def first_of_teams(name: str, value: str, order_by: Column, yellow: Column = no_cards, red: Column = no_cards) -> DataFrame:
        entries = players.select(*PLAYER_COLUMNS, F.col(value).alias("total"), order_by.alias("first"), yellow.alias("jaunes"), red.alias("rouges"))
        place = F.row_number().over(Window.partitionBy("nomequipe").orderBy(*order))
        return entries.withColumn("rang", place).filter(F.col("rang") <= k).drop("rang").withColumn("analysis", F.lit(name))

    entries = first_of_teams("top_scorers", "goals", -F.col("goals")).unionByName(
        first_of_teams("most_decisive", "decisive", -F.col("decisive"))).unionByName(
        first_of_teams("most_disciplined", "cards", F.col("cards"), F.col("yellow"), F.col("red")))
    own = F.when(F.col("nomequipe") != ALL_TEAMS, F.col("nomequipe"))
    choices = entries.withColumn("choice", F.explode(F.array_compact(F.array(F.lit(ALL_TEAMS), own))))
    place = F.row_number().over(Window.partitionBy("analysis", "choice").orderBy(*order))
    return choices.withColumn("rang", place).filter(F.col("rang") <= k).select(
        "analysis", "choice", "rang", *PLAYER_COLUMNS, "total", "jaunes", "rouges")


def nationality_breakdown(model: LeagueModel, team: str | None = None) -> DataFrame:
    """Player rows per team name and nationality; a null nationality is its own group."""
    teams = (
        _teams(model, team).select(F.col("idequipe").alias("id_equipe"), "nomequipe")
    )
    return (
        model.joueur.join(teams, on="id_equipe", how="inner")
        .groupBy("nomequipe", "nationalite")
        .agg(F.count(F.lit(1)).alias("nombre_joueurs"))
        .orderBy(_asc("nomequipe"), _desc("nombre_joueurs"), _asc("nationalite"))
    )


def team_goals(model: LeagueModel, team: str | None = None) -> DataFrame:
    """Goals scored per team name, most first."""
    return (
        team_results(model, team).groupBy("nomequipe")
        .agg(F.sum("butsmarques").cast("long").alias("buts_marques"))
        .orderBy(_desc("buts_marques"), _asc("nomequipe"))
    )


def best_defences(model: LeagueModel, team: str | None = None) -> DataFrame:
    """Goals conceded per team name, fewest first."""
    return (
        team_results(model, team).groupBy("nomequipe")
        .agg(F.sum("butsconcedes").cast("long").alias("buts_concedes"))
        .orderBy(_asc("buts_concedes"), _asc("nomequipe"))
    )


def rounded_mean(total: Column, count: Column, digits: int = 2) -> Column:
    """total / count rounded to ``digits`` decimals, halves away from zero, exactly.

    Works on the integer sum and count, so no floating-point mean is ever rounded
    (41/40 gives 1.03).  Null when the count is 0.
    """
    scale = 10 ** digits
    num = F.abs(total).cast("long") * (2 * scale) + count
    den = count.cast("long") * 2
    q = ((num - num % den) / den).cast("long")
    return F.when(count > 0, F.signum(total) * q / scale)


def team_goal_averages(model: LeagueModel, team: str | None = None) -> DataFrame:
    """Mean goals scored and conceded per result row, per team name, to two decimals."""
    return (
        team_results(model, team).groupBy("nomequipe")
        .agg(
            F.sum("butsmarques").alias("_sf"), F.count("butsmarques").alias("_nf"),
            F.sum("butsconcedes").alias("_sa"), F.count("butsconcedes").alias("_na"),
        )
        .select(
            "nomequipe",
            rounded_mean(F.col("_sf"), F.col("_nf")).alias("moyenne_buts_marques"),
            rounded_mean(F.col("_sa"), F.col("_na")).alias("moyenne_buts_concedes"),
        )
        .orderBy(_desc("moyenne_buts_marques"), _asc("nomequipe"))
    )


def _record(resultat: Column) -> list[Column]:
    wins = F.count_if(resultat == WIN)
    draws = F.count_if(resultat == DRAW)
    losses = F.count_if(resultat == LOSS)
    return [
        wins.alias("victoires"),
        draws.alias("nuls"),
        losses.alias("defaites"),
        (wins * POINTS_PER_WIN + draws * POINTS_PER_DRAW).alias("points"),
    ]


def standings(model: LeagueModel, team: str | None = None) -> DataFrame:
    """League table per team name: wins, draws, losses and points (3 per win, 1 per draw)."""
    return (
        team_results(model, team).groupBy("nomequipe")
        .agg(*_record(F.col("resultat")))
        .orderBy(_desc("points"), _asc("nomequipe"))
    )


def standings_by_league_season(model: LeagueModel, team: str | None = None) -> DataFrame:
    """League table of every competition and season: one row per team id with results."""
    teams = (
        _teams(model, team)
        .join(model.competition, on="idcompetition", how="inner")
        .join(model.saison.withColumnRenamed("id_saison", "idsaison"), on="idsaison", how="inner")
        .select("idequipe", "nomequipe", "nomcompetition", "annee")
    )
    return (
        model.resultatmatch.join(teams, on="idequipe", how="inner")
        .groupBy("idequipe", "nomcompetition", "annee", "nomequipe")
        .agg(
            *_record(F.col("resultat")),
            F.sum("butsmarques").cast("long").alias("buts_marques"),
            F.sum("butsconcedes").cast("long").alias("buts_concedes"),
        )
        .orderBy(_asc("nomcompetition"), _asc("annee"), _desc("points"), _asc("nomequipe"))
        .drop("idequipe")
    )


def matches_played(model: LeagueModel, team: str | None = None) -> DataFrame:
    """Distinct matches per team name."""
    return (
        team_results(model, team).groupBy("nomequipe")
        .agg(F.count_distinct("idmatch").alias("total_matchs"))
        .orderBy(_desc("total_matchs"), _asc("nomequipe"))
    )


def top_scorer_per_team(model: LeagueModel, team: str | None = None) -> DataFrame:
    """Per team id, every player whose goals equal the team's best; all ties kept.

    The team maximum is a partial aggregate joined back on (team, goals), rather
    than a window over each team's players, so one very large team is never
    ranked inside a single task.
    """
    lines = player_lines(model, team).filter(F.col("buts").isNotNull())
    best = lines.groupBy("id_equipe").agg(F.max("buts").alias("buts"))
    return (
        lines.join(best, on=["id_equipe", "buts"], how="left_semi")
        .select("nomequipe", "nomjoueur", F.col("buts").alias("max_buts"))
        .orderBy(_asc("nomequipe"), _desc("max_buts"), _asc("nomjoueur"))
    )


def team_list(model: LeagueModel) -> DataFrame:
    """Distinct team names, ascending: the choices of the team filter."""
    return model.equipe.select("nomequipe").distinct().orderBy(_asc("nomequipe"))


def home_away_standings(model: LeagueModel, team: str | None = None) -> DataFrame:
    """Wins, draws, losses, points and goals per team name, split into home and away results.

    A result row is the home side's when its team is the match's home team.
    """
    sides = model.match.select(F.col("idmatch_").alias("idmatch"), "idteamhome")
    rows = team_results(model, team).join(sides, on="idmatch", how="inner").withColumn(
        "side", F.when(F.col("idequipe") == F.col("idteamhome"), F.lit("home")).otherwise(F.lit("away"))
    )
    return (
        rows.groupBy("nomequipe", "side")
        .agg(
            *_record(F.col("resultat")),
            F.sum("butsmarques").cast("long").alias("buts_marques"),
            F.sum("butsconcedes").cast("long").alias("buts_concedes"),
        )
        .orderBy(_asc("nomequipe"), F.col("side").desc())
    )

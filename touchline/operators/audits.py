"""Data-quality reports over staging rows and the stored model.

Each report is a DataFrame, so it can be stored, joined or alerted on like any
other table.  None of them fails on bad data; they exist to explain why a strict
load would fail or what cleaning dropped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.text import truncated_int
from touchline.operators.cleaning import (
    clean_fixture_rows,
    clean_squad_rows,
    fixture_reject_reason,
    fixture_row_kept,
    parsed_date,
    squad_reject_reason,
    squad_row_kept,
    typed_fixture_rows,
)
from touchline.operators.fetches import latest_fetch_rows
from touchline.operators.model import HOME_VENUE, OUTCOME_LABELS, LeagueModel, team_keys, unknown_player_teams
from touchline.schemas import TEAM_SEASON

FAILURE_COLUMNS = ["table_name", "League", "Season", "Team", "reason", "value"]


def _bad_goal_text(c: Column) -> Column:
    return c.isNotNull() & truncated_int(c).isNull()


def _fixture_checks() -> list[tuple[str, Column, Column]]:
    """(reason, whether a kept match row fails, the offending text) of every check."""
    date, gf, ga, result = F.col("Date"), F.col("GF"), F.col("GA"), F.col("Result")
    return [
        ("bad_date", parsed_date(date).isNull(), date),
        ("bad_goals", _bad_goal_text(gf) | _bad_goal_text(ga), F.when(_bad_goal_text(gf), gf).otherwise(ga)),
        ("bad_result", (F.col("Venue") == HOME_VENUE) & ~result.isin(*OUTCOME_LABELS), result),
    ]


def _any_check(checks: list[tuple[str, Column, Column]]) -> Column:
    return reduce(Column.__or__, [bad for _, bad, _ in checks])


def checked_team_keys(newest_fixtures: DataFrame) -> DataFrame:
    """The :func:`~touchline.operators.model.team_keys` of newest-fetch match rows, each with ``fails``:
    whether any of its listings would make the strict load fail."""
    rows = newest_fixtures.filter(fixture_row_kept()).select(
        "League", "Season", F.explode(F.array("Team", "Opponent")).alias("name"),
        F.coalesce(_any_check(_fixture_checks()), F.lit(False)).alias("fails"),
    )
    return rows.groupBy("League", "Season", "name").agg(F.max("fails").alias("fails"))


def load_failures(squad_rows: DataFrame, fixture_rows: DataFrame) -> DataFrame:
    """Every kept staging row that would make the strict model load fail, with the reason.

    Reasons: 'bad_date' (Date not yyyy-MM-dd), 'bad_goals' (GF or GA neither null
    nor a decimal number; the first offending text is reported), 'bad_result' (home
    row whose Result is not W, D or L) and 'unknown_team' (player row whose team
    season has no match listing).  Empty when the load would succeed.
    """
    return newest_load_failures(latest_fetch_rows(squad_rows), latest_fetch_rows(fixture_rows))


def newest_load_failures(newest_squads: DataFrame, newest_fixtures: DataFrame, teams: DataFrame | None = None) -> DataFrame:
    """:func:`load_failures` of rows that are already those of the newest fetches.

    ``teams``: the :func:`~touchline.operators.model.team_keys` of the match rows, if at hand.
    """
    fixtures = newest_fixtures.filter(fixture_row_kept())
    checks = _fixture_checks()
    reasons = F.filter(
        F.array(*[F.when(bad, F.struct(F.lit(r).alias("reason"), v.alias("value"))) for r, bad, v in checks]),
        lambda x: x.isNotNull(),
    )
    fixture_failures = (
        fixtures.filter(_any_check(checks)).select("League", "Season", "Team", F.explode(reasons).alias("f"))
        .select(F.lit("fixture_rows").alias("table_name"), "League", "Season", "Team", "f.reason", "f.value")
    )
    players = newest_squads.filter(squad_row_kept())
    known = (team_keys(typed_fixture_rows(newest_fixtures)) if teams is None else teams).withColumnRenamed("name", "Team")
    player_failures = players.join(known, on=TEAM_SEASON, how="left_anti").select(
        F.lit("squad_rows").alias("table_name"), "League", "Season", "Team",
        F.lit("unknown_team").alias("reason"), F.col("Team").alias("value"),
    )
    return fixture_failures.unionByName(player_failures)


def orphan_team_players(squad_rows: DataFrame, fixture_rows: DataFrame) -> DataFrame:
    """Team seasons of cleaned players that are no model team, with their player rows."""
    return unknown_player_teams(clean_squad_rows(squad_rows), clean_fixture_rows(fixture_rows)).select(
        "League", "Season", "Team", "players"
    )


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count of every column of every table, with the table's row count.

    One aggregate pass per table; the wide result is turned long with unpivot.
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        wide = df.agg(
            F.count(F.lit(1)).alias("__rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)],
        )
        long = wide.select(
            F.lit(name).alias("table_name"),
            F.inline(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("nulls"))
                for i, c in enumerate(cols)
            ])),
            F.col("__rows").alias("rows"),
        )
        parts.append(long)
    return reduce(DataFrame.unionByName, parts)


def latest_team_fetches(squad_rows: DataFrame, fixture_rows: DataFrame) -> DataFrame:
    """Per team season over both staging tables: newest fetch, fetch count, rows of it.

    ``fetches`` counts distinct fetch times; ``squad_rows`` and ``fixture_rows``
    count the rows of each table with the newest time (0 when none).
    """
    keys = TEAM_SEASON
    times = (
        squad_rows.select(*keys, "ScrapedAt").unionByName(fixture_rows.select(*keys, "ScrapedAt"))
        .groupBy(*keys).agg(F.max("ScrapedAt").alias("latest"), F.count_distinct("ScrapedAt").alias("fetches"))
    )
    per_fetch = (
        squad_rows.select(*keys, "ScrapedAt", F.lit(1).alias("s"), F.lit(0).alias("f"))
        .unionByName(fixture_rows.select(*keys, "ScrapedAt", F.lit(0).alias("s"), F.lit(1).alias("f")))
        .groupBy(*keys, F.col("ScrapedAt").alias("latest"))
        .agg(F.sum("s").cast("long").alias("squad_rows"), F.sum("f").cast("long").alias("fixture_rows"))
    )
    return (
        times.join(per_fetch, on=[*keys, "latest"], how="left")
        .select(
            *keys, "latest", "fetches",
            F.coalesce("squad_rows", F.lit(0)).cast("long").alias("squad_rows"),
            F.coalesce("fixture_rows", F.lit(0)).cast("long").alias("fixture_rows"),
        )
    )


def staging_rejects(squad_rows: DataFrame, fixture_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of the newest fetches that cleaning drops: (quarantined rows, counts).

    The quarantine keeps every dropped row as text with its table and first
    reason; the counts give rows per (table, League, Season, Team, reason).
    """
    squads = latest_fetch_rows(squad_rows).select(
        F.lit("squad_rows").alias("table_name"), *TEAM_SEASON, squad_reject_reason().alias("reason"),
        F.to_json(F.struct(*squad_rows.columns)).alias("row"),
    )
    fixtures = latest_fetch_rows(fixture_rows).select(
        F.lit("fixture_rows").alias("table_name"), *TEAM_SEASON, fixture_reject_reason().alias("reason"),
        F.to_json(F.struct(*fixture_rows.columns)).alias("row"),
    )
    quarantine = squads.unionByName(fixtures).filter(F.col("reason").isNotNull())
    counts = quarantine.groupBy("table_name", *TEAM_SEASON, "reason").agg(F.count(F.lit(1)).alias("rows"))
    return quarantine, counts


def table_counts(model: LeagueModel, names: tuple[str, ...] = ("equipe", "joueur", "resultatmatch", "match", "statistiquejoueur")) -> DataFrame:
    """Row count of each named model table."""
    tables = model.tables()
    parts = [tables[n].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n in names]
    return reduce(DataFrame.unionByName, parts)


def _violations(name: str, df: DataFrame, expr: Column) -> DataFrame:
    return df.agg(expr.cast("long").alias("violations")).select(F.lit(name).alias("check"), "violations")


def model_invariants(model: LeagueModel) -> DataFrame:
    """The laws of the model with their number of violations; ok when none.

    two_results_per_match, goals_balance (|scored - conceded|), wins_equal_losses,
    one_stats_per_player, foreign_keys (references to a missing id over all
    seven tables) and unique_ids (id values that occur more than once).
    """
    m = model
    res = m.resultatmatch
    per_match = m.match.select(F.col("idmatch_").alias("idmatch")).join(
        res.groupBy("idmatch").agg(F.count(F.lit(1)).alias("n")), on="idmatch", how="left"
    )
    per_player = m.joueur.select("idjoueur").join(
        m.statistiquejoueur.groupBy("idjoueur").agg(F.count(F.lit(1)).alias("n")), on="idjoueur", how="left"
    )

    def missing(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
        # Equal references are counted before the join, so a team's many rows are not shuffled.
        refs = child.select(F.col(col).alias("_ref")).filter(F.col("_ref").isNotNull()).groupBy("_ref").agg(F.count(F.lit(1)).alias("n"))
        return refs.join(parent.select(F.col(key).alias("_ref")), on="_ref", how="left_anti").select("n")

    fk = [
        missing(m.equipe, "idcompetition", m.competition, "idcompetition"),
        missing(m.equipe, "idsaison", m.saison, "id_saison"),
        missing(m.joueur, "id_equipe", m.equipe, "idequipe"),
        missing(m.statistiquejoueur, "idjoueur", m.joueur, "idjoueur"),
        missing(m.match, "idteamhome", m.equipe, "idequipe"),
        missing(m.match, "idteam__away", m.equipe, "idequipe"),
        missing(m.match, "id_competition", m.competition, "idcompetition"),
        missing(m.match, "id_saison", m.saison, "id_saison"),
        missing(res, "idmatch", m.match, "idmatch_"),
        missing(res, "idequipe", m.equipe, "idequipe"),
    ]
    id_cols = {
        "competition": "idcompetition", "saison": "id_saison", "equipe": "idequipe", "joueur": "idjoueur",
        "match": "idmatch_", "resultatmatch": "idresultat", "statistiquejoueur": "idstats",
    }
    dup = [
        m.tables()[t].groupBy(c).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select(F.lit(1).alias("x"))
        for t, c in id_cols.items()
    ]
    checks = [
        _violations("two_results_per_match", per_match, F.count_if(F.coalesce(F.col("n"), F.lit(0)) != 2)),
        _violations("goals_balance", res, F.abs(F.coalesce(F.sum("butsmarques"), F.lit(0)) - F.coalesce(F.sum("butsconcedes"), F.lit(0)))),
        _violations("wins_equal_losses", res, F.abs(F.count_if(F.col("resultat") == "Victoire") - F.count_if(F.col("resultat") == "Défaite"))),
        _violations("one_stats_per_player", per_player, F.count_if(F.coalesce(F.col("n"), F.lit(0)) != 1)),
        _violations("foreign_keys", reduce(DataFrame.unionByName, fk), F.coalesce(F.sum("n"), F.lit(0))),
        _violations("unique_ids", reduce(DataFrame.unionByName, dup), F.count(F.lit(1))),
    ]
    return reduce(DataFrame.unionByName, checks).withColumn("ok", F.col("violations") == 0)

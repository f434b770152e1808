"""Cleaning staging rows into typed player and match records.

Only the newest fetch of each team season counts.  Player rows keep real counters
(goals, assists, appearances, cards) parsed leniently: anything that is not a
decimal number counts 0.  Match rows are strict: a kept date or goal text that
does not parse stops the job, because a wrong score would silently corrupt every
table built on it.  Both cleaners keep repeated rows: the staging tables are the
record of what the pages showed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.text import (
    contains_ignore_case,
    contains_text,
    is_decimal_number,
    lenient_int,
    truncated_int,
)
from touchline.operators.fetches import latest_fetch_rows

DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Staging column -> player counter; the order is the order of the statistics table.
PLAYER_COUNTERS = {
    "buts": "Performance_Gls",
    "passesdecisives": "Performance_Ast",
    "nbmatchesplayed": "Playing_Time_MP",
    "cartonsjaunes": "Performance_CrdY",
    "cartonsrouges": "Performance_CrdR",
}

# Counter values of the original loader, which never read goals, assists or
# appearances: every player gets 0 goals, 0 assists and 1 match.
PLACEHOLDER_COUNTERS = {"buts": 0, "passesdecisives": 0, "nbmatchesplayed": 1}


def squad_row_kept() -> Column:
    """Player rows that survive cleaning: numeric Age, a Player name, not a footer."""
    player = F.col("Player")
    return (
        is_decimal_number(F.col("Age"))
        & player.isNotNull()
        & ~contains_ignore_case(player, "total")
    )


def squad_reject_reason() -> Column:
    """First reason a latest-fetch player row is dropped, null when it is kept."""
    player = F.col("Player")
    return (
        F.when(~is_decimal_number(F.col("Age")), F.lit("age"))
        .when(player.isNull(), F.lit("no_player"))
        .when(contains_ignore_case(player, "total"), F.lit("total"))
    )


def clean_squad_rows(squad_rows: DataFrame, placeholder_stats: bool = False) -> DataFrame:
    """Typed player records of the newest fetch of every team season.

    ``placeholder_stats=True`` reproduces the original loader: goals 0, assists 0,
    one match for every player; cards are still read from the rows.
    """
    return typed_squad_rows(latest_fetch_rows(squad_rows), placeholder_stats)


def typed_squad_rows(newest: DataFrame, placeholder_stats: bool = False) -> DataFrame:
    """:func:`clean_squad_rows` of rows that are already those of the newest fetches."""
    rows = newest.filter(squad_row_kept())
    counters = []
    for name, source in PLAYER_COUNTERS.items():
        if placeholder_stats and name in PLACEHOLDER_COUNTERS:
            value = F.lit(PLACEHOLDER_COUNTERS[name]).cast("int")
        else:
            value = lenient_int(F.col(source))
        counters.append(value.alias(name))
    return rows.select(
        F.col("Player").alias("nomjoueur"),
        F.col("Nation").alias("nationalite"),
        F.col("Pos").alias("position"),
        *counters,
        "Team",
        "League",
        "Season",
    )


def fixture_row_kept() -> Column:
    """League match listings: Comp names the league; date, result and both teams given."""
    return (
        contains_text(F.col("Comp"), F.col("League"))
        & F.col("Date").isNotNull()
        & F.col("Result").isNotNull()
        & F.col("Team").isNotNull()
        & F.col("Opponent").isNotNull()
    )


def fixture_reject_reason() -> Column:
    """First reason a latest-fetch match row is dropped, null when it is kept."""
    missing = (
        F.col("Date").isNull() | F.col("Result").isNull()
        | F.col("Team").isNull() | F.col("Opponent").isNull()
    )
    return (
        F.when(~contains_text(F.col("Comp"), F.col("League")), F.lit("competition"))
        .when(missing, F.lit("missing"))
    )


def parsed_date(c: Column) -> Column:
    """yyyy-MM-dd text as DATE, null when it is not such a date."""
    return F.when(c.rlike(DATE_SHAPE), c.try_cast("date"))


def parsed_goals(c: Column) -> Column:
    """A goal cell as INT: null text counts 0; null when it is no decimal number in INT range."""
    return F.coalesce(truncated_int(c), F.when(c.isNull(), F.lit(0)))


def _strict(value: Column, what: str, text: Column) -> Column:
    """``value``, computed once; a null fails, quoting the text."""
    message = F.concat(
        F.lit(f"cannot load {what} '"), F.coalesce(text, F.lit("NULL")), F.lit("' of "),
        F.coalesce(F.col("League"), F.lit("")), F.lit(" "), F.coalesce(F.col("Season"), F.lit("")),
        F.lit(" "), F.coalesce(F.col("Team"), F.lit("")),
    )
    return F.coalesce(value, F.raise_error(message))


def clean_fixture_rows(fixture_rows: DataFrame) -> DataFrame:
    """Typed league match listings of the newest fetch of every team season.

    A kept row whose Date is not yyyy-MM-dd, or whose GF/GA is neither null nor a
    decimal number, makes the job fail when its value is computed.
    """
    return typed_fixture_rows(latest_fetch_rows(fixture_rows))


def typed_fixture_rows(newest: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """:func:`clean_fixture_rows` of rows that are already those of the newest fetches (``carry``: columns kept too)."""
    rows = newest.filter(fixture_row_kept())
    date, gf, ga = F.col("Date"), F.col("GF"), F.col("GA")
    return rows.select(
        _strict(parsed_date(date), "date", date).alias("date_match"),
        F.col("Time").alias("heure"),
        F.col("Round").alias("round"),
        F.col("Venue").alias("venue"),
        F.col("Result").alias("result"),
        _strict(parsed_goals(gf), "goals", gf).alias("butsmarques"),
        _strict(parsed_goals(ga), "goals", ga).alias("butsconcedes"),
        "Team",
        "Opponent",
        "League",
        "Season",
        *carry,
    )


def kept_squad_rows_raw(squad_rows: DataFrame) -> DataFrame:
    """Latest-fetch player rows that cleaning keeps, still as text."""
    return latest_fetch_rows(squad_rows).filter(squad_row_kept())


def drop_all_null_columns(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``df`` without the columns that are null in every row (``keep`` always stays).

    One aggregate pass counts the non-null values of every column; only the column
    names reach the driver.
    """
    if not df.columns:
        return df
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"_{i}") for i, c in enumerate(df.columns)]).first()
    kept = [c for i, c in enumerate(df.columns) if c in keep or counts[f"_{i}"] > 0]
    return df.select(*[F.col(f"`{c}`") for c in kept])

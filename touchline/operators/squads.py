"""Squad membership over the seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def squad_history(squad_rows: DataFrame) -> DataFrame:
    """One row per spell of a player name in a squad: first and last season and their number.

    All fetches count.  A spell is a run of the team's own seasons, so a season of which the
    team has no rows interrupts nothing.  Numbering is done per team on distinct seasons, and
    per team and name, so a team fetched very often makes no large group.
    """
    name = F.btrim("Player")
    names_player = name.isNotNull() & (name != "") & (name != "Player") & ~F.lower(name).contains("total")
    seasons = squad_rows.select("Team", "Season").distinct().withColumn(
        "place", F.row_number().over(Window.partitionBy("Team").orderBy("Season")))
    listed = squad_rows.filter(names_player).select("Team", name.alias("nomjoueur"), "Season").distinct()
    # Along an unbroken run, the season's place among the team's and among the player's grow alike.
    own = F.row_number().over(Window.partitionBy("Team", "nomjoueur").orderBy("Season"))
    spells = listed.join(seasons, ["Team", "Season"]).withColumn("spell", F.col("place") - own)
    return spells.groupBy("Team", "nomjoueur", "spell").agg(
        F.min("Season").alias("first_season"), F.max("Season").alias("last_season"), F.count("*").alias("seasons")).drop("spell")

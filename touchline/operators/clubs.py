"""Clubs behind their names: one table over all names a club has gone by."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import html as H
from touchline.operators.analyses import POINTS_PER_DRAW, POINTS_PER_WIN
from touchline.operators.grids import newest_grids
from touchline.operators.model import HOME_VENUE, outcome_label
from touchline.session import scratch_root

CLUB_ID = r"/squads/([^/]*)/"


def name_links(grids: DataFrame) -> DataFrame:
    """Pairs (a, b) of names that links with one club id show, over all seasons.

    Every name is paired with the smallest name of the id, so an id with many names gives no more pairs than names.
    """
    shown = newest_grids(grids).select(F.inline(H.anchors(H.visible_markup(F.col("html"))))).select(
        F.regexp_extract("href", CLUB_ID, 1).alias("club"), "text", F.col("href").rlike(CLUB_ID).alias("has_id"))
    shown = shown.filter("has_id AND text != ''").select("club", "text").distinct()
    return shown.join(shown.groupBy("club").agg(F.min("text").alias("b")), "club").select(F.col("text").alias("a"), "b").distinct()


def connected_names(links: DataFrame) -> DataFrame:
    """Rows (name, club) for every linked name; ``club`` is the smallest name reachable.

    In each round a name takes the smallest label among its neighbours' and then its label's
    own label, which shortens long chains by half.
    """
    scratch_root(links.sparkSession)
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("name")).agg(F.least(F.first("a"), F.min("b")).alias("club")).checkpoint()
    while True:
        near = both.join(labels.select(F.col("name").alias("b"), "club"), "b").groupBy(F.col("a").alias("name")).agg(F.min("club").alias("near"))
        onward = labels.select(F.col("name").alias("club"), F.col("club").alias("onward"))
        moved = labels.join(near, "name").join(onward, "club").select(
            "name", F.least("club", "near", "onward").alias("club"), (F.least("near", "onward") < F.col("club")).alias("changed")).checkpoint()
        labels = moved.drop("changed")
        if moved.filter("changed").isEmpty():
            return labels


def club_standings(grids: DataFrame, listings: DataFrame) -> DataFrame:
    """All-time wins, draws, losses and points per club, each match counted once.

    ``listings`` are cleaned match rows with their ``ScrapedAt``.  Home listings of one date
    between the same clubs are one match, whatever names they use; the newest gives its result.
    """
    clubs = connected_names(name_links(grids))
    home = listings.filter(F.col("venue") == HOME_VENUE)
    for side, name in (("home", "Team"), ("away", "Opponent")):
        home = home.join(clubs.select(F.col("name").alias(name), F.col("club").alias(side)), name, "left").withColumn(
            side, F.coalesce(side, name))
    newest = F.struct("ScrapedAt", -F.ascii("result"))  # on a tie the alphabetically first result
    matches = home.groupBy("League", "Season", "date_match", "home", "away").agg(
        F.max_by("result", newest).alias("result"), F.collect_set("Team").alias("home_names"), F.collect_set("Opponent").alias("away_names"))
    result = F.col("result")
    sides = matches.select(F.inline(F.array(
        F.struct(F.col("home").alias("club"), F.col("home_names").alias("names"), outcome_label(result).alias("resultat")),
        F.struct(F.col("away").alias("club"), F.col("away_names").alias("names"), outcome_label(result, opposite=True).alias("resultat")))))
    count = lambda label: F.count_if(F.col("resultat") == label)
    table = sides.groupBy("club").agg(
        count("Victoire").alias("victoires"), count("Nul").alias("nuls"), count("Défaite").alias("defaites"),
        (POINTS_PER_WIN * count("Victoire") + POINTS_PER_DRAW * count("Nul")).cast("long").alias("points"))
    names = sides.select("club", F.explode("names").alias("name")).distinct().groupBy("club").agg(
        F.array_sort(F.collect_list("name")).alias("noms"))
    return table.join(names, "club").select(F.get("noms", F.lit(0)).alias("nomequipe"), "noms", "victoires", "nuls", "defaites", "points")

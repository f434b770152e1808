"""Fixed schemas of the crawl inputs, the staging tables and the seven-table league model.

Staging tables are all text (cells exactly as taken from the pages) plus the fetch
time; the model tables carry typed columns.  Model table and column names are the
data contract of the stored model, irregular underscores included.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


# Player table columns as extracted from a team page: the two header rows joined
# with '_', spaces written '_' and '+' written '_plus_'.
SQUAD_COLUMNS = [
    "Player", "Nation", "Pos", "Age",
    "Playing_Time_MP", "Playing_Time_Starts", "Playing_Time_Min",
    "Performance_Gls", "Performance_Ast", "Performance_CrdY", "Performance_CrdR",
    "Expected_xG", "Expected_npxG",
    "Per_90_Minutes_Gls", "Per_90_Minutes_Ast", "Per_90_Minutes_G_plus_A",
]

# Match table columns kept from a team page, in this order.
FIXTURE_COLUMNS = [
    "Date", "Time", "Comp", "Round", "Venue", "Result",
    "GF", "GA", "Opponent", "xG", "xGA", "Poss",
]

# Columns that tie a staging row to the fetch of the team page it came from.
FETCH_COLUMNS = ["Team", "League", "Season"]
TEAM_SEASON = ["League", "Season", "Team"]

SQUAD_ROWS = StructType(
    _text(*SQUAD_COLUMNS, *FETCH_COLUMNS) + [StructField("ScrapedAt", TimestampNTZType(), True)]
)
FIXTURE_ROWS = StructType(
    _text(*FIXTURE_COLUMNS, *FETCH_COLUMNS) + [StructField("ScrapedAt", TimestampNTZType(), True)]
)

SITE_PAGES = StructType([
    StructField("page_id", LongType(), True),
    StructField("url", StringType(), True),
    StructField("fetched_at", TimestampNTZType(), True),
    StructField("http_status", IntegerType(), True),
    StructField("html", StringType(), True),
])

RESULTS_GRIDS = StructType([
    StructField("grid_id", LongType(), True),
    StructField("competition", StringType(), True),
    StructField("season", StringType(), True),
    StructField("url", StringType(), True),
    StructField("fetched_at", TimestampNTZType(), True),
    StructField("http_status", IntegerType(), True),
    StructField("html", StringType(), True),
])

LEAGUE_SEASONS = StructType([
    StructField("league_season_id", LongType(), True),
    StructField("competition", StringType(), True),
    StructField("country", StringType(), True),
    StructField("tier", IntegerType(), True),
    StructField("season", StringType(), True),
    StructField("index_url", StringType(), True),
])

CLEAN_SQUAD_ROWS = StructType(
    _text("nomjoueur", "nationalite", "position")
    + [StructField(n, IntegerType(), True) for n in
       ("buts", "passesdecisives", "nbmatchesplayed", "cartonsjaunes", "cartonsrouges")]
    + _text("Team", "League", "Season")
)

CLEAN_FIXTURE_ROWS = StructType(
    [StructField("date_match", DateType(), True)]
    + _text("heure", "round", "venue", "result")
    + [StructField("butsmarques", IntegerType(), True), StructField("butsconcedes", IntegerType(), True)]
    + _text("Team", "Opponent", "League", "Season")
)

# The seven model tables.
COMPETITION = StructType([
    StructField("idcompetition", LongType(), True),
    StructField("nomcompetition", StringType(), True),
])
SAISON = StructType([
    StructField("id_saison", LongType(), True),
    StructField("annee", StringType(), True),
])
EQUIPE = StructType([
    StructField("idequipe", LongType(), True),
    StructField("nomequipe", StringType(), True),
    StructField("idcompetition", LongType(), True),
    StructField("idsaison", LongType(), True),
])
JOUEUR = StructType([
    StructField("idjoueur", LongType(), True),
    StructField("nomjoueur", StringType(), True),
    StructField("position", StringType(), True),
    StructField("nationalite", StringType(), True),
    StructField("id_equipe", LongType(), True),
])
MATCH = StructType([
    StructField("idmatch_", LongType(), True),
    StructField("date_match", DateType(), True),
    StructField("heure", StringType(), True),
    StructField("round", StringType(), True),
    StructField("venue", StringType(), True),
    StructField("idteamhome", LongType(), True),
    StructField("idteam__away", LongType(), True),
    StructField("id_competition", LongType(), True),
    StructField("id_saison", LongType(), True),
])
RESULTATMATCH = StructType([
    StructField("idresultat", LongType(), True),
    StructField("idmatch", LongType(), True),
    StructField("idequipe", LongType(), True),
    StructField("butsmarques", IntegerType(), True),
    StructField("butsconcedes", IntegerType(), True),
    StructField("resultat", StringType(), True),
])
STATISTIQUEJOUEUR = StructType([
    StructField("idstats", LongType(), True),
    StructField("idjoueur", LongType(), True),
    StructField("buts", IntegerType(), True),
    StructField("passesdecisives", IntegerType(), True),
    StructField("nbmatchesplayed", IntegerType(), True),
    StructField("cartonsjaunes", IntegerType(), True),
    StructField("cartonsrouges", IntegerType(), True),
])

MODEL_TABLES: dict[str, StructType] = {
    "competition": COMPETITION,
    "saison": SAISON,
    "equipe": EQUIPE,
    "joueur": JOUEUR,
    "match": MATCH,
    "resultatmatch": RESULTATMATCH,
    "statistiquejoueur": STATISTIQUEJOUEUR,
}

TABLE_ROWS = StructType([
    StructField("table_name", StringType(), True),
    StructField("rows", LongType(), True),
])

ROUNDTRIP_ROWS = StructType([
    StructField("table_name", StringType(), True),
    StructField("rows", LongType(), True),
    StructField("same", BooleanType(), True),
])

CHART_SERIES = StructType([
    StructField("analysis", StringType(), True),
    StructField("position", IntegerType(), True),
    StructField("label", StringType(), True),
    StructField("series", StringType(), True),
    StructField("value", DoubleType(), True),
])

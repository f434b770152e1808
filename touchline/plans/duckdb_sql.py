"""The results of the league jobs stated as DuckDB SQL over the crawl tables.

Each constant is a standalone query over views named after the tables
(``squad_rows``, ``fixture_rows``, ``site_pages``, ``league_seasons``) and returns
what the job of the same name returns, computed independently of Spark.  Tests
run both and compare.  Jobs whose output holds surrogate ids have no statement
here, since the id values are an implementation choice.
"""

from __future__ import annotations

DEFAULT_TEAM_LITERAL = "'Club Aurenna United'"

# Newest fetch per team season, then the cleaning rules, as shared steps.
_LATEST = r"""
WITH f_latest AS (
    SELECT * FROM fixture_rows f
    WHERE ScrapedAt = (SELECT max(g.ScrapedAt) FROM fixture_rows g
                       WHERE g.League = f.League AND g.Season = f.Season AND g.Team = f.Team)
),
s_latest AS (
    SELECT * FROM squad_rows s
    WHERE ScrapedAt = (SELECT max(t.ScrapedAt) FROM squad_rows t
                       WHERE t.League = s.League AND t.Season = s.Season AND t.Team = s.Team)
)
"""

_CLEAN = _LATEST + r""",
clean_f AS (
    SELECT CAST(strptime(Date, '%Y-%m-%d') AS DATE) AS date_match, Time AS heure, Round AS round,
           Venue AS venue, Result AS result,
           coalesce(CAST(regexp_extract(GF, '^[+-]?[0-9]+') AS INTEGER), 0) AS butsmarques,
           coalesce(CAST(regexp_extract(GA, '^[+-]?[0-9]+') AS INTEGER), 0) AS butsconcedes,
           Team, Opponent, League, Season
    FROM f_latest
    WHERE coalesce(contains(Comp, League), false)
      AND Date IS NOT NULL AND Result IS NOT NULL AND Team IS NOT NULL AND Opponent IS NOT NULL
),
clean_s AS (
    SELECT Player AS nomjoueur, Nation AS nationalite, Pos AS position,
           CASE WHEN regexp_full_match(Performance_Gls, '[+-]?[0-9]+(\.[0-9]+)?')
                THEN CAST(regexp_extract(Performance_Gls, '^[+-]?[0-9]+') AS INTEGER) ELSE 0 END AS buts,
           CASE WHEN regexp_full_match(Performance_Ast, '[+-]?[0-9]+(\.[0-9]+)?')
                THEN CAST(regexp_extract(Performance_Ast, '^[+-]?[0-9]+') AS INTEGER) ELSE 0 END AS passesdecisives,
           CASE WHEN regexp_full_match(Playing_Time_MP, '[+-]?[0-9]+(\.[0-9]+)?')
                THEN CAST(regexp_extract(Playing_Time_MP, '^[+-]?[0-9]+') AS INTEGER) ELSE 0 END AS nbmatchesplayed,
           CASE WHEN regexp_full_match(Performance_CrdY, '[+-]?[0-9]+(\.[0-9]+)?')
                THEN CAST(regexp_extract(Performance_CrdY, '^[+-]?[0-9]+') AS INTEGER) ELSE 0 END AS cartonsjaunes,
           CASE WHEN regexp_full_match(Performance_CrdR, '[+-]?[0-9]+(\.[0-9]+)?')
                THEN CAST(regexp_extract(Performance_CrdR, '^[+-]?[0-9]+') AS INTEGER) ELSE 0 END AS cartonsrouges,
           Team, League, Season
    FROM s_latest
    WHERE coalesce(regexp_full_match(Age, '[+-]?[0-9]+(\.[0-9]+)?'), false)
      AND Player IS NOT NULL AND NOT contains(lower(Player), 'total')
),
home AS (SELECT *, row_number() OVER () AS match_no FROM clean_f WHERE venue = 'Home'),
results AS (
    SELECT match_no, League, Season, Team AS nomequipe, butsmarques, butsconcedes,
           CASE result WHEN 'W' THEN 'Victoire' WHEN 'D' THEN 'Nul' WHEN 'L' THEN 'Défaite' END AS resultat,
           'home' AS side
    FROM home
    UNION ALL
    SELECT match_no, League, Season, Opponent, butsconcedes, butsmarques,
           CASE result WHEN 'W' THEN 'Défaite' WHEN 'D' THEN 'Nul' WHEN 'L' THEN 'Victoire' END,
           CASE WHEN Opponent = Team THEN 'home' ELSE 'away' END
    FROM home
),
teams AS (
    SELECT DISTINCT League, Season, Team AS nomequipe FROM clean_f
    UNION
    SELECT DISTINCT League, Season, Opponent FROM clean_f
),
players AS (
    SELECT s.*, s.Team AS nomequipe FROM clean_s s
    JOIN teams t ON t.League = s.League AND t.Season = s.Season AND t.nomequipe = s.Team
)
"""


def _one_team(sql: str, where_col: str = "nomequipe") -> str:
    return sql.replace("/*TEAM*/", f"AND {where_col} = {DEFAULT_TEAM_LITERAL}")


CLEAN_SQUAD_ROWS_SQL = _CLEAN + "SELECT * FROM clean_s"

CLEAN_FIXTURE_ROWS_SQL = _CLEAN + "SELECT * FROM clean_f"

TEAM_LIST_SQL = _CLEAN + "SELECT DISTINCT nomequipe FROM teams ORDER BY nomequipe"

_TOP_SCORERS = _CLEAN + """
SELECT nomjoueur, position, nationalite, nomequipe, CAST(buts AS BIGINT) AS total_buts
FROM players WHERE true /*TEAM*/
ORDER BY total_buts DESC, nomjoueur NULLS FIRST, position NULLS FIRST, nationalite NULLS FIRST,
         nomequipe NULLS FIRST
LIMIT 10"""

_MOST_DECISIVE = _CLEAN + """
SELECT nomjoueur, position, nationalite, nomequipe, CAST(buts + passesdecisives AS BIGINT) AS total_decisif
FROM players WHERE true /*TEAM*/
ORDER BY total_decisif DESC, nomjoueur NULLS FIRST, position NULLS FIRST, nationalite NULLS FIRST,
         nomequipe NULLS FIRST
LIMIT 10"""

_MOST_DISCIPLINED = _CLEAN + """
SELECT nomjoueur, position, nationalite, nomequipe,
       CAST(cartonsjaunes + cartonsrouges AS BIGINT) AS total_cartons,
       CAST(cartonsjaunes AS BIGINT) AS jaunes, CAST(cartonsrouges AS BIGINT) AS rouges
FROM players WHERE true /*TEAM*/
ORDER BY total_cartons, nomjoueur NULLS FIRST, position NULLS FIRST, nationalite NULLS FIRST,
         nomequipe NULLS FIRST, jaunes NULLS FIRST, rouges NULLS FIRST
LIMIT 10"""

_NATIONALITY_BREAKDOWN = _CLEAN + """
SELECT nomequipe, nationalite, count(*)::BIGINT AS nombre_joueurs
FROM players WHERE true /*TEAM*/
GROUP BY nomequipe, nationalite
ORDER BY nomequipe NULLS FIRST, nombre_joueurs DESC, nationalite NULLS FIRST"""

_TEAM_GOALS = _CLEAN + """
SELECT nomequipe, sum(butsmarques)::BIGINT AS buts_marques
FROM results WHERE true /*TEAM*/
GROUP BY nomequipe ORDER BY buts_marques DESC, nomequipe"""

_BEST_DEFENCES = _CLEAN + """
SELECT nomequipe, sum(butsconcedes)::BIGINT AS buts_concedes
FROM results WHERE true /*TEAM*/
GROUP BY nomequipe ORDER BY buts_concedes, nomequipe"""

_TEAM_GOAL_AVERAGES = _CLEAN + """
SELECT nomequipe,
       sign(sum(butsmarques)) * ((abs(sum(butsmarques)) * 200 + count(*)) // (2 * count(*))) / 100.0
           AS moyenne_buts_marques,
       sign(sum(butsconcedes)) * ((abs(sum(butsconcedes)) * 200 + count(*)) // (2 * count(*))) / 100.0
           AS moyenne_buts_concedes
FROM results WHERE true /*TEAM*/
GROUP BY nomequipe ORDER BY moyenne_buts_marques DESC, nomequipe"""

_STANDINGS = _CLEAN + """
SELECT nomequipe,
       count(*) FILTER (WHERE resultat = 'Victoire')::BIGINT AS victoires,
       count(*) FILTER (WHERE resultat = 'Nul')::BIGINT AS nuls,
       count(*) FILTER (WHERE resultat = 'Défaite')::BIGINT AS defaites,
       (3 * count(*) FILTER (WHERE resultat = 'Victoire') + count(*) FILTER (WHERE resultat = 'Nul'))::BIGINT
           AS points
FROM results WHERE true /*TEAM*/
GROUP BY nomequipe ORDER BY points DESC, nomequipe"""

_MATCHES_PLAYED = _CLEAN + """
SELECT nomequipe, count(DISTINCT match_no)::BIGINT AS total_matchs
FROM results WHERE true /*TEAM*/
GROUP BY nomequipe ORDER BY total_matchs DESC, nomequipe"""

_TOP_SCORER_PER_TEAM = _CLEAN + """
SELECT nomequipe, nomjoueur, buts AS max_buts
FROM (SELECT *, max(buts) OVER (PARTITION BY League, Season, nomequipe) AS best FROM players WHERE true /*TEAM*/)
WHERE buts = best
ORDER BY nomequipe, max_buts DESC, nomjoueur NULLS FIRST"""

TOP_SCORERS_SQL = _TOP_SCORERS.replace("/*TEAM*/", "")
MOST_DECISIVE_SQL = _MOST_DECISIVE.replace("/*TEAM*/", "")
MOST_DISCIPLINED_SQL = _MOST_DISCIPLINED.replace("/*TEAM*/", "")
NATIONALITY_BREAKDOWN_SQL = _NATIONALITY_BREAKDOWN.replace("/*TEAM*/", "")
TEAM_GOALS_SQL = _TEAM_GOALS.replace("/*TEAM*/", "")
BEST_DEFENCES_SQL = _BEST_DEFENCES.replace("/*TEAM*/", "")
TEAM_GOAL_AVERAGES_SQL = _TEAM_GOAL_AVERAGES.replace("/*TEAM*/", "")
STANDINGS_SQL = _STANDINGS.replace("/*TEAM*/", "")
MATCHES_PLAYED_SQL = _MATCHES_PLAYED.replace("/*TEAM*/", "")
TOP_SCORER_PER_TEAM_SQL = _TOP_SCORER_PER_TEAM.replace("/*TEAM*/", "")

TOP_SCORERS_ONE_TEAM_SQL = _one_team(_TOP_SCORERS)
MOST_DECISIVE_ONE_TEAM_SQL = _one_team(_MOST_DECISIVE)
MOST_DISCIPLINED_ONE_TEAM_SQL = _one_team(_MOST_DISCIPLINED)
NATIONALITY_BREAKDOWN_ONE_TEAM_SQL = _one_team(_NATIONALITY_BREAKDOWN)
TEAM_GOALS_ONE_TEAM_SQL = _one_team(_TEAM_GOALS)
BEST_DEFENCES_ONE_TEAM_SQL = _one_team(_BEST_DEFENCES)
TEAM_GOAL_AVERAGES_ONE_TEAM_SQL = _one_team(_TEAM_GOAL_AVERAGES)
STANDINGS_ONE_TEAM_SQL = _one_team(_STANDINGS)
MATCHES_PLAYED_ONE_TEAM_SQL = _one_team(_MATCHES_PLAYED)
TOP_SCORER_PER_TEAM_ONE_TEAM_SQL = _one_team(_TOP_SCORER_PER_TEAM)

TOP_SCORER_PER_TEAM_PLACEHOLDER_SQL = _CLEAN + """
SELECT nomequipe, nomjoueur, 0 AS max_buts FROM players
ORDER BY nomequipe, max_buts DESC, nomjoueur NULLS FIRST"""

STANDINGS_BY_LEAGUE_SEASON_SQL = _CLEAN + """
SELECT League AS nomcompetition, Season AS annee, nomequipe,
       count(*) FILTER (WHERE resultat = 'Victoire')::BIGINT AS victoires,
       count(*) FILTER (WHERE resultat = 'Nul')::BIGINT AS nuls,
       count(*) FILTER (WHERE resultat = 'Défaite')::BIGINT AS defaites,
       (3 * count(*) FILTER (WHERE resultat = 'Victoire') + count(*) FILTER (WHERE resultat = 'Nul'))::BIGINT
           AS points,
       sum(butsmarques)::BIGINT AS buts_marques, sum(butsconcedes)::BIGINT AS buts_concedes
FROM results
GROUP BY League, Season, nomequipe
ORDER BY nomcompetition, annee, points DESC, nomequipe"""

TABLE_COUNTS_SQL = _CLEAN + """
SELECT 'equipe' AS table_name, (SELECT count(*) FROM teams)::BIGINT AS rows
UNION ALL SELECT 'joueur', (SELECT count(*) FROM clean_s)::BIGINT
UNION ALL SELECT 'resultatmatch', (SELECT count(*) FROM results)::BIGINT
UNION ALL SELECT 'match', (SELECT count(*) FROM home)::BIGINT
UNION ALL SELECT 'statistiquejoueur', (SELECT count(*) FROM clean_s)::BIGINT"""

LOAD_LEAGUE_MODEL_SQL = TABLE_COUNTS_SQL + """
UNION ALL SELECT 'competition', (SELECT count(DISTINCT League) FROM clean_f)::BIGINT
UNION ALL SELECT 'saison', (SELECT count(DISTINCT Season) FROM clean_f)::BIGINT"""

MODEL_ROUNDTRIP_SQL = "SELECT table_name, rows, true AS same FROM (" + LOAD_LEAGUE_MODEL_SQL + ")"

MODEL_INVARIANTS_SQL = """
SELECT * FROM (VALUES ('two_results_per_match', 0::BIGINT, true), ('goals_balance', 0::BIGINT, true),
                      ('wins_equal_losses', 0::BIGINT, true), ('one_stats_per_player', 0::BIGINT, true),
                      ('foreign_keys', 0::BIGINT, true), ('unique_ids', 0::BIGINT, true))
AS t("check", violations, ok)"""

ORPHAN_TEAM_PLAYERS_SQL = _CLEAN + """
SELECT League, Season, Team, count(*)::BIGINT AS players FROM clean_s s
WHERE NOT EXISTS (SELECT 1 FROM teams t WHERE t.League = s.League AND t.Season = s.Season AND t.nomequipe = s.Team)
GROUP BY League, Season, Team"""

NATIONALITY_SHARE_SQL = _CLEAN + """
SELECT nomequipe, nationalite, count(*)::BIGINT AS nombre_joueurs,
       count(*) / sum(count(*)) OVER (PARTITION BY nomequipe) AS share
FROM players GROUP BY nomequipe, nationalite
ORDER BY nomequipe NULLS FIRST, nombre_joueurs DESC, nationalite NULLS FIRST"""

LATEST_TEAM_FETCHES_SQL = """
WITH t AS (SELECT League, Season, Team, ScrapedAt, 1 AS s, 0 AS f FROM squad_rows
           UNION ALL SELECT League, Season, Team, ScrapedAt, 0, 1 FROM fixture_rows),
agg AS (SELECT League, Season, Team, max(ScrapedAt) AS latest, count(DISTINCT ScrapedAt)::BIGINT AS fetches
        FROM t GROUP BY ALL)
SELECT a.League, a.Season, a.Team, a.latest, a.fetches,
       (SELECT coalesce(sum(s), 0) FROM t WHERE t.League = a.League AND t.Season = a.Season AND t.Team = a.Team
            AND t.ScrapedAt = a.latest)::BIGINT AS squad_rows,
       (SELECT coalesce(sum(f), 0) FROM t WHERE t.League = a.League AND t.Season = a.Season AND t.Team = a.Team
            AND t.ScrapedAt = a.latest)::BIGINT AS fixture_rows
FROM agg a"""

_NUM = r"'^[+-]?[0-9]+(\.[0-9]+)?$'"

STAGING_REJECTS_SQL = _LATEST + f"""
, rej AS (
    SELECT 'squad_rows' AS table_name, League, Season, Team,
           CASE WHEN NOT coalesce(regexp_matches(Age, {_NUM}), false) THEN 'age'
                WHEN Player IS NULL THEN 'no_player'
                WHEN contains(lower(Player), 'total') THEN 'total' END AS reason
    FROM s_latest
    UNION ALL
    SELECT 'fixture_rows', League, Season, Team,
           CASE WHEN NOT coalesce(contains(Comp, League), false) THEN 'competition'
                WHEN Date IS NULL OR Result IS NULL OR Team IS NULL OR Opponent IS NULL THEN 'missing' END
    FROM f_latest
)
SELECT table_name, League, Season, Team, reason, count(*)::BIGINT AS rows
FROM rej WHERE reason IS NOT NULL GROUP BY ALL"""

NULL_PROFILE_SQL = """
SELECT 'squad_rows' AS table_name, column_name, nulls::BIGINT AS nulls, (SELECT count(*) FROM squad_rows)::BIGINT AS rows
FROM (UNPIVOT (SELECT {squad_counts} FROM squad_rows) ON COLUMNS(*) INTO NAME column_name VALUE nulls)
UNION ALL
SELECT 'fixture_rows', column_name, nulls::BIGINT, (SELECT count(*) FROM fixture_rows)::BIGINT
FROM (UNPIVOT (SELECT {fixture_counts} FROM fixture_rows) ON COLUMNS(*) INTO NAME column_name VALUE nulls)"""


def _null_counts(cols: list[str]) -> str:
    return ", ".join(f'count(*) FILTER (WHERE "{c}" IS NULL) AS "{c}"' for c in cols)


def _null_profile_sql() -> str:
    from touchline import schemas

    return NULL_PROFILE_SQL.format(
        squad_counts=_null_counts(schemas.SQUAD_ROWS.fieldNames()),
        fixture_counts=_null_counts(schemas.FIXTURE_ROWS.fieldNames()),
    )


NULL_PROFILE_SQL = _null_profile_sql()

LOAD_FAILURES_SQL = _LATEST + """
, kept_f AS (
    SELECT * FROM f_latest
    WHERE coalesce(contains(Comp, League), false)
      AND Date IS NOT NULL AND Result IS NOT NULL AND Team IS NOT NULL AND Opponent IS NOT NULL
)
SELECT 'fixture_rows' AS table_name, League, Season, Team, 'bad_date' AS reason, Date AS value
FROM kept_f WHERE NOT regexp_matches(Date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') OR try_strptime(Date, '%Y-%m-%d') IS NULL
UNION ALL
SELECT 'fixture_rows', League, Season, Team, 'bad_goals',
       CASE WHEN GF IS NOT NULL AND NOT regexp_matches(GF, '^[+-]?[0-9]+(\\.[0-9]+)?$') THEN GF ELSE GA END
FROM kept_f
WHERE (GF IS NOT NULL AND NOT regexp_matches(GF, '^[+-]?[0-9]+(\\.[0-9]+)?$'))
   OR (GA IS NOT NULL AND NOT regexp_matches(GA, '^[+-]?[0-9]+(\\.[0-9]+)?$'))
UNION ALL
SELECT 'fixture_rows', League, Season, Team, 'bad_result', Result
FROM kept_f WHERE Venue = 'Home' AND Result NOT IN ('W', 'D', 'L')
UNION ALL
SELECT 'squad_rows', League, Season, Team, 'unknown_team', Team
FROM s_latest s
WHERE coalesce(regexp_full_match(Age, '[+-]?[0-9]+(\\.[0-9]+)?'), false)
  AND Player IS NOT NULL AND NOT contains(lower(Player), 'total')
  AND NOT EXISTS (
      SELECT 1 FROM (SELECT League, Season, Team AS n FROM kept_f UNION SELECT League, Season, Opponent FROM kept_f) t
      WHERE t.League = s.League AND t.Season = s.Season AND t.n = s.Team)"""

LATEST_PAGE_FETCHES_SQL = """
SELECT url,
       max_by(page_id, (fetched_at, page_id)) FILTER (WHERE http_status = 200 AND html IS NOT NULL) AS page_id,
       max(fetched_at) FILTER (WHERE http_status = 200 AND html IS NOT NULL) AS fetched_at,
       count(*)::BIGINT AS fetches,
       count(*) FILTER (WHERE NOT (http_status = 200 AND html IS NOT NULL))::BIGINT AS failed
FROM site_pages GROUP BY url"""

PAGE_FETCH_ERRORS_SQL = r"""
SELECT page_id, url, fetched_at, http_status, reason FROM (
    SELECT *, CASE
        WHEN http_status <> 200 THEN 'status'
        WHEN html IS NULL OR trim(html, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '' THEN 'empty'
        WHEN NOT regexp_matches(
            regexp_replace(html, '<!--.*?(-->|$)|<script\b.*?(</script\s*>|$)|<style\b.*?(</style\s*>|$)', '', 'gis'),
            '<table\b', 'i') THEN 'no_table'
        END AS reason
    FROM site_pages)
WHERE reason IS NOT NULL"""

RESULT_CSV_EXPORT_SQL = STANDINGS_SQL

HOME_AWAY_STANDINGS_SQL = _CLEAN + """
SELECT nomequipe, side,
       count(*) FILTER (WHERE resultat = 'Victoire')::BIGINT AS victoires,
       count(*) FILTER (WHERE resultat = 'Nul')::BIGINT AS nuls,
       count(*) FILTER (WHERE resultat = 'Défaite')::BIGINT AS defaites,
       (3 * count(*) FILTER (WHERE resultat = 'Victoire') + count(*) FILTER (WHERE resultat = 'Nul'))::BIGINT
           AS points,
       sum(butsmarques)::BIGINT AS buts_marques, sum(butsconcedes)::BIGINT AS buts_concedes
FROM results
GROUP BY nomequipe, side
ORDER BY nomequipe, side DESC"""

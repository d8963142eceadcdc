"""Plain SQL statements of what the jobs return, written independently of
the Spark plans (window functions, QUALIFY and joins in a single-node SQL
engine over the same tables, registered as views under their names).  The
tests run them with DuckDB and compare results with the Spark jobs."""

from __future__ import annotations

NUMBER_RE = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _pad(expr: str) -> str:
    s = f"replace(CAST({expr} AS VARCHAR), '.0', '')"
    return f"lpad({s}, CAST(greatest(length({s}), 10) AS INTEGER), '0')"


def _season(d: str) -> str:
    y = f"(year({d}) - CASE WHEN month({d}) >= 7 THEN 0 ELSE 1 END)"
    return f"(CAST({y} AS VARCHAR) || '-' || right(CAST({y} + 1 AS VARCHAR), 2))"


def _implied(o: str) -> str:
    return f"(CASE WHEN {o} < 0 THEN -{o} / (100.0 - {o}) WHEN {o} IS NOT NULL THEN 100.0 / ({o} + 100.0) END)"


def _payout(o: str) -> str:
    return f"(CASE WHEN {o} < 0 THEN 100.0 / abs({o}) WHEN {o} IS NOT NULL THEN {o} / 100.0 END)"


def _num(x: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({x}), '{NUMBER_RE}') THEN TRY_CAST(trim({x}) AS DOUBLE) END)"


def _count(x: str) -> str:
    v = _num(x)
    return f"(CASE WHEN {v} = floor({v}) THEN TRY_CAST({v} AS INTEGER) END)"


_BOX_COUNTS = (["PTS_QTR1", "PTS_QTR2", "PTS_QTR3", "PTS_QTR4"] + [f"PTS_OT{i}" for i in range(1, 11)]
               + ["PTS"])

TIE_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in [
    "game_date", "location", "team", "opp_team", "pinnacle_ml", "average_line_ml", "pinnacle_line_spread",
    "pinnacle_odds_spread", "average_line_spread", "average_odds_spread", "pinnacle_line_ou",
    "pinnacle_odds_ou", "average_line_ou", "average_odds_ou", "percent_bet_ml", "percent_bet_spread",
    "percent_bet_ou", "pts", "total", "feed"])

ODDS_ROWS = f"""
odds AS (
  SELECT CAST("Date" AS DATE) AS game_date, {_pad('GameId')} AS game_id, Location AS location,
         CASE WHEN lower(Location) = 'home' THEN 'home' WHEN lower(Location) = 'away' THEN 'away' END AS side,
         Team AS team, OppTeam AS opp_team, Pinnacle_ML AS pinnacle_ml, Average_Line_ML AS average_line_ml,
         Pinnacle_Line_Spread AS pinnacle_line_spread, Pinnacle_Odds_Spread AS pinnacle_odds_spread,
         Average_Line_Spread AS average_line_spread, Average_Odds_Spread AS average_odds_spread,
         Pinnacle_Line_OU AS pinnacle_line_ou, Pinnacle_Odds_OU AS pinnacle_odds_ou,
         Average_Line_OU AS average_line_ou, Average_Odds_OU AS average_odds_ou,
         PercentBet_ML AS percent_bet_ml, PercentBet_Spread AS percent_bet_spread,
         PercentBet_OU AS percent_bet_ou, Pts AS pts, Total AS total, feed, ingested_at
  FROM odds_lines
),
cur AS (
  SELECT * FROM odds WHERE side IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY game_id, side ORDER BY ingested_at DESC, {TIE_ORDER}) = 1
),
games AS (
  SELECT h.game_id, h.game_date, {_season('h.game_date')} AS season,
         h.team AS home_team, a.team AS away_team,
         h.pinnacle_ml AS pinnacle_ml_home, a.pinnacle_ml AS pinnacle_ml_away,
         h.average_line_ml AS avg_ml_home, a.average_line_ml AS avg_ml_away,
         h.pinnacle_line_spread AS home_spread, a.pinnacle_line_spread AS away_spread,
         h.pinnacle_odds_spread AS home_spread_odds, a.pinnacle_odds_spread AS away_spread_odds,
         h.pinnacle_line_ou AS pinnacle_total, h.pinnacle_line_ou AS ou_line, h.average_line_ou AS avg_total,
         h.pinnacle_odds_ou AS home_ou_odds, a.pinnacle_odds_ou AS away_ou_odds,
         h.percent_bet_ml AS percent_bet_ml_home, a.percent_bet_ml AS percent_bet_ml_away,
         h.percent_bet_spread AS percent_bet_spread_home, a.percent_bet_spread AS percent_bet_spread_away,
         h.percent_bet_ou AS percent_bet_ou_home, a.percent_bet_ou AS percent_bet_ou_away,
         h.pts AS home_feed_pts, a.pts AS away_feed_pts, h.total AS total_pts
  FROM cur h JOIN cur a ON h.game_id = a.game_id AND h.side = 'home' AND a.side = 'away'
),
vig AS (
  SELECT *, {_implied('pinnacle_ml_home')} AS prob_ml_home, {_implied('pinnacle_ml_away')} AS prob_ml_away,
         {_implied('home_spread_odds')} AS prob_spread_home, {_implied('away_spread_odds')} AS prob_spread_away,
         {_implied('home_ou_odds')} AS prob_ou_over, {_implied('away_ou_odds')} AS prob_ou_under,
         {_implied('pinnacle_ml_home')} + {_implied('pinnacle_ml_away')} - 1 AS vig_ml,
         coalesce({_implied('home_spread_odds')}, 0) + coalesce({_implied('away_spread_odds')}, 0) - 1 AS vig_spread,
         coalesce({_implied('home_ou_odds')}, 0) + coalesce({_implied('away_ou_odds')}, 0) - 1 AS vig_ou
  FROM games
)"""

BOX_ROWS = f"""
box_all AS (
  SELECT try_strptime(substr(GAME_DATE_EST, 1, 10), '%Y-%m-%d')::DATE AS game_date,
         {_count('GAME_SEQUENCE')} AS game_sequence, {_pad('GAME_ID')} AS game_id, TEAM_ID AS team_id,
         TEAM_ABBREVIATION AS team_abbr, TEAM_CITY_NAME AS team_city, TEAM_WINS_LOSSES AS team_record,
         {', '.join(f"{_count(c)} AS {c.lower()}" for c in _BOX_COUNTS)},
         {_num('FG_PCT')} AS fg_pct, {_num('FT_PCT')} AS ft_pct, {_num('FG3_PCT')} AS fg3_pct,
         {_count('AST')} AS ast, {_count('REB')} AS reb, {_count('TOV')} AS tov
  FROM box_scores
),
box AS (SELECT * FROM box_all WHERE team_abbr IS NOT NULL AND pts IS NOT NULL),
box_rows AS (SELECT DISTINCT * FROM box),
team_ids AS (
  SELECT team_abbr, arg_min(team_id, (game_date IS NULL, game_date, game_id, team_id)) AS team_id
  FROM box GROUP BY team_abbr
),
coded AS (
  SELECT g.*, ha.team_abbr AS home_abbr, aa.team_abbr AS away_abbr
  FROM vig g LEFT JOIN team_aliases ha ON g.home_team = ha.team_name
             LEFT JOIN team_aliases aa ON g.away_team = aa.team_name
),
with_ids AS (
  SELECT c.*, hi.team_id AS home_team_id, ai.team_id AS away_team_id
  FROM coded c LEFT JOIN team_ids hi ON c.home_abbr = hi.team_abbr
               LEFT JOIN team_ids ai ON c.away_abbr = ai.team_abbr
),
paired AS (
  SELECT w.game_id, w.home_team_id, w.away_team_id,
         h.pts AS home_box_pts, h.fg_pct AS home_fg_pct, h.ft_pct AS home_ft_pct, h.fg3_pct AS home_fg3_pct,
         h.ast AS home_ast, h.reb AS home_reb, h.tov AS home_tov,
         a.pts AS away_box_pts, a.fg_pct AS away_fg_pct, a.ft_pct AS away_ft_pct, a.fg3_pct AS away_fg3_pct,
         a.ast AS away_ast, a.reb AS away_reb, a.tov AS away_tov
  FROM with_ids w JOIN box_rows h ON h.game_id = w.game_id AND h.team_id = w.home_team_id
                  JOIN box_rows a ON a.game_id = w.game_id AND a.team_id = w.away_team_id
),
single AS (
  SELECT game_id, CASE WHEN count(*) = 1 THEN max(home_box_pts) END AS hb,
         CASE WHEN count(*) = 1 THEN max(away_box_pts) END AS ab
  FROM paired GROUP BY game_id
),
scored AS (
  SELECT w.*, CAST(coalesce(s.hb, w.home_feed_pts) AS INTEGER) AS home_pts,
         CAST(coalesce(s.ab, w.away_feed_pts) AS INTEGER) AS away_pts
  FROM with_ids w LEFT JOIN single s ON s.game_id = w.game_id
),
labelled AS (
  SELECT * EXCLUDE (total_pts), CAST(home_pts + away_pts AS INTEGER) AS total_pts,
         CAST(home_pts - away_pts AS DOUBLE) AS actual_margin,
         CASE WHEN home_pts - away_pts > 0 THEN 1 ELSE 0 END AS home_win,
         1 - CASE WHEN home_pts - away_pts > 0 THEN 1 ELSE 0 END AS away_win,
         CASE WHEN home_pts - away_pts + home_spread > 0 THEN 1 ELSE 0 END AS home_spread_cover,
         CASE WHEN away_pts - home_pts + away_spread > 0 THEN 1 ELSE 0 END AS away_spread_cover,
         CASE WHEN home_pts + away_pts > ou_line THEN 1 ELSE 0 END AS ou_over_win,
         CASE WHEN home_pts + away_pts < ou_line THEN 1 ELSE 0 END AS ou_under_win
  FROM scored
)"""

_BETS = [("ml", "home", "home_abbr", "NULL", "pinnacle_ml_home", "home_pts - away_pts"),
         ("ml", "away", "away_abbr", "NULL", "pinnacle_ml_away", "away_pts - home_pts"),
         ("spread", "home", "home_abbr", "home_spread", "home_spread_odds", "home_pts - away_pts + home_spread"),
         ("spread", "away", "away_abbr", "away_spread", "away_spread_odds", "away_pts - home_pts + away_spread"),
         ("ou", "home", "home_abbr", "ou_line", "home_ou_odds", "home_pts + away_pts - ou_line"),
         ("ou", "away", "away_abbr", "ou_line", "away_ou_odds", "ou_line - home_pts - away_pts")]

LEDGER = """
cand AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT game_id, season, game_date, '{bt}' AS bet_type, '{side}' AS side, {team} AS team, "
    f"CAST({line} AS DOUBLE) AS line, CAST({odds} AS DOUBLE) AS odds, CAST({edge} AS DOUBLE) AS edge, "
    f"percent_bet_ml_home, percent_bet_ml_away FROM labelled"
    for bt, side, team, line, odds, edge in _BETS) + f"""
),
ledger AS (
  SELECT game_id, season, game_date, bet_type, side, team, line, odds, 100.0 AS bet_amount,
         CASE WHEN edge > 0 THEN 'win' WHEN edge < 0 THEN 'loss' ELSE 'push' END AS result,
         CASE WHEN edge > 0 THEN 100.0 * {_payout('odds')} WHEN edge < 0 THEN -100.0 ELSE 0.0 END AS profit,
         percent_bet_ml_home, percent_bet_ml_away
  FROM cand
  WHERE odds IS NOT NULL AND edge IS NOT NULL AND (bet_type = 'ml' OR line IS NOT NULL)
)"""


def with_ctes(*parts: str, select: str) -> str:
    return "WITH " + ",".join(parts) + "\n" + select


GAME_COLUMNS_SQL = ("game_id, game_date, season, home_team, away_team, pinnacle_ml_home, pinnacle_ml_away, "
                    "avg_ml_home, avg_ml_away, home_spread, away_spread, home_spread_odds, away_spread_odds, "
                    "pinnacle_total, ou_line, avg_total, home_ou_odds, away_ou_odds, percent_bet_ml_home, "
                    "percent_bet_ml_away, percent_bet_spread_home, percent_bet_spread_away, "
                    "percent_bet_ou_home, percent_bet_ou_away, home_feed_pts, away_feed_pts, total_pts")

STRATEGY_STATS_SQL = """
  count(*) AS total_bets, count(*) FILTER (WHERE result = 'win') AS wins,
  count(*) FILTER (WHERE result = 'loss') AS losses, count(*) FILTER (WHERE result = 'push') AS pushes,
  coalesce(sum(bet_amount), 0) AS total_wagered, coalesce(sum(bet_amount), 0) + coalesce(sum(profit), 0) AS total_return,
  CASE WHEN coalesce(sum(bet_amount), 0) = 0 THEN 0 ELSE sum(profit) / sum(bet_amount) END AS roi,
  min(equity - peak) AS max_drawdown,
  CASE WHEN stddev_samp(profit / bet_amount) IS NULL OR stddev_samp(profit / bet_amount) = 0 THEN 0
       ELSE avg(profit / bet_amount) / stddev_samp(profit / bet_amount) END AS sharpe_ratio"""


def _strategy_curve(where: str, keys: str) -> str:
    part = f"PARTITION BY {keys}" if keys else ""
    return f"""
picked AS (SELECT * FROM ledger WHERE {where}),
curve AS (
  SELECT *, sum(profit) OVER w AS equity, max(sum_profit) OVER w AS peak
  FROM (SELECT *, sum(profit) OVER w0 AS sum_profit FROM picked
        WINDOW w0 AS ({part} ORDER BY game_date, game_id, bet_type, side
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
  WINDOW w AS ({part} ORDER BY game_date, game_id, bet_type, side
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""


FAVORITES_WHERE = "bet_type = 'ml' AND odds < 0"
FADE_WHERE = "bet_type = 'ml' AND odds > 0 AND (percent_bet_ml_home > 65 OR percent_bet_ml_away > 65)"

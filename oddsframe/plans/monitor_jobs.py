"""Jobs that watch feeds, line-ups, prices and models over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsframe.models.walk_forward import walk_forward
from oddsframe.operators import bets as b
from oddsframe.operators import features
from oddsframe.operators.lineups import lineup_absences
from oddsframe.operators.monitoring import model_drift, team_records_check
from oddsframe.plans import pipeline as p
from oddsframe.plans import sql_statements as R
from oddsframe.session import job_dir
from oddsframe.sources.box_scores import parse_box_scores
from oddsframe.sources.tables import read_feed, stream_source, write_table
from oddsframe.streaming.live_odds import run_live_odds

# Raised when the state or table of the stream changes in form; it then starts anew.
LIVE_VERSION = 1


def monitor_model_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and drift of the prediction model per month."""
    return model_drift(read_feed(spark, data_dir, "game_predictions"))


def team_records_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The box-score feed's win-loss records against final scores."""
    return team_records_check(parse_box_scores(p.box_raw(spark, data_dir)), p.odds_rows(spark, data_dir))


def lineup_absences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent shooting that is missing from each line-up."""
    return lineup_absences(p.shots(spark, data_dir))


def pregame_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features that a prediction request carries, per game and side."""
    rested = features.rest_days(features.team_games(p.coded_games(spark, data_dir)))
    return features.pregame_features(
        rested, p.games_vig(spark, data_dir), features.matchup_features(p.paired_box(spark, data_dir)),
        b.distinct_bets(read_feed(spark, data_dir, "wagers")), b.latest_public_split(read_feed(spark, data_dir, "public_splits")))


def track_live_odds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly prices per game and team from the stream of placed bets."""
    root = job_dir(spark, data_dir, "streams", f"live_odds_v{LIVE_VERSION}")
    folder, file_glob = stream_source(spark, data_dir, "wagers")
    return run_live_odds(spark, folder, root + "/table", root + "/_checkpoint", file_glob=file_glob)


def backtest_walk_forward_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bet every season with models trained on the seasons before it."""
    games = write_table(p.labelled_games(spark, data_dir), job_dir(spark, data_dir, "published", "walk_forward_games"))
    return write_table(walk_forward(games), job_dir(spark, data_dir, "published", "walk_forward"))


# ------------------------------------------------ SQL statements of results
# Independent single-node SQL statements of what the jobs above return.

MONITOR_MODEL_DRIFT_SQL = f"""
WITH m AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, year(date) - CASE WHEN month(date) < 7 THEN 1 ELSE 0 END AS season,
         model_prob AS p, coalesce({R._implied('moneyline')}, 0.5) AS q, actual_outcome AS y FROM game_predictions),
base AS (SELECT * FROM m WHERE season = (SELECT min(season) FROM m)),
points AS (SELECT DISTINCT 'p' AS what, p AS v FROM m UNION SELECT DISTINCT 'q', q FROM m),
below AS (SELECT what, v, (SELECT avg(CASE WHEN CASE WHAT WHEN 'p' THEN p ELSE q END <= v THEN 1.0 ELSE 0.0 END) FROM base) AS share
          FROM points),
gaps AS (SELECT month, what, v, abs(avg(CASE WHEN CASE what WHEN 'p' THEN p ELSE q END <= v THEN 1.0 ELSE 0.0 END) - any_value(share)) AS gap
         FROM m CROSS JOIN below GROUP BY month, what, v),
shifts AS (SELECT month, max(gap) FILTER (WHERE what = 'p') AS prob_shift, max(gap) FILTER (WHERE what = 'q') AS price_shift
           FROM gaps GROUP BY month)
SELECT month, count(*) AS predictions, count(y) AS settled, avg((p - y) * (p - y)) AS brier, avg((q - y) * (q - y)) AS market_brier,
       any_value(prob_shift) AS prob_shift, any_value(price_shift) AS price_shift
FROM m JOIN shifts USING (month) GROUP BY month"""

TEAM_RECORDS_CHECK_SQL = R.with_ctes(R.ODDS_ROWS, R.BOX_ROWS, f"""
rows AS (SELECT DISTINCT ON (game_id, team_id) game_id, team_id, game_date, trim(team_record) AS record, pts FROM box_all),
known AS (SELECT game_id, min(game_date) AS d, bool_or(feed = 'playoff') AS playoff FROM odds GROUP BY game_id),
dated AS (SELECT r.*, coalesce((SELECT min(x.game_date) FROM rows x WHERE x.game_id = r.game_id), k.d) AS day,
                 coalesce(k.playoff, false) AS playoff,
                 CASE WHEN (SELECT count(*) FROM rows x WHERE x.game_id = r.game_id) = 2 THEN
                   r.pts - (SELECT max(x.pts) FROM rows x WHERE x.game_id = r.game_id AND x.team_id <> r.team_id) END AS margin
          FROM rows r LEFT JOIN known k ON k.game_id = r.game_id),
played AS (SELECT *, {R._season('day')} AS season FROM dated WHERE day IS NOT NULL),
counted AS (
  SELECT season, team_id, game_id, day AS game_date,
         CASE WHEN regexp_full_match(record, '[0-9]+-[0-9]+') THEN CAST(split_part(record, '-', 1) AS INTEGER) END AS feed_wins,
         CASE WHEN regexp_full_match(record, '[0-9]+-[0-9]+') THEN CAST(split_part(record, '-', 2) AS INTEGER) END AS feed_losses,
         count(*) FILTER (WHERE NOT playoff AND margin > 0) OVER w AS wins,
         count(*) FILTER (WHERE NOT playoff AND margin < 0) OVER w AS losses,
         count(*) FILTER (WHERE NOT playoff AND (margin IS NULL OR margin = 0)) OVER w AS unknown
  FROM played WINDOW w AS (PARTITION BY team_id, season ORDER BY day, game_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))""",
    select="""
SELECT *, CASE WHEN feed_wins IS NULL THEN NULL WHEN feed_wins < wins OR feed_losses < losses
               OR feed_wins + feed_losses <> wins + losses + unknown THEN 1 ELSE 0 END AS record_error FROM counted""")

LINEUP_ABSENCES_SQL = f"""
WITH shots AS (
  SELECT DISTINCT ON (GAME_ID, GAME_EVENT_ID) {R._pad('GAME_ID')} AS game_id, TEAM_ID AS team_id, PLAYER_ID AS player_id,
         try_strptime(GAME_DATE, '%Y%m%d')::DATE AS d FROM shot_log),
named AS (SELECT * FROM shots WHERE game_id IS NOT NULL AND team_id IS NOT NULL AND player_id <> '0' AND d IS NOT NULL),
games AS (SELECT game_id, team_id, min(d) AS game_date, row_number() OVER (PARTITION BY team_id ORDER BY min(d), game_id) AS nth
          FROM named GROUP BY game_id, team_id),
usage AS (SELECT g.game_id, g.team_id, s.player_id, count(*) AS shots,
                 EXISTS (SELECT 1 FROM named x WHERE x.game_id = g.game_id AND x.team_id = g.team_id AND x.player_id = s.player_id) AS plays
          FROM games g JOIN games e ON e.team_id = g.team_id AND e.nth BETWEEN g.nth - 10 AND g.nth - 1
                       JOIN named s ON s.game_id = e.game_id AND s.team_id = e.team_id GROUP BY ALL),
summed AS (SELECT game_id, team_id, sum(shots) AS total, coalesce(sum(shots) FILTER (WHERE plays), 0) AS available,
                  count(*) FILTER (WHERE NOT plays) AS absent FROM usage GROUP BY game_id, team_id),
top AS (SELECT DISTINCT ON (game_id, team_id) game_id, team_id, player_id, shots FROM usage WHERE NOT plays
        ORDER BY game_id, team_id, shots DESC, player_id)
SELECT g.game_id, g.team_id, g.game_date, CAST(least(g.nth - 1, 10) AS INTEGER) AS games_used, available / total AS available_share,
       coalesce(absent, 0) AS absent_players, t.player_id AS top_absent_player, t.shots / total AS top_absent_share
FROM games g LEFT JOIN summed s ON s.game_id = g.game_id AND s.team_id = g.team_id
             LEFT JOIN top t ON t.game_id = g.game_id AND t.team_id = g.team_id"""

PREGAME_FEATURES_SQL = R.with_ctes(R.ODDS_ROWS, R.BOX_ROWS, f"""
sides AS (SELECT game_id, 'home' AS side, home_abbr AS team_abbr, season, game_date, prob_ml_home AS implied_prob FROM coded
          UNION ALL SELECT game_id, 'away', away_abbr, season, game_date, prob_ml_away FROM coded),
rested AS (SELECT *, CASE WHEN game_date - lag(game_date) OVER (PARTITION BY team_abbr, season ORDER BY game_date, game_id, side) = 1
                          THEN 1 ELSE 0 END AS back_to_back_flag FROM sides WHERE team_abbr IS NOT NULL),
paces AS (SELECT game_id, max((home_ast + home_tov + away_ast + away_tov) / 2.0) AS pace FROM paired GROUP BY game_id
          HAVING count(home_ast + home_tov + away_ast + away_tov) = 1),
played AS (SELECT team_abbr, game_id, game_date, pace, row_number() OVER (PARTITION BY team_abbr ORDER BY game_date, game_id) AS nth
           FROM (SELECT DISTINCT team_abbr, game_id, game_date FROM rested) LEFT JOIN paces USING (game_id)),
recent AS (SELECT p.team_abbr, p.game_id, avg(e.pace) AS pace_last_10 FROM played p LEFT JOIN played e
           ON e.team_abbr = p.team_abbr AND e.nth BETWEEN p.nth - 10 AND p.nth - 1 GROUP BY 1, 2),
shares AS (SELECT {R._pad('game_id')} AS game_id, team AS team_abbr, arg_max_null(public_pct, captured_at) AS public_pct
           FROM public_splits GROUP BY 1, 2),
moves AS (SELECT game_id, team AS team_abbr, avg(close_odds - open_odds) AS odds_movement
          FROM (SELECT DISTINCT ON (bet_id) {R._pad('game_id')} AS game_id, team, open_odds, close_odds FROM wagers) GROUP BY 1, 2)""",
    select="""
SELECT game_id, side, team_abbr, game_date, implied_prob, public_pct, odds_movement, back_to_back_flag, pace_last_10
FROM rested LEFT JOIN recent USING (game_id, team_abbr) LEFT JOIN shares USING (game_id, team_abbr)
            LEFT JOIN moves USING (game_id, team_abbr)""")

TRACK_LIVE_ODDS_SQL = f"""
WITH b AS (SELECT DISTINCT ON (bet_id) bet_id, placed_at, {R._pad('game_id')} AS game_id, team, moneyline
           FROM wagers WHERE moneyline IS NOT NULL),
h AS (SELECT game_id, team, date_trunc('hour', placed_at) AS hour_start, count(*) AS bets,
             first(moneyline ORDER BY placed_at, bet_id) AS first_odds, last(moneyline ORDER BY placed_at, bet_id) AS last_odds,
             min({R._implied('moneyline')}) AS low_prob, max({R._implied('moneyline')}) AS high_prob FROM b GROUP BY 1, 2, 3)
SELECT *, {R._implied('last_odds')} - {R._implied('first_odds')} AS prob_change FROM h"""

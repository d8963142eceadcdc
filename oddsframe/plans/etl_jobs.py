"""Jobs that clean the feeds and build the game-level tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsframe.operators import features, games as g, shots as shot_ops
from oddsframe.operators.cleaning import find_game_id_column
from oddsframe.functions.ids import normalize_game_id
from oddsframe.plans import pipeline as p
from oddsframe.plans import published
from oddsframe.plans import sql_statements as R
from oddsframe.session import job_dir
from oddsframe.sources import box_scores as box_src
from oddsframe.sources import odds as odds_src
from oddsframe.sources.tables import read_feed, write_table

log = logging.getLogger(__name__)


def ingest_odds_feed_job(spark: SparkSession, data_dir: str, start: str = odds_src.ODDS_START,
                         end: str = odds_src.ODDS_END) -> DataFrame:
    """Stage the odds feed: typed team-side rows of one date window."""
    staged = odds_src.clean_odds(p.odds_raw(spark, data_dir), start, end)
    return write_table(staged, job_dir(spark, data_dir, "staged", "odds"))


def ingest_box_scores_job(spark: SparkSession, data_dir: str, start: str = box_src.BOX_START,
                          end: str = box_src.BOX_END) -> DataFrame:
    """Stage the box-score feed: typed game-team rows of one date window."""
    staged = box_src.clean_box_scores(p.box_raw(spark, data_dir), start, end)
    return write_table(staged, job_dir(spark, data_dir, "staged", "box_scores"))


def ingest_shot_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the shot feed: typed shots with game, team and player."""
    from oddsframe.sources import shots as shot_src
    from oddsframe.sources.tables import table_path

    raw = shot_src.read_shot_feed(spark, table_path(data_dir, "shot_log"))
    return write_table(shot_src.clean_shots(raw), job_dir(spark, data_dir, "staged", "shots"))


GAME_ID_FEEDS = ["odds_lines", "box_scores", "shot_log", "wagers", "public_splits", "game_predictions"]


def normalize_game_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite each feed with repaired game ids to a new location, and report
    per feed and raw id what the id becomes and how many rows hold it."""
    reports = []
    for name in GAME_ID_FEEDS:
        feed = read_feed(spark, data_dir, name)
        id_col = find_game_id_column(feed)
        if id_col is None:
            log.info("feed %s has no game id column; skipped", name)
            continue
        repaired = feed.withColumn(id_col, normalize_game_id(id_col))
        repaired.write.mode("overwrite").parquet(job_dir(spark, data_dir, "repaired_ids", name))
        reports.append(feed.filter(F.col(id_col).isNotNull())
                       .groupBy(F.col(id_col).alias("raw_id")).agg(F.count(F.lit(1)).alias("rows"))
                       .select(F.lit(name).alias("source"), "raw_id",
                               normalize_game_id("raw_id").alias("game_id"), "rows"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def pair_odds_sides_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.games(spark, data_dir)


def line_movement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening against current moneyline of every game side."""
    return g.line_movement(p.odds_rows(spark, data_dir))


def map_team_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.map_team_names(p.odds_rows(spark, data_dir), p.aliases(spark, data_dir))


def unmapped_teams_job(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    return g.unmapped_teams(p.games(spark, data_dir), p.aliases(spark, data_dir), strict=strict)


def team_id_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    box_all = box_src.clean_box_scores(p.box_raw(spark, data_dir), None, None)
    return g.team_id_lookup(box_all)


def pair_box_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.paired_box(spark, data_dir)


def pair_scores_by_sequence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.pair_scores_by_sequence(p.box_rows(spark, data_dir))


def join_odds_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    with_ids = p.games_with_ids(spark, data_dir)
    return g.join_odds_scores(p.games(spark, data_dir), p.paired_box(spark, data_dir, with_ids))


def shot_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shot_ops.shot_profiles(p.shots(spark, data_dir))


def shooting_over_expected_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's points per season above those expected from where they shot."""
    return shot_ops.shooting_over_expected(p.shots(spark, data_dir))


def attach_shot_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles = shot_ops.shot_profiles(p.shots(spark, data_dir))
    return shot_ops.attach_shot_profiles(p.games_with_ids(spark, data_dir), profiles)


def shot_mix_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shot_ops.shot_mix_grid(shot_ops.shot_profiles(p.shots(spark, data_dir)))


def market_vig_job(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    return p.games_vig(spark, data_dir, strict).select("game_id", *features.VIG_COLUMNS)


OUTCOME_COLUMNS = ["game_id", "home_pts", "away_pts", "total_pts", "actual_margin",
                   *features.LABEL_COLUMNS]


def outcome_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.labelled_games(spark, data_dir, with_vig=False).select(*OUTCOME_COLUMNS)


RESULT_COLUMNS = ["game_id", "home_team_id", "away_team_id", "home_pts", "away_pts",
                  "actual_margin", "home_win", "away_win"]


def game_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the master games table and its results projection, both
    partitioned by season and replacing earlier versions; returns the
    results table."""
    results = published.games(spark, data_dir, anew=True).select(*RESULT_COLUMNS, "season")
    stored = write_table(results, job_dir(spark, data_dir, "published", "game_results"),
                            partition_by=["season"])
    return stored.select(*RESULT_COLUMNS)


def games_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row per game with everything known of it."""
    return write_table(p.full_games(spark, data_dir), job_dir(spark, data_dir, "published", "games_full"), partition_by=["season"])


MATCHUP_COLUMNS = ["game_id", "estimated_pace", "fg_pct_diff", "fg3_pct_diff", "reb_diff",
                   "home_ast_tov", "away_ast_tov"]


def matchup_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.matchup_features(p.paired_box(spark, data_dir)).select(*MATCHUP_COLUMNS)


def efficiency_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rated = features.efficiency_ratings(features.matchup_features(p.paired_box(spark, data_dir)))
    return rated.select("game_id", "possessions", "home_off_rating", "home_def_rating",
                        "away_off_rating", "away_def_rating")


def rest_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = features.team_games(p.coded_games(spark, data_dir))
    return features.rest_days(rows).select("game_id", "side", "team_abbr", "season", "game_date",
                                           "rest_days", "back_to_back")


def trailing_form_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return features.trailing_form(p.box_rows(spark, data_dir), n)


# ------------------------------------------------ SQL statements of results
# Independent single-node SQL statements of what the jobs above return.

PAIR_ODDS_SIDES_SQL = R.with_ctes(R.ODDS_ROWS, select=f"SELECT {R.GAME_COLUMNS_SQL} FROM games")

MARKET_VIG_SQL = R.with_ctes(R.ODDS_ROWS, select="""
SELECT game_id, prob_ml_home, prob_ml_away, prob_spread_home, prob_spread_away, prob_ou_over, prob_ou_under,
       vig_ml, vig_spread, vig_ou FROM vig""")

INGEST_ODDS_FEED_SQL = R.with_ctes(R.ODDS_ROWS, select=f"""
SELECT game_date, {R._season('game_date')} AS season, game_id, location, side, team, opp_team, pinnacle_ml,
       average_line_ml, pinnacle_line_spread, pinnacle_odds_spread, average_line_spread, average_odds_spread,
       pinnacle_line_ou, pinnacle_odds_ou, average_line_ou, average_odds_ou, percent_bet_ml,
       percent_bet_spread, percent_bet_ou, pts, total, feed, ingested_at
FROM odds WHERE game_date BETWEEN DATE '2018-07-01' AND DATE '2019-06-30'""")

INGEST_BOX_SCORES_SQL = R.with_ctes(R.ODDS_ROWS, R.BOX_ROWS, select="""
SELECT * FROM box WHERE game_date BETWEEN DATE '2018-10-01' AND DATE '2019-06-30'""")

MAP_TEAM_NAMES_SQL = """
SELECT n.team_name, a.team_abbr
FROM (SELECT DISTINCT Team AS team_name FROM odds_lines WHERE Team IS NOT NULL
      UNION SELECT DISTINCT OppTeam FROM odds_lines WHERE OppTeam IS NOT NULL) n
LEFT JOIN team_aliases a ON a.team_name = n.team_name"""

UNMAPPED_TEAMS_SQL = R.with_ctes(R.ODDS_ROWS, R.BOX_ROWS, select="""
SELECT game_id, home_team, away_team, home_abbr, away_abbr FROM coded
WHERE home_abbr IS NULL OR away_abbr IS NULL""")

TEAM_ID_LOOKUP_SQL = R.with_ctes(R.ODDS_ROWS, R.BOX_ROWS, select="SELECT team_abbr, team_id FROM team_ids")

PAIR_BOX_SCORES_SQL = R.with_ctes(R.ODDS_ROWS, R.BOX_ROWS, select="SELECT * FROM paired")

OUTCOME_LABELS_SQL = R.with_ctes(R.ODDS_ROWS, R.BOX_ROWS, select="""
SELECT game_id, home_pts, away_pts, total_pts, actual_margin, home_win, away_win, home_spread_cover,
       away_spread_cover, ou_over_win, ou_under_win FROM labelled""")

GAME_RESULTS_SQL = R.with_ctes(R.ODDS_ROWS, R.BOX_ROWS, select="""
SELECT game_id, home_team_id, away_team_id, home_pts, away_pts, actual_margin, home_win, away_win FROM labelled""")

MATCHUP_FEATURES_SQL = R.with_ctes(R.ODDS_ROWS, R.BOX_ROWS, select="""
SELECT game_id, (home_ast + home_tov + away_ast + away_tov) / 2.0 AS estimated_pace,
       home_fg_pct - away_fg_pct AS fg_pct_diff, home_fg3_pct - away_fg3_pct AS fg3_pct_diff,
       CAST(home_reb - away_reb AS DOUBLE) AS reb_diff, home_ast / (home_tov + 1.0) AS home_ast_tov,
       away_ast / (away_tov + 1.0) AS away_ast_tov
FROM paired""")

SHOT_PROFILES_SQL = f"""
WITH shots AS (
  SELECT DISTINCT ON (GAME_ID, GAME_EVENT_ID) {R._pad('GAME_ID')} AS game_id, TEAM_ID AS team_id,
         SHOT_TYPE AS shot_type, coalesce(SHOT_MADE, false) AS made, SHOT_DISTANCE AS d
  FROM shot_log WHERE GAME_ID IS NOT NULL AND TEAM_ID IS NOT NULL AND PLAYER_ID IS NOT NULL
), agg AS (
  SELECT game_id, team_id, count(*) AS shots_attempts, count(*) FILTER (WHERE made) AS shots_made,
         count(*) FILTER (WHERE shot_type = '3PT') AS threes_attempts,
         count(*) FILTER (WHERE shot_type = '3PT' AND made) AS threes_made, avg(d) AS avg_shot_distance,
         count(*) FILTER (WHERE d <= 4) AS at_rim_attempts, count(*) FILTER (WHERE d > 4 AND d < 22) AS midrange_attempts,
         count(*) FILTER (WHERE d >= 22) AS three_plus_attempts
  FROM shots GROUP BY game_id, team_id
)
SELECT *, shots_made / shots_attempts AS fg_pct,
       CASE WHEN threes_attempts > 0 THEN threes_made / threes_attempts END AS three_pct,
       at_rim_attempts / shots_attempts AS rim_freq, midrange_attempts / shots_attempts AS mid_freq,
       three_plus_attempts / shots_attempts AS three_plus_freq
FROM agg"""

REST_DAYS_SQL = R.with_ctes(R.ODDS_ROWS, R.BOX_ROWS, select="""
SELECT game_id, side, team_abbr, season, game_date,
       CAST(game_date - max(game_date) OVER earlier AS INTEGER) AS rest_days,
       CASE WHEN game_date - max(game_date) OVER earlier = 1 THEN 1 ELSE 0 END AS back_to_back
FROM (SELECT game_id, 'home' AS side, home_abbr AS team_abbr, season, game_date FROM coded
      UNION ALL SELECT game_id, 'away', away_abbr, season, game_date FROM coded)
WHERE team_abbr IS NOT NULL
WINDOW earlier AS (PARTITION BY team_abbr, season ORDER BY game_date, game_id
                   GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)""")

TRAILING_FORM_SQL = R.with_ctes(R.ODDS_ROWS, R.BOX_ROWS, select="""
SELECT game_id, team_id, game_date, CAST(count(*) OVER w AS INTEGER) AS games_used,
       avg(pts) OVER w AS form_pts, avg(fg_pct) OVER w AS form_fg_pct, avg(fg3_pct) OVER w AS form_fg3_pct,
       avg(reb) OVER w AS form_reb, avg(ast) OVER w AS form_ast, avg(tov) OVER w AS form_tov
FROM box_rows WHERE game_date IS NOT NULL
WINDOW w AS (PARTITION BY team_id ORDER BY game_date, game_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)""")

JOIN_ODDS_SCORES_SQL = R.with_ctes(R.ODDS_ROWS, R.BOX_ROWS, select=f"""
SELECT g.*, p.* EXCLUDE (game_id) FROM (SELECT {R.GAME_COLUMNS_SQL} FROM games) g JOIN paired p USING (game_id)""")

EFFICIENCY_RATINGS_SQL = R.with_ctes(R.ODDS_ROWS, R.BOX_ROWS, select="""
SELECT game_id, pace AS possessions,
       CASE WHEN pace <> 0 THEN 100.0 * home_box_pts / pace END AS home_off_rating,
       CASE WHEN pace <> 0 THEN 100.0 * away_box_pts / pace END AS home_def_rating,
       CASE WHEN pace <> 0 THEN 100.0 * away_box_pts / pace END AS away_off_rating,
       CASE WHEN pace <> 0 THEN 100.0 * home_box_pts / pace END AS away_def_rating
FROM (SELECT *, (home_ast + home_tov + away_ast + away_tov) / 2.0 AS pace FROM paired)""")

PAIR_SCORES_BY_SEQUENCE_SQL = R.with_ctes(R.ODDS_ROWS, R.BOX_ROWS, select="""
SELECT h.game_id, h.team_id AS home_team_id, a.team_id AS away_team_id,
       h.pts AS home_box_pts, h.fg_pct AS home_fg_pct, h.ft_pct AS home_ft_pct, h.fg3_pct AS home_fg3_pct,
       h.ast AS home_ast, h.reb AS home_reb, h.tov AS home_tov,
       a.pts AS away_box_pts, a.fg_pct AS away_fg_pct, a.ft_pct AS away_ft_pct, a.fg3_pct AS away_fg3_pct,
       a.ast AS away_ast, a.reb AS away_reb, a.tov AS away_tov
FROM box_rows h JOIN box_rows a ON h.game_id = a.game_id AND h.game_sequence = 1 AND a.game_sequence = 2""")

SHOOTING_OVER_EXPECTED_SQL = f"""
WITH shots AS (
  SELECT DISTINCT ON (GAME_ID, GAME_EVENT_ID) try_strptime(GAME_DATE, '%Y%m%d')::DATE AS d, PLAYER_ID AS player_id,
         CASE SHOT_TYPE WHEN '2PT' THEN 2 WHEN '3PT' THEN 3 END AS worth, SHOT_MADE::INT AS made, floor(SHOT_DISTANCE) AS foot
  FROM shot_log WHERE GAME_ID IS NOT NULL AND TEAM_ID IS NOT NULL AND PLAYER_ID IS NOT NULL
), rated AS (
  SELECT *, worth * avg(made) OVER (PARTITION BY season, worth, foot) AS expected
  FROM (SELECT *, {R._season('d')} AS season FROM shots)
  WHERE d IS NOT NULL AND worth IS NOT NULL AND made IS NOT NULL AND foot IS NOT NULL
)
SELECT season, player_id, count(*) AS attempts, sum(worth * made) AS points, sum(expected) AS expected_points,
       sum(worth * made) - sum(expected) AS points_added
FROM rated GROUP BY season, player_id"""

INGEST_SHOT_LOG_SQL = f"""
SELECT {R._pad('GAME_ID')} AS game_id, try_strptime(GAME_DATE, '%Y%m%d')::DATE AS game_date, TEAM_ID AS team_id,
       PLAYER_ID AS player_id, PERIOD AS period, SHOT_TYPE AS shot_type, SHOT_MADE AS shot_made,
       SHOT_DISTANCE AS shot_distance, LOC_X AS loc_x, LOC_Y AS loc_y
FROM shot_log WHERE GAME_ID IS NOT NULL AND TEAM_ID IS NOT NULL AND PLAYER_ID IS NOT NULL"""

ATTACH_SHOT_PROFILES_SQL = R.with_ctes(R.ODDS_ROWS, R.BOX_ROWS, f"\nprof AS (SELECT * FROM ({SHOT_PROFILES_SQL}))", select="""
SELECT w.game_id,
       h.shots_attempts AS home_shots_attempts, h.shots_made AS home_shots_made,
       h.threes_attempts AS home_threes_attempts, h.threes_made AS home_threes_made,
       h.avg_shot_distance AS home_avg_shot_distance, h.at_rim_attempts AS home_at_rim_attempts,
       h.midrange_attempts AS home_midrange_attempts, h.three_plus_attempts AS home_three_plus_attempts,
       h.fg_pct AS home_shot_fg_pct, h.three_pct AS home_shot_three_pct, h.rim_freq AS home_rim_freq,
       h.mid_freq AS home_mid_freq, h.three_plus_freq AS home_three_plus_freq,
       a.shots_attempts AS away_shots_attempts, a.shots_made AS away_shots_made,
       a.threes_attempts AS away_threes_attempts, a.threes_made AS away_threes_made,
       a.avg_shot_distance AS away_avg_shot_distance, a.at_rim_attempts AS away_at_rim_attempts,
       a.midrange_attempts AS away_midrange_attempts, a.three_plus_attempts AS away_three_plus_attempts,
       a.fg_pct AS away_shot_fg_pct, a.three_pct AS away_shot_three_pct, a.rim_freq AS away_rim_freq,
       a.mid_freq AS away_mid_freq, a.three_plus_freq AS away_three_plus_freq
FROM with_ids w LEFT JOIN prof h ON h.game_id = w.game_id AND h.team_id = w.home_team_id
                LEFT JOIN prof a ON a.game_id = w.game_id AND a.team_id = w.away_team_id""")

SHOT_MIX_GRID_SQL = f"""
SELECT CAST(least(floor(10 * rim_freq), 9) AS INTEGER) AS rim_bin,
       CAST(least(floor(10 * three_plus_freq), 9) AS INTEGER) AS three_bin, count(*) AS team_games
FROM ({SHOT_PROFILES_SQL}) WHERE rim_freq IS NOT NULL AND three_plus_freq IS NOT NULL GROUP BY 1, 2"""

NORMALIZE_GAME_IDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS source, {col} AS raw_id, {R._pad(col)} AS game_id, count(*) AS rows "
    f"FROM {name} WHERE {col} IS NOT NULL GROUP BY {col}"
    for name, col in [("odds_lines", "GameId"), ("box_scores", "GAME_ID"), ("shot_log", "GAME_ID"),
                      ("wagers", "game_id"), ("public_splits", "game_id"), ("game_predictions", "game_id")])

ODDS_FEED_UPSERT_SQL = R.with_ctes(R.ODDS_ROWS, select=f"""
SELECT game_id, side, game_date, {R._season('game_date')} AS season, team, opp_team, pinnacle_ml, average_line_ml,
       pinnacle_line_spread, pinnacle_odds_spread, average_line_spread, average_odds_spread, pinnacle_line_ou,
       pinnacle_odds_ou, average_line_ou, average_odds_ou, percent_bet_ml, percent_bet_spread, percent_bet_ou,
       pts, total, feed, ingested_at
FROM cur""")

LINE_MOVEMENT_SQL = R.with_ctes(R.ODDS_ROWS, select=f"""
SELECT game_id, side, deliveries, opening_ml, current_ml, current_ml - opening_ml AS ml_change,
       {R._implied('current_ml')} - {R._implied('opening_ml')} AS implied_change
FROM (SELECT game_id, side, count(*) AS deliveries,
             first(pinnacle_ml ORDER BY ingested_at ASC, {R.TIE_ORDER.replace('DESC NULLS LAST', 'ASC NULLS FIRST')}) AS opening_ml,
             first(pinnacle_ml ORDER BY ingested_at DESC, {R.TIE_ORDER}) AS current_ml
      FROM odds WHERE side IS NOT NULL GROUP BY game_id, side)""")

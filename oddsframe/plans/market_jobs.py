"""Jobs over wagers, public splits, model predictions and requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsframe.functions.odds import implied_probability
from oddsframe.operators import bets as b
from oddsframe.operators import evaluation as ev
from oddsframe.operators import pricing as pr
from oddsframe.operators import profiling as prof
from oddsframe.operators import requests as rq
from oddsframe.plans import pipeline as p
from oddsframe.plans import sql_statements as R
from oddsframe.session import job_dir
from oddsframe.sources.tables import read_feed, write_table


def _bets(spark: SparkSession, data_dir: str) -> DataFrame:
    return b.distinct_bets(read_feed(spark, data_dir, "wagers"))


def _splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "public_splits")


def _preds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "game_predictions")


# ------------------------------------------------------------------ wagers


def fill_odds_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return b.fill_odds_gaps(_bets(spark, data_dir)).select("bet_id", "game_id", "open_odds", "close_odds")


def bet_signals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return b.bet_signals(_bets(spark, data_dir), _splits(spark, data_dir))


def fill_public_share_median_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return b.fill_public_share_median(_splits(spark, data_dir))


def bets_modeling_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the bet-level modelling table."""
    table = b.bets_modeling_table(_bets(spark, data_dir), p.games(spark, data_dir), _splits(spark, data_dir))
    return write_table(table, job_dir(spark, data_dir, "published", "bets_modeling_table"))


def implied_probabilities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return b.implied_probabilities(_bets(spark, data_dir))


def payout_multipliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return b.payout_multipliers(_bets(spark, data_dir))


def profile_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.profile_table(read_feed(spark, data_dir, "wagers"))


def class_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.class_balance(_bets(spark, data_dir), "outcome").select("outcome", "rows", "share")


def box_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    bets = _bets(spark, data_dir).filter(F.col("outcome").isNotNull() & F.col("moneyline").isNotNull())
    values = bets.select("outcome", implied_probability("moneyline").alias("implied_prob"))
    return prof.box_stats(values, "implied_prob", "outcome")


def density_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.density_curve(_splits(spark, data_dir), "public_pct")


HISTOGRAM_BINS = {"percent_bet_ml_home": 30, "home_spread": 50, "vig_ml": 30, "vig_spread": 30,
                  "vig_ou": 30, "shot_distance": 30}


def histogram_bins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histograms of public share, spread, the three margins and
    shot distance."""
    games = p.games_vig(spark, data_dir)
    game_measures = ["percent_bet_ml_home", "home_spread", "vig_ml", "vig_spread", "vig_ou"]
    values = games.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
        for m in game_measures])).alias("m")).select("m.*")
    from oddsframe.sources import shots as shot_src
    from oddsframe.sources.tables import table_path
    shots = shot_src.clean_shots(shot_src.read_shot_feed(spark, table_path(data_dir, "shot_log")))
    values = values.unionByName(shots.select(F.lit("shot_distance").alias("measure"),
                                             F.col("shot_distance").alias("value")))
    return prof.equal_width_histogram(values, HISTOGRAM_BINS)


def shot_distance_quantiles_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from oddsframe.sources import shots as shot_src
    from oddsframe.sources.tables import table_path
    shots = shot_src.clean_shots(shot_src.read_shot_feed(spark, table_path(data_dir, "shot_log")))
    shots = shots.filter(F.col("shot_type").isNotNull() & F.col("shot_distance").isNotNull())
    return prof.approx_quantiles(shots, "shot_distance", "shot_type")


# ------------------------------------------------------------- predictions


def ev_simulation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price, flag and settle every prediction with its running profit;
    writes the per-bet table and the daily profit table."""
    priced = write_table(pr.ev_simulation(_preds(spark, data_dir)),
                         job_dir(spark, data_dir, "published", "ev_bets"))
    daily = pr.daily_pnl(priced)
    daily_curve = pr.cumulative_ev(daily).join(daily, "date")
    write_table(daily_curve, job_dir(spark, data_dir, "published", "ev_daily"))
    return priced


def value_bet_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.value_bets(_preds(spark, data_dir)).select("game_id", "team", "expected_value", "bet_flag")


def realized_profit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.value_bets(_preds(spark, data_dir)).select("game_id", "team", "bet_flag", "profit")


def daily_pnl_job(spark: SparkSession, data_dir: str, placed_only: bool = False) -> DataFrame:
    return pr.daily_pnl(pr.value_bets(_preds(spark, data_dir)), placed_only)


def cumulative_ev_job(spark: SparkSession, data_dir: str, placed_only: bool = False) -> DataFrame:
    return pr.cumulative_ev(daily_pnl_job(spark, data_dir, placed_only))


def kelly_stakes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.kelly_stakes(_preds(spark, data_dir))


def fair_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.fair_lines(_preds(spark, data_dir))


def model_vs_market_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.model_vs_market(_preds(spark, data_dir))


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.scored_predictions(_preds(spark, data_dir))


def confusion_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_matrix(_scored(spark, data_dir))


def classification_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.classification_metrics(_scored(spark, data_dir))


def class_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.class_report(_scored(spark, data_dir))


def probability_losses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.probability_losses(_scored(spark, data_dir))


def roc_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_curve(_scored(spark, data_dir))


def roc_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_auc(_scored(spark, data_dir))


def calibration_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.calibration_curve(_scored(spark, data_dir))


def calibration_error_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.calibration_error(ev.calibration_curve(_scored(spark, data_dir)))


def threshold_roi_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.threshold_roi_sweep(_scored(spark, data_dir))


# ---------------------------------------------------------------- requests


def _validated(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.validate_requests(read_feed(spark, data_dir, "bet_requests"))


def validate_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every request and quarantine the invalid ones with their
    reason to a reject table."""
    validated = _validated(spark, data_dir)
    write_table(rq.rejected(validated), job_dir(spark, data_dir, "quarantine", "bet_requests"))
    return validated.select("request_id", "endpoint", "valid", "reason")


def parse_request_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.parse_request_features(_validated(spark, data_dir))


# ------------------------------------------------ SQL statements of results
# Independent single-node SQL statements of what the jobs above return.

_PRED = f"""
WITH p AS (
  SELECT *, model_prob * {R._payout('moneyline')} - (1 - model_prob) AS expected_value FROM game_predictions
), f AS (
  SELECT *, CASE WHEN expected_value >= 0.02 AND model_prob BETWEEN 0.40 AND 0.65 THEN 1 ELSE 0 END AS bet_flag FROM p
), v AS (
  SELECT *, CASE WHEN bet_flag = 0 THEN 0.0 WHEN actual_outcome = 1 THEN {R._payout('moneyline')} ELSE -1.0 END AS profit
  FROM f
), d AS (
  SELECT date, coalesce(sum(expected_value), 0) AS daily_ev, coalesce(sum(profit), 0) AS daily_profit,
         CAST(coalesce(sum(bet_flag), 0) AS BIGINT) AS num_bets
  FROM v GROUP BY date
)
"""

VALUE_BET_FLAGS_SQL = _PRED + "SELECT game_id, team, expected_value, bet_flag FROM v"
REALIZED_PROFIT_SQL = _PRED + "SELECT game_id, team, bet_flag, profit FROM v"
DAILY_PNL_SQL = _PRED + "SELECT * FROM d"
CUMULATIVE_EV_SQL = _PRED + """
SELECT date, sum(daily_ev) OVER w AS cum_ev, sum(daily_profit) OVER w AS cum_profit FROM d
WINDOW w AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
EV_SIMULATION_SQL = _PRED + """
SELECT date, game_id, team, model_prob, moneyline, expected_value, bet_flag, profit,
       sum(profit) OVER (ORDER BY date, game_id, team ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_profit
FROM v"""

KELLY_STAKES_SQL = f"""
SELECT game_id, team,
       CASE WHEN {R._payout('moneyline')} IS NULL OR {R._payout('moneyline')} = 0 THEN NULL
            ELSE round(greatest(0.0, 0.25 * ({R._payout('moneyline')} * model_prob - (1 - model_prob)) / {R._payout('moneyline')}), 4)
       END AS kelly_fraction
FROM game_predictions"""

FAIR_LINES_SQL = f"""
SELECT game_id, team, model_prob,
       CASE WHEN model_prob IN (0, 1) THEN NULL WHEN model_prob >= 0.5
            THEN CAST(trunc(-100.0 * model_prob / (1 - model_prob)) AS BIGINT)
            ELSE CAST(trunc(100.0 * (1 - model_prob) / model_prob) AS BIGINT) END AS fair_line,
       100.0 * ({R._implied('moneyline')} - model_prob) AS house_edge
FROM game_predictions"""

MODEL_VS_MARKET_SQL = f"""
SELECT game_id, team, actual_outcome, model_prob, coalesce({R._implied('moneyline')}, 0.5) AS market_prob,
       model_prob - coalesce({R._implied('moneyline')}, 0.5) AS edge
FROM game_predictions"""

_SCORED = """
WITH s AS (SELECT CAST(actual_outcome AS INTEGER) AS y, model_prob AS p FROM game_predictions
           WHERE actual_outcome IS NOT NULL),
c AS (SELECT count(*) FILTER (WHERE y = 1 AND p > 0.5) AS tp, count(*) FILTER (WHERE y = 0 AND p > 0.5) AS fp,
             count(*) FILTER (WHERE y = 1 AND p <= 0.5) AS fn, count(*) FILTER (WHERE y = 0 AND p <= 0.5) AS tn FROM s)
"""

CONFUSION_MATRIX_SQL = _SCORED + """
SELECT 0 AS actual, 0 AS predicted, tn AS count FROM c UNION ALL SELECT 0, 1, fp FROM c
UNION ALL SELECT 1, 0, fn FROM c UNION ALL SELECT 1, 1, tp FROM c"""

CLASSIFICATION_METRICS_SQL = _SCORED + """
SELECT accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM (SELECT CASE WHEN tp + fp + fn + tn = 0 THEN 0 ELSE (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
             CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall FROM c)"""

PROBABILITY_LOSSES_SQL = """
SELECT avg((p - y) * (p - y)) AS brier,
       -avg(y * ln(least(greatest(p, 2.220446049250313e-16), 1 - 2.220446049250313e-16))
            + (1 - y) * ln(1 - least(greatest(p, 2.220446049250313e-16), 1 - 2.220446049250313e-16))) AS log_loss
FROM (SELECT CAST(actual_outcome AS DOUBLE) AS y, model_prob AS p FROM game_predictions
      WHERE actual_outcome IS NOT NULL)"""

ROC_AUC_SQL = """
WITH s AS (SELECT actual_outcome AS y, model_prob AS p FROM game_predictions WHERE actual_outcome IS NOT NULL)
SELECT CASE WHEN sum(y) = 0 OR sum(1 - y) = 0 THEN NULL ELSE
       (SELECT sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0 END)
        FROM s a JOIN s b ON a.y = 1 AND b.y = 0) / (sum(y) * sum(1 - y)) END AS auc
FROM s"""

CALIBRATION_CURVE_SQL = """
SELECT CAST((p > 0.1e0)::INTEGER + (p > 0.2e0)::INTEGER + (p > 0.3e0)::INTEGER + (p > 0.4e0)::INTEGER
            + (p > 0.5e0)::INTEGER + (p > 0.6e0)::INTEGER + (p > 0.7e0)::INTEGER + (p > 0.8e0)::INTEGER
            + (p > 0.9e0)::INTEGER AS INTEGER) AS bin,
       count(*) AS count, avg(p) AS mean_predicted, avg(CAST(y AS DOUBLE)) AS observed_rate
FROM (SELECT actual_outcome AS y, model_prob AS p FROM game_predictions WHERE actual_outcome IS NOT NULL)
GROUP BY 1"""

CALIBRATION_ERROR_SQL = f"""
SELECT avg(abs(observed_rate - mean_predicted)) AS ece,
       sum(abs(observed_rate - mean_predicted) * count) / sum(count) AS ece_weighted
FROM ({CALIBRATION_CURVE_SQL})"""

THRESHOLD_ROI_SWEEP_SQL = """
WITH s AS (SELECT CAST(actual_outcome AS DOUBLE) AS y, model_prob AS p FROM game_predictions
           WHERE actual_outcome IS NOT NULL),
t AS (SELECT 0.5 + i * (0.2 / 8) AS threshold FROM range(9) r(i))
SELECT threshold, count(*) AS bets, avg(y) AS win_rate, 0.91e0 * avg(y) - (1 - avg(y)) AS roi_at_110
FROM t JOIN s ON s.p >= t.threshold GROUP BY threshold HAVING count(*) >= 50"""

_WAGERS = f"""
WITH b AS (SELECT DISTINCT ON (bet_id) bet_id, placed_at, {R._pad('game_id')} AS game_id, team, outcome,
                  open_odds, close_odds, moneyline FROM wagers)
"""

IMPLIED_PROBABILITIES_SQL = _WAGERS + f"""
SELECT bet_id, {R._implied('moneyline')} AS implied_prob, {R._implied('open_odds')} AS implied_open,
       {R._implied('close_odds')} AS implied_close FROM b"""

PAYOUT_MULTIPLIERS_SQL = _WAGERS + f"""
SELECT bet_id, moneyline, {R._payout('moneyline')} AS payout_multiplier, 1 + {R._payout('moneyline')} AS decimal_odds FROM b"""

CLASS_BALANCE_SQL = _WAGERS + """
SELECT outcome, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share FROM b GROUP BY outcome"""

FILL_ODDS_GAPS_SQL = _WAGERS + """
SELECT bet_id, game_id,
       coalesce(open_odds, last_value(open_odds IGNORE NULLS) OVER wb, first_value(open_odds IGNORE NULLS) OVER wa) AS open_odds,
       coalesce(close_odds, last_value(close_odds IGNORE NULLS) OVER wb, first_value(close_odds IGNORE NULLS) OVER wa) AS close_odds
FROM b
WINDOW wb AS (PARTITION BY game_id ORDER BY placed_at, bet_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       wa AS (PARTITION BY game_id ORDER BY placed_at, bet_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)"""

BET_SIGNALS_SQL = _WAGERS + f""",
s AS (SELECT {R._pad('game_id')} AS game_id, team, arg_max_null(public_pct, captured_at) AS public_pct
      FROM public_splits GROUP BY 1, 2)
SELECT bet_id, close_odds - open_odds AS odds_movement, s.public_pct,
       CASE WHEN s.public_pct > 0.6 THEN 1 ELSE 0 END AS is_fading_public,
       CASE WHEN outcome = 'win' THEN 1 ELSE 0 END AS target
FROM b LEFT JOIN s ON s.game_id = b.game_id AND s.team = b.team"""

FILL_PUBLIC_SHARE_MEDIAN_SQL = """
SELECT game_id, team, captured_at, coalesce(public_pct, (SELECT median(public_pct) FROM public_splits)) AS public_pct
FROM public_splits"""

CLASS_REPORT_SQL = _SCORED + """,
r AS (SELECT CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0, CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0,
             CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1, CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1,
             tn + fp AS s0, tp + fn AS s1 FROM c),
f AS (SELECT *, CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
             CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1, s0 + s1 AS n FROM r)
SELECT '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n, (f0 * s0 + f1 * s1) / n, n FROM f"""

BOX_STATS_SQL = _WAGERS + f""",
v AS (SELECT outcome, {R._implied('moneyline')} AS x FROM b WHERE outcome IS NOT NULL AND moneyline IS NOT NULL),
q AS (SELECT outcome, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY outcome)
SELECT q.outcome, n, q1, median, q3,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_hi,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN v USING (outcome) GROUP BY q.outcome, n, q1, median, q3"""

BETS_MODELING_TABLE_SQL = R.with_ctes(R.ODDS_ROWS, select=f""",
b AS (SELECT DISTINCT ON (bet_id) bet_id, placed_at, {R._pad('game_id')} AS game_id, team, outcome,
             open_odds, close_odds, moneyline FROM wagers),
k AS (SELECT * FROM b WHERE outcome IS NOT NULL),
filled AS (
  SELECT bet_id, game_id, team, outcome, moneyline,
         coalesce(open_odds, last_value(open_odds IGNORE NULLS) OVER wb, first_value(open_odds IGNORE NULLS) OVER wa) AS open_odds,
         coalesce(close_odds, last_value(close_odds IGNORE NULLS) OVER wb, first_value(close_odds IGNORE NULLS) OVER wa) AS close_odds
  FROM k
  WINDOW wb AS (PARTITION BY game_id ORDER BY placed_at, bet_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         wa AS (PARTITION BY game_id ORDER BY placed_at, bet_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)),
s AS (SELECT {R._pad('game_id')} AS game_id, team, arg_max_null(public_pct, captured_at) AS public_pct
      FROM public_splits GROUP BY 1, 2),
m AS (SELECT median(public_pct) AS med FROM public_splits)
SELECT f.bet_id, f.game_id, f.team, f.outcome, f.open_odds, f.close_odds, f.moneyline, g.game_date, g.season,
       g.home_team, g.away_team, coalesce(s.public_pct, m.med) AS public_pct, {R._implied('f.moneyline')} AS implied_prob,
       f.close_odds - f.open_odds AS odds_movement,
       CASE WHEN coalesce(s.public_pct, m.med) > 0.6 THEN 1 ELSE 0 END AS is_fading_public,
       CASE WHEN f.outcome = 'win' THEN 1 ELSE 0 END AS target
FROM filled f CROSS JOIN m LEFT JOIN s ON s.game_id = f.game_id AND s.team = f.team
LEFT JOIN games g ON g.game_id = f.game_id""")

"""Shared building blocks: from the raw feeds of a data folder to the games
table and its derived forms.  Everything stays lazy, so each job's plan
contains only the joins its output needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsframe.operators import features, games as g, shots as shot_ops
from oddsframe.sources import box_scores as box_src
from oddsframe.sources import odds as odds_src
from oddsframe.sources import shots as shot_src
from oddsframe.sources.tables import read_feed, table_path


def odds_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return odds_src.read_odds_feeds(spark, [table_path(data_dir, "odds_lines")])


def odds_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned odds rows of every date."""
    return odds_src.clean_odds(odds_raw(spark, data_dir), None, None)


def aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "team_aliases")


def box_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "box_scores")


def box_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed box-score rows of every date, exact repeats removed."""
    return box_src.box_rows(box_raw(spark, data_dir))


def shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed shots, repeated deliveries removed."""
    raw = shot_src.read_shot_feed(spark, table_path(data_dir, "shot_log"))
    return shot_src.clean_shots(shot_src.distinct_shots(raw))


def games(spark: SparkSession, data_dir: str, tasks: int | None = None) -> DataFrame:
    """The game-level odds table: one row per game with both sides.  ``tasks`` sets
    how many tasks pair them, and join them to other rows of a game."""
    rows = odds_rows(spark, data_dir)
    return g.pair_odds_sides(rows.repartition(tasks, "game_id") if tasks else rows)


def games_with_ids(spark: SparkSession, data_dir: str, base: DataFrame | None = None) -> DataFrame:
    """Games with both sides' team codes and team ids."""
    base = base if base is not None else games(spark, data_dir)
    box_all = box_src.clean_box_scores(box_raw(spark, data_dir), None, None)
    return g.resolve_team_ids(base, aliases(spark, data_dir), box_all)


def paired_box(spark: SparkSession, data_dir: str, with_ids: DataFrame | None = None) -> DataFrame:
    """Both sides' box statistics per game (pair_box_scores)."""
    with_ids = with_ids if with_ids is not None else games_with_ids(spark, data_dir)
    return g.pair_box_scores(with_ids, box_rows(spark, data_dir))


def labelled_games(spark: SparkSession, data_dir: str, with_vig: bool = True, tasks: int | None = None) -> DataFrame:
    """Games with codes, team ids, final scores, labels and (optionally) the
    market margins: the master games table."""
    with_ids = games_with_ids(spark, data_dir, games(spark, data_dir, tasks))
    scored = features.final_scores(with_ids, paired_box(spark, data_dir, with_ids))
    out = features.outcome_labels(scored)
    return features.market_vig(out) if with_vig else out


def full_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per game with everything known of it: odds, codes, final scores,
    labels and margins, both sides' box statistics with what follows from them,
    and shot profiles.  Games without exactly one box-score pairing have no box
    statistics."""
    games = labelled_games(spark, data_dir)
    rated = features.efficiency_ratings(features.matchup_features(paired_box(spark, data_dir)))
    new = [c for c in rated.columns if c not in games.columns]
    box = rated.groupBy("game_id").agg(F.count(F.lit(1)).alias("_n"), *[F.first(c).alias(c) for c in new])
    shot_table = shot_ops.attach_shot_profiles(games, shot_ops.shot_profiles(shots(spark, data_dir)))
    return games.join(box.filter("_n = 1").drop("_n"), "game_id", "left").join(shot_table, "game_id", "left")


def games_vig(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Games with the market margins only (no box scores needed)."""
    return features.market_vig(games(spark, data_dir), strict)


def coded_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.attach_team_codes(games(spark, data_dir), aliases(spark, data_dir))

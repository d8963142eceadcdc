"""From team-side feed rows to one row per game.

The game is the grain of every report.  Pairing the two sides is a single
partial aggregation keyed by ``game_id`` instead of a window plus a
self-join, and team lookups are broadcast joins to size-checked tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsframe.operators.joins import checked_broadcast, lookup_join
from oddsframe.sources.odds import delivery_order

log = logging.getLogger(__name__)

# Values a game row takes from the home side's current row: target <- staged name.
HOME_ONLY = {
    "game_date": "game_date", "season": "season", "home_team": "team",
    "pinnacle_total": "pinnacle_line_ou", "ou_line": "pinnacle_line_ou",
    "avg_total": "average_line_ou", "total_pts": "total",
}
# Values each side X takes from its own row: target suffix/prefix <- staged name.
PER_SIDE = {
    "pinnacle_ml_{x}": "pinnacle_ml", "avg_ml_{x}": "average_line_ml",
    "{x}_spread": "pinnacle_line_spread", "{x}_spread_odds": "pinnacle_odds_spread",
    "{x}_ou_odds": "pinnacle_odds_ou", "percent_bet_ml_{x}": "percent_bet_ml",
    "percent_bet_spread_{x}": "percent_bet_spread", "percent_bet_ou_{x}": "percent_bet_ou",
    "{x}_feed_pts": "pts",
}

GAME_COLUMNS = [
    "game_id", "game_date", "season", "home_team", "away_team",
    "pinnacle_ml_home", "pinnacle_ml_away", "avg_ml_home", "avg_ml_away",
    "home_spread", "away_spread", "home_spread_odds", "away_spread_odds",
    "pinnacle_total", "ou_line", "avg_total", "home_ou_odds", "away_ou_odds",
    "percent_bet_ml_home", "percent_bet_ml_away", "percent_bet_spread_home",
    "percent_bet_spread_away", "percent_bet_ou_home", "percent_bet_ou_away",
    "home_feed_pts", "away_feed_pts", "total_pts",
]


def pair_odds_sides(clean_odds: DataFrame) -> DataFrame:
    """One market row per game having both a current home and away row.

    For each side the current row is the one with the greatest
    ``ingested_at``, ties broken reproducibly (``max_by`` over the side's
    rows only).  Map-side partial
    aggregation keeps one candidate per game and side in each task, so the
    shuffle carries at most two rows per game and task however often rows
    were re-sent.  One-sided and neutral-only games drop out.
    """
    home_fields = sorted(set(HOME_ONLY.values()) | set(PER_SIDE.values()))
    away_fields = sorted(set(PER_SIDE.values()) | {"team"})

    def side_row(side: str, fields: list[str]):
        return F.max_by(F.struct(*fields), delivery_order(side)).alias(side)

    paired = (clean_odds.filter(F.col("side").isin("home", "away"))
              .groupBy("game_id")
              .agg(side_row("home", home_fields), side_row("away", away_fields))
              .filter(F.col("home").isNotNull() & F.col("away").isNotNull()))
    cols = {"game_id": F.col("game_id"), "away_team": F.col("away.team")}
    cols.update({target: F.col(f"home.{src}") for target, src in HOME_ONLY.items()})
    for side in ("home", "away"):
        cols.update({pattern.format(x=side): F.col(f"{side}.{src}") for pattern, src in PER_SIDE.items()})
    return paired.select(*[cols[c].alias(c) for c in GAME_COLUMNS])


def map_team_names(clean_odds: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every team name of the feed (Team or OppTeam) with its code; exact,
    case- and space-sensitive matching, unknown names get NULL."""
    names = (clean_odds.select(F.explode(F.array("team", "opp_team")).alias("team_name"))
             .filter(F.col("team_name").isNotNull()).distinct())
    return lookup_join(names, aliases.select("team_name", "team_abbr"), "team_name", "left")


def attach_team_codes(games: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``home_abbr`` and ``away_abbr`` by exact name lookup (NULL when
    the name is unknown), via two broadcast joins to the alias table."""
    lookup = checked_broadcast(aliases.select("team_name", "team_abbr"))
    out = lookup_join(games, lookup.toDF("home_team", "home_abbr"), "home_team", "left", checked=True)
    return lookup_join(out, lookup.toDF("away_team", "away_abbr"), "away_team", "left", checked=True)


def unmapped_teams(games: DataFrame, aliases: DataFrame, strict: bool = False) -> DataFrame:
    """Games whose home or away name has no alias.

    ``strict`` fails the job when any such game exists; otherwise a warning
    is logged and the rows are returned for fixing the feed names.
    """
    coded = attach_team_codes(games, aliases)
    missing = coded.filter(F.col("home_abbr").isNull() | F.col("away_abbr").isNull()).select(
        "game_id", "home_team", "away_team", "home_abbr", "away_abbr")
    if strict:
        if not missing.isEmpty():
            raise ValueError("games with unmapped team names exist; fix the alias table")
    elif not missing.isEmpty():
        log.warning("some games have team names without an alias")
    return missing


def team_id_lookup(box: DataFrame) -> DataFrame:
    """Team id of each team code: the id on the code's first row by game
    date (NULL dates last), then game id; ties go to the smallest id.

    ``min_by`` over a struct sort key is a partial aggregate, so each task
    ships one candidate per code."""
    key = F.struct(F.col("game_date").isNull(), "game_date", "game_id", "team_id")
    return (box.filter(F.col("team_abbr").isNotNull())
            .groupBy("team_abbr").agg(F.min_by("team_id", key).alias("team_id")))


def attach_team_ids(coded_games: DataFrame, team_ids: DataFrame) -> DataFrame:
    """Add ``home_team_id`` and ``away_team_id`` from the team codes."""
    lookup = checked_broadcast(team_ids)
    out = lookup_join(coded_games, lookup.toDF("home_abbr", "home_team_id"), "home_abbr", "left", checked=True)
    return lookup_join(out, lookup.toDF("away_abbr", "away_team_id"), "away_abbr", "left", checked=True)


def resolve_team_ids(games: DataFrame, aliases: DataFrame, box: DataFrame) -> DataFrame:
    """Games with both sides' codes and team ids (NULL where a lookup fails)."""
    return attach_team_ids(attach_team_codes(games, aliases), team_id_lookup(box))


BOX_SIDE_STATS = {"box_pts": "pts", "fg_pct": "fg_pct", "ft_pct": "ft_pct", "fg3_pct": "fg3_pct",
                  "ast": "ast", "reb": "reb", "tov": "tov"}

PAIRED_BOX_COLUMNS = (["game_id", "home_team_id", "away_team_id"]
                      + [f"home_{k}" for k in BOX_SIDE_STATS] + [f"away_{k}" for k in BOX_SIDE_STATS])


def _side_box(box_rows: DataFrame, side: str) -> DataFrame:
    return box_rows.select(
        "game_id", F.col("team_id").alias(f"{side}_team_id"),
        *[F.col(src).alias(f"{side}_{dst}") for dst, src in BOX_SIDE_STATS.items()])


def pair_box_scores(games_with_ids: DataFrame, box_rows: DataFrame) -> DataFrame:
    """Both sides' box statistics per game, matched on (game id, team id).

    ``box_rows`` are de-duplicated box-score rows.  A side matching several
    distinct rows yields one output row per combination; games failing a
    lookup or a match are absent.  The feed's game sequence is not used.
    """
    ids = games_with_ids.select("game_id", "home_team_id", "away_team_id").filter(
        F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull())
    out = ids.join(_side_box(box_rows, "home"), ["game_id", "home_team_id"], "inner")
    out = out.join(_side_box(box_rows, "away"), ["game_id", "away_team_id"], "inner")
    return out.select(*PAIRED_BOX_COLUMNS)


def pair_scores_by_sequence(box_rows: DataFrame) -> DataFrame:
    """Pair rows into games treating sequence 1 as home and 2 as away, for
    feeds that encode the side that way; every such pair counts."""
    home = _side_box(box_rows.filter(F.col("game_sequence") == 1), "home")
    away = _side_box(box_rows.filter(F.col("game_sequence") == 2), "away")
    return home.join(away, "game_id", "inner").select(*PAIRED_BOX_COLUMNS)


def join_odds_scores(games: DataFrame, paired_box: DataFrame) -> DataFrame:
    """Game-level odds joined to both sides' box scores; games in both only."""
    return games.join(paired_box, "game_id", "inner")


def line_movement(clean_odds: DataFrame) -> DataFrame:
    """How each game side's moneyline moved while the book re-sent it: the
    first delivery's price, the current one (latest delivery, as in
    ``current_odds``), the number of deliveries, and the change in price
    and in implied probability.

    ``min_by``/``max_by`` are partial aggregates, so a side delivered many
    times adds one candidate per task to the shuffle."""
    from oddsframe.functions.odds import implied_probability

    rows = clean_odds.filter(F.col("side").isNotNull())
    moved = rows.groupBy("game_id", "side").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min_by("pinnacle_ml", delivery_order()).alias("opening_ml"),
        F.max_by("pinnacle_ml", delivery_order()).alias("current_ml"))
    return moved.withColumns({
        "ml_change": F.col("current_ml") - F.col("opening_ml"),
        "implied_change": implied_probability("current_ml") - implied_probability("opening_ml"),
    })

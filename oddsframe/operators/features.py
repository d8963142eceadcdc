"""Game-level derived columns: market margins, final scores and labels,
matchup and efficiency features, rest and trailing form."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsframe.functions.odds import implied_probability

VIG_COLUMNS = ["prob_ml_home", "prob_ml_away", "prob_spread_home", "prob_spread_away",
               "prob_ou_over", "prob_ou_under", "vig_ml", "vig_spread", "vig_ou"]


def market_vig_columns(strict: bool = False) -> dict:
    """Implied probabilities of both sides of each market and the
    bookmaker's margin (sum of both sides minus 1).

    The moneyline margin is NULL when a side is missing; spread and total
    count a missing side as probability 0, so both missing gives -1.  With
    ``strict`` every margin is NULL when a side is missing."""
    p = {
        "prob_ml_home": implied_probability("pinnacle_ml_home"),
        "prob_ml_away": implied_probability("pinnacle_ml_away"),
        "prob_spread_home": implied_probability("home_spread_odds"),
        "prob_spread_away": implied_probability("away_spread_odds"),
        "prob_ou_over": implied_probability("home_ou_odds"),
        "prob_ou_under": implied_probability("away_ou_odds"),
    }

    def counted(side: str) -> F.Column:
        return p[side] if strict else F.coalesce(p[side], F.lit(0.0))

    p["vig_ml"] = p["prob_ml_home"] + p["prob_ml_away"] - 1.0
    p["vig_spread"] = counted("prob_spread_home") + counted("prob_spread_away") - 1.0
    p["vig_ou"] = counted("prob_ou_over") + counted("prob_ou_under") - 1.0
    return p


def market_vig(games: DataFrame, strict: bool = False) -> DataFrame:
    """Add the six implied probabilities and three margins to each game."""
    return games.withColumns(market_vig_columns(strict))


def box_points(paired_box: DataFrame) -> DataFrame:
    """Per game, the box-score points of both sides when the game has exactly
    one paired box-score row (NULL otherwise)."""
    return paired_box.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("_box_rows"),
        F.max("home_box_pts").alias("_home_box_pts"),
        F.max("away_box_pts").alias("_away_box_pts"),
    ).select("game_id",
             F.when(F.col("_box_rows") == 1, F.col("_home_box_pts")).alias("home_box_pts_single"),
             F.when(F.col("_box_rows") == 1, F.col("_away_box_pts")).alias("away_box_pts_single"))


def final_scores(games: DataFrame, paired_box: DataFrame) -> DataFrame:
    """Add ``home_pts`` and ``away_pts``: the box score's points when the game
    has exactly one box-score pairing with a value, else the odds feed's."""
    out = games.join(box_points(paired_box), "game_id", "left")
    return out.withColumns({
        "home_pts": F.coalesce("home_box_pts_single", "home_feed_pts").cast("int"),
        "away_pts": F.coalesce("away_box_pts_single", "away_feed_pts").cast("int"),
    }).drop("home_box_pts_single", "away_box_pts_single")


def _flag(cond) -> F.Column:
    return F.when(cond, 1).otherwise(0)


LABEL_COLUMNS = ["home_win", "away_win", "home_spread_cover", "away_spread_cover",
                 "ou_over_win", "ou_under_win"]


def outcome_labels(scored_games: DataFrame) -> DataFrame:
    """Total, margin and the six 0/1 labels from ``home_pts``/``away_pts``.

    A label is 1 only when its strict condition holds; ties, pushes and
    missing inputs are 0 (so a tie counts as an away win)."""
    total = F.col("home_pts") + F.col("away_pts")
    margin = (F.col("home_pts") - F.col("away_pts")).cast("double")
    out = scored_games.withColumns({"total_pts": total.cast("int"), "actual_margin": margin})
    home_win = _flag(F.col("actual_margin") > 0)
    return out.withColumns({
        "home_win": home_win,
        "away_win": 1 - home_win,
        "home_spread_cover": _flag(F.col("actual_margin") + F.col("home_spread") > 0),
        "away_spread_cover": _flag(-F.col("actual_margin") + F.col("away_spread") > 0),
        "ou_over_win": _flag(F.col("total_pts") > F.col("ou_line")),
        "ou_under_win": _flag(F.col("total_pts") < F.col("ou_line")),
    })


def matchup_features(paired_box: DataFrame) -> DataFrame:
    """Pace, home-minus-away shooting and rebound gaps and each side's
    assist-to-turnover ratio; any NULL input gives NULL."""
    c = F.col
    return paired_box.withColumns({
        "estimated_pace": (c("home_ast") + c("home_tov") + c("away_ast") + c("away_tov")).cast("double") / 2.0,
        "fg_pct_diff": c("home_fg_pct") - c("away_fg_pct"),
        "fg3_pct_diff": c("home_fg3_pct") - c("away_fg3_pct"),
        "reb_diff": (c("home_reb") - c("away_reb")).cast("double"),
        "home_ast_tov": F.try_divide(c("home_ast").cast("double"), c("home_tov") + 1),
        "away_ast_tov": F.try_divide(c("away_ast").cast("double"), c("away_tov") + 1),
    })


def efficiency_ratings(matchups: DataFrame) -> DataFrame:
    """Points scored and allowed per 100 possessions for both sides, with the
    estimated pace as possessions; NULL when possessions are 0 or NULL."""
    poss = F.when(F.col("estimated_pace") != 0, F.col("estimated_pace"))

    def per100(col):
        return F.try_divide(100.0 * F.col(col), poss)

    return matchups.withColumns({
        "possessions": F.col("estimated_pace"),
        "home_off_rating": per100("home_box_pts"),
        "home_def_rating": per100("away_box_pts"),
        "away_off_rating": per100("away_box_pts"),
        "away_def_rating": per100("home_box_pts"),
    })


def team_games(coded_games: DataFrame) -> DataFrame:
    """Two rows per game, one per side, with that side's team code; sides
    whose code is unknown are dropped."""
    sides = F.explode(F.array(
        F.struct(F.lit("home").alias("side"), F.col("home_abbr").alias("team_abbr")),
        F.struct(F.lit("away").alias("side"), F.col("away_abbr").alias("team_abbr"))))
    return (coded_games.select("game_id", "season", "game_date", sides.alias("_s"))
            .select("game_id", "_s.side", "_s.team_abbr", "season", "game_date")
            .filter(F.col("team_abbr").isNotNull()))


def rest_days(team_rows: DataFrame) -> DataFrame:
    """Days since the team's previous game of the season (NULL for its first)
    and a back-to-back flag.  A game that names the team on both sides has two
    rows, and both count from the game before.

    A (team, season) window holds one team's schedule of a season, a group
    bounded by the calendar rather than by data volume, so a plain window
    partitioned by it stays parallel."""
    w = Window.partitionBy("team_abbr", "season").orderBy("game_date", "game_id", "side")
    other_side = F.lag("game_id").over(w) == F.col("game_id")
    previous = F.when(other_side, F.lag("game_date", 2).over(w)).otherwise(F.lag("game_date").over(w))
    rest = F.datediff("game_date", previous)
    return team_rows.withColumns({
        "rest_days": rest.cast("int"),
        "back_to_back": F.when(rest == 1, 1).otherwise(0),
    })


FORM_STATS = {"form_pts": "pts", "form_fg_pct": "fg_pct", "form_fg3_pct": "fg3_pct",
              "form_reb": "reb", "form_ast": "ast", "form_tov": "tov"}


def trailing_form(box_rows: DataFrame, n: int = 10) -> DataFrame:
    """Mean of each team's box statistics over its previous ``n`` games
    (current game excluded), ignoring NULLs, plus the number of games used.

    The window per team id covers one team's history, bounded by its
    schedule, and only a frame of ``n`` rows is held at a time."""
    dated = box_rows.filter(F.col("game_date").isNotNull())
    w = Window.partitionBy("team_id").orderBy("game_date", "game_id").rowsBetween(-n, -1)
    return dated.select(
        "game_id", "team_id", "game_date",
        F.count(F.lit(1)).over(w).cast("int").alias("games_used"),
        *[F.avg(F.col(src).cast("double")).over(w).alias(dst) for dst, src in FORM_STATS.items()])


def trailing_pace(team_rows: DataFrame, matchups: DataFrame, n: int = 10) -> DataFrame:
    """Add ``pace_last_10``: the mean pace of the team's previous ``n`` games,
    home or away, across seasons.  Games without exactly one known pace take a
    place but do not count."""
    pace = matchups.groupBy("game_id").agg(
        F.when(F.count("estimated_pace") == 1, F.max("estimated_pace")).alias("_pace"))
    by_game = Window.partitionBy("team_abbr").orderBy("game_date", "game_id")
    # A team listed on both sides of a game still played one game.
    rows = team_rows.join(pace, "game_id", "left").withColumns({
        "_nth": F.dense_rank().over(by_game),
        "_pace": F.when(F.row_number().over(Window.partitionBy("team_abbr", "game_date", "game_id").orderBy("side")) == 1,
                        F.col("_pace"))})
    before = Window.partitionBy("team_abbr").orderBy("_nth").rangeBetween(-n, -1)
    return rows.withColumn("pace_last_10", F.avg("_pace").over(before)).drop("_nth", "_pace")


def pregame_features(rested: DataFrame, games: DataFrame, matchups: DataFrame, bets: DataFrame,
                     shares: DataFrame) -> DataFrame:
    """What is known of each side before the game: price, public share, mean line
    movement of its bets, back-to-back flag and recent pace."""
    prices = games.select("game_id", "prob_ml_home", "prob_ml_away")
    moves = bets.groupBy("game_id", F.col("team").alias("team_abbr")).agg(
        F.avg(F.col("close_odds") - F.col("open_odds")).alias("odds_movement"))
    out = trailing_pace(rested, matchups).join(prices, "game_id", "left")
    out = out.join(shares.withColumnRenamed("team", "team_abbr"), ["game_id", "team_abbr"], "left")
    out = out.join(moves, ["game_id", "team_abbr"], "left")
    price = F.when(F.col("side") == "home", F.col("prob_ml_home")).otherwise(F.col("prob_ml_away"))
    return out.select("game_id", "side", "team_abbr", "game_date", price.alias("implied_prob"), "public_pct",
                      "odds_movement", F.col("back_to_back").alias("back_to_back_flag"), "pace_last_10")

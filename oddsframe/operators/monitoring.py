"""Checks that run beside the feeds and the prediction model: drift of the
model's probabilities and prices, and the box-score feed's own records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsframe.functions.ids import season_label, season_start_year
from oddsframe.operators.ordered import running_totals
from oddsframe.operators.pricing import market_probability


def _distribution_shifts(values: DataFrame) -> DataFrame:
    """Greatest gap, per (month, measure), between the month's and the baseline's
    share of values at or below any point.

    ``values`` has one row per month, measure and distinct value with its count
    ``n`` and whether the month belongs to the ``baseline``.  A month's share only
    steps at its own values and the baseline's only rises, so the gap is greatest
    at such a step or just before it: no month meets values of other months.
    """
    base = values.groupBy("measure", "value").agg(F.sum(F.when(F.col("baseline"), F.col("n")).otherwise(0)).alias("base"))
    base = running_totals(base, ["measure"], ["value"], {"base_upto": "base"})
    month = running_totals(values.drop("baseline"), ["month", "measure"], ["value"], {"upto": "n"})
    sizes = values.groupBy("month", "measure").agg(F.sum("n").alias("size"))
    base_sizes = values.filter("baseline").groupBy("measure").agg(F.sum("n").alias("base_size"))
    at = F.abs(F.col("upto") / F.col("size") - F.col("base_upto") / F.col("base_size"))
    before = F.abs((F.col("upto") - F.col("n")) / F.col("size") - (F.col("base_upto") - F.col("base")) / F.col("base_size"))
    steps = month.join(base, ["measure", "value"]).join(sizes, ["month", "measure"]).join(F.broadcast(base_sizes), "measure")
    return steps.groupBy("month", "measure").agg(F.max(F.greatest(at, before)).alias("shift"))


def model_drift(preds: DataFrame) -> DataFrame:
    """Per month: predictions, squared error of model and market, and how far
    probabilities and prices have moved from those of the first season."""
    priced = preds.withColumns({"month": F.trunc("date", "month"), "market_prob": market_probability("moneyline")})
    first = preds.agg(F.min(season_start_year("date"))).first()[0]
    p, q, y = F.col("model_prob"), F.col("market_prob"), F.col("actual_outcome")
    months = priced.groupBy("month").agg(
        F.count(F.lit(1)).alias("predictions"), F.count(y).alias("settled"),
        F.avg((p - y) * (p - y)).alias("brier"), F.avg((q - y) * (q - y)).alias("market_brier"))
    measures = F.inline(F.array(F.struct(F.lit("prob").alias("measure"), p.alias("value")),
                                F.struct(F.lit("price").alias("measure"), q.alias("value"))))
    values = priced.select("month", measures).groupBy("month", "measure", "value").agg(F.count(F.lit(1)).alias("n"))
    # A season starts with a month, so each month lies in one season.
    shifts = _distribution_shifts(values.withColumn("baseline", season_start_year("month") == F.lit(first)))
    shifts = shifts.groupBy("month").agg(*[
        F.max(F.when(F.col("measure") == m, F.col("shift"))).alias(f"{m}_shift") for m in ("prob", "price")])
    return months.join(shifts, "month")


def team_records_check(box: DataFrame, odds: DataFrame) -> DataFrame:
    """The feed's win-loss record after each game against the regular-season
    record counted from final scores, per game and team.

    ``box`` are parsed box-score rows, incomplete ones too; ``odds`` gives the
    playoff games and the dates that ``box`` lacks.  A game's rows and a team's
    season are bounded by the calendar, so plain windows serve."""
    rows = box.dropDuplicates(["game_id", "team_id"]).select("game_id", "team_id", "game_date", "team_record", "pts")
    known = odds.groupBy("game_id").agg(F.min("game_date").alias("_odds_date"), F.max(F.col("feed") == "playoff").alias("_playoff"))
    game = Window.partitionBy("game_id")
    scored = (F.count(F.lit(1)).over(game) == 2) & (F.count("pts").over(game) == 2)
    rows = rows.withColumns({
        "game_date": F.min("game_date").over(game),
        "_margin": F.when(scored, 2 * F.col("pts") - F.sum("pts").over(game)),
    }).join(known, "game_id", "left")
    rows = rows.withColumn("game_date", F.coalesce("game_date", "_odds_date")).filter("game_date is not null")
    rows = rows.withColumn("season", season_label("game_date"))
    so_far = Window.partitionBy("team_id", "season").orderBy("game_date", "game_id").rowsBetween(Window.unboundedPreceding, 0)
    regular = ~F.coalesce("_playoff", F.lit(False))

    def tally(condition):
        return F.count_if(regular & condition).over(so_far)

    def feed_count(group: int):
        return F.regexp_extract(F.trim("team_record"), r"^(\d+)-(\d+)$", group).try_cast("int")

    margin = F.coalesce("_margin", F.lit(0))
    rows = rows.withColumns({"feed_wins": feed_count(1), "feed_losses": feed_count(2), "wins": tally(margin > 0),
                             "losses": tally(margin < 0), "unknown": tally(margin == 0)})
    wrong = ((F.col("feed_wins") < F.col("wins")) | (F.col("feed_losses") < F.col("losses"))
             | (F.col("feed_wins") + F.col("feed_losses") != F.col("wins") + F.col("losses") + F.col("unknown")))
    return rows.select("season", "team_id", "game_id", "game_date", "feed_wins", "feed_losses", "wins", "losses",
                       "unknown", wrong.cast("int").alias("record_error"))

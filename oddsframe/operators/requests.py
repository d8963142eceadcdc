"""Pricing and scoring requests: JSON bodies validated, parsed and priced
row by row with native JSON functions, so the same code serves batch
tables and streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsframe.functions.odds import implied_probability, net_payout

# The market features a scoring request must carry, in model order.
MODEL_FEATURES = [
    "pinnacle_ml_home", "pinnacle_ml_away", "home_spread", "pinnacle_total",
    "home_spread_odds", "away_spread_odds", "home_ou_odds", "away_ou_odds",
    "percent_bet_ml_home", "percent_bet_spread_home", "percent_bet_ou_home",
    "vig_ml", "vig_spread", "vig_ou",
]
# Accepted bet types; 'ml' is another name of the home-win market.
MARKET_OF_BET_TYPE = {"home_win": "home_win", "ml": "home_win", "spread": "spread", "ou": "ou"}
DEFAULT_STAKE = 100.0


NUMBER_KINDS = r"^(BIGINT|DECIMAL|DOUBLE|FLOAT)"


def _number(value: Column) -> Column:
    """A JSON number as a double; NULL for text, even if it spells a number."""
    return F.when(F.schema_of_variant(value).rlike(NUMBER_KINDS), F.try_variant_get(value, "$", "double"))


def _worked_out_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that no filter or later column works out again.

    Filters move towards the source and take along the expressions of the columns
    they use; they stop at a column that comes out of an array."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def parse_bodies(requests: DataFrame) -> DataFrame:
    """Add ``_body`` (the fields of the body with their JSON types, NULL unless
    it is one JSON object) and ``_features`` (those of its feature object)."""
    # A mark behind the body shows whether the parser got there: text after the
    # object, or a second object, moves or hides it.  No body holds its own hash.
    mark = F.md5("body")
    parts = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(',"'), mark, F.lit('"]')))
    whole = F.try_variant_get("_parts", "$[1]", "string") == mark
    fields = lambda value, path: F.try_variant_get(value, path, "map<string,variant>")
    parsed = _worked_out_once(requests, "_parts", parts)
    parsed = _worked_out_once(parsed, "_body", F.when(whole, fields(F.col("_parts"), "$[0]"))).drop("_parts")
    return _worked_out_once(parsed, "_features", fields(_field("features"), "$"))


def _field(name: str) -> Column:
    return F.try_element_at(F.col("_body"), F.lit(name))


def request_columns() -> dict:
    """Typed request fields: odds (whole numbers only), stake (100 when
    absent or null), probability and bet type."""
    odds, stake = _number(_field("odds")), _field("stake")
    given = stake.isNotNull() & ~F.is_variant_null(stake)
    return {
        "odds": F.when(odds == F.floor(odds), odds.try_cast("long")),
        "stake": F.when(given, _number(stake)).otherwise(F.lit(DEFAULT_STAKE)),
        "probability": _number(_field("probability")),
        "bet_type": F.try_variant_get(_field("bet_type"), "$", "string"),
        "_odds_num": odds,
        "_stake_given": F.coalesce(given, F.lit(False)),
    }


def reject_reason() -> Column:
    """The first failing check, in order, or NULL for a valid request."""
    required = F.array(*[F.lit(f) for f in MODEL_FEATURES])
    present = F.coalesce(F.map_keys(F.col("_features")), F.array().cast("array<string>"))
    missing = F.size(F.array_except(required, present)) > 0
    odds = F.col("_odds_num")
    endpoint = F.col("endpoint")
    p = F.col("probability")
    return (F.when(F.col("_body").isNull(), "malformed_json")
            .when(odds.isNull() | (odds != F.floor(odds)) | (odds == 0), "bad_odds")
            .when(F.col("_stake_given") & ~F.coalesce(F.col("stake") > 0, F.lit(False)), "bad_stake")
            .when((endpoint == "ev") & (p.isNull() | (p < 0) | (p > 1)), "bad_probability")
            .when((endpoint == "predict_ev") & ~F.coalesce(
                F.col("bet_type").isin(*MARKET_OF_BET_TYPE), F.lit(False)), "bad_bet_type")
            .when((endpoint == "predict_ev") & missing, "missing_features"))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Every request with its typed fields, ``valid`` and ``reason``."""
    parsed = parse_bodies(requests).withColumns(request_columns())
    return parsed.withColumn("reason", reject_reason()).withColumn("valid", F.col("reason").isNull())


def parse_request_features(validated: DataFrame) -> DataFrame:
    """Scoring requests with valid JSON, one numeric column per model
    feature (NULL when absent or not a number)."""
    rows = validated.filter((F.col("endpoint") == "predict_ev") & F.col("_body").isNotNull())
    feats = {f: _number(F.try_element_at(F.col("_features"), F.lit(f))) for f in MODEL_FEATURES}
    return rows.select("request_id", "bet_type", "odds", "stake",
                       *[e.alias(f) for f, e in feats.items()])


def price_columns(prob: str = "probability") -> dict:
    """Expected value of the stake, its percentage, implied probability and
    edge (rounded as reported) and a BET/PASS recommendation on the
    unrounded EV."""
    p, o, s = F.col(prob), F.col("odds"), F.col("stake")
    ev = s * (p * net_payout(o) - (1.0 - p))
    implied = implied_probability(o)
    return {
        "ev": F.round(ev, 2),
        "ev_percent": F.round(100.0 * ev / s, 2),
        "implied_probability": F.round(implied, 4),
        "edge": F.round(p - implied, 4),
        "recommendation": F.when(ev > 0, "BET").otherwise("PASS"),
    }


PRICED_COLUMNS = ["request_id", "probability", "odds", "stake", "ev", "ev_percent",
                  "implied_probability", "edge", "recommendation"]


def price_ev_requests(validated: DataFrame) -> DataFrame:
    """Priced valid expected-value requests."""
    ok = validated.filter((F.col("endpoint") == "ev") & F.col("valid"))
    return ok.withColumns(price_columns()).select(*PRICED_COLUMNS)


REJECT_COLUMNS = ["request_id", "received_at", "endpoint", "body", "reason"]


def rejected(validated: DataFrame) -> DataFrame:
    """Invalid requests with their reason, for the quarantine table."""
    return validated.filter(~F.col("valid")).select(*REJECT_COLUMNS)


def market_of(bet_type: Column) -> Column:
    expr = None
    for name, market in MARKET_OF_BET_TYPE.items():
        expr = (F.when(bet_type == name, market) if expr is None
                else expr.when(bet_type == name, market))
    return expr

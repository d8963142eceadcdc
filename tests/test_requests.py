"""Request validation, feature parsing and pricing on hand-made bodies."""

from __future__ import annotations

from oddsframe.operators import requests as rq

FEATURES = ",".join(f'"{f}": 1.0' for f in rq.MODEL_FEATURES)

# Request bodies made up for this test, one per reject reason plus valid ones.
BODIES = [
    (1, "ev", '{"odds": -110, "probability": 0.58'),
    (2, "ev", '{"odds": 0, "probability": 0.5}'),
    (3, "ev", '{"odds": -110.5, "probability": 0.5}'),
    (4, "ev", '{"odds": -110, "probability": 0.5, "stake": 0}'),
    (5, "ev", '{"odds": -110, "probability": 1.5}'),
    (6, "predict_ev", '{"odds": -110, "bet_type": "Spread", "features": {' + FEATURES + '}}'),
    (7, "predict_ev", '{"odds": -110, "bet_type": "ou", "features": {"vig_ml": 0.04}}'),
    (8, "ev", '{"odds": 150, "probability": 0.5}'),
    (9, "predict_ev", '{"odds": -110, "bet_type": "ml", "stake": 25, "features": {' + FEATURES + '}}'),
    (10, "ev", '[1, 2]'),
    (11, "ev", "{'odds': -110, 'probability': 0.5}"),
    (12, "ev", '{"odds": -110, "probability": 0.5} trailing'),
    (13, "ev", '{"odds": -110, "probability": 0.5}{"a": 1}'),
    (14, "ev", '{"odds": -110, "probability": 0.5}, {"a": 1}'),
    (15, "ev", '{"odds": -110, "probability": 0.5}], [{"a": 1}'),
    (16, "ev", '"{}"'),
    (17, "ev", None),
    (18, "ev", '\n\t{"odds": -110, "probability": 0.5}\r\n'),
    (19, "ev", '{"odds": NaN, "probability": 0.5}'),
    (20, "ev", '{"odds": "-110", "probability": 0.5}'),
    (21, "ev", '{"odds": -110.0, "probability": "0.5"}'),
    (22, "ev", '{"odds": 1.5e2, "probability": 1, "stake": "25"}'),
    (23, "ev", '{"odds": 150, "probability": 0, "stake": null}'),
    (24, "predict_ev", '{"odds": -110, "bet_type": "ou", "features": [1]}'),
    (25, "predict_ev", '{"odds": -110, "bet_type": "ou", "features": {' + FEATURES.replace("1.0", '"1.0"', 1) + '}}'),
    (26, "ev", ""),
    (27, "ev", '{"odds": 150, "probability": 0.5},"end"],[{}'),
    (28, "ev", '{"odds": true, "probability": 0.5}'),
]


def test_reasons(spark):
    df = spark.createDataFrame(BODIES, "request_id long, endpoint string, body string")
    got = {r.request_id: r.reason for r in rq.validate_requests(df).collect()}
    assert got == {1: "malformed_json", 2: "bad_odds", 3: "bad_odds", 4: "bad_stake", 5: "bad_probability",
                   6: "bad_bet_type", 7: "missing_features", 8: None, 9: None, **{i: "malformed_json" for i in range(10, 18)},
                   18: None, 19: "malformed_json", 20: "bad_odds", 21: "bad_probability", 22: "bad_stake", 23: None,
                   24: "missing_features", 25: None, 26: "malformed_json", 27: "malformed_json", 28: "bad_odds"}


def test_features_and_pricing(spark):
    df = spark.createDataFrame(BODIES, "request_id long, endpoint string, body string")
    validated = rq.validate_requests(df)
    feats = {r.request_id: r for r in rq.parse_request_features(validated).collect()}
    assert feats[9].stake == 25.0 and feats[9].odds == -110 and feats[9].vig_ou == 1.0
    assert feats[7].pinnacle_ml_home is None and feats[7].vig_ml == 0.04
    priced = {r.request_id: r for r in rq.price_ev_requests(validated).collect()}
    assert feats[25].pinnacle_ml_home is None and feats[25].vig_ou == 1.0 and feats[24].vig_ml is None
    assert set(priced) == {8, 18, 23}
    assert priced[8].ev == 25.0 and priced[8].recommendation == "BET" and priced[8].stake == 100.0


def test_each_body_is_parsed_once(spark):
    """Filters on the result must not bring back the parser for every field that they use."""
    requests = spark.range(3).selectExpr("id AS request_id", "if(id = 1, 'ev', 'predict_ev') AS endpoint", "to_json(struct(id AS odds)) AS body")
    validated = rq.validate_requests(requests)
    for rows in (rq.parse_request_features(validated.filter("valid")), rq.price_ev_requests(validated)):
        assert rows._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1

"""Column expressions: pure functions from Columns to a Column.

They stay inside whole-stage code generation, so every operator that uses
them runs JVM-side without Python UDFs.
"""

from oddsframe.functions.ids import normalize_game_id, season_label
from oddsframe.functions.numeric import parse_count, parse_number, round_half_up
from oddsframe.functions.odds import decimal_odds, implied_probability, net_payout

__all__ = [
    "decimal_odds",
    "implied_probability",
    "net_payout",
    "normalize_game_id",
    "parse_count",
    "parse_number",
    "round_half_up",
    "season_label",
]

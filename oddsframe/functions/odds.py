"""American-odds arithmetic.

Negative odds ``o`` mean staking ``-o`` to win 100; positive odds mean
staking 100 to win ``o``.  NULL odds give NULL everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def implied_probability(odds) -> Column:
    """Break-even win probability: -o/(100-o) for o < 0, else 100/(o+100).
    Odds of 0 give probability 1."""
    o = _col(odds).cast("double")
    return F.when(o < 0, -o / (100.0 - o)).when(o.isNotNull(), 100.0 / (o + 100.0))


def net_payout(odds) -> Column:
    """Net winnings per unit stake: 100/|o| for o < 0, else o/100 (0 for 0)."""
    o = _col(odds).cast("double")
    return F.when(o < 0, 100.0 / F.abs(o)).when(o.isNotNull(), o / 100.0)


def decimal_odds(odds) -> Column:
    """Total return per unit stake, 1 + net payout."""
    return net_payout(odds) + 1.0


def expected_value(prob, odds, stake=1.0) -> Column:
    """Expected profit of a stake: stake*(p*b - (1-p))."""
    p = _col(prob)
    s = stake if isinstance(stake, Column) else F.lit(float(stake))
    return s * (p * net_payout(odds) - (1.0 - p))

"""Expected points of a game state, as a Spark column expression.

EP(d, k, y) = b0 + b1*d' + b2*ln(1 + k') + b3*(100 - y')/100, where a null
down, distance or yardline becomes 1, 10 or 50 and is then clamped: the down
to 1..4, the distance to at least 0 and the yardline to 0..100.  Filling comes
before clamping because ``greatest``/``least`` skip nulls.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridiron.functions.columns import col


EP_DIGITS = 10


@dataclass(frozen=True)
class EPModel:
    """Linear expected-points model; the defaults are the stock coefficients."""

    intercept: float = -0.6
    down: float = -0.7
    log_distance: float = -0.9
    field: float = 7.0

    def features(self, down, distance, yardline) -> tuple[Column, Column, Column]:
        return ep_features(down, distance, yardline)

    def expected_points(self, down, distance, yardline) -> Column:
        """EP rounded to ``EP_DIGITS`` places, so states of equal value score equal.

        Without the rounding, two states whose EP is mathematically the same
        (third-and-10 at the 30 and first-and-10 at the 50) can differ in
        the last bit, and a play between them would count as a success.
        """
        d, k, y = ep_features(down, distance, yardline)
        return F.round(F.lit(self.intercept) + F.lit(self.down) * d
                       + F.lit(self.log_distance) * k + F.lit(self.field) * y, EP_DIGITS)


def ep_features(down, distance, yardline) -> tuple[Column, Column, Column]:
    """Clamped down, ln(1 + distance) and (100 - yardline)/100."""
    d = F.least(F.greatest(F.coalesce(col(down), F.lit(1)), F.lit(1)), F.lit(4)).cast("double")
    k = F.log1p(F.greatest(F.coalesce(col(distance), F.lit(10)), F.lit(0)).cast("double"))
    y = F.least(F.greatest(F.coalesce(col(yardline), F.lit(50)), F.lit(0)), F.lit(100))
    return d, k, (F.lit(100.0) - y.cast("double")) / 100.0


STOCK_MODEL = EPModel()

"""Testing-intensity bands of tests per head."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The dashboard's bands of tests per head: label, lower bound, upper bound.
# Band A includes its lower bound; every band includes its upper bound; band E
# has no upper bound. A ratio below 0.05, or NULL, falls in no band.
TESTING_BANDS = (
    ("Category A", 0.05, 0.1),
    ("Category B", 0.1, 0.3),
    ("Category C", 0.3, 0.5),
    ("Category D", 0.5, 0.75),
    ("Category E", 0.75, None),
)


def testing_band(ratio: Column, bands=TESTING_BANDS) -> Column:
    """Label of the first band holding ``ratio``, else NULL."""
    expr = None
    for i, (label, lo, hi) in enumerate(bands):
        low_ok = ratio >= F.lit(lo) if i == 0 else ratio > F.lit(lo)
        cond = low_ok if hi is None else low_ok & (ratio <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr

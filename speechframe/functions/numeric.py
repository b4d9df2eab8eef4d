"""Numeric helpers.

Rounding reported scores to a few places must agree with Python's ``round``,
which rounds half to even on the exact binary value of the double.  Spark's
``bround`` rounds the shortest decimal form instead, so 0.1235 becomes 0.124
there and 0.123 in Python.  Scores are rounded only on result-sized tables
(one row per model, class or group), so a vectorised pandas UDF is cheap.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


def _make_round(places: int):
    @pandas_udf(DoubleType())
    def _round(x: pd.Series) -> pd.Series:
        return x.map(lambda v: v if pd.isna(v) else round(float(v), places))

    return _round


_ROUNDERS = {}


def round_half_even(col: Column | str, places: int = 3) -> Column:
    """Round half to even at ``places`` decimals, exactly as Python's ``round``."""
    if places not in _ROUNDERS:
        _ROUNDERS[places] = _make_round(places)
    c = F.col(col) if isinstance(col, str) else col
    return _ROUNDERS[places](c.cast("double"))


def safe_divide(num: Column, den: Column, zero: float = 0.0) -> Column:
    """``num / den``, or ``zero`` when ``den`` is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(zero))

"""Probabilities that Spark has no built-in function for."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.DoubleType())
def chi_square_p(statistic: pd.Series) -> pd.Series:
    """Chance that a chi-squared value with one degree of freedom is at least this large; null for null."""
    return statistic.map(lambda x: math.erfc(math.sqrt(x / 2)), na_action="ignore")

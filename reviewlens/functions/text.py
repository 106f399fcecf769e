"""Title normalisation.

Spark has no Unicode NFKC function, so normalisation runs as an Arrow-batched
pandas UDF; case folding and white-space collapsing are done in the same
pass.  Callers apply it to candidate rows only.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalize_text(s: str | None) -> str | None:
    """NFKC, then full lower case, then trimmed, with inner white-space runs made one space."""
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", s).lower().split())


@F.pandas_udf(T.StringType())
def _normalize_series(s: pd.Series) -> pd.Series:
    return s.map(normalize_text, na_action="ignore")


def normalized_title(col: Column) -> Column:
    return _normalize_series(col)


def title_tokens(col: Column, positions: int = 3) -> Column:
    """Bag of title features, all built from JVM-side expressions.

    Letter runs outside Han script are lower-cased words, each tagged with
    its position (1, 2, ... and `positions` for every later word), since the
    same word means different things at the head and the tail of a title.
    Han text has no spaces, so each run of Han characters contributes its
    overlapping character bigrams.  Digits and punctuation are dropped.
    """
    words = F.regexp_extract_all(F.lower(col), F.lit(r"[\p{L}&&[^\p{IsHan}]]+"), 0)
    tagged = F.transform(words, lambda w, i: F.concat(
        F.lit("w"), F.least(i + 1, F.lit(positions)).cast("string"), F.lit(":"), w))
    runs = F.regexp_extract_all(col, F.lit(r"\p{IsHan}{2,}"), 0)
    bigrams = F.flatten(F.transform(runs, lambda r: F.transform(
        F.sequence(F.lit(1), F.length(r) - 1),
        lambda i: F.concat(F.lit("c:"), F.substring(r, i, 2)))))
    return F.concat(tagged, bigrams)

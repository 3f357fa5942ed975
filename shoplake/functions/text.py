"""Unicode-aware name normalisation.

Spark SQL has no Unicode normalisation (NFKC) or full case folding, so these
two helpers are Arrow-batched pandas UDFs: each call handles a whole column
batch with Python's ``unicodedata``; everything around them stays in the JVM.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Ship these helpers to executors by value, so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WS = re.compile(r"\s+")


def _fold_compact(s: str | None) -> str | None:
    if s is None:
        return None
    return _WS.sub("", unicodedata.normalize("NFKC", s).casefold())


def _fold_words(s: str | None) -> str | None:
    if s is None:
        return None
    return _WS.sub(" ", unicodedata.normalize("NFKC", s).lower()).strip()


@pandas_udf(StringType())
def product_name_key(names: pd.Series) -> pd.Series:
    """NFKC form, full case folding, every white space character removed."""
    return names.map(_fold_compact, na_action="ignore")


@pandas_udf(StringType())
def person_name_key(names: pd.Series) -> pd.Series:
    """NFKC form, lower case, runs of white space collapsed to one blank, trimmed."""
    return names.map(_fold_words, na_action="ignore")

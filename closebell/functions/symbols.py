"""Ticker symbol normalization."""

import string

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def tidy_symbol(symbol: str) -> Column:
    """Normalize a symbol to Unicode NFKC, trim spaces and uppercase ASCII letters.

    This fixes lowercase, padding, non-breaking spaces and full-width letters. Spark has no built-in
    NFKC, so that step uses a pandas UDF: apply it to distinct symbols rather than to every row.
    """

    @F.pandas_udf("string")
    def normalize_nfkc(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFKC")

    trimmed = F.trim(normalize_nfkc(symbol))
    return F.translate(trimmed, string.ascii_lowercase, string.ascii_uppercase)

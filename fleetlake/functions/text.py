"""Text normalisation and tokenisation.

Terms are maximal runs of Unicode letters and digits of the NFC-normalised,
lower-cased text.  Spark has no Unicode normalisation function, so NFC is the
one small vectorised Python helper (an Arrow-batched pandas UDF that skips
ASCII-only values); lower-casing and splitting stay in the JVM.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

TERM_PATTERN = r"[\p{L}\p{N}]+"


def _build_nfc():
    # Built inside a function so the UDF is shipped to workers by value and
    # needs nothing but the standard library there.
    def one(s):
        if s is None:
            return None
        return s if s.isascii() else unicodedata.normalize("NFC", s)

    @pandas_udf("string")
    def nfc_batch(texts: pd.Series) -> pd.Series:
        return texts.map(one, na_action="ignore")

    return nfc_batch


_NFC = None


def nfc(text: Column) -> Column:
    """Unicode NFC normal form of a string column (NULL stays NULL)."""
    global _NFC
    if _NFC is None:
        _NFC = _build_nfc()
    return _NFC(text)


def terms(text: Column) -> Column:
    """Array of terms (NFC, lower case, runs of letters and digits); NULL text gives []."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(nfc(text)), F.lit(f"({TERM_PATTERN})"), 1), F.array().cast("array<string>")
    )


def normalize_question(text: Column) -> Column:
    """NFC, trimmed, inner white space collapsed, lower case, trailing '?' and spaces removed."""
    t = nfc(text)
    t = F.regexp_replace(t, r"(?U)^\s+|\s+$", "")
    t = F.regexp_replace(t, r"(?U)\s+", " ")
    t = F.lower(t)
    return F.regexp_replace(t, r"(?U)[?\s]+$", "")

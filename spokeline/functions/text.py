"""Text normalisation for names and email addresses.

Spark has no Unicode normalisation function, so composing accents (NFC) is
a vectorised pandas UDF: Arrow ships a batch of strings to Python, which
normalises them with the standard library.  Everything else stays in
JVM-side built-ins.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Java regex for a run of white space (space, tab, line breaks, form feed).
WHITESPACE_RUN = r"\s+"


def _nfc_batch(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


nfc = F.pandas_udf(_nfc_batch, StringType())
nfc.__doc__ = "Unicode composed form (NFC) of a string column; NULL stays NULL."


def _fold_batch(values: pd.Series) -> pd.Series:
    def fold(v):
        if not isinstance(v, str):
            return v
        return "".join(ch for ch in unicodedata.normalize("NFKD", v) if not unicodedata.combining(ch))
    return values.map(fold)


fold_accents = F.pandas_udf(_fold_batch, StringType())
fold_accents.__doc__ = "The string with accents removed (compatibility decomposition, marks dropped)."


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: str | Column) -> Column:
    """Remove white space at both ends."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")


def squeeze_ws(col: str | Column) -> Column:
    """Trim both ends and make every inner run of white space one space."""
    return F.regexp_replace(strip_ws(col), WHITESPACE_RUN, " ")


def clean_name(col: str | Column) -> Column:
    """Name in composed Unicode form, trimmed, inner white space squeezed; case kept."""
    return squeeze_ws(nfc(_c(col)))


def email_key(col: str | Column) -> Column:
    """Email trimmed and lower-cased; NULL stays NULL."""
    return F.lower(strip_ws(col))


def name_key(col: str | Column) -> Column:
    """Key under which names collide: NFC, trimmed, white space squeezed, lower case."""
    return F.lower(clean_name(col))


def person_key(col: str | Column) -> Column:
    """Key under which two spellings of a name match: accents folded, squeezed, lower-cased."""
    return F.lower(squeeze_ws(fold_accents(_c(col))))

"""Name normalization that Spark has no built-in for.

Unicode normal forms and full case folding run in vectorized pandas UDFs
(Arrow batches); everything else stays in built-in expressions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from proglens.functions.codes import collapse_spaces


@pandas_udf(StringType())
def nfc_casefold(s: pd.Series) -> pd.Series:
    """NFC-normalize and case-fold: composed and decomposed accents and case compare equal."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).casefold())


@pandas_udf(StringType())
def ascii_fold(s: pd.Series) -> pd.Series:
    """Strip accents (NFKD, drop combining marks) and case-fold: 'José' -> 'jose'."""
    def fold(v):
        if v is None:
            return None
        decomposed = unicodedata.normalize("NFKD", v)
        return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).casefold()
    return s.map(fold)


def name_key(c) -> Column:
    """Exact-match key of a name: NFC, trimmed, inner white space collapsed, case-folded."""
    return nfc_casefold(collapse_spaces(F.col(c) if isinstance(c, str) else c))


def loose_name(c) -> Column:
    """Accent-free, case-folded name with white space collapsed, for fuzzy comparison."""
    return ascii_fold(collapse_spaces(F.col(c) if isinstance(c, str) else c))

"""Standardizing vendor and information-system codes.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of kindergarten in the vendor score files and in the enrollment extract.
VENDOR_KINDERGARTEN = ("K", "KN")
ENROLLMENT_KINDERGARTEN = ("KG",)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_code(c) -> Column:
    """Trim surrounding spaces and upper-case: ' summative' -> 'SUMMATIVE'."""
    return F.upper(F.trim(_col(c)))


def parse_grade(c, kindergarten=VENDOR_KINDERGARTEN) -> Column:
    """Grade as an integer 0-12 (kindergarten is 0), null when unusable.

    Spaces and leading zeros are ignored: ' 03 ', '3' and '03' are grade 3.
    PK, UG, 13 and nulls give null.
    """
    g = clean_code(c)
    number = F.regexp_extract(g, "^0*([0-9]{1,2})$", 1).try_cast("int")
    return (F.when(g.isin(*kindergarten), F.lit(0))
            .when(number.between(0, 12), number))


def collapse_spaces(c) -> Column:
    """Trim and collapse inner runs of white space to a single space."""
    return F.trim(F.regexp_replace(_col(c), r"\s+", " "))


def title_words(c) -> Column:
    """Trim and capitalize each word: ' haitian creole' -> 'Haitian Creole'."""
    return F.initcap(F.trim(_col(c)))


def el_flag(c) -> Column:
    """True when an enrollment status means a current English learner."""
    return clean_code(c) == F.lit("EL")


def rate_bp(n_met, n) -> Column:
    """Rate in basis points, floored: n_met * 10000 div n (null when n is 0)."""
    n_met, n = _col(n_met), _col(n)
    scaled = n_met.cast("long") * F.lit(10000)
    return F.when(n > 0, ((scaled - F.pmod(scaled, n)) / n).cast("long"))

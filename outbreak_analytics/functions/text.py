"""Column expressions for the text fields of case reports."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outbreak_analytics.schema import UNKNOWN

# The pandas helpers here run in Python workers; pickling them by value means
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def or_unknown(c: ColumnOrName) -> Column:
    """Empty or NULL text becomes ``'Unknown'``; anything else, spaces included, is kept."""
    c = _col(c)
    return F.when(c.isNull() | (c == F.lit("")), F.lit(UNKNOWN)).otherwise(c)


def place_key(admin: ColumnOrName, province: ColumnOrName, country: ColumnOrName) -> Column:
    """Admin, province and country joined by single spaces; NULL if any part is NULL."""
    return F.concat(_col(admin), F.lit(" "), _col(province), F.lit(" "), _col(country))


# Java regular-expression class for Unicode white space, shared by the
# profiling and normalising helpers.
UNICODE_SPACE = r"[\p{IsWhite_Space}]"


def is_blank(c: ColumnOrName) -> Column:
    """Non-empty text made only of Unicode white space."""
    c = _col(c)
    return (F.length(c) > 0) & c.rlike(r"^" + UNICODE_SPACE + r"+$")


def is_padded(c: ColumnOrName) -> Column:
    """Non-blank text that starts or ends with Unicode white space."""
    c = _col(c)
    return (
        (F.length(c) > 0)
        & ~c.rlike(r"^" + UNICODE_SPACE + r"+$")
        & c.rlike(r"^" + UNICODE_SPACE + r"|" + UNICODE_SPACE + r"$")
    )


def strip_unicode_space(c: ColumnOrName) -> Column:
    """Text with leading and trailing Unicode white space removed."""
    return F.regexp_replace(
        _col(c), r"^" + UNICODE_SPACE + r"+|" + UNICODE_SPACE + r"+$", ""
    )


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form of each value (Spark has no built-in for it)."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def normalized_name(c: ColumnOrName) -> Column:
    """Trimmed, NFC-composed, lower-cased name, for spotting spelling variants.

    The NFC step runs in Python, so apply it to distinct names rather than to
    every report row.
    """
    return F.lower(nfc(strip_unicode_space(c)))


def normalized_fips(c: ColumnOrName) -> Column:
    """Five-digit county code from text like ``'01001'``, ``'1001'`` or ``'1001.0'``; else NULL."""
    digits = F.regexp_extract(_col(c), r"^([0-9]{1,5})(\.0+)?$", 1)
    return F.when(digits != "", F.lpad(digits, 5, "0"))

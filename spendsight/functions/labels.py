"""Repairs and comparison keys for the free-text labels of the fact.

Audience labels arrive with two kinds of broken en dash:

* ``'ä€'`` (U+00E4 U+20AC) is repaired to a real en dash ``'–'`` (U+2013)
  on the fact, before the audience dimension is built;
* ``'â€“'`` (U+00E2 U+20AC U+201C), a UTF-8 en dash read as Windows-1252, is
  repaired to an ASCII hyphen ``'-'`` in the dimension's names afterwards.

The repairs are literal replacements, applied in that order. Everything else
in a label (case, spaces, accents) is kept: labels are compared exactly.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Mis-decoded dash sequences and their repairs, in the order they are applied.
FACT_DASH_BROKEN = "ä€"          # 'ä€'
FACT_DASH_FIXED = "–"                 # '–'
NAME_DASH_BROKEN = "â€“"    # 'â€“'
NAME_DASH_FIXED = "-"


def repair_audience_label(label: Column) -> Column:
    """First repair, on fact labels: 'ä€' becomes an en dash."""
    return F.replace(label, F.lit(FACT_DASH_BROKEN), F.lit(FACT_DASH_FIXED))


def repair_dimension_name(name: Column) -> Column:
    """Second repair, on dimension names: 'â€“' becomes a hyphen."""
    return F.replace(name, F.lit(NAME_DASH_BROKEN), F.lit(NAME_DASH_FIXED))


def report_audience_name(label: Column) -> Column:
    """The audience name reports show: both repairs, in order."""
    return repair_dimension_name(repair_audience_label(label))


def collation_key(label: Column) -> Column:
    """Key under which labels equal but for case and accents group together.

    Labels are decomposed, their combining marks dropped and their case folded.
    Letters such as 'ø' or 'æ' stay letters of their own, and all spaces count.
    Spark has no built-in decomposition, so callers total by the exact label
    first and use this on the few labels left.
    """
    def folded(value: str | None) -> str | None:
        if value is None:
            return None
        plain = "".join(c for c in unicodedata.normalize("NFD", value) if unicodedata.category(c)[0] != "M")
        return unicodedata.normalize("NFD", plain.casefold())

    @F.pandas_udf("string")
    def key(labels: pd.Series) -> pd.Series:
        return labels.map(folded)

    return key(label)

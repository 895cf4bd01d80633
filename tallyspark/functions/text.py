"""Text rules and matching keys for client data."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed_length(text) -> Column:
    """Code points after trailing U+0020 spaces are dropped (tabs still count)."""
    return F.char_length(F.rtrim(_col(text)))


def fit_to_limit(text, limit: int) -> Column:
    """Cut text to ``limit`` code points when the excess is only trailing spaces."""
    c = _col(text)
    return F.when(
        (F.char_length(c) > limit) & (trimmed_length(c) <= limit), F.substring(c, 1, limit)
    ).otherwise(c)


def normalize_name(name: str | None) -> str | None:
    """NFC, typographic apostrophe to ASCII, full case folding, collapsed white space."""
    if name is None:
        return None
    folded = unicodedata.normalize("NFC", name).replace("’", "'").casefold()
    return " ".join(folded.split())


def _name_keys(names: pd.Series) -> pd.Series:
    return names.map(normalize_name, na_action="ignore")


def name_key(name) -> Column:
    """Company-name matching key, computed in Arrow batches (Spark has no Unicode normalization)."""
    return pandas_udf(_name_keys, T.StringType())(_col(name))


def phone_key(phone) -> Column:
    """Last nine digits of a phone, when it has at least nine digits."""
    digits = F.regexp_replace(_col(phone), "[^0-9]", "")
    return F.when(F.char_length(digits) >= 9, F.substring(digits, -9, 9))


def account_key(account) -> Column:
    """Account number without white space, upper-cased; NULL when nothing is left."""
    squeezed = F.upper(F.regexp_replace(_col(account), r"(?U)\s+", ""))
    return F.when(F.char_length(squeezed) > 0, squeezed)

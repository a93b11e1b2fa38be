"""Text cleaning: missing-value tokens, normalisation and match keys."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text values that mean "missing" in the zone feeds; compared exactly (case matters).
MISSING_TOKENS = ("", "N/A", "n/a", "NA", "NULL", "null", "NaN", "nan", "None")

# ``normalize`` of a column ``{c}`` in DuckDB's SQL.
NORMALIZED_SQL = (
    "coalesce(trim(regexp_replace(regexp_replace(lower({c}), '[^\\p{{L}}\\p{{N}}\\s]', '', 'g'),"
    " '\\s+', ' ', 'g')), '')")

# Separator between the normalised fields of a match key.
KEY_SEPARATOR = "|"


def null_if_missing(col: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """The value, or null when it is exactly one of the missing-value tokens."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(list(tokens)), c)


def apply_missing_tokens(df: DataFrame, columns: Iterable[str],
                         tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Replace missing-value tokens by null in ``columns``; other values stay as stored."""
    tokens = list(tokens)
    return df.withColumns({c: null_if_missing(c, tokens) for c in columns})


def normalize(col: Column | str, remove_special: bool = True) -> Column:
    """Lower-case, drop characters that are not letters, digits or white space, collapse
    white-space runs to one space and trim. Letters and digits are Unicode-aware.
    Null becomes the empty string, so a missing field still contributes to a key."""
    c = F.col(col) if isinstance(col, str) else col
    out = F.lower(c)
    if remove_special:
        out = F.regexp_replace(out, r"(?U)[^\p{L}\p{N}\s]", "")
    out = F.trim(F.regexp_replace(out, r"(?U)\s+", " "))
    return F.coalesce(out, F.lit(""))


def match_key(*cols: Column | str, sep: str = KEY_SEPARATOR) -> Column:
    """Normalised fields joined by ``sep``; nulls count as empty so positions never shift."""
    return F.concat_ws(sep, *[normalize(c) for c in cols])


def empty_key(n_fields: int, sep: str = KEY_SEPARATOR) -> str:
    """The key of a record whose match fields are all empty; such records never match."""
    return sep * (n_fields - 1)

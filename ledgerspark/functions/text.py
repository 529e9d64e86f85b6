"""Text comparison and cleaning as native Column expressions.

Names of books and buyers compare ignoring case and accents, the way the
shop's database collation does. All such comparisons go through ``ci_ai`` so
that the collation is one setting.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# ICU collation that ignores case and accents.
NAME_COLLATION = "UNICODE_CI_AI"

# Leading or trailing Unicode white space, as Python's str.strip() removes it.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# The same pattern as a SQL string literal body.
EDGE_SPACE_SQL = _EDGE_SPACE.replace("\\", "\\\\")


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ci_ai(c: Column | str) -> Column:
    """The value under the case- and accent-insensitive collation."""
    return F.collate(col_(c), NAME_COLLATION)


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs and NBSP too)."""
    return F.regexp_replace(col_(c), _EDGE_SPACE, "")


def plain(c: Column | str) -> Column:
    """Lower-cased, trimmed, each run of Unicode white space one space."""
    return F.trim(F.regexp_replace(F.lower(col_(c)), r"(?U)\s+", " "))


def blank(c: Column | str) -> Column:
    """True when the value is NULL or empty after stripping white space."""
    s = strip_ws(c)
    return s.isNull() | (s == "")


def empty_to_null(c: Column | str) -> Column:
    return F.nullif(col_(c), F.lit(""))


def literal_contains(haystack: Column, needle: Column | str) -> Column:
    """Case-insensitive literal substring test; '%' and '_' are ordinary."""
    n = needle if isinstance(needle, Column) else F.lit(needle)
    return F.lower(haystack).contains(F.lower(n))


def _fold_one(s: str | None) -> str | None:
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFKD", s)
    no_marks = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(no_marks.lower().split())


@pandas_udf(StringType())
def fold_text(s: pd.Series) -> pd.Series:
    """Decompose, drop accents, lower-case, trim and collapse inner white space."""
    return s.map(_fold_one)


def _safe_file_name(name: str | None) -> str | None:
    if name is None:
        return None
    ascii_only = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode("ascii")
    ascii_only = ascii_only.replace("/", " ")
    joined = "_".join(ascii_only.split())
    kept = "".join(ch for ch in joined if ch.isascii() and (ch.isalnum() or ch in "_.-"))
    return kept.strip("._")


@pandas_udf(StringType())
def safe_file_name(s: pd.Series) -> pd.Series:
    """File name reduced to ASCII letters, digits, '_', '.' and '-'."""
    return s.map(_safe_file_name)

"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_key(c: Column | str) -> Column:
    """Comparison key for names, documents, usernames and countries.

    Matching ignores case and trailing spaces, but not leading spaces or
    accents.  NULL stays NULL, so NULLs never match in an equi-join.
    """
    return F.lower(F.rtrim(_col(c)))


def blank_to_null(c: Column | str) -> Column:
    """Empty or all-whitespace text becomes NULL; other text is kept as is."""
    c = _col(c)
    return F.when(~c.rlike(r"^\s*$"), c)

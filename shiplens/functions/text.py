"""Text keys used to group raw spellings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions; (?U) makes \s match every Unicode white-space character.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_INNER_SPACE = r"(?U)\s+"


def mode_key(mode: Column) -> Column:
    """Transport mode trimmed and upper-cased: ``'ltl'`` and ``'LTL '`` both become ``'LTL'``."""
    return F.upper(F.regexp_replace(mode, _EDGE_SPACE, ""))


def name_key(name: Column) -> Column:
    """Company name trimmed, inner white-space runs made one space, then lower-cased."""
    return F.lower(F.regexp_replace(F.regexp_replace(name, _EDGE_SPACE, ""), _INNER_SPACE, " "))

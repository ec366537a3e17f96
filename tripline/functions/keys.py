"""Grouping keys and name normalisation.

Company and payment values vary in case and padding; these expressions fold them to one key so that
groupings do not split a company across spellings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing ASCII white space.
_EDGE_WS = r"^\s+|\s+$"
# A run of characters that are not Unicode letters, decimal digits or '_'.
_NON_WORD_RUN = r"[^\p{L}\p{Nd}_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def _empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def company_key(c: Column | str = "company") -> Column:
    """Company trimmed, inner white space runs made one space, upper-cased; empty becomes NULL."""
    folded = F.upper(F.regexp_replace(strip_ws(c), r"\s+", " "))
    return _empty_to_null(folded)


def payment_key(c: Column | str = "payment_type") -> Column:
    """Payment type trimmed and lower-cased; empty becomes NULL."""
    return _empty_to_null(F.lower(strip_ws(c)))


def normalize_name(c: Column | str) -> Column:
    """Header name to snake_case: trim, lower-case, runs of non-word characters to '_', strip '_'.

    Word characters are Unicode letters, digits and '_', so a byte-order mark or '($)' becomes a separator.
    Applying it to its own output changes nothing.
    """
    lowered = F.lower(strip_ws(c))
    joined = F.regexp_replace(lowered, _NON_WORD_RUN, "_")
    return F.regexp_replace(joined, r"^_+|_+$", "")

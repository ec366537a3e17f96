"""Splitting one CSV line into its cells (RFC 4180: fields may be quoted, quotes are doubled)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# After a leading comma: a quoted field (doubled quotes inside) or an unquoted run without commas. The
# possessive repeats keep the matcher's stack flat however long a quoted cell is.
_CELL = r',("(?:[^"]++|"")*+"|[^,]*)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_csv_cells(line: Column | str) -> Column:
    """ARRAY<STRING> of the line's cells, unquoted, otherwise exactly as written.

    The line is prefixed with a comma so that every cell, including an empty first one, is one non-empty
    match. Quoted cells lose their outer quotes and have doubled quotes collapsed; nothing is trimmed.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(_CELL), 1)
    return F.transform(
        raw,
        lambda cell: F.when(
            cell.startswith('"') & cell.endswith('"') & (F.length(cell) >= 2),
            F.replace(F.substr(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(cell),
    )

"""Trip export CSV files, given as a table of their physical lines.

Each export file is the lines of one ``file_name`` in ``line_no`` order; line 1 is its header. Data lines
are split into cells and matched to header names per file through a join with the one-row-per-file header
table, so files with different header spellings or column orders land under the same names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.functions import normalize_name, split_csv_cells
from tripline.schemas import TRIP_FIELDS


def header_table(lines: DataFrame) -> DataFrame:
    """One row per file: ``file_name``, ``raw_names``, ``clean_names`` and ``ok``.

    ``ok`` is false when a normalised name is empty or occurs twice in the file's header.
    """
    raw = lines.where(F.col("line_no") == 1).select("file_name", split_csv_cells("line").alias("raw_names"))
    clean = raw.withColumn("clean_names", F.transform("raw_names", normalize_name))
    no_empty = ~F.exists("clean_names", lambda n: n == "")
    no_repeat = F.size(F.array_distinct("clean_names")) == F.size("clean_names")
    return clean.withColumn("ok", no_empty & no_repeat)


def check_headers(headers: DataFrame) -> None:
    """Raise when any file's normalised header has an empty or colliding name."""
    bad = headers.where(~F.col("ok")).select("file_name", "raw_names").limit(5).collect()
    if bad:
        details = "; ".join(f"{r.file_name}: {r.raw_names}" for r in bad)
        raise ValueError(f"Header names normalise to empty or colliding names: {details}")


def header_columns(headers: DataFrame) -> list[str]:
    """Union of the normalised header names over all files, in the order they first appear.

    Only names travel to the driver, at most a few per file, never data rows.
    """
    pos = headers.select("file_name", F.posexplode("clean_names").alias("pos", "name"))
    order = pos.groupBy("name").agg(F.min("pos").alias("pos"), F.min("file_name").alias("f"))
    return [r.name for r in order.orderBy("pos", "f").collect()]


def export_records(
    lines: DataFrame,
    columns: Sequence[str] = TRIP_FIELDS,
    missing: str | None = "",
    headers: DataFrame | None = None,
) -> DataFrame:
    """One row per data record: ``file_name``, ``line_no`` and one text column per name in ``columns``.

    Cells are unquoted and otherwise as written. A cell missing from a short row, or a column absent
    from a file's header, takes ``missing`` ('' or NULL). Surplus cells are dropped; blank lines are no
    records; repeated lines stay repeated.
    """
    headers = header_table(lines) if headers is None else headers
    positions = headers.select(
        "file_name",
        *[F.array_position("clean_names", F.lit(name)).cast("int").alias(f"_pos{i}") for i, name in enumerate(columns)],
    )
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != "")).select(
        "file_name", "line_no", split_csv_cells("line").alias("_cells")
    )
    joined = data.join(positions, "file_name")
    fill: Column = F.lit(missing) if missing is not None else F.lit(None).cast("string")

    def cell(i: int) -> Column:
        pos = F.col(f"_pos{i}")
        value = F.when((pos > 0) & (pos <= F.size("_cells")), F.element_at("_cells", pos))
        return F.coalesce(value, fill)

    return joined.select("file_name", "line_no", *[cell(i).alias(name) for i, name in enumerate(columns)])

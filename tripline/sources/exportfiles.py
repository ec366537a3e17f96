"""Trip export CSV files at a path, as the numbered lines that the export jobs work on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripline.operators.materialize import materialize

_EARLIER = (Window.unboundedPreceding, -1)


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the CSV files at ``path`` (a file, folder or pattern): ``file_name``, ``line_no`` from 1, and ``line``.

    A quoted cell may hold line breaks: its lines become one, under the number of the first. Large files are read in
    splits, and lines are numbered by adding up the lines of earlier splits, so no task needs a whole file. A quote that
    is never closed joins the rest of its file into one line, as any CSV reader would. Raises if two files
    in different folders have the same name.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    rows = text.select(
        F.col("_metadata.file_path").alias("path"),
        # Spark gives names as they stand in a URI, where a plus sign is no space.
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("id"),
        F.col("value").alias("line"),
    )
    # Written once: another scan could cut the files into other splits.
    rows = materialize(rows.withColumn("odd", F.pmod(quotes, F.lit(2))), "export_lines")
    same = rows.where("split = 0").groupBy("file_name").agg(F.count_distinct("path").alias("n")).where("n > 1").first()
    if same:
        raise ValueError(f"{same['n']} export files are named {same['file_name']}")
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(*_EARLIER)
    splits = rows.groupBy("file_name", "split").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("lines"), F.sum("odd").alias("odds"))
    splits = splits.select(
        "file_name",
        "split",
        "first",
        F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.sum("odds").over(earlier), F.lit(0)).alias("odds_before"),
        (F.sum("odds").over(Window.partitionBy("file_name")) > 0).alias("broken"),
    )
    placed = rows.join(materialize(splits, "export_splits"), ["file_name", "split"])
    placed = placed.withColumn("line_no", (F.col("id") - F.col("first") + F.col("before") + 1).cast("int"))
    whole = placed.where("not broken").select("file_name", "line_no", "line")
    return whole.unionByName(_join_cells(placed.where("broken"))).withColumn("line", F.regexp_replace("line", r"\r\z", ""))


def _join_cells(lines: DataFrame) -> DataFrame:
    """Put the lines of each quoted cell together, in files where some lines have an odd number of quotes."""
    inside = Window.partitionBy("file_name", "split").orderBy("line_no")
    odds = F.col("odds_before") + F.coalesce(F.sum("odd").over(inside.rowsBetween(*_EARLIER)), F.lit(0))
    starts = F.when(odds % 2 == 0, F.col("line_no"))
    lines = materialize(lines.withColumn("start", starts), "export_lines")
    last = lines.groupBy("file_name", "split").agg(F.max("start").alias("last"))
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(*_EARLIER)
    carried = last.select("file_name", "split", F.max("last").over(earlier).alias("carried"))
    record = F.coalesce(F.max("start").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)), "carried")
    grouped = lines.join(carried, ["file_name", "split"]).withColumn("record", record).groupBy("file_name", "record").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("parts")
    )
    return grouped.select("file_name", F.col("record").alias("line_no"), F.array_join("parts.line", "\n").alias("line"))

"""Changes to tables of Parquet files that can be repeated safely: appends and replaced partitions.

A stream runs its last batch again if it stopped before the batch was recorded. Both kinds of change therefore have a
name, which the batch's number gives. The rows are first written in full to a folder that readers skip. Only then do they
enter the table, in steps that have the same outcome however often they are taken.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class _Files:
    """The file system of a path, as Spark's own writers see it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        root = self._path(path)
        self._fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.root = self._fs.makeQualified(root).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def mark(self, path: str) -> None:
        self._fs.create(self._path(path), True).close()

    def data_files(self, folder: str) -> list[str]:
        # A recursive listing would also ask for every file's block locations and permissions, which nobody needs here.
        found = []
        for status in self._fs.listStatus(self._path(folder)):
            path = status.getPath()
            if status.isDirectory():
                found += self.data_files(path.toString())
            elif not path.getName().startswith(("_", ".")):
                found.append(path.toString())
        return found

    def move(self, source: str, target: str) -> None:
        self._fs.mkdirs(self._path(target).getParent())
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")


def append_once(rows: DataFrame, path: str, name: str, partition_by: Sequence[str] = ()) -> None:
    """Append ``rows`` to the table at ``path`` unless the change ``name`` has been appended already.

    The files of a change are fixed once its folder is complete. They then move into the table one by one, so a stop
    between two moves neither loses nor repeats rows. Existing files are never touched.
    """
    files = _Files(rows.sparkSession, path)
    staged, done = f"{files.root}/_appends/{name}", f"{files.root}/_appends/{name}.done"
    if files.exists(done):
        return
    if not files.exists(f"{staged}/_SUCCESS"):
        rows.write.mode("overwrite").partitionBy(*partition_by).parquet(staged)
    for file in files.data_files(staged):
        files.move(file, files.root + file[len(staged) :])
    files.mark(done)


@dataclass(frozen=True)
class KeptTable:
    """A table partitioned by the column or columns ``by`` and kept up to date by replacing whole partitions.

    Rows have a value in ``key``; a row without one only marks a partition that has no rows left. ``spread`` names the
    columns that split a large partition over several tasks and files.
    """

    path: str
    schema: StructType | str
    by: str | tuple[str, ...]
    key: str
    spread: tuple[str, ...] = ()

    @property
    def partition_columns(self) -> tuple[str, ...]:
        return (self.by,) if isinstance(self.by, str) else self.by

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path).where(F.col(self.key).isNotNull())

    def _write(self, rows: DataFrame, mode: str) -> None:
        dealt = rows.repartitionByRange(*self.partition_columns, *self.spread)
        dealt.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(*self.partition_columns).parquet(self.path)

    def create(self, rows: DataFrame) -> None:
        """Write the first rows; fails if the table exists."""
        self._write(rows, "error")

    def ensure(self, spark: SparkSession) -> None:
        """Start an empty table unless there is one."""
        spark.createDataFrame([], self.schema).write.mode("ignore").partitionBy(*self.partition_columns).parquet(self.path)

    def replace(self, spark: SparkSession, name: str, change: Callable[[], tuple[DataFrame, DataFrame]]) -> DataFrame:
        """Replace some partitions and return their values; all other partitions keep their files.

        ``change`` gives the partitions to replace (columns named as ``by``, repeats allowed) and all rows that they hold
        from now on. It may read this table. It is not asked again when the same ``name`` is repeated right after a stop.
        """
        files = _Files(spark, self.path)
        staged, ready = f"{files.root}/_change", f"{files.root}/_changes/{name}"
        if not files.exists(ready):
            touched, rows = change()
            emptied = in_partitions(touched.select(*self.partition_columns).distinct(), self.by, rows, "left_anti")
            rows.unionByName(emptied, allowMissingColumns=True).write.mode("overwrite").parquet(staged)
            files.mark(ready)
        rows = spark.read.parquet(staged)
        self._write(rows, "overwrite")
        return rows.select(*self.partition_columns).distinct()


def in_partitions(rows: DataFrame, by: str | tuple[str, ...], chosen: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows whose ``by`` is among the values of ``chosen``, a null matching a null; with ``left_anti`` all others."""
    columns = (by,) if isinstance(by, str) else by
    values = chosen.select(*[F.col(c).alias(f"_chosen_{c}") for c in columns]).distinct()
    return rows.join(values, [F.col(c).eqNullSafe(F.col(f"_chosen_{c}")) for c in columns], how)

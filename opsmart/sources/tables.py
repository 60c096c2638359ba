"""Bronze, silver and gold tables as plain Parquet folders that Spark's own writer fills.

Every write of a table goes to a folder of its own (``load=<number>-<run>``) and counts once Spark has marked it
complete, so a write that stops half-way is never seen and can simply run again.

* A snapshot table is its newest load.
* A table stored by date takes each date from the newest load that holds it. Writing some dates leaves the files of
  all others alone. Its columns are kept as an empty Parquet file beside the loads; new ones may join, and older
  dates read them as NULL.

One job at a time writes a table. Older loads stay for readers that still use them; a retention job may remove loads
that no date is taken from.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from opsmart.operators.merge import latest_per_key, reject_null_keys, upsert

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
BATCH_DATE = "_batch_date"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def new_run() -> str:
    return uuid.uuid4().hex[:12]


class TableStore:
    """Tables under ``root`` (any path that Spark can write)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: dict[str, StructType] = {}

    def location(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    # What is stored ----------------------------------------------------------------

    def _hadoop(self, path: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _complete(self, layer: str, name: str, kind: str = "load") -> list[str]:
        """The table's complete loads, oldest first."""
        pattern, files = self._hadoop(f"{self.location(layer, name)}/{kind}=*/_SUCCESS")
        return sorted(str(f.getPath().getParent().getName()) for f in files.globStatus(pattern) or ())

    def _dates(self, layer: str, name: str) -> dict[str, str]:
        """For each partition folder, the newest complete load that holds it."""
        pattern, files = self._hadoop(f"{self.location(layer, name)}/load=*/*=*")
        complete = set(self._complete(layer, name))
        found = sorted((str(f.getPath().getParent().getName()), str(f.getPath().getName())) for f in files.globStatus(pattern) or ())
        return {folder: load for load, folder in found if load in complete}

    def last_run(self, layer: str, name: str) -> str | None:
        """The run that completed the newest write of the table."""
        loads = self._complete(layer, name)
        return loads[-1].split("-", 1)[1] if loads else None

    def written_by(self, layer: str, name: str, run_id: str) -> bool:
        """Whether a run has completed its write of the table."""
        return any(load.endswith(f"-{run_id}") for load in self._complete(layer, name))

    def exists(self, layer: str, name: str) -> bool:
        return bool(self._complete(layer, name))

    def row_count(self, layer: str, name: str) -> int:
        """The table's rows, from the footers of its files."""
        return self.read(layer, name).count()

    # Reading -------------------------------------------------------------------------

    def _columns(self, layer: str, name: str) -> StructType | None:
        """The columns of a table stored by date, the date last; None for other tables."""
        known = self._complete(layer, name, "columns")
        if not known:
            return None
        path = f"{self.location(layer, name)}/{known[-1]}"
        if path not in self._known:
            self._known[path] = self.spark.read.parquet(path).schema
        return self._known[path]

    def read(self, layer: str, name: str, keep_partition: bool | None = None, run_id: str | None = None) -> DataFrame | None:
        """The table as last written, or None. With ``run_id``, as this run wrote it (only its dates, if stored by date).

        The column that a table is stored by comes last in bronze tables and is left out of others, unless asked for.
        """
        base, columns = self.location(layer, name), self._columns(layer, name)
        if columns is None:
            loads = [load for load in self._complete(layer, name) if run_id is None or load.endswith(f"-{run_id}")]
            return self.spark.read.parquet(f"{base}/{loads[-1]}") if loads else None
        dates = self._dates(layer, name)
        if not dates and not self.exists(layer, name):
            return None
        paths = [f"{base}/{load}/{folder}" for folder, load in dates.items() if run_id is None or load.endswith(f"-{run_id}")]
        if paths:
            df = self.spark.read.schema(columns).option("basePath", base).parquet(*paths)
        else:
            df = self.spark.createDataFrame([], columns)
        keep = layer == BRONZE if keep_partition is None else keep_partition
        return df.select(*(columns.names if keep else columns.names[:-1]))

    def dates(self, layer: str, name: str, run_id: str | None = None, replaced: bool = False) -> list[str | None]:
        """The dates that a table is stored by; with ``run_id``, those that this run wrote (or replaced, if asked for)."""
        pattern, files = self._hadoop(f"{self.location(layer, name)}/load=*/*=*")
        found = [(str(f.getPath().getParent().getName()), str(f.getPath().getName())) for f in files.globStatus(pattern) or ()]
        own = {folder for load, folder in found if run_id is None or load.endswith(f"-{run_id}")}
        if replaced:
            own &= {folder for load, folder in found if not load.endswith(f"-{run_id}")}
        values = [unquote(folder.partition("=")[2]) for folder in sorted(own)]
        return [None if value == NULL_PARTITION else value for value in values]

    # Writing -------------------------------------------------------------------------

    def _next(self, layer: str, name: str, run_id: str | None) -> str:
        pattern, files = self._hadoop(f"{self.location(layer, name)}/load=*")
        last = max((int(str(f.getPath().getName())[5:13]) for f in files.globStatus(pattern) or ()), default=0)
        return f"{self.location(layer, name)}/load={last + 1:08d}-{run_id or new_run()}"

    def write(self, df: DataFrame, layer: str, name: str, run_id: str | None = None) -> int:
        """Make ``df`` the whole table; returns its row count."""
        rows = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        df.observe(rows, F.count(F.lit(1)).alias("rows")).write.parquet(self._next(layer, name, run_id))
        return int(rows.get["rows"])

    def replace_partitions(
        self, df: DataFrame, layer: str, name: str, part_name: str, replaced: Iterable = (), run_id: str | None = None,
        counted: bool = True,
    ) -> int | None:
        """Make the rows of ``df`` the whole content of their dates; returns the table's row count, if ``counted``.

        Counting opens every file of the table, so jobs that write often and don't need the count leave it out.
        ``part_name`` is a date or text column. Dates in ``replaced`` without rows in ``df`` become empty. Columns new to
        the table join it; known ones keep their type.
        """
        known = self._columns(layer, name)
        old = known.fields[:-1] if known else []
        names = {f.name for f in old} | {part_name}
        columns = StructType([*old, *(StructField(f.name, f.dataType) for f in df.schema.fields if f.name not in names),
                              StructField(part_name, df.schema[part_name].dataType)])
        if known is None or known.names != columns.names:
            number = len(self._complete(layer, name, "columns")) + 1
            self.spark.createDataFrame([], columns).coalesce(1).write.mode("overwrite").parquet(
                f"{self.location(layer, name)}/columns={number:08d}")
        load = self._next(layer, name, run_id)
        for value in replaced:
            folder, files = self._hadoop(f"{load}/{part_name}={NULL_PARTITION if value is None else quote(str(value))}")
            files.mkdirs(folder)
        df.write.mode("append").partitionBy(part_name).parquet(load)
        return self.row_count(layer, name) if counted else None

    def write_bronze(self, df: DataFrame, name: str, run_id: str | None = None, replaced: Iterable[str] = ()) -> int:
        """Store feed records by batch date; a date that is there already is replaced. Returns the table's row count.

        Dates in ``replaced`` without records become empty.

        Nothing is shuffled: a daily feed's splits carry one to a few dates each, so tasks write few, split-sized files.
        """
        return self.replace_partitions(df.withColumn(BATCH_DATE, F.col(BATCH_DATE).cast(StringType())), BRONZE, name, BATCH_DATE, replaced, run_id)

    def read_bronze(self, name: str) -> DataFrame | None:
        return self.read(BRONZE, name)

    def upsert(self, df: DataFrame, layer: str, name: str, keys: list[str]) -> int:
        """Merge ``df`` into a snapshot table: matched keys take its rows, new keys join, others stay."""
        return self.write(upsert(self.read(layer, name), df, keys), layer, name)

    def merged_partitions(
        self, df: DataFrame, layer: str, name: str, keys: list[str], partition: Column, part_name: str,
        newest: Sequence[Column], forget: Column | None = None,
    ) -> tuple[DataFrame, list]:
        """What merging ``df`` makes of the dates that it touches: their rows, and the dates.

        Of all stored and new rows of one key, the last in the order ``newest`` stays, so ``df`` may repeat keys. Stored
        rows for which ``forget`` holds go first. Which dates are touched is found from the key and date columns; only
        those are read whole. Rows with a NULL key are left out.
        """
        batch = reject_null_keys(df, keys).withColumn(part_name, partition)
        current = self.read(layer, name, keep_partition=True)
        if current is None:
            return latest_per_key(batch, keys, newest), []
        batch = batch.select(*current.columns)
        moved = current.join(batch.select(*keys), keys, "left_semi").select(part_name).union(batch.select(part_name))
        if forget is not None:
            moved = moved.union(current.where(forget).select(part_name))
        touched = [r[0] for r in moved.distinct().collect()]
        stored = current.where(F.col(part_name).isin([t for t in touched if t is not None]) | (F.col(part_name).isNull() & F.lit(None in touched)))
        if forget is not None:
            stored = stored.where(~F.coalesce(forget, F.lit(False)))
        return latest_per_key(batch.unionByName(stored), keys, newest), touched

    def upsert_partitioned(
        self, df: DataFrame, layer: str, name: str, keys: list[str], partition: Column, part_name: str,
        newest: Sequence[Column], forget: Column | None = None, run_id: str | None = None, counted: bool = True,
    ) -> int | None:
        """Merge ``df`` into a table stored by date, rewriting only the dates that gain or lose rows."""
        merged, touched = self.merged_partitions(df, layer, name, keys, partition, part_name, newest, forget)
        # Rebalanced by date, so that a shuffled input does not write one small file for each task and date.
        return self.replace_partitions(merged.hint("rebalance", part_name), layer, name, part_name, touched, run_id, counted)


def append_evolving(store: TableStore, batches: DataFrame, name: str) -> int:
    """Append daily batches to a bronze table whose schema may widen; a re-sent batch date replaces itself."""
    return store.write_bronze(batches, name)


def overwrite_snapshot(store: TableStore, df: DataFrame, layer: str, name: str) -> int:
    """Replace a silver or gold table with ``df``."""
    return store.write(df, layer, name)


def scan_table(store: TableStore, layer: str, name: str) -> DataFrame | None:
    """Read a table by layer and name."""
    return store.read(layer, name)

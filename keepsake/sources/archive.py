"""Append-only archive tables stored as one Parquet directory per batch.

Layout of a table ``T`` under an archive root::

    <root>/T/batch-<stamp micros, 20 digits>-<attempt id>[-asc]/part-*.parquet
                                                                _SUCCESS

A batch is one write with one load stamp. Spark's file committer moves task
output into the batch directory at job commit and writes ``_SUCCESS`` last,
so a batch counts as stored only once ``_SUCCESS`` exists. An interrupted
attempt leaves a directory without it; readers and marks ignore it, and a
retry with the same stamp writes a fresh attempt directory beside it. No
file is ever rewritten or deleted.

The newest committed batch always carries the table's full schema: every
append is aligned to the stored columns plus any new ones, so older batches
are read under that schema with NULL in columns they lack.

The batch stamp is never below any ``archived_at`` value inside the batch,
so a reader that wants rows stamped after ``m`` can skip whole batches with
stamp ``<= m`` without opening them. The ``-asc`` tag marks a cursor load,
whose cursor values all lie above every earlier batch's. A load that may hold
earlier values notes the mark it found instead (``-mark<micros>``). Either way
the next mark reads only the newest batches, not the table's whole history.
"""

from __future__ import annotations

import threading
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keepsake.operators.schema import align, widen
from keepsake.sources.storage import glob_parent_names, glob_table_names

BATCH_PREFIX = "batch-"
STAMP_COLUMN = "archived_at"

_conf_lock = threading.Lock()


class StampNotIncreasingError(ValueError):
    """A load stamp is not later than the archive's latest one."""


class TableExistsError(ValueError):
    """An adopted table already has stored batches."""


ASCENDING_TAG = "asc"
MARK_TAG = "mark"


@dataclass(frozen=True)
class Batch:
    stamp: int
    path: str
    # Every cursor value in the batch is above every value in earlier batches.
    ascending: bool = False
    # The latest cursor value stored before the batch, if the load noted it.
    mark: int | None = None


def _use_micros_timestamps(spark: SparkSession) -> None:
    # INT96 carries no min/max statistics; microsecond timestamps let later
    # cursor and stamp filters skip row groups.
    with _conf_lock:
        if spark.conf.get("spark.sql.parquet.outputTimestampType") != "TIMESTAMP_MICROS":
            spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


class Archive:
    """A namespace of append-only tables under one root folder.

    Each table has one writer. Batch listings are cached per instance and
    refreshed by that instance's own appends; ``refresh`` drops the cache when
    another process may have written.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._listing: dict[str, list[Batch]] = {}
        self._schemas: dict[str, StructType] = {}
        self._lock = threading.Lock()

    def refresh(self, table: str | None = None) -> None:
        with self._lock:
            if table is None:
                self._listing.clear()
            else:
                self._listing.pop(table, None)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # ---- reading -------------------------------------------------------

    def batches(self, table: str) -> list[Batch]:
        """Committed batches of ``table``, oldest first."""
        with self._lock:
            cached = self._listing.get(table)
        if cached is not None:
            return list(cached)
        found = self._list(table)
        with self._lock:
            self._listing[table] = found
        return list(found)

    def _list(self, table: str) -> list[Batch]:
        names = glob_parent_names(self.spark, f"{self.path(table)}/{BATCH_PREFIX}*/_SUCCESS")
        found = []
        for name in names:
            parts = name[len(BATCH_PREFIX) :].split("-")
            tag = parts[-1]
            mark = int(tag[len(MARK_TAG) :]) if tag.startswith(MARK_TAG) else None
            found.append(Batch(int(parts[0]), f"{self.path(table)}/{name}", tag == ASCENDING_TAG, mark))
        return sorted(found, key=lambda batch: (batch.stamp, batch.path))

    def tables(self) -> list[str]:
        """Names of the tables under the root that have at least one committed batch."""
        return glob_table_names(self.spark, f"{self.root}/*/{BATCH_PREFIX}*/_SUCCESS")

    def register_views(self, prefix: str = "") -> list[str]:
        """Expose every stored table as a temporary view for Spark SQL."""
        names = []
        for table in self.tables():
            self.read(table).createOrReplaceTempView(prefix + table)
            names.append(prefix + table)
        return names

    def exists(self, table: str) -> bool:
        return bool(self.batches(table))

    def schema(self, table: str, batches: list[Batch] | None = None) -> StructType:
        batches = self.batches(table) if batches is None else batches
        if not batches:
            raise FileNotFoundError(f"archive table {table} does not exist")
        path = batches[-1].path
        with self._lock:
            known = self._schemas.get(path)
        if known is None:
            # a committed batch never changes, so its footer is read once
            known = self.spark.read.parquet(path).schema
            with self._lock:
                self._schemas[path] = known
        return known

    def read(self, table: str, after: int | None = None) -> DataFrame:
        """All stored rows, or only those of batches stamped after ``after``.

        Skipping by batch stamp is safe because a batch's stamp bounds its
        rows' ``archived_at`` from above; callers still filter rows.
        """
        batches = self.batches(table)
        schema = self.schema(table, batches)
        if after is not None:
            batches = [b for b in batches if b.stamp > after]
        if not batches:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[b.path for b in batches])

    def read_batch(self, table: str, stamp: int) -> DataFrame:
        """All rows appended under one stamp."""
        batches = self.batches(table)
        schema = self.schema(table, batches)
        hit = [b for b in batches if b.stamp == stamp]
        if not hit:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[b.path for b in hit])

    def latest_stamp(self, table: str) -> int | None:
        batches = self.batches(table)
        return batches[-1].stamp if batches else None

    def stamp_mark(self, table: str) -> int | None:
        """Latest non-NULL ``archived_at`` stored, reading newest batches first.

        Batches only ever receive rows stamped later than all earlier batches,
        so the first batch (from the newest) holding a stamp has the maximum.
        """
        batches = self.batches(table)
        if not batches:
            return None
        schema = self.schema(table, batches)
        for b in reversed(batches):
            row = (
                self.spark.read.schema(schema)
                .parquet(b.path)
                .agg(F.unix_micros(F.max(STAMP_COLUMN)).alias("m"))
                .first()
            )
            if row is not None and row["m"] is not None:
                return int(row["m"])
        return None

    def column_mark(self, table: str, column: str) -> int | None:
        """Latest non-NULL value of ``column`` stored, in epoch micros.

        Cursor loads only append rows above every stored value and tag their
        batches as ascending, so the newest non-empty batch of an ascending
        run holds the maximum. Lookback loads note the mark before them, which
        together with their own rows gives the new one. Either way a mark
        costs one or few batches, not the whole history. Below a batch with
        neither tag the rest of the table is scanned once.
        """
        batches = self.batches(table)
        for i in range(len(batches) - 1, -1, -1):
            b = batches[i]
            alone = b.ascending or b.mark is not None or i == 0
            found = self._latest(table, [b] if alone else batches[: i + 1], column)
            if b.mark is not None:
                return b.mark if found is None else max(found, b.mark)
            if found is not None or not alone:
                return found
        return None

    def _latest(self, table: str, batches: list[Batch], column: str) -> int | None:
        """The latest value of a timestamp column in some batches, in epoch micros."""
        rows = self.spark.read.schema(self.schema(table)).parquet(*[b.path for b in batches])
        found = rows.agg(F.unix_micros(F.max(column))).first()[0]
        return None if found is None else int(found)

    # ---- writing -------------------------------------------------------

    def append(self, table: str, df: DataFrame, stamp: int, *, check_stamp: bool = True,
               ascending: bool = False, mark: int | None = None, rebalance: bool | None = None) -> int:
        """Write ``df`` as one batch and return the number of rows written.

        Widens the stored schema first (new columns are NULL in old rows,
        dropped ones NULL in new rows; a type change is an error). With
        ``check_stamp`` the stamp must be later than every stored batch;
        without it, batches of one stamp are all kept and read.
        ``ascending`` tags a batch whose cursor values all lie above every
        stored one, ``mark`` notes the latest cursor value stored so far; both
        let later marks read only the newest batches.
        ``rebalance`` lets adaptive execution size the output files, so a small
        delta cut from a large scan does not leave one tiny file per task. By
        default it applies to appends to an existing table; a first load copies
        a whole history, whose scan splits already give well-sized files, and
        rebalancing it would shuffle all of it.
        """
        batches = self.batches(table)
        if batches:
            if check_stamp and stamp <= batches[-1].stamp:
                raise StampNotIncreasingError(
                    f"stamp {stamp} of {table} is not later than stored stamp {batches[-1].stamp}"
                )
            df = align(df, widen(self.schema(table, batches), df.schema))
        tag = f"-{ASCENDING_TAG}" if ascending else ""
        if mark is not None and mark >= 0:
            tag = f"-{MARK_TAG}{mark}"
        target = f"{self.path(table)}/{BATCH_PREFIX}{stamp:020d}-{uuid.uuid4().hex[:12]}{tag}"
        obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        if rebalance is None:
            rebalance = bool(batches)
        if rebalance:
            df = df.hint("rebalance")
        # Observed after the last shuffle, so the count runs in the write's
        # result stage, whose per-partition updates Spark applies once even
        # when a lost executor makes earlier stages run again.
        counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        _use_micros_timestamps(self.spark)
        try:
            counted.write.mode("errorifexists").parquet(target)
        finally:
            self.refresh(table)
        return int(obs.get["rows"])

    def adopt(self, table: str, df: DataFrame) -> int:
        """Bring an existing archive table (with ``archived_at``) into this layout.

        Its rows become one batch stamped with their latest ``archived_at``.
        """
        if self.exists(table):
            raise TableExistsError(f"archive table {table} already exists")
        row = df.agg(F.unix_micros(F.max(STAMP_COLUMN)).alias("m")).first()
        stamp = int(row["m"]) if row["m"] is not None else 0
        return self.append(table, df, stamp, check_stamp=False)

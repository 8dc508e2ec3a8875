"""Incremental loading of delivered order files.

Two folder-backed stores, both restartable and idempotent:

``FileIngest``
    Loads files in arrival order into a clean table and a quarantine table
    (invalid loads with their raw text and a reason), both partitioned by
    ``batch_id``. A file's partitions are overwritten before the file is
    logged as done, so a restart after a stop rewrites an unfinished file
    and skips finished ones: nothing is lost or repeated.

``CurrentLineStore``
    Keeps the current version of every order line (latest ``loaded_at``,
    then highest ``batch_id``) in versioned snapshots. Each merge unions the
    current snapshot with the new files' loads and keeps one row per
    ``line_id``; the new snapshot is committed by appending to a log.
    Because the version choice is a maximum, merging files one at a time or
    several at once gives the same table, and replaying a file changes
    nothing.

The files to load are those that the order lines name; the manifest only gives
their order. Both logs keep each file's row count and checksum. If a logged file
is gone or has other content, ``for_files`` opens a new store below the same
folder, because the old one holds lines that no longer exist.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekcast.functions.parsing import parse_order_date, parse_quantity
from weekcast.operators.cleaning import current_lines
from weekcast.sources.order_lines import TYPED_COLUMNS, typed_order_lines

REASONS = ["missing_code", "missing_date", "bad_date", "bad_quantity", "negative_quantity"]

# Lines of one delivered file that a single task writes.
PART_ROWS = 1_000_000

FILE_LOG_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("checksum", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("valid_loads", T.LongType()),
    T.StructField("quarantined_loads", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
])

VERSION_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("checksum", T.LongType()),
    T.StructField("applied_at", T.TimestampType()),
])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def _read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if _exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def invalid_reason():
    """The first reason a load is invalid, or null for a valid load."""
    code_missing = (F.col("product_code").isNull() | F.col("warehouse").isNull()
                    | F.col("product_category").isNull())
    date = parse_order_date("order_date")
    quantity = parse_quantity("order_demand")
    return (F.when(code_missing, "missing_code")
            .when(F.col("order_date").isNull(), "missing_date")
            .when(date.isNull(), "bad_date")
            .when(quantity.isNull(), "bad_quantity")
            .when(quantity < 0, "negative_quantity"))


def delivered_files(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Every file with its content: (batch_id, n_rows, checksum, arrived_at).

    A file that the manifest lacks arrived when its first line was loaded; a
    listed file without lines has 0 rows. Lines without a file id form one file.
    """
    found = lines.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(F.hash(*lines.columns).cast("long")).alias("checksum"),
        F.min("loaded_at").alias("_loaded"))
    listed = batches.where("batch_id is not null").groupBy("batch_id").agg(F.min("arrived_at").alias("_arrived"))
    return found.join(listed, "batch_id", "full").select(
        "batch_id", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), F.coalesce("checksum", F.lit(0)).alias("checksum"),
        F.coalesce("_arrived", "_loaded").alias("arrived_at"))


def _missing(files: DataFrame, others: DataFrame) -> DataFrame:
    """The files that ``others`` lacks or has with other content."""
    same = (files.batch_id.eqNullSafe(others.batch_id) & (files.n_rows == others.n_rows)
            & (files.checksum == others.checksum))
    return files.join(others, same, "left_anti")


def pending_files(files: DataFrame, done: DataFrame) -> list:
    """Files not yet logged as done, in arrival order (then by id)."""
    return _missing(files, done.select("batch_id", "n_rows", "checksum")).orderBy("arrived_at", "batch_id").collect()


def of_files(lines: DataFrame, ids: list) -> DataFrame:
    """The lines of the given files; None stands for lines without a file id."""
    wanted = F.broadcast(lines.sparkSession.createDataFrame([(i,) for i in ids], "_wanted long"))
    return lines.join(wanted, F.col("batch_id").eqNullSafe(F.col("_wanted")), "left_semi")


def loads_by_file(lines: DataFrame, files: list, part_rows: int = PART_ROWS) -> DataFrame:
    """The distinct loads of the given files, with the lines of a file side by side.

    A file lies in one partition, or in several of about ``part_rows`` lines if it
    is larger, so a table partitioned by file gets few files of a good size.
    """
    parts = F.broadcast(lines.sparkSession.createDataFrame(
        [(f["batch_id"], f["n_rows"] // part_rows + 1) for f in files], "_wanted long, _parts long"))
    placed = lines.join(parts, F.col("batch_id").eqNullSafe(F.col("_wanted"))).select(
        *lines.columns, F.pmod(F.xxhash64("line_id"), "_parts").alias("_part"))
    return placed.repartition("batch_id", "_part").dropDuplicates(["line_id", "batch_id", "_part"]).drop("_part")


def _content(files: list) -> dict:
    return {f["batch_id"]: (f["n_rows"], f["checksum"]) for f in files}


class _LoggedStore:
    """A folder whose log lists the files it holds."""

    LOG, LOG_SCHEMA = "", T.StructType()

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/{self.LOG}"

    @classmethod
    def for_files(cls, spark: SparkSession, root: str, files: DataFrame):
        """The store below ``root`` whose logged files are all among ``files``, or a new one."""
        number = 0
        while True:
            store = cls(spark, f"{root}/{number}")
            if _missing(store.log().select("batch_id", "n_rows", "checksum"), files).isEmpty():
                return store
            number += 1

    def log(self) -> DataFrame:
        return _read_log(self.spark, self.log_path, self.LOG_SCHEMA)


class FileIngest(_LoggedStore):
    """Clean and quarantine tables fed file by file, in arrival order."""

    LOG, LOG_SCHEMA = "file_log", FILE_LOG_SCHEMA

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.clean_path = f"{self.root}/clean"
        self.quarantine_path = f"{self.root}/quarantine"

    def run(self, raw: DataFrame, batches: DataFrame, files_per_step: int | None = None,
            max_files: int | None = None, files: DataFrame | None = None) -> int:
        """Load pending files in arrival order; returns the number loaded.

        All of them are loaded in one pass over ``raw``, unless ``files_per_step``
        asks for smaller steps. ``files`` is the list of delivered files, if it is known.
        """
        pending = pending_files(delivered_files(raw, batches) if files is None else files, self.log())
        if max_files is not None:
            pending = pending[:max_files]
        step = files_per_step or max(len(pending), 1)
        for start in range(0, len(pending), step):
            self._load(pending[start:start + step], raw)
        return len(pending)

    def _load(self, files: list, raw: DataFrame) -> None:
        labelled = loads_by_file(raw, files).withColumn("reason", invalid_reason()).persist()
        clean = typed_order_lines(labelled.where(F.col("reason").isNull())).select(*TYPED_COLUMNS)
        quarantine = labelled.where(F.col("reason").isNotNull()).select(
            "line_id", "batch_id", "product_code", "warehouse", "product_category",
            F.col("order_date").alias("order_date_raw"), F.col("order_demand").alias("order_demand_raw"),
            "loaded_at", "reason")
        for df, path in ((clean, self.clean_path), (quarantine, self.quarantine_path)):
            (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(path))
        counts = {r["batch_id"]: r for r in labelled.groupBy("batch_id").agg(
            F.count_if(F.col("reason").isNull()).alias("valid"),
            F.count_if(F.col("reason").isNotNull()).alias("bad")).collect()}
        now = _now()
        rows = [(*f, *(counts[f["batch_id"]][1:] if f["batch_id"] in counts else (0, 0)), now) for f in files]
        self.spark.createDataFrame(rows, FILE_LOG_SCHEMA).write.mode("append").parquet(self.log_path)
        labelled.unpersist()

    def clean(self) -> DataFrame:
        schema = T.StructType([f for f in _typed_schema().fields if f.name != "batch_id"]
                              + [T.StructField("batch_id", T.LongType())])
        if not _exists(self.spark, self.clean_path):
            return self.spark.createDataFrame([], _typed_schema())
        return self.spark.read.schema(schema).parquet(self.clean_path).select(*TYPED_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(self.quarantine_path)


def _typed_schema() -> T.StructType:
    return T.StructType([
        T.StructField("line_id", T.LongType()), T.StructField("batch_id", T.LongType()),
        T.StructField("product_code", T.StringType()), T.StructField("warehouse", T.StringType()),
        T.StructField("product_category", T.StringType()), T.StructField("order_date", T.DateType()),
        T.StructField("order_demand", T.LongType()), T.StructField("loaded_at", T.TimestampType()),
    ])


class CurrentLineStore(_LoggedStore):
    """The current version of every order line, merged file by file."""

    LOG, LOG_SCHEMA = "version_log", VERSION_LOG_SCHEMA

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._version: int | None = None

    def version(self) -> int:
        """The last committed snapshot, read from the log once per store object."""
        if self._version is None:
            latest = self.log().agg(F.max("version")).first()[0]
            self._version = int(latest) if latest is not None else 0
        return self._version

    def _snapshot_path(self, version: int) -> str:
        return f"{self.root}/snapshots/v{version:08d}"

    def current(self) -> DataFrame:
        version = self.version()
        if version == 0:
            return self.spark.createDataFrame([], _typed_schema())
        return self.spark.read.schema(_typed_schema()).parquet(self._snapshot_path(version))

    def merge(self, typed_loads: DataFrame, batch_ids: list[int], content: dict | None = None) -> int:
        """Merge the loads of ``batch_ids`` and commit a new snapshot.

        ``content`` gives each file's row count and checksum, if they are known.
        """
        version = self.version() + 1
        loads = typed_loads.select(*TYPED_COLUMNS)
        merged = current_lines(self.current().unionByName(loads))
        merged.select(*TYPED_COLUMNS).write.mode("overwrite").parquet(self._snapshot_path(version))
        now = _now()
        if content is None:
            unlisted = self.spark.createDataFrame([], "batch_id long, arrived_at timestamp")
            content = _content(delivered_files(loads, unlisted).collect())
        rows = [(version, b, *content.get(b, (0, 0)), now) for b in batch_ids]
        self.spark.createDataFrame(rows, VERSION_LOG_SCHEMA).write.mode("append").parquet(self.log_path)
        self._version = version
        return version

    def apply_files(self, raw: DataFrame, batches: DataFrame, files_per_step: int | None = None,
                    files: DataFrame | None = None) -> int:
        """Apply pending files in arrival order, ``files_per_step`` per snapshot
        (all pending files in one snapshot by default). ``files`` is the list of
        delivered files, if it is known."""
        typed = typed_order_lines(raw).select(*TYPED_COLUMNS)
        pending = pending_files(delivered_files(typed, batches) if files is None else files, self.log())
        step = files_per_step or max(len(pending), 1)
        for start in range(0, len(pending), step):
            part = pending[start:start + step]
            ids = [r["batch_id"] for r in part]
            self.merge(of_files(typed, ids), ids, _content(part))
        return len(pending)

    def replay(self, raw: DataFrame, batch_id: int) -> int:
        """Merge one file again (a replay must change nothing)."""
        return self.merge(typed_order_lines(raw.where(F.col("batch_id") == batch_id)), [batch_id])

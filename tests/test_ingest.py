"""Incremental loading: arrival order, replays and restarts."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from weekcast.operators.cleaning import current_lines
from weekcast.sources.ingest import REASONS, CurrentLineStore, FileIngest, delivered_files
from weekcast.sources.order_lines import TYPED_COLUMNS, typed_order_lines
from weekcast.sources.tables import ORDER_BATCHES_SCHEMA, ORDER_LINES_SCHEMA

T0 = dt.datetime(2016, 1, 10, tzinfo=dt.timezone.utc)


def _inputs(spark):
    """Made-up delivered files: two regular files, a retried copy, a
    correction file, and invalid lines of every kind."""
    lines = [
        (1, 10, "P1", "W", "C", "2016/1/4", "5", T0),
        (1, 10, "P1", "W", "C", "2016/1/4", "5", T0),
        (2, 10, "P1", "W", None, "2016/1/5", "3", T0),
        (3, 10, "P2", "W", "C", None, "3", T0),
        (4, 10, "P2", "W", "C", "2016/2/30", "3", T0),
        (5, 10, "P2", "W", "C", "2016/1/6", "n/a", T0),
        (6, 10, "P2", "W", "C", "2016/1/6", "(-4)", T0),
        (7, 20, "P3", "W", "C", "2016/1/12", "(7)", T0 + dt.timedelta(days=7)),
        (1, 30, "P1", "W", "C", "2016/1/4", "0", T0 + dt.timedelta(days=30)),
        (7, 30, "P3", "W", "C", "2016/1/13", "9", T0 + dt.timedelta(days=30)),
    ]
    batches = [(10, "orders_a.csv", T0, 7), (20, "orders_b.csv", T0 + dt.timedelta(days=7), 1),
               (30, "orders_corrections_c.csv", T0 + dt.timedelta(days=30), 2)]
    return (spark.createDataFrame(lines, ORDER_LINES_SCHEMA),
            spark.createDataFrame(batches, ORDER_BATCHES_SCHEMA))


def _rows(df):
    return sorted(tuple(r) for r in df.select(*TYPED_COLUMNS).collect())


def test_store_one_at_a_time_equals_all_at_once_and_replay_is_idempotent(spark):
    raw, batches = _inputs(spark)
    one = CurrentLineStore(spark, tempfile.mkdtemp(prefix="run-"))
    assert one.apply_files(raw, batches, files_per_step=1) == 3
    every = CurrentLineStore(spark, tempfile.mkdtemp(prefix="run-"))
    every.apply_files(raw, batches)
    expected = _rows(current_lines(typed_order_lines(raw)))
    assert _rows(one.current()) == _rows(every.current()) == expected
    one.replay(raw, 10)
    assert _rows(one.current()) == expected
    assert one.apply_files(raw, batches) == 0


def test_store_resumes_after_a_stop(spark):
    raw, batches = _inputs(spark)
    root = tempfile.mkdtemp(prefix="run-")
    first = CurrentLineStore(spark, root)
    first.merge(typed_order_lines(raw.where(F.col("batch_id") == 10)), [10])
    resumed = CurrentLineStore(spark, root)
    assert resumed.apply_files(raw, batches) == 2
    assert _rows(resumed.current()) == _rows(current_lines(typed_order_lines(raw)))


def test_ingest_splits_valid_and_quarantined_loads(spark):
    raw, batches = _inputs(spark)
    ingest = FileIngest(spark, tempfile.mkdtemp(prefix="run-"))
    assert ingest.run(raw, batches, files_per_step=1, max_files=1) == 1
    assert ingest.run(raw, batches, files_per_step=1) == 2
    assert ingest.run(raw, batches) == 0
    reasons = {r.line_id: r.reason for r in ingest.quarantine().collect()}
    assert set(reasons.values()) <= set(REASONS)
    assert reasons == {2: "missing_code", 3: "missing_date", 4: "bad_date", 5: "bad_quantity",
                       6: "negative_quantity"}
    clean = {(r.line_id, r.batch_id): r.order_demand for r in ingest.clean().collect()}
    assert clean == {(1, 10): 5, (7, 20): 7, (1, 30): 0, (7, 30): 9}
    log = {r.batch_id: (r.valid_loads, r.quarantined_loads) for r in ingest.log().collect()}
    assert log == {10: (1, 5), 20: (1, 0), 30: (2, 0)}
    distinct_loads = raw.dropDuplicates(["line_id", "batch_id"]).count()
    assert ingest.clean().count() + ingest.quarantine().count() == distinct_loads


def test_files_missing_from_the_manifest_are_loaded(spark):
    raw, batches = _inputs(spark)
    lost = raw.where("line_id = 7 and batch_id = 20").withColumns({"batch_id": F.lit(None).cast("long"), "line_id": F.lit(8).cast("long")})
    raw, batches = raw.unionByName(lost), batches.where("batch_id != 20")
    store = CurrentLineStore(spark, tempfile.mkdtemp(prefix="run-"))
    assert store.apply_files(raw, batches, files_per_step=1) == 4
    assert {r.line_id for r in store.current().collect()} == set(range(1, 9))
    ingest = FileIngest(spark, tempfile.mkdtemp(prefix="run-"))
    assert ingest.run(raw, batches) == 4 and ingest.run(raw, batches) == 0
    assert {(7, 20), (8, None)} <= {(r.line_id, r.batch_id) for r in ingest.clean().collect()}


def test_replaced_files_open_a_new_store(spark):
    raw, batches = _inputs(spark)
    root = tempfile.mkdtemp(prefix="run-")
    FileIngest.for_files(spark, root, delivered_files(raw, batches)).run(raw, batches)
    assert FileIngest.for_files(spark, root, delivered_files(raw, batches)).run(raw, batches) == 0
    changed = raw.where("line_id != 7")
    ingest = FileIngest.for_files(spark, root, delivered_files(changed, batches))
    ingest.run(changed, batches)
    assert {r.line_id for r in ingest.clean().collect()} == {1}


def test_each_delivered_file_is_written_by_one_task(spark):
    """Made-up lines of 12 delivered files, spread over all input partitions."""
    raw = spark.range(2400).repartition(8).selectExpr(
        "id line_id", "id % 12 batch_id", "'P' product_code", "'W' warehouse", "'C' product_category",
        "'2016/1/4' order_date", "'5' order_demand", "timestamp'2016-01-10' loaded_at")
    root = tempfile.mkdtemp(prefix="run-")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        ingest = FileIngest(spark, root)
        ingest.run(raw, spark.createDataFrame([], ORDER_BATCHES_SCHEMA))
    finally:
        spark.conf.set(coalesce, "true")
    assert len(ingest.clean().inputFiles()) == 12
    assert ingest.clean().count() == 2400

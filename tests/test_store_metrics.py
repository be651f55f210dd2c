"""Clean-store maintenance and metric records."""

import datetime as dt

from pyspark.sql import functions as F

from orderlens.operators import metrics, store
from orderlens.plans import orders
from orderlens.schema import METRIC_COLUMNS, METRICS_RECORD_SCHEMA
from orderlens.sources import tables


def test_append_is_idempotent(spark, sf_small, scratch):
    path = f"{scratch}/store"
    tables.stored_clean_orders(spark, sf_small).write.parquet(path)
    clean = orders.clean_orders(spark, sf_small)
    first = store.append_to_store(spark, clean, path).count()
    assert first == store.rows_to_append(clean, tables.stored_clean_orders(spark, sf_small)).count()
    second = store.append_to_store(spark, clean, path).count()
    assert first > 0 and second == 0
    stored = spark.read.parquet(path)
    assert stored.count() == tables.stored_clean_orders(spark, sf_small).count() + first


def test_partitioned_store_reads_back_and_prunes(spark, sf_small, scratch):
    path = f"{scratch}/by_date"
    clean = orders.clean_orders(spark, sf_small)
    store.write_partitioned(clean, path)
    back = store.read_partitioned(spark, path)
    rows = store.with_event_date(clean)
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
    one_day = store.read_partitioned(spark, path, "2026-11-02")
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "event_date" in plan
    assert one_day.count() == rows.where(F.col("event_date") == F.lit("2026-11-02").cast("date")).count()


def test_atomic_rewrite_publishes_whole_versions(spark, sf_small, scratch):
    root = f"{scratch}/repaired"
    repaired = store.repair_store(tables.stored_clean_orders(spark, sf_small))
    store.rewrite_atomically(spark, repaired, root)
    assert store.read_current(spark, root).count() == repaired.count()
    store.rewrite_atomically(spark, repaired.limit(3), root)
    assert store.read_current(spark, root).count() == 3


def _records(spark, rows):
    # Made-up metric records: (run, batch, second of written_at, nine counts).
    base = dt.datetime(2026, 10, 26, tzinfo=dt.timezone.utc)
    out = [(r, b, base + dt.timedelta(seconds=s), *counts) for r, b, s, counts in rows]
    return spark.createDataFrame(out, METRICS_RECORD_SCHEMA)


def test_retry_resolution_and_ties(spark):
    nine = [1, 1, 1, 0, 0, 0, 0, 0, 0]
    df = _records(
        spark,
        [
            ("r", 1, 10, nine),
            ("r", 1, 20, [5, 4, 4, 1, 0, 0, 0, 0, 2]),
            ("r", 1, 20, [5, 4, 4, 1, 0, 0, 0, 0, None]),
            ("r", 1, 20, [5, 4, 4, 1, 0, 0, 0, 0, 3]),
            ("r", 2, 30, [7, 7, None, 0, 0, 0, 0, 0, None]),
        ],
    )
    got = {r.batch_id: r for r in metrics.resolve_retries(df).collect()}
    assert got[1].raw_record_count == 5 and got[1].late_event_count == 3
    assert got[2].unique_order_id_count is None
    snap = metrics.latest_snapshot(df).collect()
    assert len(snap) == 1 and snap[0].batch_id == 2
    gauges = {r.metric: r.value for r in metrics.gauges(df).collect()}
    assert gauges["unique_order_id_count"] == 0 and gauges["raw_record_count"] == 7


def test_empty_metrics_give_zero_gauges_and_no_snapshot(spark):
    empty = spark.createDataFrame([], METRICS_RECORD_SCHEMA)
    assert metrics.latest_snapshot(empty).count() == 0
    rows = metrics.gauges(empty).collect()
    assert sorted(r.metric for r in rows) == sorted(METRIC_COLUMNS) and all(r.value == 0 for r in rows)


def test_scrape_series_carries_values_across_days(spark):
    day = 86_400
    df = _records(
        spark,
        [
            ("r", 1, 3, [1] * 9),
            ("r", 2, 7, [2] * 9),
            ("r", 3, day + 12, [3] * 9),
        ],
    )
    got = [(r.scrape_time, r.raw_record_count) for r in metrics.scrape_series(df).orderBy("scrape_time").collect()]
    base = dt.datetime(2026, 10, 26)
    assert got[0] == (base + dt.timedelta(seconds=5), 1)
    assert got[1] == (base + dt.timedelta(seconds=10), 2)
    assert got[-1] == (base + dt.timedelta(seconds=day + 10), 2)
    assert len(got) == (day + 10 - 5) // 5 + 1


def test_history_series_is_idempotent_per_batch(spark, sf_small):
    mm = tables.monitor_metrics(spark, sf_small)
    doubled = mm.unionByName(mm)
    a = metrics.history_series(mm)
    b = metrics.history_series(doubled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.groupBy("run_id", "batch_id", "metric").count().where("count > 1").count() == 0


def test_approximate_counts_within_bounds(spark, sf_mid):
    from orderlens.plans import monitor
    from orderlens.operators import sales

    approx = {(r.run_id, r.batch_id): r.approx_unique_event_ids for r in monitor.approx_distinct_events_per_batch(spark, sf_mid).collect()}
    exact = {(r.run_id, r.batch_id): r.unique_event_id_count for r in monitor.batch_volume_counts(spark, sf_mid).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    clean = orders.clean_orders(spark, sf_mid)
    exact_c = {
        r.window_start: r.n
        for r in sales.minute_windows(clean).groupBy("window_start").agg(F.count_distinct("customer_id").alias("n")).collect()
    }
    for r in orders.approx_distinct_customers_per_minute(spark, sf_mid).collect():
        assert abs(r.approx_customers - exact_c[r.window_start]) <= max(1, 0.05 * exact_c[r.window_start])


def test_top_customers_bounds(spark, sf_mid):
    from orderlens.functions.timebuckets import day_of

    clean = orders.clean_orders(spark, sf_mid).withColumn("day", day_of("event_time"))
    per = clean.groupBy("day", "customer_id").count().toPandas()
    totals = per.groupby("day")["count"].sum()
    top = orders.approx_top_customers(spark, sf_mid).toPandas()
    assert top.groupby("day").size().max() <= 10
    for day, total in totals.items():
        heavy = set(per[(per.day == day) & (per["count"] >= 0.05 * total)].customer_id)
        listed = top[top.day == day]
        assert heavy <= set(listed.customer_id)
        assert (listed.approx_events >= 0.005 * total).all()


def test_history_writer_replaces_retried_batches(spark, sf_small, scratch):
    path = f"{scratch}/history"
    series = metrics.history_series(tables.monitor_metrics(spark, sf_small))
    metrics.write_history(series, path)
    metrics.write_history(series.where("batch_id = 1"), path)
    back = spark.read.parquet(path)
    assert back.count() == series.count()


def test_monitor_lag_against_exact_percentiles(spark, sf_small):
    """Brute force: the smallest lag with at least p of the batch's lags at or below it."""
    import math

    from orderlens.plans import monitor

    placed = monitor.batched_messages(spark, sf_small).select(
        "run_id", "batch_id", ((F.unix_micros("trigger_time") - F.unix_micros("timestamp")) / 1e6).alias("lag")
    ).toPandas()
    got = {(r.run_id, r.batch_id): r for r in monitor.monitor_lag(spark, sf_small).collect()}
    assert len(got) == placed.groupby(["run_id", "batch_id"]).ngroups
    for key, group in placed.groupby(["run_id", "batch_id"]):
        lags = sorted(group["lag"])
        row = got[key]
        assert row.messages == len(lags)
        for p, value in ((0.5, row.lag_p50_seconds), (0.95, row.lag_p95_seconds)):
            want = lags[max(0, math.ceil(p * len(lags)) - 1)]
            assert abs(value - want) < 1e-6
        assert abs(row.lag_max_seconds - lags[-1]) < 1e-6


def test_partitioned_write_spreads_a_dominant_day(spark, scratch):
    import glob

    from orderlens.schema import CLEAN_SCHEMA

    # Made-up clean rows: one day holds most of them.
    base = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(4000):
        day = 0 if i % 10 < 8 else (i % 10) - 7
        t = base + dt.timedelta(days=day, seconds=i)
        rows.append((f"EVT-{i}", "ORDER_PLACED", f"ORD-{i}", "CUST-1", "PROD-1", "Books", 1, 1.0, 1.0,
                     "CARD", "SUCCESS", "Boston", "MA", t.strftime("%Y-%m-%d %H:%M:%S"), t))
    clean = spark.createDataFrame(rows, CLEAN_SCHEMA)
    path = f"{scratch}/by_date"
    store.write_partitioned(clean, path, files_per_day_hint=8)
    big_day_files = glob.glob(f"{path}/event_date=2026-11-02/*.parquet")
    assert len(big_day_files) >= 4
    assert store.read_partitioned(spark, path).count() == 4000


def test_history_of_chosen_metrics(spark, sf_small):
    from orderlens.plans import metrics as queries

    names = ["raw_record_count", "bad_record_count"]
    assert {r.metric for r in queries.metrics_history_series(spark, sf_small, names).select("metric").distinct().collect()} == set(names)


def test_records_are_counted_in_their_own_tasks(spark, scratch):
    def count(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        for batch in batches:
            task = pa.array([TaskContext.get().taskAttemptId()] * batch.num_rows, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), task], ["batch_id", "raw_record_count"])

    counted = spark.range(0, 6, 1, 6).mapInArrow(count, "batch_id bigint, raw_record_count bigint")
    for run in ("first", "second"):
        metrics.add_records(counted.withColumn("run_id", F.lit(run)), f"{scratch}/metrics")
    written = spark.read.parquet(f"{scratch}/metrics")
    assert written.where("run_id = 'second'").select("raw_record_count").distinct().count() == 6
    assert written.count() == 12 and len(written.inputFiles()) == 2

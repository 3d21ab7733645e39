"""Readers, sinks, ingest, merge and streaming jobs on small tables built here."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tablelens.functions.accesslog import valid_requests, rejected_lines
from tablelens.operators.isolation import isolation_scores
from tablelens.sources import files, merge
from tablelens.sources.ingest import ingest_shoppers_csv
from tablelens.sources.orders import clean_orders, parse_order_date
from tablelens.streaming import jobs

# Made-up customer rows for the tests: odd spacing, case, non-ASCII text, a quote and nulls.
PEOPLE = [
    (1, " Åsa Öberg ", "Malmö", "Sweden", dt.date(2024, 1, 31), "a@example.test"),
    (2, "Jean, \"JJ\" Dupont", "  PARIS", None, None, None),
    (3, "Zoë", None, "France", dt.date(2023, 12, 1), ""),
]
PEOPLE_SCHEMA = "customer_id long, full_name string, city string, country string, registration_date date, email string"


@pytest.fixture
def workdir():
    return tempfile.mkdtemp(prefix="run-")


def _text_rows(rows):
    return sorted(tuple(None if v is None else str(v) for v in r) for r in rows)


def test_every_format_pair_round_trips(spark, workdir):
    df = spark.createDataFrame(PEOPLE, PEOPLE_SCHEMA)
    want = _text_rows(df.collect())
    for i, (a, b) in enumerate(itertools.permutations(["csv", "json", "parquet", "avro"], 2)):
        src = os.path.join(workdir, f"in{i}.{a}")
        files.write_table(df, src)
        out = files.convert_table_format(spark, src, os.path.join(workdir, f"out{i}.{b}"))
        assert _text_rows(out.select(*df.columns).collect()) == want, (a, b)


def test_unknown_extension_and_empty_input_are_errors(spark, workdir):
    with pytest.raises(ValueError):
        files.load_by_extension(spark, os.path.join(workdir, "table.xlsx"))
    path = os.path.join(workdir, "empty.parquet")
    spark.createDataFrame([], PEOPLE_SCHEMA).write.parquet(path)
    with pytest.raises(ValueError):
        files.load_by_extension(spark, path)


def test_repartition_by_size_writes_that_many_files(spark, workdir):
    df = spark.range(20000).withColumn("pad", F.repeat(F.lit("x"), 100))
    target = os.path.join(workdir, "compact")
    row = files.repartition_by_size(df, target, target_mb=0.5).collect()[0]
    parts = [f for f in os.listdir(target) if f.startswith("part-")]
    assert row["partitions"] == max(1, int(row["size_mb"] // 0.5)) == len(parts)
    assert spark.read.parquet(target).count() == 20000


def test_shopper_csv_ingest_types_and_trims(spark, workdir):
    src = os.path.join(workdir, "people.csv")
    files.write_table(spark.createDataFrame(PEOPLE, PEOPLE_SCHEMA), src)
    out = {r["customer_id"]: r for r in ingest_shoppers_csv(spark, src, os.path.join(workdir, "p.parquet")).collect()}
    assert out[1]["full_name"] == "Åsa Öberg" and out[2]["city"] == "PARIS" and out[2]["full_name"] == 'Jean, "JJ" Dupont'
    assert out[1]["registration_date"] == dt.date(2024, 1, 31) and out[2]["registration_date"] is None


def test_shopper_csv_ingest_rejects_missing_column(spark, workdir):
    src = os.path.join(workdir, "bad.csv")
    files.write_table(spark.createDataFrame(PEOPLE, PEOPLE_SCHEMA).drop("registration_date"), src)
    target = os.path.join(workdir, "never.parquet")
    with pytest.raises(ValueError, match="registration_date"):
        ingest_shoppers_csv(spark, src, target)
    assert not os.path.exists(target)


def test_order_dates_and_cleaning(spark):
    texts = ["2025-03-04", " 07/04/2025 ", "2025-12-02T05:53:57Z", "2025-02-30", "31/02/2025", "not a date", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_order_date(F.col("t"))).collect()]
    assert got == [dt.date(2025, 3, 4), dt.date(2025, 4, 7), dt.date(2025, 12, 2), None, None, None, None, None]
    orders = spark.createDataFrame(
        [(1, 10, 100, 2, "2025-01-01", " Shipped "), (1, 10, 100, 2, "2025-01-01", " Shipped "),
         (2, None, 100, 1, "2025-01-01", "placed"), (3, 10, 100, 0, "2025-01-01", "placed"),
         (4, 10, 100, 1, "nope", None)],
        "order_id long, customer_id long, product_id long, quantity long, order_date string, status string")
    clean = clean_orders(orders).collect()
    assert len(clean) == 1 and clean[0]["status"] == "shipped"


# Made-up log lines for the tests, including malformed ones.
LINES = [
    '10.0.0.1 - - [10/Oct/2025:13:55:36 +0200] "GET /a?x=1 HTTP/1.1" 200 2326',
    '10.0.0.2 - - [10/Oct/2025:14:05:00 +0000] "POST /b HTTP/2.0" 503 - "https://ref.test/" "agent words"',
    '10.0.0.3 - - [10/Oct/2025:14:06:00 -0500] "GET /c" 404 12',
    '2001:db8::1 - - [10/Oct/2025:14:05:00 +0000] "GET /v6 HTTP/1.1" 200 1',
    '#junk line',
    '',
    '10.0.0.4 - - [31/Feb/2025:10:00:00 +0000] "GET /bad-date HTTP/1.1" 200 5',
]


def test_access_log_parsing(spark):
    df = spark.createDataFrame([(i, "f", v) for i, v in enumerate(LINES)], "line_id long, source_file string, value string")
    ok = {r["line_id"]: r for r in valid_requests(df, "value", ("line_id",)).collect()}
    assert sorted(ok) == [0, 1, 2]
    assert ok[0]["ts"] == dt.datetime(2025, 10, 10, 11, 55, 36) and ok[0]["url"] == "/a?x=1"
    assert ok[1]["size"] == 0 and ok[1]["status"] == 503
    assert ok[2]["protocol"] is None and ok[2]["ts"] == dt.datetime(2025, 10, 10, 19, 6)
    assert sorted(r["line_id"] for r in rejected_lines(df, "value", ("line_id",)).collect()) == [3, 4, 5, 6]


def test_merge_is_idempotent_and_split_independent(spark, workdir):
    t = dt.datetime(2025, 1, 1)
    rows = [(1, t, 10.0), (1, t + dt.timedelta(hours=1), 12.0), (2, t, 5.0), (2, t, 5.0), (3, t, 1.0)]
    df = spark.createDataFrame(rows, "txn_id long, loaded_at timestamp, amount double")
    a = merge.merge_batches(spark, os.path.join(workdir, "a"), [("b0", df)], "txn_id", "loaded_at")
    parts = [("b0", df.where("txn_id = 1 AND amount = 12.0")), ("b1", df.where("NOT (txn_id = 1 AND amount = 12.0)"))]
    root = os.path.join(workdir, "b")
    merge.merge_batches(spark, root, parts, "txn_id", "loaded_at")
    b = merge.merge_batches(spark, root, parts, "txn_id", "loaded_at")
    assert sorted(a.collect()) == sorted(b.collect()) == sorted([(1, t + dt.timedelta(hours=1), 12.0), (2, t, 5.0), (3, t, 1.0)])
    assert merge.applied_batches(spark, root) == ["b0", "b1"]


def test_log_stream_resumes_without_loss_or_repeats(spark, workdir):
    src, ck, out = (os.path.join(workdir, x) for x in ("src", "ck", "out"))
    df = spark.createDataFrame([(i, "f", v) for i, v in enumerate(LINES)], "line_id long, source_file string, value string")
    df.where("line_id < 2").write.mode("append").parquet(src)
    jobs.log_hourly_traffic_stream(spark, src, ck, out)
    jobs.log_hourly_traffic_stream(spark, src, ck, out)  # a rerun with nothing new changes nothing
    df.where("line_id >= 2").write.mode("append").parquet(src)
    jobs.log_hourly_traffic_stream(spark, src, ck, out)
    got = {r["hour_start"]: r["requests"] for r in jobs.read_log_hourly_traffic(spark, out).collect()}
    assert got == {dt.datetime(2025, 10, 10, 11): 1, dt.datetime(2025, 10, 10, 14): 1, dt.datetime(2025, 10, 10, 19): 1}


def test_isolation_scores_rank_planted_outliers_first(spark):
    import numpy as np
    rng = np.random.default_rng(0)
    normal = rng.normal(0, 1, size=(2000, 2))
    outliers = np.array([[8.0, 8.0], [-9.0, 7.5], [10.0, -8.0]])
    pts = np.vstack([normal, outliers])
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(pts)], "id long, x double, y double")
    scored = isolation_scores(df, ["x", "y"], trees=50, sample_size=256, contamination=0.01).toPandas()
    top = scored.sort_values("anomaly_score", ascending=False).head(3)["id"].tolist()
    assert sorted(top) == [2000, 2001, 2002]
    assert scored.set_index("id").loc[[2000, 2001, 2002], "is_anomaly"].all()


def test_order_json_ingest_writes_clean_table_and_quarantine(spark, workdir):
    from tablelens.sources.orders import ingest_orders_json
    # Made-up order records for the test, as JSON Lines with a text order date.
    lines = [
        '{"order_id": 1, "customer_id": 10, "product_id": 100, "quantity": 2, "order_date": "2025-03-01", "status": " Shipped "}',
        '{"order_id": 1, "customer_id": 10, "product_id": 100, "quantity": 2, "order_date": "2025-03-01", "status": " Shipped "}',
        '{"order_id": 2, "customer_id": 11, "product_id": 100, "quantity": 1, "order_date": "31/02/2025", "status": "placed"}',
        '{"order_id": 3, "customer_id": null, "product_id": 100, "quantity": 1, "order_date": "2025-03-02", "status": "placed"}',
        '{"order_id": 4, "customer_id": 12, "product_id": 101, "quantity": -1, "order_date": "2025-03-02", "status": null}',
        '{"order_id": 5, "customer_id": 12, "product_id": 101, "quantity": 3, "order_date": "2025-03-02T10:00:00Z"}',
    ]
    src = os.path.join(workdir, "orders.jsonl")
    with open(src, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    clean = ingest_orders_json(spark, src, os.path.join(workdir, "clean"), os.path.join(workdir, "quarantine"))
    got = sorted((r["order_id"], str(r["order_date"]), r["status"]) for r in clean.collect())
    assert got == [(1, "2025-03-01", "shipped"), (5, "2025-03-02", None)]
    reasons = {r["order_id"]: r["reason"] for r in spark.read.parquet(os.path.join(workdir, "quarantine")).collect()}
    assert reasons == {2: "unparsable order_date", 3: "missing customer_id", 4: "quantity not positive"}


def test_access_log_ingest_writes_requests_and_quarantine(spark, workdir):
    from tablelens.sources.ingest import ingest_access_log
    df = spark.createDataFrame([(i, "edge-01/access.log", v) for i, v in enumerate(LINES)],
                               "line_id long, source_file string, value string")
    requests = ingest_access_log(df, os.path.join(workdir, "req"), os.path.join(workdir, "bad"))
    assert sorted(r["line_id"] for r in requests.collect()) == [0, 1, 2]
    assert set(requests.columns) == {"line_id", "source_file", "ip", "ts", "method", "url", "protocol", "status", "size"}
    bad = {r["line_id"]: r["raw"] for r in spark.read.parquet(os.path.join(workdir, "bad")).collect()}
    assert sorted(bad) == [3, 4, 5, 6] and bad[4] == "#junk line" and bad[5] == ""


def test_txn_stream_counts_a_repeat_split_across_deliveries_once(spark, workdir):
    src, ck, out = (os.path.join(workdir, x) for x in ("src", "ck", "out"))
    t0 = dt.datetime(2025, 5, 1, 10, 15)
    schema = "txn_id long, sold_at timestamp, loaded_at timestamp, store_region string, sales_amount double"
    first = [(1, t0, t0 + dt.timedelta(minutes=5), "west ", 10.0),
             (2, t0 - dt.timedelta(days=3), t0 + dt.timedelta(minutes=6), "East", 5.0)]  # three days late
    second = [(1, t0, t0 + dt.timedelta(minutes=5), "west ", 10.0),  # exact repeat of the first delivery
              (3, t0, t0 + dt.timedelta(minutes=7), None, float("nan"))]
    spark.createDataFrame(first, schema).write.mode("append").parquet(src)
    jobs.txn_hourly_totals_stream(spark, src, ck, out)
    spark.createDataFrame(second, schema).write.mode("append").parquet(src)
    jobs.txn_hourly_totals_stream(spark, src, ck, out)
    got = {(r["hour_start"], r["region"]): (r["txn_count"], r["amount_sum"])
           for r in jobs.read_txn_hourly_totals(spark, out).collect()}
    assert got == {(dt.datetime(2025, 5, 1, 10), "West"): (1, 10.0),
                   (dt.datetime(2025, 4, 28, 10), "East"): (1, 5.0),
                   (dt.datetime(2025, 5, 1, 10), None): (1, None)}


def test_merge_redoes_a_batch_interrupted_before_its_log_entry(spark, workdir):
    t = dt.datetime(2025, 1, 1)
    schema = "txn_id long, loaded_at timestamp, amount double"
    b0 = spark.createDataFrame([(1, t, 1.0), (2, t, 2.0)], schema)
    b1 = spark.createDataFrame([(1, t + dt.timedelta(hours=1), 9.0)], schema)
    root = os.path.join(workdir, "m")
    merge.apply_batch(spark, root, "b0", b0, "txn_id", "loaded_at")
    # A run that stopped after writing b1's blocks but before recording b1: a partial, wrong version.
    b0.limit(1).write.mode("overwrite").parquet(os.path.join(root, "versions", "b1", "__block=0"))
    assert merge.applied_batches(spark, root) == ["b0"]
    table = merge.merge_batches(spark, root, [("b0", b0), ("b1", b1)], "txn_id", "loaded_at")
    assert sorted((r["txn_id"], r["amount"]) for r in table.collect()) == [(1, 9.0), (2, 2.0)]
    assert merge.applied_batches(spark, root) == ["b0", "b1"]


def test_merge_rewrites_only_touched_blocks(spark, workdir):
    t = dt.datetime(2025, 1, 1)
    root = os.path.join(workdir, "blocks")
    ids = spark.range(100).select(F.col("id").alias("txn_id"), F.lit(t).alias("loaded_at"), F.lit(1.0).alias("amount"))
    late = ids.where("txn_id IN (12, 95)").withColumns({"loaded_at": F.lit(t + dt.timedelta(days=1)), "amount": F.lit(2.0)})
    orphan = late.limit(1).withColumn("txn_id", F.lit(None).cast("long"))
    merge.apply_batch(spark, root, "b0", ids, "txn_id", "loaded_at", block_keys=10)
    merge.apply_batch(spark, root, "b1", late.unionByName(orphan), "txn_id", "loaded_at", block_keys=10)
    assert sorted(d for d in os.listdir(os.path.join(root, "versions", "b1")) if "=" in d) == ["__block=-1", "__block=1", "__block=9"]
    assert [os.path.relpath(p, root) for p in merge.superseded_blocks(spark, root)] == ["versions/b0/__block=1", "versions/b0/__block=9"]
    got = {r.txn_id: r.amount for r in merge.current_table(spark, root).collect()}
    assert got == {i: 2.0 if i in (12, 95, None) else 1.0 for i in [*range(100), None]}
    names = ids.select(F.concat(F.lit("k"), "txn_id").alias("txn_id"), "loaded_at", "amount")
    assert merge.merge_batches(spark, os.path.join(workdir, "names"), [("b0", names), ("b1", names)], "txn_id", "loaded_at").count() == 100

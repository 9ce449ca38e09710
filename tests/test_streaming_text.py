"""Streams with stop and restart, and the lossless text round trip."""

import os
import time

from pyspark.sql import functions as F

from retainlift.columns import RAW_SCHEMAS, RAW_TABLES
from retainlift.operators.mart import build_account_mart
from retainlift.operators.staging import stage_all
from retainlift.sources.tables import read_raw_tables
from retainlift.sources.text_files import read_raw_text, write_text_table
from retainlift.streaming.mart_stream import maintain_mart, read_mart
from retainlift.streaming.row_checks import check_stream, check_summary, failed_checks
from retainlift.streaming.upsert import latest_rows, upsert_subscription_loads
from tests.support import assert_same_rows


def _split_into_files(spark, src_dir, dst, parts=3):
    """Land each raw table as several files, so a stream sees several batches."""
    for t in RAW_TABLES:
        df = spark.read.parquet(f"{src_dir}/{t}.parquet")
        df.repartition(parts).write.mode("overwrite").parquet(os.path.join(dst, f"{t}.parquet"))


def test_stream_mart_survives_restart(spark, odd_dir, tmp_path):
    raw = str(tmp_path / "raw")
    _split_into_files(spark, odd_dir, raw)
    store, mart, ckpt = (str(tmp_path / n) for n in ("store", "mart", "ckpt"))
    # First run: stop after a single micro-batch of one file per table.
    q = maintain_mart(spark, raw, store, mart, ckpt, buckets=8, max_files_per_trigger=1,
                      available_now=False)
    deadline = time.time() + 120
    while q.lastProgress is None and time.time() < deadline:
        time.sleep(0.5)
    q.stop()
    # Restart from the checkpoint and finish the input.
    maintain_mart(spark, raw, store, mart, ckpt, buckets=8, max_files_per_trigger=1)
    expected = build_account_mart(stage_all(read_raw_tables(spark, odd_dir)))
    assert_same_rows(read_mart(spark, mart), expected.collect())


def test_stream_row_checks_count_once(spark, odd_dir, tmp_path):
    raw = str(tmp_path / "raw")
    _split_into_files(spark, odd_dir, raw, parts=2)
    q, ckpt = str(tmp_path / "quarantine"), str(tmp_path / "ckpt")
    check_stream(spark, raw, q, ckpt, max_files_per_trigger=1)
    check_stream(spark, raw, q, ckpt, max_files_per_trigger=1)
    batch = None
    for t in RAW_TABLES:
        part = failed_checks(spark.read.parquet(f"{odd_dir}/{t}.parquet"), t)
        batch = part if batch is None else batch.unionByName(part)
    assert_same_rows(check_summary(spark.read.parquet(q)), check_summary(batch).collect())


def test_upsert_is_idempotent_and_order_free(spark, odd_dir, tmp_path):
    src = str(tmp_path / "subs")
    subs = spark.read.parquet(f"{odd_dir}/subscriptions.parquet")
    subs.orderBy(F.rand(5)).repartition(3).write.parquet(src)
    target, ckpt = str(tmp_path / "current"), str(tmp_path / "ckpt")
    upsert_subscription_loads(spark, src, target, ckpt, buckets=4, max_files_per_trigger=1)
    cols = [c for c, _ in RAW_SCHEMAS["subscriptions"]]
    first = spark.read.parquet(target).select(*cols).collect()
    # Applying the same loads again, as a new stream, changes nothing.
    upsert_subscription_loads(spark, src, target, str(tmp_path / "ckpt2"), buckets=4)
    assert_same_rows(spark.read.parquet(target).select(*cols), first)
    assert_same_rows(latest_rows(subs), first)


def test_text_round_trip_keeps_awkward_values(spark, tmp_path):
    # Made-up rows for the test: commas, quotes, line breaks, spaces, Unicode, empty text.
    rows = [("acc_1", 1.5, 'Starter, "big"', 2.0, "line\nbreak", 1, None),
            (" acc_2​", None, "", 2.5, "  padded  ", None, None),
            ("ACC_3", -0.25, "Ünïcødé ✓", None, None, 0, None)]
    schema = ", ".join(f"{c} {t}" for c, t in RAW_SCHEMAS["subscriptions"])
    df = spark.createDataFrame(rows, schema).withColumn(
        "synced_at", F.to_timestamp(F.lit("2026-05-01 12:34:56.123456")))
    path = str(tmp_path / "subs_csv")
    write_text_table(df, path)
    back = read_raw_text(spark, path, "subscriptions")
    assert_same_rows(back, df.collect())


def test_text_reads_by_header_name(spark, tmp_path):
    path = str(tmp_path / "reordered")
    spark.createDataFrame([("2026-05-01T00:00:00.000000Z", 5, 0, "acc_9")],
                          "synced_at string, ticket_volume bigint, severe_tickets bigint, account_id string") \
        .write.option("header", "true").csv(path)
    back = read_raw_text(spark, path, "support_tickets").first()
    assert back.account_id == "acc_9" and back.ticket_volume == 5.0

"""Streaming sinks on hand-made batches: late rows, late copies and replays."""

import os

import pytest

from marmot.operators.ingest import check_purchases
from marmot.streaming import jobs

COLUMNS = "tid long, cid long, total decimal(12,2), num_items int, description string, ts timestamp"


def batch(spark, *rows):
    """Made-up purchases: (tid, cid, total, day of January)."""
    from datetime import datetime, timezone
    from decimal import Decimal

    return spark.createDataFrame(
        [(tid, cid, Decimal(total), 1, None, datetime(2026, 1, day, 12, tzinfo=timezone.utc))
         for tid, cid, total, day in rows], COLUMNS)


def totals_after(spark, out, batches):
    def store(rows, batch_id):
        changes = rows.groupBy("cid").agg({"total": "sum", "tid": "count"}).selectExpr(
            "cid", "`count(tid)` AS n", "CAST(`sum(total)` AS DECIMAL(22,2)) AS total")
        jobs.add_to_totals(changes, batch_id, os.path.join(out, "totals"), ["cid"], ["n", "total"])

    sink = jobs._purchase_sink(out, store)
    for batch_id, rows in batches:
        sink(rows, batch_id)
    return {r.cid: (r.n, float(r.total)) for r in jobs.current_customer_totals(spark, out).collect()}


def test_late_rows_count_and_late_copies_do_not(spark, scratch):
    got = totals_after(spark, scratch, [
        (0, batch(spark, (1, 7, 10, 2), (2, 7, 5, 21))),
        (1, batch(spark, (3, 8, 4, 2), (1, 7, 10, 2)))])  # 19 days late: a new row and a copy
    assert got == {7: (2, 15.0), 8: (1, 4.0)}


def test_replaying_a_half_written_batch_changes_nothing(spark, scratch):
    first, second = batch(spark, (1, 7, 10, 2)), batch(spark, (1, 7, 10, 2), (4, 7, 1, 3))
    jobs.first_deliveries(first, 0, os.path.join(scratch, "seen"))  # stopped before the totals
    got = totals_after(spark, scratch, [(0, first), (1, second), (1, second)])
    assert got == {7: (2, 11.0)}


def test_folded_totals_equal_the_sum_of_all_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "FOLD_EVERY", 2)
    got = totals_after(spark, scratch, [(k, batch(spark, (k, k % 2, 1, 1 + k))) for k in range(5)])
    assert got == {0: (3, 3.0), 1: (2, 2.0)}


def test_checking_keeps_all_rows(spark):
    split = check_purchases(batch(spark, (1, 7, 10, 2), (2, None, 5, 21)).selectExpr("*", "DATE'2026-01-01' AS sale_date"))
    assert (split.clean.count(), split.quarantine.count()) == (1, 1)


def test_new_purchases_are_found_once_a_batch(spark, scratch):
    found = spark.sparkContext.accumulator(0)

    def seen_by_python(frames):
        for frame in frames:
            found.add(len(frame))
            yield frame

    def store(rows, batch_id):
        rows.write.parquet(os.path.join(scratch, f"rows-{batch_id}"))

    sink = jobs._purchase_sink(scratch, store)
    sink(batch(spark, (1, 7, 10, 2)), 0)
    arriving = batch(spark, (1, 7, 10, 2), (4, 7, 1, 3)).mapInPandas(seen_by_python, COLUMNS)
    sink(arriving, 1)
    assert spark.read.parquet(os.path.join(scratch, "rows-1")).count() == 1
    assert found.value == 4  # once for the days, once for the rows


@pytest.mark.parametrize("job", [jobs.customer_totals_stream, jobs.daily_revenue_stream])
def test_totals_never_read_descriptions(spark, scratch, monkeypatch, job):
    monkeypatch.setattr(jobs, "_start", lambda frame, *rest: frame.columns)
    assert job(batch(spark, (1, 7, 10, 2)), scratch, scratch) == ["tid", "cid", "total", "ts"]

"""Jobs that keep state follow their present input; sums stay exact and times naive."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from halyard.functions.scalar import parse_iso_timestamp
from halyard.plans import card
from halyard.streaming import daily_totals
from tests.helpers import folder, rows_of


def test_a_replaced_feed_gives_fresh_answers(spark, tmp_path):
    feed = pq.read_table(os.path.join(folder("sf0.001"), "card_txns.parquet"))
    source, out = tmp_path / "tables", str(tmp_path / "out")
    source.mkdir()
    for rows in (feed.slice(0, feed.num_rows // 2), feed):
        pq.write_table(rows, source / "card_txns.parquet")
        latest = card.account_latest(spark, str(source), out)
        assert latest.agg(F.sum("n_txns")).first()[0] == card.account_latest(spark, str(source), str(tmp_path / f"new{rows.num_rows}")).agg(F.sum("n_txns")).first()[0]
        totals = daily_totals.stream_daily_totals(spark, str(source), out)
        fresh = daily_totals.stream_daily_totals(spark, str(source), str(tmp_path / f"new{rows.num_rows}"))
        assert rows_of(totals.collect()) == rows_of(fresh.collect())
    assert latest.agg(F.sum("n_txns")).first()[0] > 0.9 * feed.num_rows


def test_an_unfinished_version_is_merged_again(spark, tmp_path):
    feed = spark.read.parquet(os.path.join(folder("sf0.001"), "card_txns.parquet"))
    table = tmp_path / "accounts"
    whole = card.upsert_accounts(spark, feed, str(table), "first").collect()
    (table / "version=0_batch=first" / "_SUCCESS").rename(tmp_path / "stopped-before-this")
    assert rows_of(card.upsert_accounts(spark, feed, str(table), "first").collect()) == rows_of(whole)
    assert rows_of(card.upsert_accounts(spark, feed, str(table), "first").collect()) == rows_of(whole)


def test_running_sums_stay_exact_after_large_accounts(spark, tmp_path):
    rows = pq.read_table(os.path.join(folder("sf0.001"), "card_txns.parquet")).slice(0, 3).to_pylist()
    for i, (row, account, amount) in enumerate(zip(rows, (1, 2, 2), (7e13, 0.11, 0.22))):
        row |= {"accountNumber": account, "transactionAmount": amount, "transactionType": "PURCHASE", "transactionDateTime": f"2016-03-1{i}T02:30:00"}
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "card_txns.parquet")
    found = {(r.accountNumber, r.seq): (r.running_total, r.running_share) for r in card.running_spend(spark, str(tmp_path)).collect()}
    assert found[2, 2] == (pytest.approx(0.33, abs=1e-12), 1.0) and found[2, 1][0] == 0.11


def test_times_are_naive_in_any_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = ["2016-03-13T02:30:00", "2016-02-30T00:00:00", "2016-01-01T24:00:00", "2016-01-01", None]
        frame = spark.createDataFrame([(t,) for t in times], "t string").select(parse_iso_timestamp("t").cast("string").alias("t"))
        assert [r.t for r in frame.collect()] == ["2016-03-13 02:30:00", None, None, None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)

"""The daily-totals stream equals a batch computation however the feed is cut, stopped and resumed."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from halyard.streaming import daily_totals
from tests.helpers import assert_matches_sql, duck, folder


def _write_chunks(table, target: str, start: int, stop: int, size: int) -> None:
    for i in range(start, stop, size):
        pq.write_table(table.slice(i, min(size, stop - i)), os.path.join(target, f"part-{i:08d}.parquet"))


def test_stream_stop_and_resume_matches_batch(spark, tmp_path):
    feed = pq.read_table(os.path.join(folder("odd"), "card_txns.parquet"))
    src, out, ckpt = (str(tmp_path / n) for n in ("src", "out", "ckpt"))
    os.makedirs(src)
    half = feed.num_rows // 2
    _write_chunks(feed, src, 0, half, 3000)
    daily_totals.run(spark, src, out, ckpt, max_files_per_trigger=1)
    _write_chunks(feed, src, half, feed.num_rows, 2500)
    daily_totals.run(spark, src, out, ckpt, max_files_per_trigger=2)
    daily_totals.run(spark, src, out, ckpt)  # nothing new: a rerun must not change the totals
    got = daily_totals.current_totals(spark, out)
    assert_matches_sql(got, duck(folder("odd")), daily_totals.DAILY_TOTALS_SQL)

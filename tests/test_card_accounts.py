"""The account table: upserting two halves equals one pass, and a repeated batch is not merged twice."""

from __future__ import annotations

from pyspark.sql import functions as F

from halyard.plans import card
from halyard.sources.tables import CARD_FEED_COLUMNS, read_card_feed
from tests.helpers import folder, rows_of


def test_two_halves_equal_one_pass(spark, tmp_path):
    feed = read_card_feed(spark, folder("odd"))
    half = F.pmod(F.xxhash64(*CARD_FEED_COLUMNS), F.lit(2)) == 0
    whole = card.upsert_accounts(spark, feed, str(tmp_path / "one"), "all").collect()
    table = str(tmp_path / "two")
    card.upsert_accounts(spark, feed.where(half), table, "first")
    card.upsert_accounts(spark, feed.where(~half), table, "second")
    again = card.upsert_accounts(spark, feed.where(~half), table, "second").collect()
    assert rows_of(again) == rows_of(whole)

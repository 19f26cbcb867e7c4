"""Per-account daily purchase totals from the authorisation feed as a Structured Streaming job.

The feed is read as a file stream with its declared schema.  Each micro-batch
(``foreachBatch``) does three things, all idempotent for its batch id:

1. appends its parseable purchases to a row log laid out as
   ``log/batch_id=<id>/day=<day>`` (a replayed batch overwrites its own folder);
2. recomputes the totals of the (account, day) keys it touched from the log,
   reading only the touched days (partition pruning) and keeping each
   multi-swipe once (identical rows in all 29 columns within a day);
3. upserts those totals into the output table, written under
   ``batch_id=<id>``; the current table keeps, per key, the latest batch's row.

Rows of any lateness count toward their own day, so the result equals a batch
computation over the whole feed however the stream is cut, stopped or resumed;
the checkpoint holds the source offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halyard.functions.scalar import parse_iso_timestamp
from halyard.session import output_path
from halyard.sources.tables import CARD_FEED_COLUMNS, CARD_FEED_SCHEMA, files_identity


def purchases(feed: DataFrame) -> DataFrame:
    """Parseable purchases with their UTC calendar ``day``."""
    ts = parse_iso_timestamp(F.col("transactionDateTime"))
    return feed.withColumn("day", F.to_date(ts)).where(
        (F.col("transactionType") == "PURCHASE") & F.col("day").isNotNull())


def totals_of(rows: DataFrame) -> DataFrame:
    """Per account and day over distinct rows: count, cents-exact amount and fraud count."""
    return rows.dropDuplicates(CARD_FEED_COLUMNS + ["day"]).groupBy("accountNumber", "day").agg(
        F.count(F.lit(1)).alias("n_purchases"),
        F.sum(F.col("transactionAmount").cast("decimal(18,2)")).alias("total_amount"),
        F.count_if(F.col("isFraud")).alias("n_fraud"))


def _process(log_path: str, out_path: str):
    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = purchases(batch).select(*CARD_FEED_COLUMNS, "day")
        rows.write.mode("overwrite").partitionBy("day").parquet(f"{log_path}/batch_id={batch_id}")
        touched_rows = spark.read.parquet(f"{log_path}/batch_id={batch_id}")
        keys = touched_rows.select("accountNumber", "day").distinct()
        days = [r["day"] for r in touched_rows.select("day").distinct().collect()]  # calendar days: bounded
        if not days:
            return
        log = spark.read.parquet(log_path).where(F.col("day").isin(days))
        fresh = totals_of(log.join(keys, ["accountNumber", "day"], "left_semi"))
        fresh.withColumn("batch_id", F.lit(batch_id).cast("long")) \
            .write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")
    return step


def run(spark: SparkSession, source: str, out_path: str, checkpoint: str, max_files_per_trigger: int | None = None,
        timeout_seconds: int | None = None) -> None:
    """Process every file available under ``source`` and stop (resumable from ``checkpoint``)."""
    reader = spark.readStream.schema(CARD_FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(source).writeStream.foreachBatch(_process(f"{out_path}_log", out_path))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination(timeout_seconds)
    if query.isActive:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def current_totals(spark: SparkSession, out_path: str) -> DataFrame:
    """The upserted table: for each (account, day) the totals from its latest batch."""
    log = spark.read.parquet(out_path)
    latest = F.row_number().over(Window.partitionBy("accountNumber", "day").orderBy(F.desc("batch_id")))
    return log.withColumn("_r", latest).where(F.col("_r") == 1).select(
        "accountNumber", "day", "n_purchases", F.col("total_amount").cast("double").alias("total_amount"), "n_fraud")


def feed_glob(folder: str) -> str:
    """A file-stream path for the feed table of a folder (a glob, so a single file also streams)."""
    return f"{folder.rstrip('/')}/card_txns.parque[t]"


def stream_daily_totals(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Run the stream over the folder's feed until caught up, then return the upserted totals.

    Output and checkpoint folders are named after the feed's present files, so rerunning on
    them resumes (nothing is counted twice), and changed or replaced files start anew.
    """
    source = feed_glob(folder)
    tag = files_identity(spark, source)
    out_path = output_path(spark, f"card_daily_totals_{tag}", out_dir)
    run(spark, source, out_path, output_path(spark, f"card_daily_totals_{tag}_checkpoint", out_dir))
    return current_totals(spark, out_path)


DAILY_TOTALS_SQL = """
WITH p AS (SELECT DISTINCT * FROM card_txns
           WHERE transactionType = 'PURCHASE'
             AND try_strptime(transactionDateTime, '%Y-%m-%dT%H:%M:%S') IS NOT NULL
             AND regexp_full_match(transactionDateTime, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}'))
SELECT accountNumber, CAST(try_strptime(transactionDateTime, '%Y-%m-%dT%H:%M:%S') AS DATE) AS day,
       count(*) AS n_purchases, CAST(sum(CAST(transactionAmount AS DECIMAL(18, 2))) AS DOUBLE) AS total_amount,
       count(*) FILTER (WHERE isFraud) AS n_fraud
FROM p GROUP BY 1, 2
"""

"""Watching the card feed: how fast accounts spend, whether countries agree, and how deployed fraud scores hold up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halyard.functions.scalar import parse_iso_timestamp
from halyard.operators.ordering import average_ranks
from halyard.sources.tables import read_card_feed, read_table

DAY = 86_400


def merchant_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Count and amount of each account's transactions in the hour and the day up to each transaction.

    Windows run within an account and a calendar day. A row also stands in its account's next day, as history only, so a
    day's windows are whole and a busy account is spread over as many groups as it has days. Amounts are summed in cents.
    """
    feed = read_card_feed(spark, folder).select("accountNumber", parse_iso_timestamp("transactionDateTime").alias("at"), "merchantName", "transactionAmount")
    rows = feed.where("at is not null").withColumns({
        "second": F.expr("timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', at)"), "cents": F.round(F.col("transactionAmount") * 100).cast("bigint")})
    day = F.floor(F.col("second") / DAY)
    rows = rows.withColumn("ahead", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("day", day + F.col("ahead"))
    group = Window.partitionBy("accountNumber", "day").orderBy("second")
    result = {}
    for name, length in (("1h", 3600), ("24h", DAY)):
        window = group.rangeBetween(1 - length, 0)
        result |= {f"n_{name}": F.count("*").over(window), f"amount_{name}": F.sum("cents").over(window) / 100}
    found = rows.withColumns(result).where("ahead = 0")
    return found.select("accountNumber", F.col("at").alias("transactionDateTime"), "merchantName", "transactionAmount", *result)


MERCHANT_VELOCITY_SQL = """
WITH t AS (SELECT accountNumber, try_cast(transactionDateTime AS TIMESTAMP) AS transactionDateTime, merchantName, transactionAmount FROM card_txns
           WHERE regexp_full_match(transactionDateTime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')),
r AS (SELECT * FROM t WHERE transactionDateTime IS NOT NULL)
SELECT accountNumber, transactionDateTime, merchantName, transactionAmount, count(*) OVER h AS n_1h,
       sum(CAST(round(transactionAmount * 100) AS BIGINT)) OVER h / 100 AS amount_1h, count(*) OVER d AS n_24h,
       sum(CAST(round(transactionAmount * 100) AS BIGINT)) OVER d / 100 AS amount_24h
FROM r WINDOW h AS (PARTITION BY accountNumber ORDER BY transactionDateTime RANGE BETWEEN INTERVAL 3599 SECONDS PRECEDING AND CURRENT ROW),
              d AS (PARTITION BY accountNumber ORDER BY transactionDateTime RANGE BETWEEN INTERVAL 86399 SECONDS PRECEDING AND CURRENT ROW)
"""

COUNTRIES = ["US", "CAN", "MEX", "PR"]


def country_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Acquiring country against merchant country: a column for each acquiring country, and the rate of agreement."""
    feed = read_card_feed(spark, folder)
    merchant, acquirer = [F.when(~F.col(c).rlike(r"^\s*$"), F.col(c)) for c in ("merchantCountryCode", "acqCountry")]
    pairs = feed.groupBy(merchant.alias("merchant_country"), acquirer.alias("acquirer")).agg(F.count("*").alias("n"))
    own = F.coalesce(F.col("merchant_country") == F.col("acquirer"), F.lit(False))

    def total(condition) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    counts = [F.sum("n").alias("n_rows"), *[total(F.col("acquirer") == c).alias(f"acq_{c.lower()}") for c in COUNTRIES],
              total(~F.col("acquirer").isin(COUNTRIES)).alias("acq_other"), total(F.col("acquirer").isNull()).alias("acq_missing"), total(own).alias("n_same")]
    each = pairs.groupBy("merchant_country").agg(*counts)
    every = pairs.agg(*counts).where("n_rows > 0").select(F.lit("ALL").alias("merchant_country"), "*")
    return each.union(every).withColumn("agreement", F.try_divide("n_same", F.col("n_rows") - F.col("acq_missing")))


COUNTRY_AGREEMENT_SQL = r"""
WITH t AS (SELECT CASE WHEN NOT regexp_full_match(merchantCountryCode, '\s*') THEN merchantCountryCode END AS m,
                  CASE WHEN NOT regexp_full_match(acqCountry, '\s*') THEN acqCountry END AS a FROM card_txns),
u AS (SELECT m AS merchant_country, m, a FROM t UNION ALL SELECT 'ALL', m, a FROM t)
SELECT merchant_country, count(*) AS n_rows, count(*) FILTER (WHERE a = 'US') AS acq_us, count(*) FILTER (WHERE a = 'CAN') AS acq_can,
       count(*) FILTER (WHERE a = 'MEX') AS acq_mex, count(*) FILTER (WHERE a = 'PR') AS acq_pr,
       count(*) FILTER (WHERE a NOT IN ('US', 'CAN', 'MEX', 'PR')) AS acq_other, count(*) FILTER (WHERE a IS NULL) AS acq_missing,
       count(*) FILTER (WHERE a = m) AS n_same, count(*) FILTER (WHERE a = m) / nullif(count(a), 0) AS agreement
FROM u GROUP BY 1
"""

BINS = 10
LEAST_SHARE = 0.0001


def score_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Volume, fraud rate, AUC and drift of each deployed model's scores by month.

    Ranks come from one order over all scores, cut into ranges, so no task holds a model's or a month's scores.
    """
    keys = ["accountNumber", "transactionDateTime", "transactionAmount"]
    at = parse_iso_timestamp("transactionDateTime")
    labels = read_card_feed(spark, folder).groupBy(*keys).agg(F.max("isFraud").alias("fraud"))
    scores = read_table(spark, folder, "card_scores").where(at.isNotNull())
    scores = scores.withColumn("month", F.trunc(at.cast("date"), "month")).join(labels, keys, "left").select("model", "month", "score", "fraud").persist()

    group = ["model", "month"]
    marked = scores.where("fraud is not null and score is not null")
    ranks = average_ranks(marked, "score", group)
    hits = marked.where("fraud").groupBy(*group, "score").agg(F.count("*").alias("hits"))
    sums = hits.join(ranks, [*group, "score"]).groupBy(*group).agg(F.sum(F.col("hits") * F.col("avg_rank")).alias("rank_sum"))

    held = scores.where("score is not null")
    first = held.groupBy("model").agg(F.min("month").alias("month"))
    start = held.join(F.broadcast(first), group)  # one row a model
    whole = start.groupBy("model").agg(F.count("*").alias("whole"))
    upto = average_ranks(start, "score", ["model"]).join(whole, "model").withColumn("upto", F.col("avg_rank") + (F.col("n") - 1) / 2)
    cuts = upto.groupBy("model").agg(F.array(*[F.min(F.when(F.col("upto") * BINS >= k * F.col("whole"), F.col("score"))) for k in range(1, BINS)]).alias("cuts"))
    place = F.size(F.filter("cuts", lambda c: c < F.col("score")))
    shares = held.join(F.broadcast(cuts), "model").withColumn("place", place).groupBy(*group).agg(
        F.array(*[F.greatest(F.count_if(F.col("place") == i) / F.count("*"), F.lit(LEAST_SHARE)) for i in range(BINS)]).alias("p"))
    base = shares.join(first, group).select("model", F.col("p").alias("q"))
    drift = shares.join(base, "model").select(*group, F.aggregate(
        F.zip_with("p", "q", lambda p, q: (p - q) * F.ln(p / q)), F.lit(0.0), lambda a, x: a + x).alias("psi"))

    scored = F.col("score").isNotNull()
    months = scores.groupBy(*group).agg(
        F.count("*").alias("n_scores"), F.count_if(~scored).alias("n_null"), F.avg("score").alias("mean_score"),
        F.count_if(scored & F.col("fraud").isNotNull()).alias("n_labelled"), F.count_if(scored & F.col("fraud")).alias("frauds"))
    good = F.col("n_labelled") - F.col("frauds")
    auc = F.try_divide(F.col("rank_sum") - F.col("frauds") * (F.col("frauds") + 1) / 2, (F.col("frauds") * good).cast("double"))
    found = months.join(sums, group, "left").join(drift, group, "left")
    return found.select(*group, "n_scores", "n_null", "mean_score", "n_labelled", F.try_divide("frauds", "n_labelled").alias("fraud_rate"), auc.alias("auc"), "psi")


SCORE_MONITOR_SQL = """
WITH l AS (SELECT accountNumber, transactionDateTime, transactionAmount, bool_or(isFraud) AS fraud FROM card_txns GROUP BY ALL),
s AS (SELECT model, CAST(date_trunc('month', try_cast(transactionDateTime AS TIMESTAMP)) AS DATE) AS month, score, fraud
      FROM card_scores LEFT JOIN l USING (accountNumber, transactionDateTime, transactionAmount)
      WHERE try_cast(transactionDateTime AS TIMESTAMP) IS NOT NULL),
f AS (SELECT model, min(month) AS month FROM s WHERE score IS NOT NULL GROUP BY 1),
o AS (SELECT s.model, score, cume_dist() OVER (PARTITION BY s.model ORDER BY score) AS upto FROM s JOIN f USING (model, month) WHERE score IS NOT NULL),
c AS (SELECT model, k, min(score) AS cut FROM o, range(1, 10) r(k) WHERE upto >= k / 10 - 1e-12 GROUP BY 1, 2),
b AS (SELECT s.model, s.month, (SELECT count(*) FROM c WHERE c.model = s.model AND c.cut < s.score) AS bin FROM s WHERE score IS NOT NULL),
n AS (SELECT model, month, count(*) AS n FROM b GROUP BY 1, 2),
p AS (SELECT n.model, n.month, i, greatest((SELECT count(*) FROM b WHERE b.model = n.model AND b.month = n.month AND b.bin = i) / n, 0.0001) AS p
      FROM n, range(0, 10) r(i)),
d AS (SELECT p.model, p.month, sum((p.p - q.p) * ln(p.p / q.p)) AS psi
      FROM p JOIN f ON p.model = f.model JOIN p q ON q.model = f.model AND q.month = f.month AND q.i = p.i GROUP BY 1, 2),
r AS (SELECT model, month, fraud, rank() OVER w + (count(*) OVER (PARTITION BY model, month, score) - 1) / 2 AS rk FROM s
      WHERE fraud IS NOT NULL AND score IS NOT NULL WINDOW w AS (PARTITION BY model, month ORDER BY score)),
a AS (SELECT model, month, (sum(rk) FILTER (WHERE fraud) - count(*) FILTER (WHERE fraud) * (count(*) FILTER (WHERE fraud) + 1) / 2)
             / nullif(count(*) FILTER (WHERE fraud) * count(*) FILTER (WHERE NOT fraud), 0) AS auc FROM r GROUP BY 1, 2)
SELECT model, month, count(*) AS n_scores, count(*) FILTER (WHERE score IS NULL) AS n_null, avg(score) AS mean_score,
       count(fraud) FILTER (WHERE score IS NOT NULL) AS n_labelled,
       count(*) FILTER (WHERE fraud AND score IS NOT NULL) / nullif(count(fraud) FILTER (WHERE score IS NOT NULL), 0) AS fraud_rate,
       any_value(auc) AS auc, any_value(psi) AS psi
FROM s LEFT JOIN a USING (model, month) LEFT JOIN d USING (model, month) GROUP BY 1, 2
"""

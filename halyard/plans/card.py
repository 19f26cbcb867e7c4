"""Card authorisation jobs: ingest, cleaning, profiling, sampling and score evaluation.

Every job reads the raw feed with its declared schema and works on all rows.
The stand-in fraud score used by the evaluation reports is a fixed logistic
function of the amount, ``1 / (1 + exp(-(ln(1 + amount) - 5)))``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halyard.functions.distributions import chi2_sf_col
from halyard.functions.scalar import (blank_to_null, elapsed_days, expit, is_blank, parse_iso_date,
                                      parse_iso_timestamp, parse_month_year, prefix_before)
from halyard.operators import ordering, profile
from halyard.operators.cleaning import cut_fixed, cut_quantiles, duplicate_members, group_mode_fill
from halyard.operators.evaluation import calibration_table, confusion_report, hosmer_lemeshow
from halyard.session import output_path
from halyard.sources.tables import CARD_FEED_COLUMNS, CARD_FEED_SCHEMA, files_identity, read_card_feed, write_table

MONEY_COLUMNS = ["transactionAmount", "availableMoney", "currentBalance", "creditLimit"]
DATE_TEXT_COLUMNS = ["transactionDateTime", "accountOpenDate", "dateOfLastAddressChange", "currentExpDate"]
STRING_COLUMNS = [f.name for f in CARD_FEED_SCHEMA.fields if f.dataType.simpleString() == "string"]


def amount_score(amount: Column | str = "transactionAmount") -> Column:
    """The stand-in fraud score: logistic of ln(1 + amount) - 5."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return expit(F.log1p(a) - F.lit(5.0))


def brand(merchant: Column | str = "merchantName") -> Column:
    return prefix_before(merchant, "#")


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_card_feed(spark, folder)


# --- ingest and validation ---------------------------------------------------------------------

def typed_feed(raw: DataFrame) -> DataFrame:
    """Blank text to null and text times parsed, keeping the raw text alongside for checks."""
    cols = []
    for f in CARD_FEED_SCHEMA.fields:
        c = F.col(f.name)
        if f.name == "transactionDateTime":
            c = parse_iso_timestamp(blank_to_null(c))
        elif f.name in ("accountOpenDate", "dateOfLastAddressChange"):
            c = parse_iso_date(blank_to_null(c))
        elif f.name == "currentExpDate":
            c = parse_month_year(blank_to_null(c))
        elif f.name in STRING_COLUMNS:
            c = blank_to_null(c)
        cols.append(c.alias(f.name))
    bad = [F.when(~is_blank(n) & parsed.isNull(), F.lit(n))
           for n, parsed in [(n, _parse(n)) for n in DATE_TEXT_COLUMNS]]
    return raw.select(*cols, F.array_compact(F.array(*bad)).alias("_bad_columns"),
                      *[F.col(n).alias(f"_raw_{n}") for n in DATE_TEXT_COLUMNS])


def _parse(name: str) -> Column:
    c = F.col(name)
    if name == "transactionDateTime":
        return parse_iso_timestamp(c)
    if name == "currentExpDate":
        return parse_month_year(c)
    return parse_iso_date(c)


def ingest(spark: SparkSession, feed_folder: str, out_dir: str | None = None) -> DataFrame:
    """Load the feed with its declared schema, write the typed table and a quarantine.

    A row whose non-empty time, date or expiry text is not a real calendar value
    goes to the quarantine with its raw text and the failing columns; accepted
    plus quarantined rows equal the input.  Outputs are overwritten, so a rerun
    on the same input gives the same tables.
    """
    raw = _feed(spark, feed_folder)
    typed = typed_feed(raw)
    accepted = typed.where(F.size("_bad_columns") == 0).select(*CARD_FEED_COLUMNS, F.lit(True).alias("ingest_ok"))
    quarantine = typed.where(F.size("_bad_columns") > 0).select(
        "accountNumber", *[F.col(f"_raw_{n}").alias(n) for n in DATE_TEXT_COLUMNS],
        F.concat(F.lit("unparseable: "), F.array_join("_bad_columns", ",")).alias("reason"))
    good_path = output_path(spark, "card_txns_typed", out_dir)
    bad_path = output_path(spark, "card_txns_quarantine", out_dir)
    write_table(accepted, good_path)
    write_table(quarantine, bad_path)
    n_in = raw.count()
    stored = spark.read.parquet(good_path)
    n_good, n_bad = stored.count(), spark.read.parquet(bad_path).count()
    if n_good + n_bad != n_in:
        raise RuntimeError(f"ingest lost rows: {n_good} accepted + {n_bad} quarantined != {n_in} input")
    return stored


def txn_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return ingest(spark, folder).select(
        "accountNumber", "customerId", "transactionDateTime", "transactionAmount", "merchantName",
        "acqCountry", "merchantCountryCode", "posEntryMode", "transactionType", "currentExpDate",
        "accountOpenDate", "dateOfLastAddressChange", "echoBuffer", "isFraud", "ingest_ok")


def invalid_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """One row per input row and column whose non-empty text is not a real calendar value."""
    raw = _feed(spark, folder)
    checks = [F.when(~is_blank(n) & _parse(n).isNull(),
                     F.struct(F.lit(n).alias("column_name"), F.col(n).alias("raw_value")))
              for n in DATE_TEXT_COLUMNS]
    return (raw.select("accountNumber", F.explode(F.array_compact(F.array(*checks))).alias("b"))
            .select("accountNumber", "b.column_name", "b.raw_value"))


def missing(spark: SparkSession, folder: str) -> DataFrame:
    return profile.missing_profile(_feed(spark, folder), CARD_FEED_COLUMNS, blank_is_missing=True)


def duplicate_swipes(spark: SparkSession, folder: str) -> DataFrame:
    """Every member of each group of rows identical in all 29 columns, with the group size."""
    dup = duplicate_members(_feed(spark, folder), CARD_FEED_COLUMNS)
    return dup.select("accountNumber", "transactionDateTime", "transactionAmount", "merchantName",
                      "group_size", (F.col("group_size") - 1).alias("surplus"))


def country_mode_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Fill blank acquiring country with its merchant-country group's mode, then the global mode."""
    df = _feed(spark, folder).select(
        "accountNumber", "transactionDateTime",
        blank_to_null(F.col("merchantCountryCode")).alias("merchantCountryCode"),
        F.when(F.col("acqCountry") != "", F.col("acqCountry")).alias("acqCountry"))
    filled = group_mode_fill(df, "acqCountry", ["merchantCountryCode"])
    return filled.select("accountNumber", "transactionDateTime", "merchantCountryCode",
                         F.col("acqCountry_filled"), F.col("was_filled"))


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per-transaction model features (brand, calendar parts, day gaps, expiry, CVV match)."""
    return card_features(_feed(spark, folder))


def card_features(raw: DataFrame) -> DataFrame:
    ts = parse_iso_timestamp(F.col("transactionDateTime"))
    exp = parse_month_year(F.col("currentExpDate"))
    df = raw.withColumn("_ts", ts).where(F.col("_ts").isNotNull())
    return df.select(
        "accountNumber", F.col("_ts").alias("transactionDateTime"), brand().alias("brand_name"),
        F.month("_ts").alias("trans_month"), F.date_format("_ts", "EEEE").alias("trans_day_name"),
        F.date_format("_ts", "HH").alias("trans_hour"),
        elapsed_days(parse_iso_date(F.col("accountOpenDate")), F.col("_ts")).alias("days_since_open"),
        elapsed_days(parse_iso_date(F.col("dateOfLastAddressChange")), F.col("_ts")).alias("days_since_address_change"),
        F.month(exp).alias("exp_month"), F.year(exp).alias("exp_year"),
        elapsed_days(F.col("_ts"), exp).alias("days_to_expiry"),
        (F.col("cardCVV") == F.col("enteredCVV")).alias("matching_cvv"), F.col("isFraud").alias("is_fraud"))


# --- profiles ----------------------------------------------------------------------------------

def amount_describe(spark: SparkSession, folder: str) -> DataFrame:
    out = profile.describe(_feed(spark, folder), MONEY_COLUMNS, by=["isFraud"])
    return out.withColumnRenamed("isFraud", "is_fraud")


def amount_measures(spark: SparkSession, folder: str) -> DataFrame:
    return profile.measures(_feed(spark, folder), "transactionAmount", ["merchantCategoryCode"])


def amount_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profile.box_stats(_feed(spark, folder), "transactionAmount", ["merchantCategoryCode"])


def amount_histogram(spark: SparkSession, folder: str, bins: int = 50) -> DataFrame:
    out = profile.histogram(_feed(spark, folder), "transactionAmount", bins, by=["isFraud"])
    return out.withColumnRenamed("isFraud", "is_fraud")


def amount_outlier_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Amounts strictly outside their category's 1.5-IQR fences become the category median."""
    df = _feed(spark, folder)
    fences = profile.quartiles(df, "transactionAmount", ["merchantCategoryCode"]).select(
        F.col("merchantCategoryCode").alias("_mcc"), "median", "lower_fence", "upper_fence")
    joined = df.join(fences, on=df["merchantCategoryCode"].eqNullSafe(fences["_mcc"]), how="left")
    a = F.col("transactionAmount")
    out = (a < F.col("lower_fence")) | (a > F.col("upper_fence"))
    return joined.select("accountNumber", "transactionDateTime", "merchantCategoryCode", a,
                         F.when(out, F.col("median")).otherwise(a).alias("amount_clean"),
                         F.coalesce(out, F.lit(False)).alias("replaced"))


def amount_tail(spark: SparkSession, folder: str, q: float = 0.99) -> DataFrame:
    """Rows strictly above the q-th percentile of all amounts."""
    df = _feed(spark, folder)
    threshold = df.agg(F.percentile("transactionAmount", F.lit(q)).alias("threshold"))
    return df.crossJoin(F.broadcast(threshold)).where(F.col("transactionAmount") > F.col("threshold")).select(
        "accountNumber", "transactionDateTime", "merchantName", "transactionAmount", "threshold")


AMOUNT_BREAKS = [0, 25, 50, 100, 250, 500, 1000, 5000]


def amount_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed right-closed bins and exact-quintile bins of the amount, with counts and fraud rates."""
    df = _feed(spark, folder).select("transactionAmount", F.col("isFraud").cast("int").alias("_y"))
    fixed = cut_fixed(df, "transactionAmount", [float(b) for b in AMOUNT_BREAKS]).withColumn("scheme", F.lit("fixed"))
    quant = cut_quantiles(df, "transactionAmount", 5).withColumn("scheme", F.lit("quantile"))
    both = fixed.unionByName(quant)
    return both.groupBy("scheme", "bin").agg(F.count(F.lit(1)).alias("n"), F.sum("_y").cast("long").alias("n_fraud")) \
        .withColumn("fraud_rate", F.col("n_fraud") / F.col("n"))


def top_fraud_brands(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Brands with the most fraudulent transactions, with fraud rate and fraud amount."""
    df = _feed(spark, folder)
    per = df.groupBy(brand().alias("brand")).agg(
        F.count(F.lit(1)).alias("n_txns"), F.count_if("isFraud").alias("n_fraud"),
        F.sum(F.when(F.col("isFraud"), F.col("transactionAmount")).otherwise(0.0)).alias("fraud_amount"))
    order = [F.col("n_fraud").desc(), F.col("fraud_amount").desc(), F.col("brand").asc()]
    top = per.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "brand", "n_txns",
                      "n_fraud", (F.col("n_fraud") / F.col("n_txns")).alias("fraud_rate"), "fraud_amount")


def majority_baseline(spark: SparkSession, folder: str) -> DataFrame:
    df = _feed(spark, folder)
    c = df.agg(F.count(F.lit(1)).alias("n"), F.count_if("isFraud").alias("pos"))
    pred = F.col("pos") > (F.col("n") - F.col("pos"))
    return c.select(pred.alias("predicted_class"), "n",
                    F.try_divide(F.when(pred, F.col("pos")).otherwise(F.col("n") - F.col("pos")), F.col("n")).alias("accuracy"),
                    F.when(pred, 1.0).otherwise(0.0).alias("recall_fraud"))


# --- windows -----------------------------------------------------------------------------------

def recent_mean(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Latest n transactions per account and their mean amount.

    ``row_number() <= n`` right after the window lets Spark apply a group limit
    before the shuffle, so a hot account sends at most n rows per partition.
    """
    df = _feed(spark, folder).withColumn("_ts", parse_iso_timestamp(F.col("transactionDateTime"))) \
        .where(F.col("_ts").isNotNull())
    w = Window.partitionBy("accountNumber").orderBy(F.col("_ts").desc(), F.col("transactionAmount").desc(),
                                                    F.col("merchantName").asc())
    kept = df.select("accountNumber", "_ts", "transactionAmount", "merchantName",
                     F.row_number().over(w).alias("rank")).where(F.col("rank") <= n)
    per = kept.groupBy("accountNumber").agg(F.avg("transactionAmount").alias("mean_last5"))
    return kept.join(per, "accountNumber").select(
        "accountNumber", F.col("rank").cast("int"), F.col("_ts").alias("transactionDateTime"),
        "transactionAmount", "mean_last5")


#: Parts of a currency unit that running sums keep exact.
MICRO = 1_000_000


def running_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Running total and share of each account's purchases over time.

    Uses the global ordered scan rather than a window per account, so an account
    holding a large share of rows is split over many tasks.  Whole units and their
    millionths are summed apart as whole numbers, so earlier accounts cost no precision.
    """
    df = _feed(spark, folder).withColumn("_ts", parse_iso_timestamp(F.col("transactionDateTime"))) \
        .where((F.col("transactionType") == "PURCHASE") & F.col("_ts").isNotNull()) \
        .select("accountNumber", "_ts", "transactionAmount", "merchantName")
    order = [F.col("accountNumber"), F.col("_ts"), F.col("transactionAmount"), F.col("merchantName")]
    whole = F.floor("transactionAmount")
    parts = {"whole": whole, "micro": F.round((F.col("transactionAmount") - whole) * MICRO)}
    scanned = ordering.ordered_prefix(df, order, parts)
    starts = scanned.groupBy("accountNumber").agg(
        F.min("_pos").alias("_p0"), F.min_by("_before_whole", "_pos").alias("_w0"), F.min_by("_before_micro", "_pos").alias("_m0"),
        (F.sum(parts["whole"]) + F.sum(parts["micro"]) / MICRO).alias("_total"))
    j = scanned.join(starts, "accountNumber")
    running = (F.col("_before_whole") - F.col("_w0") + parts["whole"]) + (F.col("_before_micro") - F.col("_m0") + parts["micro"]) / MICRO
    return j.select("accountNumber", (F.col("_pos") - F.col("_p0") + 1).alias("seq"),
                    F.col("_ts").alias("transactionDateTime"), "transactionAmount",
                    running.alias("running_total"),
                    F.when(F.col("_total") != 0, running / F.col("_total")).alias("running_share"))


def account_state(df: DataFrame) -> DataFrame:
    """Partial account state from transactions: the latest row's fields and a count.

    The choice key is (time desc, balance desc, amount desc, merchant asc);
    because it is an aggregate, two states merge by re-aggregating their union.
    """
    ts = parse_iso_timestamp(F.col("transactionDateTime"))
    rows = df.withColumn("_ts", ts).where(F.col("_ts").isNotNull())
    key = F.struct((-F.unix_micros(F.col("_ts").cast("timestamp"))).alias("t"), (-F.col("currentBalance")).alias("b"),
                   (-F.col("transactionAmount")).alias("a"), F.col("merchantName").alias("m"))
    payload = F.struct(F.col("_ts").alias("last_txn_time"), "creditLimit", "currentBalance", "availableMoney",
                       "cardLast4Digits", "currentExpDate")
    return rows.groupBy("accountNumber").agg(F.min_by(F.struct(key.alias("k"), payload.alias("p")), key).alias("s"),
                                             F.count(F.lit(1)).alias("n_txns"))


def merge_account_state(current: DataFrame, update: DataFrame) -> DataFrame:
    """Upsert: the union of two states re-aggregated by account (associative, so order does not matter)."""
    both = current.unionByName(update)
    return both.groupBy("accountNumber").agg(F.min_by(F.col("s"), F.col("s.k")).alias("s"),
                                             F.sum("n_txns").alias("n_txns"))


def account_view(state: DataFrame) -> DataFrame:
    return state.select("accountNumber", "s.p.last_txn_time", "s.p.creditLimit", "s.p.currentBalance",
                        "s.p.availableMoney", "s.p.cardLast4Digits", "s.p.currentExpDate", "n_txns")


def upsert_accounts(spark: SparkSession, feed_rows: DataFrame, table_dir: str, batch_key: str) -> DataFrame:
    """Merge a batch of feed rows into the account table at ``table_dir``, at most once per ``batch_key``.

    The table is a sequence of versions ``version=<n>_batch=<key>`` holding the mergeable
    state; a merge reads the latest complete version, re-aggregates it with the batch's
    state and writes the next one.  The name records the batch, so a version and its record
    appear together: a stop at any point neither loses a batch nor merges it twice.
    Returns the current account rows.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = root.getFileSystem(conf)
    names = [st.getPath().getName() for st in fs.listStatus(root)] if fs.exists(root) else []
    versions = {int(n.split("_batch=")[0].removeprefix("version=")): n for n in names if n.startswith("version=")}
    complete = {v: n for v, n in versions.items() if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{table_dir}/{n}/_SUCCESS"))}
    latest = complete.get(max(complete, default=-1))
    if batch_key not in {n.split("_batch=")[1] for n in complete.values()}:
        state = account_state(feed_rows)
        if latest:
            state = merge_account_state(spark.read.parquet(f"{table_dir}/{latest}"), state)
        latest = f"version={max(versions, default=-1) + 1}_batch={batch_key}"
        write_table(state, f"{table_dir}/{latest}")
    return account_view(spark.read.parquet(f"{table_dir}/{latest}"))


def account_latest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Current-state row per account, merged into the account table kept for exactly these feed files."""
    key = files_identity(spark, f"{folder.rstrip('/')}/card_txns.parquet")
    table_dir = output_path(spark, f"card_accounts_{key}", out_dir)
    return upsert_accounts(spark, _feed(spark, folder), table_dir, key)


# --- sampling ----------------------------------------------------------------------------------

SAMPLE_COLUMNS = ["accountNumber", "transactionDateTime", "transactionAmount", "isFraud"]


def undersample(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    from halyard.operators.sampling import undersample as under
    return under(_feed(spark, folder), "isFraud", CARD_FEED_COLUMNS, seed).select(*SAMPLE_COLUMNS)


def oversample(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    from halyard.operators.sampling import oversample as over
    return over(_feed(spark, folder), "isFraud", CARD_FEED_COLUMNS, seed).select(*SAMPLE_COLUMNS)


# --- encodings ---------------------------------------------------------------------------------

TRAIN_CUTOFF = "2016-10-01"
ONEHOT_COLUMNS = ["merchantCategoryCode", "posEntryMode", "posConditionCode", "transactionType", "acqCountry"]


def target_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Merchant category encoded by its unsmoothed training fraud rate; unseen levels are null."""
    from halyard.operators.encoding import TargetEncoder
    df = _feed(spark, folder).withColumn(
        "split", F.when(F.col("transactionDateTime") < TRAIN_CUTOFF, "train").otherwise("score"))
    model = TargetEncoder(["merchantCategoryCode"], "isFraud").fit(df.where(F.col("split") == "train"))
    out = model.transform(df)
    return out.select("accountNumber", "transactionDateTime", "split", "merchantCategoryCode",
                      F.col("merchantCategoryCode_encoded").alias("encoded"))


def onehot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Level index of each categorical field among levels learned on the training period."""
    from halyard.operators.encoding import OneHotLevels
    df = _feed(spark, folder).select("accountNumber", "transactionDateTime",
                                     *[blank_to_null(F.col(c)).alias(c) for c in ONEHOT_COLUMNS])
    model = OneHotLevels(ONEHOT_COLUMNS).fit(df.where(F.col("transactionDateTime") < TRAIN_CUTOFF))
    return model.long_form(df, ["accountNumber", "transactionDateTime"])


# --- score evaluation --------------------------------------------------------------------------

def _scored(spark: SparkSession, folder: str) -> DataFrame:
    return _feed(spark, folder).select("accountNumber", "transactionDateTime", "merchantName",
                                       F.col("isFraud").cast("int").alias("y"), amount_score().alias("s"))


SCORE_ORDER = ["accountNumber", "transactionDateTime", "merchantName"]


def calibration_deciles(spark: SparkSession, folder: str) -> DataFrame:
    df = _scored(spark, folder)
    return calibration_table(df, "y", "s", [F.col("s")] + [F.col(c) for c in SCORE_ORDER], 10)


def hosmer_lemeshow_test(spark: SparkSession, folder: str) -> DataFrame:
    df = _scored(spark, folder)
    return hosmer_lemeshow(df, "y", "s", [F.col("s")] + [F.col(c) for c in SCORE_ORDER], 10)


def risk_groups(spark: SparkSession, folder: str, groups: int = 5) -> DataFrame:
    df = _scored(spark, folder)
    binned = ordering.equal_count_groups(df, [F.col("s").desc()] + [F.col(c).asc() for c in SCORE_ORDER], groups)
    return binned.groupBy(F.col("bin").alias("risk_group")).agg(
        F.count(F.lit(1)).alias("n"), F.min("s").alias("min_score"), F.max("s").alias("max_score"),
        F.sum("y").cast("long").alias("n_fraud"), F.avg("y").alias("fraud_rate"))


def confusion(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    df = _scored(spark, folder).select((F.col("y") == 1).alias("actual"), (F.col("s") >= threshold).alias("pred"))
    return confusion_report(df, "actual", "pred")


# Reference SQL for the card jobs, over a view named card_txns.

TOP_FRAUD_BRANDS_SQL = """
WITH per AS (
  SELECT trim(split_part(merchantName, '#', 1)) AS brand, count(*) AS n_txns,
         count(*) FILTER (WHERE isFraud) AS n_fraud,
         coalesce(sum(CASE WHEN isFraud THEN transactionAmount ELSE 0 END), 0) AS fraud_amount
  FROM card_txns GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n_fraud DESC, fraud_amount DESC, brand) AS INTEGER) AS rank,
       brand, n_txns, n_fraud, n_fraud / n_txns AS fraud_rate, fraud_amount
FROM per ORDER BY n_fraud DESC, fraud_amount DESC, brand LIMIT 10
"""

AMOUNT_DESCRIBE_SQL = """
SELECT isFraud AS is_fraud, column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (UNPIVOT (SELECT isFraud, transactionAmount, availableMoney, currentBalance,
                      CAST(creditLimit AS DOUBLE) AS creditLimit FROM card_txns)
      ON transactionAmount, availableMoney, currentBalance, creditLimit INTO NAME column_name VALUE v)
GROUP BY 1, 2
"""

AMOUNT_MEASURES_SQL = """
WITH m AS (SELECT merchantCategoryCode, count(*) AS n, avg(transactionAmount) AS mean,
                  quantile_cont(transactionAmount, 0.5) AS median,
                  quantile_cont(transactionAmount, 0.75) - quantile_cont(transactionAmount, 0.25) AS iqr,
                  max(transactionAmount) - min(transactionAmount) AS value_range
           FROM card_txns GROUP BY 1),
c AS (SELECT t.merchantCategoryCode, avg(power(transactionAmount - m.mean, 2)) AS m2,
             avg(power(transactionAmount - m.mean, 3)) AS m3, avg(power(transactionAmount - m.mean, 4)) AS m4
      FROM card_txns t JOIN m USING (merchantCategoryCode) GROUP BY 1),
f AS (SELECT merchantCategoryCode, transactionAmount AS v, count(*) AS k FROM card_txns GROUP BY 1, 2),
mo AS (SELECT merchantCategoryCode, arg_min(v, (-k, v)) AS mode FROM f GROUP BY 1)
SELECT m.merchantCategoryCode, n, mean, median, mode, sqrt(m2) AS sd_pop, m2 AS var_pop, value_range, iqr,
       CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS skew_biased,
       CASE WHEN m2 > 0 AND n >= 3 THEN m3 / power(m2, 1.5) * sqrt(n * (n - 1)) / (n - 2) END AS skew_adjusted,
       CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis_biased
FROM m JOIN c USING (merchantCategoryCode) JOIN mo USING (merchantCategoryCode)
"""

AMOUNT_BOX_STATS_SQL = """
WITH q AS (SELECT merchantCategoryCode, count(*) AS n, quantile_cont(transactionAmount, 0.25) AS q1,
                  quantile_cont(transactionAmount, 0.5) AS median, quantile_cont(transactionAmount, 0.75) AS q3
           FROM card_txns GROUP BY 1),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.merchantCategoryCode, n, q1, median, q3, lower_fence, upper_fence,
       min(transactionAmount) FILTER (WHERE transactionAmount BETWEEN lower_fence AND upper_fence) AS whisker_low,
       max(transactionAmount) FILTER (WHERE transactionAmount BETWEEN lower_fence AND upper_fence) AS whisker_high,
       count(*) FILTER (WHERE transactionAmount < lower_fence) AS n_low,
       count(*) FILTER (WHERE transactionAmount > upper_fence) AS n_high,
       100.0 * count(*) FILTER (WHERE transactionAmount < lower_fence) / n AS pct_low,
       100.0 * count(*) FILTER (WHERE transactionAmount > upper_fence) / n AS pct_high
FROM card_txns t JOIN f USING (merchantCategoryCode)
GROUP BY f.merchantCategoryCode, n, q1, median, q3, lower_fence, upper_fence
"""

AMOUNT_TAIL_SQL = """
WITH q AS (SELECT quantile_cont(transactionAmount, 0.99) AS threshold FROM card_txns)
SELECT accountNumber, transactionDateTime, merchantName, transactionAmount, threshold
FROM card_txns, q WHERE transactionAmount > threshold
"""

OUTLIER_REPLACE_SQL = """
WITH q AS (SELECT merchantCategoryCode, quantile_cont(transactionAmount, 0.25) AS q1,
                  quantile_cont(transactionAmount, 0.5) AS med, quantile_cont(transactionAmount, 0.75) AS q3
           FROM card_txns GROUP BY 1)
SELECT accountNumber, transactionDateTime, t.merchantCategoryCode, transactionAmount,
       CASE WHEN transactionAmount < q1 - 1.5 * (q3 - q1) OR transactionAmount > q3 + 1.5 * (q3 - q1)
            THEN med ELSE transactionAmount END AS amount_clean,
       (transactionAmount < q1 - 1.5 * (q3 - q1) OR transactionAmount > q3 + 1.5 * (q3 - q1)) AS replaced
FROM card_txns t JOIN q ON t.merchantCategoryCode IS NOT DISTINCT FROM q.merchantCategoryCode
"""

MISSING_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, count(*) FILTER (WHERE {f.name} IS NULL"
    + (f" OR regexp_matches({f.name}, '^\\s*$')" if f.dataType.simpleString() == "string" else "")
    + f") AS n_missing, 100.0 * count(*) FILTER (WHERE {f.name} IS NULL"
    + (f" OR regexp_matches({f.name}, '^\\s*$')" if f.dataType.simpleString() == "string" else "")
    + ") / count(*) AS pct_missing FROM card_txns"
    for f in CARD_FEED_SCHEMA.fields)

DUPLICATE_SWIPES_SQL = """
SELECT accountNumber, transactionDateTime, transactionAmount, merchantName, group_size, group_size - 1 AS surplus
FROM (SELECT *, count(*) OVER (PARTITION BY {cols}) AS group_size FROM card_txns)
WHERE group_size > 1
""".format(cols=", ".join(CARD_FEED_COLUMNS))

MAJORITY_BASELINE_SQL = """
SELECT pos > n - pos AS predicted_class, n,
       CASE WHEN pos > n - pos THEN pos ELSE n - pos END / n AS accuracy,
       CASE WHEN pos > n - pos THEN 1.0 ELSE 0.0 END AS recall_fraud
FROM (SELECT count(*) AS n, count(*) FILTER (WHERE isFraud) AS pos FROM card_txns)
"""

COUNTRY_MODE_IMPUTE_SQL = """
WITH t AS (SELECT accountNumber, transactionDateTime, NULLIF(trim(merchantCountryCode), '') AS mcc,
                  NULLIF(acqCountry, '') AS acq FROM card_txns),
g AS (SELECT mcc, acq, count(*) AS k FROM t WHERE acq IS NOT NULL GROUP BY 1, 2),
gm AS (SELECT mcc, arg_min(acq, (-k, acq)) AS m FROM g GROUP BY 1),
overall AS (SELECT arg_min(acq, (-k, acq)) AS m FROM (SELECT acq, sum(k) AS k FROM g GROUP BY 1))
SELECT accountNumber, transactionDateTime, t.mcc AS merchantCountryCode,
       coalesce(acq, gm.m, overall.m) AS acqCountry_filled, acq IS NULL AS was_filled
FROM t LEFT JOIN gm ON t.mcc IS NOT DISTINCT FROM gm.mcc CROSS JOIN overall
"""

INVALID_TIMESTAMPS_SQL = """
SELECT accountNumber, column_name, raw_value FROM (
  SELECT accountNumber, 'transactionDateTime' AS column_name, transactionDateTime AS raw_value,
         trim(transactionDateTime) <> '' AND try_strptime(transactionDateTime, '%Y-%m-%dT%H:%M:%S') IS NULL AS bad
  FROM card_txns
  UNION ALL SELECT accountNumber, 'accountOpenDate', accountOpenDate,
         trim(accountOpenDate) <> '' AND try_strptime(accountOpenDate, '%Y-%m-%d') IS NULL FROM card_txns
  UNION ALL SELECT accountNumber, 'dateOfLastAddressChange', dateOfLastAddressChange,
         trim(dateOfLastAddressChange) <> '' AND try_strptime(dateOfLastAddressChange, '%Y-%m-%d') IS NULL FROM card_txns
  UNION ALL SELECT accountNumber, 'currentExpDate', currentExpDate,
         trim(currentExpDate) <> '' AND NOT regexp_full_match(currentExpDate, '(0[1-9]|1[0-2])/[0-9]{4}') FROM card_txns)
WHERE bad
"""

RECENT_MEAN_SQL = """
WITH r AS (SELECT accountNumber, CAST(strptime(transactionDateTime, '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP) AS ts,
                  transactionAmount, merchantName,
                  row_number() OVER (PARTITION BY accountNumber ORDER BY
                    try_strptime(transactionDateTime, '%Y-%m-%dT%H:%M:%S') DESC, transactionAmount DESC, merchantName) AS rank
           FROM card_txns WHERE try_strptime(transactionDateTime, '%Y-%m-%dT%H:%M:%S') IS NOT NULL)
SELECT accountNumber, CAST(rank AS INTEGER) AS rank, ts AS transactionDateTime, transactionAmount,
       avg(transactionAmount) OVER (PARTITION BY accountNumber) AS mean_last5
FROM r WHERE rank <= 5
"""

RUNNING_SPEND_SQL = """
WITH p AS (SELECT accountNumber, CAST(try_strptime(transactionDateTime, '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP) AS ts,
                  transactionAmount, merchantName
           FROM card_txns WHERE transactionType = 'PURCHASE'
             AND try_strptime(transactionDateTime, '%Y-%m-%dT%H:%M:%S') IS NOT NULL),
r AS (SELECT accountNumber, row_number() OVER w AS seq, ts, transactionAmount,
             sum(transactionAmount) OVER w AS running_total,
             sum(transactionAmount) OVER (PARTITION BY accountNumber) AS total
      FROM p WINDOW w AS (PARTITION BY accountNumber ORDER BY ts, transactionAmount, merchantName
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT accountNumber, seq, ts AS transactionDateTime, transactionAmount, running_total,
       CASE WHEN total <> 0 THEN running_total / total END AS running_share FROM r
"""

TARGET_ENCODE_SQL = """
WITH t AS (SELECT *, CASE WHEN transactionDateTime < '2016-10-01' THEN 'train' ELSE 'score' END AS split FROM card_txns),
e AS (SELECT merchantCategoryCode, avg(CAST(isFraud AS INTEGER)) AS encoded FROM t WHERE split = 'train' GROUP BY 1)
SELECT accountNumber, transactionDateTime, split, t.merchantCategoryCode, encoded
FROM t LEFT JOIN e ON t.merchantCategoryCode IS NOT DISTINCT FROM e.merchantCategoryCode
"""

_SCORE = "1.0 / (1.0 + exp(-(ln(1 + transactionAmount) - 5)))"

CALIBRATION_DECILES_SQL = f"""
WITH s AS (SELECT {_SCORE} AS s, CAST(isFraud AS INTEGER) AS y,
                  ntile(10) OVER (ORDER BY {_SCORE}, accountNumber, transactionDateTime, merchantName) AS bin
           FROM card_txns)
SELECT CAST(bin AS INTEGER) AS bin, count(*) AS n, avg(s) AS mean_score, avg(y) AS observed_rate,
       avg(y) - avg(s) AS gap FROM s GROUP BY bin
"""

RISK_GROUPS_SQL = f"""
WITH s AS (SELECT {_SCORE} AS s, CAST(isFraud AS INTEGER) AS y,
                  ntile(5) OVER (ORDER BY {_SCORE} DESC, accountNumber, transactionDateTime, merchantName) AS g
           FROM card_txns)
SELECT CAST(g AS INTEGER) AS risk_group, count(*) AS n, min(s) AS min_score, max(s) AS max_score,
       sum(y) AS n_fraud, avg(y) AS fraud_rate FROM s GROUP BY g
"""

ACCOUNT_LATEST_SQL = """
WITH p AS (SELECT *, try_strptime(transactionDateTime, '%Y-%m-%dT%H:%M:%S') AS ts FROM card_txns
           WHERE regexp_full_match(transactionDateTime, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}')),
r AS (SELECT *, row_number() OVER (PARTITION BY accountNumber
                                   ORDER BY ts DESC, currentBalance DESC, transactionAmount DESC, merchantName) AS rn,
             count(*) OVER (PARTITION BY accountNumber) AS n_txns
      FROM p WHERE ts IS NOT NULL)
SELECT accountNumber, ts AS last_txn_time, creditLimit, currentBalance, availableMoney, cardLast4Digits,
       currentExpDate, n_txns
FROM r WHERE rn = 1
"""

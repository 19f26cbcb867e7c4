"""Text-message jobs: label and word statistics, tokens, stems, vocabulary, TF-IDF and spam models.

Messages are first reduced to distinct (label, message) pairs with their row
count, so repeated messages (which may be a large share of the feed) are
tokenised once and weighted by their count instead of being shuffled again.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IDF, SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halyard.functions.porter import stem
from halyard.functions.scalar import ascii_tokens, word_count
from halyard.operators.results import small_frame
from halyard.session import output_path
from halyard.sources.tables import read_table, write_table

# Default stop words removed from message tokens.
STOP_WORDS = [
    "a", "am", "an", "and", "are", "as", "at", "be", "but", "by", "for", "i", "if", "in", "is", "it", "me",
    "my", "no", "not", "of", "on", "or", "so", "that", "the", "this", "to", "u", "was", "we", "what", "with",
    "you", "your",
]
VOCAB_SIZE = 5000
TEST_PERCENT = 20


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sms_messages")


def clean_label(c: str = "label") -> Column:
    return F.lower(F.trim(F.col(c)))


def message_tokens(text: Column | str, stop_words: list[str] = STOP_WORDS, min_length: int = 1) -> Column:
    """ASCII-letter tokens, lower case, stop words removed (and tokens shorter than ``min_length``)."""
    stop = F.array(*[F.lit(w) for w in stop_words]) if stop_words else F.array().cast("array<string>")
    return F.filter(ascii_tokens(text), lambda t: ~F.array_contains(stop, t) & (F.length(t) >= min_length))


def distinct_messages(df: DataFrame) -> DataFrame:
    """(label, message, n_rows): repeated pairs collapse with partial aggregation before the shuffle."""
    return df.groupBy("label", "message").agg(F.count(F.lit(1)).alias("n_rows"))


def label_counts(spark: SparkSession, folder: str) -> DataFrame:
    df = _messages(spark, folder).select(clean_label().alias("label"), "message")
    per = df.groupBy("label").agg(F.count(F.lit(1)).alias("n"),
                                  F.count_distinct("message").alias("n_distinct_messages"))
    total = F.sum("n").over(Window.partitionBy())
    return per.select("label", "n", (F.col("n") / total).alias("share"), "n_distinct_messages")


def word_stats(spark: SparkSession, folder: str) -> DataFrame:
    df = _messages(spark, folder).select(clean_label().alias("label"),
                                         word_count(F.col("message")).cast("long").alias("words"))
    return df.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_messages"), F.avg("words").alias("mean_words"),
        F.min("words").alias("min_words"), F.max("words").alias("max_words"),
        F.sum("words").alias("total_words"))


def tokenize(spark: SparkSession, folder: str, stop_words: list[str] = STOP_WORDS) -> DataFrame:
    pairs = distinct_messages(_messages(spark, folder))
    return pairs.select("label", "message", "n_rows", message_tokens(F.col("message"), stop_words).alias("tokens")) \
        .withColumn("n_tokens", F.size("tokens"))


@F.pandas_udf(T.ArrayType(T.StringType()))
def porter_stems(tokens: pd.Series) -> pd.Series:
    """Porter stems of each token list, order kept (stems are cached per executor process)."""
    return tokens.map(lambda ts: None if ts is None else [stem(t) for t in ts])


def stem_tokens(spark: SparkSession, folder: str) -> DataFrame:
    toks = tokenize(spark, folder)
    return toks.select("label", "message", porter_stems(F.col("tokens")).alias("stems"))


def term_counts(df: DataFrame) -> DataFrame:
    """(label, message, n_rows, term, tf) for every term of every distinct message (one-letter terms dropped)."""
    pairs = distinct_messages(df)
    terms = pairs.select("label", "message", "n_rows", F.explode(message_tokens(F.col("message"), min_length=2)).alias("term"))
    return terms.groupBy("label", "message", "n_rows", "term").agg(F.count(F.lit(1)).cast("int").alias("tf"))


def vocabulary_of(counts: DataFrame, size: int = VOCAB_SIZE) -> DataFrame:
    """The ``size`` terms of largest total count over all rows, ties by term; rank 1..size."""
    per_term = counts.groupBy("term").agg(F.sum(F.col("tf") * F.col("n_rows")).alias("total_count"),
                                          F.sum("n_rows").alias("doc_freq"))
    top = per_term.orderBy(F.desc("total_count"), "term").limit(size)
    rank = F.row_number().over(Window.orderBy(F.desc("total_count"), "term")).cast("int")
    return top.select(rank.alias("rank"), "term", "total_count", "doc_freq")


def vocabulary(spark: SparkSession, folder: str, size: int = VOCAB_SIZE) -> DataFrame:
    return vocabulary_of(term_counts(_messages(spark, folder)), size)


def tfidf(spark: SparkSession, folder: str, size: int = VOCAB_SIZE) -> DataFrame:
    """Smoothed idf ln((1 + n) / (1 + df)) + 1 and L2-normalised tf * idf per distinct message.

    The vocabulary holds at most ``size`` rows, so it is broadcast to the term rows.
    """
    df = _messages(spark, folder)
    counts = term_counts(df)
    n = df.agg(F.count(F.lit(1)).alias("n"))
    vocab = vocabulary_of(counts, size).crossJoin(n).select(
        "term", (F.log((1 + F.col("n")) / (1 + F.col("doc_freq"))) + 1).alias("idf"))
    weighted = counts.join(F.broadcast(vocab), "term").withColumn("raw", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("label", "message")))
    return weighted.select("label", "message", "term", "tf", "idf", (F.col("raw") / norm).alias("weight"))


def split_by_text(df: DataFrame, test_percent: int = TEST_PERCENT, seed: int = 42) -> Column:
    """True for test rows: a hash of the message text, so repeated messages fall on one side."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("message")), F.lit(100)) < test_percent


def _token_stage(stop_words: list[str]) -> SQLTransformer:
    words = ", ".join(f"'{w}'" for w in stop_words)
    return SQLTransformer(statement=(
        "SELECT *, filter(split(lower(regexp_replace(message, '[^A-Za-z]', ' ')), ' '), "
        f"t -> t != '' AND NOT array_contains(array({words}), t)) AS tokens FROM __THIS__"))


def spam_pipeline(features: str, stop_words: list[str] = STOP_WORDS, size: int = VOCAB_SIZE) -> Pipeline:
    """Tokenise, count (optionally weight by idf) and fit multinomial naive Bayes with smoothing 1."""
    stages = [_token_stage(stop_words),
              SQLTransformer(statement="SELECT *, CAST(lower(trim(label)) = 'spam' AS DOUBLE) AS y FROM __THIS__"),
              CountVectorizer(inputCol="tokens", outputCol="counts", vocabSize=size)]
    feat = "counts"
    if features == "tfidf":
        stages.append(IDF(inputCol="counts", outputCol="tfidf"))
        feat = "tfidf"
    stages.append(NaiveBayes(featuresCol=feat, labelCol="y", smoothing=1.0, modelType="multinomial"))
    return Pipeline(stages=stages)


def binary_metrics(pred: DataFrame, label: str = "y", prediction: str = "prediction") -> DataFrame:
    y, p = F.col(label) == 1.0, F.col(prediction) == 1.0
    agg = pred.agg(F.count(F.lit(1)).alias("n_test"), F.count_if(y == p).alias("_ok"),
                   F.count_if(y & p).alias("_tp"), F.count_if(~y & p).alias("_fp"), F.count_if(y & ~p).alias("_fn"))
    prec = F.try_divide(F.col("_tp"), F.col("_tp") + F.col("_fp"))
    rec = F.try_divide(F.col("_tp"), F.col("_tp") + F.col("_fn"))
    return agg.select("n_test", (F.col("_ok") / F.col("n_test")).alias("accuracy"),
                      prec.cast("double").alias("spam_precision"), rec.cast("double").alias("spam_recall"),
                      F.try_divide(2 * F.col("_tp"), 2 * F.col("_tp") + F.col("_fp") + F.col("_fn"))
                      .cast("double").alias("spam_f1"))


def spam_classifier(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Split by message text, fit count and TF-IDF naive Bayes on training rows, score test rows.

    Each fitted pipeline is saved (reloadable with ``PipelineModel.load``) and its
    test predictions written as a table; the result compares held-out metrics.
    """
    df = _messages(spark, folder).select("label", "message")
    is_test = split_by_text(df)
    train, test = df.where(~is_test), df.where(is_test)
    results = []
    for features in ("counts", "tfidf"):
        model = spam_pipeline(features).fit(train)
        model_path = output_path(spark, f"sms_spam_model_{features}", out_dir)
        model.write().overwrite().save(model_path)
        scored = PipelineModel.load(model_path).transform(test)
        pred_path = output_path(spark, f"sms_spam_test_predictions_{features}", out_dir)
        write_table(scored.select("label", "message", "y", "prediction"), pred_path)
        metrics = binary_metrics(spark.read.parquet(pred_path))
        results.append(metrics.select(F.lit(features).alias("features"), "*"))
    return results[0].unionByName(results[1])


def spam_evidence(train: DataFrame, size: int = VOCAB_SIZE) -> tuple[DataFrame, Column]:
    """Multinomial naive Bayes with smoothing 1: (term, evidence) for the ``size`` most frequent terms, and the prior log odds.

    ``train`` has one row per message with its ``tokens`` and how many rows are spam and not (``spam``, ``other``).
    """
    rows = train.agg(F.coalesce(F.sum("spam"), F.lit(0)).alias("spam"), F.coalesce(F.sum("other"), F.lit(0)).alias("other")).first()
    terms = train.select(F.explode("tokens").alias("term"), "spam", "other").groupBy("term").agg(F.sum("spam").alias("spam"), F.sum("other").alias("other"))
    terms = terms.orderBy(F.desc(F.col("spam") + F.col("other")), "term").limit(size)
    total = terms.agg(F.sum("spam").alias("all_spam"), F.sum("other").alias("all_other"), F.count(F.lit(1)).alias("terms"))
    chance = lambda n, of: F.log((F.col(n) + 1) / (F.col(of) + F.col("terms")))
    evidence = chance("spam", "all_spam") - chance("other", "all_other")
    return terms.join(F.broadcast(total)).select("term", evidence.alias("evidence")), F.lit(math.log((rows["spam"] + 1) / (rows["other"] + 1)))


def spam_threshold_curve(spark: SparkSession, folder: str, steps: int = 100) -> DataFrame:
    """Precision and recall of the naive Bayes spam score at each threshold, on held-out messages.

    Repeated messages are scored once and count as often as they occur. The driver sees one row per threshold.
    """
    df = _messages(spark, folder)
    spam = F.coalesce(F.col("label") == "spam", F.lit(False))
    messages = df.groupBy(F.coalesce("message", F.lit("")).alias("message")).agg(F.count_if(spam).alias("spam"), F.count_if(~spam).alias("other"))
    messages = messages.select(F.md5("message").alias("key"), message_tokens("message").alias("tokens"), "spam", "other", split_by_text(messages).alias("held_out"))
    terms, prior = spam_evidence(messages.where(~F.col("held_out")))
    words = messages.where("held_out").select("key", "spam", "other", F.explode_outer("tokens").alias("term"))
    odds = words.join(F.broadcast(terms), "term", "left").groupBy("key", "spam", "other").agg((prior + F.coalesce(F.sum("evidence"), F.lit(0.0))).alias("odds"))
    score = odds.select("spam", "other", (1 / (1 + F.exp(-F.col("odds")))).alias("score"))
    near = F.floor(F.col("score") * steps)
    reached = near + F.when((near + 1) / steps <= F.col("score"), 1).when(near / steps > F.col("score"), -1).otherwise(0)
    bins = score.groupBy(reached.alias("reached")).agg(F.sum("spam").alias("spam"), F.sum("other").alias("other")).collect()
    n_spam, n_test = sum(b.spam for b in bins), sum(b.spam + b.other for b in bins)
    rows = []
    for i in range(steps + 1):
        tp, fp = (sum(b[kind] for b in bins if b.reached >= i) for kind in ("spam", "other"))
        rows.append(dict(threshold=i / steps, n_test=n_test, tp=tp, fp=fp, fn=n_spam - tp, precision=tp / (tp + fp) if tp + fp else None,
                         recall=tp / n_spam if n_spam else None))
    return small_frame(spark, rows, "threshold double, n_test bigint, tp bigint, fp bigint, fn bigint, precision double, recall double")


LABEL_COUNTS_SQL = """
SELECT lower(trim(label)) AS label, count(*) AS n, count(*) / sum(count(*)) OVER () AS share,
       count(DISTINCT message) AS n_distinct_messages
FROM sms_messages GROUP BY 1
"""

_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

WORD_STATS_SQL = f"""
WITH w AS (SELECT lower(trim(label)) AS label,
                  len(list_filter(regexp_split_to_array(message, '{_WS}'), lambda x: x <> '')) AS words
           FROM sms_messages)
SELECT label, count(*) AS n_messages, avg(words) AS mean_words, min(words) AS min_words, max(words) AS max_words,
       sum(words) AS total_words
FROM w GROUP BY 1
"""

_STOP_SQL = ", ".join(f"'{w}'" for w in STOP_WORDS)
_TOKENS_SQL = ("list_filter(string_split(lower(regexp_replace(message, '[^A-Za-z]', ' ', 'g')), ' '), "
               f"lambda t: t <> '' AND NOT list_contains([{_STOP_SQL}], t))")

TOKENIZE_SQL = f"""
SELECT label, message, count(*) AS n_rows, any_value({_TOKENS_SQL}) AS tokens,
       CAST(len(any_value({_TOKENS_SQL})) AS INTEGER) AS n_tokens
FROM sms_messages GROUP BY label, message
"""


VOCABULARY_SQL = f"""
WITH t AS (SELECT label, message, unnest(list_filter({_TOKENS_SQL}, lambda t: length(t) >= 2)) AS term, rid
           FROM (SELECT *, row_number() OVER () AS rid FROM sms_messages)),
p AS (SELECT term, count(*) AS total_count, count(DISTINCT rid) AS doc_freq FROM t GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY total_count DESC, term) AS INTEGER) AS rank, term, total_count, doc_freq
FROM p ORDER BY total_count DESC, term LIMIT 5000
"""

TFIDF_SQL = f"""
WITH t AS (SELECT label, message, unnest(list_filter({_TOKENS_SQL}, lambda t: length(t) >= 2)) AS term, rid
           FROM (SELECT *, row_number() OVER () AS rid FROM sms_messages)),
p AS (SELECT term, count(*) AS total_count, count(DISTINCT rid) AS doc_freq FROM t GROUP BY term),
v AS (SELECT term, ln((1 + (SELECT count(*) FROM sms_messages)) / (1 + doc_freq)) + 1 AS idf
      FROM p ORDER BY total_count DESC, term LIMIT 5000),
c AS (SELECT label, message, term, CAST(count(*) AS INTEGER) AS tf
      FROM (SELECT label, message, unnest(list_filter({_TOKENS_SQL}, lambda t: length(t) >= 2)) AS term
            FROM (SELECT DISTINCT label, message FROM sms_messages))
      GROUP BY ALL)
SELECT label, message, term, tf, idf,
       tf * idf / sqrt(sum(tf * idf * tf * idf) OVER (PARTITION BY label, message)) AS weight
FROM c JOIN v USING (term)
"""


# --- phrases -------------------------------------------------------------------------------------

# Closed-class English words with their part of speech: D determiner, P pronoun, I preposition,
# C conjunction, V verb (auxiliaries, modals and common message verbs), R adverb.
LEXICON = {
    "D": "a an the this that these those my your his her its our their some any no every each all",
    "P": "i you he she it we they me him us them u ur",
    "I": "in on at to for with by from of about into over after before under up down out off via",
    "C": "and or but so if because than when while",
    "V": ("is am are was were be been being have has had do does did will would can could shall should may "
          "might must get got go going call text send reply win won claim come know want need see take make let "
          "tell say think love like meet give stop keep txt"),
    "R": "not now then very just too also here there again still only soon today tonight",
}


def _lexicon_map() -> Column:
    pairs = []
    for tag, words in LEXICON.items():
        for w in words.split():
            pairs += [F.lit(w), F.lit(tag)]
    return F.create_map(*pairs)


def tag_token(t: Column, lexicon: Column) -> Column:
    """Lexicon tag, else a suffix rule: -ing/-ed verbs, -ly adverbs, common adjective endings, else noun."""
    return F.coalesce(lexicon[t],
                      F.when(t.rlike("(ing|ed)$") & (F.length(t) > 4), "V")
                      .when(t.rlike("ly$") & (F.length(t) > 4), "R")
                      .when(t.rlike("(ous|ful|able|ible|ive|al|ic|less|est)$") & (F.length(t) > 4), "A")
                      .otherwise("N"))


def phrase_counts(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """Most frequent noun phrases (adjectives then nouns) and verb phrases (a run of verbs, optional
    adverb and particle) per label, over all rows; each token is tagged from a lexicon and suffix rules."""
    pairs = distinct_messages(_messages(spark, folder)).withColumn("label", clean_label())
    lex = _lexicon_map()
    tokens = ascii_tokens(F.col("message"))
    tagged = F.concat(F.array_join(F.transform(tokens, lambda t: F.concat(t, F.lit("/"), tag_token(t, lex))), " "),
                      F.lit(" "))
    nouns = F.regexp_extract_all(tagged, F.lit(r"((?:[a-z]+/A )*(?:[a-z]+/N )+)"), 1)
    verbs = F.regexp_extract_all(tagged, F.lit(r"((?:[a-z]+/V )+(?:[a-z]+/R )?(?:(?:up|down|out|off|in|on)/I )?)"), 1)

    def strip(arr: Column) -> Column:
        return F.transform(arr, lambda s: F.trim(F.regexp_replace(s, "/[A-Z]", "")))

    found = pairs.select("label", "n_rows", F.explode(F.array(
        F.struct(F.lit("noun").alias("kind"), strip(nouns).alias("ps")),
        F.struct(F.lit("verb").alias("kind"), strip(verbs).alias("ps")))).alias("k"))
    phrases = found.select("label", "n_rows", "k.kind", F.explode("k.ps").alias("phrase"))
    counts = phrases.groupBy("label", "kind", "phrase").agg(F.sum("n_rows").alias("n"))
    rank = F.row_number().over(Window.partitionBy("label", "kind").orderBy(F.desc("n"), "phrase"))
    return counts.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top) \
        .select("label", "kind", "rank", "phrase", "n")

"""Text tokens, Porter stems, TF-IDF laws, SVD spectrum and exact nearest neighbours."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from halyard.functions.porter import stem
from halyard.plans import sms
from tests.helpers import folder

# Examples printed in the original Porter paper.
PAPER_EXAMPLES = {
    "caresses": "caress", "ponies": "poni", "ties": "ti", "caress": "caress", "cats": "cat",
    "feed": "feed", "agreed": "agre", "plastered": "plaster", "bled": "bled", "motoring": "motor", "sing": "sing",
    "hopping": "hop", "tanned": "tan", "falling": "fall", "hissing": "hiss", "fizzed": "fizz", "failing": "fail",
    "filing": "file", "happy": "happi", "sky": "sky", "relational": "relat", "conditional": "condit",
    "rational": "ration", "digitizer": "digit", "vietnamization": "vietnam", "operator": "oper",
    "feudalism": "feudal", "hopefulness": "hope", "callousness": "callous", "formaliti": "formal",
    "triplicate": "triplic", "formative": "form", "electrical": "electr", "goodness": "good", "revival": "reviv",
    "allowance": "allow", "inference": "infer", "airliner": "airlin", "adjustable": "adjust", "replacement": "replac",
    "adoption": "adopt", "communism": "commun", "activate": "activ", "effective": "effect", "bowdlerize": "bowdler",
    "probate": "probat", "rate": "rate", "cease": "ceas", "controll": "control", "roll": "roll",
    "generalizations": "gener", "oscillators": "oscil",
}


def test_porter_paper_examples():
    assert {w: stem(w) for w in PAPER_EXAMPLES} == PAPER_EXAMPLES


def test_tokens_of_odd_messages(spark):
    # Made-up messages for the test: accents, emoji, stop words only, empty text, leading quote.
    df = spark.createDataFrame([("ham", "Café au lait 😀 now!"), ("ham", "the and of"), ("spam", ""),
                                ("spam", '"Win £100 NOW')], "label string, message string")
    got = {r["message"]: r["t"] for r in df.select("message", sms.message_tokens(F.col("message")).alias("t")).collect()}
    assert got["Café au lait 😀 now!"] == ["caf", "au", "lait", "now"]
    assert got["the and of"] == []
    assert got[""] == []
    assert got['"Win £100 NOW'] == ["win", "now"]


def test_tfidf_rows_are_unit_length(spark):
    df = sms.tfidf(spark, folder("odd"))
    sums = df.groupBy("label", "message").agg(F.sum(F.col("weight") * F.col("weight")).alias("s"))
    assert sums.where(F.abs(F.col("s") - 1.0) > 1e-9).count() == 0


def test_spam_classifier_quality(spark, tmp_path):
    res = {r["features"]: r for r in sms.spam_classifier(spark, folder("sf0.01"), out_dir=str(tmp_path)).collect()}
    assert res["counts"]["n_test"] == res["tfidf"]["n_test"]
    total = spark.read.parquet(f"{folder('sf0.01')}/sms_messages.parquet").count()
    assert 0.15 <= res["counts"]["n_test"] / total <= 0.25
    assert res["counts"]["accuracy"] >= 0.90 and res["counts"]["spam_recall"] >= 0.70


def _embedding_matrix(scale: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder(scale)}/embeddings.parquet")


def test_phrase_patterns(spark, tmp_path):
    # Made-up messages for the test.
    rows = [("ham", "We love beautiful gardens"), ("ham", "We love beautiful gardens"), ("spam", "Call now to win")]
    spark.createDataFrame(rows, "label string, message string").write.parquet(str(tmp_path / "sms_messages.parquet"))
    got = {(r["label"], r["kind"], r["phrase"]): r["n"] for r in sms.phrase_counts(spark, str(tmp_path)).collect()}
    assert got[("ham", "noun", "beautiful gardens")] == 2
    assert got[("ham", "verb", "love")] == 2
    assert got[("spam", "verb", "call now")] == 1

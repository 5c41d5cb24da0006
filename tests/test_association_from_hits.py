"""Correlation over all points from the points with hits, postal codes and word rules, on worked examples."""

import datetime

import numpy as np
import pytest

from ratescope.functions.text import words
from ratescope.functions.validity import plain_postal_code
from ratescope.operators.association import correlation_from_hits
from ratescope.plans import bed_usage, text_study


def test_missing_hits_count_as_zero(spark):
    outcomes = [("A", i, y) for i, y in enumerate([0.5, 0.7, 0.6, 0.9])] + [("B", i, 0.4) for i in range(5)] + [("C", 0, 0.1), ("C", 1, 0.2)]
    hits = [("A", "tea", 1, 0.2), ("A", "tea", 3, 0.5), *(("A", "bun", i, 0.3) for i in range(4)), ("B", "tea", 0, 0.5), ("C", "tea", 1, 0.5), ("A", "tea", 99, 1.0)]
    got = correlation_from_hits(
        spark.createDataFrame(hits, "code string, term string, point int, usage double"),
        spark.createDataFrame(outcomes, "code string, point int, outcome double"),
        spark.createDataFrame([("tea",), ("bun",), ("pie",)], "term string"),
        ["code"],
    )
    rows = {(r.code, r.term): (r.n, r.r) for r in got.collect()}
    assert len(rows) == 9
    want = np.corrcoef([0, 0.2, 0, 0.5], [0.5, 0.7, 0.6, 0.9])[0, 1]
    assert rows.pop(("A", "tea")) == (4, pytest.approx(want))
    # Constant usage, no hit, a constant outcome, and fewer than three points.
    assert all(r is None for _, r in rows.values())
    assert {k[0]: n for k, (n, _) in rows.items()} == {"A": 4, "B": 5, "C": 2}


def test_plain_postal_codes(spark):
    codes = {
        "01234-5678": "01234", " 01234 ": "01234", "\u00a001234\u2003": "01234", "01234-": "01234", "01234": "01234",
        None: None, "": None, "1234": None, "123456": None, "-99999": None, "K1A 0B1": None, "01234 5": None, "\u0661\u0662\u0663\u0664\u0665": None,
    }
    df = spark.createDataFrame([(c,) for c in codes], "code string")
    assert {r.code: r.plain for r in df.select("code", plain_postal_code(df.code).alias("plain")).collect()} == codes


def test_words_are_split_before_lower_casing(spark):
    df = spark.createDataFrame([("Eat in \u0130stanbul, NOW",)], "text string")
    assert df.select(words(df.text)).first()[0] == ["eat", "in", "i\u0307stanbul", "now"]


def test_jobs_over_the_tables(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    venues = bed_usage.normalized_postal_code(spark, data_dir)
    rows = venues.collect()
    assert len(rows) == spark.read.parquet(f"{data_dir}/businesses.parquet").count()
    assert all(r.n_hospitals == 0 for r in rows if r.zip5 is None) and any(r.n_hospitals for r in rows)
    tests = text_study.weekly_term_outcome_association(spark, data_dir).toPandas()
    assert not tests.duplicated(["postal_code", "term"]).any() and (tests["n"] >= 1).all()
    usage = text_study.weekly_term_usage_by_zip(spark, data_dir).toPandas()
    assert isinstance(usage["week"].iloc[0], datetime.date)
    known = tests.dropna(subset=["r"])
    assert (known["p_adjusted"] >= known["p_value"]).all() and known["r"].between(-1, 1).all()

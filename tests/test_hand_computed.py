"""Small worked examples whose answers were computed by hand."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ratescope.operators import lexicon as L
from ratescope.operators import outcomes as O
from ratescope.functions.stats import bonferroni, t_test_p_value
from ratescope.sources.schemas import BUSINESSES, HOSPITAL_REPORT_COLUMNS, LEXICON, REVIEWS


def _reviews(spark, rows):
    """rows: (user, item, stars, date[, text]); other columns are filler."""
    data = []
    for i, r in enumerate(rows):
        user, item, stars, date = r[:4]
        text = r[4] if len(r) > 4 else None
        data.append((f"r{i}", user, item, stars, 0, 0, 0, text, date, None))
    return spark.createDataFrame(data, REVIEWS)


def test_bed_usage_example(spark):
    recs = [
        ("h1", "00501", "100", "50"),
        ("h1", "00501", "50", "50"),
        ("h2", "00501", "30", "7.5"),
        ("h2", "00501", "29.9", "29"),
        ("h3", "00501", "40", "-999999"),
        ("h4", "", "40", "20"),
        ("h5", "00502", "40", "60"),
    ]
    rows = []
    for week, (h, z, cap, used) in enumerate(recs):
        row = {c: "x" for c in HOSPITAL_REPORT_COLUMNS}
        row.update(hospital_pk=h, collection_week=f"2021/01/{week + 1:02d}", zip=z,
                   total_beds_7_day_avg=cap, inpatient_beds_used_7_day_avg=used)
        rows.append(tuple(row[c] for c in HOSPITAL_REPORT_COLUMNS))
    header = tuple(HOSPITAL_REPORT_COLUMNS)
    df = spark.createDataFrame(rows + [header, rows[0]], HOSPITAL_REPORT_COLUMNS)
    out = O.bed_usage_by_zip(O.hospital_mean_usage(O.record_usage_ratio(df)))
    got = {r["zip"]: (r["mean_usage"], r["n_hospitals"]) for r in out.collect()}
    assert got == {"00501": (pytest.approx(0.5), 2), "00502": (pytest.approx(1.5), 1)}


def _lexicon_case(spark):
    # Review texts below are made up for the test.
    texts = ["Beer and more beer, beer.", "CHEWY crust; we eat.", "Eat great rice.", "eschew ice-cream"]
    reviews = _reviews(spark, [(f"u{i}", "v1", 4.0, "2021-01-01 00:00:00", t) for i, t in enumerate(texts)])
    businesses = spark.createDataFrame(
        [("v1", "n", None, "c", "s", "00001", 0.0, 0.0, 4.0, 1, 1, [])], BUSINESSES
    )
    lexicon = spark.createDataFrame([("beer",), ("chew*",), ("eat",), ("ice",)], LEXICON)
    return reviews, businesses, lexicon


@pytest.mark.parametrize(
    "mode,expected",
    [
        ("insensitive", {"beer": 0.25, "chew*": 0.25, "eat": 0.5, "ice": 0.25}),
        ("mixed", {"beer": 0.25, "chew*": 0.25, "eat": 0.25, "ice": 0.25}),
    ],
)
def test_lexicon_example(spark, mode, expected):
    reviews, businesses, lexicon = _lexicon_case(spark)
    usage = L.term_usage(reviews, businesses, lexicon, min_chars=0, case_mode=mode)
    got = {r["term"]: r["usage"] for r in usage.collect()}
    assert got == pytest.approx(expected)


def test_multi_word_and_hyphen_terms(spark):
    # Review texts below are made up for the test.
    texts = ["Two hot dogs please", "ice cream and a HOT-DOG", "hot, dog", "hotdog icecream"]
    reviews = _reviews(spark, [(f"u{i}", "v1", 4.0, "2021-01-01 00:00:00", t) for i, t in enumerate(texts)])
    businesses = spark.createDataFrame(
        [("v1", "n", None, "c", "s", "00001", 0.0, 0.0, 4.0, 1, 1, None)], BUSINESSES
    )
    lexicon = spark.createDataFrame([("hot dog*",), ("ice-cream",), (" Ice-Cream ",)], LEXICON)
    hits = L.match_terms(L.qualifying_reviews(reviews, 0), L.prepare_lexicon(lexicon))
    got = sorted((r["review_id"], r["term"]) for r in hits.collect())
    assert got == [("r0", "hot dog*"), ("r1", "hot dog*"), ("r1", "ice-cream"), ("r2", "hot dog*")]


@pytest.mark.parametrize(
    "r,n,p,p_adj",
    [
        (0.5, 25, 0.010922, 0.185682),
        (0.5, 12, 0.097855, 1.0),
        (-0.8, 5, 0.104088, 1.0),
        (0.0, 25, 1.0, 1.0),
        (1.0, 25, 0.0, 0.0),
    ],
)
def test_significance_values(spark, r, n, p, p_adj):
    df = spark.createDataFrame([(r, n)], "r double, n bigint")
    pcol = t_test_p_value(F.col("r"), F.col("n"))
    row = df.select(pcol.alias("p"), bonferroni(pcol, 17).alias("pa")).first()
    assert row["p"] == pytest.approx(p, abs=1e-6)
    assert row["pa"] == pytest.approx(p_adj, abs=1e-6)


def test_significance_nulls(spark):
    df = spark.createDataFrame([(None, 25), (0.3, 2)], "r double, n bigint")
    pcol = t_test_p_value(F.col("r"), F.col("n"))
    rows = df.select(pcol.alias("p"), bonferroni(pcol, 17).alias("pa")).collect()
    assert all(r["p"] is None and r["pa"] is None for r in rows)

"""Frequent phrases in reviews made up for the test."""

from __future__ import annotations

import random
from collections import Counter

from ratescope.operators.lexicon import prepare_lexicon
from ratescope.operators.phrases import frequent_phrases


def test_phrases_that_the_dictionary_lacks(spark):
    filler = lambda i: " ".join(f"w{i}x{j}" for j in range(60))
    texts = [f"Loved the\nBURGERS; loved the burgers! {filler(i)}" for i in range(5)] + [f"Deep dish? deep {filler(i)}" for i in range(5, 9)]
    rows = [(f"r{i}", "v", text) for i, text in enumerate(texts)]
    reviews = spark.createDataFrame(rows + rows[5:], "review_id string, business_id string, text string")  # copies count once
    venues = spark.createDataFrame([("v", "01234"), ("other", None)], "business_id string, postal_code string")
    terms = prepare_lexicon(spark.createDataFrame([("Burger*",), ("deep fried",)], "term string"))
    found = {(r.postal_code, r.phrase, r.n_hits, r.n_docs) for r in frequent_phrases(reviews, venues, terms).collect()}
    assert found == {("01234", "loved the", 5, 9)}
    found = {r.phrase: r.n_hits for r in frequent_phrases(reviews, venues, terms, min_hits=4).collect()}
    assert found == {"loved the": 5, "deep dish": 4, "dish deep": 4, "deep dish deep": 4}
    assert frequent_phrases(reviews, venues, terms, min_hits=4, min_percent=50).count() == 1
    assert frequent_phrases(reviews.limit(0), venues, terms).count() == 0


def test_counts_are_exact_however_a_postal_code_is_divided(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcdefgh", weights=range(1, 9), k=12)) for _ in range(90)]  # made up
    texts += ["rare words"] * 7
    runs = lambda w: {" ".join(w[i : i + n]) for n in (2, 3) for i in range(len(w) - n + 1)}
    hits = Counter(p for t in texts for p in runs(t.split()))
    reviews = spark.createDataFrame([(f"r{i}", "v", t) for i, t in enumerate(texts)], "review_id string, business_id string, text string")
    venues = spark.createDataFrame([("v", "01234")], "business_id string, postal_code string")
    terms = prepare_lexicon(spark.createDataFrame([("burger*",)], "term string"))
    for part, least in ((30, 7), (5, 40)):
        found = frequent_phrases(reviews, venues, terms, min_hits=least, min_chars=1, part_reviews=part)
        assert {r.phrase: r.n_hits for r in found.collect()} == {p: n for p, n in hits.items() if n >= least}


def test_phrases_are_counted_where_their_reviews_are(spark, scratch_dir):
    # 400 made-up reviews of one postal code with 20 phrases of their own each, spread over 8 tasks.
    texts = [" ".join(f"w{i}x{j}" for j in range(12)) + " good food here" for i in range(400)]
    reviews = spark.createDataFrame([(f"r{i}", "v", t) for i, t in enumerate(texts)], "review_id string, business_id string, text string").repartition(8)
    venues = spark.createDataFrame([("v", "01234")], "business_id string, postal_code string")
    terms = prepare_lexicon(spark.createDataFrame([("burger*",)], "term string"))
    found = frequent_phrases(reviews, venues, terms, min_hits=100, min_chars=1, part_reviews=100, work_dir=f"{scratch_dir}/phrases")
    assert {r.phrase for r in found.collect()} == {"good food", "food here", "good food here"}
    assert spark.read.parquet(f"{scratch_dir}/phrases/counts").count() == 3 * 4  # a row a part, and none for rare phrases

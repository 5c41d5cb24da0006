"""Which terms a review mentions, on made-up reviews that hold every kind of term."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from ratescope.operators.lexicon import WHOLE, _may_match, match_terms, prepare_lexicon, review_terms, term_usage
from ratescope.plans import text_study


def test_prefixes_of_all_lengths_and_phrases(spark):
    terms = ["t*", "tea", "Ice Cream", "ice cre*", "fish-and*", "éclair*", "cream", "zz*", "te*", " TEA "]
    texts = ["Tea and ice  cream", "steam, TEAPOT!", "ice-creams; Fish and chips", "ÉCLAIRS", "nothing here", "cream ice"]
    lexicon = spark.createDataFrame([(t,) for t in terms], "term string")
    reviews = spark.createDataFrame([(f"r{i}", "b", t) for i, t in enumerate(texts)], "review_id string, business_id string, text string")

    want = set()
    for i, text in enumerate(texts):
        words = " ".join(re.findall(r"\w+", text.lower()))
        for term in {t.strip().lower() for t in terms}:
            stem = " ".join(re.split(r"[ -]+", term.rstrip("*")))
            if re.search(rf"\b{stem}" + ("" if term.endswith("*") else r"\b"), words):
                want.add((f"r{i}", term))
    assert len(want) > 10
    got = match_terms(reviews, prepare_lexicon(lexicon)).collect()
    assert {(r.review_id, r.term) for r in got} == want and len(got) == len(want)
    counted = match_terms(reviews, prepare_lexicon(lexicon), count_reviews=True)
    assert counted.where("term IS NULL").count() == len(texts) and counted.count() == len(want) + len(texts)

    venues = spark.createDataFrame([("b", "00001")], "business_id string, postal_code string")
    usage = {r.term: (r.n_hits, r.n_docs) for r in term_usage(reviews.union(reviews), venues, lexicon, min_chars=1).collect()}
    assert usage == {t: (sum(x == t for _, x in want), len(texts)) for _, t in want}


def test_text_is_read_once(spark, data_root):
    plan = text_study.usage_by_zip(spark, f"{data_root}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    assert sum("text:string" in line for line in plan.split("\n") if "ReadSchema" in line) == 1


def test_words_that_begin_like_no_term_are_not_looked_up(spark):
    lexicon = spark.createDataFrame([("beer",), ("Bur*",)], "term string")
    reviews = spark.createDataFrame([("r", "b", "A BURGER with beers, a Beer")], "review_id string, business_id string, text string")
    for mode, want in (("insensitive", {"beer", "bur*"}), ("mixed", {"Bur*"})):
        got = match_terms(reviews, prepare_lexicon(lexicon, case_sensitive=mode == "mixed"), mode)
        assert {r.term for r in got.collect()} == want
        assert " IN (" in got._jdf.queryExecution().executedPlan().toString()


def test_only_words_that_may_match_become_rows(spark):
    # Made-up words; the lower case of İ has two characters.
    lexicon = spark.createDataFrame([("a",), ("İz*",), ("kale",), ("hot dog*",)], "term string")
    reviews = spark.createDataFrame([("r", "b", "A İZMİR KALE; ab hot DOGS " + "x " * 50)], "review_id string, business_id string, text string")
    got = match_terms(reviews, prepare_lexicon(lexicon))
    assert {r.term for r in got.collect()} == {"a", "i̇z*", "kale", "hot dog*"}
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "filter(toks" in next(line for line in plan.split("\n") if "Generate explode(array_distinct" in line)


def test_words_that_only_begin_like_a_term_are_dropped(spark):
    words = ["almost", "ALES", "almonds", "ale", "pho", "phone"]  # made up
    df = spark.createDataFrame([(w,) for w in words], "word string")
    kept = df.where(_may_match(F.col("word"), ["ale", "almond", "pho" + WHOLE])).collect()
    assert [r.word for r in kept] == ["ALES", "almonds", "ale", "pho"]


def test_terms_of_whole_reviews_are_those_of_the_join(spark):
    # Made-up reviews; "r0" was delivered with two texts, and one review has no word.
    terms = ["a", "İz*", "Kale", "hot dog*", "hot*", "Hot-Dog", "ice cream now", "ice*", "*", "ΟΔΟΣ", "x_1", "²*"]
    texts = ["A İZMİR KALE; hot\nHOT-dogs", "Hot hot dog, Hot Dog", "ICE  cream now", "ice cream", "ΟΔΟΣ.α x_1 ²nd", "?!", "Kale hot Dog"]
    rows = [(f"r{i}", "b", t) for i, t in enumerate(texts)]
    reviews = spark.createDataFrame([*rows, rows[1], ("r0", "b", "ice a"), ("r0", None, "a")], "review_id string, business_id string, text string")
    lexicon = spark.createDataFrame([(t,) for t in terms], "term string")
    for mode in ("insensitive", "mixed"):
        prepared = prepare_lexicon(lexicon, case_sensitive=mode == "mixed")
        got, want = ([tuple(r) for r in found.collect()] for found in (review_terms(reviews, prepared, mode), match_terms(reviews, prepared, mode, count_reviews=True)))
        assert len(got) == len(set(got)) > 20 and set(got) == set(want)


def test_association_jobs_read_reviews_once(spark, data_root):
    # The counts are written before, so what is left reads no text.
    for job in (text_study.usage_outcome_pairs, text_study.top_correlated_terms):
        assert "text:string" not in job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()

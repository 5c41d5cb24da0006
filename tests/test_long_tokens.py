"""Counting dictionary patterns in white-space tokens of any length."""

from ratescope.operators.lexicon import token_hit_count


def test_one_very_long_token(spark):
    """Text made up for this test: one token of 180,000 characters, and one of words with punctuation."""
    reviews = spark.createDataFrame(
        [("long", "v", "ab-" * 60_000), ("short", "v", "Abacus (b) x-ab-ab. ab-abc b_b " + "- " * 120)],
        "review_id string, business_id string, text string",
    )
    lexicon = spark.createDataFrame([("ab*",), ("b",), ("ab-ab",)], "term string")
    got = {r["review_id"]: (r["n_tokens"], r["n_hits"]) for r in token_hit_count(reviews, lexicon).collect()}
    # long: ab* and ab-ab.  short: ab* in three tokens, b in one, ab-ab in one.
    assert got == {"long": (1, 2), "short": (125, 5)}

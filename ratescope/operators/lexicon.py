"""Dictionary term usage in long reviews, per postal code.

A review qualifies when its text has at least ``min_chars`` code points and
its venue has a postal code.  A dictionary term is a word, a run of words
(written with a space or hyphen), or a prefix ending in ``*``.  Review words
are maximal runs of Unicode letters, digits and underscore; a term matches
when its words equal consecutive review words, the last one only needing to
start with the stem for prefix terms.  A review counts at most once per term.

Plan shape: each review's distinct word n-grams are exploded (narrow, no
shuffle of text) and joined to the dictionary on the first ``K`` characters,
``K`` being the shortest term stem; the exact match condition then filters
the few candidates.  The dictionary is broadcast only after its size is
checked.  Only ``(review_id, business_id, term)`` rows are shuffled, never
review text, and the per-code counts aggregate partially before the shuffle,
so a postal code holding a large share of reviews does not overload a task.

Usage shares need every review's terms only to count them.  There, a
dictionary that fits in memory is looked up where the text is read, and a
review is shuffled as one row with its list of terms.
"""

from __future__ import annotations

import operator
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratescope.functions.text import WORD_PATTERN, ngrams, whitespace_tokens, words
from ratescope.operators.relational import first_n_per_key
from ratescope.workspace import spread

MIN_CHARS = 256
TOP_TERMS = 5
# Dictionaries up to this many terms are broadcast to every task.
MAX_BROADCAST_TERMS = 200_000
# Up to this many distinct first words of multi-word terms are inlined to
# restrict which word runs are generated; beyond it every run is generated.
MAX_LEAD_WORDS = 1_000

# Words whose terms each task remembers.
MAX_KNOWN_WORDS = 100_000

# Ends the key of a whole word; words never contain it.
WHOLE = " "

_TRIM = r"(?U)^\s+|\s+$"


def prepare_lexicon(lexicon: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """Distinct terms with their stem and kind.

    Terms are trimmed and (unless ``case_sensitive``) lower-cased; ``term``
    keeps its trailing ``*``, ``stem`` drops it.  Output: ``term, stem,
    is_prefix``.
    """
    t = F.regexp_replace(F.col("term"), F.lit(_TRIM), F.lit(""))
    if not case_sensitive:
        t = F.lower(t)
    terms = lexicon.where(F.col("term").isNotNull()).select(t.alias("term")).distinct()
    is_prefix = F.col("term").endswith("*")
    stem = F.when(is_prefix, F.expr("substring(term, 1, char_length(term) - 1)")).otherwise(
        F.col("term")
    )
    return terms.select("term", stem.alias("stem"), is_prefix.alias("is_prefix"))


def _term_keys(terms: DataFrame) -> DataFrame:
    """Add the term's word sequence: ``key`` (words joined by one space) and
    ``n_words``."""
    parts = F.filter(F.split(F.col("stem"), r"[ \-]+"), lambda w: w != F.lit(""))
    return terms.withColumn("n_words", F.size(parts)).withColumn(
        "key", F.array_join(parts, " ")
    ).where(F.col("n_words") > 0)


def qualifying_reviews(reviews: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``review_id, business_id, text`` of reviews with at least ``min_chars``
    code points of text (copies of a review are not removed here)."""
    return reviews.where(
        F.col("text").isNotNull()
        & (F.char_length("text") >= min_chars)
        & F.col("review_id").isNotNull()
    ).select("review_id", "business_id", "text")


def places(businesses: DataFrame) -> DataFrame:
    """``business_id, postal_code`` of venues with a postal code (as stored)."""
    return businesses.where(F.col("postal_code").isNotNull()).select(
        "business_id", "postal_code"
    )


def review_postal_codes(reviews: DataFrame, businesses: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Each distinct qualifying review with its venue's postal code and its
    length in code points."""
    docs = qualifying_reviews(reviews, min_chars).select(
        "review_id", "business_id", F.char_length("text").cast("long").alias("n_chars")
    ).distinct()
    return docs.join(places(businesses), "business_id").select(
        "review_id", "business_id", "postal_code", "n_chars"
    )


def _matching_plan(terms: DataFrame, count_reviews: bool) -> tuple[DataFrame, list[int], int, list[str] | None, list[str] | None]:
    """Broadcast-ready term table, lengths of the prefix terms' stems, longest
    term in words, the lower-cased first words of multi-word terms and the lower-cased
    keys of one-word terms, whole words ending in ``WHOLE`` (both None when there are too many to list)."""
    keyed = _term_keys(terms)
    stats = keyed.agg(
        F.count(F.lit(1)).alias("n"),
        F.collect_set(F.when(F.col("is_prefix"), F.char_length(F.lower("key")))).alias("lengths"),
        F.max("n_words").alias("w"),
        F.count_distinct(
            F.when(F.col("n_words") > 1, F.lower(F.split(F.col("key"), " ").getItem(0)))
        ).alias("n_leads"),
    ).first()
    n_terms, max_words = stats["n"], stats["w"] or 1
    leads = None
    if stats["n_leads"] <= MAX_LEAD_WORDS:
        leads = [
            r["lead"]
            for r in keyed.where(F.col("n_words") > 1)
            .select(F.lower(F.split(F.col("key"), " ").getItem(0)).alias("lead"))
            .distinct()
            .collect()
        ]
    probe = F.when(F.col("is_prefix"), F.lower("key")).otherwise(F.concat("key", F.lit(WHOLE)))
    keyed = keyed.select("term", "n_words", probe.alias("probe"))
    singles = None
    if n_terms <= MAX_LEAD_WORDS:
        singles = [r["probe"] for r in keyed.where("n_words = 1").select(F.lower("probe").alias("probe")).collect()]
    if count_reviews:
        keyed = keyed.unionByName(keyed.sparkSession.createDataFrame([(None, 1, WHOLE)], "term string, n_words int, probe string"))
    if n_terms <= MAX_BROADCAST_TERMS:
        keyed = F.broadcast(keyed)
    return keyed, sorted(stats["lengths"]), max_words, leads, singles


def match_terms(
    docs: DataFrame, terms: DataFrame, case_mode: str = "insensitive", carry: tuple[str, ...] = (), count_reviews: bool = False
) -> DataFrame:
    """``(review_id, business_id, term)`` for every term a review mentions,
    once per review.

    ``case_mode='insensitive'`` lower-cases words and terms.
    ``case_mode='mixed'`` lets prefix terms ignore case but makes whole-word
    terms match only with the same case.  Columns named in ``carry`` are
    kept next to the review ids.  With ``count_reviews``, every review also has a
    row with a null term, so that one pass gives both hits and reviews.

    Words are looked up in a hash table: whole words by equality, and their first
    letters once for each length that a prefix term has.
    """
    if case_mode not in ("insensitive", "mixed"):
        raise ValueError(f"unknown case_mode {case_mode!r}")
    tokenized = docs.select("review_id", "business_id", *carry, words(F.col("text"), lower=(case_mode == "insensitive")).alias("toks"))
    return match_words(tokenized, terms, ["review_id", "business_id", *carry], count_reviews)


def _may_match(word: F.Column, singles: list[str]) -> F.Column:
    """Whether a word, ignoring case, is or begins with one of the one-word terms; see :func:`_matching_plan`."""
    word = F.lower(word)
    by_length = defaultdict(set)
    for p in singles:
        if not p.endswith(WHOLE):
            by_length[len(p)].add(p)
    whole = {p.rstrip(WHOLE) for p in singles if p.endswith(WHOLE)}
    tests = [F.substring(word, 1, n).isin(sorted(stems)) for n, stems in sorted(by_length.items())]
    if whole:
        tests.append(word.isin(sorted(whole)))
    # Most words begin like no term, which one look at their first letters tells.
    shortest = min(map(len, [*whole, *by_length.get(min(by_length, default=0), ())]))
    begins = {p[:shortest] for p in singles}
    return F.substring(word, 1, shortest).isin(sorted(begins)) & reduce(operator.or_, tests)


def match_words(tokenized: DataFrame, terms: DataFrame, ids: list[str], count_rows: bool = False) -> DataFrame:
    """``(*ids, term)`` for every term found in the word list ``toks`` of a row; see :func:`match_terms`."""
    keyed, lengths, max_words, leads, singles = _matching_plan(terms, count_rows)
    toks = F.col("toks")
    single = toks
    if singles:
        # Most words match no term, and are dropped before the others become rows.
        single = F.filter(toks, lambda w: _may_match(w, singles))
    none = [F.array(F.lit(""))] if count_rows else []
    grams = F.array_distinct(F.concat(*none, single, *[ngrams(toks, n, leads) for n in range(2, max_words + 1)]))
    # Words never contain spaces, so a gram's word count is its spaces plus one.
    n_words = F.char_length("gram") - F.char_length(F.replace(F.col("gram"), F.lit(" "), F.lit(""))) + 1
    lowered = F.lower("gram")
    # One expression for all lengths: the generated code of one for each is too long for the JVM to compile.
    fitting = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.char_length(lowered))
    starts = F.transform(fitting, lambda n: lowered.substr(F.lit(1), n))
    probes = F.explode(F.concat(F.array(F.concat("gram", F.lit(WHOLE))), starts)).alias("probe")
    exploded = tokenized.select(*ids, F.explode(grams).alias("gram"))
    matched = exploded.select(*ids, n_words.alias("n_words"), probes).join(keyed, ["probe", "n_words"])
    return matched.select(*ids, "term").distinct()


def review_terms(docs: DataFrame, terms: DataFrame, case_mode: str = "insensitive", carry: tuple[str, ...] = ()) -> DataFrame:
    """What :func:`match_terms` returns with ``count_reviews``, from one shuffled row per review.

    Copies of a review are put together before its terms become rows.  Dictionaries
    that are too large to be held by every task are joined instead.
    """
    entries = _term_keys(terms).select("term", "is_prefix", "n_words", "key").limit(MAX_BROADCAST_TERMS + 1).collect()
    if len(entries) > MAX_BROADCAST_TERMS:
        return match_terms(docs, terms, case_mode, carry, count_reviews=True)
    ignore_case = case_mode == "insensitive"
    whole, stems, runs = defaultdict(list), defaultdict(list), defaultdict(set)
    for e in entries:
        (stems if e.is_prefix else whole)[e.n_words, e.key.lower() if e.is_prefix else e.key].append(e.term)
        if e.n_words > 1:
            runs[e.key.split(" ")[0].lower()].add(e.n_words)
    lengths = defaultdict(set)
    for n_words, stem in stems:
        lengths[n_words].add(len(stem))
    whole, stems, runs, lengths = map(dict, (whole, stems, runs, lengths))
    ids = ["review_id", "business_id", *carry]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = re.compile(r"\w+").findall

        def matching(gram: str, n_words: int) -> list[str]:
            lower = gram.lower()
            found = list(whole.get((n_words, lower if ignore_case else gram), ()))
            for n in lengths.get(n_words, ()):
                if n <= len(lower):
                    found += stems.get((n_words, lower[:n]), ())
            return found

        leads = set()  # words met so far that begin a longer term

        @lru_cache(MAX_KNOWN_WORDS)
        def look_up(word: str) -> list[str]:
            if word.lower() in runs:
                leads.add(word)
            return matching(word, 1)

        def terms_of(text: str) -> list[str]:
            words = split(text)
            distinct = set(words)
            found = set().union(*map(look_up, distinct))
            if not leads.isdisjoint(distinct):
                for i, word in enumerate(words):
                    if word in leads:
                        for n in runs[word.lower()]:
                            if i + n <= len(words):
                                found.update(matching(" ".join(words[i : i + n]), n))
            return sorted(found)

        for batch in batches:
            found = pa.array([terms_of(text.as_py()) for text in batch.column("text")], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ids), found], [*ids, "terms"])

    schema = T.StructType([*docs.select(*ids).schema, T.StructField("terms", T.ArrayType(T.StringType()))])
    found = docs.select(*ids, "text").mapInArrow(find, schema)
    reviews = found.groupBy(*ids).agg(F.array_distinct(F.flatten(F.collect_set("terms"))).alias("terms"))
    return reviews.select(*ids, F.explode(F.concat(F.array(F.lit(None).cast("string")), "terms")).alias("term"))


def docs_per_group(reviews: DataFrame, businesses: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Number of distinct qualifying reviews per postal code."""
    keys = qualifying_reviews(reviews, min_chars).select("review_id", "business_id").distinct()
    return keys.join(places(businesses), "business_id").groupBy("postal_code").agg(
        F.count(F.lit(1)).alias("n_docs")
    )


def review_term_matches(
    reviews: DataFrame, businesses: DataFrame, lexicon: DataFrame, min_chars: int = MIN_CHARS
) -> DataFrame:
    """``(review_id, term)`` for each qualifying review and term it mentions."""
    hits = match_terms(spread(qualifying_reviews(reviews, min_chars)), prepare_lexicon(lexicon))
    pl = places(businesses).select("business_id")
    return hits.join(pl, "business_id", "left_semi").select("review_id", "term").distinct()


def term_usage(
    reviews: DataFrame,
    businesses: DataFrame,
    lexicon: DataFrame,
    min_chars: int = MIN_CHARS,
    case_mode: str = "insensitive",
    prefilter: bool = False,
) -> DataFrame:
    """``postal_code, term, n_hits, n_docs, usage`` for every code and term
    with at least one hit; ``usage = n_hits / n_docs``.
    """
    return usage_shares(term_counts(reviews, businesses, lexicon, min_chars, case_mode, prefilter), "postal_code")


def term_counts(
    reviews: DataFrame,
    businesses: DataFrame,
    lexicon: DataFrame,
    min_chars: int = MIN_CHARS,
    case_mode: str = "insensitive",
    prefilter: bool = False,
) -> DataFrame:
    """``postal_code, term, n_hits``: reviews of each code that mention a term, and
    with a null term all qualifying reviews of the code.

    With ``prefilter`` the reviews are first restricted to the given venues,
    so text of other venues is never matched; use it when ``businesses`` is
    a small selection (such as the venues of a few watched codes).
    """
    terms = prepare_lexicon(lexicon, case_sensitive=(case_mode == "mixed"))
    docs = qualifying_reviews(reviews, min_chars)
    pl = places(businesses)
    docs = docs.join(pl.select("business_id"), "business_id", "left_semi") if prefilter else spread(docs)
    hits = review_terms(docs, terms, case_mode).join(pl, "business_id")
    return hits.groupBy("postal_code", "term").agg(F.count(F.lit(1)).alias("n_hits"))


def usage_shares(counts: DataFrame, *by: str) -> DataFrame:
    """``n_hits, n_docs, usage`` per group and term, from counts whose null term stands for all reviews.

    The window holds one row for each term that the group uses.
    """
    n_docs = F.max(F.when(F.col("term").isNull(), F.col("n_hits"))).over(Window.partitionBy(*by))
    return counts.withColumn("n_docs", n_docs).where(F.col("term").isNotNull()).select(
        *by, "term", "n_hits", "n_docs", (F.col("n_hits") / F.col("n_docs")).alias("usage")
    )


def review_week(date: F.Column) -> F.Column:
    """Sunday starting the week of a ``yyyy-MM-dd HH:mm:ss`` date string
    (null when the string is not such a date); hospital reports use the
    same Sunday-based weeks."""
    day = F.to_date(F.try_to_timestamp(date, F.lit("yyyy-MM-dd HH:mm:ss")))
    return F.date_sub(F.next_day(day, "Sun"), 7)


def dated_reviews(reviews: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Qualifying reviews with a date: ``review_id, business_id, text, week``."""
    return (
        reviews.where(
            F.col("text").isNotNull()
            & (F.char_length("text") >= min_chars)
            & F.col("review_id").isNotNull()
        )
        .select("review_id", "business_id", "text", review_week(F.col("date")).alias("week"))
        .where(F.col("week").isNotNull())
    )


def weekly_term_usage(
    reviews: DataFrame, businesses: DataFrame, lexicon: DataFrame, min_chars: int = MIN_CHARS
) -> DataFrame:
    """``postal_code, week, term, n_hits, n_docs, usage`` per postal code and
    review week, for codes and weeks with at least one hit."""
    return usage_shares(weekly_term_counts(reviews, businesses, lexicon, min_chars), "postal_code", "week")


def weekly_term_counts(
    reviews: DataFrame, businesses: DataFrame, lexicon: DataFrame, min_chars: int = MIN_CHARS
) -> DataFrame:
    """:func:`term_counts` per postal code and review week."""
    docs = spread(dated_reviews(reviews, min_chars))
    terms = prepare_lexicon(lexicon)
    pl = places(businesses)
    hits = review_terms(docs, terms, carry=("week",)).join(pl, "business_id")
    return hits.groupBy("postal_code", "week", "term").agg(F.count(F.lit(1)).alias("n_hits"))


def top_terms_per_group(usage: DataFrame, k: int = TOP_TERMS) -> DataFrame:
    """The ``k`` terms with most hits per postal code, ties by term."""
    return first_n_per_key(
        usage, "postal_code", [F.col("n_hits").desc(), F.col("term").asc()], k
    ).select("postal_code", "rank", "term", "usage")


def term_usage_overall(
    reviews: DataFrame, businesses: DataFrame, lexicon: DataFrame, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Share of all qualifying reviews mentioning each term (0 when none)."""
    terms = prepare_lexicon(lexicon)
    docs = spread(qualifying_reviews(reviews, min_chars))
    pl = places(businesses).select("business_id")
    hits = match_terms(docs, terms).join(pl, "business_id", "left_semi")
    n_hits = hits.groupBy("term").agg(F.count(F.lit(1)).alias("n_hits"))
    n_docs = (
        docs.select("review_id", "business_id")
        .distinct()
        .join(pl, "business_id", "left_semi")
        .count()
    )
    return (
        terms.select("term")
        .join(n_hits, "term", "left")
        .select(
            "term",
            F.coalesce(F.col("n_hits"), F.lit(0)).cast("long").alias("n_hits"),
            F.lit(n_docs).cast("long").alias("n_docs"),
            F.coalesce(F.try_divide(F.col("n_hits"), F.lit(n_docs)), F.lit(0.0)).alias("usage"),
        )
    )


def token_hit_count(reviews: DataFrame, lexicon: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Per qualifying review: the number of (dictionary pattern, white-space
    token) pairs where the pattern occurs in the token, repeated tokens
    counted each time.

    A prefix pattern occurs when some word inside the token starts with the
    stem, ignoring case; a whole-word pattern occurs when the term appears
    in the token with the same case and word boundaries on both sides.
    Output: ``review_id, n_tokens, n_hits``.
    """
    terms = prepare_lexicon(lexicon, case_sensitive=True)
    stats = terms.agg(
        F.min(F.char_length("stem")).alias("k"),
        F.max(F.greatest(F.char_length("stem"), F.char_length(F.lower("stem")))).alias("longest"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    key_len, longest = max(stats["k"] or 1, 1), stats["longest"] or 1
    terms = terms.withColumn("probe", F.expr(f"substring(lower(stem), 1, {key_len})"))
    if stats["n"] <= MAX_BROADCAST_TERMS:
        terms = F.broadcast(terms)
    docs = qualifying_reviews(reviews, min_chars).select("review_id", "text").dropDuplicates(["review_id"])
    toks = docs.select(
        "review_id", F.posexplode(whitespace_tokens(F.col("text"))).alias("pos", "token")
    )
    # From the start of every word in the token, as much as the longest term and the character after it.
    word_starts = f"(?s)(?=[\\p{{L}}\\p{{N}}_])(?=(.{{1,{longest + 1}}})){WORD_PATTERN}"
    starts = F.regexp_extract_all("token", F.lit(word_starts), F.lit(1))
    tails = toks.select("review_id", "pos", F.explode(starts).alias("tail")).withColumn(
        "probe", F.expr(f"substring(lower(tail), 1, {key_len})")
    )
    after = F.expr("substring(tail, char_length(stem) + 1, 1)")
    whole_ok = F.col("tail").startswith(F.col("stem")) & (
        (F.char_length("tail") == F.char_length("stem")) | ~after.rlike(WORD_PATTERN)
    )
    cond = F.when(
        F.col("is_prefix"), F.lower(F.col("tail")).startswith(F.lower(F.col("stem")))
    ).otherwise(whole_ok)
    pairs = tails.join(terms, "probe").where(cond).select("review_id", "pos", "term").distinct()
    hits = pairs.groupBy("review_id").agg(F.count(F.lit(1)).alias("n_hits"))
    n_tokens = docs.select("review_id", F.size(whitespace_tokens(F.col("text"))).cast("long").alias("n_tokens"))
    return n_tokens.join(hits, "review_id", "left").select(
        "review_id", "n_tokens", F.coalesce(F.col("n_hits"), F.lit(0)).cast("long").alias("n_hits")
    )

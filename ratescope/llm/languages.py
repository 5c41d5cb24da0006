"""Language of web pages and documents, from all evidence at hand.

Four sources are combined by Bayes' rule: how likely the text is in each
language, the language that the markup declares, the suffix of the address,
and what the rest of the host is written in.  The last two form one prior:
language counts of the host, smoothed towards those of its domain, these
towards those of the suffix, and these towards the whole collection.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratescope.llm.wordscan import text_buffer
from ratescope.workspace import materialize, run_folder

BUCKETS = 1 << 13
#: Labelled rows that the text model is fitted on, about so many for each language.
TRAINING_ROWS = 20_000
#: A language needs so many labelled texts to enter the model.  Codes have two or three letters, so there are 18,278 at most.
LEAST_TEXTS = 5
#: Neighbouring trigrams depend on each other; a text counts as so many independent ones at most.
INDEPENDENT = 60
#: How often a declared language is right.
DECLARED_TRUST = 0.9
#: Weight of the wider level, in texts, when a level's counts are smoothed.
SMOOTHING = 5.0

LEVELS = ("host", "domain", "suffix")


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of the byte trigram at every position, and each text's first and last position."""
    data, offsets = text_buffer(texts)
    wide = (data | ((data >= 65) & (data <= 90)).astype(np.uint8) << 5).astype(np.uint32)
    codes = (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) if len(wide) > 2 else np.empty(0, np.uint32)
    buckets = (codes * np.uint32(2654435761)) >> np.uint32(32 - 13)
    first = np.minimum(offsets[:-1], len(buckets))
    return buckets, first, np.maximum(first, np.minimum(offsets[1:] - 2, len(buckets)))


@dataclass(frozen=True)
class TextModel:
    """Log probability of every trigram bucket in every language."""

    languages: list[str]
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Each text's language probabilities with no other evidence; even for texts without trigrams."""
        buckets, first, last = _trigrams(texts)
        count = last - first
        score = np.empty((len(texts), len(self.languages)))
        for i, weights in enumerate(self.weights):
            total = np.concatenate(([0.0], np.cumsum(weights[buckets], dtype=np.float64)))
            score[:, i] = (total[last] - total[first]) * np.minimum(1, INDEPENDENT / np.maximum(count, 1))
        score = np.exp(score - score.max(axis=1, keepdims=True))
        return score / score.sum(axis=1, keepdims=True)


def language_code(label: Column) -> Column:
    """A label's language in lower case, without script or region: ``en`` for ``en-US``, ``zh`` for ``zh_Hans``."""
    return F.regexp_replace(F.lower(F.trim(label)), "^([a-z]{2,3})[-_].*$", "$1")


def fit_text_model(labelled: DataFrame, text: str = "text", lang: str = "lang", rows: int = TRAINING_ROWS) -> TextModel:
    """Count byte trigrams by language on a sample of about ``rows`` texts for each.

    Labels are codes of two or three letters in any case, with or without script
    and region; other rows are left out, and so are languages with under
    ``LEAST_TEXTS`` texts.  The sample is chosen by a hash of the text.
    """
    label = language_code(F.col(lang))
    known = labelled.select(label.alias("lang"), F.col(text).alias("text")).where(label.rlike("^[a-z]{2,3}$") & F.col(text).isNotNull())
    counts = known.groupBy("lang").count().where(F.col("count") >= LEAST_TEXTS).collect()
    if not counts:
        return TextModel(["und"], np.zeros((1, BUCKETS)))
    languages = sorted(r["lang"] for r in counts)
    parts = [(r["lang"], int(1_000_000 * min(1.0, rows / r["count"]))) for r in counts]
    parts = F.broadcast(labelled.sparkSession.createDataFrame(parts, "lang string, part int"))
    chosen = known.join(parts, "lang").where(F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1_000_000)) < F.col("part")).select("lang", "text")
    number = {name: i for i, name in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), BUCKETS), np.int64)
        for b in batches:
            buckets, first, last = _trigrams(b.column(1))
            for name, at, end in zip(b.column(0).to_pylist(), first, last, strict=True):
                total[number[name]] += np.bincount(buckets[at:end], minlength=BUCKETS)
        which, bucket = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(which.astype(np.int32)), pa.array(bucket.astype(np.int32)), pa.array(total[which, bucket])], ["lang", "bucket", "n"]
        )

    sums = chosen.mapInArrow(count, "lang int, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = np.ones((len(languages), BUCKETS))
    found = sums.toPandas()  # at most languages times buckets rows
    table[found["lang"], found["bucket"]] += found["n"]
    return TextModel(languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32))


def address_levels(host: Column) -> dict[str, Column]:
    """The host in lower case, its last two labels and its last label."""
    host = F.coalesce(F.lower(host), F.lit(""))
    return {"host": host, "domain": F.substring_index(host, ".", -2), "suffix": F.substring_index(host, ".", -1)}


def page_evidence(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Add ``text`` (the page without markup), ``declared`` (the root element's language) and ``host`` to web pages."""
    bare = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;", " ")
    return pages.withColumns(
        {
            "text": bare,
            "declared": F.regexp_extract(html, r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?([A-Za-z]{2,3})\b""", 1),
            "host": F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1),
        }
    )


def identify_languages(texts: DataFrame, model: TextModel, ids: list[str], work_dir: str | None = None) -> DataFrame:
    """The most probable language of every row of ``texts``.

    ``texts`` has ``text``, ``declared`` (a language code) and ``host``, each
    of which may be null or empty and then says nothing (rows without a host
    form one).  A row's own text never counts as evidence from its host.  One
    row per input row, with the columns ``ids``; ``lang`` and its
    ``probability``; ``text_lang``, the best language by text alone;
    ``declared``; and ``host``.  Ties go to the first code in the alphabet.
    """
    languages, n = model.languages, len(model.languages)
    shared = texts.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(T.ArrayType(T.FloatType()))
    def score(column: pa.Array) -> pa.Array:
        found = shared.value.probabilities(column).astype(np.float32)
        return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * n, pa.array(found.ravel()))

    rows = texts.select(
        F.struct(*(F.col(f"`{c}`") for c in ids)).alias("ids"),
        language_code(F.col("declared")).alias("declared"),
        *(c.alias(k) for k, c in address_levels(F.col("host")).items()),
        score("text").alias("p"),
    )
    folder = work_dir or run_folder(texts.sparkSession, "languages")
    rows = materialize(rows, f"{folder}/scores")

    def counts(*keys: str) -> DataFrame:
        """Expected number of texts in each language, for every value of the keys."""
        return rows.groupBy(*keys).agg(F.array(*(F.sum(F.col("p")[i].cast("double")) for i in range(n))).alias(f"n_{keys[0]}"))

    hosts = counts("host", "domain", "suffix").join(counts("domain"), "domain").join(counts("suffix"), "suffix")
    total = rows.agg(F.array(*(F.sum(F.col("p")[i].cast("double")) for i in range(n)))).first()[0]
    total = [t or 0.0 for t in total]  # null without rows
    hosts = materialize(hosts.select("host", *(f"n_{k}" for k in LEVELS)), f"{folder}/hosts")

    prior = F.array(*(F.lit(float(t)) for t in total))
    prior = F.zip_with(prior, "p", lambda all_, own: (all_ - own + 1) / (sum(total) - 1 + n))
    for level in reversed(LEVELS):
        size = F.aggregate(f"n_{level}", F.lit(0.0), lambda a, x: a + x)
        others = F.zip_with(f"n_{level}", "p", lambda all_, own: F.greatest(all_ - own, F.lit(0.0)))
        weight = F.greatest(size - 1, F.lit(0.0)) + SMOOTHING
        smoothed = F.zip_with(others, prior, lambda here, wider: here + SMOOTHING * wider)
        prior = F.zip_with(smoothed, F.array_repeat(weight, n), lambda count, all_: count / all_)
    names = F.array(*(F.lit(x) for x in languages))
    known = F.array_contains(names, F.col("declared"))
    trust = F.transform(
        names, lambda x: F.when(~F.coalesce(known, F.lit(False)), 1.0).when(x == F.col("declared"), DECLARED_TRUST).otherwise((1 - DECLARED_TRUST) / max(n - 1, 1))
    )
    joined = rows.join(hosts, "host").select("ids", "declared", "host", "p", prior.alias("prior"), trust.alias("trust"))
    posterior = F.transform(F.arrays_zip("p", "prior", "trust"), lambda x: x["p"] * x["prior"] * x["trust"])
    fused = joined.select("ids", "declared", "host", "p", posterior.alias("posterior"))
    best = lambda c: F.element_at(names, F.array_position(c, F.array_max(c)).cast("int"))
    return fused.select(
        "ids.*",
        best("posterior").alias("lang"),
        (F.array_max("posterior") / F.aggregate("posterior", F.lit(0.0), lambda a, x: a + x)).alias("probability"),
        best("p").alias("text_lang"),
        "declared",
        "host",
    )

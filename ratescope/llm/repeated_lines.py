"""Removal of lines that several documents share, such as notices, menus and signatures.

Lines are compared by a key that ignores case and the space around them.  Only
128-bit hashes of the keys are exchanged, each with its place; the texts move
once, to meet the places of the lines that they lose.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratescope.workspace import materialize, run_folder

SPACE = " \t\n\v\f\r"
#: At most so many keys can each hold more than this part of all lines, so a table of them is small.
FREQUENT = 10_000


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z, and nothing else, in lower case."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def line_key(line: Column) -> Column:
    """What must be equal in two lines: the text between outer white space, with A-Z in lower case."""
    return ascii_lower(F.btrim(line, F.lit(SPACE)))


def without_lines(text: Column, gone: Column) -> Column:
    """``text`` without the lines whose numbers (from 0) are in the sorted array ``gone``.

    Takes what lies between each two of them, so the work grows with the number of lines.
    """
    before = lambda i: F.coalesce(F.get(gone, i - 1), F.lit(-1))

    def kept(lines: Column) -> Column:
        end = lambda i: F.coalesce(F.get(gone, i), F.size(lines))
        stretch = lambda i: F.slice(lines, before(i) + 2, end(i) - before(i) - 1)
        return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(gone)), stretch)), "\n")

    return F.transform(F.array(F.split(text, "\n")), kept)[0]


def remove_repeated_lines(
    docs: DataFrame, documents: int = 2, chars: int = 10, doc_id: str = "doc_id", text: str = "text", work_dir: str | None = None
) -> DataFrame:
    """``docs`` without lines that occur in ``documents`` or more documents; the one with the smallest id keeps them.

    Lines whose key is shorter than ``chars`` characters always stay.  Keeps
    all columns, and adds ``n_lines`` (before dropping) and ``n_dropped``;
    columns of these names are replaced.  A text without line feeds, even an
    empty one, is one line; a null text stays null and counts as one line too.
    Rows with the same id are one document, as are rows without an id, which
    come after all others.  Hashes and places are written under ``work_dir``
    (a new folder of the session's checkpoint folder by default).
    """
    folder = work_dir or run_folder(docs.sparkSession, "repeated_lines")
    key, same = F.col("key"), ["a", "b"]
    lines = (
        docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_key"), F.posexplode(F.split(text, "\n")).alias("line", "content"))
        .select("id", "text_key", "line", line_key(F.col("content")).alias("key"))
        .where(F.char_length(key) >= chars)
        .select("id", "text_key", "line", F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))
    )
    lines = materialize(lines, f"{folder}/lines")
    shared = lines.select("id", *same).distinct().groupBy(*same).agg(F.count("*").alias("documents"), F.min("id").alias("first"))
    shared = materialize(shared.where(F.col("documents") >= documents), f"{folder}/shared")

    # A line that very many documents hold would go to one task of a join, so such lines are looked up in a small table.
    is_frequent = F.col("documents") > lines.count() / FREQUENT
    frequent = F.broadcast(shared.where(is_frequent))
    rest = lines.join(frequent, same, "left_anti").join(shared.where(~is_frequent), same)
    repeats = lines.join(frequent, same).unionByName(rest).where(~F.col("id").eqNullSafe(F.col("first")))
    gone = repeats.groupBy("id", "text_key").agg(F.sort_array(F.collect_set("line")).alias("gone"))

    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    rows = docs.select(row, F.col(doc_id).alias("own_id"), F.xxhash64(text).alias("own_key"), F.col(text).alias("body"))
    met = rows.join(gone, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_key") == F.col("text_key")), "left")
    body = F.when(F.col("gone").isNull(), F.col("body")).otherwise(without_lines(F.col("body"), F.col("gone")))
    rest_of_row = [body.alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns if c not in ("n_lines", "n_dropped")]
    n_lines = F.coalesce(F.size(F.split("body", "\n")), F.lit(1))
    n_lines = F.when(F.col("body").isNull(), 1).otherwise(n_lines)
    return met.select(*rest_of_row, n_lines.cast("long").alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"))

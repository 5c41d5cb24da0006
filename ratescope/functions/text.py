"""Text expressions: word tokens and word n-grams.

A word is a maximal run of Unicode letters, digits and underscore.  Words
are compared after lower-casing, so matching ignores case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One word: a maximal run of Unicode letters, digits or underscore.
WORD_PATTERN = r"[\p{L}\p{N}_]+"


def words(text: Column, lower: bool = True) -> Column:
    """Array of the words of ``text`` in order (lower-cased by default)."""
    found = F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0))
    # Split first: lower-casing can add a combining mark, which would end a word.
    return F.transform(found, F.lower) if lower else found


def ngrams(tokens: Column, n: int, leads: list[str] | None = None) -> Column:
    """Array of the runs of ``n`` consecutive words, each joined by one space.

    With ``leads``, only runs whose first word (lower-cased) is one of them
    are kept; a dictionary whose multi-word terms start with a few words
    then needs only a few runs per text.  ``n == 1`` returns the words.
    """
    if n == 1:
        return tokens

    if leads is not None:
        # Few words lead a run, so these are found before any run is put together.
        lead = F.transform(tokens, lambda w, i: F.when(F.lower(w).isin(sorted(set(leads))), i + 1))
        starts = F.filter(lead, lambda i: i <= F.size(tokens) - F.lit(n - 1))
        return F.transform(starts, lambda i: F.array_join(F.slice(tokens, i, F.lit(n)), " "))
    if n == 2:
        pairs = F.zip_with(
            tokens,
            F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0))),
            lambda a, b: F.when(b.isNotNull(), F.concat(a, F.lit(" "), b)),
        )
        return F.array_compact(pairs)
    count = F.size(tokens) - F.lit(n - 1)
    runs = F.transform(
        F.sequence(F.lit(1), F.greatest(count, F.lit(1))),
        lambda i: F.when(i <= count, F.array_join(F.slice(tokens, i, F.lit(n)), " ")),
    )
    return F.array_compact(runs)


def whitespace_tokens(text: Column) -> Column:
    """Array of the maximal runs of non-white-space characters (Unicode
    white space, so a no-break space separates tokens too)."""
    return F.regexp_extract_all(text, F.lit(r"(?U)\S+"), F.lit(0))

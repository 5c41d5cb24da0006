"""Rows that the tests of the text jobs share.  All texts are made up here."""

from __future__ import annotations

import random

WORDS = "amber basin cedar delta ember fjord glade haven inlet jetty karst ledge marsh north orbit plain quartz ridge shoal tundra".split()


def prose(seed: int, words: int) -> str:
    """Random words with a line break now and then."""
    rng = random.Random(seed)
    return "".join(f"{rng.choice(WORDS)}{rng.randint(0, 99)}{'\n' if rng.random() < 0.1 else ' '}" for _ in range(words)).strip()


#: Texts that jobs must get through: nothing, blanks, symbols, other scripts, one very long word, a long text.
ODD_TEXTS = [None, "", " \n\t ", "###", "one", "Größe  naïve\r\nΩmega 東京 🙂", "x" * 70_000, "a " * 3_000, prose(0, 20_000)]


def table(spark, texts: list[str | None], first_id: int = 0):
    """Documents with columns of odd names besides, one row repeated and one without an id."""
    rows = [(first_id + i, t, "en", f"host{i % 2}", None, i) for i, t in enumerate(texts)]
    if rows:
        rows += [rows[-1], (None, "no id here", None, None, "x", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, node string, shard long")

"""Credentials in document texts: where they are, and texts without them."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratescope.llm.automaton import Automaton


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters.

    Matches are found from left to right, as long as possible and without
    overlaps, before the short ones are dropped.  ``rest`` is what may follow
    ``pattern`` and belongs to the secret then; it must match nothing as well,
    since only ``pattern`` decides where secrets start.
    """

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    rest: str = ""


#: What stands between the runs of a key: line breaks, also escaped ones, indents, quotes and marks of quoted lines.
_GAP = r"""(?:\\+[nrt]|(?!-----)[\s"'`\\+,;.>|#*-])*+"""
_RUN = r"(?:[A-Za-z0-9+/]|\\/)"
#: Behind the first line of a private key: headers, long runs and whole lines of base64, a last short run that isn't a
#: word of a sentence, and the key's last line.  Other text between the first and the last line isn't part of a key.
_KEY_BODY = (
    rf"(?:(?:{_GAP}[A-Za-z][A-Za-z0-9-]*+: (?:(?!\\n|-----|{_RUN}{{20}})[^\r\n])*+)*+"
    rf"(?:{_GAP}{_RUN}{{20,}}+=*+|\r?\n[ \t]*+{_RUN}++=*+(?![^\r\n]))++"
    rf"(?:(?!\s*\n\s*\n){_GAP}(?![A-Z]?[a-z]*[ ,.;:!?]){_RUN}++=*+)?)?"
    rf"(?:{_GAP}(?:{_RUN}++=*+{_GAP})?-----END [A-Z ]*PRIVATE KEY-----)?"
)

#: The formats are those that the issuers document.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", rest=_KEY_BODY),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("repository", r"gh[oprsu]_[A-Za-z0-9]+", 40),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("payment", r"sk_live_[A-Za-z0-9]+", 24),
)
#: Those whose matches can span lines.
LONG_RULES = tuple(r for r in RULES if r.rest)


class Scanner:
    """All rules in one automaton."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = tuple(rules)
        self.automaton = Automaton([r.pattern for r in rules])
        self.patterns = [re.compile((r.pattern + r.rest).encode()) for r in rules]

    def find(self, text: str | None) -> list[tuple[str, int, int]]:
        """(kind, start, end) of every secret, in characters, by start and then in the rules' order."""
        data = (text or "").encode()
        spans = []
        over = [0] * len(self.rules)
        for at, bits in self.automaton.starts(data):
            for i, rule in enumerate(self.rules):
                if bits >> i & 1 and at >= over[i]:
                    match = self.patterns[i].match(data, at)
                    over[i] = match.end()
                    if len(match[rule.group]) >= rule.least:
                        spans.append((rule.kind, at, match.end()))
        if spans and len(data) > len(text):
            chars, done, place = 0, 0, {}
            for at in sorted({x for _, *ends in spans for x in ends}):
                chars += len(data[done:at].decode())
                done, place[at] = at, chars
            spans = [(kind, place[start], place[end]) for kind, start, end in spans]
        return spans


SPANS = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
)
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_secrets(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES, into: str = "secrets") -> DataFrame:
    """Add the array column ``into`` with every secret's kind, start and end.

    Positions count characters of the whole text, the end excluded; spans are
    in the order of their starts, those with one start in the order of the
    rules.  A null or empty text has none.  All rows and other columns stay as
    they are; a column named like ``into`` is replaced.
    """
    scanner = docs.sparkSession.sparkContext.broadcast(Scanner(rules))

    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        find = scanner.value.find
        return pa.array([[{"kind": k, "start": s, "end": e} for k, s, e in find(t.as_py())] for t in texts], _SPANS)

    return docs.withColumn(into, scan(text))


def mask_secrets(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES, mask: str = "[secret]") -> DataFrame:
    """All documents with all their columns, and ``mask`` in place of every secret in ``text``."""
    scanner = docs.sparkSession.sparkContext.broadcast(Scanner(rules))

    @F.arrow_udf(T.StringType())
    def masked(texts: pa.Array) -> pa.Array:
        out = []
        for t in texts.to_pylist():
            parts, at = [], 0
            for _, start, end in scanner.value.find(t):
                if start >= at:
                    parts += [t[at:start], mask]
                at = max(at, end)
            out.append("".join([*parts, t[at:]]) if parts else t)
        return pa.array(out, pa.string())

    return docs.select(*(masked(text).alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns))

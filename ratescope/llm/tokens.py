"""Token ids of whole texts from a public tokenizer file, with a word cache.

Tokenizers whose rules drop white space never join characters across a space,
so a text's ids are the ids of its space-separated parts in a row.  Most parts
recur, and their ids come from a cache of bounded size.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable

#: Words of these letters are one pre-token and stay as they are under NFC and lower-casing.
_LETTERS = re.compile("[a-zà-öø-ÿ]+").fullmatch
#: Parts of these characters split into runs of letters, single digits and runs of signs.
_PLAIN = re.compile(r"[!-&(-;=-~à-öø-ÿ]+").fullmatch
_RUNS = re.compile(r"[a-zà-öø-ÿ]+|[0-9]|[^0-9a-zà-öø-ÿ]+").findall
#: The split rule for which this holds: contractions, letters, digits, other signs.
_KNOWN_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class WordIds(dict):
    """From a part of a text without spaces to its ids as 32-bit integers in the machine's (little-endian) order."""

    def __init__(self, path: str, most: int = 100_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.most = most
        self.by_letter = self._by_letter()
        self[""] = b""

    def _by_letter(self) -> dict[int, str] | None:
        """How the model spells accented letters, if it may be asked for single words directly."""
        # Only these two parts are read: the whole file as Python objects takes far more room than the tokenizer.
        normalizer, splitter = (json.loads(p.__getstate__()) if p else {} for p in (self.tokenizer.normalizer, self.tokenizer.pre_tokenizer))
        steps = [s["type"] for s in normalizer.get("normalizers", [])]
        splits = splitter.get("pretokenizers", [])
        if steps != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in splits] != ["Split", "ByteLevel"]:
            raise ValueError("This tokenizer may join characters across spaces; texts can't be encoded part by part.")
        if splits[0]["pattern"].get("Regex") != _KNOWN_SPLIT:
            return None
        from tokenizers.pre_tokenizers import ByteLevel

        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        return {c: spell(chr(c))[0][0] for c in range(0xE0, 0x100)}

    def __missing__(self, part: str) -> bytes:
        plain = part.lower()
        if self.by_letter is not None:
            if _LETTERS(plain):
                if not plain.isascii():
                    plain = plain.translate(self.by_letter)
                return self._keep(part, array("I", [t.id for t in self.model.tokenize(plain)]).tobytes())
            if _PLAIN(plain) and len(runs := _RUNS(plain)) > 1:
                return self._keep(part, b"".join([self[r] for r in runs]))
        return self._keep(part, array("I", self.tokenizer.encode(part, add_special_tokens=False).ids).tobytes())

    def _keep(self, part: str, ids: bytes) -> bytes:
        if len(self) >= self.most:
            self.clear()
            self[""] = b""
        if len(part) <= 64:
            self[part] = ids
        return ids


_loaded: dict[str, WordIds] = {}


def encoder(path: str) -> Callable[[str | None], bytes]:
    """A function from a text to its ids as bytes; a null text has none.

    The tokenizer is loaded once per Python worker.
    """
    if path not in _loaded:
        _loaded[path] = WordIds(path)
    ids_of = _loaded[path].__getitem__

    def encode(text: str | None) -> bytes:
        return b"".join(map(ids_of, text.replace("\n", " ").split(" "))) if text else b""

    return encode

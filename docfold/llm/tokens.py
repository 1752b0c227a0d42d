"""Token ids of whole texts from a tokenizer file, one white-space word at a time.

No token of a tokenizer that drops white space spans two words, so a text's ids
are its words' ids in a row, and a word that was met before costs one lookup.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
from tokenizers import Tokenizer

# Distinct words whose ids a worker process remembers; the memory starts anew beyond.
REMEMBERED = 600_000

# How the tokenizer splits lower-cased printable ASCII, with the letters and
# digits of that range only.
_ASCII_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")


class WordIds:
    """Ids of texts as little-endian unsigned 32-bit integers in a row."""

    def __init__(self, path: str) -> None:
        self._all = Tokenizer.from_file(path)
        self._model = self._all.model
        self._known: dict[str, bytes] = {"": b""}

    def _word(self, word: str) -> bytes:
        if "<|" in word:  # may hold the name of a special token
            ids = self._all.encode(word, add_special_tokens=False).ids
        else:
            if word.isascii() and word.isprintable():
                pieces = _ASCII_PIECES.findall(word.lower())
            else:
                plain = self._all.normalizer.normalize_str(word)
                pieces = [p for p, _ in self._all.pre_tokenizer.pre_tokenize_str(plain)]
            ids = [t.id for p in pieces for t in self._model.tokenize(p)]
        return np.array(ids, "<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        known, found = self._known, text.replace("\n", " ").split(" ")
        ids = list(map(known.get, found))
        if None in ids:
            for k, got in enumerate(ids):
                if got is None:
                    ids[k] = known.get(found[k]) or known.setdefault(found[k],
                                                                     self._word(found[k]))
            if len(known) > REMEMBERED:
                self._known = {"": b""}
        return b"".join(ids)


@cache
def word_ids(path: str) -> WordIds:
    """The encoder for a tokenizer file, loaded once in every worker process."""
    return WordIds(path)

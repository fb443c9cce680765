"""Words of a text: everything between ASCII white space, as bytes.

Long texts are taken in pieces, so that their words are never all objects at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import xxhash

_SPACE = re.compile(rb"[ \t-\r]")
_PIECE_BYTES = 1 << 20


def word_pieces(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text in order, some at a time; a null text has none."""
    data = (text or "").encode("utf-8", "surrogatepass")
    start = 0
    while start < len(data):
        space = _SPACE.search(data, start + _PIECE_BYTES)
        end = space.start() if space else len(data)
        yield data[start:end].split()
        start = end


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of every word."""
    parts = [np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)) for words in word_pieces(text)]
    return parts[0] if len(parts) == 1 else np.concatenate([np.zeros(0, np.uint64), *parts])


def kept_text(text: str | None, keep: np.ndarray | None = None) -> str:
    """The words for which ``keep`` is true, or all, joined by single spaces."""
    parts, at = [], 0
    for words in word_pieces(text):
        if keep is not None:
            at, chosen = at + len(words), keep[at : at + len(words)].tolist()
            words = list(compress(words, chosen))
        if words:
            parts.append(b" ".join(words))
    return b" ".join(parts).decode("utf-8", "surrogatepass")

"""What the text operators share: native expressions, and word hashes for those that run in Python."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
WORDS = r"[^\x20\x09-\x0D]+"


def whole(column: Column | str) -> Column:
    """The text, or the empty text for null."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(group))



_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_VALUES = np.random.default_rng(1).integers(1, 1 << 64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_CUT = re.compile(rb"[\x20\x09-\x0D]")


def word_hashes(texts: list[bytes], piece: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts in a row, and the number of words up to each text's end.

    A word's hash is a polynomial over its bytes, taken from running sums. Pieces of about
    `piece` bytes, cut at white space, keep the memory for these sums small.
    """
    data = b" ".join(texts) + b" "
    hashes, starts, at = [], [], 0
    while at < len(data):
        cut = _CUT.search(data, at + piece)
        end = cut.end() if cut else len(data)
        part = np.frombuffer(data, dtype=np.uint8, count=end - at, offset=at)
        space = np.concatenate(([True], _SPACE[part]))
        edges = np.flatnonzero(space[1:] != space[:-1])
        first, after = edges[::2], edges[1::2]
        power = np.full(len(part), _BASE, dtype=np.uint64).cumprod()
        total = np.concatenate((np.zeros(1, dtype=np.uint64), (_VALUES[part] * power).cumsum()))
        inverse = np.full(len(part), pow(_BASE, -1, 1 << 64), dtype=np.uint64).cumprod()
        h = (total[after] - total[first]) * inverse[first]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(_BASE)
        hashes.append(h ^ (h >> np.uint64(29)))
        starts.append(first + at)
        at = end
    ends = np.cumsum([len(t) + 1 for t in texts])
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), ends)


def portions(texts: Iterable[str | None], most: int = 500_000) -> Iterator[slice]:
    """Slices of a list of texts, each ending once it holds `most` characters."""
    start = total = n = 0
    for n, t in enumerate(texts, 1):
        total += len(t or "") + 1
        if total >= most:
            yield slice(start, n)
            start, total = n, 0
    if start < n:
        yield slice(start, n)

"""Sets of word shingles as hashes, for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from starmart.llm.texts import slices, text_bytes

# An odd base has an inverse modulo 2**64, so that a word's hash is a difference of two prefix sums.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_LOWERED = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64)


def mix(values: np.ndarray, factor: int) -> np.ndarray:
    """A permutation of 64-bit numbers that spreads every bit, one for each odd factor."""
    out = values ^ (values >> np.uint64(32))
    out *= np.uint64(factor)
    return out ^ (out >> np.uint64(29))


def shingle_sets(texts: pa.Array, n_words: int) -> Iterator[list[np.ndarray]]:
    """For each slice of the texts, every text's sorted distinct 64-bit shingle hashes.

    Words end at ASCII white space and only A-Z are lower-cased. A text with fewer
    words than a shingle is one shingle; one without words (NULL too) has none.
    """
    for part in slices(texts):
        data, bounds = text_bytes(part)
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~_SPACE[data]
        opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        # A word never reaches into the next text.
        edges = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
        opens[edges], closes[edges - 1] = inside[1:-1][edges], inside[1:-1][edges - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        up, down = (np.full(len(data) + 1, x, np.uint64) for x in (_BASE, _INVERSE))
        up[0] = down[0] = 1
        np.cumprod(up, out=up), np.cumprod(down, out=down)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_LOWERED[data] + np.uint64(1)) * up[:-1], out=sums[1:])
        words = mix((sums[ends] - sums[starts]) * down[starts], 0xD6E8FEB86659FD93)
        yield _shingled(words, np.searchsorted(starts, bounds), n_words)


def _shingled(words: np.ndarray, bounds: np.ndarray, n_words: int) -> list[np.ndarray]:
    """Distinct shingles of the texts whose words are ``words[bounds[i]:bounds[i + 1]]``."""
    factors = [np.uint64(pow(_BASE, i + 1, 1 << 64)) for i in range(n_words)]
    whole = np.zeros(max(0, len(words) - n_words + 1), np.uint64)
    for i, factor in enumerate(factors):
        whole += words[i : i + len(whole)] * factor
    whole = mix(whole, 0xFF51AFD7ED558CCD)
    found = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= n_words:
            found.append(np.unique(whole[a : b - n_words + 1]))
        else:
            short = np.array([sum(int(w) * int(f) for w, f in zip(words[a:b], factors)) % (1 << 64)][: b - a], np.uint64)
            found.append(mix(short, 0xFF51AFD7ED558CCD))
    return found

"""Hashes of words and of runs of words, for many texts at once.

A word is a run of ASCII letters and digits and of characters beyond ASCII, in lower case. Hashes are the same in every
process and on every machine.
"""

from __future__ import annotations

import numpy as np

U64 = np.uint64
BASE, INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values: every input bit changes about half of the output bits. One to one."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=U64) * U64(BASE))
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to at least ``n - 1``, modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 16), base, U64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """One hash a word, and for each text the position of its first word; one more position ends the last text."""
    data = [(text or "").lower().encode("utf-8", "surrogatepass") for text in texts]
    ends = np.cumsum([len(x) + 1 for x in data], dtype=np.int64)
    raw = np.frombuffer(b"\n".join([*data, b""]), np.uint8)
    inside = _IN_WORD[raw]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, stops = edges[::2], edges[1::2]
    # A word's hash is a polynomial in its bytes, taken from running sums over all texts.
    sums = np.zeros(len(raw) + 1, U64)
    np.cumsum(BYTE_VALUES[raw] * powers(BASE, len(raw))[: len(raw)], out=sums[1:])
    hashes = mix((sums[stops] - sums[starts]) * powers(INVERSE, len(raw))[starts])
    return hashes, np.concatenate([[0], np.searchsorted(starts, ends)]) if len(texts) else np.zeros(1, np.int64)


def run_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """The hash of each run of ``k`` words, by the position of its first word. Runs may cross texts."""
    if len(words) < k:
        return np.empty(0, U64)
    n = len(words) - k + 1
    total = words[:n].copy()
    for i in range(1, k):
        total = total * U64(BASE) + words[i : i + n]
    return mix(total)


def shingles(words: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """All runs of ``k`` words within the texts, and the text of each. A text of fewer words is one run of its own."""
    sizes = np.diff(bounds)
    text_of = np.repeat(np.arange(len(sizes)), np.maximum(sizes - k + 1, 0))
    runs = run_hashes(words, k)
    starts_in_text = np.ones(len(runs), bool)
    for end in range(1, k):
        crossing = bounds[1:-1] - end
        starts_in_text[crossing[(crossing >= 0) & (crossing < len(runs))]] = False
    short = np.flatnonzero((sizes > 0) & (sizes < k))
    if not len(short):
        return runs[starts_in_text], text_of
    whole = np.array([run_hashes(words[bounds[i] : bounds[i + 1]], int(sizes[i]))[0] for i in short], U64)
    return np.concatenate([runs[starts_in_text], whole]), np.concatenate([text_of, short])

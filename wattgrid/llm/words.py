"""Words of a text and their 64-bit hashes, computed over the UTF-8 bytes with NumPy.

Word characters are chosen byte by byte, which suits any class that holds all or none of
the non-ASCII characters. A word's hash is a polynomial over table values of its bytes, so
hashes of every word come from one running sum, and A-Z can be folded within the table.
Long texts are worked through in blocks cut between words, which bounds the memory.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1

#: True for bytes of words that end at white space (space, tab, line feed to carriage return).
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: True for digits, ASCII letters and every non-ASCII character.
LETTER_OR_DIGIT = np.zeros(256, dtype=bool)
LETTER_OR_DIGIT[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the SplitMix64 finaliser)."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
FOLDED = EXACT.copy()
FOLDED[0x41:0x5B] = EXACT[0x61:0x7B]

_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, 1 << 14), base & _MASK, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers


class Words(NamedTuple):
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def running_sums(raw: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Sums over the bytes before each place, from which ``hash_spans`` gets any span's hash."""
    power, _ = _power_tables(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(table[raw] * power[:len(raw)], out=sums[1:])
    return sums


def hash_spans(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of every span ``start:end``; equal bytes give equal hashes wherever they stand."""
    _, inverse = _power_tables(len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray) -> np.ndarray:
    return hash_spans(running_sums(raw, table), starts, ends)


def find_words(text: bytes | None, word_bytes: np.ndarray = NOT_SPACE, table: np.ndarray = FOLDED) -> Words:
    """Every word of ``text`` in order, with its byte span; no text has no words."""
    text = text or b""
    parts, at = [], 0
    while at < len(text):
        raw = np.frombuffer(text, dtype=np.uint8, count=min(BLOCK_BYTES, len(text) - at), offset=at)
        inside = word_bytes[raw]
        if at + len(raw) < len(text):
            gaps = np.flatnonzero(~inside)
            if not len(gaps):  # one word is longer than a block
                raw = np.frombuffer(text, dtype=np.uint8, offset=at)
                inside = word_bytes[raw]
                gaps = np.flatnonzero(~inside)[:1]
            if len(gaps):
                raw, inside = raw[:gaps[-1] + 1], inside[:gaps[-1] + 1]
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        parts.append(Words(span_hashes(raw, starts, ends, table), starts + at, ends + at))
        at += len(raw)
    if len(parts) == 1:
        return parts[0]
    if not parts:
        return Words(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
    return Words(*map(np.concatenate, zip(*parts, strict=True)))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; a shorter, non-empty text is one run of all its words."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    total = np.zeros(len(hashes) - size + 1, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k:len(hashes) - size + 1 + k]
    return mix(total)

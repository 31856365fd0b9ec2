"""Vectorised word hashing of whole texts: 64-bit word and shingle hashes from raw UTF-8 bytes."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; longer texts are cut at white space, so memory does not follow the text.
PIECE = 1 << 20
SPACES = (0x20, *range(0x09, 0x0E))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
#: Kind of each byte; a word is a run of one kind, 0 stands between words.
WORDS = np.ones(256, np.uint8)
WORDS[list(SPACES)] = 0
WORDS_AND_SYMBOLS = WORDS.copy()
WORDS_AND_SYMBOLS[[b for b in range(128) if WORDS[b] and not chr(b).isalnum()]] = 2
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPACE_RUN = re.compile(rb"[\x20\x09-\x0D]")


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, 4096), _powers(_INVERSE, 4096)


def _grown(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _UP, _DOWN
    if n > len(_UP):
        size = 1 << int(n - 1).bit_length()
        _UP, _DOWN = _powers(_BASE, size), _powers(_INVERSE, size)
    return _UP, _DOWN


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pieces(text: bytes) -> Iterator[bytes]:
    """The text in parts of about PIECE bytes, cut only at white space."""
    start = 0
    while len(text) - start > PIECE:
        cut = _SPACE_RUN.search(text, start + PIECE)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def word_hashes(text: bytes, kinds: np.ndarray = WORDS) -> np.ndarray:
    """One 64-bit hash per word, A-Z lower-cased, in text order. By default a word is a
    run without white space; ``WORDS_AND_SYMBOLS`` also parts words from punctuation."""
    return np.concatenate([_piece_hashes(p, kinds) for p in pieces(text)])


def _piece_hashes(text: bytes, kinds: np.ndarray) -> np.ndarray:
    raw = np.frombuffer(text, np.uint8)
    if not len(raw):
        return np.zeros(0, np.uint64)
    kind = np.concatenate(([0], kinds[raw], [0]))
    edges = np.flatnonzero(kind[1:] != kind[:-1])
    begins = kind[edges + 1] > 0
    starts, ends = edges[begins], edges[np.flatnonzero(begins) + 1]
    up, down = _grown(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((LOWER[raw].astype(np.uint64) + np.uint64(1)) * up[: len(raw)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of every run of ``width`` words; fewer words count as one run."""
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * _BASE + words[k : k + n]
    return np.unique(mixed(total))


def text_bytes(text: pa.Scalar) -> bytes:
    """UTF-8 bytes of an Arrow string; none for null."""
    raw = text.as_buffer()
    return raw.to_pybytes() if raw else b""


def word_numbers(texts: pa.Array) -> list[int]:
    """Number of words of each text."""
    return [sum(_words_in(p) for p in pieces(text_bytes(t))) for t in texts]


def _words_in(text: bytes) -> int:
    inside = WORDS[np.frombuffer(text, np.uint8)] > 0
    return int(inside[:1].sum() + (inside[1:] & ~inside[:-1]).sum())

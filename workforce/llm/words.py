"""Word hashes of whole Arrow text columns, computed with NumPy inside a task.

Texts are compared by the 64-bit hashes of their words, so that a task handles
millions of words a second and never builds a Python string for one.
"""

import ctypes
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MIX = np.uint64(0xBF58476D1CE4E5B9)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
# Words are hashed in pieces of so many bytes, which fit a processor's cache. In a longer word powers repeat.
_PIECE = 1 << 16
_BYTES_AT_ONCE = 1 << 22


class Alphabet(NamedTuple):
    """Which bytes belong to words, and a random code for each (0 for the others)."""

    inside: np.ndarray
    codes: np.ndarray


def _alphabet(separators: bytes, cased: bool = False) -> Alphabet:
    """ASCII letters count in lower case unless ``cased``; every byte outside ``separators`` is part of a word."""
    codes = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if not cased:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    codes[~inside] = 0
    return Alphabet(inside, codes)


WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
SPACED = _alphabet(WHITE_SPACE)
# Words as they are written, with their case and punctuation.
WRITTEN = _alphabet(WHITE_SPACE, cased=True)
# Punctuation is dropped as well: a word is a run of letters, digits and non-ASCII characters.
LETTERS = _alphabet(bytes(b for b in range(128) if not chr(b).isalnum()))

_BASE = 0x5851F42D4C957F2D
_POWERS = np.full(_PIECE, _BASE, np.uint64).cumprod(dtype=np.uint64)
# These undo the powers that come from where a word begins in its piece.
_INVERSES = np.append(np.uint64(1), np.full(_PIECE - 1, pow(_BASE, -1, 2**64), np.uint64).cumprod(dtype=np.uint64))


def small_batches(batches: Iterable[pa.RecordBatch], column: int = 0, most: int = _BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most so many bytes of text, or a single longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy().astype(np.int64)
        ends, low = sizes.cumsum(), 0
        while low < len(sizes):
            high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + most, "right")))
            yield batch.slice(low, high - low)
            low = high
    _give_back_memory()


def _give_back_memory() -> None:
    """Return what a finished task has freed to the system, as its worker lives on beside those of later stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def spaced_scripts(texts: pa.Array) -> pa.Array:
    """Put spaces around each character of scripts that write none between words, so that it counts as a word."""
    return pc.replace_substring_regex(texts, _UNSPACED, r" \1 ") if pc.any(pc.match_substring_regex(texts, _UNSPACED)).as_py() else texts


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIER
    return values ^ (values >> np.uint64(31))


def word_hashes(texts: pa.Array, alphabet: Alphabet = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, in order, and where each text's words begin.

    The words of text ``i`` are ``hashes[first[i]:first[i + 1]]``. A null text has none.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = np.frombuffer(data.tobytes().translate(alphabet.inside.tobytes()), bool)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    ends = np.append(starts, len(data))
    hashes = np.empty(len(starts), np.uint64)
    low = 0
    while low < len(starts):
        high = max(low + 1, int(np.searchsorted(ends, ends[low] + _PIECE, "right")) - 1)
        piece, begin = data[ends[low] : ends[high]], starts[low:high] - starts[low]
        powers = _POWERS[: len(piece)] if len(piece) <= _PIECE else np.resize(_POWERS, len(piece))
        hashes[low:high] = np.add.reduceat(alphabet.codes[piece] * powers, begin) * _INVERSES[begin]
        low = high
    return mix(hashes), np.searchsorted(starts, offsets)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct hashes of runs of ``size`` words; fewer words count as one run."""
    if not len(words):
        return words
    count = max(1, len(words) - size + 1)
    runs = np.full(count, min(size, len(words)), np.uint64)
    for k in range(min(size, len(words))):
        runs = runs * _MULTIPLIER + words[k : k + count]
    runs = np.sort(mix(runs))
    return runs[np.append(True, runs[1:] != runs[:-1])]

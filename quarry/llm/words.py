"""Words and word shingles of many texts as 64-bit hashes, computed with numpy.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09-0x0D,
so the UTF-8 buffer of an Arrow column can be cut without decoding it. All
arithmetic is modulo 2**64. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KEPT = np.ones(256, dtype=bool)
_KEPT[[0x20, *range(0x09, 0x0E)]] = False
_LETTERS_ONLY = _KEPT.copy()
_LETTERS_ONLY[[b for b in range(128) if not chr(b).isalnum()]] = False
_BYTE_VALUE = np.random.default_rng(20240611).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_CASED_VALUE = np.random.default_rng(20240612).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15
_STEP_BACK = pow(_STEP, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _powers_to(n: int, step: int = _STEP) -> np.ndarray:
    """step**0, step**1, ... for at least ``n`` terms."""
    if len(_powers.get(step, ())) < n:
        _powers[step] = np.cumprod(np.append(np.uint64(1), np.full(n + n // 4, step, np.uint64)), dtype=np.uint64)
    return _powers[step]


def mixed(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread every input bit over the whole word; one-to-one for each seed."""
    h = h + np.uint64((seed * 0xD6E8FEB86659FD93 + 0x2545F4914F6CDD1D) % 2**64)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array, and where each text starts (and the last ends)."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0]: at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about ``limit`` bytes of text (one row at least), so
    that working arrays stay small."""
    sizes = np.diff(text_bytes(batch.column(text))[1])
    piece = np.cumsum(sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def word_hashes(texts: pa.Array, punctuation: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words with A-Z lower-cased, the position of each text's first
    word, and each word's first and last+1 byte. Without ``punctuation``, ASCII
    characters other than letters and digits separate words too."""
    raw, at = text_bytes(texts)
    n = len(raw)
    kept = (_KEPT if punctuation else _LETTERS_ONLY)[raw]
    edge = np.ones(n + 1, dtype=bool)
    np.not_equal(kept[1:], kept[:-1], out=edge[1:n])
    edge[at] = True
    first = np.flatnonzero(edge[:n] & kept)
    end = np.flatnonzero(edge[1:] & kept) + 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[raw] * _powers_to(n)[:n], out=total[1:])
    h = (total[end] - total[first]) * _powers_to(n + 1, _STEP_BACK)[first]
    return mixed(h), np.searchsorted(first, at), first, end


def shingle_hashes(words: np.ndarray, at: np.ndarray, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words, text by text; a text with fewer words
    gives one hash of its whole sequence, a text without words none."""
    count = np.diff(at)
    shingles = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    out_at = np.concatenate([[0], np.cumsum(shingles)])
    first = np.arange(out_at[-1]) - np.repeat(out_at[:-1] - at[:-1], shingles)
    powers = _powers_to(n + 1)
    padded = np.concatenate([words, np.zeros(n, np.uint64)])
    h = padded[first]
    for k in range(1, n):
        h = h + padded[first + k] * powers[k]
    for d in np.flatnonzero((count > 0) & (count < n)):
        own = words[at[d]: at[d + 1]]
        h[out_at[d]] = (own * powers[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    return mixed(h, 1), out_at


def span_hashes(texts: pa.Array, seed: int = 0):
    """A function (first, end) -> hashes of byte ranges of the joined texts, case kept."""
    raw, _ = text_bytes(texts)
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_CASED_VALUE[raw] * _powers_to(len(raw) + 1)[: len(raw)], out=total[1:])
    back = _powers_to(len(raw) + 1, _STEP_BACK)
    return lambda first, end: mixed((total[end] - total[first]) * back[first], seed)

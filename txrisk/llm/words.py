"""Vectorised word hashing for Arrow columns of text.

A word is a run of bytes other than the six ASCII white-space characters (space, tab
to carriage return), so UTF-8 text is split without decoding it. All texts of a slice
are hashed together with NumPy: a 64-bit polynomial hash per word, and rolling hashes
of runs of words on top of it. Hashes are equal for equal words on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_BASE, _BASE_INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
_RUN_BASE = 0xD6E8FEB86659FD93

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODES = np.random.RandomState(7).randint(1, 1 << 62, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``size`` (kept and grown on demand)."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits can be used (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


@dataclass
class Words:
    """The words of several texts: ``first[i]:first[i + 1]`` are those of text ``i``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``length`` words, and where each text's runs begin.

        Runs never cross texts; a text with fewer words has none.
        """
        n = len(self.hashes) - length + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.zeros(len(self.first), np.int64)
        out = np.zeros(n, np.uint64)
        covered, step, block = 0, 1, self.hashes
        while covered < length:  # binary decomposition: log2(length) passes
            if length & step:
                out = out + block[covered:covered + n] * np.uint64(pow(_RUN_BASE, covered, 1 << 64))
                covered += step
            if covered < length:
                block = block[:-step] + block[step:] * np.uint64(pow(_RUN_BASE, step, 1 << 64))
                step *= 2
        counts = np.diff(self.first)
        per_text = np.maximum(counts - length + 1, 0)
        first = np.concatenate([[0], np.cumsum(per_text)])
        own = np.repeat(self.first[:-1] - first[:-1], per_text) + np.arange(first[-1])
        return mix(out[own]), first


def hash_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split and hash the words of ``texts`` (null: no words); ``lower`` folds A-Z."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)  # a text begins or ends here
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.append(False, inside[:-1])[:len(data)]))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.append(inside[1:], False)[:len(data)])) + 1
    codes = (_LOWER_CODES if lower else _BYTE_CODES)[data]
    sums = np.concatenate([np.zeros(1, np.uint64),
                           np.cumsum(codes * _power_table(_BASE, len(data))[:len(data)], dtype=np.uint64)])
    hashes = mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(data) + 1)[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data, offsets)


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into consecutive slices of about ``limit`` text bytes (one row at least)."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, at = np.cumsum(lengths, dtype=np.int64), 0
    while at < len(lengths):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(at, to - at)
        at = to

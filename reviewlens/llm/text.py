"""Array views of text columns shared by the corpus operators.

A batch of documents is handled as one array of UTF-8 bytes plus offsets, so that
splitting, hashing and counting are array operations and no Python string is made
per word. Hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Words are runs of other bytes than space, tab, line feed, VT, FF and CR.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Puts A-Z in lower case and leaves other bytes.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Text bytes that one array step handles at once; a longer document is one step.
BLOCK_BYTES = 1 << 20

#: Span hashes are polynomials in this base modulo a prime. A power of two as the modulus
#: would be faster, but regular patterns of two symbols collide under it in every base.
_PRIME = np.uint64(2**61 - 1)
_BASE = 0x1A5C6D21F04B9E37
_LOW_30, _LOW_31 = np.uint64(2**30 - 1), np.uint64(2**31 - 1)
_30, _31, _61 = np.uint64(30), np.uint64(31), np.uint64(61)
#: Items hashed at once, few enough for the processor's cache.
_STEP = 1 << 15
_powers: dict[bool, np.ndarray] = {}


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and each row's offsets in them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def cuts(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Row ranges of about BLOCK_BYTES of text each, never an empty one."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        end = int(np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, "right")) - 1
        end = min(max(end, start + 1), rows)
        yield start, end
        start = end


def blocks(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about BLOCK_BYTES of text, never an empty one."""
    for batch in batches:
        for start, end in cuts(utf8(batch.column(text))[1]):
            yield batch.slice(start, end - start)


def per_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (one per byte or item) over each row's offsets."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of each run of true items; runs stop at row borders."""
    if not len(inside):
        return (np.empty(0, np.int64),) * 3
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    borders = offsets[(offsets > 0) & (offsets < len(inside))]
    begins[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(offsets, starts, "right") - 1


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of each word."""
    return spans(~SPACE[data], offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finisher)."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _reduced(x: np.ndarray) -> np.ndarray:
    """64-bit values modulo the prime."""
    x = (x & _PRIME) + (x >> _61)
    return np.minimum(x, x - _PRIME)  # below zero wraps round to a large value


def _join_halves(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """``low`` + 2**31 * ``high`` modulo the prime, for any 64-bit values."""
    return _reduced(_reduced(low) + ((high & _LOW_30) << _31) + (high >> _30))


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products modulo the prime of values below it."""
    a_high, a_low, b_high, b_low = a >> _31, a & _LOW_31, b >> _31, b & _LOW_31
    middle = a_low * b_high + a_high * b_low
    outer = a_low * b_low + (a_high * b_high << np.uint64(1))
    return _reduced(outer + (middle >> _30) + ((middle & _LOW_30) << _31))


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first n powers of the hash base, or of its inverse, modulo the prime."""
    if len(_powers.get(inverse, ())) < n:
        size, prime = max(n, BLOCK_BYTES * 2), int(_PRIME)
        base, known = pow(_BASE, -1 if inverse else 1, prime), np.ones(1, np.uint64)
        while len(known) < size:
            step = np.uint64(pow(base, len(known), prime))
            known = np.concatenate([known, _times(known[: size - len(known)], step)])
        _powers[inverse] = known
    return _powers[inverse][:n]


def prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Running polynomial sums of bytes or 64-bit codes, for ``span_hashes``."""
    power, sums = powers(len(codes)), np.zeros(len(codes) + 1, np.uint64)
    for start in range(0, len(codes), _STEP):
        some, weight = codes[start : start + _STEP], power[start : start + _STEP]
        if codes.dtype == np.uint8:
            some = some + np.uint64(1)
            low, high = some * (weight & _LOW_31), some * (weight >> _31)
        else:  # the highest bits, which fit below the prime
            terms = _times(some >> np.uint64(4), weight)
            low, high = terms & _LOW_31, terms >> _31
        low[0] += sums[start]
        sums[start + 1 : start + 1 + len(some)] = _join_halves(np.cumsum(low), np.cumsum(high))
    return sums


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of items starts..ends-1 of the array behind ``prefix``, wherever they lie."""
    between = _reduced(prefix[ends] + (_PRIME - prefix[starts]))
    return mix(_times(between, powers(len(prefix), inverse=True)[starts]))


def run_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` codes, a small fixed number."""
    hashes = np.empty(max(len(codes) - length + 1, 0), np.uint64)
    for start in range(0, len(hashes), _STEP):
        part = codes[start : start + _STEP + length - 1].astype(np.uint64)
        n, total, done, size = len(part) - length + 1, np.uint64(0), 0, 1
        while size <= length:  # part has the runs of ``size`` codes, a power of two
            shift = np.uint64(pow(_BASE, size, 2**64))
            if length & size:
                total = total * shift + part[done : done + n]
                done += size
            part = part[:-size] * shift + part[size:]
            size *= 2
        hashes[start : start + n] = mix(total)
    return hashes


def ragged_take(values: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The items of the given rows of a ragged array, one row after the other."""
    lengths = offsets[rows + 1] - offsets[rows]
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(offsets[rows] - ends + lengths, lengths)]

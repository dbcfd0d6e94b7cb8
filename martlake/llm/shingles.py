"""Words and hashed word shingles of whole texts, in numpy inside Spark tasks.

A word is a run of bytes between ASCII white space, with A-Z lower-cased. A
shingle is ``width`` consecutive words; a text with fewer words has one
shingle, its whole word sequence, and a text without words has none.

A shingle's 64-bit hash is a polynomial in its bytes (each byte first replaced
by a random 64-bit number), so one running sum over a text yields the hashes of
all its shingles at once.
"""

from __future__ import annotations

import hashlib

import numpy as np

WIDTH = 5
LONG_WORD = 100  # bytes; longer words are hashed to a fixed length first
_SLAB = 8192  # words hashed at a time, so tables and temporaries stay small
_SPACE = 32

_RADIX = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_TABLE_LENGTH = (_SLAB + WIDTH) * (LONG_WORD + 1)
_POWERS = np.cumprod(np.full(_TABLE_LENGTH, _RADIX, dtype=np.uint64))
_INVERSE_POWERS = np.cumprod(np.full(_TABLE_LENGTH, pow(_RADIX, -1, 2**64), dtype=np.uint64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def words(text: bytes | None, lower: bool = True) -> list[bytes]:
    """The words of a UTF-8 text, A-Z lower-cased unless told otherwise, long ones replaced by their digest."""
    found = (text.lower() if lower else text).split() if text else []
    if found and max(map(len, found)) > LONG_WORD:
        found = [w if len(w) <= LONG_WORD else hashlib.blake2b(w).hexdigest()[:64].encode() for w in found]
    return found


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums over bytes; up to 800,000 of them at a time."""
    sums = _BYTES[data]
    sums *= _POWERS[: len(data)]
    return np.cumsum(sums, out=sums)


def slice_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte slices that do not depend on where they stand; the first slice starts at 0."""
    total = sums[ends - 1]
    total[1:] -= sums[starts[1:] - 1]
    total[1:] *= _INVERSE_POWERS[starts[1:] - 1]
    return mix(total)


def _slab_hashes(part: list[bytes], width: int) -> np.ndarray:
    joined = np.frombuffer(b" ".join(part) + b" ", dtype=np.uint8)
    sums = byte_sums(joined)
    ends = np.flatnonzero(joined == _SPACE)
    upto = sums[ends]  # includes the closing space, which every word has
    first = len(part) - width + 1
    total = upto[width - 1 :].copy()
    total[1:] -= upto[: first - 1]
    total[1:] *= _INVERSE_POWERS[ends[: first - 1]]
    return total


def ordered_hashes(found: list[bytes], width: int = WIDTH) -> np.ndarray:
    """The hash of every run of ``width`` words, in the order of the text; there must be that many words."""
    slabs = [_slab_hashes(found[i : i + _SLAB + width - 1], width) for i in range(0, len(found) - width + 1, _SLAB)]
    return mix(slabs[0] if len(slabs) == 1 else np.concatenate(slabs))


def shingle_hashes(text: bytes | None, width: int = WIDTH) -> np.ndarray:
    """The distinct shingle hashes of a text, ascending, as unsigned 64-bit integers."""
    found = words(text)
    if not found:
        return np.zeros(0, dtype=np.uint64)
    hashes = ordered_hashes(found, min(width, len(found)))
    hashes.sort()
    if len(hashes) > 1:
        keep = np.empty(len(hashes), dtype=bool)
        keep[0] = True
        np.not_equal(hashes[1:], hashes[:-1], out=keep[1:])
        hashes = hashes[keep]
    return hashes


def text_bytes(column) -> list[bytes | None]:
    """An Arrow string column as UTF-8 bytes, without decoding it."""
    import pyarrow as pa

    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()

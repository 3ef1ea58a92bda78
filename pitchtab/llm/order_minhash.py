"""Document fingerprints that notice the order of the text: Order MinHash.

Plain MinHash compares sets, so a reordered text looks unchanged. Here every k-mer carries its
occurrence number, each of many hash functions selects the few k-mers with the smallest hashes,
and these are hashed together in the order in which they stand in the text. Two texts agree in
a place of the fingerprint if they share those k-mers and their order, which edits undo one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KMER = 8
SELECTED = 2
PLACES = 64
#: k-mers hashed at a time.
BLOCK = 2_048
#: Low bits of a hash that make room for a position where k-mers are sorted. Always the same, so
#: that a k-mer's hash doesn't depend on the length of its text.
POSITION_BITS = 24

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX2 = np.uint64(0xBF58476D1CE4E5B9)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread each number over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * _MIX2
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def numbered_kmers(text: str, k: int = KMER) -> tuple[np.ndarray, np.ndarray]:
    """A hash of (k-mer, how many equal ones stand before it), and the k-mer's position.

    A text shorter than ``k`` is a single k-mer; an empty one has none.
    """
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    if not len(points):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    k = min(k, len(points))
    n = len(points) - k + 1
    # Two neighbouring or overlapping runs make a longer one.
    hashes, width = points, 1
    while width < k:
        step = min(width, k - width)
        hashes = hashes[:-step] * _MIX + hashes[step:]
        width += step
    # Sorted by hash and position in one number, equal k-mers stand together in text order.
    low = np.uint64((1 << POSITION_BITS) - 1)
    kmers, place = _mixed(hashes) & ~low, np.arange(n)
    if n <= 1 << POSITION_BITS:
        order = np.sort(kmers | place.astype(np.uint64))
        kmers, positions = order & ~low, (order & low).astype(np.int64)
    else:
        positions = np.argsort(kmers, kind="stable")
        kmers = kmers[positions]
    first = np.ones(n, bool)
    first[1:] = kmers[1:] != kmers[:-1]
    nth = place - np.maximum.accumulate(np.where(first, place, 0))
    return (kmers + nth.astype(np.uint64) * _MIX) * _MIX2, positions


def _factors(places: int) -> np.ndarray:
    """A hash function multiplies by an odd number of its own; 32 bits are enough to rank by."""
    return _mixed(np.arange(1, places + 1, dtype=np.uint64) * _MIX).astype(np.uint32) | np.uint32(1)


def order_minhash(
    text: str, k: int = KMER, selected: int = SELECTED, places: int = PLACES, factors: np.ndarray | None = None
) -> np.ndarray:
    """One 16-bit number per hash function; all zero for an empty text. ``factors``: those of ``places``, if at hand."""
    kmers, positions = numbered_kmers(text, k)
    n = len(kmers)
    if not n:
        return np.zeros(places, np.uint16)
    factors = _factors(places) if factors is None else factors
    ranks = (kmers >> np.uint64(32)).astype(np.uint32)
    take = min(selected, n)
    # Blocks leave their few smallest; the smallest of all are among these.
    best_hash, best_at = [], []
    products = np.empty((places, min(n, BLOCK)), np.uint32)
    rows = np.arange(places)
    for start in range(0, n, BLOCK):
        width = min(BLOCK, n - start)
        part = np.multiply(ranks[None, start : start + width], factors[:, None], out=products[:, :width])
        for _ in range(min(take, width)):
            at = part.argmin(axis=1)
            best_hash.append(part[rows, at])
            best_at.append(at + start)
            part[rows, at] = np.uint32(0xFFFFFFFF)
    best_hash, best_at = np.array(best_hash).T, np.array(best_at).T
    chosen = np.take_along_axis(best_at, np.argsort(best_hash, axis=1, kind="stable")[:, :take], axis=1)
    in_order = np.take_along_axis(chosen, np.argsort(positions[chosen], axis=1, kind="stable"), axis=1)
    out = np.zeros(places, np.uint64)
    for i in range(take):
        out = _mixed(out * _MIX + kmers[in_order[:, i]])
    return (out >> np.uint64(48)).astype(np.uint16)


def fingerprint(text: Column, k: int = KMER, selected: int = SELECTED, places: int = PLACES) -> Column:
    """Fingerprint of each whole text, four hex digits for each place. Null counts as empty text.

    Equal texts have equal fingerprints.
    """

    @F.arrow_udf("string")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        factors = _factors(places)
        for texts in batches:
            yield pa.array((order_minhash(t.as_py() or "", k, selected, places, factors).astype(">u2").tobytes().hex() for t in texts), pa.string())

    return of(text)


def likeness(a: Column, b: Column, places: int = PLACES) -> Column:
    """Share of places in which two fingerprints agree, from 0 to 1."""
    same = sum((F.substring(a, 4 * i + 1, 4) == F.substring(b, 4 * i + 1, 4)).cast("int") for i in range(places))
    return same / F.lit(float(places))

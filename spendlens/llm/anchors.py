"""Anchors: positions chosen by local content, at which equal passages meet.

A window is a stretch of ``window`` units (bytes or words) of one text. Its anchor is the
stretch of ``gram`` units within it that has the smallest hash, the leftmost of equals.
Equal windows have equal anchors at equal places, so windows need to be compared only
with those that have the same anchor. Neighbouring windows mostly share one; a segment is
such a run of windows.

Most anchors occur once in a corpus. ``repeated_anchors`` finds the others and packs them
into a bitmap of at most ``2 ** MAX_BITMAP_BITS`` bits, which is sent to the tasks. Several
anchors can share a bit, which costs time but changes no result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.components import written

PLACE_BITS = 24
MIN_BITMAP_BITS, MAX_BITMAP_BITS = 16, 30
MIX = np.uint64(0x9E3779B97F4A7C15)
# Units hashed at once; longer texts are handled in overlapping parts.
CHUNK_UNITS = 1 << 18


@dataclass(frozen=True)
class Segments:
    """Runs of windows with one anchor: the first and last window's start, the anchor's place and hash."""

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    hash: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


def gram_hashes(units: np.ndarray, gram: int) -> np.ndarray:
    """Hashes of all stretches of ``gram`` units (a power of two), built by doubling."""
    out, width = units, 1
    while width < gram:
        out = out[:-width] * np.uint64(pow(int(MIX), width, 1 << 64)) + out[width:]
        width *= 2
    return mix(out)


def find_segments(units: np.ndarray, lengths: np.ndarray, window: int, gram: int) -> Segments:
    """The segments of texts that lie end to end in ``units`` (64-bit codes)."""
    grams = gram_hashes(units, gram) if len(units) >= window else np.zeros(0, np.uint64)
    n, span = len(units) - window + 1, window - gram + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return Segments(none, none, none, np.zeros(0, np.uint64))
    low = np.uint64((1 << PLACE_BITS) - 1)
    key = np.full(-(-len(grams) // span) * span, np.iinfo(np.uint64).max)
    key[: len(grams)] = (grams & ~low) | (np.arange(len(grams), dtype=np.uint64) & low)
    # Smallest key of each window: from its start to the end of a block, or from there on.
    blocks = key.reshape(-1, span)
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(to_end[:n], from_start[span - 1 : span - 1 + n])
    # Windows that reach into the next text don't count.
    ends = np.cumsum(lengths)
    valid = np.zeros(len(units) + 1, np.int32)
    whole = lengths >= window
    np.add.at(valid, (ends - lengths)[whole], 1)
    np.add.at(valid, (ends - window + 1)[whole], -1)
    valid = np.cumsum(valid[:n]) > 0
    new = valid.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~valid[:-1]
    stop = valid.copy()
    stop[:-1] &= new[1:] | ~valid[1:]
    first, last = np.flatnonzero(new), np.flatnonzero(stop)
    anchor = (least[first] & low).astype(np.int64)
    return Segments(first, last, anchor, grams[anchor])


def repeated_anchors(anchors: DataFrame, purpose: str) -> tuple[np.ndarray, int]:
    """A bitmap of the anchors of ``anchors(hash, n)`` whose n add up to 2 or more, and how many there are."""
    repeated = written(anchors.groupBy("hash").agg(F.sum("n").alias("n")).where("n > 1").select("hash"), purpose)
    count = repeated.count()
    bits = min(MAX_BITMAP_BITS, max(MIN_BITMAP_BITS, count.bit_length() + 4))

    def pack(places: pa.Array) -> pa.Array:
        out = []
        for own in places:
            block = np.zeros(1 << MIN_BITMAP_BITS, bool)
            block[own.values.to_numpy()] = True
            out.append(np.packbits(block, bitorder="little").tobytes())
        return pa.array(out, pa.binary())

    pack.__annotations__ = {"places": pa.Array, "return": pa.Array}
    place = F.col("hash").bitwiseAND(F.lit((1 << bits) - 1))
    blocks = (
        repeated.select(F.shiftright(place, MIN_BITMAP_BITS).alias("block"), place.bitwiseAND(F.lit((1 << MIN_BITMAP_BITS) - 1)).alias("place"))
        .groupBy("block")
        .agg(F.collect_set("place").alias("places"))  # at most 65,536 small numbers
        .select("block", F.arrow_udf(pack, "binary")("places").alias("packed"))
    )
    bitmap = np.zeros((1 << (bits - MIN_BITMAP_BITS), 1 << (MIN_BITMAP_BITS - 3)), np.uint8)
    for row in blocks.toLocalIterator():
        bitmap[row["block"]] = np.frombuffer(row["packed"], np.uint8)
    return bitmap.ravel(), count


def in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes & np.uint64(8 * len(bitmap) - 1)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def parts(lengths: list[int], window: int) -> list[list[tuple[int, int, int]]]:
    """Texts in groups of about CHUNK_UNITS units, as (text, from, to); long texts in parts that overlap by a window."""
    groups, own, size = [], [], 0
    for text, length in enumerate(lengths):
        start = 0
        while length - start >= window:
            stop = min(length, start + CHUNK_UNITS)
            own.append((text, start, stop))
            size += stop - start
            if size >= CHUNK_UNITS:
                groups.append(own)
                own, size = [], 0
            if stop == length:
                break
            start = stop - window + 1
    return groups + [own] if own else groups

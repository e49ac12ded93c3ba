"""Document fingerprints: a Merkle tree over sections, paragraphs and short stretches of text.

A paragraph is a line; a section is a run of paragraphs that ends at a blank line or at a
paragraph picked by its hash. Paragraphs are cut into leaves at places that depend on the
few bytes before them, so an edit changes the leaves it touches and no others.

A fingerprint is text: the root's 128-bit hash, then each section with its hash and the
hashes and lengths of its leaves. Texts are equal if and only if their roots are (up to hash
collisions). For others, ``likeness`` and ``differing`` go down only into branches whose
hashes differ.
"""

from __future__ import annotations

from collections import Counter
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.llm.anchors import gram_hashes, mix
from spendlens.llm.batches import each

LEAF_BITS = 5  # leaves are 2 ** LEAF_BITS bytes long on average
CONTEXT = 4
LEAF_CHARS = 10
MAX_LEAF = 255
SECTION_ENDS = 4  # one paragraph in so many ends a section
ROOT_CHARS = 32
CHUNK_BYTES = 1 << 20
_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def _cuts(data: np.ndarray) -> np.ndarray:
    """Places after which a leaf ends: line ends, and those that the bytes before them pick."""
    cut = data == 10
    if len(data) >= CONTEXT:
        cut[CONTEXT - 1 :] |= gram_hashes(_CODES[data], CONTEXT) >> np.uint64(64 - LEAF_BITS) == 0
    return np.flatnonzero(cut) + 1


def fingerprint_of(text: bytes) -> str:
    """The fingerprint of one text; an empty text has a root only."""
    places: list[int] = []
    for start in range(0, len(text), CHUNK_BYTES):  # with the bytes before, so that parts don't matter
        before = min(start, CONTEXT - 1)
        own = _cuts(np.frombuffer(text, np.uint8, min(len(text) - start, CHUNK_BYTES) + before, start - before)) + start - before
        places += own[own > start].tolist()
    if text and (not places or places[-1] < len(text)):
        places.append(len(text))
    node = xxhash.xxh3_128_digest  # of a leaf's bytes, or of the nodes below
    sections, written = [], []
    paragraphs, leaves, shown = [], [], []
    at = line = 0
    for end in places:
        for low in range(at, end, MAX_LEAF):
            own = text[low : min(end, low + MAX_LEAF)]
            leaves.append(node(own))
            shown.append("%s%02x" % (leaves[-1][:4].hex(), len(own)))
        at = end
        if text[end - 1] == 10 or end == len(text):
            paragraphs.append(node(b"".join(leaves)))
            leaves = []
            if end == len(text) or not text[line:end].strip() or paragraphs[-1][0] % SECTION_ENDS == 0:
                sections.append(node(b"".join(paragraphs)))
                written.append(sections[-1][:4].hex() + "".join(shown))
                paragraphs, shown = [], []
            line = end
    return "/".join([node(b"".join(sections)).hex(), *written])


def _branches(a: str, b: str) -> tuple[Counter, Counter, int]:
    """Sections that only one of two fingerprints has, and the bytes of those they share."""
    x, y = Counter(a.split("/")[1:]), Counter(b.split("/")[1:])
    both = x & y
    return x - both, y - both, sum(n * _size(s) for s, n in both.items())


def _size(section: str) -> int:
    return sum(bytes.fromhex("".join([section[i + 8 : i + 10] for i in range(8, len(section), LEAF_CHARS)])))


def _leaves(section: str) -> list[str]:
    return [section[i : i + LEAF_CHARS] for i in range(8, len(section), LEAF_CHARS)]


def likeness_of(a: str | None, b: str | None) -> float:
    """The share of bytes in leaves that both have, from 0 to 1; 1 for equal roots, 0 if one is null."""
    if a is None or b is None:
        return 0.0
    if a[:ROOT_CHARS] == b[:ROOT_CHARS]:
        return 1.0
    x, y, shared = _branches(a, b)
    left, right = (Counter(leaf for s, n in own.items() for leaf in _leaves(s) * n) for own in (x, y))
    shared += sum(n * int(leaf[8:], 16) for leaf, n in (left & right).items())
    total = 2 * shared + sum(sum(n * int(leaf[8:], 16) for leaf, n in own.items()) for own in (left - right, right - left))
    return min(2 * shared / total, 1.0) if total else 0.0


def differing_of(a: str, b: str) -> list[tuple[int, int]]:
    """Byte ranges of the first text that the second doesn't have, by the leaves in differing branches."""
    if a[:ROOT_CHARS] == b[:ROOT_CHARS]:
        return []
    x, y, _ = _branches(a, b)
    own, other, at = [], [], 0  # leaves in differing branches, the first text's with their place
    for section in a.split("/")[1:]:
        if x[section] > 0:
            x[section] -= 1
            for leaf in _leaves(section):
                own.append((leaf, at))
                at += int(leaf[8:], 16)
        else:
            at += _size(section)
    for section in b.split("/")[1:]:
        if y[section] > 0:
            y[section] -= 1
            other += _leaves(section)
    changes = SequenceMatcher(None, [leaf for leaf, _ in own], other, autojunk=False).get_opcodes()
    return [(own[i][1], own[j - 1][1] + int(own[j - 1][0][8:], 16)) for kind, i, j, *_ in changes if kind in ("replace", "delete")]


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; null texts are empty."""

    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t or b"") for t in each(texts)], pa.string())

    compute.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(compute, "string")(text.cast("binary"))


def likeness(a: Column, b: Column) -> Column:
    """How much of two texts is the same, by their fingerprints (see ``likeness_of``)."""

    def compute(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([likeness_of(x, y) for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True)], pa.float64())

    compute.__annotations__ = {"a": pa.Array, "b": pa.Array, "return": pa.Array}
    return F.arrow_udf(compute, "double")(a, b)


def compare(text: Column, *others: Column) -> Column:
    """A struct (prints, likeness): fingerprints of all texts, the first one first, and how like it is to each other one.

    Everything is done in one pass over the texts, so tasks hold them once.
    """

    def compute(*texts: pa.Array) -> pa.Array:
        prints, alike = [], []
        for row in zip(*texts, strict=True):
            own = [fingerprint_of(t.as_py() or b"") for t in row]
            prints.append(own)
            alike.append([likeness_of(own[0], other) for other in own[1:]])
        return pa.StructArray.from_arrays(
            [pa.array(prints, pa.list_(pa.string())), pa.array(alike, pa.list_(pa.float64()))], names=["prints", "likeness"]
        )

    compute.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(compute, "prints array<string>, likeness array<double>")(*(t.cast("binary") for t in (text, *others)))

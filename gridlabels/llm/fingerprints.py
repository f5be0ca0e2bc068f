"""Short fingerprints of texts whose likeness estimates how much two texts share.

A window of ``K`` bytes is kept if the smallest hash among its inner ``S``-byte pieces
lies at its start or end (a closed syncmer).  That depends on the window alone, so a
passage has the same anchors in every text and at every place.  The anchors are dealt
to ``CELLS`` cells by hash, and one byte of each cell's smallest is the fingerprint.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from gridlabels.llm.words import mix, slices

K, S, CELLS = 12, 4, 128
_EMPTY = np.iinfo(np.uint64).max

Batches = Iterator[pa.RecordBatch]


def anchors(data: np.ndarray) -> np.ndarray:
    """Starts of the closed syncmers of a byte array."""
    if len(data) < K:
        return np.empty(0, np.int64)
    h = _pieces(data) * np.uint32(0x9E3779B1)
    h = (h ^ (h >> np.uint32(15))) * np.uint32(0x85EBCA77)
    h ^= h >> np.uint32(13)
    inner, least, width = K - S + 1, h, 1
    while width < inner:
        step = min(width, inner - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    return np.flatnonzero((h[:len(least)] == least) | (h[inner - 1:] == least))


def _pieces(data: np.ndarray) -> np.ndarray:
    code = data[:len(data) - S + 1].astype(np.uint32)
    for i in range(1, S):
        code = (code << np.uint32(8)) | data[i:len(data) - S + 1 + i]
    return code


def _sketches(texts: pa.Array) -> np.ndarray:
    """A row of ``CELLS`` bytes per text; 0 marks a cell without anchors."""
    column = texts.cast(pa.large_string()).fill_null("")
    _, offsets, buffer = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(buffer, np.uint8)[bounds[0]:bounds[-1]] if buffer else np.empty(0, np.uint8)
    bounds = bounds - bounds[0]
    at = anchors(data)
    owner = np.searchsorted(bounds, at, side="right") - 1
    inside = at + K <= bounds[owner + 1]
    at, owner = at[inside], owner[inside]
    least = np.full((len(texts), CELLS), _EMPTY)
    if len(at):
        code = _pieces(data).astype(np.uint64)
        h = mix(mix(code[at] << np.uint64(32) | code[at + S]) ^ code[at + 2 * S])
        np.minimum.at(least.ravel(), owner * CELLS + (h % np.uint64(CELLS)).astype(np.int64), h >> np.uint64(8))
    for i in np.flatnonzero((np.diff(bounds) > 0) & (np.bincount(owner, minlength=len(texts)) == 0)):
        whole = int.from_bytes(hashlib.blake2b(data[bounds[i]:bounds[i + 1]].tobytes(), digest_size=7).digest())
        least[i, whole % CELLS] = whole
    return np.where(least == _EMPTY, 0, mix(least) % np.uint64(255) + np.uint64(1)).astype(np.uint8)


def _likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    used = ((a > 0) | (b > 0)).sum(axis=1)
    jaccard = ((a == b) & (a > 0)).sum(axis=1) / np.maximum(used, 1)
    return np.where(used == 0, 1.0, 2 * jaccard / (1 + jaccard))


def likeness(first: str, second: str) -> float:
    """The estimated share (0 to 1) of two texts' anchors that they have in common."""
    return float(_likeness(*(np.frombuffer(bytes.fromhex(x), np.uint8)[None] for x in (first, second)))[0])


def fingerprint_texts(df: DataFrame, fingerprints: dict[str, str],
                      likenesses: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Replace text columns by values computed from their fingerprints.

    ``fingerprints`` names the new column for a text column, and ``likenesses`` the two text
    columns that a new column compares.  All other columns stay; a new column replaces one
    of the same name.  A null text counts as empty; two empty texts are alike.
    """
    likenesses = likenesses or {}
    texts = list(dict.fromkeys([*fingerprints, *(c for pair in likenesses.values() for c in pair)]))
    made = {*fingerprints.values(), *likenesses}
    others = [f for f in df.schema.fields if f.name not in texts and f.name not in made]
    schema = StructType([*others, *(StructField(n, StringType()) for n in fingerprints.values()),
                         *(StructField(n, DoubleType()) for n in likenesses)])

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for low, high in slices(batch.column(texts[0])):
                part = batch.slice(low, high - low)
                found = {c: _sketches(part.column(c)) for c in texts}
                columns = [part.column(f.name) for f in others]
                columns += [pa.array([r.tobytes().hex() for r in found[c]], pa.string()) for c in fingerprints]
                columns += [pa.array(_likeness(found[a], found[b])) for a, b in likenesses.values()]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return df.select(*[f.name for f in others], *texts).mapInArrow(run, schema)

"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed byte n-grams weighted by TF-IDF and scaled to length one.
The training vectors of each language are clustered, so that a language can have
several centroids (kinds of text), and a text takes the language of the centroid with
the largest cosine.  A text that is farther away than nearly all training texts of
that centroid's language is marked as not accepted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlabels.llm.words import SLICE_BYTES, slices
from gridlabels.session import checkpointed

FEATURES = 4096
UNDETERMINED = "und"
_NGRAMS = (1, 2, 3)
_FACTORS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
# Everything in ASCII but small letters reads as a space, since marks and digits name no language.
_LETTERS = np.array([b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20 for b in range(256)], np.uint8)

Batches = Iterator[pa.RecordBatch]


class LanguageModel(NamedTuple):
    languages: list[str]
    """The language of each centroid."""
    centroids: np.ndarray
    floors: np.ndarray
    """The least cosine of each centroid at which a text is accepted."""
    idf: np.ndarray


def _frequencies(texts: pa.Array) -> np.ndarray:
    """Damped counts of the hashed n-grams of each text; null counts as empty."""
    lowered = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    _, offsets, data = lowered.buffers()
    bounds = np.frombuffer(offsets, np.int64)[lowered.offset:lowered.offset + len(lowered) + 1]
    out = np.zeros((len(texts), FEATURES), np.float32)
    raw = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    # long texts are counted in pieces that overlap by one n-gram
    for i in range(len(texts)):
        letters = _LETTERS[raw[bounds[i]:bounds[i + 1]]]
        letters = letters[np.concatenate([[True], (letters[1:] != 0x20) | (letters[:-1] != 0x20)])[:len(letters)]]
        for low in range(0, len(letters), SLICE_BYTES):
            part = letters[low:low + SLICE_BYTES + _NGRAMS[-1] - 1].astype(np.uint32)
            fresh = min(SLICE_BYTES, len(letters) - low)
            code = np.zeros(len(part), np.uint32)
            for n in _NGRAMS:
                code = (code[:len(part) - n + 1] << np.uint32(8)) | part[n - 1:]
                if len(code):
                    slot = (code[:fresh] * np.uint32(_FACTORS[n - 1])) >> np.uint32(20)
                    out[i] += np.bincount(slot, minlength=FEATURES)
    return np.log1p(out, out=out)


def _vectors(frequencies: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = frequencies * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def _cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means; each next seed is the vector farthest from the ones so far."""
    seeds = [vectors.mean(axis=0)]
    while len(seeds) < min(k, len(vectors)) + 1:
        seeds.append(vectors[np.argmin((vectors @ np.array(seeds).T).max(axis=1))])
    centroids = np.array(seeds[1:])
    for _ in range(rounds):
        own = np.argmax(vectors @ centroids.T, axis=1)
        centroids = np.array([vectors[own == c].mean(axis=0) if (own == c).any() else centroids[c] for c in range(len(centroids))])
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)
    return centroids


def fit_languages(docs: DataFrame, per_language: int = 500, centroids: int = 4, rejected: float = 0.005,
                  id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn centroids from rows that have a text with a letter and a language.

    ``per_language`` bounds the training rows: about as many are drawn for each language,
    by a hash of id and text.  ``rejected`` is the share of them that would not be accepted.
    """
    named = docs.select(F.xxhash64(id_col, text_col).alias("draw"), F.col(text_col).cast("string").alias("text"),
                        F.col(lang_col).cast("string").alias("lang")).where(r"lang is not null and text rlike '\\p{L}'")
    counts = docs.where(F.col(lang_col).isNotNull()).groupBy(F.col(lang_col).cast("string").alias("lang")).count().collect()
    if not counts:
        return LanguageModel([], np.zeros((0, FEATURES), np.float32), np.zeros(0), np.ones(FEATURES, np.float32))
    scale = 1 << 30
    share = F.lit(0)
    for r in counts:
        share = F.when(F.col("lang") == r.lang, min(scale, per_language * scale // r["count"])).otherwise(share)
    drawn = named.where(F.pmod("draw", F.lit(scale)) < share)

    def frequencies(batches: Batches) -> Batches:
        for batch in batches:
            for low, high in slices(batch.column("text")):
                rows = _frequencies(batch.column("text")[low:high])
                yield pa.RecordBatch.from_arrays([batch.column("lang")[low:high], pa.array([r.tobytes() for r in rows], pa.binary())],
                                                 names=["lang", "frequencies"])

    def stacked(table: pa.Table) -> np.ndarray:
        return np.frombuffer(b"".join(table.column("frequencies").to_pylist()), np.float32).reshape(-1, FEATURES)

    def seen_in(table: pa.Table) -> pa.Table:
        seen = (stacked(table) > 0).sum(axis=0).astype(np.float64)
        return pa.table({"n": [table.num_rows], "seen": [seen.tobytes()]})

    sample = checkpointed(drawn.select("text", "lang").mapInArrow(frequencies, "lang string, frequencies binary"))
    seen = sample.groupBy("lang").applyInArrow(seen_in, "n long, seen binary").collect()
    n = sum(r.n for r in seen)
    idf = np.log((1 + n) / (1 + sum((np.frombuffer(r.seen) for r in seen), np.zeros(FEATURES)))).astype(np.float32) + 0.05

    def clustered(table: pa.Table) -> pa.Table:
        vectors = _vectors(stacked(table), idf)
        found = _cluster(vectors, centroids).astype(np.float32)
        floor = float(np.quantile((vectors @ found.T).max(axis=1), rejected))
        return pa.table({"lang": [table.column("lang")[0].as_py()] * len(found), "centroid": [c.tobytes() for c in found],
                         "floor": [floor] * len(found)})

    rows = sorted(sample.groupBy("lang").applyInArrow(clustered, "lang string, centroid binary, floor double").collect())
    return LanguageModel([r.lang for r in rows], np.array([np.frombuffer(r.centroid, np.float32) for r in rows]).reshape(-1, FEATURES),
                         np.array([r.floor for r in rows]), idf)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of each whole text.

    Returns one row per input row: the id, ``lang_pred`` (language of the nearest centroid),
    ``score`` (its cosine, 0 to 1) and ``accepted`` (near enough to count as that language).
    A text that is null, empty or without a letter gets ``und``, 0 and false, and so does
    every text if nothing was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Batches) -> Batches:
        languages, centroids, floors, idf = shared.value
        for batch in batches:
            for low, high in slices(batch.column("text")):
                texts = batch.column("text")[low:high]
                named = pc.match_substring_regex(texts, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
                if languages:
                    cosines = _vectors(_frequencies(texts), idf) @ centroids.T
                    best = np.argmax(cosines, axis=1)
                    score = np.where(named, np.clip(cosines[np.arange(len(best)), best], 0, 1), 0.0).astype(np.float64)
                    lang, accepted = np.array(languages, object)[best], named & (score >= floors[best])
                    lang[~named] = UNDETERMINED
                else:
                    lang, score, accepted = [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
                yield pa.RecordBatch.from_arrays([batch.column("id")[low:high], pa.array(lang, pa.string()), pa.array(score), pa.array(accepted)],
                                                 names=["id", "lang_pred", "score", "accepted"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return (rows.mapInArrow(predict, "id long, lang_pred string, score double, accepted boolean")
            .withColumnRenamed("id", id_col))

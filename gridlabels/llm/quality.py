"""A quality score from document statistics.

Random Fourier features turn the statistics into a space in which a linear model is a
Gaussian-kernel model.  Ridge weights come from normal equations summed over partitions,
and isotonic regression on rows kept aside turns the raw score into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from gridlabels.llm.words import slices, split_words
from gridlabels.session import checkpointed

# Byte classes whose share of a text is a statistic: capitals, digits, line ends,
# sentence marks, and all other marks.
_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"\n", b".,;:?'-", b"!\"#$%&()*+/<=>@[\\]^_`{|}~")
_FIT_PARTITIONS = 8

Batches = Iterator[pa.RecordBatch]


class QualityModel(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    """Raw scores in rising order, and the probability at each."""
    calibrated: np.ndarray


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text; those of null and empty texts are 0."""
    words = split_words(texts)
    n, n_words = words.n_texts, words.counts()
    sizes = np.bincount(words.text, words.end - words.start, n)
    squares = np.bincount(words.text, (words.end - words.start) ** 2.0, n)
    order = np.lexsort((words.hash, words.text))
    new = np.ones(len(order), bool)
    new[1:] = (words.hash[order][1:] != words.hash[order][:-1]) | (words.text[order][1:] != words.text[order][:-1])
    distinct = np.bincount(words.text[order][new], minlength=n)
    lone = np.bincount(words.text, (words.end - words.start) == 1, n)
    marks = np.zeros((len(_CLASSES), n))
    bounds = words.first()
    full = np.flatnonzero(n_words)
    for i, members in enumerate(_CLASSES):
        held = np.zeros(256, bool)
        held[list(members)] = True
        total = np.concatenate([[0], np.cumsum(held[words.data], dtype=np.int64)])
        marks[i, full] = total[words.end[bounds[full + 1] - 1]] - total[words.start[bounds[full]]]
    some = np.maximum(n_words, 1)
    mean = sizes / some
    spread = np.sqrt(np.maximum(squares / some - mean**2, 0))
    return np.column_stack([np.log1p(n_words), mean, spread, distinct / some, lone / some, (marks / some).T])


def _features(x: np.ndarray, model: QualityModel) -> np.ndarray:
    z = np.cos(((x - model.mean) / model.scale) @ model.directions + model.phases) * np.sqrt(2 / len(model.phases))
    return np.column_stack([z, np.ones(len(z))])


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, features: int = 256, width: float = 4.0,
                ridge: float = 1e-3, seed: int = 7, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality") -> QualityModel:
    """Learn to tell label 1 from label 0.

    ``max_rows`` bounds the labelled rows that are used: about as many are drawn by a hash of
    the id.  One in four only calibrates.  Rows without label or id are left out.  Without any
    label every score is 0.5.
    """
    marked = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).dropDuplicates(["id"]))
    scale = 1 << 30
    drawn = marked.where(F.pmod(F.xxhash64("id"), F.lit(scale)) < min(scale, max_rows * scale // max(marked.count(), 1)))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def measured(batches: Batches) -> Batches:
        for batch in batches:
            for low, high in slices(batch.column("text")):
                x = statistics(batch.column("text")[low:high])
                yield pa.RecordBatch.from_arrays([batch.column("label")[low:high], batch.column("kept_aside")[low:high], pa.array(x.tolist(), pa.list_(pa.float64()))],
                                                 names=["label", "kept_aside", "x"])

    # the drawn ids are at most about max_rows, so every task can hold them
    rows = checkpointed(texts.join(F.broadcast(drawn), "id").select("text", "label", (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(4)) == 0).alias("kept_aside"))
                        .mapInArrow(measured, "label double, kept_aside boolean, x array<double>").repartition(_FIT_PARTITIONS))
    width_x = statistics(pa.array([""])).shape[1]
    moments = rows.select(*[f(F.get("x", F.lit(i))) for f in (F.avg, F.stddev_pop) for i in range(width_x)]).first()
    random = np.random.default_rng(seed)
    model = QualityModel(np.array([m or 0.0 for m in moments[:width_x]]), np.array([s or 1.0 for s in moments[width_x:]]),
                         random.normal(0, 1 / width, (width_x, features)), random.uniform(0, 2 * np.pi, features),
                         np.zeros(features + 1), np.array([0.0]), np.array([0.5]))

    def summed(batches: Batches) -> Batches:
        square, right, n = np.zeros((features + 1, features + 1)), np.zeros(features + 1), 0
        for batch in batches:
            if batch.num_rows:
                z = _features(np.array(batch.column("x").to_pylist()), model)
                square, right, n = square + z.T @ z, right + z.T @ batch.column("label").to_numpy(), n + len(z)
        yield pa.RecordBatch.from_arrays([pa.array([n], pa.int64()), pa.array([square.tobytes()]), pa.array([right.tobytes()])], names=["n", "square", "right"])

    sums = rows.where("not kept_aside").mapInArrow(summed, "n long, square binary, right binary").collect()
    n = sum(r.n for r in sums)
    if not n:
        return model
    square = sum(np.frombuffer(r.square).reshape(features + 1, -1) for r in sums)
    weights = np.linalg.solve(square + ridge * n * np.eye(features + 1) / features, sum(np.frombuffer(r.right) for r in sums))
    model = model._replace(weights=weights)

    def scored(batches: Batches) -> Batches:
        for batch in batches:
            if batch.num_rows:
                raw = _features(np.array(batch.column("x").to_pylist()), model) @ model.weights
                yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(raw)], names=["label", "raw"])

    aside = rows.where("kept_aside").mapInArrow(scored, "label double, raw double")
    if aside.isEmpty():
        return model._replace(raw=np.array([0.0, 1.0]), calibrated=np.array([0.0, 1.0]))
    fitted = IsotonicRegression(featuresCol="raw").fit(aside)
    return model._replace(raw=fitted.boundaries.toArray(), calibrated=fitted.predictions.toArray())


def score_quality(docs: DataFrame, model: QualityModel, columns: tuple[str, ...] = ("doc_id",), text_col: str = "text",
                  score_col: str = "score") -> DataFrame:
    """``columns`` of every row and ``score_col`` (0 to 1, higher: label 1 is likelier).

    Null and empty texts are scored by their statistics, which are all 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [docs.schema[c] for c in columns if c != score_col]
    schema = StructType([*kept, StructField(score_col, DoubleType())])

    def scored(batches: Batches) -> Batches:
        m = shared.value
        for batch in batches:
            texts = batch.column(len(kept))
            for low, high in slices(texts):
                raw = _features(statistics(texts[low:high]), m) @ m.weights
                score = pa.array(np.clip(np.interp(raw, m.raw, m.calibrated), 0, 1))
                yield pa.RecordBatch.from_arrays([*(batch.column(i)[low:high] for i in range(len(kept))), score], names=schema.names)

    text = F.col(text_col).cast("string").alias("_text_to_score")
    return docs.select(*[f.name for f in kept], text).mapInArrow(scored, schema)

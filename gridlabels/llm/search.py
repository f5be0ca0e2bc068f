"""Ranked lexical search of a set of queries over all documents, term owner by term owner.

Terms are dealt to owners, rare and weighty ones first, so that every owner holds about the
same number of postings.  Queries travel in bundles.  A bundle carries the scores gathered so
far, for few documents, and meets the postings of one owner after the other in a cogroup.
Between owners it drops documents that can't reach the best ones any more.

Documents are dealt to blocks, and bundles pass each block on its own, so no group grows with
the corpus.  All scores are sums of integers and don't depend on the order of additions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlabels.llm.words import slices, split_words
from gridlabels.session import checkpointed, run_folder

OWNERS = 3
BLOCK_ROWS = 4096
BUNDLE_ITEMS = 256
# Distinct query terms of one run; a larger query set is searched in several runs.
MAX_TERMS = 1_000_000
_UNIT = 1_000_000_000

# Terms are runs of digits, letters and anything beyond ASCII; all other bytes count as spaces.
_TERM_BYTE = np.full(256, 0x20, dtype=np.uint8)
for _kept in (b"0123456789", b"abcdefghijklmnopqrstuvwxyz", range(0x80, 0x100)):
    _TERM_BYTE[list(_kept)] = list(_kept)
_TERM_BYTE[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = list(b"abcdefghijklmnopqrstuvwxyz")

Batches = Iterator[pa.RecordBatch]


class _Corpus(NamedTuple):
    """What scoring needs to know of the corpus and the query terms."""

    hashes: np.ndarray
    """Query terms by their hash, in rising order; a term's number is its place here."""
    weights: np.ndarray
    owners: np.ndarray
    n_docs: int
    """Documents with a term."""
    n_terms: int
    """Terms of all documents, with repeats."""


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every term of the texts."""
    column = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if data is None:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    written = pa.py_buffer(_TERM_BYTE[np.frombuffer(data, np.uint8)].tobytes())
    words = split_words(pa.Array.from_buffers(pa.large_string(), len(column), [None, offsets, written], offset=column.offset))
    return words.text, words.hash


def _counted(texts: pa.Array, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of each text, and text, query term and occurrences of each posting."""
    text, hashed = _terms(texts)
    totals = np.bincount(text, minlength=len(texts))
    at = np.searchsorted(hashes, hashed)
    asked = np.flatnonzero(hashes[np.minimum(at, len(hashes) - 1)] == hashed)
    keys, times = np.unique(text[asked] * len(hashes) + at[asked], return_counts=True)
    return totals, keys // len(hashes), keys % len(hashes), times


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                   item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` best documents of all for each item: the item's id, ``rank`` (from 1), the document's id, ``score``.

    Terms are runs of digits, letters and characters beyond ASCII, with A-Z lower-cased.  With N
    documents that have a term, L terms in them and n in this one, df documents that hold a term
    and tf occurrences here, a term adds w * (10^9 tf div (1000 tf + 12 m)) each time the item has it;
    w = floor(1000 ln((2 N + 2) / (2 df + 1))) and m = 75 + 25 n N div L.

    Equal scores rank by ascending id, a missing id last.  Only scores above 0 count, so null and
    empty texts find nothing and are not found.  Every row is a document and every row of
    ``items`` a query of its own, also where ids repeat.
    """
    queries = checkpointed(items.select(F.monotonically_increasing_id().alias("item"), F.col(item_id_col).alias("item_id"),
                                        F.col(item_text_col).cast("string").alias("text")))
    queries = checkpointed(queries.mapInArrow(_query_terms, "item long, term long, times long")).join(queries.drop("text"), "item")
    runs = -(-queries.select("term").distinct().count() // MAX_TERMS)
    parts = [queries.where(F.pmod("item", F.lit(runs)) == i) for i in range(runs)] if runs > 1 else [queries]
    found = reduce(DataFrame.unionByName, [_search(docs, part, k, id_col, text_col) for part in parts])
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("item_id").alias(item_id_col), "rank", F.col("doc").alias(id_col), "score"))


def _query_terms(batches: Batches) -> Batches:
    for batch in batches:
        for low, high in slices(batch.column("text")):
            text, hashed = _terms(batch.column("text")[low:high])
            pairs, times = np.unique(np.column_stack([text, hashed.view(np.int64)]), axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays([batch.column("item")[low:high].take(pa.array(pairs[:, 0])), pa.array(pairs[:, 1]), pa.array(times)],
                                             names=["item", "term", "times"])


def _search(docs: DataFrame, queries: DataFrame, k: int, id_col: str, text_col: str) -> DataFrame:
    """Best documents of every block for each item."""
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    corpus = _measure(texts, np.array([r.term for r in queries.select("term").distinct().collect()], dtype=np.int64))
    blocks = max(1, -(-corpus.n_docs // BLOCK_ROWS))
    folder = run_folder(docs.sparkSession, "postings")
    _postings(texts, corpus, blocks).write.partitionBy("owner").parquet(folder)
    postings = docs.sparkSession.read.schema(f"block int, row long, doc {dict(texts.dtypes)['doc']}, m long, terms array<int>, times array<int>, owner int").parquet(folder)

    numbers = docs.sparkSession.createDataFrame(
        pa.table({"term": corpus.hashes.view(np.int64), "number": np.arange(len(corpus.hashes)), "weight": corpus.weights, "owner": corpus.owners}))
    asked = F.array_sort(F.collect_list(F.struct("number", (F.col("weight") * F.col("times")).alias("weight"), "owner")))
    bundles = queries.join(F.broadcast(numbers), "term").groupBy("item", "item_id").agg(asked.alias("asked"))
    spread = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    none = [F.array().cast(t).alias(c) for c, t in (("rows", "array<long>"), ("docs", f"array<{dict(texts.dtypes)['doc']}>"), ("scores", "array<long>"))]
    n_bundles = -(-bundles.count() // BUNDLE_ITEMS)
    carried = bundles.select(F.pmod(F.xxhash64("item"), F.lit(max(n_bundles, 1))).cast("int").alias("bundle"), spread, "item", "item_id", "asked", *none)
    every_bundle = F.explode(F.sequence(F.lit(0), F.lit(max(n_bundles, 1) - 1))).alias("bundle")
    for owner in range(OWNERS):
        held = postings.where(F.col("owner") == owner).drop("owner").select("*", every_bundle)
        carried = (carried.groupBy("bundle", "block").cogroup(held.groupBy("bundle", "block"))
                   .applyInArrow(_owner_stage(owner, k), carried.schema))
    return carried.select("item", "item_id", F.inline(F.arrays_zip(F.col("docs").alias("doc"), F.col("scores").alias("score"))))


def _measure(texts: DataFrame, terms: np.ndarray) -> _Corpus:
    """Count the corpus and the documents of each query term, and deal the terms to owners."""
    hashes = np.sort(terms.view(np.uint64))
    shared = texts.sparkSession.sparkContext.broadcast(hashes)

    def count(batches: Batches) -> Batches:
        held = np.zeros(len(shared.value) + 2, dtype=np.int64)
        for batch in batches:
            for low, high in slices(batch.column("text")):
                totals, _, term, _ = _counted(batch.column("text")[low:high], shared.value)
                held[:-2] += np.bincount(term, minlength=len(shared.value))
                held[-2:] += (totals > 0).sum(), totals.sum()
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], names=["term", "n"])

    found = np.zeros(len(hashes) + 2, dtype=np.int64)
    if len(hashes):
        for r in texts.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
            found[r.term] = r.n
    df, n_docs, n_terms = found[:-2], int(found[-2]), int(found[-1])
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], dtype=np.int64)
    rare_first = np.argsort(df, kind="stable")
    owners = np.empty(len(df), dtype=np.int32)
    owners[rare_first] = np.minimum(np.cumsum(df[rare_first]) * OWNERS // max(int(df.sum()) + 1, 1), OWNERS - 1)
    return _Corpus(hashes, weights, owners, n_docs, n_terms)


def _postings(texts: DataFrame, corpus: _Corpus, blocks: int) -> DataFrame:
    """For each document and owner, the query terms in it and how often they occur."""
    shared = texts.sparkSession.sparkContext.broadcast(corpus)

    def post(batches: Batches) -> Batches:
        c = shared.value
        for batch in batches:
            for low, high in slices(batch.column("text")):
                if not len(c.hashes):
                    continue
                totals, text, term, times = _counted(batch.column("text")[low:high], c.hashes)
                length = np.array([75 + 25 * n * c.n_docs // max(c.n_terms, 1) for n in totals.tolist()], dtype=np.int64)
                part = batch.slice(low, high - low)
                for owner in range(OWNERS):
                    own = np.flatnonzero(c.owners[term] == owner)
                    some, first = np.unique(text[own], return_index=True)
                    ends = np.append(first, len(own)).astype(np.int32)
                    picked = part.take(pa.array(some))
                    yield pa.RecordBatch.from_arrays(
                        [picked.column("block"), picked.column("row"), picked.column("doc"), pa.array(length[some]),
                         pa.ListArray.from_arrays(ends, term[own].astype(np.int32)), pa.ListArray.from_arrays(ends, times[own].astype(np.int32)),
                         pa.array(np.full(len(some), owner, np.int32))], names=["block", "row", "doc", "m", "terms", "times", "owner"])

    numbered = texts.withColumn("row", F.monotonically_increasing_id())
    placed = numbered.select("*", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int").alias("block"))
    return placed.mapInArrow(post, f"block int, row long, doc {dict(texts.dtypes)['doc']}, m long, terms array<int>, times array<int>, owner int")


def _owner_stage(owner: int, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Adds what one owner's terms contribute to the scores that a bundle carries through a block."""

    def add(bundle: pa.Table, held: pa.Table) -> pa.Table:
        bundle, held = bundle.combine_chunks(), held.combine_chunks()
        ends = np.concatenate([[0], np.cumsum(np.asarray(held["terms"].combine_chunks().value_lengths()))]) if held.num_rows else np.zeros(1, np.int64)
        place = np.repeat(np.arange(held.num_rows), np.diff(ends))
        term, times = (np.asarray(held[c].combine_chunks().flatten(), dtype=np.int64) if held.num_rows else np.empty(0, np.int64) for c in ("terms", "times"))
        gains = _UNIT * times // (1000 * times + 12 * np.asarray(held["m"])[place]) if held.num_rows else times
        order = np.argsort(term, kind="stable")
        term, place, gains = term[order], place[order], gains[order]

        # documents of the block: those with terms of this owner, and those that the bundle brings
        brought = np.asarray(bundle["rows"].combine_chunks().flatten(), dtype=np.int64)
        rows, first = np.unique(np.concatenate([np.asarray(held["row"], dtype=np.int64), brought]), return_index=True)
        names = pa.concat_arrays([held["doc"].combine_chunks(), bundle["docs"].combine_chunks().flatten()]).take(pa.array(first))
        place = np.searchsorted(rows, np.asarray(held["row"], dtype=np.int64))[place]
        kept_rows, kept_scores, sizes = [], [], []
        by_id = np.empty(len(rows), np.int64)
        by_id[np.asarray(pa.compute.sort_indices(names, null_placement="at_end"))] = np.arange(len(rows))
        for asked, own_rows, own_scores in zip(bundle["asked"].to_pylist(), bundle["rows"].to_numpy(), bundle["scores"].to_numpy(), strict=True):
            scores = np.zeros(len(rows), np.int64)
            scores[np.searchsorted(rows, own_rows)] = own_scores
            rest = 0
            for part in asked:
                if part["owner"] == owner:
                    low, high = np.searchsorted(term, [part["number"], part["number"] + 1])
                    scores[place[low:high]] += part["weight"] * gains[low:high]
                elif part["owner"] > owner:
                    rest += part["weight"] * _UNIT // 1000
            some = np.flatnonzero(scores)
            if len(some) > k:
                # later owners add less than ``rest``, so what lies further below the k-th best is out
                least = np.partition(scores[some], -k)[-k] - rest
                some = some[scores[some] >= least]
            if owner == OWNERS - 1:
                some = some[np.lexsort((by_id[some], -scores[some]))[:k]]
            kept_rows.append(some)
            kept_scores.append(scores[some])
            sizes.append(len(some))
        at = np.concatenate([np.empty(0, np.int64), *kept_rows]).astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        lists = {"rows": pa.array(rows[at]), "docs": names.take(pa.array(at)), "scores": pa.array(np.concatenate([np.empty(0, np.int64), *kept_scores]).astype(np.int64))}
        for name, values in lists.items():
            bundle = bundle.set_column(bundle.column_names.index(name), name, pa.ListArray.from_arrays(ends, values))
        return bundle

    return add

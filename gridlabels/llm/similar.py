"""Groups of documents whose sets of word n-grams are nearly the same.

MinHash signatures are cut into bands; documents that agree on a band are candidates
and are compared on their full n-gram sets.  Texts with equal sets are represented by
one of them.  A large candidate group is cut into blocks, and each pair of blocks is a
separate piece of work that reports how many links each document has and one tree per
group it finds, so neither rows nor memory grow with the number of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlabels.llm.columns import keyed_texts
from gridlabels.llm.words import Words, mix, slices, split_words, window_hashes
from gridlabels.operators.components import connected_components
from gridlabels.session import checkpointed

# Documents of a candidate group that are compared in one piece of work.
BLOCK_ROWS = 1024
# n-grams that are looked at together while counting what documents share.
_COLUMNS = 4096

Batches = Iterator[pa.RecordBatch]


def bands_for(similarity: float, recall: float, rows: int) -> int:
    """Bands of ``rows`` hashes that find a pair of just this similarity with the given probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def similar_documents(docs: DataFrame, similarity: float = 0.8, words: int = 5, recall: float = 0.9995,
                      rows: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The class of each document and how many others it is linked with.

    Two documents are linked if the Jaccard similarity of their sets of ``words``-word
    n-grams is at least ``similarity``; a shorter text is one n-gram.  Classes are the
    connected groups.  Returns one row per input row: the id, ``class_id`` (the smallest
    id of the class) and ``n_links``.

    Null and empty texts are linked with nothing.  A row without an id gets a large
    ``class_id`` derived from its text if no row with an id is in its class.
    """
    texts = keyed_texts(docs, id_col, text_col)
    bands = bands_for(similarity, recall, rows)
    signed = checkpointed(texts.mapInArrow(_signatures(words, bands, rows),
                                           "key long, id long, set1 long, set2 long, bands array<long>"))
    sets = checkpointed(signed.where("set1 is not null").groupBy("set1", "set2")
                        .agg(F.min("key").alias("rep"), F.count("*").alias("copies"), F.first("bands").alias("bands")))

    joined = sets.select("rep", F.explode("bands").alias("bucket"))
    buckets = (joined.groupBy("bucket").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("rep")).alias("who"))
               .where("size > 1").groupBy("size", "who").agg(F.min("bucket").alias("bucket")))
    candidates = joined.join(buckets.select("bucket", "size"), "bucket")
    listed = (candidates.groupBy("rep").agg(F.collect_list(F.struct("bucket", "size")).alias("buckets"))
              .join(sets.select("rep", "copies"), "rep"))
    blocks = F.ceil(F.col("at.size") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64(F.col("rep"), F.lit(1)), blocks).cast("int")
    work = (listed.join(texts.select(F.col("key").alias("rep"), "text").dropDuplicates(["rep"]), "rep")
            .select("rep", "copies", "text", F.col("buckets.bucket").alias("listed"), F.explode("buckets").alias("at"))
            .withColumn("block", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .select("rep", "copies", "text", "listed", "block", F.col("at.bucket").alias("bucket"),
                    F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    cell = ["bucket", "low", "high"]
    found = checkpointed(work.repartition(*cell).sortWithinPartitions(*cell)
                         .mapInArrow(_compared(words, similarity), "rep long, links long, root long"))

    roots = connected_components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    linked = (sets.join(found.groupBy("rep").agg(F.sum("links").alias("links")), "rep", "left")
              .join(roots.withColumnRenamed("node", "rep"), "rep", "left")
              .select("set1", "set2", F.coalesce("root", "rep").alias("class_id"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (signed.select("key", "id", "set1", "set2").join(linked, ["set1", "set2"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("class_id", "key").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))


def _ngrams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of the distinct n-grams, by text; short texts are one n-gram."""
    at, values = window_hashes(words, size)
    owner = words.text[at]
    counts = words.counts()
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            starts, hashes = window_hashes(words, n)
            mine = np.isin(words.text[starts], short)
            owner = np.concatenate([owner, words.text[starts][mine]])
            values = np.concatenate([values, mix(hashes[mine], n)])
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (values[1:] != values[:-1])
    return owner[new], values[new]


def _signatures(size: int, bands: int, rows: int) -> Callable[[Batches], Batches]:
    """Two hashes of each text's n-gram set and the hashes of its MinHash bands."""
    seeds = mix(np.arange(2 * bands * rows, dtype=np.uint64), 11)
    flips, factors = (seeds[:bands * rows] >> np.uint64(32)).astype(np.uint32), seeds[bands * rows:].astype(np.uint32) | np.uint32(1)

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for low, high in slices(batch.column("text")):
                owner, values = _ngrams(split_words(batch.column("text")[low:high]), size)
                full, starts = np.unique(owner, return_index=True)
                n, has = high - low, np.zeros(high - low, bool)
                has[full] = True
                set1, set2, keys = np.zeros(n, np.uint64), np.zeros(n, np.uint64), np.zeros((len(full), bands), np.uint64)
                if len(full):
                    set1[full] = np.add.reduceat(mix(values, 1), starts)
                    set2[full] = np.add.reduceat(mix(values, 2), starts)
                    small = (values >> np.uint64(32)).astype(np.uint32)
                    for i in range(bands * rows):
                        least = np.minimum.reduceat((small ^ flips[i]) * factors[i], starts)
                        keys[:, i // rows] = mix(keys[:, i // rows] ^ least, i // rows)
                ends = np.zeros(n + 1, np.int32)
                ends[1:] = np.cumsum(np.where(has, bands, 0))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key")[low:high], batch.column("id")[low:high].cast(pa.int64()),
                     pa.array(set1.view(np.int64), mask=~has), pa.array(set2.view(np.int64), mask=~has),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.view(np.int64).ravel()))],
                    names=["key", "id", "set1", "set2", "bands"])
    return run


def _shared(owner: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """How many of the values each two of ``n`` owners have in common."""
    out = np.zeros((n, n), np.float32)
    _, place, counts = np.unique(values, return_inverse=True, return_counts=True)
    common = counts > 1
    column = np.cumsum(common) - 1
    kept = common[place]
    owner, place = owner[kept], column[place[kept]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    for low in range(0, int(common.sum()), _COLUMNS):
        a, b = np.searchsorted(place, [low, low + _COLUMNS])
        has = np.zeros((n, int(place[b - 1]) - low + 1), np.float32)
        has[owner[a:b], place[a:b] - low] = 1
        out += has @ has.T
    return out


def _compared(size: int, similarity: float) -> Callable[[Batches], Batches]:
    """Links of the documents of each cell, and for each linked one the smallest it hangs together with."""
    def compare(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        rep, copies, block = (table.column(c).to_numpy() for c in ("rep", "copies", "block"))
        n, texts = len(rep), table.column("text").combine_chunks()
        owners, values = [], []
        for low, high in slices(texts):
            owner, value = _ngrams(split_words(texts[low:high]), size)
            owners.append(owner + low)
            values.append(value)
        owner, value = np.concatenate(owners), np.concatenate(values)
        sizes = np.bincount(owner, minlength=n)
        both = _shared(owner, value, n)
        linked = both >= similarity * (sizes[:, None] + sizes[None, :] - both) - 1e-3
        np.fill_diagonal(linked, False)
        if table.column("low")[0].as_py() != table.column("high")[0].as_py():
            linked &= block[:, None] != block[None, :]
        # a pair that meets in several buckets counts in the smallest
        listed = table.column("listed").combine_chunks()
        holder, bucket = np.repeat(np.arange(n), listed.value_lengths().to_numpy()), listed.flatten().to_numpy()
        earlier = bucket < table.column("bucket")[0].as_py()
        linked &= _shared(holder[earlier], bucket[earlier], n) == 0
        links = linked @ copies.astype(np.float64)
        root, before = rep, None
        while before is None or (root != before).any():
            before, root = root, np.minimum(root, np.where(linked, root[None, :], np.iinfo(np.int64).max).min(axis=1))
        kept = links > 0
        return pa.RecordBatch.from_arrays([pa.array(rep[kept]), pa.array(links[kept].astype(np.int64)), pa.array(root[kept])],
                                          names=["rep", "links", "root"])

    def run(batches: Batches) -> Batches:
        held: list[pa.RecordBatch] = []
        cell = None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(c).to_numpy() for c in ("bucket", "low", "high")])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
            for low, high in zip(cuts, cuts[1:], strict=False):
                now = tuple(keys[:, low].tolist())
                if held and now != cell:
                    yield compare(held)
                    held = []
                cell = now
                held.append(batch.slice(low, high - low))
        if held:
            yield compare(held)
    return run

"""Removal of passages that already occur earlier in the corpus.

Finding the passages: a difference cover holds residues modulo a period such that
every difference is one between two members.  Short word windows are hashed only
where the position's residue is in the cover.  Two equal long windows, wherever they
start, then share one hashed short window at the same place inside both.  Only long
windows around short ones that repeat are compared exactly.

No occurrence is compared with another one directly: occurrences are sorted by hash
and stream past, so the work follows the text and not the size of a group.
Occurrences that repeat inside one slice of documents are settled there, and one of
them stands for the slice, which keeps very common passages from piling up in a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlabels.llm.columns import keyed_texts
from gridlabels.llm.words import slices, split_words, window_hashes

# Period and residues: each difference modulo the period occurs between two residues.
DIFFERENCE_COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 31: (0, 1, 3, 8, 12, 18)}

_PLACE = "doc long, pos int, settled boolean"
Batches = Iterator[pa.RecordBatch]


def remove_repeated_passages(docs: DataFrame, window: int = 20, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Drop every word inside a run of ``window`` words that also starts earlier.

    Earlier means a smaller id, or a smaller position in the same text.  Runs are judged
    on the input, not on what is left.  Returns one row per input row: the id,
    ``n_words``, ``n_removed`` and ``kept_text``, the kept words joined by one space.

    A null or empty text has no words and an empty ``kept_text``.  Rows without an id
    come after all others.  Rows that repeat an id are taken as the same document, so
    they don't make each other repeated.
    """
    texts = keyed_texts(docs, id_col, text_col)
    period = max(p for p in DIFFERENCE_COVERS if p <= max(1, window * 2 // 3))
    by_key = texts.repartition("key").join(_later_copies(texts), "key", "left")

    anchors = texts.select("key", "text").mapInArrow(_anchors(window - period + 1, period), "h1 long, " + _PLACE)
    repeated = (anchors.repartition("h1").sortWithinPartitions("h1")
                .mapInArrow(_streamed(["h1"], with_first=True), "key long, pos int"))
    candidates = by_key.join(_places(repeated), "key", "left").where("places is not null and copy is null")

    windows = (candidates.select("key", "id", "text", "places")
               .mapInArrow(_windows(window, period), "h1 long, h2 int, " + _PLACE))
    later = (windows.repartition("h1").sortWithinPartitions("h1", "h2", "doc", "pos")
             .mapInArrow(_streamed(["h1", "h2"], with_first=False), "key long, pos int"))
    return (by_key.join(_places(later), "key", "left").select("id", "text", "copy", "places")
            .mapInArrow(_kept(window), "id long, n_words long, n_removed long, kept_text string")
            .withColumnRenamed("id", id_col))


def _later_copies(texts: DataFrame) -> DataFrame:
    """Keys of texts that are equal to the text of a smaller key."""
    digests = texts.where("text is not null").select("key", F.md5("text").alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("key").alias("first_key"), F.max("key").alias("last_key"))
    return (digests.join(firsts.where("first_key < last_key"), "digest").where("key > first_key")
            .select("key", F.lit(True).alias("copy")).distinct())


def _places(found: DataFrame) -> DataFrame:
    """The positions of each document in one row; their number is bounded by its words."""
    return found.groupBy("key").agg(F.collect_list("pos").alias("places"))


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))


def _numbers(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def _anchors(size: int, period: int) -> Callable[[Batches], Batches]:
    """Hashes of ``size`` words at covered positions, with those settled that repeat in a slice."""
    covered = np.isin(np.arange(period), DIFFERENCE_COVERS[period])

    def run(batches: Batches) -> Batches:
        for batch in batches:
            keys, texts = _numbers(batch.column("key")), batch.column("text")
            for low, high in slices(texts):
                words = split_words(texts[low:high])
                at, h = window_hashes(words, size)
                pos = at - words.first()[words.text[at]]
                kept = covered[pos % period]
                # 48 bits compress better; a chance repeat only costs an exact comparison
                at, h, pos = at[kept], (h[kept] >> np.uint64(16)).view(np.int64), pos[kept].astype(np.int32)
                doc = keys[low:high][words.text[at]]
                order = np.argsort(h, kind="stable")
                same = h[order][1:] == h[order][:-1]
                repeated, leads = np.zeros(len(h), bool), np.zeros(len(h), bool)
                repeated[order[1:][same]] = repeated[order[:-1][same]] = True
                leads[order[:-1][same]] = True
                leads[order[1:][same]] = False
                n = int(leads.sum())
                # settled rows are dealt by document; a row with position -1 speaks for them
                yield _batch(h1=np.concatenate([np.where(repeated, doc, h), h[leads]]),
                             doc=np.concatenate([doc, doc[leads]]),
                             pos=np.concatenate([pos, np.full(n, -1, np.int32)]),
                             settled=np.concatenate([repeated, np.zeros(n, bool)]))
    return run


def _windows(size: int, period: int) -> Callable[[Batches], Batches]:
    """Hashes of the long windows around repeated anchors; all but the first of a slice are settled."""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            keys, texts, places = _numbers(batch.column("key")), batch.column("text"), batch.column("places")
            for low, high in slices(texts):
                words = split_words(texts[low:high])
                first, part = words.first(), places[low:high]
                sizes = _numbers(part.value_lengths())
                anchor = _numbers(part.flatten()) + np.repeat(first[:-1], sizes)
                anchor = anchor[anchor < np.repeat(first[1:], sizes)]
                near = np.zeros(len(words.hash) + 1, np.int64)
                np.add.at(near, np.maximum(anchor - period + 1, first[words.text[anchor]]), 1)
                np.add.at(near, anchor + 1, -1)
                at, h1 = window_hashes(words, size)
                h2 = window_hashes(words, size, salt=1)[1]
                kept = np.cumsum(near)[at] > 0
                at, h1, h2 = at[kept], h1[kept].view(np.int64), (h2[kept] >> np.uint64(33)).astype(np.int32)
                doc, pos = keys[low:high][words.text[at]], (at - first[words.text[at]]).astype(np.int32)
                order = np.lexsort((pos, doc, h2, h1))
                settled = np.zeros(len(h1), bool)
                settled[order] = _after_first([h1[order], h2[order]], doc[order], pos[order])[0]
                yield _batch(h1=np.where(settled, doc, h1), h2=h2, doc=doc, pos=pos, settled=settled)
    return run


def _after_first(keys: list[np.ndarray], doc: np.ndarray, pos: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted rows: whether the place differs from its group's first, and that first row's number."""
    new = np.ones(len(doc), bool)
    if len(doc):
        new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    first = np.maximum.accumulate(np.where(new, np.arange(len(doc)), 0))
    return (doc != doc[first]) | (pos != pos[first]), first


def _streamed(keys: list[str], with_first: bool) -> Callable[[Batches], Batches]:
    """Places whose keys occur earlier in the sorted stream, and the first of each such group if asked.

    Only the first row of the current group is held between batches.
    """
    names = [*keys, "doc", "pos"]

    def run(batches: Batches) -> Batches:
        held, told = None, False
        for batch in batches:
            settled = _numbers(batch.column("settled"))
            rows = [_numbers(batch.column(n)) for n in names]
            yield _batch(key=rows[-2][settled], pos=rows[-1][settled])
            rows = [r[~settled] for r in rows]
            if not len(rows[0]):
                continue
            if held is not None:
                rows = [np.concatenate([h, r]) for h, r in zip(held, rows, strict=True)]
            later, first = _after_first(rows[:-2], rows[-2], rows[-1])
            if with_first:
                later[first[later]] = True
            last = first[-1]
            out = later & (rows[-1] >= 0)
            if held is not None and told:
                out[0] = False
            told = bool(later[last]) or (told and last == 0)
            held = [r[last:last + 1] for r in rows]
            yield _batch(key=rows[-2][out], pos=rows[-1][out])
    return run


def _kept(window: int) -> Callable[[Batches], Batches]:
    """What is left of each text without the words of the given windows."""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, copy, places in zip(*(batch.column(c) for c in ("text", "copy", "places")), strict=True):
                words = (text.as_py() or "").encode().split()
                gone = 0
                if copy.as_py():
                    gone = len(words) if len(words) >= window else 0
                    left = [] if gone else words
                elif places.is_valid:
                    edges = np.zeros(len(words) + window + 1, np.int64)
                    starts = places.values.to_numpy()
                    starts = np.unique(starts[starts < len(words)])
                    edges[starts] += 1
                    edges[starts + window] -= 1
                    stays = np.cumsum(edges)[:len(words)] == 0
                    left = [w for w, s in zip(words, stays.tolist(), strict=True) if s]
                    gone = len(words) - len(left)
                else:
                    left = words
                n_words.append(len(words))
                n_removed.append(gone)
                kept.append(b" ".join(left).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").cast(pa.int64()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(kept, pa.string())], names=["id", "n_words", "n_removed", "kept_text"])
    return run

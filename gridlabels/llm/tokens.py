"""Token ids in binary shards that give quick access to single documents.

A shard holds each document's ids as a zstandard frame of its own.  All frames use one
dictionary trained on id arrays, which is what makes short documents compress.  After
the frames come the index (id, offset and number of tokens of each document) and a
footer that names the dictionary by its SHA-256.

    frames | ids int64[n] | offsets int64[n + 1] | tokens int64[n] | footer JSON | footer length uint32
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import string
import struct
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

END_ID = 2
DICTIONARY_BYTES = 64 * 1024
_LEVEL = 3
# Training looks at this much of an id array at most.
_SAMPLE_BYTES = 32 * 1024
# Words whose ids a worker process remembers, in about 200 MB.
_KNOWN_WORDS = 1_000_000
# Byte-level models write bytes as visible characters: those that are visible as
# themselves, the others from U+0100 on, in order.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_CHARACTERS = {b: chr(b) for b in _VISIBLE} | {b: chr(0x100 + i) for i, b in enumerate(sorted({*range(256)} - _VISIBLE))}
_ROWS_OUT = 500

Batches = Iterator[pa.RecordBatch]


def _filesystem(folder: str) -> tuple[pa.fs.FileSystem, str]:
    """The store and path of a folder named by a path or by a URI."""
    return pa.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder.rstrip("/")))


class _Ids(dict):
    """Ids of words or marks, encoded when first asked for and remembered up to a number of them."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        self.encode = encode

    def __missing__(self, text: str) -> bytes:
        ids = self.encode(text)
        if len(self) < _KNOWN_WORDS:
            self[text] = ids
        return ids


class _Encoder:
    """Encodes texts, running the byte-pair merges once for each distinct word.

    Byte-level BPE splits a text into pieces before it merges: letters with the space before
    them, and marks.  In a text whose only white space is single spaces and line ends, those
    pieces follow from its words.  All other texts and words take the tokenizer's own way.
    """

    current: tuple[str, _Encoder] | None = None

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        pre = json.loads(definition).get("pre_tokenizer") or {}
        self.by_word = (pre.get("type") == "ByteLevel" and pre.get("use_regex", True) and not pre.get("add_prefix_space")
                        and not json.loads(definition).get("normalizer"))
        self.words, self.marks = _Ids(self._word), _Ids(self._piece)

    @classmethod
    def of(cls, definition: str) -> _Encoder:
        """The encoder of this process; workers that are used again keep it."""
        if cls.current is None or cls.current[0] != definition:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
            cls.current = definition, cls(definition)
        return cls.current[1]

    def _packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{'H' if self.type.itemsize == 2 else 'I'}", *ids)

    def _whole(self, text: str) -> bytes:
        return self._packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _piece(self, piece: str) -> bytes:
        """Ids of one piece of UTF-8, whose bytes are written as the model's characters."""
        written = piece.replace(" ", _BYTE_CHARACTERS[0x20]) if piece.isprintable() and piece.isascii() else piece.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
        return self._packed([t.id for t in self.model.tokenize(written)])

    def _word(self, word: str) -> bytes:
        """Ids of a word and the space before it; a line end or NUL (text start) may stand in for the space."""
        if word.isalpha() and word.isascii():
            return self._piece(" " + word)
        start, text = (word[0], word[1:]) if word[:1] in ("\0", "\n") else (" ", word)
        if text.split() != [text]:
            raise ValueError("white space other than single spaces and line ends")
        letters = text.rstrip(string.punctuation)
        if letters and not (letters.isalpha() and max(letters) < "\u0250"):
            return self._whole(text if start == "\0" else start + text)
        if letters and len(letters) < len(text):
            return self.words[word[:len(letters) - len(text)]] + self.marks[text[len(letters):]]
        return self._piece(" " + text) if start == " " else (self.marks[start] if start == "\n" else b"") + self._piece(text)

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian numbers of ``type``."""
        if self.by_word and text and "\0" not in text:
            try:
                return b"".join(map(self.words.__getitem__, ("\0" + text.replace("\n", " \n")).split(" ")))
            except ValueError:
                pass
        return self._whole(text)


def token_counts(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """Number of tokens of each whole text, without the end id; null and empty texts have none."""
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder.of(shared.value)
        for texts in batches:
            yield pa.array([len(encoder.encode(x.as_py() or "")) // encoder.type.itemsize for x in texts], pa.int64())

    return F.arrow_udf(count, "long")(text.cast("string"))


class TokenShards(NamedTuple):
    folder: str
    dictionary_sha256: str
    shards: list[dict]
    """File, documents, tokens and first token of each shard, in order."""


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def train_dictionary(docs: DataFrame, definition: str, sample_rows: int = 2000, text_col: str = "text") -> bytes:
    """A zstandard dictionary from the id arrays of about ``sample_rows`` texts, drawn by hash.

    Empty if there is too little text to learn from; shards are then written without one.
    """
    scale = 1 << 30
    texts = docs.select(F.col(text_col).cast("string").alias("text")).where("text <> ''")
    share = min(scale, sample_rows * scale // max(docs.count(), 1))
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encoded(batches: Batches) -> Batches:
        encoder = _Encoder.of(shared.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([encoder.encode(x)[:_SAMPLE_BYTES] for x in batch.column(0).to_pylist()], pa.binary())], names=["ids"])

    drawn = texts.where(F.pmod(F.xxhash64("text"), F.lit(scale)) < share).distinct()
    samples = sorted(bytes(r.ids) for r in drawn.mapInArrow(encoded, "ids binary").collect())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID, id_col: str = "doc_id",
                 text_col: str = "text") -> TokenShards:
    """Encode every whole text and write the ids to shards in ``folder``, in ascending order of id.

    ``end_id`` follows each document.  A null text counts as empty.  Rows without an id come
    first, and rows that repeat an id stay, ordered by their text.  The folder must be one that
    all executors reach.  A task that runs again writes a new file; the manifest names those
    that count.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    dictionary = train_dictionary(docs, definition, text_col=text_col)
    digest = hashlib.sha256(dictionary).hexdigest()
    store, path = _filesystem(folder)
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/dictionary-{digest}") as out:
        out.write(dictionary)
    shared = docs.sparkSession.sparkContext.broadcast((definition, dictionary))

    ordered = _texts(docs, id_col, text_col).repartitionByRange("id").sortWithinPartitions("id", "text")
    written = ordered.mapInArrow(_shard_writer(folder, shared, digest, end_id), "part int, file string, docs long, tokens long").collect()
    shards, first = [], 0
    for row in sorted(written):
        shards.append({"file": row.file, "docs": row.docs, "tokens": row.tokens, "first": first})
        first += row.tokens
    with store.open_output_stream(f"{path}/manifest.json") as out:
        out.write(json.dumps({"dictionary_sha256": digest, "shards": shards}).encode())
    return TokenShards(folder, digest, shards)


def _compression(dictionary: bytes) -> dict:
    if not dictionary:
        return {}
    shared = zstandard.ZstdCompressionDict(dictionary)
    shared.precompute_compress(level=_LEVEL)  # else every frame digests the dictionary anew
    return {"dict_data": shared}


def _shard_writer(folder: str, shared: object, digest: str, end_id: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        definition, dictionary = shared.value
        encoder, packer = _Encoder.of(definition), zstandard.ZstdCompressor(level=_LEVEL, **_compression(dictionary))
        end = np.array([end_id], encoder.type).tobytes()
        store, path = _filesystem(folder)
        task = TaskContext.get()
        name = f"tokens-{task.partitionId():06d}-{task.taskAttemptId()}"
        ids, offsets, tokens = [], [0], []
        out = None
        for batch in batches:
            for low in range(0, batch.num_rows, _ROWS_OUT):
                part = batch.slice(low, _ROWS_OUT)
                out = out or store.open_output_stream(f"{path}/{name}")
                ids.append(part.column("id").fill_null(np.iinfo(np.int64).min).to_numpy())
                for encoded in map(encoder.encode, part.column("text").to_pylist()):
                    frame = packer.compress(encoded + end)
                    out.write(frame)
                    offsets.append(offsets[-1] + len(frame))
                    tokens.append(len(encoded) // encoder.type.itemsize + 1)
        if out is None:
            return
        for numbers in (np.concatenate(ids), offsets, tokens):
            out.write(np.asarray(numbers, "<i8").tobytes())
        footer = json.dumps({"docs": len(tokens), "index": offsets[-1], "id_type": encoder.type.str, "dictionary_sha256": digest}).encode()
        out.write(footer + np.array([len(footer)], "<u4").tobytes())
        out.close()
        yield pa.RecordBatch.from_arrays([pa.array([task.partitionId()], pa.int32()), pa.array([name]), pa.array([len(tokens)], pa.int64()),
                                          pa.array([sum(tokens)], pa.int64())], names=["part", "file", "docs", "tokens"])
    return run


class ShardReader:
    """Reads documents of one shard by their number in it."""

    def __init__(self, folder: str, file: str) -> None:
        store, path = _filesystem(folder)
        self.file = store.open_input_file(f"{path}/{file}")
        size = self.file.size()
        length = int(np.frombuffer(self.file.read_at(4, size - 4), "<u4")[0])
        footer = json.loads(self.file.read_at(length, size - 4 - length))
        n, at = footer["docs"], footer["index"]
        index = np.frombuffer(self.file.read_at(8 * (3 * n + 1), at), "<i8")
        self.ids, self.offsets, self.tokens = index[:n], index[n:2 * n + 1], index[2 * n + 1:]
        self.type = np.dtype(footer["id_type"])
        digest = footer["dictionary_sha256"]
        with store.open_input_stream(f"{path}/dictionary-{digest}") as stream:
            dictionary = stream.read()
        if hashlib.sha256(dictionary).hexdigest() != digest:
            raise ValueError(f"the dictionary of {file} is damaged")
        self.unpacker = zstandard.ZstdDecompressor(**_compression(dictionary))

    def read(self, low: int, high: int) -> list[np.ndarray]:
        """The ids of documents ``low`` to ``high`` (exclusive), in one read."""
        start = int(self.offsets[low])
        data = memoryview(self.file.read_at(int(self.offsets[high]) - start, start))
        cuts = (self.offsets[low:high + 1] - start).tolist()
        return [np.frombuffer(self.unpacker.decompress(data[a:b]), self.type) for a, b in zip(cuts, cuts[1:], strict=False)]


def read_tokens(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """All documents of a token folder: the id, ``start`` (tokens before it) and ``ids``.

    ``ids`` is binary: little-endian unsigned 32-bit numbers.
    """
    store, path = _filesystem(folder)
    with store.open_input_stream(f"{path}/manifest.json") as stream:
        shards = json.loads(stream.read())["shards"]
    schema = "id long, start long, ids binary"
    if not shards:
        return spark.createDataFrame([], schema).withColumnRenamed("id", id_col)

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for row in batch.to_pylist():
                reader = ShardReader(folder, row["file"])
                starts = row["first"] + np.concatenate([[0], np.cumsum(reader.tokens)[:-1]])
                for low in range(0, len(reader.ids), _ROWS_OUT):
                    high = min(low + _ROWS_OUT, len(reader.ids))
                    ids = reader.ids[low:high]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids, mask=ids == np.iinfo(np.int64).min), pa.array(starts[low:high]),
                         pa.array([x.astype("<u4").tobytes() for x in reader.read(low, high)], pa.binary())], names=["id", "start", "ids"])

    files = spark.createDataFrame([(s["file"], s["first"]) for s in shards], "file string, first long")
    return files.repartitionByRange(len(shards), "first").mapInArrow(run, schema).withColumnRenamed("id", id_col)

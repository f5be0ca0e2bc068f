"""Aligning the tokens that two tokenizers make of the same texts.

Both tokenizers read a space and the text.  Their tokens are cut into groups at every byte
where a token of each ends, so a group is the smallest stretch that both write in whole
tokens.  The spans that the libraries report give the coarse cuts.  Where several tokens
share a character, spans can't tell where they end, and the tokens' own bytes do.

Words repeat, so a worker aligns each distinct one once: neither tokenizer joins anything
across a single space between other characters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from gridlabels.llm.words import slices
from gridlabels.session import checkpointed, run_folder

# A space between two characters that are not white space.
_BETWEEN = re.compile(r" (?=\S)(?<=\S )")
# Inside a word: behind letters, or behind a single line end.
_INSIDE = re.compile(r"(?<=[^\W\d_])(?=[^\w\s']|\n)|(?<=\S\n)(?=\S)")
_INNER = "a a"
# Words whose alignment a worker remembers, in about 200 MB, and text bytes that it splits together.
_KNOWN_WORDS = 600_000
_SLICE_BYTES = 1_000_000
# Most pairs whose counts are sent to every executor.
FREQUENT_PAIRS = 500_000
_B_BITS = 32

Batches = Iterator[pa.RecordBatch]


class _Numbers(dict):
    """Numbers of words, given when a word is first asked for; ``new`` holds those that nobody has looked at yet."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number


class _Aligner:
    """Alignments of words, made when first met and remembered."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pieces)
        written = {character: byte for byte, character in _byte_characters().items()}
        self.a_bytes = {i: bytes(written[c] for c in token) if all(c in written for c in token) else token.encode()
                        for token, i in self.a.get_vocab(with_added_tokens=True).items()}
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(names)]
        # characters that B never joins to the ones before them can be cut off
        self.joined = {piece[i:i + 2] for piece in names for i in range(len(piece) - 1)}
        self.lines_stand_alone = not any("\n" in piece for piece in names)
        self.forget()

    def forget(self) -> None:
        self.numbers, self.pair_numbers = _Numbers(), _Numbers()
        self.groups: list[str] = []
        # tokens of A and B, groups, links; no groups where the tokens don't give the word back
        self.sizes = np.empty((0, 4), np.int64)
        self.starts, self.links, self.pairs = np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.int64)

    def learn(self) -> None:
        """Align all words that have a number but no alignment yet."""
        new, first = self.numbers.new, len(self.groups)
        made = {}
        for n, word in enumerate(list(new), first):
            parts = self._parts(word)
            if len(parts) > 1:
                # no word has a single space between other characters, so this marks parts inside words
                made[n] = [self.numbers[parts[0]], *[self.numbers[_INNER + part] for part in parts[1:]]]
        whole = [n for n in range(first, first + len(new)) if n not in made]
        texts = [new[n - first] for n in whole]
        by_a = self.a.encode_batch([text[len(_INNER):] if text.startswith(_INNER) else " " + text for text in texts], add_special_tokens=False)
        # B adds a space of its own; a line end keeps it away from a part that has none
        by_b = self.b.encode(["\n" + text[len(_INNER):] if text.startswith(_INNER) else text for text in texts], num_threads=1, return_type="proto")
        self.groups += [""] * len(new)
        sizes, links = np.zeros((len(new), 4), np.int64), []
        for n, text, a, b in zip(whole, texts, by_a, by_b, strict=True):
            inner = text.startswith(_INNER)
            a_ids, pieces = a.ids, [(p.id, p.end) for p in b.pieces]
            b_ids, b_ends = zip(*(pieces[2:] if inner else pieces), strict=True)
            cut = self._cut(text[len(_INNER):] if inner else " " + text, a_ids, a.offsets, b_ids, b_ends, -1 if inner else 1)
            self.groups[n] = ";".join([",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in cut])
            own = [self.pair_numbers[i << _B_BITS | j] for x, y in cut for i in x for j in y]
            sizes[n - first] = len(a_ids), len(b_ids), len(cut), len(own)
            links += own
        self.sizes = np.concatenate([self.sizes, sizes])
        starts = np.cumsum(sizes[:, 3]) - sizes[:, 3] + len(self.links)
        self.starts, self.links = np.concatenate([self.starts, starts]), np.concatenate([self.links, np.array(links, np.int32)])
        if made:
            parts, ends = np.array(list(chain.from_iterable(made.values()))), np.cumsum([len(own) for own in made.values()])
            self.sizes[list(made)] = np.add.reduceat(self.sizes[parts], np.concatenate([[0], ends[:-1]]))
            for n, own in made.items():
                self.groups[n] = ";".join([self.groups[part] for part in own])
                if not all(self.groups[part] for part in own):
                    self.groups[n], self.sizes[n] = "", 0
            broken = self.sizes[np.repeat(list(made), [len(own) for own in made.values()]), 2] == 0
            joined = self._links(parts[~broken])
            own_links = self.sizes[list(made), 3]
            self.starts[list(made)] = np.cumsum(own_links) - own_links + len(self.links)
            self.links = np.concatenate([self.links, joined])
        self.pairs = np.concatenate([self.pairs, np.array(self.pair_numbers.new, np.int64)])
        self.numbers.new, self.pair_numbers.new = [], []

    def _links(self, words: np.ndarray) -> np.ndarray:
        """Pair numbers of all links of some words, in order."""
        n = self.sizes[words, 3]
        return self.links[np.repeat(self.starts[words] - np.cumsum(n) + n, n) + np.arange(n.sum())]

    def _parts(self, word: str) -> list[str]:
        """Parts of a word that neither tokenizer joins, such as letters and the marks behind them."""
        if word.isalnum() or not self.lines_stand_alone or word.startswith(_INNER):
            return [word]
        cuts = [m.start() for m in _INSIDE.finditer(word) if word[m.start() - 1:m.start() + 1] not in self.joined]
        return [word[i:j] for i, j in zip([0, *cuts], [*cuts, len(word)], strict=True)]

    def _cut(self, text: str, a_ids: list[int], a_spans: list[tuple[int, int]], b_ids: tuple[int, ...], b_ends: tuple[int, ...],
             shift: int) -> list[tuple[list[int], tuple[int, ...]]]:
        """Groups of ids; none if the tokens of either side are not the text."""
        raw = text.encode()
        a_bytes, b_bytes = [self.a_bytes[i] for i in a_ids], [self.b_bytes[i] for i in b_ids]
        if b"".join(a_bytes) != raw or b"".join(b_bytes) != raw:
            return []
        if len(a_ids) == 1 or len(b_ids) == 1:
            return [(a_ids, b_ids)]
        # spans are in characters for A, and for B in bytes without the space that it adds
        a_ends, b_ends = [end for _, end in a_spans], [end + shift for end in b_ends]
        if len(raw) > len(text):
            byte_at = [0, *accumulate([len(c.encode()) for c in text])]
            a_ends = [byte_at[end] for end in a_ends]
            # tokens that share a character have one end; their own bytes tell them apart
            if len({*a_ends}) < len(a_ends):
                a_ends = list(accumulate(map(len, a_bytes)))
        if len({*b_ends}) < len(b_ends):
            b_ends = list(accumulate(map(len, b_bytes)))
        groups, i, j = [], 0, 0
        places = {end: k for k, end in enumerate(b_ends, 1)}
        for k, end in enumerate(a_ends, 1):
            if end in places:
                groups.append((a_ids[i:k], b_ids[j:places[end]]))
                i, j = k, places[end]
        return groups

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """Numbers of A tokens, B tokens, groups and links, the groups, and the distinct pairs with their times, of each text."""
        if len(self.groups) > _KNOWN_WORDS:
            self.forget()
        words = [list(map(self.numbers.__getitem__, _BETWEEN.split(text))) if text else [] for text in texts]
        if self.numbers.new:
            self.learn()
        word, text = np.array(list(chain.from_iterable(words)), dtype=np.int64), np.repeat(np.arange(len(texts)), list(map(len, words)))
        whole = np.ones(len(texts), bool)
        whole[text[self.sizes[word, 2] == 0]] = False
        groups = [";".join(map(self.groups.__getitem__, own)) if w else "" for own, w in zip(words, whole.tolist(), strict=True)]
        word, text = word[whole[text]], text[whole[text]]
        totals = [np.bincount(text, column, len(texts)).astype(np.int64) for column in self.sizes[word].T]
        keys, times = np.unique(np.repeat(text, self.sizes[word, 3]) * (len(self.pairs) + 1) + self._links(word), return_counts=True)
        ends = np.searchsorted(keys, np.arange(len(texts) + 1) * (len(self.pairs) + 1)).astype(np.int32)
        return [*map(pa.array, totals), pa.array(groups, pa.string()), pa.ListArray.from_arrays(ends, self.pairs[keys % (len(self.pairs) + 1)]),
                pa.ListArray.from_arrays(ends, times.astype(np.int32))]


def _byte_characters() -> dict[int, str]:
    """The visible character by which byte-level models write each byte."""
    visible = {ord(c) for c in ByteLevel.alphabet() if ord(c) < 0x100}
    hidden = sorted(set(range(0x100)) - visible)
    return {b: chr(b) for b in visible} | {b: chr(0x100 + i) for i, b in enumerate(hidden)}


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: bytes) -> _Aligner:
    """The aligner of this process; workers that are used again keep it."""
    return _Aligner(byte_level, pieces)


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Aligned tokens of every row's space and text by two tokenizers, A and B.

    ``byte_level_file`` is a definition of the tokenizers library whose model is byte-level (A),
    ``piece_file`` a sentencepiece model that adds the space itself (B).  Returns one row per input
    row: the id, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links`` (pairs of an A and a B token of
    one group), ``groups`` (ids like ``a1,a2|b1;a3|b2,b3`` in order) and ``pairs`` (each distinct pair,
    A's id in the upper 32 bits, and how many ``times`` it is linked).

    Strings of special tokens in a text are plain text.  A null or empty text, and one that the
    tokens of either side don't give back, has no tokens: zeros and an empty ``groups``.
    """
    with open(byte_level_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        models = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    numbers = [StructField(name, LongType()) for name in ("n_a", "n_b", "n_groups", "n_links")]
    schema = StructType([StructField(id_col, docs.schema[id_col].dataType), *numbers, StructField("groups", StringType()),
                         StructField("pair_ids", ArrayType(LongType())), StructField("pair_times", ArrayType(IntegerType()))])

    def aligned(batches: Batches) -> Batches:
        aligner = _aligner(*models.value)
        for batch in batches:
            for low, high in slices(batch.column(1), _SLICE_BYTES):
                columns = aligner.align(batch.column(1)[low:high].to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column(0)[low:high], *columns], names=schema.names)

    found = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text")).mapInArrow(aligned, schema)
    return found.select(*schema.names[:6], F.arrays_zip(F.col("pair_ids").alias("pair"), F.col("pair_times").alias("times")).alias("pairs"))


def count_links(aligned: DataFrame, max_frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """Add to ``align_tokens`` rows how common their links are among all documents.

    A pair's count is the number of rows that link it.  ``count_sum`` adds up the counts of a row's
    links, ``n_best`` counts its links whose A token has no more common partner.  The rows are
    stored first, so leave out columns that aren't needed, such as ``groups``.

    A pair that holds at least one in ``max_frequent`` of all row-pair entries is frequent, so there
    are at most that many, and every executor can hold them.  The others are joined by shuffling,
    and none of them is a hot key.
    """
    spark = aligned.sparkSession
    folder = run_folder(spark, "aligned")
    aligned.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    numbered = spark.read.parquet(folder)
    links = numbered.select("_row", F.inline("pairs"))
    counts = checkpointed(links.groupBy("pair").agg(F.count(F.lit(1)).alias("n")))
    token = F.shiftright("pair", _B_BITS)
    # at most one row for each entry of A's vocabulary
    most = counts.groupBy(token.alias("token")).agg(F.max("n").alias("most"))
    marked = checkpointed(counts.withColumn("token", token).join(F.broadcast(most), "token")
                          .select("pair", "n", (F.col("n") == F.col("most")).alias("best")))
    least = -(-(marked.agg(F.sum("n")).first()[0] or 0) // max_frequent)
    looked_up = links.join(F.broadcast(marked.where(F.col("n") >= least)), "pair", "left")
    rare = looked_up.where("n IS NULL").select("_row", "pair", "times").join(marked.where(F.col("n") < least), "pair")
    sums = (looked_up.where("n IS NOT NULL").unionByName(rare).groupBy("_row")
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                 F.sum(F.col("times") * F.col("n")).alias("count_sum")))
    return (numbered.drop("pairs").join(sums, "_row", "left").drop("_row")
            .withColumns({c: F.coalesce(c, F.lit(0)) for c in ("n_best", "count_sum")}))

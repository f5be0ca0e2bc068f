"""Finding benchmark passages in documents by winnowed fingerprints.

Both sides hash every run of ``GRAM`` words and keep the smallest hash of each sliding
group, so two texts that share a passage of ``window`` words keep a common hash inside
it.  Hashes meet in a join of narrow rows; each meeting is then extended to full
windows and compared word by word, so a chance meeting of hashes changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 5
# A word is a run of digits, letters and anything beyond ASCII.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Fingerprints hold a word position in the low bits and a hash above it.
_PLACE_BITS = 31
_PLACE_MASK = (1 << _PLACE_BITS) - 1


def find_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id",
                            text_col: str = "text", item_id_col: str = "item_id",
                            item_text_col: str = "text") -> DataFrame:
    """Words of each document that lie in a passage of a benchmark item.

    A passage is ``window`` consecutive words of an item, or a whole item of fewer words.
    Only A-Z are lower-cased.  Returns one row per input row: the id, ``n_words``,
    ``hit_words`` (sorted word positions inside passages, from 0) and ``items`` (sorted
    ids, as text, of the items with a passage in it).

    Null and empty texts have no words, and items without words match nothing.  An item
    without an id still marks words.  Rows that repeat an id are documents of their own.
    """
    if window < GRAM:
        raise ValueError(f"a window holds at least {GRAM} words")
    texts = docs.select(F.xxhash64(id_col, text_col).alias("key"), F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    parts = items.select(F.xxhash64(item_text_col).alias("item"), F.col(item_id_col).cast("string").alias("item_id"),
                         _words(item_text_col).alias("item_words")).where("size(item_words) > 0").distinct()

    reach = window - GRAM
    hits = (_fingerprints(texts.select("key", _words("text").alias("words")), window)
            .join(_fingerprints(items.select(F.xxhash64(item_text_col).alias("item"), _words(item_text_col).alias("words")), window)
                  .withColumnRenamed("place", "item_place"), "hash")
            .select("key", "item", "place", "item_place", F.lit(window).alias("n"), F.lit(reach).alias("reach")))
    lengths = sorted(r.n for r in parts.where(F.size("item_words") < window)
                     .select(F.size("item_words").alias("n")).distinct().collect())
    for n in lengths:
        hits = hits.unionByName(_whole_item_hits(texts, parts.where(F.size("item_words") == n), n))

    # a document's words are split once, and each meeting takes along only those around it
    meetings = hits.groupBy("key").agg(F.collect_set(F.struct("item", "place", "item_place", "n", "reach")).alias("meetings"))
    met = (meetings.join(texts.select("key", "text").dropDuplicates(["key"]), "key")
           .select("key", _words("text").alias("words"), "meetings").select("key", F.inline(F.transform("meetings", _with_words_around)))
           .join(parts, "item"))
    starts = F.transform(F.filter(F.sequence(F.lit(0), "reach"), _same_window), lambda s: F.col("place") - s)
    covered = F.flatten(F.transform(starts, lambda p: F.sequence(p, p + F.col("n") - 1)))
    found = (met.select("key", "item_id", F.explode(covered).alias("word")).groupBy("key")
             .agg(F.array_sort(F.collect_set("word")).alias("hit_words"), F.array_sort(F.collect_set("item_id")).alias("items")))
    counted = texts.select("key", "id", F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("n_words"))
    return (counted.join(found, "key", "left")
            .select(F.col("id").alias(id_col), "n_words",
                    F.coalesce("hit_words", F.expr("cast(array() as array<int>)")).alias("hit_words"),
                    F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items")))


def _words(text: str) -> Column:
    lowered = F.translate(F.col(text).cast("string"), _UPPER, _LOWER)
    return F.array_remove(F.coalesce(F.split(lowered, _BETWEEN_WORDS), F.array().cast("array<string>")), "")


def _gram_hash(word: Column, at: Column, n: int) -> Column:
    """Hash of the ``n`` words from position ``at`` of column ``words``."""
    return F.xxhash64(word, *[F.get("words", at + i) for i in range(1, n)])


def _fingerprints(texts: DataFrame, window: int) -> DataFrame:
    """``hash`` and ``place`` of the kept fingerprints; replaces the column ``words``."""
    group = window - GRAM + 1
    grams = F.transform(F.col("words"), lambda w, i: _gram_hash(w, i, GRAM).bitwiseAND(F.lit(~_PLACE_MASK)).bitwiseOR(i.cast("long")))
    # the last GRAM - 1 positions hold no full gram
    least = F.transform(F.slice("grams", 1, F.size("grams") - (window - 1)),
                        lambda g, i: F.least(g, *[F.get("grams", i + k) for k in range(1, group)]) if group > 1 else g)
    kept = [c for c in texts.columns if c != "words"]
    return (texts.where(F.size("words") >= window).select(*kept, grams.alias("grams"))
            .select(*kept, F.explode(F.array_distinct(least)).alias("print"))
            .select(*kept, F.shiftright("print", _PLACE_BITS).alias("hash"),
                    F.col("print").bitwiseAND(F.lit(_PLACE_MASK)).cast("int").alias("place")))


def _whole_item_hits(texts: DataFrame, parts: DataFrame, n: int) -> DataFrame:
    """Every place of a document whose ``n`` words hash like a whole item of ``n`` words."""
    def grams(df: DataFrame, column: str) -> DataFrame:
        hashed = F.transform(F.col("words"), lambda w, i: _gram_hash(w, i, n))
        return (df.where(F.size("words") >= n).select(column, hashed.alias("grams"))
                .select(column, F.posexplode(F.slice("grams", 1, F.size("grams") - (n - 1))).alias("place", "hash")))

    short = grams(parts.withColumnRenamed("item_words", "words"), "item").drop("place")
    return (grams(texts.select("key", _words("text").alias("words")), "key").join(short, "hash")
            .select("key", "item", "place", F.lit(0).alias("item_place"), F.lit(n).alias("n"), F.lit(0).alias("reach")))


def _with_words_around(met: Column) -> Column:
    """A meeting and the words of all windows that it may lie in, from word ``first`` on."""
    first = F.greatest(met["place"] - met["reach"], F.lit(0))
    length = F.least(met["place"] + met["n"], F.size("words")) - first
    return F.struct(*[met[c].alias(c) for c in ("item", "place", "item_place", "n", "reach")], first.alias("first"),
                    F.slice("words", first + 1, length).alias("around"))


def _same_window(back: Column) -> Column:
    """Whether the windows that begin ``back`` words before the meeting are full and equal."""
    here, there = F.col("place") - back, F.col("item_place") - back
    fits = (here >= 0) & (there >= 0) & (there + F.col("n") <= F.size("item_words"))
    return fits & (F.slice("around", F.greatest(here - F.col("first"), F.lit(0)) + 1, F.col("n"))
                   == F.slice("item_words", F.greatest(there, F.lit(0)) + 1, F.col("n")))

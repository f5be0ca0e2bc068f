"""The operators applied to a corpus folder.

A corpus folder holds Parquet tables: ``documents`` (doc_id, text, lang, source),
``pages`` (page_id, url), ``benchmark`` (item_id, text) and ``labels`` (doc_id, quality).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlabels.llm.alignment import align_tokens, count_links
from gridlabels.llm.decontaminate import find_benchmark_passages
from gridlabels.llm.languages import fit_languages
from gridlabels.llm.languages import identify_languages as identify
from gridlabels.llm.mixing import mix_sources
from gridlabels.llm.quality import fit_quality
from gridlabels.llm.quality import score_quality as score
from gridlabels.llm.repeats import remove_repeated_passages as remove_passages
from gridlabels.llm.rules import apply_rules
from gridlabels.llm.search import rank_documents
from gridlabels.llm.shards import assign_shards
from gridlabels.llm.similar import similar_documents as similar
from gridlabels.llm.tokens import read_tokens, token_counts, write_tokens
from gridlabels.llm.urls import ALLOW, BLOCK, Rule
from gridlabels.llm.urls import judge_urls as judge
from gridlabels.session import checkpointed, run_folder
from gridlabels.sources.tables import load

TOKENIZER, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Texts that no cutoff can save: very short ones, and those that mostly repeat themselves.
ALWAYS_REJECTED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
SHARDS = 40
RULES = [Rule(ALLOW, "com", "/"), Rule(BLOCK, "example.com", "/en/"), Rule(ALLOW, "www.example.com", "/en/"),
         Rule(BLOCK, "net", "/es/"), Rule(BLOCK, "net", "/fr/")]
# Share of the tokens by kind of text, and by language within prose.
MIXTURE = {("prose",): 0.9, ("table",): 0.1, ("prose", "en"): 0.55, ("prose", "de"): 0.15, ("prose", "es"): 0.15, ("prose", "fr"): 0.15}
LEVELS = ["domain", "lang", "source"]


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from four of five folds."""
    docs = load(spark, root, "documents")
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without runs of 20 words that occur earlier."""
    return (remove_passages(load(spark, root, "documents"), window=20)
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items."""
    found = find_benchmark_passages(load(spark, root, "documents"), load(spark, root, "benchmark"), window=10)
    return found.select("doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"))


def tokenize_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token shards and check-sum what is read back from them."""
    return _tokenized(spark, load(spark, root, "documents"))


def _tokenized(spark: SparkSession, docs: DataFrame) -> DataFrame:
    folder = run_folder(spark, "tokens")
    write_tokens(docs, folder, _tokenizer_file())
    return (read_tokens(spark, folder)
            .select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")))


def _tokenizer_file(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, root: str, map_folder: str | None = None) -> DataFrame:
    """Put all documents in 40 shards of nearly equal bytes, by the slot map kept in ``map_folder``."""
    placed = assign_shards(load(spark, root, "documents"), SHARDS, map_folder=map_folder or run_folder(spark, "slots"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return similar(load(spark, root, "documents"))


def judge_urls(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by rules and learned path templates."""
    return judge(load(spark, root, "pages"), RULES)


def with_domain(docs: DataFrame) -> DataFrame:
    """Add ``domain``: ``table`` for texts with cells between bars, else ``prose``."""
    return docs.withColumn("domain", F.when(F.contains(F.col("text"), F.lit(" | ")), "table").otherwise("prose"))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How often each document enters a mixture of half of all tokens, in up to four epochs."""
    return _mixed(spark, load(spark, root, "documents"), kept_share=0.5, epochs=4)


def _mixed(spark: SparkSession, docs: DataFrame, **settings: object) -> DataFrame:
    """The mixture, with its budget in the tokens that are written in the end."""
    counted = with_domain(docs).withColumn("_tokens", token_counts(spark, F.col("text"), _tokenizer_file()))
    return mix_sources(counted, LEVELS, MIXTURE, tokens_col="_tokens", **settings)


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from two of three folds."""
    docs = load(spark, root, "documents")
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    model = fit_quality(docs.where(~held_out), load(spark, root, "labels").where(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def judge_by_rules(spark: SparkSession, root: str) -> DataFrame:
    """Keep or reject every document by rules that lose at most 2 % of the good ones of a language."""
    judged = apply_rules(load(spark, root, "documents"), load(spark, root, "labels"), ALWAYS_REJECTED, max_loss=0.02)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def search_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best."""
    return rank_documents(load(spark, root, "documents"), load(spark, root, "benchmark"), k=20)


def align_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers fit together in every document, and how common their links are."""
    aligned = align_tokens(load(spark, root, "documents"), _tokenizer_file(), _tokenizer_file(PIECES))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return count_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


# Stages of a corpus build: each takes the documents that the one before kept.  Ids may be
# missing or repeated, so rows are told apart by a number of their own.
ROW = "row_number"


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, and number the others."""
    model = fit_quality(docs, load(spark, root, "labels"))
    kept = score(docs, model, tuple(c for c in docs.columns if c != ROW), score_col="_score").where("_score >= 0.5").drop("_score")
    return kept.withColumn(ROW, F.monotonically_increasing_id())


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class."""
    docs = _numbered(docs)
    classes = similar(docs, id_col=ROW).where("n_links > 0").select(ROW, "class_id")
    linked = checkpointed(classes.join(docs.select(ROW, "doc_id"), ROW))
    first = linked.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)).alias("first"))
    return _without(docs, linked.join(first.select(f"first.{ROW}"), ROW, "left_anti"))


def keep_unleaked(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    docs = _numbered(docs)
    found = find_benchmark_passages(docs, load(spark, root, "benchmark"), id_col=ROW)
    return _without(docs, found.where("size(hit_words) > 0"))


def keep_mixture(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents of a mixture of nine tenths of the tokens, without repeats."""
    docs = _numbered(docs)
    return _without(docs, _mixed(spark, docs, kept_share=0.9, id_col=ROW).where("copies = 0"))


def write_corpus(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the documents as token shards and return what is read back."""
    return _tokenized(spark, docs)


def _numbered(docs: DataFrame) -> DataFrame:
    """Documents with a number for each row, stored so that it stays the same."""
    return docs if ROW in docs.columns else checkpointed(docs.withColumn(ROW, F.monotonically_increasing_id()))


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """Rows whose number is not among ``gone``."""
    return docs.join(gone.select(ROW), ROW, "left_anti")

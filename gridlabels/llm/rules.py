"""Quality rules whose cutoffs keep the loss of good documents under a stated limit.

A rule rejects documents in which a measure lies above a cutoff.  Cutoffs are set for each
stratum, such as a language, from documents with labels.  One half of the good ones proposes a
ladder of cutoffs, from lenient to strict.  The other half tests each step: an exact binomial
test must show that it rejects at most the allowed share of good documents.  Steps are tested in
order up to the first that fails, and the strata share the error probability, so all cutoffs
hold together with the stated confidence.

Everything is a built-in expression or an aggregate; texts are read once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlabels.operators.common import broadcast_dimension
from gridlabels.session import checkpointed

STEPS = 20
# Strata whose cutoffs are sent to every executor, at most 10 MB; more are joined by shuffling.
MAX_SENT_STRATA = 5_000
WINDOW = 3
_SPACES = r"[\x20\x09-\x0D]+"
_SYMBOLS = r"[#*$%&|<>]"
# Each measure grows as texts get worse.
MEASURES = {
    "symbols": "n_symbols / n_chars",
    "repeated lines": "n_dup_lines / n_lines",
    "repeated words": "n_repeat_words / n_words",
    "capitals": "n_capitals / n_chars",
    "calls": "n_calls / n_words",
    "long words": "word_chars / n_words",
    "short words": "-word_chars / n_words",
}


def count_texts(docs: DataFrame, columns: list[str | Column], text_col: str = "text") -> DataFrame:
    """``columns`` of every row and counts of its whole text, in which words are parted by ASCII white space.

    ``n_words``, ``word_chars`` (characters in words), ``n_chars``, ``n_symbols``, ``n_capitals``, ``n_calls``
    (exclamation marks), ``n_lines`` (with a word), ``n_dup_lines`` (those equal to an earlier one) and
    ``n_repeat_words`` (words in runs of three that occur more than once).  A null text has none of them.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_text")
    kept = docs.select(*columns, text)
    names = kept.columns[:-1]
    lines = F.filter(F.split("_text", "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    counted = kept.select(
        *names, F.length("_text").cast("long").alias("n_chars"), F.array_remove(F.split("_text", _SPACES), "").alias("_words"), lines.alias("_lines"),
        *[F.regexp_count("_text", F.lit(p)).cast("long").alias(c) for c, p in (("n_symbols", _SYMBOLS), ("n_capitals", "[A-Z]"), ("n_calls", "!"))],
        F.length(F.regexp_replace("_text", _SPACES, "")).cast("long").alias("word_chars"))
    names += ["n_chars", "n_symbols", "n_capitals", "n_calls", "word_chars"]

    # runs of words next to an equal one, once sorted, occur more than once
    runs = F.transform("_words", lambda w, i: F.struct(F.xxhash64(w, *[F.get("_words", i + k) for k in range(1, WINDOW)]).alias("run"), i.alias("at")))
    sorted_runs = counted.select(*names, F.size("_words").cast("long").alias("n_words"), F.size("_lines").cast("long").alias("n_lines"),
                                 (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                                 F.sort_array(F.slice(runs, 1, F.greatest(F.size("_words") - (WINDOW - 1), F.lit(0)))).alias("_runs"))
    names += ["n_words", "n_lines", "n_dup_lines"]
    twice = F.filter("_runs", lambda r, i: F.coalesce(r.run == F.get("_runs", i - 1).run, F.lit(False)) | F.coalesce(r.run == F.get("_runs", i + 1).run, F.lit(False)))
    places = sorted_runs.select(*names, F.sort_array(F.transform(twice, lambda r: r["at"])).alias("_places"))
    # a run covers its words up to the start of the next one
    covered = F.transform("_places", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_places", i + 1) - p, F.lit(WINDOW))))
    return places.select(*names, F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_repeat_words"))


def _log_factorial(n: Column) -> Column:
    """ln n! by Stirling's series, taken ten further on, where it is exact to the last digits."""
    x = n + F.lit(10.0)
    series = x * F.log(x) - x + F.log(x * (2 * math.pi)) / 2 + 1 / (12 * x) - 1 / (360 * F.pow(x, F.lit(3))) + 1 / (1260 * F.pow(x, F.lit(5)))
    product = F.lit(1.0)
    for i in range(1, 11):
        product = product * (n + i)
    return series - F.log(product)


def at_most(k: Column, n: Column, share: float) -> Column:
    """Probability of at most ``k`` hits in ``n`` draws that each hit with probability ``share``.

    1 where ``k`` reaches the expected number.  Below it terms fall off from ``k`` downwards, and
    those further than ten times the root of ``k`` away are below the last digit.
    """
    k, n = k.cast("double"), n.cast("double")
    top = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * math.log(share) + (n - k) * math.log1p(-share))
    steps = F.sequence(F.lit(0), F.least(k, F.ceil(10 * F.sqrt(k)) + 50).cast("int"))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("total"))
    total = F.aggregate(steps, start, lambda s, i: F.struct(
        (s.term * (k - i) * (1 - share) / ((n - k + i + 1) * share)).alias("term"), (s.total + s.term).alias("total")), lambda s: s.total)
    return F.when(k < n * share, F.least(top * total, F.lit(1.0))).otherwise(1.0)


def fit_cutoffs(measured: DataFrame, strata: str, label: str, max_loss: float = 0.02, error: float = 0.05) -> DataFrame:
    """Cutoffs for each stratum that reject at most ``max_loss`` of its good documents.

    ``measured`` has a column ``measures`` (array of doubles), the stratum, a label (1 for good, 0
    for bad) and ``half`` (whether the row tests or proposes).  With probability 1 - ``error`` the limit
    holds in all strata.  Returns the stratum, ``cutoffs`` (null where a measure rejects nothing),
    ``step`` (how strict, 0 for no rejections), ``n_good`` and ``n_lost`` of the test.

    A measure is left out of a stratum unless its strictest cutoff rejects a larger share of bad
    than of good documents.  A stratum with too few labels to prove anything rejects nothing.
    """
    n_measures = len(MEASURES)
    good, value = F.col(label) == 1, [F.get("measures", F.lit(i)) for i in range(n_measures)]
    shares = [1 - 2 * max_loss * step / STEPS / n_measures for step in range(1, STEPS + 1)]
    proposing = measured.where(~F.col("half"))
    percentiles = F.array(*[F.percentile_approx(v, shares, 10_000) for v in value])
    ladders = broadcast_dimension(checkpointed(proposing.where(good).groupBy(strata).agg(percentiles.alias("ladders"))), MAX_SENT_STRATA)
    # how often the strictest cutoff of each measure rejects good and bad documents
    above = [F.get(F.get("ladders", F.lit(i)), F.lit(STEPS - 1)) < v for i, v in enumerate(value)]
    useful = F.array(*[F.coalesce(F.avg(F.when(~good, a.cast("int"))) > F.avg(F.when(good, a.cast("int"))), F.lit(False)) for a in above])
    chosen = proposing.join(ladders, strata).groupBy(strata).agg(F.first("ladders").alias("ladders"), useful.alias("useful"))
    ladders = checkpointed(chosen.select(strata, F.zip_with("ladders", "useful", lambda ladder, use: F.when(use, ladder)).alias("ladders")))
    sent = broadcast_dimension(ladders, MAX_SENT_STRATA)

    def rejected(step: int) -> Column:
        return F.greatest(F.lit(0), *[F.coalesce((v > F.get(F.get("ladders", F.lit(i)), F.lit(step))).cast("int"), F.lit(0)) for i, v in enumerate(value)])

    tested = (measured.where(F.col("half") & good).join(sent, strata).groupBy(strata)
              .agg(F.count(F.lit(1)).alias("n_good"), F.array(*[F.sum(rejected(step)) for step in range(STEPS)]).alias("lost")))
    each = error / max(ladders.count(), 1)
    passed = F.transform("lost", lambda k: at_most(k, F.col("n_good"), max_loss) <= each)
    first_failed = F.array_position(passed, False)
    return (ladders.join(tested.withColumn("step", F.when(first_failed > 0, first_failed - 1).otherwise(STEPS).cast("int")), strata, "left")
            .select(strata, F.transform("ladders", lambda ladder: F.get(ladder, F.col("step") - 1)).alias("cutoffs"), F.coalesce("step", F.lit(0)).alias("step"),
                    F.coalesce("n_good", F.lit(0)).alias("n_good"), F.coalesce(F.get("lost", F.col("step") - 1), F.lit(0)).alias("n_lost")))


def apply_rules(docs: DataFrame, labels: DataFrame, base: str, strata: str = "lang", max_loss: float = 0.02, error: float = 0.05,
                id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """Judge every document by a fixed ``base`` rule and by rules with learned cutoffs.

    ``base`` is an SQL condition on the counts of ``count_texts`` that always rejects; the limit on
    losses is for the good documents that pass it.  Returns the id, the stratum, the counts,
    ``base_failed``, ``measures``, ``cutoffs`` and ``kept``.

    A missing stratum is one of its own.  Labels count for every row with their id; ids with
    contradicting labels and rows without an id have none.  Null and empty texts have measures of 0.
    """
    stratum = F.coalesce(F.col(strata).cast("string"), F.lit("")).alias("stratum")
    measures = F.array(*[F.coalesce(F.expr(f"try_divide({m.replace(' / ', ', ')})"), F.lit(0.0)) for m in MEASURES.values()])
    counted = count_texts(docs, [F.col(id_col).alias("id"), stratum], text_col)
    counted = checkpointed(counted.select("*", F.expr(base).alias("base_failed"), measures.alias("measures")))
    known = (labels.groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).alias("label"), F.max(label_col).alias("_most"))
             .where("id IS NOT NULL AND label = _most").select("id", "label"))
    labelled = (counted.where("NOT base_failed").join(known, "id")
                .select("stratum", "measures", "label", (F.pmod(F.xxhash64("id"), F.lit(2)) == 0).alias("half")))
    cutoffs = fit_cutoffs(checkpointed(labelled), "stratum", "label", max_loss, error).select("stratum", "cutoffs")
    rejects = F.exists(F.arrays_zip(F.col("measures").alias("m"), F.col("cutoffs").alias("c")), lambda x: F.coalesce(x.m > x.c, F.lit(False)))
    return (counted.join(broadcast_dimension(checkpointed(cutoffs), MAX_SENT_STRATA), "stratum", "left")
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(rejects, F.lit(False))).withColumnRenamed("id", id_col))

"""Agreement between scraped county-hour labels and the official series.

Pairs come from an equi-join on (fips, time_block).  Measures are plain
aggregates (partial, then final), so they run at any size; Spearman ranks are
computed from a per-value histogram with a two-level running count instead of
sorting all pairs in one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlabels.functions.timeparse import block_floor
from gridlabels.session import checkpointed

DEFAULT_THRESHOLD = 100
A, B = "customers_out_scraped", "customers_out_official"


def align_series(labels: DataFrame, official: DataFrame, how: str = "inner") -> DataFrame:
    """Scraped labels paired with official values on (fips, time_block).

    ``official`` is already read by ``read_official_series`` (padded text fips,
    UTC hours).  Repeated official rows repeat the label.  With ``how='full'``
    a ``side`` column tells 'both', 'scraped' or 'official'.
    """
    left = labels.select("fips", "time_block", F.col("customers_out").alias(A),
                         F.lit(True).alias("_l"))
    right = official.select("fips", "time_block", F.col("customers_out").alias(B),
                            F.lit(True).alias("_r"))
    if how == "inner":
        return left.join(right, ["fips", "time_block"], "inner").select("fips", "time_block", A, B)
    if how != "full":
        raise ValueError("how must be 'inner' or 'full'")
    joined = left.join(right, ["fips", "time_block"], "full")
    side = (F.when(F.col("_l") & F.col("_r"), "both")
            .when(F.col("_l"), "scraped").otherwise("official"))
    return joined.select("fips", "time_block", A, B, side.alias("side"))


def _pearson(a: Column, b: Column) -> Column:
    """Sample Pearson correlation; null when undefined (under two pairs, constant side)."""
    return F.try_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b))


def _flags(threshold: int) -> tuple[Column, Column]:
    fa = F.coalesce(F.col(A) >= threshold, F.lit(False))
    fb = F.coalesce(F.col(B) >= threshold, F.lit(False))
    return fa, fb


def coverage_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n_overlap"),
        F.count_distinct("fips").alias("n_counties"),
        F.avg(A).alias("mean_a"),
        F.avg(B).alias("mean_b"),
    ]


def _ratio() -> Column:
    """sum(a) / sum(non-null b); null when that sum is 0 or there are no pairs."""
    return F.try_divide(F.sum(F.col(A)).cast("double"), F.sum(F.col(B)).cast("double"))


def coverage_ratio(pairs: DataFrame) -> DataFrame:
    """Overlap size, distinct counties, both means and sum(a) / sum(non-null b)."""
    return pairs.agg(*coverage_measures(), _ratio().alias("ratio"))


def pearson_agreement(pairs: DataFrame) -> DataFrame:
    both = pairs.where(F.col(A).isNotNull() & F.col(B).isNotNull())
    return both.agg(F.count(F.lit(1)).alias("n_pairs"),
                    _pearson(F.col(A).cast("double"), F.col(B).cast("double")).alias("pearson"))


def average_ranks(values: DataFrame, col: str, bucket_width: float = 1024.0) -> DataFrame:
    """(``col``, ``rank``) of each distinct value of a column; see ``ranks_of_counts``."""
    return ranks_of_counts(values.groupBy(col).agg(F.count(F.lit(1)).alias("n")), col, bucket_width).select(col, "rank")


def ranks_of_counts(hist: DataFrame, col: str, bucket_width: float = 1024.0, by: tuple[str, ...] = ()) -> DataFrame:
    """``hist`` with ``rank``: 1-based rank of each distinct value within its group, ties averaged.

    ``hist`` has each value of a group once, with the number ``n`` of its copies.

    The rank of a value with n copies and ``before`` smaller values is
    ``before + (n + 1) / 2``.  ``before`` is a running count over the value
    histogram, computed per bucket of ``bucket_width`` and offset by the running
    total of earlier buckets, so no step orders all values in one partition.
    """
    hist = hist.withColumn("bucket", F.floor(F.col(col) / F.lit(bucket_width)))
    totals = hist.groupBy(*by, "bucket").agg(F.sum("n").alias("bucket_n"))
    earlier = Window.partitionBy(*by).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("offset", F.coalesce(F.sum("bucket_n").over(earlier), F.lit(0))).drop("bucket_n")
    within = Window.partitionBy(*by, "bucket").orderBy(col).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("offset") + F.coalesce(F.sum("n").over(within), F.lit(0))
    return hist.join(totals, [*by, "bucket"]).withColumn("rank", before + (F.col("n") + 1) / 2.0).drop("bucket", "offset")


def spearman_agreement(pairs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Pearson correlation of average ranks over complete pairs, in all or per group ``by``.

    Works on how often each pair of values occurs, so common small counts are one row
    each before ranks are joined.  The mean rank of n pairs is (n + 1) / 2 on both sides.
    Groups without a complete pair, and pairs whose group is null, have no row.
    """
    complete = F.col(A).isNotNull() & F.col(B).isNotNull()
    for name in by:
        complete = complete & F.col(name).isNotNull()
    cells = (pairs.where(complete).groupBy(*by, F.col(A).cast("double").alias("a"), F.col(B).cast("double").alias("b"))
             .agg(F.count(F.lit(1)).alias("n")))
    totals = cells.groupBy(*by).agg(F.sum("n").alias("total"))
    for side in ("a", "b"):
        ranks = ranks_of_counts(cells.groupBy(*by, side).agg(F.sum("n").alias("n")), side, by=by)
        cells = cells.join(ranks.select(*by, side, F.col("rank").alias(f"rank_{side}")), [*by, side])
    cells = cells.join(totals, list(by)) if by else cells.withColumn("total", totals.scalar())
    mean = (F.col("total") + 1) / 2
    centred = cells.select(*by, (F.col("rank_a") - mean).alias("x"), (F.col("rank_b") - mean).alias("y"), "n")
    return centred.groupBy(*by).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_pairs"),
        F.try_divide(F.sum(F.expr("n * x * y")), F.sqrt(F.sum(F.expr("n * x * x"))) * F.sqrt(F.sum(F.expr("n * y * y"))))
        .alias("spearman"))


def flag_measures(threshold: int) -> list[Column]:
    fa, fb = _flags(threshold)
    return [
        F.try_divide(F.count_if(fa == fb).cast("double"), F.count(F.lit(1))).alias("agreement"),
        F.count_if(fb & ~fa).alias("misses"),
        F.count_if(fa & ~fb).alias("false_alarms"),
    ]


def flag_agreement(pairs: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    return pairs.agg(F.count(F.lit(1)).alias("n_pairs"), *flag_measures(threshold))


def agreement_by_county(pairs: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Per-county overlap, ratio, Pearson and flag agreement."""
    complete = F.col(A).isNotNull() & F.col(B).isNotNull()
    a2 = F.when(complete, F.col(A).cast("double"))
    b2 = F.when(complete, F.col(B).cast("double"))
    return pairs.groupBy("fips").agg(
        F.count(F.lit(1)).alias("n_overlap"),
        _ratio().alias("ratio"),
        _pearson(a2, b2).alias("pearson"),
        *flag_measures(threshold))


def official_calibration(pairs: DataFrame) -> DataFrame:
    """Per-state least-squares line official = intercept + slope × scraped."""
    both = (pairs.where(F.col(A).isNotNull() & F.col(B).isNotNull())
            .select(F.substring("fips", 1, 2).alias("state_fp"),
                    F.col(A).cast("double").alias("x"), F.col(B).cast("double").alias("y")))
    fit = both.groupBy("state_fp").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.covar_samp("x", "y").alias("cxy"), F.var_samp("x").alias("vx"),
        F.var_samp("y").alias("vy"), F.avg("x").alias("mx"), F.avg("y").alias("my"))
    slope = F.try_divide(F.col("cxy"), F.col("vx"))
    return (fit.where(F.col("n_pairs") >= 2)
            .withColumn("slope", slope)
            .withColumn("intercept", F.col("my") - F.col("slope") * F.col("mx"))
            .withColumn("r2", F.when(F.col("slope").isNotNull(),
                                     F.try_divide(F.col("cxy") * F.col("cxy"),
                                                  F.col("vx") * F.col("vy"))))
            .select("state_fp", "n_pairs", "slope", "intercept", "r2"))


def crosscheck(pairs: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """All agreement measures in one row; n_overlap 0 and nulls when nothing overlaps.

    ``pairs`` is read several times: pass a stored table.
    """
    complete = F.col(A).isNotNull() & F.col(B).isNotNull()
    a, b = (F.when(complete, F.col(side).cast("double")) for side in (A, B))
    found = pairs.agg(*coverage_measures(), _ratio().alias("coverage_ratio"), _pearson(a, b).alias("pearson"),
                      *flag_measures(threshold))
    some = F.col("n_overlap") > 0
    return found.select(
        "n_overlap", F.when(some, F.col("n_counties")).alias("n_counties"), "mean_a", "mean_b", "coverage_ratio", "pearson",
        spearman_agreement(pairs).select("spearman").scalar().alias("spearman"), F.col("agreement").alias("flag_agreement"),
        *[F.when(some, F.col(c)).alias(c) for c in ("misses", "false_alarms")])


def compare_blocks(peaks: DataFrame, official: DataFrame, hours: tuple[int, ...] = (1, 3, 6, 12, 24),
                   threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Per state and length of the time block, how well scraped and official outages agree.

    ``peaks`` holds the hourly peak of each utility in a county.  A utility counts with its
    largest peak in the whole block, and the official series with its largest value.
    """
    keys = ["fips", "block_hours", "time_block"]

    def in_blocks(hourly: DataFrame) -> DataFrame:
        return (hourly.withColumn("block_hours", F.explode(F.array(*[F.lit(h) for h in hours])))
                .withColumn("time_block", block_floor("time_block", F.col("block_hours"))))

    scraped = (in_blocks(peaks).groupBy(*keys, "utility_id").agg(F.max("peak").alias("peak"))
               .groupBy(*keys).agg(F.sum("peak").alias(A)))
    known = F.when(~F.isnan("customers_out"), F.col("customers_out"))
    theirs = in_blocks(official).groupBy(*keys).agg(F.max(known).alias(B)).withColumn("shared", F.lit(True))
    group = ("state_fp", "block_hours")
    # stored, as the ranks and the other measures both read it
    blocks = checkpointed(scraped.join(theirs, keys, "left").withColumn("state_fp", F.substring("fips", 1, 2)))
    fa, fb = _flags(threshold)
    shared = F.coalesce("shared", F.lit(False))
    measured = blocks.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_labels"), F.avg(fa.cast("int")).alias("label_rate"), F.count_if(shared).alias("n_pairs"),
        F.avg(F.when(shared, (fa == fb).cast("int"))).alias("flag_agreement"),
        F.count_if(shared & fb & ~fa).alias("misses"), F.count_if(shared & fa & ~fb).alias("false_alarms"))
    return measured.join(spearman_agreement(blocks, group).drop("n_pairs"), list(group), "left")

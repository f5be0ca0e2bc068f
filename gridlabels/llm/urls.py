"""Allowing and blocking page addresses by rules, and by path templates learned from them.

Addresses under a rule are the labelled examples.  They grow a tree of path templates from
the top: below each template, segments that a test on the examples tells apart from their
siblings keep their name, and all others become a wildcard.  The tree is the same for all
hosts, so a section is judged alike however many pages a host has.  A host's template keeps
its own share of blocked examples only where it differs statistically from the same template
on other hosts; otherwise the branches are merged and share their examples.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlabels.session import checkpointed

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WILDCARD = "*"


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def judge_urls(pages: DataFrame, rules: list[Rule], confidence: float = 1.96, prior_pages: float = 5.0, blocked_share: float = 0.5,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Allow or block every page.

    The rule with the longest host and path that fits decides; without one, the page's
    template is blocked if its smoothed share of blocked examples reaches ``blocked_share``.
    In a template, ``*`` stands for segments that the examples do not tell apart, at the end
    for any number of them; a template that ends in ``/`` is the page of that name itself.

    Returns one row per input row: the id, ``host`` and ``path`` (both empty for null and for
    text without ``://``), ``rule`` (null if none fits), ``verdict``, ``template`` and
    ``blocked_share``.  Without any example everything else is allowed.
    """
    address = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    read = pages.select(F.col(id_col).alias("id"), *[F.coalesce(F.regexp_extract(url_col, address, i), F.lit("")).alias(name)
                                                      for i, name in ((1, "host"), (2, "path"))])
    read = read.withColumn("host", F.translate("host", _UPPER, _LOWER))
    found = _first_rule(rules)
    judged = read.select("*", found.rule.alias("rule"), found.verdict.alias("ruled")).withColumn(
        "segments", F.array_remove(F.split(F.replace("path", F.lit(WILDCARD), F.lit("%2A")), F.lit("/")), ""))

    placed = _place(judged, confidence).drop("segments")
    shares = _template_shares(placed, confidence, prior_pages)
    learned = F.when(F.coalesce("blocked_share", F.lit(0.0)) >= blocked_share, BLOCK).otherwise(ALLOW)
    return (placed.join(shares, ["host", "template"], "left")
            .select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"), "template", "blocked_share"))


class _Found(NamedTuple):
    rule: Column
    verdict: Column


def _first_rule(rules: list[Rule]) -> _Found:
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == r.host) | F.endswith(F.col("host"), F.lit("." + r.host))) & F.startswith(F.col("path"), F.lit(r.path))
        rule, verdict = F.when(fits, r.host + r.path).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    return _Found(rule, verdict)


def _place(judged: DataFrame, confidence: float) -> DataFrame:
    """Add the ``template`` of every page, one level of the tree after the other."""
    placed, depth = judged.withColumn("template", F.lit("")), 0
    while True:
        # the end of a path is a sibling without a name; null below it
        here = placed.withColumn("segment", F.when(F.size("segments") >= depth, F.coalesce(F.get("segments", F.lit(depth)), F.lit(""))))
        examples = checkpointed(here.where("segment is not null and ruled is not null").groupBy("template", "host", "segment")
                                .agg(F.count("*").alias("n"), F.count_if(F.col("ruled") == BLOCK).alias("blocked")))
        apart = _told_apart(examples, confidence)
        if apart is None:
            break
        name = F.when(F.col("apart"), F.col("segment")).otherwise(WILDCARD)
        placed = checkpointed(here.join(apart.withColumn("apart", F.lit(True)), ["template", "segment"], "left")
                              .withColumn("template", F.when(F.col("segment").isNull(), F.col("template")).otherwise(F.concat("template", F.lit("/"), name)))
                              .drop("segment", "apart"))
        depth += 1
    whole = F.when(F.size("segments") >= depth, F.concat("template", F.lit("/" + WILDCARD))).otherwise(F.col("template"))
    return placed.withColumn("template", F.regexp_replace(whole, r"(/\*)+$", "/" + WILDCARD))


def _told_apart(examples: DataFrame, confidence: float) -> DataFrame | None:
    """``template`` and ``segment`` of the branches whose share of blocked examples differs from their siblings'.

    A likelihood-ratio test with continuity correction compares each branch with its siblings,
    over all hosts and within each host; the more comparisons a template has, the more a branch
    must differ.  None if no template has examples enough for any difference, here or further down.
    """
    def surprise(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.ln(seen / expected)).otherwise(0.0)

    scoped = examples.withColumn("scope", F.explode(F.array(F.struct(F.lit(True).alias("all"), F.lit("").alias("host")),
                                                            F.struct(F.lit(False).alias("all"), F.col("host").alias("host")))))
    branches = scoped.groupBy("template", "scope", "segment").agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked"))
    totals = branches.groupBy("template", "scope").agg(F.sum("n").alias("all_n"), F.sum("blocked").alias("all_blocked"), F.count("*").alias("branches"))
    # no division of a template's examples can differ more than one into blocked and allowed
    most = -surprise(F.col("all_blocked"), F.col("all_n")) - surprise(F.col("all_n") - F.col("all_blocked"), F.col("all_n"))
    totals = checkpointed(totals.where(most > confidence**2 / 2))
    if totals.isEmpty():
        return None
    tests = totals.groupBy("template").agg(F.sum("branches").alias("tests"))

    n, blocked, all_n, all_blocked = (F.col(c) for c in ("n", "blocked", "all_n", "all_blocked"))
    expected = n * all_blocked / all_n
    seen = blocked - F.signum(blocked - expected) * F.least(F.lit(0.5), F.abs(blocked - expected))
    ratio = (surprise(seen, expected) + surprise(n - seen, n - expected) + surprise(all_blocked - seen, all_blocked - expected)
             + surprise(all_n - n - all_blocked + seen, all_n - n - all_blocked + expected))
    return (branches.join(totals.drop("branches").join(tests, "template"), ["template", "scope"])
            .where((n < all_n) & (ratio > confidence**2 / 2 + F.ln("tests"))).select("template", "segment").distinct())


def _template_shares(placed: DataFrame, confidence: float, prior_pages: float) -> DataFrame:
    """Smoothed share of blocked examples for each template of each host."""
    own = placed.groupBy("host", "template").agg(F.count("ruled").alias("n"), F.count_if(F.col("ruled") == BLOCK).alias("blocked"))
    everywhere = own.groupBy("template").agg(F.sum("n").alias("all_n"), F.sum("blocked").alias("all_blocked"))
    overall = own.agg(F.try_divide(F.sum("blocked"), F.sum("n")).alias("overall"))
    base = F.coalesce(F.lit(overall.first().overall), F.lit(0.0))

    merged = (F.col("all_blocked") + prior_pages * base) / (F.col("all_n") + prior_pages)
    rest_n, rest_blocked = F.col("all_n") - F.col("n"), F.col("all_blocked") - F.col("blocked")
    pooled = F.try_divide("all_blocked", "all_n")
    error = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1), "n") + F.try_divide(F.lit(1), rest_n)))
    gap = F.abs(F.try_divide("blocked", "n") - F.try_divide(rest_blocked, rest_n))
    differs = (F.col("n") > 0) & (rest_n > 0) & (gap > confidence * error)
    alone = (F.col("blocked") + prior_pages * merged) / (F.col("n") + prior_pages)
    return own.join(everywhere, "template").select("host", "template", F.when(differs, alone).otherwise(merged).alias("blocked_share"))

"""Builds a training corpus from the documents of a corpus folder.

Each stage works on everything the one before it kept.  Stages are stored, so a build that
broke off goes on after its last whole stage when it is given the same folder again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from gridlabels.llm import jobs
from gridlabels.session import run_folder, stored_paths
from gridlabels.sources.tables import load

STAGES = [
    ("quality", jobs.keep_good),
    ("near duplicates", jobs.keep_one_of_each),
    ("benchmark passages", jobs.keep_unleaked),
    ("mixture", jobs.keep_mixture),
    ("tokens", jobs.write_corpus),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to ``documents`` and return the result of the last one.

    ``folder`` keeps the stages of one build; without it, a new one is made.
    """
    docs, folder = load(spark, sf_dir, "documents"), (folder or run_folder(spark, "corpus")).rstrip("/")
    for number, (_, stage) in enumerate(STAGES):
        whole = stored_paths(spark, f"{folder}/stage{number}-*/_SUCCESS")
        # each attempt has a folder of its own, so that nothing of a broken one is read or removed
        path = whole[0].removesuffix("/_SUCCESS") if whole else f"{folder}/stage{number}-{uuid.uuid4().hex}"
        if not whole:
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

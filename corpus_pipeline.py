"""From raw documents to token files: drop poor texts, near copies and benchmark leaks, mix sources, write token ids.

Each stage takes (spark, docs, folder), works on all documents that the stage before kept, and returns documents with
the same columns; the last returns what the token files hold. ``folder`` has the tables that a stage compares with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekpi.llm import minhash, mixing, quality, tiling, token_files
from pulsekpi.llm.common import stored
from pulsekpi.llm.queries import table, tokenizer_file
from pulsekpi.session import shared_work_dir


def with_keys(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``document``, with a key of its own, ``row_key``, since ids can be missing or repeated.

    Keys must not change when a task runs again, so the rows are checkpointed. Spark removes a checkpoint once nothing uses
    it any more.
    """
    shared_work_dir(docs.sparkSession)
    return docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row_key")).checkpoint()


def by_key(keyed: DataFrame) -> DataFrame:
    """Row keys and texts, in the form that the operators read."""
    return keyed.select(F.col("row_key").alias("doc_id"), F.col("document")["text"].alias("text"))


def without(keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents without the row keys in the single column of ``dropped``."""
    keys = stored(dropped.toDF("dropped").distinct(), "dropped-keys")
    return keyed.join(keys, F.col("row_key") == F.col("dropped"), "left_anti").select("document.*")


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a classifier fitted on the labelled ones rejects. An empty text is scored like any other."""
    model = quality.fit_quality(docs, table(spark, folder, "labels"))
    return docs.filter(quality.quality_score(F.col("text"), model) >= quality.ACCEPTED)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies keep the document with the smallest id, or one without an id if none has any."""
    keyed = with_keys(docs)
    groups = stored(minhash.near_duplicates(by_key(keyed)).toDF("member", "class_id"), "near-copies")
    ranked = groups.join(keyed.select("row_key", "document.doc_id"), F.col("member") == F.col("row_key"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "member"))["member"]
    kept = ranked.groupBy("class_id").agg(first.alias("kept")).select("kept")
    return without(keyed, groups.join(kept, F.col("member") == F.col("kept"), "left_anti").select("member"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    keyed = with_keys(docs)
    return without(keyed, tiling.find_leaks(by_key(keyed), table(spark, folder, "benchmark")).select("doc_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target weights."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token files and return where each document lies in them."""
    return token_files.read_documents(token_files.write_token_files(docs, tokenizer_file()))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents. Each stage's result is stored before the next one reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs

"""Ready-made corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekpi.llm import alignment, automaton, collocations, hamming, minhash, mixing, private, quality, repeats, tiling, token_files, warc


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary, by default the byte-level one, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and describe each from what is read back."""
    shards = token_files.write_token_files(table(spark, folder, "documents"), tokenizer_file())
    return token_files.read_documents(shards)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives and describe each from what is read back."""
    return warc.archived_pages(table(spark, folder, "pages"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources to weights 5, 2 and 1 takes."""
    found = mixing.mix(table(spark, folder, "documents"))
    first = ["doc_id", "size", "source_size", "target", "taken"]
    return found.select(*first, *[name for name in found.columns if name not in first])


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a model that never sees the labels of a fifth of the documents."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality.fit_quality(docs, table(spark, folder, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.ACCEPTED).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold the text of a benchmark item, whole or in reordered parts."""
    return tiling.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the smallest id among its near copies."""
    return minhash.near_duplicates(table(spark, folder, "documents"))


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold personal data or words that disclose it."""
    return private.span_digests(private.find_private(table(spark, folder, "documents")))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth."""
    vectors = table(spark, folder, "embeddings")
    return hamming.nearest_vectors(vectors.filter("vec_id % 50 = 0"), vectors)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes or more that occur earlier in the corpus."""
    return repeats.remove_repeats(table(spark, folder, "documents"), with_text=False)


def telling_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 phrases of two and three words that stand together most."""
    return collocations.collocations(table(spark, folder, "documents"))


def encoded_words(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids under the word vocabulary, and of what they decode to."""
    found = automaton.encoded_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), digests=True)
    return found.select("doc_id", "n_tokens", F.col("ids").alias("ids_sha256"), F.col("decoded").alias("decoded_sha256"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level tokens of each document line up with those of the piece vocabulary."""
    files = (tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))
    return alignment.alignment_digests(table(spark, folder, "documents"), *files)

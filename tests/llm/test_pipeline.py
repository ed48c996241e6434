"""The corpus pipeline from documents to token files."""

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline


def prose(seed, n=150):
    pick = random.Random(seed)
    return " ".join(pick.choice(["river", "stone", "walked", "quiet", "evening", "bridge", "letter", "garden"]) + str(pick.randrange(400)) for _ in range(n))


def test_pipeline_runs_on_documents_with_clashing_columns(spark, scratch):
    # Made-up documents: good prose, noise, exact copies, a leaked benchmark text, and columns named like the pipeline's own.
    good = [prose(i) for i in range(60)]
    noise = ["$$$ " * 100 + str(i) for i in range(40)]
    texts = [*good, *noise, good[0], good[0], prose(999)]
    rows = [(i, text, "en", f"s{i % 2}", 1, "x", 7) for i, text in enumerate(texts)]
    columns = "doc_id long, text string, lang string, source string, label int, row_key string, dropped int"
    spark.createDataFrame(rows, columns).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i < 60), 0) for i in range(100)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, prose(999))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch).collect()
    # The mix may repeat or leave out documents, but none that an earlier stage dropped comes back.
    assert {r.doc_id for r in found} <= set(range(60)) and len({r.doc_id for r in found}) > 30
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for r in found[:5]:
        assert r.n_tokens == len(tokenizer.encode(texts[r.doc_id]).ids) + 1

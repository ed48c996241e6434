"""Token alignment against plain loops over byte ranges."""

import hashlib
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pulsekpi.llm.alignment import Aligner, aligned_documents, alignment_digests, group_links

# Made-up texts: odd white space, control strings, bytes that one tokenizer changes, other scripts, repeated rows.
TEXTS = [
    None, "", " ", "a  b \n c  ", "x▁ y", "\n\n  é\t ﬁ\xa0 <s> </s> ", "a\0b\r\n", "<|endoftext|> x", "日本 語 ①", " a",
    "Tokenization aligns differently across vocabularies. " * 30, "Tokenization aligns", "Tokenization aligns",
]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(
        [(i, x, "clash", 1) for i, x in enumerate(TEXTS)], "doc_id long, text string, pair string, n int"
    ).repartition(3)


def ranges(text, files):
    """Id, start and end of each token of both tokenizers; none if a tokenizer changes the text."""
    engine, whole = Aligner(*files), (" " + text).encode()
    first = Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    sides = []
    for ids, of in (
        (first.encode(" " + text, add_special_tokens=False).ids, engine.a_bytes),
        (SentencePieceProcessor(model_file=files[1]).encode(text), engine.b_bytes),
    ):
        side, at = [], 0
        for token in ids:
            side.append((token, at, at + len(of[token])))
            at += len(of[token])
        if b"".join(of[token] for token in ids) != whole:
            return None
        sides.append(side)
    return sides


def test_digests_match_plain_loops(docs, files):
    found = {r.doc_id: r for r in alignment_digests(docs, *files).collect()}
    sides = [ranges(text, files) if text else None for text in TEXTS]
    links = [[(a[0], b[0]) for a in x[0] for b in x[1] if a[2] == b[2]] if x else [] for x in sides]
    counts = Counter(link for some in links for link in some)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    assert sum(x is None for x in sides) == 3
    for doc_id, x in enumerate(sides):
        row = found[doc_id]
        if x is None:
            assert tuple(row) == (doc_id, 0, 0, 0, 0, 0, 0, "")
            continue
        ends = sorted({a[2] for a in x[0]} & {b[2] for b in x[1]})
        groups = ";".join(
            "|".join(",".join(str(t) for t, _, stop in side if start < stop <= end) for side in x)
            for start, end in zip([0, *ends], ends)
        )
        assert row.groups_sha256 == hashlib.sha256(groups.encode()).hexdigest()
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(x[0]), len(x[1]), len(ends), len(links[doc_id]))
        assert row.n_best == sum(counts[link] == best[link[1]] for link in links[doc_id])
        assert row.count_sum == sum(counts[link] for link in links[doc_id])


def test_overlaps_match_plain_loops(docs, files):
    found = {r.doc_id: r for r in aligned_documents(docs, *files).collect()}
    for doc_id, text in enumerate(TEXTS):
        x = ranges(text, files) if text else None
        row = found[doc_id]
        a_side, b_side = x or ([], [])
        want = [
            (i, j, min(a[2], b[2]) - max(a[1], b[1]))
            for i, a in enumerate(a_side) for j, b in enumerate(b_side) if min(a[2], b[2]) > max(a[1], b[1])
        ]
        assert [tuple(link) for link in row.overlaps] == want
        assert (row.a_ids, row.b_ids) == ([a[0] for a in a_side], [b[0] for b in b_side])


def test_group_links_join_all_tokens_of_a_group(files):
    (one,) = Aligner(*files).align(["日本語①"])
    a, b = group_links(one)
    want = [(i, j) for i, g in enumerate(one.a_groups) for j, h in enumerate(one.b_groups) if g == h]
    assert list(zip(a.tolist(), b.tolist())) == want


def test_no_rows_without_documents(docs, files):
    assert alignment_digests(docs.limit(0), *files).count() == 0
    assert aligned_documents(docs.limit(0), *files).count() == 0


def test_texts_are_aligned_once(spark, docs, files):
    """Counting the pairs and digesting the documents share one pass over the texts."""
    seen = spark.sparkContext.accumulator(0)

    def counted(text):
        seen.add(1)
        return text

    counted_text = F.udf(counted, "string").asNondeterministic()
    alignment_digests(docs.select("doc_id", counted_text("text").alias("text")), *files).collect()
    assert seen.value == len(TEXTS)

"""The merge automaton against the tokenizers library."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from pulsekpi.llm.automaton import MergeAutomaton, WordEncoder, encoded_documents

# Made-up texts: control tokens written out, marks of the encoder itself, repeated letters, other scripts.
TEXTS = [
    None, "", " ", "Hello,  WORLD don't\n\tstop", "<|endoftext|>x<|startoftext|> a<|endoftext|>", "a\0b \0 c", "É é ΣΑΣ İ ﬁ 123",
    "aaaaaaa hhhhh" * 50, "日本語 text 漢字", "<|endoftext", "z" * 5000,
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_documents_match_the_library(spark, path):
    pick = random.Random(3)
    texts = TEXTS + ["".join(pick.choice("abehtinrs ") for _ in range(60)) for _ in range(300)]
    docs = spark.createDataFrame([(i, x, "clash", 1) for i, x in enumerate(texts)], "doc_id long, text string, ids string, n_tokens int")
    found = {r.doc_id: r for r in encoded_documents(docs.repartition(3), path).collect()}
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        row = found[doc_id]
        assert (row.ids, row.n_tokens) == (" ".join(map(str, ids)), len(ids))
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)
    assert encoded_documents(docs.limit(0), path).count() == 0


def test_automaton_follows_the_order_of_merges():
    """Every word over two letters against merging pair by pair, also where a token can't arise."""
    merges = [("a", "a"), ("b", "a"), ("aa", "b"), ("ba", "ba"), ("a", "ba"), ("aab", "aab")]
    vocab = {text: i for i, text in enumerate(["a", "b", *(u + v for u, v in merges)])}
    automaton = MergeAutomaton(vocab, merges)
    for n in range(1, 11):
        for number in range(2**n):
            word = "".join("ab"[number >> i & 1] for i in range(n))
            parts = list(word)
            for u, v in merges:
                i = 0
                while i < len(parts) - 1:
                    if parts[i] == u and parts[i + 1] == v:
                        parts[i : i + 2] = [u + v]
                    i += 1
            tokens, _ = automaton.encode(word.encode(), np.array([n]))
            assert tokens.tolist() == [vocab[x] for x in parts], word


def test_remembered_strings_are_bounded(path, monkeypatch):
    from pulsekpi.llm import automaton

    monkeypatch.setattr(automaton, "REMEMBERED", 5)
    monkeypatch.setattr(automaton, "FIRST", 2)
    encoder = WordEncoder(path)
    once = [encoder.encode([f"word{i} again {'x' * 80}"])[0] for i in range(20)]
    assert len(encoder.known) < 10
    assert once == WordEncoder(path).encode([f"word{i} again {'x' * 80}" for i in range(20)])

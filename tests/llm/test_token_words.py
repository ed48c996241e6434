"""Word-wise tokenization against the library's own."""

import os
import random

import pytest
from tokenizers import Tokenizer

from pulsekpi.llm.token_files import WordTokenizer


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_are_those_of_whole_texts(path):
    # Made-up strings of letters, digits, marks, odd spaces, contractions and a control string.
    rnd = random.Random(1)
    parts = [*"abZé×ßʰ0²9'.,;-(\"\n\t  \r\xa0_[]`~\\^|<>{}@日", "'s", "'re", " the", "<|endoftext|>"]
    texts = ["".join(rnd.choices(parts, k=rnd.randrange(40))) for _ in range(3000)]
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    want = [one.ids for one in library.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in WordTokenizer(path).encode(texts)] == want


def test_marks_around_known_words_need_no_new_encoding(path, monkeypatch):
    words, sent = WordTokenizer(path), []
    encoded = words._encoded
    monkeypatch.setattr(words, "_encoded", lambda texts: sent.extend(texts) or encoded(texts))
    words.encode(["So plain words, (with marks) here.\nAnd après 12% more"])
    assert sent == ["So"]

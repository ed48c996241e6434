"""Find personal data, and the words that give it away, in a corpus.

Addresses, card numbers and phone numbers are found by their form. They are the protected entities. A word discloses an
entity when seeing the word makes the entity much likelier: the share of the entity's information that the word carries
is their pointwise mutual information over documents, divided by the entity's own information. It is 1 for a word that
never occurs without the entity and near 0 for a common one. Words above a threshold are marked too, wherever they
occur: a text without the entity is where they give it away. Most entities stand in one or two documents, so the
estimate is smoothed instead of waiting for more of them.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekpi.llm.common import stored, text_parts

KINDS = ("email", "ip", "card", "phone", "term")
#: Documents added to those of each word, in which an entity is as frequent as in all: few documents are weak evidence.
SMOOTHING = 2
#: Different words that a task counts before it hands its counts on.
COUNTED_WORDS = 300_000
#: Hash slots of disclosing words, one bit each.
SLOTS = 1 << 26

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LETTER = re.compile(r"[^\W\d_]")
_TERM = re.compile(r"(?<![^\W_])[^\W\d_]{3,30}+(?![^\W_])")


def luhn(digits: str) -> bool:
    double = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(double) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # From one @ to the next: a plain search would try every start in a long text without any.
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            last = domain.end()
            yield start, last
        at = text.find("@", max(at + 1, last))


def _n_digits(found: str) -> int:
    return sum(c in "0123456789" for c in found)


def entity_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (position in ``KINDS``) and end of each address and number, in this order."""
    spans = [(start, 0, end) for start, end in _emails(text)]
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found[0].split(".")):
            spans.append((found.start(), 1, found.end()))
    for found in _CARD.finditer(text):
        if 12 <= found.end() - found.start() <= 40:
            digits = found[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                spans.append((found.start(), 2, found.end()))
    if "+" in text:
        spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= _n_digits(m[0]) <= 15]
    return sorted(spans)


def without_entities(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with zeros for the letters of its entities, so that only free-standing words are left in place."""
    kept, last = [], 0
    for start, _, end in spans:
        if end > last:
            start = max(start, last)
            kept += [text[last:start], _LETTER.sub("0", text[start:end])]
            last = end
    return "".join(kept) + text[last:]


def free_words(text: str, spans: list[tuple[int, int, int]]) -> set[str]:
    return {word.lower() for word in set(_TERM.findall(without_entities(text, spans)))}


@lru_cache(COUNTED_WORDS)
def _slot(word: str) -> int:
    return zlib.crc32(word.lower().encode()) % SLOTS


_SPAN = "array<struct<start:int,kind:int,end:int>>"
_FOUND = pa.schema(
    [
        ("doc_id", pa.int64()), ("copy", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))),
        ("entities", pa.list_(pa.string())), ("words", pa.list_(pa.string())),
    ]
)
_PLACED = pa.schema(
    [("doc_id", pa.int64()), ("copy", pa.int64()), ("word", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)


def _entities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_parts(batches, 1000, "text"):
        rows = []
        for doc_id, copy, text in zip(*(part.column(c).to_pylist() for c in ("doc_id", "copy", "text")), strict=True):
            spans = entity_spans(text)
            rows.append({
                "doc_id": doc_id, "copy": copy, "spans": [{"start": s, "kind": k, "end": e} for s, k, e in spans],
                "entities": list({f"{KINDS[k]}:{text[s:e].lower()}" for s, k, e in spans}),
                "words": list(free_words(text, spans)) if spans else [],
            })
        yield pa.RecordBatch.from_pylist(rows, schema=_FOUND)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()
    for part in text_parts(batches, 1000, "text"):
        for text in part.column("text").to_pylist():
            counts.update(free_words(text, entity_spans(text)))
        if len(counts) > COUNTED_WORDS:
            yield pa.record_batch([pa.array(counts.keys()), pa.array(counts.values())], names=["word", "n"])
            counts = Counter()
    if counts:
        yield pa.record_batch([pa.array(counts.keys()), pa.array(counts.values())], names=["word", "n"])


def _occurrences(slots: np.ndarray):
    """A function for mapInArrow that finds all free-standing words in the given slots."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches, 1000, "text"):
            rows = []
            for doc_id, copy, text in zip(*(part.column(c).to_pylist() for c in ("doc_id", "copy", "text")), strict=True):
                free = without_entities(text, entity_spans(text))
                wanted = {word for word in set(_TERM.findall(free)) if slots[(slot := _slot(word)) >> 3] >> (slot & 7) & 1}
                rows += [
                    {"doc_id": doc_id, "copy": copy, "word": m[0].lower(), "start": m.start(), "end": m.end()}
                    for m in (_TERM.finditer(free) if wanted else ()) if m[0] in wanted
                ]
            yield pa.RecordBatch.from_pylist(rows, schema=_PLACED)

    return run


def _slots(words: DataFrame) -> np.ndarray:
    """The slots of a table of words as bits. Spark joins the bits, so their number doesn't grow with the words'."""
    slot = F.pmod(F.crc32(F.col("word").cast("binary")), F.lit(SLOTS))
    octets = words.groupBy(F.floor(slot / 8).cast("int").alias("at")).agg(
        F.bit_or(F.pow(F.lit(2), slot % 8).cast("int")).alias("bits")
    )
    found, bits = octets.toArrow(), np.zeros(SLOTS // 8, np.uint8)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy()
    return bits


def _telling_words(found: DataFrame, words: DataFrame, disclosed: float) -> DataFrame:
    """Each ``word`` that discloses an entity of ``found``. ``words`` has the number of documents of every word.

    Entities with the same documents are counted once, so a long list of addresses costs no more than one address. Words
    that are too common to disclose an entity are left out before any pair is counted.
    """
    n_docs = F.lit(float(max(found.count(), 1)))
    owners = found.select("row", F.explode("entities").alias("entity"))
    places = owners.groupBy(F.col("entity").alias("of")).agg(
        F.count(F.lit(1)).alias("entity_docs"),
        F.bit_xor(F.xxhash64("row")).alias("place"), F.bit_xor(F.xxhash64(F.lit(1), "row")).alias("place2"),
    )
    group = ["entity_docs", "place", "place2"]
    placed = owners.join(places, F.col("entity") == F.col("of")).select(F.col("row").alias("in"), *group).distinct()
    near = found.select("row", F.explode("words").alias("near"))
    near = near.join(words, F.col("near") == F.col("word")).select("row", "word", "word_docs")
    frequency = F.col("entity_docs") / n_docs
    most = disclosed_share(F.least("entity_docs", "word_docs"), F.col("word_docs"), frequency)
    together = near.join(placed, (F.col("row") == F.col("in")) & (most >= disclosed))
    together = together.groupBy("word", "word_docs", *group).agg(F.count(F.lit(1)).alias("both"))
    share = disclosed_share(F.col("both"), F.col("word_docs"), frequency)
    return together.filter(share >= disclosed).select("word").distinct()


def disclosed_share(both: Column, word_docs: Column, frequency: Column) -> Column:
    """The share of an entity's information that a word carries; null for an entity that is in all documents.

    ``both`` counts documents with word and entity; ``frequency`` is the share of all documents that have the entity.
    """
    given_word = (both + SMOOTHING * frequency) / (word_docs + SMOOTHING)
    return F.try_divide(F.log2(given_word / frequency), -F.log2(frequency))


def find_private(docs: DataFrame, disclosed: float = 0.8) -> DataFrame:
    """Mark personal data and disclosing words: ``doc_id`` and ``spans``, one row for each row of ``docs``.

    Reads ``doc_id`` and ``text``; further columns are ignored. ``spans`` is an array of ``start, kind, end`` in order;
    positions count code points, the end is exclusive, and ``kind`` is a position in ``KINDS``. Null and empty texts
    have no spans.

    A word discloses an entity when it carries at least ``disclosed`` of its information, by smoothed counts over all
    documents. One document with the entity is enough if the word is rare. It is marked in all texts, with or without
    the entity.
    """
    named = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    hashed = named.select("doc_id", F.xxhash64("text").alias("copy"), "text")
    found = hashed.mapInArrow(_entities, f"doc_id long, copy long, spans {_SPAN}, entities array<string>, words array<string>")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "entities")
    words = named.select("text").mapInArrow(_document_counts, "word string, n long")
    words = words.groupBy("word").agg(F.sum("n").alias("word_docs"))
    telling = stored(_telling_words(found, words, disclosed), "disclosing-words")
    occurrences = _occurrences(_slots(telling))
    marked = hashed.mapInArrow(occurrences, "doc_id long, copy long, word string, start int, end int")
    marked = marked.join(telling, "word", "left_semi")
    term = F.struct("start", F.lit(KINDS.index("term")).alias("kind"), "end")
    marked = marked.groupBy(F.col("doc_id").alias("in"), F.col("copy").alias("of")).agg(F.collect_set(term).alias("terms"))
    spans = F.array_sort(F.concat("spans", F.coalesce("terms", F.lit([]).cast(_SPAN))))
    same_text = F.col("doc_id").eqNullSafe(F.col("in")) & (F.col("copy") == F.col("of"))
    return found.join(marked, same_text, "left").select("doc_id", spans.alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """The text without its private parts: entities become their kind in brackets, disclosing words ``[...]``."""

    def redact(texts: pd.Series, found: pd.Series) -> pd.Series:
        out = []
        for text, parts in zip(texts, found, strict=True):
            kept, last = [], 0
            for part in () if text is None or parts is None else parts:
                if part["end"] > last:
                    kept += [text[last : max(last, part["start"])], f"[{KINDS[part['kind']]}]" if part["kind"] < 4 else "[...]"]
                    last = part["end"]
            out.append(None if text is None else "".join(kept) + text[last:])
        return pd.Series(out)

    return F.pandas_udf(redact, "string")(text, spans)


def span_digests(found: DataFrame) -> DataFrame:
    """Describe marked spans: ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256`` (of the spans found by their form,
    written as kind:start:end with commas between) and ``spans`` (all of them, written likewise)."""
    kinds = F.array(*[F.lit(kind) for kind in KINDS])

    def written(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ","
        )

    base = F.filter("spans", lambda s: s["kind"] < KINDS.index("term"))

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    counts = [count(kind) for kind in range(KINDS.index("term"))]
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))

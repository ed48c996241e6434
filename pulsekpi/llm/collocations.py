"""Phrases whose words stand together far more often than their parts would by themselves.

Only the longest phrases are counted: each word opens one window of up to ``longest`` words, made of the word columns
shifted against each other and padded with nulls where its piece of text ends. ROLLUP then sums the counts of windows
that share a beginning, which gives every shorter phrase, down to single words and the total.

A window is also padded behind a pair of words that is too rare to be in any candidate, so that few different windows
are left. Pairs are counted in a fixed number of slots for this. A slot's count is never below that of a pair in it, so
no candidate is lost, and a crowded table only pads fewer windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsekpi.llm.common import stored, text_parts
from pulsekpi.llm.shingles import BASE, BYTE_VALUES, INVERSE, U64, mix, powers

#: Slots in which pairs of words are counted; a power of two. Tasks get one bit for each.
SLOTS = 1 << 27
#: Bits in one value of Spark's bitmap functions.
BITMAP = 1 << 15

_BREAKS = np.zeros(256, bool)
_BREAKS[list(b".,;:!?\n\v\f\r")] = True
_SPACES = _BREAKS.copy()
_SPACES[list(b" \t")] = True


class Words:
    """All words of some texts: ASCII letters in lower case, cut at spaces and tabs within pieces."""

    def __init__(self, texts: list[str | None], langs: list[str]):
        data = [(text or "").encode().lower() for text in texts]
        raw = np.frombuffer(b"\n".join([*data, b""]), np.uint8)
        space = _SPACES[raw]
        edges = np.flatnonzero(np.diff(~space, prepend=False, append=False))
        starts, self.stops = edges[::2], edges[1::2]
        sizes = self.stops - starts
        letters, offsets = raw[~space], np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        self.text = pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(letters))
        text_ends = np.cumsum([len(x) + 1 for x in data], dtype=np.int64)
        self.text_of = np.searchsorted(text_ends, starts, "right")
        # Whether the next word stands in the same piece.
        piece = np.cumsum(_BREAKS[raw], dtype=np.int32)[starts]
        self.goes_on = np.append(piece[1:] == piece[:-1], False)[: len(piece)]
        sums = np.zeros(len(letters) + 1, U64)
        np.cumsum(BYTE_VALUES[letters] * powers(BASE, len(letters))[: len(letters)], out=sums[1:])
        hashes = (sums[offsets[1:]] - sums[offsets[:-1]]) * powers(INVERSE, len(letters) + 1)[offsets[:-1]]
        own = {lang: hash_of_lang(lang) for lang in set(langs)}
        self.hashes = mix(hashes) + np.array([own[x] for x in langs], U64)[self.text_of]

    def pair_slots(self) -> np.ndarray:
        """The slot of each word with the next one."""
        return (mix(self.hashes * U64(BASE) + np.roll(self.hashes, -1)) & U64(SLOTS - 1)).astype(np.int32)


def hash_of_lang(lang: str) -> int:
    return int(mix(np.array([int.from_bytes(lang.encode()[:8], "little")], U64))[0]) >> 1


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, pa.Array]]:
    for part in text_parts(batches, 5000, "text", size=2 << 20):
        yield Words(part.column("text").to_pylist(), part.column("lang").to_pylist()), part.column("lang")


def _frequent_pairs(texts: DataFrame, at_least: int) -> np.ndarray:
    """A bit for each slot, set if its pairs of words together occur often enough."""

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, _ in _parts(batches):
            yield pa.record_batch([pa.array(words.pair_slots()[words.goes_on])], names=["slot"])

    often = texts.mapInArrow(slots, "slot int").groupBy("slot").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= at_least)
    bits = often.groupBy(F.floor(F.col("slot") / BITMAP).cast("int").alias("part")).agg(
        F.expr(f"bitmap_construct_agg(slot % {BITMAP})").alias("bits")
    )
    found = np.zeros((SLOTS // BITMAP, BITMAP // 8), np.uint8)
    for row in bits.toLocalIterator():
        found[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return found.reshape(-1)


def phrase_counts(texts: DataFrame, longest: int, at_least: int) -> DataFrame:
    """``lang, phrase, size, f``: all phrases of up to ``longest`` words that occur ``at_least`` times in pieces of ``text``.

    The total of all words is the row of each ``lang`` whose ``size`` is 0.
    """
    names = [f"w{i}" for i in range(1, longest + 1)]
    frequent = texts.sparkSession.sparkContext.broadcast(_frequent_pairs(texts, at_least))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, langs in _parts(batches):
            slots = words.pair_slots()
            together = words.goes_on & ((frequent.value[slots >> 3] >> (slots & 7).astype(np.uint8) & 1) > 0)
            columns, inside, at = [words.text], np.ones(len(slots), bool), np.arange(len(slots))
            for shift in range(1, longest):
                inside = inside & np.roll(together, 1 - shift)
                columns.append(words.text.take(pa.array(np.where(inside, at + shift, 0), mask=~inside)))
            yield pa.record_batch([pc.take(langs, pa.array(words.text_of)), *columns], names=["lang", *names])

    schema = ", ".join(f"{name} string" for name in ["lang", *names])
    counted = texts.mapInArrow(windows, schema).groupBy("lang", *names).agg(F.count(F.lit(1)).alias("n"))
    # The longest phrases are counted already; only their beginnings are summed.
    shorter = names[:-1]
    rolled = counted.rollup("lang", *shorter).agg(F.sum("n").alias("f"), F.bit_count(F.grouping_id()).alias("summed"))
    size = sum((F.col(name).isNotNull()).cast("int") for name in shorter)
    phrases = rolled.select("lang", F.concat_ws(" ", *shorter).alias("phrase"), size.alias("size"), "summed", "f")
    # A null column is a padded one unless the row sums over it.
    whole = F.col("size") + F.col("summed") == longest - 1
    phrases = phrases.filter(whole & ((F.col("f") >= at_least) | (F.col("size") == 0))).drop("summed")
    # A filter on the word alone would move below the counting, which then ran once more for these rows.
    full = counted.filter(F.when(F.col(names[-1]).isNotNull(), F.col("n")) >= at_least)
    return phrases.unionByName(
        full.select("lang", F.concat_ws(" ", *names).alias("phrase"), F.lit(longest).alias("size"), F.col("n").alias("f"))
    )


def collocations(
    docs: DataFrame, longest: int = 3, at_least: int = 10, absorbed: int = 50, top: int = 2000
) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words that occur ``at_least`` times, best first.

    Reads ``text`` and ``lang``; further columns are ignored. Null texts count as empty, null languages as ``und``, and
    repeated rows count each. An empty table gives no rows. Letters A to Z are taken in lower case. A phrase lies within
    a piece between two of the marks ``. , ; : ! ?`` and line ends.

    With ``a`` occurrences, a phrase that is cut in two parts with ``l`` and ``r`` occurrences scores 1,000,000 times
    ``a * a / (l * r)``, rounded down. Its lowest cut counts, of equal ones the first. A phrase within a longer one that
    has ``absorbed`` percent of its occurrences or more is left out. Ties go to the more frequent phrase, then by UTF-8 bytes.
    Returns ``lang, rank, phrase, a, l, r, n, score``; ``n`` is the number of all words of the language.
    """
    texts = docs.select(
        F.col("text").cast("string").alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")
    )
    counts = stored(phrase_counts(texts, longest, at_least), "phrase-counts")
    phrases = counts.filter("size >= 2").select("lang", "phrase", "size", F.col("f").alias("a"))
    known = counts.filter("size >= 1")
    words, k = F.split("phrase", " "), F.col("k")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k",
        F.concat_ws(" ", F.slice(words, F.lit(1), k)).alias("first"),
        F.concat_ws(" ", F.slice(words, k + 1, F.col("size"))).alias("rest"),
    )
    for part, count in (("first", "l"), ("rest", "r")):
        side = known.select(F.col("lang").alias("of_lang"), F.col("phrase").alias("of"), F.col("f").alias(count))
        cuts = cuts.join(side, (F.col("lang") == F.col("of_lang")) & (F.col(part) == F.col("of"))).drop("of_lang", "of")
    a, left, right = (f"CAST({name} AS DECIMAL(15, 0))" for name in "alr")
    score = F.expr(f"({a} * {a} * CAST(1000000 AS DECIMAL(7, 0))) div ({left} * {right})")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    # The most frequent longer phrase around each phrase.
    inner = phrases.filter("size > 2").select(
        "lang", F.col("a").alias("longer"), "size", F.split("phrase", " ").alias("words"),
        F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("n_inner"),
    ).select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("n_inner") + 1)).alias("start"))
    around = inner.groupBy(
        F.col("lang").alias("of_lang"), F.concat_ws(" ", F.slice("words", F.col("start"), F.col("n_inner"))).alias("of")
    ).agg(F.max("longer").alias("longer"))
    kept = scored.join(around, (F.col("lang") == F.col("of_lang")) & (F.col("phrase") == F.col("of")), "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("a"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    totals = counts.filter("size = 0").select(F.col("lang").alias("of_lang"), F.col("f").alias("n"))
    return best.join(totals, F.col("lang") == F.col("of_lang")).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )

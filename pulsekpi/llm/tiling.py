"""Find benchmark passages in a corpus by greedy string tiling, also when their parts are reordered.

Documents and test items are joined on shared runs of five words. For each pair found, the longest common runs are
marked first, and no word is marked twice, until no unmarked common run of five words is left. An item counts as leaked
when marked runs cover enough of it, whatever their order in the document.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekpi.llm.common import stored, text_parts
from pulsekpi.llm.shingles import U64, run_hashes, word_hashes

#: Characters of test items that are sent to the executors at once. A larger benchmark takes several passes.
BLOCK_CHARS = 16_000_000

LEAKS = "doc_id long, item_id long, coverage double, n_tiles long, tiles array<struct<doc_word:long,item_word:long,words:long>>"
_TILE = pa.struct([("doc_word", pa.int64()), ("item_word", pa.int64()), ("words", pa.int64())])
LEAK_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64()), ("n_tiles", pa.int64()),
     ("tiles", pa.list_(_TILE))]
)


def common_runs(seed_doc: np.ndarray, seed_item: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """Maximal common runs (document word, item word, length) from the positions of common runs of ``k`` words."""
    order = np.lexsort((seed_doc, seed_doc - seed_item))
    at, item = seed_doc[order], seed_item[order]
    breaks = np.flatnonzero((np.diff(at - item) != 0) | (np.diff(at) != 1)) + 1
    starts = np.concatenate([[0], breaks])
    lengths = np.diff(np.concatenate([starts, [len(at)]])) + k - 1
    return list(zip(at[starts].tolist(), item[starts].tolist(), lengths.tolist(), strict=True))


def tile(runs: list[tuple[int, int, int]], n_item: int, k: int) -> list[tuple[int, int, int]]:
    """Mark common runs, longest first (ties: earliest in the document, then in the item). What others have marked
    already is cut off, and the rest of at least ``k`` words waits for its turn."""
    queue = [(-length, at, item) for at, item, length in runs]
    heapq.heapify(queue)
    doc_marked: set[int] = set()
    item_marked = np.zeros(n_item, bool)
    tiles = []
    while queue:
        length, at, item = heapq.heappop(queue)
        length = -length
        free = [not item_marked[item + i] and at + i not in doc_marked for i in range(length)]
        if all(free):
            tiles.append((at, item, length))
            item_marked[item : item + length] = True
            doc_marked.update(range(at, at + length))
            continue
        edges = np.flatnonzero(np.diff(np.array(free), prepend=False, append=False))
        for start, stop in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            if stop - start >= k:
                heapq.heappush(queue, (start - stop, at + start, item + start))
    return tiles


class Benchmark:
    """Test items prepared for lookup by runs of ``k`` words."""

    def __init__(self, ids: list[int | None], texts: list[str | None], k: int):
        self.ids, self.k = ids, k
        words, self.bounds = word_hashes(texts)
        runs = run_hashes(words, k)
        item = np.searchsorted(self.bounds, np.arange(len(runs)), "right") - 1
        inside = np.arange(len(runs)) + k <= self.bounds[item + 1]
        position = (np.arange(len(runs)) - self.bounds[item])[inside]
        order = np.argsort(runs[inside], kind="stable")
        self.runs, self.item, self.position = runs[inside][order], item[inside][order], position[order]
        self.seen = np.zeros(1 << 22, bool)
        self.seen[(self.runs & U64((1 << 22) - 1)).astype(np.int64)] = True

    def leaks(self, texts: list[str | None], threshold: float) -> Iterator[tuple[int, int, float, list]]:
        """Items (by number) that marked runs cover up to ``threshold``, for each text (by number)."""
        words, bounds = word_hashes(texts)
        runs = run_hashes(words, self.k)
        maybe = np.flatnonzero(self.seen[(runs & U64((1 << 22) - 1)).astype(np.int64)])
        first = np.searchsorted(self.runs, runs[maybe])
        last = np.searchsorted(self.runs, runs[maybe], "right")
        text = np.searchsorted(bounds, maybe, "right") - 1
        hit = (last > first) & (maybe + self.k <= bounds[text + 1])
        maybe, first, last, text = maybe[hit], first[hit], last[hit], text[hit]
        for number in np.unique(text).tolist():
            lo, hi = np.searchsorted(text, [number, number + 1])
            sizes = last[lo:hi] - first[lo:hi]
            at = np.repeat(maybe[lo:hi] - bounds[number], sizes)
            slot = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(first[lo:hi], sizes)
            items = self.item[slot]
            order = np.argsort(items, kind="stable")
            at, slot, items = at[order], slot[order], items[order]
            cuts = np.flatnonzero(np.diff(items)) + 1
            for some_at, some_slot in zip(np.split(at, cuts), np.split(slot, cuts), strict=True):
                item = int(self.item[some_slot[0]])
                n_item = int(self.bounds[item + 1] - self.bounds[item])
                # Runs that could not cover enough of the item even if nothing overlapped need no tiling.
                reach = np.zeros(n_item + 1, np.int64)
                np.add.at(reach, self.position[some_slot], 1)
                np.add.at(reach, self.position[some_slot] + self.k, -1)
                if (np.cumsum(reach[:-1]) > 0).mean() < threshold:
                    continue
                tiles = tile(common_runs(some_at, self.position[some_slot], self.k), n_item, self.k)
                coverage = sum(length for _, _, length in tiles) / n_item
                if coverage >= threshold:
                    yield number, item, coverage, tiles


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, k: int = 5) -> DataFrame:
    """Pairs of a document and a test item whose text it holds.

    Reads ``doc_id, text`` and ``item_id, text``; further columns are ignored. Returns ``doc_id, item_id, coverage``
    (share of the item's words that are marked)``, n_tiles`` and ``tiles`` (first word in the document, first word in
    the item, number of words). Null, empty and shorter texts than ``k`` words match nothing. Repeated rows give
    repeated pairs. Null ids are kept as null.

    The benchmark is sent to the executors in blocks of bounded size, each in a pass over the documents, so its size is
    not limited by memory. Documents are never shuffled.
    """
    spark = docs.sparkSession
    results, ids, texts, chars = [], [], [], 0

    def search() -> None:
        shared = spark.sparkContext.broadcast((ids[:], texts[:]))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = Benchmark(*shared.value, k)
            for part in text_parts(batches, 1000, "text"):
                doc_ids = part.column("doc_id").to_pylist()
                rows = [
                    {
                        "doc_id": doc_ids[number], "item_id": items.ids[item], "coverage": coverage,
                        "n_tiles": len(tiles),
                        "tiles": [dict(zip(("doc_word", "item_word", "words"), t, strict=True)) for t in tiles],
                    }
                    for number, item, coverage, tiles in items.leaks(part.column("text").to_pylist(), threshold)
                ]
                yield pa.RecordBatch.from_pylist(rows, schema=LEAK_SCHEMA)

        named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        results.append(stored(named.mapInArrow(find, LEAKS), "benchmark-leaks"))
        shared.unpersist()

    for row in benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        chars += len(row[1] or "")
        if chars >= BLOCK_CHARS:
            search()
            ids, texts, chars = [], [], 0
    if ids or not results:
        search()
    found = results[0]
    for more in results[1:]:
        found = found.unionAll(more)
    return found

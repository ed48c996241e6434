"""Remove repeated passages: every byte covered by a 100-byte string that occurs earlier in the corpus.

Sorting the suffixes at all positions would multiply the corpus by 100. So suffixes are sampled by content: a 100-byte
window is represented by its anchor, the 32-byte string in it with the smallest hash. Equal windows have equal anchors.
Neighbouring windows with the same anchor form a segment.

1. Segments are matched as a whole by hash. All but the first of equal segments are covered entirely.
2. First segments whose anchor also occurs with other surroundings (where copies begin, end or were edited) go through a
   distributed merge sort of suffixes. Each task sorts the suffixes that start at its anchors and sends them as
   front-coded runs: of each suffix only what differs from the one before. A loser tree merges the runs of a bucket. It
   remembers how long a prefix each suffix shares with the last one merged, and compares only what lies behind it. The
   shared lengths then tell which windows around an anchor are equal.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsekpi.llm.common import stored
from pulsekpi.llm.shingles import BASE, BYTE_VALUES, INVERSE, U64, mix, powers

WINDOW, GRAM = 100, 32
CANDIDATES = WINDOW - GRAM + 1
#: Bytes that are hashed at once. Longer texts are taken in pieces that overlap by all but one byte of a window.
PIECE = 2_000_000
#: Suffixes that meet in one bucket of the merge, on average.
BUCKET_SUFFIXES = 20_000


def segments(data: bytes, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Segments of texts laid end to end: anchor hash, segment key, text number, start in ``data``.

    The low 14 bits of a key hold the number of windows less 1 and how far the anchor lies behind the start.
    """
    raw = np.frombuffer(data, np.uint8)
    none = np.empty(0, np.int64)
    if len(raw) < WINDOW:
        return none.view(U64), none.view(U64), none, none
    sums = np.zeros(len(raw) + 1, U64)
    np.cumsum(BYTE_VALUES[raw] * powers(BASE, len(raw))[: len(raw)], out=sums[1:])
    back = powers(INVERSE, len(raw))
    n_grams = len(raw) - GRAM + 1
    grams = mix((sums[GRAM:] - sums[:n_grams]) * back[:n_grams])
    # The position in the low bits makes the minimum tell where it is, and the leftmost of equals win.
    least = (grams & ~U64((1 << 28) - 1)) | np.arange(n_grams, dtype=U64)
    span = 1
    while span * 2 <= CANDIDATES:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < CANDIDATES:
        least = np.minimum(least[: len(least) - (CANDIDATES - span)], least[CANDIDATES - span :])
    anchor = (least & U64((1 << 28) - 1)).astype(np.int64)
    text = np.searchsorted(bounds, np.arange(len(anchor)), "right") - 1
    inside = np.arange(len(anchor)) + WINDOW <= bounds[text + 1]
    starts = np.flatnonzero(inside & (np.diff(anchor, prepend=-1) != 0) | inside & ~np.concatenate([[False], inside[:-1]]))
    last = np.concatenate([starts[1:], [len(anchor)]]) - 1
    last = np.minimum(last, bounds[text[starts] + 1] - WINDOW)
    anchor = anchor[starts]
    content = mix((sums[last + WINDOW] - sums[starts]) * back[starts])
    shape = ((last - starts) << 7 | (anchor - starts)).astype(U64)
    return grams[anchor], mix(content + shape) << U64(14) | shape, text[starts], starts


def _pieces(texts: list[bytes]) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Groups of texts, or parts of long texts, of bounded size: text number, offset and bytes."""
    group, size = ([], [], []), 0
    for number, text in enumerate(texts):
        for offset in range(0, max(len(text) - WINDOW + 1, 1), PIECE):
            part = text[offset : offset + PIECE + WINDOW - 1]
            for column, value in zip(group, (number, offset, part), strict=True):
                column.append(value)
            size += len(part)
            if size >= PIECE:
                yield group
                group, size = ([], [], []), 0
    if group[0]:
        yield group


def _segment_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.take(pc.sort_indices(batch.column("doc_id")))
        ids = np.asarray(batch.column("doc_id"))
        for numbers, offsets, parts in _pieces([x.as_py() for x in batch.column("data")]):
            bounds = np.cumsum([0, *map(len, parts)])
            gram, segment, part, start = segments(b"".join(parts), bounds)
            doc = ids[np.array(numbers)[part]] if len(part) else np.empty(0, np.int64)
            start = start - bounds[part] + np.array(offsets, np.int64)[part]
            # A segment that came earlier in this batch needs no search, so a frequent one is sent once a batch.
            order = np.lexsort((start, doc, segment, gram))
            again = np.zeros(len(order), bool)
            again[order[1:]] = (gram[order[1:]] == gram[order[:-1]]) & (segment[order[1:]] == segment[order[:-1]])
            gram = np.where(again, mix(doc.astype(U64) * U64(BASE) + start.astype(U64)), gram)
            yield pa.record_batch(
                [pa.array(x) for x in (gram.view(np.int64), segment.view(np.int64), doc, start, again)],
                names=["gram", "segment", "doc_id", "start", "again"],
            )


def shared_length(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that are known to share ``known`` bytes."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[known:n]) ^ int.from_bytes(b[known:n])
    return n - (differ.bit_length() + 7) // 8


def merge_runs(runs: list[Iterator[tuple[int, bytes, tuple]]]) -> Iterator[tuple[int, bytes, tuple]]:
    """Merge sorted runs of (length shared with the one before, suffix, payload) with a loser tree.

    ``shared`` holds for each run how much its next suffix shares with the last one given out. The suffix that shares
    more comes first; only equal lengths need a comparison, and only behind them.
    """
    n = 1 << max(len(runs) - 1, 0).bit_length()
    heads = [next(run, None) for run in runs] + [None] * (n - len(runs))
    shared = [0] * n

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser then knows what it shares with the winner."""
        if heads[b] is None or heads[a] is None:
            return (b, a) if heads[a] is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        left, right = heads[a][1], heads[b][1]
        common = shared_length(left, right, shared[a])
        winner, loser = (a, b) if left[common : common + 1] <= right[common : common + 1] else (b, a)
        shared[loser] = common
        return winner, loser

    losers, winners = [0] * n, [0] * n + list(range(n))
    for node in range(n - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1]
    while heads[best] is not None:
        yield shared[best], *heads[best][1:]
        heads[best] = next(runs[best], None)
        shared[best] = heads[best][0] if heads[best] else 0
        node = (n + best) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def front_coded(suffixes: list[tuple[bytes, tuple]]) -> Iterator[tuple[int, bytes, tuple]]:
    """Sort suffixes and keep of each what differs from the one before."""
    before = b""
    for suffix, payload in sorted(suffixes):
        common = shared_length(before, suffix)
        yield common, suffix[common:], payload
        before = suffix


def decoded(run: Iterator[tuple[int, bytes, tuple]]) -> Iterator[tuple[int, bytes, tuple]]:
    suffix = b""
    for common, rest, payload in run:
        suffix = suffix[:common] + rest
        yield common, suffix, payload


def repeated_windows(group: list[tuple[int, bytes, tuple]]) -> Iterator[tuple[int, int, int]]:
    """Of segments with one anchor, in suffix order, the windows that occur earlier: document, first and last start.

    A payload holds document, segment start, number of windows and the bytes between segment start and anchor.
    """
    common = np.array([shared for shared, _, _ in group])
    hits: dict[int, list[int]] = {}
    for before in range(CANDIDATES):
        # Windows that start this many bytes before the anchor are equal if both sides of the anchor are.
        right = np.cumsum(common < WINDOW - before).tolist()
        first: dict[tuple[int, bytes], tuple[int, int]] = {}
        here = []
        for number, (_, _, (doc, start, n, left)) in enumerate(group):
            window = len(left) - before
            if 0 <= window < n:
                key, at = (right[number], left[window:]), (doc, start + window)
                here.append((number, key, at))
                first[key] = min(first.get(key, at), at)
        for number, key, at in here:
            if first[key] < at:
                hits.setdefault(number, []).append(at[1])
    for number, starts in hits.items():
        starts.sort()
        begin = 0
        for i in range(1, len(starts) + 1):
            if i == len(starts) or starts[i] != starts[i - 1] + 1:
                yield group[number][2][0], starts[begin], starts[i - 1]
                begin = i


def _merged(pages: pa.Table) -> pa.Table:
    def run(page: dict) -> Iterator[tuple[int, bytes, tuple]]:
        payload = zip(page["doc"], page["start"], page["n"], page["left"], strict=True)
        return decoded(zip(page["common"], page["rest"], payload, strict=True))

    found, group = [], []
    for shared, suffix, payload in merge_runs([run(page) for page in pages.to_pylist()]):
        if shared < GRAM and group:
            found += repeated_windows(group) if len(group) > 1 else []
            group = []
        group.append((shared, suffix, payload))
    found += repeated_windows(group) if len(group) > 1 else []
    columns = zip(*found, strict=True) if found else ([], [], [])
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "first", "last"])


def cut(data: bytes, ranges: list[tuple[int, int]]) -> tuple[int, int, bytes]:
    """Remove all windows that start in the given ranges: removed bytes, removed runs and what is left."""
    kept, end, removed, runs = [], 0, 0, 0
    for first, last in sorted(ranges):
        stop = last + WINDOW
        if first > end or not runs:
            kept.append(data[end:first])
            runs, removed, end = runs + 1, removed + stop - first, stop
        elif stop > end:
            removed, end = removed + stop - end, stop
    return removed, runs, b"".join([*kept, data[end:]])


_RANGE = pa.struct([("first", pa.int64()), ("last", pa.int64())])
_SEGMENT = pa.struct([("start", pa.int64()), ("segment", pa.int64())])
_CUT = [
    ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
    ("kept_sha256", pa.string()), ("kept", pa.binary()),
]
_MARKED = pa.schema([*_CUT, ("ranges", pa.list_(_RANGE)), ("open", pa.list_(_SEGMENT))])
CUT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
MARKED = f"{CUT}, ranges array<struct<first:long,last:long>>, open array<struct<start:long,segment:long>>"
PAGE = (
    "bucket int, common array<int>, rest array<binary>, doc array<long>, start array<long>, n array<int>,"
    " left array<binary>"
)

_PAGES = pa.schema(
    [("bucket", pa.int32()), ("common", pa.list_(pa.int32())), ("rest", pa.list_(pa.binary())),
     ("doc", pa.list_(pa.int64())), ("start", pa.list_(pa.int64())), ("n", pa.list_(pa.int32())),
     ("left", pa.list_(pa.binary()))]
)


def _cut_row(doc_id: int | None, data: bytes, ranges: list[tuple[int, int]], with_text: bool) -> dict:
    removed, runs, kept = cut(data, ranges)
    return {
        "doc_id": doc_id, "n_bytes": len(data), "n_removed": removed, "n_spans": runs,
        "kept_sha256": hashlib.sha256(kept).hexdigest(), "kept": kept if with_text else None,
    }


def _shape(segment: int) -> tuple[int, int]:
    """Number of windows of a segment, and how far its anchor lies behind its start."""
    return (segment >> 7 & 127) + 1, segment & 127


def _marked_row(row: dict, with_text: bool) -> dict:
    """Cut a text whose marks are all certain. Keep one with open segments as it is, for the merge."""
    marks = row["marks"] or []
    ranges = [(m["start"], m["start"] + _shape(m["segment"])[0] - 1) for m in marks if m["covered"]]
    if len(ranges) == len(marks):
        return _cut_row(row["doc_id"], row["data"], ranges, with_text)
    return {
        "doc_id": row["doc_id"], "kept": row["data"], "ranges": [{"first": a, "last": b} for a, b in ranges],
        "open": [{"start": m["start"], "segment": m["segment"]} for m in marks if not m["covered"]],
    }


def _sorted_pages(rows: list[dict], n_buckets: int) -> Iterator[dict]:
    """Sort the suffixes at the anchors of open segments, and front-code them for each bucket."""
    buckets: dict[int, list] = {}
    for row in rows:
        for part in row["open"]:
            (n, lead), start = _shape(part["segment"]), part["start"]
            suffix = row["kept"][start + lead : start + n - 1 + WINDOW]
            payload = (row["doc_id"], start, n, row["kept"][start : start + lead])
            buckets.setdefault(zlib.crc32(suffix[:GRAM]) % n_buckets, []).append((suffix, payload))
    for bucket, suffixes in buckets.items():
        common, rest, payload = zip(*front_coded(suffixes), strict=True)
        doc, start, n, left = zip(*payload, strict=True)
        yield {"bucket": bucket, "common": common, "rest": rest, "doc": doc, "start": start, "n": n, "left": left}


def _by_rows(work, schema: pa.Schema | None = None, size: int = 500):
    """A function for mapInArrow that turns lists of up to ``size`` rows into rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, size):
                yield pa.RecordBatch.from_pylist(list(work(batch.slice(begin, size).to_pylist())), schema=schema)

    return run


def remove_repeats(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """Cut repeated passages: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` and, if asked for, ``kept``.

    Reads ``doc_id`` and ``text`` as UTF-8; further columns are ignored. A byte goes if a 100-byte string of its document
    that covers it also starts at an earlier place: in a document with a smaller id, or earlier in the same one.
    Strings never cross documents and are compared in the input, not in what is left. ``n_spans`` counts the removed
    runs; ``kept`` holds the other bytes. Null texts count as empty. An id names one document: rows that repeat an id
    share their marks, and rows without an id are returned whole.
    """
    named = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("data"),
    )
    rows = named.filter("doc_id IS NOT NULL").mapInArrow(
        _segment_rows, "gram long, segment long, doc_id long, start long, again boolean"
    )
    same = Window.partitionBy("gram", "segment").orderBy("doc_id", "start")
    anchor = Window.partitionBy("gram")
    matched = (
        rows.withColumn("later", F.row_number().over(same) > 1)
        .withColumn("edited", F.min("segment").over(anchor) != F.max("segment").over(anchor))
        .filter("again OR later OR edited")
    )
    marks = matched.groupBy(F.col("doc_id").alias("of")).agg(
        F.collect_list(F.struct("start", "segment", (F.col("again") | F.col("later")).alias("covered"))).alias("marks")
    )
    marked = named.join(marks, F.col("doc_id") == F.col("of"), "left").select("doc_id", "data", "marks")
    apply_marks = _by_rows(lambda rows: (_marked_row(row, with_text) for row in rows), _MARKED)
    first = stored(marked.mapInArrow(apply_marks, MARKED), "marked-texts")
    waiting = first.filter("open IS NOT NULL")
    n_open = waiting.agg(F.sum(F.size("open"))).first()[0] or 0
    n_buckets = n_open // BUCKET_SUFFIXES + 1
    pages = waiting.select("doc_id", "kept", "open").mapInArrow(
        _by_rows(lambda rows: _sorted_pages(rows, n_buckets), _PAGES, 5000), PAGE
    )
    found = pages.groupBy("bucket").applyInArrow(_merged, "doc_id long, first long, last long")
    more = found.groupBy(F.col("doc_id").alias("of")).agg(F.collect_list(F.struct("first", "last")).alias("more"))
    ranges = F.concat("ranges", F.coalesce("more", F.lit([]).cast("array<struct<first:long,last:long>>")))
    rest = waiting.join(more, F.col("doc_id") == F.col("of"), "left").select("doc_id", "kept", ranges.alias("ranges"))

    def finish(rows: list[dict]) -> Iterator[dict]:
        for row in rows:
            yield _cut_row(row["doc_id"], row["kept"], [(r["first"], r["last"]) for r in row["ranges"]], with_text)

    done = first.filter("open IS NULL").select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")
    done = done.unionByName(rest.mapInArrow(_by_rows(finish, pa.schema(_CUT)), CUT))
    return done if with_text else done.drop("kept")

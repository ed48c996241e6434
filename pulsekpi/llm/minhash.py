"""Near-duplicate groups by weighted minhash signatures of word shingles.

A text is a bag of five-word shingles. Its signature follows BagMinHash: every shingle runs Poisson processes over the
discretised weights up to its count, and each component of the signature keeps the earliest point that falls on it. The
weights form a hierarchy of octaves (the first unit, the next 1, 2, 4, ...), so a shingle that occurs w times costs
log w processes instead of w. Two bags agree in a component with a probability equal to their weighted Jaccard
similarity. Documents whose signatures agree in a whole band are compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekpi.llm.common import stored, text_parts
from pulsekpi.llm.shingles import U64, mix, shingles, word_hashes

#: With these a pair of similarity 0.8 shares no band in 1 of 20,000 cases.
BANDS, ROWS = 25, 5
K = 5
#: Hash slots of document ids.
SLOTS = 1 << 20
#: Bytes of text on each side of a block, in which the texts around one centre are compared.
BLOCK = 1 << 22

_STEP, _OCTAVE = U64(0xD1342543DE82EF95), U64(0x2545F4914F6CDD1D)


def bags(texts: list[str | None], k: int = K) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different shingles of each text, sorted by text: text number, 40-bit shingle, count."""
    runs, text = shingles(*word_hashes(texts), k)
    if len(texts) > 1 << 24:
        raise ValueError("too many texts at once")
    keys, counts = np.unique((text.astype(U64) << U64(40)) | (runs >> U64(24)), return_counts=True)
    return (keys >> U64(40)).astype(np.int64), keys & U64((1 << 40) - 1), counts


def signatures(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, n_texts: int, width: int) -> np.ndarray:
    """For each text and component the time of its earliest point; infinite for texts without shingles."""
    octaves = 1 + np.ceil(np.log2(count)).astype(np.int64)
    element = np.repeat(np.arange(len(text)), octaves)
    octave = np.arange(len(element)) - np.repeat(np.cumsum(octaves) - octaves, octaves)
    base = np.where(octave > 0, 1 << np.maximum(octave - 1, 0), 0)
    size = np.maximum(base, 1)
    row, limit = text[element] * width, count[element]
    source = mix(shingle[element] + octave.astype(U64) * _OCTAVE)
    time = np.zeros(len(element))
    earliest = np.full(n_texts * width, np.inf)
    step = 0
    while len(row):
        # The first points of all processes come one by one, later ones of the few that go on in growing groups.
        n_points = 1 if step < 4 else step
        steps = np.arange(step + 1, step + 1 + n_points, dtype=U64) * _STEP
        draw = mix(source[:, None] + steps)
        gaps = -np.log(((draw >> U64(11)).astype(np.float64) + 1) * 2.0**-53) / size[:, None]
        gaps[:, 0] += time
        times = np.cumsum(gaps, axis=1)
        place = mix(draw + _OCTAVE)
        component = (place % U64(width)).astype(np.int64)
        level = base[:, None] + ((place >> U64(32)).astype(np.int64) & (size[:, None] - 1))
        inside = level < limit[:, None]
        np.minimum.at(earliest, (row[:, None] + component)[inside], times[inside])
        step += n_points
        latest = earliest.reshape(n_texts, width).max(axis=1)
        time = times[:, -1]
        going = time < latest[row // width]
        row, limit, base, size, source, time = (x[going] for x in (row, limit, base, size, source, time))
    return earliest.reshape(n_texts, width)


def band_keys(texts: list[str | None]) -> list[np.ndarray]:
    """One key for each band of a text's signature, none for texts without words."""
    text, shingle, count = bags(texts)
    found = signatures(text, shingle, count, len(texts), BANDS * ROWS)
    points = mix(found.view(U64)).reshape(len(texts), BANDS, ROWS)
    keys = np.zeros((len(texts), BANDS), U64) + np.arange(BANDS, dtype=U64)
    for i in range(ROWS):
        keys = mix(keys * _STEP + points[:, :, i])
    return [row if ok else row[:0] for row, ok in zip(keys.view(np.int64), np.isfinite(found[:, 0]), strict=True)]


def similarities(left: list[str | None], right: list[str | None]) -> np.ndarray:
    """The weighted Jaccard similarity of the shingles of each pair of texts; 0 for pairs without words."""
    sides = [bags(texts) for texts in (left, right)]
    keys = [(text.astype(U64) << U64(40)) | shingle for text, shingle, _ in sides]
    _, a, b = np.intersect1d(*keys, assume_unique=True, return_indices=True)
    common = np.bincount(sides[0][0][a], np.minimum(sides[0][2][a], sides[1][2][b]), len(left))
    total = sum(np.bincount(text, count, len(left)) for text, _, count in sides)
    return common / np.maximum(total - common, 1)


def _with_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_parts(batches, 1000, "text"):
        columns = [part.column(name) for name in ("doc_id", "copy", "copy2")]
        columns.append(pa.array(band_keys(part.column("text").to_pylist()), pa.list_(pa.int64())))
        yield pa.record_batch(columns, names=["doc_id", "copy", "copy2", "bands"])


def links_in_block(ids: np.ndarray, texts: list[str], asks: np.ndarray, near: np.ndarray, threshold: float) -> np.ndarray:
    """Links ``a, b`` that join what belongs together in a block: one at most for each text that ``asks``.

    Every asking text is compared with all others that don't ask. ``near`` texts are one group already. Of the links found
    only those that join two groups are returned, so their number doesn't grow with the square of a group.
    """
    text, shingle, count = bags(texts)
    _, shingle = np.unique(shingle, return_inverse=True)
    total, bounds = np.bincount(text, count, len(ids)), np.searchsorted(text, np.arange(len(ids) + 1))
    others = ~asks[text]
    other_text, other_shingle, other_count = text[others], shingle[others], count[others]
    own = np.zeros(shingle.max(initial=0) + 1, count.dtype)
    # Copies of one id start in one group, and so do all near texts.
    _, group = np.unique(np.where(near, ids[near].min(initial=np.iinfo(np.int64).max), ids), return_inverse=True)
    links = [np.empty((0, 2), np.int64)]
    for i in np.flatnonzero(asks):
        mine = slice(bounds[i], bounds[i + 1])
        own[shingle[mine]] = count[mine]
        common = np.bincount(other_text, np.minimum(own[other_shingle], other_count), len(ids))
        own[shingle[mine]] = 0
        alike = np.flatnonzero((common >= threshold * (total + total[i] - common)) & (common > 0) & (group != group[i]))
        joined, first = np.unique(group[alike], return_index=True)
        links.append(np.stack([np.full(len(first), ids[i]), ids[alike[first]]], axis=1))
        group[np.isin(group, joined)] = group[i]
    return np.concatenate(links)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_parts(batches, 500, "text", "other_text"):
        found = similarities(part.column("text").to_pylist(), part.column("other_text").to_pylist())
        yield pa.record_batch([part.column("a"), part.column("b"), pa.array(found)], names=["a", "b", "similarity"])


def texts_of(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The texts of the documents in pairs ``a, b``, each once: ``doc_id, text, size`` in bytes."""
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("wanted")).distinct(), "compared-ids")
    # Most texts aren't in any pair. Hash slots of the wanted ids, of which there are SLOTS at most whatever the number
    # of ids, are sent to all tasks and keep those texts out of the shuffle.
    slots = wanted.select(F.pmod(F.xxhash64("wanted"), F.lit(SLOTS)).cast("int").alias("slot")).distinct()
    own_slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).cast("int")
    likely = docs.join(F.broadcast(slots), own_slot == F.col("slot"), "left_semi")
    texts = likely.join(wanted, F.col("doc_id") == F.col("wanted"), "left_semi")
    texts = texts.groupBy("doc_id").agg(F.min("text").alias("text"))
    return stored(texts.select("*", F.octet_length("text").cast("long").alias("size")), "compared-texts")


def compare(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The exact similarity of pairs ``a, b`` of document ids, from whole texts."""
    texts = texts.select("doc_id", "text")
    others = texts.select(F.col("doc_id").alias("other"), F.col("text").alias("other_text"))
    both = pairs.join(texts, F.col("a") == F.col("doc_id")).join(others, F.col("b") == F.col("other"))
    return both.select("a", "b", "text", "other_text").mapInArrow(_compared, "a long, b long, similarity double")


def components(links: DataFrame) -> DataFrame:
    """Connected groups of links ``a, b``: one row for each linked ``id`` with ``class``, the smallest id of its group.

    Every id takes the smallest class among its neighbours, then the class of that class, until nothing changes. Sums
    over a hot id's links are formed before the shuffle.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    classes = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("class"))
    classes, changed = stored(classes, "classes"), True
    while changed:
        near = both.join(classes, F.col("b") == F.col("id")).groupBy("a").agg(F.min("class").alias("near"))
        step = classes.join(near, F.col("id") == F.col("a")).select("id", "class", F.least("class", "near").alias("low"))
        of = classes.select(F.col("id").alias("of"), F.col("class").alias("jump"))
        new = step.join(of, F.col("low") == F.col("of")).select("id", "class", F.least("low", "jump").alias("new"))
        new = stored(new, "classes")
        changed = not new.filter(F.col("new") != F.col("class")).isEmpty()
        classes = new.select("id", F.col("new").alias("class"))
    return classes


def links_around_centres(compared: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links ``a, b`` of texts that aren't near their centre, with each other and with texts near the same centre.

    ``compared`` has the similarity of each text ``a`` to a centre ``b``. One minus similarity is a distance, so a text that
    is twice as far from the centre as a link may be can't have a link to any text near it. The rest is compared in blocks
    of bounded size, however many texts a centre has, and only links leave a block.
    """
    is_near, in_reach = F.col("similarity") >= threshold, F.col("similarity") >= 2 * threshold - 1 - 1e-9
    sized = compared.join(texts.select("doc_id", "size"), F.col("a") == F.col("doc_id")).select(
        F.col("a").alias("id"), F.col("b").alias("centre"), is_near.alias("near"), in_reach.alias("in_reach"), "size"
    )
    around = sized.groupBy(F.col("centre").alias("of")).agg(
        F.count_if(~F.col("near")).alias("n_open"), F.count_if(~F.col("near") & F.col("in_reach")).alias("n_in_reach"),
        F.count_if("near").alias("n_near"),
        F.ceil(F.sum(F.when(~F.col("near"), F.col("size"))) / BLOCK).cast("int").alias("open_blocks"),
        F.ceil(F.sum("size") / BLOCK).cast("int").alias("blocks"),
    )
    around = around.filter("n_open > 1 OR (n_in_reach > 0 AND n_near > 0)")
    members = sized.join(around, F.col("centre") == F.col("of")).filter("NOT near OR n_in_reach > 0")

    def dealt(rows: DataFrame, asks: bool, own: str, every: str) -> DataFrame:
        """Each row in one of its side's blocks, which meets every block of the other side."""
        ours, theirs = ("x", "y") if asks else ("y", "x")
        placed = rows.select("centre", "id", "near", F.pmod(F.xxhash64("id"), F.greatest(F.col(own), F.lit(1))).alias(ours), every)
        met = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col(every), F.lit(1)).cast("long") - 1)).alias(theirs)
        return placed.select("*", met).select("centre", "x", "y", "id", "near", F.lit(asks).alias("asks"))

    sides = dealt(members.filter("NOT near"), True, "open_blocks", "blocks").unionByName(
        dealt(members, False, "blocks", "open_blocks")
    )
    blocks = sides.join(texts.select("doc_id", "text"), F.col("id") == F.col("doc_id")).drop("doc_id")

    def found(block: pa.Table) -> pa.Table:
        ids, near, asks = (block[name].to_numpy() for name in ("id", "near", "asks"))
        return pa.table(list(links_in_block(ids, block["text"].to_pylist(), asks, near, threshold).T), names=["a", "b"])

    return blocks.groupBy("centre", "x", "y").applyInArrow(found, "a long, b long")


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Group documents whose texts are near copies: ``doc_id, class_id``, one row for each row of ``docs``.

    Reads ``doc_id`` and ``text``; further columns are ignored. ``class_id`` is the smallest id of the group. Documents
    are linked when the weighted Jaccard similarity of their five-word shingles is at least ``threshold``; a group is
    what links connect. A text of one to four words is a single shingle. Texts without words, null included, are linked
    to equal texts only (null counts as empty). Rows that share an id are one document. Rows with a null id belong to
    the group of equal texts, or to none (null) without one.

    Equal texts are merged first. Within a band's bucket texts are compared with the bucket's centre: the text that
    shares the most buckets with others, which in a group of edited copies is the one nearest to all. The few texts
    that aren't near their centre are then compared with the others around it.
    """
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    hashed = docs.select("doc_id", F.xxhash64("text").alias("copy"), F.xxhash64(F.lit(1), "text").alias("copy2"), "text")
    members = stored(
        hashed.mapInArrow(_with_bands, "doc_id long, copy long, copy2 long, bands array<long>"), "minhash-bands"
    )
    texts = stored(
        members.groupBy("copy", "copy2").agg(F.min("doc_id").alias("id"), F.any_value("bands").alias("bands")),
        "different-texts",
    )
    banded = texts.filter("id IS NOT NULL").select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy(F.col("band").alias("of")).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    buckets = stored(banded.join(shared, F.col("band") == F.col("of")).select("band", "id", "n"), "buckets")
    company = buckets.groupBy(F.col("id").alias("of")).agg(F.sum("n").alias("company"))
    ranked = buckets.join(company, F.col("id") == F.col("of")).select("band", "id", (-F.col("company")).alias("rank"))
    centres = ranked.groupBy(F.col("band").alias("of")).agg(F.min(F.struct("rank", "id"))["id"].alias("centre"))
    starred = ranked.join(centres, F.col("band") == F.col("of")).filter("id != centre")
    pairs = stored(starred.select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct(), "pairs")
    compared_texts = texts_of(pairs, docs)
    compared = stored(compare(pairs, compared_texts), "compared")
    links = compared.filter(F.col("similarity") >= threshold).select("a", "b")
    links = links.unionAll(links_around_centres(compared, compared_texts, threshold))
    named = members.join(texts.select("copy", "copy2", "id"), ["copy", "copy2"]).select("doc_id", "id")
    classes = components(links).select(F.col("id").alias("of"), "class")
    return named.join(classes, F.col("id") == F.col("of"), "left").select(
        "doc_id", F.coalesce("class", "id").alias("class_id")
    )

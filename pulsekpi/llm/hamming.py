"""Nearest vectors by multi-index hashing of learned binary codes.

Codes come from rotations learned on a sample: principal directions, turned until the signs of the projections lose the
least. Codes are cut into bytes, and a block of vectors is indexed by each byte. Two codes within Hamming radius r
differ by at most r / n_bytes bits in one byte at least, so looking up all nearby values of each byte finds every code
within the radius. Those are ranked by their original vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsekpi.llm.common import stored

#: Vectors that rotations and radius are learned on, chosen by a hash of their ids.
SAMPLE_ROWS = 10_000
#: Vectors in one indexed block, and queries in one block of queries.
BLOCK_ROWS, BLOCK_QUERIES = 8192, 1024
CODE_BITS = 256

_NEAR = [np.array([v for v in range(256) if v.bit_count() <= d], np.int64) for d in range(9)]
BLOCK_SCHEMA = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


@dataclass
class Codes:
    """How a vector becomes a code: subtract ``mean``, project, take the signs. ``radius`` reaches the true neighbours."""

    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def encode(self, unit: np.ndarray) -> np.ndarray:
        return np.packbits((unit - self.mean) @ self.rotation > 0, axis=1)


def unit_vectors(x: np.ndarray) -> np.ndarray:
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def distances(code: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return np.bitwise_count(code ^ codes).sum(axis=1, dtype=np.int64)


def learn_codes(sample: np.ndarray, bits: int = CODE_BITS, k: int = 5, reach: float = 0.98, turns: int = 25) -> Codes:
    """Learn rotations from sample vectors, and the radius within which a ``reach`` share of their neighbours lies."""
    unit = unit_vectors(sample)
    mean = unit.mean(axis=0)
    _, _, directions = np.linalg.svd(unit - mean, full_matrices=False)
    directions = directions[: min(bits, len(directions))].T
    projected = (unit - mean) @ directions
    random, parts = np.random.default_rng(0), []
    for _ in range(-(-bits // directions.shape[1])):
        turn = np.linalg.qr(random.normal(size=(directions.shape[1],) * 2))[0]
        for _ in range(turns):
            u, _, v = np.linalg.svd(projected.T @ np.where(projected @ turn > 0, 1.0, -1.0))
            turn = u @ v
        parts.append(directions @ turn)
    rotation = np.concatenate(parts, axis=1)
    rotation = rotation[:, : max(8, rotation.shape[1] // 8 * 8)]
    codes = Codes(mean, rotation, rotation.shape[1])
    encoded, needed = codes.encode(unit), []
    for i in range(0, len(unit), max(1, len(unit) // 500)):
        score = unit @ unit[i]
        score[i] = -np.inf
        nearest = np.argsort(-score)[: min(k, len(unit) - 1)]
        needed += distances(encoded[i], encoded[nearest]).tolist()
    return Codes(mean, rotation, int(np.ceil(np.quantile(needed, reach))) if needed else rotation.shape[1])


class ByteIndex:
    """The codes of a block, by the value of each of their bytes."""

    def __init__(self, codes: np.ndarray):
        self.codes, self.width = codes, codes.shape[1]
        self.rows = np.argsort(codes, axis=0, kind="stable").T.ravel()
        counts = np.stack([np.bincount(codes[:, b], minlength=256) for b in range(self.width)])
        self.starts = np.concatenate([[0], np.cumsum(counts.ravel())])

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows of all codes within the radius."""
        # Bytes 0 to extra may differ by each bits, the others by one less; else the distances would exceed the radius.
        each, extra = divmod(radius, self.width)
        slots = [
            b * 256 + (_NEAR[min(each if b <= extra else each - 1, 8)] ^ int(code[b]))
            for b in range(self.width)
            if b <= extra or each > 0
        ]
        slots = np.concatenate(slots)
        first, size = self.starts[slots], self.starts[slots + 1] - self.starts[slots]
        found = np.zeros(len(self.codes), bool)
        at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(first, size)
        found[self.rows[at]] = True
        rows = np.flatnonzero(found)
        return rows[distances(code, self.codes[rows]) <= radius]


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, all components finite numbers, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 5, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """For each query the ``k`` nearest vectors other than its own id, by cosine.

    Both tables have ``vec_id`` and ``embedding``; further columns are ignored. Returns ``query_id, rank, vec_id,
    score``, nearest first, ties to the smaller id. Vectors that are null, zero or hold null or non-finite components,
    rows without an id and vectors whose length isn't the usual one take no part. Rows that repeat an id can each be
    found. A query for which the learned radius gives fewer than ``k`` vectors is searched again without a radius.

    Queries and vectors meet in pairs of blocks of bounded size, so neither is sent whole anywhere.
    """
    vectors, queries = (
        t.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
        .filter(F.col("vec_id").isNotNull() & usable(F.col("v")))
        for t in (vectors, queries)
    )
    rows = vectors.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()
    result = "query_id long, rank int, vec_id long, score double"
    if rows is None:
        return vectors.sparkSession.createDataFrame([], result)
    width, n_vectors = rows
    vectors, queries = (t.filter(F.size("v") == width) for t in (vectors, queries))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("v").toArrow()
    codes = learn_codes(_matrix(sample["v"]), k=k)
    found = stored(_search(queries, vectors, n_vectors, codes, codes.radius, k), "near-vectors")
    counts = found.groupBy(F.col("query_id").alias("of")).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= k)
    short = stored(queries.join(counts, F.col("vec_id") == F.col("of"), "left_anti"), "open-queries")
    if not short.isEmpty():
        rest = _search(short, vectors, n_vectors, codes, codes.rotation.shape[1], k)
        again = short.select(F.col("vec_id").alias("of")).distinct()
        found = found.join(again, F.col("query_id") == F.col("of"), "left_anti").unionByName(rest)
    return found.select("query_id", "rank", "vec_id", "score")


def _search(queries: DataFrame, vectors: DataFrame, n_vectors: int, codes: Codes, radius: int, k: int) -> DataFrame:
    n_blocks, n_query_blocks = -(-n_vectors // BLOCK_ROWS), max(1, -(-queries.count() // BLOCK_QUERIES))

    def placed(table: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        own_block = F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other)
        return table.select("vec_id", "v", own_block, every)

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        if not asked.num_rows or not block.num_rows:
            return pa.Table.from_pylist([], schema=BLOCK_SCHEMA)
        ids, x, query_ids, q = block["vec_id"].to_numpy(), _matrix(block["v"]), asked["vec_id"].to_numpy(), _matrix(asked["v"])
        index, asked_codes = ByteIndex(codes.encode(unit_vectors(x))), codes.encode(unit_vectors(q))
        norm = np.sqrt((x * x).sum(axis=1))
        out = []
        for i in range(len(q)):
            rows = index.within(asked_codes[i], radius)
            rows = rows[ids[rows] != query_ids[i]]
            score = (x[rows] * q[i]).sum(axis=1) / (norm[rows] * np.sqrt((q[i] * q[i]).sum()))
            best = np.lexsort((ids[rows], -score))[:k]
            out.append((np.full(len(best), query_ids[i]), ids[rows[best]], score[best]))
        columns = [np.concatenate(part) for part in zip(*out, strict=True)]
        return pa.table(columns, schema=BLOCK_SCHEMA)

    pairs = placed(queries, "qb", n_query_blocks, "vb", n_blocks).groupBy("qb", "vb")
    pairs = pairs.cogroup(placed(vectors, "vb", n_blocks, "qb", n_query_blocks).groupBy("qb", "vb"))
    best = pairs.applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k)

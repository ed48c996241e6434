"""How the tokens of two tokenizers lie over each other in the same text.

A tokenization is an incidence matrix of tokens and bytes: a token's row has a one in the column of each byte that it
covers. The product of one tokenizer's matrix with the other's, turned on its side, counts the bytes that two tokens
share, so its entries are the tokens that overlap. Where tokens of both end together, the text falls into groups; the
product of the two matrices of tokens and groups links all tokens within a group. Matrices are held as compressed rows
and multiplied row by row.

No token of either tokenizer goes on past a space that follows a visible character. Strings between such spaces are
aligned once and remembered, and a text's alignment is the row of its strings' alignments.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekpi.llm.common import stored, text_parts

#: Strings that a process remembers. Beyond, it keeps the first it met. Longer strings are aligned each time.
REMEMBERED, FIRST, LONGEST = 500_000, 250_000, 64
#: Where texts are cut: the space starts the next string.
CUT = re.compile(r"(?<=\S) ")

LINKS = "array<struct<a: int, b: int, bytes: int>>"
ALIGNED = f"doc_id long, a_ids array<int>, b_ids array<int>, a_groups array<int>, b_groups array<int>, overlaps {LINKS}"
DIGESTS = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
)


class Rows(NamedTuple):
    """A sparse matrix by rows: row ``i`` has ones in the columns ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    @classmethod
    def of_ranges(cls, first: np.ndarray, stop: np.ndarray, width: int) -> Rows:
        """Rows whose ones lie side by side from ``first`` to before ``stop``."""
        starts = np.concatenate([[0], np.cumsum(stop - first)])
        return cls(starts, np.arange(starts[-1]) + np.repeat(first - starts[:-1], stop - first), width)

    def turned(self) -> Rows:
        """The transposed matrix."""
        order = np.argsort(self.columns, kind="stable")
        starts = np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=self.width))])
        return Rows(starts, np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))[order], len(self.starts) - 1)


def product(left: Rows, right: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of each entry of ``left`` times ``right`` that isn't zero, in order.

    Row by row: each one of a row of ``left`` adds the row of ``right`` that its column names.
    """
    sizes = np.diff(right.starts)[left.columns]
    row = np.repeat(np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts)), sizes)
    before = np.cumsum(sizes) - sizes
    column = right.columns[np.arange(int(sizes.sum())) + np.repeat(right.starts[left.columns] - before, sizes)]
    entries, values = np.unique(row * max(right.width, 1) + column, return_counts=True)
    return *np.divmod(entries, max(right.width, 1)), values


class Aligned(NamedTuple):
    """One string's tokens. Groups are numbered from 0."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_groups: np.ndarray
    b_groups: np.ndarray
    #: Tokens that share bytes: positions of both, number of bytes.
    overlaps: tuple[np.ndarray, np.ndarray, np.ndarray]
    #: Ids of tokens that end together, as ``a * B_IDS + b``.
    ends: np.ndarray


B_IDS = 1 << 32


class Aligner:
    """Aligns a byte-level tokenizer file (A) with a sentencepiece model (B)."""

    def __init__(self, a_file: str, b_file: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(a_file)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=b_file)
        letters = {letter: bytes([b]) for letter, b in _byte_letters().items()}
        vocab = self.a.get_vocab()
        self.a_bytes = [b""] * (max(vocab.values()) + 1)
        for text, token in vocab.items():
            self.a_bytes[token] = b"".join(letters.get(x, x.encode()) for x in text)
        pieces = [self.b.id_to_piece(i) for i in range(len(self.b))]
        if any("\u2581" in piece.lstrip("\u2581") for piece in pieces):
            raise ValueError("the model has pieces that go on past a space")
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("\u2581", " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self.a_lengths, self.b_lengths = (np.array(list(map(len, x)), np.int64) for x in (self.a_bytes, self.b_bytes))

    def align(self, strings: list[str]) -> list[Aligned | None]:
        """Align strings, each with a space before it; none for those whose bytes a tokenizer doesn't keep."""
        return self._encoded(strings, self._aligned)

    def write(self, strings: list[str]) -> list[tuple[str, int, int, bytes] | None]:
        """Like :meth:`align`, but each string's groups as text (``a1,a2|b1;a3|b2``), its numbers of tokens of A and B, and
        its tokens that end together as packed longs."""
        return self._encoded(strings, self._written)

    def _encoded(self, strings: list[str], describe: Callable[[list, list], Iterator]) -> list:
        a = [x.ids for x in self.a.encode_batch([" " + x for x in strings], add_special_tokens=False)]
        # The library gives no tokens for an empty text, though a lone space has one.
        b = [ids or [self.b.piece_to_id("\u2581")] for ids in self.b.encode(strings, num_threads=1)]
        whole = [(" " + x).encode() for x in strings]
        good = [
            i for i, want in enumerate(whole)
            if b"".join(map(self.a_bytes.__getitem__, a[i])) == want == b"".join(map(self.b_bytes.__getitem__, b[i]))
        ]
        found = [None] * len(strings)
        if good:
            for i, one in zip(good, describe([a[i] for i in good], [b[i] for i in good]), strict=True):
                found[i] = one
        return found

    def _sides(self, a: list[list[int]], b: list[list[int]]) -> Iterator[tuple[np.ndarray, ...]]:
        """For A and B: all ids, where their bytes start and stop, and where each string's ids stop."""
        for ids, lengths in ((a, self.a_lengths), (b, self.b_lengths)):
            flat = np.fromiter(chain.from_iterable(ids), np.int64)
            stop = np.cumsum(lengths[flat])
            yield flat, stop - lengths[flat], stop, np.cumsum(list(map(len, ids)))

    def _written(self, a: list[list[int]], b: list[list[int]]) -> Iterator[tuple[str, int, int, bytes]]:
        (a_ids, _, a_stop, a_ends), (b_ids, _, b_stop, _) = self._sides(a, b)
        end_a, end_b = _ending_together(a_stop, b_stop)
        pairs = (a_ids[end_a] * B_IDS + b_ids[end_b]).tobytes()
        a_text, b_text = list(map(str, a_ids.tolist())), list(map(str, b_ids.tolist()))
        groups, x, y = [], 0, 0
        for x2, y2 in zip((end_a + 1).tolist(), (end_b + 1).tolist()):
            groups.append(f"{','.join(a_text[x:x2])}|{','.join(b_text[y:y2])}")
            x, y = x2, y2
        g = 0
        for one_a, one_b, g2 in zip(a, b, np.searchsorted(end_a, a_ends).tolist()):
            yield ";".join(groups[g:g2]), len(one_a), len(one_b), pairs[8 * g : 8 * g2]
            g = g2

    def _aligned(self, a: list[list[int]], b: list[list[int]]) -> Iterator[Aligned]:
        (a_ids, a_first, a_stop, a_ends), (b_ids, b_first, b_stop, b_ends) = self._sides(a, b)
        width = int(a_stop[-1])
        over_a, over_b, shared = product(
            Rows.of_ranges(a_first, a_stop, width), Rows.of_ranges(b_first, b_stop, width).turned()
        )
        end_a, end_b = _ending_together(a_stop, b_stop)
        a_group, b_group = np.searchsorted(end_a, np.arange(len(a_ids))), np.searchsorted(end_b, np.arange(len(b_ids)))
        pairs = a_ids[end_a] * B_IDS + b_ids[end_b]
        over_ends, groups = np.searchsorted(over_a, a_ends), np.searchsorted(end_a, a_ends)
        x = y = o = g = 0
        for x2, y2, o2, g2 in zip(a_ends.tolist(), b_ends.tolist(), over_ends.tolist(), groups.tolist()):
            overlaps = (over_a[o:o2] - x, over_b[o:o2] - y, shared[o:o2])
            yield Aligned(a_ids[x:x2], b_ids[y:y2], a_group[x:x2] - g, b_group[y:y2] - g, overlaps, pairs[g:g2])
            x, y, o, g = x2, y2, o2, g2


def _ending_together(a_stop: np.ndarray, b_stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the tokens of A and B that end together.

    With only each token's last byte in the matrices, their product has just these.
    """
    width = int(a_stop[-1])
    a, b, _ = product(Rows.of_ranges(a_stop - 1, a_stop, width), Rows.of_ranges(b_stop - 1, b_stop, width).turned())
    return a, b


def group_links(aligned: Aligned) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the tokens of A and B that share a group."""
    n = len(aligned.ends)
    sides = (Rows.of_ranges(groups, groups + 1, n) for groups in (aligned.a_groups, aligned.b_groups))
    a, b, _ = product(next(sides), next(sides).turned())
    return a, b


def _byte_letters() -> dict[str, int]:
    from pulsekpi.llm.automaton import BYTES

    return BYTES


@functools.lru_cache(maxsize=1)
def aligner(a_file: str, b_file: str) -> Aligner:
    return Aligner(a_file, b_file)


def strings_of(text: str | None) -> list[str]:
    """A text cut into strings that are aligned on their own."""
    return CUT.split(text) if text else []


def aligned_documents(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Each document's tokens of both tokenizers and how they overlap, one row for each row of ``docs``.

    Texts are encoded with a space before them. Returns ``doc_id``, the token ids ``a_ids`` and ``b_ids``, the number of
    each token's group (``a_groups``, ``b_groups``) and ``overlaps``: the positions ``a`` and ``b`` of tokens that share
    ``bytes``. Reads ``doc_id`` and ``text``; further columns are ignored. Texts that are null or empty, or whose bytes
    one of the tokenizers doesn't keep, have empty lists.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches, 200, "text"):
            rows = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                found = aligner(a_file, b_file).align(strings_of(text))
                columns: list[list] = [[], [], [], [], []]
                groups = 0
                for one in found if None not in found else []:
                    a, b, shared = (x.tolist() for x in one.overlaps)
                    at_a, at_b = len(columns[0]), len(columns[1])
                    columns[4] += [{"a": at_a + i, "b": at_b + j, "bytes": k} for i, j, k in zip(a, b, shared)]
                    for column, new in zip(columns, (one.a_ids, one.b_ids, one.a_groups + groups, one.b_groups + groups)):
                        column += new.tolist()
                    groups += len(one.ends)
                rows.append([doc_id, *columns])
            ints = pa.list_(pa.int32())
            links = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("bytes", pa.int32())]))
            kinds = [pa.int64(), ints, ints, ints, ints, links]
            yield pa.record_batch(
                [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds, strict=True)],
                names=["doc_id", "a_ids", "b_ids", "a_groups", "b_groups", "overlaps"],
            )

    return _texts(docs).mapInArrow(align, ALIGNED)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


class Memory:
    """What a process keeps of the strings it has aligned, as :meth:`Aligner.write` gives them."""

    def __init__(self, a_file: str, b_file: str):
        self.files = (a_file, b_file)
        self.known: dict[str, tuple | None] = {}

    def look_up(self, strings: set[str]) -> tuple[dict[str, tuple | None], list[str]]:
        """Everything known, now with all of ``strings``, and those to forget after use."""
        if len(self.known) > REMEMBERED:
            self.known = dict(islice(self.known.items(), FIRST))
        new = list(strings.difference(self.known))
        self.known.update(zip(new, aligner(*self.files).write(new), strict=True))
        return self.known, [x for x in new if len(x) > LONGEST]


@functools.lru_cache(maxsize=1)
def memory_for(a_file: str, b_file: str) -> Memory:
    """The process's memory. It goes on from one task to the next."""
    return Memory(a_file, b_file)


def written_groups(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Each document's numbers of tokens, the digest of its groups and, as ``pairs``, its tokens that end together.

    A pair is ``a * B_IDS + b``. One row for each row of ``docs``; see :func:`alignment_digests`.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = memory_for(a_file, b_file)
        for part in text_parts(batches, 1000, "text"):
            split = [strings_of(text) for text in part.column("text").to_pylist()]
            known, long = memory.look_up(set().union(*split))
            rows, pairs = [], []
            for strings in split:
                found = [known[x] for x in strings]
                if not found or None in found:
                    rows.append((0, 0, "", 0))
                    continue
                texts, n_a, n_b, ends = zip(*found)
                pairs.append(b"".join(ends))
                digest = hashlib.sha256(";".join(texts).encode()).hexdigest()
                rows.append((sum(n_a), sum(n_b), digest, len(pairs[-1]) // 8))
            for x in long:
                del known[x]
            n_a, n_b, digests, sizes = zip(*rows)
            offsets = pa.array(np.cumsum([0, *sizes]), pa.int32())
            yield pa.record_batch(
                [part.column("doc_id"), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(digests, pa.string()),
                 pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(pairs), np.int64)))],
                names=["doc_id", "n_a", "n_b", "groups_sha256", "pairs"],
            )

    return _texts(docs).mapInArrow(align, "doc_id long, n_a long, n_b long, groups_sha256 string, pairs array<long>")


def alignment_digests(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """How each document's tokens align, and how usual its pairs of tokens are in all documents.

    One row for each row of ``docs``: ``doc_id``, the tokens ``n_a`` and ``n_b``, the groups ``n_groups``, the pairs of
    tokens that end together ``n_links``, those of them that are the most usual for their token of B ``n_best``, the sum
    of the pairs' counts over all documents ``count_sum``, and ``groups_sha256``: the lower-case hex digest of the groups
    written as ``a1,a2|b1;a3|b2``. Null and empty texts and those whose bytes a tokenizer doesn't keep have zeros and
    an empty digest. Repeated rows count each. Further columns are ignored.

    Texts are aligned once and their pairs stored, since the counts are only known after the last text. The counts go to
    all tasks. Of two tokens that end together, the shorter is how the longer ends. So however large the corpus, there
    are no more different pairs than the tokens of both vocabularies have endings.
    """
    written = stored(written_groups(docs, a_file, b_file), "token-groups")
    counts = written.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.toArrow().sort_by("pair")
    shared = docs.sparkSession.sparkContext.broadcast((counts["pair"].to_numpy(), counts["n"].to_numpy()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory_for.cache_clear()  # All texts are aligned by now.
        pairs, n = shared.value
        best = np.zeros(int((pairs % B_IDS).max(initial=0)) + 1, np.int64)
        np.maximum.at(best, pairs % B_IDS, n)
        is_best = n == best[pairs % B_IDS]
        for batch in (all_rows.slice(i, 500) for all_rows in batches for i in range(0, all_rows.num_rows, 500)):
            links = batch.column("pairs")
            at = np.searchsorted(pairs, links.flatten().to_numpy())
            ends = np.cumsum(links.value_lengths().to_numpy())
            n_links = np.diff(ends, prepend=0)
            n_best, count_sum = (
                np.diff(np.concatenate([[0], np.cumsum(x[at], dtype=np.int64)])[ends], prepend=0) for x in (is_best, n)
            )
            numbers = [pa.array(x, pa.int64()) for x in (n_links, n_links, n_best, count_sum)]
            columns = [batch.column(name) for name in ("doc_id", "n_a", "n_b")]
            yield pa.record_batch(
                [*columns, *numbers, batch.column("groups_sha256")],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"],
            )

    return written.mapInArrow(count, DIGESTS)

"""Token ids on disk, for readers that take any training sequence by its number.

Documents are tokenized in ascending id order, an end id is appended to each, and the running stream is cut into
sequences of equal length. A shard is one uncompressed Arrow IPC file. Its record batches hold a fixed-size list of ids
and a fixed-size list of mask bits (false for the padding behind a shard's last token). Every sequence has the same
width and every batch but the last the same number of rows, so sequence ``i`` is found by division and read through a
memory map without copying. Beside it lies an index of the documents: id, start in the shard, number of ids.
"""

from __future__ import annotations

import functools
import re
import zlib
from array import array
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsekpi.llm.automaton import BYTES
from pulsekpi.llm.common import default_parallelism, open_filesystem, stored, text_parts, unique_name
from pulsekpi.session import new_run_dir

SEQUENCES_PER_BATCH = 256
#: Different words whose ids a process remembers. Beyond, it keeps only the first it met, which are mostly common ones.
REMEMBERED_WORDS, FIRST_WORDS = 400_000, 100_000

#: Characters whose class is the same in all versions of Unicode: letters and visible ASCII but the apostrophe, which
#: the split pattern treats by what follows it.
_LETTERS, _MARKS = "A-Za-zÀ-ÖØ-öø-ɏ", r"!-&(-/:-@\[-`{-~"
#: Words that the split pattern cuts into ``PIECES``.
PLAIN = re.compile(rf"[{_LETTERS}0-9{_MARKS}]+(?:\n[{_LETTERS}0-9{_MARKS}]+)*")
PIECES = re.compile(rf"[{_LETTERS}]+|[0-9]+|[{_MARKS}]+|\n")
#: How byte-level BPE writes each byte.
BYTE_LETTERS = {byte: letter for letter, byte in BYTES.items()}

SHARDS = "shard int, tokens_file string, index_file string, n_docs long, n_tokens long"
SHARD_SCHEMA = pa.schema(
    [("shard", pa.int32()), ("tokens_file", pa.string()), ("index_file", pa.string()), ("n_docs", pa.int64()),
     ("n_tokens", pa.int64())]
)
INDEX_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
DOCS = "doc_id long, start long, n_tokens long, ids_crc32 long, shard int"


class WordTokenizer:
    """A tokenizer of the ``tokenizers`` library that encodes each different word once.

    Byte-level BPE with its usual split pattern never joins characters across a single space that starts a word: the
    space always belongs to the word behind it. So a text's ids are those of its words, each with its leading space.
    Control strings of the vocabulary within a text are ordinary text.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.dtype = np.dtype(np.uint16 if self.tokenizer.get_vocab_size() <= 2**16 else np.uint32)
        #: Ids of words with a space before them.
        self.known: dict[str, bytes] = {}
        #: Ids of the pieces of plain words. Most words with a mark behind them are made of known ones.
        self.pieces: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.known) > REMEMBERED_WORDS:
            self.known = dict(islice(self.known.items(), FIRST_WORDS))
        split = [
            [part.removeprefix(" ") if i else part for i, part in enumerate(re.split(r"(?= \S)", text))]
            if re.search(r" \s", text)
            else text.split(" ")
            for text in texts
        ]
        firsts = self._encoded([words[0] for words in split])
        new, other = set().union(*(words[1:] for words in split)).difference(self.known), []
        for word in new:
            if PLAIN.fullmatch(word):
                first, *rest = PIECES.findall(word)
                self.known[word] = b"".join([self._piece(" " + first), *map(self._piece, rest)])
            else:
                other.append(word)
        for start in range(0, len(other), 2000):
            some = other[start : start + 2000]
            self.known.update(zip(some, self._encoded([" " + word for word in some]), strict=True))
        known = self.known.__getitem__
        return [
            np.frombuffer(b"".join([first, *map(known, words[1:])]), self.dtype)
            for first, words in zip(firsts, split, strict=True)
        ]

    def _piece(self, piece: str) -> bytes:
        """Ids of a single piece of the split pattern, which the model takes as it is."""
        ids = self.pieces.get(piece)
        if ids is None:
            if len(self.pieces) > REMEMBERED_WORDS:
                self.pieces = dict(islice(self.pieces.items(), FIRST_WORDS))
            letters = piece.encode().decode("latin-1").translate(BYTE_LETTERS)
            ids = self.pieces[piece] = self._packed([token.id for token in self.tokenizer.model.tokenize(letters)])
        return ids

    def _encoded(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch(texts, add_special_tokens=False)
        return [self._packed(one.ids) for one in found]

    def _packed(self, ids: list[int]) -> bytes:
        return array(self.dtype.char, ids).tobytes()


@functools.lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The process's tokenizer, which keeps what it knows from one task to the next."""
    return WordTokenizer(path)


class ShardWriter:
    """Writes one shard's ids as equal-length sequences, a record batch at a time."""

    def __init__(self, sink, dtype, length: int):
        self.length, self.dtype = length, dtype
        self.schema = pa.schema(
            [("ids", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.bool_(), length))]
        )
        self.sink = sink
        self.writer = pa.ipc.new_file(sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        whole = self.length * SEQUENCES_PER_BATCH
        if self.n_waiting >= whole:
            stream = np.concatenate(self.waiting)
            n = len(stream) // whole * whole
            for start in range(0, n, whole):
                self._write(stream[start : start + whole], whole)
            self.waiting, self.n_waiting = [stream[n:].copy()], len(stream) - n

    def _write(self, ids: np.ndarray, n_real: int) -> None:
        mask = pa.array(np.arange(len(ids)) < n_real)
        columns = [pa.FixedSizeListArray.from_arrays(x, self.length) for x in (pa.array(ids), mask)]
        self.writer.write_batch(pa.record_batch(columns, schema=self.schema))

    def close(self) -> None:
        if self.n_waiting:
            ids = np.concatenate(self.waiting)
            padded = np.zeros(-(-len(ids) // self.length) * self.length, self.dtype)
            padded[: len(ids)] = ids
            self._write(padded, len(ids))
        self.writer.close()
        self.sink.close()


def write_token_files(
    docs: DataFrame, tokenizer_file: str, end_id: int = 2, length: int = 2048, folder: str | None = None
) -> DataFrame:
    """Tokenize every text and write shards in ascending ``doc_id`` order.

    Reads ``doc_id`` and ``text``; further columns are ignored. Null texts count as empty and give the end id alone.
    Null ids come first, and rows with equal ids are ordered by text. An empty table writes no shard.

    ``tokenizer_file`` and ``folder`` (by default a new one in the cluster's shared folder) must be reachable from every
    executor. Returns the written shards in order: ``shard, tokens_file, index_file, n_docs, n_tokens``. A repeated
    task attempt writes files of its own, and only those of the successful one are listed.
    """
    folder = folder or new_run_dir(docs.sparkSession, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, out, index = None, None, []
        n_docs = n_tokens = 0
        for part in text_parts(batches, 500, "text"):
            if out is None:
                files, path = open_filesystem(folder)
                files.create_dir(path, recursive=True)
                tokenizer = word_tokenizer(tokenizer_file)
                name = unique_name(f"shard-{TaskContext.get().partitionId():06d}", "")
                out = ShardWriter(files.open_output_stream(f"{path}/{name}.arrow"), tokenizer.dtype, length)
                index_sink = files.open_output_stream(f"{path}/{name}.docs.arrow")
                index_out = pa.ipc.new_file(index_sink, INDEX_SCHEMA)
            ids = tokenizer.encode([x or "" for x in part.column("text").to_pylist()])
            sizes = np.array([len(x) + 1 for x in ids], np.int64)
            end = np.array([end_id], tokenizer.dtype)
            out.add(np.concatenate([x for one in ids for x in (one, end)]))
            starts = n_tokens + np.cumsum(sizes) - sizes
            index_out.write_batch(
                pa.record_batch([part.column("doc_id"), pa.array(starts), pa.array(sizes)], schema=INDEX_SCHEMA)
            )
            n_docs, n_tokens = n_docs + len(ids), n_tokens + int(sizes.sum())
        if out is not None:
            out.close()
            index_out.close()
            index_sink.close()
            row = {
                "shard": TaskContext.get().partitionId(), "tokens_file": f"{folder}/{name}.arrow",
                "index_file": f"{folder}/{name}.docs.arrow", "n_docs": n_docs, "n_tokens": n_tokens,
            }
            yield pa.RecordBatch.from_pylist([row], schema=SHARD_SCHEMA)

    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange(default_parallelism(docs.sparkSession), F.col("doc_id"))
        .sortWithinPartitions("doc_id", "text")
    )
    return stored(ordered.mapInArrow(write, SHARDS), "token-shards")


def read_sequence(tokens_file: str, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of one sequence of a local shard. The ids are a view of the mapped file, not a copy."""
    with pa.memory_map(tokens_file) as source:
        reader = pa.ipc.open_file(source)
        batch = reader.get_batch(number // SEQUENCES_PER_BATCH)
        row = number % SEQUENCES_PER_BATCH
        ids = batch.column("ids")
        width = ids.type.list_size
        mask = batch.column("mask").slice(row, 1).flatten().to_numpy(zero_copy_only=False)
        return ids.slice(row, 1).flatten().to_numpy(zero_copy_only=True)[:width], mask


def _token_stream(reader: pa.RecordBatchFileReader) -> Iterator[np.ndarray]:
    for number in range(reader.num_record_batches):
        batch = reader.get_batch(number)
        ids, mask = batch.column("ids").flatten(), batch.column("mask").flatten()
        real = len(mask) if mask.true_count == len(mask) else mask.true_count
        yield ids.to_numpy()[:real]


def read_documents(shards: DataFrame) -> DataFrame:
    """Read shards back, one row a document: ``doc_id, start`` (ids of all documents before it in all shards)``,
    n_tokens`` (with the end id)``, ids_crc32`` (of the ids as little-endian unsigned 32-bit integers) and ``shard``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(shard)

    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = shards.withColumn("offset", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    return placed.repartition(default_parallelism(shards.sparkSession), "shard").mapInArrow(read, DOCS)


def _read_shard(shard: dict) -> Iterator[pa.RecordBatch]:
    files, tokens_path = open_filesystem(shard["tokens_file"])
    _, index_path = open_filesystem(shard["index_file"])
    with files.open_input_file(tokens_path) as tokens, files.open_input_file(index_path) as index:
        stream = _token_stream(pa.ipc.open_file(tokens))
        have = np.empty(0, np.uint16)
        docs = pa.ipc.open_file(index)
        for number in range(docs.num_record_batches):
            part = docs.get_batch(number)
            sums = []
            for size in part.column("n_tokens").to_pylist():
                crc = 0
                while size > len(have):
                    crc, size = zlib.crc32(have.astype("<u4").tobytes(), crc), size - len(have)
                    have = next(stream)
                crc, have = zlib.crc32(have[:size].astype("<u4").tobytes(), crc), have[size:]
                sums.append(crc)
            starts = np.asarray(part.column("start")) + shard["offset"]
            yield pa.record_batch(
                [part.column("doc_id"), pa.array(starts), part.column("n_tokens"), pa.array(sums, pa.int64()),
                 pa.array([shard["shard"]] * len(sums), pa.int32())],
                names=["doc_id", "start", "n_tokens", "ids_crc32", "shard"],
            )

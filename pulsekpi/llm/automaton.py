"""Byte-pair encoding with an automaton over tokens instead of repeated merging.

A deterministic automaton accepts exactly the token sequences that byte-pair encoding produces. It starts with one state
that allows every symbol and grows by one gadget for each merge ``u v -> uv``, in their order: the state behind ``u``
is replaced by a copy that lacks the arc ``v``, and every state with an arc ``u`` gets an arc ``uv`` that ends where
``v`` ended. Each prefix of a word then has a single accepted sequence, so words are encoded from left to right by
looking up arcs, many words at once. Decoding writes the labels of the arcs.

A table of all states and arcs would have billions of cells. Gadgets are kept as they are, and an arc is worked out
from them when a word first needs it, then read from the table.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekpi.llm.common import text_parts
from pulsekpi.llm.shingles import mix

#: Strings between spaces that a process remembers with their tokens. Beyond, it keeps the first it met. Longer strings are
#: encoded each time.
REMEMBERED, FIRST, LONGEST = 400_000, 200_000, 64
#: Places for worked-out arcs; a power of two.
ARCS = 1 << 21
#: Byte-level vocabularies write each byte as one letter: printable ones as themselves, the others from U+0100 on.
_PLAIN = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTES = {chr(b): b for b in _PLAIN} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*_PLAIN}))}
BYTES_OF = {ord(letter): b for letter, b in BYTES.items()}
ZERO = chr(256)

ENCODED = "doc_id long, ids string, n_tokens long, decoded string"


class MergeAutomaton:
    """The automaton of a vocabulary and its merges, over single bytes. ``end`` marks the last symbol of a word."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], end: str = ""):
        size = self.size = max(vocab.values()) + 1
        #: When the gadget of a token was added (-1: a symbol), and the two tokens that it joins.
        self.made, self.left, self.right = np.full((3, size), -1)
        #: When the state behind the first token lost its arc for the second.
        lost: dict[tuple[int, int], int] = {}
        joined = {u + v for u, v in merges}
        tokens = {text: token for text, token in vocab.items() if text not in joined}
        made, left, right = self.made.tolist(), self.left.tolist(), self.right.tolist()
        for time, (u, v) in enumerate(merges):
            if u not in tokens or v not in tokens or u + v in tokens:
                continue
            a, b, token = vocab[u], vocab[v], vocab[u + v]
            # Without a path u v at this time, the merge never happens, and its token has no arcs.
            if self._had_arc(made, left, right, lost, a, b, time):
                tokens[u + v], lost[a, b] = token, time
                made[token], left[token], right[token] = time, a, b
        self.made, self.left, self.right = np.array(made), np.array(left), np.array(right)
        keys = np.array([a * size + b for a, b in lost] or [-1], np.int64)
        order = np.argsort(keys)
        self.lost_arcs, self.lost_times = keys[order], np.array([*lost.values()] or [0])[order]
        # Worked-out arcs: each has one place in a table, and a newer one there takes the place of an older.
        self.arc_keys, self.arc_found = np.full(ARCS, -1, np.int64), np.zeros(ARCS, bool)
        self._add_strings(tokens, end)

    @staticmethod
    def _had_arc(made: list, left: list, right: list, lost: dict, behind: int, token: int, time: int) -> bool:
        """Whether the state behind a token had an arc for another token just before the gadget number ``time``."""
        while True:
            if lost.get((behind, token), time) < time:
                return False
            if made[behind] < 0 and made[token] < 0:
                return True
            if made[behind] >= made[token]:
                # The state behind a joined token is the one that its right part had before the gadget.
                time, behind = min(time, made[behind]), right[behind]
            else:
                # A joined token got its arc where its left part still had one after the gadget.
                time, token = min(time, made[token] + 1), left[token]

    def _add_strings(self, tokens: dict[str, int], end: str) -> None:
        """A tree of the tokens' bytes. Each node has the token that ends there within a word and at a word's end."""
        children, inner, last = [{}], [-1], [-1]
        for text, token in tokens.items():
            final = bool(end) and text.endswith(end)
            node = 0
            for letter in text[: len(text) - len(end)] if final else text:
                following = children[node].setdefault(BYTES[letter], len(children))
                if following == len(children):
                    children.append({})
                    inner.append(-1)
                    last.append(-1)
                node = following
            if final or not end:
                last[node] = token
            if not final:
                inner[node] = token
        self.next = np.zeros((len(children), 256), np.int32)
        for node, below in enumerate(children):
            self.next[node, list(below)] = list(below.values())
        self.inner, self.last = np.array(inner), np.array(last)

    def has_arcs(self, behind: np.ndarray, token: np.ndarray) -> np.ndarray:
        """For each pair of tokens whether the second may follow the first."""
        keys = behind * self.size + token
        places = mix(keys.view(np.uint64)).view(np.int64) & (ARCS - 1)
        new = np.flatnonzero(self.arc_keys[places] != keys)
        if not len(new):
            return self.arc_found[places]
        found = self.arc_found[places]
        different, back = np.unique(keys[new], return_inverse=True)
        found[new] = worked_out = self._work_out(*np.divmod(different, self.size))[back]
        self.arc_keys[places[new]] = keys[new]
        # Of two new arcs with one place, the key says which one stayed.
        stayed = self.arc_keys[places[new]] == keys[new]
        self.arc_found[places[new][stayed]] = worked_out[stayed]
        return found

    def _work_out(self, behind: np.ndarray, token: np.ndarray) -> np.ndarray:
        """What :meth:`_had_arc` finds after all gadgets, for many pairs at once."""
        found, rows, time = np.ones(len(behind), bool), np.arange(len(behind)), np.full(len(behind), self.size)
        while len(rows):
            keys = behind * self.size + token
            places = np.minimum(np.searchsorted(self.lost_arcs, keys), len(self.lost_arcs) - 1)
            lost = (self.lost_arcs[places] == keys) & (self.lost_times[places] < time)
            found[rows[lost]] = False
            made_behind, made_token = self.made[behind], self.made[token]
            on = ~lost & ((made_behind >= 0) | (made_token >= 0))
            rows, behind, token, time, made_behind, made_token = (
                x[on] for x in (rows, behind, token, time, made_behind, made_token)
            )
            state = made_behind >= made_token
            time = np.minimum(time, np.where(state, made_behind, made_token + 1))
            behind, token = np.where(state, self.right[behind], behind), np.where(state, token, self.left[token])
        return found

    def encode(self, words: bytes, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all words in a row, and how many each word has. ``sizes`` has the length of each word."""
        ends = np.cumsum(sizes)
        starts = ends - sizes
        data, n = np.frombuffer(words, np.uint8), len(words)
        word_start, word_end = np.repeat(starts, sizes), np.repeat(ends, sizes)
        # All tokens that the bytes allow, from every position at once.
        begin, stop, node, found = np.arange(n), np.arange(n), np.zeros(n, np.int32), []
        while len(begin):
            node = self.next[node, data[stop]]
            stop = stop + 1
            at_end = stop == word_end[begin]
            token = np.where(at_end, self.last[node], self.inner[node])
            some = (node > 0) & (token >= 0)
            found.append((begin[some], stop[some], token[some]))
            on = (node > 0) & ~at_end
            begin, stop, node = begin[on], stop[on], node[on]
        begin, stop, token = (np.concatenate(x) for x in zip(*found)) if found else np.empty((3, 0), np.int64)
        # Follow arcs from left to right in all words together; each position is reached by one token.
        place = begin - word_start[begin]
        order = np.argsort(place, kind="stable")
        begin, stop, token = begin[order], stop[order], token[order]
        edges = np.searchsorted(place[order], np.arange(int(sizes.max(initial=0)) + 1))
        before, came_from = np.full(n + 1, -1), np.full(n + 1, -1)
        # The token that ends at a position is kept at the position's last byte, since the next word starts there.
        for step, (a, b) in enumerate(zip(edges, edges[1:])):
            ok = slice(a, b)
            if step:
                known = before[begin[ok] - 1]
                ok = a + np.flatnonzero(known >= 0)
                ok = ok[self.has_arcs(before[begin[ok] - 1], token[ok])]
            before[stop[ok] - 1], came_from[stop[ok] - 1] = token[ok], begin[ok]
        chosen, at, low = np.zeros(n + 1, bool), ends[sizes > 0], starts[sizes > 0]
        while len(at):
            if (before[at - 1] < 0).any():
                raise ValueError("the vocabulary lacks a symbol")
            chosen[at - 1] = True
            at = came_from[at - 1]
            at, low = at[at > low], low[at > low]
        counts = np.concatenate([[0], np.cumsum(chosen[:n])])
        return before[chosen], counts[ends] - counts[starts]


class WordEncoder:
    """Encodes and decodes whole texts with a tokenizer file whose words never hold white space.

    The file's own normalizer and pre-tokenizer split texts into words; the automaton does the rest. Control tokens
    written in a text become their ids.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        merges = [tuple(x.split(" ")) if isinstance(x, str) else tuple(x) for x in model["merges"]]
        self.automaton = MergeAutomaton(model["vocab"], merges, model["end_of_word_suffix"] or "")
        self.control = {x["content"]: x["id"] for x in content["added_tokens"]}
        names = {token: text for text, token in (model["vocab"] | self.control).items()}
        self.labels = [f" {names.get(token, '')}" for token in range(max(names) + 1)]
        self.numbers = [f" {token}" for token in range(max(names) + 1)]
        self.label_lengths, self.number_lengths = (np.array(list(map(len, x))) for x in (self.labels, self.numbers))
        self.control_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.control, key=len, reverse=True))) + ")")
        tokenizer = Tokenizer.from_file(path)
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        #: For strings between spaces: ids and labels, each with a space before it, and the number of tokens.
        self.known: dict[str, tuple[str, str, int]] = {}

    def _words(self, strings: list[str]) -> tuple[list[str], list[int]]:
        """The words of all strings in a row, in the letters that stand for bytes, and how many each string has."""
        words = [word for word, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(" \0 ".join(strings)))]
        if len(strings) == 1:
            return words, [len(words)]
        marks = [i for i, word in enumerate(words) if word == ZERO]
        if len(marks) != len(strings) - 1:  # A text holds the mark itself.
            apart = [self._words([string]) for string in strings]
            return [word for some, _ in apart for word in some], [len(some) for some, _ in apart]
        counts = [stop - start - 1 for start, stop in zip([-1, *marks], [*marks, len(words)])]
        return [word for word in words if word != ZERO] if marks else words, counts

    def _learn(self, strings: list[str]) -> None:
        """Encode strings without control tokens and remember them."""
        # A string of plain letters is a single word.
        plain = [x for x in strings if x.isascii() and x.isalpha()]
        other = [x for x in strings if not (x.isascii() and x.isalpha())]
        words, counts = self.normalizer.normalize_str(" ".join(plain)).split(" ") if plain else [], [1] * len(plain)
        if other:
            more, more_counts = self._words(other)
            words, counts = words + more, counts + more_counts
        data = "".join(words).translate(BYTES_OF).encode("latin-1")
        tokens, sizes = self.automaton.encode(data, np.fromiter(map(len, words), np.int64, len(words)))
        last_word, last_token = np.cumsum(counts), np.concatenate([[0], np.cumsum(sizes)])
        stops = last_token[last_word]
        spans = []
        for texts, lengths in ((self.numbers, self.number_lengths), (self.labels, self.label_lengths)):
            ends = np.concatenate([[0], np.cumsum(lengths[tokens])])[stops].tolist()
            whole = "".join(map(texts.__getitem__, tokens.tolist()))
            spans.append([whole[start:stop] for start, stop in zip([0, *ends], ends)])
        self.known.update(zip(plain + other, zip(*spans, np.diff(stops, prepend=0).tolist()), strict=True))

    def _learn_with_control(self, string: str) -> None:
        """The same for a string in which control tokens are written."""
        parts = [part for part in self.control_pattern.split(string) if part]
        self._learn([part for part in parts if part not in self.control])
        for part in parts:
            if part in self.control:
                self.known[part] = (self.numbers[self.control[part]], self.labels[self.control[part]], 1)
        ids, labels, sizes = zip(*map(self.known.__getitem__, parts))
        self.known[string] = ("".join(ids), "".join(labels), sum(sizes))

    def encode(self, texts: list[str]) -> list[tuple[str, int, str]]:
        """For each text its ids as decimal numbers, their number, and the decoded text: labels joined by spaces."""
        if len(self.known) > REMEMBERED:
            self.known = dict(islice(self.known.items(), FIRST))
        split = [text.split(" ") for text in texts]
        new = list(set().union(*split).difference(self.known))
        written = {string for string in new if self.control and self.control_pattern.search(string)}
        self._learn([string for string in new if string not in written])
        for string in written:
            self._learn_with_control(string)
        found = []
        for strings in split:
            ids, labels, sizes = zip(*map(self.known.__getitem__, strings))
            found.append(("".join(ids)[1:], sum(sizes), "".join(labels)[1:]))
        for string in new:
            if len(string) > LONGEST:
                del self.known[string]
        return found


@functools.lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The process's encoder, which keeps what it knows from one task to the next."""
    return WordEncoder(path)


def encoded_documents(docs: DataFrame, tokenizer_file: str, digests: bool = False) -> DataFrame:
    """Encode every whole text and decode it again: ``doc_id, ids, n_tokens, decoded``, one row for each row of ``docs``.

    ``ids`` are decimal numbers joined by spaces. With ``digests``, ``ids`` and ``decoded`` are replaced by their
    SHA-256 in lower-case hex. Reads ``doc_id`` and ``text``; further columns are ignored. Null and empty texts have no
    tokens. Repeated rows are encoded each. ``tokenizer_file`` must be reachable from every executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches, 1000, "text"):
            ids, sizes, decoded = zip(*word_encoder(tokenizer_file).encode([x or "" for x in part.column("text").to_pylist()]))
            if digests:
                ids, decoded = ([hashlib.sha256(x.encode()).hexdigest() for x in column] for column in (ids, decoded))
            yield pa.record_batch(
                [part.column("doc_id"), pa.array(ids, pa.string()), pa.array(sizes, pa.int64()), pa.array(decoded, pa.string())],
                names=["doc_id", "ids", "n_tokens", "decoded"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        encode, ENCODED
    )

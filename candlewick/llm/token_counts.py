"""Greedy word-piece token counts in linear time, without building the pieces.

Longest-match tokenization takes the longest vocabulary entry at the start of what
is left of a word, again and again. Tried directly, that reads some characters many
times. Here the vocabulary is a trie with failure links: a link says where matching
goes on when the next byte has no branch, and how many tokens are finished on the
way. So every byte of a word is read once, and only the counts are added up.
"""

from __future__ import annotations

import json
import os
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.packing import SPLIT

LONGEST_KEPT = 64


class Automaton:
    """Counts the greedy longest-match pieces of byte strings."""

    def __init__(self, vocabulary: Iterable[bytes]) -> None:
        self.next: list[dict[int, int]] = [{}]
        ends = [False]
        for piece in vocabulary:
            node = 0
            for byte in piece:
                if byte not in self.next[node]:
                    self.next[node][byte] = len(self.next)
                    self.next.append({})
                    ends.append(False)
                node = self.next[node][byte]
            ends[node] = node > 0
        # Where a node goes on a mismatch (None: no piece fits), and the tokens this finishes.
        self.link: list[int | None] = [None] * len(ends)
        self.popped = [0] * len(ends)
        waiting = deque((0, byte, child) for byte, child in self.next[0].items())
        while waiting:
            parent, byte, node = waiting.popleft()
            if ends[node]:
                self.link[node], self.popped[node] = 0, 1
            else:
                at, count = self.link[parent], self.popped[parent]
                while at is not None and byte not in self.next[at]:
                    count += self.popped[at]
                    at = self.link[at]
                if at is not None:
                    self.link[node], self.popped[node] = self.next[at][byte], count
            waiting.extend((node, b, child) for b, child in self.next[node].items())

    def count(self, word: bytes) -> int:
        """The number of pieces; 1 for a word that the vocabulary can't spell, as it becomes one unknown token."""
        node: int | None = 0
        total = 0
        for byte in word:
            while byte not in self.next[node]:
                total += self.popped[node]
                node = self.link[node]
                if node is None:
                    return 1
            node = self.next[node][byte]
        while node:
            total += self.popped[node]
            node = self.link[node]
        return 1 if node is None else total


class _Counts(dict):
    """Piece counts of words, remembered between texts; very long words aren't kept."""

    def __init__(self, automaton: Automaton) -> None:
        super().__init__()
        self.automaton = automaton

    def __missing__(self, word: str) -> int:
        value = self.automaton.count(word.encode())
        if len(word) <= LONGEST_KEPT:
            if len(self) > 500_000:
                self.clear()
            self[word] = value
        return value


def byte_vocabulary(tokenizer_json: str) -> list[bytes]:
    """The pieces of a byte-level tokenizer file as bytes.

    Such files write each byte as one printable character: printable Latin-1 bytes as
    themselves, the others as the characters from U+0100 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    vocabulary = json.loads(tokenizer_json)["model"]["vocab"]
    return [bytes(byte_of[c] for c in piece) for piece in vocabulary if all(c in byte_of for c in piece)]


@lru_cache(maxsize=1)
def _automaton(tokenizer_json: str) -> Automaton:
    """Built once per Python worker."""
    return Automaton(byte_vocabulary(tokenizer_json))


def count_tokens(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``doc_id, n_words, n_tokens`` per document (``doc_id, text``).

    ``tokenizer_file`` is a byte-level tokenizer's JSON file on the machine that submits
    the job; by default ``byte_bpe_50k.json`` in TOKENIZER_DIR. Words are what its split
    pattern finds, white space included. NULL and empty texts have no tokens. Repeated rows give equal
    results; other columns are ignored; an empty table gives no rows.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = regex.compile(SPLIT).findall
        counts = _Counts(_automaton(shared.value))
        for batch in batches:
            words, tokens = [], []
            for text in batch.column(1):
                found = find(text.as_py() or "")
                words.append(len(found))
                tokens.append(sum(map(counts.__getitem__, found)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], ["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(count, "doc_id bigint, n_words bigint, n_tokens bigint")

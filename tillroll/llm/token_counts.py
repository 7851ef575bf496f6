"""Token counts of texts under a byte-level byte-pair vocabulary.

Only the number of tokens is needed (for budgets and length limits), so no token
ids are looked up or stored: a piece of n bytes that undergoes m merges has n - m
tokens.  Merges are found with a heap of adjacent pairs over a linked list, which
keeps even a piece of a million letters at n log n steps.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level vocabularies cut a text before merging.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
          r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: A single space between two visible characters always starts a new piece.
WORD_GAP = re.compile(r"(?<=\S) (?=\S)")
#: Words, and pieces of words, whose counts a Python worker remembers before it starts afresh.
REMEMBERED = 300_000


def printable_bytes() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary file:
    visible Latin-1 characters stand for themselves, the rest follow from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]


class PieceCounts(dict):
    """Number of tokens of each piece; pieces not seen before are merged on demand."""

    def __init__(self, merges: list[tuple[str, str]]):
        # Symbols are numbered as they first arise, bytes first; a pair is one integer, which hashes fastest.
        number = {symbol: byte for byte, symbol in enumerate(printable_bytes())}
        self.ranks, self.joined = {}, []
        for rank, (a, b) in enumerate(merges):
            self.ranks[number[a] << 32 | number[b]] = rank
            self.joined.append(number.setdefault(a + b, len(number)))

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[piece] = count = self.count(list(piece.encode()))
        return count

    def count(self, symbols: list[int]) -> int:
        """Merge the lowest-ranked adjacent pair, leftmost first, until none is left."""
        n, rank_of, joined = len(symbols), self.ranks.get, self.joined
        # A heap entry packs rank and position into one integer, so entries order by rank, then leftmost.
        heap = [rank << 32 | i for i, (a, b) in enumerate(zip(symbols, symbols[1:]))
                if (rank := rank_of(a << 32 | b)) is not None]
        if not heap:
            return n
        heapq.heapify(heap)
        after, before, merged = list(range(1, n + 1)), list(range(-1, n - 1)), 0
        while heap:
            entry = heapq.heappop(heap)
            i = entry & 0xFFFFFFFF
            j = after[i]
            if j >= n or rank_of(symbols[i] << 32 | symbols[j]) != entry >> 32:
                continue  # one of the two has been merged since
            symbols[i] = a = joined[entry >> 32]
            symbols[j] = -1
            after[i] = k = after[j]
            merged += 1
            if k < n:
                before[k] = i
                if (rank := rank_of(a << 32 | symbols[k])) is not None:
                    heapq.heappush(heap, rank << 32 | i)
            if (h := before[i]) >= 0 and (rank := rank_of(symbols[h] << 32 | a)) is not None:
                heapq.heappush(heap, rank << 32 | h)
        return n - merged


class WordCounts(dict):
    """Number of tokens of each word with its leading space and punctuation."""

    def __init__(self, merges: list[tuple[str, str]]):
        self.pieces, self.cut = PieceCounts(merges), regex.compile(PIECES)

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = count = sum(map(self.pieces.__getitem__, self.cut.findall(word)))
        return count


class TokenCounter:
    """Counts tokens of texts; special strings inside a text are one token each."""

    def __init__(self, vocabulary: str):
        parts = json.loads(vocabulary)
        self.counts = WordCounts([tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in parts["model"]["merges"]])
        special = sorted((t["content"] for t in parts["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None

    def __call__(self, text: str | None) -> int:
        total = -1
        for part in self.special.split(text or "") if self.special else [text or ""]:
            first, *rest = WORD_GAP.split(part)
            total += 1 + self.counts[first] + sum([self.counts[" " + word] for word in rest])
        return total


@lru_cache(maxsize=1)
def counter_for(vocabulary: str) -> TokenCounter:
    """A worker keeps its counter, and so the words it has counted, between tasks."""
    return TokenCounter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = 1024,
                 id: str = "doc_id", text: str = "text") -> DataFrame:
    """Size of every text in UTF-8 bytes and in tokens, and whether it exceeds ``limit`` tokens.

    ``vocabulary_path`` names a byte-level BPE ``tokenizer.json`` readable by the
    caller; it travels to the executors with the job.  Returns ``id, n_bytes,
    n_tokens, over_limit``, one row per input row.  A null text counts as empty
    (0 bytes, 0 tokens); repeated rows are counted each; whole texts are read.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = counter_for(vocabulary.value)
        for texts in batches:
            yield pd.Series([count(text) for text in texts], dtype="int64")

    return (docs.select(F.col(id), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                        tokens(F.col(text)).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))

"""Count the tokens of texts by merging byte pairs, without ever making token ids.

Each merge joins two symbols into one, so a word has as many tokens as it had
symbols at first, less the merges done. A heap holds the adjacent pairs by
merge rank, and a linked list keeps neighbours at hand as symbols disappear.
"""

from __future__ import annotations

import functools
import heapq
import re
import unicodedata

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from starloom.llm.arrow_tasks import map_text
from starloom.llm.bpe import REMEMBERED_CHARS, Vocabulary, byte_symbols, vocabulary_path
from starloom.sources.tables import read_table

# Contractions, words, single digits and runs of symbols; white space is dropped.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"
WORD_VOCABULARY = "word_bpe_49k.json"
# Words whose counts a task remembers: a bound on memory, about 60 MB, not on what is counted.
COUNTED_WORDS = 500_000


def count_after_merges(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Number of symbols left when no adjacent pair has a merge; the lowest rank merges first, then the leftmost."""
    size = left = len(symbols)
    symbols, after, before = list(symbols), list(range(1, size + 1)), list(range(-1, size - 1))
    pair_rank = [ranks.get(pair, -1) for pair in zip(symbols, symbols[1:])] + [-1]  # of each symbol and the one after it
    heap = [rank * size + at for at, rank in enumerate(pair_rank) if rank >= 0]
    heapq.heapify(heap)
    while heap:
        rank, at = divmod(heapq.heappop(heap), size)
        if pair_rank[at] != rank:
            continue  # one of the two was merged meanwhile
        gone = after[at]
        symbols[at] = joined = symbols[at] + symbols[gone]
        after[at] = follower = after[gone]
        pair_rank[at] = pair_rank[gone] = -1
        left -= 1
        if follower < size:
            before[follower] = at
            if (rank := ranks.get((joined, symbols[follower]), -1)) >= 0:
                pair_rank[at] = rank
                heapq.heappush(heap, rank * size + at)
        if (leader := before[at]) >= 0:
            pair_rank[leader] = rank = ranks.get((symbols[leader], joined), -1)
            if rank >= 0:
                heapq.heappush(heap, rank * size + leader)
    return left


class TokenCounter:
    """Counts the tokens that a lower-casing, white-space-dropping vocabulary gives for whole texts."""

    _separators = re.compile(r"[\x1c-\x1f]")  # white space to str.split, symbols to the vocabulary

    def __init__(self, vocabulary: Vocabulary):
        self.ranks = {pair: rank for rank, pair in enumerate(vocabulary.merges)}
        self.special = vocabulary.special_pattern
        self.pieces = regex.compile(PIECES)
        self.symbols = byte_symbols()
        self.known: dict[str, int] = {}

    def _count_piece(self, piece: str) -> int:
        symbols = list(piece) if piece.isascii() and piece.isprintable() else [self.symbols[b] for b in piece.encode()]
        symbols[-1] += WORD_END
        return count_after_merges(symbols, self.ranks)

    def _count_word(self, word: str) -> int:
        if word.isalpha():
            return self._count_piece(word)
        if word[-1] in ",." and word[:-1].isalpha():  # a mark of its own is one token
            known = self.known.get(word[:-1])
            return 1 + (self._count_piece(word[:-1]) if known is None else known)
        return sum(map(self._count_piece, self.pieces.findall(word)))

    def _count_plain(self, text: str) -> int:
        if not text.isascii():  # each capital sigma becomes the same small one, wherever it stands in a word
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        if self._separators.search(text):
            return sum(map(self._count_piece, self.pieces.findall(text)))
        words = text.split()
        counts = list(map(self.known.get, words))
        if None in counts:
            if len(self.known) > COUNTED_WORDS:
                self.known.clear()
            fresh = {w: self._count_word(w) for w in {w for w, n in zip(words, counts) if n is None}}
            self.known.update((w, n) for w, n in fresh.items() if len(w) <= REMEMBERED_CHARS)
            counts = [fresh[w] if n is None else n for w, n in zip(words, counts)]
        return sum(counts)

    def count(self, text: str | None) -> int:
        """Tokens of a text; 0 for null. A special token's text counts as one token."""
        if not text:
            return 0
        if self.special is None or not self.special.search(text):
            return self._count_plain(text)
        return sum(1 if i % 2 else self._count_plain(part) for i, part in enumerate(self.special.split(text)))


@functools.lru_cache(maxsize=2)
def load_counter(path: str) -> TokenCounter:
    """The counter of a vocabulary file, built once per Python worker."""
    return TokenCounter(Vocabulary(path))


def with_token_count(df: DataFrame, path: str, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text (0 for null and empty ones); replaces a column named ``out``."""
    def make():
        counter = load_counter(path)
        return lambda texts: pa.array([counter.count(t) for t in texts], pa.int64())

    return map_text(df, text, out, LongType(), make)


def document_token_counts_job(spark: SparkSession, root: str, folder: str | None = None, limit: int = 2048) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of ``limit`` tokens."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    sized = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    counted = with_token_count(sized, vocabulary_path(WORD_VOCABULARY, folder))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))

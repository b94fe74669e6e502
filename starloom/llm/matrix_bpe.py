"""Byte-pair encoding of many pieces at once in numpy matrices, and decoding.

Texts are cut into pieces, and each distinct piece not met before becomes a row
of token ids, padded to the length of its bucket. In every round each row merges
its leftmost pair of minimum rank; closing the gap takes one column off the
matrix, and rows without pairs left are taken out. Ranks of pairs come from a
hash table that is looked up for whole arrays.
"""

from __future__ import annotations

import base64
import functools
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField

from starloom.llm.arrow_tasks import list_array, replace_text
from starloom.llm.bpe import PIECES, Vocabulary, byte_symbols, vocabulary_path
from starloom.sources.tables import read_table

RANKS = "byte_bpe_multi_50k.tiktoken"
NO_PAIR = np.iinfo(np.int32).max
# Pieces remembered per task, and the longest of them: a bound on memory, not on what is encoded.
REMEMBERED, REMEMBERED_CHARS = 400_000, 48
# Pieces up to this many bytes share matrices; a longer one is merged by itself.
WIDEST = 256
SLICE_BYTES = 2 << 20

# PIECES for the standard library's faster matcher, with the letters and digits listed. It serves texts of ASCII
# and accented Latin letters, without the few digits, blanks and controls that stand between them.
LATIN = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
COMMON_TEXT = re.compile("[\t-\r -~¡-±´-¸º»¿-ɏ]*")
COMMON_PIECES = re.compile(rf" ?[{LATIN}]+|'(?:s|t|re|ve|m|ll|d)| ?[0-9]+| ?[^\s0-9{LATIN}]+|\s+(?!\S)|\s+")
ALL_PIECES = regex.compile(PIECES)


def cut(text: str) -> list[str]:
    """The pieces of a text, within which merging stays."""
    return (COMMON_PIECES if COMMON_TEXT.fullmatch(text) else ALL_PIECES).findall(text)


class PairRanks:
    """Merge ranks by pair of token ids, in a hash table with linear probing."""

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray):
        size_bits = max(4, (4 * len(ranks)).bit_length())
        self.shift, self.last = np.uint64(64 - size_bits), (1 << size_bits) - 1
        self.keys = np.full(1 << size_bits, np.iinfo(np.uint64).max, np.uint64)
        self.ranks = np.full(1 << size_bits, NO_PAIR, np.int32)
        self.free = self.keys[0]
        keys = self._key(left, right)
        slots, waiting = self._slot(keys), np.arange(len(keys))
        while len(waiting):
            open_slots = waiting[self.keys[slots[waiting]] == self.free]
            placed = open_slots[np.unique(slots[open_slots], return_index=True)[1]]
            self.keys[slots[placed]], self.ranks[slots[placed]] = keys[placed], ranks[placed]
            waiting = np.setdiff1d(waiting, placed, assume_unique=True)
            slots[waiting] = (slots[waiting] + 1) & self.last

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, NO_PAIR where the two never merge."""
        keys = self._key(left, right)
        slots = self._slot(keys)
        found = self.keys[slots]
        out = np.where(found == keys, self.ranks[slots], np.int32(NO_PAIR))
        open_at = np.nonzero((found != keys) & (found != self.free))
        while len(open_at[0]):
            slots[open_at] = (slots[open_at] + 1) & self.last
            found = self.keys[slots[open_at]]
            out[open_at] = np.where(found == keys[open_at], self.ranks[slots[open_at]], np.int32(NO_PAIR))
            more = (found != keys[open_at]) & (found != self.free)
            open_at = tuple(axis[more] for axis in open_at)
        return out


class MatrixEncoder:
    """Merges pieces of text into token ids.

    ``byte_ids`` holds the id of each single byte, ``merges`` (left id, right id,
    rank, id of the merged token); ids of whole pieces may be given in ``known``.
    """

    def __init__(self, byte_ids: np.ndarray, merges: np.ndarray, known: dict[str, bytes], special: dict[str, int]):
        left, right, ranks, made = merges.T
        self.byte_ids, self.pairs = byte_ids.astype(np.int32), PairRanks(left, right, ranks.astype(np.int32))
        self.made = np.zeros(ranks.max(initial=0) + 1, np.int32)
        self.made[ranks] = made
        self.padding = np.int32(max(byte_ids.max(), made.max(initial=0), *special.values()) + 1)  # above every id, in no pair
        self.special = {text: np.int32(i).tobytes() for text, i in special.items()}
        self.first_known, self.known = known, dict(known)
        marks = sorted(special, key=len, reverse=True)
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, marks)) + ")") if marks else None

    @classmethod
    def from_ranks(cls, path: str) -> MatrixEncoder:
        """Read a file of base64 tokens and their ranks; any two tokens merge if their joined bytes are one."""
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        merges = [
            (ranks[token[:i]], ranks[token[i:]], rank, rank)
            for token, rank in ranks.items() for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks
        ]
        known = {}
        for token, rank in ranks.items():
            try:
                known[token.decode()] = np.int32(rank).tobytes()
            except UnicodeDecodeError:  # part of a character: never a piece
                continue
        return cls(np.array([ranks[bytes([b])] for b in range(256)]), np.array(merges, np.int64).reshape(-1, 4), known, {})

    @classmethod
    def from_vocabulary(cls, path: str) -> MatrixEncoder:
        """Read a byte-level vocabulary file with its list of merges; its special tokens count as themselves."""
        vocabulary = Vocabulary(path)
        ids = vocabulary.ids
        merges = [(ids[a], ids[b], rank, ids[a + b]) for rank, (a, b) in enumerate(vocabulary.merges)]
        return cls(np.array([ids[s] for s in byte_symbols()]), np.array(merges, np.int64).reshape(-1, 4), {}, vocabulary.special)

    def _merge_rows(self, tokens: np.ndarray) -> np.ndarray:
        """Merge every row of a matrix whose last column is padding; the ids stay at the left, padded to the old width."""
        merged, rows = np.full_like(tokens, self.padding), np.arange(len(tokens))
        ranks = self.pairs.of(tokens[:, :-1], tokens[:, 1:])
        while True:
            at = ranks.argmin(axis=1)
            least = ranks[np.arange(len(rows)), at]
            live = least < NO_PAIR
            if not live.all():
                merged[rows[~live], :tokens.shape[1]] = tokens[~live]
                tokens, ranks, rows, at, least = tokens[live], ranks[live], rows[live], at[live], least[live]
            if not len(rows):
                return merged
            column, each = np.arange(tokens.shape[1] - 1), np.arange(len(rows))
            tokens = np.where(column <= at[:, None], tokens[:, :-1], tokens[:, 1:])
            tokens[each, at] = self.made[least]
            ranks = np.where(column[:-1] <= at[:, None], ranks[:, :-1], ranks[:, 1:])
            ranks[each, at] = self.pairs.of(tokens[each, at], tokens[each, at + 1])
            inner = np.flatnonzero(at)
            ranks[inner, at[inner] - 1] = self.pairs.of(tokens[inner, at[inner] - 1], tokens[inner, at[inner]])

    def _merge_long(self, tokens: np.ndarray) -> np.ndarray:
        """Merge one long row, taking all places of the minimum-rank pair in one round.

        The leftmost goes alone where merging it makes a pair of lower rank, which would come before the others.
        """
        ranks = self.pairs.of(tokens[:-1], tokens[1:])
        while len(ranks) and (least := ranks.min()) < NO_PAIR:
            at, made = np.flatnonzero(ranks == least), self.made[least]
            if tokens[at[0]] == tokens[at[0] + 1]:  # a run of one token merges two by two
                starts = np.r_[True, np.diff(at) > 1]
                run = np.flatnonzero(starts)[np.cumsum(starts) - 1]
                at = at[(np.arange(len(at)) - run) % 2 == 0]
            around = np.r_[self.pairs.of(tokens[at[at > 0] - 1], np.full((at > 0).sum(), made)), self.pairs.of(
                np.full(2, made), np.array([tokens[at[0]], made])), self.pairs.of(np.full(len(at), made), np.r_[tokens, self.padding][at + 2])]
            if around.min() <= least:
                at = at[:1]
            kept = np.ones(len(tokens), bool)
            kept[at + 1] = False
            tokens = tokens.copy()
            tokens[at] = made
            stale = np.zeros(len(tokens), bool)
            stale[at] = True
            tokens, stale = tokens[kept], stale[kept]
            ranks = np.r_[ranks, NO_PAIR][kept][:-1]
            changed = np.flatnonzero(stale[:-1] | stale[1:])
            ranks[changed] = self.pairs.of(tokens[changed], tokens[changed + 1])
        return tokens

    def merge(self, pieces: list[str]) -> list[bytes]:
        """Token ids of each piece, packed as 32-bit integers."""
        coded = [p.encode() for p in pieces]
        sizes = np.array([len(c) for c in coded], np.int64)
        starts = np.cumsum(sizes) - sizes
        flat = np.r_[self.byte_ids[np.frombuffer(b"".join(coded), np.uint8)], self.padding]
        out = [b""] * len(pieces)
        width = 2
        while width <= WIDEST:
            rows = np.flatnonzero((sizes <= width) & (sizes > (width // 2 if width > 2 else 0)))
            if len(rows):
                column = np.arange(width + 1)
                inside = column < sizes[rows, None]
                tokens = np.where(inside, flat[np.where(inside, starts[rows, None] + column, 0)], self.padding)
                merged = self._merge_rows(tokens)
                filled = merged != self.padding
                ids, ends = merged[filled].tobytes(), 4 * np.cumsum(filled.sum(axis=1))
                for row, start, end in zip(rows.tolist(), [0, *ends.tolist()], ends.tolist()):
                    out[row] = ids[start:end]
            width *= 2
        for row in np.flatnonzero(sizes > WIDEST):
            out[row] = self._merge_long(flat[starts[row]:starts[row] + sizes[row]]).astype(np.int32).tobytes()
        return out

    def _pieces(self, text: str | None) -> list[str]:
        """Pieces of a text; special tokens stand for themselves."""
        if not text:
            return []
        if self.special_pattern is None or not self.special_pattern.search(text):
            return cut(text)
        return [p for i, part in enumerate(self.special_pattern.split(text)) for p in ([part] if i % 2 else cut(part))]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text, packed as 32-bit integers; none for a null or empty text."""
        parts = list(map(self._pieces, texts))
        distinct, known = set().union(*parts), self.known
        if len(known) > REMEMBERED + len(self.first_known):  # go on with those in use now
            known = self.known = self.first_known | {p: known[p] for p in distinct.intersection(known)}
        new = list(distinct.difference(known))
        known.update(zip(new, self.merge(new)))
        known.update(self.special)
        packed = [b"".join(map(known.__getitem__, p)) for p in parts]
        for piece in new:
            if len(piece) > REMEMBERED_CHARS:
                known.pop(piece, None)
        return packed


@functools.lru_cache(maxsize=2)
def load_encoder(path: str) -> MatrixEncoder:
    """The encoder of a file of ranks (.tiktoken) or a vocabulary file (.json), built once per Python worker."""
    return (MatrixEncoder.from_vocabulary if path.endswith(".json") else MatrixEncoder.from_ranks)(path)


@functools.lru_cache(maxsize=2)
def token_bytes(path: str) -> list[bytes]:
    """The bytes of every token of a file of ranks, by id."""
    with open(path, "rb") as file:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file)}
    return [ranks.get(i, b"") for i in range(max(ranks, default=-1) + 1)]


def decode(packed: bytes, tokens: list[bytes]) -> bytes:
    """Bytes that token ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(packed, np.int32).tolist()))


def with_tokens(df: DataFrame, path: str, text: str = "text", ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Replace ``text`` by its token ids (``array<int>``) and the bytes that decoding them gives.

    ``path`` is a file of ranks readable by every task. Null and empty texts get
    an empty array and no bytes. Texts of any length are encoded whole. Columns
    already named like the new ones are replaced.
    """
    def make():
        encoder, tokens = load_encoder(path), token_bytes(path)

        def apply(texts: list) -> list[pa.Array]:
            packed = encoder.encode(texts)
            lists = list_array([np.frombuffer(p, np.int32) for p in packed], pa.int32())
            return [lists, pa.array([decode(p, tokens) for p in packed], pa.binary())]

        return apply

    return replace_text(df, text, [StructField(ids, ArrayType(IntegerType())), StructField(decoded, BinaryType())], make, SLICE_BYTES)


def encode_multilingual_documents_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Encode every document with the multilingual ranks, decode the ids, and return digests of both for an audit."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return with_tokens(docs, vocabulary_path(RANKS, folder)).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

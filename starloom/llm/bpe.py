"""Exact byte-pair encoding without replaying merges, and decoding by an offset table.

Merging gives a sequence of tokens exactly when every two neighbours are
compatible: joining their bytes and merging again returns the same two tokens.
So the encoder takes the longest vocabulary token at each position (one
Aho-Corasick pass over the reversed piece finds them all), looks the pair it
forms with the token before it up in a table, and steps back to a shorter token
where the pair fails. A position ruled out once is never tried again, which
keeps the work linear in the text.

Decoding lays the bytes of all tokens end to end and copies each id's slice.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField

from starloom.llm.arrow_tasks import list_array, map_text, replace_text
from starloom.sources.tables import read_table

# Contractions, words, numbers and symbols, each with the blank before it, and runs of white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BYTE_VOCABULARY = "byte_bpe_50k.json"
# Words remembered per task, and the longest of them: a bound on memory, not on what is encoded.
REMEMBERED_WORDS, REMEMBERED_CHARS, REMEMBERED_PAIRS = 150_000, 48, 300_000


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_symbols() -> str:
    """The character that stands for each byte in byte-level vocabularies, by byte value.

    Printable Latin-1 characters stand for themselves; the rest take the code
    points from 256 on, in order.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return "".join(chr(b) if b in shown else chr(next(spare)) for b in range(256))


class Vocabulary:
    """Tokens, merge ranks and special tokens of a byte-level vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        self.ids: dict[str, int] = stored["model"]["vocab"]
        self.special: dict[str, int] = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.merges: list[tuple[str, str]] = [
            tuple(m if isinstance(m, list) else m.split(" ")) for m in stored["model"]["merges"]
        ]
        marks = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, marks)) + ")") if marks else None

    def token_bytes(self) -> list[bytes]:
        """Each id's bytes; special tokens decode to their own text."""
        value = {c: b for b, c in enumerate(byte_symbols())}
        out = [b""] * (max([*self.ids.values(), *self.special.values()]) + 1)
        for token, i in self.ids.items():
            out[i] = bytes(value[c] for c in token) if token not in self.special else b""
        for text, i in self.special.items():
            out[i] = text.encode()
        return out


class BacktrackingEncoder:
    """Encodes one piece of text (a word with its leading blank) into merge-exact token ids."""

    def __init__(self, vocabulary: Vocabulary):
        ids, self.never = vocabulary.ids, len(vocabulary.merges)
        size = max(ids.values()) + 1
        self.parts: list[tuple[int, int] | None] = [None] * size
        self.made_at = [-1] * size  # rank of the merge that makes the token; -1 for single bytes
        self.pair_rank: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(vocabulary.merges):
            pair, whole = (ids[left], ids[right]), ids[left + right]
            self.pair_rank[pair] = rank
            if self.parts[whole] is None:
                self.parts[whole], self.made_at[whole] = pair, rank
        self.compatible: dict[tuple[int, int], bool] = {}
        # Tokens that merging their own bytes gives back; others can never appear in an encoding.
        self.whole: dict[str, int] = {}
        kept: set[int] = set()
        value = {c: chr(b) for b, c in enumerate(byte_symbols())}
        tokens = [(t, i) for t, i in ids.items() if t not in vocabulary.special]
        for token, i in sorted(tokens, key=lambda x: self.made_at[x[1]]):
            pair = self.parts[i]
            if pair is None or (kept.issuperset(pair) and self._stays_apart(*pair, self.made_at[i])):
                self.whole["".join(map(value.__getitem__, token))] = i
                kept.add(i)
        self.length = [0] * size
        self.shorter = [-1] * size
        self.automaton = ahocorasick.Automaton()
        for token, i in self.whole.items():
            self.length[i] = len(token)
            self.shorter[i] = next((self.whole[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.whole), -1)
            self.automaton.add_word(token, i)
        self.automaton.make_automaton()

    def _stays_apart(self, left: int, right: int, until: int | None = None) -> bool:
        """Whether no merge crosses the border between two tokens before rank ``until``.

        Undo the merges of both sides from the last one backwards. The two
        parts at the border live side by side until the earlier of the merges
        that take them up; a crossing merge of a lower rank would have come
        first. Of equal ranks the one further left is done first.
        """
        limit, made, parts = self.never if until is None else until, self.made_at, self.parts
        while True:
            if self.pair_rank.get((left, right), self.never) < limit:
                return False
            if made[left] < 0 and made[right] < 0:
                return True
            if made[left] > made[right]:
                limit, left = made[left], parts[left][1]
            else:
                limit, right = made[right] + 1, parts[right][0]

    def _fits(self, left: int, right: int) -> bool:
        known = self.compatible.get((left, right))
        if known is None:
            if len(self.compatible) >= REMEMBERED_PAIRS:
                self.compatible.clear()
            known = self.compatible[left, right] = self._stays_apart(left, right)
        return known

    def encode(self, piece: str) -> list[int]:
        """Token ids of a piece."""
        text = piece.encode().decode("latin-1")  # one character per byte
        if text in self.whole:
            return [self.whole[text]]
        longest, size, dead = self.automaton.iter_long, len(text), set()
        out: list[int] = []
        at = 0
        ahead = longest(text)
        while at < size:
            token = next(ahead)[1]
            while at + self.length[token] in dead or (out and not self._fits(out[-1], token)):
                token, ahead = self.shorter[token], None
                while token < 0:
                    dead.add(at)
                    last = out.pop()
                    at -= self.length[last]
                    token = self.shorter[last]
            out.append(token)
            at += self.length[token]
            if ahead is None and at < size:
                ahead = longest(text, at)
        return out


class WordCache:
    """Encodes whole texts by encoding each distinct word once per task.

    A blank followed by a visible character always begins a new piece, so texts
    are cut there and the ids of the parts are joined. ``encode_words`` turns a
    list of parts into their ids. When the words are too many to remember, those
    met since the last time that happened are kept.
    """

    _odd_blank = re.compile(r" \s")
    _cut = re.compile(r" (?=\S)")

    def __init__(self, vocabulary: Vocabulary, encode_words: Callable[[list[str]], list[list[int]]]):
        self.special, self.special_pattern = vocabulary.special, vocabulary.special_pattern
        self.encode_words = encode_words
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.line_starts: dict[str, bytes] = {}
        self.marks = dict(zip(",.", self._packed([",", "."])))

    def _packed(self, words: list[str]) -> list[bytes]:
        return [array("i", ids).tobytes() for ids in self.encode_words(words)]

    def _recall(self, word: str) -> bytes | None:
        """Ids of a word met before, alone or followed by a comma, a full stop or a new line; these are pieces of their own."""
        if (ids := self.known.get(word) or self.older.get(word)) is not None:
            return ids
        end, _, start = word.partition("\n")
        if start and end and not end[-1].isspace() and not start[0].isspace() and "\n" not in start:
            if (ids := self._recall(end)) is None:
                return None
            if (first := self.line_starts.get(start)) is None:
                if len(self.line_starts) >= REMEMBERED_WORDS // 4:
                    self.line_starts.clear()
                first = self._packed(["\n" + start])[0]
                if len(start) <= REMEMBERED_CHARS:
                    self.line_starts[start] = first
            return ids + first
        if word[-1:] in self.marks and word[-2:-1].isalpha() and (ids := self.known.get(word[:-1])) is not None:
            return ids + self.marks[word[-1]]
        return None

    def _plain(self, text: str) -> bytes:
        words = self._cut.split(text) if self._odd_blank.search(text) else text.split(" ")
        head = self._packed([words[0]])[0] if words[0] else b""
        got = list(map(self.known.get, words))
        got[0] = head
        if None in got:
            if len(self.known) > REMEMBERED_WORDS:
                self.known, self.older = {}, self.known
            fresh = {w: self._recall(w) for w, ids in zip(words, got) if ids is None}
            missing = [w for w, ids in fresh.items() if ids is None]
            fresh.update(zip(missing, self._packed([" " + w for w in missing])))
            self.known.update((w, ids) for w, ids in fresh.items() if len(w) <= REMEMBERED_CHARS)
            got = [fresh[w] if ids is None else ids for w, ids in zip(words, got)]
        return b"".join(got)

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a text as 32-bit integers; none for null. Special tokens in the text count as themselves."""
        if not text:
            return np.empty(0, np.int32)
        if self.special_pattern is None or not self.special_pattern.search(text):
            return np.frombuffer(self._plain(text), np.int32)
        parts = [
            np.array([self.special[part]], np.int32).tobytes() if i % 2 else self._plain(part)
            for i, part in enumerate(self.special_pattern.split(text)) if part
        ]
        return np.frombuffer(b"".join(parts), np.int32)


def by_pieces(encode: Callable[[str], list[int]]) -> Callable[[list[str]], list[list[int]]]:
    """Encode words by cutting each into pieces, as the vocabulary does, and joining what ``encode`` gives for them."""
    pieces = regex.compile(PIECES)

    def encode_words(words: list[str]) -> list[list[int]]:
        return [
            encode(word) if word[1:].isalpha() and word[0] == " "
            else [i for piece in pieces.findall(word) for i in encode(piece)]
            for word in words
        ]

    return encode_words


@functools.lru_cache(maxsize=2)
def load_encoder(path: str) -> WordCache:
    """The encoder of a vocabulary file, built once per Python worker."""
    vocabulary = Vocabulary(path)
    return WordCache(vocabulary, by_pieces(BacktrackingEncoder(vocabulary).encode))


class OffsetDecoder:
    """Turns ids back into text: all token bytes lie in one array, with the offset of each."""

    def __init__(self, vocabulary: Vocabulary):
        tokens = vocabulary.token_bytes()
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: np.ndarray) -> str:
        """Text of token ids; byte sequences that are not UTF-8 become replacement characters."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        return self.bytes[np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(total)].tobytes().decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def load_decoder(path: str) -> OffsetDecoder:
    return OffsetDecoder(Vocabulary(path))


def with_token_ids(df: DataFrame, path: str, text: str = "text", out: str = "token_ids") -> DataFrame:
    """Add the token ids of each text as ``array<int>``.

    ``path`` is a byte-level vocabulary file readable by every task. Null and
    empty texts get an empty array. A column already named ``out`` is replaced.
    """
    def make():
        encoder = load_encoder(path)
        return lambda texts: list_array([encoder.encode(t) for t in texts], pa.int32())

    return map_text(df, text, out, ArrayType(IntegerType()), make)


def with_decoded_text(df: DataFrame, path: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add the text that token ids stand for; a null array becomes empty text."""
    @F.arrow_udf(StringType())
    def decode(lists: pa.Array) -> pa.Array:
        decoder = load_decoder(path)
        values, offsets = lists.flatten().to_numpy(zero_copy_only=False), np.cumsum([0, *lists.value_lengths().fill_null(0).to_pylist()])
        return pa.array([decoder.decode(values[a:b]) for a, b in zip(offsets, offsets[1:])], pa.string())

    return df.withColumn(out, decode(F.col(ids)))


def with_round_trip(df: DataFrame, path: str, text: str = "text", ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Replace ``text`` by its token ids and the text that these decode to.

    One pass does both, so a task needs one Python worker and one set of tables.
    Nulls and names are treated as by ``with_token_ids`` and ``with_decoded_text``.
    """
    def make():
        encoder, decoder = load_encoder(path), load_decoder(path)

        def apply(texts: list) -> list[pa.Array]:
            encoded = [encoder.encode(t) for t in texts]
            return [list_array(encoded, pa.int32()), pa.array([decoder.decode(i) for i in encoded], pa.string())]

        return apply

    return replace_text(df, text, [StructField(ids, ArrayType(IntegerType())), StructField(decoded, StringType())], make)


def encode_documents_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return digests of both for auditing a tokenised corpus."""
    path = vocabulary_path(BYTE_VOCABULARY, folder)
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return with_round_trip(docs, path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

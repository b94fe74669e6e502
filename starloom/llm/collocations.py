"""Phrases that occur more often than their parts suggest, from a weighted de Bruijn graph of word runs.

Only the longest runs are counted: each run of three words is an edge from its
first two words to its last two. A piece of text ends without a further edge, so
its last word and last two words are counted as shorter runs. The count of a
shorter phrase then is what flows out of its node, those piece ends included.

Words rarer than the least count can't be part of a phrase. They end a piece,
as punctuation does, which keeps many runs that occur once off the network.
There the commonest words go by short codes. Chains of nodes with one way in and
one way out are compacted into paths, all of whose runs have the same count.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.arrow_tasks import text_slices
from starloom.llm.shared_files import stored
from starloom.sources.tables import read_table

LEAST_COUNT, TOP, UNKNOWN = 10, 2000, "und"
SLICE_BYTES = 1 << 20
# Frequent words share 2**27 places in a bitmap, however many there are; a shared place can only keep a rare word in.
PLACE_BITS, BLOCK_BITS = 27, 17
SEED = 42  # of Spark's xxhash64
MIXERS = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], np.uint64)  # odd, with bits spread evenly
# At most this many words have codes; all others stand for themselves, behind a mark that no code has.
MOST_CODES, MARK = 1 << 19, "~"
TO_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz.........")
RANKING_SLICES = 64


def words_by_language(part: pa.RecordBatch) -> Iterator[tuple[str, pa.DictionaryArray]]:
    """The words of all texts of each language in a batch (lang, text), in lower case, with a full stop after each piece."""
    texts = defaultdict(list)
    for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
        if text:
            texts[lang].append(text.encode())
    for lang, found in texts.items():
        tokens = b"\n".join([*found, b""]).translate(TO_LOWER).replace(b".", b" . ").split()
        yield lang, pa.array(tokens, pa.binary()).dictionary_encode()


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs: lang, word, n."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 1, SLICE_BYTES):
            for lang, words in words_by_language(part):
                counts = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(counts), pa.string()), words.dictionary.cast(pa.string()), pa.array(counts)], names=["lang", "word", "n"])

    return texts.mapInArrow(run, "lang string, word string, n long").where("word != '.'").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def hash_words(words: pa.Array) -> np.ndarray:
    """64-bit hashes of many words at once, given as text or as its bytes: sums over their bytes, each mixed with its place."""
    if not len(words):
        return np.empty(0, np.uint64)
    _, offsets, data = words.cast(pa.binary()).buffers()
    bounds = np.frombuffer(offsets, np.int32)[words.offset:words.offset + len(words) + 1]
    starts, found = bounds[:-1] - bounds[0], np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]]
    mixed = (np.arange(len(found)) - np.repeat(starts, np.diff(bounds)) + 1).astype(np.uint64) << np.uint64(8)
    mixed = (mixed + found) * MIXERS[0]
    mixed = (mixed ^ mixed >> np.uint64(32)) * MIXERS[1]
    return np.add.reduceat(mixed ^ mixed >> np.uint64(29), starts) * MIXERS[0]


def frequent_places(counts: DataFrame, least: int) -> np.ndarray:
    """A bitmap of fixed size with the places of all words that occur ``least`` times or more."""
    def pack(groups: pa.Table) -> pa.Table:
        bits = np.zeros(1 << BLOCK_BITS, bool)
        bits[groups.column("place").to_numpy() & ((1 << BLOCK_BITS) - 1)] = True
        return pa.table({"block": [groups.column("block")[0].as_py()], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    hashed = F.arrow_udf(lambda words: pa.array(hash_words(words).view(np.int64)), "long")
    place = F.shiftrightunsigned(F.xxhash64("lang").bitwiseXOR(hashed("word")), 64 - PLACE_BITS)
    blocks = counts.where(F.col("n") >= least).select(place.alias("place")).distinct().select(F.shiftright("place", BLOCK_BITS).alias("block"), "place").groupBy("block").applyInArrow(pack, "block long, bits binary")
    out = np.zeros((1 << (PLACE_BITS - BLOCK_BITS), 1 << (BLOCK_BITS - 3)), np.uint8)
    for row in blocks.collect():
        out[row.block] = np.frombuffer(row.bits, np.uint8)
    return out.ravel()


class WordCodes:
    """Short codes for the commonest words, the shortest for the most frequent of them."""

    def __init__(self, counts: DataFrame, most: int = MOST_CODES):
        size = F.floor(F.log2("n"))
        classes = counts.groupBy("word").agg(F.sum("n").alias("n")).groupBy(size.alias("size")).agg(F.count("*").alias("words")).collect()
        taken, least = 0, 64
        for row in sorted(classes, reverse=True):  # whole classes of frequency, as many as fit
            if (taken := taken + row.words) > most:
                break
            least = row.size
        common = counts.groupBy("word").agg(F.sum("n").alias("n")).where(size >= least).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
        self.words = common.column("word").combine_chunks().cast(pa.string())
        digits = [chr(c) for c in range(33, 126)]
        lengths = (itertools.product(digits, repeat=n) for n in itertools.count(1))
        self.codes = pa.array(["".join(code) for code in itertools.islice(itertools.chain.from_iterable(lengths), len(self.words))], pa.string())
        hashes = hash_words(self.words)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]

    def encode(self, words: pa.Array) -> pa.Array:
        """Find words by their sorted hashes, as Arrow's own lookup would index all known words again for each call."""
        at = np.searchsorted(self.hashes, hash_words(words))
        place = pa.array(np.append(self.order, 0)[at], mask=at == len(self.order))
        code = pc.if_else(pc.equal(self.words.take(place), words), self.codes.take(place), None)
        return pc.coalesce(code, pc.binary_join_element_wise(MARK, words, ""))

    def decode(self, phrases: pa.Array) -> pa.Array:
        """Turn phrases of codes and marked words, joined by blanks, into plain ones."""
        split = pc.split_pattern(phrases, " ")
        parts = split.flatten()
        words = pc.coalesce(self.words.take(pc.index_in(parts, self.codes)), pc.utf8_slice_codeunits(parts, 1))
        return pc.binary_join(pa.ListArray.from_arrays(split.offsets, words), " ")


def longest_runs(texts: DataFrame, frequent: np.ndarray, codes: Broadcast) -> DataFrame:
    """Runs of three words and, at the end of pieces, of two and one: run, n.

    A run is its language and the codes of its words, joined by blanks: one short text to shuffle and to compare.
    """
    table = texts.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 1, SLICE_BYTES):
            for lang, words in words_by_language(part):
                at = (hash_words(words.dictionary) ^ np.uint64(xxhash.xxh64_intdigest(lang, SEED))) >> np.uint64(64 - PLACE_BITS)
                kept = table.value[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8) & 1 == 1
                kept[pc.index(words.dictionary, b".").as_py()] = False
                number = np.where(kept, np.cumsum(kept), 0)  # 0 ends a piece
                ids = np.r_[number[words.indices.to_numpy()], 0, 0]
                first, second = ids[:-2], ids[1:-1]
                third, size = np.where(second > 0, ids[2:], 0), int(kept.sum()) + 1
                pairs, pair = np.unique((first * size + second)[first > 0], return_inverse=True)
                runs, n = np.unique(pair * size + third[first > 0], return_counts=True)
                names = codes.value.encode(pc.filter(words.dictionary, pa.array(kept)).cast(pa.string()))
                name = lambda numbers: names.take(pa.array(numbers - 1, mask=numbers == 0))
                pair, third = pairs[runs // size], runs % size
                joined = pc.binary_join_element_wise(pa.scalar(lang), name(pair // size), name(pair % size), name(third), " ", null_handling="skip")
                yield pa.RecordBatch.from_arrays([joined, pa.array(n)], names=["run", "n"])

    return texts.mapInArrow(run, "run string, n long").groupBy("run").agg(F.sum("n").alias("n"))


def word(run: str, number: int) -> Column:
    """A word of a run; number 0 is the language. Empty behind the end."""
    return F.split_part(F.col(run), F.lit(" "), F.lit(number + 1))


def first_words(run: str, count: int) -> Column:
    """The language and the first words of a run."""
    return F.substring_index(run, " ", count + 1)


def compact_paths(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join edges (run, n) that meet in nodes without another way in or out into paths: lang, words, n.

    ``nodes`` has pair (a run of two words), flow, and the weight and the first word of the heaviest edge into it
    (most_in, before) and the weight of the heaviest one out of it (most_out). Each edge points to the one before it;
    pointers are doubled until all reach the heads of their paths, in as many rounds as a path's length has binary
    digits. No path is longer than a piece of text, and none is closed, as every piece has an end.
    """
    inner = nodes.where("most_in = flow and most_out = flow").select(
        F.col("pair").alias("start"), F.concat_ws(" ", word("pair", 0), "before", word("pair", 1), word("pair", 2)).alias("head"))
    linked = edges.withColumn("start", first_words("run", 2)).join(inner, "start", "left")
    linked = stored(linked.select("run", "n", F.coalesce("head", "run").alias("head"), F.col("head").isNotNull().cast("int").alias("steps")), "linked-runs")
    while True:
        further = linked.where("steps > 0").select(F.col("run").alias("head"), F.col("head").alias("next"), F.col("steps").alias("more"))
        if not further.join(linked.where("steps > 0").select("head"), "head", "left_semi").limit(1).count():
            break
        moved = linked.join(further, "head", "left")
        linked = stored(moved.select("run", "n", F.coalesce("next", "head").alias("head"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps")), "linked-runs")
    paths = linked.groupBy("head").agg(F.max("n").alias("n"), F.array_sort(F.collect_list(F.struct("steps", word("run", 3).alias("last")))).alias("rest"))
    return paths.select(word("head", 0).alias("lang"), F.concat(F.slice(F.split("head", " "), 2, 2), F.col("rest.last")).alias("words"), "n")


def exact_score(a: str, left: str, right: str) -> Column:
    """floor(1,000,000 * a * a / (left * right)) in whole numbers, for counts of up to 15 digits."""
    whole = lambda c: f"cast({c} as decimal(15, 0))"
    return F.expr(f"(1000000 * {whole(a)} * {whole(a)}) div ({whole(left)} * {whole(right)})")


def top_phrases(scored: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of each language; a large language is first ranked in slices."""
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    sliced = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_SLICES))).orderBy(*order)
    leading = scored.withColumn("rank", F.row_number().over(sliced)).where(F.col("rank") <= top)
    return leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The phrases of two and three words per language that hold together most: lang, rank, phrase, a, l, r, n, score.

    ``docs`` has lang and text. Punctuation and line breaks separate pieces, blanks and tabs words; A to Z are
    lower-cased. ``a`` is how often a phrase occurs, at least ``least`` times; l and r are the counts of its two parts at
    the cut with the lowest score (the first such cut), n the words of the language. Two words that stand in a
    phrase of three at least half of the time are left out. Null texts are empty, and a null lang is ``und``.
    """
    lang = F.url_encode(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)))  # without blanks
    texts = docs.select(lang.alias("lang"), "text")
    counts = stored(count_words(texts), "word-counts")
    codes = docs.sparkSession.sparkContext.broadcast(WordCodes(counts.where(F.col("n") >= least)))  # no run has rarer words
    runs = stored(longest_runs(texts, frequent_places(counts, least), codes), "runs", "zstd")
    sizes = counts.groupBy("lang").agg(F.sum("n").alias("n"))

    edge = (F.col("n") >= least) & (word("run", 3) != "")
    edges = stored(runs.where(edge), "edges")
    into = edges.groupBy(F.concat_ws(" ", word("run", 0), word("run", 2), word("run", 3)).alias("pair")).agg(F.max("n").alias("most_in"), F.max_by(word("run", 1), "n").alias("before"))
    flows = runs.groupBy(first_words("run", 2).alias("pair")).agg(F.sum("n").alias("flow"), F.max(F.when(edge, F.col("n"))).alias("most_out"))
    nodes = stored(flows.where((F.col("flow") >= least) & (word("pair", 2) != "")).join(into, "pair", "left"), "nodes")
    coded = F.arrow_udf(lambda words: codes.value.encode(words), "string")
    words = stored(counts.where(F.col("n") >= least).select("lang", coded("word").alias("word"), F.col("n").alias("flow")), "words")

    paths = compact_paths(edges, nodes)
    ends = nodes.select("pair", "flow")
    for end, start in (("first", 1), ("last", -2)):
        paths = paths.withColumn(end, F.concat_ws(" ", "lang", F.slice("words", start, 2))).join(ends.toDF(end, f"{end}_flow"), end)
    at = F.explode(F.sequence(F.lit(1), F.size("words") - 2))
    threes = paths.select("*", at.alias("at")).select(
        "lang", F.slice("words", F.col("at"), 3).alias("words"), F.col("n").alias("a"),
        F.when(F.col("at") == 1, F.col("first_flow")).otherwise(F.col("n")).alias("start"),
        F.when(F.col("at") == F.size("words") - 2, F.col("last_flow")).otherwise(F.col("n")).alias("end"))
    free = 100 * F.greatest(F.coalesce("most_in", F.lit(0)), F.coalesce("most_out", F.lit(0))) < 50 * F.col("flow")
    twos = nodes.where(free).select(word("pair", 0).alias("lang"), F.slice(F.split("pair", " "), 2, 2).alias("words"), F.col("flow").alias("a"), F.lit(None).cast("long").alias("start"), F.lit(None).cast("long").alias("end"))

    phrases = threes.unionByName(twos).withColumn("one", F.col("words")[0]).withColumn("other", F.element_at("words", -1))
    phrases = phrases.join(words.toDF("lang", "one", "one_flow"), ["lang", "one"]).join(words.toDF("lang", "other", "other_flow"), ["lang", "other"])
    phrases = phrases.withColumn("early", F.coalesce("end", "other_flow"))
    scores = phrases.withColumn("score", exact_score("a", "one_flow", "early")).withColumn("late_score", exact_score("a", "start", "other_flow"))
    late = F.coalesce(F.col("late_score") < F.col("score"), F.lit(False))
    plain = F.arrow_udf(lambda phrases: codes.value.decode(phrases), "string")
    scored = scores.select(
        "lang", plain(F.array_join("words", " ")).alias("phrase"), "a", F.when(late, F.col("start")).otherwise(F.col("one_flow")).alias("l"),
        F.when(late, F.col("other_flow")).otherwise(F.col("early")).alias("r"), F.when(late, F.col("late_score")).otherwise(F.col("score")).alias("score"))
    return top_phrases(scored, top).join(sizes, "lang").select(F.url_decode("lang").alias("lang"), "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations_job(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    return collocations(read_table(spark, root, "documents"))

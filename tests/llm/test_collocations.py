"""Collocations against counts of every phrase."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from starloom.llm.collocations import WordCodes, collocations, compact_paths, hash_words


def phrase_table(docs, least, top):
    """Count all phrases of up to three words and apply the rules to them one by one."""
    f, n = Counter(), Counter()
    for lang, text in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            f.update((lang or "und", *words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    longer = defaultdict(int)
    for (lang, *w), a in f.items():
        if len(w) == 3 and a >= least:
            for part in (w[:2], w[1:]):
                longer[lang, *part] = max(longer[lang, *part], a)
    found = defaultdict(list)
    for (lang, *w), a in f.items():
        if len(w) > 1 and a >= least and not (len(w) == 2 and 100 * longer[lang, *w] >= 50 * a and longer[lang, *w]):
            cuts = [(10**6 * a * a // (f[lang, *w[:k]] * f[lang, *w[k:]]), k) for k in range(1, len(w))]
            score, k = min(cuts)
            found[lang].append((-score, -a, " ".join(w).encode(), f[lang, *w[:k]], f[lang, *w[k:]]))
    return {
        (lang, rank, p.decode(), -a, left, right, n[lang], -s)
        for lang, rows in found.items() for rank, (s, a, p, left, right) in enumerate(sorted(rows)[:top], 1)}


def made_up_docs():
    rng = random.Random(4)
    words = ["red", "Blue", "sea", "é", "a", "b", "日本", "x1", "the", "of"]
    texts = ["".join(rng.choice(words) + rng.choice("  \t .,\n") for _ in range(rng.randint(0, 60))) for _ in range(400)]
    passage = "one passage that many pages share and that has no other way through it, ha ha ha ha ha"
    return [(rng.choice(["en", "de at", None]), t) for t in texts] + [("en", passage)] * 12 + [("en", None), ("fr", ""), ("fr", "once only"), (None, "word " * 5000)]


def test_equals_counting_every_phrase(spark):
    docs = made_up_docs()
    frame = spark.createDataFrame([(*d, "old") for d in docs], "lang string, text string, run string").repartition(5)
    for least, top in ((10, 2000), (3, 25)):
        assert {tuple(r) for r in collocations(frame, least, top).collect()} == phrase_table(docs, least, top)


def test_words_without_a_code_stand_for_themselves(spark):
    counts = spark.createDataFrame([("en", "the", 900), ("de", "the", 200), ("en", "~", 500), ("en", "rare", 3), ("en", "é", 2)], "lang string, word string, n long")
    codes, words = WordCodes(counts, most=2), pa.array(["the", "rare", "~", "é", "!"])
    assert codes.encode(words).to_pylist() == ["!", "~rare", '"', "~é", "~!"]
    assert codes.decode(pa.array([" ".join(codes.encode(words).to_pylist()), "!"])).to_pylist() == ["the rare ~ é !", "the"]


def test_words_are_hashed_alike_in_any_array():
    words = ["a", "b", "ab", "ba", "aa", "aab", "é", "日本", "x" * 5000]
    hashes = hash_words(pa.array(words))
    assert len(set(hashes.tolist())) == len(words)
    assert hash_words(pa.array([w.encode() for w in words])[2:7]).tolist() == hashes[2:7].tolist()
    assert hash_words(pa.array([], pa.string())).tolist() == []


def test_a_word_whose_hash_is_taken_stands_for_itself(spark, monkeypatch):
    monkeypatch.setattr("starloom.llm.collocations.hash_words", lambda words: np.zeros(len(words), np.uint64))
    codes = WordCodes(spark.createDataFrame([("en", "the", 900), ("en", "of", 500)], "lang string, word string, n long"))
    words = pa.array(["the", "of", "rare"])
    assert len(set(codes.encode(words).to_pylist())) == 3
    assert codes.decode(codes.encode(words)).to_pylist() == words.to_pylist()


def test_no_documents_have_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_paths_run_through_nodes_without_branches(spark):
    edges = spark.createDataFrame([(r, 5) for r in ("en a b c", "en b c d", "en c d e", "en d e f")] + [("en c d x", 2)], "run string, n long")
    nodes = spark.createDataFrame(
        [("en a b", 5, None, None, 5), ("en b c", 5, 5, "a", 5), ("en c d", 7, 5, "b", 5), ("en d e", 5, 5, "c", 5), ("en e f", 5, 5, "d", None)],
        "pair string, flow long, most_in long, before string, most_out long")
    assert {(r.lang, " ".join(r.words), r.n) for r in compact_paths(edges, nodes).collect()} == {("en", "a b c d", 5), ("en", "c d e f", 5), ("en", "c d x", 2)}

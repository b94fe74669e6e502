"""Outliers, quality rules, chat windows and the corpus pipeline on made-up rows."""

import random
from collections import Counter

import corpus_pipeline
import pytest
from tokenizers import Tokenizer

from starloom.llm import bpe, chat, outliers, quality_rules
from starloom.llm.text_statistics import NAMES, statistics

DOCS = "doc_id long, text string, lang string, source string, n_chars long, n_words string"


def brute_repeats(words):
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)})


def test_statistics_of_odd_texts(prose):
    texts = [None, "", " \n", "é#\n\né#\n x", "a b c d e " * 3, prose(300, 1) + " " + prose(40, 1), "a b \x1c"]
    for text in texts:
        words = (text or "").encode().split()
        found = dict(zip(NAMES, statistics(text)))
        assert found["n_words"] == len(words) and found["word_chars"] == sum(len(w.decode()) for w in words)
        assert found["n_repeat_words"] == brute_repeats(words)
    assert dict(zip(NAMES, statistics(texts[3])))["n_dup_lines"] == 1


@pytest.fixture
def corpus(spark, prose):
    """Plain documents and, at every tenth id, junk full of symbols; made up for the test."""
    rows = [(i, " ".join(w + "%%%" for w in prose(150, i).split()) if i % 10 == 0 else prose(100 + i, i), "xx", "s" if i % 3 else None, 0, "clash") for i in range(300)]
    return spark.createDataFrame(rows + [(900, None, None, "s", None, None), (901, "short", "xx", "t", 5, None)], DOCS)


def test_outliers_go_and_plain_documents_stay(corpus):
    found = {r.doc_id: r for r in outliers.judge_documents(corpus).collect()}
    assert {i for i in range(300) if not found[i].kept} == set(range(0, 300, 10))
    assert found[900].base_failed and found[901].base_failed and not found[900].kept
    assert outliers.judge_documents(corpus.limit(0)).count() == 0


def test_quality_rules_judge_documents_they_never_saw(spark, corpus):
    labels = spark.createDataFrame([(i, 0 if i % 10 == 0 else 1) for i in range(300)] + [(1, None), (None, 1)], "doc_id long, quality int")
    scored = quality_rules.score_documents(corpus, labels).collect()
    assert len(scored) == 302 and all(0 <= r.score <= 1 for r in scored)
    assert all(r.predicted == (0 if r.doc_id % 10 == 0 else 1) for r in scored if r.held_out and r.doc_id < 300)
    assert {r.score for r in quality_rules.score_documents(corpus, labels.limit(0)).collect()} == {0.5}
    assert quality_rules.keep_good(corpus, labels).columns == corpus.columns


TURNS = "conv_id long, turn long, role string, text string"


def test_windows_hold_each_turn_once_and_respect_the_budget(spark, prose):
    # Made-up conversations, some with the template's own marks in their texts.
    rows = [(1, 0, "system", "be kind")] + [(1, i, "assistant" if i % 2 == 0 else "user", prose(5 + i % 9, i) + "<|end|>") for i in range(1, 60)]
    rows += [(2, 0, "user", None), (2, 0, "assistant", "<||text|>"), (2, 1, None, "x"), (3, None, "assistant", ""), (3, None, "assistant", ""), (4, 1, "system", "only")]
    windows = chat.format_windows(spark.createDataFrame(rows, TURNS), budget=80, history=20)
    read = {r.conv_id: r for r in chat.read_windows(windows).collect()}
    assert [(t.role, t.text) for t in read[1].turns] == [(r, t) for c, _, r, t in rows if c == 1]
    assert read[1].loss == [t for c, _, r, t in rows if c == 1 and r == "assistant"]
    assert [(t.role, t.text) for t in read[2].turns] == [("assistant", "<||text|>"), ("user", ""), ("", "x")]
    assert len(read[3].turns) == 2 and read[4].loss == []
    later = [w for w in windows.where("conv_id = 1").orderBy("window").collect()][1:]
    assert later and all(w.formatted.startswith("<|turn|>system<|text|>be kind<|end|>") for w in later) and any(w.n_repeated > 1 for w in later)
    assert chat.audit_windows(windows.limit(0)).count() == 0


def test_windows_fit_the_budget_by_a_real_tokenizer(spark, prose):
    # Made-up conversations: words, Chinese without blanks, signs of several bytes, and letters at random.
    rng = random.Random(3)
    scripts = [lambda n, i: prose(n, i), lambda n, i: "".join(chr(rng.randint(0x4E00, 0x9FFF)) for _ in range(n)),
               lambda n, i: "é😀 " * (n // 3), lambda n, i: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=2 * n))]
    rows = [(c, i, ("user", "assistant")[i % 2], make(60 + 40 * (i % 5), i)) for c, make in enumerate(scripts) for i in range(30)]
    rows += [(9, 0, "system", prose(60, 1)), (9, 1, "user", prose(30, 2)), (9, 2, "assistant", prose(560, 3)), (9, 3, "user", prose(100, 4)), (9, 4, "assistant", prose(100, 5))]
    rows += [(8, 0, "user", prose(170, 6)), (8, 1, "assistant", prose(500, 7))]
    windows = chat.format_windows(spark.createDataFrame(rows, TURNS)).collect()
    tokenizer = Tokenizer.from_file(bpe.vocabulary_path(bpe.BYTE_VOCABULARY))
    tokenizer.add_special_tokens([chat.TURN, chat.TEXT, chat.END])
    sizes = [len(tokenizer.encode(w.formatted).ids) for w in windows]
    assert max(sizes) <= chat.BUDGET and sum(len(w.formatted) for w in windows) >= sum(len(r[3]) for r in rows)
    assert sorted(w.n_repeated for w in windows if w.conv_id == 8) == [0, 1]  # the long answer still sees its question


def test_unrelated_texts_that_share_an_id_both_stay(spark, prose):
    a, b, c = prose(300, 1), prose(300, 2), prose(300, 3)
    rows = [(7, a), (7, a + " end"), (7, b), (7, c), (3, c), (8, b), (9, prose(300, 4)), (None, a)]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.doc_id or 0, r.text[:20]) for r in kept) == sorted([(0, a[:20]), (3, c[:20]), (7, a[:20]), (7, b[:20]), (9, rows[6][1][:20])])


def test_pipeline_keeps_one_clean_copy_of_everything(spark, tmp_path, prose):
    rows = [(i, f"{prose(200, i)}\n{prose(100, 500 + i)}", "xx", "s", 0) for i in range(80)]
    rows += [(100, rows[5][1], "xx", "s", 0), (6, rows[6][1], "xx", "s", 0), (101, prose(50, 77) + " " + prose(30, 999), "xx", "s", 0), (None, prose(90, 5000), None, None, None)]
    rows += [(200 + i, "%%% " * 60 + str(i), "xx", "s", 0) for i in range(20)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(r[0], int(r[0] < 200)) for r in rows if r[0] is not None], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(0, prose(30, 999))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in result) == [-1, *range(80)] and all(r.exact for r in result)


def test_the_tighter_of_two_clusters_describes_the_bulk(spark):
    # Made-up vectors: 130 close to one point, 120 spread wide around another, so that the medians lie in neither.
    rng = random.Random(5)
    tight = [[rng.gauss(0, 0.05) for _ in range(outliers.SIZE)] for _ in range(130)]
    wide = [[rng.gauss(12, 3) for _ in range(outliers.SIZE)] for _ in range(120)]
    rows = [("xx", "s", i % outliers.SLICES, *x) for i, x in enumerate(tight + wide)]
    vectors = spark.createDataFrame(rows, "lang string, source string, slice int, " + ", ".join(f"x{i} double" for i in range(outliers.SIZE)))
    model, = outliers.closest_share_model(vectors, share=0.5).collect()
    assert all(abs(c) < 0.1 for c in model.centre) and model.scale >= 1

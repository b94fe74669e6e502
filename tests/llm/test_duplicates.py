"""Near duplicates, repeated lines and benchmark leaks against brute force."""

import itertools
import random

import numpy as np

from starloom.llm import decontaminate, line_dedup, simhash
from starloom.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, site string, lines string"


def groups_of(values, linked):
    """Smallest member that each value reaches, by trying all pairs."""
    root = {v: v for v in values}

    def find(v):
        return v if root[v] == v else find(root[v])

    for a, b in itertools.combinations(values, 2):
        if linked(a, b):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {v: find(v) for v in values}


def test_some_mask_avoids_any_few_bits():
    rng, masks = random.Random(0), simhash.covering_masks(4)
    for _ in range(3000):
        bits = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(bits & m == 0 for m in masks)


def test_all_fingerprints_within_the_radius_are_linked(spark):
    rng = random.Random(4)
    centre = rng.getrandbits(64)
    values = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 9))) for _ in range(250)} | {rng.getrandbits(64) for _ in range(50)}
    values = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    expected = groups_of(values, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 4)
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for block in (1024, 8):  # the second cuts every crowded bucket into blocks
        found = {r.node: r.component for r in connected_components(simhash.fingerprint_links(prints, 4, block)).collect()}
        assert {v: found.get(v, v) for v in values} == expected


def test_near_duplicate_groups(spark, prose):
    text = prose(600, 1)
    rows = [(8, text), (3, text.upper()), (5, text + " end"), (9, prose(600, 2)), (4, None), (6, " \n"), (7, "one two"), (7, "one two"), (None, text)]
    docs = spark.createDataFrame([(i, t, None, None, None, "x", "y") for i, t in rows], DOCS)
    found = sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.near_duplicates(docs).collect())
    assert found == [(0, 0), (3, 3), (4, 4), (5, 3), (6, 4), (7, 7), (7, 7), (8, 3), (9, 9)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_chain_of_links_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (51, 51), (None, 3)], "a long, b long")
    assert {r.node: r.component for r in connected_components(links).collect()} == {**{i: 0 for i in range(41)}, 50: 50, 51: 50}


def test_lines_on_many_pages_of_a_site_go(spark):
    rows = [(i, f"menu\nstory {i}\n\nmenu ", "fr", "a") for i in range(10)] + [(i, "copy\nof a page", "fr", "a") for i in range(20, 60)]
    rows += [(70, "menu\nstory", "fr", "b"), (71, None, None, None), (72, "menu", "fr", "a")]
    docs = spark.createDataFrame([(i, t, lang, s, 0, "clash", "clash") for i, t, lang, s in rows], DOCS)
    cleaned = {r.doc_id: r for r in line_dedup.drop_boilerplate(docs, ratio=0.5).collect()}
    assert len(cleaned) == len(rows) and cleaned[3].text == "story 3\n" and cleaned[3].n_chars == 8
    assert cleaned[30].text == "copy\nof a page" and cleaned[70].text == "menu\nstory" and cleaned[71].text is None and cleaned[72].text == ""
    assert cleaned[3].site == "clash" and line_dedup.drop_boilerplate(docs.limit(0)).columns == docs.columns


def test_rarer_boilerplate_goes_too(spark):
    every = {"menu": 10, "notice": 100, "licence": 400, "quote": 800}  # on 400, 40, 10 and 5 of 4,000 pages
    pages = [(i, "\n".join([f"story {i}", *[line for line, n in every.items() if i % n == 0]]), "large") for i in range(4000)]
    pages += [(5000 + i, "\n".join([f"tale {i}", *["footer"] * (i < 5), *["saying"] * (i < 4)]), "small") for i in range(20)]
    cleaned = line_dedup.drop_boilerplate(spark.createDataFrame(pages, "doc_id long, text string, source string"))
    left = {r.line: r["count"] for r in cleaned.selectExpr("explode(split(text, '\n')) line").groupBy("line").count().where("count > 1").collect()}
    assert left == {"quote": 5, "saying": 4} and cleaned.count() == 4020


def test_leaked_items_are_found_in_long_documents(spark, prose):
    items = [(i, prose(12 + 9 * i, 100 + i)) for i in range(8)] + [(20, "too short"), (21, None), (None, prose(30, 1))]
    docs = [(i, prose(4000, i) + " " + items[i][1].upper() + "! " + prose(300, 50 + i)) for i in range(8)]
    half = items[7][1].split()
    docs += [(10, prose(900, 9) + " ".join(half[: len(half) // 2])), (11, None), (12, ""), (None, items[3][1]), (3, items[3][1])]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontaminate.contaminated(frame, bench).collect()) == [(i, i) for i in range(8)]
    assert decontaminate.contaminated(frame, bench.limit(0)).count() == 0 and decontaminate.contaminated(frame.limit(0), bench).count() == 0


def test_items_of_one_shingle_are_never_missed(spark, prose):
    items = [(0, "Quick zebras jump over fences"), (1, "la la la la la la la")]
    docs = [(i, f"{prose(60, i)} {items[i % 2][1]} {prose(60, 9000 + i)}") for i in range(4000)]
    found = decontaminate.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i % 2) for i in range(4000)]


def test_window_minima_are_those_of_the_runs():
    hashes = np.random.default_rng(1).integers(0, 1 << 63, 40_000, np.uint64)
    runs = decontaminate.minima(hashes, 16)
    assert len(runs) == 2500 and (runs[7] == (hashes[112:128, None] * decontaminate.FACTORS).min(axis=0)).all()

"""Archives read back as written, and runs merge into one ordered index."""

import random

from starloom.llm import capture_index, warc

PAGES = "page_id long, url string, html string, digest string"


def test_equal_payloads_are_stored_once(spark, tmp_path):
    rows = [(1, "http://b.example/x", "same"), (5, "https://www.a.example/", "same"), (3, None, "same"), (4, "http://a.example/?q", None), (2, "::[", ""),
            (5, "https://www.a.example/", "same"), (None, "http://c.example", "same"), (9, "http://d.example", "é" * 200_000)]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], PAGES).repartition(3)
    index = warc.archive_pages(pages, str(tmp_path / "a")).collect()
    found = sorted((r.page_id or 0, r.record_type, r.refers_to, r.payload_bytes) for r in index)
    assert found == [(0, "response", None, 4), (1, "revisit", 5, 4), (2, "revisit", 4, 0), (3, "revisit", 5, 4), (4, "response", None, 0),
                     (5, "response", None, 4), (5, "response", None, 4), (9, "response", None, 400_000)]
    assert {r.payload_digest for r in index if r.payload_bytes == 4} == {warc.payload_digest(b"same")}
    keys = [(r.url_key, r.captured) for r in index]
    assert keys == sorted(keys)
    large = warc.archive_pages(pages, str(tmp_path / "b"), min_bytes=5)
    assert large.where("record_type = 'revisit'").count() == 0
    assert warc.archive_pages(pages.limit(0), str(tmp_path / "c")).count() == 0


def test_repeated_ids_with_other_payloads_are_stored(spark, tmp_path):
    rows = [(1, "http://a.example", "shared"), (1, "http://a.example", "alone"), (2, "http://b.example", "shared"), (1, "http://a.example", "also"), (3, "http://c.example", "also")]
    index = warc.archive_pages(spark.createDataFrame([(*r, "clash") for r in rows], PAGES), str(tmp_path / "a")).collect()
    found = sorted((r.page_id, r.record_type, r.refers_to or 0, r.payload_digest) for r in index)
    digest = {text: warc.payload_digest(text.encode()) for text in ("shared", "alone", "also")}
    assert found == sorted([(1, "revisit", 2, digest["shared"]), (1, "response", 0, digest["alone"]), (1, "revisit", 3, digest["also"]),
                            (2, "response", 0, digest["shared"]), (3, "response", 0, digest["also"])])


def test_loser_tree_merges_like_sorting():
    rng = random.Random(1)
    for sources in range(1, 12):
        runs = [sorted(rng.choices(range(20), k=rng.randint(0, 9))) for _ in range(sources)]
        assert list(capture_index.LoserTree([iter(r) for r in runs], lambda x: x)) == sorted(x for r in runs for x in r)


def random_runs(folder, count):
    rng = random.Random(2)
    for i in range(count):
        run = [dict.fromkeys(capture_index.FIELDS) | {"url_key": rng.choice("aab"), "captured": "2025", "page_id": rng.randint(0, 99), "archive": f"{i:02}", "offset": n} for n in range(17)]
        yield run, (f"{folder}/{i}.run", capture_index.write_run(f"{folder}/{i}.run", run))


def test_many_runs_merge_in_passes_that_grow_with_the_captures(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(capture_index, "ROWS_PER_BATCH", 5)
    monkeypatch.setattr(capture_index, "RANGE_BATCHES", 2)
    written = []
    for count in (9, 27):
        folder = tmp_path / str(count)
        captures, runs = zip(*random_runs(folder, count))
        merged = capture_index.merge_runs(spark.createDataFrame(runs, "run string, marks array<string>"), str(folder / "index"), runs_per_merge=3)
        got = [(r.url_key, r.page_id, r.archive, r.offset) for r in merged.collect()]
        assert got == sorted((c["url_key"], c["page_id"], c["archive"], c["offset"]) for run in captures for c in run)
        written.append(len([f for f in (folder / "index").iterdir() if f.name.startswith("pass-0-")]))
    assert written[1] <= 3 * written[0] + 3

"""A large gzip file read in parallel, whole and damaged."""

import gzip
import random

import pytest

from starloom.sources.gzip_members import find_members, read_gzip_members

SCHEMA = "id long, text string, x double, at timestamp_ntz"


def write_members(path, members, per_member, rng):
    """Made-up rows with odd texts; returns them as they should load."""
    texts = [None, "", "a;b", 'say "hi"', "two\nlines\r\n", "back\\slash", "\x1f é", " x "]
    rows, packed = [], []
    for m in range(members):
        part = [(m * per_member + i, rng.choice(texts), rng.random() if i % 5 else None) for i in range(per_member)]
        line = lambda r: ";".join([str(r[0]), "" if r[1] is None else '"' + r[1].replace('"', '""') + '"', "" if r[2] is None else repr(r[2]), "2025-01-01 10:00:00.000123"])
        packed.append(gzip.compress("".join(line(r) + "\n" for r in part).encode()))
        rows += part
    path.write_bytes(b"".join(packed))
    return rows, packed


@pytest.mark.parametrize("members,per_member", [(40, 50), (1, 3000), (3, 0)])
def test_each_row_is_read_once(spark, tmp_path, members, per_member):
    path = tmp_path / "t.gz"
    rows, packed = write_members(path, members, per_member, random.Random(1))
    table = read_gzip_members(spark, str(path), SCHEMA, range_bytes=4096)
    key = lambda r: r[0]
    assert sorted(((r.id, r.text, r.x) for r in table.collect()), key=key) == rows
    assert all(r.at.microsecond == 123 for r in table.collect())
    assert find_members(spark, str(path), 1000).count() == members
    if members > 3:
        assert table.rdd.getNumPartitions() > 1


def test_damaged_files_fail(spark, tmp_path):
    path = tmp_path / "t.gz"
    _, packed = write_members(path, 9, 50, random.Random(2))
    whole = path.read_bytes()
    middle = len(b"".join(packed[:4])) + 40
    for damaged in (whole[:-3], whole[:middle] + b"\0\0" + whole[middle + 2:], whole[5:], whole + b"rest"):
        path.write_bytes(damaged)
        with pytest.raises(ValueError, match="damaged"):
            read_gzip_members(spark, str(path), SCHEMA, range_bytes=1000)

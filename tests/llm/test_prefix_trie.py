"""The prefix trie against a dictionary of all prefixes."""

import hashlib
import random
from collections import defaultdict

import pytest

from starloom.llm.prefix_trie import conversation_trie

TURNS = "conv_id long, turn int, role string, text string, depth string"


def all_prefixes(rows, ids):
    """Nodes of the trie by brute force."""
    convs = {c: [] for c in ids}
    for c, turn, role, text, _ in rows:
        if c is not None:
            convs.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in convs.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(convs):
        ends[convs[c]].append(c)
        for d in range(len(convs[c]) + 1):
            members[convs[c][:d]].append(c)
    children = defaultdict(list)
    for p in members:
        if p:
            children[p[:-1]].append(p)
    leaves, saved = {}, {}
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[q] for q in children[p]) or 1
        saved[p] = (len(members[p]) - 1) * (len(p[-1][1].split()) if p else 0) + sum(saved[q] for q in children[p])
    return {
        (m[0], len(p), members[p[:-1]][0] if p else None, len(m), len(children[p]), leaves[p], saved[p],
         hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest())
        for p, m in members.items()}


@pytest.mark.parametrize("band,slice_size", [(2, 3), (16, 1024)])
def test_equals_a_dictionary_of_prefixes(spark, band, slice_size):
    rng = random.Random(6)  # made-up turns: few different ones, so that openings are often shared
    rows = []
    for c in range(150):
        for turn in range(rng.randint(0, 7)):
            rows.append((c, turn, rng.choice(["user", "assistant"]), rng.choice(["yes", "no no", "", None]), "x"))
    rows += [(500 + c, turn, "user", "on and on", "x") for c in range(3) for turn in range(37 + c)]
    rows += [(600 + c, 0, "user", "the same for all", "x") for c in range(200)]
    rows += [(900, None, None, None, "x"), (900, None, None, None, "x"), (900, 3, "user", "after nulls", "x"), (None, 1, "user", "no id", "x")]
    ids = [*range(150), 1000]
    found = conversation_trie(spark.createDataFrame(rows, TURNS).repartition(4), spark.createDataFrame([(i,) for i in ids], "conv_id long"), band, slice_size)
    assert {tuple(r) for r in found.collect()} == all_prefixes(rows, ids)
    assert found.count() == len(all_prefixes(rows, ids))


def test_no_conversations_have_no_nodes(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).count() == 0

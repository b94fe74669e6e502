import random

import pytest

WORDS = [a + b for a in ("ka", "lo", "mi", "ra", "tu", "ven", "dor", "sel") for b in ("n", "ra", "to", "li", "", "mek", "su")]


@pytest.fixture
def prose():
    """Random made-up prose of a given number of words; the same seed gives the same text."""
    def make(words: int, seed: int) -> str:
        rng = random.Random(seed)
        return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", "."]) for _ in range(words))

    return make

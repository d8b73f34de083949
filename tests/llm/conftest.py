"""Documents that the tests of this package share, with odd rows among them."""

from __future__ import annotations

import random

import pytest

WORDS = "the of and river stone green walk lamp paper cloud seven market börse 日本 naïve don't it's -- <x>".split()


def prose(seed: int, words: int) -> str:
    picked = random.Random(seed)
    return " ".join(picked.choice(WORDS) + str(picked.randrange(40)) for _ in range(words))


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up texts: copies, near copies, nulls, blanks, a very long one, a repeated row and a null id."""
    long = prose(1, 400)
    rows = [(1, long), (2, long.upper()), (3, long + " end"), (4, None), (5, ""), (6, " \n\t "), (7, "one two"), (8, "ONE two"),
            (9, prose(2, 60_000)), (10, prose(3, 50) + "\n" + long[200:900]), (11, "a" * 500), (12, prose(4, 30)), (12, prose(4, 30)),
            (None, prose(5, 40)), (13, "é" * 150), (14, "x" * 99)]
    return spark.createDataFrame([(i, t, "en", f"s{n % 3}" if n % 5 else None, 7) for n, (i, t) in enumerate(rows)],
                                 "doc_id long, text string, lang string, source string, draw long")

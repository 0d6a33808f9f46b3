"""Vector codes against plain integer arithmetic."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from prognos.llm import vector_codes
from prognos.session import checkpoint_dir

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error int"


def test_limb_products_are_exact():
    rng = np.random.default_rng(1)
    for bound, width in ((3, 4), (1 << 20, 7), (1 << 28, 60)):
        a, b = (rng.integers(-bound, bound + 1, (n, width)) for n in (9, 5))
        want = [[sum(int(x) * int(y) for x, y in zip(r, c)) for c in b] for r in a]
        assert vector_codes.exact_products(a, b).tolist() == want


def test_nearest_takes_the_first_of_equally_near_entries():
    best, apart = vector_codes.nearest(np.array([[0, 0], [4, 1]]), np.array([[2, 0], [-2, 0], [2, 0], [4, 0]]))
    assert best.tolist() == [0, 3] and apart.tolist() == [4, 1]


def by_hand(rows, parts, entries, rounds):
    """Codes, errors and codebooks in Python's own integers."""
    cut = [[[math.floor(256 * x) for x in v[i:i + len(v) // parts]] for i in range(0, len(v), len(v) // parts)] for _, v, _ in rows]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def assign():
        apart = [[[sum((x - y) ** 2 for x, y in zip(c[p], e)) for e in books[p]] for p in range(parts)] for c in cut]
        return [[d.index(min(d)) for d in row] for row in apart], [sum(map(min, row)) for row in apart]

    for _ in range(rounds):
        codes, _ = assign()
        for p in range(parts):
            for e in range(len(books[p])):
                own = [c[p] for c, code in zip(cut, codes) if code[p] == e]
                if own:
                    books[p][e] = [sum(x) // len(own) for x in zip(*own)]
    return *assign(), hashlib.sha256(",".join(str(x) for p in books for e in p for x in e).encode()).hexdigest()


@pytest.mark.parametrize("hot_rows", [20, 100_000])
def test_codes_equal_counting_by_hand(spark, hot_rows):
    checkpoint_dir(spark)
    rng = random.Random(2)
    good = [(i, [float(np.float32(rng.gauss(0, 1))) for _ in range(8)], rng.choice([None, 1, 1, 2])) for i in range(90)]
    good += [(90, good[3][1], 1), (91, [0.0] * 8, 3), (92, [1e30, -1e30, *[0.5] * 6], None), (None, good[5][1], 2)]
    bad = [(200, None, 1), (201, [float("nan")] * 8, 1), (202, [float("inf"), *[0.0] * 7], 1), (203, [None, *[0.0] * 7], 1), (204, [], 1), (205, [1.0] * 4, 1)]
    table = spark.createDataFrame([(*r, "x", 1) for r in [*bad, *reversed(good)]], SCHEMA)
    sound = vector_codes.sound_vectors(table, parts=4)
    books = vector_codes.fit(sound, parts=4, entries=10)
    got = vector_codes.with_label_error(vector_codes.encode(sound, books).checkpoint(), hot_rows=hot_rows).collect()
    bound = math.isqrt((2**63 - 1) // 32) / 256       # larger components are limited
    codes, errors, digest = by_hand([(i, [max(-bound, min(bound, x)) for x in v], g) for i, v, g in good], 4, 10, 2)
    assert books.digest() == digest
    per_label = {g: sum(e for (_, _, h), e in zip(good, errors) if h == g) for g in (None, 1, 2, 3)}
    want = {(i, bytes(c), e, per_label[g]) for (i, _, g), c, e in zip(good, codes, errors)}
    assert {(r["id"], bytes(r["code"]), r["error"], r["label_error"]) for r in got} == want and len(got) == len(good)


def test_no_vectors(spark):
    checkpoint_dir(spark)
    sound = vector_codes.sound_vectors(spark.createDataFrame([(1, None, 1, "x", 1)], SCHEMA))
    books = vector_codes.fit(sound)
    assert vector_codes.with_label_error(vector_codes.encode(sound, books).checkpoint()).collect() == []

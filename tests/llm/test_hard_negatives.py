"""Hard negatives against a search through all rows. All vectors are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rinkflow.llm.hard_negatives import MultiIndex, exact_numbers, hard_negatives

ROWS = "id long, label int, vector array<long>"


def every_row(rows: list[tuple[int, int, list[int]]], anchors: list[int]) -> list[tuple]:
    out = []
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    for own, label, vector in (r for r in rows if r[0] in anchors):
        others = sorted((-dot(vector, v), i, l) for i, l, v in rows if i != own and len(v) == len(vector))
        for positive, i, _ in [r for r in others if r[2] == label][:5]:
            fits = [(s, j) for s, j, l in others if l != label and -50 * positive <= -100 * s <= -95 * positive]
            out += [(own, i, n + 1, j, -positive, -s) for n, (s, j) in enumerate(fits[:3])]
    return sorted(out)


@pytest.mark.parametrize("shard,block,size", [(16384, 8192, 9), (37, 3, 9), (16384, 8192, 3 * 10 ** 8)])
def test_windows_equal_a_full_search(spark, shard, block, size):
    rng = np.random.default_rng(5)
    data = rng.integers(-size, size, (300, 7)) + size // 3
    data[50:90] = data[4]  # one common vector, with all labels
    rows = [(i, i % 3, v.tolist()) for i, v in enumerate(data)] + [(900, 1, [5, 5]), (910, 1, [5, 5]), (911, 2, [4, 4])]
    table = spark.createDataFrame(rows + rows[:20], ROWS).withColumn("rank", F.lit(1))
    found = hard_negatives(table, F.col("id") % 10 == 0, shard=shard, block=block)
    expected = every_row(rows, [r[0] for r in rows if r[0] % 10 == 0])
    assert len(expected) > 100
    assert sorted(map(tuple, found.collect())) == expected


def test_odd_rows_take_no_part(spark):
    rows = [(0, 1, [10]), (1, 1, [10]), (2, 2, [8]), (None, 2, [9]), (3, None, [9]), (4, 2, None), (5, 2, [None]), (6, 2, [])]
    assert [tuple(r) for r in hard_negatives(spark.createDataFrame(rows, ROWS), F.col("id") == 0).collect()] == [(0, 1, 1, 2, 100, 80)]
    assert hard_negatives(spark.createDataFrame([], ROWS), F.lit(True)).count() == 0


def test_cells_come_in_order_of_bounds_that_hold():
    rng = np.random.default_rng(6)
    vectors, query = rng.integers(-50, 50, (500, 8)), rng.integers(-50, 50, (1, 8))
    index = MultiIndex(vectors, 6)
    first, second = index.bounds(query)
    bounds, seen = [], []
    for bound, rows in index.visit(first[0], second[0], batch=1):
        assert (vectors[rows] @ query[0] <= bound).all()
        bounds.append(bound)
        seen += rows.tolist()
    assert bounds == sorted(bounds, reverse=True) and sorted(seen) == list(range(500))


def test_products_beyond_64_bits_are_refused():
    big = np.full((1, 2), 2 ** 32)
    with pytest.raises(OverflowError):
        exact_numbers(big, big)

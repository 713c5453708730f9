import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlane.llm import hard_negatives as module
from ledgerlane.llm.hard_negatives import hard_negatives, hilbert_keys

SCHEMA = "vec_id long, embedding array<float>, label int, id string, place string"


def plain_negatives(rows, every):
    """The same search over a list of rows, pair by pair."""
    rows = {i: ([math.floor(256 * float(np.float32(x))) for x in v], l) for i, v, l in rows if i is not None and v is not None and l is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for a, (va, la) in rows.items():
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(va, v)), i, l) for i, (v, l) in rows.items() if i != a)
        for p, positive, _ in [row for row in scores if row[2] == la][:5]:
            hard = [(n, i) for n, i, l in scores if l != la and 80 * -p <= 100 * -n <= 100 * -p][:5]
            found |= {(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(hard, 1)}
    return found


def made_up(kind, count=900):
    draw = random.Random(kind)
    rows = []
    for i in range(count):
        if kind == "clusters":
            vector = [10 * (i % 5 == axis) + draw.gauss(0, 0.1) for axis in range(6)]
        elif kind == "one hot vector":
            vector = [0.25] * 8 if i % 3 else [draw.gauss(0, 0.3) for _ in range(8)]
        else:
            vector = [draw.gauss(0, 0.125) for _ in range(64)]
        rows.append((i, vector, draw.randrange(3)))
    return rows


@pytest.mark.parametrize("kind", ["clusters", "one hot vector", "spread"])
def test_search_equals_a_plain_one(spark, kind, monkeypatch):
    monkeypatch.setattr(module, "GROUPS_TOGETHER", 1)
    rows = made_up(kind) + [(2000, None, 1), (2001, [0.1, None], 1), (2002, [float("nan")] * 6, 1), (2003, [float("-inf")] * 6, 1), (2004, [0.5] * 6, None), (None, [0.5] * 6, 1), (2010, [], 1), (2020, [0.5, -0.5], 2)]
    vectors = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA).repartition(5)
    got = hard_negatives(vectors, F.col("vec_id") % 10 == 0, block_rows=64).collect()
    assert len(got) == len(set(got)) and {tuple(row) for row in got} == plain_negatives(rows, 10)


def test_blocks_out_of_reach_are_left_out(spark, monkeypatch):
    rows = spark.createDataFrame([(*row, "x", "y") for row in made_up("clusters")], SCHEMA)
    blocks = module.vector_blocks(rows, F.col("vec_id") % 10 == 0, "vec_id", "embedding", "label", 256, 64)
    anchors = blocks.mapInArrow(module._anchor_finder(5), module._ANCHOR)
    group = next(module._group_builder(1, 90)(iter(anchors.toArrow().to_batches()))).to_pylist()[0]
    compared = []
    monkeypatch.setattr(module, "_scores", lambda a, b, plain=module._scores: compared.append(len(a) * len(b)) or plain(a, b))
    best = module._Best(group, 5)
    for block in blocks.toArrow().to_pylist():
        best.compare(block, True)
    assert len(best.ids) == 90 and 0 < sum(compared) < 0.4 * 90 * 900


def test_repeated_and_missing_rows(spark):
    rows = [(0, [1.0, 0.0], 1, "", ""), (0, [1.0, 0.0], 1, "", ""), (1, [0.9, 0.0], 1, "", ""), (2, [0.8, 0.0], 2, "", ""), (3, [0.8, 0.0], 2, "", "")]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(row) for row in hard_negatives(vectors, F.col("vec_id") == 0).orderBy("rank").collect()]
    assert got == [(0, 1, 1, 2, 256 * 230, 256 * 204), (0, 1, 2, 3, 256 * 230, 256 * 204)]
    assert hard_negatives(vectors.where("false"), F.lit(True)).count() == 0
    assert hard_negatives(vectors, F.lit(False)).count() == 0


def test_the_curve_moves_one_step_at_a_time():
    for axes, bits in [(2, 4), (3, 3)]:
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), -1).reshape(-1, axes)
        order = sorted(range(len(cells)), key=lambda i: hilbert_keys(cells[i : i + 1], bits).tobytes())
        assert (np.abs(np.diff(cells[order], axis=0)).sum(1) == 1).all()

import random

import pytest

from cuvee.operators.near_copies import near_copies

COLUMNS = ("a", "b", "c")


def difference(x, y):
    return max(0 if u == v else abs(u - v) / max(abs(u), abs(v)) for u, v in zip(x, y))


@pytest.mark.parametrize("limit", [0.0, 0.05, 0.4])
def test_no_near_pair_is_lost(spark, limit):
    draw = random.Random(7)
    train = [(i, *(draw.choice([0.0, 1, -1]) * draw.uniform(0.9, 3) for _ in COLUMNS)) for i in range(300)]
    held = [(i, *(v * (1 + draw.uniform(-limit, limit)) for v in draw.choice(train)[1:])) for i in range(300)]
    held += [train[0], train[0], (500, train[1][1], None, 1.0), (501, float("nan"), 0.0, float("inf"))]
    frames = [spark.createDataFrame(rows, "sample_id long, a double, b double, c double") for rows in (held, train)]
    found = near_copies(*frames, limit=limit, measurements=COLUMNS, grid=("a", "b")).collect()
    want = {}
    for h in held[:-2]:
        for t in train:
            if (d := difference(h[1:], t[1:])) <= limit:
                want[h[0], t[0]] = min(d, want.get((h[0], t[0]), 1))
    assert len(want) >= 290
    assert {(r["held_out_id"], r["train_sample_id"]): r["difference"] for r in found} == pytest.approx(want)

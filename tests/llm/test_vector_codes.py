"""Vector codes against the same rounds worked out point by point."""

import numpy as np
import pytest

from cuvee.llm import jobs, vector_codes


def brute_force(rows, parts, entries, rounds, scale=256):
    """{key: (code, error)} and the codebooks, comparing every part with every entry."""
    kept = sorted((k, v) for k, v in rows if v and all(x is not None and np.isfinite(x) for x in v))
    whole = np.array([np.floor(np.float64(v) * scale) for _, v in kept]).astype(int).reshape(len(kept), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()

    def nearest(p):
        apart = ((whole[:, p, None] - books[p][None]) ** 2).sum(-1)
        return apart.argmin(1), apart.min(1)

    for _ in range(rounds):
        for p in range(parts):
            entry, _ = nearest(p)
            for e in set(entry):
                books[p][e] = whole[entry == e, p].sum(0) // (entry == e).sum()
    found = [nearest(p) for p in range(parts)]
    return {k: ([int(e[i]) for e, _ in found], int(sum(d[i] for _, d in found))) for i, (k, _) in enumerate(kept)}, books


@pytest.mark.parametrize("size", [4, 12, 80])
def test_codes_equal_brute_force(spark, size):
    draw = np.random.default_rng(size)
    centres = draw.standard_normal((9, size))
    rows = [(i, [float(x) for x in centres[i % 9] + draw.standard_normal(size) * (i % 3)]) for i in range(700)]
    rows += [(i + 700, rows[5][1]) for i in range(300)]  # many equal vectors
    odd = [(2000, None), (2001, []), (2002, [None] * size), (2003, [float("nan")] * size), (2004, [float("inf")] * size)]
    df = spark.createDataFrame([(i, v, "r") for i, v in rows + odd], "id long, v array<double>, row string").repartition(5)
    coded, books = vector_codes.compress(df, "id", "v", parts=4, entries=16)
    want, want_books = brute_force(rows, 4, 16, 2)
    assert (books == want_books).all()
    assert {r["row"]["id"]: (r["code"], r["error"]) for r in coded.collect()} == want


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    few = spark.createDataFrame([(3, [0.5, -0.5]), (1, [0.25, 1.0]), (1, [0.25, 1.0]), (None, [0.0, 0.0]), (9, [1.0])], schema)
    coded, books = vector_codes.compress(few, parts=2)
    assert books.shape == (2, 4, 1)
    assert sorted((r["row"]["vec_id"] or 0, r["code"], r["error"]) for r in coded.collect()) == [
        (0, [3, 3], 0), (1, [0, 0], 0), (1, [0, 0], 0), (3, [2, 2], 0)
    ]
    coded, books = vector_codes.compress(few.limit(0))
    assert coded.count() == 0 and books.size == 0


def test_neighbours_on_the_curve_are_neighbours_in_space():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3) * 32
    path = points[np.argsort(vector_codes.hilbert_keys(points))]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 32).all()


def test_label_errors_add_up(spark, small_dir):
    rows = jobs.compress_vectors(spark, small_dir).collect()
    vectors = spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()
    want, books = brute_force([(r["vec_id"], r["embedding"]) for r in vectors], 16, 64, 2)
    label = {r["vec_id"]: r["label"] for r in vectors}
    assert {r["vec_id"]: (r["code"], r["error"]) for r in rows} == {k: (bytes(c).hex(), e) for k, (c, e) in want.items()}
    for r in rows:
        assert r["label_error"] == sum(e for k, (_, e) in want.items() if label[k] == label[r["vec_id"]])
    assert {r["codebooks_sha256"] for r in rows} == {vector_codes.codebooks_digest(books)}

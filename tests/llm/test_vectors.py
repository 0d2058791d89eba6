"""Vector clusters, codes and nearest neighbours against plain comparisons of all vectors."""

import hashlib

import numpy as np
import pytest

from tidings.llm.centroids import SortedCentroids, cluster_vectors
from tidings.llm.hash_forest import Forest, nearest_vectors
from tidings.llm.vector_codes import compress_vectors

NAN, INF = float("nan"), float("inf")
#: A column named like one that the operators compute themselves.
SCHEMA = "vec_id bigint, embedding array<float>, label int, cluster string, CELLS int, score int"


def table(spark, rows):
    return spark.createDataFrame([(i, v, label, "x", 0, 1) for i, v, label in rows], SCHEMA)


def made_up_rows(count, size, seed=0):
    """Grouped vectors with ties, repeated vectors, a repeated row and every kind of unusable vector."""
    rng = np.random.default_rng(seed)
    points = rng.integers(-2, 3, (count, size)) / 4 + rng.integers(0, 4, (count, 1))
    rows = [(i, points[i].tolist(), i % 3 if i % 5 else None) for i in range(count)]
    rows += [(count + i, rows[0][1], 7) for i in range(count // 3)] + [rows[1]]
    odd = [(900, None, 1), (901, [], 1), (902, [1.0] * (size + 1), 1), (903, [NAN] + [1.0] * (size - 1), 1),
           (904, [INF] + [1.0] * (size - 1), None), (905, [None] + [1.0] * (size - 1), 1)]
    return rows, odd


def nearest(cells, centroids):
    far = ((cells[:, None] - centroids[None]) ** 2).sum(axis=2)
    return far.argmin(axis=1), far.min(axis=1)


def moved(cells, number, centroids):
    return np.array([cells[number == c].sum(axis=0) // (number == c).sum() if (number == c).any() else old
                     for c, old in enumerate(centroids)])


def test_the_search_gives_the_nearest_centroid_and_the_smaller_of_equals():
    rng = np.random.default_rng(3)
    for spread in (2, 50, 4000):
        cells, centroids = rng.integers(-spread, spread, (700, 6)), rng.integers(-spread, spread, (30, 6))
        centroids[20] = centroids[3]
        number, distance = SortedCentroids(centroids).nearest(cells)
        want, far = nearest(cells, centroids)
        assert number.tolist() == want.tolist() and distance.tolist() == far.tolist()


def test_clusters_equal_a_full_comparison(spark):
    rows, odd = made_up_rows(60, 4)
    got, centroids = cluster_vectors(table(spark, rows + odd), k=7, rounds=3, size=4, scale=8)
    cells = {i: np.floor(np.array(v) * 8).astype(int) for i, v, _ in rows}
    ids = [i for i, _, _ in rows]
    matrix = np.array([cells[i] for i in ids])
    draw = sorted(ids, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:7]
    want = np.array([cells[i] for i in draw])
    for _ in range(3):
        want = moved(matrix, nearest(matrix, want)[0], want)
    number, distance = nearest(matrix, want)
    assert centroids.tolist() == want.tolist()
    assert sorted(map(tuple, got.collect())) == sorted(zip(ids, number.tolist(), distance.tolist()))


def test_codes_equal_lloyds_method_on_all_parts(spark):
    rows, odd = made_up_rows(80, 6, seed=5)
    got, codebooks = compress_vectors(table(spark, rows + odd), positions=3, entries=5, rounds=5, size=6, scale=16)
    rows.sort(key=lambda row: (row[0], row[1]))
    matrix = np.array([np.floor(np.array(v) * 16).astype(int) for _, v, _ in rows])
    codes, error = [""] * len(rows), np.zeros(len(rows), int)
    for p in range(3):
        parts = matrix[:, 2 * p : 2 * p + 2]
        entries = parts[:5]
        for _ in range(5):
            entries = moved(parts, nearest(parts, entries)[0], entries)
        number, far = nearest(parts, entries)
        assert codebooks[p].tolist() == entries.tolist()
        codes, error = [c + f"{n:02x}" for c, n in zip(codes, number)], error + far
    assert sorted((r.vec_id, r.code, r.error) for r in got.collect()) == sorted(zip([r[0] for r in rows], codes, error.tolist()))


def test_neighbours_of_a_small_table_are_exact(spark):
    rows, odd = made_up_rows(60, 4, seed=8)
    rows = [r for r in rows if any(r[1])]
    zero = [(950, [0.0] * 4, 1), (None, [1.0] * 4, 1), (5, [9.0] * 4, 1)]
    vectors = table(spark, rows + odd + zero)
    got = nearest_vectors(vectors, vectors.where("vec_id % 10 = 0"), k=5)
    kept = {}
    for i, v, _ in rows:
        kept[i] = min(v, kept.get(i, v))
    ids = sorted(kept)
    matrix = np.array([kept[i] for i in ids])
    lengths = np.sqrt((matrix**2).sum(axis=1))
    found = {}
    for row in got.orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.rank, row.vec_id, row.score))
    for q, i in enumerate(ids):
        if i % 10:
            continue
        scores = (matrix * matrix[q]).sum(axis=1) / (lengths * lengths[q])
        best = sorted((-s, j) for s, j in zip(scores, ids) if j != i)[:5]
        assert [rank for rank, _, _ in found[i]] == [1, 2, 3, 4, 5]
        assert [s for _, _, s in found.pop(i)] == pytest.approx([-s for s, _ in best], abs=1e-12)
    assert not found


def test_ties_go_to_the_smaller_id(spark):
    vectors = table(spark, [(i, [1.0, 2.0], None) for i in range(40)] + [(50, [-1.0, 2.0], 1)])
    got = nearest_vectors(vectors, vectors.where("vec_id IN (0, 3, 50)"), k=3).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in got] == [(0, 1), (0, 2), (0, 3), (3, 0), (3, 1), (3, 2), (50, 0), (50, 1), (50, 2)]


def test_the_forest_finds_nine_of_ten_neighbours_among_vectors_without_structure():
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((6000, 64)).astype(np.float32)
    forest, hits = Forest(vectors), 0
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for q, (rows, scores) in enumerate(forest.nearest(vectors[:100], 6)):
        found = rows[np.argsort(-scores)[:6]]
        hits += len(set(found.tolist()) & set(np.argsort(-(units @ units[q]))[:6].tolist()))
    assert hits >= 0.9 * 600


def test_near_copies_are_found_without_comparing_every_vector():
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((800, 32))
    vectors = (centres.repeat(10, axis=0) + 0.1 * rng.standard_normal((8000, 32))).astype(np.float32)
    forest, compared = Forest(vectors), []
    ascend = forest._ascend

    def counted(*args):
        rows, near = ascend(*args)
        compared.append(len(rows))
        return rows, near

    forest._ascend = counted
    for q, (rows, _) in enumerate(forest.nearest(vectors[:200], 5)):
        assert len(set(rows.tolist()) & set(range(q // 10 * 10, q // 10 * 10 + 10))) >= 4
    assert np.mean(compared) < 800


def test_tables_without_usable_vectors(spark):
    for rows in ([], [(1, None, 1), (2, [NAN, 1.0], 1)]):
        vectors = table(spark, rows)
        clusters, centroids = cluster_vectors(vectors, size=2)
        codes, codebooks = compress_vectors(vectors, size=2, positions=2)
        assert clusters.count() == codes.count() == nearest_vectors(vectors, vectors).count() == 0
        assert centroids.size == codebooks.size == 0

"""Source mixes, clusters and whitening against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from circdesk.llm.clustering import bit_planes, cluster_vectors, components, products
from circdesk.llm.mixing import mix_sources
from circdesk.llm.whitening import whiten

DOCS = "doc_id long, text string, source string, size string, _path string"
SCHEDULES = "source string, schedule array<struct<at: double, weight: double>>"
VECTORS = "vec_id long, embedding array<float>, cluster string, x string"


def _mix(spark, docs, schedules, **kw):
    rows = [(n, text, source, "clash", "clash") for n, text, source in docs]
    return mix_sources(spark.createDataFrame(rows, DOCS).repartition(3), spark.createDataFrame(schedules, SCHEDULES), **kw)


def _targets(sizes, areas, total, passes):
    """Deal out by area, again and again, what capped sources can't give."""
    capped = {}
    while True:
        free = {s: areas[s] for s in sizes if s not in capped and areas[s]}
        left = total - sum(capped.values())
        dealt = {s: left * a / sum(free.values()) for s, a in free.items()}
        over = {s: passes * sizes[s] for s, words in dealt.items() if words > passes * sizes[s]}
        if not over:
            return capped | dealt
        capped |= over


def test_mix_reaches_targets_and_follows_schedules(spark):
    chance = random.Random(3)
    size = {"a": 60, "b": 400, "c": 300, None: 500}
    docs = [(n, " ".join(["w"] * chance.randint(0, 9)), s) for s in size for n in range(size[s])]
    schedules = [("a", [(0.0, 8.0), (1.0, 2.0)]), ("b", [(0.0, 0.0), (0.5, 0.0), (1.0, 4.0)]), (None, [(0.0, 2.0), (1.0, 2.0)])]
    rows = _mix(spark, docs, schedules, share=0.8).collect()
    assert len(rows) == len(docs)
    words = defaultdict(int)
    for _, text, source in docs:
        words[source] += len(text.split())
    want = _targets(words, {"a": 5.0, "b": 1.0, "c": 0.0, None: 2.0}, 0.8 * sum(words.values()), 2) | {"c": 0}
    taken, early = defaultdict(int), defaultdict(int)
    for row in rows:
        assert row.size == len(row.text.split()) and row.taken == sum(c.words for c in row.copies) <= 2 * row.size
        assert row.source_size == words[row.source] and row.target == pytest.approx(want[row.source])
        taken[row.source] += row.taken
        early[row.source] += sum(c.words for c in row.copies if c.position < 0.5)
    for source, target in want.items():
        assert abs(taken[source] - target) <= 0.5
    assert early["b"] == 0
    assert early["a"] == pytest.approx(taken["a"] * 3.25 / 5, abs=10)  # the area of its schedule up to there
    assert early[None] == pytest.approx(taken[None] / 2, abs=10)
    first = [row.copies[0].position for row in rows if row.copies]
    assert first == sorted(first) and all(row.copies for row in rows[: len(first)])
    again = _mix(spark, docs[::-1], schedules, share=0.8).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_mix_of_odd_rows(spark):
    flat = [(s, [(0.0, 1.0), (1.0, 1.0)]) for s in ("a", "b")]
    docs = [(None, "two words", "a"), (1, None, "a"), (1, "\xa0 \x0b x", "b"), (1, "\xa0 \x0b x", "b"), (2, "", "none"), (3, "w " * 50_000, "b")]
    rows = _mix(spark, docs, flat, share=1.0, passes=3).collect()
    assert sorted((row.size, row.source) for row in rows) == [(0, "a"), (0, "none"), (2, "a"), (2, "b"), (2, "b"), (50_000, "b")]
    assert {row.target for row in rows} == {6.0, 50_000.0, 0.0}
    assert [c.words for row in rows if row.doc_id is None for c in row.copies] == [2, 2, 2]
    assert _mix(spark, [], flat).count() == 0
    assert {row.taken for row in _mix(spark, docs, []).collect()} == {0}
    assert {row.taken for row in _mix(spark, docs, [("a", [(0.0, 1.0)])]).collect()} == {0}


def test_bit_planes_multiply_exactly():
    values = np.random.default_rng(5).integers(-512, 512, (40, 64))
    planes = bit_planes(values, 10)
    assert (components(planes) == values).all()
    assert (products(planes[:, None], planes[None]) == values @ values.T).all()


def _vectors(spark, vectors, ids=None):
    rows = [(n, v, "clash", "clash") for n, v in zip(ids or range(len(vectors)), vectors)]
    return spark.createDataFrame(rows, VECTORS).repartition(3)


def _unusable(length=64):
    return [None, [], [0.5] * (length - 1) + [None], [0.5] * (length - 1) + [float("nan")], [float("-inf")] * length]


def test_clusters_match_plain_rounds(spark):
    chance = np.random.default_rng(7)
    vectors = (chance.normal(size=(300, 64)) + chance.integers(0, 4, 300)[:, None]).astype(np.float32)
    vectors[200:] = vectors[0]  # copies, and ties between the centroids that start from them
    rows = cluster_vectors(_vectors(spark, [*vectors.tolist(), *_unusable(), [1.0] * 65]), clusters=6, rounds=3).collect()

    x = np.floor(64 * vectors.astype(float)).astype(int)
    starts = sorted(range(300), key=lambda n: hashlib.sha256(f"1:{n}".encode()).hexdigest())[:6]
    centroids = x[starts]
    for turn in range(4):
        distances = ((x[:, None] - centroids[None]) ** 2).sum(2)
        nearest = distances.argmin(1)
        for k in set(nearest) if turn < 3 else ():
            centroids[k] = x[nearest == k].sum(0) // (nearest == k).sum()
    least = distances.min(1)
    want = [
        (n, k, least[n], least[nearest == k].sum(), least.sum(), centroids[k].tolist()) for n, k in enumerate(nearest)
    ]
    assert sorted(map(tuple, rows)) == want


def test_clusters_of_few_and_no_vectors(spark):
    few = cluster_vectors(_vectors(spark, [[1.0] * 64, [1.0] * 64, [-2.0] * 64], ids=[4, 4, None]), clusters=5).collect()
    assert sorted((str(r.vec_id), r.distance) for r in few) == [("4", 0), ("4", 0), ("None", 0)]
    assert cluster_vectors(_vectors(spark, _unusable())).count() == 0


@pytest.mark.parametrize("count_copies", [True, False])
def test_whitened_vectors_vary_by_one(spark, count_copies):
    chance = np.random.default_rng(9)
    vectors = (chance.normal(size=(400, 8)) @ chance.normal(size=(8, 8))).astype(np.float32)
    vectors[250:] = vectors[0]  # more than a thousandth of all rows
    rows = whiten(_vectors(spark, [*vectors.tolist(), *_unusable(8), [1.0] * 9]), components=5, shift=1_000_000, count_copies=count_copies).collect()
    assert len(rows) == 400 * 5 and max(r.identity_error for r in rows) < 1e-9
    x = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    fitted = x if count_copies else np.unique(x, axis=0)
    n, total = len(fitted), fitted.sum(0)
    values = np.linalg.eigvalsh(np.cov(fitted.T, bias=True))[::-1]
    whitened = np.zeros((400, 5))
    for r in rows:
        whitened[r.vec_id, r.component - 1] = r.whitened
        assert (r.n, r.deviation) == (n, ((n * x[r.vec_id] - total) ** 2).sum())
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum())
    of_fitted = whitened if count_copies else np.unique(whitened.round(9), axis=0)
    assert np.allclose(np.cov(of_fitted.T, bias=True), np.eye(5), atol=1e-6)


def test_whitening_leaves_out_what_does_not_vary(spark):
    flat = [[float(n % 3), 1.0, 2.0 * (n % 3)] for n in range(30)]
    assert {r.component for r in whiten(_vectors(spark, flat)).collect()} == {1}
    assert whiten(_vectors(spark, [[1.0, 2.0]] * 5)).count() == 0
    assert whiten(_vectors(spark, _unusable())).count() == 0

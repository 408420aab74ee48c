from __future__ import annotations

import numpy as np

from adfunnel.llm import embedding_dedup as dedup

SCHEMA = "vec_id bigint, embedding array<float>, node string, norm string"


def test_lattice_points_are_the_nearest():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(400, 8)) * 2
    found = dedup.nearest_lattice_points(points)
    whole = np.allclose(found.sum(axis=1) % 2, 0)
    assert whole and ((found * 2) % 2 == (found[:, :1] * 2) % 2).all()
    steps = dedup.shortest_lattice_vectors()
    assert len(steps) == 240 and np.allclose((steps**2).sum(axis=1), 2)
    # no neighbour is closer, which holds for the nearest point alone
    own = ((points - found) ** 2).sum(axis=1)
    assert (((points[:, None] - found[:, None] - steps) ** 2).sum(axis=2) >= own[:, None] - 1e-9).all()


def sample(count: int = 900) -> list[tuple]:
    rng = np.random.default_rng(4)
    base = rng.normal(size=(count, 48))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    for i in range(0, count, 3):  # pairs on both sides of the threshold
        other = rng.normal(size=48) / np.sqrt(48)
        base[i + 1] = base[i] + other * rng.uniform(0.05, 0.5)
    base[600:660] = base[600] + rng.normal(size=(60, 48)) * 0.01
    base[700:730] = base[700]
    vectors = base.astype(np.float32).tolist()
    odd = [None, [0.0] * 48, [float("nan")] + [1.0] * 47, [None] + [1.0] * 47, [float("inf")] * 48, [], [1.0, 0.0], [1.0, 0.01]]
    ids = rng.permutation(len(vectors) + len(odd)).tolist()
    return [(i, v, "n", None) for i, v in zip(ids, vectors + odd, strict=True)]


def plain(rows: list[tuple], cosine: float) -> dict[int, tuple]:
    good = {}
    for i, v, *_ in rows:
        if v and None not in v and np.isfinite(v).all() and np.any(v):
            good[i] = np.array(v, float) / np.linalg.norm(np.array(v, float))
    near = {i: {j for j, v in good.items() if j != i and len(u) == len(v) and u @ v >= cosine} for i, u in good.items()}
    group = {i: i for i, *_ in rows}
    for _ in range(20):
        group |= {i: min([group[i], *(group[j] for j in others)]) for i, others in near.items()}
    return {i: (len(near.get(i, ())), group[i], group[i] == i) for i, *_ in rows}


def test_links_and_groups_equal_a_comparison_of_all_pairs(spark):
    rows = sample()
    expected = plain(rows, 0.95)
    found = {r["vec_id"]: tuple(r)[1:] for r in dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    links, all_links = sum(f[0] for f in found.values()), sum(e[0] for e in expected.values())
    assert 0.99 * all_links <= links <= all_links
    assert np.mean([found[i] == expected[i] for i in expected]) > 0.98


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    rows = [(5, [1.0, 2.0], None, None), (5, [1.0, 2.0], None, None), (None, [1.0, 2.0], None, None), (None, None, None, None)]
    found = sorted(map(tuple, dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()), key=repr)
    assert found == sorted([(5, 2, 5, True)] * 2 + [(None, 2, 5, False), (None, 0, None, False)], key=repr)
    assert dedup.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0

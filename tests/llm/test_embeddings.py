"""Linked embeddings against all cosines."""

import numpy as np

from gridlake.llm.embeddings import codes, least_code_cosine, link_vectors


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((600, 16))
    x[100:160] = x[0] + 0.15 * rng.standard_normal((60, 16))
    x[200:220] = x[1]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16), (603, [None] * 16), (604, [1.0]), (605, [])]
    got = {r["vec_id"]: r for r in link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = u @ u.T >= 0.9
    low = np.arange(600)
    for _ in range(600):
        new = np.where(linked, low[None], 600).min(1)
        if (new == low).all():
            break
        low = new
    links = linked.sum(1) - 1
    assert sum(got[i]["n_links"] for i in range(600)) >= 0.95 * links.sum()
    assert all(got[i]["n_links"] <= links[i] for i in range(600))
    assert np.mean([got[i]["component_id"] == low[i] for i in range(600)]) > 0.99
    assert all((got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True) for i, _ in odd)


def test_empty_table(spark):
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_codes_hide_no_link():
    """Partners at exactly the least cosine keep a product of codes above the bound, in few and many dimensions."""
    rng = np.random.default_rng(3)
    for d in (2, 16, 64, 768):
        a = rng.standard_normal((2000, d)) * rng.exponential(size=d)
        a /= np.linalg.norm(a, axis=1, keepdims=True)
        side = rng.standard_normal((2000, d))
        side -= (side * a).sum(1, keepdims=True) * a
        b = 0.9 * a + (1 - 0.81) ** 0.5 * side / np.linalg.norm(side, axis=1, keepdims=True)
        products = (codes(a).astype(float) * codes(b)).sum(1) / 127 ** 2
        assert products.min() >= least_code_cosine(0.9, d) > 0

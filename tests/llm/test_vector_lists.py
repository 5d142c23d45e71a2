"""The search for near-duplicate vectors over many inverted lists, against comparing every pair."""

import numpy as np

from shelfmatch.llm import vector_dedup


def test_recall_over_many_lists(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "ROWS_PER_LIST", 100)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(2500, 64))
    copies = centres[rng.integers(0, 2500, 3000)]
    # Steps of many sizes, so that cosines fall on both sides of the threshold.
    near = copies + rng.normal(size=copies.shape) * rng.uniform(0.02, 0.3, (3000, 1))
    rows = np.concatenate([centres, near])
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    linked = unit @ unit.T >= 0.98
    np.fill_diagonal(linked, False)
    table = [(i, v, "one") for i, v in enumerate(rows.tolist())]
    got = vector_dedup.near_duplicate_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>, label string")).toPandas()
    found, want = got.set_index("vec_id")["n_links"].sort_index().to_numpy(), linked.sum(1)
    assert want.sum() > 2000
    assert (found <= want).all() and found.sum() >= 0.9 * want.sum()

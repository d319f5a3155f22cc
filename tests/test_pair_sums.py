import tracemalloc

import numpy as np
import pandas as pd
import pytest

from walltrace.operators import shift


@pytest.mark.parametrize("kind", ["kernel", "hinge"])
def test_a_pair_of_blocks_needs_little_memory(kind):
    rng = np.random.default_rng(3)
    block = pd.DataFrame({"xs": [rng.normal(size=4096 * 3)], "ys": [rng.integers(0, 3, 4096)], "twice": [False]})
    tracemalloc.start()
    shift._pair_sum(kind, 1.0)(block, block)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 32e6  # all distances at once take 134 MB


def test_hinge_over_all_pairs_of_one_side(spark):
    rng = np.random.default_rng(4)
    x, y = rng.normal(scale=20, size=(60, 3)), rng.integers(0, 3, 60)
    rows = spark.createDataFrame([("S", i, v.tolist(), int(c)) for i, (v, c) in enumerate(zip(x, y))],
                                 "side string, vec_id long, features array<double>, label int")
    distance = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    expected = (np.maximum(0, shift.SEPARATION_MARGIN - distance) ** 2)[y[:, None] != y[None]].sum()
    assert np.isclose(shift.pair_total(rows, "S", "S", "hinge", block_rows=7), expected)

"""The search of a whole catalog without an index."""

import numpy as np

from vectag.operators import kernels, search


def test_copies_that_a_query_may_need_are_kept():
    vectors, ids = np.array([[1.0], [1], [1], [1], [1], [1], [-0.0], [0]]), np.array([1, 1, 1, 2, 3, 4, 5, 5])
    assert kernels.first_copies(vectors, ids, 1).tolist() == [0, 3, 6]
    assert kernels.first_copies(vectors, ids, 2).tolist() == [0, 1, 3, 4, 6, 7]

"""Ranking of the products suggested to a customer."""

import numpy as np

from velomart.operators.suggestions import _highest, _places


def test_highest_scores_come_first_and_ties_in_order():
    assert _highest(np.array([3, 0, 7, 3, 3, 9]), 4).tolist() == [5, 2, 0, 3]
    assert _highest(np.array([0, 2, 0, 0]), 3).tolist() == [1]
    assert _highest(np.array([1, 4]), 5).tolist() == [1, 0]


def test_missing_numbers_have_no_place():
    assert _places(np.array([2, 4, 6]), np.array([6, 1, 2, 9])).tolist() == [2, 0]
    assert _places(np.array([], dtype=np.int64), np.array([3])).tolist() == []

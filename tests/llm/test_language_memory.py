"""Memory that labelling words takes."""

import tracemalloc

import numpy as np

from velomart.llm.language_id import _posteriors


def test_labelling_holds_few_copies_of_the_word_scores():
    scores = np.random.default_rng(3).normal(size=(200_000, 4))
    size = scores.nbytes
    tracemalloc.start()
    _posteriors(scores, np.full(2_000, 100), np.zeros((4, 4)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3 * size

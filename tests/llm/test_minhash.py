"""Texts here are made up for the tests."""

import numpy as np
import pytest
from thermoflux.llm import minhash


def test_share_of_equal_bins_estimates_similarity():
    draw = np.random.default_rng(3)
    for size in (12, 100, 5000):
        own = draw.integers(0, 2**63, size).astype(np.uint64)
        other = own.copy()
        other[: size // 6] = draw.integers(0, 2**63, size // 6)
        pairs = [minhash.signatures(np.zeros(size, np.int64), x * np.uint64(k), 1)[0] for k in range(1, 80, 2) for x in (own, other)]
        equal = np.mean([a == b for a, b in zip(pairs[::2], pairs[1::2], strict=True)])
        same = size - size // 6
        assert abs(equal - same / (2 * size - same)) < 0.04
        assert not (np.array(pairs) == minhash.EMPTY).any()


def test_bitmaps_fold_to_those_of_fewer_bits():
    draw = np.random.default_rng(5)
    own = draw.integers(0, 2**63, 3000).astype(np.uint64)
    marks = minhash.parity_marks(own).view(np.uint64)
    assert (minhash._folded([marks], 4)[0] == np.bitwise_xor.reduce(marks.reshape(-1, 4), axis=0)).all()
    assert len(minhash.parity_marks(own[:1])) == 4 and len(marks) == 64

"""Tests for range copying, factorization and hashing on flat arrays against naive references."""

from itertools import product

import numpy as np
import pytest

from jobtide.llm import flat_arrays
from jobtide.llm.flat_arrays import (
    RangeCopier,
    sizes_to_offsets,
    hash_byte_ranges,
    factorize,
)


@pytest.mark.parametrize("dtype", [np.uint8, np.uint32])
def test_copies_empty_short_and_long_ranges(dtype):
    rng = np.random.default_rng(1)
    sizes = rng.integers(0, 50, 300)
    indices = rng.integers(0, 300, 20_000)
    offsets = sizes_to_offsets(sizes)
    values = rng.integers(0, 256, offsets[-1]).astype(dtype)
    expected = np.concatenate([values[offsets[i] : offsets[i + 1]] for i in indices])
    copier = RangeCopier(values, 16)
    assert np.array_equal(copier.take(offsets[indices], sizes[indices])[0], expected)
    assert np.array_equal(copier.lookup(offsets)(indices)[0], expected)


@pytest.mark.parametrize("distinct", [1, 700, 50_000])
def test_factorize_assigns_one_code_per_value_at_any_load_factor(distinct, monkeypatch):
    monkeypatch.setattr(flat_arrays, "_SLOT_BITS", 10)
    values = (
        np.random.default_rng(2).integers(0, distinct, 100_000).astype(np.uint64) ** 3
    )
    unique_indices, codes = factorize(values)
    assert np.array_equal(values[unique_indices][codes], values)
    assert len(unique_indices) == len(set(values.tolist()))


def test_hash_depends_on_exactly_the_bytes_in_range():
    patterns = product(range(20), (b"", b"\0", b"b"), range(20))
    byte_strings = [
        b"a" * prefix_len + infix + b"a" * suffix_len + b" "
        for prefix_len, infix, suffix_len in patterns
    ] * 2
    buffer = np.frombuffer(b"".join(byte_strings), np.uint8)
    hashes = hash_byte_ranges(
        buffer, sizes_to_offsets(np.array([len(value) for value in byte_strings]))
    ).tolist()
    assert (
        len(set(byte_strings))
        == len(set(hashes))
        == len(set(zip(byte_strings, hashes)))
    )

"""Tests for batching the output rows of a Python task."""

from itertools import chain

import pytest

from ticketloom.llm.tasks import iter_chunks


@pytest.mark.parametrize(
    ("length", "n_rows", "sizes"),
    [
        (1, 0, []),
        (1, 600, [256, 256, 88]),
        (2 << 20, 5, [2, 2, 1]),
        (5 << 20, 2, [1, 1]),
    ],
)
def test_chunks_are_limited_by_row_count_and_text_size(length, n_rows, sizes):
    rows = [(row_id, None, "x" * length) for row_id in range(n_rows)]
    chunks = list(iter_chunks(rows))
    assert list(map(len, chunks)) == sizes
    assert list(chain(*chunks)) == rows

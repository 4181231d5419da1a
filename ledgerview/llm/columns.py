"""Moving text between Arrow columns and Python inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def utf8_values(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8 bytes; NULL becomes the empty text."""
    return [v or b"" for v in column.cast(pa.binary()).to_pylist()]


def text_values(column: pa.Array) -> list[str]:
    """The column's texts; NULL becomes the empty text, and bytes that are no
    UTF-8 become replacement characters, as Spark itself shows them."""
    return [v.decode("utf-8", "replace") for v in utf8_values(column)]


def slices(column: pa.Array, most: int = 1_000_000) -> Iterator[pa.Array]:
    """The column in parts of about ``most`` bytes, one at least, so that working memory
    follows this figure and not the batch's size."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    share = np.cumsum(sizes, dtype=np.int64) // most
    cuts = [0, *(np.flatnonzero(np.diff(share)) + 1).tolist(), len(column)]
    for start, end in zip(cuts, cuts[1:]):
        yield column.slice(start, end - start)


def text_slices(column: pa.Array) -> Iterator[list[str]]:
    """The column's texts in such parts."""
    return map(text_values, slices(column))

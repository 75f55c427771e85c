"""Helpers for vectorized text processing on flat arrays within a Spark task."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    transform,
    translate,
)

# Matches a word delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Intermediate arrays use a few dozen times as much memory as the text batch itself.
BATCH_BYTES = 1 << 19

# Arrow batches are copied several times between the JVM and Python, so lower Spark's 64 MB default.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and repair invalid UTF-8 so Python can decode the text."""
    return make_valid_utf8(coalesce(text, lit("")))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def transform_binary(
    positions: Column, data: Column | str, func: Callable[[Column, Column], Column]
) -> Column:
    """Return an array of `func(position, data)` for each of the `positions` in a binary column.

    Spark copies a binary column out of its row every time a lambda references it, so slicing it
    directly would be quadratic in its length. Binding it to an outer lambda's argument copies it once.
    """

    def transform_positions(bound_data: Column) -> Column:
        return transform(positions, lambda position: func(position, bound_data))

    return transform(array(data), transform_positions)[0]


def iter_batches(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive batches of whole texts, each at most `batch_bytes` plus its first text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    split_indices = np.flatnonzero(np.diff(end_offsets // batch_bytes)) + 1
    return (
        texts[start:end] for start, end in pairwise([0, *split_indices, len(texts)])
    )


def apply_batch_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply `func` to batches of sanitized text in an Arrow UDF, returning one value per text."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch) for batch in iter_batches(texts, batch_bytes)]
        )

    return arrow_udf(apply_in_batches, return_type)(sanitize_text(text))


def as_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_objects(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def as_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the offsets that delimit them."""
    utf32 = as_bytes(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32, "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def cut(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `data` at `offsets` into a binary array without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each flattened element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_struct_array(**fields) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def group_by_parent_index(
    values: pa.Array, parent_indices: np.ndarray, num_parents: int
) -> pa.ListArray:
    """Group `values` into one list per parent. Values must be sorted by parent index."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(parent_indices, minlength=num_parents)), values
    )

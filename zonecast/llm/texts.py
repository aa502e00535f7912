"""Helpers for processing Arrow string arrays inside Spark tasks, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Intermediate arrays take tens of bytes per word, so batches are processed in slices of about this size.
SLICE_BYTES = 2_000_000
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]
TextKernel = Callable[[pa.Array], pa.Array]


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, replacing nulls with empty strings.

    A slice exceeds `slice_bytes` by at most one text.
    """
    texts = texts.cast(pa.string()).fill_null("")
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // slice_bytes
    )
    for start, end in pairwise(run_offsets(slice_ids)):
        yield texts[start:end]


def apply_to_texts(
    text: Column | str, kernel_factory: Callable[[], TextKernel], return_type: str
) -> Column:
    """Compute one value per text with an Arrow UDF.

    `kernel_factory` is called once per task, and the kernel it returns once per slice of texts.
    """

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            yield from map(kernel, iter_text_slices(batch))
        del kernel
        _release_memory()

    _use_small_batches(SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer does not duplicate the call into every filter on its result.
    return F.arrow_udf(compute, return_type).asNondeterministic()(text)


def map_text_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run `mapInArrow` over rows containing text, with the same memory management as `apply_to_texts`."""

    def compute(batches: Batches) -> Batches:
        yield from function(batches)
        _release_memory()

    _use_small_batches(df.sparkSession)
    return df.mapInArrow(compute, schema)


def _use_small_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size unless already set. Each task holds several off-heap copies of a batch."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(2 * SLICE_BYTES))


def _release_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a numeric list array. Null lists are treated as empty."""
    return pc.list_flatten(lists).to_numpy(), sizes_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from values and offsets. Inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes in a string or binary array, and the value offsets into that view."""
    texts = texts.cast(pa.binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class TextSegments:
    """Dictionary-encoded words or lines of a batch of texts, where `codes` indexes into `distinct`.

    The segments of text `i` run from `bounds[i]` to `bounds[i + 1]`.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def words(cls, texts: pa.Array) -> TextSegments:
        """Split texts into words on ASCII whitespace."""
        lists = pc.ascii_split_whitespace(texts)
        return cls._kept(lists, pc.not_equal(lists.flatten(), ""))

    @classmethod
    def lines(cls, texts: pa.Array) -> TextSegments:
        """Split texts into non-blank lines."""
        lists = pc.split_pattern(texts, "\n")
        return cls._kept(
            lists, pc.not_equal(pc.ascii_ltrim_whitespace(lists.flatten()), "")
        )

    @classmethod
    def _kept(cls, lists: pa.ListArray, keep_mask: pa.Array) -> TextSegments:
        encoded = lists.flatten().filter(keep_mask).dictionary_encode()
        offsets = sizes_to_offsets(keep_mask.to_numpy(zero_copy_only=False))[
            lists.offsets.to_numpy()
        ]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of segments in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each segment belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def total(self, values_by_code: pa.Array) -> np.ndarray:
        """Sum over each text's segments, given one numeric or boolean value per distinct segment."""
        return np.diff(
            sizes_to_offsets(values_by_code.to_numpy(zero_copy_only=False)[self.codes])[
                self.bounds
            ]
        )

"""Small helpers shared by the operators that work on Arrow batches of texts."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package

SLICE_BYTES = 6_000_000
# Texts that one task hands to Python at a time; both sides hold a copy of them.
ARROW_BATCH = "8m"


def ready_workers(spark: SparkSession) -> None:
    """Let Python workers import this package, and bound the batches of texts that they get."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH)


def tokenizer_path(file: str) -> str:
    """A tokenizer file in the folder that the TOKENIZER_DIR environment variable names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def text_or_empty(text: Column | str) -> Column:
    """The text column with NULL read as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def free_names(docs: DataFrame, *names: str) -> list[str]:
    """Names for columns that are added for a while; like Spark, the choice doesn't tell upper from lower case."""
    taken, end = {c.lower() for c in docs.columns}, ""
    while any(f"{name}{end}".lower() in taken for name in names):
        end += "_"
    return [f"{name}{end}" for name in names]


def bounded_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut an Arrow text array into runs of about ``limit`` bytes; a longer text stands alone.

    Temporary lists of words then stay small however long the texts of a batch are. Memory that Arrow
    freed goes back to the system after each run; workers stay alive, and would keep it for later steps.
    """
    if len(texts) == 0:
        return
    sizes = np.diff(text_offsets(texts))
    start, held = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if held and held + size > limit:
            yield texts.slice(start, i - start)
            pa.default_memory_pool().release_unused()
            start, held = i, 0
        held += size
    yield texts.slice(start)
    pa.default_memory_pool().release_unused()


def text_offsets(texts: pa.Array) -> np.ndarray:
    """Byte offsets of a string array into its data buffer (length + 1 values)."""
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    kind = np.int64 if wide else np.int32
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


def concat_arrays(parts: list[pa.Array], kind: pa.DataType) -> pa.Array:
    """One array from the results of all slices; an empty batch gives an empty array."""
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def gather_runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of all elements of the runs [start, start + length), run after run."""
    total = int(lengths.sum())
    shift = (starts - (np.cumsum(lengths) - lengths)).astype(np.int32)
    return np.repeat(shift, lengths) + np.arange(total, dtype=np.int32)

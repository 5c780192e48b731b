"""Helpers shared by the text operators: case folding, bounded batches."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_CHARS = 1_000_000


class Shared:
    """An object sent once to each worker and kept there from task to task, with whatever it caches."""

    def __init__(self, spark: SparkSession, value: object):
        self.held = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    @property
    def value(self):
        held = self.held.value
        if "value" not in held:
            held["value"] = cloudpickle.loads(held.pop("pickled"))
        return held["value"]


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; the built-in lower() is used where every character is one byte."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def unused(df: DataFrame, name: str) -> str:
    """A column name like `name` that `df` does not have."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def row_name(id_col: str, text_col: str) -> Column:
    """(id, text hash): tells documents apart even if their ids are repeated or null."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text"))


def named_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(row, text) of each document, for operators that then take `row` as its id."""
    return docs.select(row_name(id_col, text_col).alias("row"), F.col(text_col).alias("text"))


def map_texts(
    df: DataFrame,
    keep: list[str],
    text_col: str,
    schema: str,
    work: Callable[[list[str]], dict[str, pa.Array]],
    batch_chars: int = BATCH_CHARS,
) -> DataFrame:
    """One output row per row: the `keep` columns, then what `work` makes of the texts.

    `schema` lists all output columns. `work` gets a few texts at a time (null
    as ''), at most `batch_chars` bytes unless a single text is longer, so
    a task's memory does not depend on the size of its partition.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, texts in text_slices(batch.column(len(keep)), batch_chars):
                made = work(texts)
                kept = {k: batch.column(i).slice(start, stop - start) for i, k in enumerate(keep)}
                yield pa.RecordBatch.from_pydict(kept | made)

    return df.select(*keep, F.col(text_col).alias("_text")).mapInArrow(run, schema)


def text_slices(column: pa.Array, batch_chars: int) -> Iterator[tuple[int, int, list[str]]]:
    """(start, stop, texts) of a few texts at a time, null as ''; only those are Python strings."""
    start, sizes = 0, pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    while start < len(column):
        stop = max(start + 1, start + int(np.searchsorted(np.cumsum(sizes[start : start + batch_chars]), batch_chars, "right")))
        yield start, stop, [t or "" for t in column.slice(start, stop - start).to_pylist()]
        start = stop


def slices(texts: list[str], batch_chars: int) -> Iterator[tuple[int, int]]:
    """Consecutive (start, stop) ranges of at most `batch_chars` characters, or one text."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > batch_chars:
            yield start, i
            start, size = i, 0
        size += len(text)
    if texts:
        yield start, len(texts)


def column_type(df: DataFrame, name: str) -> str:
    return df.schema[name].dataType.simpleString()

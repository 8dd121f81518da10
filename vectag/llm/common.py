"""What the corpus operators share: stored intermediate tables, text batches, labelled samples."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from vectag.session import ship_package, stored

# The six ASCII white-space characters; a word is a run of anything else.
SPACES = r"[\x20\x09-\x0D]+"
WORDS = r"[^\x20\x09-\x0D]+"


def map_arrow(df: DataFrame, function, schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package made importable on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def slices(batches: Iterable[pa.RecordBatch], column: str, most_chars: int = 4_000_000
           ) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``most_chars`` bytes of ``column``.

    One row is never split, so a longer text forms a slice of its own. This bounds what the
    Python objects made from a slice need in memory.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
        start = total = 0
        for row, n in enumerate(sizes):
            if row > start and total + n > most_chars:
                yield batch.slice(start, row - start)
                start, total = row, 0
            total += n
        if start < batch.num_rows:
            yield batch.slice(start)


def numbered(items: list[str]) -> tuple[np.ndarray, list[str]]:
    """The distinct items in order of appearance, and for every item its place among them."""
    places = {item: place for place, item in enumerate(dict.fromkeys(items))}
    return np.fromiter(map(places.__getitem__, items), np.int64, len(items)), list(places)


class Folding(dict):
    """A table for ``str.translate`` that asks ``rule`` for each character once."""

    def __init__(self, rule: Callable[[str], str | None]):
        super().__init__()
        self.rule = rule

    def __missing__(self, code: int) -> str | None:
        self[code] = self.rule(chr(code))
        return self[code]


def remainder(id_col: Column, divisor: int) -> Column:
    """CRC-32 of an identifier's decimal text modulo ``divisor``; splits rows into folds."""
    return F.pmod(F.crc32(id_col.cast("string").cast("binary")), F.lit(divisor))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most_rows: int) -> DataFrame:
    """(doc_id, text, label) of at most ``most_rows`` labelled documents.

    The rows are those whose hashed ``doc_id`` is smallest, so reruns draw the same sample. The
    identifiers alone are ranked; they are few enough by ``most_rows`` to be broadcast.
    Rows without a label or with labels other than 0 and 1 are left out.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def ranked(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``rows`` with their place in the given order, from 1, as column ``name``.

    The rows are sorted in ranges, one a task, and stored. Adding up the ranges' sizes, one row each,
    gives the place of every range's first row; no task sees all rows.
    """
    number = F.monotonically_increasing_id()  # the task in the upper bits, the row within it in the lower 33
    table = stored(rows.orderBy(*order).withColumn(name, number), "ranked")
    task = F.shiftright(name, 33).alias("task")
    sizes = table.groupBy(task).agg(F.count("*").alias("n"))
    earlier = W.orderBy("task").rowsBetween(W.unboundedPreceding, -1)
    starts = sizes.select("task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = F.col(name).bitwiseAND(F.lit((1 << 33) - 1))
    return (table.withColumn("task", task).join(F.broadcast(starts), "task")
            .withColumn(name, F.col("before") + within + 1).drop("task", "before"))

"""Compressing vectors to a few bytes: each part is replaced by the nearest entry of a learned codebook."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectag.llm.common import map_arrow
from vectag.llm.cover_tree import usable
from vectag.session import new_scratch_path, stored

# Members of one codebook entry that are meant to share a partition; fuller entries are salted.
MEMBERS = 1_000_000

# Products of whole numbers below this are exact in floating point, which multiplies matrices faster.
EXACT = 1 << 52


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width).astype(np.int64)


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entry of ``book`` nearest to every part, the lower one on ties, and its squared distance."""
    largest = max(np.abs(parts).max(initial=0), np.abs(book).max(initial=0))
    kind = np.float64 if 4 * parts.shape[1] * int(largest) ** 2 < EXACT else np.int64
    x, c = parts.astype(kind), book.astype(kind)
    entry = ((c * c).sum(1) - 2 * (x @ c.T)).argmin(1)
    return entry, ((parts - book[entry]) ** 2).sum(1)


def _members(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Cut vectors into parts, each a member of its nearest entry."""
    positions, _, width = books.shape
    for batch in batches:
        vectors = _matrix(batch.column("whole"), positions * width)
        for position, book in enumerate(books):
            parts = np.ascontiguousarray(vectors[:, position * width : (position + 1) * width])
            entry, _ = nearest(parts, book)
            yield _rows(np.full(len(parts), position), entry, batch.column("salt"), parts, np.ones(len(parts), bool))


def _rows(position, entry, salt, parts: np.ndarray, moved) -> pa.RecordBatch:
    offsets = pa.array(np.arange(len(parts) + 1, dtype=np.int32) * parts.shape[1])
    lists = pa.ListArray.from_arrays(offsets, pa.array(parts.astype(np.int32).ravel()))
    return pa.RecordBatch.from_arrays(
        [pa.array(position.astype(np.int32)), pa.array(entry.astype(np.int32)), salt, lists, pa.array(moved)],
        ["position", "entry", "salt", "part", "moved"])


MEMBER = "position int, entry int, salt int, part array<int>, moved boolean"


def _reassigned(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Members with their new nearest entry, and whether it differs from the one they live with."""
    for batch in batches:
        parts = _matrix(batch.column("part"), books.shape[2])
        position, old = (batch.column(c).to_numpy() for c in ("position", "entry"))
        new = np.zeros(len(parts), np.int64)
        for p in np.unique(position):
            own = position == p
            new[own] = nearest(parts[own], books[p])[0]
        yield _rows(position, new, batch.column("salt"), parts, new != old)


def _totals(batches: Iterator[pa.RecordBatch], shape: tuple[int, int, int]) -> Iterator[pa.RecordBatch]:
    """Count and sum of a task's members per entry; as members live with their entry, these are few."""
    total = np.zeros((shape[0] * shape[1], shape[2] + 1), np.int64)
    for batch in batches:
        home = batch.column("position").to_numpy() * shape[1] + batch.column("entry").to_numpy()
        parts = _matrix(batch.column("part"), shape[2])
        order = np.argsort(home, kind="stable")
        homes, first = np.unique(home[order], return_index=True)
        if len(homes):
            total[homes, 1:] += np.add.reduceat(parts[order], first)
            total[:, 0] += np.bincount(home, minlength=len(total))
    home, column = np.nonzero(np.repeat(total[:, :1] > 0, total.shape[1], axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(home), pa.array(column), pa.array(total[home, column])],
                                     ["home", "place", "total"])


def learn_codebooks(vectors: DataFrame, positions: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray | None:
    """Codebooks (position, entry, number) for ``vectors`` of vec_id and whole, an array of whole numbers.

    They start as the parts of the first vectors by vec_id and are improved by Lloyd's rounds. Every part
    lives in a stored partition with the other members of its entry, several partitions if they are
    many. A round adds up the members where they live, replaces each entry by the mean, rounded down,
    and shuffles only those members whose nearest entry has changed. Entries without members stay.
    None without vectors; fewer vectors than entries give fewer entries.
    """
    first = [row.whole for row in vectors.orderBy("vec_id", "whole").limit(entries).collect()]
    if not first:
        return None
    books = np.array(first, np.int64).reshape(len(first), positions, -1).transpose(1, 0, 2)
    salts = 1 + vectors.count() // MEMBERS
    salted = vectors.select("whole", F.pmod(F.xxhash64("vec_id"), F.lit(salts)).cast("int").alias("salt"))
    moving, staying = map_arrow(salted, partial(_members, books=books), MEMBER), None
    for left in range(rounds - 1, -1, -1):
        members = stored(moving.repartition("position", "entry", "salt"), "arrived-members")
        if staying is not None:
            members = staying.unionByName(members)
        sums = np.zeros((books.shape[0] * books.shape[1], books.shape[2] + 1), np.int64)
        totals = map_arrow(members, partial(_totals, shape=books.shape), "home long, place long, total long")
        for row in totals.groupBy("home", "place").agg(F.sum("total").alias("total")).collect():
            sums[row.home, row.place] = row.total
        count, total = sums[:, :1], sums[:, 1:]
        books = np.where(count > 0, total // np.maximum(count, 1), books.reshape(total.shape)).reshape(books.shape)
        if left:
            path = new_scratch_path(vectors.sparkSession, "members")
            map_arrow(members, partial(_reassigned, books=books), MEMBER).write.partitionBy("moved").parquet(path)
            table = vectors.sparkSession.read.schema(MEMBER).parquet(path)
            moving, staying = table.where("moved"), table.where("not moved")
    return books


def _codes(batches: Iterator[pa.RecordBatch], books: np.ndarray, keep: list[str]) -> Iterator[pa.RecordBatch]:
    positions, _, width = books.shape
    for batch in batches:
        parts = _matrix(batch.column("whole"), positions * width).reshape(-1, positions, width)
        found = [nearest(np.ascontiguousarray(parts[:, p]), book) for p, book in enumerate(books)]
        code = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in keep), pa.array([row.tobytes() for row in code], pa.binary()),
             pa.array(sum(distance for _, distance in found))], [*keep, "code", "error"])


def compress_vectors(vectors: DataFrame, keep: list[str] = (), positions: int = 8, entries: int = 16,
                     rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray | None]:
    """Replace every part of each vector by the number of its nearest codebook entry.

    ``vectors`` has vec_id and embedding. Components are multiplied by ``scale`` and rounded down first, so
    all results are exact. Returns the rows (vec_id, the columns in ``keep``, code with a byte a
    part, error: the squared distance to what the code stands for) and the codebooks.

    Left out are vectors that are null or empty, hold a null, NaN or infinite component or one too large for exact
    sums (about 46,000 with 64 components), or differ in length from the one with the smallest vec_id. A length
    that isn't a multiple of ``positions`` is an error, as is ``entries`` over 256. Repeated rows count one by one. Without
    vectors, the result is empty and the codebooks are None.
    """
    if not 0 < entries <= 256:
        raise ValueError("entries must be from 1 to 256")
    keep = ["vec_id", *keep]
    good = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull() & (F.size("embedding") > 0))
    good = good.select(*keep, "embedding")
    first = good.orderBy("vec_id", "embedding").select(F.size("embedding")).first()
    length = first[0] if first else positions
    if length % positions:
        raise ValueError(f"vectors of length {length} can't be cut into {positions} equal parts")
    most = math.isqrt((1 << 63) // length) // 2 / scale
    good = good.where((F.size("embedding") == length) & F.forall("embedding", lambda x: F.abs(x) < most - 1))
    whole = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("int"))
    rows = stored(good.select(*keep, whole.alias("whole")), "whole-vectors")
    books = learn_codebooks(rows, positions, entries, rounds)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in good.select(*keep).schema)
    shape = np.zeros((positions, 1, length // positions), np.int64) if books is None else books
    return map_arrow(rows, partial(_codes, books=shape, keep=keep), f"{fields}, code binary, error long"), books

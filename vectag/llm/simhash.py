"""Near-duplicate detection by SimHash fingerprints, compared in bit slices."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectag.llm.common import map_arrow, slices
from vectag.operators.components import connected_components
from vectag.session import stored

SEED = 42

# A bucket of more fingerprints is compared as a grid of cells, each with two parts of this size.
PART = 2048
# Buckets are gathered to about this many fingerprints before they are compared together.
TOGETHER = 1 << 16
# Words of 64 comparisons that are carried through the bit planes at once.
WORDS_TOGETHER = 1 << 13


def fingerprint(text: str, shingle: int) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit integer.

    Words are lower-cased (A-Z) runs of anything but ASCII white space. A bit is set if it is
    set in more than half of the shingles' hashes. A text with fewer words than a shingle has one
    shingle, its whole word sequence; one without words has fingerprint 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else (words,)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(run), SEED) for run in runs], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    # Up to 255 ones fit a byte, which adds faster than a wider integer.
    counts = sum(bits[i : i + 255].sum(axis=0, dtype=np.uint8).astype(np.int64)
                 for i in range(0, len(bits), 255))
    majority = 2 * counts > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        prints = [fingerprint(text or "", shingle) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints, pa.int64())], ["id", "fp"])


def _planes(prints: np.ndarray) -> np.ndarray:
    """Row b holds bit b of every fingerprint, 64 fingerprints to a word."""
    padded = np.zeros(-(-len(prints) // 64) * 64 + 64, dtype="<u8")
    padded[: len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, 64)
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def _add(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Carry-save addition of three bit slices: the sum's digit and its carry."""
    half = a ^ b
    return half ^ c, a & b | half & c


def near_pairs(prints: np.ndarray, group: np.ndarray, radius: int
               ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (i, j) of fingerprints of the same group that differ in at most ``radius`` bits.

    ``group`` is sorted. Fingerprints are stored as 64 vertical bit planes. For every shift s up to
    the largest group, row i meets row i + s: the planes XOR themselves shifted, and carry-save
    counters add up 64 distances a word, eight planes at a time. Words whose lanes all exceed the
    radius are abandoned after each eight.
    """
    planes, n = _planes(prints), len(prints)
    most = int(np.bincount(group).max()) if n else 0
    together = max(1, WORDS_TOGETHER * 64 // max(n, 1))
    for first in range(1, most, together):
        lanes = np.zeros((min(together, most - first), planes.shape[1] * 64), dtype=np.uint8)
        for row, shift in enumerate(range(first, first + len(lanes))):
            lanes[row, : n - shift] = group[shift:] == group[:-shift]
        alive = np.packbits(lanes, axis=1, bitorder="little").view("<u8")
        row, at = np.nonzero(alive)
        alive, shift = alive[row, at], row + first
        ones = twos = fours = beyond = np.zeros(len(at), dtype="<u8")
        for b in range(0, 64, 8):
            # Rows beyond the end have no partner, so their words may repeat the last one.
            to, offset = np.minimum(at + shift // 64, planes.shape[1] - 2), (shift % 64).astype("<u8")
            own = planes[b : b + 8]
            # Shifting by 63 - offset and once more keeps an offset of 0 right.
            other = own[:, to] >> offset | own[:, to + 1] << (63 - offset) << np.uint64(1)
            x = own[:, at] ^ other
            ones, two_a = _add(ones, x[0], x[1])
            ones, two_b = _add(ones, x[2], x[3])
            twos, four_a = _add(twos, two_a, two_b)
            ones, two_a = _add(ones, x[4], x[5])
            ones, two_b = _add(ones, x[6], x[7])
            twos, four_b = _add(twos, two_a, two_b)
            fours, eights = _add(fours, four_a, four_b)
            beyond = beyond | eights
            alive = alive & ~_above((ones, twos, fours), beyond, radius)
            left = np.flatnonzero(alive)
            at, shift, alive, ones, twos, fours, beyond = (
                v[left] for v in (at, shift, alive, ones, twos, fours, beyond))
        word, lane = np.nonzero(np.unpackbits(alive.view(np.uint8), bitorder="little").reshape(-1, 64))
        i = at[word] * 64 + lane
        yield i, i + shift[word]


def _above(digits: tuple[np.ndarray, ...], beyond: np.ndarray, radius: int) -> np.ndarray:
    """Lanes whose count exceeds ``radius``, by comparing binary digits from the highest."""
    above, equal = beyond, ~beyond
    for k in reversed(range(len(digits))):
        if radius >> k & 1:
            equal = equal & digits[k]
        else:
            above, equal = above | equal & digits[k], equal & ~digits[k]
    return above


def link_groups(prints: np.ndarray, group: np.ndarray, radius: int) -> np.ndarray:
    """For every fingerprint, the first row of its group that near pairs lead to."""
    root = np.arange(len(prints))
    for i, j in near_pairs(prints, group, radius):
        while True:
            a, b = root[i], root[j]
            apart = a != b
            if not apart.any():
                break
            np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
            while (root[root] != root).any():
                root = root[root]
    return root


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Link the fingerprints of each bucket; a bucket's rows follow one another."""
    held: pa.Table | None = None

    def linked(table: pa.Table) -> pa.RecordBatch:
        block, cell = table["block"].to_numpy(), table["cell"].to_numpy()
        group = np.cumsum(np.r_[0, (np.diff(block) != 0) | (np.diff(cell) != 0)])
        shared = np.flatnonzero(np.bincount(group)[group] > 1)
        group, nodes = group[shared], table["node"].take(pa.array(shared))
        prints = table["fp"].to_numpy()[shared].view(np.uint64)
        root = np.arange(len(shared))
        # Large buckets go alone: their many shifts would run over the small ones as well.
        sizes = np.bincount(group)[group] if len(group) else group
        large = np.flatnonzero(sizes > 256)
        small = np.flatnonzero(sizes <= 256)
        for rows in (small, *np.split(large, np.flatnonzero(np.diff(group[large])) + 1)):
            if len(rows):
                root[rows] = rows[link_groups(prints[rows], group[rows], radius)]
        moved = pa.array(np.flatnonzero(root != np.arange(len(root))))
        ends = [nodes.take(moved), nodes.take(pa.array(root)).take(moved)]
        return pa.RecordBatch.from_arrays([e.combine_chunks() for e in ends], ["a", "b"])

    for batch in batches:
        held = pa.concat_tables([*([held] if held else []), pa.Table.from_batches([batch])])
        if held.num_rows >= TOGETHER:
            block, cell = held["block"].to_numpy(), held["cell"].to_numpy()
            last = np.flatnonzero((block != block[-1]) | (cell != cell[-1]))
            if len(last):  # the last bucket may go on in the next batch
                yield linked(held.slice(0, last[-1] + 1))
                held = held.slice(last[-1] + 1)
    if held:
        yield linked(held)


def block_keys(radius: int) -> list:
    """Columns that name the buckets of a fingerprint ``fp``.

    The 64 bits are cut into radius + 2 blocks. Two fingerprints within the radius agree in at
    least two blocks, so they share the bucket of some pair of blocks.
    """
    blocks = radius + 2
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    part = [f"(shiftrightunsigned(fp, {a}) & {(1 << b - a) - 1})" for a, b in zip(cuts, cuts[1:])]
    return [F.expr(f"xxhash64({n}, {part[a]}, {part[b]})")
            for n, (a, b) in enumerate(combinations(range(blocks), 2))]


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 4, radius: int = 4) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by at most ``radius`` differing bits.

    Equal fingerprints are compared once. The others meet in buckets (see ``block_keys``), which
    miss no pair; a bucket of any size is split into cells that compare its parts two by two. A
    bucket yields one link per fingerprint at most, not all its pairs, and connected components
    join the buckets. ``radius`` is at most 7, as the counters tell distances from 0 to 7 apart.

    Returns one row per input row: ``id_col``, fingerprint (16 hexadecimal digits), component_id
    (smallest identifier reachable, its own included). Null and empty texts have fingerprint 0
    and are linked like any other. Rows with a null identifier take part but never name a
    component, unless it has no other. An empty input gives an empty result.
    """
    prints = stored(map_arrow(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
        partial(_fingerprints, shingle=shingle),
        f"id {docs.schema[id_col].dataType.simpleString()}, fp long"), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("id").alias("lead")), "distinct-fingerprints")

    # Nodes are named by fingerprint; hashes of bucket names only ever add comparisons.
    keys = distinct.select(F.col("fp").alias("node"), "fp", F.explode(F.array(*block_keys(radius))).alias("block"))
    crowded = stored(keys.groupBy("block").count().where(F.col("count") > 2 * PART), "crowded-buckets")
    parts = F.ceil(F.col("count") / PART).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: (
        F.least("own", other) * F.col("parts") + F.greatest("own", other)))
    keys = (
        keys.join(crowded, "block", "left")
        .withColumn("parts", F.coalesce(parts, F.lit(1))).withColumn("own", own)
        .select("block", F.explode(cells).alias("cell"), "node", "fp")
        .repartition("block", "cell").sortWithinPartitions("block", "cell")
    )
    links = map_arrow(keys, partial(_links, radius=radius), "a long, b long")
    classes = connected_components(links)

    # A component is named by its smallest identifier, not by its smallest fingerprint.
    members = distinct.join(classes, distinct["fp"] == classes["node"], "left").select(
        "fp", "lead", F.coalesce("component", "fp").alias("class"))
    names = stored(members.groupBy("class").agg(F.min("lead").alias("component_id")), "component-names")
    named = stored(members.join(names, "class").select("fp", "component_id"), "named-fingerprints")
    return prints.join(named, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")

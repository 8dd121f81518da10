"""Parsing raw text dumps of feature vectors and tag lists.

The dumps arrive as one row per text line (``file, line_no, line``), as
``spark.read.text`` with the file name gives them. Parsing is a projection of native
string expressions, so it pipelines with the scan. Malformed lines either fail the job
(``on_error="fail"``, through ``raise_error`` when the bad line is reached) or are
dropped and reported in a separate rejects table for counting per file.

Feature lines: ``id,x1,...,xd``. One trailing carriage return and all trailing commas are
removed; empty lines and header lines (first field ``id``) are skipped; fields are
trimmed of spaces and must be decimal numbers (``NaN``, ``Infinity`` and empty fields
are malformed). The id is the first field truncated toward zero and kept exact above
2^53 (it is read as a decimal, not a double).

Tag lines: ``id tag1 tag2 ...``. One trailing carriage return is removed, empty lines
are skipped, fields are split on the space character only and empty fields discarded.
The id must be a plain integer within the bigint range; tags are kept exactly.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vectag.session import stored

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A plain integer id of a tag line.
INTEGER_PATTERN = r"^-?[0-9]+\z"


@dataclass
class Parsed:
    """Parsed lines: ``file, line_no, reason`` (null for good ones), ``id`` and their value."""

    lines: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The good lines as ``id`` and value."""
        return self.lines.where("reason IS NULL").drop("file", "line_no", "reason")

    @property
    def rejects(self) -> DataFrame:
        """Rejected lines with ``file, line_no, reason``."""
        return self.lines.where("reason IS NOT NULL").select("file", "line_no", "reason")

    def stored(self) -> Parsed:
        """The same, parsed once and kept for several readers."""
        return Parsed(stored(self.lines, "parsed-lines"))

    def rejects_per_file(self) -> DataFrame:
        """Dropped lines counted per file: ``file, dropped``."""
        return self.rejects.groupBy("file").agg(F.count(F.lit(1)).alias("dropped"))


def write_dropped(parsed: list[Parsed], path: str) -> None:
    """Write how many malformed lines each file had, ``file, dropped``, to a new folder."""
    counts = reduce(DataFrame.unionByName, (p.rejects_per_file() for p in parsed))
    counts.coalesce(1).write.mode("errorifexists").parquet(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as ``file, line_no, line`` rows, numbered from 1 within each file.

    Files are read split by split like any text source (lines are cut at ``\n`` only,
    so carriage returns stay for the parsers). A line's number is the count of lines
    in the file's earlier splits plus its position in its own split: the per-split
    counts are a small table (one row per split) summed in split order, and the
    position comes from the row's id within its task, which rises by one per row.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"),
    )
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = raw.groupBy("file", "block").agg(
        F.count(F.lit(1)).alias("n"), F.min("row_id").alias("first_id"),
    ).withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    return raw.join(blocks, ["file", "block"]).select(
        "file",
        (F.col("before") + F.col("row_id") - F.col("first_id") + 1).cast("long").alias("line_no"),
        "line",
    )


def _strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def parse_feature_lines(lines: DataFrame, dim: int | None = 64, on_error: str = "drop") -> Parsed:
    """Feature dump lines -> ``(id, vec)`` rows; see the module notes for the rules."""
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    text = F.regexp_replace(_strip_cr(F.col("line")), r",+\z", "")
    fields = F.transform(F.split(text, ","), lambda f: F.trim(f))
    staged = lines.select("file", "line_no", text.alias("text"), fields.alias("fields")).where(
        (F.col("text") != "") & (F.col("fields")[0] != "id"))
    id_value = F.expr("try_cast(try_cast(fields[0] AS DECIMAL(38,18)) AS BIGINT)")
    bad_number = F.exists("fields", lambda f: ~f.rlike(DECIMAL_PATTERN))
    n_values = F.size("fields") - 1
    reason = (
        F.when(bad_number, F.lit("not_a_number"))
        .when(F.lit(dim is not None) & (n_values != F.lit(dim if dim is not None else 0)),
              F.lit("dimension"))
        .when(id_value.isNull(), F.lit("id_range"))
    )
    staged = staged.withColumn("reason", reason)
    if on_error == "fail":
        staged = staged.withColumn("reason", F.when(
            F.col("reason").isNotNull(),
            F.raise_error(F.concat(F.lit("malformed feature line "), F.col("file"), F.lit(":"),
                                   F.col("line_no").cast("string"), F.lit(" ("), F.col("reason"),
                                   F.lit(")")))).cast("string"))
    values = F.transform(F.slice("fields", 2, F.greatest(n_values, F.lit(0))), lambda f: f.try_cast("double"))
    good = F.col("reason").isNull()
    return Parsed(staged.select("file", "line_no", "reason", F.when(good, id_value).alias("id"),
                                F.when(good, values).alias("vec")))


def parse_tag_lines(lines: DataFrame, on_error: str = "drop") -> Parsed:
    """Tag dump lines -> ``(id, tags)`` rows; see the module notes for the rules."""
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    text = _strip_cr(F.col("line"))
    fields = F.filter(F.split(text, " "), lambda f: f != "")
    staged = lines.select("file", "line_no", text.alias("text"), fields.alias("fields")).where(
        F.col("text") != "")
    first = F.get(F.col("fields"), 0)
    id_value = F.expr("try_cast(get(fields, 0) AS BIGINT)")
    reason = (
        F.when(F.size("fields") == 0, F.lit("no_id"))
        .when(~first.rlike(INTEGER_PATTERN), F.lit("not_an_integer"))
        .when(id_value.isNull(), F.lit("id_range"))
    )
    staged = staged.withColumn("reason", reason)
    if on_error == "fail":
        staged = staged.withColumn("reason", F.when(
            F.col("reason").isNotNull(),
            F.raise_error(F.concat(F.lit("malformed tag line "), F.col("file"), F.lit(":"),
                                   F.col("line_no").cast("string")))).cast("string"))
    tags = F.slice("fields", 2, F.greatest(F.size("fields") - 1, F.lit(0)))
    good = F.col("reason").isNull()
    return Parsed(staged.select("file", "line_no", "reason", F.when(good, id_value).alias("id"),
                                F.when(good, tags).alias("tags")))


def read_vectors(spark: SparkSession, path: str, dim: int | None = 64, on_error: str = "drop") -> Parsed:
    """Feature dump files under ``path`` parsed into ``(id, vec)`` rows (and rejects)."""
    return parse_feature_lines(read_lines(spark, path), dim, on_error)


def read_tags(spark: SparkSession, path: str, on_error: str = "drop") -> Parsed:
    """Tag dump files under ``path`` parsed into ``(id, tags)`` rows (and rejects)."""
    return parse_tag_lines(read_lines(spark, path), on_error)

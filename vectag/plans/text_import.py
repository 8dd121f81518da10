"""Importing the raw text dumps of features and tags.

Both imports write the number of malformed lines per file to a folder of its own, next to the
rows that they return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vectag.plans import catalog
from vectag.session import new_scratch_path
from vectag.sources.tables import read_table
from vectag.sources.text_dumps import Parsed, parse_feature_lines, parse_tag_lines, write_dropped


def _features(spark: SparkSession, folder: str, on_error: str = "drop") -> Parsed:
    return parse_feature_lines(read_table(spark, folder, "feature_lines"), catalog.DIM, on_error)


def _tags(spark: SparkSession, folder: str, on_error: str = "drop") -> Parsed:
    return parse_tag_lines(read_table(spark, folder, "tag_lines"), on_error)


def _counted(spark: SparkSession, parsed: Parsed, on_error: str, dropped_path: str | None) -> DataFrame:
    if on_error == "drop":
        parsed = parsed.stored()
        write_dropped([parsed], dropped_path or new_scratch_path(spark, "dropped-lines"))
    return parsed.rows


def read_feature_lines(spark: SparkSession, folder: str, on_error: str = "drop",
                       dropped_path: str | None = None) -> DataFrame:
    """Parsed ``(id, vec)`` rows of the feature dump; malformed lines are dropped and counted."""
    return _counted(spark, _features(spark, folder, on_error), on_error, dropped_path)


def feature_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed feature lines counted per file: ``file, dropped``."""
    return _features(spark, folder).rejects_per_file()


def read_tag_lines(spark: SparkSession, folder: str, on_error: str = "drop",
                   dropped_path: str | None = None) -> DataFrame:
    """Parsed ``(id, tags)`` rows of the tag dump; malformed lines are dropped and counted."""
    return _counted(spark, _tags(spark, folder, on_error), on_error, dropped_path)


def tag_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed tag lines counted per file: ``file, dropped``."""
    return _tags(spark, folder).rejects_per_file()

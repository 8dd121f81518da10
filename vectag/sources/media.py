"""Image sources: uploaded files, downloads by URL, and resolving request references.

Media rows are ``uri, content, error``: a bad file gives a row with an error instead of
failing the job.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vectag.session import ship_package, stored

# File name endings read as images (compared case-insensitively).
IMAGE_EXTENSIONS = (".jpg", ".jpeg", ".png")
# Characters trimmed from both ends of an image reference.
WHITESPACE = " \t\n\r\f\v"

MEDIA_SCHEMA = T.StructType([
    T.StructField("uri", T.StringType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("error", T.StringType()),
])


def _is_image_path(path) -> F.Column:
    lower = F.lower(path)
    cond = F.lit(False)
    for ext in IMAGE_EXTENSIONS:
        cond = cond | lower.endswith(ext)
    return cond


def media_from_listing(listing: DataFrame) -> DataFrame:
    """Image rows of a binary file listing (``path, length, content``, as the
    ``binaryFile`` source gives it): ``uri, content, error`` with ``error = 'empty'``
    for zero-length files. Equal contents under different paths stay separate."""
    return listing.where(_is_image_path(F.col("path"))).select(
        F.col("path").alias("uri"), "content",
        F.when(F.col("length") == 0, F.lit("empty")).alias("error"),
    )


def read_media(spark: SparkSession, path: str) -> DataFrame:
    """Image files under ``path`` (searched recursively) as ``uri, content, error``.

    Spark's file sources skip zero-length files, so an empty upload is absent here; a
    listing table that records it gets ``error = 'empty'`` from :func:`media_from_listing`.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return media_from_listing(listing)


# Most paths sent to the tasks that read a listing.
MOST_PATHS = 1_000_000


def files_of(listing: DataFrame, paths: DataFrame) -> DataFrame:
    """The rows of ``listing`` whose path is in ``paths`` (path), from one scan of it.

    The paths are counted. Up to ``MOST_PATHS`` go to where the files are read, so that no content moves;
    beyond that, both sides meet in a join.
    """
    paths = stored(paths.select("path").distinct(), "wanted-paths")
    return listing.join(F.broadcast(paths) if paths.count() <= MOST_PATHS else paths, "path", "left_semi")


def resolve_image_requests(requests: DataFrame, listing: DataFrame,
                           ref_col: str = "image_ref") -> DataFrame:
    """Classify each request's image reference: ``request_id, uri, status, length``.

    The image reference is trimmed of white space. Null or empty is ``invalid``;
    ``http://`` or ``https://`` (any case) is ``remote``; otherwise it is a local path
    (a leading ``/`` gets a ``file:`` prefix) that is ``found`` when a listed file has
    exactly that path, else ``missing``. Only the listing's path and length are read.
    """
    ref = F.trim(F.col(ref_col), F.lit(WHITESPACE))
    is_invalid = ref.isNull() | (ref == "")
    is_remote = F.lower(ref).startswith("http://") | F.lower(ref).startswith("https://")
    uri = (
        F.when(is_invalid, F.lit(None))
        .when(is_remote, ref)
        .when(ref.startswith("/"), F.concat(F.lit("file:"), ref))
        .otherwise(ref)
    )
    kind = F.when(is_invalid, "invalid").when(is_remote, "remote").otherwise("local")
    req = requests.select("request_id", uri.alias("uri"), kind.alias("kind"))
    files = listing.select(F.col("path").alias("uri"), F.col("length").alias("file_length"))
    # Only local references can match a file; hot web addresses stay out of the join.
    joined = req.where("kind = 'local'").join(files, "uri", "left").unionByName(
        req.where("kind != 'local'").withColumn("file_length", F.lit(None).cast("long")))
    status = (
        F.when(F.col("kind") != "local", F.col("kind"))
        .when(F.col("file_length").isNotNull(), "found")
        .otherwise("missing")
    )
    return joined.select(
        "request_id", "uri", status.alias("status"),
        F.when(status == "found", F.col("file_length")).alias("length"),
    )


def urllib_fetcher(timeout: float) -> Callable[[str], bytes]:
    """Download one URL with the standard library, within ``timeout`` seconds."""
    import urllib.request

    def fetch(url: str) -> bytes:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.read()

    return fetch


def _fetch_one(fetch, url: str) -> tuple[bytes | None, str | None]:
    try:
        data = fetch(url)
        return data, ("empty" if len(data) == 0 else None)
    except Exception as exc:  # every failure becomes this row's error
        return None, f"{type(exc).__name__}: {exc}"


class _Fetch:
    def __init__(self, fetcher_factory, timeout, concurrency):
        self.fetcher_factory, self.timeout = fetcher_factory, timeout
        self.concurrency = concurrency

    def __call__(self, batches):
        from concurrent.futures import ThreadPoolExecutor

        fetch = (self.fetcher_factory or urllib_fetcher)(self.timeout)
        with ThreadPoolExecutor(max_workers=self.concurrency) as pool:
            for pdf in batches:
                results = list(pool.map(lambda u: _fetch_one(fetch, u), pdf["uri"]))
                yield pd.DataFrame({"uri": pdf["uri"], "content": [r[0] for r in results],
                                    "error": [r[1] for r in results]})


def fetch_media(uris: DataFrame, fetcher_factory: Callable[[float], Callable[[str], bytes]] | None = None,
                timeout: float = 10.0, uri_col: str = "uri", concurrency: int = 16) -> DataFrame:
    """Download every distinct http(s) URI on the executors: ``uri, content, error``.

    Each URL is fetched once however often it is requested, and each task keeps up to
    ``concurrency`` downloads in flight. ``fetcher_factory(timeout)`` builds the
    download function once per task (the standard library by default); a failure,
    timeout or empty body is recorded in ``error`` and never fails the job.
    """
    ship_package(uris.sparkSession)
    distinct = uris.select(F.col(uri_col).alias("uri")).where(
        F.lower(F.col("uri")).startswith("http://") | F.lower(F.col("uri")).startswith("https://")
    ).distinct()
    return distinct.mapInPandas(_Fetch(fetcher_factory, timeout, concurrency), MEDIA_SCHEMA)

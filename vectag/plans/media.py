"""Media jobs: read uploaded files, resolve requests, encode images and recommend for them."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectag.operators.embed import HistogramEncoder, embed_media as embed
from vectag.operators.pictures import network_encoder
from vectag.operators.recommend import recommend, recommend_for_requests, recommend_for_urls
from vectag.operators.search import build_index
from vectag.operators.training import fit
from vectag.plans.index import standard_index
from vectag.plans.training import MAX_ITERATIONS, MIN_COSINE, SEED
from vectag.session import new_scratch_path, path_exists, stored
from vectag.sources import index_store, media as media_src
from vectag.sources.tables import read_table


def read_media(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded image files as ``uri, content, error``."""
    return media_src.media_from_listing(read_table(spark, folder, "media_files"))


def resolve_image_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's file, or its status: found, remote, missing or invalid."""
    return media_src.resolve_image_requests(read_table(spark, folder, "image_requests"),
                                            read_table(spark, folder, "media_files"))


def fetch_media(spark: SparkSession, folder: str, timeout: float = 5.0) -> DataFrame:
    """Download the images of remote requests (each distinct URL once)."""
    resolved = resolve_image_requests(spark, folder).where(F.col("status") == "remote")
    return media_src.fetch_media(resolved, timeout=timeout)


def embed_media(spark: SparkSession, folder: str,
                encoder_factory: Callable[[], object] = HistogramEncoder) -> DataFrame:
    """Feature vectors of the uploaded image files, with a per-file error."""
    return embed(read_media(spark, folder), encoder_factory)


def recommend_from_media(spark: SparkSession, folder: str, errors_path: str | None = None) -> DataFrame:
    """Hashtags for every image request whose file is found and decodable.

    The other requests are written to a new folder as ``request_id, error``.
    """
    recs, errors = recommend_for_requests(
        read_table(spark, folder, "image_requests"), read_table(spark, folder, "media_files"),
        standard_index(spark, folder))
    errors.write.mode("errorifexists").parquet(errors_path or new_scratch_path(spark, "request-errors"))
    return recs


def image_request_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Every image request that gets no recommendation, with why: ``invalid``, ``remote``,
    ``missing``, ``empty`` or ``undecodable``: ``request_id, error``."""
    path = new_scratch_path(spark, "request-errors")
    recommend_from_media(spark, folder, path)
    return spark.read.parquet(path)


def served_images(served: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A download function that answers from a table of responses: ``url, status, content``.

    Only status 200 is a success. Other answers, timeouts and unknown addresses are errors.
    """
    def download(uris: DataFrame) -> DataFrame:
        wanted = media_src.files_of(served.withColumnRenamed("url", "path"), uris.select(F.col("uri").alias("path")))
        ok = F.col("status").eqNullSafe(200)
        answers = wanted.select(
            F.col("path").alias("uri"), F.when(ok, F.coalesce("content", F.lit(b""))).alias("content"),
            F.when(~ok, F.coalesce(F.concat(F.lit("status "), "status"), F.lit("timeout"))).alias("error"))
        unknown = uris.join(served.select(F.col("url").alias("uri")), "uri", "left_anti")
        return answers.unionByName(unknown.select(
            "uri", F.lit(None).cast("binary").alias("content"), F.lit("unreachable").alias("error")))

    return download


# Encoded images times this match the scale of the catalog's vectors.
IMAGE_SCALE = 40.0


def recommend_from_urls(spark: SparkSession, folder: str, errors_path: str | None = None) -> DataFrame:
    """Hashtags for every request that names an image on the web.

    The table ``served_images`` answers for the web. Requests whose download or encoding fails are
    written to a new folder as ``request_id, error``.
    """
    remote = resolve_image_requests(spark, folder).where("status = 'remote'").select("request_id", "uri")
    recs, errors = recommend_for_urls(remote, served_images(read_table(spark, folder, "served_images")),
                                      standard_index(spark, folder), scale=IMAGE_SCALE)
    errors.write.mode("errorifexists").parquet(errors_path or new_scratch_path(spark, "request-errors"))
    return recs


def _encoded(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """``uri, vec, error`` of ``uri, content[, error]`` rows, by the network in the table ``image_network``.

    Executors get the network as a broadcast: one file of fixed size, whatever the number of pictures.
    """
    network = read_table(spark, folder, "image_network").select("content").first().content
    return embed(files, partial(network_encoder, spark.sparkContext.broadcast(bytes(network))))


def _pictures(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "photo_images").withColumnRenamed("path", "uri")


def embed_media_with_model(spark: SparkSession, folder: str) -> DataFrame:
    """Feature vectors of 4,096 values from an image network, for all uploaded files and catalog pictures.

    Files that aren't whole PNG pictures get an error instead: ``uri, vec, error``.
    """
    files = read_media(spark, folder).select("uri", "content", "error")
    pictures = _pictures(spark, folder).select("uri", "content", F.lit(None).cast("string").alias("error"))
    return _encoded(spark, folder, files.unionByName(pictures))


def recommend_from_pictures(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Hashtags for new pictures from an index trained on the catalog's pictures: ``uri, rank, tag, freq``.

    All pictures are encoded by the image network. Those of tagged catalog photos train the index, which is saved in
    the new folder ``path``; pictures without a photo are the queries. Files that can't be encoded are listed in the
    folder ``errors`` of the index as ``uri, error``.
    """
    path = path or new_scratch_path(spark, "index")
    if path_exists(spark, path):
        raise FileExistsError(f"index path already exists: {path}")
    pictures = _pictures(spark, folder)
    vectors = stored(_encoded(spark, folder, pictures), "picture-vectors")
    encoded = vectors.where("vec IS NOT NULL")
    # Tags find their pictures first, so that the long vectors move only once.
    tags = pictures.select("uri", "photo_id").join(read_table(spark, folder, "photo_tags"), "photo_id")
    items = stored(encoded.join(tags, "uri").select(
        F.col("photo_id").alias("id"), "vec", F.coalesce("tags", F.array().cast("array<string>")).alias("tags")), "items")
    found = fit(items, method="kmeans", seed=SEED, min_cosine=MIN_COSINE, max_iterations=MAX_ITERATIONS)
    index_store.save_index(build_index(items, found.centroids, found.sizes), path)
    vectors.where("error IS NOT NULL").select("uri", "error").write.parquet(f"{path}/errors")
    new = encoded.join(pictures.where("photo_id IS NULL").select("uri"), "uri", "left_semi").select("uri", "vec")
    return recommend(new, index_store.load_index(spark, path), query_id="uri")

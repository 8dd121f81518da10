"""Streaming jobs over the catalog folder, run until the available input is consumed.

Each job serves from a stored index and keeps its checkpoint, answers and errors in one ``state``
folder. Called again with the same state, it goes on where it stopped: rows answered before add
nothing. Without one, a job trains the standard index and starts in a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vectag.functions.hashtags import photo_hashtags
from vectag.operators.hashtags import rising
from vectag.operators.search import ClusterIndex
from vectag.plans import catalog
from vectag.plans.index import standard_index
from vectag.session import new_scratch_path, path_exists
from vectag.sources import index_store
from vectag.sources.tables import read_table
from vectag.streaming import serve, trending


def _open(spark: SparkSession, folder: str, state: str | None) -> tuple[str, ClusterIndex]:
    """The state folder and the index in it, which is trained and stored at the first start."""
    state = (state or new_scratch_path(spark, "stream")).rstrip("/")
    if not path_exists(spark, f"{state}/index/_index.json"):
        index_store.save_index(standard_index(spark, folder), f"{state}/index")
    return state, index_store.load_index(spark, f"{state}/index")


def recommend_tags_stream(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Recommendations for query vectors as they stream in; retries answered once."""
    state, index = _open(spark, folder, state)
    serve.serve_recommendations(serve.table_stream(spark, folder, "query_photos"), index, f"{state}/answers",
                                f"{state}/checkpoint", catalog.DIM).awaitTermination()
    return serve.read_answers(spark, f"{state}/answers", "query_id bigint, " + serve.RECOMMENDATION_SCHEMA)


def assign_clusters_stream(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Newly crawled photo vectors assigned to the standard index as they stream in."""
    state, index = _open(spark, folder, state)
    serve.assign_stream(serve.table_stream(spark, folder, "photo_features"), index, f"{state}/assigned",
                        f"{state}/checkpoint", catalog.DIM, ["photo_id", "crawled_at"]).awaitTermination()
    return spark.read.parquet(f"{state}/assigned").select("photo_id", "crawled_at", "cluster_id", "distance")


def recommend_requests_stream(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Recommendations for image requests as they stream in; failed ones go to ``errors``."""
    state, index = _open(spark, folder, state)
    serve.serve_image_requests(serve.table_stream(spark, folder, "image_requests"),
                               read_table(spark, folder, "media_files"), index, f"{state}/answers",
                               f"{state}/errors", f"{state}/checkpoint").awaitTermination()
    return serve.read_answers(spark, f"{state}/answers", "request_id bigint, " + serve.RECOMMENDATION_SCHEMA)


def trending_hashtags_stream(spark: SparkSession, folder: str, state: str | None = None,
                             close: bool = True) -> DataFrame:
    """The ten fastest rising hashtags of every week, counted as newly crawled photos stream in.

    Rows up to 30 days late count at once. Later ones are set aside, and the closing run adds them;
    with ``close=False`` the report is what is known without them.
    """
    state = (state or new_scratch_path(spark, "stream")).rstrip("/")
    photos = serve.table_stream(spark, folder, "photo_features")
    trending.count_on_time(photos, f"{state}/on-time", f"{state}/checkpoint").awaitTermination()
    trending.set_late_aside(photos, f"{state}/aside", f"{state}/checkpoint-late").awaitTermination()
    weeks = trending.photo_weeks(spark, f"{state}/on-time", f"{state}/aside" if close else None)
    return rising(weeks, photo_hashtags(read_table(spark, folder, "photo_tags")))

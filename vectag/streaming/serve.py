"""Streaming jobs: answer queries and assign new photos as rows arrive.

The index is fixed before a stream starts (normally loaded from a saved index folder, so
every micro-batch reads stored items instead of retraining). Exactly-once output:

- Deduplication is Spark's streaming ``dropDuplicates``, whose state is part of the
  checkpoint, so a retry that arrives in a later micro-batch adds nothing, also after a
  restart.
- ``foreachBatch`` sinks write each micro-batch to its own ``batch_id=N`` folder with
  overwrite, so a micro-batch replayed after a failure replaces its own output instead
  of adding to it. Plain map pipelines use the file sink, which is exactly-once itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vectag.operators.assign import assign_clusters
from vectag.operators.embed import HistogramEncoder
from vectag.operators.items import valid_vectors
from vectag.operators.recommend import recommend, recommend_for_requests
from vectag.operators.search import ClusterIndex

RECOMMENDATION_SCHEMA = "rank int, tag string, freq bigint, batch_id bigint"


# Most input of one micro-batch. Each costs several jobs, however few rows it has.
BATCH_BYTES = 512 << 20


def table_stream(spark: SparkSession, folder: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream the table stored as ``<folder>/<name>.parquet``: one file, or a folder whose files
    are read as they appear, about ``batch_bytes`` at a time."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    # As a pattern, because a stream refuses the plain path of a single file.
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(f"{path[:-1]}[t]")


def _batch_writer(sink: str, answer: Callable[[DataFrame], DataFrame | tuple[DataFrame, DataFrame]],
                  errors_sink: str | None = None):
    """Write each micro-batch's answers (and errors) to its own ``batch_id=N`` folder.

    The batch is cached, as answering it takes several jobs.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            answers, errors = answer(batch) if errors_sink else (answer(batch), None)
            answers.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
            if errors_sink:
                errors.write.mode("overwrite").parquet(f"{errors_sink}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return write


def _dedup(rows: DataFrame, keys: list[str], time_col: str | None, lateness: str | None) -> DataFrame:
    """Drop repeats of ``keys``. Without ``lateness`` the seen keys are kept for good, so
    any late retry is caught; with it (e.g. ``"7 days"``) state older than the
    watermark on ``time_col`` is dropped, which bounds the state on endless streams."""
    if lateness is None:
        return rows.dropDuplicates(keys)
    return rows.withWatermark(time_col, lateness).dropDuplicatesWithinWatermark(keys)


def serve_recommendations(queries: DataFrame, index: ClusterIndex, sink: str, checkpoint: str,
                          dim: int, n: int = 4, query_id: str = "query_id",
                          available_now: bool = True, time_col: str = "asked_at",
                          lateness: str | None = None) -> StreamingQuery:
    """Answer a stream of query vectors against a fixed index.

    Rows with unusable vectors are skipped; a query id answered once is never answered
    again (within ``lateness`` of the newest ``time_col`` when that is given). Answers
    ``query_id, rank, tag, freq`` are appended under ``sink``.
    """
    cols = [query_id, "vec"] + ([time_col] if lateness else [])
    fresh = _dedup(valid_vectors(queries, dim).select(*cols), [query_id], time_col, lateness)
    fresh = fresh.select(query_id, "vec")
    writer = _batch_writer(sink, lambda b: recommend(b, index, n, query_id=query_id))
    q = fresh.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="10 seconds")
    return q.start()


def serve_image_requests(requests: DataFrame, listing: DataFrame, index: ClusterIndex, sink: str,
                         errors_sink: str, checkpoint: str,
                         encoder_factory: Callable[[], object] = HistogramEncoder, n: int = 4,
                         available_now: bool = True) -> StreamingQuery:
    """Answer a stream of image requests: resolve, encode, route and vote per micro-batch.

    Answers go under ``sink`` and per-request errors (unresolved or undecodable) under
    ``errors_sink``.
    """
    def answer(b):
        return recommend_for_requests(b, listing, index, encoder_factory, n)

    writer = _batch_writer(sink, answer, errors_sink)
    q = requests.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="10 seconds")
    return q.start()


def assign_stream(rows: DataFrame, index: ClusterIndex, sink: str, checkpoint: str, dim: int,
                  keys: list[str], available_now: bool = True, time_col: str | None = None,
                  lateness: str | None = None) -> StreamingQuery:
    """Assign a stream of vectors to the index's non-empty clusters.

    Unusable vectors are skipped and a repeat of ``keys`` adds nothing (within
    ``lateness`` on ``time_col`` when given). Output rows are ``keys..., cluster_id,
    distance`` in a Parquet file sink under ``sink``.
    """
    fresh = _dedup(valid_vectors(rows, dim), keys, time_col, lateness)
    assigned = assign_clusters(fresh, index.non_empty(), "vec", index.metric, keep=keys)
    q = (
        assigned.writeStream.format("parquet").option("path", sink)
        .option("checkpointLocation", checkpoint).outputMode("append")
    )
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="10 seconds")
    return q.start()


def read_answers(spark: SparkSession, sink: str, schema: str | T.StructType) -> DataFrame:
    """Everything a ``foreachBatch`` sink holds, without the ``batch_id`` column."""
    return spark.read.schema(schema).parquet(sink).drop("batch_id")

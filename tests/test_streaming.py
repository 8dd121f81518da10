import os
import shutil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from vectag.operators.items import join_items
from vectag.operators.model import Centroids
from vectag.operators.recommend import recommend
from vectag.operators.search import build_index
from vectag.operators.training import kmeans
from vectag.plans import media, recommend as recommend_jobs, streams
from vectag.plans.index import standard_index
from vectag.sources import index_store
from vectag.streaming import serve


def _write(folder, name, rows):
    table = pa.table({
        "query_id": pa.array([r[0] for r in rows], pa.int64()),
        "vec": pa.array([r[1] for r in rows], pa.list_(pa.float64())),
    })
    pq.write_table(table, f"{folder}/{name}")


def test_stream_restarts_without_loss_or_duplicates(spark, example, tmp_path):
    vectors, tags = example
    items = join_items(vectors, tags)
    init = Centroids(np.arange(2), np.array([[1.0, 0.0], [10.0, 10.0]]))
    res = kmeans(items, init, iterations=1)
    index = build_index(items, res.centroids, res.sizes)

    src = tmp_path / "query_photos.parquet"
    src.mkdir()
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    _write(src, "part-1.parquet", [(1, [3.0, 3.0]), (2, [11.0, 10.0]), (1, [3.0, 3.0])])
    stream = serve.table_stream(spark, str(tmp_path), "query_photos")
    serve.serve_recommendations(stream, index, sink, ckpt, 2, n=2).awaitTermination()

    # A retry of query 1, an invalid row and a new query arrive later; the job restarts.
    _write(src, "part-2.parquet", [(1, [3.0, 3.0]), (3, [1.0, float("nan")]), (4, [0.0, 1.0])])
    stream = serve.table_stream(spark, str(tmp_path), "query_photos")
    serve.serve_recommendations(stream, index, sink, ckpt, 2, n=2).awaitTermination()

    got = serve.read_answers(spark, sink, "query_id bigint, " + serve.RECOMMENDATION_SCHEMA)
    got = sorted((r["query_id"], r["rank"], r["tag"], r["freq"]) for r in got.collect())
    batch = spark.createDataFrame([(1, [3.0, 3.0]), (2, [11.0, 10.0]), (4, [0.0, 1.0])],
                                  "query_id bigint, vec array<double>")
    want = sorted((r["query_id"], r["rank"], r["tag"], r["freq"])
                  for r in recommend(batch, index, 2).collect())
    assert got == want
    shutil.rmtree(src)


def test_many_small_files_are_read_together(spark, tmp_path):
    (tmp_path / "query_photos.parquet").mkdir()
    for i in range(6):
        _write(tmp_path / "query_photos.parquet", f"part-{i}.parquet", [(i, [1.0, 2.0])])
    batches = []
    stream = serve.table_stream(spark, str(tmp_path), "query_photos").writeStream
    stream.foreachBatch(lambda rows, _: batches.append(rows.count())).option(
        "checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start().awaitTermination()
    assert batches == [6]


@pytest.mark.parametrize("job, table, batch_job", [
    (streams.recommend_tags_stream, "query_photos", recommend_jobs.recommend_tags),
    (streams.assign_clusters_stream, "photo_features", None),
    (streams.recommend_requests_stream, "image_requests", media.recommend_from_media),
])
def test_jobs_restart_on_a_growing_table(spark, data_dir, tmp_path, job, table, batch_job):
    """A table stored as a folder gets its second half between two runs of the job."""
    source, folder = f"{data_dir}/sf0.001", tmp_path / "tables"
    folder.mkdir()
    for name in os.listdir(source):
        if name != f"{table}.parquet":
            os.symlink(f"{source}/{name}", folder / name)
    rows = pq.read_table(f"{source}/{table}.parquet")
    (folder / f"{table}.parquet").mkdir()
    half, state = rows.num_rows // 2, str(tmp_path / "state")
    if table == "photo_features":  # the index is trained on the whole table
        index_store.save_index(standard_index(spark, source), f"{state}/index")
    pq.write_table(rows.slice(0, half), folder / f"{table}.parquet" / "part-0.parquet")
    first = job(spark, str(folder), state).count()
    pq.write_table(rows.slice(half), folder / f"{table}.parquet" / "part-1.parquet")
    got = sorted(map(tuple, job(spark, str(folder), state).collect()))
    assert first < len(got)
    assert got == sorted(map(tuple, (batch_job or job)(spark, source).collect()))
    assert got == sorted(map(tuple, job(spark, str(folder), state).collect()))

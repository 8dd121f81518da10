"""Training jobs over the catalog: sampling, k-means variants, mini-batch variants, and
training a saved index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vectag.operators import sampling
from vectag.operators.assign import mean_silhouette
from vectag.operators.recommend import recommend
from vectag.operators.search import build_index
from vectag.operators.training import (
    TrainingResult,
    custom_clusterer as build_with_trainer,
    fit as fit_model,
    kmeans,
    minibatch_kmeans,
    mllib_kmeans_trainer,
)
from vectag.plans import catalog
from vectag.session import new_scratch_path, path_exists, stored
from vectag.sources import index_store
from vectag.sources.tables import read_table
from vectag.sources.text_dumps import (
    parse_feature_lines,
    parse_tag_lines,
    read_tags,
    read_vectors,
    write_dropped,
)

SEED = 42
BATCH_SIZE = 1000
MIN_COSINE = 0.8
MAX_ITERATIONS = 100


def estimate_k(spark: SparkSession, folder: str) -> DataFrame:
    """Number of items and the heuristic k."""
    return sampling.estimate_k_table(catalog.items(spark, folder))


def init_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """The heuristic-k seeded sample of items that starts default training."""
    return sampling.init_centroids_table(catalog.items(spark, folder), None, SEED)


def sample_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The first mini-batch round's sample of 1,000 items."""
    return sampling.sample_batch(catalog.items(spark, folder), BATCH_SIZE, SEED, 1).select("id", "vec")


def _minibatch(spark, folder, **kw) -> TrainingResult:
    return minibatch_kmeans(catalog.items(spark, folder), catalog.initial_centroids(spark, folder),
                            BATCH_SIZE, SEED, **kw)


def minibatch_update_running(spark: SparkSession, folder: str) -> DataFrame:
    """Two mini-batch rounds with running per-centroid counts."""
    res = _minibatch(spark, folder, iterations=2, update="running", final_sizes=False)
    return res.table(spark, with_size=False, with_weight=True)


def minibatch_update_batch_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Two mini-batch rounds where centroids become their batch means."""
    res = _minibatch(spark, folder, iterations=2, update="batch_mean", final_sizes=False)
    return res.table(spark, with_size=False, with_weight=True)


def minibatch_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """Ten mini-batch rounds with running counts."""
    res = _minibatch(spark, folder, iterations=10, update="running", final_sizes=False)
    return res.table(spark, with_size=False, with_weight=True)


def minibatch_rss(spark: SparkSession, folder: str) -> DataFrame:
    """Mini-batch with batch means until the full-data RSS changes by at most 1.0."""
    res = _minibatch(spark, folder, rss_tolerance=1.0, max_iterations=20, update="batch_mean")
    return res.table(spark, with_size=True, with_status=True)


def minibatch_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """Mini-batch with running counts until no centroid turns past cosine 0.8."""
    res = _minibatch(spark, folder, min_cosine=MIN_COSINE, max_iterations=MAX_ITERATIONS,
                     update="running", final_sizes=False)
    return res.table(spark, with_size=False, with_weight=True, with_status=True)


def _lloyd(spark, folder, **kw) -> TrainingResult:
    return kmeans(catalog.items(spark, folder), catalog.initial_centroids(spark, folder), **kw)


def kmeans_rss(spark: SparkSession, folder: str) -> DataFrame:
    """Lloyd k-means until the RSS changes by at most 0.001."""
    res = _lloyd(spark, folder, rss_tolerance=0.001, max_iterations=MAX_ITERATIONS)
    return res.table(spark, with_status=True)


def kmeans_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """Lloyd k-means until no centroid turns past cosine 0.8 (the default rule)."""
    res = _lloyd(spark, folder, min_cosine=MIN_COSINE, max_iterations=MAX_ITERATIONS)
    return res.table(spark, with_status=True)


def kmeans_manhattan(spark: SparkSession, folder: str) -> DataFrame:
    """Three Lloyd rounds where Manhattan distance drives assignment."""
    return _lloyd(spark, folder, iterations=3, metric="manhattan").table(spark)


def training_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per-round k, RSS and least centroid cosine of default-rule training."""
    res = _lloyd(spark, folder, min_cosine=MIN_COSINE, max_iterations=MAX_ITERATIONS)
    return res.history_table(spark)


def fit(spark: SparkSession, folder: str) -> DataFrame:
    """Training by options: mini-batch, heuristic k, seeded start, five rounds."""
    res = fit_model(catalog.items(spark, folder), method="minibatch", k=0, iterations=5,
                    batch_size=BATCH_SIZE, rss_tolerance=0.0, min_cosine=MIN_COSINE, seed=SEED)
    return res.table(spark)


def custom_clusterer(spark: SparkSession, folder: str) -> DataFrame:
    """An index built from MLlib's k-means (k-means||) centroids, heuristic k."""
    items = catalog.stored_items(spark, folder)
    k = sampling.estimate_k(items.count())
    _centroids, assigned = build_with_trainer(items, mllib_kmeans_trainer(k, SEED))
    return assigned.select("id", "cluster_id", "distance")


def _save_and_read(spark: SparkSession, items: DataFrame, res: TrainingResult,
                   path: str | None) -> DataFrame:
    index = build_index(items, res.centroids, res.sizes)
    path = path or new_scratch_path(spark, "index")
    index_store.save_index(index, path)
    return index_store.load_index(spark, path).items.select("id", "cluster_id", "distance")


def train_index(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Default training (heuristic k, seeded start, cosine rule), saved as an index.

    Returns the stored assignment ``id, cluster_id, distance``.
    """
    items = catalog.stored_items(spark, folder)
    res = fit_model(items, method="kmeans", seed=SEED, min_cosine=MIN_COSINE,
                    max_iterations=MAX_ITERATIONS)
    return _save_and_read(spark, items, res, path)


def train_minibatch_index(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Mini-batch training (20 rounds of 10,000 items, running counts), saved as an index."""
    items = catalog.stored_items(spark, folder)
    res = fit_model(items, method="minibatch", iterations=20, batch_size=10_000, seed=SEED)
    return _save_and_read(spark, items, res, path)


def train_index_with_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Default training graded by the mean simplified silhouette: ``n, k, silhouette, band``."""
    items = catalog.stored_items(spark, folder)
    res = fit_model(items, method="kmeans", seed=SEED, min_cosine=MIN_COSINE,
                    max_iterations=MAX_ITERATIONS)
    return mean_silhouette(items.select("vec"), res.centroids, sizes=res.sizes)


def train_index_from_text(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Parse the raw dumps, join them, train from the initial centroids with the cosine
    rule and save the index. Returns ``id, cluster_id, distance``.

    The folder ``dropped`` of the index holds the number of malformed lines per file.
    """
    feats = parse_feature_lines(read_table(spark, folder, "feature_lines"), catalog.DIM, "drop").stored()
    tags = parse_tag_lines(read_table(spark, folder, "tag_lines"), "drop").stored()
    items = stored(feats.rows.join(tags.rows, "id").select("id", "vec", "tags"), "items")
    res = kmeans(items, catalog.initial_centroids(spark, folder), min_cosine=MIN_COSINE,
                 max_iterations=MAX_ITERATIONS)
    path = path or new_scratch_path(spark, "index")
    found = _save_and_read(spark, items, res, path)
    write_dropped([feats, tags], f"{path}/dropped")
    return found


def recommend_from_dumps(queries: DataFrame, feature_path: str, tag_path: str,
                         path: str | None = None) -> DataFrame:
    """The whole run from text dumps on disk: parse both, train with the default options, save
    the index to the new folder ``path`` and recommend hashtags for ``(query_id, vec)``.

    The folder ``dropped`` of the index holds the number of malformed lines per file.
    """
    spark = queries.sparkSession
    path = path or new_scratch_path(spark, "index")
    if path_exists(spark, path):
        raise FileExistsError(f"index path already exists: {path}")
    feats, tags = read_vectors(spark, feature_path, catalog.DIM).stored(), read_tags(spark, tag_path).stored()
    items = stored(feats.rows.join(tags.rows, "id").select("id", "vec", "tags"), "items")
    res = fit_model(items, method="kmeans", seed=SEED, min_cosine=MIN_COSINE, max_iterations=MAX_ITERATIONS)
    index_store.save_index(build_index(items, res.centroids, res.sizes), path)
    write_dropped([feats, tags], f"{path}/dropped")
    return recommend(queries, index_store.load_index(spark, path))


def minibatch_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per-round progress of cosine-rule mini-batch training (running counts): iteration,
    centroids kept, and the least cosine between a centroid's old and new value (RSS is
    only computed by the RSS rule, so it is null here)."""
    res = _minibatch(spark, folder, min_cosine=MIN_COSINE, max_iterations=MAX_ITERATIONS,
                     update="running", final_sizes=False)
    return res.history_table(spark)

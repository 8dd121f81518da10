"""Keeping a catalog and its index in order: clean items, newly crawled photos, drift, accuracy and k."""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectag.functions.hashtags import clean_tag
from vectag.operators import aggregates, search
from vectag.operators.assign import assign_clusters, mean_silhouette
from vectag.operators.items import join_items, valid_vectors
from vectag.operators.predict import hashtag_model, predict_hashtags as predict
from vectag.operators.search import ClusterIndex
from vectag.operators.training import fit, kmeans
from vectag.plans import catalog
from vectag.plans.index import STANDARD_ROUNDS, standard_index
from vectag.session import new_scratch_path, ship_package, stored
from vectag.sources import index_store
from vectag.sources.tables import read_table

# Photos crawled from this time on count as new.
SINCE = "2026-08-01T00:00:00Z"


def clean_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One item per photo: its latest usable vector, and its hashtags merged across spellings."""
    ship_package(spark)

    @F.pandas_udf("array<string>")
    def cleaned(tags: pd.Series) -> pd.Series:
        return tags.map(lambda row: [] if row is None else [clean_tag(t) for t in row if t is not None])

    vectors = catalog.valid_features(spark, folder).groupBy(F.col("photo_id").alias("id")).agg(
        F.max_by("vec", "crawled_at").alias("vec"))
    tags = (
        read_table(spark, folder, "photo_tags")
        .select(F.col("photo_id").alias("id"), F.explode_outer(cleaned("tags")).alias("tag"))
        .groupBy("id").agg(F.collect_set(F.when(F.col("tag") != "", F.col("tag"))).alias("tags"))
    )
    return vectors.join(tags, "id").select("id", "vec", F.array_sort("tags").alias("tags"))


def refreshed(index: ClusterIndex, features: DataFrame, tags: DataFrame) -> ClusterIndex:
    """``index`` with newly crawled photos (id, vec, crawled_at) added or replaced.

    A photo with a usable new row loses its stored items; its latest new row, joined with its
    hashtag rows, goes to the nearest centroids. Centroids don't move.
    """
    latest = stored(valid_vectors(features, index.centroids.dim).groupBy("id").agg(
        F.max_by("vec", "crawled_at").alias("vec")), "new-photos")
    added = assign_clusters(join_items(latest, tags), index.centroids, "vec", index.metric)
    kept = index.items.join(latest.select("id"), "id", "left_anti")
    items = stored(kept.unionByName(added.select(kept.columns)), "refreshed-items")
    counts = {r["cluster_id"]: r["count"] for r in items.groupBy("cluster_id").count().collect()}
    sizes = pd.Series(counts, dtype="int64").reindex(index.centroids.ids, fill_value=0).to_numpy()
    return ClusterIndex(index.centroids, sizes, items, index.metric)


def refresh_index(spark: SparkSession, folder: str, since: str = SINCE, stored_path: str | None = None,
                  path: str | None = None) -> DataFrame:
    """Bring a stored index up to date with the photos crawled since it was made.

    Without ``stored_path``, the standard index of earlier photos is trained and stored first. The
    refreshed index goes to the new folder ``path``. Returns ``id, cluster_id, distance``.
    """
    if stored_path is None:
        stored_path = new_scratch_path(spark, "index")
        earlier = stored(catalog.items(spark, folder, F.col("crawled_at") < since), "items")
        index_store.save_index(standard_index(spark, folder, earlier), stored_path)
    new = read_table(spark, folder, "photo_features").where(F.col("crawled_at") >= since)
    tags = read_table(spark, folder, "photo_tags").select(F.col("photo_id").alias("id"), "tags")
    index = refreshed(index_store.load_index(spark, stored_path), new.withColumnRenamed("photo_id", "id"), tags)
    path = path or new_scratch_path(spark, "index")
    index_store.save_index(index, path)
    return index_store.load_index(spark, path).items.select("id", "cluster_id", "distance")


def index_drift(spark: SparkSession, folder: str, since: str = SINCE) -> DataFrame:
    """How far each cluster moves when the index of earlier photos is retrained on later ones.

    One row per earlier cluster: how far its centroid moved (null if it disappeared), its items
    before and after, and how many of the former left it.
    """
    before, after = (stored(catalog.items(spark, folder, when), "items") for when in (
        F.col("crawled_at") < since, F.col("crawled_at") >= since))
    old = kmeans(before, catalog.initial_centroids(spark, folder), iterations=STANDARD_ROUNDS).centroids
    new = kmeans(after, old, iterations=STANDARD_ROUNDS).centroids
    moves = assign_clusters(before.union(after).select("vec"), old).select(
        "vec", F.col("cluster_id").alias("old_id"))
    if new.k:
        moves = assign_clusters(moves, new, keep=["old_id"]).select("old_id", F.col("cluster_id").alias("new_id"))
    else:
        moves = moves.select("old_id", F.lit(None).cast("int").alias("new_id"))
    pairs = stored(moves.groupBy("old_id", "new_id").count(), "cluster-moves")
    stay = F.coalesce(F.col("old_id") == F.col("new_id"), F.lit(False))
    left = pairs.groupBy(F.col("old_id").alias("cluster_id")).agg(
        F.sum("count").alias("old_size"), F.sum(F.when(stay, 0).otherwise(F.col("count"))).alias("switched"))
    joined = pairs.groupBy(F.col("new_id").alias("cluster_id")).agg(F.sum("count").alias("new_size"))
    target = new.to_dataframe(spark).withColumnRenamed("centroid", "moved_to")
    return (
        old.to_dataframe(spark).join(target, "cluster_id", "left").join(left, "cluster_id", "left")
        .join(joined, "cluster_id", "left")
        .select("cluster_id", search.metric_expression("euclidean")("centroid", "moved_to").alias("moved"),
                *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("old_size", "new_size", "switched")))
    )


def later_photos(spark: SparkSession, folder: str, since: str, earlier: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tagged photos crawled since then that are not among ``earlier`` items: ``(query_id, vec)`` and, stored,
    their own hashtags as ``(query_id, tag)``."""
    later = catalog.valid_features(spark, folder).where(F.col("crawled_at") >= since)
    tags = read_table(spark, folder, "photo_tags").select("photo_id", "tags")
    own = later.select("photo_id").distinct().join(tags, "photo_id").select(
        F.col("photo_id").alias("query_id"), F.explode("tags").alias("tag")).where("tag IS NOT NULL").distinct()
    own = stored(own.join(earlier.select(F.col("id").alias("query_id")), "query_id", "left_anti"), "own-tags")
    queries = later.groupBy(F.col("photo_id").alias("query_id")).agg(F.max_by("vec", "crawled_at").alias("vec"))
    return queries.join(own.select("query_id").distinct(), "query_id"), own


def match_quality(ranked: DataFrame, own: DataFrame) -> DataFrame:
    """One row on how well each query's first five hashtags (query_id, rank, tag) match its own (query_id, tag)."""
    hits = ranked.join(own, ["query_id", "tag"]).groupBy("query_id").agg(
        F.min("rank").alias("first"), F.count("*").alias("found"))
    first, found = F.coalesce("first", F.lit(99)), F.coalesce("found", F.lit(0))
    return own.groupBy("query_id").agg(F.count("*").alias("n_own")).join(hits, "query_id", "left").agg(
        F.count("*").alias("photos"),
        F.avg((first == 1).cast("double")).alias("precision_at_1"),
        F.avg(found / F.col("n_own")).alias("recall_at_5"),
        F.avg((found > 0).cast("double")).alias("accuracy_at_5"))


def _accuracy(nearest: DataFrame, own: DataFrame, n: int) -> DataFrame:
    """One row on how well the hashtags of each query's ``n`` nearest items match its own."""
    ranked = aggregates.rank_tags(aggregates.tag_frequencies(nearest.where(F.col("rank") <= n)), limit=5)
    return match_quality(ranked, own).select(F.lit(n).alias("neighbours"), "*")


def recommendation_accuracy(spark: SparkSession, folder: str, since: str = SINCE,
                            neighbours: tuple[int, ...] = (1, 4, 16)) -> DataFrame:
    """How well recommendations from earlier photos match the hashtags of later ones, per number
    of neighbours: precision of the first tag, and recall and hits among the first five."""
    earlier = stored(catalog.items(spark, folder, F.col("crawled_at") < since), "items")
    index = standard_index(spark, folder, earlier)
    queries, own = later_photos(spark, folder, since, earlier)
    nearest = stored(search.nearest_items(search.route_queries(queries, index), index, max(neighbours)), "neighbours")
    return reduce(DataFrame.unionByName, (_accuracy(nearest, own, n) for n in neighbours))


def publish_better_index(spark: SparkSession, folder: str, since: str = SINCE, current_until: str = "2026-07-01T00:00:00Z",
                         path: str | None = None) -> DataFrame:
    """Compare an index of newer photos with the one in use, and publish it if it recommends at least as well.

    Both are stored in the new folder ``path``, as ``current`` (photos before ``current_until``) and ``candidate`` (before
    ``since``), and answer the same later photos. Without such photos the current index stays in use. Readers find the
    published one with ``index_store.published_version``; the other stays, to go back to.
    """
    path = path or new_scratch_path(spark, "indexes")
    found = {}
    for version, until in (("candidate", since), ("current", current_until)):
        items = stored(catalog.items(spark, folder, F.col("crawled_at") < until), "items")
        index = standard_index(spark, folder, items)
        index_store.save_index(index, f"{path}/{version}")
        if version == "candidate":
            queries, own = later_photos(spark, folder, since, items)
            queries = stored(queries, "queries")
        nearest = search.nearest_items(search.route_queries(queries, index), index, 4)
        found[version] = int(index.sizes.sum()), _accuracy(nearest, own, 4).first()
    old, new = found["current"][1], found["candidate"][1]
    better = new.photos > 0 and new.recall_at_5 >= old.recall_at_5 - 1e-9
    best = "candidate" if better else "current"
    index_store.publish(spark, path, best)
    return spark.createDataFrame(
        [(version, items, row.recall_at_5, row.accuracy_at_5, version == best) for version, (items, row) in found.items()],
        "version string, items bigint, recall_at_5 double, accuracy_at_5 double, published boolean")


def predict_hashtags(spark: SparkSession, folder: str, since: str = SINCE, path: str | None = None) -> DataFrame:
    """Five hashtags for every later photo, from a model of earlier photos that needs no catalog to serve:
    ``photo_id, rank, tag, score``.

    The model is saved in the folder ``model`` of the new folder ``path``. The folder ``recall`` there compares its
    ``recall_at_5`` with ``frequent_recall_at_5``, that of giving every photo the five most frequent hashtags.
    """
    path = path or new_scratch_path(spark, "hashtag-model")
    earlier = stored(catalog.items(spark, folder, F.col("crawled_at") < since), "items")
    hashtag_model(earlier, catalog.DIM).write.mode("errorifexists").parquet(f"{path}/model")
    model = spark.read.parquet(f"{path}/model")
    photos, own = later_photos(spark, folder, since, earlier)
    found = stored(predict(photos, model, id_col="query_id"), "predicted-hashtags")
    frequent = model.orderBy(F.desc("items"), "tag").limit(5).select("tag", F.lit(1).alias("rank"))
    recall = match_quality(found, own).select("photos", "recall_at_5").join(
        match_quality(own.join(F.broadcast(frequent), "tag"), own).select(
            "photos", F.col("recall_at_5").alias("frequent_recall_at_5")), "photos")
    recall.write.parquet(f"{path}/recall")
    return found.withColumnRenamed("query_id", "photo_id")


def compare_cluster_counts(spark: SparkSession, folder: str, counts: tuple[int, ...] = (8, 16, 32, 64)) -> DataFrame:
    """Fit, separation and largest cluster of default training with several cluster counts."""
    items = catalog.stored_items(spark, folder)
    rows = []
    for k in counts:
        found = fit(items, method="kmeans", k=k)
        graded = mean_silhouette(items.select("vec"), found.centroids, sizes=found.sizes).first()
        rows.append((k, int((found.sizes > 0).sum()), found.rounds, int(found.sizes.max(initial=0)),
                     float(found.history[-1]["rss"]), graded["silhouette"]))
    return spark.createDataFrame(
        rows, "k int, clusters int, rounds int, largest bigint, rss double, silhouette double")

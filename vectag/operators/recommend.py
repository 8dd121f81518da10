"""Recommendation: route queries to clusters, pick neighbours, vote their hashtags.

All queries of a table are answered in one distributed job; nothing per query runs on
the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectag.functions import vector_scale
from vectag.operators import aggregates, search
from vectag.operators.embed import HistogramEncoder, embed_media as embed
from vectag.operators.search import ClusterIndex
from vectag.session import stored
from vectag.sources import index_store
from vectag.sources import media as media_src

N_NEIGHBOURS = 4
N_PROBES = 3


def recommend(queries: DataFrame, index: ClusterIndex, n: int = N_NEIGHBOURS, n_probe: int = 1,
              rank_by: str = "query", query_id: str = "query_id") -> DataFrame:
    """Route, find neighbours and vote: ``query_id, rank, tag, freq``.

    ``rank_by="query"`` ranks the members of the probed clusters by distance to the
    query. ``rank_by="centroid"`` uses the n members nearest each cluster's centroid,
    so all queries routed to one cluster share their answer.
    """
    routes = search.route_queries(queries, index, n_probe)
    if rank_by == "query":
        neighbours = search.nearest_items(routes, index, n, query_id)
    elif rank_by == "centroid":
        neighbours = routes.select(query_id, "cluster_id").join(search.central_items(index, n), "cluster_id")
    else:
        raise ValueError("rank_by must be 'query' or 'centroid'")
    return aggregates.rank_tags(aggregates.tag_frequencies(neighbours, query_id), query_id)


def answer_requests(requests: DataFrame, media: DataFrame, index: ClusterIndex,
                    encoder_factory: Callable[[], object] = HistogramEncoder,
                    n: int = N_NEIGHBOURS, scale: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """Recommendations for ``(request_id, uri)`` from ``(uri, content, error)``.

    Every medium is encoded once, its vector multiplied by ``scale``, routed and voted on; the
    answers go back to each request that names it. Returns ``(request_id, rank, tag, freq)``
    and ``(request_id, error)``; a request whose medium is absent is ``undecodable``.
    """
    # Encoding is the expensive step, and both results need it.
    vectors = stored(embed(media, encoder_factory), "media-vectors")
    good = vectors.where("vec IS NOT NULL").select("uri", vector_scale("vec", scale).alias("vec"))
    answers = recommend(good, index, n, query_id="uri")
    recs = requests.join(answers, "uri").select("request_id", "rank", "tag", "freq")
    errors = requests.join(vectors.select("uri", "error", F.lit(True).alias("read")), "uri", "left").select(
        "request_id", F.when(F.col("read").isNull(), "undecodable").otherwise(F.col("error")).alias("error"))
    return recs, errors.where("error IS NOT NULL")


def recommend_for_requests(requests: DataFrame, listing: DataFrame, index: ClusterIndex,
                           encoder_factory: Callable[[], object] = HistogramEncoder,
                           n: int = N_NEIGHBOURS) -> tuple[DataFrame, DataFrame]:
    """Recommendations for image requests that name listed files, and why others got none.

    Returns ``(request_id, rank, tag, freq)`` and ``(request_id, error)``.
    """
    # The wanted files, the answers and the errors all start from here.
    resolved = stored(media_src.resolve_image_requests(requests, listing), "resolved-requests")
    found = resolved.where("status = 'found'").select("request_id", "uri")
    files = media_src.media_from_listing(media_src.files_of(listing, found.select(F.col("uri").alias("path"))))
    recs, errors = answer_requests(found, files, index, encoder_factory, n)
    return recs, errors.unionByName(
        resolved.where("status != 'found'").select("request_id", F.col("status").alias("error")))


def recommend_for_urls(requests: DataFrame, download: Callable[[DataFrame], DataFrame], index: ClusterIndex,
                       encoder_factory: Callable[[], object] = HistogramEncoder,
                       n: int = N_NEIGHBOURS, scale: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """Recommendations for ``(request_id, uri)`` that name images on the web.

    ``download`` turns distinct ``uri`` rows into ``(uri, content, error)``, as
    :func:`vectag.sources.media.fetch_media` does; each address is fetched once.
    """
    return answer_requests(requests, download(requests.select("uri").distinct()), index, encoder_factory, n, scale)


def recommend_from_saved(queries: DataFrame, path: str, n: int = N_NEIGHBOURS, n_probe: int = 1,
                         query_id: str = "query_id", metric=None) -> DataFrame:
    """Recommend from an index stored with ``save_index``, without retraining.

    Queries are routed against the stored centroids first; the distinct probed cluster
    ids (at most k) then become a partition filter, so only those clusters' item files
    are read.
    """
    index = index_store.load_index(queries.sparkSession, path, metric)
    routes = search.route_queries(queries, index, n_probe)
    probed = [r["cluster_id"] for r in routes.select("cluster_id").distinct().collect()
              if r["cluster_id"] is not None]
    pruned = ClusterIndex(index.centroids, index.sizes, search.cluster_members(index, probed),
                          index.metric, clustered=True)
    neighbours = search.nearest_items(routes, pruned, n, query_id)
    return aggregates.rank_tags(aggregates.tag_frequencies(neighbours, query_id), query_id)

"""Brute-force SQL (DuckDB dialect) stating what the catalog jobs return.

Each constant is a complete query over views named like the tables (``photo_features``,
``photo_tags``, ``query_photos``, ``initial_centroids``, ...). They are plain, brute-force
statements of the results (every item against every centroid, training rounds unrolled
one after another), used by the tests to check the distributed jobs on small tables.
"""

from __future__ import annotations

_DIM = 64


def _valid(col: str = "vec") -> str:
    return (f"({col} IS NOT NULL AND len({col}) = {_DIM} AND "
            f"list_bool_and(list_transform({col}, lambda x: x IS NOT NULL AND isfinite(x))))")


FEATURES = f"""feats AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, photo_id, vec, crawl_tag, crawled_at
  FROM photo_features WHERE {_valid()})"""

ITEMS = f"""items AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, f.photo_id AS id, f.vec,
         coalesce(t.tags, []::VARCHAR[]) AS tags
  FROM photo_features f JOIN photo_tags t ON f.photo_id = t.photo_id
  WHERE {_valid('f.vec')})"""

QUERIES = f"""queries AS MATERIALIZED (
  SELECT query_id, any_value(vec) AS vec FROM query_photos WHERE {_valid()} GROUP BY query_id)"""


def _manhattan(a: str, b: str) -> str:
    return f"list_sum(list_transform(range(1, {_DIM} + 1), lambda i: abs({a}[i] - {b}[i])))"


def _assign(name: str, rows: str, centroids: str, key: str = "rid", metric: str = "euclidean") -> str:
    """Nearest centroid of every row: least distance, highest cluster id on ties."""
    dist = ("list_distance(r.vec, c.centroid)" if metric == "euclidean"
            else _manhattan("r.vec", "c.centroid"))
    return f"""{name} AS (
  SELECT {key}, cluster_id, distance FROM (
    SELECT r.{key}, c.cluster_id, {dist} AS distance,
           row_number() OVER (PARTITION BY r.{key} ORDER BY {dist}, c.cluster_id DESC) AS rn
    FROM {rows} r, {centroids} c)
  WHERE rn = 1)"""


def _means(name: str, assigned: str, rows: str) -> str:
    """Element-wise mean vector of every cluster with members."""
    return f"""{name} AS (
  SELECT cluster_id, list(v ORDER BY pos) AS centroid, max(n) AS weight FROM (
    SELECT cluster_id, pos, avg(x) AS v, count(*) AS n FROM (
      SELECT a.cluster_id, unnest(range(1, {_DIM} + 1)) AS pos, unnest(r.vec) AS x
      FROM {assigned} a JOIN {rows} r USING (rid))
    GROUP BY cluster_id, pos)
  GROUP BY cluster_id)"""


def _standard_index_ctes(rounds: int = 3, metric: str = "euclidean") -> str:
    parts = [ITEMS, "c0 AS (SELECT cluster_id, centroid FROM initial_centroids)"]
    for r in range(rounds):
        parts.append(_assign(f"a{r}", "items", f"c{r}", metric=metric))
        parts.append(_means(f"c{r + 1}", f"a{r}", "items"))
    parts.append(_assign("fin", "items", f"c{rounds}", metric=metric))
    parts.append("""idx AS (
  SELECT i.rid, i.id, i.vec, i.tags, f.cluster_id, f.distance,
         array_to_string(i.tags, ' ') AS tag_key
  FROM items i JOIN fin f USING (rid))""")
    parts.append(f"""live AS (
  SELECT c.cluster_id, c.centroid FROM c{rounds} c
  WHERE c.cluster_id IN (SELECT DISTINCT cluster_id FROM fin))""")
    return ",\n".join(parts)


# Items assigned to the centroids of three Lloyd rounds from the initial centroids.
STANDARD_INDEX = _standard_index_ctes(3)

# Each query's four nearest members of its nearest non-empty cluster.
NEIGHBOURS = f"""{QUERIES},
{_assign('routes', 'queries', 'live', 'query_id')},
nb AS (
  SELECT * FROM (
    SELECT q.query_id, x.id, x.tags, x.tag_key, list_distance(q.vec, x.vec) AS distance,
           row_number() OVER (PARTITION BY q.query_id
                              ORDER BY list_distance(q.vec, x.vec), x.id, x.tag_key) AS rank
    FROM queries q JOIN routes r USING (query_id) JOIN idx x ON x.cluster_id = r.cluster_id)
  WHERE rank <= 4)"""

_VOTE = """votes AS (
  SELECT query_id, tag, count(*) AS freq FROM (SELECT query_id, unnest(tags) AS tag FROM nb)
  GROUP BY query_id, tag)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY freq DESC, tag) AS INTEGER)
       AS rank, tag, freq
FROM votes"""

ASSIGN_CLUSTERS_SQL = f"""WITH {FEATURES},
{_assign('a', 'feats', 'initial_centroids')}
SELECT f.photo_id, f.crawled_at, a.cluster_id, a.distance FROM feats f JOIN a USING (rid)"""

CLUSTER_MEANS_SQL = f"""WITH {FEATURES},
{_assign('a', 'feats', 'initial_centroids')},
{_means('m', 'a', 'feats')}
SELECT cluster_id, centroid, weight FROM m"""

CLUSTER_RSS_SQL = f"""WITH {FEATURES},
{_assign('a', 'feats', 'initial_centroids')}
SELECT cluster_id, count(*) AS size, sum(distance * distance) AS rss FROM a GROUP BY ROLLUP (cluster_id)"""

EUCLIDEAN_DISTANCE_SQL = f"""WITH {QUERIES}
SELECT q.query_id, c.cluster_id, list_distance(q.vec, c.centroid) AS distance
FROM queries q, initial_centroids c"""

MANHATTAN_DISTANCE_SQL = f"""WITH {QUERIES}
SELECT q.query_id, c.cluster_id,
       list_sum(list_transform(range(1, {_DIM} + 1), lambda i: abs(q.vec[i] - c.centroid[i]))) AS distance
FROM queries q, initial_centroids c"""

COSINE_SIMILARITY_SQL = f"""WITH {QUERIES}
SELECT q.query_id, c.cluster_id,
       CASE WHEN list_sum(list_transform(q.vec, lambda x: x * x)) = 0
              OR list_sum(list_transform(c.centroid, lambda x: x * x)) = 0 THEN NULL
            ELSE list_cosine_similarity(q.vec, c.centroid) END AS cosine
FROM queries q, initial_centroids c"""

VECTOR_ADD_SQL = f"""WITH {FEATURES}
SELECT crawl_tag, list(s ORDER BY pos) AS total, max(n) AS n_rows FROM (
  SELECT crawl_tag, pos, sum(x) AS s, count(*) AS n FROM (
    SELECT crawl_tag, unnest(range(1, {_DIM} + 1)) AS pos, unnest(vec) AS x FROM feats)
  GROUP BY crawl_tag, pos)
GROUP BY crawl_tag"""

VECTOR_SCALE_SQL = f"""WITH {QUERIES}
SELECT query_id, list_transform(vec, lambda x: x * 0.5) AS vec FROM queries"""

DISTINCT_VECTORS_SQL = f"""WITH {FEATURES}
SELECT list_transform(vec, lambda x: x + 0.0) AS vec, min(photo_id) AS first_id, count(*) AS copies
FROM feats GROUP BY list_transform(vec, lambda x: x + 0.0)"""

VALIDATE_VECTORS_SQL = f"""SELECT photo_id, crawled_at,
  CASE WHEN vec IS NULL THEN 'null'
       WHEN len(vec) <> {_DIM} THEN 'dimension'
       WHEN list_bool_or(list_transform(vec, lambda x: x IS NULL)) THEN 'null_element'
       ELSE 'non_finite' END AS reason
FROM photo_features WHERE NOT {_valid()}"""

JOIN_ITEMS_SQL = f"WITH {ITEMS} SELECT id, vec, tags FROM items"

PROJECT_VECTORS_SQL = f"WITH {ITEMS} SELECT id, vec FROM items"

LOOKUP_ITEMS_SQL = f"""WITH {ITEMS}
SELECT id, vec, tags FROM items
WHERE id IN (SELECT photo_id FROM photo_features WHERE crawl_tag = 'boat')"""

ESTIMATE_K_SQL = f"""WITH {ITEMS}
SELECT count(*) AS n, CAST(greatest(1, floor(sqrt(count(*) // 2))) AS INTEGER) AS k FROM items"""

SAMPLE_BATCH_SQL = f"""WITH {ITEMS}
SELECT id, vec FROM items ORDER BY md5('42:1:' || CAST(id AS VARCHAR)), id, vec LIMIT 1000"""

INIT_CENTROIDS_SQL = f"""WITH {ITEMS},
k AS (SELECT greatest(1, floor(sqrt(count(*) // 2))) AS k FROM items)
SELECT CAST(row_number() OVER (ORDER BY md5('42:' || CAST(id AS VARCHAR)), id, vec) - 1 AS INTEGER)
       AS cluster_id, vec AS centroid
FROM items
QUALIFY row_number() OVER (ORDER BY md5('42:' || CAST(id AS VARCHAR)), id, vec) <= (SELECT k FROM k)"""

READ_MEDIA_SQL = """SELECT path AS uri, content, CASE WHEN length = 0 THEN 'empty' END AS error
FROM media_files
WHERE lower(path) LIKE '%.jpg' OR lower(path) LIKE '%.jpeg' OR lower(path) LIKE '%.png'"""

RESOLVE_IMAGE_REQUESTS_SQL = """WITH r AS (
  SELECT request_id, trim(image_ref, ' \t\n\r') AS ref FROM image_requests),
c AS (
  SELECT request_id,
         CASE WHEN ref IS NULL OR ref = '' THEN NULL
              WHEN lower(ref) LIKE 'http://%' OR lower(ref) LIKE 'https://%' THEN ref
              WHEN ref LIKE '/%' THEN 'file:' || ref ELSE ref END AS uri,
         CASE WHEN ref IS NULL OR ref = '' THEN 'invalid'
              WHEN lower(ref) LIKE 'http://%' OR lower(ref) LIKE 'https://%' THEN 'remote'
              ELSE 'local' END AS kind
  FROM r)
SELECT c.request_id, c.uri,
       CASE WHEN c.kind <> 'local' THEN c.kind WHEN m.path IS NOT NULL THEN 'found' ELSE 'missing' END
         AS status,
       CASE WHEN c.kind = 'local' THEN m.length END AS length
FROM c LEFT JOIN media_files m ON c.uri = m.path"""

KMEANS_FIXED_SQL = f"""WITH {STANDARD_INDEX}
SELECT c.cluster_id, c.centroid, count(f.rid) AS size
FROM c3 c LEFT JOIN fin f ON f.cluster_id = c.cluster_id GROUP BY c.cluster_id, c.centroid"""

CLUSTER_LISTS_SQL = f"""WITH {STANDARD_INDEX}
SELECT cluster_id, count(*) AS size, list(id ORDER BY id) AS ids FROM idx GROUP BY cluster_id"""

CLUSTER_MEMBERS_SQL = f"""WITH {STANDARD_INDEX}
SELECT id, cluster_id, tags FROM idx WHERE cluster_id IN (0, 1, 2)"""

CENTRAL_ITEMS_SQL = f"""WITH {STANDARD_INDEX}
SELECT cluster_id, CAST(rank AS INTEGER) AS rank, id, distance, tags FROM (
  SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY round(distance, 9), id, tag_key)
         AS rank FROM idx)
WHERE rank <= 4"""

CLUSTER_TAG_PROFILES_SQL = f"""WITH {STANDARD_INDEX},
votes AS (
  SELECT cluster_id, tag, count(*) AS freq FROM (SELECT cluster_id, unnest(tags) AS tag FROM idx)
  GROUP BY cluster_id, tag)
SELECT * FROM (
  SELECT cluster_id,
         CAST(row_number() OVER (PARTITION BY cluster_id ORDER BY freq DESC, tag) AS INTEGER) AS rank,
         tag, freq FROM votes)
WHERE rank <= 10"""

ROUTE_QUERIES_SQL = f"""WITH {STANDARD_INDEX}, {QUERIES},
{_assign('routes', 'queries', 'live', 'query_id')}
SELECT query_id, cluster_id, distance FROM routes"""

ROUTE_QUERIES_MULTI_PROBE_SQL = f"""WITH {STANDARD_INDEX}, {QUERIES}
SELECT * FROM (
  SELECT q.query_id,
         CAST(row_number() OVER (PARTITION BY q.query_id
                                 ORDER BY list_distance(q.vec, c.centroid), c.cluster_id DESC)
              AS INTEGER) AS probe,
         c.cluster_id, list_distance(q.vec, c.centroid) AS distance
  FROM queries q, live c)
WHERE probe <= 3"""

CANDIDATE_ITEMS_SQL = f"""WITH {STANDARD_INDEX}, {QUERIES},
{_assign('routes', 'queries', 'live', 'query_id')}
SELECT q.query_id, x.id, x.cluster_id, list_distance(x.vec, q.vec) AS distance
FROM queries q JOIN routes r USING (query_id) JOIN idx x ON x.cluster_id = r.cluster_id"""

NEAREST_ITEMS_SQL = f"""WITH {STANDARD_INDEX}, {NEIGHBOURS}
SELECT query_id, CAST(rank AS INTEGER) AS rank, id, distance, tags FROM nb"""

NEIGHBOUR_IDS_SQL = f"""WITH {STANDARD_INDEX}, {NEIGHBOURS}
SELECT query_id, CAST(rank AS INTEGER) AS rank, id FROM nb"""

NEAREST_ITEM_TAGS_SQL = f"""WITH {STANDARD_INDEX}, {NEIGHBOURS}
SELECT query_id, CAST(pos AS INTEGER) AS pos, tags[pos] AS tag FROM (
  SELECT query_id, tags, unnest(range(1, len(tags) + 1)) AS pos FROM nb WHERE rank = 1)"""

TAG_FREQUENCIES_SQL = f"""WITH {STANDARD_INDEX}, {NEIGHBOURS}
SELECT query_id, tag, count(*) AS freq FROM (SELECT query_id, unnest(tags) AS tag FROM nb)
GROUP BY query_id, tag"""

RECOMMEND_TAGS_SQL = f"""WITH {STANDARD_INDEX}, {NEIGHBOURS},
{_VOTE}"""

EXACT_NEAREST_ITEMS_SQL = f"""WITH {ITEMS}, {QUERIES}
SELECT query_id, CAST(rank AS INTEGER) AS rank, id, distance, tags FROM (
  SELECT q.query_id, i.id, i.tags, list_distance(q.vec, i.vec) AS distance,
         row_number() OVER (PARTITION BY q.query_id
                            ORDER BY list_distance(q.vec, i.vec), i.id, array_to_string(i.tags, ' '))
           AS rank
  FROM queries q, items i)
WHERE rank <= 4"""

def _silhouette(rows: str, live: str, key: str = "rid") -> str:
    """a and b: distances to the nearest and second-nearest centroid of ``live``."""
    return f"""ranked AS (
  SELECT r.{key}, c.cluster_id, list_distance(r.vec, c.centroid) AS d,
         row_number() OVER (PARTITION BY r.{key}
                            ORDER BY list_distance(r.vec, c.centroid), c.cluster_id DESC) AS rn
  FROM {rows} r, {live} c),
sil AS (
  SELECT {key}, max(CASE WHEN rn = 1 THEN cluster_id END) AS cluster_id,
         max(CASE WHEN rn = 1 THEN d END) AS a, max(CASE WHEN rn = 2 THEN d END) AS b
  FROM ranked WHERE rn <= 2 GROUP BY {key}),
scored AS (
  SELECT {key}, cluster_id, a,
         CASE WHEN b IS NULL OR greatest(a, b) = 0 THEN NULL ELSE (b - a) / greatest(a, b) END
           AS silhouette
  FROM sil)"""


_FEATURE_SILHOUETTE = f"""{FEATURES},
{_assign('a0', 'feats', 'initial_centroids')},
live0 AS (SELECT * FROM initial_centroids WHERE cluster_id IN (SELECT cluster_id FROM a0)),
{_silhouette('feats', 'live0')}"""

POINT_SILHOUETTE_SQL = f"""WITH {_FEATURE_SILHOUETTE}
SELECT f.photo_id, f.crawled_at, s.cluster_id, s.silhouette FROM feats f JOIN scored s USING (rid)"""

MEAN_SILHOUETTE_SQL = f"""WITH {_FEATURE_SILHOUETTE}
SELECT count(*) AS n, avg(silhouette) AS silhouette,
       CASE WHEN avg(silhouette) IS NULL THEN NULL WHEN avg(silhouette) <= 0 THEN 'poor'
            WHEN avg(silhouette) <= 0.5 THEN 'fair' ELSE 'good' END AS band
FROM scored"""

CENTROID_SIMILARITY_SQL = f"""WITH {FEATURES},
{_assign('a', 'feats', 'initial_centroids')},
{_means('m', 'a', 'feats')},
p AS (
  SELECT c.cluster_id,
         CASE WHEN list_sum(list_transform(c.centroid, lambda x: x * x)) = 0
                OR list_sum(list_transform(m.centroid, lambda x: x * x)) = 0 THEN NULL
              ELSE list_cosine_similarity(c.centroid, m.centroid) END AS cosine
  FROM initial_centroids c JOIN m USING (cluster_id))
SELECT cluster_id, cosine, coalesce(cosine < 0.8, false) AS below FROM p"""

VECTOR_DIVIDE_SQL = f"""WITH {FEATURES}
SELECT crawl_tag, list(s / n ORDER BY pos) AS mean FROM (
  SELECT crawl_tag, pos, sum(x) AS s, count(*) AS n FROM (
    SELECT crawl_tag, unnest(range(1, {_DIM} + 1)) AS pos, unnest(vec) AS x FROM feats)
  GROUP BY crawl_tag, pos)
GROUP BY crawl_tag"""

CENTROID_RESIDUALS_SQL = f"""WITH {FEATURES},
{_assign('a', 'feats', 'initial_centroids')}
SELECT f.photo_id, f.crawled_at, a.cluster_id,
       list_transform(range(1, {_DIM} + 1), lambda i: f.vec[i] - c.centroid[i]) AS residual
FROM feats f JOIN a USING (rid) JOIN initial_centroids c ON c.cluster_id = a.cluster_id"""

CLUSTER_SUMMARY_SQL = f"""WITH {STANDARD_INDEX},
{_silhouette('items', 'live')}
SELECT cluster_id, count(*) AS size, sum(a * a) AS rss, avg(silhouette) AS silhouette
FROM scored GROUP BY cluster_id"""

RECOMMEND_TAGS_CENTROID_RANK_SQL = f"""WITH {STANDARD_INDEX}, {QUERIES},
{_assign('routes', 'queries', 'live', 'query_id')},
central AS (
  SELECT * FROM (
    SELECT cluster_id, id, tags,
           row_number() OVER (PARTITION BY cluster_id ORDER BY round(distance, 9), id, tag_key) AS rank
    FROM idx)
  WHERE rank <= 4),
nb AS (SELECT r.query_id, c.tags FROM routes r JOIN central c USING (cluster_id)),
{_VOTE}"""

RECOMMEND_TAGS_MULTI_PROBE_SQL = f"""WITH {STANDARD_INDEX}, {QUERIES},
probes AS (
  SELECT query_id, cluster_id FROM (
    SELECT q.query_id, c.cluster_id,
           row_number() OVER (PARTITION BY q.query_id
                              ORDER BY list_distance(q.vec, c.centroid), c.cluster_id DESC) AS probe
    FROM queries q, live c)
  WHERE probe <= 3),
nb AS (
  SELECT * FROM (
    SELECT q.query_id, x.tags,
           row_number() OVER (PARTITION BY q.query_id
                              ORDER BY list_distance(q.vec, x.vec), x.id, x.tag_key) AS rank
    FROM queries q JOIN probes p USING (query_id) JOIN idx x ON x.cluster_id = p.cluster_id)
  WHERE rank <= 4),
{_VOTE}"""

RECOMMEND_TAGS_EXACT_SQL = f"""WITH {ITEMS}, {QUERIES},
nb AS (
  SELECT * FROM (
    SELECT q.query_id, i.tags,
           row_number() OVER (PARTITION BY q.query_id
                              ORDER BY list_distance(q.vec, i.vec), i.id, array_to_string(i.tags, ' '))
             AS rank
    FROM queries q, items i)
  WHERE rank <= 4),
{_VOTE}"""

RECOMMEND_FOR_UNTAGGED_PHOTOS_SQL = f"""WITH {STANDARD_INDEX},
untagged AS MATERIALIZED (
  SELECT photo_id AS query_id, arg_max(vec, crawled_at) AS vec FROM photo_features
  WHERE {_valid()} AND photo_id NOT IN (SELECT photo_id FROM photo_tags)
  GROUP BY photo_id),
{_assign('routes', 'untagged', 'live', 'query_id')},
nb AS (
  SELECT * FROM (
    SELECT q.query_id, x.tags,
           row_number() OVER (PARTITION BY q.query_id
                              ORDER BY list_distance(q.vec, x.vec), x.id, x.tag_key) AS rank
    FROM untagged q JOIN routes r USING (query_id) JOIN idx x ON x.cluster_id = r.cluster_id)
  WHERE rank <= 4),
votes AS (
  SELECT query_id, tag, count(*) AS freq FROM (SELECT query_id, unnest(tags) AS tag FROM nb)
  GROUP BY query_id, tag)
SELECT query_id AS photo_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY freq DESC, tag) AS INTEGER) AS rank,
       tag, freq
FROM votes"""

KMEANS_MANHATTAN_SQL = f"""WITH {_standard_index_ctes(3, "manhattan")}
SELECT c.cluster_id, c.centroid, count(f.rid) AS size
FROM c3 c LEFT JOIN fin f ON f.cluster_id = c.cluster_id GROUP BY c.cluster_id, c.centroid"""


def _minibatch_ctes(rounds: int, update: str) -> str:
    """Mini-batch rounds of 1,000 items (seed 42) from the initial centroids."""
    parts = [ITEMS, "m0 AS (SELECT cluster_id, centroid, CAST(0 AS BIGINT) AS weight FROM initial_centroids)"]
    for r in range(1, rounds + 1):
        parts.append(f"""b{r} AS (
  SELECT rid, vec FROM items ORDER BY md5('42:{r}:' || CAST(id AS VARCHAR)), id, vec LIMIT 1000)""")
        parts.append(_assign(f"ba{r}", f"b{r}", f"m{r - 1}"))
        parts.append(f"""bs{r} AS (
  SELECT cluster_id, list(s ORDER BY pos) AS s, max(n) AS m FROM (
    SELECT cluster_id, pos, sum(x) AS s, count(*) AS n FROM (
      SELECT a.cluster_id, unnest(range(1, {_DIM} + 1)) AS pos, unnest(b.vec) AS x
      FROM ba{r} a JOIN b{r} b USING (rid))
    GROUP BY cluster_id, pos)
  GROUP BY cluster_id)""")
        if update == "running":
            new = (f"list_transform(range(1, {_DIM} + 1), lambda i: "
                   f"(c.weight * c.centroid[i] + s.s[i]) / (c.weight + s.m))")
            weight = "c.weight + coalesce(s.m, 0)"
        else:
            new = f"list_transform(range(1, {_DIM} + 1), lambda i: s.s[i] / s.m)"
            weight = "coalesce(s.m, 0)"
        parts.append(f"""m{r} AS (
  SELECT c.cluster_id, CASE WHEN s.m IS NULL THEN c.centroid ELSE {new} END AS centroid,
         CAST({weight} AS BIGINT) AS weight
  FROM m{r - 1} c LEFT JOIN bs{r} s USING (cluster_id))""")
    return ",\n".join(parts)


MINIBATCH_UPDATE_RUNNING_SQL = f"""WITH {_minibatch_ctes(2, "running")}
SELECT cluster_id, centroid, weight FROM m2"""

MINIBATCH_UPDATE_BATCH_MEAN_SQL = f"""WITH {_minibatch_ctes(2, "batch_mean")}
SELECT cluster_id, centroid, weight FROM m2"""

MINIBATCH_FIXED_SQL = f"""WITH {_minibatch_ctes(10, "running")}
SELECT cluster_id, centroid, weight FROM m10"""

READ_TAG_LINES_SQL = """WITH l AS (
  SELECT list_filter(string_split(regexp_replace(line, '\r$', ''), ' '), lambda f: f <> '') AS fields,
         regexp_replace(line, '\r$', '') AS text
  FROM tag_lines)
SELECT CAST(fields[1] AS BIGINT) AS id, fields[2:] AS tags FROM l
WHERE text <> '' AND len(fields) > 0 AND regexp_full_match(fields[1], '-?[0-9]+')
  AND TRY_CAST(fields[1] AS BIGINT) IS NOT NULL"""

SEARCH_RECALL_SQL = f"""WITH {STANDARD_INDEX}, {QUERIES},
exact AS (
  SELECT DISTINCT query_id, id FROM (
    SELECT q.query_id, i.id,
           row_number() OVER (PARTITION BY q.query_id
                              ORDER BY list_distance(q.vec, i.vec), i.id, array_to_string(i.tags, ' '))
             AS rank
    FROM queries q, items i)
  WHERE rank <= 4),
probes AS (
  SELECT q.query_id, c.cluster_id,
         row_number() OVER (PARTITION BY q.query_id
                            ORDER BY list_distance(q.vec, c.centroid), c.cluster_id DESC) AS probe
  FROM queries q, live c),
ranked AS (
  SELECT q.query_id, x.id, p.probe,
         row_number() OVER (PARTITION BY q.query_id, p.probe <= 1
                            ORDER BY list_distance(q.vec, x.vec), x.id, x.tag_key) AS rank1,
         row_number() OVER (PARTITION BY q.query_id
                            ORDER BY list_distance(q.vec, x.vec), x.id, x.tag_key) AS rank3
  FROM queries q JOIN probes p USING (query_id) JOIN idx x ON x.cluster_id = p.cluster_id
  WHERE p.probe <= 3),
one AS (SELECT DISTINCT query_id, id FROM ranked WHERE probe = 1 AND rank1 <= 4),
three AS (SELECT DISTINCT query_id, id FROM ranked WHERE rank3 <= 4),
per_query AS (
  SELECT e.query_id, count(o.id) / count(*) AS r1, count(t.id) / count(*) AS r3
  FROM exact e LEFT JOIN one o USING (query_id, id) LEFT JOIN three t USING (query_id, id)
  GROUP BY e.query_id)
SELECT count(*) AS queries, avg(r1) AS recall_one_probe, avg(r3) AS recall_three_probes FROM per_query"""

# Query name -> brute-force SQL.
SQL_BY_QUERY = {
    "assign_clusters": ASSIGN_CLUSTERS_SQL,
    "cluster_means": CLUSTER_MEANS_SQL,
    "cluster_rss": CLUSTER_RSS_SQL,
    "euclidean_distance": EUCLIDEAN_DISTANCE_SQL,
    "manhattan_distance": MANHATTAN_DISTANCE_SQL,
    "cosine_similarity": COSINE_SIMILARITY_SQL,
    "vector_add": VECTOR_ADD_SQL,
    "vector_scale": VECTOR_SCALE_SQL,
    "distinct_vectors": DISTINCT_VECTORS_SQL,
    "validate_vectors": VALIDATE_VECTORS_SQL,
    "join_items": JOIN_ITEMS_SQL,
    "project_vectors": PROJECT_VECTORS_SQL,
    "lookup_items": LOOKUP_ITEMS_SQL,
    "estimate_k": ESTIMATE_K_SQL,
    "sample_batch": SAMPLE_BATCH_SQL,
    "init_centroids": INIT_CENTROIDS_SQL,
    "read_media": READ_MEDIA_SQL,
    "resolve_image_requests": RESOLVE_IMAGE_REQUESTS_SQL,
    "kmeans_fixed": KMEANS_FIXED_SQL,
    "cluster_lists": CLUSTER_LISTS_SQL,
    "cluster_members": CLUSTER_MEMBERS_SQL,
    "central_items": CENTRAL_ITEMS_SQL,
    "cluster_tag_profiles": CLUSTER_TAG_PROFILES_SQL,
    "route_queries": ROUTE_QUERIES_SQL,
    "route_queries_multi_probe": ROUTE_QUERIES_MULTI_PROBE_SQL,
    "candidate_items": CANDIDATE_ITEMS_SQL,
    "nearest_items": NEAREST_ITEMS_SQL,
    "neighbour_ids": NEIGHBOUR_IDS_SQL,
    "nearest_item_tags": NEAREST_ITEM_TAGS_SQL,
    "tag_frequencies": TAG_FREQUENCIES_SQL,
    "recommend_tags": RECOMMEND_TAGS_SQL,
    "exact_nearest_items": EXACT_NEAREST_ITEMS_SQL,
    "point_silhouette": POINT_SILHOUETTE_SQL,
    "mean_silhouette": MEAN_SILHOUETTE_SQL,
    "centroid_similarity": CENTROID_SIMILARITY_SQL,
    "vector_divide": VECTOR_DIVIDE_SQL,
    "centroid_residuals": CENTROID_RESIDUALS_SQL,
    "cluster_summary": CLUSTER_SUMMARY_SQL,
    "recommend_tags_centroid_rank": RECOMMEND_TAGS_CENTROID_RANK_SQL,
    "recommend_tags_multi_probe": RECOMMEND_TAGS_MULTI_PROBE_SQL,
    "recommend_tags_exact": RECOMMEND_TAGS_EXACT_SQL,
    "recommend_for_untagged_photos": RECOMMEND_FOR_UNTAGGED_PHOTOS_SQL,
    "kmeans_manhattan": KMEANS_MANHATTAN_SQL,
    "minibatch_update_running": MINIBATCH_UPDATE_RUNNING_SQL,
    "minibatch_update_batch_mean": MINIBATCH_UPDATE_BATCH_MEAN_SQL,
    "minibatch_fixed": MINIBATCH_FIXED_SQL,
    "read_tag_lines": READ_TAG_LINES_SQL,
    "search_recall": SEARCH_RECALL_SQL,
}

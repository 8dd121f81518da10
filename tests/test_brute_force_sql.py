"""Each job checked against its brute-force SQL (DuckDB) on the small and the odd tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from vectag.plans import index, media, recommend, brute_force_sql, text_import, training, vectors

MODULES = [index, media, recommend, text_import, training, vectors]
TABLES = ["photo_features", "photo_tags", "query_photos", "initial_centroids", "media_files",
          "image_requests", "feature_lines", "tag_lines"]


def _job(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if fn is not None and fn.__module__ == m.__name__:
            return fn
    raise KeyError(name)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


@pytest.mark.parametrize("scale", os.environ.get("BRUTE_FORCE_SQL_SCALES", "sf0.001,odd").split(","))
@pytest.mark.parametrize("name", sorted(brute_force_sql.SQL_BY_QUERY))
def test_job_matches_brute_force_sql(spark, data_dir, scale, name):
    folder = os.path.join(data_dir, scale)
    cols, want = _duck(folder, brute_force_sql.SQL_BY_QUERY[name])
    df = _job(name)(spark, folder)
    assert df.columns == cols
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    assert sorted(got, key=_key) == sorted(want, key=_key)

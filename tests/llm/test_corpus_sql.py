"""Corpus jobs against the SQL that states what they return."""

import duckdb
import pytest

from vectag.llm import brute_force_sql, jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (jobs.exact_duplicates, brute_force_sql.EXACT_DUPLICATES_SQL),
    (jobs.similar_vectors, brute_force_sql.SIMILAR_VECTORS_SQL),
])
def test_job_equals_sql(spark, data_dir, scale, job, sql):
    folder, con = f"{data_dir}/{scale}", duckdb.connect()
    for table in ("documents", "embeddings"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    found = job(spark, folder)
    wanted = con.execute(sql)
    assert found.columns == [column[0] for column in wanted.description]
    assert sorted(map(tuple, found.collect())) == sorted(wanted.fetchall())

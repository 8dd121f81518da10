import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[4]")
        .appName("vectag-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        path = tempfile.mkdtemp(prefix="vectag-test-ckpt-")
        session.conf.set("spark.checkpoint.dir", path)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


@pytest.fixture(scope="session")
def example(spark):
    """The small worked example: eight photos, two starting centroids, one query."""
    from pyspark.sql import types as T

    vec_t = T.ArrayType(T.DoubleType())
    vectors = spark.createDataFrame(
        [(1, [0.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 2.0]), (4, [3.0, 2.0]),
         (5, [10.0, 10.0]), (6, [12.0, 10.0]), (7, [5.0, 5.0])],
        T.StructType([T.StructField("id", T.LongType()), T.StructField("vec", vec_t)]))
    tags = spark.createDataFrame(
        [(1, ["sea", "sun"]), (2, ["sea", "sand"]), (3, ["sun", "sun", "boat"]),
         (4, ["boat", "sea"]), (5, ["snow"]), (6, []), (8, ["orphan"])],
        "id bigint, tags array<string>")
    return vectors, tags

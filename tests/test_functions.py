import math

from pyspark.sql import functions as F

from vectag import functions as V


def _one(spark, expr, a, b=None):
    if b is None:
        df = spark.createDataFrame([(a,)], "a array<double>")
    else:
        df = spark.createDataFrame([(a, b)], "a array<double>, b array<double>")
    return df.select(expr.alias("x")).first()["x"]


def test_distances_match_worked_example(spark):
    q = [3.0, 3.0]
    points = {1: [0.0, 0.0], 2: [1.0, 0.0], 3: [0.0, 2.0], 4: [3.0, 2.0]}
    euclid = [4.242641, 3.605551, 3.162278, 1.0]
    manhattan = [6.0, 5.0, 4.0, 1.0]
    for (i, p), e, m in zip(points.items(), euclid, manhattan):
        assert round(_one(spark, V.euclidean_distance("a", "b"), q, p), 6) == e
        assert _one(spark, V.manhattan_distance("a", "b"), q, p) == m


def test_cosine_null_for_zero_vector(spark):
    assert _one(spark, V.cosine_similarity("a", "b"), [0.0, 0.0], [1.0, 2.0]) is None
    c = _one(spark, V.cosine_similarity("a", "b"), [1.0, 0.0], [1.0, 1.0])
    assert math.isclose(c, 1 / math.sqrt(2))


def test_mismatched_lengths_give_null(spark):
    assert _one(spark, V.euclidean_distance("a", "b"), [1.0, 2.0], [1.0]) is None


def test_arithmetic(spark):
    assert _one(spark, V.vector_add("a", "b"), [1.0, 2.0], [3.0, 4.0]) == [4.0, 6.0]
    assert _one(spark, V.vector_subtract("a", "b"), [1.0, 2.0], [3.0, 4.0]) == [-2.0, -2.0]
    assert _one(spark, V.vector_scale("a", 0.5), [1.0, 3.0]) == [0.5, 1.5]
    df = spark.createDataFrame([([2.0, 4.0], 2), ([1.0], 0)], "a array<double>, n int")
    out = [r["x"] for r in df.select(V.vector_divide("a", "n").alias("x")).collect()]
    assert out == [[1.0, 2.0], None]


def test_format_vector(spark):
    df = spark.createDataFrame([([1.0, 2.5],), ([0.0, 1.23e-4, 1e7, 9999999.0],), ([],)],
                               "a array<double>")
    out = [r["t"] for r in df.select(V.format_vector("a").alias("t")).collect()]
    assert out == ["{1.0,2.5,}", "{0.0,1.23E-4,1.0E7,9999999.0,}", "{}"]


def test_validity_and_reasons(spark):
    rows = [(None,), ([1.0],), ([1.0, None],), ([1.0, float("nan")],), ([1.0, float("inf")],),
            ([0.0, 0.0],), ([],)]
    df = spark.createDataFrame(rows, "a array<double>")
    out = df.select(V.is_valid_vector("a", 2).alias("ok"),
                    V.vector_reject_reason("a", 2).alias("why")).collect()
    assert [r["ok"] for r in out] == [False, False, False, False, False, True, False]
    assert [r["why"] for r in out] == ["null", "dimension", "null_element", "non_finite",
                                       "non_finite", None, "dimension"]


def test_tag_key(spark):
    df = spark.createDataFrame([(["a", "b"],), (None,)], "t array<string>")
    assert [r[0] for r in df.select(V.tag_key("t")).collect()] == ["a b", ""]
    assert F is not None

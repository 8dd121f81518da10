import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from vectag.plans import text_import, training
from vectag.sources import text_dumps
from vectag.sources.text_dumps import parse_feature_lines, parse_tag_lines, read_lines


def _lines(spark, *lines):
    return spark.createDataFrame([("f.txt", i + 1, l) for i, l in enumerate(lines)],
                                 "file string, line_no bigint, line string")


def test_feature_lines(spark):
    lines = _lines(spark, "id,x1,x2", "7.9,1,2", "9007199254740993,3, 4", "1,x,3", "1,2,3,\r",
                   "", "5,1e2,-0.5", "6,NaN,1", "7,1,2,3", "8,,1", "-2.5,1,2")
    parsed = parse_feature_lines(lines, dim=2)
    rows = sorted((r["id"], r["vec"]) for r in parsed.rows.collect())
    assert rows == [(-2, [1.0, 2.0]), (1, [2.0, 3.0]), (5, [100.0, -0.5]), (7, [1.0, 2.0]),
                    (9007199254740993, [3.0, 4.0])]
    assert {r["file"]: r["dropped"] for r in parsed.rejects_per_file().collect()} == {"f.txt": 4}


def test_feature_lines_fail_mode(spark):
    lines = _lines(spark, "1,2,3", "1,x,3")
    with pytest.raises((PySparkException, Py4JJavaError)):
        parse_feature_lines(lines, dim=2, on_error="fail").rows.collect()


def test_tag_lines(spark):
    lines = _lines(spark, "1 sea  sun ", "2\tsea sky", "3", "x sea", "4 Sea #sea café\r", "",
                   "99999999999999999999 a", "  5 a")
    parsed = parse_tag_lines(lines)
    rows = sorted((r["id"], r["tags"]) for r in parsed.rows.collect())
    assert rows == [(1, ["sea", "sun"]), (3, []), (4, ["Sea", "#sea", "café"]), (5, ["a"])]
    assert parsed.rejects.count() == 3


def test_read_lines_numbers_lines(spark, tmp_path):
    p = tmp_path / "dump.txt"
    p.write_text("a\nb\r\n\nc\n")
    got = [(r["line_no"], r["line"]) for r in read_lines(spark, str(p)).orderBy("line_no").collect()]
    assert got == [(1, "a"), (2, "b\r"), (3, ""), (4, "c")]


def test_read_dump_files(spark, tmp_path):
    from vectag.sources.text_dumps import read_tags, read_vectors

    # Made-up dump files for the test.
    (tmp_path / "f.csv").write_text("id,a,b\n1,0.5,1\n2,x,1\n3.9,2,2,\n")
    (tmp_path / "t.txt").write_text("1 sea  sun\nbad sea\n3\n")
    vecs = read_vectors(spark, str(tmp_path / "f.csv"), dim=2)
    assert sorted((r["id"], r["vec"]) for r in vecs.rows.collect()) == [(1, [0.5, 1.0]), (3, [2.0, 2.0])]
    assert vecs.rejects.count() == 1
    tags = read_tags(spark, str(tmp_path / "t.txt"))
    assert sorted((r["id"], r["tags"]) for r in tags.rows.collect()) == [(1, ["sea", "sun"]), (3, [])]


def test_line_numbers_across_splits(spark, tmp_path):
    # Made-up text files, read in tiny splits so that each file spans several tasks.
    texts = {"a.txt": "".join(f"line {i}\n" for i in range(1, 60)) + "\r\n\nlast",
             "b.txt": "one\ntwo\n"}
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "37")
    try:
        got = sorted((r["file"].rsplit("/", 1)[-1], r["line_no"], r["line"])
                     for r in read_lines(spark, str(tmp_path)).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = []
    for name, text in texts.items():
        parts = text.split("\n")
        if parts[-1] == "":
            parts = parts[:-1]
        want += [(name, i + 1, line) for i, line in enumerate(parts)]
    assert got == sorted(want)


def test_only_one_carriage_return_is_dropped(spark):
    lines = spark.createDataFrame([("f", 1, "1,2.5\r"), ("f", 2, "1,2.5\r\r"), ("f", 3, "7 a\r")],
                                  "file string, line_no bigint, line string")
    parsed = text_dumps.parse_feature_lines(lines.where("line_no < 3"), 1)
    assert [tuple(r) for r in parsed.rows.collect()] == [(1, [2.5])]
    assert [tuple(r) for r in parsed.rejects_per_file().collect()] == [("f", 1)]
    ids = spark.createDataFrame([("f", 1, "7\r\r"), ("f", 2, "7\r")], lines.schema)
    assert text_dumps.parse_tag_lines(ids).rows.count() == 1


def test_jobs_store_what_they_dropped(spark, data_dir, tmp_path):
    folder = str(tmp_path / "tables")
    # Deliberately corrupted lines, made up for the test, join those of the tables.
    broken = {"feature_lines": "12,x,1.5", "tag_lines": "twelve sea sun", "initial_centroids": None}
    for name, line in broken.items():
        table = spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet")
        if line:
            table = table.unionByName(spark.createDataFrame([("made-up.txt", 1, line)], table.schema))
        table.write.parquet(f"{folder}/{name}.parquet")
    features = text_import.read_feature_lines(spark, folder, dropped_path=str(tmp_path / "f"))
    tags = text_import.read_tag_lines(spark, folder, dropped_path=str(tmp_path / "t"))
    assert features.count() and tags.count()
    stored = {name: sorted(map(tuple, spark.read.parquet(str(tmp_path / name)).collect())) for name in "ft"}
    assert stored["f"] == sorted(map(tuple, text_import.feature_lines_dropped(spark, folder).collect()))
    assert stored["t"] == sorted(map(tuple, text_import.tag_lines_dropped(spark, folder).collect()))
    assert ("made-up.txt", 1) in stored["f"] and ("made-up.txt", 1) in stored["t"]
    training.train_index_from_text(spark, folder, str(tmp_path / "index"))
    both = sorted(map(tuple, spark.read.parquet(str(tmp_path / "index" / "dropped")).collect()))
    assert both == sorted(stored["f"] + stored["t"])

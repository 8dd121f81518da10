import pytest

from vectag.operators.embed import HistogramEncoder, embed_media, is_decodable_image
from vectag.sources.media import fetch_media, media_from_listing, resolve_image_requests

# Made-up file bytes for the tests: a minimal JPEG-marked body, a PNG signature and junk.
JPEG = b"\xff\xd8\xff\xe0" + bytes(range(40)) + b"\xff\xd9"
PNG = b"\x89PNG\r\n\x1a\n" + b"\x00" * 10
JUNK = b"not an image"


@pytest.fixture(scope="module")
def listing(spark):
    rows = [("file:/up/a.jpg", len(JPEG), JPEG), ("file:/up/b.PNG", len(PNG), PNG),
            ("file:/up/c.jpeg", 0, b""), ("file:/up/d.jpg", len(JUNK), JUNK),
            ("file:/up/e.txt", 3, b"abc"), ("file:/up/copy.jpg", len(JPEG), JPEG)]
    return spark.createDataFrame(rows, "path string, length bigint, content binary")


def test_media_from_listing(listing):
    rows = {r["uri"]: r["error"] for r in media_from_listing(listing).collect()}
    assert rows == {"file:/up/a.jpg": None, "file:/up/b.PNG": None, "file:/up/c.jpeg": "empty",
                    "file:/up/d.jpg": None, "file:/up/copy.jpg": None}


def test_embed_with_stand_in_encoder(listing):
    out = {r["uri"]: r for r in embed_media(media_from_listing(listing), HistogramEncoder).collect()}
    assert out["file:/up/c.jpeg"]["error"] == "empty" and out["file:/up/c.jpeg"]["vec"] is None
    assert out["file:/up/d.jpg"]["error"] == "undecodable"
    vec = out["file:/up/a.jpg"]["vec"]
    assert len(vec) == 64 and abs(sum(vec) - 1.0) < 1e-12
    assert vec[0] == sum(1 for b in JPEG if b % 64 == 0) / len(JPEG)
    assert out["file:/up/copy.jpg"]["vec"] == vec
    assert is_decodable_image(PNG) and not is_decodable_image(JUNK)


def test_resolve_requests(spark, listing):
    req = spark.createDataFrame(
        [(1, " file:/up/a.jpg "), (2, "/up/b.PNG"), (3, "HTTPS://x.example/p.jpg"), (4, None),
         (5, "   "), (6, "/up/none.jpg"), (7, "file:/up/A.jpg")],
        "request_id bigint, image_ref string")
    out = {r["request_id"]: (r["uri"], r["status"], r["length"])
           for r in resolve_image_requests(req, listing).collect()}
    assert out == {
        1: ("file:/up/a.jpg", "found", len(JPEG)),
        2: ("file:/up/b.PNG", "found", len(PNG)),
        3: ("HTTPS://x.example/p.jpg", "remote", None),
        4: (None, "invalid", None),
        5: (None, "invalid", None),
        6: ("file:/up/none.jpg", "missing", None),
        7: ("file:/up/A.jpg", "missing", None),
    }


def test_fetch_media_records_errors(spark):
    body = JPEG

    def fake_fetcher(timeout):
        # A made-up fetcher standing in for the network: one URL works, others fail.
        def fetch(url):
            if url.endswith("ok.jpg"):
                return body
            raise TimeoutError(f"timed out after {timeout}s")

        return fetch

    uris = spark.createDataFrame([("https://h.example/ok.jpg",), ("https://h.example/ok.jpg",),
                                  ("http://h.example/slow.jpg",), ("file:/local.jpg",)], "uri string")
    out = {r["uri"]: r for r in fetch_media(uris, fake_fetcher, timeout=1.0).collect()}
    assert set(out) == {"https://h.example/ok.jpg", "http://h.example/slow.jpg"}
    assert bytes(out["https://h.example/ok.jpg"]["content"]) == JPEG
    assert out["http://h.example/slow.jpg"]["error"].startswith("TimeoutError")


def test_read_media_from_files(spark, tmp_path):
    from vectag.sources.media import read_media

    # Made-up files for the test.
    (tmp_path / "sub").mkdir()
    (tmp_path / "sub" / "a.JPG").write_bytes(JPEG)
    (tmp_path / "b.png").write_bytes(PNG)
    (tmp_path / "c.jpeg").write_bytes(b"")
    (tmp_path / "notes.txt").write_bytes(b"text")
    rows = {r["uri"].rsplit("/", 1)[-1]: (bytes(r["content"]), r["error"])
            for r in read_media(spark, str(tmp_path)).collect()}
    # Spark's file sources skip zero-length files, so the empty upload is not listed.
    assert rows == {"a.JPG": (JPEG, None), "b.png": (PNG, None)}


def test_onnx_encoder_runs_on_executors(spark):
    import functools
    import os

    import numpy as np
    import onnxruntime

    from vectag.operators.embed import OnnxEncoder

    model = os.path.join(os.path.dirname(onnxruntime.__file__), "datasets", "sigmoid.onnx")

    def decode(content):
        # A made-up decoder for the test: the first 20 bytes as a 4 x 5 image.
        if not content.startswith(b"\xff\xd8\xff"):
            raise ValueError("not a JPEG")
        return np.frombuffer(content[:20].ljust(20, b"\0"), dtype=np.uint8).reshape(4, 5) / 255.0

    # Made-up file bytes: three JPEG-marked files (the sample model takes batches of 3),
    # one junk file and one empty file.
    files = [(f"f{i}.jpg", JPEG[:4] + bytes([i * 40]) * 30 + JPEG[-2:]) for i in range(3)]
    files += [("junk.jpg", JUNK), ("empty.jpg", b"")]
    media = spark.createDataFrame(files, "uri string, content binary").coalesce(1)
    factory = functools.partial(OnnxEncoder, model, decode, None, 3)
    out = {r["uri"]: r for r in embed_media(media, factory).collect()}
    for uri, content in files[:3]:
        x = np.frombuffer(content[:20], dtype=np.uint8).astype(np.float32) / 255.0
        assert np.allclose(out[uri]["vec"], 1 / (1 + np.exp(-x)), atol=1e-6)
    assert out["junk.jpg"]["vec"] is None and out["junk.jpg"]["error"].startswith("undecodable")
    assert out["empty.jpg"]["error"] == "empty"

"""Picture decoding against pictures the test makes, and recommendations for pictures against plain NumPy."""

import os
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from vectag.operators.pictures import COLOUR_DEVIATION, COLOUR_MEAN, decode_png, network_input
from vectag.plans import media
from vectag.sources import index_store


def _png(pixels, colour, filters=(0,), palette=None, interlaced=0):
    """A made-up PNG file whose lines use the given filters in turn, written value by value."""
    height, width, step = pixels.shape
    flat = pixels.reshape(height, -1).astype(int)
    data = bytearray()
    for r in range(height):
        kind = filters[r % len(filters)]
        data.append(kind)
        for i in range(width * step):
            a = flat[r, i - step] if i >= step else 0
            b = flat[r - 1, i] if r else 0
            c = flat[r - 1, i - step] if r and i >= step else 0
            paeth = min((a, b, c), key=lambda v: abs(a + b - c - v))
            data.append((flat[r, i] - (0, a, b, (a + b) // 2, paeth)[kind]) % 256)

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    packed = zlib.compress(bytes(data))
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, colour, 0, 0, interlaced))
            + (chunk(b"PLTE", palette) if palette else b"") + chunk(b"IDAT", packed[:9]) + chunk(b"IDAT", packed[9:])
            + chunk(b"IEND", b""))


@pytest.mark.parametrize("filters", [(0,), (1,), (2,), (3,), (4,), (4, 3, 0, 2, 1)])
@pytest.mark.parametrize("colour, channels", [(0, 1), (2, 3), (4, 2), (6, 4)])
def test_decode_png(filters, colour, channels):
    pixels = np.random.default_rng(colour).integers(0, 256, (11, 7, channels))
    want = pixels[..., :3] if channels > 2 else np.repeat(pixels[..., :1], 3, axis=2)
    assert np.array_equal(decode_png(_png(pixels, colour, filters)), want)


def test_decode_palette():
    places = np.array([[[0], [2]], [[1], [1]]])
    colours = np.arange(9).reshape(3, 3)
    assert np.array_equal(decode_png(_png(places, 3, palette=bytes(range(9)))), colours[places[..., 0]])


def test_unusable_pictures():
    whole = _png(np.zeros((3, 3, 3)), 2)
    for content, reason in [(b"<html>", "not a PNG"), (whole[:-20], "truncated"), (whole[:20], "truncated"),
                            (_png(np.zeros((3, 3, 3)), 2, interlaced=1), "unsupported"),
                            (whole.replace(b"IDAT", b"iDAT"), "damaged")]:
        with pytest.raises(ValueError, match=reason):
            decode_png(content)


def test_network_input():
    pixels = np.random.default_rng(1).integers(0, 256, (256, 300, 3))
    middle = (pixels[16:240, 38:262] / 255 - COLOUR_MEAN) / COLOUR_DEVIATION
    assert np.allclose(network_input(_png(pixels, 2)), middle.transpose(2, 0, 1), atol=1e-5)
    # Twice the size, every pixel repeated: the same picture up to the mixing of neighbours.
    plain = np.broadcast_to(np.arange(0, 200, 2).reshape(-1, 1, 1), (100, 120, 3))
    small, large = (network_input(_png(p, 2)) for p in (plain, plain.repeat(2, 0).repeat(2, 1)))
    assert small.shape == large.shape == (3, 224, 224) and abs(small - large).max() < 0.02


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_recommend_from_pictures(spark, data_dir, tmp_path, name):
    folder, path = os.path.join(data_dir, name), str(tmp_path / "index")
    got = defaultdict(list)
    for r in sorted(media.recommend_from_pictures(spark, folder, path).collect(), key=lambda r: r.rank):
        got[r.uri].append((r.tag, r.freq))
    files = pq.read_table(f"{folder}/photo_images.parquet").to_pylist()
    vectors = {r.uri: (r.vec, r.error) for r in media.embed_media_with_model(spark, folder).collect()}
    errors = {r.uri: r.error for r in spark.read.parquet(f"{path}/errors").collect()}
    assert errors == {f["path"]: vectors[f["path"]][1] for f in files if vectors[f["path"]][1]}
    assert all((vec is None) != (error is None) and len(vec or [0] * 4096) == 4096 for vec, error in vectors.values())

    tags = defaultdict(list)
    for r in pq.read_table(f"{folder}/photo_tags.parquet").to_pylist():
        tags[r["photo_id"]].append(r["tags"] or [])
    items = [(f["photo_id"], np.array(vectors[f["path"]][0]), t) for f in files if vectors[f["path"]][0] is not None
             and f["photo_id"] is not None for t in tags[f["photo_id"]]]
    index = index_store.load_index(spark, path)
    assert Counter(i for i, *_ in items) == Counter(r.id for r in index.items.select("id").collect())
    centroids = index.centroids.to_dataframe(spark).collect()

    def cluster(vec):
        return min((np.linalg.norm(vec - np.array(c.centroid)), -c.cluster_id) for c in centroids)[1]

    for f in files:
        vec = vectors[f["path"]][0]
        if f["photo_id"] is None and vec is not None:
            vec = np.array(vec)
            near = sorted(((round(np.linalg.norm(vec - v), 9), i, " ".join(x or "" for x in t)), n)
                          for n, (i, v, t) in enumerate(items) if cluster(v) == cluster(vec))[:4]
            votes = Counter(tag for _, n in near for tag in items[n][2])
            assert got.pop(f["path"], []) == sorted(votes.items(), key=lambda v: (-v[1], v[0] or ""))
    assert not got
    with pytest.raises(FileExistsError):
        media.recommend_from_pictures(spark, folder, path)

"""Turning media into feature vectors with a user-supplied encoder, in batches on executors.

An encoder factory is called once per task and returns an object with
``encode(contents: list[bytes]) -> list[tuple[vector | None, error | None]]``. A file
the encoder cannot read gets its error and a null vector; it never fails the job.

:class:`HistogramEncoder` is a deterministic stand-in with no dependencies: it checks
the JPEG or PNG signature and describes the bytes by a histogram. It exercises the same
distributed plumbing as a real image network and suits tests and dry runs.
:class:`OnnxEncoder` runs an ONNX image model with ``onnxruntime``, given a decoder from
bytes to an image array.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from vectag.session import ship_package

EMBEDDING_SCHEMA = T.StructType([
    T.StructField("uri", T.StringType()),
    T.StructField("vec", T.ArrayType(T.DoubleType())),
    T.StructField("error", T.StringType()),
])

# Files encoded before their vectors leave the Python worker, so that long vectors don't pile up.
ROWS_AT_ONCE = 256

# File signatures: JPEG start (FF D8 FF) and end (FF D9) markers, and the PNG signature.
JPEG_START = b"\xff\xd8\xff"
JPEG_END = b"\xff\xd9"
PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"


def is_decodable_image(content: bytes) -> bool:
    """True for content with JPEG start and end markers or the PNG signature."""
    return (content.startswith(JPEG_START) and content.endswith(JPEG_END)) or content.startswith(
        PNG_SIGNATURE)


class HistogramEncoder:
    """Stand-in encoder: element i is the share of content bytes whose value mod ``dim``
    equals i. Empty content is ``empty``; content without an image signature is
    ``undecodable``."""

    def __init__(self, dim: int = 64):
        self.dim = dim

    def encode(self, contents: list[bytes | None]) -> list[tuple[list[float] | None, str | None]]:
        out = []
        for content in contents:
            if content is None or len(content) == 0:
                out.append((None, "empty"))
            elif not is_decodable_image(content):
                out.append((None, "undecodable"))
            else:
                b = np.frombuffer(content, dtype=np.uint8)
                hist = np.bincount(b % self.dim, minlength=self.dim).astype(np.float64)
                out.append(((hist / len(b)).tolist(), None))
        return out


class OnnxEncoder:
    """Encoder that runs an ONNX image model on executors.

    ``decode(content) -> float32 array`` shaped as the model's input (without the batch
    axis) must be supplied; :mod:`vectag.operators.pictures` has one for PNG. The output
    named ``output_name`` (the first by default) is flattened into the vector. ``model`` is
    the path of an ONNX file or its bytes. Pass it to :func:`embed_media` as
    ``functools.partial(OnnxEncoder, model, decode)`` so that each task loads the model once.
    """

    def __init__(self, model: str | bytes, decode: Callable[[bytes], np.ndarray],
                 output_name: str | None = None, batch_size: int = 32):
        import onnxruntime as ort

        options = ort.SessionOptions()
        options.intra_op_num_threads = 1  # a task has one core
        self.session = ort.InferenceSession(model, options, providers=["CPUExecutionProvider"])
        self.input_name = self.session.get_inputs()[0].name
        self.output_name = output_name or self.session.get_outputs()[0].name
        self.decode, self.batch_size = decode, batch_size

    def encode(self, contents):
        out: list = [None] * len(contents)
        ready, arrays = [], []
        for i, content in enumerate(contents):
            if content is None or len(content) == 0:
                out[i] = (None, "empty")
                continue
            try:
                arrays.append(np.asarray(self.decode(content), dtype=np.float32))
                ready.append(i)
            except Exception as exc:  # a file the decoder rejects gets its error
                out[i] = (None, f"undecodable: {exc}")
        for s in range(0, len(ready), self.batch_size):
            idx = ready[s:s + self.batch_size]
            batch = np.stack(arrays[s:s + self.batch_size])
            result = self.session.run([self.output_name], {self.input_name: batch})[0]
            for j, i in enumerate(idx):
                out[i] = (result[j].reshape(-1).astype(np.float64).tolist(), None)
        return out


class _Embed:
    def __init__(self, encoder_factory):
        self.encoder_factory = encoder_factory

    def __call__(self, batches):
        encoder = self.encoder_factory()
        for pdf in (b.iloc[i:i + ROWS_AT_ONCE] for b in batches for i in range(0, len(b), ROWS_AT_ONCE)):
            contents = [bytes(c) if c is not None else None for c in pdf["content"]]
            pre = pdf["error"].tolist() if "error" in pdf else [None] * len(pdf)
            todo = [i for i, e in enumerate(pre) if e is None]
            results = encoder.encode([contents[i] for i in todo]) if todo else []
            vecs: list = [None] * len(pdf)
            errs: list = list(pre)
            for i, (vec, err) in zip(todo, results):
                vecs[i], errs[i] = vec, err
            yield pd.DataFrame({"uri": pdf["uri"].to_numpy(), "vec": vecs, "error": errs})


def embed_media(media: DataFrame, encoder_factory: Callable[[], object]) -> DataFrame:
    """Encode ``uri, content[, error]`` rows into ``uri, vec, error`` with the encoder.

    Runs as ``mapInPandas``: the encoder is built once per task and fed many files at
    a time. Rows that already carry an error are passed through unencoded.
    """
    ship_package(media.sparkSession)
    cols = ["uri", "content"] + (["error"] if "error" in media.columns else [])
    return media.select(*cols).mapInPandas(_Embed(encoder_factory), EMBEDDING_SCHEMA)

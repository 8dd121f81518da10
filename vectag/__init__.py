"""vectag: cluster feature vectors and recommend hashtags from similar photos, on Spark.

The library is organised by what each part does:

- ``vectag.functions``: column expressions over vector columns (distances, cosine,
  element-wise arithmetic, validation, text form).
- ``vectag.sources``: parsing raw text dumps, media listings and downloads, and the
  on-disk index format (save and load).
- ``vectag.operators``: table-level jobs such as nearest-centroid assignment, k-means
  and mini-batch k-means training, cluster statistics, neighbour search and tag voting.
- ``vectag.plans``: end-to-end jobs over a folder of Parquet tables.
- ``vectag.streaming``: the same jobs fed by Structured Streaming sources.
"""

__version__ = "0.1.0"

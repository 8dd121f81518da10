"""Column expressions over vector columns (``array<double>``)."""

from vectag.functions.vectors import (
    cosine_similarity,
    dot,
    euclidean_distance,
    format_vector,
    is_valid_vector,
    manhattan_distance,
    norm,
    tag_key,
    vector_add,
    vector_divide,
    vector_reject_reason,
    vector_scale,
    vector_subtract,
)

__all__ = [
    "cosine_similarity",
    "dot",
    "euclidean_distance",
    "format_vector",
    "is_valid_vector",
    "manhattan_distance",
    "norm",
    "tag_key",
    "vector_add",
    "vector_divide",
    "vector_reject_reason",
    "vector_scale",
    "vector_subtract",
]

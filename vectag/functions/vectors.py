"""Vector arithmetic as native Spark expressions.

Every function takes and returns ``Column`` objects, so it runs inside the JVM and can be
used in ``select``, ``where`` or ``agg`` like any built-in function. Sums run left to
right over the elements, which is also the order the NumPy kernels in
``vectag.operators.kernels`` use, so both paths give the same doubles.

Vectors of different lengths are not cut to the shorter one: ``zip_with`` pads with null
and the result is null. Validate vectors first with :func:`is_valid_vector`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_INF = float("inf")


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)


def euclidean_distance(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Square root of the summed squared element differences."""
    return F.sqrt(_sum(F.zip_with(_col(a), _col(b), lambda x, y: (x - y) * (x - y))))


def manhattan_distance(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Sum of the absolute element differences."""
    return _sum(F.zip_with(_col(a), _col(b), lambda x, y: F.abs(x - y)))


def dot(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Dot product."""
    return _sum(F.zip_with(_col(a), _col(b), lambda x, y: x * y))


def norm(a: ColumnOrName) -> Column:
    """Euclidean norm."""
    return F.sqrt(_sum(F.transform(_col(a), lambda x: x * x)))


def cosine_similarity(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Dot product over the product of the norms; null when either vector is all zeros."""
    na, nb = norm(a), norm(b)
    return F.when((na == 0) | (nb == 0), F.lit(None).cast("double")).otherwise(
        dot(a, b) / (na * nb)
    )


def cosine_distance(a: ColumnOrName, b: ColumnOrName) -> Column:
    """One minus the cosine similarity, to 12 decimal places; 1 when either vector is all zeros."""
    return F.round(1 - F.coalesce(cosine_similarity(a, b), F.lit(0.0)), 12)


def vector_add(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Element-wise sum."""
    return F.zip_with(_col(a), _col(b), lambda x, y: x + y)


def vector_subtract(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Element-wise difference ``a - b``."""
    return F.zip_with(_col(a), _col(b), lambda x, y: x - y)


def vector_scale(a: ColumnOrName, s: ColumnOrName | float) -> Column:
    """Every element multiplied by ``s``."""
    factor = F.lit(float(s)) if isinstance(s, (int, float)) else _col(s)
    return F.transform(_col(a), lambda x: x * factor)


def vector_divide(a: ColumnOrName, n: ColumnOrName | int) -> Column:
    """Every element divided by the integer ``n``; null (not an error) when ``n`` is 0."""
    count = F.lit(int(n)) if isinstance(n, int) else _col(n)
    return F.when(count == 0, F.lit(None)).otherwise(
        F.transform(_col(a), lambda x: x / count.cast("double"))
    )


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(_INF))


def is_valid_vector(v: ColumnOrName, dim: int) -> Column:
    """True when the vector has ``dim`` elements, all of them non-null and finite."""
    v = _col(v)
    return F.coalesce(
        v.isNotNull() & (F.size(v) == dim) & F.forall(v, _finite), F.lit(False)
    )


def vector_reject_reason(v: ColumnOrName, dim: int) -> Column:
    """First reason a vector cannot be used, or null when it can.

    The checks run in this order: ``null`` (no vector), ``dimension`` (not ``dim``
    elements, including empty), ``null_element`` and ``non_finite`` (NaN or infinite).
    """
    v = _col(v)
    return (
        F.when(v.isNull(), F.lit("null"))
        .when(F.size(v) != dim, F.lit("dimension"))
        .when(F.exists(v, lambda x: x.isNull()), F.lit("null_element"))
        .when(F.exists(v, lambda x: ~_finite(x)), F.lit("non_finite"))
    )


def format_vector(v: ColumnOrName) -> Column:
    """Text form ``{x1,x2,...,}``: braces, and a comma after every element.

    Elements use Java's ``Double.toString`` form, which Spark's string cast produces:
    the shortest decimal that reads back as the same double, plain notation from 0.001
    up to 10^7 and ``E`` notation outside it.
    """
    return F.concat(
        F.lit("{"),
        F.array_join(F.transform(_col(v), lambda x: F.concat(x.cast("string"), F.lit(","))), ""),
        F.lit("}"),
    )


def tag_key(tags: ColumnOrName) -> Column:
    """A tag list joined with single spaces (empty for null), used to break ranking ties."""
    return F.concat_ws(" ", F.coalesce(_col(tags), F.array().cast("array<string>")))

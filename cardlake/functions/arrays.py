"""Array-column expressions with n-d array semantics: shape, indexing, slicing and arithmetic.

An n-d array is a nested ``ArrayType`` column, one array per row. Every
function is a JVM higher-order function (``transform``, ``zip_with``,
``aggregate``), evaluated row by row without leaving the JVM. Out-of-range
indexes give null rather than an error.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.functions.text import col_of

_OPS = {"add": operator.add, "sub": operator.sub, "mul": operator.mul}


def array_build(cols: Sequence, ndmin: int = 1) -> Column:
    """Pack values into an array, then wrap it until it has at least ``ndmin`` axes."""
    out = F.array(*[col_of(c) for c in cols])
    for _ in range(ndmin - 1):
        out = F.array(out)
    return out


def array_full(shape: Sequence[int], value) -> Column:
    """A constant array of the given shape (zeros, ones or any value)."""
    out = F.lit(value)
    for n in reversed(list(shape)):
        out = F.array_repeat(out, n)
    return out


def array_rank(dtype: T.DataType) -> int:
    """Number of nested array axes of a column type."""
    rank = 0
    while isinstance(dtype, T.ArrayType):
        rank, dtype = rank + 1, dtype.elementType
    return rank


def element_type(dtype: T.DataType) -> str:
    while isinstance(dtype, T.ArrayType):
        dtype = dtype.elementType
    return dtype.simpleString()


def array_length(c) -> Column:
    """Number of elements on the first axis; 0 for a null array."""
    return F.coalesce(F.size(col_of(c)), F.lit(0)).cast("int")


def null_elements(c) -> Column:
    """Number of null elements on the first axis; 0 for a null array."""
    return F.coalesce(F.size(F.filter(col_of(c), lambda x: x.isNull())), F.lit(0)).cast("int")


def array_at(c, *indexes: int) -> Column:
    """Zero-based element access along successive axes; negative indexes count from the end."""
    out = col_of(c)
    for i in indexes:
        out = F.try_element_at(out, F.lit(i + 1 if i >= 0 else i))
    return out


def _slice_axis(arr: Column, start: int | None, stop: int | None, step: int) -> Column:
    n = F.size(arr)
    least, most = (F.lit(0), n) if step > 0 else (F.lit(-1), n - 1)

    def bound(at: int | None, default: Column) -> Column:
        if at is None:
            return default
        return F.greatest(F.least(F.lit(at) if at >= 0 else n + at, most), least)

    first, end = (bound(start, least), bound(stop, most)) if step > 0 else (bound(start, most), bound(stop, least))
    if step > 0:
        return F.filter(arr, lambda x, i: (i >= first) & (i < end) & ((i - first) % step == 0))
    kept = F.filter(arr, lambda x, i: (i <= first) & (i > end) & ((first - i) % -step == 0))
    return F.reverse(kept)


def array_slice(c, *slices: tuple[int | None, int | None, int]) -> Column:
    """Python-style ``[start:stop:step]`` per axis; later axes apply to every sub-array."""
    def apply(arr: Column, specs):
        if not specs:
            return arr
        start, stop, step = specs[0]
        cut = _slice_axis(arr, start, stop, step or 1)
        return cut if len(specs) == 1 else F.transform(cut, lambda sub: apply(sub, specs[1:]))
    return apply(col_of(c), list(slices))


def array_gather(c, rows: Sequence[int], cols: Sequence[int]) -> Column:
    """Elements of a 2-d array at paired coordinates ``(rows[k], cols[k])``."""
    return F.array(*[array_at(c, r, k) for r, k in zip(rows, cols)])


def array_diagonal(c, n: int) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.try_element_at(F.try_element_at(col_of(c), i + 1), i + 1))


def array_reshape(c, rows: int, cols: int) -> Column:
    """A flat array as a ``rows`` x ``cols`` matrix in row-major order."""
    return F.transform(F.sequence(F.lit(0), F.lit(rows - 1)), lambda i: F.slice(col_of(c), i * cols + 1, cols))


def _divide(x: Column, y: Column) -> Column:
    return F.when(y != 0, x / y)


def array_elementwise(a, b, op: str) -> Column:
    """Element-wise add, sub, mul or div of two equal-length arrays; null when lengths differ.

    An element is null where either input is null, and for div also where the divisor is 0.
    """
    fn = _divide if op == "div" else _OPS[op]
    left, right = col_of(a), col_of(b)
    return F.when(F.size(left) == F.size(right), F.zip_with(left, right, fn))


def array_scalar(c, op: str, value, depth: int = 1) -> Column:
    """Apply ``op`` with a scalar to every element of a ``depth``-axis array."""
    fn = _divide if op == "div" else _OPS[op]
    if depth <= 1:
        return F.transform(col_of(c), lambda x: fn(x, F.lit(value)))
    return F.transform(col_of(c), lambda sub: array_scalar(sub, op, value, depth - 1))


def array_total(c, depth: int = 1) -> Column:
    """Sum over all axes; null if any element is null."""
    flat = col_of(c)
    for _ in range(depth - 1):
        flat = F.flatten(flat)
    return F.aggregate(flat, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def array_dot(a, b) -> Column:
    """Inner product of two equal-length vectors; null if lengths differ or any product is null."""
    return array_total(array_elementwise(a, b, "mul"))


def as_double(c) -> Column:
    return col_of(c).cast("array<double>")

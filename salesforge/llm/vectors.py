"""Vectors as whole numbers, so that sums, products and distances are exact."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F


def usable(vector: Column, size: int | None = None) -> Column:
    """True for a vector without null or non-finite components and, if given, of this ``size``."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above infinity
    fits = vector.isNotNull() & finite
    return fits & (F.size(vector) == size) if size is not None else fits


def whole_components(vectors: pa.Array, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of each component, a row per vector.

    Shorter vectors are filled up with zeros.  Components are held within the
    largest range for which products and squared distances of whole vectors fit
    a 64-bit integer: 2**27 for 64 components.
    """
    lengths = vectors.value_lengths().to_numpy()
    width = int(lengths.max(initial=0))
    values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    limit = math.isqrt(2**60 // max(width, 1))
    values = values.clip(-limit, limit).astype(np.int64)
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` and ``b``, in the fastest number type that holds them."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    largest = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * width
    kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
    return a.astype(kind) @ b.astype(kind).T

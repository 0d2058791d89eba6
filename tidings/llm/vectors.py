"""Vectors of a table as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Whole numbers up to this size have squared distances that doubles hold exactly, in up to 64 components.
MOST_CELL = 1 << 22


def finite_vectors(df: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows of ``df`` whose vector has components, none of them null, NaN or infinite."""
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return df.where((F.size(vector) > 0) & sound)


def whole_vectors(df: DataFrame, size: int, scale: int) -> DataFrame:
    """``df`` with the column ``cells``: floor(scale * x) of every component x of ``embedding``.

    Vectors of another size, with null or non-finite components, or so large
    that their distances would not fit whole numbers exactly are left out.
    """
    within = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < MOST_CELL, F.lit(False)))
    cells = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return df.where((F.size("embedding") == size) & within).withColumn("cells", cells)


def matrix(lists: pa.Array, size: int) -> np.ndarray:
    """Lists of ``size`` numbers each, as the rows of a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)

"""Vector operations on short arrays of doubles, such as a location's hourly profile or monthly series."""

from operator import add, mul, sub

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, transform, zip_with

from cabcordon.functions.arithmetic import collection_literal


def array_literal(values: np.ndarray) -> Column:
    """Convert a NumPy vector to a literal array of doubles, or a matrix to an array of rows."""
    return collection_literal(
        values.tolist(), "array<" * values.ndim + "double" + ">" * values.ndim
    )


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two vectors."""
    return aggregate(zip_with(left, right, mul), lit(0.0), add)


def matrix_vector_product(matrix: np.ndarray, vector: Column | str) -> Column:
    """Multiply a constant matrix by a vector column."""
    return transform(array_literal(matrix), lambda row: dot(row, vector))


def squared_distance(left: Column | str, right: Column | str) -> Column:
    """Return the squared Euclidean distance between two vectors."""
    return aggregate(
        zip_with(left, right, sub), lit(0.0), lambda acc, diff: acc + diff * diff
    )

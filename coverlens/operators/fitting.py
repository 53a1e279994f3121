"""Helpers for preparing MLlib training data."""

from collections.abc import Sequence
from math import ceil, sqrt

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coverlens.functions.sql import double_array
from coverlens.workspace import checkpoint_reliably

# A fit runs hundreds of short jobs. To balance task overhead against per-row work, the partition
# count scales with the square root of the row count, until memory limits the partition size.
MIN_ROWS_PER_TASK = 400
MAX_ROWS_PER_PARTITION = 500_000

# Concurrent fits share the scheduler, so each gets fewer partitions, down to this many.
BASE_PARTITIONS = 4

# MLlib's maximum supported tree depth, used in place of an unlimited depth.
UNLIMITED_DEPTH = 30


def feature_vector(columns: Sequence[str]) -> Column:
    """Assemble ``columns`` into an MLlib ``features`` vector."""
    return dense_vector(double_array(columns), len(columns))


def dense_vector(values_expr: str, size: int) -> Column:
    """Convert an array expression to a dense MLlib ``features`` vector."""
    return _as_features(array_to_vector(F.expr(values_expr)), size)


def sparse_vector(indices_expr: str, values_expr: str, size: int) -> Column:
    """Build a sparse MLlib ``features`` vector from arrays of ascending indices and their values.

    Spark has no function that builds a sparse vector, but its JSON parser does so inside the JVM.
    """
    struct_expr = f"struct(0 AS type, {size} AS size, {indices_expr} AS indices, {values_expr} AS values)"
    schema = StructType().add("vector", VectorUDT())
    parsed = F.from_json(F.expr(f"to_json(struct({struct_expr} AS vector))"), schema)
    return _as_features(parsed["vector"], size)


def _as_features(vector: Column, size: int) -> Column:
    # Set the size in the metadata so MLlib does not have to infer it from the data.
    return vector.alias("features", metadata={"ml_attr": {"num_attrs": size}})


def binary_label(expression: str) -> Column:
    """Convert a 0/1 expression to an MLlib ``label`` with two classes, even if only one occurs."""
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    return F.expr(f"double({expression})").alias("label", metadata=label_metadata)


def repartition_for_training(
    df: DataFrame, key: Sequence[str], num_rows: int, concurrent_fits: int = 1
) -> DataFrame:
    """Evenly repartition, sort and checkpoint a training set of about ``num_rows`` rows.

    MLlib seeds its sampling per partition. The partitioning and row order depend only on the data
    and ``concurrent_fits``, which makes the model reproducible.
    """
    single_fit_partitions = sqrt(num_rows / MIN_ROWS_PER_TASK)
    scaled_partitions = max(
        single_fit_partitions / sqrt(concurrent_fits),
        min(single_fit_partitions, BASE_PARTITIONS),
    )
    num_partitions = ceil(max(1, scaled_partitions, num_rows / MAX_ROWS_PER_PARTITION))
    return checkpoint_reliably(
        df.repartition(num_partitions, *key).sortWithinPartitions(*key)
    )

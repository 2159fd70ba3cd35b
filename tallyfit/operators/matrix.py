"""Operators that treat a DataFrame with one vector per row as a distributed matrix."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    from_json,
    max_by,
    struct,
    to_json,
    unwrap_udt,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tallyfit.functions.names import column
from tallyfit.functions.vectors import StoredVector


def to_labeled(
    df: DataFrame, label: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns, a dense ``features`` vector of the others, and the ``label``.

    The label defaults to the last column.
    """
    label = label or df.columns[-1]
    features = [
        column(name).cast("double") for name in df.columns if name not in {label, *keep}
    ]
    return df.select(
        *map(column, keep),
        array_to_vector(array(*features)).alias("features"),
        column(label).cast("double").alias("label"),
    )


def unpack(
    df: DataFrame, input_col: str, vector: StoredVector = StoredVector()
) -> DataFrame:
    """Replace a column of MLlib vectors with the plain columns that the operators below expect."""
    vector_struct = unwrap_udt(column(input_col))
    fields = {vector.dim: "size", vector.indices: "indices", vector.entries: "values"}
    return df.withColumns(
        {name: vector_struct[field] for name, field in fields.items()}
    ).drop(input_col)


def pack(
    df: DataFrame,
    width: int,
    output_col: str = "features",
    vector: StoredVector = StoredVector(),
) -> DataFrame:
    """Keep rows with a valid vector of the given width and convert it to an MLlib vector.

    Dense vectors stay dense and sparse vectors stay sparse, so the cost scales with the number of
    stored values rather than the width.
    """
    vector_struct = struct(
        vector.is_dense().cast("tinyint").alias("type"),
        when(~vector.is_dense(), width).alias("size"),
        col(vector.indices).alias("indices"),
        col(vector.entries).cast("array<double>").alias("values"),
    )
    # Parsing JSON is the only built-in way to create a sparse vector, and is lossless for doubles.
    vector_json = to_json(struct(vector_struct.alias("vector")))
    ml_vector = from_json(vector_json, StructType().add("vector", VectorUDT()))[
        "vector"
    ]
    valid_df = df.filter(vector.is_valid() & (vector.width() == width)).withColumn(
        output_col, ml_vector
    )
    annotated_df = valid_df.withMetadata(output_col, {"ml_attr": {"num_attrs": width}})
    return annotated_df.drop(vector.dim, vector.indices, vector.entries)


def to_dense(df: DataFrame, vector: StoredVector = StoredVector()) -> DataFrame:
    """Keep rows with a valid vector and convert it to a dense ``features`` array."""
    dense_df = df.filter(vector.is_valid()).withColumn("features", vector.dense())
    return dense_df.drop(vector.dim, vector.indices, vector.entries)


def to_sparse(df: DataFrame, vector: StoredVector = StoredVector()) -> DataFrame:
    """Keep rows with a valid vector and rewrite its columns in sparse form without stored zeros."""
    return df.filter(vector.is_valid()).withColumns(
        {
            vector.dim: vector.width(),
            vector.indices: vector.nonzero_indices(),
            vector.entries: vector.nonzero_entries(),
        }
    )


def compute_matrix_shape(
    df: DataFrame, vector: StoredVector = StoredVector()
) -> DataFrame:
    """Summarize the valid vectors' shape and nonzero count, and the invalid rows, in one row."""
    width, rows = col("width"), col("rows")
    width_counts_df = df.groupBy(
        when(vector.is_valid(), vector.width()).alias("width")
    ).agg(
        count("*").alias("rows"),
        F.sum(array_size(vector.nonzero_entries())).alias("nonzero"),
    )
    row_count = zeroifnull(F.sum(when(width.isNotNull(), rows)))
    return width_counts_df.agg(
        row_count.alias("row_count"),
        zeroifnull(F.max(width)).alias("column_count"),
        (row_count - zeroifnull(max_by(rows, width))).alias("narrower_rows"),
        zeroifnull(F.sum(when(width.isNotNull(), col("nonzero")))).alias(
            "nonzero_count"
        ),
        zeroifnull(F.sum(when(width.isNull(), rows))).alias("invalid_rows"),
    )

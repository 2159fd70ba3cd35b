"""Indexing and one-hot encoding of categorical columns, fitted on training data.

All columns are counted in one scan. Up to ``MAX_LOCAL_CATEGORIES`` categories are then applied as
in-memory maps, with no shuffle; above that limit they are ranked and joined as lookup tables.

A category of any type is identified by its *level*: its string value prefixed with
``LEVEL_PREFIX``. The prefix is needed because MLlib's encoder rejects empty strings.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, StringIndexerModel
from pyspark.ml.util import MLWritable, MLWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from tallyfit.functions.names import column, quote
from tallyfit.operators.lookup import join_lookup
from tallyfit.operators.ranking import with_position

MAX_LOCAL_CATEGORIES = 50_000
LEVEL_PREFIX = "="
INDEX_SUFFIX = "_index"
_LEVEL_SUFFIX = "_level"


class JoinIndexer(Transformer, MLWritable):
    """Like a ``StringIndexerModel``, but joins a lookup table of ``level`` and ``place``."""

    def __init__(self, name: str, numbering: DataFrame, size: int) -> None:
        super().__init__()
        self.name = name
        self.numbering = numbering
        self.size = size

    def levels(self) -> list[str]:
        """Return the levels in index order, for labeling a model's coefficients."""
        return self.numbering.orderBy("place").toArrow()["level"].to_pylist()

    def write(self) -> MLWriter:
        """Return a writer that saves the levels with the model, which must outlive the table."""
        return _build_string_indexer(self.name, self.levels()).write()

    def _transform(self, df: DataFrame) -> DataFrame:
        keyed_df = df.withColumn("_level", column(self.name + _LEVEL_SUFFIX))
        joined_df = join_lookup(
            keyed_df, self.numbering.toDF("_level", "_place"), ["_level"]
        )
        index = coalesce("_place", lit(self.size)).cast("double")
        metadata = {"ml_attr": {"type": "nominal", "num_vals": self.size + 1}}
        index_col = index.alias(self.name + INDEX_SUFFIX, metadata=metadata)
        return joined_df.select(*map(column, df.columns), index_col)


def add_string_indices(
    df: DataFrame,
    train_df: DataFrame,
    columns: Sequence[str],
    max_local: int = MAX_LOCAL_CATEGORIES,
) -> DataFrame:
    """Add ``<name>_index``, indexing training values from 0 by descending frequency, then by value.

    Nulls and values unseen in training get the column's highest index plus one.
    """
    return _add_index_columns(
        df, train_df, columns, by_frequency=True, max_local=max_local
    )[0]


def one_hot(
    df: DataFrame,
    train_df: DataFrame,
    columns: Sequence[str],
    max_local: int = MAX_LOCAL_CATEGORIES,
) -> DataFrame:
    """Add one sparse indicator vector for all given columns, as ``width`` and ascending ``slots``.

    Each column has a block with a slot per training value, in ascending order, except the largest.
    That value is the reference category: it sets no slot, and neither do nulls or unseen values.
    """
    indexed_df, sizes = _add_index_columns(
        df, train_df, columns, by_frequency=False, max_local=max_local
    )
    widths = [max(size - 1, 0) for size in sizes]
    index_cols = [name + INDEX_SUFFIX for name in columns]
    slots = (
        when(column(index_col) < width, column(index_col) + offset)
        for index_col, width, offset in zip(
            index_cols, widths, accumulate(widths, initial=0)
        )
    )
    vector_cols = {"width": lit(sum(widths)), "slots": array_compact(array(*slots))}
    return indexed_df.withColumns(vector_cols).drop(*index_cols)


def fit_indexers(
    train_df: DataFrame,
    columns: Sequence[str],
    by_frequency: bool = False,
    drop_last: bool = False,
    max_local: int = MAX_LOCAL_CATEGORIES,
) -> tuple[list[Transformer], dict[str, int]]:
    """Return fitted stages that add ``<name>_index``, and each column's number of indexed levels.

    Nulls and unseen values get the next index. With ``drop_last``, a column without nulls in
    training leaves its last level unindexed, so that some training rows get that index too.
    """
    counts_df = _count_levels(train_df, columns)
    rows = (
        counts_df.limit(max_local + 1)
        .orderBy(*_level_sort_order(by_frequency))
        .collect()
    )
    if len(rows) > max_local:
        indexers = _build_join_indexers(
            with_position(counts_df, *_level_sort_order(by_frequency)), drop_last
        )
        sizes = {indexer.name: indexer.size for indexer in indexers}
    else:
        levels_by_column = {
            name: [row.level for row in rows if row.name == name] for name in columns
        }
        indexed_levels = {
            name: levels[:-1] if drop_last or None in levels[-1:] else levels
            for name, levels in levels_by_column.items()
        }
        indexers = [
            _build_string_indexer(name, levels)
            for name, levels in indexed_levels.items()
        ]
        sizes = {name: len(levels) for name, levels in indexed_levels.items()}
    level_exprs = (
        f"{_level_sql(train_df, name)} AS {quote(name + _LEVEL_SUFFIX)}"
        for name in columns
    )
    level_transformer = SQLTransformer(
        statement=f"SELECT *, {', '.join(level_exprs)} FROM __THIS__"
    )
    return [level_transformer, *indexers], sizes


def get_indexer_levels(stages: Sequence[Transformer]) -> dict[str, list[str]]:
    """Return the levels of each indexer in ``stages``, keyed by column name."""
    levels = {
        stage.name: stage.levels() for stage in stages if isinstance(stage, JoinIndexer)
    }
    for stage in stages:
        if isinstance(stage, StringIndexerModel):
            levels[stage.getOutputCol().removesuffix(INDEX_SUFFIX)] = list(
                stage.labelsArray[0]
            )
    return levels


def _add_index_columns(
    df: DataFrame,
    train_df: DataFrame,
    columns: Sequence[str],
    by_frequency: bool,
    max_local: int,
) -> tuple[DataFrame, list[int]]:
    """Return ``df`` with index columns added, and each column's cardinality in training."""
    stages, sizes = fit_indexers(train_df, columns, by_frequency, max_local=max_local)
    index_cols = (column(name + INDEX_SUFFIX).cast("int") for name in columns)
    indexed_df = (
        PipelineModel(stages)
        .transform(df)
        .select(*map(column, df.columns), *index_cols)
    )
    return indexed_df, [sizes[name] for name in columns]


def _build_string_indexer(name: str, levels: list[str]) -> StringIndexerModel:
    input_col = quote(name + _LEVEL_SUFFIX)
    output_col = name + INDEX_SUFFIX
    return StringIndexerModel.from_labels(
        levels, input_col, output_col, handleInvalid="keep"
    )


def _build_join_indexers(ranked_df: DataFrame, drop_last: bool) -> list[JoinIndexer]:
    level_count = count("*") - 1 if drop_last else count("level")
    indexers = []
    for name, offset, size in (
        ranked_df.groupBy("name").agg(F.min("position"), level_count).collect()
    ):
        lookup_df = ranked_df.select("level", (col("position") - offset).alias("place"))
        indexers.append(
            JoinIndexer(name, lookup_df.filter(col("place").between(0, size - 1)), size)
        )
    return indexers


def _count_levels(train_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    def build_level_struct(name: str) -> Column:
        numeric_value = column(name) if _is_numeric(train_df, name) else lit(None)
        return struct(
            lit(name).alias("name"),
            expr(_level_sql(train_df, name)).alias("level"),
            numeric_value.cast("double").alias("number"),
        )

    unpivoted_df = train_df.select(inline(array(*map(build_level_struct, columns))))
    return unpivoted_df.groupBy("name", "level", "number").count()


def _level_sort_order(by_frequency: bool) -> list[Column]:
    frequency_order = [desc("count")] if by_frequency else []
    return [
        col("name"),
        col("level").isNull(),
        *frequency_order,
        col("number"),
        col("level"),
    ]


def _level_sql(train_df: DataFrame, name: str) -> str:
    # Adding zero normalizes -0.0 to 0.0; otherwise they would be cast to different strings.
    value_expr = f"{quote(name)} + 0" if _is_numeric(train_df, name) else quote(name)
    return f"concat('{LEVEL_PREFIX}', string({value_expr}))"


def _is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, NumericType)

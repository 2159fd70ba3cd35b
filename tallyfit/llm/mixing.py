"""Mix sources to target weights using systematic sampling.

Within a source, documents occupy consecutive intervals whose lengths are their expected copy
counts. All intervals are shifted by one random offset, and a document is sampled once per integer
in its interval. The copy count of any document, or run of consecutive documents, is therefore its
expected value rounded up or down. Documents are sorted by size, so each source deviates from its
target by less than the size of its largest document.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    call_function,
    col,
    count_if,
    explode,
    expr,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tallyfit.functions.names import quote
from tallyfit.llm.documents import (
    WORD,
    join_decisions_numbered,
    count_by_key,
    unpack,
    whole_row_key,
)
from tallyfit.operators.ranking import with_position
from tallyfit.operators.running_totals import with_preceding_sums
from tallyfit.sources.tables import from_rows
from tallyfit.sources.workspace import materialize_as_parquet

Weights = Mapping[str | None, float] | Sequence[float]

# Fixed-point scale for expected copy counts, so that sums don't depend on summation order.
_PARTS = 10**12


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` (word count), ``source_size``, ``target`` and ``copies`` to each document.

    A total of ``budget`` times the corpus word count is allocated to sources by weight. Each source
    is capped at ``max_epochs`` times its own word count, and any excess is redistributed to the
    others by weight. ``weights`` is either a mapping by source, defaulting to 0, or a list that is
    cycled over the sources in name order. Null is treated as its own source and sorts last.

    Null and blank texts have size 0, and a source with no words gets no copies. Duplicate rows are
    separate documents. The result depends on the rows and the seed, not on the partitioning.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_epochs) < 0:
        raise ValueError(
            "weights must be given, and no weight, budget or limit may be negative"
        )
    key = whole_row_key(docs, source=col("source").cast("string"))
    word_count = zeroifnull(regexp_count("text", lit(WORD))).cast("long")
    # Wrap the source in a struct to make the join key null-safe.
    doc_sizes = count_by_key(docs, key, word_count).withColumn(
        "origin", struct("key.source")
    )

    source_sizes = doc_sizes.groupBy("origin").agg(
        expr("sum(size * rows)").alias("source_size")
    )
    sources = _with_targets(
        materialize_as_parquet(_with_weights(source_sizes, weights), "sources"),
        budget,
        max_epochs,
    )
    expected = zeroifnull(try_divide("target", "source_size")) * _PARTS
    doc_rates = doc_sizes.join(
        sources.withColumn("expected", expected.cast("decimal(18, 0)")), "origin"
    )
    doc_rates = doc_rates.withColumn("extent", expr("rows * expected"))
    sort_cols = ["size", "key.text_hash", "key.doc_id", "key.others_hash"]
    intervals = with_preceding_sums(
        doc_rates, {"before": "extent"}, sort_cols, ["origin"]
    )

    offset = pmod(xxhash64(lit(seed), "origin"), _PARTS)
    end = expr("before + occurrence * expected") + offset
    bounds = [
        call_function("div", pos, lit(_PARTS)) for pos in (end - col("expected"), end)
    ]
    copies = (bounds[1] - bounds[0]).cast("int").alias("copies")
    joined = join_decisions_numbered(docs, key, intervals, doc_sizes)
    return unpack(joined.select("doc", "size", "source_size", "target", copies))


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, with each row unchanged and replicated according to ``plan_mix``."""
    metadata = struct(*map(quote, docs.drop("text").columns))
    packed_docs = docs.select("doc_id", "text", "source", metadata.alias("others"))
    plan = plan_mix(packed_docs, weights, budget, max_epochs, seed)
    sampled = plan.select(
        explode(array_repeat("others", "copies")).alias("doc"), "text"
    )
    return unpack(sampled).select(*map(quote, docs.columns))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [({"source": name}, float(weight)) for name, weight in weights.items()]
        schema = "origin struct<source: string>, weight double"
        weight_lookup = from_rows(sources.sparkSession, rows, schema)
        return sources.join(weight_lookup, "origin", "left").fillna({"weight": 0.0})
    ranked = with_position(sources, asc_nulls_last("origin.source"))
    index = (col("position") - 1) % len(weights)
    return ranked.withColumn("weight", lit(list(map(float, weights)))[index]).drop(
        "position"
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` word count using water-filling allocation.

    The rate (words per unit of weight) is raised until no additional source reaches its cap.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    rate, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= rate * weight
        remaining_expr = budget * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        num_capped, remaining_words, remaining_weight = sources.agg(
            count_if(is_capped), remaining_expr, F.sum(when(~is_capped, weight))
        ).first()
        if num_capped <= prev_num_capped or not remaining_weight:
            return sources.withColumn("target", least(cap, rate * weight)).drop(
                "weight"
            )
        rate = remaining_words / remaining_weight
        prev_num_capped = num_capped

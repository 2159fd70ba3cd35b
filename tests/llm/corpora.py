"""Builders for small synthetic corpora and edge-case documents."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyfit.sources.tables import from_rows

SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc key new Size rows group origin start before occurrence others rank weight "
    "copies shard slot kept removed toxicity leak family counts measured sums row a.b"
).split()


class TextGenerator:
    """Generates text in a synthetic language whose word frequencies follow Zipf's law."""

    def __init__(self, syllables="ka ro mi te su na lo pe vi da gu ze", seed=0) -> None:
        self.random = random.Random(seed)
        syllable_list = syllables.split()
        lengths = (1 + n.bit_length() // 3 for n in range(4000))
        words = (
            "".join(self.random.choices(syllable_list, k=length)) for length in lengths
        )
        self._words = list(dict.fromkeys(words))
        self._weights = [1 / rank for rank in range(3, len(self._words) + 3)]

    def words(self, count: int) -> list[str]:
        return self.random.choices(self._words, self._weights, k=count)

    def text(self, count: int) -> str:
        return " ".join(self.words(count))


def make_documents(
    spark: SparkSession, texts, lang="en", source="web", partitions=3
) -> DataFrame:
    """Build documents with IDs from 0. ``lang`` and ``source`` are scalars or per-text lists."""
    columns = [
        value if isinstance(value, list) else [value] * len(texts)
        for value in (lang, source)
    ]
    return from_rows(spark, zip(range(len(texts)), texts, *columns), SCHEMA, partitions)


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls, blank and very long texts, duplicates, and one ID with two texts."""
    generator = TextGenerator(seed=7)
    duplicate_text = generator.text(80)
    return [
        (1, None, "en", "web"),
        (2, "", "en", "web"),
        (3, " \t\n\x0b\x0c\r", None, None),
        (4, duplicate_text, "en", "web"),
        (4, duplicate_text, "en", "web"),
        (5, duplicate_text, "de", None),
        (6, generator.text(70), "de", "books"),
        (6, generator.text(60), "de", "books"),
        (None, generator.text(90), "en", "web"),
        (None, None, None, None),
        (7, generator.text(30_000), "en", "books"),
        (8, "x" * 70_000, "en", "web"),
        (9, "ÀB İß 你好 世界 😀\0\0 é   #*$%&|<>", "zh", "wéb"),
        (-(2**63), "12 34 ... 56", "en", ""),
        (2**63 - 1, "One", "en", "web"),
    ]


def make_edge_case_documents(
    spark: SparkSession, rows: list[tuple] | None = None
) -> DataFrame:
    """Build edge-case documents, adding each conflicting column with its own name as the value."""
    docs = from_rows(spark, make_edge_case_rows() if rows is None else rows, SCHEMA, 3)
    return docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def write_data_dir(
    data_dir: Path,
    rows: list[tuple],
    toxic_labels: dict,
    benchmark_texts: list[str | None],
) -> str:
    """Write the three tables that the jobs read, and return the directory path."""
    int_type, str_type = pa.int64(), pa.string()
    tables = {
        "documents": (
            {
                "doc_id": int_type,
                "text": str_type,
                "lang": str_type,
                "source": str_type,
            },
            rows,
        ),
        "labels": ({"doc_id": int_type, "toxic": pa.int32()}, toxic_labels.items()),
        "benchmark": (
            {"item_id": int_type, "text": str_type},
            enumerate(benchmark_texts),
        ),
    }
    for name, (fields, table_rows) in tables.items():
        records = [dict(zip(fields, row)) for row in table_rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(fields)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)

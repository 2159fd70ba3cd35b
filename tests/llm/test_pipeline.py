"""End-to-end pipeline tests on a corpus with injected cases. The toxic terms are made-up words."""

from collections import Counter

import corpus_pipeline
from tallyfit.sources.tables import read_table
from tallyfit.sources.workspace import materialize_as_parquet
from tests.llm.corpora import (
    TextGenerator,
    make_edge_case_documents,
    make_edge_case_rows,
    write_data_dir,
)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    generator = TextGenerator()
    benchmark_text = generator.text(30)
    clean = [generator.text(120) for _ in range(150)]
    toxic = [
        f"{generator.text(60)} blorf {generator.text(60)} snarg" for _ in range(30)
    ]
    duplicates = [text.upper() for text in clean[:10]]
    contaminated = [
        f"{generator.text(150)} {benchmark_text} {generator.text(50)}"
        for _ in range(10)
    ]
    rows = [
        (n, text, "en", f"s{n % 4}")
        for n, text in enumerate(clean + contaminated + duplicates + toxic)
    ]
    data_dir = write_data_dir(
        tmp_path, rows, {n: int(n >= 170) for n in range(195)}, [benchmark_text]
    )

    docs, ids = read_table(spark, data_dir, "documents"), []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == ["doc_id", "text", "lang", "source"]
        docs = materialize_as_parquet(stage(spark, docs, data_dir), name)
        ids.append(Counter(row.doc_id for row in docs.collect()))
    assert ids[:3] == [Counter(range(count)) for count in (170, 160, 150)]
    assert ids[3] == ids[4] and set(ids[3]) <= set(ids[2]) and max(ids[3].values()) == 2
    assert abs(ids[3].total() - 225) < 4
    assert docs.select("shard", "slot").distinct().count() == ids[3].total()
    assert docs.select("doc_id", "shard").distinct().count() == len(ids[3])


def test_stages_handle_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path, make_edge_case_rows(), {4: 0, 6: None, 9: 1}, [None, "short"]
    )
    docs = make_edge_case_documents(spark)
    columns = docs.columns
    input_rows = set(docs.collect())
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns and set(docs.collect()) <= input_rows
        docs = materialize_as_parquet(stage(spark, docs, data_dir), name)
    assert docs.filter("shard BETWEEN 0 AND 7").count() == docs.count() > 0


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    shards = corpus_pipeline.run(
        spark, write_data_dir(tmp_path, [], {}, ["an item of five words"])
    )
    assert shards.columns[-3:] == ["size", "shard", "slot"] and shards.isEmpty()

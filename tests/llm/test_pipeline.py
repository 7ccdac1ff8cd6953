import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crawlsift.llm import frames
from crawlsift.scratch import materialize
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    get_executed_plan,
    generate_text,
)

# Synthetic corpus with records for each stage to filter out.
BENCHMARK_PASSAGE = generate_text("item", 30)
CLEAN_DOCS = [
    (i, generate_text(i, 100), "en", "big" if i % 4 else None) for i in range(200)
] + [(None, generate_text("no id", 60))]
LOW_QUALITY_DOCS = [
    (300 + i, text) for i, text in enumerate([*EDGE_CASE_TEXTS, "spam " * 100_000])
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (400, CLEAN_DOCS[1][1]),
    (401, f"{CLEAN_DOCS[2][1].upper()} one more line"),
]
CONTAMINATED_DOCS = [(500, f"{generate_text('leak', 20_000)} {BENCHMARK_PASSAGE}")]


def write_corpus(data_dir, rows):
    tables = {
        "documents": pa.Table.from_pylist(
            [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
        ),
        "labels": pa.table({"doc_id": [0, 1, 300], "quality": [1, None, 0]}),
        "benchmark": pa.table({"item_id": [1], "text": [BENCHMARK_PASSAGE]}),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of every DataFrame that the operators materialize."""
    plans = []

    def materialize_spy(df):
        plans.append(get_executed_plan(df))
        return materialize(df)

    monkeypatch.setattr(frames, "materialize", materialize_spy)
    return plans


def test_stages_filter_expected_rows_and_only_deduplication_uses_python_udfs(
    spark, tmp_path, stored_plans
):
    data_dir = write_corpus(
        tmp_path, CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    )
    conflicting_columns = {
        name: F.lit("x")
        for name in ("kept", "row", "_hash", "n_words", "probability", "topic", "lane")
    }
    docs_df = frames.read_table(spark, data_dir, "documents").withColumns(
        conflicting_columns
    )
    input_dtypes, output_ids = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        stored_plans.clear()
        docs_df = frames.stored(stage(spark, docs_df, data_dir))
        output_ids[name] = Counter(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )
        assert docs_df.dtypes == input_dtypes + [
            ("shard", "int"),
            ("slot", "bigint"),
        ] * (name == "sharding")
        assert bool(re.search("Python|Arrow|Pandas", "".join(stored_plans))) == (
            name == "near_dedup"
        )
        assert not re.search("Cartesian|NestedLoop", "".join(stored_plans))

    assert output_ids["quality_rules"] == Counter(
        row[0] for row in CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    )
    assert output_ids["near_dedup"] == Counter(
        row[0] for row in CLEAN_DOCS + CONTAMINATED_DOCS
    )
    assert output_ids["decontamination"] == Counter(row[0] for row in CLEAN_DOCS)
    assert (
        output_ids["sharding"] == output_ids["mixing"] < output_ids["decontamination"]
        and 55 < output_ids["mixing"].total() < 105
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_downstream_stages_handle_null_and_empty_texts(spark, tmp_path, name, stage):
    data_dir = write_corpus(
        tmp_path, rows := [*CLEAN_DOCS[:20], *LOW_QUALITY_DOCS[:3], (None, None)]
    )
    output_ids = Counter(
        row.doc_id
        for row in stage(
            spark, frames.read_table(spark, data_dir, "documents"), data_dir
        ).collect()
    )
    input_ids = Counter(row[0] for row in rows)
    assert (
        Counter() < output_ids < input_ids
        if name == "mixing"
        else output_ids == input_ids
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    shards_df = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert (
        shards_df.columns == [*DOCUMENT_SCHEMA.names, "shard", "slot"]
        and shards_df.collect() == []
    )

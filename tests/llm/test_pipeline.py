"""Test the five pipeline stages end to end, and the reports of operators not covered by a SQL statement."""

import random
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from largada.llm import queries
from largada.session import run_concurrently
from largada.sources.workspace import Workspace
from tests.comparing import read_rows
from tests.llm.made_up import (
    SCHEMA,
    make_document,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    split_words,
)


def write_tables(data_dir, documents, items):
    pq.write_table(
        pa.Table.from_pylist(documents, SCHEMA), data_dir / "documents.parquet"
    )
    benchmark = pa.table(
        [pa.array(range(len(items)), pa.int64()), pa.array(items, pa.string())],
        ["item_id", "text"],
    )
    pq.write_table(benchmark, data_dir / "benchmark.parquet")
    return str(data_dir)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(13)
    clean = [
        make_document(n, generate_text(rng, 150), f"source {n % 3}") for n in range(90)
    ]
    question = generate_text(rng, 20)
    unknown_language = [make_document(100, "12 34"), make_document(101, None)]
    duplicates = [
        make_document(102, clean[0]["text"]),
        make_document(103, clean[1]["text"] + " thing"),
        clean[2],
    ]
    contaminated = [
        make_document(
            104, f"{generate_text(rng, 50)} {question.upper().replace('É', 'é')}"
        )
    ]
    data_dir = write_tables(
        tmp_path, clean + unknown_language + duplicates + contaminated, [question]
    )

    docs_df, id_counts, workspace = (
        queries.read(spark, data_dir, "documents"),
        [],
        Workspace(spark, "test"),
    )
    for _, stage in corpus_pipeline.STAGES:
        docs_df = workspace.keep(stage(spark, docs_df, data_dir))
        assert tuple(docs_df.columns[:5]) == corpus_pipeline.COLUMNS
        id_counts.append(Counter(row.doc_id for row in docs_df.collect()))
    identified, deduplicated, decontaminated, mixed, sharded = id_counts
    assert identified == Counter([*range(90), 2, 102, 103, 104])
    assert deduplicated == Counter([*range(90), 104])
    assert decontaminated == Counter(range(90))
    assert [sum(mixed[n] for n in range(source, 90, 3)) for source in range(3)] == [
        60,
        50,
        25,
    ]
    assert (
        sharded == mixed
        and docs_df.select("shard").distinct().count() == queries.SHARDS
    )


def test_every_stage_handles_edge_case_rows(spark, tmp_path):
    rows = make_edge_case_documents()
    data_dir = write_tables(tmp_path, [], [None, "x" * 1_100_000])
    docs_df = make_documents_df(spark, rows)
    results = run_concurrently(
        spark,
        *(
            lambda stage=stage: stage(spark, docs_df, data_dir).collect()
            for _, stage in corpus_pipeline.STAGES
        ),
    )
    assert all(
        {row[:5] for row in output_rows} <= {tuple(row.values()) for row in rows}
        for output_rows in results
    )
    identified, deduplicated, decontaminated, mixed, sharded = results
    assert (
        identified
        and mixed
        and all(split_words(row.text) for row in identified + mixed)
    )
    assert [len(deduplicated), len(decontaminated), len(sharded)] == [
        9,
        len(rows) - 1,
        len(rows),
    ]


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [], [])).collect() == []


def test_reports_have_one_row_per_document(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}
    names = "source_mix near_duplicates quality_rules personal_data shards document_languages language_model_scores"
    reports = run_concurrently(
        spark,
        *(
            lambda n=n: getattr(queries, n)(spark, data_dir).collect()
            for n in names.split()
        ),
    )
    assert all(
        sorted(row.doc_id for row in report) == sorted(texts) for report in reports
    )
    mix, clusters, quality, pii, shards, _, scores = reports
    assert all(row.taken in (0, row.size, 2 * row.size) for row in mix)
    assert all(row.kept == (row.doc_id == row.class_id) for row in clusters)
    assert all(row.n_words == len(split_words(texts[row.doc_id])) for row in quality)
    assert all(
        row.n_email == texts[row.doc_id].count("@") == row.spans.count("email:")
        for row in pii
    )
    assert all(
        row.text_crc32 == zlib.crc32(texts[row.doc_id].encode()) for row in shards
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 10 == 0)
        for row in scores
    )

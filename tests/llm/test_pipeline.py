from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ordertrail.workspace import materialize
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    apply_random_edits,
    random_sentence,
    random_words,
)

CORPUS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def write_corpus(data_dir, docs, labels, items):
    table = pa.Table.from_pylist(
        [dict(zip(CORPUS_SCHEMA.names, row, strict=False)) for row in docs],
        CORPUS_SCHEMA,
    )
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.repeat("extra", len(table)))
    pq.write_table(table, data_dir / "documents.parquet")
    label_columns = {
        "doc_id": pa.array(labels, pa.int64()),
        "quality": pa.array(labels.values(), pa.int32()),
    }
    pq.write_table(pa.table(label_columns), data_dir / "labels.parquet")
    benchmark_columns = {
        "item_id": pa.array(range(len(items)), pa.int64()),
        "text": pa.array(items, pa.string()),
    }
    pq.write_table(pa.table(benchmark_columns), data_dir / "benchmark.parquet")
    return table.column_names


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    articles = [random_sentence(rng, 150) for _ in range(20)]
    footer = random_sentence(rng, 8)
    item = random_sentence(rng, 20)
    docs = [
        (doc_id, f"{text}\n{footer}", f"site{doc_id}")
        for doc_id, text in enumerate(articles)
    ]
    docs += [
        (doc_id, " | ".join(random_words(rng, 60)), "spam") for doc_id in range(20, 26)
    ]
    docs += [
        (30, " ".join(apply_random_edits(rng, articles[0].split(), 1)), None),
        (31, articles[1], "mirror"),
    ]
    docs += [
        (40, f"{random_sentence(rng, 80)} {item}", "quiz"),
        (50, None, None),
        (51, "", "a"),
        docs[2],
    ]
    docs += [
        (None, random_sentence(rng, 80), "a"),
        (60, random_sentence(rng, 100_000), "library"),
    ]
    columns = write_corpus(
        tmp_path, docs, {doc_id: int(doc_id < 20) for doc_id in range(24)}, [item]
    )

    tokenized_rows = corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "stages")
    ).collect()
    tables = [
        pq.read_table(tmp_path / "stages" / name).sort_by("doc_id")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    accepted_ids = [0, 1, 2, *range(2, 20), 30, 31, 40, 60, None]
    assert [table["doc_id"].to_pylist() for table in tables] == [
        accepted_ids,
        accepted_ids,
        [*range(20), 40, 60],
        [*range(20), 60],
    ]
    assert all(
        table.column_names == columns and set(table["Kept"].to_pylist()) == {"extra"}
        for table in tables
    )
    assert tables[-1]["text"].to_pylist()[:20] == articles
    assert tables[-1]["n_chars"].to_pylist()[:20] == list(map(len, articles))
    assert sorted(
        row.doc_id for row in tokenized_rows if row.round_trip_ok and row.n_tokens > 150
    ) == [*range(20), 60]


def test_keeps_one_copy_of_article_duplicated_across_sites(spark, tmp_path):
    rng = random.Random(2)
    article = "\n".join(random_sentence(rng, 40) for _ in range(5))
    duplicates = [
        (doc_id, article + f"\nBy desk {doc_id}" * (doc_id % 2), f"site{doc_id}")
        for doc_id in range(24)
    ]
    write_corpus(tmp_path, duplicates, {}, [])
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs = materialize(
            stage(spark, docs.select(*CORPUS_SCHEMA.names), str(tmp_path))
        )
    assert [(row.doc_id, row.text) for row in docs.collect()] == [(0, article)]


@pytest.mark.parametrize("notice_words", [120, 2_000])
def test_removes_shared_notice_longer_than_body_and_keeps_distinct_pages(
    spark, tmp_path, notice_words
):
    rng = random.Random(3)
    notice = random_sentence(rng, notice_words)
    bodies = [random_sentence(rng, 80) for _ in range(20)]
    pages = [
        (doc_id, f"{notice}\n{body}", f"site{doc_id}")
        for doc_id, body in enumerate(bodies)
    ]
    write_corpus(tmp_path, pages, {}, [])
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs = materialize(
            stage(spark, docs.select(*CORPUS_SCHEMA.names), str(tmp_path))
        )
    assert sorted((row.doc_id, row.text) for row in docs.collect()) == list(
        enumerate(bodies)
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_corpus(tmp_path, [], {}, [])
    with pytest.warns(UserWarning, match="only the fixed rules"):
        assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_downstream_stages_handle_null_and_empty_texts(spark, tmp_path):
    write_corpus(
        tmp_path,
        [(1, None, None), (2, "", "a"), (3, " \n", "a"), (4, "word", None)],
        {},
        [None],
    )
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    results = [
        stage(spark, docs, str(tmp_path)).collect()
        for _, stage in corpus_pipeline.STAGES[1:]
    ]
    assert [sorted(row.doc_id for row in rows) for rows in results] == [
        [4],
        [1, 4],
        [1, 2, 3, 4],
        [1, 2, 3, 4],
    ]

"""Test the corpus pipeline stages in order, running each on the output of the previous stage."""

from pathlib import Path

import pytest

import corpus_pipeline
from fraudlens.llm.corpus import read_table
from fraudlens.llm.execution import checkpoint_rows
from fraudlens.session import get_shared_folder
from tests.llm.samples import DOCUMENT_SCHEMA, documents, with_conflicting_columns


def ids_after_each_stage(spark, docs) -> dict[str, list]:
    input_dtypes, ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = checkpoint_rows(stage(spark, docs, "unused"))
        ids_by_stage[name] = [row.doc_id for row in docs.select("doc_id").collect()]
    return ids_by_stage


def test_each_stage_removes_expected_injected_rows(spark, corpus_dir):
    corpus_df = read_table(spark, corpus_dir, "documents")
    english_texts = [
        row.text for row in corpus_df.filter("lang = 'en'").orderBy("doc_id").collect()
    ]
    long_text = " ".join(english_texts[:60])
    other_text = " ".join(english_texts[60:70])
    rows = [
        (1001, None),
        (1002, ""),
        (1003, "12 + 34"),
        (1004, long_text),
        (1005, f" {long_text}"),
    ]
    rows += [
        (1006, f"{long_text} the"),
        (1007, other_text),
        (1007, other_text),
        (None, other_text),
    ]
    injected_df = spark.createDataFrame(
        [(*row, None, None, None) for row in rows], DOCUMENT_SCHEMA
    )
    ids_by_stage = ids_after_each_stage(
        spark, with_conflicting_columns(corpus_df.union(injected_df))
    )

    def get_remaining_injected_ids(stage: str) -> list:
        return sorted(
            doc_id or 0
            for doc_id in ids_by_stage[stage]
            if doc_id is None or doc_id > 1000
        )

    assert get_remaining_injected_ids("language_id") == [
        0,
        1004,
        1005,
        1006,
        1007,
        1007,
    ]
    assert len(ids_by_stage["language_id"]) >= 6 + 0.99 * corpus_df.count()
    assert get_remaining_injected_ids("exact_dedup") == [1005, 1006, 1007]
    assert get_remaining_injected_ids("near_dedup") == [1005, 1007]
    assert (
        set(ids_by_stage["packing"])
        == set(ids_by_stage["mixing"])
        < set(ids_by_stage["near_dedup"])
    )


def test_empty_table(spark):
    assert not any(ids_after_each_stage(spark, documents(spark, [])).values())


def test_runs_end_to_end(spark, corpus_dir, corpus_texts):
    def list_success_markers() -> set[Path]:
        return set(Path(get_shared_folder(spark)).glob("*/_SUCCESS"))

    markers_before = list_success_markers()
    chunks_df = corpus_pipeline.run(spark, corpus_dir)
    assert len(list_success_markers() ^ markers_before) == 1
    assert chunks_df.columns == [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    assert chunks_df.select("doc_id").distinct().count() == pytest.approx(
        len(corpus_texts) / 2, rel=0.3
    )

"""Test raking against target shares and a reference implementation, and sampling against the fitted probabilities."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from fraudlens.llm import plans
from fraudlens.llm.mixing import Margin, calibrate, infer_topic
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
    split_words,
)

TARGET_SHARES = {
    "topic": {"legal": 0.4, "general": 0.6},
    "lang": {"en": 0.5, None: 0.5},
    "source": {"web": 0.3, "news": 0.3, "books": 0.4},
}


def margins(**overrides) -> dict[str, Margin]:
    columns = {"topic": infer_topic(), "lang": col("lang"), "source": col("source")}
    return {
        name: Margin(columns[name], weights)
        for name, weights in (TARGET_SHARES | overrides).items()
    }


@pytest.fixture(scope="module")
def docs(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "news", "books"], [6, 2, 2])[0]
        language = "en" if rng.random() < (0.8 if source == "web" else 0.5) else None
        text = "word " * rng.randrange(1, 20) + "License" * (
            rng.random() < (0.3 if language else 0.5)
        )
        rows.append((doc_id, text, language, source, None))
    return with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))


def compute_token_shares(rows, margin_col: str, weight_col: str) -> dict:
    token_counts = Counter()
    for row in rows:
        token_counts[row[margin_col]] += row.n_tokens * row[weight_col]
    return {
        value: count / token_counts.total() for value, count in token_counts.items()
    }


def test_meets_all_marginal_targets(docs):
    mixture = calibrate(docs, margins(), token_share=0.3, tolerance=1e-8)
    rows = mixture.decisions(docs).collect()
    for margin, targets in TARGET_SHARES.items():
        assert compute_token_shares(rows, margin, "probability") == pytest.approx(
            targets, abs=1e-6
        )
        assert compute_token_shares(rows, margin, "kept") == pytest.approx(
            targets, abs=0.02
        )
    assert np.average(
        [row.probability for row in rows], weights=[row.n_tokens for row in rows]
    ) == pytest.approx(0.3)
    sample_df = mixture.sample(docs.repartition(5))
    assert sample_df.dtypes == docs.dtypes
    sampled_ids = {row.doc_id for row in sample_df.select("doc_id").collect()}
    assert sampled_ids == {row.doc_id for row in rows if row.kept}
    assert sampled_ids != {
        row.doc_id for row in mixture.sample(docs, seed=1).select("doc_id").collect()
    }


@pytest.mark.parametrize("cells_per_task", [1, 1000])
def test_raking_iterations_match_reference(docs, cells_per_task):
    cells = calibrate(
        docs, margins(), 0.05, max_sweeps=2, cells_per_task=cells_per_task
    ).cells.collect()
    token_counts = np.array([cell.tokens for cell in cells], float)
    fitted = token_counts.copy()
    for margin_index, targets in [*enumerate(TARGET_SHARES.values())] * 2:
        for value, share in targets.items():
            mask = np.array([cell.cell[margin_index] == value for cell in cells])
            fitted[mask] *= 0.05 * token_counts.sum() * share / fitted[mask].sum()
    assert [cell.probability for cell in cells] == pytest.approx(fitted / token_counts)


def test_underrepresented_unlisted_and_missing_sources(docs):
    mixture = calibrate(
        docs, margins(source={"books": 9, "web": 1, "absent": 5}), 0.5, max_sweeps=15
    )
    rows = mixture.decisions(docs).collect()
    assert {(row.source, row.probability) for row in rows if row.source != "web"} == {
        ("books", 1),
        ("news", 0),
    }
    web_tokens = sum(
        row.n_tokens * row.probability for row in rows if row.source == "web"
    )
    assert web_tokens == pytest.approx(
        0.05 * sum(row.n_tokens for row in rows), rel=1e-3
    )


def test_zero_exponent_gives_uniform_source_shares(docs):
    rows = (
        calibrate(docs, {"source": Margin(col("source"), exponent=0)}, 0.3)
        .decisions(docs)
        .collect()
    )
    assert list(
        compute_token_shares(rows, "source", "probability").values()
    ) == pytest.approx([1 / 3] * 3)


def test_edge_case_rows(spark):
    docs, _ = make_edge_case_documents(spark)
    rows = plans.build_balanced_mixture(docs).decisions(docs).collect()
    expected = Counter(
        (row.doc_id, len(split_words(row.text))) for row in docs.collect()
    )
    assert Counter((row.doc_id, row.n_tokens) for row in rows) == expected
    assert {(row.source, row.lang, row.topic, row.probability) for row in rows} == {
        (None, None, "general", 0.5)
    }
    assert len({(row.doc_id, row.kept) for row in rows}) == len(
        {row.doc_id for row in rows}
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_tables_without_tokens(spark, texts):
    docs = documents(spark, texts)
    assert [
        row.probability
        for row in plans.build_balanced_mixture(docs).decisions(docs).collect()
    ] == [0.5] * len(texts)


def test_rejects_invalid_settings(docs):
    with pytest.raises(ValueError, match="token share"):
        calibrate(docs, margins(), 1.5)
    with pytest.raises(ValueError, match="negative"):
        margins(lang={"en": -1})


def test_plan_has_no_python_udfs_or_document_shuffle(spark, corpus_dir, corpus_texts):
    decisions_df = plans.report_mixture_sampling(spark, corpus_dir)
    assert len(decisions_df.collect()) == len(corpus_texts)
    plan = decisions_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan
        for operator in ("Python", "Arrow", "Pandas", "hashpartitioning")
    )

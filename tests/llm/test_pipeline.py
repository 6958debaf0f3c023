"""Tests that each pipeline stage handles its seeded test cases and that every query accepts empty tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from cardsift.llm import bpe, queries
from cardsift.llm.pii_patterns import find_pattern_spans
from cardsift.sources.scratch import materialize


def test_each_stage_transforms_previous_stage_output(spark, odd_corpus):
    stage_dfs = [queries.read_table(spark, odd_corpus, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], odd_corpus)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, identified, deduplicated, clean, masked = (
        df.collect() for df in stage_dfs[:-1]
    )

    assert set(clean) < set(deduplicated) < set(identified) < set(raw)
    rejected_ids = {row.doc_id for row in set(raw) - set(identified)}
    assert {1000, 1001, 1002, 1004, 1009} <= rejected_ids <= set(range(1000, 1012))
    assert (
        len({row.text for row in deduplicated})
        == len(deduplicated)
        > 0.8 * len(identified)
    )
    assert -7 in {row.doc_id for row in set(deduplicated) - set(clean)} and len(
        clean
    ) > 0.9 * len(deduplicated)

    pii_rows = {row for row in clean if find_pattern_spans(row.text)}
    assert (
        pii_rows and set(clean) - set(masked) == pii_rows and len(masked) == len(clean)
    )
    assert all(
        not find_pattern_spans(row.text) and row.n_chars == len(row.text)
        for row in set(masked) - set(clean)
    )

    decoded = bpe.decode(
        stage_dfs[-1], queries.get_tokenizer_path(queries.MULTILINGUAL_RANKS)
    ).collect()
    assert sorted((row.doc_id, row.decoded.decode()) for row in decoded) == sorted(
        row[:2] for row in masked
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[2:]])
def test_downstream_stages_preserve_null_texts_and_duplicate_rows(
    spark, odd_corpus, stage
):
    docs_df = queries.read_table(spark, odd_corpus, "documents").filter("doc_id = 1000")
    assert [
        row.doc_id for row in stage(spark, docs_df.union(docs_df), odd_corpus).collect()
    ] == [1000, 1000]


@pytest.mark.parametrize(
    "query",
    [
        queries.token_files,
        queries.language_id,
        queries.personal_data,
        queries.benchmark_overlap,
        queries.nearest_embeddings,
        queries.page_articles,
        queries.bpe_round_trip,
        queries.license_scan,
        queries.perplexity_scores,
        queries.near_duplicates,
        corpus_pipeline.run,
    ],
)
def test_returns_empty_result_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []

"""Test that the class bigram model is normalized, learns word order and is independent of the broadcast limit."""

from __future__ import annotations

from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cardsift.llm import queries, queries_sql
from cardsift.llm.class_lm import ClassBigramModel, ClassSettings
from cardsift.llm.exchange import (
    find_best_classes,
    count_class_bigrams,
    exchange_classes,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import column, documents, run_sql

GRAMMAR = (
    ["the", "a", "one"],
    ["cat", "dog", "owl", "eel"],
    ["sees", "bites", "likes"],
)
SMALL_SETTINGS = ClassSettings(classes=3, own_symbols=6, ending_symbols=17)


def generate_sentences(count, seed):
    rng = Random(seed)
    return [
        " ".join(rng.choice(words) for words in GRAMMAR * rng.randint(1, 3))
        for _ in range(count)
    ]


def compute_log_likelihood(bigrams, assignments):
    counts = count_class_bigrams(bigrams, assignments, 5)
    nonzero_counts = counts[counts > 0]
    class_totals = counts.sum(axis=1)[counts.sum(axis=1) > 0]
    return nonzero_counts @ np.log(nonzero_counts) - 2 * class_totals @ np.log(
        class_totals
    )


def test_exchange_clustering_reaches_local_optimum():
    sequence = np.random.default_rng(3).geometric(0.2, 3000) % 15
    bigrams = np.zeros((15, 15))
    np.add.at(bigrams, (sequence, np.roll(sequence, -1)), 1)
    assignments = exchange_classes(bigrams, classes=4, sweeps=50)
    assert assignments[0] == 0 and assignments[1:].min() > 0
    candidates = (
        np.where(np.arange(15) == symbol, class_id, assignments)
        for symbol in range(1, 15)
        for class_id in range(1, 5)
    )
    assert (
        max(compute_log_likelihood(bigrams, candidate) for candidate in candidates)
        <= compute_log_likelihood(bigrams, assignments) + 1e-6
    )


def test_scores_match_reference_and_favour_learned_word_order(spark):
    train_texts = [*generate_sentences(200, 0), ""]
    texts = [
        "the cat sees a dog bites",
        "cat the a sees bites dog",
        "the gnu likes",
        "",
    ]
    model = ClassBigramModel.fit(documents(spark, train_texts), SMALL_SETTINGS)

    def to_class_sequence(text):
        words = pa.array(text.encode().split(), pa.binary())
        return [0, *model.tables.class_of[model.tables.symbols.of(words)], 0]

    counts = np.zeros((4, 4))
    words = " ".join(train_texts).split()
    for sequence in map(to_class_sequence, train_texts):
        np.add.at(counts, (sequence[:-1], sequence[1:]), 1)
    class_totals = counts.sum(axis=1)
    vocab_sizes = np.bincount(
        to_class_sequence(" ".join(set(words)))[1:-1], minlength=4
    )
    transitions = (counts + 4 * (class_totals + 1) / (class_totals.sum() + 4)) / (
        class_totals[:, None] + 4
    )

    def compute_emission_prob(word, class_id):
        return (
            words.count(word) - 0.75
            if word in words
            else 0.75 * vocab_sizes[class_id] + 1
        ) / (class_totals[class_id] + 1)

    def compute_reference_score(text):
        sequence = to_class_sequence(text)
        return np.log10(
            [
                *transitions[sequence[:-1], sequence[1:]],
                *map(compute_emission_prob, text.split(), sequence[1:]),
            ]
        ).sum()

    outcomes = [(word, to_class_sequence(word)[1]) for word in set(words)] + [
        ("unknown", class_id) for class_id in (1, 2, 3)
    ]
    next_word_prob = sum(
        transitions[1, class_id] * compute_emission_prob(word, class_id)
        for word, class_id in outcomes
    )
    assert transitions[1, 0] + next_word_prob == pytest.approx(1)
    scores = column(model.score(documents(spark, texts)), "score")
    assert scores == pytest.approx(list(map(compute_reference_score, texts)))
    assert scores[0] > scores[1] + 5

    small_broadcast_model = ClassBigramModel.fit(
        documents(spark, train_texts), replace(SMALL_SETTINGS, shared_words=6)
    )
    assert_same_rows(
        small_broadcast_model.score(documents(spark, texts)),
        model.score(documents(spark, texts)),
    )


def test_corpus_sweeps_cluster_rare_words_by_context(spark):
    # Rare words in all three categories share a suffix, so their suffix bucket cannot distinguish them.
    rare_words = [[f"{prefix}{i}xy" for i in range(12)] for prefix in "dnv"]
    categories = [common * 30 + rare for common, rare in zip(GRAMMAR, rare_words)]
    rng = Random(1)
    texts = [
        " ".join(map(rng.choice, categories * rng.randint(1, 3))) for _ in range(1600)
    ]
    train_df = documents(spark, [*texts[:1500], None])
    held_out_df = documents(spark, texts[1500:])
    settings = ClassSettings(classes=3, leading_symbols=10, ending_symbols=17)
    baseline_model, refined_model = (
        ClassBigramModel.fit(train_df, replace(settings, corpus_sweeps=sweeps))
        for sweeps in (0, 2)
    )

    def get_classes(model, words):
        return set(
            model.tables.class_of[model.tables.symbols.of(pa.array(words, pa.binary()))]
        )

    assert len(get_classes(baseline_model, sum(rare_words, []))) == 1
    assert sorted(
        map(sorted, (get_classes(refined_model, words) for words in categories))
    ) == [[1], [2], [3]]
    assert (
        refined_model.train_tokens
        == baseline_model.train_tokens
        == len(" ".join(texts[:1500]).split()) + 1501
    )
    baseline_score, refined_score = (
        sum(column(model.score(held_out_df), "score"))
        for model in (baseline_model, refined_model)
    )
    assert refined_score > 0.9 * baseline_score


def test_class_reassignment_requires_significant_evidence():
    counts = np.array([[0.0, 50, 50], [50, 700, 250], [50, 250, 700]])
    class_two_context = np.array([0, 0, 1, 0, 0, 1])
    assert find_best_classes(
        np.outer([0, 1, 5], class_two_context) / 2, np.ones(3, int), counts
    ).tolist() == [1, 1, 2]


def test_unigram_baseline_matches_sql_and_model_outperforms_it_on_held_out_data(
    spark, odd_corpus
):
    scores = queries.perplexity_scores(spark, odd_corpus).toArrow()
    assert_same_rows(
        scores.drop_columns(["score", "perplexity"]),
        run_sql(queries_sql.UNIGRAM_SCORES, odd_corpus),
    )
    held_out_rows = [
        row
        for row in scores.to_pylist()
        if row["held_out"] and row["doc_id"] in range(1000)
    ]
    assert sum(row["score"] for row in held_out_rows) > sum(
        row["base_score"] for row in held_out_rows
    )
    assert (
        np.isfinite(scores["perplexity"]).all() and scores["score"].to_numpy().max() < 0
    )


def test_model_fit_on_empty_corpus_returns_finite_scores(spark):
    rows = (
        ClassBigramModel.fit(documents(spark, []), SMALL_SETTINGS)
        .score(documents(spark, ["a b", None]))
        .collect()
    )
    assert sorted((row.n_tokens, row.n_known) for row in rows) == [(1, 0), (3, 0)]
    assert all(-np.inf < row.score < 0 for row in rows)

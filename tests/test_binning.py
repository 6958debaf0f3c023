"""Tests that binning for the tree models preserves every row and uses one byte per feature."""

from __future__ import annotations

import numpy as np

from cardsift.modelling.binning import compute_bin_edges, build_binned_blocks
from cardsift.modelling.classifiers import fit_boosted
from cardsift.modelling.matrix import to_training_examples
from cardsift.modelling.settings import ModelSettings
from tests.costs import make_random_examples, sum_shuffle_write_bytes, stages_run


def test_blocks_contain_each_row_once_with_bins_and_label(spark):
    data = make_random_examples(spark, 70_000)
    bin_edges = compute_bin_edges(data.rows, 33, 30)
    blocks = (
        build_binned_blocks(to_training_examples(data.rows), bin_edges, tasks=2)
        .map(tuple)
        .collect()
    )
    bins, labels, draws = map(np.hstack, zip(*blocks, strict=True))
    output_order = draws.argsort()
    input_order = data.draws.argsort()
    assert (
        len(blocks) > 2
        and labels[output_order].tolist() == data.labels[input_order].tolist()
    )
    np.testing.assert_array_equal(
        bins[:, output_order],
        list(map(np.searchsorted, bin_edges, data.vectors[input_order].T)),
    )


def test_boosting_shuffles_bins_instead_of_feature_vectors(spark):
    examples_df = to_training_examples(make_random_examples(spark, 40_000).rows)
    with stages_run(spark) as stages:
        fit_boosted(
            examples_df.coalesce(1), ModelSettings(boosted_trees=1, boosted_depth=1)
        )
    assert sum_shuffle_write_bytes(stages) < 100 * 40_000


def test_repartitions_rows_evenly_using_few_compressed_shuffle_records(spark):
    data = make_random_examples(spark, 40_000)
    bin_edges = compute_bin_edges(data.rows, 33, 30)
    with stages_run(spark) as stages:
        blocks = build_binned_blocks(
            to_training_examples(data.rows).coalesce(1), bin_edges, tasks=4
        )
        partition_sizes = (
            blocks.map(lambda block: len(block.labels)).glom().map(sum).collect()
        )
    assert (
        sum(partition_sizes) == 40_000
        and len(partition_sizes) == 4
        and min(partition_sizes) > 9_500
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 100
    assert sum_shuffle_write_bytes(stages) < 36 * 40_000

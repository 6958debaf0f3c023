"""Test that building the model inputs cleans up intermediate files before model fitting."""

from __future__ import annotations

import os
import time
from contextlib import suppress
from pathlib import Path
from urllib.parse import urlparse

from cardsift.modelling.matrix import build_feed_inputs
from tests.costs import make_random_feed


def get_table_folder(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def get_shuffle_file_sizes(spark):
    sizes = {}
    for root in (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    ):
        for folder, _, names in os.walk(root.getPath()):
            for name in names:
                with suppress(FileNotFoundError):
                    sizes[name] = Path(folder, name).stat().st_size
    return sizes


def test_build_feed_inputs_cleans_up_intermediate_tables_and_shuffle_files(spark):
    feed_df = make_random_feed(spark, 30_000)
    scratch_dir = get_table_folder(feed_df).parent
    tables_before = set(scratch_dir.iterdir())
    shuffle_files_before = get_shuffle_file_sizes(spark)
    inputs_df = build_feed_inputs(feed_df)

    def get_remaining_shuffle_bytes():
        return sum(
            size
            for name, size in get_shuffle_file_sizes(spark).items()
            if name not in shuffle_files_before
        )

    # Spark removes shuffle files in the background.
    deadline = time.monotonic() + 5
    while get_remaining_shuffle_bytes() >= 200 * 30_000 and time.monotonic() < deadline:
        time.sleep(0.1)
    assert get_remaining_shuffle_bytes() < 200 * 30_000
    assert set(scratch_dir.iterdir()) - tables_before == {get_table_folder(inputs_df)}
    assert inputs_df.count() == 30_000

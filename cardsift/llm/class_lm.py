"""Score texts with a class-based bigram model (Brown, Della Pietra, deSouza, Lai and Mercer, 1992).

A token's probability is P(class | previous class) * P(token | class). Texts are split on ASCII whitespace, A-Z is
lowercased, and one end token is appended to each text.

Counts cover the full training corpus, and a distributed vocabulary stores the exact count of every word. Frequent
words are clustered individually by their bigram contexts; see ``word_classes``. The rest are bucketed by their last
two bytes and clustered per bucket, so even an out-of-vocabulary word has a class.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    inline,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    struct,
)

from cardsift.functions.numbers import literal
from cardsift.llm.blocks import (
    TextBlock,
    annotate,
    set_default_arrow_batch_size,
    iter_text_blocks,
    sanitize_text,
)
from cardsift.llm.ragged import to_list_array, list_sums, parent_indices
from cardsift.llm.word_classes import (
    END_SYMBOL,
    Symbols,
    WordClasses,
    assign_suffix_buckets,
)
from cardsift.session import broadcast_value
from cardsift.sources.scratch import materialize

_MAX_BROADCAST_WORD_BYTES = 64
_WORDS_PER_FLUSH = 1_000_000
_PARTIAL_SCORES_SCHEMA = "n_tokens long, n_known long, base double, score double, rare array<struct<word: binary, n: long>>"


@dataclass(frozen=True)
class ClassSettings:
    """Model size and smoothing hyperparameters.

    Attributes:
        classes: Number of word classes.
        own_symbols: Maximum number of individually clustered words, capped by ``shared_words``.
        leading_symbols: How many of the most frequent of those words are clustered by sequential exchange. The
            remaining words are reassigned in parallel.
        fewest_occurrences: Minimum count for a remaining word's bigram statistics to be considered reliable.
        ending_symbols: Number of suffix buckets for all other words.
        sweeps: Maximum number of iterations over the leading words and suffix buckets.
        corpus_sweeps: Maximum number of iterations over the remaining words. Each takes two passes over the corpus.
        discount: Amount subtracted from each word's count and assigned to its class's unknown word.
        unigram_prior: Additive smoothing constant for the unigram baseline.
        shared_words: Maximum number of frequent words (up to 64 bytes) to broadcast. The rest are looked up by join.
    """

    classes: int = 64
    own_symbols: int = 250_000
    leading_symbols: int = 1536
    fewest_occurrences: int = 8
    ending_symbols: int = 509
    sweeps: int = 6
    corpus_sweeps: int = 1
    discount: float = 0.75
    unigram_prior: float = 0.1
    shared_words: int = 250_000


@dataclass(frozen=True)
class ClassBigramModel:
    """A fitted model. ``vocabulary`` holds each training ``word`` (bytes), ``ending`` (suffix bucket) and ``count``."""

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    tables: ScoringTables

    @classmethod
    def fit(
        cls, docs_df: DataFrame, settings: ClassSettings = ClassSettings()
    ) -> ClassBigramModel:
        """Fit on the full ``text`` column. Null text contributes only an end token, and rows are not deduplicated."""
        set_default_arrow_batch_size(docs_df.sparkSession)
        texts_df = docs_df.select(sanitize_text("text").alias("text"))
        counts_df = texts_df.mapInArrow(
            lambda batches: _count_words(batches, settings),
            "word binary, ending long, n long",
        )
        vocab_df = materialize(
            counts_df.groupBy("word", "ending").agg(F.sum("n").alias("count"))
        )
        suffix_stats = (
            vocab_df.groupBy("ending")
            .agg(count("*").alias("words"), F.sum("count").alias("n"))
            .collect()
        )
        bucket_sizes = np.zeros(settings.ending_symbols)
        bucket_sizes[[row.ending for row in suffix_stats]] = [
            row.words for row in suffix_stats
        ]

        top_words = _get_frequent_words(
            vocab_df, sum(row.n for row in suffix_stats), settings.shared_words
        )
        clusters = _cluster_words(texts_df, top_words[: settings.own_symbols], settings)
        n_tokens = int(clusters.bigrams.sum())
        tables = ScoringTables(settings, top_words, clusters, bucket_sizes)
        return cls(vocab_df, n_tokens, int(bucket_sizes.sum()) + (n_tokens > 0), tables)

    def score(
        self, docs_df: DataFrame, keep_cols: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return one row per input row, with ``keep_cols`` and the scores of its ``text``.

        ``n_tokens`` includes the end token, and ``n_known`` counts the tokens seen in training. ``score`` is the
        log10 probability of the text, and ``perplexity`` is its per-token perplexity. ``base_score`` is the log10
        probability under an additively smoothed unigram model. Null or empty text is scored as a single end token.
        All scores are finite, even for a model fitted on an empty corpus.
        """
        tables = broadcast_value(docs_df.sparkSession, self.tables)
        settings = self.tables.settings
        input_df = docs_df.select(struct(*keep_cols).alias("kept"), "text")
        partial_df = annotate(
            input_df,
            "text",
            _PARTIAL_SCORES_SCHEMA,
            lambda block: tables.value.score(block),
        )
        partial_df = materialize(
            partial_df.drop("text").withColumn("row", monotonically_increasing_id())
        )

        # Words that were not broadcast were scored as unknown. Correct the scores of those found in the vocabulary.
        unknown_weight = literal(self.tables.unknown_weight_by_ending().tolist())[
            col("ending").cast("int")
        ]
        deltas = {
            "n_known": lit(1),
            "base": log10(1 + col("count") / settings.unigram_prior),
            "score": log10((col("count") - settings.discount) / unknown_weight),
        }
        rare_by_row = (
            partial_df.select("row", inline("rare"))
            .join(self.vocabulary, "word")
            .groupBy("row")
        )
        deltas_df = rare_by_row.agg(
            *(
                F.sum(col("n") * delta).alias(f"more_{name}")
                for name, delta in deltas.items()
            )
        )
        totals = {name: col(name) + coalesce(f"more_{name}", lit(0)) for name in deltas}

        unigram_mass = self.train_tokens + settings.unigram_prior * (
            self.distinct_tokens + 1
        )
        scores = {
            "n_tokens": col("n_tokens"),
            "n_known": totals["n_known"],
            "base_score": totals["base"] - col("n_tokens") * math.log10(unigram_mass),
            "score": totals["score"],
            "perplexity": F.pow(10.0, -totals["score"] / col("n_tokens")),
        }
        columns = {name: col("kept")[name] for name in keep_cols} | scores
        return partial_df.join(deltas_df, "row", "left").select(
            *(expr.alias(name) for name, expr in columns.items())
        )


class ScoringTables:
    """The model's fixed-size lookup tables, which are broadcast to executors.

    Transitions are smoothed towards the class frequencies. Emissions use absolute discounting, and the discounted
    mass plus one count is assigned to the class's unknown word, so the probabilities after any class sum to one.
    """

    def __init__(
        self,
        settings: ClassSettings,
        top_words: pa.Table,
        clusters: WordClasses,
        bucket_sizes: np.ndarray,
    ) -> None:
        symbols = clusters.symbols
        counts = clusters.bigrams
        n_classes = len(clusters.bigrams)
        self.settings = settings
        self.symbols = symbols
        self.class_of = clusters.class_of
        self._words = top_words["word"].combine_chunks()
        self._counts = np.append(top_words["count"].to_numpy(), 0)

        self._sizes = counts.sum(axis=1)
        prior = (self._sizes + 1) / (self._sizes.sum() + n_classes)
        self._transitions = np.log10(
            (counts + n_classes * prior) / (self._sizes[:, None] + n_classes)
        )

        n_bucketed = bucket_sizes - np.bincount(
            assign_suffix_buckets(symbols.words, symbols.endings),
            minlength=symbols.endings,
        )
        words_per_class = np.bincount(
            self.class_of,
            np.concatenate([[0], n_bucketed, np.ones(len(symbols.words))]),
            n_classes,
        )
        self._unknown_weights = settings.discount * words_per_class + 1

    def unknown_weight_by_ending(self) -> np.ndarray:
        return self._unknown_weights[self.class_of[1 : 1 + self.symbols.endings]]

    def score(self, block: TextBlock) -> tuple:
        """Compute partial scores that treat non-broadcast words as unknown, and list those words for each text."""
        words = block.words()
        encoded = words.values.dictionary_encode()
        tokens = encoded.indices.to_numpy()
        classes = self.class_of[self.symbols.of(encoded.dictionary)]
        counts = self._counts[
            pc.index_in(encoded.dictionary, self._words).fill_null(-1).to_numpy()
        ]

        weights = np.where(
            counts > 0, counts - self.settings.discount, self._unknown_weights[classes]
        )
        emissions = list_sums(
            np.log10(weights / (self._sizes[classes] + 1))[tokens], words.offsets
        )
        class_seq = np.insert(classes[tokens], words.offsets, END_SYMBOL)
        transitions = list_sums(
            self._transitions[class_seq[:-1], class_seq[1:]],
            words.offsets + np.arange(len(block) + 1),
        )
        prior = self.settings.unigram_prior
        n_end_tokens = self._sizes[END_SYMBOL]
        base_scores = list_sums(
            np.log10(counts + prior)[tokens], words.offsets
        ) + np.log10(n_end_tokens + prior)

        is_rare = (counts == 0)[tokens]
        rare_keys, rare_counts = np.unique(
            parent_indices(words.offsets)[is_rare] << 32 | tokens[is_rare],
            return_counts=True,
        )
        entries = pa.record_batch(
            {"word": encoded.dictionary.take(rare_keys & 0xFFFFFFFF), "n": rare_counts}
        ).to_struct_array()
        rare_words = to_list_array(
            entries, np.searchsorted(rare_keys >> 32, np.arange(len(block) + 1))
        )
        n_known = list_sums(~is_rare, words.offsets) + (n_end_tokens > 0)
        return (
            np.diff(words.offsets) + 1,
            n_known,
            base_scores,
            emissions + transitions,
            rare_words,
        )


def _cluster_words(
    texts_df: DataFrame, top_words: pa.Table, settings: ClassSettings
) -> WordClasses:
    """Cluster the suffix buckets and ``top_words``, which must be sorted by descending frequency."""
    leading = top_words[: settings.leading_symbols]
    remaining = top_words[settings.leading_symbols :]
    symbols = Symbols(leading["word"].combine_chunks(), settings.ending_symbols)
    eligible = (
        remaining["word"]
        .filter(pc.greater_equal(remaining["count"], settings.fewest_occurrences))
        .combine_chunks()
    )
    initial_clusters = WordClasses.exchanged_in_turn(
        texts_df, symbols, settings.classes, settings.sweeps
    )
    return initial_clusters.exchanged_at_once(
        texts_df, eligible, settings.corpus_sweeps
    )


def _count_words(
    batches: Iterator[pa.RecordBatch], settings: ClassSettings
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate word counts within a partition, flushing whenever the bounded buffer is full."""
    buffer: list[pa.StructArray] = []

    def flush() -> pa.RecordBatch:
        counts = pa.concat_arrays(buffer)
        buffer.clear()
        encoded = counts.field("values").dictionary_encode()
        sums = np.bincount(encoded.indices, counts.field("counts")).astype(np.int64)
        words = encoded.dictionary
        return pa.record_batch(
            {
                "word": words,
                "ending": assign_suffix_buckets(words, settings.ending_symbols),
                "n": sums,
            }
        )

    for batch in batches:
        for block in iter_text_blocks(batch["text"]):
            buffer.append(block.words().values.value_counts())
            if sum(map(len, buffer)) >= _WORDS_PER_FLUSH:
                yield flush()
    if buffer:
        yield flush()


def _get_frequent_words(vocab_df: DataFrame, n_tokens: int, limit: int) -> pa.Table:
    """Return up to ``limit`` words by descending frequency. The count filter caps the sort at ``16 * limit`` rows."""
    eligible_df = vocab_df.filter(
        (col("count") >= n_tokens / (16 * limit))
        & (length("word") <= _MAX_BROADCAST_WORD_BYTES)
    )
    return eligible_df.orderBy(desc("count"), "word").limit(limit).toArrow()

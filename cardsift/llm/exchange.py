"""Word clustering with the exchange algorithm (Kneser and Ney, 1993; Martin, Liermann and Ney, 1998)."""

from __future__ import annotations

import numpy as np


def exchange_classes(bigrams: np.ndarray, classes: int, sweeps: int) -> np.ndarray:
    """Assign a class to each symbol of a square bigram count matrix. Class 0 is reserved for symbol 0.

    Classes are initialised round-robin in descending order of symbol frequency. Each sweep then moves every symbol
    to the class that maximises the likelihood of the class bigram model, stopping early on convergence.
    """
    frequencies = bigrams.sum(axis=1)
    by_frequency = 1 + np.argsort(-frequencies[1:], kind="stable")
    class_ids = np.zeros(len(bigrams), np.int64)
    class_ids[by_frequency] = 1 + np.arange(len(by_frequency)) % classes
    counts = count_class_bigrams(bigrams, class_ids, classes + 1)
    for _ in range(sweeps):
        previous_class_ids = class_ids.copy()
        for symbol in by_frequency[frequencies[by_frequency] > 0]:
            _reassign_symbol(symbol, bigrams, class_ids, counts)
        if np.array_equal(class_ids, previous_class_ids):
            break
    return class_ids


def count_class_bigrams(
    bigrams: np.ndarray, class_ids: np.ndarray, classes: int
) -> np.ndarray:
    membership = np.eye(classes)[class_ids]
    return membership.T @ bigrams @ membership


def log_likelihood(counts: np.ndarray) -> float:
    """Return the text's log-likelihood given class bigram ``counts``, up to a clustering-independent constant."""
    return _n_log_n(counts).sum() - 2 * _n_log_n(counts.sum(axis=1)).sum()


def find_best_classes(
    contexts: np.ndarray, current: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the best class for each word, holding the class bigram ``counts`` fixed.

    Each row of ``contexts`` holds a word's successor class counts followed by its predecessor class counts. Words
    are assumed to be much rarer than their classes, which makes the gain of a move linear in that row. The gain
    must exceed the cost of encoding the new class id, so that noise does not reassign rare words.
    """
    class_totals = counts.sum(axis=1)
    prior = (class_totals + 1) / (class_totals + 1).sum()
    context_probs = np.hstack([counts + prior, counts.T + prior]) / (
        class_totals[:, None] + 1
    )
    gains = contexts @ np.log(context_probs).T
    rows = np.arange(len(contexts))
    best = 1 + gains[:, 1:].argmax(axis=1)
    return np.where(
        gains[rows, best] - gains[rows, current] > np.log(len(counts)), best, current
    )


def _reassign_symbol(
    symbol: int, bigrams: np.ndarray, class_ids: np.ndarray, counts: np.ndarray
) -> None:
    """Move a symbol to its best class, updating ``class_ids`` and the class bigram ``counts`` in place."""
    old_class = class_ids[symbol]
    self_count = bigrams[symbol, symbol]
    outgoing, incoming = (
        np.bincount(class_ids, freqs, len(counts))
        for freqs in (bigrams[symbol], bigrams[:, symbol])
    )
    outgoing[old_class] -= self_count
    incoming[old_class] -= self_count

    def update_counts(class_id: int, sign: int) -> None:
        counts[class_id] += sign * outgoing
        counts[:, class_id] += sign * incoming
        counts[class_id, class_id] += sign * self_count

    update_counts(old_class, -1)
    baseline = _n_log_n(counts)
    intra_class_counts = counts.diagonal()
    class_totals = counts.sum(axis=1) + incoming
    pair_gains = (
        _n_log_n(counts + outgoing)
        - baseline
        + _n_log_n(counts.T + incoming)
        - baseline.T
    )
    gains = pair_gains.sum(axis=1) - pair_gains.diagonal()
    gains += (
        _n_log_n(intra_class_counts + outgoing + incoming + self_count)
        - baseline.diagonal()
    )
    gains -= 2 * (
        _n_log_n(class_totals + outgoing.sum() + self_count) - _n_log_n(class_totals)
    )
    best_class = 1 + gains[1:].argmax()
    class_ids[symbol] = (
        best_class if gains[best_class] > gains[old_class] else old_class
    )
    update_counts(class_ids[symbol], 1)


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))

"""A smoothed n-gram model represented as a weighted automaton with failure arcs.

A state is a history of fewer than ``order`` tokens. Each seen n-gram is an arc from its history,
weighted by its log-probability. A token without an arc follows the state's failure arc to the next
shorter history and adds the backoff weight; the empty history has an arc for every token (Allauzen,
Mohri and Roark, "Generalized Algorithms for Constructing Statistical Language Models", 2003).
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd

from driftboard.llm.batches import get_parent_indices
from driftboard.llm.words import hash_ngrams

# Sentinel that means end of text (EOS) as a token and beginning of text (BOS) as a history.
BOUNDARY_HASH = np.uint64(0x5851F42D4C957F2D)

_EMPTY_HISTORY = 0

# Tokens per lane. Traversal is vectorised by splitting the stream into lanes that run in lockstep.
_LANE_SIZE = 128


@dataclass(frozen=True)
class Smoothing:
    """Two-stage smoothing (Zhai and Lafferty, 2002) over add-one unigrams.

    The lower-order model contributes ``prior`` pseudo-counts, which smooths rare histories. It then
    gets a fixed ``reserve`` of the probability mass, for unseen words after frequent histories.
    """

    prior: float = 50.0
    reserve: float = 0.3

    def own_share(self, count: np.ndarray, history_count: np.ndarray) -> np.ndarray:
        """Return an n-gram's discounted probability, excluding the backoff term."""
        return (1 - self.reserve) * count / (history_count + self.prior)

    def backoff(self, history_count: np.ndarray) -> np.ndarray:
        """Return the probability mass that a history assigns to the lower-order model."""
        return 1 - self.own_share(history_count, history_count)


class TokenStream:
    """Concatenated word hashes for a batch of texts, with each text wrapped in boundary tokens."""

    def __init__(self, word_hashes: np.ndarray, n_words: np.ndarray):
        self.owners = get_parent_indices(n_words + 2)
        self.hashes = np.full(len(self.owners), BOUNDARY_HASH)
        self.hashes[
            np.arange(len(word_hashes)) + 2 * get_parent_indices(n_words) + 1
        ] = word_hashes
        # The BOS boundary only provides context and is not predicted.
        self.is_token = np.diff(self.owners, prepend=-1) == 0

    def distinct_ngrams(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the unique n-gram hashes, and each occurrence's start offset and inverse index."""
        starts, hashes = hash_ngrams(self.hashes, self.owners, width)
        codes, unique_hashes = pd.factorize(hashes)
        return unique_hashes, starts, codes


class BackoffAutomaton:
    """The subset of a corpus automaton that is reachable from one token stream.

    ``get_corpus_counts`` takes an n-gram width and the stream's distinct hashes of that width, and
    returns their training counts. ``unigram_total`` is the number of training tokens, plus the
    vocabulary size, plus one for out-of-vocabulary tokens.
    """

    def __init__(
        self,
        stream: TokenStream,
        order: int,
        get_corpus_counts: Callable[[int, np.ndarray], np.ndarray],
        unigram_total: int,
        smoothing: Smoothing,
    ):
        self.order = order
        ngrams_by_width = [
            stream.distinct_ngrams(width) for width in range(1, order + 1)
        ]
        counts_by_width = [
            get_corpus_counts(width, hashes)
            for width, (hashes, _, _) in enumerate(ngrams_by_width, 1)
        ]
        # N-gram IDs start at 1, ordered by width. Each identifies an arc and its target state.
        all_counts = np.concatenate([[0], *counts_by_width])
        backoff = smoothing.backoff(all_counts)
        probability = np.ones(len(all_counts))
        self._failure, targets, arc_keys = (
            np.zeros(len(all_counts), np.int64) for _ in range(3)
        )
        self._n_labels = len(counts_by_width[0])

        lower_order_ids = np.full(len(stream.hashes) + 1, _EMPTY_HISTORY)
        first_id = 1
        for width, counts in enumerate(counts_by_width, 1):
            _, starts, codes = ngrams_by_width[width - 1]
            offsets = np.empty(len(counts), np.int64)
            offsets[codes] = starts
            history = lower_order_ids[offsets]
            suffix = lower_order_ids[offsets + 1]
            last_pos = offsets + width - 1
            ngram_ids = np.arange(first_id, first_id + len(counts))
            if width == 1:
                self.labels = codes
                self.token_counts = counts[codes]
                probability[ngram_ids] = (counts + 1) / unigram_total
            else:
                backoff_term = backoff[history] * probability[suffix]
                probability[ngram_ids] = (
                    smoothing.own_share(counts, all_counts[history]) + backoff_term
                )
            is_history = (width < self.order) & (
                (width == 1) | (stream.hashes[last_pos] != BOUNDARY_HASH)
            )
            targets[ngram_ids] = np.where(is_history, ngram_ids, targets[suffix])
            arc_keys[ngram_ids] = history * self._n_labels + self.labels[last_pos]
            self._failure[ngram_ids] = suffix
            lower_order_ids[starts] = first_id + codes
            first_id += len(counts)

        has_arc = all_counts > 0
        has_arc[1 : 1 + self._n_labels] = True
        self._arcs = pd.Index(arc_keys[has_arc])
        self._arc_target = targets[has_arc]
        self._arc_weight = np.log10(probability[has_arc])
        self._failure_weight = np.log10(backoff)

    def step(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and the log10 path weight for each (state, label) pair."""
        targets = np.empty_like(states)
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self._arcs.get_indexer(states * self._n_labels + labels[pending])
            has_arc = arcs >= 0
            matched = pending[has_arc]
            matched_arcs = arcs[has_arc]
            targets[matched] = self._arc_target[matched_arcs]
            weights[matched] += self._arc_weight[matched_arcs]
            pending = pending[~has_arc]
            states = states[~has_arc]
            weights[pending] += self._failure_weight[states]
            states = self._failure[states]
        return targets, weights

    def traverse(self) -> np.ndarray:
        """Traverse the stream left to right and return the log10 probability at each position.

        A state depends only on the previous ``order - 1`` tokens. Each lane starts that many tokens
        early, so it reaches its first token in the same state as a sequential traversal would.
        """
        overlap = self.order - 1
        n_lanes = -(-len(self.labels) // _LANE_SIZE)
        padded = np.pad(self.labels, (overlap, _LANE_SIZE), mode="edge")
        states = np.full(n_lanes, _EMPTY_HISTORY)
        weights = np.empty((overlap + _LANE_SIZE, n_lanes))
        for offset in range(overlap + _LANE_SIZE):
            states, weights[offset] = self.step(
                states, padded[offset::_LANE_SIZE][:n_lanes]
            )
        return weights[overlap:].T.ravel()[: len(self.labels)]

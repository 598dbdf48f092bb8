"""A skip-chain conditional random field (Sutton and McCallum, 2004).

Each mention has a unary potential derived from its features, and all edges of a kind share one table of pairwise
potentials. Skip edges add cycles to the chain, so marginals are estimated with loopy belief propagation. This
lets the evidence from "Dr. Okafor" inform the label of a bare "Okafor" pages later.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from counterfoil.llm.pii.mentions import EDGE_KINDS, Mentions
from counterfoil.llm.pii.patterns import Span

# Each iteration propagates evidence one mention further, and only from beliefs that have not converged.
_MAX_ITERATIONS = 200
_TRAINING_ITERATIONS = 8
_CONVERGENCE_TOLERANCE = 0.02
# Features that occur in fewer training texts would only cause overfitting.
_MIN_DOC_FREQUENCY = 6


@dataclass(frozen=True)
class SkipChainCrf:
    """A trained CRF. Label 0 is non-PII text and label `i` is `kinds[i - 1]`. Potentials are in log space.

    `feature_potentials` has one row per entry in `features`, plus a final row of zeros for unknown features.
    """

    kinds: tuple[str, ...]
    features: np.ndarray
    feature_potentials: np.ndarray
    edge_potentials: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        spans: Sequence[Sequence[Span]],
        steps: int = 50,
        l2_penalty: float = 0.1,
    ) -> "SkipChainCrf":
        """Maximize the likelihood of annotated texts with Adam. The gradient is observed minus expected counts."""
        kinds = tuple(
            sorted({span.kind for text_spans in spans for span in text_spans})
        )
        mentions = Mentions.of(texts)
        targets = np.eye(len(kinds) + 1)[_spans_to_labels(mentions, spans, kinds)]
        vocabulary = _select_frequent_features(mentions)
        features = _lookup_feature_indices(mentions, vocabulary)
        weights = _AdamOptimizer((len(vocabulary) + 1, targets.shape[1]))
        tables = _AdamOptimizer((len(EDGE_KINDS), targets.shape[1], targets.shape[1]))
        observed = np.array([targets[a].T @ targets[b] for a, b in mentions.edges])
        for learning_rate in np.linspace(0.5, 0.05, steps):
            beliefs = _BeliefPropagation(
                weights.value.take(features, axis=0).sum(axis=0),
                mentions.edges,
                tables.value,
            )
            beliefs.propagate(_TRAINING_ITERATIONS)
            residuals = np.tile((targets - beliefs.of_nodes()).T, len(features))
            feature_grad = np.column_stack(
                [
                    np.bincount(features.ravel(), residual, len(vocabulary) + 1)
                    for residual in residuals
                ]
            )
            feature_grad[-1] = 0
            weights.climb(feature_grad - l2_penalty * weights.value, learning_rate)
            edge_grad = observed - beliefs.summed_over_edges()
            # Symmetrize the skip-edge gradients so that the order of two matching mentions does not matter.
            edge_grad[1:] += edge_grad[1:].transpose(0, 2, 1)
            tables.climb(edge_grad - l2_penalty * tables.value, learning_rate)
        return cls(kinds, vocabulary, weights.value.astype(np.float32), tables.value)

    def marginals(self, mentions: Mentions) -> np.ndarray:
        """Return the marginal probability of each label for each mention."""
        potentials = self.feature_potentials.take(
            _lookup_feature_indices(mentions, self.features), axis=0
        ).sum(0, dtype=float)
        beliefs = _BeliefPropagation(potentials, mentions.edges, self.edge_potentials)
        beliefs.propagate(_MAX_ITERATIONS)
        return beliefs.of_nodes()

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Predict the spans in each text by merging adjacent mentions with the same most likely PII label."""
        mentions = Mentions.of(texts)
        labels = self.marginals(mentions).argmax(axis=1)
        is_start, is_end = labels > 0, labels > 0
        left, right = mentions.edges[0]
        same_label = labels[left] == labels[right]
        is_start[right[same_label]] = is_end[left[same_label]] = False
        spans_by_text = [[] for _ in range(len(texts))]
        for first, last in zip(np.flatnonzero(is_start), np.flatnonzero(is_end)):
            kind = self.kinds[labels[first] - 1]
            spans_by_text[mentions.row[first]].append(
                Span(kind, int(mentions.start[first]), int(mentions.end[last]))
            )
        return spans_by_text


class _BeliefPropagation:
    """Sum-product message passing. A node has at most one edge of each kind in each direction."""

    def __init__(
        self,
        potentials: np.ndarray,
        edges: Sequence[tuple[np.ndarray, np.ndarray]],
        tables: np.ndarray,
    ):
        self._nodes = np.exp((potentials - potentials[:, :1]).clip(-200, 200))
        self._edges = [
            (a, b, table, np.ones((len(a), len(table))), np.ones((len(a), len(table))))
            for (a, b), table in zip(edges, np.exp(tables))
        ]

    def propagate(self, max_iterations: int) -> None:
        directed_edges = self._edges + [
            (b, a, table.T, backward, forward)
            for a, b, table, forward, backward in self._edges
        ]
        changed = np.ones(len(self._nodes), bool)
        for _ in range(max_iterations):
            active_nodes = changed
            changed = np.zeros(len(changed), bool)
            for source, target, table, sent, received in directed_edges:
                active_edges = np.flatnonzero(active_nodes[source])
                source = source[active_edges]
                target = target[active_edges]
                message = _normalize_rows(
                    self._nodes.take(source, axis=0)
                    / received.take(active_edges, axis=0)
                    @ table
                )
                update_ratio = message / sent.take(active_edges, axis=0)
                sent[active_edges] = message
                self._nodes[target] = self._nodes.take(target, axis=0) * update_ratio
                changed[
                    target[
                        np.abs(update_ratio - 1) @ np.ones(len(table))
                        > _CONVERGENCE_TOLERANCE
                    ]
                ] = True
            if not changed.any():
                break

    def of_nodes(self) -> np.ndarray:
        return _normalize_rows(self._nodes)

    def summed_over_edges(self) -> np.ndarray:
        """Return the expected count of each label pair for each edge kind."""
        expected = []
        for a, b, table, forward, backward in self._edges:
            left = _normalize_rows(self._nodes[a] / backward)
            right = _normalize_rows(self._nodes[b] / forward)
            expected.append(
                table
                * (left.T @ (right / (left @ table * right).sum(axis=1, keepdims=True)))
            )
        return np.array(expected)


class _AdamOptimizer:
    """Holds a parameter array and updates it by gradient ascent with Adam."""

    def __init__(self, shape: tuple[int, ...]):
        self.value, self._mean, self._square = np.zeros((3, *shape))

    def climb(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._mean += 0.3 * (gradient - self._mean)
        self._square += 0.1 * (gradient**2 - self._square)
        # An epsilon of 1 (the gradient of a single mention) keeps rare features from updating as fast as common ones.
        self.value += learning_rate * self._mean / (np.sqrt(self._square) + 1)


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / (rows @ np.ones((rows.shape[1], 1)))


def _select_frequent_features(mentions: Mentions) -> np.ndarray:
    occurrences = pa.table(
        {
            "feature": mentions.features.ravel(),
            "row": np.tile(mentions.row, len(mentions.features)),
        }
    )
    doc_frequencies = occurrences.group_by("feature").aggregate(
        [("row", "count_distinct")]
    )
    return np.sort(
        doc_frequencies.filter(pc.field("row_count_distinct") >= _MIN_DOC_FREQUENCY)[
            "feature"
        ].to_numpy()
    )


def _lookup_feature_indices(mentions: Mentions, vocabulary: np.ndarray) -> np.ndarray:
    indices = pc.index_in(mentions.features.ravel(), pa.array(vocabulary)).fill_null(
        len(vocabulary)
    )
    return indices.to_numpy().reshape(mentions.features.shape)


def _spans_to_labels(
    mentions: Mentions, spans: Sequence[Sequence[Span]], kinds: tuple[str, ...]
) -> np.ndarray:
    position_keys = mentions.row << 32 | mentions.start
    labels = np.zeros(len(position_keys), int)
    for row, text_spans in enumerate(spans):
        for kind, start, end in text_spans:
            first, stop = np.searchsorted(
                position_keys, [row << 32 | start, row << 32 | end]
            )
            labels[first:stop] = kinds.index(kind) + 1
    return labels

"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Each bag of instances has one label. Instances are embedded and weighted within their bag by gated
attention, and a logistic output layer scores the attention-weighted mean of the embeddings.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from quarterwatch.llm.arrays import lengths_to_offsets, concat_ranges, run_bounds

EMBEDDING_SIZE = 24
GATE_SIZE = 12

_TRAINING_STEPS = 800
_BAGS_PER_STEP = 64
_LEARNING_RATE = 0.02
_L2_PENALTY = 3e-4


@dataclass(frozen=True)
class AttentionModel:
    """Gated attention classifier. ``centre`` is the training mean; ``weights`` maps names to learned parameters."""

    centre: np.ndarray
    weights: dict[str, np.ndarray]

    def probabilities(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray]], num_bags: int
    ) -> np.ndarray:
        """Predict each bag's probability of label 1 from batches of (ascending bag IDs, instances).

        A bag may span multiple batches because attention is normalized at the end.
        """
        weighted_sums = np.zeros((num_bags, EMBEDDING_SIZE))
        attention_sums = np.zeros(num_bags)
        for bag_ids, instances in batches:
            embeddings, _, _, attention = self._attend(instances - self.centre)
            starts = run_bounds(bag_ids)[:-1]
            weighted_sums[bag_ids[starts]] += np.add.reduceat(
                attention[:, None] * embeddings, starts
            )
            attention_sums[bag_ids[starts]] += np.add.reduceat(attention, starts)
        return self._classify(weighted_sums / attention_sums[:, None])

    def gradients(
        self, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy for each parameter, over contiguous bags of ``bag_sizes``."""
        centered = instances - self.centre
        weights = self.weights
        starts = lengths_to_offsets(bag_sizes)[:-1]
        bag_ids = np.repeat(np.arange(len(bag_sizes)), bag_sizes)
        embeddings, content, gate, attention = self._attend(centered)
        attention /= np.add.reduceat(attention, starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * embeddings, starts)

        grad_logit = (self._classify(pooled) - labels) / len(bag_sizes)
        grad_weighted = (attention * grad_logit[bag_ids])[:, None] * weights["classify"]
        grad_score = (grad_weighted * (embeddings - pooled[bag_ids])).sum(axis=1)
        grad_gated = grad_score[:, None] * weights["attend"]
        grad_content = grad_gated * gate * (1 - content**2)
        grad_gate = grad_gated * content * gate * (1 - gate)
        grad_embeddings = (
            grad_weighted
            + grad_content @ weights["content"].T
            + grad_gate @ weights["gate"].T
        )
        grad_preactivation = grad_embeddings * (1 - embeddings**2)
        return {
            "embed": centered.T @ grad_preactivation,
            "embed_bias": grad_preactivation.sum(axis=0),
            "content": embeddings.T @ grad_content,
            "gate": embeddings.T @ grad_gate,
            "attend": (content * gate).T @ grad_score,
            "classify": pooled.T @ grad_logit,
            "classify_bias": grad_logit.sum(keepdims=True),
        }

    def _attend(
        self, centered: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each instance's embedding, tanh and sigmoid gate activations, and unnormalized attention weight."""
        embeddings = np.tanh(
            centered @ self.weights["embed"] + self.weights["embed_bias"]
        )
        content = np.tanh(embeddings @ self.weights["content"])
        gate = _sigmoid(embeddings @ self.weights["gate"])
        return (
            embeddings,
            content,
            gate,
            np.exp((content * gate) @ self.weights["attend"]),
        )

    def _classify(self, pooled: np.ndarray) -> np.ndarray:
        return _sigmoid(
            pooled @ self.weights["classify"] + self.weights["classify_bias"]
        )


def fit_attention_model(
    instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray, seed: int = 0
) -> AttentionModel:
    """Train with Adam on contiguous bags of ``bag_sizes``. With no training bags, the model always predicts 0.5."""
    rng = np.random.default_rng(seed)
    weights = {
        "embed": rng.normal(0, 0.1, (instances.shape[1], EMBEDDING_SIZE)),
        "embed_bias": np.zeros(EMBEDDING_SIZE),
        "content": rng.normal(0, 0.3, (EMBEDDING_SIZE, GATE_SIZE)),
        "gate": rng.normal(0, 0.3, (EMBEDDING_SIZE, GATE_SIZE)),
        "attend": rng.normal(0, 0.3, GATE_SIZE),
        "classify": np.zeros(EMBEDDING_SIZE),
        "classify_bias": np.zeros(1),
    }
    if not len(bag_sizes):
        return AttentionModel(np.zeros(instances.shape[1]), weights)

    model = AttentionModel(instances.mean(axis=0, dtype=np.float64), weights)
    starts = lengths_to_offsets(bag_sizes)
    first_moment = dict.fromkeys(weights, 0.0)
    second_moment = dict.fromkeys(weights, 0.0)
    for step in range(1, _TRAINING_STEPS + 1):
        bag_ids = rng.integers(len(bag_sizes), size=_BAGS_PER_STEP)
        grads = model.gradients(
            instances[concat_ranges(starts[bag_ids], bag_sizes[bag_ids])],
            bag_sizes[bag_ids],
            labels[bag_ids],
        )
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / _TRAINING_STEPS)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for name, grad in grads.items():
            grad += _L2_PENALTY * weights[name]
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * grad
            second_moment[name] = 0.99 * second_moment[name] + 0.01 * grad**2
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return model


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)

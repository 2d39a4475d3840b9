"""Gated-attention multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Each passage x is encoded as ``h = tanh(x E + b)``. Attention weights are the softmax of
``w . (tanh(h V) * sigmoid(h U))`` over a document's passages. A logistic unit scores the attention-weighted
sum of the encodings. Labels are document-level only, so the model must learn which passages determine them.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from marketbars.llm.passages import Bags
from marketbars.schema import SEED

_ADAM_BETAS = 0.9, 0.999


@dataclass(frozen=True)
class TrainingSettings:
    encoding_size: int = 32
    attention_size: int = 16
    steps: int = 1500
    texts_per_step: int = 64
    learning_rate: float = 0.02
    weight_decay: float = 1e-5
    seed: int = SEED


class Activations(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class AttentionModel(NamedTuple):
    """Gated-attention model weights. All methods require at least one passage per bag."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def forward(self, bags: Bags) -> Activations:
        starts = bags.starts
        encoded = np.tanh(bags.features @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = _sigmoid(encoded @ self.gate)
        attn_logits = (content * gate) @ self.attention
        exp_logits = np.exp(
            attn_logits - np.maximum.reduceat(attn_logits, starts).repeat(bags.sizes)
        )
        attention = exp_logits / np.add.reduceat(exp_logits, starts).repeat(bags.sizes)
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        return Activations(
            encoded,
            content,
            gate,
            attention,
            pooled,
            _sigmoid(pooled @ self.output + self.output_bias),
        )

    def gradient(self, bags: Bags, labels: np.ndarray) -> "AttentionModel":
        """Compute the gradient of the mean cross-entropy loss with respect to each weight."""
        encoded, content, gate, attention, pooled, scores = self.forward(bags)
        d_logits = (scores - labels) / len(labels)
        d_passage_logits = d_logits.repeat(bags.sizes) * attention
        d_attn_logits = d_passage_logits * (
            encoded @ self.output - (pooled @ self.output).repeat(bags.sizes)
        )
        d_gated = np.outer(d_attn_logits, self.attention)
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = (
            np.outer(d_passage_logits, self.output)
            + d_content @ self.content.T
            + d_gate @ self.gate.T
        )
        d_preactivation = d_encoded * (1 - encoded**2)
        return AttentionModel(
            encoder=bags.features.T @ d_preactivation,
            encoder_bias=d_preactivation.sum(axis=0),
            content=encoded.T @ d_content,
            gate=encoded.T @ d_gate,
            attention=(content * gate).T @ d_attn_logits,
            output=pooled.T @ d_logits,
            output_bias=d_logits.sum(keepdims=True),
        )


def fit_attention(
    bags: Bags, labels: np.ndarray, settings: TrainingSettings = TrainingSettings()
) -> AttentionModel:
    """Train with Adam on random mini-batches of documents. With no training data, the model always predicts 0.5."""
    rng = np.random.default_rng(settings.seed)
    model = _init_model(bags.features.shape[1], settings, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    beta1, beta2 = _ADAM_BETAS
    for step in range(settings.steps if len(labels) else 0):
        batch_indices = rng.integers(len(labels), size=settings.texts_per_step)
        grads = model.gradient(bags.take(batch_indices), labels[batch_indices])
        bias_correction = np.sqrt(1 - beta2 ** (step + 1)) / (1 - beta1 ** (step + 1))
        step_size = (
            settings.learning_rate * (1 - step / settings.steps) * bias_correction
        )
        for weights, grad, first_moment, second_moment in zip(
            model, grads, first_moments, second_moments, strict=True
        ):
            grad += settings.weight_decay * weights
            first_moment += (1 - beta1) * (grad - first_moment)
            second_moment += (1 - beta2) * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model


def _init_model(
    feature_count: int, settings: TrainingSettings, rng: np.random.Generator
) -> AttentionModel:
    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(scale=shape[0] ** -0.5, size=shape)

    return AttentionModel(
        encoder=init_weights(feature_count, settings.encoding_size),
        encoder_bias=np.zeros(settings.encoding_size),
        content=init_weights(settings.encoding_size, settings.attention_size),
        gate=init_weights(settings.encoding_size, settings.attention_size),
        attention=init_weights(settings.attention_size),
        output=np.zeros(settings.encoding_size),
        output_bias=np.zeros(1),
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)

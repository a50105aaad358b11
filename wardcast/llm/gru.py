"""A GRU language model (Cho et al., 2014) with a class-factored softmax (Goodman, 2001).

Texts are sequences of token ids terminated by id 0. They are packed into parallel lanes (the batch dimension)
and processed one window of time steps at a time. The hidden state carries over between windows and is reset only
at the start of a text; backpropagation is truncated at the start of each window. Arrays hold features in rows
and lanes or tokens in columns.
"""

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from wardcast.llm.arrays import run_offsets

_PADDING = -1
# Small training batches use fewer lanes so that they still produce roughly this many parameter updates.
_MIN_WINDOWS = 128


@dataclass(frozen=True)
class GruConfig:
    """Embedding size, hidden state size, and the number of time steps and lanes per window."""

    embedding: int = 16
    hidden: int = 16
    window: int = 32
    lanes: int = 256


class Gru:
    """A GRU language model initialized from unigram probabilities, with its parameters in one flat array.

    Token ids are bucketed by frequency into equal-sized classes. An untrained model approximates the unigram
    distribution.
    """

    def __init__(
        self, unigram_probs: np.ndarray, config: GruConfig, dtype: type = np.float32
    ):
        self.shape = config
        self._side = math.isqrt(len(unigram_probs) - 1) + 1
        ids_by_frequency = np.argsort(-unigram_probs, kind="stable")
        self._class_of, self._slot_of = np.divmod(
            np.argsort(ids_by_frequency), self._side
        )
        # The input and output projection matrices store their bias in the last column.
        self._sizes = {
            "embedding": (len(unigram_probs), config.embedding),
            "from_input": (3 * config.hidden, config.embedding + 1),
            "from_state": (3 * config.hidden, config.hidden),
            "classes": (self._side, config.hidden + 1),
            "slots": (self._side, self._side, config.hidden + 1),
        }
        n_parameters = sum(map(math.prod, self._sizes.values()))
        self.parameters = (
            np.random.default_rng(0).normal(0, 0.2, n_parameters).astype(dtype)
        )

        probs = np.pad(
            unigram_probs[ids_by_frequency],
            (0, self._side**2 - len(unigram_probs)),
            constant_values=unigram_probs.min() * 1e-6,
        )
        probs = probs.reshape(self._side, self._side)
        weights = self._named(self.parameters)
        for name, priors in (
            ("classes", probs.sum(axis=1)),
            ("slots", probs / probs.sum(axis=1, keepdims=True)),
        ):
            weights[name] *= 0.1
            weights[name][..., -1] = np.log(priors)

    def log_likelihoods(self, token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log of each text's probability."""
        weights = self._named(self.parameters)
        totals = np.zeros(len(offsets) - 1)
        state = 0
        for inputs, targets, text_indices in self._windows(token_ids, offsets):
            states, _ = self._run(weights, inputs, state)
            state = states[-1, :-1]
            positions, log_probs, _ = self._predict(weights, states, targets)
            np.add.at(
                totals, text_indices.ravel()[positions], log_probs.astype(np.float64)
            )
        return totals

    def trained(
        self, batches: Iterable[np.ndarray], learning_rate: float
    ) -> tuple[np.ndarray, int]:
        """Run one epoch of Adam over batches of concatenated texts and return the new parameters and token count.

        Each batch is split into equal-length lanes so that a very long text does not leave the other lanes idle.
        """
        parameters = self.parameters.copy()
        first_moment = np.zeros_like(parameters)
        second_moment = np.zeros_like(parameters)
        n_steps = 0
        n_tokens = 0
        for token_ids in batches:
            state, n_tokens = 0, n_tokens + len(token_ids)
            n_lanes = min(
                self.shape.lanes,
                math.ceil(len(token_ids) / (_MIN_WINDOWS * self.shape.window)),
            )
            for inputs, targets, _ in self._windows(
                token_ids, np.arange(n_lanes + 1) * len(token_ids) // n_lanes
            ):
                gradient, state = self.gradient(parameters, inputs, targets, state)
                # The epsilon keeps the moments of unused parameters from decaying into slow subnormal floats.
                gradient = (
                    gradient / max(float(np.linalg.norm(gradient)), targets.size)
                    + 1e-15
                )
                n_steps += 1
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient * gradient - second_moment)
                parameters -= (
                    learning_rate
                    * math.sqrt(1 - 0.99**n_steps)
                    / (1 - 0.9**n_steps)
                    * first_moment
                    / (np.sqrt(second_moment) + 1e-4)
                )
        return parameters, n_tokens

    def gradient(
        self, parameters: np.ndarray, inputs: np.ndarray, targets: np.ndarray, state
    ) -> tuple:
        """Return the gradient of one window's negative log-likelihood and the final hidden state."""
        gradient = np.zeros_like(parameters)
        hidden_size = self.shape.hidden
        weights = self._named(parameters)
        grads = self._named(gradient)
        states, (
            embedded,
            prev_states,
            gates,
            candidate_hidden_projs,
            candidates,
            carry_masks,
        ) = self._run(weights, inputs, state)
        grad_states = self._predict(weights, states, targets, grads)[2]

        reset_gates = gates[:, :hidden_size]
        update_gates = gates[:, hidden_size:]
        candidate_deriv = update_gates * (1 - candidates * candidates)
        reset_deriv = (
            candidate_deriv * candidate_hidden_projs * reset_gates * (1 - reset_gates)
        )
        update_deriv = (candidates - prev_states) * update_gates * (1 - update_gates)
        grad_hidden_projs = np.stack(
            [reset_deriv, update_deriv, candidate_deriv * reset_gates], axis=1
        )
        grad_prev_state, carry_gates = 0, 1 - update_gates
        for step in reversed(range(len(inputs))):
            grad_states[step] += grad_prev_state
            grad_hidden_projs[step] *= grad_states[step]
            grad_prev_state = weights["from_state"].T @ grad_hidden_projs[step].reshape(
                3 * hidden_size, -1
            )
            grad_prev_state = (
                grad_prev_state + grad_states[step] * carry_gates[step]
            ) * carry_masks[step]

        grad_gates = grad_hidden_projs.reshape(len(inputs), 3 * hidden_size, -1)
        grads["from_state"][:] = (grad_gates @ prev_states.transpose(0, 2, 1)).sum(
            axis=0
        )
        grad_gates[:, 2 * hidden_size :] = grad_states * candidate_deriv
        grads["from_input"][:] = (grad_gates @ embedded).sum(axis=0)
        grad_embedded = weights["from_input"][:, :-1].T @ grad_gates
        for feature, column in enumerate(grads["embedding"].T):
            np.add.at(column, inputs.ravel(), grad_embedded[:, feature].ravel())
        return gradient, states[-1, :-1]

    def _run(
        self, weights: dict, inputs: np.ndarray, state
    ) -> tuple[np.ndarray, tuple]:
        """Run the forward pass; return each step's hidden state (with a bias row of ones) and the backprop cache."""
        (n_steps, n_lanes), hidden_size, dtype = (
            inputs.shape,
            self.shape.hidden,
            self.parameters.dtype,
        )
        embedded = np.ones((n_steps, n_lanes, self.shape.embedding + 1), dtype)
        embedded[..., :-1] = weights["embedding"].take(inputs, axis=0)
        input_projs = weights["from_input"] @ embedded.transpose(0, 2, 1)
        carry_masks = (inputs > 0).astype(dtype)
        states = np.ones((n_steps, hidden_size + 1, n_lanes), dtype)
        prev_states = np.empty((n_steps, hidden_size, n_lanes), dtype)
        gates = input_projs[:, : 2 * hidden_size]
        candidates = input_projs[:, 2 * hidden_size :]
        hidden_projs = np.empty_like(input_projs)
        for gate, candidate, hidden_proj, prev_state, next_state, carry_mask in zip(
            gates, candidates, hidden_projs, prev_states, states, carry_masks
        ):
            np.matmul(
                weights["from_state"],
                np.multiply(state, carry_mask, out=prev_state),
                out=hidden_proj,
            )
            gate[:] = 0.5 + 0.5 * np.tanh(0.5 * (gate + hidden_proj[: 2 * hidden_size]))
            np.tanh(
                candidate + gate[:hidden_size] * hidden_proj[2 * hidden_size :],
                out=candidate,
            )
            state = np.add(
                prev_state,
                gate[hidden_size:] * (candidate - prev_state),
                out=next_state[:-1],
            )
        return states, (
            embedded,
            prev_states,
            gates,
            hidden_projs[:, 2 * hidden_size :],
            candidates,
            carry_masks,
        )

    def _predict(
        self,
        weights: dict,
        states: np.ndarray,
        targets: np.ndarray,
        grads: dict | None = None,
    ) -> tuple:
        """Return the targets' positions and log-probabilities, plus the hidden state gradient if ``grads`` is given."""
        positions = np.flatnonzero(targets != _PADDING)
        positions = positions[
            np.argsort(
                self._class_of[targets.ravel()[positions]].astype(np.int16),
                kind="stable",
            )
        ]
        target_ids = targets.ravel()[positions]
        classes = self._class_of[target_ids]
        features = (
            states.transpose(0, 2, 1).reshape(targets.size, -1).take(positions, axis=0)
        )
        class_offsets = run_offsets(classes).tolist()
        groups = [
            (classes[start], slice(start, end))
            for start, end in zip(class_offsets, class_offsets[1:])
        ]

        class_logits = weights["classes"] @ features.T
        slot_logits = np.empty_like(class_logits)
        for class_id, class_slice in groups:
            np.matmul(
                weights["slots"][class_id],
                features[class_slice].T,
                out=slot_logits[:, class_slice],
            )
        compute_grad = grads is not None
        log_probs = _softmax(class_logits, classes, compute_grad)
        log_probs += _softmax(slot_logits, self._slot_of[target_ids], compute_grad)
        if not compute_grad:
            return positions, log_probs, None

        grads["classes"][:] = class_logits @ features
        grad_features = class_logits.T @ weights["classes"]
        for class_id, class_slice in groups:
            np.matmul(
                slot_logits[:, class_slice],
                features[class_slice],
                out=grads["slots"][class_id],
            )
            grad_features[class_slice] += (
                slot_logits[:, class_slice].T @ weights["slots"][class_id]
            )
        grad_states = np.zeros((targets.size, self.shape.hidden), states.dtype)
        grad_states[positions] = grad_features[:, :-1]
        return (
            positions,
            log_probs,
            grad_states.reshape(*targets.shape, -1).transpose(0, 2, 1).copy(),
        )

    def _windows(
        self, token_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield inputs, targets and text indices with shape (steps, lanes). Texts are never split across lanes."""
        lengths = np.diff(offsets)
        lane_loads = [
            (0, lane)
            for lane in range(
                min(self.shape.lanes, math.ceil(len(token_ids) / lengths.max()))
            )
        ]
        assignments = []
        for text_index in np.argsort(-lengths, kind="stable").tolist():
            load, lane = lane_loads[0]
            heapq.heapreplace(lane_loads, (load + lengths[text_index], lane))
            assignments.append(
                (text_index, lane, slice(load + 1, load + 1 + lengths[text_index]))
            )

        tokens = np.full((len(lane_loads), max(lane_loads)[0] + 1), _PADDING, np.int32)
        text_indices = np.empty_like(tokens)
        for text_index, lane, steps in assignments:
            tokens[lane, steps], text_indices[lane, steps] = (
                token_ids[offsets[text_index] : offsets[text_index + 1]],
                text_index,
            )
        for start in range(0, tokens.shape[1] - 1, self.shape.window):
            steps = slice(start, start + self.shape.window + 1)
            window = np.ascontiguousarray(tokens[:, steps].T, np.int64)
            yield np.maximum(window[:-1], 0), window[1:], text_indices[:, steps].T[1:]

    def _named(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        parts = np.split(
            flat, np.cumsum([math.prod(shape) for shape in self._sizes.values()])[:-1]
        )
        return {
            name: part.reshape(shape)
            for (name, shape), part in zip(self._sizes.items(), parts)
        }


def _softmax(logits: np.ndarray, targets: np.ndarray, compute_grad: bool) -> np.ndarray:
    """Return each column's target log-probability. If ``compute_grad``, store the loss gradient in ``logits``."""
    target_indices = targets, np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits[target_indices]
    exp_sums = np.exp(logits, out=logits).sum(axis=0)
    if compute_grad:
        logits *= 1 / exp_sums
        logits[target_indices] -= 1
    return target_logits - np.log(exp_sums)

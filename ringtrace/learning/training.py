"""Full-graph training with Adam. Only weight-sized arrays are collected from the executors."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np

from ringtrace.kernels.blocks import Evaluation
from ringtrace.kernels.network import Network
from ringtrace.learning.objective import Objective, Result
from ringtrace.settings import MAX_PARAMETERS, ModelShape, TrainingSettings

# Adam's moment decay rates and the epsilon that prevents division by zero (Kingma and Ba, 2015).
MOMENTUM_DECAY = 0.9
VARIANCE_DECAY = 0.999
ADAM_EPSILON = 1e-8


def get_model_shape(network: Network) -> ModelShape:
    return ModelShape(
        network.first.shape[1], network.second.shape[1], len(network.first) // 2
    )


def flatten(network: Network) -> np.ndarray:
    return np.concatenate([layer.ravel() for layer in network])


def unflatten(weights: np.ndarray, shape: ModelShape) -> Network:
    first, second = np.split(weights, [(2 * shape.features + 1) * shape.hidden_units])
    return Network(
        first.reshape(-1, shape.hidden_units), second.reshape(-1, shape.classes)
    )


def init_network(shape: ModelShape, seed: int) -> Network:
    """Initialize each layer's weights and biases uniformly within +/- 1 / sqrt(input width)."""
    if shape.parameters > MAX_PARAMETERS:
        raise ValueError(f"{shape} has more than {MAX_PARAMETERS} parameters")
    rng = np.random.default_rng(seed)
    layer_dims = (
        (shape.features, shape.hidden_units),
        (shape.hidden_units, shape.classes),
    )
    return Network(
        *(
            rng.uniform(-1, 1, (2 * n_in + 1, n_out)) / np.sqrt(n_in)
            for n_in, n_out in layer_dims
        )
    )


@dataclass(frozen=True)
class TrainingRun:
    """The complete state of a training run after ``step`` updates.

    ``losses[i]`` was computed in step ``i + 1``, before its update. Steps cycle through the graph
    ``variants`` in round-robin order.
    """

    settings: TrainingSettings
    shape: ModelShape
    weights: np.ndarray
    best_weights: np.ndarray
    momentum: np.ndarray
    variance: np.ndarray
    variants: tuple[int, ...] = (0,)
    losses: tuple[float | None, ...] = ()
    test_losses: tuple[float | None, ...] = ()

    @classmethod
    def starting_from(cls, network: Network, settings: TrainingSettings) -> TrainingRun:
        weights = flatten(network)
        zeros = np.zeros_like(weights)
        return cls(settings, get_model_shape(network), weights, weights, zeros, zeros)

    @classmethod
    def fresh(
        cls,
        settings: TrainingSettings,
        num_classes: int,
        variants: Sequence[int] = (0,),
    ) -> TrainingRun:
        network = init_network(
            ModelShape(settings.hidden_units, num_classes), settings.seed
        )
        return replace(cls.starting_from(network, settings), variants=tuple(variants))

    @property
    def step(self) -> int:
        return len(self.losses)

    @property
    def best_step(self) -> int:
        """The earliest step with the lowest training loss."""
        return (
            int(np.argmin([loss or 0.0 for loss in self.losses])) + 1
            if self.losses
            else 0
        )

    @property
    def is_finished(self) -> bool:
        patience = self.settings.patience
        should_stop_early = (
            patience is not None and self.step - self.best_step >= patience
        )
        return should_stop_early or self.step >= self.settings.steps

    @property
    def network(self) -> Network:
        """The network after the best step if early stopping is enabled, otherwise the latest."""
        keep_best = self.settings.patience is not None
        return unflatten(self.best_weights if keep_best else self.weights, self.shape)

    def next_evaluation(self) -> Evaluation:
        return Evaluation(
            unflatten(self.weights, self.shape),
            variant=self.variants[self.step % len(self.variants)],
            dropout=self.settings.dropout,
            dropout_seed=(self.settings.seed, self.step),
        )

    def advance(self, result: Result, test_loss: float | None = None) -> TrainingRun:
        """Apply one Adam step, adding weight decay to the gradient of every weight and bias."""
        step = self.step + 1
        gradient = result.gradient + self.settings.weight_decay * self.weights
        momentum = MOMENTUM_DECAY * self.momentum + (1 - MOMENTUM_DECAY) * gradient
        variance = VARIANCE_DECAY * self.variance + (1 - VARIANCE_DECAY) * np.square(
            gradient
        )
        direction = momentum / (1 - MOMENTUM_DECAY**step)
        direction /= np.sqrt(variance / (1 - VARIANCE_DECAY**step)) + ADAM_EPSILON
        updated = replace(
            self,
            weights=self.weights - self.settings.learning_rate * direction,
            momentum=momentum,
            variance=variance,
            losses=(*self.losses, result.loss),
            test_losses=(*self.test_losses, test_loss),
        )
        return (
            replace(updated, best_weights=updated.weights)
            if updated.best_step == step
            else updated
        )


def build_test_evaluation(network: Network, variant: int = 0) -> Evaluation:
    return Evaluation(network, variant, side="test", with_gradient=False)


def train(
    objective: Objective,
    runs: Sequence[TrainingRun],
    track_test_loss: bool = False,
    on_step_end: Callable[[TrainingRun], None] | None = None,
    stop_after: int | None = None,
) -> list[TrainingRun]:
    """Train the runs until they finish, or pause at step ``stop_after``.

    All runs share each pass over the graph.
    """
    runs = list(runs)
    while active := [
        i for i, run in enumerate(runs) if _should_continue(run, stop_after)
    ]:
        requests = [runs[run_index].next_evaluation() for run_index in active]
        if track_test_loss:
            requests += [
                build_test_evaluation(request.network, request.variant)
                for request in requests
            ]
        results = objective(requests)
        for result_index, run_index in enumerate(active):
            test_loss = (
                results[len(active) + result_index].loss if track_test_loss else None
            )
            runs[run_index] = runs[run_index].advance(results[result_index], test_loss)
            if on_step_end:
                on_step_end(runs[run_index])
    return runs


def _should_continue(run: TrainingRun, stop_after: int | None) -> bool:
    return not run.is_finished and (stop_after is None or run.step < stop_after)

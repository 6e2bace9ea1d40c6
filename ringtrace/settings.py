"""Job thresholds and hyperparameters, with presets for training and scoring."""

from __future__ import annotations

from dataclasses import dataclass

SEED = 42

# The ten per-account features, in model input order.
FEATURES = (
    "amt_mean",
    "amt_std",
    "trans_count",
    "state",
    "zip",
    "city_pop",
    "unix_time_mean",
    "time_span",
    "ip_trans_freq",
    "ip_address",
)

LINK_FAMILIES = ("ip", "zip", "burst")


@dataclass(frozen=True)
class LinkRules:
    """Thresholds for linking two accounts.

    An IP or zip link requires at least ``min_txns`` transactions per account on that key. A burst
    link requires consecutive transactions on the same IP less than ``max_gap_s`` seconds apart.
    """

    min_txns: int
    max_gap_s: int


TRAINING_LINKS = LinkRules(min_txns=1, max_gap_s=900)
SCORING_LINKS = LinkRules(min_txns=2, max_gap_s=300)


@dataclass(frozen=True)
class FeatureConfig:
    """The features to dictionary-encode and the features to standardize."""

    coded: tuple[str, ...]
    scaled: tuple[str, ...]


TRAINING_FEATURES = FeatureConfig(
    coded=("state", "ip_address"),
    scaled=(
        "amt_mean",
        "amt_std",
        "city_pop",
        "unix_time_mean",
        "time_span",
        "ip_trans_freq",
    ),
)
SCORING_FEATURES = FeatureConfig(coded=("state", "zip", "ip_address"), scaled=FEATURES)


@dataclass(frozen=True)
class ModelShape:
    """Dimensions of the two-layer network."""

    hidden_units: int
    classes: int
    features: int = len(FEATURES)

    @property
    def parameters(self) -> int:
        layer1_params = (2 * self.features + 1) * self.hidden_units
        return layer1_params + (2 * self.hidden_units + 1) * self.classes


SCORER_SHAPE = ModelShape(hidden_units=128, classes=216)

# Weights are sent to every task, so model size is capped (64 MB of doubles).
MAX_PARAMETERS = 8_000_000


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for a training run. Setting ``patience`` enables early stopping."""

    hidden_units: int = 128
    steps: int = 200
    learning_rate: float = 0.005
    weight_decay: float = 1e-4
    dropout: float = 0.3
    patience: int | None = None
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.hidden_units < 1 or self.steps < 1:
            raise ValueError("training needs at least one hidden unit and one step")
        if not 0 <= self.dropout < 1:
            raise ValueError("dropout must be at least 0 and below 1")
        if self.patience is not None and self.patience < 1:
            raise ValueError("patience must be at least 1")

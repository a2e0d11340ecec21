"""Model specifications: label, features and regularization strength."""

from collections.abc import Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class ModelSpec:
    """A model's label column, ordered feature columns and L2 penalty on standardized weights."""

    label: str
    features: Sequence[str]
    penalty: float = 0.01

    @property
    def columns(self) -> tuple[str, ...]:
        """The label column followed by the feature columns."""
        return (self.label, *self.features)


# Specs for the two default models. Weights are reported in the feature order given here.
REVENUE_SPEC = ModelSpec(
    label="daily_revenue",
    features=(
        "day_index",
        "lag_1",
        "lag_2",
        "lag_3",
        "lag_7",
        "rolling_avg_3",
        "rolling_avg_7",
        "month",
        "day_of_week",
    ),
)
GROWTH_SPEC = ModelSpec(
    label="growth",
    features=(
        "day_index",
        "prev_revenue",
        "lag_1",
        "lag_7",
        "rolling_avg_3",
        "month",
        "day_of_week",
    ),
)

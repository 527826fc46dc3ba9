"""Configuration options and business parameters for an analysis."""

from dataclasses import dataclass, field
from enum import Enum


class Rules(Enum):
    """The rule set that defines churn and customer value.

    ``ORIGINAL`` is the legacy method, kept so that old reports can be reconciled.
    ``CORRECTED`` removes its known biases. The README lists the differences.
    """

    ORIGINAL = "original"
    CORRECTED = "corrected"


class Grain(Enum):
    """The granularity of a purchase period. All of a customer's lines in a period count as one purchase."""

    MONTH = "month"
    MONTH_WEEK = "month_week"

    @property
    def columns(self) -> tuple[str, ...]:
        """The period key columns, in the order that sorts periods chronologically."""
        return ("ymo",) if self is Grain.MONTH else ("ymo", "week")


def define_setting(default: object, description: str):
    """Define a job settings field that is also exposed as a command-line option."""
    return field(default=default, metadata={"meaning": description})


@dataclass(frozen=True)
class Settings:
    """Business parameters, each also exposed as a command-line option."""

    seed: int = define_setting(42, "seed of every random draw")
    churn_after: int = define_setting(
        8, "idle months beyond which a customer has churned"
    )
    train_fraction: float = define_setting(
        0.7, "share of the rows that trains the churn model"
    )
    holdout_threshold: float = define_setting(
        0.02, "churn probability above which a held-out row is flagged"
    )
    score_threshold: float = define_setting(
        0.023, "churn probability above which a scored period is flagged"
    )
    discount_rate: float = define_setting(0.05, "discount rate per period")
    life_extension: int = define_setting(
        12, "periods added for customers who have outlived the mean lifetime"
    )
    purchases_per_period: int = define_setting(
        1, "purchases per period in the baseline value"
    )
    default_gap_sd: float = define_setting(
        116.0, "gap deviation of customers with fewer than two gaps"
    )
    band_z: float = define_setting(
        1.96, "half-width of a gap band, in standard deviations"
    )

    def __post_init__(self) -> None:
        for name in (
            "train_fraction",
            "holdout_threshold",
            "score_threshold",
            "discount_rate",
        ):
            if not 0 <= getattr(self, name) <= 1:
                raise ValueError(
                    f"{name} must lie between 0 and 1, not {getattr(self, name)}"
                )
        for name in (
            "churn_after",
            "life_extension",
            "purchases_per_period",
            "default_gap_sd",
            "band_z",
        ):
            if not getattr(self, name) >= 0:
                raise ValueError(f"{name} must be 0 or more, not {getattr(self, name)}")


DEFAULTS = Settings()

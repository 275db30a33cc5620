"""User-facing study configuration: screening thresholds and sampler settings."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field


@dataclass(frozen=True)
class ScreeningConfig:
    """Filters that select the observations, products and brands to model.

    All minimums are exclusive, except ``min_periods``, which is inclusive. Categories and
    brand names match exactly. An evaluation window bound of ``None`` leaves that side unbounded.
    """

    categories: Sequence[str]
    min_obs_dollars: float = 0
    min_obs_units: float = 0
    min_acv: float = 0
    min_upc_dollars: float = 0
    min_upc_units: float = 0
    min_periods: int = 0
    eval_period_start: int | None = None
    eval_period_end: int | None = None
    min_brand_dollars_in_period: float = 0
    excluded_brands: Sequence[str] = ()

    def __post_init__(self) -> None:
        for name in ("categories", "excluded_brands"):
            object.__setattr__(
                self, name, validate_name_list(getattr(self, name), name)
            )
        if not self.categories:
            raise ValueError("categories is empty: name at least one category")
        for name, value in vars(self).items():
            if name.startswith("min_") and not math.isfinite(value):
                raise ValueError(f"{name} must be a finite number, not {value}")
        start = self.eval_period_start
        end = self.eval_period_end
        if start is not None and end is not None and start > end:
            raise ValueError(f"the evaluation window {start}..{end} is empty")


@dataclass(frozen=True)
class SamplingConfig:
    """Sampler settings for each group. ``options`` are passed through to the model unchanged.

    A group with any failed chain is retried with a new seed, up to ``max_attempts`` attempts in total.
    Results are saved about every ``groups_per_wave`` groups, which limits the work lost to an interruption
    and does not affect the draws.
    """

    chains: int = 8
    num_warmup: int = 500
    num_samples: int = 500
    seed: int = 561
    max_attempts: int = 3
    options: Mapping[str, object] = field(default_factory=lambda: {"max_depth": 13})
    groups_per_wave: int = field(default=100_000, repr=False, compare=False)

    def __post_init__(self) -> None:
        minimums = {
            "chains": 1,
            "num_warmup": 0,
            "num_samples": 1,
            "seed": 0,
            "max_attempts": 1,
            "groups_per_wave": 1,
        }
        for name, minimum in minimums.items():
            if getattr(self, name) < minimum:
                raise ValueError(
                    f"{name} must be at least {minimum}, not {getattr(self, name)}"
                )


def validate_name_list(names: Sequence[str], setting: str) -> tuple[str, ...]:
    """Validate that a setting is a list of names; a bare string would be iterated character by character."""
    if isinstance(names, str) or not all(isinstance(name, str) for name in names):
        raise ValueError(f"{setting} must be a list of names")
    return tuple(names)

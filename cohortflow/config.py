"""Study settings.

The defaults are the constants of the acute-kidney-injury study: adults aged
18 to under 90, an ICU stay of at least 4 clock hours, urine charted in at least
2 distinct hours after 24 hours before admission, creatinine valid in
(0.01, 20) mg/dL, weights valid in [20, 310] kg with 79 kg imputed otherwise,
horizons of 2 and 7 ICU days, and the fixed denominator 3544 of the stage
histogram.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class StudyConfig:
    age_min: float = 18.0
    age_max: float = 90.0  # exclusive
    min_icu_hours: int = 4
    urine_after_hour: int = -24  # strict lower bound on urine hours
    min_hours: int = 2  # distinct charted hours, urine and creatinine
    creatinine_low: float = 0.01  # exclusive
    creatinine_high: float = 20.0  # exclusive
    weight_low: float = 20.0  # inclusive
    weight_high: float = 310.0  # inclusive
    default_weight: float = 79.0
    prior_dialysis_cutoff: int = 0  # first dialysis hour <= cutoff excludes the stay
    short_horizon_days: int = 2
    long_horizon_days: int = 7
    histogram_denominator: int = 3544
    stages: tuple[int, ...] = (0, 1, 2, 3)

    def __post_init__(self) -> None:
        if not self.age_min < self.age_max:
            raise ValueError(f"age_min ({self.age_min}) must be below age_max ({self.age_max})")
        if self.min_hours < 1:
            raise ValueError("min_hours must be at least 1")
        if not self.creatinine_low < self.creatinine_high:
            raise ValueError("creatinine_low must be below creatinine_high")
        if not self.weight_low <= self.weight_high:
            raise ValueError("weight_low must not exceed weight_high")
        if self.short_horizon_days > self.long_horizon_days:
            raise ValueError("short horizon must not exceed the long horizon")

    def with_(self, **changes) -> "StudyConfig":
        return replace(self, **changes)

    @property
    def short_horizon_hours(self) -> int:
        return 24 * self.short_horizon_days

    @property
    def long_horizon_hours(self) -> int:
        return 24 * self.long_horizon_days


DEFAULT = StudyConfig()

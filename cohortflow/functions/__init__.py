"""Column expressions used by the operators."""

from cohortflow.functions.numeric import (
    positive,
    rounded_ratio,
    to_micros,
    from_micros,
)
from cohortflow.functions.time import clock_hour, hour_offset, elapsed_hour_offset
from cohortflow.functions.clinical import body_mass_index, impute_weight, composite_outcome

__all__ = [
    "positive",
    "rounded_ratio",
    "to_micros",
    "from_micros",
    "clock_hour",
    "hour_offset",
    "elapsed_hour_offset",
    "body_mass_index",
    "impute_weight",
    "composite_outcome",
]

"""Clinical derived values: body mass index, imputed weight, composite outcome."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights and heights as decimal(16, 6) keep 10 decimals in the BMI quotient.
_BODY = "decimal(16,6)"


def body_mass_index(weight: Column, height: Column, places: int = 2) -> Column:
    """``10000 * weight / height**2`` (kg, cm) rounded half away from zero; NULL unless both are > 0.

    Values are not corrected for inches or pounds.
    """
    ok = (weight > 0) & (height > 0) & ~F.isnan(weight) & ~F.isnan(height)
    w = weight.cast(_BODY)
    h = height.cast(_BODY)
    value = F.round(w * F.lit(10000) / (h * h), places)
    return F.when(ok, value).cast("double")


def impute_weight(
    weight: Column, low: float = 20.0, high: float = 310.0, default: float = 79.0
) -> Column:
    """The weight when ``low <= weight <= high`` (both ends valid), otherwise ``default``.

    NULL and out-of-range weights are replaced, not clamped.
    """
    return F.when((weight >= low) & (weight <= high), weight.cast("double")).otherwise(
        F.lit(float(default))
    )


def composite_outcome(dialysis_flag: Column, death_hosp: Column) -> Column:
    """0 only when both flags are 0; 1 otherwise, including an unknown death flag."""
    return (
        F.when((dialysis_flag == 0) & (death_hosp == 0), F.lit(0)).otherwise(F.lit(1)).cast("long")
    )

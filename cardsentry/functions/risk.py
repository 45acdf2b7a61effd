"""Per-payment risk flags, built from the row's own columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_new_account(age_days: Column, new_account_days: int = 30) -> Column:
    """1 when the account is strictly younger than ``new_account_days``; NULL age gives 0."""
    return F.when(age_days < F.lit(new_account_days), 1).otherwise(0)


def security_mismatch_score(avs: Column, cvv: Column) -> Column:
    """Failed address and CVV checks, 0 to 2. A missing check is not a failure."""
    return F.when(avs == 0, 1).otherwise(0) + F.when(cvv == 0, 1).otherwise(0)


def country_bin_mismatch(country: Column, bin_country: Column) -> Column:
    """0 only when both codes are present and exactly equal, else 1."""
    return F.when(country == bin_country, 0).otherwise(1)


def distance_amount_ratio(distance: Column, amount: Column) -> Column:
    """Shipping distance per unit spent; NULL for missing inputs or amount = -1."""
    return F.try_divide(distance, amount + F.lit(1.0))


def finite_or_zero(c: Column) -> Column:
    """NULL, NaN and infinite values become 0 (the model input cleaning)."""
    return F.when(
        c.isNull() | F.isnan(c) | (c == F.lit(float("inf"))) | (c == F.lit(float("-inf"))), F.lit(0)
    ).otherwise(c)


def finite_or_null(c: Column) -> Column:
    """NaN and infinite values become NULL."""
    return F.when(~(F.isnan(c) | (c == F.lit(float("inf"))) | (c == F.lit(float("-inf")))), c)

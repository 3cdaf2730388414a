"""Row-level business rules: hour bands, risk score and label, alert and tier rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.config import RiskRules, TierRules

# Hour-of-day bands: first hour, last hour, label. Any other hour (NULL,
# negative, 24 and above) is EVENING.
HOUR_BANDS: tuple[tuple[int, int, str], ...] = (
    (0, 5, "NIGHT"),
    (6, 11, "MORNING"),
    (12, 17, "AFTERNOON"),
)
OTHER_HOUR_BAND = "EVENING"

# Categorical columns that the enrichment upper-cases (no trimming).
UPPERCASED_COLUMNS: tuple[str, ...] = (
    "transaction_direction",
    "transaction_status",
    "account_type",
    "kyc_status",
)


def hour_band(hour: Column) -> Column:
    expr = None
    for lo, hi, label in HOUR_BANDS:
        cond = hour.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(OTHER_HOUR_BAND)


def _points(cond: Column, points: int) -> Column:
    return F.when(cond, F.lit(points)).otherwise(F.lit(0))


def risk_score(
    is_fraud: Column,
    credit_score: Column,
    balance: Column,
    kyc_status: Column,
    amount: Column,
    rules: RiskRules = RiskRules(),
) -> Column:
    """Additive rule score. A NULL fraud flag gives NULL; other NULLs add 0."""
    return (
        is_fraud * F.lit(rules.fraud_weight)
        + _points(credit_score < rules.low_credit_below, rules.low_credit_points)
        + _points(balance < rules.low_balance_below, rules.low_balance_points)
        + _points(kyc_status != rules.verified_status, rules.unverified_points)
        + _points(amount > rules.large_amount_above, rules.large_amount_points)
    ).cast("int")


def risk_label(score: Column, rules: RiskRules = RiskRules()) -> Column:
    return (
        F.when(score >= rules.high_from, "HIGH").when(score >= rules.medium_from, "MEDIUM").otherwise("LOW")
    )


def true_only(cond: Column) -> Column:
    """A predicate with NULL read as false."""
    return F.coalesce(cond, F.lit(False))


def alert_reasons(
    is_fraud: Column,
    spike: Column,
    label: Column,
    kyc_status: Column,
    amount: Column,
    rules: RiskRules = RiskRules(),
) -> dict[str, Column]:
    """The four alert rules, each non-NULL; kyc_status is already upper-cased."""
    return {
        "by_fraud_flag": true_only(is_fraud == 1),
        "by_spike": true_only(spike),
        "by_high_label": true_only(label == "HIGH"),
        "by_kyc_amount": true_only((kyc_status != rules.verified_status) & (amount > rules.large_amount_above)),
    }


def is_alert(
    is_fraud: Column,
    spike: Column,
    label: Column,
    kyc_status: Column,
    amount: Column,
    rules: RiskRules = RiskRules(),
) -> Column:
    reasons = list(alert_reasons(is_fraud, spike, label, kyc_status, amount, rules).values())
    out = reasons[0]
    for r in reasons[1:]:
        out = out | r
    return out


def spike_flag(amount: Column, previous: Column, multiplier: float) -> Column:
    """Amount strictly above ``multiplier`` times the previous; false if either is NULL."""
    return true_only(amount > previous * F.lit(multiplier))


def customer_tier(
    fraud_incidents: Column,
    max_risk_score: Column,
    spike_count: Column,
    avg_credit_score: Column,
    rules: TierRules = TierRules(),
) -> Column:
    return (
        F.when((fraud_incidents > 0) | (max_risk_score >= rules.high_max_score_from), "HIGH")
        .when((spike_count > rules.medium_spikes_above) | (avg_credit_score < rules.medium_credit_below), "MEDIUM")
        .otherwise("LOW")
    )

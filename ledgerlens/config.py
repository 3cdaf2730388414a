"""Parameters of the transaction pipeline.

Every threshold the jobs use lives here with its default, so a caller can
change a rule without touching the operators.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class RiskRules:
    """Additive rule score of one transaction and its label bands."""

    fraud_weight: int = 40
    low_credit_below: int = 580
    low_credit_points: int = 20
    low_balance_below: float = 500.0
    low_balance_points: int = 20
    verified_status: str = "VERIFIED"
    unverified_points: int = 10
    large_amount_above: float = 50000.0
    large_amount_points: int = 10
    high_from: int = 60
    medium_from: int = 30


@dataclass(frozen=True)
class TierRules:
    """Customer tier from the per-customer profile measures."""

    high_max_score_from: int = 60
    medium_spikes_above: int = 2
    medium_credit_below: int = 580


@dataclass(frozen=True)
class PipelineConfig:
    """Settings of the batch job and the operators it chains."""

    as_of: dt.date = dt.date(2025, 1, 1)
    usd_rate: float = 0.27
    success_status: str = "SUCCESS"
    valid_directions: tuple[str, ...] = ("Debit", "Credit")
    valid_fraud_flags: tuple[int, ...] = (0, 1)
    credit_min: int = 300
    credit_max: int = 850
    large_quantile: float = 0.95
    # percentile_approx accuracy; the rank error is 1/accuracy of the rows.
    quantile_accuracy: int = 1000
    # Exact discrete percentile instead of the sketch (several passes over the
    # amounts; meant for checking the sketch).
    exact_quantile: bool = False
    spike_multiplier: float = 3.0
    risk: RiskRules = field(default_factory=RiskRules)
    tiers: TierRules = field(default_factory=TierRules)


DEFAULT_CONFIG = PipelineConfig()

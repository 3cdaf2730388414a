"""ledgerlens: Spark jobs for retail-banking transaction analytics.

Reads the raw transaction export, profiles its quality, enriches every row
with calendar, currency, risk and spike features, and derives the clean
table, fraud alerts, monthly summary and customer risk profiles, plus
customer-master maintenance and live-feed jobs on Structured Streaming.
"""

from ledgerlens.config import DEFAULT_CONFIG, PipelineConfig, RiskRules, TierRules

__all__ = ["DEFAULT_CONFIG", "PipelineConfig", "RiskRules", "TierRules"]

"""Alert views against counts taken from the written-out jobs they summarise."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import analytics, core
from tests.conftest import data_dir


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_zone_totals_and_rule_precision(spark, name):
    folder = data_dir(name)
    zones = analytics.branch_zone_monthly_totals(spark, folder).cache()
    assert zones.agg(F.sum("txn_rows")).first()[0] == core.clean_transactions(spark, folder).count()
    per_zone = {r[0]: r[1] for r in zones.groupBy("zone").agg(F.sum("alerts")).collect() if r[1]}
    by_label = analytics.alerts_by_zone(spark, folder).groupBy("zone").agg(F.sum("alerts")).collect()
    assert per_zone == {r[0]: r[1] for r in by_label}

    alerts = core.fraud_alerts(spark, folder)
    rules = {r["rule"]: r for r in analytics.alert_precision_by_rule(spark, folder).collect()}
    assert len(rules) == 4
    for rule, fired in (("by_fraud_flag", "is_fraud = 1"), ("by_spike", "spike_flag"), ("by_high_label", "risk_label = 'HIGH'")):
        some = alerts.filter(fired)
        n, fraud = some.count(), some.filter("is_fraud = 1").count()
        assert (rules[rule]["alerts"], rules[rule]["confirmed_fraud"]) == (n, fraud)
        assert rules[rule]["precision"] == (fraud / n if n else None)

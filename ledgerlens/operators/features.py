"""Row-level enrichment of the raw transactions.

Adds, in order: upper-cased categoricals, calendar parts, weekend flag, hour
band, converted amount, risk score and label, large-amount flag, days since
the transaction, and the customer's previous amount with its delta and spike
flag. Every row is kept, whatever its status.
"""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, PipelineConfig
from ledgerlens.functions import rules
from ledgerlens.operators.sequence import day_hour_segments, lag_over_segments
from ledgerlens.sources.schema import ENRICHED_EXTRA_COLUMNS

# Order of a customer's rows for the previous-amount feature.
CUSTOMER_ORDER: tuple[str, ...] = ("transaction_date", "transaction_time", "transaction_id", "posted_at")


def normalize_case(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.upper(F.col(c)) for c in rules.UPPERCASED_COLUMNS})


def calendar_parts(df: DataFrame, date_col: str = "transaction_date") -> DataFrame:
    d = F.col(date_col)
    return df.withColumns(
        {
            "txn_year": F.year(d),
            "txn_month": F.month(d),
            "txn_quarter": F.quarter(d),
            "txn_day_of_week": F.dayofweek(d),
        }
    ).withColumn("is_weekend", F.col("txn_day_of_week").isin(1, 7))


def add_hour_band(df: DataFrame) -> DataFrame:
    return df.withColumn("hour_band", rules.hour_band(F.col("transaction_hour")))


def convert_currency(df: DataFrame, rate: float) -> DataFrame:
    return df.withColumn("amount_usd", F.round(F.col("transaction_amount") * F.lit(rate), 2))


def add_risk(df: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    score = rules.risk_score(
        F.col("is_fraud"),
        F.col("credit_score"),
        F.col("account_balance"),
        F.col("kyc_status"),
        F.col("transaction_amount"),
        cfg.risk,
    )
    return df.withColumn("risk_score", score).withColumn("risk_label", rules.risk_label(F.col("risk_score"), cfg.risk))


def amount_threshold(df: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG, amount: str = "transaction_amount") -> DataFrame:
    """One-row table: the large-amount threshold and the number of amounts.

    NULL and NaN amounts are ignored. The default is a mergeable sketch
    (``percentile_approx``); exact mode selects the discrete percentile by rank.
    """
    a = F.col(amount)
    finite = F.when(~F.isnan(a), a)
    if cfg.exact_quantile:
        value, n = exact_quantile(df.select(finite.alias("value")), cfg.large_quantile)
        row = "threshold double, values_counted bigint"
        return df.sparkSession.createDataFrame([(value, n)], row)
    q = F.percentile_approx(finite, cfg.large_quantile, cfg.quantile_accuracy)
    return df.agg(q.cast("double").alias("threshold"), F.count(finite).alias("values_counted"))


def exact_quantile(values: DataFrame, q: float, sort_at_most: int = 1_000_000) -> tuple[float | None, int]:
    """The smallest value that at least a share ``q`` of the non-NULL values does not exceed, and their number.

    Each pass brackets the wanted rank between two quantiles of a mergeable
    sketch and counts the rows below and inside the bracket. Once at most
    ``sort_at_most`` rows are inside, or all of them are equal, the value is
    read off their counts, so no task holds all distinct values.
    """
    v = F.col("value")
    n, low, high = values.agg(F.count(v), F.min(v), F.max(v)).first()
    if not n:
        return None, 0
    # The rank among all values, and how many lie below the bracket.
    rank, below, inside = ceil(Fraction(str(q)) * n), 0, n
    margin = 0.001
    while inside > sort_at_most and low < high:
        bracket = values.filter(v.between(low, high))
        at = (rank - below) / inside
        ends = [max(at - margin, 0.0), min(at + margin, 1.0)]
        new_low, new_high = bracket.agg(F.percentile_approx(v, ends, 10_000)).first()[0]
        less, within = bracket.agg(F.count_if(v < new_low), F.count_if(v.between(new_low, new_high))).first()
        if below + less < rank <= below + less + within and within < inside:
            low, high, below, inside = new_low, new_high, below + less, within
        elif margin < 1:
            margin *= 4
        else:
            break
    counts = values.filter(v.between(low, high)).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    running = counts.select(v, F.sum("n").over(Window.orderBy("value")).alias("upto"))
    return running.filter(F.col("upto") >= rank - below).agg(F.min("value")).first()[0], n


def flag_large(df: DataFrame, threshold: DataFrame) -> DataFrame:
    """``amount >= threshold``; ``threshold`` is a one-row table, so broadcasting it is safe."""
    t = F.broadcast(threshold.select(F.col("threshold").alias("__threshold")))
    return (
        df.crossJoin(t)
        .withColumn("is_large_transaction", F.col("transaction_amount") >= F.col("__threshold"))
        .drop("__threshold")
    )


def days_since(df: DataFrame, as_of) -> DataFrame:
    return df.withColumn(
        "days_since_txn", F.date_diff(F.lit(as_of).cast("date"), F.col("transaction_date")).cast("int")
    )


def previous_amount(df: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Customer's preceding amount, its delta and the spike flag, over all statuses.

    Rows tied in the customer's order follow each other by amount.
    """
    out = lag_over_segments(
        df,
        value="transaction_amount",
        partition_by=["customer_id"],
        order_by=[*CUSTOMER_ORDER, "transaction_amount"],
        segments=day_hour_segments("transaction_date", "transaction_time"),
        output="previous_amount",
    )
    return compare_with_previous(out, cfg)


def compare_with_previous(df: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """The change since ``previous_amount`` and whether it is a spike."""
    amt, prev = F.col("transaction_amount"), F.col("previous_amount")
    return df.withColumns(
        {
            "amount_delta": amt - prev,
            "spike_flag": rules.spike_flag(amt, prev, cfg.spike_multiplier),
        }
    )


def spike_counts(
    raw: DataFrame, histories: Mapping[str, Column], cfg: PipelineConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Successful spikes per customer, in one pass for several histories.

    ``histories`` names a count and tells which rows belong to its history; a
    row's previous amount comes from the same history, in the order of
    :func:`previous_amount`. Each month of a customer is counted by itself and
    passes on its first and last amount only, so no row needs its previous
    amount stored, and a customer with very many rows is spread over tasks.
    """
    amount, number = F.col("transaction_amount"), F.col("__number")
    names = dict(enumerate(histories))
    rows = raw.select(
        "customer_id",
        *CUSTOMER_ORDER,
        amount,
        F.trunc("transaction_date", "month").alias("__month"),
        (F.upper("transaction_status") == cfg.success_status).alias("__ok"),
        *[histories[name].alias(f"__in{i}") for i, name in names.items()],
    )
    order = [F.col(c).asc_nulls_first() for c in (*CUSTOMER_ORDER, "transaction_amount")]
    month = Window.partitionBy("customer_id", "__month").orderBy(*order)
    earlier = (Window.unboundedPreceding, -1)

    def previous(value: Column, window) -> Column:
        return F.last(value, ignorenulls=True).over(window.rowsBetween(*earlier))["value"]

    def is_spike(ok: str, value: str, before: str) -> Column:
        return F.col(ok) & rules.spike_flag(F.col(value), F.col(before), cfg.spike_multiplier)

    rows = rows.withColumns(
        {"__number": F.row_number().over(month)}
        | {f"__before{i}": previous(F.when(F.col(f"__in{i}"), F.struct(amount.alias("value"))), month) for i in names}
    )
    parts = []
    for i in names:
        place = F.when(F.col(f"__in{i}"), number)
        parts += [
            F.count_if(F.col(f"__in{i}") & is_spike("__ok", "transaction_amount", f"__before{i}")).alias(f"__spikes{i}"),
            F.count(place).alias(f"__rows{i}"),
            F.min_by(amount, place).alias(f"__first{i}"),
            F.min_by("__ok", place).alias(f"__first_ok{i}"),
            F.max_by(amount, place).alias(f"__last{i}"),
        ]
    months = rows.groupBy("customer_id", "__month").agg(*parts)
    across = Window.partitionBy("customer_id").orderBy(F.col("__month").asc_nulls_first())
    months = months.withColumns(
        {
            f"__before{i}": previous(F.when(F.col(f"__rows{i}") > 0, F.struct(F.col(f"__last{i}").alias("value"))), across)
            for i in names
        }
    )
    return months.groupBy("customer_id").agg(
        *[
            (F.sum(f"__spikes{i}") + F.count_if(is_spike(f"__first_ok{i}", f"__first{i}", f"__before{i}"))).alias(name)
            for i, name in names.items()
        ]
    )


def row_features(raw: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """The features that need nothing but the row itself."""
    df = calendar_parts(normalize_case(raw))
    df = convert_currency(add_hour_band(df), cfg.usd_rate)
    return days_since(add_risk(df, cfg), cfg.as_of)


def enrich(
    raw: DataFrame,
    cfg: PipelineConfig = DEFAULT_CONFIG,
    threshold: DataFrame | None = None,
    large_flag: bool = True,
) -> DataFrame:
    """All 14 features on every raw row; input columns keep their order.

    ``threshold`` may hold a precomputed one-row large-amount threshold (for
    example over a wider input than ``raw``). Without ``large_flag`` that
    feature is left out, and with it the extra pass over the amounts.
    """
    features = [c for c in ENRICHED_EXTRA_COLUMNS if large_flag or c != "is_large_transaction"]
    df = row_features(raw, cfg)
    # The lag runs before the threshold join, so the per-segment table is
    # built straight from the scan.
    df = previous_amount(df, cfg)
    if large_flag:
        df = flag_large(df, amount_threshold(raw, cfg) if threshold is None else threshold)
    return df.select(*raw.columns, *features)


def alert_flag(df: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> Column:
    """The fraud-alert rule over enriched columns."""
    return rules.is_alert(
        F.col("is_fraud"),
        F.col("spike_flag"),
        F.col("risk_label"),
        F.col("kyc_status"),
        F.col("transaction_amount"),
        cfg.risk,
    )

"""Model-based risk operators on Spark ML.

* Risk-factor weights: the four rule indicators take 16 combinations, so
  the rows are first reduced to one weighted row per (combination, label);
  the unregularised logistic regression then fits on at most 32 rows with
  the same maximum-likelihood optimum as on all rows.
* Customer segments: k-means on standardised profile measures, started by
  Spark ML's k-means|| and then iterated (Lloyd steps, k centres on the
  driver) until no centre moves, so the result is a fixed point.
* Fraud classifier: a lightly regularised logistic regression on row
  features available both in the batch export and in the live feed
  (amount, balance, credit, hour, spike, the rule indicators and one-hot
  categories), compared with the rule score on a held-out quarter.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, PipelineConfig

FACTOR_TERMS: tuple[str, ...] = ("low_credit", "low_balance", "unverified_kyc", "large_amount")


def risk_indicators(df: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """The four rule indicators as 0/1, a NULL operand giving 0 (kyc already upper-cased)."""
    r = cfg.risk

    def flag(c: Column) -> Column:
        return F.coalesce(c, F.lit(False)).cast("double")

    return {
        "low_credit": flag(F.col("credit_score") < r.low_credit_below),
        "low_balance": flag(F.col("account_balance") < r.low_balance_below),
        "unverified_kyc": flag(F.col("kyc_status") != r.verified_status),
        "large_amount": flag(F.col("transaction_amount") > r.large_amount_above),
    }


def factor_weights(enriched: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    labelled = enriched.filter(F.col("is_fraud").isin(0, 1)).withColumns(risk_indicators(enriched, cfg))
    cells = labelled.groupBy(*FACTOR_TERMS, F.col("is_fraud").cast("double").alias("label")).agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )
    assembled = VectorAssembler(inputCols=list(FACTOR_TERMS), outputCol="features").transform(cells)
    lr = LogisticRegression(weightCol="weight", regParam=0.0, standardization=False, maxIter=1000, tol=1e-12)
    model = lr.fit(assembled)
    spark = enriched.sparkSession
    coefs = [float(x) for x in model.coefficients]
    rows = [("intercept", float(model.intercept))] + list(zip(FACTOR_TERMS, coefs))
    weights = spark.createDataFrame(rows, "term string, weight double")
    used = labelled.agg(F.count(F.lit(1)).alias("rows_used"))
    return weights.crossJoin(used)


SEGMENT_FEATURES: tuple[str, ...] = (
    "total_transactions",
    "avg_amount",
    "fraud_incidents",
    "avg_credit_score",
    "avg_balance",
    "spike_count",
)


def standardized(profile: DataFrame, features: Sequence[str] = SEGMENT_FEATURES) -> DataFrame:
    """Customers with every feature present, each feature as a z-score (population deviation)."""
    ok = F.col("customer_id").isNotNull()
    for f in features:
        ok = ok & F.col(f).isNotNull() & ~F.isnan(F.col(f).cast("double"))
    rows = profile.filter(ok).select("customer_id", *[F.col(f).cast("double").alias(f) for f in features])
    stats = rows.agg(
        *[F.avg(f).alias(f"__m_{f}") for f in features], *[F.stddev_pop(f).alias(f"__s_{f}") for f in features]
    )
    z = {
        f: F.when(F.col(f"__s_{f}") > 0, (F.col(f) - F.col(f"__m_{f}")) / F.col(f"__s_{f}")).otherwise(F.lit(0.0))
        for f in features
    }
    return rows.crossJoin(F.broadcast(stats)).select("customer_id", *[z[f].alias(f) for f in features])


def _assign(points: DataFrame, centres: list[list[float]], features: Sequence[str]) -> DataFrame:
    dist = [
        F.sqrt(sum((F.col(f) - F.lit(c[j])) ** 2 for j, f in enumerate(features))) for c in centres
    ]
    best_d = F.least(*dist) if len(dist) > 1 else dist[0]
    seg = None
    for i, d in enumerate(dist):
        seg = F.when(d == best_d, F.lit(i)) if seg is None else seg.when(d == best_d, F.lit(i))
    return points.withColumn("distance", best_d).withColumn("segment", seg.cast("int"))


def kmeans_segments(profile: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    feats = list(SEGMENT_FEATURES)
    points = standardized(profile, feats).persist()
    try:
        vec = VectorAssembler(inputCols=feats, outputCol="features").transform(points)
        init = KMeans(k=k, seed=seed, maxIter=50, initMode="k-means||").fit(vec)
        centres = [list(map(float, c)) for c in init.clusterCenters()]
        while True:
            assigned = _assign(points, centres, feats)
            stats = assigned.groupBy("segment").agg(F.count(F.lit(1)).alias("n"), *[F.avg(f).alias(f) for f in feats])
            got = {r["segment"]: [r[f] for f in feats] for r in stats.collect()}
            new = [got.get(i) for i in range(len(centres))]
            for i, c in enumerate(new):
                if c is None:
                    # Reseed an empty segment with the point farthest from its centre.
                    far = assigned.orderBy(F.col("distance").desc(), "customer_id").select(*feats).first()
                    new[i] = [float(far[f]) for f in feats] if far is not None else centres[i]
            if all(math.isclose(a, b, rel_tol=0, abs_tol=1e-12) for c0, c1 in zip(centres, new) for a, b in zip(c0, c1)):
                break
            centres = new
        return _assign(points, centres, feats).select("customer_id", "segment", "distance").checkpoint()
    finally:
        points.unpersist()


# Feature columns shared by the batch export and the live feed.
MODEL_NUMERIC: tuple[str, ...] = (
    "log_amount",
    "credit_score_f",
    "credit_missing",
    "balance_f",
    "balance_missing",
    "hour_f",
    "spike",
    "amount_ratio",
    "low_credit",
    "low_balance",
    "unverified_kyc",
    "large_amount",
)
MODEL_CATEGORICAL: tuple[str, ...] = ("direction_c", "channel_c", "merchant_c")


def model_frame(
    df: DataFrame,
    *,
    amount: str,
    direction: str,
    channel: str,
    merchant: str,
    hour: Column,
    credit: str,
    balance: str,
    kyc: str,
    spike: str,
    previous: str,
    cfg: PipelineConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Model features with NULLs imputed, so every row gets a score."""
    a = F.col(amount)
    finite = F.when(F.isnan(a), None).otherwise(a)
    prev = F.when(F.isnan(F.col(previous)), None).otherwise(F.col(previous))
    bal = F.col(balance).cast("double")
    bal = F.when(F.isnan(bal), None).otherwise(bal)
    r = cfg.risk
    kyc_u = F.upper(F.col(kyc))
    return df.withColumns(
        {
            "log_amount": F.coalesce(F.log1p(F.greatest(finite, F.lit(0.0))), F.lit(0.0)),
            "credit_score_f": F.coalesce(F.col(credit).cast("double"), F.lit(0.0)),
            "credit_missing": F.col(credit).isNull().cast("double"),
            "balance_f": F.coalesce(bal, F.lit(0.0)),
            "balance_missing": F.col(balance).isNull().cast("double"),
            "hour_f": F.coalesce(hour.cast("double"), F.lit(-1.0)),
            "spike": F.coalesce(F.col(spike).cast("double"), F.lit(0.0)),
            "amount_ratio": F.coalesce(
                F.log1p(F.greatest(finite, F.lit(0.0))) - F.log1p(F.greatest(prev, F.lit(0.0))), F.lit(0.0)
            ),
            "low_credit": F.coalesce(F.col(credit) < r.low_credit_below, F.lit(False)).cast("double"),
            "low_balance": F.coalesce(F.col(balance) < r.low_balance_below, F.lit(False)).cast("double"),
            "unverified_kyc": F.coalesce(kyc_u != r.verified_status, F.lit(False)).cast("double"),
            "large_amount": F.coalesce(a > r.large_amount_above, F.lit(False)).cast("double"),
            "direction_c": F.coalesce(F.upper(F.trim(F.col(direction))), F.lit("?")),
            "channel_c": F.coalesce(F.upper(F.trim(F.col(channel))), F.lit("?")),
            "merchant_c": F.coalesce(F.upper(F.trim(F.col(merchant))), F.lit("?")),
        }
    )


def fraud_pipeline() -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in MODEL_CATEGORICAL]
    ohe = OneHotEncoder(
        inputCols=[f"{c}_i" for c in MODEL_CATEGORICAL],
        outputCols=[f"{c}_v" for c in MODEL_CATEGORICAL],
        handleInvalid="keep",
    )
    vec = VectorAssembler(
        inputCols=[*MODEL_NUMERIC, *[f"{c}_v" for c in MODEL_CATEGORICAL]], outputCol="features", handleInvalid="keep"
    )
    lr = LogisticRegression(labelCol="label", featuresCol="features", regParam=0.01, maxIter=200)
    return Pipeline(stages=[*idx, ohe, vec, lr])


def fraud_probability(model: PipelineModel, frame: DataFrame) -> DataFrame:
    scored = model.transform(frame)
    return scored.withColumn("fraud_probability", vector_to_array(F.col("probability"))[1])


def auc(df: DataFrame, score: str, label: str) -> float:
    """Area under the ROC curve, equal scores counting one half (no binning)."""
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(df.select(F.col(score).cast("double").alias(score), F.col(label).cast("double").alias(label))))

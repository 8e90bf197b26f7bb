"""The additive logistic baseline: smooth terms as spline bases, fitted with MLlib.

Each smooth is a cubic truncated-power basis on quantile knots of the standardised predictor;
the joint smooth of position and time of day is the tensor product of small bases in longitude
and latitude with a two-harmonic daily cycle. A ridge (L2) penalty on the standardised basis
stands in for smoothness selection. Predictors missing in a row take their mean (0 after
standardisation); rows without cloud get base and top heights of 0 and the cloud flag.

This approximates a penalised-regression-spline model; it is not an exact re-fit of one.
"""

from __future__ import annotations

import json
import math

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SMOOTHS = ["topography", "dayofyear", "cape", "cp", "cswc2040", "cth", "ishf", "mcc", "t2m", "tcslw", "wvc1020"]
KNOTS = 3


def with_cloud_flag(df: DataFrame) -> DataFrame:
    cloud = F.col("cbh").isNotNull()
    return df.withColumns(
        {
            "cloud_flag": cloud.cast("double"),
            "cbh": F.when(cloud, F.col("cbh")).otherwise(F.lit(0.0)),
            "cth": F.when(cloud, F.col("cth")).otherwise(F.lit(0.0)),
        }
    )


def basis_params(df: DataFrame) -> dict:
    """Means, deviations and quantile knots of each predictor, from the fitted rows."""
    cols = SMOOTHS + ["longitude", "latitude"]
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
                 *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols]).collect()[0]
    probs = [(i + 1) / (KNOTS + 1) for i in range(KNOTS)]
    params = {}
    for c in cols:
        s = row[f"s_{c}"] or 1.0
        params[c] = {"mean": row[f"m_{c}"] or 0.0, "std": s if s > 0 else 1.0, "knots": []}
    standardised = df.select([((F.col(c).cast("double") - params[c]["mean"]) / params[c]["std"]).alias(c) for c in SMOOTHS])
    for c, q in zip(SMOOTHS, standardised.approxQuantile(SMOOTHS, probs, 1e-3)):
        params[c]["knots"] = sorted(set(q))
    return params


def _z(c: str, p: dict) -> Column:
    return F.coalesce((F.col(c).cast("double") - p["mean"]) / p["std"], F.lit(0.0))


def basis(params: dict) -> Column:
    """All basis columns as one array, in a fixed order."""
    cols: list[Column] = [F.col("cloud_flag")]
    for c in SMOOTHS:
        z = _z(c, params[c])
        cols += [z, z * z, z * z * z]
        cols += [F.pow(F.greatest(z - k, F.lit(0.0)), 3) for k in params[c]["knots"]]
    lon, lat = _z("longitude", params["longitude"]), _z("latitude", params["latitude"])
    angle = F.col("hour").cast("double") * (2 * math.pi / 24)
    cycle = [F.sin(angle), F.cos(angle), F.sin(2 * angle), F.cos(2 * angle)]
    space = [lon, lat, lon * lon, lat * lat, lon * lat]
    cols += space + cycle
    cols += [s * t for s in space for t in cycle]
    return F.array(*cols)


def design(df: DataFrame, params: dict) -> DataFrame:
    return with_cloud_flag(df).withColumn("features_vec", array_to_vector(basis(params)))


def fit(rows: DataFrame, reg: float = 1e-3, max_iter: int = 100) -> tuple[LogisticRegressionModel, dict]:
    params = basis_params(with_cloud_flag(rows))
    data = design(rows, params).select("features_vec", F.col("flash").cast("double").alias("label")).filter(
        F.col("label").isNotNull()
    )
    lr = LogisticRegression(featuresCol="features_vec", labelCol="label", regParam=reg, elasticNetParam=0.0,
                            maxIter=max_iter, standardization=True)
    return lr.fit(data), params


def predict(model: LogisticRegressionModel, params: dict, rows: DataFrame) -> DataFrame:
    scored = model.transform(design(rows, params))
    return scored.withColumn("fit", vector_to_array("probability")[1])


def save(model: LogisticRegressionModel, params: dict, path: str) -> None:
    model.write().overwrite().save(f"{path}/model")
    spark = model.summary.predictions.sparkSession if model.hasSummary else None
    if spark is None:
        from pyspark.sql import SparkSession

        spark = SparkSession.getActiveSession()
    spark.createDataFrame([(json.dumps(params),)], "params string").coalesce(1).write.mode("overwrite").parquet(
        f"{path}/basis"
    )


def load(spark, path: str) -> tuple[LogisticRegressionModel, dict]:
    model = LogisticRegressionModel.load(f"{path}/model")
    params = json.loads(spark.read.parquet(f"{path}/basis").collect()[0]["params"])
    return model, params

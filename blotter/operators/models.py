"""Learned summaries of incidents: location hotspots, an arrest model and a volume forecast.

All three are distributed: the clustering and the classifier use Spark ML estimators,
and the forecast is fitted from grouped sums (closed-form least squares), so no group of
rows is gathered in one task or on the driver.  Only model parameters (k centres, the
classifier's weights) are small enough to live on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.sinks.folders import staged


# ---- hotspots ------------------------------------------------------------------------

def hotspot_points(records: DataFrame) -> DataFrame:
    """Incident positions usable for clustering: both coordinates present and non-zero."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return records.where(lat.isNotNull() & lon.isNotNull() & (lat != 0) & (lon != 0)).select(
        lat.cast("double").alias("lat"), lon.cast("double").alias("lon"))


def hotspots(points: DataFrame, k: int = 20, seed: int = 7, max_iter: int | None = None) -> DataFrame:
    """k-means on (lat, lon) run to a fixed point: each centre is the mean of the n points nearest to it.

    Spark's KMeans gives the first centres.  From then on most points cannot change their
    centre, since another one would have to come nearer by more than the centres still move.
    So a pass over all points sums up those, and the steps that follow read only the others,
    until some centre has moved too far; then all points are read again, and always once
    more at the end.  If some centre has no points, the points farthest from theirs become
    centres, so there are fewer than k clusters only if there are fewer positions.  With
    ``max_iter``, centres that still move after so many steps are an error.
    """
    features = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=min(max_iter or 20, 20), featuresCol="features").fit(features)
    centres = [(float(lat), float(lon)) for lat, lon in model.clusterCenters()]
    steps, reach = model.summary.numIter, 0.0
    while True:
        settled, unsettled = _split(points, centres, reach)
        start = centres
        while True:
            clusters = _step(settled, unsettled, centres)
            moved = [(lat, lon) for lat, lon, n in clusters if n]
            whole = len(moved) == len(centres)
            stride = _farthest_move(centres, moved) if whole else 0.0
            first, centres = centres is start, moved
            if whole and stride <= (SAME_PLACE if first else SAME_PLACE / 100):
                break
            steps += 1
            if max_iter and steps >= max_iter:
                raise RuntimeError(f"the centres still move after {steps} iterations; raise max_iter")
            if not whole or _farthest_move(start, moved) > reach:
                break
        added = _far_points(points, centres, k - len(centres)) if len(centres) < k else []
        if whole and first and stride <= SAME_PLACE and not added:
            rows = [(i, *cluster) for i, cluster in enumerate(clusters)]
            return points.sparkSession.createDataFrame(rows, "cluster int, lat double, lon double, n bigint")
        centres, reach = centres + added, STRIDES_AHEAD * stride


# Degrees; sums of very many coordinates are not exact beyond that.
SAME_PLACE = 1e-10
# How far the centres may go before all points are read again, in strides of the last step.
STRIDES_AHEAD = 10


def _farthest_move(before: list[tuple[float, float]], after: list[tuple[float, float]]) -> float:
    return max((math.dist(a, b) for a, b in zip(before, after)), default=0.0)


SUMS = "centre int, lat double, lon double, n bigint"


def _sums(centres: list[tuple[float, float]], reach: float | None = None) -> Callable:
    """A task's sums of the points nearest to each centre.

    With ``reach``, points that may get another centre while none moves farther than that are
    rows of their own, without a centre (-1).
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lat, lon = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("lat", "lon"))
            nearest, apart, second = np.zeros(len(lat), int), np.full(len(lat), np.inf), np.full(len(lat), np.inf)
            for i, (y, x) in enumerate(centres):
                here = (lat - y) * (lat - y) + (lon - x) * (lon - x)
                closer = here < apart
                second = np.minimum(second, np.maximum(here, apart))
                nearest[closer] = i
                apart = np.minimum(apart, here)
            stays = np.full(len(lat), True) if reach is None else np.sqrt(second) - np.sqrt(apart) > 2 * reach + SAME_PLACE
            n, lats, lons = (np.bincount(nearest[stays], weights, len(centres)) for weights in (None, lat[stays], lon[stays]))
            used, rest = np.flatnonzero(n), np.count_nonzero(~stays)
            yield pa.RecordBatch.from_pydict({
                "centre": np.concatenate([used, np.full(rest, -1)]).astype("int32"),
                "lat": np.concatenate([lats[used], lat[~stays]]), "lon": np.concatenate([lons[used], lon[~stays]]),
                "n": np.concatenate([n[used], np.ones(rest)]).astype("int64")})

    return sums


def _by_centre(sums: DataFrame) -> dict[int, tuple]:
    """One row per centre."""
    return {r[0]: tuple(r)[1:] for r in sums.groupBy("centre").agg(F.sum("lat"), F.sum("lon"), F.sum("n")).collect()}


def _split(points: DataFrame, centres: list[tuple[float, float]], reach: float) -> tuple[dict[int, tuple], DataFrame]:
    """Sums (lat, lon, n) per centre of the points that keep it while no centre moves farther than ``reach``, and the other points."""
    parts = staged(points.select("lat", "lon").mapInArrow(_sums(centres, reach), SUMS), "hotspots")
    return _by_centre(parts.where("centre >= 0")), parts.where("centre < 0").select("lat", "lon")


def _step(settled: dict[int, tuple], unsettled: DataFrame, centres: list[tuple[float, float]]) -> list[tuple]:
    """Mean position and number of the points of each centre."""
    others = _by_centre(unsettled.mapInArrow(_sums(centres), SUMS))
    clusters = []
    for i in range(len(centres)):
        lat, lon, n = (a + b for a, b in zip(settled.get(i, (0.0, 0.0, 0)), others.get(i, (0.0, 0.0, 0))))
        clusters.append((lat / n, lon / n, n) if n else (None, None, 0))
    return clusters


def _far_points(points: DataFrame, centres: list[tuple[float, float]], number: int) -> list[tuple[float, float]]:
    """The positions farthest from their nearest centre."""
    if not centres:
        return []
    apart = F.least(*(F.pow(F.col("lat") - lat, F.lit(2)) + F.pow(F.col("lon") - lon, F.lit(2)) for lat, lon in [*centres, centres[0]]))
    far = points.withColumn("apart", apart).where("apart > 1e-18").select("lat", "lon", "apart").distinct()
    return [(r.lat, r.lon) for r in far.orderBy(F.desc("apart"), "lat", "lon").limit(number).collect()]


# ---- arrest likelihood ---------------------------------------------------------------

ARREST_FEATURES_CATEGORICAL = ("primary_type", "location", "district", "hour", "month")
ARREST_FEATURES_NUMERIC = ("domestic_flag",)
HASHED_FEATURES = 1 << 14


def arrest_features(enriched: DataFrame) -> DataFrame:
    """Model inputs per incident: type, place, district, clock hour, month, domestic."""
    def category(c: str):
        text = F.col(c).cast("string")
        return F.when(text.isNull(), F.lit("(none)")).when(text == "", F.lit("(empty)")).otherwise(text)

    return enriched.select(
        "id",
        *[category(c).alias(c) for c in ARREST_FEATURES_CATEGORICAL],
        F.coalesce(F.col("domestic").cast("double"), F.lit(0.0)).alias("domestic_flag"),
        F.col("arrest").cast("double").alias("label"),
    )


def arrest_pipeline(max_iter: int = 50, reg: float = 0.01) -> Pipeline:
    """Hashed features and a logistic regression.

    Hashing needs no list of the distinct values, which for free-text locations grows with
    the data.
    """
    hasher = FeatureHasher(inputCols=[*ARREST_FEATURES_CATEGORICAL, *ARREST_FEATURES_NUMERIC],
                           outputCol="features", numFeatures=HASHED_FEATURES)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                               regParam=reg, elasticNetParam=0.0)
    return Pipeline(stages=[hasher, model])


def in_holdout(holdout_share: float = 0.2, salt: int = 17):
    """True for the ids held out of training: a hash of the id, stable across retries."""
    bucket = F.pmod(F.xxhash64(F.col("id"), F.lit(salt)), F.lit(1000))
    return bucket < int(holdout_share * 1000)


def split_by_id(df: DataFrame, holdout_share: float = 0.2, salt: int = 17):
    """Deterministic (train, holdout) split by a hash of the id."""
    holdout = in_holdout(holdout_share, salt)
    return df.where(~holdout), df.where(holdout)


def arrest_probability(fitted, features: DataFrame) -> DataFrame:
    """id, label and the model's probability of an arrest for every row."""
    scored = fitted.transform(features)
    return scored.select("id", "label", "rawPrediction",
                         F.element_at(vector_to_array("probability"), 2).alias("probability"))


def area_under_roc(scored: DataFrame) -> float:
    """Area under the ROC curve on rows with a known label (Spark ML's evaluator)."""
    known = scored.where(F.col("label").isNotNull())
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                         metricName="areaUnderROC").evaluate(known)


# ---- monthly volume forecast ---------------------------------------------------------

def month_index(year: str = "year", month: str = "month"):
    return F.col(year).cast("bigint") * 12 + F.col(month) - 1


def fit_trend_season(monthly: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per type: a least-squares line over month index, and month-of-year offsets.

    ``monthly`` holds (primary_type, t, moy, n) with one row per type and month of its
    history (months without incidents included as 0).  The line comes from grouped sums;
    the offset of a month of year is the mean residual of that month.
    """
    sums = monthly.groupBy("primary_type").agg(
        F.count(F.lit(1)).alias("m"), F.sum("t").alias("st"), F.sum("n").alias("sn"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("n")).alias("stn"),
        F.max("t").alias("last_t"))
    denom = F.col("m") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("m") * F.col("stn") - F.col("st") * F.col("sn")) / denom).otherwise(F.lit(0.0))
    line = sums.select("primary_type", "m", "last_t", slope.alias("slope"), "st", "sn").select(
        "primary_type", "m", "last_t", "slope",
        ((F.col("sn") - F.col("slope") * F.col("st")) / F.col("m")).alias("intercept"))
    resid = monthly.join(line.select("primary_type", "slope", "intercept"), "primary_type").select(
        "primary_type", "moy",
        (F.col("n") - (F.col("intercept") + F.col("slope") * F.col("t"))).alias("r"))
    season = resid.groupBy("primary_type", "moy").agg(F.avg("r").alias("offset"))
    return line, season


def forecast_months(line: DataFrame, season: DataFrame, horizon: int) -> DataFrame:
    """Forecast rows for the ``horizon`` months after each type's last month."""
    ahead = line.select(
        "primary_type", "slope", "intercept",
        F.explode(F.sequence(F.col("last_t") + 1, F.col("last_t") + horizon)).alias("t"))
    ahead = ahead.withColumn("moy", (F.col("t") % 12 + 1).cast("int"))
    out = ahead.join(season, ["primary_type", "moy"], "left")
    value = F.col("intercept") + F.col("slope") * F.col("t") + F.coalesce("offset", F.lit(0.0))
    return out.select(
        "primary_type",
        F.floor(F.col("t") / 12).cast("int").alias("year"),
        F.col("moy").alias("month"),
        F.greatest(value, F.lit(0.0)).alias("forecast"),
    )

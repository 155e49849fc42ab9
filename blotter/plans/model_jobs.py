"""Model jobs: incident hotspots, arrest likelihood, and the monthly volume forecast."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.flags import parse_flag
from blotter.functions.timeparse import parse_export_time, shifted_date
from blotter.operators import models as M
from blotter.operators.enrich import enrich
from blotter.operators.versions import latest_versions
from blotter.plans.report_jobs import ENRICH_INPUT, enriched_incidents
from blotter.sinks.folders import job_folder, write_parquet
from blotter.sources.tables import read_incidents


def hotspot_clusters(spark: SparkSession, tables_dir: str, k: int = 20, seed: int = 7) -> DataFrame:
    """k geographic hotspots of incident positions (every row counts, repeats included)."""
    points = M.hotspot_points(read_incidents(spark, tables_dir, ("latitude", "longitude")))
    return M.hotspots(points, k=k, seed=seed)


def _current_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = ENRICH_INPUT + ("district", "domestic", "updated_on")
    current = latest_versions(read_incidents(spark, tables_dir, columns))
    enriched = enrich(current, hour_mode="clock", keep=("district", "domestic"))
    features = M.arrest_features(enriched.withColumn("domestic", parse_flag("domestic")))
    # Every pass of the fit reads the staged rows instead of finding the latest versions again.
    folder = job_folder(spark, "arrest_likelihood_model", f"features-{uuid.uuid4().hex}")
    write_parquet(features, folder)
    return spark.read.parquet(folder)


def arrest_likelihood_model(spark: SparkSession, tables_dir: str, holdout_share: float = 0.2,
                            return_auc: bool = False):
    """Fit a logistic model of arrest on type, place, district, hour, month and domestic.

    Trained on the current incidents (latest version per id) with a known arrest flag,
    leaving out a deterministic share of ids; every current incident is then scored.
    Returns (id, arrest, probability, holdout); with ``return_auc`` also the area under
    the ROC curve on the held-out ids.
    """
    features = _current_features(spark, tables_dir)
    train, holdout = M.split_by_id(features, holdout_share)
    fitted = M.arrest_pipeline().fit(train.where(F.col("label").isNotNull()))
    scored = M.arrest_probability(fitted, features)
    out = scored.select("id", (F.col("label") == 1.0).alias("arrest"), "probability",
                        M.in_holdout(holdout_share).alias("holdout"))
    if return_auc:
        return out, M.area_under_roc(M.arrest_probability(fitted, holdout))
    return out


def monthly_history(enriched: DataFrame) -> DataFrame:
    """(primary_type, t, moy, n): monthly counts per type from its first month to the last
    month seen in the data, months without incidents as 0.

    A wrong date far in the future would move every type's forecast.  So in months more than a
    year after nearly all incidents (99.9%) only those count that were updated on the day they
    happened or later, by ``updated_on``; without that column none do.

    The monthly counts (types times months) are small; the last month is a window maximum
    over one row per type, so the input is aggregated once.
    """
    dated = enriched.where(F.col("year").isNotNull())
    updated = F.lit(False)
    if "updated_on" in enriched.columns:
        updated = F.col("event_date") <= shifted_date(parse_export_time("updated_on"))
    counts = (dated.select("primary_type", M.month_index().alias("t"), updated.alias("updated"))
              .groupBy("primary_type", "t").agg(F.count(F.lit(1)).alias("n"), F.count_if("updated").alias("n_updated")))
    everything = Window.partitionBy()
    late = F.expr("percentile(t, 0.999, n)").over(everything) + 12
    counts = counts.withColumn("latest", late).select(
        "primary_type", "t", F.expr("if(t <= latest, n, n_updated)").alias("n")).where("n > 0")
    spans = (
        counts.groupBy("primary_type").agg(F.min("t").alias("first_t"), F.max("t").alias("type_last"))
        .withColumn("last_t", F.max("type_last").over(everything))
    )
    grid = spans.select("primary_type", F.explode(F.sequence("first_t", "last_t")).alias("t"))
    return (
        grid.join(counts, ["primary_type", "t"], "left")
        .select("primary_type", "t", (F.col("t") % 12 + 1).cast("int").alias("moy"),
                F.coalesce("n", F.lit(0)).cast("double").alias("n"))
    )


def monthly_volume_forecast(spark: SparkSession, tables_dir: str, horizon: int = 6) -> DataFrame:
    """Forecast incidents per offence type for the ``horizon`` months after the data ends.

    Per type a least-squares trend over the monthly counts plus the mean residual of each
    month of year; forecasts below zero are cut to zero.
    """
    history = monthly_history(enriched_incidents(spark, tables_dir, keep=("updated_on",)))
    line, season = M.fit_trend_season(history)
    return M.forecast_months(line, season, horizon)

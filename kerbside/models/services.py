"""Daily service activity profiles, and service inference for unlabelled buses."""

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.clock import timestamp_ntz_literal
from kerbside.functions.geo import CELL_COLUMNS, grid_cell, has_valid_coordinates
from kerbside.operators.panels import filter_level
from kerbside.operators.positions import is_moving
from kerbside.operators.proximity import ROUTE_CELLS_PER_DEGREE
from kerbside.operators.skew import Lookup, with_group_totals
from kerbside.schemas import SERVICE_LEVEL
from kerbside.scratch import checkpoint_dataframe, staged

BAND_HOURS = 3

# Assumed lower bound on a service's share of an operator's traffic in any grid cell.
SHARE_FLOOR = 0.01


def service_profiles(history: DataFrame) -> DataFrame:
    """Compute each service's ``profile``: its moving share per three-hour band from midnight."""
    band = F.floor(F.hour("snapshot_ts") / BAND_HOURS)

    def moving_share(band_index: int) -> Column:
        moving, total = (
            F.sum(F.when(F.col("band") == band_index, F.col(name)))
            for name in ("moving_buses", "total_buses")
        )
        return F.when(total > 0, moving / total).otherwise(0.0)

    return (
        filter_level(history, SERVICE_LEVEL)
        .filter(F.col("service_id") != "")
        .withColumn("band", band)
        .groupBy("service_id")
        .agg(F.array(*map(moving_share, range(24 // BAND_HOURS))).alias("profile"))
    )


def cluster_service_profiles(
    history: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster services by daily profile, such as peak-only or all-night, using k-means."""
    # Sort so that the seeded initialisation does not depend on row order after the shuffle.
    profiles = checkpoint_dataframe(
        service_profiles(history).sortWithinPartitions("service_id")
    )
    if len(profiles.select("profile").distinct().take(2)) < 2:
        return profiles.withColumn("cluster_no", F.lit(0))
    features_df = profiles.withColumn("features", array_to_vector(F.col("profile")))
    model = KMeans(k=num_clusters, seed=seed, predictionCol="cluster_no").fit(
        features_df
    )
    return model.transform(features_df).drop("features")


def infer_missing_service(positions: DataFrame, split_ts: datetime) -> DataFrame:
    """Infer each bus's service from its locations, for each day from ``split_ts`` onward.

    Each service is scored by summing, over the day's GPS fixes, the log of its share of the
    operator's traffic in that cell, and the highest score is selected. Shares at ``SHARE_FLOOR``
    contribute equally to all services and are omitted, which caps even a hub cell at 100 rows per
    operator. If no cell matches, falls back to the operator's busiest service, or to the network's
    for an unseen operator.
    """
    bus_day_key = ["operator_id", "plate", "snapshot_date"]
    cell_key = ["operator_id", *CELL_COLUMNS]
    moving_df = positions.filter(
        is_moving() & (F.col("plate") != "") & has_valid_coordinates()
    )
    moving_df = moving_df.withColumns(
        {
            **grid_cell(ROUTE_CELLS_PER_DEGREE),
            "snapshot_date": F.to_date("snapshot_ts"),
            "service_id": F.nullif("service_id", F.lit("")),
        }
    )
    is_training = F.col("snapshot_ts") < timestamp_ntz_literal(split_ts)
    traffic = staged(
        moving_df.filter(is_training & F.isnotnull("service_id"))
        .groupBy(*cell_key, "service_id")
        .agg(F.count("*").alias("score"))
    )
    cell_scores = (
        with_group_totals(traffic, cell_key, F.sum("score").alias("all_traffic"))
        .withColumn("score", F.log(F.col("score") / F.col("all_traffic") / SHARE_FLOOR))
        .filter(F.col("score") > 0)
        # Decimal sums are exact, so the prediction does not depend on row order.
        .select(*cell_key, "service_id", F.col("score").cast("decimal(8, 6)"))
    )
    inference_df = moving_df.filter(~is_training)
    scores = Lookup(cell_scores, cell_key).join(
        inference_df.select(*bus_day_key, *CELL_COLUMNS)
    )
    unique_service = F.when(
        F.min("service_id") == F.max("service_id"), F.min("service_id")
    )
    return (
        inference_df.groupBy(*bus_day_key)
        .agg(unique_service.alias("reported_service"))
        .join(_best_service(scores, bus_day_key, "by_place"), bus_day_key, "left")
        .join(
            _best_service(traffic, ["operator_id"], "by_operator"),
            "operator_id",
            "left",
        )
        .withColumn("overall", _best_service(traffic, [], "overall").scalar())
        .select(
            *bus_day_key,
            "reported_service",
            F.coalesce("by_place", "by_operator", "overall").alias("predicted_service"),
        )
    )


def _best_service(
    scores: DataFrame, group_cols: list[str], output_col: str
) -> DataFrame:
    totals = scores.groupBy(*group_cols, "service_id").agg(
        F.sum("score").alias("score")
    )
    top_service = F.min_by("service_id", F.struct(-F.col("score"), "service_id"))
    return totals.groupBy(*group_cols).agg(top_service.alias(output_col))

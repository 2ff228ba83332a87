"""Joins between bus-level activity and service- or operator-level history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.clock import minutes_between
from kerbside.operators.panels import filter_level
from kerbside.operators.positions import deduplicate_records
from kerbside.operators.time_joins import as_of_join, interval_join
from kerbside.schemas import SERVICE_LEVEL
from kerbside.scratch import staged


def positions_with_metrics(positions: DataFrame, history: DataFrame) -> DataFrame:
    """As-of join each record to its service's latest metrics, and add their age in minutes.

    This distinguishes a single stopped bus from a route-wide problem. Service IDs must match
    exactly, and records without earlier metrics are kept.
    """
    join_keys = ["operator_id", "service_id"]
    metric_cols = ["total_buses", "moving_buses", "moving_pct"]
    records = deduplicate_records(
        positions, "snapshot_ts", "plate", *join_keys, "state"
    )
    metrics = filter_level(history, SERVICE_LEVEL).withColumnRenamed(
        "snapshot_ts", "metric_ts"
    )
    metrics = metrics.select(*join_keys, "metric_ts", *metric_cols)
    metric_age = minutes_between(F.col("metric_ts"), F.col("snapshot_ts")).alias(
        "metric_age_min"
    )
    return as_of_join(records, metrics, join_keys, "snapshot_ts", "metric_ts").select(
        "*", metric_age
    )


def episode_stopped_buses(episodes: DataFrame, spells: DataFrame) -> DataFrame:
    """Left join ``low_activity_episodes`` to the same operator's overlapping ``stopped_spells``.

    ``overlap_min`` is the overlap duration. An episode with no matching spell yields one row.
    """

    def prefix_bounds(prefix: str) -> dict[str, str]:
        return {"start_ts": f"{prefix}_start", "end_ts": f"{prefix}_end"}

    episode_bounds = prefix_bounds("episode")
    spell_bounds = prefix_bounds("spell")
    spells = staged(spells.select("operator_id", "plate", *spell_bounds, "lat", "lon"))
    joined = interval_join(
        episodes.select("operator_id", *episode_bounds, "min_pct").withColumnsRenamed(
            episode_bounds
        ),
        spells.withColumnsRenamed(spell_bounds),
        ["operator_id"],
        tuple(episode_bounds.values()),
        tuple(spell_bounds.values()),
        how="left",
    )
    start = F.greatest("episode_start", "spell_start")
    end = F.least("episode_end", "spell_end")
    overlap = F.when(F.isnotnull("spell_start"), minutes_between(start, end))
    return joined.withColumn("overlap_min", overlap)

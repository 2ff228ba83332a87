"""Dashboard filters and the dataset for each dashboard panel.

Panel functions take pre-filtered metrics, so they can all share one filtered DataFrame. Those that
accept ``per`` are computed separately for each group of those columns, such as each saved view.
"""

from collections.abc import Collection, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.clock import HOUR, timestamp_ntz_literal, whole_seconds_between
from kerbside.functions.rounding import percent
from kerbside.operators.keyed import top_row_per_key
from kerbside.operators.naming import label_operators
from kerbside.operators.ranking import number_rows, number_rows_within, top_rows
from kerbside.operators.skew import Lookup
from kerbside.schemas import METRIC_KEY, OPERATOR_LEVEL, SERVICE_LEVEL

LOOKBACK_HOURS = 24

# Number of services per ranking, and the minimum fleet size for a meaningful percentage ranking.
TOP_SERVICES = 15
MIN_RANKED_BUSES = 5

_COUNT_COLUMNS = ["total_buses", "moving_buses", "idle_buses"]
_MEASUREMENT_COLUMNS = [*_COUNT_COLUMNS, "moving_pct", "snapshot_ts"]

# Number of salt buckets used to parallelise the join with views that have no operator filter.
_LANES = 1024


def filter_lookback(
    metrics: DataFrame, as_of: datetime, hours: float = LOOKBACK_HOURS
) -> DataFrame:
    """Keep rows from ``hours`` before ``as_of`` onward, including those newer than ``as_of``."""
    return metrics.filter(
        F.col("snapshot_ts") >= timestamp_ntz_literal(as_of - timedelta(hours=hours))
    )


def filter_operators(metrics: DataFrame, operator_ids: Collection[int]) -> DataFrame:
    """Filter to the given operators. An empty collection keeps all rows."""
    if not operator_ids:
        return metrics
    return metrics.filter(F.col("operator_id").isin(list(operator_ids)))


class SavedViews:
    """Applies many saved views at once, each with its own ``as_of``, lookback and operator filter.

    A null or empty operator list selects all operators. Null and unknown ids match nothing, and
    duplicate ids are ignored.
    """

    def __init__(self, views: DataFrame):
        self._views = views
        self.earliest_start: datetime | None = views.agg(
            F.min(_view_lookback_start())
        ).first()[0]
        filters = views.select(
            "view_id", _view_lookback_start().alias("start"), "operator_ids"
        )
        by_operator = filters.withColumn(
            "operator_id", F.explode(F.array_distinct("operator_ids"))
        )
        salts = F.explode(F.sequence(F.lit(0), F.lit(_LANES - 1)))
        all_operators = filters.filter(~_has_operator_filter()).withColumn(
            "lane", salts
        )
        self._choices = [
            Lookup(df.drop("operator_ids"), [join_key])
            for df, join_key in ((by_operator, "operator_id"), (all_operators, "lane"))
        ]

    def filter_operators(self, metrics: DataFrame) -> DataFrame:
        """Return each row once per matching view, tagged with that view's ``view_id``."""
        salted = metrics.withColumn("lane", F.pmod(F.hash(*METRIC_KEY), F.lit(_LANES)))
        by_operator, all_operators = (lookup.join(salted) for lookup in self._choices)
        matched = by_operator.unionByName(all_operators).filter(
            F.col("snapshot_ts") >= F.col("start")
        )
        return matched.select("view_id", *metrics.columns)

    def staleness(self, history: DataFrame) -> DataFrame:
        """Return ``stale_minutes`` for each view, relative to its own ``as_of``."""
        last_update = history.agg(F.max("snapshot_ts")).scalar()
        return self._views.select(
            "view_id", _stale_minutes(last_update, F.col("as_of"))
        )


def filter_level(metrics: DataFrame, level: str) -> DataFrame:
    """Filter to one aggregation level."""
    return metrics.filter(F.col("level") == level)


def get_latest_measurements(metrics: DataFrame) -> DataFrame:
    """Return the latest row for each operator and for each of its services.

    Also keeps the latest row with enough buses to be ranked by activity. Under any filter, the
    result is sufficient for every panel except the time series and the heatmap.
    """
    flagged = metrics.withColumn("is_ranked", F.col("total_buses") >= MIN_RANKED_BUSES)
    series_key = ["operator_id", "level", "service_id", "is_ranked"]
    return top_row_per_key(flagged, series_key, by=["snapshot_ts"]).drop("is_ranked")


def latest_by_operator(metrics: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest row per operator, including operators that have stopped reporting."""
    df = filter_level(metrics, OPERATOR_LEVEL).select(
        *per, "operator_id", *_MEASUREMENT_COLUMNS
    )
    return top_row_per_key(df, [*per, "operator_id"], by=["snapshot_ts"])


def latest_by_service(metrics: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest row per service, breaking ties by the highest operator id."""
    df = filter_level(metrics, SERVICE_LEVEL).filter(F.col("service_id").isNotNull())
    df = df.select(*per, "service_id", "operator_id", *_MEASUREMENT_COLUMNS)
    return top_row_per_key(df, [*per, "service_id"], by=["snapshot_ts", "operator_id"])


def data_staleness(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row with the history's ``last_update`` and its age in whole minutes at ``as_of``."""
    latest = history.agg(F.max("snapshot_ts").alias("last_update"))
    return latest.select(
        "*", _stale_minutes(F.col("last_update"), timestamp_ntz_literal(as_of))
    )


def fleet_kpis(
    metrics: DataFrame, staleness: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Aggregate fleet KPIs over each operator's latest row. Empty input returns no rows."""
    kpis = (
        latest_by_operator(metrics, per)
        .groupBy(*per)
        .agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            F.count("*").alias("operators"),
        )
        .filter(F.col("operators") > 0)
        .withColumn("moving_pct", percent(F.col("moving_buses"), F.col("total_buses")))
    )
    if per:
        return kpis.join(staleness.select(*per, "stale_minutes"), list(per))
    return kpis.withColumn("stale_minutes", staleness.select("stale_minutes").scalar())


def available_operators(metrics: DataFrame, names: DataFrame) -> DataFrame:
    """Return the operators that reported, labelled and ranked by id, for the selector."""
    labelled = label_operators(metrics.select("operator_id").distinct(), names)
    return _with_rank(labelled, ["operator_id"])


def operator_series(
    metrics: DataFrame, names: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Return moving buses over time per labelled operator, without resampling or gap filling."""
    return label_operators(filter_level(metrics, OPERATOR_LEVEL), names).select(
        *per,
        "operator_id",
        "snapshot_ts",
        "operator_label",
        "moving_buses",
        "moving_pct",
    )


def hourly_heatmap(
    metrics: DataFrame, names: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Pivot each operator's mean moving percentage by hour (``h00`` to ``h23``), across dates."""
    hour_columns = [f"h{hour:02d}" for hour in range(24)]
    means = (
        filter_level(metrics, OPERATOR_LEVEL)
        .withColumn("hour", F.hour("snapshot_ts"))
        .groupBy(*per, "operator_id")
        .pivot("hour", list(range(24)))
        .avg("moving_pct")
        .toDF(*per, "operator_id", *hour_columns)
    )
    return label_operators(means, names).select(
        *per, "operator_id", "operator_label", *hour_columns
    )


def build_operator_board(
    metrics: DataFrame, names: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Return each operator's latest measurement with its label."""
    labelled = label_operators(latest_by_operator(metrics, per), names)
    return labelled.select(*per, "operator_id", "operator_label", *_MEASUREMENT_COLUMNS)


def fleet_composition(
    metrics: DataFrame, names: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Return the moving-versus-idle chart data, numbered by ``chart_no``, smallest fleet first."""
    board = build_operator_board(metrics, names, per)
    return _with_rank(board, ["total_buses", "operator_id"], per, "chart_no")


def operator_table(
    metrics: DataFrame, names: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Return ``fleet_composition`` with an added ``rank_no``, largest fleet first."""
    composition = fleet_composition(metrics, names, per)
    ranked = _with_rank(composition, [F.desc("total_buses"), "operator_id"], per)
    return ranked.select(*composition.drop("chart_no").columns, "rank_no", "chart_no")


def service_table(
    metrics: DataFrame, names: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Return each service's latest measurement and operator name, ranked largest fleet first."""
    labelled = label_operators(latest_by_service(metrics, per), names, style="short")
    df = labelled.select(
        *per, "service_id", "operator_id", "operator_name", *_MEASUREMENT_COLUMNS
    )
    return _with_rank(df, [F.desc("total_buses"), "service_id"], per)


def top_services_by_fleet(
    metrics: DataFrame, count: int = TOP_SERVICES, per: Sequence[str] = ()
) -> DataFrame:
    """Return the services with the most buses in their latest measurement."""
    return _top_services(metrics, "total_buses", count, per)


def top_services_by_activity(
    metrics: DataFrame,
    count: int = TOP_SERVICES,
    min_buses: int = MIN_RANKED_BUSES,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the top services by ``moving_pct`` in their latest row with at least ``min_buses``."""
    return _top_services(
        metrics.filter(F.col("total_buses") >= min_buses), "moving_pct", count, per
    )


def snapshot_leaderboard(
    metrics: DataFrame, snapshot_ts: datetime | None = None
) -> DataFrame:
    """Rank operators by fleet size within each snapshot, or only ``snapshot_ts`` if given."""
    df = filter_level(metrics, OPERATOR_LEVEL).select(
        "snapshot_ts", "operator_id", "total_buses", "moving_buses", "moving_pct"
    )
    if snapshot_ts is not None:
        df = df.filter(F.col("snapshot_ts") == timestamp_ntz_literal(snapshot_ts))
    order_by = [F.desc("total_buses"), "operator_id"]
    ranked = number_rows_within(df, ["snapshot_ts"], order_by, "rank_no")
    return ranked.select(*df.columns, F.col("rank_no").cast("int"))


def mean_moving(
    metrics: DataFrame, as_of: datetime, hours: float = LOOKBACK_HOURS
) -> DataFrame:
    """Average each operator's moving buses over rows strictly after ``as_of`` minus ``hours``."""
    return (
        filter_level(metrics, OPERATOR_LEVEL)
        .filter(
            F.col("snapshot_ts") > timestamp_ntz_literal(as_of - timedelta(hours=hours))
        )
        .groupBy("operator_id")
        .agg(F.avg("moving_buses").alias("mean_moving"))
    )


def saved_view_kpis(views: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the KPIs of every saved view, using its own ``as_of``, lookback and operator filter.

    A view has no upper time bound, so it includes either an operator's latest row or none of its
    rows, and all its KPIs derive from sums from its start time onward. The history is therefore
    pre-aggregated between view start times, and each view is looked up in a running sum: once per
    selected operator, or once for the whole fleet. This avoids joining views to their matching rows.
    """
    kpi_columns = [*_COUNT_COLUMNS, "operators", "series_points"]
    start = _view_lookback_start()
    has_operator_filter = _has_operator_filter()
    # From here on, a null operator_id represents the whole fleet.
    view_lookups = (
        views.withColumn(
            "operator_id", F.explode_outer(F.array_distinct("operator_ids"))
        )
        .filter(~has_operator_filter | F.col("operator_id").isNotNull())
        .select("view_id", "operator_id", start.alias("snapshot_ts"))
    )
    in_range = filter_level(history, OPERATOR_LEVEL).filter(
        F.col("snapshot_ts") >= views.agg(F.min(start)).scalar()
    )
    series_points = in_range.select(
        "operator_id", "snapshot_ts", F.lit(1).alias("series_points")
    )
    latest = latest_by_operator(in_range).withColumn("operators", F.lit(1))
    # Flooring a timestamp to the last view start or midnight does not change which views match it.
    ts = F.col("snapshot_ts")
    day = F.to_date("snapshot_ts").alias("day")
    starts_by_day = view_lookups.groupBy(day).agg(F.collect_set(ts).alias("starts"))
    last_start = F.array_max(F.filter("starts", lambda start_ts: start_ts <= ts))
    bucket_totals = (
        latest.unionByName(series_points, allowMissingColumns=True)
        .select("*", day)
        .join(starts_by_day, "day", "left")
        .withColumn(
            "snapshot_ts", F.coalesce(last_start, F.col("day").cast("timestamp_ntz"))
        )
        .groupingSets([[ts], [ts, "operator_id"]], ts, "operator_id")
        .agg(*(F.sum(name).alias(name) for name in kpi_columns))
    )
    running_window = Window.partitionBy("operator_id").orderBy(ts.desc())
    return (
        bucket_totals.unionByName(view_lookups, allowMissingColumns=True)
        .withColumns({name: F.sum(name).over(running_window) for name in kpi_columns})
        .filter(F.col("view_id").isNotNull() & (F.col("series_points") > 0))
        .groupBy("view_id")
        .agg(*(F.sum(name).alias(name) for name in kpi_columns))
        .withColumn("moving_pct", percent(F.col("moving_buses"), F.col("total_buses")))
        .select("view_id", *_COUNT_COLUMNS, "operators", "moving_pct", "series_points")
    )


def _view_lookback_start() -> Column:
    return F.col("as_of") - F.coalesce("lookback_hours", F.lit(LOOKBACK_HOURS)) * HOUR


def _has_operator_filter() -> Column:
    return F.coalesce(F.array_size("operator_ids"), F.lit(0)) > 0


def _stale_minutes(last_update: Column, as_of: Column) -> Column:
    return (
        (whole_seconds_between(last_update, as_of) / 60)
        .cast("long")
        .alias("stale_minutes")
    )


def _with_rank(
    df: DataFrame,
    order_by: list[str | Column],
    per: Sequence[str] = (),
    name: str = "rank_no",
) -> DataFrame:
    ranked = (
        number_rows_within(df, per, order_by, name)
        if per
        else number_rows(df, order_by, name)
    )
    return ranked.select(*df.columns, F.col(name).cast("int"))


def _top_services(
    metrics: DataFrame, measure: str, count: int, per: Sequence[str]
) -> DataFrame:
    latest = latest_by_service(metrics, per).select(
        *per, "service_id", "operator_id", "snapshot_ts", "total_buses", "moving_pct"
    )
    order_by = [F.desc(measure), "snapshot_ts", "operator_id", "service_id"]
    return top_rows(latest, order_by, count, per)

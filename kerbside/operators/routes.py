"""Infer route geometry from noisy positions and compute headways along each route.

A bus reports only a few GPS fixes per trip, but a week of trips covers the route. Fixes are first
aggregated into grid cells of about 200 metres, so fitting costs the same for a busy route as for a
quiet one. The polyline is a principal curve (Hastie and Stuetzle, 1989): cells are binned by trip
progress, the centre of each bin (a "stretch") becomes a vertex, and the cells are then reordered
by their projection onto that polyline.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.clock import CADENCE, DAY, whole_seconds_between
from kerbside.functions.geo import (
    CELL_COLUMNS,
    geocentric_coordinates,
    grid_cell,
    has_valid_coordinates,
)
from kerbside.functions.parsing import strip_space
from kerbside.operators.positions import TOP_SPEED_KMH, is_in_service
from kerbside.operators.sequences import MAX_GAP, with_next, with_start
from kerbside.operators.shares import in_shares
from kerbside.operators.skew import Lookup, with_group_totals
from kerbside.operators.tracks import ROUTE, build_tracks
from kerbside.scratch import staged

CELLS_PER_DEGREE = 500

# The initial coarse fit establishes the vertex order, using one bin per FIRST_STRETCH of a typical
# trip. Each refinement splits the previous polyline into shorter bins if there are enough fixes.
FIRST_STRETCH = timedelta(minutes=7)
MIN_STRETCHES = 8
STRETCH_KM = (0.9, 0.45)

# A bin with fewer than MIN_FIXES fixes is merged with a neighbour. A cell is off-route if its
# distance from the polyline exceeds both CORRIDOR_KM and the bin length.
MIN_FIXES = 3
CORRIDOR_KM = 0.3

# Number of sections that checkpoints divide a route into.
ROUTE_PARTS = 6

# A route has a night break if the median gap spanning DEAD_OF_NIGHT is at least LONG_GAP_MIN.
DEAD_OF_NIGHT = timedelta(hours=3)
LONG_GAP_MIN = 120

# A long headway is an outage if it exceeds this multiple of the median gap.
OUTAGE_FACTOR = 3

_AXES = ["x", "y", "z"]

Point = list[Column]


def route_shapes(positions: DataFrame) -> DataFrame:
    """Return the polyline for each reported operator, service and direction, or why it has none.

    Routes with ``status`` 'line' have one row per vertex, numbered by ``point_no`` in the direction
    of travel. ``km`` is the distance along the polyline and ``fixes`` is the number of positions
    used to fit the vertex. Service IDs that differ only in padding or case share a polyline, as do
    operators that run a service along the same path; ``line_operator_id`` and ``line_service_id``
    identify it. Other routes have a single row with one of these statuses:

    ``not_in_service``
        The service or the direction is blank.
    ``no_trip``
        No bus reported two consecutive plausible fixes on the route.
    ``no_movement``
        All trips stayed within one grid cell.
    """
    cells = _route_cells(_extract_trip_fixes(positions))
    x, y, z = _point_columns()
    vertices = _fit_route_polylines(cells).select(
        *ROUTE,
        "point_no",
        F.degrees(F.atan2(z, F.hypot(x, y))).alias("lat"),
        F.degrees(F.atan2(y, x)).alias("lon"),
        "km",
        "fixes",
    )
    reporter_key = ["reporter", "service_id", "direction"]
    status = (
        F.when(~is_in_service(), "not_in_service")
        .when(F.isnull("operator_id"), "no_trip")
        .when(F.isnull("point_no"), "no_movement")
        .otherwise("line")
    )
    has_polyline = F.isnotnull("point_no")
    return (
        positions.select(*ROUTE)
        .distinct()
        .toDF("reporter", "spelling", "direction")
        .withColumn("service_id", _normalize_code(F.col("spelling")))
        .join(
            cells.select(*reporter_key, "operator_id").distinct(), reporter_key, "left"
        )
        .join(vertices, ROUTE, "left")
        .select(
            F.col("reporter").alias("operator_id"),
            F.col("spelling").alias("service_id"),
            "direction",
            status.alias("status"),
            *(
                F.when(has_polyline, F.col(name)).alias(f"line_{name}")
                for name in ROUTE[:2]
            ),
            *vertices.drop(*ROUTE).columns,
        )
    )


def service_headways(positions: DataFrame) -> DataFrame:
    """Compute headway statistics, in minutes, per route checkpoint and hour of day.

    Uses the same polylines as ``route_shapes``. Passing times are interpolated between fixes, which
    resolves headways far shorter than the polling interval. ``variation`` is the coefficient of
    variation of the headways: 0 for evenly spaced buses and about 1 for random arrivals.
    ``expected_wait_min`` is the mean wait for a passenger arriving at a random time.

    Each gap is assigned to the hour in which it starts, regardless of length. An overnight gap
    counts toward ``night_breaks`` if it exceeds the checkpoint's median break by at most two hours.
    Other gaps count toward ``headways``, after subtracting the median break for each night spanned.
    Headways of at least two hours and over three times the median also count as ``outages``.
    ``coverage`` is the checkpoint's passing count divided by the highest on the route; it is below
    1 where buses short-turn or go unobserved for over half an hour.
    """
    checkpoint = [*ROUTE, "checkpoint"]
    passed_ts = F.col("passed_ts")
    gap = F.col("gap")
    is_break = F.col("is_break")
    # Buses passing in the same second add zero headways, which affect the count but not the sums.
    headway = F.when(~is_break, gap).when(F.col("count") > 1, 0.0)
    headway_count = F.sum(F.col("count") - 1) + F.count_if(~is_break)
    headway_sum = F.sum(headway)
    sum_of_squares = F.sum(headway**2)
    cv_squared = F.try_divide(headway_count * sum_of_squares, headway_sum**2) - 1
    total_passings = F.col("seen")
    passing_times = staged(
        _compute_checkpoint_times(positions).select(*checkpoint, passed_ts)
    )
    row_count = passing_times.count()
    passings = (
        in_shares(passing_times, passing_times.columns, row_count)
        .groupBy(*checkpoint, passed_ts)
        .count()
    )
    return (
        _with_gaps(in_shares(passings, checkpoint, row_count), checkpoint)
        .groupBy(*checkpoint, F.hour(passed_ts).alias("hour_of_day"))
        .agg(
            F.sum("count").alias("passings"),
            headway_count.alias("headways"),
            F.try_divide(headway_sum, headway_count).alias("mean_min"),
            F.max(headway).alias("longest_min"),
            F.sqrt(F.abs(cv_squared)).alias("variation"),
            (F.try_divide(sum_of_squares, headway_sum) / 2).alias("expected_wait_min"),
            F.count_if(is_break).alias("night_breaks"),
            F.max(F.when(is_break, gap)).alias("longest_break_min"),
            F.count_if("is_outage").alias("outages"),
        )
        .withColumn("seen", F.sum("passings").over(Window.partitionBy(*checkpoint)))
        .withColumn(
            "coverage",
            total_passings / F.max(total_passings).over(Window.partitionBy(*ROUTE)),
        )
        .drop("seen")
    )


def _with_gaps(passings: DataFrame, checkpoint: list[str]) -> DataFrame:
    """Add ``gap`` (minutes to the next passing) and the ``is_break`` and ``is_outage`` flags."""
    start = F.col("passed_ts")
    end = F.col("next.passed_ts")
    checkpoint_window = Window.partitionBy(*checkpoint)
    gap = F.col("gap")
    nights = F.col("nights")
    break_min = F.col("rest")
    day_min = DAY.total_seconds() / 60
    is_overnight = (nights == 1) & (gap < day_min)
    median_night_gap = F.percentile_approx(F.when(is_overnight, gap), 0.5).over(
        checkpoint_window
    )
    is_break = (
        is_overnight
        & (break_min > 0)
        & gap.between(LONG_GAP_MIN, break_min + LONG_GAP_MIN)
    )
    adjusted_gap = F.greatest(
        gap - nights * break_min, (nights - 1) * (day_min - break_min)
    )
    is_long = (gap >= LONG_GAP_MIN) & (gap > OUTAGE_FACTOR * F.col("usual"))
    return (
        with_next(passings, checkpoint, time="passed_ts")
        .withColumn("gap", whole_seconds_between(start, end) / 60)
        .withColumn(
            "nights", F.datediff(*(F.to_date(t - DEAD_OF_NIGHT) for t in (end, start)))
        )
        .withColumns(
            {
                "rest": median_night_gap,
                "usual": F.percentile_approx(gap, 0.5).over(checkpoint_window),
            }
        )
        .withColumn("rest", F.when(break_min >= LONG_GAP_MIN, break_min).otherwise(0))
        .withColumn("is_break", F.when(gap.isNotNull(), is_break))
        .withColumn(
            "gap",
            F.when(~F.col("is_break") & (gap > break_min), adjusted_gap).otherwise(gap),
        )
        .withColumn("is_outage", ~F.col("is_break") & is_long)
    )


def _compute_checkpoint_times(positions: DataFrame) -> DataFrame:
    """Estimate when each bus passed each checkpoint, interpolating across off-route fixes."""
    time = F.col("snapshot_ts")
    fixes = staged(
        _extract_trip_fixes(positions).select(
            "plate", time, *ROUTE, "lat", "lon", "progress", "duration"
        )
    )
    cells = _route_cells(fixes)
    cell_progress = _project_onto_route(
        cells, _fit_route_polylines(cells), STRETCH_KM[-1]
    ).select(
        "reporter",
        *ROUTE,
        *CELL_COLUMNS,
        (F.col("progress") * ROUTE_PARTS).alias("parts"),
    )
    gridded_fixes = fixes.withColumns(grid_cell(CELLS_PER_DEGREE))
    matched_fixes = Lookup(
        cell_progress, ["reporter", "service_id", "direction", *CELL_COLUMNS]
    ).join(gridded_fixes.withColumnRenamed("operator_id", "reporter"))
    fixes_by_bus = in_shares(
        matched_fixes.select("plate", *ROUTE, time, "parts"), ["plate"], fixes.count()
    )
    return _interpolate_crossings(_runs(fixes_by_bus))


def _runs(matched_fixes: DataFrame) -> DataFrame:
    """Split each bus's fixes into runs of monotonic progress, with ``pace`` in seconds per section.

    ``lead_in`` and ``lead_out`` limit extrapolation, in seconds, before a run's first fix and after
    its last. Each is half the gap to the bus's adjacent run, capped at half an hour.
    """
    time, parts = F.col("snapshot_ts"), F.col("parts")
    bus_window = Window.partitionBy("plate", *ROUTE).orderBy(time)
    run_window = Window.partitionBy("plate", *ROUTE, "run").orderBy(time)
    full_run_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    gaps = {
        "lead_in": whole_seconds_between(F.lag(time).over(bus_window), time),
        "lead_out": whole_seconds_between(time, F.lead(time).over(bus_window)),
    }
    max_gap_seconds = MAX_GAP.total_seconds()
    is_same_run = (gaps["lead_in"] <= max_gap_seconds) & (
        parts > F.lag(parts).over(bus_window) - ROUTE_PARTS / 3
    )
    duration = whole_seconds_between(F.col("run"), F.max(time).over(full_run_window))
    return (
        with_start(matched_fixes, is_same_run, time, bus_window, "run")
        .withColumns(
            {
                name: F.least(gap / 2, F.lit(max_gap_seconds))
                for name, gap in gaps.items()
            }
        )
        .withColumn("parts", F.max(parts).over(run_window))
        .withColumn("next", F.lead(F.struct(time, parts)).over(run_window))
        .withColumn(
            "advance",
            F.max(parts).over(full_run_window) - F.min(parts).over(full_run_window),
        )
        .withColumn("pace", F.try_divide(duration, "advance"))
    )


def _interpolate_crossings(runs: DataFrame) -> DataFrame:
    """Interpolate ``checkpoint`` passing times between fixes, extrapolating at the ends of a run."""
    time, position, next_position, pace = map(
        F.col, ("snapshot_ts", "parts", "next.parts", "pace")
    )
    range_start = F.when(
        time == F.col("run"), position - F.col("lead_in") / pace
    ).otherwise(position)
    range_end = F.coalesce(next_position, position + F.col("lead_out") / pace)
    first = F.greatest(F.floor(range_start) + 1, F.lit(0))
    last = F.least(F.floor(range_end), F.lit(ROUTE_PARTS))
    offset = F.col("checkpoint") - position
    local_pace = F.try_divide(
        whole_seconds_between(time, F.col("next.snapshot_ts")), next_position - position
    )
    elapsed = F.rint(offset * F.coalesce(F.when(offset > 0, local_pace), pace))
    return (
        runs.filter(pace.isNotNull())
        .withColumn(
            "checkpoint", F.explode(F.when(first <= last, F.sequence(first, last)))
        )
        .withColumn("passed_ts", time + elapsed * timedelta(seconds=1))
    )


def _normalize_code(raw_code: Column) -> Column:
    return F.upper(strip_space(raw_code))


def _extract_trip_fixes(positions: DataFrame) -> DataFrame:
    """Return the plausible fixes that belong to a trip, with trip ``progress`` from 0 to 1.

    An implausible jump ends a trip and a trip needs two fixes, so isolated outliers are dropped.
    """
    time = F.col("snapshot_ts")
    bus_window = Window.partitionBy("plate").orderBy(time)
    trip_window = Window.partitionBy("plate", "trip").orderBy(time)
    full_trip_window = trip_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    gap_seconds = whole_seconds_between(F.col("before.snapshot_ts"), time)
    is_same_trip = (gap_seconds <= MAX_GAP.total_seconds()) & (
        _norm(_subtract(_point_columns(), _point_columns("before"))) * 3600
        <= TOP_SPEED_KMH * gap_seconds
    )
    for column in ROUTE:
        is_same_trip &= F.col("before")[column] == F.col(column)
    # On average, a trip extends half a polling interval before its first fix and after its last.
    poll_seconds = CADENCE.total_seconds()
    normalized = positions.withColumn(
        "service_id", _normalize_code(F.col("service_id"))
    )
    valid_positions = normalized.filter(has_valid_coordinates() & is_in_service())
    return (
        build_tracks(valid_positions, *ROUTE, "lat", "lon", row_count=positions.count())
        .withColumns(geocentric_coordinates())
        .withColumn("before", F.lag(F.struct(time, *ROUTE, *_AXES)).over(bus_window))
        .transform(with_start, is_same_trip, time, bus_window, "trip")
        .withColumn("elapsed", whole_seconds_between(F.col("trip"), time))
        .withColumn("duration", F.max("elapsed").over(full_trip_window))
        .filter(F.col("duration") > 0)
        .withColumn(
            "progress",
            (F.col("elapsed") + poll_seconds / 2) / (F.col("duration") + poll_seconds),
        )
    )


def _route_cells(fixes: DataFrame) -> DataFrame:
    """Compute the mean position and progress for each route and grid cell.

    ``reporter`` is the operator that reported the fixes. ``operator_id`` is reassigned to the
    operator with the most fixes among those running the service along the same path.
    """
    means = (F.avg(name).alias(name) for name in ("lat", "lon", "progress", "duration"))
    cells = staged(
        fixes.withColumns(grid_cell(CELLS_PER_DEGREE))
        .groupBy(*ROUTE, *CELL_COLUMNS)
        .agg(F.count("*").alias("fixes"), *means)
        .withColumns(geocentric_coordinates())
        .withColumnRenamed("operator_id", "reporter")
    )
    service_key = ["reporter", "service_id"]
    busiest_operator = F.max_by("reporter", F.struct("size", "reporter")).alias(
        "operator_id"
    )
    canonical_operators = (
        cells.transform(with_group_totals, service_key, F.sum("fixes").alias("size"))
        .transform(with_group_totals, ["service_id", *CELL_COLUMNS], busiest_operator)
        .groupBy(*service_key, "operator_id")
        .agg(F.sum("fixes").alias("fixes"))
        .groupBy(*service_key)
        .agg(
            F.max_by("operator_id", F.struct("fixes", "operator_id")).alias(
                "operator_id"
            )
        )
    )
    return Lookup(canonical_operators, service_key).join(cells)


def _fit_route_polylines(cells: DataFrame) -> DataFrame:
    # The initial fit uses medians, which are robust to detours. Refinements include only cells
    # near the previous polyline, so they can use the more precise means.
    fixes = F.col("fixes")
    medians = [
        F.percentile(F.rint(coord * 20) / 20, 0.5, fixes) for coord in _point_columns()
    ]
    means = [F.sum(coord * fixes) / F.sum(fixes) for coord in _point_columns()]
    bins_per_trip = F.percentile(
        F.rint(F.col("duration") / FIRST_STRETCH.total_seconds()), 0.5, fixes
    )
    num_bins = F.greatest(bins_per_trip, F.lit(MIN_STRETCHES)).alias("stretches")
    partition_by_route = partial(in_shares, key=ROUTE, row_count=cells.count())
    vertices = staged(
        _compute_vertices(
            partition_by_route(with_group_totals(cells, ROUTE, num_bins)), medians
        )
    )
    for bin_km in STRETCH_KM:
        # Stage the projection so that no task holds both its sort and the fit's sort in memory.
        projected = staged(_project_onto_route(cells, vertices, bin_km))
        refined = staged(_compute_vertices(partition_by_route(projected), means))
        # Fall back to the previous polyline for routes whose refined fit is degenerate.
        vertices = refined.union(vertices.join(refined, ROUTE, "anti"))
    return vertices


def _compute_vertices(cells: DataFrame, centre_aggs: Point) -> DataFrame:
    """Bin cells by ``progress`` and aggregate each bin into a vertex with its cumulative ``km``."""
    route_window = Window.partitionBy(*ROUTE)
    ordered_window = route_window.orderBy("stretch")
    # Each bin counts toward at most one vertex. Even a very sparse route gets two vertices.
    min_fixes = F.least(
        F.lit(MIN_FIXES), F.ceil(F.sum("fixes").over(route_window) / MIN_STRETCHES)
    )
    capped_fixes = F.least(
        F.sum("fixes").over(ordered_window.rangeBetween(0, 0)), F.col("enough")
    )
    is_first_in_bin = F.row_number().over(ordered_window) == F.rank().over(
        ordered_window
    )
    preceding_fixes = F.sum("filled").over(
        ordered_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    vertex_index = F.floor(F.zeroifnull(preceding_fixes) / F.col("enough"))
    max_index = F.greatest(
        F.floor(F.sum("filled").over(route_window) / F.col("enough")) - 1, F.lit(1)
    )
    segment_km = _norm(_subtract(_point_columns(), _point_columns("before")))
    return (
        cells.withColumn("stretch", F.floor(F.col("progress") * F.col("stretches")))
        .withColumn("enough", min_fixes)
        .withColumn("filled", F.when(is_first_in_bin, capped_fixes))
        .withColumn("stretch", F.least(vertex_index, max_index))
        .groupBy(*ROUTE, "stretch")
        .agg(F.sum("fixes").alias("fixes"), *_alias_axes(centre_aggs))
        .withColumn("before", F.lag(F.struct(*_AXES)).over(ordered_window))
        .withColumn("point_no", F.row_number().over(ordered_window))
        .withColumn("km", F.sum(F.zeroifnull(segment_km)).over(ordered_window))
        .withColumns(
            {
                "length": F.max("km").over(route_window),
                "all_fixes": F.sum("fixes").over(route_window),
            }
        )
        .filter(F.col("length") > 0)
    )


def _build_segments(vertices: DataFrame) -> DataFrame:
    """Build polyline segments with a ``start``, length (``span``) and unit vector ``heading``."""
    displacement = _subtract(_point_columns("next"), _point_columns())
    return (
        with_next(vertices, ROUTE, [*_AXES, "km"], time="point_no")
        .withColumn("span", _norm(displacement))
        .filter(F.col("span") > 0)
        .select(
            *ROUTE,
            "point_no",
            "km",
            "length",
            "all_fixes",
            "span",
            (F.col("next.km") == F.col("length")).alias("is_last"),
            F.struct(*_AXES).alias("start"),
            F.struct(
                *_alias_axes([coord / F.col("span") for coord in displacement])
            ).alias("heading"),
        )
    )


def _project_onto_route(
    cells: DataFrame, vertices: DataFrame, bin_km: float
) -> DataFrame:
    """Set each cell's ``progress`` from the nearest point on its polyline; drop off-route cells.

    ``stretches`` is the route's number of bins of about ``bin_km``, limited by the available fixes.
    """
    length = F.col("length")
    target_bins = F.greatest(F.ceil(length / bin_km), F.lit(MIN_STRETCHES))
    max_bins = F.greatest(F.floor(F.col("all_fixes") / MIN_FIXES), F.lit(MIN_STRETCHES))
    offset = _subtract(_point_columns(), _point_columns("start"))
    heading = _point_columns("heading")
    # The first and last vertices fall short of the route's endpoints, so extend the end segments.
    lower_bound = F.when(F.col("km") == 0, -length / 8).otherwise(0)
    upper_bound = F.col("span") + F.when(F.col("is_last"), length / 8).otherwise(0)
    along_track_km = F.least(
        F.greatest(_dot(offset, heading), lower_bound), upper_bound
    )
    cross_track_km = _norm(
        _subtract(offset, [F.col("ahead") * coord for coord in heading])
    )
    return (
        cells.join(staged(_build_segments(vertices)), ROUTE)
        .withColumn("ahead", along_track_km)
        .withColumns(
            {
                "aside": cross_track_km,
                "progress": (F.col("km") + F.col("ahead")) / length,
            }
        )
        .groupBy(*ROUTE, "reporter", *CELL_COLUMNS)
        .agg(
            F.min_by("progress", "aside").alias("progress"),
            *(F.min(name).alias(name) for name in ("aside", "length", "fixes", *_AXES)),
            F.min(F.least(target_bins, max_bins)).alias("stretches"),
        )
        .filter(
            F.col("aside")
            <= F.greatest(F.lit(CORRIDOR_KM), length / F.col("stretches"))
        )
    )


def _point_columns(struct: str | None = None) -> Point:
    return [F.col(struct)[axis] if struct else F.col(axis) for axis in _AXES]


def _alias_axes(point: Point) -> Point:
    return [coord.alias(axis) for coord, axis in zip(point, _AXES)]


def _subtract(left: Point, right: Point) -> Point:
    return [a - b for a, b in zip(left, right)]


def _dot(left: Point, right: Point) -> Column:
    return sum(a * b for a, b in zip(left, right))


def _norm(vector: Point) -> Column:
    return F.sqrt(_dot(vector, vector))

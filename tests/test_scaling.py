"""Test physical plans and the code paths specific to large or skewed inputs."""

from datetime import timedelta
from random import Random
from statistics import median
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from kerbside import schemas, scratch
from kerbside.operators import decode, proximity, ranking, sequences, skew, tracks
from kerbside.operators import positions as stored
from kerbside.queries import dashboard, feed, network, vehicles
from kerbside.sources.dataset import load
from kerbside.streaming.sinks import start
from tests import awkward
from tests.support import (
    NOON,
    at,
    capture,
    frame,
    position,
    positions,
    record,
    collect_rows,
    write_parquet,
)


def get_final_plan(df) -> str:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return (plan.executedPlan() if "Adaptive" in plan.nodeName() else plan).toString()


@pytest.fixture
def odd_positions(spark, tmp_path):
    return load(spark, awkward.write_dataset(tmp_path), "stored_positions")


@pytest.mark.parametrize("hot_key_rows", [0, 1000, 3000])
def test_row_numbers_are_consecutive_across_partitions(
    spark, setting, monkeypatch, hot_key_rows
):
    monkeypatch.setattr(skew, "_PROBE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_key_rows)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(3000).withColumn("group", F.least(F.col("id") % 7, F.lit(2)))

    global_df = ranking.number_rows(df, [F.desc("id")], "place")
    per_group_df = ranking.number_rows_within(df, ["group"], ["id"], "place")

    assert global_df.rdd.getNumPartitions() > 1
    assert collect_rows(global_df, "id", "place") == [
        (row_id, 3000 - row_id) for row_id in range(3000)
    ]
    groups = [
        [row_id for row_id in range(3000) if min(row_id % 7, 2) == g] for g in range(3)
    ]
    assert collect_rows(per_group_df, "group", "place", "id", "group_rows") == [
        (group, row_number, row_id, len(members))
        for group, members in enumerate(groups)
        for row_number, row_id in enumerate(members, 1)
    ]


def test_medians_from_histograms_are_exact(spark):
    rng = Random(3)
    groups = [[rng.randrange(6) for _ in range(size)] for size in range(1, 40)]
    rows = [(group, value) for group, values in enumerate(groups) for value in values]
    histogram_df = spark.createDataFrame(rows, "g int, v int").groupBy("g", "v").count()
    median_df = ranking.with_median(histogram_df, ["g"], F.col("v"), "median").select(
        "g", "median"
    )
    assert collect_rows(median_df.distinct()) == list(enumerate(map(median, groups)))


def test_hot_key_filter_detects_skewed_plate(spark):
    df = spark.range(600_000).select(
        F.when(F.col("id") % 3 == 0, "DEFAULT")
        .otherwise(F.col("id").cast("string"))
        .alias("plate")
    )
    is_hot = skew.build_hot_key_filter(df, ["plate"])
    assert collect_rows(df.filter(is_hot).distinct()) == [("DEFAULT",)]
    assert skew.build_hot_key_filter(df.filter(~is_hot), ["plate"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("hot_rows", [0, 300_000])
def test_large_lookup_broadcasts_only_hot_keys(spark, monkeypatch, how, hot_rows):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 10)
    join_key = F.when(F.col("id") < 0, F.col("id") % 2).otherwise(
        F.nullif("id", F.lit(7))
    )
    df = spark.range(-hot_rows, 1000).select(join_key.alias("key"))
    lookup_df = spark.range(0, 1000, 2).selectExpr("id AS key", "id * 10 AS value")

    joined_df = skew.Lookup(lookup_df, ["key"]).join(df, how)

    expected_df = df.join(lookup_df, "key", how).groupBy(*joined_df.columns).count()
    actual_df = joined_df.groupBy(*joined_df.columns).count()
    assert collect_rows(actual_df) == collect_rows(expected_df)
    assert ("Broadcast" in get_final_plan(actual_df)) == bool(hot_rows)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_salts_when_hot_key_matches_exceed_broadcast_limit(
    spark, monkeypatch, how
):
    for name, value in {
        "MAX_BROADCAST_ROWS": 2,
        "_PROBE_FRACTION": 1.0,
        "HOT_KEY_ROWS": 9,
    }.items():
        monkeypatch.setattr(skew, name, value)
    df = spark.range(-200, 20).select(F.greatest("id", F.col("id") % 2).alias("key"))
    lookup_df = spark.range(30).selectExpr("id DIV 3 AS key", "id AS value")

    joined_df = skew.skew_join(df, lookup_df, ["key"], how)

    assert collect_rows(joined_df) == collect_rows(df.join(lookup_df, "key", how))
    assert "salt" in get_final_plan(joined_df) and "Broadcast" not in get_final_plan(
        joined_df
    )


def test_large_names_lookup_broadcasts_only_hot_operators(spark, samples, monkeypatch):
    baseline_df = dashboard.label_operators(spark, samples / "sf0.001")
    max_rows = max(
        count for _, count in collect_rows(baseline_df.groupBy("operator_id").count())
    )
    limits = {
        "MAX_BROADCAST_BYTES": 0,
        "MAX_BROADCAST_ROWS": 1,
        "HOT_KEY_ROWS": max_rows - 1,
    }
    for name, value in (limits | {"_PROBE_FRACTION": 1.0}).items():
        monkeypatch.setattr(skew, name, value)

    labelled_df = dashboard.label_operators(spark, samples / "sf0.001")

    assert collect_rows(labelled_df) == collect_rows(
        baseline_df
    ) and "SortMergeJoin" not in get_final_plan(baseline_df)
    assert "BroadcastHashJoin" in get_final_plan(
        labelled_df
    ) and "xxhash64" in get_final_plan(labelled_df)


@pytest.mark.parametrize("streaming", [False, True])
def test_only_oversized_captures_are_repartitioned(spark, tmp_path, setting, streaming):
    cores = spark.sparkContext.defaultParallelism
    oversized_count = 3 * decode.LARGE_CAPTURE_THRESHOLD
    sizes = [oversized_count] + [decode.LARGE_CAPTURE_THRESHOLD] + [600] * 5 * cores
    for capture_id, size in enumerate(sizes):
        captures = [capture(capture_id, [record()] * size)]
        write_parquet(
            tmp_path / "feed" / f"{capture_id}.parquet", captures, schemas.CAPTURES
        )
    setting("spark.sql.files.maxPartitionBytes", "1m")
    batches = []

    def read_records(reader):
        captures_df = reader.schema(schemas.CAPTURES).parquet(str(tmp_path / "feed"))
        tagged_df = captures_df.withColumn("home", F.spark_partition_id())
        return decode.type_fields(decode.explode_records(tagged_df, "home")).filter(
            "complete"
        )

    def count_shuffled(records_df):
        shuffled_df = records_df.withColumn("task", F.spark_partition_id()).filter(
            "task <> home"
        )
        batches.append(collect_rows(shuffled_df.groupBy("capture_id", "task").count()))

    if streaming:
        start(
            read_records(spark.readStream), count_shuffled, tmp_path / "checkpoint"
        ).awaitTermination()
    else:
        count_shuffled(read_records(spark.read))

    [(captures, _, record_counts)] = (zip(*batch) for batch in batches)
    assert set(captures) == {0} and sum(record_counts) == oversized_count
    assert max(record_counts) < oversized_count or cores == 1


def test_sampling_shuffles_full_rows_only_for_selected_keys(spark, samples):
    plan = get_final_plan(dashboard.sample_positions(spark, samples / "sf0.01"))
    probe_side, build_side = plan[plan.index("BroadcastHashJoin") :].split(
        "BroadcastQueryStage"
    )
    assert (
        "Exchange" not in probe_side
        and "plate" in probe_side
        and "plate" not in build_side
    )


def test_salting_hot_cells_preserves_service_overlap(odd_positions, monkeypatch):
    expected = collect_rows(proximity.compute_service_overlap(odd_positions))
    monkeypatch.setattr(proximity, "SERVICES_PER_TASK", 1)
    assert (
        expected
        and collect_rows(proximity.compute_service_overlap(odd_positions)) == expected
    )


def test_oversized_capture_is_decoded_by_multiple_tasks(spark):
    size = 20_000
    cores = spark.sparkContext.defaultParallelism
    rows = [
        capture(0, [record()] * size),
        *(capture(n + 1, [record()]) for n in range(cores)),
    ]
    decoded_df = decode.decode_positions(frame(spark, rows, schemas.CAPTURES))
    rows_per_task = [
        row[1] for row in decoded_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == size + cores
    assert max(rows_per_task) < size or cores == 1


def test_preaggregating_hot_plates_preserves_tracks(odd_positions, monkeypatch):
    expected = collect_rows(tracks.build_tracks(odd_positions, "state", "lat"))
    monkeypatch.setattr(skew, "_PROBE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 105)
    preaggregated_df = tracks.build_tracks(odd_positions, "state", "lat")
    assert "partial_max" in get_final_plan(preaggregated_df)
    assert collect_rows(preaggregated_df) == expected


def test_trip_aggregation_shuffles_by_plate_only_once(odd_positions):
    plan = get_final_plan(tracks.service_trips(odd_positions))
    shuffles = [line for line in plan.splitlines() if "Exchange " in line]
    assert ["plate" in shuffle for shuffle in shuffles] == [False, False, True]
    assert "HashAggregate(keys=[plate" not in plan and "Broadcast" not in plan


def test_trips_count_distinct_buses_despite_duplicates_and_nulls(spark):
    def make_trip(plate, *minutes, **overrides):
        return [position(at(minute), plate, **overrides) for minute in minutes]

    rows = (
        make_trip("A", 0, 10)
        + make_trip("A", 20, 30, direction="R")
        + make_trip("A", 40, 50, 60)
    )
    rows += (
        2 * make_trip("B", 0, 10)
        + make_trip("B", 20, service_id=None)
        + make_trip("B", 30, 40, 55)
    )
    rows += make_trip("C", 0, 10, operator_id=None) + make_trip(
        "D", 0, 10, direction=None
    )
    rows += (
        make_trip(None, 0, 10)
        + make_trip("", 0, 10)
        + make_trip("E", 0)
        + [position(None, "A")]
    )

    assert collect_rows(tracks.service_trips(positions(spark, rows))) == [
        (None, "101", "I", NOON.date(), 1, 1, 10.0),
        (2, "101", "I", NOON.date(), 4, 2, 15.0),
        (2, "101", "R", NOON.date(), 1, 1, 10.0),
    ]
    assert collect_rows(tracks.service_trips(positions(spark, []))) == []


@pytest.mark.parametrize("max_gap", [None, timedelta(minutes=20)])
def test_collapsed_runs_match_with_and_without_measures(spark, max_gap):
    rng = Random(5)
    timestamps = [None, *map(at, range(0, 200, 10))]
    series = [
        (key, ts, rng.choice(["a", "a", "a", "b", None]))
        for key in [None, *range(60)]
        for ts in rng.sample(timestamps, rng.choice([1, 2, 12, len(timestamps)]))
    ]
    df = spark.createDataFrame(
        series, "key int, snapshot_ts timestamp_ntz, kind string"
    )

    baseline_df = sequences.collapse_runs(df, ["key"], ["kind"], max_gap)
    measures_df = sequences.collapse_runs(
        df, ["key"], ["kind"], max_gap, {"n": (F.sum, F.lit(1))}
    )

    assert baseline_df.dtypes == measures_df.drop("n").dtypes
    assert collect_rows(baseline_df) == collect_rows(measures_df.drop("n"))


@pytest.mark.parametrize("limit", [0, stored.MAX_BROADCAST_CAPTURES])
def test_removes_duplicates_with_and_without_broadcast(
    odd_positions, monkeypatch, setting, limit
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(stored, "MAX_BROADCAST_CAPTURES", limit)
    deduped_df = stored.deduplicate_records(odd_positions, "plate")
    assert ("Broadcast" in get_final_plan(deduped_df)) == bool(limit)
    assert collect_rows(deduped_df) == sorted(
        set(collect_rows(odd_positions, *deduped_df.columns))
    )


def test_bunching_avoids_pairwise_comparison_in_dense_cluster(spark):
    # Comparing these buses pairwise would take ten billion distance calculations.
    cluster_df = (
        positions(spark, [position(NOON)])
        .withColumn("bus", F.explode(F.sequence(F.lit(1), F.lit(100_000))))
        .withColumns(
            {"plate": F.col("bus").cast("string"), "lat": 10 + F.col("bus") / 1e9}
        )
    )
    boundary_rows = [
        position(NOON, "near", lat=10.0018),
        position(NOON, "far", lat=9.9982),
    ]
    buses_df = cluster_df.drop("bus").unionByName(positions(spark, boundary_rows))
    assert collect_rows(
        proximity.compute_bus_bunching(buses_df), "observations", "bunched"
    ) == [(100_002, 100_001)]


def test_service_overlap_avoids_all_pairs_join_on_hub_cell(spark):
    # Each service has four cells: the hub, and three that it shares with just one other service.
    visits_df = spark.range(4 * 60_000).selectExpr(
        "'moving' AS state",
        "string(id DIV 4) AS service_id",
        "double(id % 4 + 1) AS lat",
        "IF(id % 4 = 0, 0, (id DIV 8 + 0.5D) / 200) AS lon",
    )
    assert collect_rows(
        proximity.compute_service_overlap(visits_df).groupBy("jaccard").count()
    ) == [(1.0, 30_000)]


def test_decoding_parses_each_value_once_and_shuffles_only_counts(
    spark, samples, setting
):
    setting("spark.sql.files.maxPartitionBytes", "2048")
    setting("spark.sql.files.openCostInBytes", "0")
    plan = get_final_plan(feed.fleet_metrics(spark, samples / "sf0.01"))
    assert plan.count("split(") == 1
    assert plan.count("Exchange ") == 1


def test_records_are_split_once_after_union(spark, tmp_path):
    path = write_parquet(
        tmp_path / "feed.parquet", [capture(1, [record()])], schemas.CAPTURES
    )
    decoded_df = decode.decode_positions(spark.read.parquet(path))
    downstream, upstream = (
        decoded_df._jdf.queryExecution().executedPlan().toString().split("Union")
    )
    assert downstream.count("split(") == 1 and "split(" not in upstream
    assert collect_rows(decoded_df, "plate", "speed_now") == [("BUS1", 30.0)]


@pytest.mark.parametrize(
    "query",
    ["gps_jumps", "stopped_spells", "vehicle_assignments", "vehicle_daily_distance"],
)
def test_track_queries_shuffle_once(spark, samples, query):
    assert (
        get_final_plan(getattr(vehicles, query)(spark, samples / "sf0.01")).count(
            "Exchange "
        )
        == 1
    )


@pytest.mark.parametrize(
    "query", [vehicles.window_activity, dashboard.top_services_by_fleet]
)
def test_time_filters_are_pushed_down_to_parquet_scan(spark, samples, setting, query):
    setting("spark.sql.maxMetadataStringLength", "1000")
    assert "GreaterThanOrEqual(snapshot_ts" in get_final_plan(
        query(spark, samples / "sf0.001")
    )


@pytest.mark.parametrize(
    "query", [dashboard.snapshot_leaderboard, network.travel_time_reach]
)
def test_results_survive_executor_loss(spark, samples, query):
    result_df = query(spark, samples / "sf0.001")
    expected = collect_rows(result_df)

    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in list(spark.sparkContext._jsc.getPersistentRDDs().values()):
        cached_rdd.unpersist(True)

    assert expected and collect_rows(result_df) == expected


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_staging_writes_to_shared_dir_and_cleans_up_on_exit(spark):
    with scratch.staging(spark.range(3)) as df:
        assert all(
            scratch.get_shared_dir(spark).split(":")[-1] in f for f in df.inputFiles()
        )
        assert df.count() == 3
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        df.collect()


@pytest.mark.parametrize("length, is_broadcast", [(10, True), (100_000, False)])
def test_skew_join_broadcasts_only_within_byte_limit(
    spark, monkeypatch, length, is_broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 100)
    df = spark.range(200_000).selectExpr("id % 2 AS key")
    lookup_df = spark.range(2).selectExpr(
        "id AS key", f"repeat('x', {length} + id) AS text"
    )

    joined_df = skew.skew_join(df, lookup_df, ["key"]).agg(F.count("text"))

    assert ("BroadcastHashJoin" in get_final_plan(joined_df)) == is_broadcast
    assert collect_rows(joined_df) == [(200_000,)]

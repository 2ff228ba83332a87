"""Compare sketch estimates of retained, gained and lost buses with exact synthetic plate sets."""

from math import sqrt

from pyspark.sql import functions as F

from kerbside.functions.clock import DAY, timestamp_ntz_literal
from kerbside.operators.churn import (
    SKETCH_BITS,
    core_fleet,
    daily_fleet_sketches,
    fleet_churn,
)
from tests.support import NOON, at, position, positions, collect_rows


def test_small_fleet_counts_are_exact_and_inactive_day_churns_all_buses(spark):
    plates_by_day = {0: ["A", "B", "B", ""], 1: ["B", "C", "D"], 3: ["B", "D"]}
    rows = [
        position(at(days=day), plate)
        for day, plates in plates_by_day.items()
        for plate in plates
    ]
    sketches = daily_fleet_sketches(positions(spark, rows))

    assert [row[1:] for row in collect_rows(fleet_churn(sketches.union(sketches)))] == [
        (at(days=1).date(), 3, 1, 2, 1),
        (at(days=2).date(), 0, 0, 0, 3),
        (at(days=3).date(), 2, 0, 2, 0),
    ]
    assert at(days=3).weekday() == 0
    assert collect_rows(fleet_churn(sketches, days=7)) == [
        ("101", at(days=3).date(), 2, 2, 0, 2)
    ]
    assert collect_rows(core_fleet(sketches.union(sketches))) == [("101", 3, 4, 1)]


def test_large_fleet_estimates_are_within_four_standard_errors(spark):
    daily_ids = [range(0, 120_000), range(40_000, 200_000), range(45_000, 200_000)]
    active_flags = F.array(
        *(F.col("id").between(ids.start, ids.stop - 1) for ids in daily_ids)
    )
    active_df = (
        spark.range(200_000).select("id", F.posexplode(active_flags)).filter("col")
    )
    key_columns = {"plate": F.hex("id"), "service_id": F.lit("X100")}
    sketches = daily_fleet_sketches(
        active_df.withColumns(
            key_columns
            | {"snapshot_ts": timestamp_ntz_literal(NOON) + F.col("pos") * DAY}
        )
    )

    def is_close(estimate, exact_ids):
        return abs(estimate - len(exact_ids)) <= 4 * sqrt(
            len(exact_ids) * 200_000 / 2**SKETCH_BITS
        )

    id_sets = [set(ids) for ids in daily_ids]
    for row, previous, current in zip(
        collect_rows(fleet_churn(sketches)), id_sets[:-1], id_sets[1:], strict=True
    ):
        assert all(
            map(
                is_close,
                row[2:],
                (current, current & previous, current - previous, previous - current),
            )
        )
    [(_, _, total_buses, core_buses)] = collect_rows(core_fleet(sketches))
    assert is_close(total_buses, set.union(*id_sets)) and is_close(
        core_buses, set.intersection(*id_sets)
    )
    assert sketches.agg(F.max(F.length("sketch"))).first()[0] < 70_000

"""Check that a store's incremental row counts match a full recount on synthetic positions."""

from kerbside.sources import counts
from kerbside.sources.stores import open_position_store
from kerbside.sources.table import Table
from tests.support import at, position, positions, collect_rows


def test_counts_are_appended_incrementally_and_compacted_periodically(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(counts, "MAX_APPENDS", 2)
    store = open_position_store(spark, tmp_path / "store")
    path = tmp_path / "counts"

    def append_positions(*operator_ids):
        return store.append(
            positions(spark, [position(at(), operator_id=n) for n in operator_ids])
        )

    def get_count_segments():
        return Table(spark, path).segments

    operator_counts = counts.OperatorCounts(store, path)
    first_append = append_positions(1, 1, 2)
    assert collect_rows(operator_counts.current()) == [(1, 2), (2, 1)]
    [first_segment] = get_count_segments()

    append_positions(2)
    store.rewrite(first_append, None)
    assert collect_rows(operator_counts.current()) == [(2, 1)]
    segments = get_count_segments()
    assert segments[0] == first_segment and segments[1].rows == 1

    reloaded_counts = counts.OperatorCounts(store, path)
    assert (
        collect_rows(reloaded_counts.current()) == [(2, 1)]
        and get_count_segments() == segments
    )

    append_positions(2, 3)
    assert collect_rows(reloaded_counts.current()) == [(2, 2), (3, 1)]
    assert [segment.rows for segment in get_count_segments()] == [3]

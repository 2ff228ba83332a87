"""Test the write plan for copying a store's segments to plain Parquet."""

from pyspark.sql import DataFrameWriter

from kerbside import schemas
from kerbside.plans.maintenance import import_history
from kerbside.sources.plain import update_plain_copy
from tests.support import at, frame, make_metric, collect_rows


def test_segments_are_copied_without_sorting(spark, tmp_path, monkeypatch):
    rows = [
        make_metric(at(days=-day), operator, 5, 1)
        for day in range(20)
        for operator in range(3)
    ]
    store = import_history(frame(spark, rows, schemas.METRICS), tmp_path / "history")
    original_conf = spark.conf.getAll
    original_write = DataFrameWriter.parquet
    plans = []

    def write_and_explain(writer, path, **options):
        original_write(writer, path, **options)
        session = writer._df.sparkSession
        views = {"target": session.read.parquet(path), "source": writer._df}
        plans.append(
            session.sql("EXPLAIN INSERT INTO {target} TABLE {source}", **views).first()[
                0
            ]
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_explain)
    plain_copy = update_plain_copy(store, f"{tmp_path}/plain", schemas.METRICS.names)

    assert collect_rows(spark.read.parquet(plain_copy.folder)) == collect_rows(
        store.read(), *schemas.METRICS.names
    )
    assert plans and all("WriteFiles" in plan and "Sort" not in plan for plan in plans)
    assert spark.conf.getAll == original_conf

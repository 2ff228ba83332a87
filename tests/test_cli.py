"""End-to-end CLI tests covering the lifecycle of a deployment."""

import json

import pytest

from kerbside import schemas
from kerbside.cli import main
from tests.support import NOON, at, make_poll, position, record, write_parquet


def test_pipeline_runs_from_landing_files_to_dashboard_export(spark, tmp_path, capsys):
    landing = tmp_path / "landing"
    home = tmp_path / "home"
    landing.mkdir()
    payload = {
        "fecha_consulta": "20260508120000",
        "posiciones": [record(), record([0], "B"), ""],
    }
    (landing / "1.json").write_text(json.dumps(payload))
    (tmp_path / "routes.csv").write_text(
        "row_no,service_id,operator_name\n1,101,Northline\n"
    )
    feed_args = f"--home {home} --feed {landing} --layout json"
    catalog_args = f"--catalog {tmp_path}/routes.csv --catalog-format csv"

    def run(command: str) -> str:
        main(command.split())
        return capsys.readouterr().out

    assert "2 - Northline" in run(
        f"cold-start {feed_args} {catalog_args} --as-of 2026-05-08T12:05"
    )
    assert "kept" in run(f"names --home {home} --keep-known")
    assert "too_short" in run(f"quarantine {feed_args}")

    (landing / "2.json").write_text(json.dumps(payload | {"posiciones": [record()]}))
    run(f"stream {feed_args}")
    run(f"backfill {feed_args}")
    run(f"maintain compact --home {home}")
    assert str(home / "positions") in run(f"unused {home}/positions")
    run(f"dashboard --home {home} --as-of 2026-05-08T12:05 --operators 2")
    run(f"read {home}/dashboard/fleet_kpis --output {tmp_path}/kpis")
    assert tuple(spark.read.parquet(f"{tmp_path}/kpis").first()) == (
        1,
        1,
        0,
        1,
        100.0,
        5,
    )


def test_imported_stores_ingest_captures_and_queries_run_by_name(
    spark, samples, tmp_path, capsys
):
    data_dir = samples / "sf0.001"
    store_args = f"--positions {data_dir}/stored_positions.parquet --history {data_dir}/metrics_history.parquet"
    main(f"import --home {tmp_path} {store_args}".split())
    main(f"capture --home {tmp_path} --feed {data_dir}/feed_snapshots.parquet".split())
    job_output = set(capsys.readouterr().out.splitlines())

    main(f"query capture_run {data_dir}".split())

    assert set(capsys.readouterr().out.splitlines()) < job_output
    main(f"views --home {tmp_path} --views {data_dir}/dashboard_views.parquet".split())
    main(f"publish --home {tmp_path} --as-of 2026-06-17T12:05".split())
    output_dirs = [line.split()[1] for line in capsys.readouterr().out.splitlines()]
    assert (
        len(output_dirs) == 7 + 11 and not spark.read.parquet(output_dirs[0]).isEmpty()
    )


def test_query_accepts_as_of_only_when_supported(spark, samples, capsys):
    main(f"query data_staleness {samples}/sf0.001 --as-of 2026-06-16T11:00".split())
    assert " -60|" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="takes no as_of"):
        main(f"query gps_jumps {samples}/sf0.001 --as-of 2026-06-16T11:00".split())


def test_monitors_run_from_cli(spark, tmp_path, capsys, setting):
    setting("spark.sql.shuffle.partitions", 1)
    landing = tmp_path / "landing"
    home_arg = f"--home {tmp_path}/home"
    landing.mkdir()
    (landing / "1.json").write_text("no JSON")
    for capture_id, (time, plate) in enumerate([(NOON, "QUIET"), (at(40), "BUSY")], 2):
        payload = make_poll(capture_id, time, {"plate": plate}) | {"landed_ts": None}
        (landing / f"{capture_id}.json").write_text(json.dumps(payload))
    write_parquet(
        tmp_path / "positions" / "1.parquet", [position(at(-10))], schemas.POSITIONS
    )

    def run(command: str) -> str:
        main(command.split())
        return capsys.readouterr().out.strip()

    feed_args = f"{home_arg} --feed {landing} --layout json"
    assert "bad_json" in run(f"read {run(f'watch outages {feed_args}')}")
    assert "QUIET" in run(f"read {run(f'watch silences {feed_args}')}")
    assert "transmissions" in run(f"read {run(f'watch fixes {feed_args}')}/counts")
    store_args = f"{tmp_path}/positions {run(f'history {feed_args}')}"
    findings = run(
        f"reconcile {store_args} {home_arg} --complete-through 2026-05-08T12:00"
    )
    assert findings.count("no_metrics") == findings.count("no_positions") == 1

"""Test operator name resolution by vote, the names JSON file and the service catalog."""

import csv
import json
from pathlib import Path

import pytest

from kerbside import schemas
from kerbside.plans.naming import name_operators, refresh_operator_names
from kerbside.sources.catalog import scan_service_catalog
from kerbside.sources.names import scan_operator_names, write_operator_names
from tests.support import frame, sort_rows, position, collect_rows, write_parquet

CATALOG = [
    (1, " 101 ", "Alpha"),
    (2, "102", "Gamma"),
    (3, "102", "Beta"),
    (5, "103", "Beta"),
    (6, "201", "Zeta"),
    (7, "202", "Delta"),
    (8, "0301", 'Says "hi",\nLtd.'),
]

EDGE_CASE_NAMES = {
    -4: "Ñandú 🚍",
    2: 'a"b\\c',
    10: "",
    11: None,
    12: " x,}\n{",
    2**63 - 1: "\u2028",
}


@pytest.fixture
def inputs(tmp_path):
    services_by_operator = {
        2: ["101", "101", "101", "102", "103"],
        4: ["201", "202"],
        5: ["102", "101", "101 "],
        99: ["999"],
    }
    rows = [
        position(operator_id=operator_id, service_id=service_id)
        for operator_id, service_ids in services_by_operator.items()
        for service_id in service_ids
    ]
    return (
        write_parquet(tmp_path / "positions.parquet", rows, schemas.POSITIONS),
        str(tmp_path / "names.json"),
        write_parquet(tmp_path / "catalog.parquet", CATALOG, schemas.SERVICE_CATALOG),
    )


def published(path) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def test_each_raw_service_id_votes_once_and_first_candidate_wins_ties(spark, inputs):
    names = collect_rows(name_operators(spark, *inputs))
    assert names == [
        (2, "Beta", 5),
        (4, "Zeta", 2),
        (5, "Alpha", 3),
        (99, "Operator 99", 1),
    ]
    assert published(inputs[1]) == {
        "2": "Beta",
        "4": "Zeta",
        "5": "Alpha",
        "99": "Operator 99",
    }


def test_missing_catalog_overwrites_names_file_with_placeholders(
    spark, inputs, tmp_path
):
    store_path, names_path, _ = inputs
    Path(names_path).write_text('{"2": "Known", "7": "Gone"}')
    name_operators(spark, store_path, names_path, str(tmp_path / "nowhere"))
    assert published(names_path) == {
        str(op_id): f"Operator {op_id}" for op_id in (2, 4, 5, 99)
    }


def test_refresh_upserts_in_place_and_preserves_known_names(spark, inputs):
    Path(inputs[1]).write_text('{"2": "Old", "4": "Zeta", "7": null, "99": "Known"}')
    assert collect_rows(refresh_operator_names(spark, *inputs)) == [
        (2, "Beta", "Old", "updated"),
        (4, "Zeta", "Zeta", "kept"),
        (5, "Alpha", None, "inserted"),
        (7, "Operator 7", None, "updated"),
        (99, "Known", "Known", "kept"),
    ]
    assert (
        collect_rows(refresh_operator_names(spark, *inputs[:2]), "action")
        == [("kept",)] * 5
    )


def test_edge_case_names_round_trip_and_each_write_overwrites(spark, tmp_path):
    path = tmp_path / "new" / "names.json"
    for names in (EDGE_CASE_NAMES, {}, {1: "only"}, EDGE_CASE_NAMES):
        write_operator_names(frame(spark, names.items(), schemas.OPERATOR_NAMES), path)
        assert published(path) == {str(op_id): name for op_id, name in names.items()}
        assert collect_rows(scan_operator_names(spark, path)) == sort_rows(
            names.items()
        )
    assert "Ñandú 🚍" in path.read_text(encoding="utf-8")


def test_names_file_is_readable_after_manual_edit(spark, tmp_path):
    path = tmp_path / "names.json"
    write_operator_names(frame(spark, [(1, "old")], schemas.OPERATOR_NAMES), path)
    path.write_text(path.read_text().replace("old", "new"))
    assert collect_rows(scan_operator_names(spark, path)) == [(1, "new")]


def test_multi_partition_write_produces_single_json_object(spark, tmp_path):
    names_df = spark.range(100_000).selectExpr(
        "id AS operator_id", "uuid() AS operator_name"
    )
    write_operator_names(names_df, tmp_path / "names.json")
    assert list(published(tmp_path / "names.json")) == [
        str(op_id) for op_id in range(100_000)
    ]


@pytest.mark.parametrize("indent", [None, 0, 2])
def test_reads_json_from_other_writers(spark, tmp_path, indent):
    (tmp_path / "names.json").write_text(json.dumps(EDGE_CASE_NAMES, indent=indent))
    names_df = scan_operator_names(spark, tmp_path / "names.json")
    assert collect_rows(names_df) == sort_rows(EDGE_CASE_NAMES.items())


def test_reads_any_json_layout_and_keeps_last_value_per_id(spark, tmp_path):
    path = tmp_path / "names.json"
    assert scan_operator_names(spark, path).isEmpty()
    path.write_text(
        '\n{"2":\n"old", "3"\n: "gone"\n,"2": "new", "3": null, "4": "a", "04": "b"}\n'
    )
    assert collect_rows(scan_operator_names(spark, path)) == [
        (2, "new"),
        (3, None),
        (4, "b"),
    ]


@pytest.mark.parametrize(
    "content", ['{"2": "cut sho', '{\n"2": "a",\n', '{"2": "a"} {', "", "[]"]
)
def test_malformed_names_file_raises(spark, tmp_path, content):
    (tmp_path / "names.json").write_text(content)
    with pytest.raises(Exception, match="not one whole JSON object"):
        scan_operator_names(spark, tmp_path / "names.json").collect()


def test_write_refuses_to_overwrite_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_operator_names(frame(spark, [(1, "a")], schemas.OPERATOR_NAMES), tmp_path)


def test_csv_catalog_preserves_codes_and_names_verbatim(spark, tmp_path):
    with open(tmp_path / "routes.csv", "w", newline="") as csv_file:
        csv.writer(csv_file).writerows([schemas.SERVICE_CATALOG.names, *CATALOG])
    assert (
        collect_rows(scan_service_catalog(spark, tmp_path / "routes.csv", "csv"))
        == CATALOG
    )


def test_generates_row_numbers_for_official_catalog_csv(spark, tmp_path):
    (tmp_path / "routes.csv").write_text(
        "CLI_DSC,NOTE,SERVICIO_DECO\nOld,x,007\nNew,,007\n,,8\n"
    )
    catalog_df = scan_service_catalog(spark, tmp_path / "routes.csv", "csv")
    assert collect_rows(catalog_df) == [
        (1, "007", "Old"),
        (2, "007", "New"),
        (3, "8", None),
    ]

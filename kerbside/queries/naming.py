"""Queries on operator names and the route catalog."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import naming
from kerbside.plans.naming import name_operators, refresh_operator_names
from kerbside.scratch import create_scratch_dir
from kerbside.sources import catalog
from kerbside.sources.dataset import load, get_table_path
from kerbside.sources.names import scan_operator_names, write_operator_names


def infer_operator_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and publish each operator's name by plurality vote of its services' catalog matches."""
    return name_operators(
        spark,
        get_table_path(data_dir, "stored_positions"),
        _scratch_names_path(spark),
        get_table_path(data_dir, "service_catalog"),
    )


def placeholder_operator_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placeholder names that the naming job publishes when the catalog is missing."""
    names_path = _scratch_names_path(spark)
    missing_catalog_path = f"{create_scratch_dir(spark, 'catalog')}/routes.parquet"
    name_operators(
        spark,
        get_table_path(data_dir, "stored_positions"),
        names_path,
        missing_catalog_path,
    )
    return scan_operator_names(spark, names_path)


def merge_operator_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly inferred names into the current ones, publish them and return the changes."""
    return refresh_operator_names(
        spark,
        get_table_path(data_dir, "stored_positions"),
        _scratch_names_path(spark),
        get_table_path(data_dir, "service_catalog"),
        previous_path=get_table_path(data_dir, "operator_names"),
    )


def operator_names_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current names as the dashboard's JSON file and read it back."""
    names_path = _scratch_names_path(spark)
    write_operator_names(load(spark, data_dir, "operator_names"), names_path)
    return scan_operator_names(spark, names_path)


def scan_service_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the official route catalog without cleaning it, with service codes as strings."""
    path = get_table_path(data_dir, "service_catalog")
    service_catalog = catalog.scan_service_catalog(spark, path)
    if service_catalog is None:
        raise FileNotFoundError(path)
    return service_catalog


def clean_service_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim service codes and deduplicate the catalog to one company per code."""
    return naming.clean_catalog(scan_service_catalog(spark, data_dir))


def operator_service_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct operator-service pairs and the first occurrence of each."""
    return naming.operator_service_pairs(_load_positions(spark, data_dir)).drop(
        "records"
    )


def fleet_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of operators, services and their pairs in the position store."""
    return naming.count_fleet_cardinalities(_load_positions(spark, data_dir))


def match_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join operator-service pairs to the catalog; each match is one vote for the listed company."""
    pairs = operator_service_pairs(spark, data_dir)
    return naming.match_catalog(pairs, scan_service_catalog(spark, data_dir))


def vote_operator_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-voted name for each operator with at least one vote."""
    return naming.vote_operator_name(match_catalog(spark, data_dir))


def operator_name_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vote counts for each operator's candidate names."""
    return naming.operator_name_votes(match_catalog(spark, data_dir))


def records_per_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored positions per operator, labelled with its current name."""
    names = load(spark, data_dir, "operator_names")
    return naming.count_records_per_operator(_load_positions(spark, data_dir), names)


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile services with the catalog to find unlisted, unobserved or multi-operator ones."""
    service_catalog = scan_service_catalog(spark, data_dir)
    return naming.catalog_coverage(_load_positions(spark, data_dir), service_catalog)


def _load_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "stored_positions")


def _scratch_names_path(spark: SparkSession) -> str:
    return f"{create_scratch_dir(spark, 'naming')}/names.json"

"""The naming job: infer operator names and publish the names file."""

import logging

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import naming
from kerbside.scratch import checkpoint_dataframe
from kerbside.sources.catalog import scan_service_catalog
from kerbside.sources.names import scan_operator_names, write_operator_names
from kerbside.sources.stores import scan_positions

log = logging.getLogger(__name__)


def name_operators(
    spark: SparkSession,
    positions_path: str,
    names_path: str,
    catalog_path: str | None = None,
    catalog_format: str = "parquet",
) -> DataFrame:
    """Infer a name for every operator in the position store and overwrite the names file.

    Without a catalog every name is a placeholder. Returns the names with their ``records`` counts.
    """
    pairs, catalog = _load_pairs_and_catalog(
        spark, positions_path, catalog_path, catalog_format
    )
    return _publish_names(naming.infer_operator_names(pairs, catalog), names_path)


def refresh_operator_names(
    spark: SparkSession,
    positions_path: str,
    names_path: str,
    catalog_path: str | None = None,
    catalog_format: str = "parquet",
    previous_path: str | None = None,
) -> DataFrame:
    """Merge newly inferred names with the existing ones and write them to ``names_path``.

    Existing names are read from ``previous_path`` if given, otherwise from ``names_path``. Unlike
    ``name_operators``, this preserves known names of operators with no votes. Returns the changes.
    """
    pairs, catalog = _load_pairs_and_catalog(
        spark, positions_path, catalog_path, catalog_format
    )
    previous_names = scan_operator_names(spark, previous_path or names_path)
    return _publish_names(
        naming.merge_operator_names(previous_names, pairs, catalog), names_path
    )


def _load_pairs_and_catalog(
    spark: SparkSession,
    positions_path: str,
    catalog_path: str | None,
    catalog_format: str,
) -> tuple[DataFrame, DataFrame | None]:
    pairs = checkpoint_dataframe(
        naming.operator_service_pairs(scan_positions(spark, positions_path))
    )
    counts = naming.count_fleet_cardinalities(pairs).first()
    log.info("found %d operators and %d services", counts.operators, counts.services)
    catalog = (
        scan_service_catalog(spark, catalog_path, catalog_format)
        if catalog_path
        else None
    )
    if catalog is None:
        log.info("there is no route catalog, so no name gets a vote")
    return pairs, catalog


def _publish_names(names: DataFrame, names_path: str) -> DataFrame:
    # Checkpoint first: the lineage may include the file that is about to be overwritten.
    names = checkpoint_dataframe(names)
    write_operator_names(names, names_path)
    return names

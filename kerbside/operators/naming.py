"""Look up operator names and infer them from the official route catalog.

The feed identifies an operator only by ID. The catalog maps each route to a company, so an
operator's name is inferred by plurality vote over the routes that its buses report.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.parsing import strip_space
from kerbside.operators.ranking import number_rows_within
from kerbside.operators.skew import join_with_size_stats, with_group_totals
from kerbside.schemas import RECORD_KEY


def placeholder_name(prefix: str = "Operator") -> Column:
    """Build the fallback name for an operator whose name is unknown."""
    return F.concat_ws(" ", F.lit(prefix), "operator_id")


def label_operators(
    df: DataFrame, names: DataFrame, style: str = "id_name"
) -> DataFrame:
    """Add each row's operator name in one of three styles.

    ``id_name`` adds ``operator_label``, as in ``7 - Northline`` or ``7 - Unknown``. ``short`` and
    ``long`` add ``operator_name`` and fall back to ``Op 7`` and ``Operator 7`` respectively.

    The ``names`` table grows with the network. Once it is too large to broadcast, ``df`` is
    shuffled, except for the rows of the largest operators (the skewed keys).
    """
    joined = join_with_size_stats(
        df, names.select("operator_id", "operator_name"), ["operator_id"], "left"
    )
    if style == "id_name":
        label = F.concat_ws(
            " - ", "operator_id", F.coalesce("operator_name", F.lit("Unknown"))
        )
        return joined.withColumn("operator_label", label).drop("operator_name")
    if style not in ("short", "long"):
        raise ValueError(f"unknown label style {style!r}")
    fallback = placeholder_name("Op") if style == "short" else placeholder_name()
    return joined.withColumn("operator_name", F.coalesce("operator_name", fallback))


def clean_catalog(catalog: DataFrame) -> DataFrame:
    """Deduplicate the catalog by trimmed service code, keeping the last row in the sheet."""
    return (
        catalog.filter(F.col("service_id").isNotNull())
        .groupBy(strip_space(F.col("service_id")).alias("service_id"))
        .agg(
            F.max_by("operator_name", "row_no").alias("operator_name"),
            F.max("row_no").alias("row_no"),
            F.count("*").alias("versions"),
        )
    )


def operator_service_pairs(positions: DataFrame) -> DataFrame:
    """Return the earliest record key and the record count per operator and raw service code.

    This is the only scan of the positions that name inference needs.
    """
    first_record = F.min(F.struct(*RECORD_KEY))
    return positions.groupBy("operator_id", "service_id").agg(
        first_record["capture_id"].alias("first_capture_id"),
        first_record["record_pos"].alias("first_record_pos"),
        F.count("*").alias("records"),
    )


def count_fleet_cardinalities(df: DataFrame) -> DataFrame:
    """Return exact distinct counts of operators, services and pairs, given positions or pairs."""
    pairs = df.select("operator_id", "service_id").distinct()
    return pairs.agg(
        F.count_distinct("operator_id").alias("operators"),
        F.count_distinct("service_id").alias("services"),
        F.count("*").alias("pairs"),
    )


def match_catalog(pairs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join pairs to non-null catalog names on the trimmed service code. Each match is one vote."""
    catalog_names = (
        clean_catalog(catalog)
        .filter(F.col("operator_name").isNotNull())
        .select(F.col("service_id").alias("code"), "operator_name")
    )
    keyed_pairs = pairs.withColumn("code", strip_space(F.col("service_id")))
    return keyed_pairs.join(catalog_names, "code").drop("code")


def vote_operator_name(matches: DataFrame) -> DataFrame:
    """Select the name with the most votes per operator, breaking ties by first occurrence."""
    sort_key = F.struct(-F.col("votes"), "first_vote")
    return (
        _count_votes(matches)
        .groupBy("operator_id")
        .agg(F.min_by("operator_name", sort_key).alias("operator_name"))
    )


def operator_name_votes(matches: DataFrame) -> DataFrame:
    """Return the vote counts behind ``vote_operator_name``, to review close or contested results."""
    sort_order = [F.desc("votes"), "first_vote"]
    ranked = number_rows_within(
        _count_votes(matches), ["operator_id"], sort_order, "rank_no"
    )
    return with_group_totals(
        ranked, ["operator_id"], F.sum("votes").alias("turnout")
    ).select(
        "operator_id",
        "operator_name",
        "votes",
        (F.col("votes") / F.col("turnout")).alias("vote_share"),
        F.col("rank_no").cast("int"),
    )


def infer_operator_names(
    pairs: DataFrame, catalog: DataFrame | None = None
) -> DataFrame:
    """Return each observed operator with its inferred or placeholder name and its record count."""
    operators = pairs.groupBy("operator_id").agg(F.sum("records").alias("records"))
    if catalog is None:
        named = operators.withColumn("operator_name", placeholder_name())
    else:
        inferred_names = vote_operator_name(match_catalog(pairs, catalog))
        named = label_operators(operators, inferred_names, style="long")
    return named.select("operator_id", "operator_name", "records")


def merge_operator_names(
    previous: DataFrame, pairs: DataFrame, catalog: DataFrame | None = None
) -> DataFrame:
    """Upsert newly inferred names into ``previous``.

    Existing operators are never dropped, and a placeholder never overwrites an existing name.
    """
    existing = previous.select(
        "operator_id",
        F.col("operator_name").alias("previous_name"),
        F.lit(True).alias("known"),
    )
    inferred_names = (
        previous.limit(0)
        if catalog is None
        else vote_operator_name(match_catalog(pairs, catalog))
    )
    observed = (
        pairs.select("operator_id")
        .distinct()
        .join(inferred_names, "operator_id", "left")
    )
    action = (
        F.when(F.isnull("known"), "inserted")
        .when(F.col("operator_name") == F.col("previous_name"), "kept")
        .otherwise("updated")
    )
    resolved_name = F.coalesce("operator_name", "previous_name", placeholder_name())
    return (
        observed.join(existing, "operator_id", "full")
        .withColumn("operator_name", resolved_name)
        .select("operator_id", "operator_name", "previous_name", action.alias("action"))
    )


def count_records_per_operator(positions: DataFrame, names: DataFrame) -> DataFrame:
    """Count stored rows (not distinct buses) per operator, with names, sorted by operator ID."""
    counts = positions.groupBy("operator_id").agg(F.count("*").alias("records"))
    named = label_operators(counts, names, style="long")
    return named.select("operator_id", "operator_name", "records").orderBy(
        "operator_id"
    )


def catalog_coverage(positions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Reconcile observed routes with the catalog to find unlisted, unobserved or shared routes."""
    has_code = F.col("service_id") != ""
    observed = (
        positions.groupBy("operator_id", "service_id")
        .count()
        .groupBy(strip_space(F.col("service_id")).alias("service_id"))
        .agg(
            F.count_distinct("operator_id").alias("operators"),
            F.sum("count").alias("records"),
        )
    )
    status = (
        F.when(F.isnull("records"), "not_seen")
        .when(F.isnull("versions"), "not_in_catalog")
        .otherwise("matched")
    )
    return (
        observed.join(clean_catalog(catalog), "service_id", "full")
        .filter(has_code)
        .select(
            "service_id",
            status.alias("status"),
            F.col("operator_name").alias("catalog_name"),
            "operators",
            "records",
        )
        .fillna(0, ["operators", "records"])
    )


def _count_votes(matches: DataFrame) -> DataFrame:
    return matches.groupBy("operator_id", "operator_name").agg(
        F.count("*").alias("votes"),
        F.min(F.struct("first_capture_id", "first_record_pos")).alias("first_vote"),
    )

"""DuckDB SQL equivalents of the queries in ``naming``."""

_TRIMMED_SERVICE_ID = (
    r"regexp_replace(service_id, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"
)

SCAN_SERVICE_CATALOG = "SELECT row_no, service_id, operator_name FROM service_catalog"

CLEAN_SERVICE_CATALOG = f"""
SELECT code AS service_id, operator_name, row_no, count(*) OVER (PARTITION BY code) AS versions
FROM (SELECT {_TRIMMED_SERVICE_ID} AS code, operator_name, row_no FROM service_catalog)
WHERE code IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY code)
"""


def _operator_service_pairs_sql(positions: str) -> str:
    return f"""
    SELECT operator_id, service_id, capture_id AS first_capture_id, record_pos AS first_record_pos
    FROM {positions}
    QUALIFY row_number() OVER (
        PARTITION BY operator_id, service_id ORDER BY capture_id, record_pos) = 1
    """


def _matches(positions: str) -> str:
    return f"""
    SELECT pairs.* EXCLUDE (code), operator_name
    FROM (SELECT *, {_TRIMMED_SERVICE_ID} AS code FROM ({_operator_service_pairs_sql(positions)})) AS pairs
    JOIN ({CLEAN_SERVICE_CATALOG}) AS sheet ON sheet.service_id = pairs.code
    WHERE operator_name IS NOT NULL
    """


def _name_votes_sql(positions: str) -> str:
    return f"""
    SELECT operator_id, operator_name,
           count(*) AS votes,
           count(*) / sum(count(*)) OVER (PARTITION BY operator_id) AS vote_share,
           row_number() OVER (
               PARTITION BY operator_id
               ORDER BY count(*) DESC, min([first_capture_id, first_record_pos])
           )::INTEGER AS rank_no
    FROM ({_matches(positions)})
    GROUP BY operator_id, operator_name
    """


def infer_operator_names_sql(positions: str) -> str:
    """Build SQL that infers a name for each operator in the ``positions`` relation."""
    return f"""
    SELECT operator_id,
           coalesce(operator_name, 'Operator ' || operator_id) AS operator_name,
           records
    FROM (SELECT operator_id, count(*) AS records FROM {positions} GROUP BY ALL) AS operators
    LEFT JOIN (SELECT * FROM ({_name_votes_sql(positions)}) WHERE rank_no = 1) AS winners USING (operator_id)
    """


OPERATOR_SERVICE_PAIRS = _operator_service_pairs_sql("stored_positions")

MATCH_CATALOG = _matches("stored_positions")

OPERATOR_NAME_VOTES = _name_votes_sql("stored_positions")

VOTE_OPERATOR_NAME = f"""
SELECT operator_id, operator_name FROM ({OPERATOR_NAME_VOTES}) WHERE rank_no = 1
"""

INFER_OPERATOR_NAMES = infer_operator_names_sql("stored_positions")

PLACEHOLDER_OPERATOR_NAMES = """
SELECT DISTINCT operator_id, 'Operator ' || operator_id AS operator_name FROM stored_positions
"""

MERGE_OPERATOR_NAMES = f"""
SELECT operator_id, merged AS operator_name, previous_name,
       CASE WHEN operator_id NOT IN (SELECT operator_id FROM operator_names) THEN 'inserted'
            WHEN merged = previous_name THEN 'kept'
            ELSE 'updated' END AS action
FROM (
    SELECT operator_id,
           known.operator_name AS previous_name,
           coalesce(winners.operator_name, previous_name, 'Operator ' || operator_id) AS merged
    FROM (
        SELECT operator_id FROM operator_names UNION SELECT operator_id FROM stored_positions
    ) AS operators
    LEFT JOIN operator_names AS known USING (operator_id)
    LEFT JOIN ({VOTE_OPERATOR_NAME}) AS winners USING (operator_id))
"""

OPERATOR_NAMES_FILE = "SELECT operator_id, operator_name FROM operator_names"

FLEET_CARDINALITIES = """
SELECT count(DISTINCT operator_id) AS operators,
       count(DISTINCT service_id) AS services,
       count(DISTINCT (operator_id, service_id)) AS pairs
FROM stored_positions
"""

RECORDS_PER_OPERATOR = """
SELECT operator_id,
       coalesce(operator_name, 'Operator ' || operator_id) AS operator_name,
       count(*) AS records
FROM stored_positions LEFT JOIN operator_names USING (operator_id)
GROUP BY ALL
"""

CATALOG_COVERAGE = f"""
SELECT service_id,
       CASE WHEN observed.records IS NULL THEN 'not_seen'
            WHEN row_no IS NULL THEN 'not_in_catalog'
            ELSE 'matched' END AS status,
       operator_name AS catalog_name,
       coalesce(observed.operators, 0) AS operators,
       coalesce(observed.records, 0) AS records
FROM (
    SELECT {_TRIMMED_SERVICE_ID} AS service_id, count(DISTINCT operator_id) AS operators, count(*) AS records
    FROM stored_positions
    GROUP BY 1
) AS observed
FULL JOIN ({CLEAN_SERVICE_CATALOG}) AS sheet USING (service_id)
WHERE service_id <> ''
"""

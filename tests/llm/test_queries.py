"""Compare corpus queries with their reference SQL, where available, on sample data."""

import duckdb
import pytest

from kerbside.llm import queries, queries_sql
from kerbside.llm.__main__ import main
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    "name",
    [
        "similarity_components",
        "quality_rules",
        "substring_dedup",
        "chat_digests",
        "hard_negatives",
        "spelling_variants",
    ],
)
def test_query_matches_reference_sql(spark, samples, name):
    connection = duckdb.connect()
    for table in ("documents", "embeddings", "conversations"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{samples}/sf0.01/{table}.parquet'"
        )
    expected = connection.execute(getattr(queries_sql, name.upper()))

    result = getattr(queries, name)(spark, samples / "sf0.01")

    assert result.columns == [column[0] for column in expected.description]
    assert_same_rows(collect_rows(result), expected.fetchall())


@pytest.mark.parametrize("query", [queries.substring_dedup, queries.source_mix])
def test_results_survive_loss_of_executor_shuffle_output(spark, samples, query):
    result = query(spark, samples / "sf0.001")
    before = collect_rows(result)

    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    assert before and collect_rows(result) == before


def test_job_runs_from_cli(spark, samples, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "85%" in capsys.readouterr().out

    main(["formatted_chats", str(samples / "sf0.001"), str(tmp_path / "chats")])

    turns = duckdb.sql(f"FROM '{samples}/sf0.001/conversations.parquet'")
    expected = turns.aggregate("conv_id, count(*)").fetchall()
    chats_df = spark.read.parquet(str(tmp_path / "chats"))
    assert_same_rows(collect_rows(chats_df, "conv_id", "n_turns"), expected)

"""Test the pipeline on synthetic data with low-quality text, duplicates, contamination and edge cases."""

from collections import Counter
from random import Random

from pyspark.sql.types import StructType

import corpus_pipeline
from kerbside.llm.tables import SCHEMAS, load
from kerbside.scratch import staged
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import write_parquet


def write_corpus(data_dir, **tables):
    for name, schema in SCHEMAS.items():
        write_parquet(
            data_dir / f"{name}.parquet",
            tables.get(name, []),
            StructType.fromDDL(schema),
        )


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rng = Random(0)
    item = generate_text(rng, 30, "south")
    texts = {n: generate_text(rng, 80) for n in range(60)}
    texts |= {
        n: generate_text(rng, 80).upper().replace(" ", "!! ") for n in range(100, 120)
    }
    texts |= {
        200: texts[1],
        201: texts[2] + " more",
        300: f"{generate_text(rng, 80)} {item}",
    }
    texts |= {
        400: None,
        401: "",
        402: generate_text(rng, 50_000),
        None: generate_text(rng, 80),
    }
    sources = ["a", "b", None]
    rows = [
        (doc_id, text, None, sources[n % 3], None)
        for n, (doc_id, text) in enumerate(texts.items())
    ]
    labels = [(n, 1, 0) for n in (*range(40), 400)] + [
        (n, 0, None) for n in range(100, 115)
    ]
    write_corpus(
        tmp_path, documents=rows + rows[:1], labels=labels, benchmark=[(0, item)]
    )

    docs = load(spark, tmp_path, "documents")
    columns = docs.columns
    id_counts = [Counter(row.doc_id for row in docs.collect())]
    for name, stage in corpus_pipeline.STAGES:
        docs = staged(stage(spark, with_conflicting_columns(docs), str(tmp_path)))
        assert docs.columns == columns + ["slot", "shard"] * (name == "sharding")
        id_counts.append(Counter(row.doc_id for row in docs.collect()))

    raw, filtered, deduplicated, decontaminated, mixed, sharded = id_counts
    assert set(raw - filtered) == set(range(100, 120))
    assert set(filtered - deduplicated) == {200, 201}
    assert set(deduplicated - decontaminated) == {300}
    assert (
        mixed <= decontaminated + decontaminated
        and mixed.total() > decontaminated.total()
        and not {400, 401} & set(mixed)
    )
    assert sharded == mixed


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus(tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_cli_writes_sharded_mix(spark, tmp_path, capsys):
    rng = Random(1)
    write_corpus(
        tmp_path,
        documents=[(n, generate_text(rng, 20), "xx", "a", 0) for n in range(10)],
    )

    corpus_pipeline.main([str(tmp_path), str(tmp_path / "shards")])

    output_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert (
        sorted(Counter(row.doc_id for row in output_rows).values()) == [1] * 5 + [2] * 5
    )
    assert "n_documents" in capsys.readouterr().out


def test_thresholds_are_inclusive(spark, tmp_path):
    item = "".join(Random(2).choices("abcdefghijklmnop", k=80))

    def mutate_item(edits):
        return "".join(
            "z" if n % 8 == 4 and n < 8 * edits else c for n, c in enumerate(item)
        )

    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{n}" for n in range(n_shingles + 4))

    texts = (
        make_text("a", 100),
        make_text("a", 80),
        make_text("b", 100),
        make_text("b", 79),
    )
    rows = [
        (n, text, None, None, None)
        for n, text in enumerate([*texts, mutate_item(8), mutate_item(9)])
    ]
    write_corpus(tmp_path, documents=rows, benchmark=[(0, item)])
    docs = load(spark, tmp_path, "documents")

    for stage in (
        corpus_pipeline.keep_one_of_each_group,
        corpus_pipeline.drop_benchmark_leaks,
    ):
        docs = stage(spark, docs, str(tmp_path))

    assert sorted(row.doc_id for row in docs.collect()) == [0, 2, 3, 5]

"""Build a sharded training mix from raw documents: filter, deduplicate, decontaminate, mix, shard.

Each stage takes the session, the previous stage's output and the corpus directory. All stages but
the last return only the columns of the documents table. Every stage processes full texts, accepts
nulls in any column and duplicate rows, and returns an empty result for empty input.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbside.llm.classifier import score_quality, train_quality_model, with_labels
from kerbside.llm.decontamination import drop_contaminated
from kerbside.llm.jaccard import drop_near_duplicates
from kerbside.llm.queries import training_mix
from kerbside.llm.sharding import assign_shards, write_shards
from kerbside.llm.tables import load
from kerbside.scratch import IterativeStager
from kerbside.session import get_session

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
SHARDS = 64


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled subset and drop documents scoring below 0.7.

    If no document is labelled as bad, all are kept. Null and blank texts get the same score, and a
    score of exactly 0.7 passes.
    """
    model = train_quality_model(with_labels(docs, load(spark, sf_dir, "labels")))
    return score_quality(docs, model).filter("predicted = 1").select(*COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate documents, keeping the lowest id in each cluster.

    Documents match when their five-word shingles have a Jaccard similarity of at least 0.8.
    Documents with no words or a null id are never clustered and are always kept.
    """
    return drop_near_duplicates(docs.select(*COLUMNS), width=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain 80 characters of a benchmark item, or all of a shorter item.

    A match allows up to one edit per ten characters, inclusive. Null and blank texts are kept.
    """
    return drop_contaminated(docs.select(*COLUMNS), load(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents into the training mix, returning zero, one or two rows for each.

    A null source counts as a separate source. Documents with no words are excluded. This stage
    selects the rows for the shards but does not order them, as the documents table has no ordering
    column. To read the mix in fair-queuing order, sort ``SourceMix.rows`` by ``mix_offset``.
    """
    return training_mix(docs.select(*COLUMNS)).rows().select(*COLUMNS)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``slot`` and ``shard`` columns. Rows with the same id, including null, share a shard."""
    return assign_shards(docs.select(*COLUMNS), SHARDS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each stage's output as Parquet."""
    docs = load(spark, sf_dir, "documents")
    stager = IterativeStager()
    for _, stage in STAGES:
        docs = stager.save(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line, write the shards and show a summary of each."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "output", help="new Parquet folder, which gets a subfolder for each shard"
    )
    options = parser.parse_args(argv)
    shard_summary = write_shards(run(get_session(), options.data_dir), options.output)
    shard_summary.orderBy("shard").show(SHARDS)


if __name__ == "__main__":
    main()

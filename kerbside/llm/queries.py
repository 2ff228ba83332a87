"""Queries that run each operator on a full corpus directory with its production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.chat import digest_conversations, format_log
from kerbside.llm.classifier import score_quality, train_quality_model, with_labels
from kerbside.llm.columns import WHITESPACE_PATTERN
from kerbside.llm.context_tree import ContextTree
from kerbside.llm.decontamination import flag_contaminated
from kerbside.llm.jaccard import JaccardJoin
from kerbside.llm.language import identify_languages, train_language_model
from kerbside.llm.mixing import SourceMix, round_robin_weights
from kerbside.llm.negatives import mine_hard_negatives
from kerbside.llm.passages import remove_repeated_passages
from kerbside.llm.pii import replace_personal_data
from kerbside.llm.rules import apply_rules
from kerbside.llm.scoring import WordCounts, score_texts
from kerbside.llm.sharding import assign_shards
from kerbside.llm.spelling import count_words, group_variants, word_occurrences
from kerbside.llm.tables import load

# Spark config entry holding the PII surrogate key. Spark redacts "secret" settings in its logs.
SURROGATE_KEY_SETTING = "spark.kerbside.surrogates.secret"


def similarity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents linked by Jaccard similarity >= 0.85 on 4-word shingles."""
    return JaccardJoin(
        load(spark, data_dir, "documents"), width=4, threshold=0.85
    ).components()


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics and whether it passes the standard rules.

    ``base_failed`` flags documents with fewer than 50 words or more than 50% repetition.
    """
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated_df = apply_rules(load(spark, data_dir, "documents"), report=metric_names)
    base_failed = (F.col("n_words") < 50) | (
        2 * F.col("n_repeat_words") > F.col("n_words")
    )
    return evaluated_df.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII with surrogates and return each document's text and entity spans.

    Set ``SURROGATE_KEY_SETTING`` for real data. The default key is public and offers no protection.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, "for trials only")
    masked_df = replace_personal_data(load(spark, data_dir, "documents"), key.encode())
    return masked_df.select(
        "doc_id", "text", F.size("entities").alias("n_entities"), "entities"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's languages with a model fitted on the training split's labels."""
    documents = load(spark, data_dir, "documents").withColumn(
        "held_out", _is_held_out()
    )
    model = train_language_model(documents.filter(~F.col("held_out")))
    predictions_df = identify_languages(documents, model)
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "languages"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages and list the matching items."""
    flagged_df = flag_contaminated(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    return flagged_df.select(
        "doc_id", "contaminated", F.size("matches").alias("n_items"), "matches"
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as one text, with assistant turn spans for the loss mask."""
    return format_log(load(spark, data_dir, "conversations"))


def chat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each conversation's turns and loss mask, as parsed from its formatted text."""
    return digest_conversations(formatted_chats(spark, data_dir))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams seen in earlier documents; return counts and the cleaned text's hash."""
    deduplicated_df = remove_repeated_passages(
        load(spark, data_dir, "documents"), window=13
    )
    normalised_text = F.trim(F.regexp_replace("text", WHITESPACE_PATTERN, " "))
    digest = F.sha2(normalised_text, 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality from training split labels."""
    documents = load(spark, data_dir, "documents")
    labels = load(spark, data_dir, "labels").filter(~_is_held_out())
    scored_df = score_quality(
        documents, train_quality_model(with_labels(documents, labels))
    )
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 64 shards."""
    return assign_shards(load(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return training_mix(load(spark, data_dir, "documents")).shares()


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a context tree and a word-count model.

    Both models are trained on all documents except a deterministic one-seventh holdout.
    """
    is_train = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    models = WordCounts(), ContextTree()
    scored_df = score_texts(load(spark, data_dir, "documents"), is_train, models)
    return scored_df.select(*scored_df.drop("n_bytes").columns, "n_bytes")


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine triplets of an anchor, a close same-label positive and an almost as close negative."""
    return training_triples(load(spark, data_dir, "embeddings"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each recurring word of at least seven letters to its canonical spelling."""
    return group_variants(
        count_words(word_occurrences(load(spark, data_dir, "documents")))
    )


def training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine three hard negatives for each of the top five positives of every 50th row."""
    return mine_hard_negatives(embeddings, is_anchor=F.col("vec_id") % 50 == 0)


def training_mix(documents: DataFrame) -> SourceMix:
    """Build a mix of 1.5x the corpus, with round-robin source weights 5, 2, 1 and a 2-epoch cap."""
    return SourceMix(
        documents, round_robin_weights([5, 2, 1]), budget=1.5, max_epochs=2
    )


def _is_held_out() -> Column:
    """Return a predicate for the deterministic 25% of documents held out for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))

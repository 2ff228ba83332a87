"""Pseudonymise PII with surrogates that are consistent and unique across a corpus.

The first pass collects entities, a few candidate surrogates (draws) for each, and candidate name
tokens. Spark then resolves each name's gender, checks draws for collisions with each other and with
real values, and propagates names confirmed in one text to all others. The second pass rewrites the
texts. Surrogate resolution only shuffles and stages keyed digests, never raw PII.
"""

from collections.abc import Callable, Iterator
from functools import cache, partial
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.batches import annotate
from kerbside.llm.columns import unique_column_name, text_digest
from kerbside.llm.entities import Entity, find_mentions, name_entity, split_entity
from kerbside.llm.name_lists import UNKNOWN
from kerbside.llm.names import NameDetector
from kerbside.llm.surrogates import (
    apply_mention_format,
    join_surrogate_parts,
    surrogate,
)
from kerbside.operators.skew import Lookup
from kerbside.scratch import staged

_FINDINGS_SCHEMA = (
    "claims array<struct<values: array<binary>, gender: string, is_name: boolean>>,"
    " unexplained array<binary>, ordinary array<binary>"
)


def replace_personal_data(
    documents: DataFrame, key: bytes, draws: int = 4
) -> DataFrame:
    """Replace PII in ``text`` and add ``entities`` with each surrogate's ``kind``, ``start`` and ``end``.

    Each entity maps to one unique surrogate across all documents, matching the case and format of
    each mention. Names within an email address use their own surrogates. A word confirmed as a name
    in one text is replaced wherever it is capitalised, unless the text being rewritten also has it
    in lowercase, or more texts do so than confirm it. A given name's gender is the majority vote of
    its titles. A surrogate that collides with a real value in the corpus is redrawn. If all
    ``draws`` collide, e.g. when most common given names are in use, the first draw is used, which
    is unique to that entity. Anyone with the ``key`` can test guesses at the real values.

    Texts and entities are never truncated. Null, empty and PII-free texts are unchanged. Duplicate
    rows get identical output, ids may be null, and ties between entities with the same draw are
    broken by digest. An existing ``entities`` column is overwritten, and empty input produces no
    rows.
    """
    if not key or draws < 3:
        raise ValueError("give a key, and at least three draws")
    digest_col = unique_column_name(documents, "digest")
    decisions_col = unique_column_name(documents, "decided")
    findings = annotate(
        documents.select("text"),
        partial(_detect_pii, key=key, draws=draws),
        _FINDINGS_SCHEMA,
    )
    findings = staged(findings.withColumn("digest", text_digest()).drop("text"))
    decisions = Lookup(
        _resolve_surrogates(findings).toDF(digest_col, decisions_col),
        [digest_col],
        entries=F.size(decisions_col),
    )
    return annotate(
        decisions.join(documents.withColumn(digest_col, text_digest()), "left"),
        partial(_rewrite_texts, key=key),
        "text string, entities array<struct<kind: string, start: int, end: int>>",
        F.col(decisions_col),
        F.col("text").isNull(),
    ).drop(digest_col, decisions_col)


def _resolve_surrogates(findings: DataFrame) -> DataFrame:
    """Return, per text digest, each ``entity``, ``gender`` and ``draw`` that needs corpus context."""
    entity = F.col("values")[0]
    claims = findings.select("digest", F.inline("claims")).withColumn("entity", entity)
    gender_vote = F.struct(F.col("gender") != UNKNOWN, "texts", "gender", "values")
    entities = staged(
        claims.groupBy("entity", "gender", "values")
        .agg(F.count("*").alias("texts"), F.count_if("is_name").alias("named"))
        .groupBy("entity")
        .agg(F.max(gender_vote).alias("vote"), F.sum("named").alias("named"))
        .select("entity", "named", "vote.gender", "vote.values")
    )
    resolved = entities.join(
        _select_collision_free_draws(entities), "entity", "left"
    ).fillna(0, ["draw"])
    resolved = staged(resolved.select("entity", "named", "gender", "draw"))

    def explode_entities(column: str) -> DataFrame:
        return findings.select("digest", F.explode(column).alias("entity"))

    names = resolved.filter("named > 0")
    non_name_counts = (
        Lookup(names, ["entity"])
        .join(explode_entities("ordinary"), "semi")
        .groupBy("entity")
        .count()
    )
    confirmed_names = names.join(non_name_counts, "entity", "left").filter(
        "named >= coalesce(count, 0)"
    )
    confirmed_names = confirmed_names.drop("count")
    overrides = resolved.filter((F.col("draw") > 0) | (F.col("gender") != UNKNOWN))
    return (
        Lookup(overrides, ["entity"])
        .join(claims.select("digest", "entity"))
        .unionByName(
            Lookup(confirmed_names, ["entity"]).join(explode_entities("unexplained"))
        )
        .groupBy("digest")
        .agg(F.collect_set(F.struct("entity", "gender", "draw")))
    )


def _select_collision_free_draws(entities: DataFrame) -> DataFrame:
    """Return each entity's first collision-free draw, omitting entities that have none."""
    # The lowest draw wins a collision. The real value is draw -1, so it outranks every surrogate.
    return (
        entities.select("entity", F.posexplode("values").alias("place", "value"))
        .groupBy("value")
        .agg(
            F.min(F.struct((F.col("place") - 1).alias("draw"), "entity")).alias(
                "winner"
            )
        )
        .select("winner.*")
        .filter(F.col("draw") >= 0)
        .groupBy("entity")
        .agg(F.min("draw").alias("draw"))
    )


def _make_entity_hasher(key: bytes) -> Callable[[str, str], bytes]:
    """Return a cached function that maps an entity's kind and value to a keyed digest.

    All name parts, including given names, are hashed as the same kind.
    """
    base_hasher = blake2b(key=blake2b(key).digest(), digest_size=16)

    def hash_entity(kind: str, value: str) -> bytes:
        hasher = base_hasher.copy()
        hasher.update(f"{kind.removeprefix('given_')} {value}".encode())
        return hasher.digest()

    return cache(hash_entity)


def _detect_pii(texts: pa.Array, key: bytes, draws: int) -> Iterator[tuple]:
    """Yield one ``_FINDINGS_SCHEMA`` row per text.

    Each claim holds the digest of an entity's real value, followed by those of its draws.
    """
    hash_entity = _make_entity_hasher(key)

    @cache
    def build_claim(entity: Entity, gender: str | None) -> tuple:
        surrogates = (surrogate(entity, key, draw, gender) for draw in range(draws))
        digests = [
            hash_entity(entity.kind, value) for value in (entity.value, *surrogates)
        ]
        return digests, gender or UNKNOWN, gender is not None

    for text in texts.to_pylist():
        detector = NameDetector(text)
        genders = {
            name_entity(value): gender for value, gender in detector.genders.items()
        }
        parts = {
            part
            for mention in find_mentions(text, detector)
            for part in split_entity(mention.entity)
        }
        unconfirmed = [], []
        for value in {word.value for word in detector.words} - detector.genders.keys():
            unconfirmed[detector.is_ordinary(value)].append(hash_entity("name", value))
        yield [build_claim(part, genders.get(part)) for part in parts], *unconfirmed


def _rewrite_texts(
    texts: pa.Array, decisions: pa.Array, nulls: pa.Array, key: bytes
) -> Iterator[tuple]:
    cached_surrogate = cache(surrogate)
    hash_entity = _make_entity_hasher(key)
    for text, text_decisions, is_null in zip(
        texts.to_pylist(), decisions.to_pylist(), nulls.to_pylist()
    ):
        detector = NameDetector(text)
        if overrides := {
            row["entity"]: (row["draw"], row["gender"]) for row in text_decisions or ()
        }:
            propagated_names = (
                word.value
                for word in detector.words
                if hash_entity("name", word.value) in overrides
            )
            detector.genders |= {
                value: UNKNOWN
                for value in propagated_names
                if not detector.is_ordinary(value)
            }
        segments, entities, cursor, shift = [], [], 0, 0
        for start, end, entity in find_mentions(text, detector):
            surrogates = [
                cached_surrogate(part, key, *overrides.get(hash_entity(*part), ()))
                for part in split_entity(entity)
            ]
            replacement = apply_mention_format(
                text[start:end], entity.kind, join_surrogate_parts(surrogates)
            )
            segments += text[cursor:start], replacement
            entities.append(
                (entity.kind, start + shift, start + shift + len(replacement))
            )
            cursor = end
            shift = shift + len(replacement) - (end - start)
        yield None if is_null else "".join(segments) + text[cursor:], entities

"""Serving tables: gold rows with prose, a text vector, the text's hash and
the encoder that produced the vector.

Storing the hash and encoder id makes staleness checkable: a vector is stale
when the prose changed since it was encoded or a different encoder is in
use, not only when it is missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkflow.functions.vectors import HashingEncoder, embed
from rinkflow.operators.relational import union_all, update_columns
from rinkflow.plans import narrative

ENTITY_KEYS = {"game": ["game_id"], "player": ["player_id", "season"], "team": ["team_abbrev", "season"]}
# Shortest prose accepted per entity before it is rewritten.
MIN_TEXT_CHARS = {"game": 200, "player": 100, "team": 50}
PLACEHOLDER_TEXTS = ("", "TBD", "N/A", "PENDING", "PLACEHOLDER")


def entity_key(entity: str) -> Column:
    return F.concat_ws(":", *[F.col(k).cast("string") for k in ENTITY_KEYS[entity]])


def text_hash(text: Column) -> Column:
    return F.sha2(text, 256)


def attach_vectors(table: DataFrame, text_col: str = "narrative_text", vector_col: str = "narrative_vector",
                   encoder_factory=HashingEncoder) -> DataFrame:
    """Encode the prose and record its hash and the encoder id."""
    enc_id = encoder_factory().name
    out = embed(table, text_col, vector_col, encoder_factory)
    return out.withColumns({"text_hash": text_hash(F.col(text_col)),
                            "encoder_id": F.when(F.col(text_col).isNotNull(), F.lit(enc_id))})


def with_prose(gold: DataFrame, entity: str) -> DataFrame:
    """Write the rule-based prose back onto a gold table by key."""
    texts = {"game": narrative.game_narratives, "player": narrative.player_narratives,
             "team": narrative.team_narratives}[entity](gold)
    return update_columns(gold, texts, ENTITY_KEYS[entity])


def serving_table(gold: DataFrame, entity: str, encoder_factory=HashingEncoder) -> DataFrame:
    return attach_vectors(with_prose(gold, entity), encoder_factory=encoder_factory)


def entity_vectors(serving: dict[str, DataFrame]) -> DataFrame:
    """One row per entity with prose: entity, entity_key and vector."""
    return union_all(
        df.filter(F.col("narrative_text").isNotNull())
          .select(F.lit(entity).alias("entity"), entity_key(entity).alias("entity_key"),
                  F.col("narrative_vector").alias("vector"))
        for entity, df in serving.items())


def as_stored(gold: DataFrame, stored: DataFrame, entity: str) -> DataFrame:
    """Today's gold rows with the prose and vector that the serving table holds
    for them, none for rows it lacks, and ``current_text``, the prose due today."""
    keys = ENTITY_KEYS[entity]
    due = with_prose(gold, entity).select(*keys, F.col("narrative_text").alias("current_text"))
    return due.join(stored.select(*keys, "narrative_text", "narrative_vector", "text_hash", "encoder_id"), keys, "left")


def needing_refresh(serving: DataFrame, entity: str, encoder_id: str) -> DataFrame:
    """Rows of ``as_stored`` whose prose is missing, a placeholder, short or
    outdated, or whose vector is missing or stale for its text or encoder, with
    the first reason."""
    text = F.col("narrative_text")
    reason = (F.when(text.isNull(), "no_text")
              .when(F.upper(F.trim(text)).isin(*PLACEHOLDER_TEXTS), "placeholder_text")
              .when(F.length(text) < MIN_TEXT_CHARS[entity], "short_text")
              .when(text != F.col("current_text"), "outdated_text")
              .when(F.col("narrative_vector").isNull(), "no_vector")
              .when(F.coalesce(F.col("text_hash") != text_hash(text), F.lit(True)), "stale_vector")
              .when(F.coalesce(F.col("encoder_id") != F.lit(encoder_id), F.lit(True)), "other_encoder"))
    return (serving.withColumn("reason", reason).filter(F.col("reason").isNotNull())
                   .select(F.lit(entity).alias("entity"), entity_key(entity).alias("entity_key"), "reason",
                           F.length(text).alias("text_chars")))

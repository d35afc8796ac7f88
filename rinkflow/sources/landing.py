"""Landing raw feed documents (the bronze layer).

Every fetch is validated, the earliest (or, for the rolling feed, latest)
valid fetch per natural key is kept, and rows are appended only for keys the
bronze table does not hold yet, so reruns never change what is stored.
Rejected fetches are returned separately with a reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkflow.functions import json as J
from rinkflow.operators.relational import pick_per_key

DETAIL_COLUMNS = ["game_id", "game_date", "season", "game_type", "home_team", "away_team",
                  "home_score", "away_score", "game_state", "landing_json", "boxscore_json", "loaded_at"]


def detail_rejection(docs: DataFrame, parsed: str | None = None) -> Column:
    """Reason a summary or boxscore fetch is unusable, NULL when valid.

    Valid: HTTP 200, payload is a JSON object and its id equals game_id.
    ``parsed`` names a column already holding the parsed payload.
    """
    v = F.col(parsed) if parsed else J.parse("payload")
    doc_id = J.get_long(v, "$.id")
    return (F.when(F.col("http_status") != 200, F.lit("http_status"))
            .when(F.col("payload").isNull(), F.lit("null_payload"))
            .when(v.isNull(), F.lit("not_json"))
            .when(~J.looks_like_object("payload"), F.lit("not_object"))
            .when(doc_id.isNull() | (doc_id != F.col("game_id")), F.lit("id_mismatch")))


def judged_documents(docs: DataFrame) -> DataFrame:
    """Summary or boxscore fetches with their parsed document in ``v`` and in
    ``reason`` why they are unusable. Fetches that have both are not parsed again."""
    if "reason" in docs.columns:
        return docs
    p = J.with_parsed(docs.select("game_id", "fetched_at", "fetch_id", "http_status", "payload"), "payload")
    return p.withColumn("reason", detail_rejection(p, "v"))


def earliest_valid_documents(docs: DataFrame, latest: bool = False, keep: Sequence[Column | str] = ("payload", "v")) -> DataFrame:
    """Per game, the earliest valid fetch (ties: lowest fetch_id), with its
    parsed document in ``v``. With ``latest``, the last one (highest fetch_id).
    ``keep`` may name fewer columns, since all of them are shuffled."""
    valid = judged_documents(docs).where("reason is null").select("game_id", "fetched_at", "fetch_id", *keep)
    return pick_per_key(valid, "game_id", ["fetched_at", "fetch_id"], latest=latest)


def rejects(docs: DataFrame, source: str, row_id: str, rejection: Column) -> DataFrame:
    """Fetches that cannot be landed, with reason and payload (the quarantine).
    ``rejection`` reads the parsed payload from column ``v``."""
    judged = J.with_parsed(docs, "payload").withColumn("reason", rejection).where("reason is not null")
    return judged.select(F.lit(source).alias("source"), F.col(row_id).cast("bigint").alias("row_id"), "fetched_at",
                         "reason", "payload")


def promote_header(v: Column) -> list[Column]:
    """Header fields of a game summary document promoted to columns."""
    return [
        F.try_to_date(J.get_str(v, "$.gameDate")).alias("game_date"),
        J.get_int(v, "$.season").alias("season"),
        J.get_int(v, "$.gameType").alias("game_type"),
        J.get_str(v, "$.homeTeam.abbrev").alias("home_team"),
        J.get_str(v, "$.awayTeam.abbrev").alias("away_team"),
        J.get_int(v, "$.homeTeam.score").alias("home_score"),
        J.get_int(v, "$.awayTeam.score").alias("away_score"),
        J.get_str(v, "$.gameState").alias("game_state"),
    ]


def land_game_details(landing: DataFrame, boxscore: DataFrame, existing: DataFrame | None = None,
                      keep_parsed: bool = False, latest: bool = False, keep_text: bool = True) -> DataFrame:
    """New bronze detail rows: a game's earliest valid summary paired with its
    earliest valid boxscore, header fields promoted. Games already in
    ``existing`` are left out (first write wins); a game missing either
    document waits for a later run. With ``keep_parsed`` the parsed
    documents come along as Variant columns ``landing`` and ``boxscore``;
    without ``keep_text`` their text does not. With ``latest``, the last valid
    documents are paired instead, for reloads.
    """
    header = promote_header(F.col("v"))

    def documents(docs: DataFrame, name: str, at: str, *more: Column) -> DataFrame:
        text = [F.col("payload").alias(f"{name}_json")] if keep_text else []
        parsed = [F.col("v").alias(name)] if keep_parsed else []
        return earliest_valid_documents(docs, latest, [*text, *parsed, *more]).drop("fetch_id").withColumnRenamed("fetched_at", at)

    lnd = documents(landing, "landing", "l_at", F.struct(*header).alias("header"))
    # Spark takes texts for short, so it could broadcast all documents.
    pairs = lnd.join(documents(boxscore, "boxscore", "b_at").hint("merge"), "game_id", "inner")
    if existing is not None:
        pairs = pairs.join(existing.select("game_id"), "game_id", "left_anti")
    text = ["landing_json", "boxscore_json"] if keep_text else []
    parsed = ["landing", "boxscore"] if keep_parsed else []
    return pairs.select("game_id", "header.*", *text, F.greatest("l_at", "b_at").alias("loaded_at"), *parsed)


def _land_pages(pages: DataFrame, keys: Sequence[str], items_path: str | None, items,
                latest: bool, existing: DataFrame | None, keep_empty: bool) -> DataFrame:
    """Pages to store by ``keys``. ``keep_empty`` keeps those without items, so
    that a table that grows run by run knows which keys have been decided."""
    tie = "page_id"
    p = J.with_parsed(pages.select(*keys, "fetched_at", tie, "payload"), "payload")
    valid = p.filter(page_rejection(items_path, "v").isNull())
    kept = pick_per_key(valid, list(keys), ["fetched_at", tie], latest=latest)
    out = (kept.withColumn("game_count", F.size(items(F.col("v"))))
               .filter(F.lit(keep_empty) | (F.col("game_count") > 0))
               .select(*keys, F.col("game_count").cast("int").alias("game_count"),
                       F.col("payload").alias("raw_response"), F.col("fetched_at").alias("loaded_at")))
    if existing is None:
        return out
    if not latest:
        return out.join(existing.select(*keys), list(keys), "left_anti")
    stored = existing.select(*keys, F.col("loaded_at").alias("stored_at"))
    newer = F.col("stored_at").isNull() | (F.col("loaded_at") > F.col("stored_at"))
    return out.join(stored, list(keys), "left").where(newer).drop("stored_at")


def page_rejection(items_path: str | None, parsed: str | None = None) -> Column:
    """Reason a feed page is unusable: NULL payload, not JSON, or not the
    expected shape (an object holding ``items_path``, or a root array)."""
    v = F.col(parsed) if parsed else J.parse("payload")
    if items_path is None:
        shape = J.looks_like_array("payload") & J.get_array(v, "$").isNotNull()
        what = "not_array"
    else:
        shape = J.looks_like_object("payload") & J.get_array(v, items_path).isNotNull()
        what = "no_items_array"
    return (F.when(F.col("payload").isNull(), F.lit("null_payload"))
            .when(v.isNull(), F.lit("not_json"))
            .when(~shape, F.lit(what)))


#: Reasons of a refetch worklist by the reasons of landing.
REFETCH_REASONS = {"http_status": "http_status", "null_payload": "missing", "not_json": "unreadable",
                   "not_object": "wrong_shape", "not_array": "wrong_shape", "no_items_array": "wrong_shape",
                   "id_mismatch": "wrong_game"}


def rejected_fetches(docs: DataFrame, source: str, row_id: str, keys: Sequence[str], rejection: Column) -> DataFrame:
    """Rejected rows of one raw table with payload, reason and whether a valid
    fetch of the same ``keys`` exists."""
    judged = J.with_parsed(docs, "payload").withColumn("reason", rejection).select(row_id, *keys, "reason", "payload")
    fetched = judged.where("reason is null").select(*keys).distinct().withColumn("recovered", F.lit(True))
    names = F.create_map(*[F.lit(x) for pair in REFETCH_REASONS.items() for x in pair])
    return judged.where("reason is not null").join(fetched, list(keys), "left").select(
        F.lit(source).alias("source"), F.col(row_id).cast("bigint").alias("row_id"), names[F.col("reason")].alias("reason"),
        F.coalesce("recovered", F.lit(False)).alias("recovered"), "payload")


def land_scoreboards(pages: DataFrame, existing: DataFrame | None = None, keep_empty: bool = False) -> DataFrame:
    """Daily scoreboard pages: earliest valid fetch per (game_date, page_no),
    empty days dropped, with the number of games listed."""
    return _land_pages(pages, ["game_date", "page_no"], "$.games",
                       lambda v: J.get_array(v, "$.games"), False, existing, keep_empty)


def land_media_scoreboards(pages: DataFrame, existing: DataFrame | None = None, keep_empty: bool = False) -> DataFrame:
    """Media scoreboard pages: earliest valid fetch per (game_date, page_no)."""
    return _land_pages(pages, ["game_date", "page_no"], "$.events",
                       lambda v: J.get_array(v, "$.events"), False, existing, keep_empty)


def land_global_feed(pages: DataFrame, existing: DataFrame | None = None, keep_empty: bool = False) -> DataFrame:
    """Rolling global feed: one row per (game_date, api_offset, page_no), the
    latest valid fetch winning, root array required. With ``existing``, the
    rows that are new or replace an older stored copy."""
    return _land_pages(pages, ["game_date", "api_offset", "page_no"], None,
                       lambda v: J.get_array(v, "$"), True, existing, keep_empty)


def stage_documents(landing: DataFrame, boxscore: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """Documents for a replayable staging area: per kind and game the earliest
    fetch (ties: lowest fetch_id) whose payload is a JSON object, verbatim.
    Keys already staged are skipped."""
    def one(df: DataFrame, kind: str) -> DataFrame:
        ok = df.filter(J.looks_like_object("payload") & J.parse("payload").isNotNull())
        first = pick_per_key(ok.select("game_id", "fetched_at", "fetch_id", "payload"), "game_id",
                             ["fetched_at", "fetch_id"], row_id="fetch_id")
        return first.select(F.lit(kind).alias("kind"), "game_id", F.col("payload").alias("document"))
    out = one(landing, "landing").unionByName(one(boxscore, "boxscore"))
    if staged is not None:
        out = out.join(staged.select("kind", "game_id"), ["kind", "game_id"], "left_anti")
    return out


def named_documents(landing: DataFrame, boxscore: DataFrame, scoreboards: DataFrame) -> DataFrame:
    """Documents with the folder (``kind``) and name of the file to keep each in:
    those of the staging area by game, scoreboard pages by date and page."""
    games = stage_documents(landing, boxscore).select(
        "kind", F.concat(F.col("game_id").cast("string"), F.lit(".json")).alias("file_name"), "document")
    pages = scoreboards.select("game_date", "page_no", "fetched_at", "page_id", "payload").where(
        page_rejection("$.games").isNull())
    first = pick_per_key(pages, ["game_date", "page_no"], ["fetched_at", "page_id"], row_id="page_id")
    return games.unionByName(first.select(
        F.lit("score").alias("kind"), F.format_string("%s_%s.json", F.col("game_date").cast("string"), F.col("page_no").cast(
            "string")).alias("file_name"), F.col("payload").alias("document")))


def land_staged(staged: DataFrame, games: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Detail rows of the ``games`` (game_id) from staged documents alone. Games in
    ``existing`` and those lacking either document are skipped."""
    if existing is not None:
        games = games.join(existing.select("game_id"), "game_id", "left_anti")

    def one(kind: str) -> DataFrame:
        return staged.where(F.col("kind") == kind).join(games, "game_id", "left_semi").select(
            "game_id", F.col("document").alias(f"{kind}_json"))

    pairs = J.with_parsed(one("landing").join(one("boxscore"), "game_id"), "landing_json")
    return pairs.select("game_id", *promote_header(F.col("v")), "landing_json", "boxscore_json")


def write_staged(docs: DataFrame, root: str) -> None:
    """Append staged documents under ``root``, one folder per kind."""
    docs.write.mode("append").partitionBy("kind").parquet(root)


def parse_payloads(tables: dict[str, DataFrame], id_cols: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Parse every payload to a Variant column.

    Returns (parsed, rejects). ``parsed`` has one row per input row: source,
    row_id, payload (Variant, NULL when NULL or unreadable), parsed, is_null.
    ``rejects`` keeps the source text of non-NULL payloads that are not JSON.
    """
    parts = []
    for name, df in tables.items():
        parts.append(df.select(F.lit(name).alias("source"), F.col(id_cols[name]).cast("bigint").alias("row_id"),
                               F.col("payload").alias("text")))
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    v = J.parse("text")
    parsed = allrows.select("source", "row_id", v.alias("payload"), F.col("text").isNull().alias("is_null"), "text")
    parsed = parsed.withColumn("parsed", F.col("payload").isNotNull())
    rejects = parsed.filter(~F.col("parsed") & ~F.col("is_null")).select("source", "row_id", "text")
    return parsed.drop("text"), rejects


# Reference SQL (DuckDB): earliest readable scoreboard page per (date, page),
# empty days dropped.
LAND_SCOREBOARDS_SQL = """
WITH ok AS (
  SELECT *, row_number() OVER (PARTITION BY game_date, page_no ORDER BY fetched_at, page_id) AS rn
  FROM scoreboard_pages
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.games') = 'ARRAY'
)
SELECT game_date, page_no, CAST(json_array_length(payload, '$.games') AS INTEGER) AS game_count,
       payload AS raw_response, fetched_at AS loaded_at
FROM ok WHERE rn = 1 AND json_array_length(payload, '$.games') > 0
"""

# Reference SQL (DuckDB): earliest readable media page per (date, page).
LAND_MEDIA_SCOREBOARDS_SQL = """
WITH ok AS (
  SELECT *, row_number() OVER (PARTITION BY game_date, page_no ORDER BY fetched_at, page_id) AS rn
  FROM media_pages
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.events') = 'ARRAY'
)
SELECT game_date, page_no, CAST(json_array_length(payload, '$.events') AS INTEGER) AS game_count,
       payload AS raw_response, fetched_at AS loaded_at
FROM ok WHERE rn = 1 AND json_array_length(payload, '$.events') > 0
"""

# Reference SQL (DuckDB): latest root-array fetch per (date, offset, page).
LAND_GLOBAL_FEED_SQL = """
WITH ok AS (
  SELECT *, row_number() OVER (PARTITION BY game_date, api_offset, page_no
                               ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM global_feed_pages
  WHERE json_valid(payload) AND json_type(payload) = 'ARRAY'
)
SELECT game_date, api_offset, page_no, CAST(json_array_length(payload) AS INTEGER) AS game_count,
       payload AS raw_response, fetched_at AS loaded_at
FROM ok WHERE rn = 1 AND json_array_length(payload) > 0
"""

# Reference SQL (DuckDB): landed detail, one row per game with both documents.
LAND_GAME_DETAILS_SQL = """
WITH l AS (
  SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY fetched_at, fetch_id) AS rn
  FROM landing_docs
  WHERE http_status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND TRY_CAST(json_extract_string(payload, '$.id') AS BIGINT) = game_id
), b AS (
  SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY fetched_at, fetch_id) AS rn
  FROM boxscore_docs
  WHERE http_status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND TRY_CAST(json_extract_string(payload, '$.id') AS BIGINT) = game_id
)
SELECT l.game_id,
       TRY_CAST(json_extract_string(l.payload, '$.gameDate') AS DATE) AS game_date,
       TRY_CAST(json_extract_string(l.payload, '$.season') AS INTEGER) AS season,
       TRY_CAST(json_extract_string(l.payload, '$.gameType') AS INTEGER) AS game_type,
       json_extract_string(l.payload, '$.homeTeam.abbrev') AS home_team,
       json_extract_string(l.payload, '$.awayTeam.abbrev') AS away_team,
       TRY_CAST(json_extract_string(l.payload, '$.homeTeam.score') AS INTEGER) AS home_score,
       TRY_CAST(json_extract_string(l.payload, '$.awayTeam.score') AS INTEGER) AS away_score,
       json_extract_string(l.payload, '$.gameState') AS game_state,
       l.payload AS landing_json, b.payload AS boxscore_json,
       greatest(l.fetched_at, b.fetched_at) AS loaded_at
FROM l JOIN b ON l.game_id = b.game_id AND l.rn = 1 AND b.rn = 1
"""

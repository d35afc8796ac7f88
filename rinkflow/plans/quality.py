"""Data-quality checks and profiling over whole tables."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkflow.functions import json as J
from rinkflow.operators.relational import orphans, union_all

ALLOWED_GAME_TYPES = (1, 2, 3)
ALLOWED_GAME_STATES = ("FUT", "LIVE", "CRIT", "OFF", "FINAL", "F")


def check_constraints(detail: DataFrame, teams: DataFrame) -> DataFrame:
    """Violations per rule on the landed detail table, 0 when none."""
    known = teams.select("team_abbrev").distinct()
    d = (detail.select("game_id", "game_date", "season", "game_type", "game_state", "home_team", "away_team",
                       "home_score", "away_score")
         .join(known.select(F.col("team_abbrev").alias("home_team"), F.lit(True).alias("home_known")),
               "home_team", "left")
         .join(known.select(F.col("team_abbrev").alias("away_team"), F.lit(True).alias("away_known")),
               "away_team", "left"))
    rules: dict[str, Column] = {
        "game_date_not_null": F.col("game_date").isNull(),
        "season_not_null": F.col("season").isNull(),
        "game_type_allowed": ~F.coalesce(F.col("game_type").isin(*ALLOWED_GAME_TYPES), F.lit(False)),
        "game_state_allowed": F.coalesce(~F.col("game_state").isin(*ALLOWED_GAME_STATES), F.lit(False)),
        "home_team_known": F.col("home_known").isNull(),
        "away_team_known": F.col("away_known").isNull(),
        "teams_differ": F.coalesce(F.col("home_team") == F.col("away_team"), F.lit(False)),
        "scores_non_negative": F.coalesce((F.col("home_score") < 0) | (F.col("away_score") < 0), F.lit(False)),
    }
    agg = d.agg(F.count(F.lit(1)).alias("_rows"), F.count_distinct("game_id").alias("_keys"),
                F.count_if(F.col("game_id").isNull()).alias("_null_keys"),
                *[F.count_if(c).alias(n) for n, c in rules.items()])
    agg = agg.withColumn("game_id_unique", F.col("_rows") - F.col("_null_keys") - F.col("_keys"))
    names = ["game_id_unique", *rules]
    stacked = ", ".join(f"'{n}', cast({n} as bigint)" for n in names)
    return agg.selectExpr(f"stack({len(names)}, {stacked}) as (rule, violations)")


def child_orphans(children: dict[str, DataFrame], games: DataFrame) -> DataFrame:
    """Per kind of child row: rows and distinct games whose game is unknown."""
    parts = []
    for kind, df in children.items():
        o = orphans(df.select("game_id"), games, "game_id")
        parts.append(o.agg(F.count(F.lit(1)).alias("orphan_rows"), F.count_distinct("game_id").alias("orphan_games"))
                      .select(F.lit(kind).alias("kind"), "orphan_rows", "orphan_games"))
    return union_all(parts)


def _per_game(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("game_id").agg(F.count(F.lit(1)).alias(name))


def reconcile_children(games: DataFrame, goals: DataFrame, stars: DataFrame, goalies: DataFrame) -> DataFrame:
    """Per game: goal rows against the score, three stars, one to four goalies.
    Shootout games are flagged and their goal check left NULL."""
    g = (games.select("game_id", "home_score", "away_score", "last_period_type")
         .join(_per_game(goals, "goal_rows"), "game_id", "left")
         .join(_per_game(stars, "star_rows"), "game_id", "left")
         .join(_per_game(goalies, "goalie_rows"), "game_id", "left"))
    shootout = F.coalesce(F.col("last_period_type") == "SO", F.lit(False))
    gr, sr, kr = (F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("goal_rows", "star_rows", "goalie_rows"))
    total = F.col("home_score") + F.col("away_score")
    return g.select("game_id", gr.alias("goal_rows"), total.alias("score_total"),
                    F.when(~shootout, gr == total).alias("goals_match"),
                    sr.alias("star_rows"), (sr == 3).alias("stars_ok"),
                    kr.alias("goalie_rows"), ((kr >= 1) & (kr <= 4)).alias("goalies_ok"),
                    shootout.alias("shootout"))


def spot_check_sample(games: DataFrame, children: dict[str, DataFrame], n: int, seed: str) -> DataFrame:
    """Exactly ``n`` games (all if fewer) by a seeded hash order, with the
    number of rows each has in every child table."""
    order = F.md5(F.concat(F.lit(f"{seed}:"), F.col("game_id").cast("string")))
    chosen = games.select("game_id", order.alias("_h")).orderBy("_h", "game_id").limit(n).select("game_id")
    out = chosen
    for name, df in children.items():
        cnt = df.join(chosen, "game_id", "left_semi").groupBy("game_id").agg(F.count(F.lit(1)).alias(name))
        out = out.join(cnt, "game_id", "left")
    return out.select("game_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in children])


def enrichment_coverage(tables: dict[str, DataFrame], text_col: str = "narrative_text",
                        vector_col: str = "narrative_vector", min_chars: int = 50) -> DataFrame:
    """Per serving table: rows, rows lacking prose (NULL or short), rows with
    vectors and the bytes their float32 values take."""
    parts = []
    for name, df in tables.items():
        parts.append(df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(text_col).isNull() | (F.length(text_col) < min_chars)).alias("rows_lacking_text"),
            F.count_if(F.col(vector_col).isNotNull()).alias("rows_with_vectors"),
            F.coalesce(F.sum(F.size(vector_col) * 4), F.lit(0)).cast("bigint").alias("vector_bytes"))
            .select(F.lit(name).alias("table_name"), "rows", "rows_lacking_text", "rows_with_vectors",
                    "vector_bytes"))
    return union_all(parts)


# ---- JSON profiling ------------------------------------------------------------

class Integer(str):
    """A number without fraction or exponent, as written."""


class Fraction(str):
    """Any other number, as written."""


JSON_TYPES = {dict: "object", list: "array", str: "string", Integer: "integer", Fraction: "double", bool: "boolean",
              type(None): "null"}
COUNTED = 100_000  # different values that a task holds before it passes their counts on


def whole_number(digits: str) -> Integer | Fraction:
    """Numbers of more than 38 digits are read as fractions, since no decimal holds them."""
    return Integer(digits) if len(digits) < 39 or len(digits.lstrip("-")) < 39 else Fraction(digits)


def no_json(word: str) -> None:
    raise ValueError(f"{word} is no JSON value")


def parsed_texts(payloads: Iterable[str]) -> Iterator:
    """The values of those texts that are JSON and not nested too deeply for the parser."""
    read = json.JSONDecoder(parse_int=whole_number, parse_float=Fraction, parse_constant=no_json).decode
    for payload in payloads:
        try:
            yield read(payload)
        except (ValueError, RecursionError):
            pass


def values_by_path(documents: list) -> Iterator[tuple[str, str, list]]:
    """All values of parsed documents, at any depth, as lists by path and JSON type."""
    todo = [("$", documents)]
    while todo:
        path, values = todo.pop()
        by_type = defaultdict(list)
        for value in values:
            by_type[type(value)].append(value)
        for kind, found in by_type.items():
            yield path, JSON_TYPES[kind], found
            if kind is dict:
                fields = defaultdict(list)
                for value in found:
                    for name, inner in value.items():
                        fields[name].append(inner)
                todo += [(f"{path}.{name}", inner) for name, inner in fields.items()]
            elif kind is list:
                todo.append((f"{path}[*]", [inner for value in found for inner in value]))


def count_values(docs: DataFrame, with_text: bool) -> DataFrame:
    """How often values occur in documents (source, tag, payload), by path and JSON type.

    ``with_text`` counts every scalar by its text, and otherwise ``documents`` tells
    how many hold the path. Values are counted where the documents lie, so only
    counts travel on, some of them in several parts."""
    at_once = 100 if with_text else 1

    def as_text(words: Iterable[str | None]) -> pa.Array:  # halves of surrogate pairs have no UTF-8 form
        return pa.array([w if w is None else w.encode("utf-8", "replace") for w in words], pa.binary()).cast(pa.string())

    def counts(found: dict[tuple, list[int]]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [()] * 5
        times = [pa.array([n[i] for n in found.values()], pa.int64()) for i in range(2)]
        return pa.RecordBatch.from_arrays([*map(as_text, columns), *times],
                                          ["source", "tag", "path", "json_type", "text", "occurrences", "documents"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple, list[int]] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                payloads = defaultdict(list)
                for source, tag, payload in zip(*[c.to_pylist() for c in batch.slice(start, at_once).columns]):
                    payloads[source, tag].append(payload)
                for place, texts in payloads.items():
                    for path, kind, found in values_by_path(list(parsed_texts(texts))):
                        if kind == "boolean":
                            found = ["true" if x else "false" for x in found]
                        scalar = with_text and kind not in ("object", "array", "null")
                        for text, n in Counter(found).items() if scalar else [(None, len(found))]:
                            total = totals.setdefault((*place, path, kind, text), [0, 0])
                            total[0] += n
                            total[1] += 1
                if len(totals) > COUNTED:
                    yield counts(totals)
                    totals = {}
        yield counts(totals)

    return docs.select("source", "tag", "payload").where("payload is not null").mapInArrow(
        count, "source string, tag string, path string, json_type string, text string, occurrences long, documents long")


def json_path_inventory(docs: DataFrame) -> DataFrame:
    """Every path with its JSON type, values seen and documents holding it.

    ``docs`` has columns source, doc_id and payload (JSON text). Rows that share
    a ``doc_id`` are one document; only these are told apart by a tag."""
    repeated = docs.groupBy(F.col("source").alias("of"), F.col("doc_id").alias("id")).count().where("count > 1 or id is null")
    if repeated.isEmpty():
        tagged = docs.withColumn("tag", F.lit(None).cast("string"))
    else:
        tagged = docs.join(repeated, F.expr("source = of and doc_id <=> id"), "left").withColumn(
            "tag", F.when(F.col("count").isNotNull(), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))))
    return count_values(tagged, with_text=False).groupBy("source", "path", "json_type").agg(
        F.sum("occurrences").alias("occurrences"),
        (F.coalesce(F.sum(F.when(F.col("tag").isNull(), F.col("documents"))), F.lit(0))
         + F.count_distinct(F.when(F.col("tag") != "", F.col("tag")))).alias("documents"))


def same_number(v: Column, kind: Column) -> Column:
    """A number's text, the same for all ways to write its value (1.0, 1.00 and 1e0)."""
    text, number = F.try_variant_get(v, "$", "string"), F.try_variant_get(v, "$", "double")
    plain = F.try_variant_get(v, "$", "decimal(38,18)")
    text = F.when((kind == "DOUBLE") & (plain.cast("double") == number), plain.cast("string")).otherwise(text)
    return F.regexp_replace(text, r"\.0*$|(\.\d*[1-9])0+$", "$1")


def value_profile(docs: DataFrame) -> DataFrame:
    """Per path and type of scalar values: their number, a sketch of the
    different ones and a sample. Profiles of several loads can be merged.

    A sketch leaves out empty strings, so each value gets a mark before it."""
    values = count_values(docs.withColumn("tag", F.lit(None).cast("string")), with_text=True).where(
        "json_type in ('string', 'integer', 'double', 'boolean')")
    is_number = F.col("json_type").isin("integer", "double")
    values = values.withColumn("v", F.explode(F.array(F.when(is_number, F.try_parse_json("text")))))
    text = F.coalesce(F.try_variant_get("v", "$", "string"), "text")
    value = F.when(is_number, F.coalesce(same_number(F.col("v"), F.schema_of_variant("v")), "text")).otherwise(F.col("text"))
    return values.select("source", "path", "json_type", "occurrences", F.concat(F.lit("="), value).alias("value"),
                         F.substring(text, 1, 100).alias("sample")).groupBy("source", "path", "json_type").agg(
        F.sum("occurrences").alias("n_values"), F.hll_sketch_agg("value", 13).alias("sketch"), F.min("sample").alias("sample_value"))


def merged_profiles(profiles: DataFrame) -> DataFrame:
    """One profile from those of several loads, in any order, with the number of different values."""
    return profiles.groupBy("source", "path", "json_type").agg(
        F.sum("n_values").alias("n_values"), F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_values"),
        F.min("sample_value").alias("sample_value"))


# Field categories by substring of the lower-cased name, checked in this order.
FIELD_CATEGORIES = [
    ("Identifiers", ("id",)),
    ("Teams", ("team", "home", "away")),
    ("Scores", ("score", "goal")),
    ("Timing", ("time", "date", "timestamp", "stage")),
    ("Status", ("status", "state")),
    ("Venue", ("venue", "location")),
    ("Tournament", ("tournament", "league", "competition")),
]


def classify_name(name: Column) -> Column:
    low = F.lower(name)
    out = None
    for cat, needles in FIELD_CATEGORIES:
        cond = None
        for n in needles:
            c = low.contains(n)
            cond = c if cond is None else (cond | c)
        out = F.when(cond, cat) if out is None else out.when(cond, cat)
    return out.otherwise("Other")


def classify_fields(elements: DataFrame) -> DataFrame:
    """Top-level keys of feed elements with their category and how many
    elements carry them. ``elements`` has a Variant column ``e``."""
    keys = elements.select(F.explode(F.json_object_keys(F.to_json(F.when(
        F.schema_of_variant("e").startswith("OBJECT"), F.col("e"))))).alias("field"))
    return keys.groupBy("field").agg(F.count(F.lit(1)).alias("n_elements")).select(
        "field", classify_name(F.col("field")).alias("category"), "n_elements")


# Standard fields and their aliases across feeds, first present wins.
FEED_ALIASES = [
    ("id", ("id", "gameId", "eventId", "matchId")),
    ("home_team", ("homeTeam", "home_team", "homeTeamName", "home")),
    ("away_team", ("awayTeam", "away_team", "awayTeamName", "away")),
    ("home_score", ("homeScore", "home_score", "scoreHome")),
    ("away_score", ("awayScore", "away_score", "scoreAway")),
    ("status", ("status", "eventStageId", "gameStatus")),
    ("start_time", ("startTime", "start_time", "eventTime", "timestamp")),
    ("tournament", ("tournament", "league", "competition")),
]


def _as_text(x: Column) -> Column:
    kind = F.schema_of_variant(x)
    return (F.when(kind.startswith("OBJECT"), F.coalesce(J.get_str(x, "$.name"), F.to_json(x)))
            .when(kind.startswith("ARRAY"), F.to_json(x))
            .when(kind != "VOID", F.try_variant_get(x, "$", "string")))


def normalize_feed_aliases(pages: DataFrame, source: str) -> DataFrame:
    """Records of any feed mapped to eight standard fields. Records are the
    payload's events, else games, else data, else the payload itself when it
    is an array."""
    v = J.parse("payload")
    records = F.coalesce(J.get_array(v, "$.events"), J.get_array(v, "$.games"), J.get_array(v, "$.data"),
                         J.get_array(v, "$"))
    e = pages.select("page_id", F.posexplode(records).alias("pos", "r"))
    fields = []
    for name, aliases in FEED_ALIASES:
        fields.append(F.coalesce(*[_as_text(J.node("r", f"$.{a}")) for a in aliases]).alias(name))
    return e.select(F.lit(source).alias("source"), "page_id", F.col("pos").cast("int"), *fields)


def _land_sql() -> str:
    from rinkflow.sources.landing import LAND_GAME_DETAILS_SQL
    return LAND_GAME_DETAILS_SQL


# Reference SQL (DuckDB): violations per rule on the landed detail table.
CHECK_CONSTRAINTS_SQL = f"""
WITH d AS ({_land_sql()}),
v AS (
  SELECT count(*) - count(DISTINCT game_id) - count(*) FILTER (WHERE game_id IS NULL)
           AS game_id_unique,
         count(*) FILTER (WHERE game_date IS NULL) AS game_date_not_null,
         count(*) FILTER (WHERE season IS NULL) AS season_not_null,
         count(*) FILTER (WHERE game_type IS NULL OR game_type NOT IN (1, 2, 3)) AS game_type_allowed,
         count(*) FILTER (WHERE game_state NOT IN ('FUT', 'LIVE', 'CRIT', 'OFF', 'FINAL', 'F')) AS game_state_allowed,
         count(*) FILTER (WHERE home_team IS NULL OR home_team NOT IN (SELECT team_abbrev FROM team_ref))
           AS home_team_known,
         count(*) FILTER (WHERE away_team IS NULL OR away_team NOT IN (SELECT team_abbrev FROM team_ref))
           AS away_team_known,
         count(*) FILTER (WHERE home_team = away_team) AS teams_differ,
         count(*) FILTER (WHERE home_score < 0 OR away_score < 0) AS scores_non_negative
  FROM d
)
SELECT rule, CAST(violations AS BIGINT) AS violations FROM v
UNPIVOT (violations FOR rule IN (game_id_unique, game_date_not_null, season_not_null, game_type_allowed,
                                 game_state_allowed, home_team_known, away_team_known, teams_differ,
                                 scores_non_negative))
"""

"""Credentials left in documents.

Private keys, values given to a credential's name, keys in issued formats and
runs of key-like characters are candidates. A random forest, trained on
labelled findings, tells credentials from account numbers, ids and odd words
by the candidate's make-up, the words around it and the path it was found on.
All steps are Spark's own functions and models.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkflow.llm.tables import kept

#: Names that credentials are given under.
NAME = (r"(?i:pass(?:word|wd|phrase|code)|(?<![a-z])pass|pwd|secret|token|(?:api|access|secret|private|auth)[ _-]?key"
        r"|credentials?|(?<![a-z])auth|authorization)")
#: What stands between a name and its value.
ASSIGNS = (r"(?:\\?+[\"']?+[ \t]*+(?:[=:]++>?+|(?i:is)(?=[ \t]))[ \t]*+\\?+[\"']?+(?:(?i:bearer|basic)[ \t]++)?+)")
#: Formats that issuers reserve for their keys.
ISSUED = (r"(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}+"
          r"|sk_live_[A-Za-z0-9]{16,}+|AIza[A-Za-z0-9_-]{35})(?![A-Za-z0-9])")
KEY_BLOCK = r"-----BEGIN (?:[A-Z0-9]++ )*?PRIVATE KEY(?: BLOCK)?-----"
#: A value: all between quotes, or up to the next space without closing punctuation.
VALUE = (r"(?:(?<=\")[^\"\r\n]+?(?=\\?\")|(?<=')[^'\r\n]+?(?=\\?')|[^\s\"'](?:\S*[^\s\"',;.!?)\]}>])?)")
#: 16 or more letters, digits, +, /, _ or -, with a digit among them, that are not themselves a credential's name.
RUN = (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+"
       rf"(?!(?<={NAME})[\"']?[ \t]*[=:]|(?<=--[A-Za-z0-9-]{{1,40}})(?<={NAME})[ \t])")
#: Private keys, values given to a credential's name, issued formats and key-like runs.
CANDIDATE = (rf"{KEY_BLOCK}(?:(?:[^-\s]++|-(?!----)|\s++(?!-----END))++(?=\s*+-----END)|(?:\s*+[A-Za-z0-9+/=]{{40,}}+)++)"
             rf"|{NAME}(?:{ASSIGNS}|(?<=--[A-Za-z0-9-]{{1,40}})[ \t]++[\"']?+){VALUE}"
             rf"|(?<![A-Za-z])(?i:bearer)[ \t]++{VALUE}|{ISSUED}|{RUN}")
#: The part of a match that introduces the candidate.
LEAD = rf"^(?:{KEY_BLOCK}\s*+|{NAME}(?:{ASSIGNS}|[ \t]++[\"']?+)|(?i:bearer)[ \t]++)"
#: A name for a credential that is assigned or given right before the candidate.
NAMED = rf"(?:{NAME}(?:{ASSIGNS}|(?<=--[A-Za-z0-9-]{{1,40}})[ \t]++[\"']?+)|(?<![A-Za-z])(?i:bearer)[ \t]++)$"
#: Words and short numbers, joined by punctuation.
WORDS = r"^[/_.-]*+(?:(?:[A-Za-z][a-z]{1,14}+|[0-9]{1,4}+)(?:[/_.-]++|$)){2,}+$"
TRAITS = ("length", "class_changes", "kinds", "digits", "upper", "hex", "coverage", "named", "assigned", "quoted",
          "words_before", "test_path", "path_depth", "issued", "key_block")


def split_matches(text: Column) -> Column:
    """Array of (gap, lead, candidate) that make up a text; the last has a gap only."""
    parts = F.arrays_zip(F.split(text, CANDIDATE).alias("gap"), F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("found"))
    cut = F.transform(parts, lambda p: F.struct(p["gap"].alias("gap"), p["found"].alias("found"),
                                                F.regexp_replace(p["found"], LEAD, "").alias("candidate")))
    return F.transform(cut, lambda p: F.struct(
        p["gap"].alias("gap"), F.left(p["found"], F.length(p["found"]) - F.length(p["candidate"])).alias("lead"),
        p["candidate"].alias("candidate")))


def candidates(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """(key, path, nth, candidate, before, after): every candidate of the whole
    texts with up to 40 characters on either side.

    What lies between candidates is split off, so its ends are their surroundings.
    Null and empty texts have none."""
    rows = (docs.select(F.col(key).alias("key"), F.col(path).alias("path"), F.col(text).alias("text"))
            .where(F.col("text").rlike(CANDIDATE)).select("key", "path", split_matches(F.col("text")).alias("parts")))
    following = F.slice("parts", F.lit(2), F.size("parts"))
    around = F.zip_with("parts", following, lambda p, q: F.struct(
        p["candidate"].alias("candidate"), F.right(F.concat(F.right(p["gap"], F.lit(40)), p["lead"]), F.lit(40)).alias("before"),
        F.left(q["gap"], F.lit(40)).alias("after")))
    return rows.select("key", "path", F.posexplode(around).alias("nth", "c")).where("c.candidate is not null").select(
        "key", "path", "nth", "c.*")


def common_words(found: DataFrame, size: int = 200) -> list[str]:
    """The ``size`` words of four and more letters that most often stand around candidates."""
    words = found.select(F.explode(F.regexp_extract_all(F.lower(F.concat_ws(" ", "before", "after")),
                                                        F.lit(r"\b[a-z]{4,}\b"), F.lit(0))).alias("word"))
    return [r["word"] for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(size).collect()]


def with_traits(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add the forest's inputs, columns ``TRAITS``, to candidates."""
    c, size = F.col("candidate"), F.length("candidate")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace(
        c, "[0-9]", "#"), "[a-z]", "a"), "[A-Z]", "A"), "[^#aA]", "-")
    runs = F.regexp_replace(kinds, r"(.)\1+", "$1")
    share = lambda pattern: F.length(F.regexp_replace(c, pattern, "")) / size
    known = F.regexp_replace(F.lower(c), "|".join(dictionary) or "$^", "")
    path = F.coalesce(F.col("path").cast("string"), F.lit(""))
    traits = {
        "length": size, "class_changes": (F.length(runs) - 1) / size,
        "kinds": F.size(F.array_distinct(F.split(runs, ""))), "digits": share("[^0-9]"), "upper": share("[^A-Z]"),
        "hex": share("[^0-9a-f]"), "coverage": 1 - F.length(known) / size,
        "named": F.col("before").rlike(NAMED), "assigned": F.col("before").rlike(r"[=:]>?\s*[\"']?$"),
        "quoted": F.col("before").rlike("[\"']$") & F.col("after").rlike("^[\"']"),
        "words_before": F.size(F.regexp_extract_all("before", F.lit(r"\b[A-Za-z]{2,}\b"), F.lit(0))),
        "test_path": path.rlike(r"(?i)(^|[/_.-])(tests?|examples?|samples?|docs?|fixtures?)([/_.-]|$)"),
        "path_depth": F.size(F.split(path, "/")), "issued": c.rlike(ISSUED),
        "key_block": F.col("before").rlike(r"PRIVATE KEY( BLOCK)?-----\s*$")}
    return found.withColumns({k: v.cast("double") for k, v in traits.items()})


def known_verdict() -> Column:
    """1 or 0 for findings with ``TRAITS`` that need no judgement, else null.

    Issued key formats, private keys and strings of letters and digits given to
    a credential's name are secrets. Plain numbers and strings made of words
    that no such name introduces are not, nor is an ordinary word in a sentence
    like "the token is valid"."""
    c, named = F.col("candidate"), F.col("named") == 1
    secret = (F.col("issued") == 1) | (F.col("key_block") == 1) | (
        named & c.rlike("[0-9]") & c.rlike("[A-Za-z]") & (F.length(c) >= 8) & ~c.rlike(r"\s"))
    in_sentence = F.col("before").rlike(r"(?i)(\bis|[^:=]\s*\bbearer)[ \t]+$") & c.rlike("^[a-z]+$")
    return F.when(secret, 1.0).when(~named & (c.rlike("^[0-9+-]+$") | c.rlike(WORDS)) | in_sentence, 0.0)


def fit_forest(labelled: DataFrame, trees: int = 20, depth: int = 6, max_labelled: int = 50_000,
               seed: int = 7) -> PipelineModel | None:
    """Train on findings with ``TRAITS`` and a 0/1 column ``secret``.

    About ``max_labelled`` findings at most are used, picked by a hash of the
    candidate and its surroundings. Returns None unless both kinds occur."""
    share = max_labelled / max(max_labelled, labelled.count())
    rows = labelled.where(F.pmod(F.xxhash64("candidate", "before", "after"), F.lit(1 << 20)) < share * (1 << 20))
    if rows.select("secret").distinct().count() < 2:
        return None
    assembler = VectorAssembler(inputCols=list(TRAITS), outputCol="features")
    forest: RandomForestClassificationModel = RandomForestClassifier(
        labelCol="secret", featuresCol="features", numTrees=trees, maxDepth=depth, seed=seed).fit(
        assembler.transform(rows))
    return PipelineModel([assembler, forest])


def chance(model: PipelineModel | None, found: DataFrame) -> tuple[DataFrame, Column]:
    """Candidates with what the forest made of them, and the probability column.

    Without a forest, named strings count as secrets unless they are numbers."""
    if model is None:
        return found, F.when((F.col("named") == 1) & (F.col("digits") < 1), 1.0).otherwise(0.0)
    return model.transform(found), vector_to_array("probability")[1]


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str = "source",
                 labelled: DataFrame | None = None, threshold: float = 0.5) -> DataFrame:
    """(key, nth, candidate, before, after, probability, secret): every candidate, judged.

    ``labelled`` holds reviewed findings (candidate, before, after, path,
    secret 0/1). Without it, the corpus's own findings that need no judgement
    are the labels; the forest judges them, too. Repeated rows are scanned like any
    other; null and empty texts have no candidates; null paths count as empty.
    """
    found = kept(candidates(docs, key, text, path), "candidates")
    dictionary = common_words(found)
    traits = kept(with_traits(found, dictionary), "traits")
    if labelled is None:
        labels = traits.withColumn("secret", known_verdict()).where("secret is not null")
    else:
        labels = with_traits(labelled, dictionary)
    scored, probability = chance(fit_forest(labels), traits)
    return scored.select(F.col("key").alias(key), "nth", "candidate", "before", "after",
                         probability.alias("probability"), (probability >= threshold).alias("secret"))


def redact(docs: DataFrame, findings: DataFrame, key: str = "doc_id", text: str = "text", mask: str = "<secret>") -> DataFrame:
    """Replace each document's secrets by ``mask``; documents without any stay as they are.

    ``findings`` are those of the same texts. Secrets of eight and more characters
    with a digit are replaced wherever the document repeats them, longer ones
    first, as they may hold shorter ones; others, which may be ordinary words,
    only where they were found."""
    c = F.col("candidate")
    distinct = F.when((F.length(c) >= 8) & c.rlike("[0-9]"), F.struct(F.length(c).alias("size"), c))
    secrets = findings.where("secret").groupBy(F.col(key).alias("secret_key")).agg(
        F.collect_set(F.struct("nth", "candidate")).alias("places"),
        F.reverse(F.array_sort(F.collect_set(distinct))).alias("secrets"))
    masked = F.array_join(F.transform(split_matches(F.col("doc")[text]), lambda p, i: F.concat(
        p["gap"], F.coalesce(p["lead"], F.lit("")), F.when(F.array_contains("places", F.struct(
            i.alias("nth"), p["candidate"].alias("candidate"))), F.lit(mask)).otherwise(F.coalesce(p["candidate"], F.lit(""))))), "")
    clean = F.aggregate("secrets", masked, lambda t, s: F.replace(t, s["candidate"], F.lit(mask)))
    rows = docs.select(F.struct("*").alias("doc"))
    joined = rows.join(secrets, F.col("doc")[key].eqNullSafe(F.col("secret_key")), "left")
    new = F.when(F.col("secrets").isNull(), F.col("doc")[text]).otherwise(clean)
    return joined.select(F.col("doc").withField(text, new).alias("doc")).select("doc.*")

"""Secrets in documents: token-like strings, with false positives sorted out by a random forest."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.llm.storage import saved

# A run of at least 16 characters of keys, hashes and encoded bytes.
CANDIDATE = r"[A-Za-z0-9+/_=.-]{16,}"
SECRET_WORDS = r"(?i)(secret|token|passw|passwd|pwd|api.?key|access.?key|private|auth|credential|bearer)"
# A name with such a word, a sign of assignment, and a value of at least 6 characters of any kind at the end.
NAMED = SECRET_WORDS + r"[\w.\]-]*[\"'`\]]*\x20?(?:=>|[:=]+)"
ASSIGNED = NAMED + r"\x20?[\"'`]?(\S{6,}?)[\"'`]?[,;)}\]]*$"
HARMLESS_WORDS = r"(?i)(commit|sha|checksum|digest|uuid|guid|revision|example|order|card|phone|invoice|version|build)"
TEST_PATHS = r"(?i)(test|spec|example|fixture|sample|mock|docs?)([/_.-]|$)"
SETTINGS_PATHS = r"(?i)(\.env|\.ya?ml|\.json|\.ini|\.conf|\.toml|\.properties|config|settings)"

FEATURES = (
    "length", "letters", "digits", "capitals", "transitions", "hexadecimal", "dictionary", "assigned", "quoted",
    "secret_before", "harmless_before", "secret_after", "harmless_after", "test_path", "settings_path",
)


def candidates(texts: DataFrame) -> DataFrame:
    """One row per possible secret in ``texts (id, path, text)``, with the words around it.

    These are token-like strings with a digit, and whatever is assigned to a name like "password".
    """
    words = F.split("text", r"[\x20\x09-\x0D]+")
    listed = texts.where(F.col("text").rlike(CANDIDATE) | F.col("text").rlike(SECRET_WORDS)).select(
        "id", "path", words.alias("words"), F.col("text").rlike(SECRET_WORDS).alias("named")
    )
    upto = lambda i: F.concat_ws(" ", *(F.get("words", i - back) for back in (2, 1, 0)))
    at = F.filter(
        F.transform("words", lambda w, i: F.when((w.rlike(CANDIDATE) & w.rlike("[0-9]")) | (F.col("named") & (F.length(w) >= 6) & upto(i).rlike(ASSIGNED)), i)), lambda i: i.isNotNull()
    )
    near = lambda a, b: F.array_join(F.array(*(F.coalesce(F.get("words", F.col("at") + i), F.lit("")) for i in range(a, b))), " ")
    found = listed.select("id", "path", "words", F.explode(at).alias("at"))
    word = F.get("words", F.col("at"))
    runs = F.regexp_extract_all("word", F.lit(CANDIDATE), F.lit(0))
    # A value that is part of a token-like string is found with it.
    alone = (F.col("value") != "") & ~F.exists(runs, lambda run: run.rlike("[0-9]") & run.contains(F.col("value")))
    strings = F.concat(F.transform(runs, lambda run: F.struct(run.alias("text"), run.rlike("[0-9]").alias("found"))), F.when(alone, F.array(F.struct(F.col("value").alias("text"), F.lit(True).alias("found")))).otherwise(F.array()))
    return (
        found.select("id", "path", "at", word.alias("word"), near(-3, 0).alias("before"), near(1, 3).alias("after"), F.regexp_extract(upto(F.col("at")), ASSIGNED, 2).alias("value"))
        .select("id", "path", "at", "word", "before", "after", F.posexplode(strings).alias("part", "string"))
        .where("string.found")
        .select("id", "path", "at", "word", "before", "after", "part", F.col("string.text").alias("candidate"))
    )


def _covered(found: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``dictionary``: the share of a candidate's characters in words of four or more letters that are in the dictionary."""
    runs = found.select("candidate").distinct().select("candidate", F.explode(F.regexp_extract_all(F.lower("candidate"), F.lit("[a-z]{4,}"), F.lit(0))).alias("run"))
    words = dictionary.select(F.lower("word").alias("run")).distinct()
    known = runs.join(words, "run").groupBy("candidate").agg(F.sum(F.length("run")).alias("in_words"))
    return found.join(known, "candidate", "left").withColumn("dictionary", F.coalesce("in_words", F.lit(0)) / F.length("candidate"))


def with_features(found: DataFrame, dictionary: DataFrame) -> DataFrame:
    text = F.col("candidate")
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / F.length(text)
    flag = lambda column, pattern: F.coalesce(F.col(column), F.lit("")).rlike(pattern).cast("double")
    changes = r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"
    own = F.concat_ws(" ", "before", F.regexp_extract("word", r"^[^=:]*[=:]", 0))
    columns = {
        "length": F.length(text).cast("double"), "letters": share("[A-Za-z]"), "digits": share("[0-9]"), "capitals": share("[A-Z]"),
        "transitions": share(changes), "hexadecimal": text.rlike("^([0-9a-f]+|[0-9A-F]+)$").cast("double"),
        "assigned": own.rlike(r"[=:]\W*$").cast("double"), "quoted": flag("word", "[\"'`]"),
        "secret_before": own.rlike(SECRET_WORDS).cast("double"), "harmless_before": own.rlike(HARMLESS_WORDS).cast("double"),
        "secret_after": flag("after", SECRET_WORDS), "harmless_after": flag("after", HARMLESS_WORDS),
        "test_path": flag("path", TEST_PATHS), "settings_path": flag("path", SETTINGS_PATHS),
    }
    return _covered(found, dictionary).withColumns(columns)


def fit_finding_filter(findings: DataFrame, dictionary: DataFrame, trees: int = 40) -> PipelineModel:
    """A random forest that tells secrets from look-alikes.

    ``findings (path, text, is_secret)`` holds one reviewed finding each: the text around it, in which every
    token-like string carries the finding's label.
    """
    labelled = findings.where("text IS NOT NULL AND is_secret IS NOT NULL").withColumn("id", F.monotonically_increasing_id())
    labelled = saved(labelled.select("id", "path", "text", F.col("is_secret").cast("double").alias("label")), "findings")
    rows = saved(with_features(candidates(labelled), dictionary).join(labelled.select("id", "label"), "id").select("label", *FEATURES), "finding_features")
    forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=8, seed=7, probabilityCol="chances")
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(rows)


def hidden(candidate: Column) -> Column:
    return F.concat(F.left(candidate, F.lit(4)), F.lit("..."))


def find_secrets(docs: DataFrame, findings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Every possible secret in ``docs (doc_id, source, text)``, as in ``candidates``, with the chance that it is a secret.

    Returns ``(doc_id, word_no, part, digest, hint, chance, is_secret)``: the whitespace-separated word, from 0, and the
    place within it, and the string's SHA-256 and first characters instead of the string itself. The document's
    source serves as its path. ``dictionary (word)`` lists ordinary words.

    Null and empty texts have no findings, a null source is an unknown path, and repeated rows give repeated
    findings. Other columns are not read. The findings must hold both secrets and look-alikes.
    """
    model = fit_finding_filter(findings, dictionary)
    texts = docs.select(F.col("doc_id").alias("id"), F.col("source").cast("string").alias("path"), F.col("text").cast("string").alias("text"))
    found = saved(candidates(texts), "candidates")
    judged = model.transform(with_features(found, dictionary)).withColumn("chance", vector_to_array("chances")[1])
    return judged.select(
        F.col("id").alias("doc_id"), F.col("at").alias("word_no"), "part", F.sha2("candidate", 256).alias("digest"), hidden(F.col("candidate")).alias("hint"),
        "chance", (F.col("chance") >= 0.5).alias("is_secret"),
    )

"""Secret scans: find strings that look like credentials, and drop the false alarms.

A pattern finds every long word with letters and digits, whatever a credential's name is
given as its value, passwords inside addresses and on command lines, and what an
authorization header carries. Checksums, ids and generated
names match as well, so a random forest, trained on findings that were labelled before,
judges each one by its length, how often it changes between kinds of characters, how much
of it dictionary words cover, its document's path and the words around it. Everything is
built from column functions and Spark's own learners.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerview.llm.sampling import at_most
from ledgerview.session import checkpoint_dir

# A run of 16 or more characters as credentials have them, with a digit and a letter.
LONG = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{16,}"
# A credential's name, as in API_KEY_2 = or "token": or <password>, up to the sign.
NAMED = r"""(?i:passw(?:or)?d|pwd|passphrase|secret|token|key)[\w.-]{0,20}["'\\\])]{0,4}"""
# What follows such a name and a sign, however short: in quotes up to the next one, else up to a separator.
GIVEN = (r"""(?<=[=:>"'\\(\[ ])(?<=""" + NAMED + r""" ?[=:>]{1,2} ?["'\\(\[]{0,4})(?![=:>])"""
         r"""(?:(?<=["'])[^\s"'\\]+|(?<!["'])[^\s"'`<>(){}\[\]\\,;&]+)""")
# The password in scheme://user:password@host.
IN_ADDRESS = r"(?<=:)(?<=://[^\s/:@]{0,64}:)[^\s/@]+(?=@)"
# What follows the scheme in Authorization: Basic ..., quoted or not.
IN_HEADER = r"""(?<= )(?<=(?i:authorization["']?: ["']?(?:basic|bearer|token) ))[A-Za-z0-9+/=._~-]+"""
# Passwords on command lines: --password ..., and -p... without a blank, if it holds a digit.
IN_COMMAND = (r"""(?:(?<=[ "'])(?<=--(?:password|passwd|secret|token) ["']?)[^\s"'-][^\s"']*"""
              r"""|(?<= -p["']?)(?=\S*[0-9])[^\s:="'-][^\s:"']{5,})""")
VALUE = f"(?:{GIVEN}|{IN_ADDRESS}|{IN_HEADER}|{IN_COMMAND}|{LONG})"
# Found in every text that holds a value, and quick to look for.
TRACE = rf"""{LONG}|{NAMED}\s*[=:>]|://[^\s/:@]*:[^\s/@]+@|(?i:authorization)["']?:|--(?:password|passwd|secret|token)\s|(?<!\S)-p\S"""
# In three words joined by blanks: the next value in the last one, and what stands before it.
NEXT = r"(?:^\S* \S* |\G(?!^))(\S*?)(" + VALUE + ")"
CONTEXT = ["path", "name", "before", "earlier", "after"]
NUMBERS = ["length", "changes", "digits", "capitals", "covered"]
# Words that credentials made of words are put together from, and placeholders.
DICTIONARY = ["access", "admin", "build", "cache", "change", "client", "config", "data", "default", "document",
              "example", "file", "image", "index", "item", "model", "name", "number", "page", "password", "release",
              "report", "sample", "secret", "server", "service", "session", "table", "test", "token", "user", "value",
              "version", "your"]


def find_candidates(docs: DataFrame, text: str = "text", path: str = "source", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row for each value in ``text`` that may be a secret: the ``keep`` columns, the
    ``position`` of its word among the words from 0, the ``value``, and its context:
    ``path``, ``name`` (the last name before the value in the same word), and the two words
    before and one after. A word without blanks, such as a line of JSON or a query string,
    can hold several. Texts that are NULL or empty have none."""
    # Few texts match at all; only those are cut into words.
    words = docs.where(F.col(text).rlike(TRACE)).select(
        *keep, F.col(path).cast("string").alias("path"), F.split(text, r"\s+").alias("_words"))

    def word_at(place: Column) -> Column:
        return F.coalesce(F.get("_words", place), F.lit(""))

    numbered = F.transform("_words", lambda word, i: F.struct(
        i.alias("position"), F.concat_ws(" ", word_at(i - 2), word_at(i - 1), word).alias("phrase")))
    found = words.withColumn("_found", F.explode(F.filter(numbered, lambda x: x["phrase"].rlike(NEXT))))

    def neighbour(step: int) -> Column:
        return F.lower(F.regexp_replace(word_at(F.col("_found.position") + step), r"[^\p{L}]", ""))

    leads, values = (F.regexp_extract_all("_found.phrase", F.lit(NEXT), F.lit(group)) for group in (1, 2))
    each = F.zip_with(leads, values, lambda lead, value: F.struct(lead.alias("lead"), value.alias("value")))
    found = found.select(
        *keep, F.col("_found.position").alias("position"), F.coalesce("path", F.lit("")).alias("path"),
        neighbour(-1).alias("before"), neighbour(-2).alias("earlier"), neighbour(1).alias("after"), F.explode(each).alias("_each"))
    name = F.regexp_extract(F.right("_each.lead", F.lit(100)), r"([\p{L}\p{N}_.-]+)[^\p{L}\p{N}_.-]*$", 1)
    return found.select(*keep, "position", F.col("_each.value").alias("value"), "path",
                        F.lower(F.regexp_replace(name, r"[^\p{L}]", "")).alias("name"), "before", "earlier", "after")


def describe(candidates: DataFrame) -> DataFrame:
    """``candidates`` with the numbers that the forest judges by."""
    value, length = F.col("value"), F.length("value")
    runs = value
    for kind in ("[a-z]+", "[A-Z]+", "[0-9]+"):
        runs = F.regexp_replace(runs, kind, kind[1])
    rest = F.regexp_replace(F.lower(value), "|".join(DICTIONARY), "")
    return candidates.withColumns({
        "length": length.cast("double"),
        "changes": (F.length(runs) - 1) / length,
        "digits": F.length(F.regexp_replace(value, "[^0-9]", "")) / length,
        "capitals": F.length(F.regexp_replace(value, "[^A-Z]", "")) / length,
        "covered": 1 - F.length(rest) / length,
    })


def fit(findings: DataFrame, label: str = "is_secret", max_findings: int = 20_000, seed: int = 7) -> PipelineModel | float:
    """A random forest from labelled ``findings``: rows of ``find_candidates`` with a
    ``label`` of 0 or 1. Of more than ``max_findings`` about as many are used.

    Where all findings have the same label, that is every candidate's score. Without any, the
    score is 1, since nothing is known that could rule a candidate out.
    """
    checkpoint_dir(findings.sparkSession)
    # Finding candidates means reading whole texts, and the forest reads its rows many times.
    known = findings.where(F.col(label).isin(0, 1)).checkpoint()
    lowest, highest = known.agg(F.min(label), F.max(label)).first()
    if lowest == highest:
        return 1.0 if highest is None else float(highest)
    labelled = at_most(known, max_findings, F.col("value"))
    forest = RandomForestClassifier(labelCol="_label", featuresCol="_features", numTrees=30, maxDepth=8, seed=seed)
    stages = [FeatureHasher(inputCols=CONTEXT, outputCol="_context", numFeatures=256),
              VectorAssembler(inputCols=[*NUMBERS, "_context"], outputCol="_features"), forest]
    return Pipeline(stages=stages).fit(describe(labelled).withColumn("_label", F.col(label).cast("double")))


def judge(candidates: DataFrame, model: PipelineModel | float) -> DataFrame:
    """``candidates`` with ``score``, the probability that the value is a secret."""
    if isinstance(model, float):
        return candidates.withColumn("score", F.lit(model))
    judged = model.transform(describe(candidates))
    return judged.select(*candidates.columns, vector_to_array("probability")[1].alias("score"))


def scan(docs: DataFrame, model: PipelineModel | float, text: str = "text", path: str = "source",
         keep: tuple[str, ...] = ("doc_id",), least_score: float = 0.5) -> DataFrame:
    """Every candidate in ``docs`` with its ``score`` and whether it counts as a secret."""
    found = judge(find_candidates(docs, text, path, keep), model)
    return found.withColumn("is_secret", F.col("score") >= least_score)

"""Leaked credentials in documents, with false alarms removed by a random forest.

Every run of 16 or more letters, digits and signs of common encodings is a
candidate, and so is every run of 8 or more that holds a digit.  The forest looks at its length, how often it changes between
capitals, small letters, digits and signs, how much of it reads like dictionary
words, the document's path and the words around it.  It learns from findings that
people have labelled.  Everything runs as DataFrame expressions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylake.session import materialize

#: Shorter runs need a digit, since most of them are plain words.
CANDIDATE = r"[A-Za-z0-9+/_=-]{16}|(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{8}"
#: What a word with candidates is cut into: all runs of the same signs, and colons.
PART = r"[A-Za-z0-9+/_=-]+|:"
WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: A dictionary word stands in this many documents at least.
DICTIONARY_DOCS = 3
#: Most labelled findings that the forest is fitted on.
SAMPLE = 20_000
FINDING = ["value", "before_2", "before_1", "after_1", "path"]


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """``doc_id``, ``place`` (word number), ``value``, the words around it and ``path`` of every candidate.

    A word such as a line of JSON can hold many candidates; the parts of the
    word itself are then their nearest neighbours.
    """
    words = docs.select("doc_id", F.col(path).cast("string").alias("path"), F.split(F.coalesce("text", F.lit("")), WHITE_SPACE).alias("words"))
    long = F.filter(F.sequence(F.lit(0), F.size("words") - 1),
                    lambda i: (F.length(F.get("words", i)) >= 8) & F.get("words", i).rlike(CANDIDATE))

    def around(i: Column) -> Column:
        return F.struct(i.alias("place"), *(F.get("words", i + step).alias(name) for step, name in ((-2, "_b2"), (-1, "_b1"), (0, "_word"), (1, "_a1"))))

    def near(i: Column) -> Column:
        return F.lower(F.regexp_replace(F.get("_parts", i), "[^A-Za-z=:]", ""))

    def finding(i: Column) -> Column:
        return F.struct(F.get("_parts", i).alias("value"), near(i - 2).alias("before_2"), near(i - 1).alias("before_1"), near(i + 1).alias("after_1"))

    parts = F.concat(F.array("_b2", "_b1"), F.regexp_extract_all("_word", F.lit(PART), F.lit(0)), F.array("_a1"))
    inside = F.filter(F.sequence(F.lit(2), F.size("_parts") - 2), lambda i: F.get("_parts", i).rlike(CANDIDATE))
    return (words.select("doc_id", "path", F.inline(F.transform(long, around)))
            .select("doc_id", "path", "place", parts.alias("_parts"))
            .select("doc_id", "path", "place", F.inline(F.transform(inside, finding)))
            .select("doc_id", "place", "value", "before_2", "before_1", "after_1", "path"))


def dictionary_triples(docs: DataFrame, least: int = DICTIONARY_DOCS) -> str:
    """For each of the 26**3 triples of small letters, 1 if a dictionary word of ``docs`` holds it, else 0."""
    short = F.filter(F.array_distinct(F.split("text", WHITE_SPACE)), lambda w: w.rlike("^[a-z]{3,8}$"))
    words = docs.select(F.explode(short).alias("word")).groupBy("word").count().where(F.col("count") >= least)
    triples = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 2), lambda i: F.substr("word", i, F.lit(3)))).alias("t"))
    known = {row["t"] for row in triples.distinct().toLocalIterator()}
    letters = [chr(97 + i) for i in range(26)]
    return "".join("1" if a + b + c in known else "0" for a in letters for b in letters for c in letters)


def described(findings: DataFrame, triples: str) -> DataFrame:
    """Add the forest's features to rows with the columns ``FINDING``."""
    value = F.coalesce("value", F.lit(""))
    kinds = value
    for pattern, kind in (("[a-z]", "a"), ("[A-Z]", "A"), ("[0-9]", "0"), ("[^a-zA-Z0]", "-")):
        kinds = F.regexp_replace(kinds, pattern, kind)
    known = F.split(F.lit(" ".join(triples)), " ")
    letters = F.split(F.lower(value), "")

    def letter(i: Column) -> Column:
        return F.ascii(F.get("_letters", i)) - 97

    def in_dictionary(i: Column) -> Column:
        a, b, c = letter(i), letter(i + 1), letter(i + 2)
        plain = a.between(0, 25) & b.between(0, 25) & c.between(0, 25)
        return F.when(plain, F.get(known, a * 676 + b * 26 + c) == "1").otherwise(False)

    starts = F.when(F.length(value) >= 3, F.sequence(F.lit(0), F.length(value) - 3)).otherwise(F.array().cast("array<int>"))
    size = F.greatest(F.length(value), F.lit(1))
    return (findings.withColumn("_letters", letters)
            .withColumn("length", F.length(value).cast("double"))
            .withColumn("changes", (F.length(F.regexp_replace(kinds, r"(.)\1+", "$1")) - 1) / size)
            .withColumn("digits", F.regexp_count(value, F.lit("[0-9]")) / size)
            .withColumn("variety", F.size(F.array_distinct("_letters")) / size)
            .withColumn("dictionary", F.size(F.filter(starts, in_dictionary)) / size)
            .drop("_letters"))


FEATURES = ["length", "changes", "digits", "variety", "dictionary", "before_2", "before_1", "after_1", "path"]


def train_forest(labelled: DataFrame, triples: str, sample: int = SAMPLE) -> PipelineModel | float:
    """Fit on about ``sample`` of the ``labelled`` findings at most (``FINDING`` and ``label``, 1 for a credential).

    Labels of one kind, or none, teach a forest nothing.  The result is then one
    score for every candidate: the share of credentials as if one more finding
    of each kind had been labelled.
    """
    rows = materialize(labelled.where("label is not null").select(*FINDING, F.col("label").cast("double").alias("label")))
    total, real = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if real in (0, total):
        return (real + 1) / (total + 2)
    share = min(1.0, sample / total)
    drawn = rows.where(F.pmod(F.xxhash64(*FINDING), F.lit(1_000_000)) < share * 1_000_000)
    stages = [FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=512),
              RandomForestClassifier(numTrees=30, maxDepth=8, featureSubsetStrategy="0.3", seed=3)]
    return Pipeline(stages=stages).fit(described(drawn, triples))


def secret_findings(docs: DataFrame, labelled: DataFrame, path: str = "source") -> DataFrame:
    """Every candidate of ``docs`` with its ``score`` and whether it is a ``secret``.

    The value itself is masked but for its first four characters.  Null and
    empty texts have no candidates; repeated rows are reported each time.  An
    empty table gives no rows.  Without labels of both kinds all candidates have
    one score (see ``train_forest``), and are secrets if it is above 0.5.
    """
    triples = dictionary_triples(docs)
    forest = train_forest(labelled, triples)
    found = candidates(docs, path)
    if isinstance(forest, float):
        scored = found.withColumn("score", F.lit(forest)).withColumn("secret", F.lit(forest > 0.5))
    else:
        scored = (forest.transform(described(found, triples)).withColumn("score", vector_to_array("probability")[1])
                  .withColumn("secret", F.col("prediction") == 1))
    return scored.select("doc_id", "place", F.concat(F.substring("value", 1, 4), F.lit("...")).alias("masked"),
                         F.length("value").alias("length"), "score", "secret")

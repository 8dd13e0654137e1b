"""Secrets in texts: candidates judged by a random forest.

Any long run of key characters may be a password or an access token, but most
are checksums, identifiers, numbers or file names. A random forest trained on
labelled findings tells them apart by length, changes between kinds of
characters, the share that dictionary words cover, signs of a path, and the
neighbouring words. Everything runs as built-in Spark SQL and ML functions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml import Pipeline
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import written

# Shortest run of key characters that is looked at.
SHORTEST = 16
_RUN = f"[A-Za-z0-9+/_=.-]{{{SHORTEST},}}"
# In a word with several runs, each with what stands close to it.
_PIECE = f"(?s).{{0,32}}?{_RUN}.?"
# Words that name a secret, and words that name harmless identifiers.
SECRET_WORDS = "token|secret|passw|pwd|api|key|auth|credential|bearer|private"
HARMLESS_WORDS = "commit|sha|md5|checksum|digest|hash|uuid|guid|build|revision|version|file|path"
# Everyday parts of identifiers and file names.
DICTIONARY = ("the|and|ing|tion|ent|test|data|user|name|file|index|image|config|main|model|table|page|site|"
              "home|node|list|item|view|text|time|date|info|code|type|http|www|com|org|html|example")

FEATURES = {
    "length": "length(value)",
    "digits": "regexp_count(value, '[0-9]') / length(value)",
    "changes": ("regexp_count(value, '[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])|[A-Z](?=[a-z])')"
                " / length(value)"),
    "distinct": "size(array_distinct(split(value, ''))) / length(value)",
    "hexadecimal": "CAST(value RLIKE '^[0-9a-f]+$' OR value RLIKE '^[0-9A-F]+$' AS int)",
    "dictionary": f"1 - length(regexp_replace(lower(value), '{DICTIONARY}', '')) / length(value)",
    "words": "length(regexp_replace(value, '[A-Z]?[a-z]{4,}', '')) / length(value)",
    "vowels": "regexp_count(value, '[aeiouAEIOU]') / greatest(regexp_count(value, '[A-Za-z]'), 1)",
    "path": r"regexp_count(word, '[/\\\\]|[.][a-z]{2,4}$|://')",
    "quoted": "CAST(word RLIKE '[\"\\']' AS int)",
    "assigned": "CAST(before RLIKE '[=:]$' OR word RLIKE '^[A-Za-z_]+[=:]' AS int)",
    "named_secret": f"CAST(lower(concat(before, ' ', word)) RLIKE '{SECRET_WORDS}' AS int)",
    "named_harmless": f"CAST(lower(concat(before, ' ', after)) RLIKE '{HARMLESS_WORDS}' AS int)",
}
# Those that depend on where a candidate stands.
SURROUNDINGS = ("path", "quoted", "assigned", "named_secret", "named_harmless")
# Characters on either side of a run in which its neighbouring words are sought.
NEAR = 100


def candidates(texts: DataFrame) -> DataFrame:
    """Every candidate in ``texts``: all columns but ``text``, and ``at``
    (number of the word, from 0), ``word``, ``value`` (the run of key
    characters), ``before`` (the two words before) and ``after``.

    A word without spaces, such as a link or a line of JSON, may hold several
    runs. Each is a candidate, whose ``word`` is the part of the word around it.
    """
    others = [f"`{c}`" for c in texts.columns if c not in ("text", "at", "word", "value", "before", "after")]
    found = (f"transform(words, (w, i) -> CASE WHEN length(w) >= {SHORTEST} AND w RLIKE '{_RUN}' THEN "
             "struct(i AS at, w AS word, concat_ws(' ', get(words, i - 2), get(words, i - 1)) AS before, "
             "coalesce(get(words, i + 1), '') AS after) END)")
    return (texts.selectExpr(*others, r"split(text, '[\\x20\\x09-\\x0D]+') AS words")
            .selectExpr(*others, f"inline(filter({found}, x -> x IS NOT NULL))")
            .selectExpr(*others, "at", "before", "after",
                        f"explode(CASE WHEN regexp_count(word, '{_RUN}') = 1 THEN array(word) "
                        f"ELSE regexp_extract_all(word, '{_PIECE}', 0) END) AS word")
            .selectExpr(*others, "at", "word", f"regexp_extract(word, '{_RUN}', 0) AS value", "before", "after"))


def key_runs(docs: DataFrame) -> DataFrame:
    """Longest runs of ASCII letters, digits and ``_-+/`` with 16 characters or
    more, a digit among them: ``doc_id``, ``position`` (characters before it)
    and ``candidate``. Null and empty texts hold none."""
    return _placed_runs(docs).select("doc_id", "position", "candidate")


def _placed_runs(docs: DataFrame) -> DataFrame:
    """``key_runs`` with the ``word`` that holds each, ``before`` (the two words
    before it) and ``after``, as far as they stand within ``NEAR`` characters."""
    # Each run with what lies between it and the one before, from which a
    # running sum gives the position. Only these pieces are shuffled. Anchored
    # to the last match, so that a text's end is not searched again and again.
    run = f"[A-Za-z0-9_+/-]{{{SHORTEST},}}"
    pieces = "regexp_extract_all(text, '(?s)\\\\G(.*?)({0})', {1})".format
    words = "split({0}, '[\\\\x20\\\\x09-\\\\x0D]+')".format
    end = "aggregate(gap, 0, (n, x) -> n + length(x)) + aggregate(run, 0, (n, x) -> n + length(x))"
    return (docs.where(f"text RLIKE '{run}'")
            .selectExpr("doc_id", "text", "monotonically_increasing_id() AS _row", f"{pieces(run, 1)} AS gap",
                        f"{pieces(run, 2)} AS run")
            .selectExpr("doc_id", "_row", "transform(gap, x -> length(x)) AS gap", "run",
                        f"transform(gap, (x, i) -> right(concat(coalesce(get(run, i - 1), ''), x), {NEAR})) AS head",
                        f"transform(run, (x, i) -> left(concat(get(gap, i + 1), get(run, i + 1)), {NEAR})) AS tail",
                        f"substring(text, 1 + {end}, {NEAR}) AS last")
            .selectExpr("doc_id", "_row", "last", "posexplode(arrays_zip(gap, run, head, tail)) AS (at, x)")
            .selectExpr("doc_id", "x.run AS candidate", f"{words('x.head')} AS head", f"{words('coalesce(x.tail, last)')} AS tail",
                        "sum(x.gap + length(x.run)) OVER (PARTITION BY _row ORDER BY at) - length(x.run) AS position")
            .where("candidate RLIKE '[0-9]'")
            .selectExpr("doc_id", "position", "candidate", "concat(element_at(head, -1), candidate, tail[0]) AS word",
                        "concat_ws(' ', get(head, size(head) - 3), get(head, size(head) - 2)) AS before",
                        "coalesce(get(tail, 1), '') AS after"))


def judged_runs(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """``key_runs`` of ``docs`` with the verdict ``is_secret``.

    ``findings`` holds texts that people have judged (``text``, ``is_secret``).
    A candidate with such a text gets its judgement, true where they differ. A
    forest judges the others by their text and by the words around them,
    averaged over all places, so equal candidates get equal verdicts. It learns
    from the findings alone and, where they stand in ``docs``, from the words
    around them there. Findings of one kind only decide for all candidates;
    without findings the verdict is null.
    """
    known = written(findings.where("text IS NOT NULL AND is_secret IS NOT NULL")
                    .groupBy("text").agg(F.expr("bool_or(CAST(is_secret AS boolean)) AS judged")))
    kinds = [row.judged for row in known.select("judged").distinct().collect()]
    if len(kinds) < 2:
        return key_runs(docs).withColumn("is_secret", F.lit(kinds[0] if kinds else None).cast("boolean"))
    found = written(_placed_runs(docs))
    around = _measured(found.withColumnRenamed("candidate", "value"), SURROUNDINGS)
    seen = written(_measured(around.groupBy("value").agg(*(F.avg(f"_{name}").alias(f"_{name}") for name in SURROUNDINGS)),
                             [name for name in FEATURES if name not in SURROUNDINGS])
                   .join(known.withColumnRenamed("text", "value"), "value", "left"))
    columns = ["CAST(judged AS double) AS _label", *(f"_{name}" for name in FEATURES)]
    model = _fitted(_measured(candidates(known)).selectExpr(*columns)
                    .union(seen.where("judged IS NOT NULL").selectExpr(*columns)))
    verdicts = (model.transform(seen).withColumn("_score", vector_to_array("_probability")[1])
                .selectExpr("value AS candidate", "coalesce(judged, _score >= 0.5) AS is_secret"))
    return found.join(verdicts, "candidate").select("doc_id", "position", "candidate", "is_secret")


def _measured(found: DataFrame, names: Iterable[str] = FEATURES) -> DataFrame:
    return found.selectExpr("*", *(f"CAST({FEATURES[name]} AS double) AS _{name}" for name in names))


def trained(findings: DataFrame, trees: int = 20, depth: int = 6, seed: int = 7) -> PipelineModel:
    """Forest fitted on labelled findings: ``text`` (the finding with the words
    around it) and ``is_secret`` (0 or 1), both kinds present. The caller bounds
    their number."""
    return _fitted(_measured(candidates(findings.selectExpr("text", "CAST(is_secret AS double) AS _label"))),
                   trees, depth, seed)


def _fitted(rows: DataFrame, trees: int = 20, depth: int = 6, seed: int = 7) -> PipelineModel:
    # A fitted forest holds on to its training summary, and so to the session,
    # which can't be sent to tasks once it has observed a query. A copy does not.
    return Pipeline(stages=[
        VectorAssembler(inputCols=[f"_{name}" for name in FEATURES], outputCol="_features"),
        RandomForestClassifier(featuresCol="_features", labelCol="_label", probabilityCol="_probability",
                               numTrees=trees, maxDepth=depth, seed=seed)]).fit(rows).copy()


def secrets(docs: DataFrame, model: PipelineModel) -> DataFrame:
    """Candidates in ``docs`` with the forest's verdict: ``doc_id``, ``at``,
    ``value``, ``score`` (share of votes for a secret) and ``is_secret``.

    One row per occurrence, so repeated rows repeat their findings. Null and
    empty texts hold none; other columns of ``docs`` are ignored.
    """
    judged = model.transform(_measured(candidates(docs.select("doc_id", "text"))))
    return (judged.withColumn("score", vector_to_array("_probability")[1])
            .select("doc_id", "at", "value", "score", (F.col("score") >= 0.5).alias("is_secret")))

"""Detect and redact credentials, using a random forest to filter out false positives.

A high-recall regex extracts candidates. The forest is trained with MLlib and compiled to a SQL
expression, so a scan is a plain projection with no shuffle and no Python on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    col,
    concat,
    element_at,
    expr,
    flatten,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from themeloom.functions.arrays import let
from themeloom.llm.frames import unpack_row, sanitize_text
from themeloom.llm.secret_features import CANDIDATE, extract_finding_features
from themeloom.runtime import materialize

MASK = "[SECRET]"
SUM_BLOCK_SIZE = 256


@dataclass(frozen=True)
class SecretForest:
    """Decision trees as SQL expressions, each mapping a feature array `x` to a probability."""

    trees: tuple[str, ...]

    def probabilities(self, features_col: str) -> Column:
        """Return the mean tree prediction for each feature array in `features_col`."""
        return expr(
            f"transform({features_col}, x -> ({' + '.join(self.trees)}) / {len(self.trees)})"
        )


def fit_secret_forest(
    findings: DataFrame, n_trees: int = 20, max_depth: int = 8, seed: int = 1
) -> SecretForest:
    """Fit a random forest on all triaged `findings` (path, before, value, after, is_secret).

    `before` and `after` hold the text around the value. Null text is treated as empty, and rows
    with a null label are dropped. With no labelled rows, every candidate is classified as a secret.
    """
    features = extract_finding_features(*map(col, ["value", "before", "after", "path"]))
    labelled_df = materialize(findings.where(col("is_secret").isNotNull()))
    if labelled_df.isEmpty():
        return SecretForest(("1D",))
    label = col("is_secret").cast("double").alias("label")
    train_df = materialize(
        labelled_df.select(array_to_vector(features).alias("features"), label)
    )
    estimator = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=seed
    )
    roots = [tree._java_obj.rootNode() for tree in estimator.fit(train_df).trees]
    return SecretForest(tuple(map(_tree_to_sql, roots)))


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path: str | None = None,
    threshold: float = 0.5,
    output_col: str = "secrets",
) -> DataFrame:
    """Scan each row's full `text` and add the struct `output_col` (n_candidates, findings, redacted).

    `path` optionally names a column holding the text's source path. Each finding is (start, end,
    probability), with end-exclusive code point offsets and a probability of at least `threshold`.
    `redacted` is the text with each finding replaced by `[SECRET]`. Null text has no findings and
    stays null; a null path is treated as empty.

    Duplicate rows are preserved, and empty input yields empty output. An existing `output_col`
    column is overwritten; all other columns pass through.
    """
    source_path = (col(path) if path else lit("")).alias("path")
    df = docs.select(
        struct("*").alias("row"), sanitize_text("text").alias("text"), source_path
    )
    df = df.withColumn("value", regexp_extract_all("text", lit(CANDIDATE), 0))

    # The text alternates between gaps and candidates; the gaps provide context and offsets.
    gaps = when(size("value") > 0, F.split("text", CANDIDATE)).otherwise(array("text"))
    before, after = (F.slice("gaps", start, size("value")) for start in (1, 2))
    df = df.withColumn("gaps", gaps).withColumns({"before": before, "after": after})

    def extract_features(candidate: Column) -> Column:
        # Include the previous candidate, since a secret's key name may itself match the pattern.
        context = concat(candidate["previous"], candidate["before"])
        return extract_finding_features(
            candidate["value"], context, candidate["after"], col("path")
        )

    previous = F.slice(array_prepend("value", ""), 1, size("value")).alias("previous")
    features = transform(
        arrays_zip(previous, "before", "value", "after"), extract_features
    )
    lengths = zip_with(
        "before", "value", lambda gap, value: length(gap) + length(value)
    )
    df = df.withColumn("features", features).withColumns(
        {
            "probability": forest.probabilities("features"),
            "end": _cumulative_sums(lengths),
        }
    )
    df = df.withColumn("judged", arrays_zip("before", "value", "end", "probability"))

    def is_secret(candidate: Column) -> Column:
        return candidate["probability"] >= threshold

    def to_finding(candidate: Column) -> Column:
        start = (candidate["end"] - length(candidate["value"])).alias("start")
        return struct(
            start,
            candidate["end"].alias("end"),
            candidate["probability"].alias("probability"),
        )

    def redact(candidate: Column) -> Column:
        return concat(
            candidate["before"],
            when(is_secret(candidate), MASK).otherwise(candidate["value"]),
        )

    redacted = concat(
        array_join(transform("judged", redact), ""), element_at("gaps", -1)
    )
    result = struct(
        size("value").alias("n_candidates"),
        transform(F.filter("judged", is_secret), to_finding).alias("findings"),
        when(col("row.text").isNotNull(), redacted).alias("redacted"),
    )
    return unpack_row(df, output_col, result)


def _tree_to_sql(node) -> str:
    """Compile an MLlib tree node to nested SQL `if`s, with the secret probability at each leaf."""
    if node.numDescendants() == 0:
        counts = node.impurityStats()
        return f"{1 - counts.prob(0.0)!r}D"
    split = node.split()
    left = _tree_to_sql(node.leftChild())
    right = _tree_to_sql(node.rightChild())
    return f"if(x[{split.featureIndex()}] <= {split.threshold()!r}D, {left}, {right})"


def _cumulative_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an array column.

    Appending to an array copies it, so the sums are computed in blocks to keep long arrays cheap.
    """

    def append_sum(acc: Column, x: Column) -> Column:
        return array_append(acc, element_at(acc, -1) + x)

    def scan_from_zero(values: Column) -> Column:
        return aggregate(values, array(lit(0)), append_sum)

    def scan_blocks(values: Column) -> Column:
        starts = sequence(lit(1), size(values) + 1, lit(SUM_BLOCK_SIZE))
        return transform(
            starts, lambda start: scan_from_zero(F.slice(values, start, SUM_BLOCK_SIZE))
        )

    def merge_blocks(blocks: Column) -> Column:
        offsets = scan_from_zero(transform(blocks, lambda sums: element_at(sums, -1)))
        shifted = zip_with(
            blocks,
            F.slice(offsets, 1, size(blocks)),
            lambda sums, offset: transform(
                F.slice(sums, 2, SUM_BLOCK_SIZE), lambda x: offset + x
            ),
        )
        return flatten(shifted)

    return let(let(numbers, scan_blocks), merge_blocks)

"""From raw documents to token ids: the stages that prepare a corpus for training.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory, and processes
the full output of the previous stage. Every stage except the last preserves its input columns,
regardless of their names. Texts are never truncated, and empty input produces empty output.

    python corpus_pipeline.py TABLES --out FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from themeloom.llm import bpe
from themeloom.llm.decontamination import decontaminate
from themeloom.llm.frames import sanitize_text
from themeloom.llm.jaccard import drop_near_duplicates
from themeloom.llm.language import filter_known_languages
from themeloom.llm.secret_examples import generate_seed_findings
from themeloom.llm.secret_scan import fit_secret_forest, scan_secrets
from themeloom.llm.tables import read_documents, read_table
from themeloom.runtime import build_session, resolve_output_folder
from themeloom.sources.tables import write_table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that match no labelled language, including nulls and texts without letters.

    A null `lang` is filled with the prediction. Duplicate rows are all kept or all dropped.
    """
    return filter_known_languages(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles).

    Identical rows are deduplicated. Null texts and texts without words are not clustered.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing at least 80% of a benchmark item's 5-word shingles. Keep null texts."""
    return decontaminate(
        docs, read_table(spark, sf_dir, "benchmark"), width=5, threshold=0.8
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update `n_chars`. Rows without findings are unchanged."""
    forest = fit_secret_forest(generate_seed_findings(spark))
    nested_df = docs.select(struct("*").alias("doc"), "text", "source")
    doc = col("doc")
    redacted = col("secrets.redacted")
    masked = doc.withField("text", redacted).withField(
        "n_chars", length(redacted).cast("long")
    )
    result = when(size("secrets.findings") > 0, masked).otherwise(doc).alias("doc")
    return scan_secrets(nested_df, forest, path="source").select(result).select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and whether they decode to its text. Nulls yield no tokens."""
    return bpe.encode_and_decode(docs, bpe.Vocabulary.load()).select(
        "doc_id",
        "lang",
        "source",
        col("tokens.ids").alias("token_ids"),
        size("tokens.ids").cast("long").alias("n_tokens"),
        (col("tokens.bytes") == sanitize_text("text").cast("binary")).alias(
            "round_trips"
        ),
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secret_scan", mask_secrets),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output.

    Each stage's output is written as Parquet under `out_dir` (by default a new shared directory)
    and read back as the next stage's input.
    """
    output_dir = resolve_output_folder(spark, out_dir, "corpus_pipeline")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def main() -> None:
    """Parse the command-line arguments and run the pipeline."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "--out", required=True, help="the folder for each stage's table"
    )
    args = parser.parse_args()
    run(build_session("themeloom corpus pipeline"), args.tables, args.out)


if __name__ == "__main__":
    main()

"""One job per operator, each returning a row per document, page or conversation."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    collect_list,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from themeloom.llm import bpe, chat
from themeloom.llm.decontamination import flag_contamination
from themeloom.llm.jaccard import jaccard_join
from themeloom.llm.language import fit_language_filters, identify_language
from themeloom.llm.personal_candidates import PII_KINDS
from themeloom.llm.personal_data import find_personal_data, fit_span_classifier
from themeloom.llm.quality_classifier import fit_quality_model, score_quality
from themeloom.llm.quality_rules import (
    apply_quality_rules,
    fit_anomaly_filter,
    with_statistics,
)
from themeloom.llm.secret_examples import generate_seed_findings
from themeloom.llm.secret_scan import fit_secret_forest, scan_secrets
from themeloom.llm.tables import read_documents, read_table
from themeloom.llm.url_rules import (
    ALLOW,
    BLOCK,
    classify_urls,
    compile_site_rules,
    compile_wildcard_rules,
)
from themeloom.runtime import materialize

# Default crawl policy: (verdict, host, path) rules for known sites, and patterns that block
# gambling, drug, adult, spam and advertising pages on all other sites.
SITE_POLICY = [
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
]
BLOCKED_PATTERNS = [
    "^casino^",
    "^poker^",
    "^bets^",
    "^betting^",
    "^cheap^pills^",
    "^viagra^",
    "^adult^",
    "^porn^",
    "^xxx^",
    "^spam^",
    "^ads^track*",
    "^adserver^",
    "/wp-login.php^",
]


def near_duplicate_classes(
    spark: SparkSession, data_dir: str, width: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Return each document's shingle count, near-duplicate component and link count."""
    return jaccard_join(read_table(spark, data_dir, "documents"), width, threshold)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the base spans."""
    docs = read_documents(spark, data_dir)
    annotated = find_personal_data(docs, fit_span_classifier(docs))
    spans = col("personal.spans")
    base_spans = F.filter(spans, lambda span: span["is_base"])

    def count_spans(kind: str) -> Column:
        return size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")

    return annotated.select(
        "doc_id",
        *(
            count_spans(kind.name).alias(f"n_{kind.name}")
            for kind in PII_KINDS
            if kind.is_base
        ),
        _sha256(_format_spans(base_spans, "kind", "start", "end")).alias("base_sha256"),
        _format_spans(spans, "kind", "start", "end").alias("spans"),
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    sites: Sequence[tuple[str, str, str]] = tuple(SITE_POLICY),
    blocked_patterns: Sequence[str] = tuple(BLOCKED_PATTERNS),
) -> DataFrame:
    """Return each page's host, path and verdict, with the site rule or fallback pattern applied."""
    patterns = [(BLOCK, pattern) for pattern in blocked_patterns]
    rules = compile_site_rules(_frame(spark, sites, "verdict", "host", "path")).union(
        compile_wildcard_rules(_frame(spark, patterns, "verdict", "pattern"))
    )
    classified = classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    rule = col("judgement.rule")
    is_pattern = rule.isin(list(blocked_patterns))
    return classified.select(
        "page_id",
        "judgement.host",
        "judgement.path",
        when(~is_pattern, rule).alias("rule"),
        "judgement.verdict",
        when(is_pattern, rule).alias("pattern"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _is_in_fold(0, of=5))
    filters = fit_language_filters(docs.where(~col("held_out")))
    return identify_language(docs, filters).select(
        "doc_id", "held_out", col("language.lang").alias("lang_pred"), "language.score"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    decoded = bpe.encode_and_decode(
        read_documents(spark, data_dir), bpe.Vocabulary.load(rank_file)
    )
    token_ids = col("tokens.ids")
    return decoded.select(
        "doc_id",
        size(token_ids).cast("long").alias("n_tokens"),
        _sha256(array_join(token_ids.cast("array<string>"), ",")).alias("ids_sha256"),
        _sha256(col("tokens.bytes")).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and the benchmark item it covers most fully."""
    docs = read_documents(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return flag_contamination(docs, benchmark).select("doc_id", "contamination.*")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs = read_documents(spark, data_dir)
    is_held_out = _is_in_fold(1, of=3)
    model = fit_quality_model(
        docs, _read_quality_labels(spark, data_dir).where(~is_held_out)
    )
    return score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "quality.*"
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format `turns`, parse them back, and hash each conversation's turns and loss text.

    Hashing needs the full input in order, so split conversations are reassembled first.
    """
    formatted = col("formatted")
    parts = chat.format_conversations(turns).withColumn(
        "turns", chat.parse_turns(formatted)
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    parsed_part = struct(
        "part",
        size("turns").alias("n_turns"),
        array_join(lines, "").alias("transcript"),
        chat.loss_text(formatted, col("loss_spans")).alias("loss"),
        length(formatted).alias("n_chars"),
    )
    unsplit = parts.where(~col("is_cut")).select(
        "conv_id", array(parsed_part).alias("parts")
    )
    split_parts = parts.where("is_cut").select("conv_id", parsed_part.alias("part"))
    reassembled = split_parts.groupBy("conv_id").agg(
        sort_array(collect_list("part")).alias("parts")
    )

    def sum_over_parts(field: str) -> Column:
        return aggregate(f"parts.{field}", lit(0).cast("long"), lambda acc, x: acc + x)

    return unsplit.union(reassembled).select(
        "conv_id",
        sum_over_parts("n_turns").alias("n_turns"),
        _sha256(array_join("parts.transcript", "")).alias("turns_sha256"),
        length(array_join("parts.loss", "")).cast("long").alias("loss_chars"),
        _sha256(array_join("parts.loss", "")).alias("loss_sha256"),
        sum_over_parts("n_chars").alias("formatted_chars"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as start:end and a digest of its redacted text."""
    forest = fit_secret_forest(generate_seed_findings(spark))
    return scan_secrets(
        read_table(spark, data_dir, "documents"), forest, path="source"
    ).select(
        "doc_id",
        col("secrets.n_candidates").cast("long").alias("n_candidates"),
        size("secrets.findings").cast("long").alias("n_secrets"),
        _format_spans(col("secrets.findings"), "start", "end").alias("spans"),
        _sha256(col("secrets.redacted")).alias("redacted_sha256"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the thresholds and anomaly filter."""
    docs = read_documents(spark, data_dir)
    doc_stats = materialize(with_statistics(docs).select("doc_id", "statistics"))
    anomaly_filter = fit_anomaly_filter(
        doc_stats, _read_quality_labels(spark, data_dir)
    )
    count_fields = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return apply_quality_rules(doc_stats, anomaly_filter).select(
        "doc_id",
        *(f"statistics.{name}" for name in count_fields),
        "verdict.base_failed",
        "verdict.kept",
        "verdict.anomaly_score",
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", col("quality").alias("label")
    )


def _sha256(value: Column) -> Column:
    return sha2(value, 256)


def _format_spans(spans: Column, *fields: str) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", *(span[name] for name in fields))
    )
    return array_join(formatted, ",")


def _frame(spark: SparkSession, rows: Sequence[tuple], *column_names: str) -> DataFrame:
    columns = [
        pa.array([row[i] for row in rows], pa.string())
        for i in range(len(column_names))
    ]
    return spark.createDataFrame(pa.table(columns, names=column_names))

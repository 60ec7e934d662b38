"""Incrementally update the stored corpus and its document frequencies as reviews change."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    ln,
    try_divide,
)

from themeloom.operators.changes import (
    VERSION_COLUMNS,
    VERSION_SCHEMA,
    with_initial_version,
    get_latest_texts,
    newest_versions,
    filter_newer_changes,
)
from themeloom.operators.cleaning import (
    deduplicate_reviews,
    tokenize_review,
    tokenize_long_texts,
)
from themeloom.operators.joins import filter_by_ids, with_join_hint
from themeloom.runtime import materialize, resolve_output_folder
from themeloom.sources.tables import read_table
from themeloom.sources.versioned import VersionedTable, make_sum_merger


class StoredCorpus:
    """A versioned table of cleaned reviews that supports upserts.

    Each row stores its change version, and deleted or too-short reviews remain as tombstones
    with a null line. A late or replayed change therefore never overwrites a newer one.
    """

    def __init__(self, reviews: DataFrame, folder: str):
        """Open the corpus in `folder`, initializing it from `reviews` if it does not exist."""
        schema = f"{VERSION_SCHEMA}, line string"
        self._table = VersionedTable(
            reviews.sparkSession, folder, schema, self._newest_rows
        )
        initial_rows = with_initial_version(
            tokenize_long_texts(deduplicate_reviews(reviews))
        )
        self._table.initialize(
            initial_rows.withColumn("line", array_join("terms", " ")).drop("terms")
        )

    @staticmethod
    def _newest_rows(df: DataFrame) -> DataFrame:
        """Return the latest row per review. Most are unchanged and need only an anti-join."""
        changed = df.where(isnotnull("change_id"))
        unchanged = df.where(isnull("change_id")).join(
            with_join_hint(changed.select("review_id")), "review_id", "left_anti"
        )
        return unchanged.unionByName(newest_versions(changed))

    def merge(self, changes: DataFrame) -> None:
        """Upsert a batch of changes. The cost depends only on the batch, not the table size."""
        line = array_join(tokenize_review(col("text")), " ")
        updates = get_latest_texts(changes).withColumn("line", line).drop("text")
        self._table.append(self._table.versions()[-1] + 1, updates)

    def compact(self) -> None:
        """Rewrite the table with one row per review to avoid merging on read."""
        self._table.compact()

    def read(self) -> DataFrame:
        """Return (review_id, line, change_id) for the reviews currently in the corpus."""
        return (
            self._table.read()
            .select("review_id", "line", "change_id")
            .dropna(subset="line")
        )


def split_by_arrival_time(changes: DataFrame, n_batches: int) -> Iterator[DataFrame]:
    """Split a change feed into batches of equal `received_at` intervals, earliest first."""
    received_at = col("received_at")
    start, end = changes.agg(F.min(received_at), F.max(received_at)).collect()[0]
    if start is None:
        return
    for i in range(1, n_batches):
        cutoff = lit((start + (end - start) * i / n_batches).isoformat()).cast(
            "timestamp_ntz"
        )
        yield changes.where(received_at < cutoff)
        changes = changes.where(received_at >= cutoff)
    yield changes


def corpus_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_batches: int = 3
) -> DataFrame:
    """Write the cleaned reviews to `corpus` and upsert the change feed in batches."""
    folder = f"{resolve_output_folder(spark, out_dir, 'corpus_upsert')}/corpus"
    corpus = StoredCorpus(read_table(spark, data_dir, "reviews"), folder)
    for batch in split_by_arrival_time(
        read_table(spark, data_dir, "review_updates"), n_batches
    ):
        corpus.merge(batch)
    corpus.compact()
    return corpus.read()


class StoredFrequencies:
    """Document frequencies maintained incrementally as reviews change.

    A journal records a review's terms before and after each applied change. Frequencies are
    derived from the journal one version at a time, so if a refresh fails between the journal
    write and the frequency write, the next refresh completes it.
    """

    def __init__(self, reviews: DataFrame, folder: str):
        """Open the frequencies in `folder`, computing them from `reviews` if they do not exist."""
        spark = reviews.sparkSession
        self._reviews = reviews
        self._journal = VersionedTable(
            spark,
            f"{folder}/journal",
            f"{VERSION_SCHEMA}, held array<string>, held_before array<string>",
            newest_versions,
            key="review_id",
        )
        self._frequencies = VersionedTable(
            spark,
            f"{folder}/frequencies",
            "term string, df_before bigint, df_after bigint",
            make_sum_merger("term"),
        )
        terms = deduplicate_reviews(reviews).select(
            explode(_distinct_terms_with_sentinel()).alias("term")
        )
        doc_freq = count("*")
        self._frequencies.initialize(
            terms.groupBy("term").agg(
                doc_freq.alias("df_before"), doc_freq.alias("df_after")
            )
        )

    def refresh(self, changes: DataFrame) -> None:
        """Apply changes newer than each review's current version, reading only affected reviews."""
        newer_changes = materialize(
            filter_newer_changes(changes, self._journal.matching)
        )
        first_changes = newer_changes.where(isnull("previous"))
        affected_reviews = filter_by_ids(self._reviews, first_changes, "review_id")
        originals = affected_reviews.select("review_id", "text").dropDuplicates(
            ["review_id"]
        )
        journal_entries = newer_changes.join(
            originals.select(
                "review_id", _distinct_terms_with_sentinel().alias("held_at_first")
            ),
            "review_id",
            "left",
        ).select(
            "review_id",
            *VERSION_COLUMNS,
            _distinct_terms_with_sentinel().alias("held"),
            coalesce("previous.held", "held_at_first").alias("held_before"),
        )
        self._journal.append(
            max(self._journal.versions(), default=0) + 1, journal_entries
        )

        last_applied_version = self._frequencies.versions()[-1]
        for version in self._journal.versions():
            if version > last_applied_version:
                self._frequencies.append(
                    version, _compute_frequency_deltas(self._journal.delta(version))
                )

    def read(self) -> DataFrame:
        """Return the initial and current frequencies as (term, df_before, df_after, idf)."""
        frequencies = self._frequencies.read()
        n_docs = (
            frequencies.where(isnull("term")).agg(F.sum("df_after")).collect()[0][0]
        )
        is_observed_term = isnotnull("term") & (col("df_before") + col("df_after") > 0)
        idf = ln(try_divide(lit(n_docs), "df_after"))
        return frequencies.where(is_observed_term).withColumn("idf", idf)


def _distinct_terms_with_sentinel() -> Column:
    """Return the distinct terms of `text` plus a null sentinel used to count documents.

    The result is null if the text is too short.
    """
    distinct_terms = array_distinct(tokenize_review(col("text")))
    return concat(distinct_terms, array(lit(None).cast("string")))


def _compute_frequency_deltas(journal_entries: DataFrame) -> DataFrame:
    increments = journal_entries.select(
        explode("held").alias("term"), lit(1).alias("step")
    )
    decrements = journal_entries.select(
        explode("held_before").alias("term"), lit(-1).alias("step")
    )
    return (
        increments.unionByName(decrements)
        .groupBy("term")
        .agg(lit(0).cast("long").alias("df_before"), F.sum("step").alias("df_after"))
    )


def idf_incremental_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the reviews' document frequencies and refresh them from the change feed."""
    folder = resolve_output_folder(spark, out_dir, "idf_incremental_refresh")
    frequencies = StoredFrequencies(read_table(spark, data_dir, "reviews"), folder)
    frequencies.refresh(read_table(spark, data_dir, "review_updates"))
    return frequencies.read()

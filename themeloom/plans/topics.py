"""Topic analysis jobs: hierarchy, lineage over time and cluster stability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    format_string,
    get,
    isnotnull,
    posexplode,
    when,
)

from themeloom.clustering import lloyd
from themeloom.clustering.bisecting import fit_bisecting_tree
from themeloom.clustering.lineage import find_topics, lineage_events
from themeloom.clustering.methods import ITERATIONS, DEFAULT_INIT, kmeans
from themeloom.clustering.scoring import with_cluster_labels, nearest_per_run
from themeloom.clustering.seeding import Draw, init_random_centroids
from themeloom.operators.cleaning import build_review_documents, remove_stop_words
from themeloom.operators.summaries import get_top_terms
from themeloom.sources.corpus import load_corpus_documents
from themeloom.sources.models import saved_centroids
from themeloom.sources.tables import read_table
from themeloom.vectors.documents import DocumentVectors
from themeloom.vectors.features import Features, tfidf, l2_normalize

# Jaccard similarity thresholds for a cluster to count as recovered or dissolved (Hennig, 2007).
RECOVERY_THRESHOLD = 0.75
DISSOLUTION_THRESHOLD = 0.5
# Initial clustering of each year, before similar clusters are merged into topics.
INITIAL_DRAW = Draw(32, DEFAULT_INIT.seed)


def bisecting_tree(
    spark: SparkSession, data_dir: str, draw: Draw = DEFAULT_INIT
) -> DataFrame:
    """Return each line's binary `path` in a bisecting K-Means tree on L2-normalized TF-IDF."""
    vectors = Features(load_corpus_documents(spark, data_dir)).unit_tfidf
    leaves = fit_bisecting_tree(vectors, draw.n_clusters, ITERATIONS, draw.seed).leaves
    return leaves.documents().select("doc_id", "corpus").toDF("line_id", "path")


def split_largest_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recluster the largest saved cluster, recomputing IDF over its members only."""
    counts = DocumentVectors.of(load_corpus_documents(spark, data_dir))
    with_parents = with_cluster_labels(
        counts, saved_centroids(spark, data_dir), "parent_id"
    ).store()
    sizes = with_parents.documents().groupBy("parent_id").count()
    largest = [
        row.parent_id for row in sizes.orderBy(desc("count"), "parent_id").take(1)
    ]
    member_features = Features(with_parents.where("parent_id", largest))
    return kmeans(member_features.tfidf_ln).assignments.select(
        col("doc_id").alias("line_id"), "parent_id", "cluster_id", "sq_dist"
    )


def cluster_stability(
    spark: SparkSession,
    data_dir: str,
    draw: Draw = DEFAULT_INIT,
    n_refits: int = 8,
    fraction: float = 0.5,
) -> DataFrame:
    """Measure each cluster's stability under resampling and reinitialization.

    K-Means on L2-normalized TF-IDF is fitted once to all lines, and `n_refits` times to a random
    `fraction` of them with different seeds, all in shared passes. Every refit then labels the whole
    corpus, and a cluster is scored by its Jaccard similarity to the best-matching refitted cluster.
    `recovery_rate` is the fraction of refits that recover it; `verdict` is based on the mean score.
    """
    vectors = Features(load_corpus_documents(spark, data_dir)).unit_tfidf
    init_configs = [
        Draw(draw.n_clusters, draw.seed + run) for run in range(n_refits + 1)
    ]
    samples = {
        run: lloyd.Sample(fraction, (draw.seed, run)) for run in range(1, n_refits + 1)
    }
    initial_centroids = init_random_centroids(vectors, init_configs)
    centroids = lloyd.fit(
        vectors, initial_centroids, ITERATIONS, lloyd.TOLERANCE, samples
    )

    labels = nearest_per_run(vectors, centroids).select(
        col("choices.cluster_id").alias("ids")
    )
    refits = posexplode(F.slice("ids", 2, n_refits)).alias("refit", "refit_id")
    overlaps = (
        labels.select(get("ids", 0).alias("cluster_id"), refits)
        .groupBy("cluster_id", "refit", "refit_id")
        .agg(count("*").alias("shared"))
        .withColumn(
            "size", F.sum("shared").over(Window.partitionBy("refit", "cluster_id"))
        )
        .withColumn(
            "refit_size", F.sum("shared").over(Window.partitionBy("refit", "refit_id"))
        )
    )
    jaccard = col("shared") / (col("size") + col("refit_size") - col("shared"))
    mean_jaccard = avg("jaccard")
    verdict = when(mean_jaccard >= RECOVERY_THRESHOLD, "stable").when(
        mean_jaccard > DISSOLUTION_THRESHOLD, "doubtful"
    )
    scores = (
        overlaps.groupBy("cluster_id", "size", "refit")
        .agg(F.max(jaccard).alias("jaccard"))
        .groupBy("cluster_id", "size")
        .agg(
            count("*").alias("n_refits"),
            avg((col("jaccard") >= RECOVERY_THRESHOLD).cast("int")).alias(
                "recovery_rate"
            ),
            mean_jaccard.alias("mean_jaccard"),
            F.min("jaccard").alias("min_jaccard"),
            verdict.otherwise("accidental").alias("verdict"),
        )
    )
    terms = get_top_terms(centroids.means().where(col("run") == 0), ["cluster_id"])
    return scores.join(terms.select("cluster_id", "terms"), "cluster_id")


def cluster_lineage(
    spark: SparkSession, data_dir: str, same_topic: float = 0.5
) -> DataFrame:
    """Find each year's topics and report which of them persist, split, merge, appear or end."""
    reviews, stop_words = (
        read_table(spark, data_dir, name) for name in ("reviews", "stop_words")
    )
    return yearly_lineage(reviews, stop_words, same_topic)


def archive_lineage(
    spark: SparkSession, data_dir: str, same_topic: float = 0.5
) -> DataFrame:
    """Compute topic lineage for the earlier years in `review_archive`."""
    archive = read_table(spark, data_dir, "review_archive")
    return yearly_lineage(
        archive, read_table(spark, data_dir, "stop_words"), same_topic
    )


def yearly_lineage(
    reviews: DataFrame, stop_words: DataFrame, same_topic: float
) -> DataFrame:
    """Compute year-over-year `lineage_events` for reviews (review_id, posted_at, text).

    All years share one IDF so that their centroids are comparable. `same_topic` is the cosine
    similarity above which clusters within a year are merged and topics across years are linked.
    """
    dated_reviews = reviews.where(isnotnull("posted_at"))
    year = format_string("%04d", F.year("posted_at"))
    docs = build_review_documents(dated_reviews.withColumn("year", year), "year")
    features = Features(remove_stop_words(docs, stop_words))
    vectors = l2_normalize(tfidf(features.counts, features.frequencies))
    by_year = vectors.regroup(lambda block: block.heads["year"])
    yearly_topics = find_topics(by_year, INITIAL_DRAW, ITERATIONS, same_topic)
    return lineage_events(yearly_topics, same_topic).select(
        col("from_period").cast("int").alias("from_year"),
        "from_cluster",
        col("to_period").cast("int").alias("to_year"),
        "to_cluster",
        "event",
        "similarity",
        "from_size",
        "to_size",
        "from_terms",
        "to_terms",
    )

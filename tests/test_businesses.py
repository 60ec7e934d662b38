"""Tests for per-city models and business clustering."""

from collections import Counter, defaultdict

from tests import brute_force
from tests.support import assert_rows_equal
from themeloom.plans import businesses


def test_fits_one_model_per_city(spark, tables):
    city_by_business = {
        row["business_id"]: row["city"] for row in tables.rows("businesses")
    }
    docs_by_city = defaultdict(dict)
    for review in tables.long_reviews():
        docs_by_city[city_by_business.get(review["business_id"])][
            review["review_id"]
        ] = review["terms"]
    expected = [
        (city, *row)
        for city, docs in docs_by_city.items()
        if city is not None
        for row in brute_force.kmeans(brute_force.tfidf(docs)).summary()
    ]
    assert_rows_equal(businesses.kmeans_per_city(spark, tables.dir), expected)


def expected_business_clusters(tables):
    reviews = [
        review for review in tables.long_reviews() if review["business_id"] is not None
    ]
    terms_by_business = defaultdict(list)
    for review in reviews:
        terms_by_business[review["business_id"]] += review["terms"]
    review_counts = Counter(review["business_id"] for review in reviews)
    result = brute_force.kmeans(
        brute_force.l2_normalize(brute_force.tfidf(terms_by_business))
    )
    return [
        (id_, review_counts[id_], label, sq_dist)
        for id_, label, sq_dist in result.members()
    ]


def test_clusters_businesses_by_aggregated_reviews(spark, tables):
    assert_rows_equal(
        businesses.business_clusters(spark, tables.dir),
        expected_business_clusters(tables),
    )


def test_clusters_are_unchanged_when_businesses_exceed_max_terms_in_row(
    spark, odd, any_model_size
):
    result = businesses.business_clusters(spark, odd.dir, max_terms_in_row=32)
    assert_rows_equal(result, expected_business_clusters(odd))

"""Rows of the reports worked out by hand, on the small shop with one order more in April."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from mercato.plans import checks, features, reports
from mercato.plans.model import StarModel
from tests.mini import D, D2, T1, MiniShop, bought, standard

APRIL = dt.date(2018, 4, 5)
MARCH_1, APRIL_1 = dt.date(2018, 3, 1), dt.date(2018, 4, 1)


@pytest.fixture(scope="module")
def model(spark):
    """A made-up order F600 of a mug, delivered in time."""
    mini = standard().land(
        APRIL,
        dt.datetime(2018, 4, 6, 5, 0, 0),
        [("F600", "k16", "delivered", "2018-04-05 10:00:00", "2018-04-09 08:00:00", "2018-04-20 00:00:00")],
        [("F600", "1", "mug", "v2", "15.25", "7.75")],
        [("F600", "1", "boleto", "1", "23.00")],
    )
    return StarModel(mini.shop(spark))


@pytest.fixture(scope="module")
def customers(spark):
    """Made-up customers: k11 and k14 are one person, k12 and k16 another; k15 has no state."""
    people = [("k11", "u1", "sp"), ("k12", "u2", " RJ"), ("k13", "u3", "MG"), ("k14", "u1", "SP"), ("k15", "u5", None), ("k16", "u2", "RJ")]
    return spark.createDataFrame(people, "customer_id string, customer_unique_id string, customer_state string")


@pytest.fixture(scope="module")
def reviews(spark):
    """Made-up reviews: two of A100, one without a score, and one of an unknown order."""
    scores = [("A100", 5), ("A100", 1), ("B200", 2), ("C300", 1), ("D400", None), ("F600", 4), ("Z000", 3)]
    return spark.createDataFrame(scores, "order_id string, review_score int")


def test_cohorts_and_customer_values(model, customers):
    cohorts = reports.customer_cohort_retention(model, customers).collect()
    assert {(r.cohort_month, r.months_since, r.active_customers, r.cohort_size) for r in cohorts} == {(MARCH_1, 0, 4, 4), (MARCH_1, 1, 1, 4)}
    values = {r.customer_unique_id: tuple(r)[1:] for r in reports.rfm_values(model, customers, APRIL).collect()}
    assert values == {"u1": (D2, 27, 2, Decimal("284.55")), "u2": (APRIL, 1, 2, Decimal("1265.25"))}


def test_review_scores(model, reviews):
    by_category = {r.product_category: tuple(r)[1:] for r in reports.review_score_by_category(model, reviews).collect()}
    assert by_category == {
        "lighting": (3, 2, 3.0, 0.5),
        "Uncategorized": (2, 2, 3.0, 0.5),
        "moveis": (1, 1, 2.0, 1.0),
        "kitchen": (2, 1, 4.0, 0.0),
    }
    by_lateness = {r.is_late: tuple(r)[1:] for r in reports.review_score_vs_late_delivery(model, reviews).collect()}
    assert by_lateness == {None: (3, pytest.approx(7 / 3), pytest.approx(2 / 3)), True: (1, 2.0, 1.0), False: (2, 4.0, 0.0)}


def test_late_rate_and_status_shares_by_date(model):
    late = {r.business_date: tuple(r)[1:] for r in reports.late_rate_by_date(model).collect()}
    assert late == {D: (1, 1, 1.0), D2: (1, 0, 0.0), APRIL: (1, 0, 0.0)}
    funnel = {(r.business_date, r.order_status): (r.orders, round(r.share, 6)) for r in reports.order_status_funnel(model).collect()}
    assert funnel == {
        (D, "shipped"): (1, 0.333333),
        (D, "delivered"): (1, 0.333333),
        (D, "canceled"): (1, 0.333333),
        (D2, "delivered"): (1, 0.5),
        (D2, "unavailable"): (1, 0.5),
        (APRIL, "delivered"): (1, 1.0),
    }


def test_top_sellers_and_freight_shares(model):
    top = sorted(tuple(r) for r in reports.top_sellers_by_month(model, k=2).collect())
    assert top == [
        (MARCH_1, 1, "v3", Decimal("1250.00"), 1),
        (MARCH_1, 2, "v1", Decimal("264.80"), 3),
        (APRIL_1, 1, "v2", Decimal("15.25"), 1),
    ]
    shares = {r.product_category: (r.revenue, r.freight, round(r.freight_share, 6)) for r in reports.freight_share_by_category(model).collect()}
    assert shares == {
        "lighting": (Decimal("264.80"), Decimal("36.30"), round(36.30 / 301.10, 6)),
        "Uncategorized": (Decimal("4.50"), Decimal("0.00"), 0.0),
        "moveis": (Decimal("1250.00"), Decimal("180.00"), round(180 / 1430, 6)),
        "kitchen": (Decimal("30.50"), Decimal("15.50"), round(15.5 / 46, 6)),
    }


def test_features_known_at_purchase(model, customers):
    rows = {r.order_id: tuple(r)[2:] for r in features.purchase_time_features(model, customers).collect()}
    assert rows == {
        "A100": (8, 5, 11, 3, Decimal("184.30"), Decimal("24.20"), 2, "SP", None),
        "B200": (13, 5, 13, 1, Decimal("1250.00"), Decimal("180.00"), 1, "RJ", True),
        "C300": (23, 5, 10, 1, Decimal("15.25"), Decimal("7.75"), 1, "MG", None),
        "D400": (0, 6, 11, 2, Decimal("100.25"), Decimal("19.85"), 2, "SP", False),
        "E500": (9, 6, 18, 0, Decimal("0.00"), Decimal("0.00"), 0, None, None),
        "F600": (10, 4, 15, 1, Decimal("15.25"), Decimal("7.75"), 1, "RJ", False),
    }


def test_quarantined_share_of_landed_rows(spark):
    orders, items, payments = bought(D)
    lost = [(f"L{i}", "k20", "lost", "2018-03-09 10:00:00", None, None) for i in range(2)]  # made-up bad status
    mini = MiniShop().land(D, T1, [*orders, *lost], items, [*payments, ("L1", "1", "boleto", "1", "9.00")])
    shop = mini.shop(spark)
    rows = {tuple(r) for r in checks.quarantine_summary(shop, StarModel(shop, D, D), D, D).collect()}
    assert rows == {(D, "order", "unknown order_status", 2, 0.4), (D, "payment", "parent order quarantined", 1, 0.25)}


def test_source_constraints_count_missing_and_repeated_keys(spark):
    customers = spark.createDataFrame(
        [("a", "u1"), ("a", None), ("b", "u2"), ("b", None), ("b", "u2"), (None, "u3"), (None, "u4"), (None, None)], "customer_id string, customer_unique_id string"
    )
    sellers = spark.createDataFrame([], "seller_id string")
    reviews = spark.createDataFrame([("r", "A100"), ("r", None), (None, None)], "review_id string, order_id string")
    found = [tuple(r) for r in checks.source_constraints(customers, sellers, reviews).collect()]
    assert found == [
        ("shop_customers", "customer_id", "not_null", 3),
        ("shop_customers", "customer_id", "unique", 2),
        ("shop_customers", "customer_unique_id", "not_null", 3),
        ("shop_sellers", "seller_id", "not_null", 0),
        ("shop_sellers", "seller_id", "unique", 0),
        ("shop_reviews", "review_id", "not_null", 1),
        ("shop_reviews", "order_id", "not_null", 2),
    ]

"""Golden results on the small homeware shop, and the bad-row reasons."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from mercato.plans import checks, jobs, silver
from mercato.plans.model import StarModel
from mercato.plans.warehouse import Warehouse
from tests.mini import D, D2, T1, T2, MiniShop, bought, standard


def _report(df):
    return sorted((r.product_category, r.revenue, r.order_count, r.order_item_count) for r in df.collect())


def test_silver_orders_of_day_and_empty_quarantine(spark):
    m = StarModel(standard().shop(spark), D, D)
    assert sorted(r.order_id for r in m.silver_orders.collect()) == ["A100", "B200", "C300"]
    assert m.quarantine.count() == 0


def test_fact_revenue_flag(spark):
    m = StarModel(standard().shop(spark), D, D)
    flags = {(r.order_id, r.order_item_id): r.counts_as_revenue for r in m.fact_order_items.collect()}
    assert flags == {("A100", 1): True, ("A100", 2): True, ("A100", 3): True, ("B200", 1): True, ("C300", 1): False}


def test_dim_product(spark):
    m = StarModel(standard().shop(spark))
    got = {r.product_id: r.product_category for r in m.dim_product.collect()}
    assert got == {"lamp": "lighting", "bulb": "Uncategorized", "sofa": "moveis", "mug": "kitchen"}


def test_report_for_two_days(spark):
    m = StarModel(standard().shop(spark))
    day1 = _report(m.daily_revenue_by_category.where(F.col("business_date") == D))
    assert day1 == [
        ("Uncategorized", Decimal("4.50"), 1, 1),
        ("lighting", Decimal("179.80"), 1, 2),
        ("moveis", Decimal("1250.00"), 1, 1),
    ]
    day2 = _report(m.daily_revenue_by_category.where(F.col("business_date") == D2))
    assert day2 == [("kitchen", Decimal("15.25"), 1, 1), ("lighting", Decimal("85.00"), 1, 1)]


def test_dropped_product_is_uncategorized_until_silver_reruns(spark):
    mini = standard()
    model = StarModel(mini.shop(spark))
    fact = model.fact_order_items
    mini.products = [p for p in mini.products if p[0] != "sofa"]
    new_dim = StarModel(mini.shop(spark)).dim_product
    from mercato.plans import gold

    report = gold.daily_revenue_by_category_from(fact, new_dim, D, D)
    assert _report(report) == [("Uncategorized", Decimal("1254.50"), 2, 2), ("lighting", Decimal("179.80"), 1, 2)]


def test_reconcile_matches_and_counts_quarantine(spark):
    mini = standard()
    # One bad order in the latest load of D: missing customer.
    orders, items, payments = bought(D)
    mini.land(D, T2, [*orders, ("F600", None, "delivered", "2018-03-09 09:00:00", None, None)], items, payments)
    m = StarModel(mini.shop(spark))
    r = checks.reconcile_revenue(m.shop, m.daily_revenue_by_category, m.quarantine, D, D2).first()
    assert r.source_revenue == Decimal("1534.55") and r.gold_revenue == Decimal("1534.55")
    assert r.matches and r.quarantined_rows == 1
    assert checks.reconciliation_exit_status(
        checks.reconcile_revenue(m.shop, m.daily_revenue_by_category, m.quarantine, D, D2)
    ) == 0


def test_reconcile_mismatch_when_a_fact_partition_is_lost(spark):
    m = StarModel(standard().shop(spark))
    from mercato.plans import gold

    fact = m.fact_order_items.where(F.col("business_date") != D2)
    report = gold.daily_revenue_by_category_from(fact, m.dim_product)
    result = checks.reconcile_revenue(m.shop, report, m.quarantine, D, D2)
    r = result.first()
    assert r.source_revenue == Decimal("1534.55") and r.gold_revenue == Decimal("1434.30") and not r.matches
    assert checks.reconciliation_exit_status(result) == 1


def test_range_total_is_zero_when_empty(spark):
    m = StarModel(standard().shop(spark))
    r = checks.range_total(m.daily_revenue_by_category, dt.date(2019, 1, 1), dt.date(2019, 1, 2)).first()
    assert r.revenue == Decimal("0.00")


def _faulty_shop():
    """D landed twice; the newer load also holds one row for each way to be rejected."""
    orders, items, payments = bought(D)
    orders = [
        ("H800", "k93", "lost in transit", "2018-03-09 15:00:00", None, None),
        ("J900", "k94", "invoiced", "09/03/2018 10:00", None, None),
        orders[1],
        *orders,
        ("G700", "k92", None, "2018-03-09 11:11:11", None, None),
        (None, "k90", "approved", "2018-03-09 07:00:00", None, None),
        ("F600", None, "created", "2018-03-09 20:20:20", None, None),
    ]
    items = [
        ("C300", "6", "mug", "v2", "3.00", "free"),
        ("B200", "10", "sofa", "v3", "3.00", "-2.50"),
        ("A100", "5", "mug", "v1", "-0.01", "1.00"),
        ("A100", "4", "mug", "v1", "12,50", "1.00"),
        *items,
        ("C300", "9", "ghost", "v2", "8.00", "1.00"),
        ("B200", "8", None, "v3", "8.00", "1.00"),
        ("G700", "2", "lamp", "v1", "89.90", "12.10"),
        ("Z000", "1", "lamp", "v1", "89.90", "12.10"),
        items[2],
        ("B200", "two", "bulb", "v2", "4.50", "0.00"),
        (None, "7", "bulb", "v2", "2.00", "0.50"),
    ]
    payments = [
        ("C300", "2", "voucher", "1", "-23.00"),
        ("C300", "3", "voucher", "1", "five"),
        *payments,
        payments[1],
        ("H800", "1", "boleto", "1", "60.00"),
        ("Z000", "2", "boleto", "1", "102.00"),
        ("A100", "first", "credit_card", "1", "1.50"),
        (None, "4", "debit_card", "1", "2.50"),
    ]
    return MiniShop().land_extract(D, T1).land(D, T2, orders, items, payments)


def test_every_reason_fires_and_silver_keeps_the_rest(spark):
    m = StarModel(_faulty_shop().shop(spark), D, D)
    q = {(r.entity, r.record_key, r.failure_reason) for r in m.quarantine.collect()}
    expected = {
        ("order", "(missing)", "missing order_id"),
        ("order", "B200", "duplicate order_id"),
        ("order", "F600", "missing customer_id"),
        ("order", "G700", "missing order_status"),
        ("order", "H800", "unknown order_status"),
        ("order", "J900", "invalid order_purchase_timestamp"),
        ("order_item", "?/7", "missing order_id"),
        ("order_item", "B200/two", "invalid order_item_id"),
        ("order_item", "A100/3", "duplicate order item"),
        ("order_item", "Z000/1", "unknown order"),
        ("order_item", "G700/2", "parent order quarantined"),
        ("order_item", "B200/8", "missing product_id"),
        ("order_item", "C300/9", "unknown product"),
        ("order_item", "A100/4", "invalid price"),
        ("order_item", "A100/5", "negative price"),
        ("order_item", "C300/6", "invalid freight_value"),
        ("order_item", "B200/10", "negative freight_value"),
        ("payment", "?/4", "missing order_id"),
        ("payment", "A100/first", "invalid payment_sequential"),
        ("payment", "B200/1", "duplicate payment"),
        ("payment", "Z000/2", "unknown order"),
        ("payment", "H800/1", "parent order quarantined"),
        ("payment", "C300/3", "invalid payment_value"),
        ("payment", "C300/2", "negative payment_value"),
    }
    assert q == expected
    assert m.quarantine.count() == len(expected)
    assert m.silver_orders.count() == 3
    assert m.silver_order_items.count() == 5
    assert m.silver_payments.count() == 3


def test_checked_relations_agree_with_silver_and_quarantine(spark):
    shop = _faulty_shop().shop(spark)
    m = StarModel(shop, D, D)
    for checked, entity, table in (
        (silver.orders_checked(shop, D, D), "order", m.silver_orders),
        (silver.order_items_checked(shop, D, D), "order_item", m.silver_order_items),
        (silver.payments_checked(shop, D, D), "payment", m.silver_payments),
    ):
        assert checked.where("failure_reason IS NULL").count() == table.count()
        assert checked.where("failure_reason IS NOT NULL").count() == m.quarantine.where(
            F.col("entity") == entity
        ).count()


def test_leading_zero_copy_loses_and_keeps_its_text(spark):
    orders, items, payments = bought(D)
    items.append(("B200", "01", "sofa", "v3", "1249.00", "180.00"))
    payments.append(("B200", "001", "boleto", "1", "1431.00"))
    # Of two copies the one whose text sorts first wins: '1249.00' before '1250.00', '1430.00' before '1431.00'.
    m = StarModel(MiniShop().land(D, T1, orders, items, payments).shop(spark), D, D)
    q = {(r.entity, r.record_key, r.failure_reason) for r in m.quarantine.collect()}
    assert q == {("order_item", "B200/1", "duplicate order item"), ("payment", "B200/001", "duplicate payment")}
    prices = {(r.order_id, r.order_item_id): r.price for r in m.silver_order_items.collect()}
    assert prices[("B200", 1)] == Decimal("1249.00")


def test_invalid_copy_that_sorts_first_still_loses_as_duplicate(spark):
    # 'created' sorts before 'shipped' but this copy has no customer.
    bad = ("A100", None, "created", "2018-03-09 08:15:30", None, None)
    m = StarModel(MiniShop().land(D, T1, [*bought(D)[0], bad]).shop(spark), D, D)
    q = [(r.record_key, r.failure_reason) for r in m.quarantine.where("entity = 'order'").collect()]
    assert q == [("A100", "duplicate order_id")]
    row = m.silver_orders.where("order_id = 'A100'").first()
    assert row.customer_id == "k11"


def test_latest_committed_load_wins_and_uncommitted_is_invisible(spark):
    day = bought(D)[0]
    mini = MiniShop().land(D, T1, day)
    moved = [(o[0], o[1], "delivered" if o[0] == "C300" else o[2], *o[3:]) for o in day]
    mini.land(D, T2, moved, commit=False)
    m = StarModel(mini.shop(spark), D, D)
    assert m.silver_orders.where("order_id = 'C300'").first().order_status == "canceled"
    mini.loads.append((D, T2, {"orders": 3, "order_items": 0, "order_payments": 0}))
    m2 = StarModel(mini.shop(spark), D, D)
    assert m2.silver_orders.where("order_id = 'C300'").first().order_status == "delivered"


def test_empty_newest_load_hides_older_rows(spark):
    mini = standard().land(D, T2)  # a committed load that found nothing
    m = StarModel(mini.shop(spark), D, D)
    assert m.silver_orders.count() == 0
    assert m.daily_revenue_by_category.count() == 0


def test_daily_run_rerun_and_empty_reload_clear_the_date(spark, scratch):
    mini = standard()
    wh = Warehouse(spark, scratch)
    shop = mini.shop(spark)
    r1 = _report(jobs.daily_run(shop, wh, D))
    jobs.daily_run(shop, wh, D2)
    fp1 = {r.business_date: r.fingerprint for r in checks.rerun_fingerprint(jobs.report(wh)).collect()}
    assert _report(jobs.daily_run(shop, wh, D)) == r1
    fp2 = {r.business_date: r.fingerprint for r in checks.rerun_fingerprint(jobs.report(wh)).collect()}
    assert fp1 == fp2
    # An empty committed reload of D clears D everywhere and leaves D2 untouched.
    mini.land(D, T2)
    jobs.daily_run(mini.shop(spark), wh, D)
    assert wh.read("silver_orders", D, D).count() == 0
    assert wh.read("fact_order_items", D, D).count() == 0
    assert _report(jobs.report(wh, D2, D2)) == [("kitchen", Decimal("15.25"), 1, 1), ("lighting", Decimal("85.00"), 1, 1)]


def test_load_gate_refuses_missing_dates(spark, scratch):
    shop = standard().shop(spark)
    gate = checks.load_gate(shop, D, dt.date(2018, 3, 11)).collect()
    assert [(r.business_date, r.problem) for r in gate] == [(dt.date(2018, 3, 11), "no shop load")]
    import pytest

    with pytest.raises(checks.LoadGateRefused):
        jobs.daily_run(shop, Warehouse(spark, scratch), dt.date(2018, 3, 11))
    assert not checks.load_gate(shop, D, D2).collect()


def test_backfill_equals_daily_runs(spark, scratch):
    shop = _faulty_shop().land_extract(D2, T1).shop(spark)
    wh_days = Warehouse(spark, scratch + "-days")
    for day in (D2, D):
        jobs.daily_run(shop, wh_days, day, fail_on_violations=False)
    wh_range = Warehouse(spark, scratch + "-range")
    jobs.backfill(shop, wh_range, D, D2, fail_on_violations=False)
    for table in ("silver_orders", "silver_order_items", "silver_payments", "quarantine", "fact_order_items"):
        a, b = wh_days.read(table), wh_range.read(table)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, table


def test_dim_date_calendar(spark):
    from mercato.plans import gold

    cal = gold.dim_date(spark)
    rows = {r.calendar_date: r for r in cal.collect()}
    assert len(rows) == 1096
    assert min(rows) == dt.date(2016, 1, 1) and max(rows) == dt.date(2018, 12, 31)
    friday, saturday = rows[D], rows[D2]
    assert (friday.day_of_week, friday.is_weekend) == (5, False)
    assert (saturday.day_of_week, saturday.is_weekend) == (6, True)
    assert rows[dt.date(2018, 3, 11)].day_of_week == 7


def _two_catalog_files():
    mini = standard()
    later = dt.datetime(2018, 3, 1, 12, 0, 0)
    mini.products += [
        (pid, cat, None, None, None, None, None, None, None, "sum2", later)
        for pid, cat in [("lamp", "jardim"), ("bulb", None), ("mug", "cozinha"), ("rake", "jardim")]
    ]
    mini.catalog_loads.append(("sum2", later, {"products": 4, "category_translation": 0}))
    return mini


def test_catalog_diff_between_files(spark):
    shop = _two_catalog_files().shop(spark)
    got = sorted((r.product_id, r.old_category, r.new_category) for r in silver.catalog_diff(shop).collect())
    assert got == [
        ("lamp", "lighting", "jardim"),
        ("mug", "kitchen", "cozinha"),
        ("rake", None, "jardim"),
        ("sofa", "moveis", None),
    ]


def test_category_restatement_moves_revenue_between_categories(spark):
    from mercato.plans import reports

    shop = _two_catalog_files().shop(spark)
    m = StarModel(shop, D, D)
    out = reports.category_restatement(m, silver.catalog_dimension_before_newest(shop))
    got = sorted((r.product_category, r.previous_revenue, r.current_revenue) for r in out.collect())
    assert got == [("jardim", Decimal("0.00"), Decimal("179.80")), ("lighting", Decimal("179.80"), Decimal("0.00"))]


def test_order_payment_balance_and_kpis(spark):
    from mercato.plans import reports

    m = StarModel(standard().shop(spark), D, D)
    bal = {r.order_id: (r.items_total, r.paid_total, r.balanced) for r in checks.order_payment_balance(m).collect()}
    assert bal == {
        "A100": (Decimal("208.50"), Decimal("208.50"), True),
        "B200": (Decimal("1430.00"), Decimal("1430.00"), True),
        "C300": (Decimal("23.00"), Decimal("23.00"), True),
    }
    k = reports.daily_kpis(m).first()
    assert (k.orders, k.lost_orders, k.revenue_orders, k.items) == (3, 1, 2, 4)
    assert (k.revenue, k.freight, k.average_order_value) == (Decimal("1434.30"), Decimal("204.20"), Decimal("717.15"))
    late = {r.order_id: (r.is_late, r.days_late) for r in reports.late_delivery(m).collect()}
    assert late == {"A100": (None, None), "B200": (True, 3), "C300": (None, None)}


def test_state_reports_normalise_states(spark):
    from mercato.plans import reports

    # Made-up customers and sellers: k11 and k14 are one person; states with odd case and padding.
    customers = spark.createDataFrame(
        [("k11", "u1", "01001", "a", "sp"), ("k12", "u2", "01002", "b", " RJ"), ("k13", "u3", "01003", "c", "MG"),
         ("k14", "u1", "01004", "d", "SP"), ("k15", "u5", "01005", "e", None)],
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string",
    )
    sellers = spark.createDataFrame(
        [("v1", "04195", "x", " SP"), ("v2", "04196", "y", "rj"), ("v3", "04197", "z", None)],
        "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string",
    )
    m = StarModel(standard().shop(spark))
    by_state = {r.customer_state: (r.revenue, r.orders, r.customers) for r in reports.revenue_by_customer_state(m, customers).collect()}
    assert by_state == {"SP": (Decimal("284.55"), 2, 1), "RJ": (Decimal("1250.00"), 1, 1)}
    pairs = {(r.seller_state, r.customer_state): (r.items, r.revenue, r.freight) for r in reports.interstate_shipping(m, customers, sellers).collect()}
    assert pairs == {
        ("SP", "SP"): (3, Decimal("264.80"), Decimal("36.30")),
        ("RJ", "SP"): (2, Decimal("19.75"), Decimal("7.75")),
        (None, "RJ"): (1, Decimal("1250.00"), Decimal("180.00")),
    }
    repeat = {r.orders_per_customer: r.customers for r in reports.repeat_customers(m, customers).collect()}
    assert repeat == {2: 1, 1: 3}


def test_dim_customer_takes_location_of_latest_purchase(spark):
    from mercato.plans import reports

    # Made-up customers: k11 and k14 are the same person u1; u6 never ordered.
    customers = spark.createDataFrame(
        [("k11", "u1", "01001", "a", "sp"), ("k14", "u1", "01004", "d", "SP"), ("k12", "u2", "01002", "b", "RJ"),
         ("k13", "u3", "01003", "c", None), ("k15", "u5", "01005", "e", "MG"), ("k17", "u6", "01007", "g", "BA"),
         ("k16", "u6", "01006", "f", "PR")],
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string",
    )
    m = StarModel(standard().shop(spark))
    rows = {r.customer_unique_id: r for r in reports.dim_customer(m, customers).collect()}
    u1 = rows["u1"]
    assert (u1.customer_ids, u1.orders) == (2, 2)
    assert (u1.first_purchase_at, u1.last_purchase_at) == (dt.datetime(2018, 3, 9, 8, 15, 30), dt.datetime(2018, 3, 10))
    assert (u1.customer_zip_code_prefix, u1.customer_city, u1.customer_state) == ("01004", "d", "SP")
    u6 = rows["u6"]
    assert (u6.orders, u6.first_purchase_at, u6.customer_zip_code_prefix) == (0, None, "01006")


def test_seller_dimension_and_late_rate(spark):
    from mercato.plans import reports

    sellers = spark.createDataFrame(
        [("v1", "04195", "x", "SP"), ("v2", "04196", "y", "RJ"), ("v3", "04197", "z", None), ("v4", "04198", "w", "BA")],
        "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string",
    )
    m = StarModel(standard().shop(spark))
    dim = {r.seller_id: (r.items, r.revenue) for r in reports.dim_seller(m, sellers).collect()}
    assert dim == {
        "v1": (3, Decimal("264.80")),
        "v2": (3, Decimal("19.75")),
        "v3": (1, Decimal("1250.00")),
        "v4": (0, Decimal("0.00")),
    }
    late = {r.seller_id: (r.delivered_orders, r.late_orders, r.late_share) for r in reports.seller_late_rate(m).collect()}
    assert late == {"v1": (1, 0, 0.0), "v2": (1, 0, 0.0), "v3": (1, 1, 1.0)}


def test_weekday_revenue_and_top_products(spark):
    from mercato.plans import gold, reports

    m = StarModel(standard().shop(spark))
    week = {r.day_of_week: (r.is_weekend, r.dates, r.revenue, r.average_daily_revenue)
            for r in reports.weekday_revenue(m, gold.dim_date(spark)).collect()}
    assert week == {5: (False, 1, Decimal("1434.30"), Decimal("1434.30")), 6: (True, 1, Decimal("100.25"), Decimal("100.25"))}
    top = sorted((r.product_category, r.rank, r.product_id, r.revenue, r.items) for r in reports.top_products_per_category(m).collect())
    assert top == [
        ("Uncategorized", 1, "bulb", Decimal("4.50"), 1),
        ("kitchen", 1, "mug", Decimal("15.25"), 1),
        ("lighting", 1, "lamp", Decimal("264.80"), 3),
        ("moveis", 1, "sofa", Decimal("1250.00"), 1),
    ]


def test_moving_average_and_running_totals(spark):
    from mercato.plans import reports

    m = StarModel(standard().shop(spark))
    avg = {r.business_date: (r.revenue, r.average_7d) for r in reports.revenue_moving_average(m, D, dt.date(2018, 3, 11)).collect()}
    assert avg == {
        D: (Decimal("1434.30"), Decimal("204.90")),
        D2: (Decimal("100.25"), Decimal("219.22")),
        dt.date(2018, 3, 11): (Decimal("0.00"), Decimal("219.22")),
    }
    running = {(r.business_date, r.product_category): r.running_revenue
               for r in reports.cumulative_revenue_by_category(m).where("product_category = 'lighting'").collect()}
    assert running == {(D, "lighting"): Decimal("179.80"), (D2, "lighting"): Decimal("264.80")}


def test_payment_mix_and_installments(spark):
    from mercato.plans import reports

    m = StarModel(standard().shop(spark))
    mix = {r.payment_type: (r.payments, r.orders, r.value, round(r.value_share, 6)) for r in reports.payment_type_mix(m).collect()}
    assert mix == {
        "credit_card": (2, 2, Decimal("308.50"), round(308.50 / 1781.60, 6)),
        "boleto": (1, 1, Decimal("1430.00"), round(1430 / 1781.60, 6)),
        "debit_card": (1, 1, Decimal("23.00"), round(23 / 1781.60, 6)),
        "voucher": (1, 1, Decimal("20.10"), round(20.10 / 1781.60, 6)),
    }
    usage = {(r.payment_type, r.payment_installments): (r.payments, r.average_value) for r in reports.installment_usage(m).collect()}
    assert usage == {
        ("credit_card", 10): (1, Decimal("208.50")),
        ("credit_card", 3): (1, Decimal("100.00")),
        ("boleto", 1): (1, Decimal("1430.00")),
        ("debit_card", 1): (1, Decimal("23.00")),
        ("voucher", 1): (1, Decimal("20.10")),
    }

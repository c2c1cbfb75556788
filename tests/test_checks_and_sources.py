import datetime as dt
import os
from decimal import Decimal as D

from pyspark.sql import functions as F

from velomart.operators import checks, feeds, sketches, staff
from velomart.sources.csv_export import csv_records
from velomart.sources.tables import SCHEMAS
from tests.shop_fixture import ORDERS, build_shop, frame


def test_planted_faults_are_found(spark):
    bad_orders = ORDERS + [ORDERS[0], (5, 1, 4, "2016-01-01", "2016-01-02", "2016-1-2", None, 3)]
    shop = build_shop(spark, orders=frame(spark, "shop_orders", bad_orders))
    keys = {(r.table_name, r.key_value, r.row_count) for r in checks.check_primary_keys(shop).collect()}
    assert keys == {("shop_orders", "1", 2)}
    refs = {(r.table_name, r.column_name, r.value, r.row_count) for r in checks.check_foreign_keys(shop).collect()}
    assert refs == {("shop_orders", "store_id", 3, 1), ("catalog_products", "category_id", 2, 1)} - {
        ("catalog_products", "category_id", 2, 1)}
    cols = {(r.table_name, r.column_name, r.rule, r.row_count) for r in checks.check_columns(shop).collect()}
    assert cols == {("shop_orders", "staff_id", "null", 1)}


def test_over_long_text_counts_code_points(spark):
    name = "é" * 100
    shop = build_shop(spark, products=frame(spark, "catalog_products", [
        (1, name, 1, 1, 2016, D("1.00")), (2, name + "x", 1, 1, 2016, D("1.00"))]))
    cols = {(r.table_name, r.column_name, r.rule, r.row_count) for r in checks.check_columns(shop).collect()}
    assert ("catalog_products", "product_name", "too_long", 1) in cols


def test_csv_export_binds_by_header_name_and_rejects_damaged_records(spark, scratch):
    path = os.path.join(scratch, "products.csv")
    # Made-up export rows: reordered columns, a doubled quote, a line break, NULL text, a whole-number price, and damaged records.
    with open(path, "w", newline="") as fh:
        fh.write('list_price,product_name,model_year,category_id,brand_id,product_id\r\n')
        fh.write('412.35,"Otterby ""Gravel""\nbell, brass",2014,5,8,1\r\n')
        fh.write('1270," Élan ",2015,3,NULL,2\r\n')
        fh.write('1,"",2015,3,NULL,3\r\n')
        fh.write('1,"short, ""one""",2015,3\r\n')
        fh.write('1,"long",2015,3,4,5,\r\n')
        fh.write('1,"word for a year",next,3,4,6\r\n')
        fh.write('NULL,NULL,NULL,NULL,NULL,7\r\n')
    rows = csv_records(spark, path, "catalog_products").collect()
    assert [tuple(r)[:-2] for r in rows if r.reason is None] == [
        (1, 'Otterby "Gravel"\nbell, brass', 8, 5, 2014, D("412.35")),
        (2, " Élan ", None, 3, 2015, D("1270.00")),
        (3, "", None, 3, 2015, D("1.00")),
        (7, None, None, None, None, None),
    ]
    assert [(r.reason, r.record) for r in rows if r.reason][:2] == [
        ("short", '1,"short, ""one""",2015,3'), ("long", '1,"long",2015,3,4,5,')]
    assert [(r.reason, r.product_id, "next" in r.record) for r in rows if r.reason][2:] == [("unreadable", 6, True)]


def test_staff_chain_ends(spark):
    rows = [(1, None), (2, 1), (3, 2), (4, 50), (5, 6), (6, 5), (7, 7)]
    df = spark.createDataFrame([(s, "f", "l", None, None, 1, 1, m) for s, m in rows], SCHEMAS["shop_staff"])
    got = {r.staff_id: (r.depth, r.top_id, r.chain_end) for r in staff.staff_reporting_chain(df).collect()}
    assert got == {1: (0, 1, "top"), 2: (1, 1, "top"), 3: (2, 1, "top"), 4: (0, 4, "broken"),
                   5: (1, 6, "cycle"), 6: (1, 5, "cycle"), 7: (0, 7, "cycle")}


def test_late_events_cross_ranges(spark):
    t = lambda h: dt.datetime(2019, 1, 1, h)
    rows = [(1, t(5)), (2, t(6)), (3, t(4)), (4, t(7)), (5, t(1)), (5, t(1)), (6, t(8))]
    df = spark.createDataFrame(rows, "event_id long, event_time timestamp")
    got = {r.event_id: r.lateness_seconds for r in feeds.late_events("f", df, bucket_width=2).collect()}
    assert got == {3: 7200.0, 5: 21600.0}


def test_feed_intake_counts(spark):
    t = dt.datetime(2019, 1, 1)
    rows = [(1, t, "insert", 1, 1, 1, None, None, None, 1, 1), (1, t, "insert", 1, 1, 1, None, None, None, 1, 1),
            (2, t, "upsert", 1, None, None, None, None, None, None, None),
            (3, t, "insert", 2, None, 1, None, None, None, 1, 1), (4, t, "delete", 3, None, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, SCHEMAS["order_events"])
    got = feeds.feed_summary("order_events", df).first()
    assert (got.rows_read, got.events, got.redelivered, got.rejected) == (5, 4, 1, 2)
    clean, rejected = feeds.clean_feed("order_events", df)
    assert {r.event_id: r.reason for r in rejected.collect()} == {2: "unknown_op", 3: "missing_customer_id"}
    assert clean.count() == 2


def test_sketches_within_bounds(spark, data_root):
    from velomart.functions.dates import parse_date_text
    from velomart.sources.tables import load_shop

    shop = load_shop(spark, os.path.join(data_root, "sf0.01"))
    approx = {(r.store_id, r.month): r.customers for r in sketches.approx_distinct_customers(shop.orders).collect()}
    exact = {(r.store_id, r.month): r.n for r in shop.orders.select(
        "store_id", "customer_id", F.date_format(parse_date_text("order_date"), "yyyy-MM").alias("month")
    ).where("month IS NOT NULL").groupBy("store_id", "month").agg(F.countDistinct("customer_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    shares = {r.product_id: r.share for r in sketches.heavy_hitter_products(shop.lines).collect()}
    assert 7 in shares and shares[7] > 5


def test_order_value_quantiles_are_close_in_rank(spark, data_root):
    import os
    from bisect import bisect_left, bisect_right

    from velomart.operators import sketches
    from velomart.operators.common import distinct_orders, order_line_sums
    from velomart.sources.tables import load_shop

    shop = load_shop(spark, os.path.join(data_root, "sf0.001"))
    values = {}
    for r in order_line_sums(shop.lines).join(distinct_orders(shop.orders), "order_id").where("spend IS NOT NULL").collect():
        values.setdefault(r.store_id, []).append(float(r.spend))
    got = {r.store_id: (r.median, r.p90) for r in sketches.approx_order_value_quantiles(shop.orders, shop.lines).collect()}
    assert got.keys() == values.keys()
    for store, known in values.items():
        known.sort()
        for value, share in zip(got[store], (0.5, 0.9)):
            slack = 1 + 0.01 * len(known)
            assert bisect_left(known, value) - slack <= share * len(known) <= bisect_right(known, value) + slack

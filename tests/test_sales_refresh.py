"""The stored sales table after a refresh against a full rebuild, and what a refresh leaves alone."""

import os
from collections import Counter
from decimal import ROUND_HALF_UP
from decimal import Decimal as D

import pytest

from velomart.operators import sales_refresh, stock
from velomart.plans import maintenance
from velomart.sources.sales_table import SalesTable
from velomart.sources.tables import load_shop
from tests.shop_fixture import build_shop, line_delete, line_insert, order_event


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def writer(spark, folder):
    def write(name, df):
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")
    return write


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refresh_equals_rebuild(spark, data_root, scratch, scale):
    folder = os.path.join(data_root, scale)
    moved = maintenance.sales_mart_refresh(spark, folder, out_dir=f"{scratch}/run").collect()
    shop, table = load_shop(spark, folder), SalesTable(spark, f"{scratch}/run/sales")
    months = sales_refresh.order_months(shop.orders, shop.order_events)
    rebuilt = stock.apply_line_events(shop.lines, shop.orders, shop.order_events, shop.stocks, shop.line_events,
                                      persist=writer(spark, f"{scratch}/rebuild"))
    before, after = rows(table.read(0)), rows(table.read(1))
    assert before == rows(sales_refresh.sales_lines(shop.lines, months))
    assert after == rows(sales_refresh.sales_lines(rebuilt["lines"], months))

    assert len({r.order_month for r in moved}) == len(moved) > 0
    for r in moved:
        left = [(row, n) for row, n in after.items() if row[0] == r.order_month]
        amount = sum((row[3] * row[4] * (1 - row[5]) * n for row, n in left if None not in row[3:]), D(0))
        was = sum(n for row, n in before.items() if row[0] == r.order_month)
        assert r.lines == sum(n for _, n in left) == was + r.lines_added - r.lines_removed
        assert r.amount == amount.quantize(D("0.01"), ROUND_HALF_UP)
    unmoved = {row[0] for row in before | after} - {r.order_month for r in moved}
    assert all(before[row] == after[row] for row in before | after if row[0] in unmoved)


def test_only_touched_parts_are_written_again(spark, scratch):
    """Order 4 (February) gains a line, order 2 (January) loses its only one; the rest of January stays as it is."""
    shop = build_shop(spark, line_events=[
        line_insert(1, 4, 1, 3), line_delete(2, 2, 1, 2, D("52.50"), D("0.00")), line_insert(3, 1, 2, 5),
        line_insert(4, 7, 1, 1), line_insert(5, 4, 1, 1), line_delete(6, 4, 1, 1, D("1.00"), D("0.00"))],
        order_events=[order_event(1, "insert", 7, status=1, order_date="2016-02-30", store_id=1)])
    table = SalesTable(spark, f"{scratch}/sales", buckets=50)
    table.load(sales_refresh.sales_lines(shop.lines, sales_refresh.order_months(shop.orders, shop.order_events)))
    moved = sales_refresh.refresh_sales(table, 1, shop.orders, shop.order_events, shop.stocks, shop.line_events,
                                        writer(spark, f"{scratch}/steps"))
    assert rows(moved) == Counter([
        ("2016-01", 0, 1, 3, D("418.09")), ("2016-02", 2, 1, 1, D("3.00")), (None, 1, 0, 1, D("1.00"))])
    assert rows(table.parts(1).select("month", "version", "lines")) == Counter([
        ("2016-01", 0, 2), ("2016-01", 0, 1), ("2016-01", 1, 0), ("2016-02", 1, 1), ("undated", 1, 1)])


def test_month_filter_prunes_folders(spark, scratch):
    shop = build_shop(spark)
    table = SalesTable(spark, f"{scratch}/sales")
    table.load(sales_refresh.sales_lines(shop.lines, sales_refresh.order_months(shop.orders, shop.order_events)))
    january = table.read(0).where("order_month = '2016-01'")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = january._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    filters = next(part for part in plan.split("PartitionFilters: [")[1:] if "bucket" in part).split("PushedFilters")[0]
    assert "2016-01" in filters and "dynamicpruning" in filters
    assert january.count() == 4


def test_change_removes_all_equal_lines_and_keeps_those_with_nulls(spark, scratch):
    table = SalesTable(spark, f"{scratch}/sales", buckets=1)
    schema = "order_id long, product_id long, quantity int, list_price decimal(10,2), discount decimal(4,2), order_month string"
    frame = lambda *rows: spark.createDataFrame([(*r, D("1.00"), D("0.00"), m) for *r, m in rows], schema)
    table.load(frame((1, 1, 1, "2016-01"), (1, 1, 1, "2016-01"), (1, 2, None, "2016-01"), (2, 1, 1, "2016-02")))
    added, removed = table.with_part(frame((1, 1, 1, "2016-01"), (1, 3, 1, "2016-01"))), table.with_part(frame((1, 1, 1, "2016-01")))
    table.change(added, removed, removed, 1)
    assert Counter((r.order_id, r.product_id, r.quantity) for r in table.read(1).collect()) == Counter(
        [(1, 1, 1), (1, 3, 1), (1, 2, None), (2, 1, 1)])

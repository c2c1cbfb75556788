import datetime as dt
from decimal import Decimal as D

from velomart.operators import derived
from tests.shop_fixture import build_shop


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_order_totals_default_zero(spark):
    shop = build_shop(spark)
    got = dict(rows(derived.order_totals(shop.orders, shop.lines)))
    assert got == {1: D("18.09"), 2: D("105.00"), 3: D("400.00"), 4: D("0.00")}


def test_loyalty_points_round_half_even(spark):
    shop = build_shop(spark)
    got = dict(rows(derived.loyalty_points(shop.customers, shop.orders, shop.lines)))
    assert got == {1: D("2.00"), 2: D("10.00"), 3: D("0.00")}

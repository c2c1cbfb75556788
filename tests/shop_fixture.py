"""A small invented shop whose report answers are worked out by hand.

Stores 1 and 2; customers 1, 2 and 3 (customer 9 places an order but has no
row). Product 1 is in category A, product 2 in category B, product 3 in none.
"""

from decimal import Decimal as D

from velomart.sources.tables import SCHEMAS, Shop

STORES = [(1, "North", None, None, None, None, None, None), (2, "South", None, None, None, None, None, None)]
STAFF = [(1, "Ann", "Top", None, None, 1, 1, None)]
CATEGORIES = [(1, "A"), (2, "B")]
BRANDS = [(1, "Brand")]
PRODUCTS = [(1, "Bike", 1, 1, 2016, D("10.05")), (2, "Helmet", 1, 2, 2016, D("10.05")),
            (3, "Bell", 1, None, 2016, D("1.00"))]
STOCKS = [(1, 1, 10), (1, 2, 0), (1, 3, 7), (2, 1, 4)]
CUSTOMERS = [(c, f"First{c}", f"Last{c}", None, None, None, None, None, None) for c in (1, 2, 3)]
ORDERS = [
    (1, 1, 4, "2016-01-01", "2016-01-03", "2016-01-03", 1, 1),
    (2, 2, 4, "2016-01-31", "2016-02-02", "2016-03-01", 1, 1),
    (3, 9, 3, "2016-01-15", "2016-01-17", None, 1, 1),
    (4, 1, 1, "2016-02-01", "2016-02-03", None, 1, 2),
]
LINES = [
    (1, 1, 1, D("10.05"), D("0.10")),
    (1, 2, 1, D("10.05"), D("0.10")),
    (2, 1, 2, D("52.50"), D("0.00")),
    (3, 2, 5, D("100.00"), D("0.20")),
]


def frame(spark, table, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


def build_shop(spark, order_events=(), line_events=(), deletions=(), **overrides) -> Shop:
    tables = dict(
        stores=frame(spark, "shop_stores", STORES),
        staff=frame(spark, "shop_staff", STAFF),
        categories=frame(spark, "product_categories", CATEGORIES),
        brands=frame(spark, "product_brands", BRANDS),
        products=frame(spark, "catalog_products", PRODUCTS),
        stocks=frame(spark, "stock_levels", STOCKS),
        customers=frame(spark, "shop_customers", CUSTOMERS),
        orders=frame(spark, "shop_orders", ORDERS),
        lines=frame(spark, "order_lines", LINES),
        order_events=frame(spark, "order_events", list(order_events)),
        line_events=frame(spark, "line_events", list(line_events)),
        customer_deletions=frame(spark, "customer_deletions", list(deletions)),
    )
    tables.update(overrides)
    return Shop(**tables)


def line_insert(event_id, order_id, product_id, quantity, price=D("1.00"), discount=D("0.00")):
    import datetime as dt

    return (event_id, dt.datetime(2019, 1, 1), "insert", order_id, product_id, quantity, price, discount)


def line_delete(event_id, order_id, product_id, quantity, price, discount):
    import datetime as dt

    return (event_id, dt.datetime(2019, 1, 1), "delete", order_id, product_id, quantity, price, discount)


def order_event(event_id, op, order_id, status=None, order_date=None, required=None, shipped=None,
                customer_id=None, staff_id=None, store_id=None):
    import datetime as dt

    return (event_id, dt.datetime(2019, 1, 1), op, order_id, customer_id, status, order_date, required,
            shipped, staff_id, store_id)

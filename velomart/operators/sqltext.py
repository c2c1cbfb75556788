"""Text pieces for the DuckDB statements that state what a report returns.

The statements sit beside the operators they describe and are used by the
tests as an independent oracle over the same Parquet tables.
"""

from __future__ import annotations


def parsed_date(column: str) -> str:
    """DuckDB expression with the date text rule of ``functions.dates``."""
    return (
        f"CASE WHEN regexp_full_match(trim({column}), '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN try_strptime(trim({column}), '%Y-%m-%d')::DATE END"
    )


AMOUNT = "(quantity * list_price * (1 - discount))"

DISTINCT_ORDERS = f"""
  SELECT DISTINCT order_id, customer_id, order_status,
         {parsed_date('order_date')} AS order_date,
         {parsed_date('required_date')} AS required_date,
         {parsed_date('shipped_date')} AS shipped_date,
         staff_id, store_id
  FROM shop_orders"""

# A line's order is a stored order, else the first insert event of its id.
ORDER_STORES_AND_CUSTOMERS = """
  SELECT DISTINCT order_id, store_id, customer_id FROM shop_orders
  UNION ALL
  SELECT order_id, store_id, customer_id FROM (
    SELECT order_id, store_id, customer_id,
           row_number() OVER (PARTITION BY order_id ORDER BY event_id) AS rn
    FROM order_events WHERE op = 'insert' AND order_id NOT IN (SELECT order_id FROM shop_orders)
  ) WHERE rn = 1"""

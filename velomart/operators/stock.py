"""Stock allocation: lines take units from their store's stock in arrival order.

Each (store, product) key with exactly one stock row and a known quantity has
a balance. An insert is accepted when the balance covers its non-null
quantity, and then lowers it; a refused line changes nothing, so the outcome
is a fold over the key's events, not a running sum (stock 10 and requests
4, 9, 3 give accept, refuse, accept). A delete removes every current line
equal to it and gives their units back.

Keys are independent. Events are hash partitioned by key and sorted by ``event_id``
inside each partition, and a ``mapInArrow`` pass walks the sorted batches carrying
only the current balance. So a hot key's events are never gathered in memory, and
the work grows with the number of events. A key can also be cut into segments by
event id that are folded in parallel. That takes far more work in all: each segment's
effect is worked out for every balance that it may start with.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from velomart.functions.money import line_amount
from velomart.operators.common import LINE_IDENTITY, distinct_events, id_range_width, order_directory
from velomart.operators.kernels import compose_segments, settle_stock_events, tabulate_segment, walk_stock_keys
from velomart.session import run_dir, write_step

#: The store database's message for a statement that stock cannot serve.
INSUFFICIENT_STOCK = "Insufficient stock quantity"

FOLD_OUTPUT = "store_id long, product_id long, event_id long, accepted boolean, lines_removed long, balance_after int"
KEY = ["store_id", "product_id"]


def opening_balances(stocks: DataFrame) -> DataFrame:
    """``store_id, product_id, opening`` for keys with exactly one row and a quantity."""
    return (
        stocks.groupBy("store_id", "product_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.first("quantity").alias("opening"))
        .where((F.col("rows") == 1) & F.col("opening").isNotNull())
        .select("store_id", "product_id", "opening")
    )


def _cut_segments(events: DataFrame, segment_events: int) -> DataFrame:
    """Events with the ``segment`` of their key, the key's number of ``segments``, and ``crosses``.

    Each key is cut by event id into segments of about ``segment_events``
    events. An insert crosses if the delete that removes its line lies in a later segment.
    """
    stats = events.groupBy(*KEY).agg(
        F.ceil(F.count(F.lit(1)) / F.lit(segment_events)).alias("segments"),
        F.min("event_id").alias("first_id"), F.max("event_id").alias("last_id"))
    width = F.ceil((F.col("last_id") - F.col("first_id") + 1) / F.col("segments"))
    segment_of = lambda event: F.floor((F.col(event) - F.col("first_id")) / width).cast("long")
    return (
        events.join(stats, KEY)
        .withColumn("segment", segment_of("event_id"))
        .withColumn("crosses", F.coalesce(segment_of("next_delete") > F.col("segment"), F.lit(False)))
        .drop("first_id", "last_id")
    )


def _segment_starts(marked: DataFrame) -> DataFrame:
    """The events with the exact start balance of their segment in ``opening``.

    With ``stored_removed`` given, a segment's effect is a function from start balance to
    end balance. Keys with several segments tabulate that function (in parallel, one group
    per segment) as ranges of starts that change alike, up to what the segment can take; a
    higher start serves every insert. Composing the ranges in segment order gives each
    segment's start. A key with one segment starts at its opening.
    """
    several = marked.where(F.col("segments") > 1)
    units = F.coalesce(F.col("quantity"), F.lit(0)).cast("long")
    is_insert, removed = F.col("op") == "insert", F.coalesce(F.col("stored_removed"), F.lit(0))
    none = F.lit(0)
    per_segment = several.groupBy(*KEY, "segment").agg(
        F.first("opening").alias("key_opening"),
        F.sum(F.when(is_insert, F.greatest(none, -units)).otherwise(removed * F.greatest(none, units))).alias("given"),
        F.sum(F.when(is_insert, F.when(F.col("next_delete").isNotNull(), F.greatest(none, -units)).otherwise(none))
              .otherwise(removed * F.greatest(none, -units))).alias("withdrawn"),
        F.sum(F.when(is_insert, F.greatest(none, units)).otherwise(none)).alias("demand"),
    )
    earlier = Window.partitionBy(*KEY).orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(earlier), none)
    bounds = per_segment.select(
        *KEY, "segment", "key_opening",
        (F.least(F.col("key_opening"), none) - before("withdrawn")).alias("lowest"),
        F.least(F.col("key_opening") + before("given"), F.col("demand") + F.col("withdrawn")).alias("highest"))
    effects = (
        several.select(*KEY, "segment", "event_id", "op", "quantity", removed.alias("stored_removed"),
                       F.coalesce("next_delete", "event_id").alias("next_delete"))
        .join(bounds.drop("key_opening"), [*KEY, "segment"])
        .groupBy(*KEY, "segment")
        .applyInPandas(tabulate_segment, "store_id long, product_id long, segment long, first array<long>, change array<long>")
    )
    starts = (
        effects.join(bounds.select(*KEY, "segment", F.col("key_opening").alias("opening")), [*KEY, "segment"])
        .repartition(*KEY)
        .sortWithinPartitions(*KEY, "segment")
        .mapInArrow(compose_segments, "store_id long, product_id long, segment long, start long")
    )
    return marked.join(starts, [*KEY, "segment"], "left").withColumn(
        "opening", F.coalesce(F.col("start").cast("int"), F.col("opening"))).drop("start")


def fold_stock_events(marked: DataFrame) -> DataFrame:
    """Run the allocation fold over events cut into segments, all segments in parallel.

    Returns ``store_id, product_id, event_id, accepted, lines_removed,
    balance_after``. A delete removes ``stored_removed`` lines and those that
    its own segment accepted.
    """
    inside = F.when(~F.col("crosses"), F.col("next_delete"))
    ordered = (
        _segment_starts(marked.withColumn("next_delete", inside))
        .select(*KEY, "segment", "event_id", "op", "quantity", "opening", "stored_removed", "next_delete")
        .repartition(int(marked.sparkSession.conf.get("spark.sql.shuffle.partitions")), *KEY, "segment")
        .sortWithinPartitions(*KEY, "segment", "event_id")
    )
    return ordered.mapInArrow(walk_stock_keys, FOLD_OUTPUT)


def settle(keyed: DataFrame, stocks: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Keyed line events with their verdicts: ``accepted, lines_removed, balance_after`` beside their own columns.

    Each key is folded in one go, and the events pass through the fold whole, so nothing has to be
    joined to them afterwards. See ``allocate`` for the rules. ``keyed`` is read twice when ``lines`` are given.
    """
    ordered = (
        _fold_inputs(keyed, stocks, lines)
        .select(*keyed.columns, F.lit(0).cast("long").alias("segment"), "opening", "stored_removed", "next_delete")
        .repartition(int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions")), *KEY)
        .sortWithinPartitions(*KEY, "event_id")
    )
    verdicts = StructType.fromDDL("accepted boolean, lines_removed long, balance_after int")
    return ordered.mapInArrow(settle_stock_events, StructType(
        [StructField(field.name, field.dataType) for field in (*keyed.schema, *verdicts)]))


def _fold_with_deletes(marked: DataFrame, folder: str) -> DataFrame:
    """Fold events whose deletes may remove lines that an earlier segment accepted.

    The first pass takes all such lines as accepted. Keys where the fold then
    refuses some are folded again with the lines it did accept, until the two
    agree. Each pass settles at least one more segment of a key, because a
    segment depends on earlier ones only; so the result is the sequential one.
    """
    crossing = marked.where("crosses").select(*KEY, "event_id", "next_delete")
    count = lambda lines: lines.groupBy(*KEY, "next_delete").agg(F.count(F.lit(1)).alias("crossed"))
    taken, rest, settled = write_step(count(crossing), folder, "taken"), marked, []
    while True:
        step = len(settled)
        given = rest.join(taken.select(F.col("next_delete").alias("event_id"), "crossed"), "event_id", "left").withColumn(
            "stored_removed", F.when(F.col("op") == "delete", F.col("stored_removed") + F.coalesce("crossed", F.lit(0)))
        ).drop("crossed")
        folded = write_step(fold_stock_events(given), folder, f"fold-{step}")
        found = write_step(count(crossing.join(folded.where("accepted"), "event_id", "left_semi")), folder, f"found-{step}")
        differing = (
            taken.unionByName(found.withColumn("crossed", -F.col("crossed")))
            .groupBy(*KEY, "next_delete").agg(F.sum("crossed").alias("difference"))
            .where("difference <> 0").select(*KEY).distinct()
        )
        changed = write_step(differing, folder, f"changed-{step}")
        settled.append(folded.join(changed, KEY, "left_anti"))
        if changed.isEmpty():
            return reduce(DataFrame.unionByName, settled)
        rest, crossing = marked.join(changed, KEY, "left_semi"), crossing.join(changed, KEY, "left_semi")
        taken = found.join(changed, KEY, "left_semi")


def keyed_line_events(order_events: DataFrame, orders: DataFrame, line_events: DataFrame,
                      ops=("insert",)) -> DataFrame:
    """Distinct line events of ``ops`` with their order's store, and whether the order is known.

    A known order can lack a store. Repeated events are dropped while ``op`` is a number: a text
    column would have them sorted instead of hashed.
    """
    kinds = F.array(*map(F.lit, ops))
    numbered = line_events.where(F.col("op").isin(*ops)).withColumn("op", F.array_position(kinds, F.col("op")).cast("int"))
    return with_order_stores(distinct_events(numbered).withColumn("op", F.element_at(kinds, F.col("op"))),
                             order_directory(orders, order_events))


def with_order_stores(events: DataFrame, directory: DataFrame) -> DataFrame:
    """Line events with ``store_id`` and ``known_order`` from a directory of orders."""
    known = directory.select("order_id", "store_id", F.lit(True).alias("known_order"))
    return events.join(known, "order_id", "left").withColumn("known_order", F.col("known_order").isNotNull())


def _identity_known() -> Column:
    """Whether all five columns of a line are set; a null equals nothing."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in LINE_IDENTITY])


def _next_delete() -> Column:
    """Of an insert event, the first later delete event that names the same line."""
    later = Window.partitionBy(*LINE_IDENTITY).orderBy("event_id").rowsBetween(1, Window.unboundedFollowing)
    return F.when((F.col("op") == "insert") & _identity_known(),
                  F.min(F.when(F.col("op") == "delete", F.col("event_id"))).over(later))


def _fold_inputs(keyed: DataFrame, stocks: DataFrame, lines: DataFrame | None) -> DataFrame:
    """Attach opening balances and, for deletes, the stored lines they remove."""
    with_opening = keyed.join(opening_balances(stocks), ["store_id", "product_id"], "left")
    if lines is None:
        return with_opening.withColumns({
            "stored_removed": F.lit(None).cast("long"), "next_delete": F.lit(None).cast("long")})
    named = keyed.where(F.col("op") == "delete").select(*LINE_IDENTITY)
    stored_counts = (
        lines.join(named, list(LINE_IDENTITY), "left_semi")
        .groupBy(*LINE_IDENTITY).agg(F.sum("copies" if "copies" in lines.columns else F.lit(1)).alias("stored_count"))
    )
    marked = (
        with_opening.join(stored_counts, list(LINE_IDENTITY), "left")
        .withColumn("is_delete", F.col("op") == "delete")
        .withColumn(
            "first_delete",
            F.when(F.col("is_delete") & _identity_known(),
                   F.min(F.when(F.col("is_delete"), F.col("event_id"))).over(
                       Window.partitionBy(*LINE_IDENTITY)) == F.col("event_id")),
        )
        .withColumn("next_delete", _next_delete())
    )
    return marked.withColumn(
        "stored_removed",
        F.when(F.col("is_delete"),
               F.when(F.coalesce(F.col("first_delete"), F.lit(False)), F.coalesce("stored_count", F.lit(0)))
               .otherwise(F.lit(0))).cast("long"),
    )


def allocate(keyed: DataFrame, stocks: DataFrame, lines: DataFrame | None = None,
             segment_events: int | None = None) -> DataFrame:
    """Verdicts for keyed line events: ``event_id, accepted, lines_removed, balance_after``.

    Each key is folded in one go, or in parallel segments of about ``segment_events``. Inserts of
    keys without a balance are refused, and their deletes remove only stored lines.
    ``lines`` may hold equal lines once, with their number in ``copies``.
    """
    if segment_events is None:
        return settle(keyed, stocks, lines).select("event_id", "accepted", "lines_removed", "balance_after")
    prepared = _fold_inputs(keyed, stocks, lines).select(
        *KEY, "event_id", "op", "quantity", "opening", "stored_removed", "next_delete")
    folder = run_dir(keyed.sparkSession, "stock-fold")
    if lines is not None:
        prepared = write_step(prepared, folder, "events")
    marked = _cut_segments(prepared.where(F.col("opening").isNotNull()), segment_events)
    folded = fold_stock_events(marked) if lines is None else _fold_with_deletes(write_step(marked, folder, "marked"), folder)
    without = prepared.where(F.col("opening").isNull()).select(
        "event_id",
        F.when(F.col("op") == "insert", F.lit(False)).alias("accepted"),
        F.when(F.col("op") == "delete", F.coalesce("stored_removed", F.lit(0))).cast("long").alias("lines_removed"),
        F.lit(None).cast("int").alias("balance_after"),
    )
    return folded.drop(*KEY).unionByName(without)


def nameable_lines(lines: DataFrame) -> DataFrame:
    """The lines that a delete can name: those without a null."""
    return lines.where(_identity_known())


def copies_after(copies: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The copies of each line that ``verdicts`` name, from those before and the verdicts.

    What counts are the lines accepted after the last delete, and the earlier ones if there was none.
    """
    known = verdicts.where(_identity_known())
    deleted = F.max(F.when(F.col("op") == "delete", F.col("event_id"))).over(Window.partitionBy(*LINE_IDENTITY))
    added = F.col("accepted") & (F.col("deleted").isNull() | (F.col("event_id") > F.col("deleted")))
    changed = known.withColumn("deleted", deleted).groupBy(*LINE_IDENTITY).agg(
        F.count(F.when(added, 1)).alias("added"), F.max("deleted").alias("deleted"))
    left = F.when(F.col("deleted").isNull(), F.coalesce("copies", F.lit(0))).otherwise(F.lit(0))
    return changed.join(copies, list(LINE_IDENTITY), "left").select(*LINE_IDENTITY, (left + F.col("added")).alias("copies"))


def allocate_stock(stocks: DataFrame, orders: DataFrame, order_events: DataFrame, line_events: DataFrame,
                   segment_events: int | None = None) -> DataFrame:
    """Per line insert: ``event_id, store_id, product_id, quantity, accepted, stock_after``."""
    keyed = keyed_line_events(order_events, orders, line_events)
    verdicts = allocate(keyed, stocks, segment_events=segment_events)
    return keyed.join(verdicts, "event_id").select(
        "event_id", "store_id", "product_id", "quantity", "accepted",
        F.col("balance_after").alias("stock_after"),
    )


def final_balances(stocks: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Stock rows after a fold: keys with a balance take their last balance.

    ``verdicts`` carries ``store_id, product_id, event_id, balance_after``.
    """
    last = (
        verdicts.where(F.col("balance_after").isNotNull())
        .groupBy("store_id", "product_id")
        .agg(F.max_by("balance_after", "event_id").alias("final"))
    )
    return stocks.join(last, ["store_id", "product_id"], "left").select(
        "store_id", "product_id", F.coalesce("final", "quantity").cast("int").alias("quantity"),
    )


def running_demand(keyed: DataFrame, bucket_width: int | None = None,
                   rows_per_range: int = 1_000_000) -> DataFrame:
    """Per line, the running sum of quantities (nulls as 0) of its key in ``event_id`` order.

    The sum is split over ranges of event ids: a window per (key, range) sums
    within the range, and a window over the small per-range totals adds what
    came before, so a hot key's lines spread over many tasks. Ranges hold
    about ``rows_per_range`` lines of all keys (or span ``bucket_width``
    ids), so no key has more ranges than the whole batch.
    """
    key = ["store_id", "product_id"]
    units = F.coalesce(F.col("quantity"), F.lit(0)).cast("long")
    width = F.lit(bucket_width) if bucket_width else id_range_width(keyed, "event_id", rows_per_range)
    ranged = keyed.withColumn("range_id", F.floor(F.col("event_id") / width))
    per_range = ranged.groupBy(*key, "range_id").agg(F.sum(units).alias("range_units"))
    earlier = Window.partitionBy(*key).orderBy("range_id").rowsBetween(Window.unboundedPreceding, -1)
    before = per_range.select(
        *[F.col(k).alias(f"r_{k}") for k in key], F.col("range_id").alias("r_range"),
        F.coalesce(F.sum("range_units").over(earlier), F.lit(0)).alias("before"),
    )
    within = Window.partitionBy(*key, "range_id").orderBy("event_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    joined = ranged.withColumn("within", F.sum(units).over(within)).join(
        before,
        F.col("store_id").eqNullSafe(F.col("r_store_id")) & F.col("product_id").eqNullSafe(F.col("r_product_id"))
        & (F.col("range_id") == F.col("r_range")),
    )
    return joined.withColumn("demand", F.col("before") + F.col("within")).drop(
        "r_store_id", "r_product_id", "r_range", "before", "within", "range_id")


def check_stock_batch(stocks: DataFrame, orders: DataFrame, order_events: DataFrame, line_events: DataFrame) -> DataFrame:
    """All-or-nothing check of every line insert as one statement: the failing lines.

    Demand is the running sum of quantities (nulls as 0) per key in
    ``event_id`` order (``running_demand``).
    """
    keyed = keyed_line_events(order_events, orders, line_events)
    key_rows = stocks.groupBy("store_id", "product_id").agg(
        F.count(F.lit(1)).alias("rows"), F.first("quantity").alias("only_quantity"))
    checked = (
        running_demand(keyed)
        .join(key_rows, ["store_id", "product_id"], "left")
        .withColumn("on_hand", F.when(F.col("rows") == 1, F.col("only_quantity")))
        .withColumn(
            "reason",
            F.when(~F.col("known_order"), F.lit("unknown_order"))
            .when(F.col("quantity").isNull(), F.lit("null_quantity"))
            .when(F.col("rows").isNull(), F.lit("no_stock"))
            .when(F.col("rows") > 1, F.lit("several_rows"))
            .when(F.col("only_quantity").isNull(), F.lit("null_stock"))
            .when(F.col("demand") > F.col("only_quantity"), F.lit("short")),
        )
    )
    return checked.where(F.col("reason").isNotNull()).select(
        "event_id", "store_id", "product_id", "quantity", "demand",
        F.col("on_hand").cast("int").alias("on_hand"), "reason",
    )


def apply_stock_batch(stocks: DataFrame, orders: DataFrame, order_events: DataFrame, line_events: DataFrame) -> DataFrame:
    """Stock after applying every line insert as one statement, or raise on any failure."""
    failures = check_stock_batch(stocks, orders, order_events, line_events)
    if not failures.isEmpty():
        raise ValueError(INSUFFICIENT_STOCK)
    keyed = keyed_line_events(order_events, orders, line_events)
    taken = keyed.groupBy("store_id", "product_id").agg(F.sum("quantity").alias("taken"))
    return stocks.join(taken, ["store_id", "product_id"], "left").select(
        "store_id", "product_id", (F.col("quantity") - F.coalesce("taken", F.lit(0))).cast("int").alias("quantity"))


Persist = Callable[[str, DataFrame], DataFrame]


def _keep(persist: Persist | None, name: str, df: DataFrame) -> DataFrame:
    """Materialise ``df`` through ``persist`` (write and read back) when one is given."""
    return df if persist is None else persist(name, df)


def apply_line_events(
    lines: DataFrame, orders: DataFrame, order_events: DataFrame, stocks: DataFrame, line_events: DataFrame,
    persist: Persist | None = None,
) -> dict[str, DataFrame]:
    """Apply line inserts and deletes in arrival order to the lines and the stock.

    Returns ``stocks`` (one row per stock row), ``lines`` (final order lines),
    ``refused`` (refused inserts), ``verdicts`` (every event's outcome) and
    ``lifetimes`` (every line that was ever present, see ``line_lifetimes``), all lazy. With ``persist``, the
    events with their stores and then with their verdicts are written once, and
    every result is derived from the written table.
    """
    keyed = _keep(persist, "keyed_events", keyed_line_events(order_events, orders, line_events, ops=("insert", "delete")))
    facts = _keep(persist, "verdicts", settle(keyed, stocks, lines))
    return {
        "stocks": final_balances(stocks, facts),
        "lines": lines_after(lines, facts),
        "refused": facts.where(F.col("op") == "insert").where(~F.col("accepted")).drop("accepted", "lines_removed"),
        "verdicts": facts,
        "lifetimes": line_lifetimes(lines, facts),
    }


def line_lifetimes(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Stored and accepted lines with the events that brought and removed them.

    ``facts`` holds line events with their verdicts. ``added_by`` is null for a
    stored line, ``deleted_by`` for a line that is still present at the end.
    """
    first_delete = facts.where(F.col("op") == "delete").groupBy(*LINE_IDENTITY).agg(
        F.min("event_id").alias("deleted_by"))
    stored = lines.join(first_delete, list(LINE_IDENTITY), "left").select(
        *lines.columns, F.lit(None).cast("long").alias("added_by"), "deleted_by")
    added = facts.withColumn("deleted_by", _next_delete()).where(F.col("accepted")).select(
        *lines.columns, F.col("event_id").alias("added_by"), "deleted_by")
    return stored.unionByName(added)


def lasting_inserts(facts: DataFrame) -> DataFrame:
    """The accepted inserts whose line no later event removes."""
    return facts.withColumn("deleted_by", _next_delete()).where(F.col("accepted") & F.col("deleted_by").isNull()).drop("deleted_by")


def lines_after(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """The lines present after the events in ``facts``: stored ones that no delete names, and lasting inserts.

    The named lines are hashed, so that the stored ones needn't be sorted.
    """
    named = facts.where(F.col("op") == "delete").select(*LINE_IDENTITY).distinct().hint("shuffle_hash")
    return lines.join(named, list(LINE_IDENTITY), "left_anti").unionByName(lasting_inserts(facts).select(*lines.columns))


def post_order_items(
    orders: DataFrame, lines: DataFrame, products: DataFrame, stocks: DataFrame,
    order_events: DataFrame, line_events: DataFrame, persist: Persist | None = None,
) -> dict[str, DataFrame]:
    """Post line inserts: check references, allocate stock, append, refresh totals.

    Returns ``totals`` (per order with an accepted line), ``accepted``,
    ``refused`` (with a reason), ``stocks`` and ``lines`` (stored plus accepted).
    """
    keyed = keyed_line_events(order_events, orders, line_events)
    catalogue = products.select("product_id", F.lit(True).alias("in_catalogue"))
    checked = keyed.join(catalogue, "product_id", "left").withColumn(
        "reference_problem",
        F.when(~F.col("known_order"), F.lit("unknown_order"))
        .when(F.col("in_catalogue").isNull(), F.lit("unknown_product")),
    )
    checked = _keep(persist, "checked", checked)
    eligible = checked.where(F.col("reference_problem").isNull()).drop("in_catalogue", "reference_problem")
    verdicts = _keep(persist, "verdicts", settle(eligible, stocks))
    accepted = verdicts.where(F.col("accepted")).select("event_id", *lines.columns)
    refused = checked.where(F.col("reference_problem").isNotNull()).select(
        "event_id", *lines.columns, F.col("reference_problem").alias("reason")
    ).unionByName(
        verdicts.where(~F.col("accepted")).select("event_id", *lines.columns, F.lit("stock").alias("reason"))
    )
    touched = accepted.select("order_id").distinct()
    all_lines = lines.unionByName(accepted.select(*lines.columns))
    totals = (
        all_lines.join(touched, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.round(F.sum(line_amount()), 2).cast("decimal(18,2)").alias("total_amount"))
    )
    return {
        "totals": totals,
        "accepted": accepted,
        "refused": refused,
        "stocks": final_balances(stocks, verdicts),
        "lines": all_lines,
    }


def stock_shortfall_by_store(facts: DataFrame, stocks: DataFrame) -> DataFrame:
    """Units that refused inserts asked for against units left, per store and product.

    ``facts`` holds every line event with its verdict. A key without a
    balance has null ``units_on_hand``, which counts as none in the shortfall.
    """
    key = ["store_id", "product_id"]
    refused = (
        facts.where((F.col("op") == "insert") & ~F.col("accepted") & (F.col("quantity") > 0))
        .where(F.col("store_id").isNotNull())
        .groupBy(*key).agg(F.sum("quantity").alias("units_refused"))
    )
    on_hand = final_balances(opening_balances(stocks).withColumnRenamed("opening", "quantity"), facts)
    return refused.join(on_hand.withColumnRenamed("quantity", "units_on_hand"), key, "left").select(
        *key, "units_refused", "units_on_hand",
        F.greatest(F.lit(0), F.col("units_refused") - F.coalesce("units_on_hand", F.lit(0))).cast("long").alias("shortfall"))


STOCK_BATCH_FAILURES_SQL = """
WITH d AS (
  SELECT DISTINCT order_id, store_id FROM shop_orders
  UNION ALL
  SELECT order_id, store_id FROM (
    SELECT order_id, store_id, row_number() OVER (PARTITION BY order_id ORDER BY event_id) AS rn
    FROM order_events WHERE op = 'insert' AND order_id NOT IN (SELECT order_id FROM shop_orders)
  ) WHERE rn = 1
),
ins AS (SELECT DISTINCT event_id, order_id, product_id, quantity FROM line_events WHERE op = 'insert'),
k AS (SELECT ins.*, d.store_id, d.order_id IS NOT NULL AS known_order
      FROM ins LEFT JOIN d ON d.order_id = ins.order_id),
s AS (SELECT store_id, product_id, count(*) AS n, min(quantity) AS q FROM stock_levels GROUP BY 1, 2),
c AS (
  SELECT k.event_id, k.store_id, k.product_id, k.quantity,
         sum(coalesce(k.quantity, 0)) OVER (PARTITION BY k.store_id, k.product_id ORDER BY k.event_id
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS demand,
         CASE WHEN s.n = 1 THEN s.q END::INT AS on_hand,
         CASE WHEN NOT k.known_order THEN 'unknown_order'
              WHEN k.quantity IS NULL THEN 'null_quantity'
              WHEN s.n IS NULL THEN 'no_stock'
              WHEN s.n > 1 THEN 'several_rows'
              WHEN s.q IS NULL THEN 'null_stock' END AS pre_reason
  FROM k LEFT JOIN s ON s.store_id = k.store_id AND s.product_id = k.product_id
)
SELECT event_id, store_id, product_id, quantity, demand, on_hand,
       coalesce(pre_reason, CASE WHEN demand > on_hand THEN 'short' END) AS reason
FROM c WHERE coalesce(pre_reason, CASE WHEN demand > on_hand THEN 'short' END) IS NOT NULL
"""

"""Panel preparation jobs: calendars, enrichment, order-feed state and roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens import schemas
from sellerlens.operators import panel as ops
from sellerlens.plans.defaults import AS_OF
from sellerlens.session import fresh_location
from sellerlens.sources.publish import publish_table
from sellerlens.sources.tables import read_table
from sellerlens.sources.upsert import key_range, read_current, table_exists, table_state, upsert_latest

# The order state table is partitioned by ranges of 2**24 order ids: about
# sixteen million orders, one sorted Parquet file of a few hundred megabytes,
# per partition, so even a feed of trillions of orders keeps the partition
# count near a hundred thousand.
ORDER_ID_RANGE_BITS = 24


def run_month_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free monthly calendar per seller with a has-row flag."""
    return ops.month_spine(read_table(spark, tables_dir, "monthly_metrics"))


def run_panel_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel rows of known sellers with seller attributes."""
    return ops.panel_enrich(
        read_table(spark, tables_dir, "monthly_metrics"), read_table(spark, tables_dir, "sellers")
    )


def upsert_orders(
    spark: SparkSession, table_path: str, batch: DataFrame, range_bits: int = ORDER_ID_RANGE_BITS
) -> None:
    """Merge a batch of order events into the current-state order table at ``table_path``.

    The table is partitioned by order-id range. Order ids are issued in
    increasing order, so a batch of new orders and recent status changes
    rewrites only the newest ranges, and the cost of a batch follows the
    batch rather than the table. Results are exact whatever the ids.
    """
    rows = batch.withColumn("id_range", key_range(F.col("order_id"), range_bits))
    upsert_latest(spark, table_path, rows, ["order_id"], "ingested_at", "id_range")


def read_orders_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current-state order table, without its partition column."""
    return read_current(spark, table_path).select(*ops.ORDER_COLUMNS)


def arrival_windows(feed: DataFrame, time_col: str, months: int) -> list[tuple]:
    """Half-open arrival windows of ``months`` months covering the feed, oldest first.

    Only the feed's first and last instants reach the driver.
    """
    lo, hi = feed.agg(F.min(time_col), F.max(time_col)).first()
    if lo is None:
        return []
    spark = feed.sparkSession
    bounds = (
        spark.range(1)
        .select(
            F.explode(
                F.sequence(
                    F.trunc(F.lit(lo).cast("date"), "month"),
                    F.add_months(F.trunc(F.lit(hi).cast("date"), "month"), months),
                    F.expr(f"INTERVAL {months} MONTH"),
                )
            ).alias("b")
        )
        .collect()
    )
    edges = [r["b"] for r in bounds]
    return list(zip(edges[:-1], edges[1:]))


def run_orders_current_state(
    spark: SparkSession,
    tables_dir: str,
    table_path: str | None = None,
    batch_months: int | None = None,
) -> DataFrame:
    """Merge the order feed into a current-state order table.

    By default the whole feed is one batch; with ``batch_months`` it is merged
    in arrival-order batches of that many months of ``ingested_at``, which
    ends in the same table.
    """
    feed = read_table(spark, tables_dir, "seller_orders")
    path = table_path or fresh_location(spark, "orders_current_state")
    if batch_months is None:
        upsert_orders(spark, path, feed)
    else:
        for lo, hi in arrival_windows(feed, "ingested_at", batch_months):
            day = F.to_date("ingested_at")
            upsert_orders(spark, path, feed.filter((day >= F.lit(lo)) & (day < F.lit(hi))))
    return read_orders_table(spark, path)


def run_seller_month_panel(spark: SparkSession, tables_dir: str, table: str = "seller_month_panel") -> DataFrame:
    """Roll the order feed and ad ledger into the seller-month panel; write it partitioned by month."""
    built = ops.seller_month_panel(
        read_table(spark, tables_dir, "seller_orders"),
        read_table(spark, tables_dir, "ad_spend"),
        read_table(spark, tables_dir, "sellers"),
    )
    published = publish_table(spark, built, table, partition_by=["month"])
    return published.select(*schemas.PANEL_FROM_ORDERS.fieldNames())


def run_panel_changes(spark: SparkSession, tables_dir: str, published: str = AS_OF) -> DataFrame:
    """What changed between the panel as of ``published`` and the panel from all orders that arrived since.

    Both versions are written side by side, so the published one stays readable.
    """
    orders, sellers = read_table(spark, tables_dir, "seller_orders"), read_table(spark, tables_dir, "sellers")
    no_ads = spark.createDataFrame([], schemas.AD_SPEND)
    place = fresh_location(spark, "panel_versions")
    versions = {"old": orders.filter(F.col("ingested_at") < F.lit(published).cast("timestamp_ntz")), "new": orders}
    for name, feed in versions.items():
        ops.seller_month_panel(feed, no_ads, sellers).hint("rebalance", "month").write.partitionBy("month").parquet(f"{place}/{name}")
    return ops.panel_changes(*[spark.read.parquet(f"{place}/{name}") for name in versions])


def run_panel_vs_orders_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seller and month, the reported panel beside the panel rolled up from orders."""
    return ops.panel_reconciliation(
        read_table(spark, tables_dir, "monthly_metrics"),
        read_table(spark, tables_dir, "seller_orders"),
        read_table(spark, tables_dir, "ad_spend"),
        read_table(spark, tables_dir, "sellers"),
    )


def apply_panel_loads(spark: SparkSession, panel_rows: DataFrame, table_path: str, batch_months: int = 6) -> None:
    """Upsert the panel rows that the table doesn't hold yet, in ``loaded_at`` order.

    A row is pending when the table has no row for its seller and month, or an
    older one. So a stopped run resumes where it left off, a repeated one
    changes nothing, and a row that turns up late is merged however old its
    ``loaded_at`` is. Pending rows are written once, before the batches read
    them. The table's state notes the last ``loaded_at`` applied
    (see :func:`last_load_applied`).
    """
    keys = ["seller_id", "month"]
    pending = panel_rows
    if table_exists(spark, table_path):
        applied = read_current(spark, table_path).select(*keys, F.col("loaded_at").alias("applied_at"))
        newer = F.col("applied_at").isNull() | (F.col("loaded_at") > F.col("applied_at"))
        waiting = fresh_location(spark, "pending_panel_rows")
        panel_rows.join(applied, keys, "left").filter(newer).select(*panel_rows.columns).write.parquet(waiting)
        pending = spark.read.schema(panel_rows.schema).parquet(waiting)
    last = last_load_applied(spark, table_path)
    for lo, hi in arrival_windows(pending, "loaded_at", batch_months):
        day = F.to_date("loaded_at")
        batch = pending.filter((day >= F.lit(lo)) & (day < F.lit(hi)))
        newest = batch.agg(F.max("loaded_at").cast("string")).first()[0]
        last = max(filter(None, (last, newest)), default=None)
        upsert_latest(spark, table_path, batch, keys, "loaded_at", "month", mark=last)


def last_load_applied(spark: SparkSession, table_path: str) -> str | None:
    """The greatest ``loaded_at`` merged into the table so far, as text."""
    state = table_state(spark, table_path)
    return state.mark if state else None


def run_panel_upsert_by_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the panel in load order as upserts into a fresh current-panel table."""
    table_path = fresh_location(spark, "panel_upsert_by_load")
    apply_panel_loads(spark, read_table(spark, tables_dir, "monthly_metrics"), table_path)
    return read_current(spark, table_path).select(*ops.PANEL_COLUMNS)


MONTH_SPINE_SQL = """
WITH present AS (SELECT DISTINCT seller_id, month FROM monthly_metrics),
spans AS (SELECT seller_id, min(month) AS lo, max(month) AS hi FROM present GROUP BY 1),
cal AS (SELECT seller_id, unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS month FROM spans)
SELECT c.seller_id, c.month, p.seller_id IS NOT NULL AS has_row
FROM cal c LEFT JOIN present p USING (seller_id, month)
"""

PANEL_ENRICH_SQL = """
SELECT m.seller_id, m.month, m.tenure_months, m.orders, m.gmv, m.returns, m.ads_spend,
       s.signup_month, s.category, s.country, s.tier, s.seller_quality
FROM (SELECT DISTINCT * FROM monthly_metrics) m JOIN (SELECT DISTINCT * FROM sellers) s USING (seller_id)
"""

ORDERS_CURRENT_STATE_SQL = """
SELECT order_id, seller_id, order_ts, order_value, units, status, buyer_country, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
      FROM (SELECT DISTINCT * FROM seller_orders)) WHERE rn = 1
"""

SELLER_MONTH_PANEL_SQL = f"""
WITH cur AS ({ORDERS_CURRENT_STATE_SQL}),
s AS (SELECT DISTINCT seller_id, signup_month FROM sellers),
ads AS (SELECT seller_id, date_trunc('month', spend_date)::DATE AS month, sum(spend) AS ads
        FROM (SELECT DISTINCT * FROM ad_spend) GROUP BY 1, 2),
o AS (SELECT seller_id, date_trunc('month', order_ts)::DATE AS month, count(*) AS orders,
             sum(order_value)::DECIMAL(18,2) AS gmv, count(*) FILTER (WHERE status = 'returned') AS returns
      FROM cur GROUP BY 1, 2)
SELECT o.seller_id, o.month,
       ((year(o.month) - year(s.signup_month)) * 12 + month(o.month) - month(s.signup_month))::INT AS tenure_months,
       o.orders, o.gmv, o.returns, coalesce(ads.ads, 0)::DECIMAL(18,2) AS ads_spend
FROM o JOIN s USING (seller_id) LEFT JOIN ads USING (seller_id, month)
"""

PANEL_VS_ORDERS_RECONCILIATION_SQL = f"""
WITH f AS ({SELLER_MONTH_PANEL_SQL}),
r AS (SELECT DISTINCT m.seller_id, m.month, m.orders, m.gmv, m.returns
      FROM monthly_metrics m WHERE m.seller_id IN (SELECT seller_id FROM sellers)),
j AS (SELECT coalesce(r.seller_id, f.seller_id) AS seller_id, coalesce(r.month, f.month) AS month,
             r.seller_id IS NOT NULL AS in_reported, f.seller_id IS NOT NULL AS in_order_feed,
             CASE WHEN r.seller_id IS NOT NULL THEN r.orders ELSE 0 END::BIGINT AS reported_orders,
             CASE WHEN f.seller_id IS NOT NULL THEN f.orders ELSE 0 END::BIGINT AS feed_orders,
             CASE WHEN r.seller_id IS NOT NULL THEN r.gmv ELSE 0 END::DECIMAL(18,2) AS reported_gmv,
             CASE WHEN f.seller_id IS NOT NULL THEN f.gmv ELSE 0 END::DECIMAL(18,2) AS feed_gmv,
             CASE WHEN r.seller_id IS NOT NULL THEN r.returns ELSE 0 END::BIGINT AS reported_returns,
             CASE WHEN f.seller_id IS NOT NULL THEN f.returns ELSE 0 END::BIGINT AS feed_returns
      FROM r FULL OUTER JOIN f ON r.seller_id = f.seller_id AND r.month = f.month)
SELECT *, feed_orders - reported_orders AS orders_diff,
       (feed_gmv - reported_gmv)::DECIMAL(18,2) AS gmv_diff,
       feed_returns - reported_returns AS returns_diff
FROM j
"""

PANEL_UPSERT_BY_LOAD_SQL = """
SELECT seller_id, month, tenure_months, orders, gmv, returns, ads_spend, active, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY seller_id, month ORDER BY loaded_at DESC) AS rn
      FROM monthly_metrics) WHERE rn = 1
"""

_PANEL_AS_OF_SQL = SELLER_MONTH_PANEL_SQL.replace(
    "FROM (SELECT DISTINCT * FROM seller_orders)",
    f"FROM (SELECT DISTINCT * FROM seller_orders WHERE ingested_at < TIMESTAMP '{AS_OF}')",
)

PANEL_CHANGES_SQL = f"""
WITH o AS ({_PANEL_AS_OF_SQL}), n AS ({SELLER_MONTH_PANEL_SQL})
SELECT coalesce(o.seller_id, n.seller_id) AS seller_id, coalesce(o.month, n.month) AS month,
       CASE WHEN o.seller_id IS NULL THEN 'insert' WHEN n.seller_id IS NULL THEN 'delete' ELSE 'update' END AS change,
       o.orders AS old_orders, n.orders AS new_orders, o.gmv AS old_gmv, n.gmv AS new_gmv,
       o.returns AS old_returns, n.returns AS new_returns
FROM o FULL JOIN n ON o.seller_id = n.seller_id AND o.month = n.month
WHERE o.orders IS DISTINCT FROM n.orders OR o.gmv IS DISTINCT FROM n.gmv OR o.returns IS DISTINCT FROM n.returns
"""

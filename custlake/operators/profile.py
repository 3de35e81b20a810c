"""Customer profile: per-account building blocks and the one-row-per-account 360 table.

Each building block aggregates one fact table to one row per key *before*
joining, so the profile join never multiplies rows and every shuffle carries
pre-aggregated data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlake.functions.money import cents, money, money_sum
from custlake.functions.ranking import first_per_group
from custlake.functions.time import AS_OF, as_date, lookback_cutoff


def catalog_of(catalog: DataFrame, kind: str) -> DataFrame:
    """Catalog rows of one kind.  The catalog is reference data of a few dozen rows."""
    return catalog.filter(F.col("kind") == kind)


def price_subscriptions(subs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Monthly charge per subscription: plan price plus device rental, exact to the cent.

    An unknown plan gives NULL; a NULL or unknown device adds nothing.  A
    subscription is active exactly while ``end_date`` is NULL.
    """
    plans = catalog_of(catalog, "plan").select(F.col("code").alias("plan_id"), F.col("price").alias("_plan_price"))
    devices = catalog_of(catalog, "device").select(
        F.col("code").alias("device_id"), F.col("price").alias("_device_price")
    )
    priced = subs.join(plans, "plan_id", "left").join(devices, "device_id", "left")
    mrc = cents("_plan_price") + F.coalesce(cents("_device_price"), F.lit(0).cast("decimal(18,2)"))
    return priced.withColumn("mrc", money(mrc)).withColumn("active", F.col("end_date").isNull()).drop(
        "_plan_price", "_device_price"
    )


def subscription_summary(priced: DataFrame) -> DataFrame:
    """Per account with a live subscription: live row count, exact MRC total and sorted product list.

    Rows are first counted per (account, product), so the per-account list is
    built from at most one entry per catalog product whatever the number of
    lines an account holds.
    """
    live = priced.filter(F.col("active"))
    per_product = live.groupBy("account_id", "product_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(cents("mrc")).alias("mrc")
    )
    listed = F.array_join(
        F.flatten(
            F.transform(
                F.sort_array(F.collect_list(F.struct("product_id", "n"))),
                lambda x: F.array_repeat(x["product_id"], x["n"].cast("int")),
            )
        ),
        ", ",
    )
    return per_product.groupBy("account_id").agg(
        F.sum("n").alias("active_products"),
        money(F.sum("mrc")).alias("total_mrc"),
        listed.alias("product_list"),
    )


def latest_invoice(invoices: DataFrame) -> DataFrame:
    """Each account's invoice with the greatest period end; ties go to the greater invoice id."""
    latest = first_per_group(
        invoices.select("account_id", "invoice_id", "period_end", "amount", "due_date", "paid", "is_first_bill"),
        ["account_id"],
        [F.col("period_end").desc(), F.col("invoice_id").desc()],
    )
    return latest


def open_balance(invoices: DataFrame) -> DataFrame:
    """Per account with unpaid invoices: their exact total and count, due or not."""
    return (
        invoices.filter(~F.col("paid"))
        .groupBy("account_id")
        .agg(money_sum("amount").alias("open_balance"), F.count(F.lit(1)).alias("unpaid_invoices"))
    )


def open_work_orders(work_orders: DataFrame) -> DataFrame:
    """Per account, the number of work orders whose status is exactly ``open``."""
    return (
        work_orders.filter(F.col("status") == "open")
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("open_work_orders"))
    )


def last_contact(contacts: DataFrame) -> DataFrame:
    """Per known customer id, the latest contact time; repeated contacts do not matter to a max."""
    return (
        contacts.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("contact_ts").alias("last_contact_ts"))
    )


def recent_outage_geos(outages: DataFrame, as_of: dt.date | str = AS_OF, days: int = 14) -> DataFrame:
    """Areas with an outage starting at or after midnight UTC ``days`` before ``as_of`` (no upper bound)."""
    cutoff = lookback_cutoff(as_of, days)
    return (
        outages.filter(F.col("start_time") >= F.lit(cutoff))
        .groupBy("geo_id")
        .agg(F.count(F.lit(1)).alias("recent_outages"))
    )


def is_new_since(open_date: Column, as_of: dt.date | str, days: int = 45) -> Column:
    return open_date >= F.date_sub(F.lit(as_date(as_of)), days)


PROFILE_COLUMNS = [
    "customer_id", "account_id", "first_name", "last_name", "email", "phone", "segment",
    "tenure_months", "account_status", "open_date", "is_new_customer", "autopay", "credit_class",
    "city", "state", "region", "zip", "active_products", "total_mrc", "product_list",
    "last_invoice_amount", "last_invoice_due", "last_invoice_paid", "last_invoice_is_first_bill",
    "open_balance", "open_work_orders", "last_contact_ts", "recent_outage_exposure",
    "churn_probability", "risk_band", "churn_top_reason", "top_crosssell_product",
    "top_crosssell_promo", "top_crosssell_score",
]


def customer_360(
    customers: DataFrame,
    accounts: DataFrame,
    geography: DataFrame,
    summary: DataFrame,
    latest: DataFrame,
    balances: DataFrame,
    work_orders_open: DataFrame,
    contacts_last: DataFrame,
    outage_geos: DataFrame,
    churn: DataFrame,
    crosssell: DataFrame,
    as_of: dt.date | str = AS_OF,
) -> DataFrame:
    """One row per account whose customer exists, joining every building block.

    All account-keyed blocks are joined on ``account_id`` one after another,
    so they share one partitioning of the account side.  They are merged, as a
    broadcast would send a row per account to the driver; geography and the
    recent-outage areas are bounded reference tables and are broadcast.
    """
    geo = geography.select("geo_id", "city", "state", "region", "zip")
    base = accounts.select(
        "account_id", "customer_id", F.col("status").alias("account_status"), "open_date", "autopay", "credit_class"
    ).join(
        customers.select(
            "customer_id", "first_name", "last_name", "email", "phone", "segment", "tenure_months", "geo_id"
        ).hint("merge"),
        "customer_id",
        "inner",
    )
    exposure = outage_geos.select("geo_id", F.lit(True).alias("_exposed"))
    inv = latest.select(
        "account_id",
        F.col("amount").alias("last_invoice_amount"),
        F.col("due_date").alias("last_invoice_due"),
        F.col("paid").alias("last_invoice_paid"),
        F.col("is_first_bill").alias("last_invoice_is_first_bill"),
    )
    scores = churn.select(
        "account_id", "churn_probability", "risk_band", F.col("top_reason").alias("churn_top_reason")
    )
    xsell = crosssell.select(
        "account_id",
        F.col("recommended_product_id").alias("top_crosssell_product"),
        F.col("recommended_promotion_id").alias("top_crosssell_promo"),
        F.col("score").alias("top_crosssell_score"),
    )
    joined = (
        base.join(geo, "geo_id", "left")
        .join(exposure, "geo_id", "left")
        .join(contacts_last.hint("merge"), "customer_id", "left")
        .join(summary.hint("merge"), "account_id", "left")
        .join(inv.hint("merge"), "account_id", "left")
        .join(balances.select("account_id", "open_balance").hint("merge"), "account_id", "left")
        .join(work_orders_open.hint("merge"), "account_id", "left")
        .join(scores.hint("merge"), "account_id", "left")
        .join(xsell.hint("merge"), "account_id", "left")
    )
    return joined.select(
        "customer_id", "account_id", "first_name", "last_name", "email", "phone", "segment",
        "tenure_months", "account_status", "open_date",
        is_new_since(F.col("open_date"), as_of).alias("is_new_customer"),
        "autopay", "credit_class", "city", "state", "region", "zip",
        F.coalesce("active_products", F.lit(0)).cast("long").alias("active_products"),
        F.coalesce("total_mrc", F.lit(0.0)).alias("total_mrc"),
        "product_list", "last_invoice_amount", "last_invoice_due", "last_invoice_paid",
        "last_invoice_is_first_bill",
        F.coalesce("open_balance", F.lit(0.0)).alias("open_balance"),
        F.coalesce("open_work_orders", F.lit(0)).cast("long").alias("open_work_orders"),
        "last_contact_ts",
        F.coalesce("_exposed", F.lit(False)).alias("recent_outage_exposure"),
        "churn_probability", "risk_band", "churn_top_reason",
        "top_crosssell_product", "top_crosssell_promo", "top_crosssell_score",
    )


def with_product_names(profiles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Replace product codes in ``product_list`` and the top cross-sell with catalog names.

    Codes without a catalog name stay as they are, and the list keeps its order.
    """
    named = catalog_of(catalog, "product").select(F.col("code").alias("part"), "name").dropDuplicates(["part"])
    parts = F.filter(F.transform(F.split("product_list", ","), lambda p: F.trim(p)), lambda p: p != "")
    listed = profiles.select("account_id", F.posexplode(parts).alias("place", "part")).join(named, "part", "left")
    lists = listed.groupBy("account_id").agg(
        F.array_sort(F.collect_list(F.struct("place", F.coalesce("name", "part").alias("name")))).alias("listed")
    )
    top = named.select(F.col("part").alias("top_crosssell_product"), F.col("name").alias("top_name"))
    return profiles.join(lists, "account_id", "left").join(top, "top_crosssell_product", "left").select(
        "account_id",
        F.when(F.col("product_list").isNotNull(), F.coalesce(F.array_join("listed.name", ", "), F.lit(""))).alias("product_names"),
        F.coalesce("top_name", "top_crosssell_product").alias("top_crosssell_product_name"),
    )


def account_signals(profiles: DataFrame) -> DataFrame:
    """The console's ordered alerts per profile, plus balance and invoice labels."""
    paid = F.col("last_invoice_paid")
    flags = F.array_compact(
        F.array(
            F.when(F.col("last_invoice_is_first_bill") & ~F.coalesce(paid, F.lit(False)), F.lit("unpaid_first_bill")),
            F.when(F.lower("risk_band") == "high", F.lit("high_churn_risk")),
            F.when(F.col("recent_outage_exposure"), F.lit("recent_outage")),
            F.when(F.col("top_crosssell_product").isNotNull(), F.lit("cross_sell")),
        )
    )
    return profiles.select(
        "account_id",
        F.when(F.size(flags) == 0, F.array(F.lit("good_standing"))).otherwise(flags).alias("signals"),
        F.when(paid, F.lit("current")).otherwise(F.lit("payment due")).alias("balance_label"),
        F.when(paid, F.lit("paid")).otherwise(F.lit("unpaid")).alias("invoice_label"),
    )


# Reference SQL (DuckDB, tables as views under their names) for the building blocks.
PRICED_SUBSCRIPTIONS_SQL = """
SELECT s.*, CAST(CAST(p.price AS DECIMAL(18,2)) + COALESCE(CAST(d.price AS DECIMAL(18,2)), 0) AS DOUBLE) AS mrc,
       s.end_date IS NULL AS active
FROM fact_subscription s
LEFT JOIN (SELECT code, price FROM product_catalog WHERE kind = 'plan') p ON p.code = s.plan_id
LEFT JOIN (SELECT code, price FROM product_catalog WHERE kind = 'device') d ON d.code = s.device_id
"""

SUBSCRIPTION_PRICING_SQL = f"""
SELECT subscription_id, account_id, product_id, plan_id, mrc, active FROM ({PRICED_SUBSCRIPTIONS_SQL})
"""

SUBSCRIPTION_SUMMARY_SQL = f"""
SELECT account_id, count(*) AS active_products,
       CAST(sum(CAST(mrc AS DECIMAL(18,2))) AS DOUBLE) AS total_mrc,
       string_agg(product_id, ', ' ORDER BY product_id) AS product_list
FROM ({PRICED_SUBSCRIPTIONS_SQL}) WHERE active GROUP BY account_id
"""

LATEST_INVOICE_SQL = """
SELECT account_id, invoice_id, period_end, amount, due_date, paid, is_first_bill FROM fact_invoice
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY period_end DESC, invoice_id DESC) = 1
"""

OPEN_BALANCE_SQL = """
SELECT account_id, CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS open_balance, count(*) AS unpaid_invoices
FROM fact_invoice WHERE NOT paid GROUP BY account_id
"""

OPEN_WORK_ORDERS_SQL = """
SELECT account_id, count(*) AS open_work_orders FROM fact_work_order WHERE status = 'open' GROUP BY account_id
"""

LAST_CONTACT_SQL = """
SELECT customer_id, max(contact_ts) AS last_contact_ts FROM fact_contact
WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

RECENT_OUTAGE_GEOS_SQL = """
SELECT geo_id, count(*) AS recent_outages FROM fact_outage
WHERE start_time >= TIMESTAMPTZ '2026-06-16 00:00:00+00' GROUP BY geo_id
"""

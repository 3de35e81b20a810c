"""Lookups and journey queries over the profile and the fact tables.

The console asks these for one customer at a time; here each answers for
every account at once, or for a table of requested keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custlake.functions.ranking import first_per_group, global_rank, top_n
from custlake.functions.time import AS_OF, lookback_cutoff
from custlake.operators.facts import distinct_contacts, distinct_days
from custlake.operators.profile import catalog_of


def search_customers(profiles: DataFrame, query: str, limit: int = 10) -> DataFrame:
    """Profiles whose id, first or last name contains ``query`` (literal, case-insensitive)."""
    q = F.lit(query.lower())
    hit = (
        F.lower("customer_id").contains(q) | F.lower("first_name").contains(q) | F.lower("last_name").contains(q)
    )
    cols = ["customer_id", "account_id", "first_name", "last_name", "segment", "account_status", "risk_band"]
    first = profiles.filter(hit).select(*cols).orderBy("customer_id", "account_id").limit(limit)
    # At most ``limit`` rows remain, so one ordered window over them is cheap.
    w = Window.orderBy("customer_id", "account_id")
    return first.select(F.row_number().over(w).cast("int").alias("rank"), *cols)


def profile_lookup(profiles: DataFrame, requested: DataFrame) -> DataFrame:
    """Each requested customer's profile with the smallest account id; unknown ids give no row."""
    ids = requested.select("customer_id").distinct()
    found = profiles.join(ids, "customer_id", "left_semi")
    first = first_per_group(found, ["customer_id"], [F.col("account_id").asc()])
    return first.select(
        "customer_id", "account_id", "first_name", "last_name", "churn_probability", "risk_band",
        F.col("churn_top_reason").alias("top_reason"),
    )


def invoice_history(invoices: DataFrame, n: int = 12) -> DataFrame:
    """Each account's newest ``n`` invoices by period end (ties: greater id first)."""
    ranked = top_n(invoices, ["account_id"], [F.col("period_end").desc(), F.col("invoice_id").desc()], n)
    return ranked.select(
        "account_id", F.col("rank").cast("int"), "invoice_id", "period_start", "period_end", "due_date",
        "amount", "paid", "is_first_bill",
    )


def work_order_history(work_orders: DataFrame, n: int = 20) -> DataFrame:
    """Each account's newest ``n`` work orders by opened date (ties: greater id first)."""
    ranked = top_n(work_orders, ["account_id"], [F.col("opened_date").desc(), F.col("work_order_id").desc()], n)
    return ranked.select(
        "account_id", F.col("rank").cast("int"), "work_order_id", "type", "opened_date", "closed_date",
        "status", "priority", F.size("appointments").cast("int").alias("appointment_count"),
    )


def usage_series(daily: DataFrame) -> DataFrame:
    """Per account, daily data and voice series in date order, one element per distinct day."""
    return distinct_days(daily).groupBy("account_id").agg(
        F.sort_array(F.collect_list(F.struct("usage_date", "gb_used"))).alias("data_series"),
        F.sort_array(F.collect_list(F.struct("usage_date", "minutes_used"))).alias("voice_series"),
    )


def usage_summary(daily: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account: days, total, mean and peak of data and voice usage, missing values as zero."""
    gb = F.coalesce(F.col("gb_used"), F.lit(0.0))
    mins = F.coalesce(F.col("minutes_used"), F.lit(0))
    per = distinct_days(daily).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum(gb.cast("decimal(24,6)")).alias("_gb"),
        F.max(gb).alias("gb_peak"),
        F.sum(mins).alias("minutes_total"),
        F.max(mins).alias("minutes_peak"),
    )
    j = accounts.select("account_id").join(per, "account_id", "left")
    days = F.coalesce(F.col("days"), F.lit(0))
    gb_total = F.coalesce(F.col("_gb").cast("double"), F.lit(0.0))
    mins_total = F.coalesce(F.col("minutes_total"), F.lit(0))
    return j.select(
        "account_id",
        days.cast("long").alias("days"),
        gb_total.alias("gb_total"),
        F.when(days > 0, gb_total / days).otherwise(0.0).alias("gb_avg"),
        F.coalesce(F.col("gb_peak"), F.lit(0.0)).alias("gb_peak"),
        mins_total.cast("long").alias("minutes_total"),
        F.when(days > 0, mins_total / days).otherwise(0.0).alias("minutes_avg"),
        F.coalesce(F.col("minutes_peak"), F.lit(0)).cast("long").alias("minutes_peak"),
    )


def unpaid_first_bills(profiles: DataFrame) -> DataFrame:
    """Profiles whose latest invoice is their first bill and is unpaid."""
    return profiles.filter(F.col("last_invoice_is_first_bill") & (F.col("last_invoice_paid") == F.lit(False))).select(
        "customer_id", "account_id", "first_name", "last_name", "is_new_customer", "last_invoice_amount",
        "last_invoice_due",
    )


def cross_sell_targets(recommendations: DataFrame, product: str = "PROD_MOB") -> DataFrame:
    """Accounts recommended ``product``, best score first (ties by account id)."""
    hits = recommendations.filter(F.col("recommended_product_id") == product).select(
        "account_id", "score", "recommended_promotion_id", "rationale"
    )
    ranked = global_rank(hits, [F.col("score").desc(), F.col("account_id").asc()])
    return ranked.select("rank", "account_id", "score", "recommended_promotion_id", "rationale")


def owned_products(priced_subs: DataFrame, accounts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every subscription of an existing account with product name, plan, MRC and status."""
    names = catalog_of(catalog, "product").select(F.col("code").alias("product_id"), F.col("name").alias("product_name"))
    return (
        priced_subs.join(accounts.select("account_id", "customer_id"), "account_id")
        .join(names, "product_id", "left")
        .select(
            "customer_id", "account_id", "subscription_id", "product_id", "product_name", "plan_id", "mrc",
            F.when(F.col("end_date").isNull(), "active").otherwise("ended").alias("status"),
        )
    )


def at_risk_with_outage(profiles: DataFrame) -> DataFrame:
    """Active, high-risk, outage-exposed profiles, most at risk first."""
    hits = profiles.filter(
        (F.col("account_status") == "active") & (F.col("risk_band") == "High") & F.col("recent_outage_exposure")
    ).select("customer_id", "account_id", "churn_probability", "churn_top_reason")
    ranked = global_rank(hits, [F.col("churn_probability").desc(), F.col("account_id").asc()])
    return ranked.select("rank", "customer_id", "account_id", "churn_probability", "churn_top_reason")


def top_at_risk(profiles: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` active high-risk profiles with the highest churn probability."""
    cols = ["customer_id", "account_id", "first_name", "last_name", "churn_probability", "churn_top_reason"]
    order = [F.col("churn_probability").desc(), F.col("account_id").asc()]
    top = profiles.filter((F.col("account_status") == "active") & (F.col("risk_band") == "High")).select(*cols)
    top = top.orderBy(*order).limit(k)
    # At most ``k`` rows remain, so one ordered window over them is cheap.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)


def service_averages(daily: DataFrame) -> DataFrame:
    """Mean uptime (2 dp) and latency (1 dp) over all quality days, and days with uptime."""
    # Means are taken over exact decimals so that half-way values round up as written.
    exact = "decimal(20,6)"
    per = distinct_days(daily).groupBy("account_id").agg(
        F.avg(F.col("uptime_pct").cast(exact)).alias("_up"),
        F.avg(F.col("latency_ms").cast(exact)).alias("_lat"),
        F.count("uptime_pct").alias("days_measured"),
    )
    return per.filter(F.col("_up").isNotNull() | F.col("_lat").isNotNull()).select(
        "account_id",
        F.round("_up", 2).cast("double").alias("avg_uptime"),
        F.round("_lat", 1).cast("double").alias("avg_latency"),
        "days_measured",
    )


def handoff_cross_sell(
    contacts: DataFrame, accounts: DataFrame, recommendations: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Accounts of customers handed from web or chat to an agent, with their recommendation."""
    handed = (
        distinct_contacts(contacts)
        .filter(F.col("channel").isin("web", "chat") & F.col("handoff_to_agent") & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("handoffs"))
    )
    promos = catalog_of(catalog, "promotion").select(
        F.col("code").alias("recommended_promotion_id"), F.col("name").alias("promotion_name")
    )
    return (
        accounts.select("account_id", "customer_id")
        .join(handed, "customer_id")
        .join(recommendations.select("account_id", "recommended_product_id", "recommended_promotion_id"), "account_id", "left")
        .join(promos, "recommended_promotion_id", "left")
        .select("customer_id", "account_id", "handoffs", "recommended_product_id", "recommended_promotion_id", "promotion_name")
    )


def area_outages(customers: DataFrame, outages: DataFrame, as_of: dt.date | str = AS_OF, days: int = 14) -> DataFrame:
    """Recent outages in each customer's area.

    Outages in the look-back window are few per area, so that side is
    broadcast; a metro area holding many customers then costs no skewed
    shuffle partition.
    """
    recent = outages.filter(F.col("start_time") >= F.lit(lookback_cutoff(as_of, days))).select(
        "outage_id", "geo_id", "start_time", "severity"
    )
    return customers.filter(F.col("geo_id").isNotNull()).select("customer_id", "geo_id").join(
        recent, "geo_id"
    ).select("customer_id", "outage_id", "geo_id", "start_time", "severity")


def account_detail(
    profiles: DataFrame, invoices: DataFrame, work_orders: DataFrame, daily: DataFrame
) -> DataFrame:
    """One nested record per profile: recent invoices, recent work orders, daily usage and churn."""
    inv = top_n(invoices, ["account_id"], [F.col("period_end").desc(), F.col("invoice_id").desc()], 12)
    inv = inv.groupBy("account_id").agg(
        F.transform(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        "rank",
                        F.struct("invoice_id", "period_start", "period_end", "amount", "paid", "is_first_bill").alias("v"),
                    )
                )
            ),
            lambda x: x["v"],
        ).alias("invoices")
    )
    wo = top_n(work_orders, ["account_id"], [F.col("opened_date").desc(), F.col("work_order_id").desc()], 20)
    wo = wo.groupBy("account_id").agg(
        F.transform(
            F.sort_array(
                F.collect_list(
                    F.struct("rank", F.struct("work_order_id", "type", "opened_date", "status", "priority").alias("v"))
                )
            ),
            lambda x: x["v"],
        ).alias("work_orders")
    )
    use = distinct_days(daily).groupBy("account_id").agg(
        F.sort_array(F.collect_list(F.struct("usage_date", "gb_used", "minutes_used"))).alias("usage")
    )
    j = (
        profiles.select("account_id", "customer_id", "churn_probability", "risk_band")
        .join(inv, "account_id", "left")
        .join(wo, "account_id", "left")
        .join(use, "account_id", "left")
    )
    empty_inv = F.array().cast(
        "array<struct<invoice_id:string,period_start:date,period_end:date,amount:double,paid:boolean,is_first_bill:boolean>>"
    )
    empty_wo = F.array().cast(
        "array<struct<work_order_id:string,type:string,opened_date:date,status:string,priority:string>>"
    )
    empty_use = F.array().cast("array<struct<usage_date:date,gb_used:double,minutes_used:bigint>>")
    return j.select(
        "account_id",
        "customer_id",
        F.coalesce("invoices", empty_inv).alias("invoices"),
        F.coalesce("work_orders", empty_wo).alias("work_orders"),
        F.coalesce("usage", empty_use).alias("usage"),
        "churn_probability",
        "risk_band",
    )



# Reference SQL (DuckDB, tables as views under their names).
INVOICE_HISTORY_SQL = """
SELECT account_id, CAST(rank AS INTEGER) AS rank, invoice_id, period_start, period_end, due_date, amount, paid, is_first_bill
FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY period_end DESC, invoice_id DESC) AS rank FROM fact_invoice)
WHERE rank <= 12
"""

WORK_ORDER_HISTORY_SQL = """
SELECT account_id, CAST(rank AS INTEGER) AS rank, work_order_id, type, opened_date, closed_date, status, priority,
       CAST(len(appointments) AS INTEGER) AS appointment_count
FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY opened_date DESC, work_order_id DESC) AS rank
      FROM fact_work_order)
WHERE rank <= 20
"""

USAGE_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM fact_account_daily),
p AS (SELECT account_id, count(*) AS days, sum(coalesce(gb_used, 0)) AS gb_total, max(coalesce(gb_used, 0)) AS gb_peak,
             sum(coalesce(minutes_used, 0)) AS minutes_total, max(coalesce(minutes_used, 0)) AS minutes_peak
      FROM d GROUP BY account_id)
SELECT a.account_id, coalesce(days, 0) AS days, coalesce(gb_total, 0.0) AS gb_total,
       CASE WHEN days > 0 THEN gb_total / days ELSE 0.0 END AS gb_avg, coalesce(gb_peak, 0.0) AS gb_peak,
       CAST(coalesce(minutes_total, 0) AS BIGINT) AS minutes_total,
       CASE WHEN days > 0 THEN minutes_total / days ELSE 0.0 END AS minutes_avg,
       CAST(coalesce(minutes_peak, 0) AS BIGINT) AS minutes_peak
FROM dim_account a LEFT JOIN p USING (account_id)
"""

SERVICE_AVERAGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM fact_account_daily)
SELECT account_id, CAST(round(avg(CAST(uptime_pct AS DECIMAL(20,6))), 2) AS DOUBLE) AS avg_uptime,
       CAST(round(avg(CAST(latency_ms AS DECIMAL(20,6))), 1) AS DOUBLE) AS avg_latency,
       count(uptime_pct) AS days_measured
FROM d GROUP BY account_id HAVING count(uptime_pct) > 0 OR count(latency_ms) > 0
"""

AREA_OUTAGES_SQL = """
SELECT c.customer_id, o.outage_id, o.geo_id, o.start_time, o.severity
FROM dim_customer c JOIN fact_outage o ON o.geo_id = c.geo_id
WHERE o.start_time >= TIMESTAMPTZ '2026-06-16 00:00:00+00'
"""

OWNED_PRODUCTS_SQL = """
SELECT a.customer_id, s.account_id, s.subscription_id, s.product_id, p.name AS product_name, s.plan_id,
       CAST(CAST(pl.price AS DECIMAL(18,2)) + coalesce(CAST(d.price AS DECIMAL(18,2)), 0) AS DOUBLE) AS mrc,
       CASE WHEN s.end_date IS NULL THEN 'active' ELSE 'ended' END AS status
FROM fact_subscription s JOIN dim_account a USING (account_id)
LEFT JOIN (SELECT code, name FROM product_catalog WHERE kind = 'product') p ON p.code = s.product_id
LEFT JOIN (SELECT code, price FROM product_catalog WHERE kind = 'plan') pl ON pl.code = s.plan_id
LEFT JOIN (SELECT code, price FROM product_catalog WHERE kind = 'device') d ON d.code = s.device_id
"""


def _profile_sql() -> str:
    from custlake.operators.churn import CROSSSELL_SCORING_SQL, RULE_CHURN_SCORE_SQL
    from custlake.operators.profile import (
        LAST_CONTACT_SQL, LATEST_INVOICE_SQL, OPEN_BALANCE_SQL, OPEN_WORK_ORDERS_SQL,
        RECENT_OUTAGE_GEOS_SQL, SUBSCRIPTION_SUMMARY_SQL,
    )

    return f"""
SELECT c.customer_id, a.account_id, c.first_name, c.last_name, c.email, c.phone, c.segment, c.tenure_months,
       a.status AS account_status, a.open_date, a.open_date >= DATE '2026-05-16' AS is_new_customer, a.autopay,
       a.credit_class, g.city, g.state, g.region, g.zip,
       coalesce(s.active_products, 0) AS active_products, coalesce(s.total_mrc, 0.0) AS total_mrc, s.product_list,
       li.amount AS last_invoice_amount, li.due_date AS last_invoice_due, li.paid AS last_invoice_paid,
       li.is_first_bill AS last_invoice_is_first_bill, coalesce(ob.open_balance, 0.0) AS open_balance,
       coalesce(wo.open_work_orders, 0) AS open_work_orders, lc.last_contact_ts,
       og.geo_id IS NOT NULL AS recent_outage_exposure,
       r.churn_probability, r.risk_band, r.top_reason AS churn_top_reason,
       x.recommended_product_id AS top_crosssell_product, x.recommended_promotion_id AS top_crosssell_promo,
       x.score AS top_crosssell_score
FROM dim_account a JOIN dim_customer c USING (customer_id)
LEFT JOIN dim_geography g ON g.geo_id = c.geo_id
LEFT JOIN ({SUBSCRIPTION_SUMMARY_SQL}) s ON s.account_id = a.account_id
LEFT JOIN ({LATEST_INVOICE_SQL}) li ON li.account_id = a.account_id
LEFT JOIN ({OPEN_BALANCE_SQL}) ob ON ob.account_id = a.account_id
LEFT JOIN ({OPEN_WORK_ORDERS_SQL}) wo ON wo.account_id = a.account_id
LEFT JOIN ({LAST_CONTACT_SQL}) lc ON lc.customer_id = c.customer_id
LEFT JOIN ({RECENT_OUTAGE_GEOS_SQL}) og ON og.geo_id = c.geo_id
LEFT JOIN ({RULE_CHURN_SCORE_SQL}) r ON r.account_id = a.account_id
LEFT JOIN ({CROSSSELL_SCORING_SQL}) x ON x.account_id = a.account_id
"""


CUSTOMER_360_SQL = _profile_sql()

UNPAID_FIRST_BILLS_SQL = f"""
SELECT customer_id, account_id, first_name, last_name, is_new_customer, last_invoice_amount, last_invoice_due
FROM ({CUSTOMER_360_SQL}) WHERE last_invoice_is_first_bill AND last_invoice_paid = false
"""

TOP_AT_RISK_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY churn_probability DESC, account_id) AS INTEGER) AS rank,
       customer_id, account_id, first_name, last_name, churn_probability, churn_top_reason
FROM ({CUSTOMER_360_SQL}) WHERE account_status = 'active' AND risk_band = 'High'
QUALIFY rank <= 10
"""

AT_RISK_WITH_OUTAGE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY churn_probability DESC, account_id) AS INTEGER) AS rank,
       customer_id, account_id, churn_probability, churn_top_reason
FROM ({CUSTOMER_360_SQL}) WHERE account_status = 'active' AND risk_band = 'High' AND recent_outage_exposure
"""

PROFILE_LOOKUP_SQL = f"""
SELECT customer_id, account_id, first_name, last_name, churn_probability, risk_band, churn_top_reason AS top_reason
FROM ({CUSTOMER_360_SQL}) WHERE customer_id IN (SELECT customer_id FROM dim_customer)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY account_id) = 1
"""

USAGE_SERIES_SQL = """
SELECT account_id,
       list({'usage_date': usage_date, 'gb_used': gb_used} ORDER BY usage_date) AS data_series,
       list({'usage_date': usage_date, 'minutes_used': minutes_used} ORDER BY usage_date) AS voice_series
FROM (SELECT DISTINCT ON (account_id, usage_date) * FROM fact_account_daily) GROUP BY account_id
"""

def _with_crosssell(sql: str) -> str:
    from custlake.operators.churn import CROSSSELL_SCORING_SQL

    return sql.replace("{crosssell}", CROSSSELL_SCORING_SQL)


CROSS_SELL_TARGETS_SQL = _with_crosssell("""
SELECT CAST(row_number() OVER (ORDER BY score DESC, account_id) AS INTEGER) AS rank, account_id, score,
       recommended_promotion_id, rationale
FROM ({crosssell}) WHERE recommended_product_id = 'PROD_MOB'
""")

HANDOFF_CROSS_SELL_SQL = _with_crosssell("""
WITH h AS (SELECT customer_id, count(DISTINCT contact_id) AS handoffs FROM fact_contact
           WHERE channel IN ('web', 'chat') AND handoff_to_agent AND customer_id IS NOT NULL GROUP BY customer_id)
SELECT a.customer_id, a.account_id, h.handoffs, x.recommended_product_id, x.recommended_promotion_id, p.name AS promotion_name
FROM dim_account a JOIN h USING (customer_id)
LEFT JOIN ({crosssell}) x ON x.account_id = a.account_id
LEFT JOIN (SELECT code, name FROM product_catalog WHERE kind = 'promotion') p ON p.code = x.recommended_promotion_id
""")

ACCOUNT_SIGNALS_SQL = f"""
WITH p AS ({CUSTOMER_360_SQL}),
s AS (
  SELECT account_id, last_invoice_paid,
         list_filter([CASE WHEN last_invoice_is_first_bill AND NOT coalesce(last_invoice_paid, false) THEN 'unpaid_first_bill' END,
                      CASE WHEN lower(risk_band) = 'high' THEN 'high_churn_risk' END,
                      CASE WHEN recent_outage_exposure THEN 'recent_outage' END,
                      CASE WHEN top_crosssell_product IS NOT NULL THEN 'cross_sell' END], lambda x: x IS NOT NULL) AS sig
  FROM p)
SELECT account_id, CASE WHEN len(sig) = 0 THEN ['good_standing'] ELSE sig END AS signals,
       CASE WHEN last_invoice_paid THEN 'current' ELSE 'payment due' END AS balance_label,
       CASE WHEN last_invoice_paid THEN 'paid' ELSE 'unpaid' END AS invoice_label
FROM s
"""

PROFILE_PRODUCT_NAMES_SQL = f"""
WITH p AS ({CUSTOMER_360_SQL}),
n AS (SELECT code, name FROM product_catalog WHERE kind = 'product'),
parts AS (
  SELECT account_id, i, trim(x) AS code
  FROM (SELECT account_id, unnest(string_split(product_list, ',')) AS x, generate_subscripts(string_split(product_list, ','), 1) AS i FROM p)
  WHERE trim(x) <> ''),
named AS (
  SELECT account_id, string_agg(coalesce(n.name, parts.code), ', ' ORDER BY i) AS product_names
  FROM parts LEFT JOIN n USING (code) GROUP BY account_id)
SELECT p.account_id,
       CASE WHEN p.product_list IS NULL THEN NULL ELSE coalesce(named.product_names, '') END AS product_names,
       coalesce(t.name, p.top_crosssell_product) AS top_crosssell_product_name
FROM p LEFT JOIN named USING (account_id) LEFT JOIN n t ON t.code = p.top_crosssell_product
"""

CUSTOMER_SEARCH_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY customer_id, account_id) AS INTEGER) AS rank,
       customer_id, account_id, first_name, last_name, segment, account_status, risk_band
FROM ({CUSTOMER_360_SQL})
QUALIFY rank <= 10
"""

ACCOUNT_DETAIL_SQL = f"""
WITH p AS ({CUSTOMER_360_SQL}),
inv AS (SELECT account_id,
               list({{'invoice_id': invoice_id, 'period_start': period_start, 'period_end': period_end, 'amount': amount,
                     'paid': paid, 'is_first_bill': is_first_bill}} ORDER BY period_end DESC, invoice_id DESC) AS invoices
        FROM (SELECT * FROM fact_invoice QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY period_end DESC, invoice_id DESC) <= 12)
        GROUP BY account_id),
wo AS (SELECT account_id,
              list({{'work_order_id': work_order_id, 'type': type, 'opened_date': opened_date, 'status': status, 'priority': priority}}
                   ORDER BY opened_date DESC, work_order_id DESC) AS work_orders
       FROM (SELECT * FROM fact_work_order QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY opened_date DESC, work_order_id DESC) <= 20)
       GROUP BY account_id),
u AS (SELECT account_id, list({{'usage_date': usage_date, 'gb_used': gb_used, 'minutes_used': minutes_used}} ORDER BY usage_date) AS usage
      FROM (SELECT DISTINCT ON (account_id, usage_date) * FROM fact_account_daily) GROUP BY account_id)
SELECT p.account_id, p.customer_id, coalesce(inv.invoices, []) AS invoices, coalesce(wo.work_orders, []) AS work_orders,
       coalesce(u.usage, []) AS usage, p.churn_probability, p.risk_band
FROM p LEFT JOIN inv USING (account_id) LEFT JOIN wo USING (account_id) LEFT JOIN u USING (account_id)
"""

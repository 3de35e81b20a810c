"""Named jobs: each reads a landing folder and returns the DataFrame its name promises.

Every job takes ``(spark, root)`` where ``root`` is the folder holding one
Parquet file per landing table.  Jobs that publish or save write below the
session's shared folder (``custlake.session.work_dir``).  Parameters default
to the business date 2026-06-30 and the documented thresholds; the operator
functions they call take every parameter explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlake.functions.time import AS_OF
from custlake.operators import billing, churn, lookups, profile, service
from custlake.session import source_tag, work_dir
from custlake.sources.tables import Lake


# ------------------------------------------------------------------ building blocks

def _priced(lake: Lake) -> DataFrame:
    return profile.price_subscriptions(lake.fact_subscription, lake.product_catalog)


def _summary(lake: Lake) -> DataFrame:
    return profile.subscription_summary(_priced(lake))


def _features(lake: Lake) -> DataFrame:
    return churn.account_features(
        lake.dim_account, lake.dim_customer, _summary(lake), lake.fact_invoice, lake.fact_account_daily, lake.fact_contact
    )


def _rule_scores(lake: Lake) -> DataFrame:
    return churn.rule_churn_score(_features(lake), AS_OF)


def _crosssell(lake: Lake) -> DataFrame:
    return churn.cross_sell(lake.dim_account, lake.dim_customer, lake.fact_subscription, AS_OF)


def _profiles(lake: Lake) -> DataFrame:
    return profile.customer_360(
        lake.dim_customer,
        lake.dim_account,
        lake.dim_geography,
        _summary(lake),
        profile.latest_invoice(lake.fact_invoice),
        profile.open_balance(lake.fact_invoice),
        profile.open_work_orders(lake.fact_work_order),
        profile.last_contact(lake.fact_contact),
        profile.recent_outage_geos(lake.fact_outage, AS_OF, 14),
        _rule_scores(lake),
        _crosssell(lake),
        AS_OF,
    )


def publish(df: DataFrame, spark: SparkSession, root: str, name: str) -> DataFrame:
    """Write ``df`` as the next version of a published table and return that version.

    The version counts once Spark has marked it as complete, so a crash leaves the
    one before it in force, and tables read earlier can still be evaluated.  Old
    versions stay until the shared folder is cleared.
    """
    path = _version_path(spark, root, name, 1 + max([0, *_versions(spark, root, name)]))
    df.write.parquet(path)
    return spark.read.parquet(path)


def _version_path(spark: SparkSession, root: str, name: str, version: int) -> str:
    return f"{work_dir(spark, 'gold', source_tag(root), name)}/version={version:08d}"


def _versions(spark: SparkSession, root: str, name: str) -> list[int]:
    """All versions begun of a published table."""
    from custlake.sources.files import list_names

    names = list_names(spark, work_dir(spark, "gold", source_tag(root), name))
    return [int(n.removeprefix("version=")) for n in names if n.startswith("version=")]


def published(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The latest complete version of a published table, if there is any."""
    from custlake.sources.files import exists

    for version in sorted(_versions(spark, root, name), reverse=True):
        if exists(spark, f"{_version_path(spark, root, name, version)}/_SUCCESS"):
            return spark.read.parquet(_version_path(spark, root, name, version))
    return None


# Landing tables the profile is built from.
PROFILE_INPUTS = [
    "dim_customer", "dim_account", "dim_geography", "product_catalog", "fact_subscription", "fact_invoice",
    "fact_work_order", "fact_contact", "fact_outage", "fact_account_daily",
]


def _profile_fingerprint(spark: SparkSession, root: str) -> str:
    """Digest of the profile's input files and of the code that builds it."""
    import hashlib
    import inspect

    from custlake.functions import money, ranking, time
    from custlake.operators import facts

    from custlake.sources.files import fingerprint

    code = hashlib.sha256()
    for module in (profile, churn, facts, money, ranking, time):
        code.update(inspect.getsource(module).encode())
    code.update(inspect.getsource(_profiles).encode())
    data = fingerprint(spark, [f"{root.rstrip('/')}/{t}.parquet" for t in PROFILE_INPUTS])
    return f"{code.hexdigest()}:{data}"


def _publish_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the profile, recording what it was built from."""
    stamp = _profile_fingerprint(spark, root)
    table = publish(_profiles(Lake(spark, root)), spark, root, "customer_360")
    made = spark.createDataFrame([(stamp, table.inputFiles()[0].rpartition("/")[0])], "stamp string, path string")
    publish(made.coalesce(1), spark, root, "customer_360_stamp")
    return table


def current_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The published profile when it was built from the same input files by the same code, else a fresh build.

    Queries that read the profile share one build per data version instead
    of rebuilding it each time.
    """
    made = published(spark, root, "customer_360_stamp")
    saved = made.first() if made is not None else None
    if saved is not None and saved["stamp"] == _profile_fingerprint(spark, root):
        return spark.read.parquet(saved["path"])
    return _publish_profiles(spark, root)


# ------------------------------------------------------------------ profile

def subscription_pricing(spark: SparkSession, root: str) -> DataFrame:
    """Monthly charge and live flag per subscription."""
    return _priced(Lake(spark, root)).select("subscription_id", "account_id", "product_id", "plan_id", "mrc", "active")


def subscription_summary(spark: SparkSession, root: str) -> DataFrame:
    """Live subscription count, MRC total and product list per account."""
    return _summary(Lake(spark, root))


def latest_invoice(spark: SparkSession, root: str) -> DataFrame:
    """Each account's latest invoice."""
    return profile.latest_invoice(Lake(spark, root).fact_invoice)


def open_balance(spark: SparkSession, root: str) -> DataFrame:
    """Unpaid total per account."""
    return profile.open_balance(Lake(spark, root).fact_invoice)


def open_work_orders(spark: SparkSession, root: str) -> DataFrame:
    """Open work orders per account."""
    return profile.open_work_orders(Lake(spark, root).fact_work_order)


def last_contact(spark: SparkSession, root: str) -> DataFrame:
    """Latest contact time per customer."""
    return profile.last_contact(Lake(spark, root).fact_contact)


def recent_outage_geos(spark: SparkSession, root: str) -> DataFrame:
    """Areas with an outage in the last 14 days."""
    return profile.recent_outage_geos(Lake(spark, root).fact_outage, AS_OF, 14)


def customer_360_build(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the one-row-per-account profile."""
    return _publish_profiles(spark, root)


def profile_product_names(spark: SparkSession, root: str) -> DataFrame:
    """Profile product codes replaced by catalog names."""
    lake = Lake(spark, root)
    return profile.with_product_names(current_profiles(spark, root), lake.product_catalog)


def account_signals(spark: SparkSession, root: str) -> DataFrame:
    """Console alerts and labels per profile."""
    return profile.account_signals(current_profiles(spark, root))


# ------------------------------------------------------------------ churn and cross-sell

def churn_features(spark: SparkSession, root: str) -> DataFrame:
    """The ten churn features and label per account."""
    return _features(Lake(spark, root)).select(*churn.FEATURE_COLUMNS)


def rule_churn_score(spark: SparkSession, root: str) -> DataFrame:
    """Additive rule-based churn score per account."""
    return _rule_scores(Lake(spark, root))


def churn_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Fixed-coefficient logistic churn probability per account."""
    return churn.churn_propensity(_features(Lake(spark, root)))


def churn_auc(spark: SparkSession, root: str) -> DataFrame:
    """AUC and base rate of the logistic propensity against the churn label."""
    feats = _features(Lake(spark, root))
    scored = churn.churn_propensity(feats).join(feats.select("account_id", "churn_label"), "account_id")
    return churn.auc_summary(spark, scored, "churn_label", "propensity")


def churn_top_reason(spark: SparkSession, root: str) -> DataFrame:
    """Top explanation per account with unit importances and rule-score bands."""
    feats = _features(Lake(spark, root))
    return churn.top_reason(feats, churn.rule_churn_score(feats, AS_OF))


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """75/25 stratified train/test split of all accounts, seed 42."""
    return churn.stratified_split(_features(Lake(spark, root)), "churn_label", 0.25, 42)


def _model_root(spark: SparkSession, root: str) -> str:
    return work_dir(spark, "models", source_tag(root), "churn")


def churn_model_training(spark: SparkSession, root: str) -> DataFrame:
    """Train the gradient-boosted churn model, measure holdout AUC, save a new version."""
    feats = _features(Lake(spark, root)).select(*churn.FEATURE_COLUMNS)
    split = churn.stratified_split(feats, "churn_label", 0.25, 42)
    return churn.train_churn(spark, feats, split, _model_root(spark, root), seed=42)


def churn_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Score all accounts with the latest saved model (training one if none) and publish the scores."""
    lake = Lake(spark, root)
    feats = _features(lake).select(*churn.FEATURE_COLUMNS)
    model_root = _model_root(spark, root)
    version = churn.latest_version(spark, model_root)
    if version is None:
        churn_model_training(spark, root)
        version = churn.latest_version(spark, model_root)
    model, importances = churn.load_model(spark, model_root, version)
    # Scoring reads the features three times; they are built once.
    return publish(churn.score_churn(feats.checkpoint(), model, importances, AS_OF), spark, root, "ml_churn_score")


def crosssell_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Recommend each eligible account's first missing add-on and publish the recommendations."""
    return publish(_crosssell(Lake(spark, root)), spark, root, "ml_crosssell_reco")


def offer_eligibility(spark: SparkSession, root: str) -> DataFrame:
    """Every missing add-on per eligible account in priority order."""
    lake = Lake(spark, root)
    return churn.offer_eligibility(lake.dim_account, None, lake.fact_subscription)


def score_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Row counts per risk band and per recommended product."""
    lake = Lake(spark, root)
    return churn.score_distribution(_rule_scores(lake), _crosssell(lake))


# ------------------------------------------------------------------ billing

def billing_periods(spark: SparkSession, root: str) -> DataFrame:
    """Monthly billing periods per account holding a subscription."""
    lake = Lake(spark, root)
    return billing.billing_periods(lake.dim_account, lake.fact_subscription, AS_OF, 12)


def bill_run(spark: SparkSession, root: str) -> DataFrame:
    """Compute and write invoice lines for every period; return invoice totals from the written lines."""
    lake = Lake(spark, root)
    periods = billing.billing_periods(lake.dim_account, lake.fact_subscription, AS_OF, 12)
    lines = billing.bill_lines(periods, _priced(lake), 0.2)
    return billing.invoice_totals(periods, publish(lines, spark, root, "bill_run_lines"))


def past_due_balances(spark: SparkSession, root: str) -> DataFrame:
    """Past-due unpaid invoices per account."""
    lake = Lake(spark, root)
    return billing.past_due(lake.fact_invoice, lake.dim_account, AS_OF)


def new_customer_flags(spark: SparkSession, root: str) -> DataFrame:
    """Accounts opened within 45 days of the business date."""
    return billing.new_customer_flags(Lake(spark, root).dim_account, AS_OF, 45)


def contact_handling(spark: SparkSession, root: str) -> DataFrame:
    """Agent or self-service handling per contact."""
    return billing.classify_contacts(Lake(spark, root).fact_contact)


def feedback_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Survey sentiment per contact."""
    return billing.classify_feedback(Lake(spark, root).fact_contact)


def first_bill_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every first bill, largest first."""
    return billing.first_bill_breakdown(Lake(spark, root).fact_invoice)


def invoice_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Invoices whose lines are missing or do not add up."""
    return billing.reconcile_invoices(Lake(spark, root).fact_invoice)


# ------------------------------------------------------------------ service and offers

def degraded_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Active or suspended accounts in an area with a recent outage."""
    lake = Lake(spark, root)
    return service.degraded_accounts(lake.dim_account, lake.dim_customer, lake.fact_outage, AS_OF, 14)


def service_health(spark: SparkSession, root: str) -> DataFrame:
    """Mean line quality and health flag per account."""
    return service.service_health(Lake(spark, root).fact_account_daily)


def outage_status(spark: SparkSession, root: str) -> DataFrame:
    """End time and resolution of every area outage at the end of the business day."""
    return service.outage_status(Lake(spark, root).fact_outage, "2026-07-01T00:00:00")


def customer_services(spark: SparkSession, root: str) -> DataFrame:
    """Service labels of each customer's live products."""
    lake = Lake(spark, root)
    return service.customer_services(lake.dim_account, lake.fact_subscription, lake.product_catalog)


def offer_pool(spark: SparkSession, root: str) -> DataFrame:
    """Promotions each account may be offered."""
    lake = Lake(spark, root)
    return service.offer_pool(lake.dim_account, lake.fact_subscription, lake.product_catalog, AS_OF, 45)


def retention_offers(spark: SparkSession, root: str) -> DataFrame:
    """Retention and service offers triggered per profile."""
    lake = Lake(spark, root)
    return service.retention_offers(current_profiles(spark, root), lake.fact_contact, lake.product_catalog)


def promotion_value(spark: SparkSession, root: str) -> DataFrame:
    """Monthly value and eligibility of every recommended or triggered promotion."""
    lake = Lake(spark, root)
    retention = service.retention_offers(current_profiles(spark, root), lake.fact_contact, lake.product_catalog)
    return service.promotion_value(_crosssell(lake), retention, _summary(lake), lake.fact_subscription, lake.product_catalog)


def serviceable_plans(spark: SparkSession, root: str) -> DataFrame:
    """Internet plans each area can deliver."""
    lake = Lake(spark, root)
    return service.serviceable_plans(lake.dim_geography, lake.product_catalog)


# ------------------------------------------------------------------ lookups

def customer_search(spark: SparkSession, root: str, query: str = "", limit: int = 10) -> DataFrame:
    """First profiles matching a search text (the empty text matches all)."""
    return lookups.search_customers(current_profiles(spark, root), query, limit)


def profile_lookup(spark: SparkSession, root: str) -> DataFrame:
    """First account and churn record of every customer in the customer table."""
    lake = Lake(spark, root)
    return lookups.profile_lookup(current_profiles(spark, root), lake.dim_customer.select("customer_id"))


def invoice_history(spark: SparkSession, root: str) -> DataFrame:
    """Each account's 12 newest invoices."""
    return lookups.invoice_history(Lake(spark, root).fact_invoice, 12)


def work_order_history(spark: SparkSession, root: str) -> DataFrame:
    """Each account's 20 newest work orders."""
    return lookups.work_order_history(Lake(spark, root).fact_work_order, 20)


def usage_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily data and voice series per account."""
    return lookups.usage_series(Lake(spark, root).fact_account_daily)


def usage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Usage totals, means and peaks per account."""
    lake = Lake(spark, root)
    return lookups.usage_summary(lake.fact_account_daily, lake.dim_account)


def unpaid_first_bills(spark: SparkSession, root: str) -> DataFrame:
    """Profiles whose latest invoice is an unpaid first bill."""
    return lookups.unpaid_first_bills(current_profiles(spark, root))


def cross_sell_targets(spark: SparkSession, root: str, product: str = "PROD_MOB") -> DataFrame:
    """Accounts recommended a product, best first."""
    return lookups.cross_sell_targets(_crosssell(Lake(spark, root)), product)


def owned_products(spark: SparkSession, root: str) -> DataFrame:
    """Every product a customer holds or held."""
    lake = Lake(spark, root)
    return lookups.owned_products(_priced(lake), lake.dim_account, lake.product_catalog)


def at_risk_with_outage(spark: SparkSession, root: str) -> DataFrame:
    """Active high-risk customers exposed to a recent outage."""
    return lookups.at_risk_with_outage(current_profiles(spark, root))


def top_at_risk(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k active high-risk customers most likely to churn."""
    return lookups.top_at_risk(current_profiles(spark, root), k)


def service_averages(spark: SparkSession, root: str) -> DataFrame:
    """Mean uptime and latency per account, rounded for display."""
    return lookups.service_averages(Lake(spark, root).fact_account_daily)


def handoff_cross_sell(spark: SparkSession, root: str) -> DataFrame:
    """Handed-off customers with their cross-sell recommendation."""
    lake = Lake(spark, root)
    return lookups.handoff_cross_sell(lake.fact_contact, lake.dim_account, _crosssell(lake), lake.product_catalog)


def area_outages(spark: SparkSession, root: str) -> DataFrame:
    """Recent outages in each customer's area."""
    lake = Lake(spark, root)
    return lookups.area_outages(lake.dim_customer, lake.fact_outage, AS_OF, 14)


def account_detail(spark: SparkSession, root: str) -> DataFrame:
    """One nested account record per profile."""
    lake = Lake(spark, root)
    return lookups.account_detail(current_profiles(spark, root), lake.fact_invoice, lake.fact_work_order, lake.fact_account_daily)



# ------------------------------------------------------------------ entity graph

def _tables(lake: Lake) -> dict[str, DataFrame]:
    from custlake.sources.schemas import TABLES

    return {name: lake.table(name) for name in TABLES}


def entity_graph(spark: SparkSession, root: str) -> DataFrame:
    """Typed edges of the customer entity graph; the vertex table is written alongside."""
    from custlake.operators import graph

    t = _tables(Lake(spark, root))
    out = work_dir(spark, "graph", source_tag(root))
    edge_rows = graph.edges(t)
    edge_rows.write.mode("overwrite").parquet(f"{out}/edges")
    written = spark.read.parquet(f"{out}/edges")
    graph.vertices(t, written).write.mode("overwrite").parquet(f"{out}/vertices")
    return written


def work_order_appointments(spark: SparkSession, root: str) -> DataFrame:
    """Every appointment with its work order and account."""
    from custlake.operators import graph

    return graph.work_order_appointments(Lake(spark, root).fact_work_order)


def customer_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Technologies and speeds available to each customer."""
    from custlake.operators import graph

    lake = Lake(spark, root)
    return graph.customer_coverage(lake.dim_customer, lake.dim_geography)


def related_counts(spark: SparkSession, root: str) -> DataFrame:
    """Related tickets, area outages, contacts and accounts per customer."""
    from custlake.operators import graph

    lake = Lake(spark, root)
    return graph.count_related(lake.dim_customer, lake.dim_account, lake.fact_contact, lake.fact_outage, lake.customer_events)


def named_segments(spark: SparkSession, root: str) -> DataFrame:
    """Account membership in the named segments."""
    from custlake.operators import graph

    lake = Lake(spark, root)
    return graph.named_segments(lake.dim_account, lake.dim_customer, lake.dim_geography, lake.fact_invoice, lake.fact_contact, AS_OF)


# ------------------------------------------------------------------ event feed

def customer_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Each known customer's events in time order."""
    from custlake.operators import events

    lake = Lake(spark, root)
    return events.customer_timeline(lake.customer_events, lake.dim_customer)


def signal_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily page views, purchases, outage updates and open tickets per customer."""
    from custlake.operators import events

    return events.signal_trend(Lake(spark, root).customer_events, "1 day")


def customer_state_at(spark: SparkSession, root: str) -> DataFrame:
    """Outage ticket states as of 2026-06-15 12:00 UTC."""
    from custlake.operators import events

    return events.customer_state_at(Lake(spark, root).customer_events, "2026-06-15T12:00:00")


def customer_state_history(spark: SparkSession, root: str) -> DataFrame:
    """Each contact's customer state, outages and web views, as it stood at the contact's own time."""
    from custlake.operators import facts, history

    lake = Lake(spark, root)
    contacts = facts.distinct_contacts(lake.fact_contact.filter(F.col("customer_id").isNotNull()))
    return history.customer_state_history(contacts, lake.customer_events)


def outage_impacts(spark: SparkSession, root: str) -> DataFrame:
    """Customer impact rows of area outages in the last 30 days."""
    from custlake.operators import events

    lake = Lake(spark, root)
    services = service.customer_services(lake.dim_account, lake.fact_subscription, lake.product_catalog)
    return events.outage_impacts(lake.fact_outage, lake.dim_customer, services, AS_OF, 30)


def web_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Web sessions split by 30-minute inactivity."""
    from custlake.operators import events

    return events.web_sessions(Lake(spark, root).customer_events, 1800)


def event_table_load(spark: SparkSession, root: str) -> DataFrame:
    """Replace the typed outage event and page view tables; return the outage event table."""
    from custlake.sources.event_tables import load_event_tables

    out = work_dir(spark, "events", source_tag(root))
    return load_event_tables(spark, Lake(spark, root).customer_events, f"{out}/outage_events", f"{out}/page_views")


# ------------------------------------------------------------------ routing and knowledge

def _messages(lake: Lake) -> DataFrame:
    from custlake.operators.facts import distinct_contacts

    return distinct_contacts(lake.fact_contact).select("contact_id", "customer_id", "message")


def message_routing(spark: SparkSession, root: str) -> DataFrame:
    """Journey and keyword scores per contact message."""
    from custlake.operators import routing

    lake = Lake(spark, root)
    return routing.route(_messages(lake), routing.routing_profiles(current_profiles(spark, root)))


def routing_explanation(spark: SparkSession, root: str) -> DataFrame:
    """Matched keywords, profile signals and a readable reason for each message's journey."""
    from custlake.operators import routing

    return routing.explain_route(_messages(Lake(spark, root)), routing.routing_profiles(current_profiles(spark, root)))


def routing_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How often message routing picks the journey that a human agent chose."""
    from custlake.operators import routing

    return routing.routing_accuracy(message_routing(spark, root), spark.read.parquet(f"{root}/fact_agent_choice.parquet"))


def churn_model_drift(spark: SparkSession, root: str) -> DataFrame:
    """Drift of features and scores between the latest scoring run and its training run."""
    return churn.model_drift(spark.read.parquet(f"{root}/fact_churn_run.parquet"))


def account_brief(spark: SparkSession, root: str) -> DataFrame:
    """Templated agent brief per profile."""
    from custlake.operators import routing

    return routing.account_brief(current_profiles(spark, root))


def _knowledge_table(spark: SparkSession, root: str) -> str:
    return work_dir(spark, "knowledge", source_tag(root), "documents")


def knowledge_load(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the documents into the knowledge table."""
    from custlake.sources.knowledge import load_knowledge

    return load_knowledge(spark, Lake(spark, root).documents, _knowledge_table(spark, root))


def knowledge_search(spark: SparkSession, root: str, k: int = 3, source: str | None = None) -> DataFrame:
    """Top documents per customer message by BM25."""
    from custlake.operators.search import knowledge_rows, search

    lake = Lake(spark, root)
    queries = _messages(lake).filter(F.trim(F.coalesce(F.col("message"), F.lit(""))) != "").select(
        F.col("contact_id").alias("query_id"), F.col("message").alias("text")
    )
    hits = search(knowledge_rows(lake.documents), queries, k, source)
    return hits.select(F.col("query_id").alias("contact_id"), "rank", "doc_id", "score")


# ------------------------------------------------------------------ landing, layers and exports

def landing_check(spark: SparkSession, root: str) -> DataFrame:
    """Presence of every declared landing table (warns on missing ones)."""
    from custlake.sources import landing

    return landing.landing_check(spark, root)


def _bronze(spark: SparkSession, root: str) -> str:
    return work_dir(spark, "bronze", source_tag(root))


def bronze_load(spark: SparkSession, root: str) -> DataFrame:
    """Replace the bronze copy of every landing table and report rows per table."""
    from custlake.sources import landing

    return landing.bronze_load(spark, root, _bronze(spark, root))


def gold_curation(spark: SparkSession, root: str) -> DataFrame:
    """Build the gold layer from bronze (loading bronze first when it is absent)."""
    from custlake.sources import landing
    from custlake.sources.files import list_names
    from custlake.sources.schemas import TABLES

    bronze = _bronze(spark, root)
    if not set(TABLES) <= set(list_names(spark, bronze)):
        landing.bronze_load(spark, root, bronze)
    return landing.gold_curation(spark, bronze, work_dir(spark, "gold", source_tag(root), "layer"))


def table_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the twelve tables and in total, written as a JSON manifest."""
    from custlake.sources import landing

    return landing.table_manifest(spark, _tables(Lake(spark, root)), work_dir(spark, "manifest", source_tag(root)))


def referential_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Orphan child rows per declared relationship."""
    from custlake.sources import landing

    return landing.referential_integrity(_tables(Lake(spark, root)))


def dataset_export(spark: SparkSession, root: str) -> DataFrame:
    """Export every table as CSV and Parquet and report rows written."""
    from custlake.sources import landing

    return landing.dataset_export(spark, _tables(Lake(spark, root)), work_dir(spark, "export", source_tag(root)))




# ------------------------------------------------------------------ business measures

def _semantic_model(lake: Lake):
    from custlake.operators.facts import distinct_contacts, distinct_days
    from custlake.operators.measures import SemanticModel

    facts = {
        "customer": lake.dim_customer,
        "account": lake.dim_account,
        "subscription": _priced(lake),
        "invoice": lake.fact_invoice,
        "daily": distinct_days(lake.fact_account_daily),
        "offer": lake.fact_offer,
        "contact": distinct_contacts(lake.fact_contact),
        "churn": _rule_scores(lake),
    }
    return SemanticModel(facts, lake.dim_geography, lake.dim_customer, lake.dim_account)


def measures_total(spark: SparkSession, root: str) -> DataFrame:
    """The twelve business measures over all data, as one row."""
    from custlake.operators.measures import MEASURE_NAMES, measure

    return measure(_semantic_model(Lake(spark, root)), MEASURE_NAMES[:12])


def measures_by_region(spark: SparkSession, root: str) -> DataFrame:
    """The twelve measures per region of the customer's area, with an ``(all)`` row."""
    from custlake.operators.measures import MEASURE_NAMES, measure

    return measure(_semantic_model(Lake(spark, root)), MEASURE_NAMES[:12], by=["region"], total=True)


def measures_by_segment_status(spark: SparkSession, root: str) -> DataFrame:
    """Account and revenue measures per customer segment and account status."""
    from custlake.operators.measures import measure

    lake = Lake(spark, root)
    slices = (
        lake.dim_account.join(lake.dim_customer.select("customer_id", "segment"), "customer_id")
        .select("segment", F.col("status").alias("account_status"))
        .distinct()
    )
    names = ["accounts", "active_accounts", "suspended_accounts", "monthly_recurring_revenue", "total_billed", "open_balance"]
    return measure(_semantic_model(lake), names, by=["segment", "account_status"], slices=slices)


def measure_slicing(spark: SparkSession, root: str) -> DataFrame:
    """Every measure by region and segment for consumer and premium customers, with a total row."""
    from custlake.operators.measures import MEASURE_NAMES, measure

    return measure(
        _semantic_model(Lake(spark, root)), MEASURE_NAMES[:12], by=["region", "segment"],
        where={"segment": ["Consumer", "Premium"]}, total=True,
    )


def approx_measures_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customers, active accounts and high-risk customers per region."""
    from custlake.operators.measures import MEASURE_NAMES, measure, reached_slices

    model = _semantic_model(Lake(spark, root))
    names = ["est_customers", "est_active_accounts", "est_high_risk_customers"]
    return measure(model, names, by=["region"], total=True, slices=reached_slices(model, MEASURE_NAMES[:12], ["region"]))


# ------------------------------------------------------------------ receivables and web funnel

def invoice_aging(spark: SparkSession, root: str) -> DataFrame:
    """Unpaid amounts per account by days past due on the business date."""
    lake = Lake(spark, root)
    return billing.invoice_aging(lake.fact_invoice, lake.dim_account, AS_OF)


def session_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Daily web sessions, authenticated sessions and conversions."""
    from custlake.operators import events

    return events.session_funnel(events.web_sessions(Lake(spark, root).customer_events, 1800))


def message_context(spark: SparkSession, root: str) -> DataFrame:
    """Each contact message with its customer's profile as JSON text."""
    from custlake.operators import routing

    lake = Lake(spark, root)
    return routing.message_context(_messages(lake), current_profiles(spark, root))


def agent_assist(spark: SparkSession, root: str) -> DataFrame:
    """Each written message with the journey and the facts its agent needs."""
    from custlake.operators import routing
    from custlake.operators.search import knowledge_rows, search

    lake = Lake(spark, root)
    profiles = current_profiles(spark, root)
    messages = _messages(lake).where(F.trim(F.coalesce("message", F.lit(""))) != "")
    routed = routing.route(messages, routing.routing_profiles(profiles))
    asked = messages.join(routed.where("journey = 'crosssell'"), "contact_id", "left_semi")
    articles = knowledge_rows(spark.read.parquet(f"{root}/knowledge_article.parquet").withColumnRenamed("article_id", "doc_id"))
    return routing.agent_assist(
        messages, routed, lookups.profile_lookup(profiles, messages), billing.first_bill_breakdown(lake.fact_invoice),
        lookups.area_outages(lake.dim_customer, lake.fact_outage, AS_OF, 14),
        service.retention_offers(profiles, lake.fact_contact, lake.product_catalog), _crosssell(lake),
        search(articles, asked.select(F.col("contact_id").alias("query_id"), F.col("message").alias("text")), 3),
    )


def handoff_web_context(spark: SparkSession, root: str) -> DataFrame:
    """The pages each customer viewed last before being handed to an agent."""
    from custlake.operators import events

    lake = Lake(spark, root)
    return events.handoff_web_context(lake.fact_contact, lake.customer_events, 1800)


def revenue_movement(spark: SparkSession, root: str) -> DataFrame:
    """New, expanded, contracted and lost recurring revenue per month."""
    return billing.revenue_movement(_priced(Lake(spark, root)), AS_OF)


def outage_impact_report(spark: SparkSession, root: str) -> DataFrame:
    """Customers, accounts, contacts and line quality affected by each area outage."""
    lake = Lake(spark, root)
    return service.outage_impact_report(lake.fact_outage, lake.dim_customer, lake.dim_account, lake.fact_contact, lake.fact_account_daily)


def entity_paths(spark: SparkSession, root: str) -> DataFrame:
    """Which entities the graph's named paths connect, and by how many routes."""
    from custlake.operators import graph

    return graph.connect_by_paths(graph.edges(_tables(Lake(spark, root))))

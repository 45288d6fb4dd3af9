"""Read-only reports over landed pages and warehouse tables.

None of these change a table; they explain what a load would do or did:
which fetches are incomplete, which orders came late, which tax ids are
written several ways, which stored rows repeat or break the table rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import char_length, digits_only, wall_time_date
from vitrine.operators.constraints import customer_rules, line_rules, rule_list
from vitrine.operators.keys import max_value, number_rows
from vitrine.schemas import LINE_ARRIVAL, ORDER_ARRIVAL, ORDER_COLUMNS, PAGE_COLUMNS
from vitrine.sources.pages import page_keys, total_pages, with_envelope

WINDOW = ["batch_start", "batch_end"]


def page_status(pages: DataFrame) -> DataFrame:
    """Per distinct page: keys, window, receipt time, validity and the total it names.

    Copies are dropped after the parse, so no bodies are shuffled.
    """
    return with_envelope(pages.select(*PAGE_COLUMNS)).select(
        "fetch_id",
        "page_no",
        "batch_start",
        "batch_end",
        "fetched_at",
        "valid",
        F.when(F.col("valid"), total_pages(F.col("meta"))).alias("_total"),
    ).distinct()


def fetch_completeness(pages: DataFrame) -> DataFrame:
    """One row per fetch: window, total_pages, pages present and invalid, complete.

    ``complete`` needs pages 1..total_pages present and valid JSON;
    ``all_landed`` only needs them present, and takes their number from any
    page that can be read where the first one can't.

    Two aggregations and a join on the (small) per-fetch totals; no window
    over a fetch's pages, so a fetch holding a large share of the pages is
    still counted map-side.
    """
    return fetches_of(page_status(pages))


def fetches_of(status: DataFrame) -> DataFrame:
    """``fetch_completeness`` from the status of the pages, which is read twice."""
    totals = status.groupBy("fetch_id").agg(
        F.max(F.when(F.col("page_no") == 1, F.col("_total"))).alias("total_pages"),
        F.max("_total").alias("_any_total"),
        F.min("batch_start").alias("batch_start"),
        F.min("batch_end").alias("batch_end"),
    )
    counted = (
        status.select("fetch_id", "page_no", "valid")
        .join(totals.select("fetch_id", "total_pages", "_any_total"), "fetch_id")
        .groupBy("fetch_id")
        .agg(
            F.count(F.lit(1)).alias("pages_present"),
            F.count_if(~F.col("valid")).alias("pages_invalid"),
            F.count_if(
                F.col("valid") & F.col("page_no").between(F.lit(1), F.col("total_pages"))
            ).alias("_good"),
            F.count_if(F.col("page_no").between(F.lit(1), F.col("_any_total"))).alias("_landed"),
        )
    )
    return totals.join(counted, "fetch_id").select(
        "fetch_id",
        "batch_start",
        "batch_end",
        F.col("total_pages").cast("int").alias("total_pages"),
        F.col("pages_present").cast("int").alias("pages_present"),
        F.col("pages_invalid").cast("int").alias("pages_invalid"),
        (F.col("total_pages").isNotNull() & (F.col("_good") == F.col("total_pages"))).alias("complete"),
        F.coalesce(F.col("_landed") == F.col("_any_total"), F.lit(False)).alias("all_landed"),
    )


def incomplete_fetches(pages: DataFrame) -> DataFrame:
    """Each incomplete fetch with its missing and unreadable page numbers."""
    report = fetch_completeness(pages).filter(~F.col("complete"))
    status = page_status(pages)
    expected = report.select(
        "fetch_id",
        F.explode(
            F.sequence(F.lit(1), F.greatest(F.coalesce("total_pages", F.lit(1)), F.lit(1)))
        ).alias("page_no"),
    )
    missing = expected.join(status.select("fetch_id", "page_no"), ["fetch_id", "page_no"], "left_anti")
    missing = missing.groupBy("fetch_id").agg(F.array_sort(F.collect_list("page_no")).alias("missing_pages"))
    invalid = (
        status.filter(~F.col("valid"))
        .join(report.select("fetch_id"), "fetch_id", "left_semi")
        .groupBy("fetch_id")
        .agg(F.array_sort(F.collect_list("page_no")).alias("invalid_pages"))
    )
    return report.join(missing, "fetch_id", "left").join(invalid, "fetch_id", "left").select(
        "fetch_id",
        "batch_start",
        "batch_end",
        "total_pages",
        F.coalesce("missing_pages", F.array().cast("array<int>")).alias("missing_pages"),
        F.coalesce("invalid_pages", F.array().cast("array<int>")).alias("invalid_pages"),
    )


def union_batches(pages: DataFrame, summary: DataFrame) -> DataFrame:
    """Per batch: fetches, pages, distinct order numbers and their lines.

    ``summary`` is ``order_summary`` of the same pages.  An order number met in
    several fetches of a batch counts once, with the line count of its first
    occurrence.
    """
    page_counts = page_keys(pages).groupBy(*WINDOW).agg(
        F.count_distinct("fetch_id").alias("fetch_count"),
        F.count(F.lit(1)).alias("page_count"),
    )
    per_order = (
        summary.filter(F.col("number").isNotNull())
        .groupBy(*WINDOW, "number")
        .agg(F.min_by("line_count", F.struct(*ORDER_ARRIVAL)).alias("line_count"))
    )
    order_counts = per_order.groupBy(*WINDOW).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("line_count").alias("line_count")
    )
    return page_counts.join(order_counts, WINDOW, "left").select(
        *WINDOW,
        F.col("fetch_count").cast("long"),
        F.col("page_count").cast("long"),
        F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"),
        F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
    )


def late_paid_orders(pages: DataFrame, summary: DataFrame) -> DataFrame:
    """Paid orders of a window that its first fetch missed.

    A fetch's time is its earliest page receipt; a window's first fetch is its
    earliest (ties to the smaller fetch_id).
    """
    fetch_time = page_keys(pages).groupBy(*WINDOW, "fetch_id").agg(
        F.min("fetched_at").alias("fetch_at")
    )
    first = fetch_time.groupBy(*WINDOW).agg(
        F.min(F.struct("fetch_at", "fetch_id")).alias("_first")
    )
    paid = summary.filter((F.col("status") == "paid") & F.col("number").isNotNull())
    per_order = (
        paid.join(first, WINDOW)
        .groupBy(*WINDOW, "number")
        .agg(
            F.max(F.col("fetch_id") == F.col("_first.fetch_id")).alias("_in_first"),
            F.min("fetched_at").alias("first_seen_at"),
            F.first("_first.fetch_at").alias("window_first_fetch_at"),
        )
    )
    return per_order.filter(~F.col("_in_first")).select(
        F.col("number").alias("order_id"),
        *WINDOW,
        "first_seen_at",
        "window_first_fetch_at",
    )


def orders_outside_window(summary: DataFrame) -> DataFrame:
    """Orders created outside their page's window, or with an unreadable time."""
    d = wall_time_date(F.col("created_at"))
    outside = d.isNull() | (d < F.col("batch_start")) | (d > F.col("batch_end"))
    return summary.filter(outside).select(
        "fetch_id", "page_no", "order_pos", "number", "created_at", *WINDOW
    )


def tax_id_variants(feed_cpfs: DataFrame, stored: DataFrame) -> DataFrame:
    """Tax ids written in more than one form, grouped by their digits.

    ``feed_cpfs`` has one ``cpf`` per feed line; ``stored`` is the customers
    table.  The per-digits aggregation combines map-side, so a reseller with
    a large share of the lines adds no skew.
    """
    feed = feed_cpfs.filter(F.col("cpf").isNotNull()).select(
        "cpf", F.lit(1).alias("_line"), F.lit(None).cast("long").alias("_id")
    )
    kept = stored.filter(F.col("cpf").isNotNull()).select(
        "cpf", F.lit(0).alias("_line"), F.col("id").alias("_id")
    )
    values = feed.unionByName(kept).withColumn("digits", digits_only(F.col("cpf")))
    grouped = values.filter(F.col("digits") != "").groupBy("digits").agg(
        F.array_sort(F.collect_set("cpf")).alias("variants"),
        F.sum("_line").cast("long").alias("line_count"),
        F.array_sort(F.collect_set("_id")).alias("stored_ids"),
    )
    return grouped.filter(F.size("variants") >= 2)


def contact_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Stored customers whose name, e-mail or phone the upsert changed."""
    b = before.select("cpf", "id", *[F.col(c).alias("old_" + c) for c in ("name", "email", "phone")])
    a = after.select("cpf", *[F.col(c).alias("new_" + c) for c in ("name", "email", "phone")])
    joined = b.join(a, "cpf")
    changed = F.array_compact(
        F.array(
            *[
                F.when(~F.col("old_" + c).eqNullSafe(F.col("new_" + c)), F.lit(c))
                for c in ("email", "name", "phone")
            ]
        )
    )
    return joined.withColumn("changed", changed).filter(F.size("changed") > 0).select(
        "cpf", "id", "old_name", "new_name", "old_email", "new_email", "old_phone", "new_phone", "changed"
    )


def duplicate_loaded_orders(orders: DataFrame) -> DataFrame:
    """Stored lines equal to an earlier line in every column but ``id``.

    The groups are found with a hash aggregate (map-side combined), then the
    rows are matched to their group with a null-safe join, which AQE can split
    if one group is very large.  Nothing is deleted.
    """
    cols = [c for c in ORDER_COLUMNS if c != "id"]
    groups = (
        orders.groupBy(*cols)
        .agg(F.min("id").alias("duplicate_of_id"), F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
    )
    g = groups.select(*[F.col(c).alias("_g_" + c) for c in cols], "duplicate_of_id")
    cond = [F.col(c).eqNullSafe(F.col("_g_" + c)) for c in cols]
    return (
        orders.select("id", *cols)
        .join(g, cond)
        .filter(F.col("id") != F.col("duplicate_of_id"))
        .select("id", "order_id", "duplicate_of_id")
    )


def _unique_violations(df: DataFrame, column: str) -> DataFrame:
    """Rows sharing a non-null value of ``column`` with another row."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("violations"))
    )


def _rule_counts(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules])
    stack = ", ".join(f"'{name}', `{name}`" for name, _ in rules)
    return counts.selectExpr(f"stack({len(rules)}, {stack}) as (rule, violations)").select(
        F.lit(table).alias("table_name"), "rule", F.col("violations").cast("long")
    )


def warehouse_integrity(customers: DataFrame, lines: DataFrame, kits: DataFrame) -> DataFrame:
    """Count offending rows for every declared rule of the two fact tables."""
    cust_rules = [(f"{c}:null", F.col(c).isNull()) for c in ("name", "email", "cpf")]
    cust_rules += [
        (f"{c}:length", char_length(F.col(c)) > n)
        for c, n in (("name", 100), ("email", 50), ("cpf", 14), ("phone", 20))
    ]

    def unique(df: DataFrame, table: str, col: str) -> DataFrame:
        return _unique_violations(df, col).select(
            F.lit(table).alias("table_name"),
            F.lit(f"{col}:unique").alias("rule"),
            F.col("violations").cast("long"),
        )

    ids = customers.select(F.col("id").alias("customer_id")).filter(F.col("customer_id").isNotNull()).distinct()
    kit_keys = kits.select(F.col("sku").alias("kit_sku")).distinct()
    ref_customer = lines.filter(F.col("customer_id").isNotNull()).join(ids, "customer_id", "left_anti")
    ref_kit = lines.filter(F.col("kit_sku").isNotNull()).join(kit_keys, "kit_sku", "left_anti")
    refs = [
        ("customer_id:reference", ref_customer),
        ("kit_sku:reference", ref_kit),
    ]
    out = (
        unique(customers, "warehouse_customers", "id")
        .unionByName(unique(customers, "warehouse_customers", "cpf"))
        .unionByName(_rule_counts(customers, "warehouse_customers", cust_rules))
        .unionByName(unique(lines, "warehouse_lines", "id"))
        .unionByName(_rule_counts(lines, "warehouse_lines", line_rules()))
    )
    for rule, df in refs:
        out = out.unionByName(
            df.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
                F.lit("warehouse_lines").alias("table_name"), F.lit(rule).alias("rule"), "violations"
            )
        )
    return out


def window_fetches(pages: DataFrame, windows: DataFrame) -> DataFrame:
    """Whether each window (batch_start, batch_end) was fetched, and its days without data.

    ``status`` is complete, failed or missing.  A day lacks data if no complete
    fetch of any window covers it, so a week that was fetched day by day lacks
    none.  Both sides are spread into days and matched by equality.
    """
    windows = windows.distinct()
    fetches = fetch_completeness(pages)
    own = fetches.groupBy(*WINDOW).agg(
        F.count(F.lit(1)).alias("fetches"), F.count_if("complete").alias("complete_fetches")
    )
    day = F.explode(F.sequence("batch_start", "batch_end")).alias("day")
    covered = fetches.where("complete").select(*WINDOW).distinct().select(day).distinct()
    lacking = windows.select(*WINDOW, day).join(covered, "day", "left_anti").groupBy(*WINDOW).agg(F.count(F.lit(1)).alias("lacking"))
    found = windows.join(own, WINDOW, "left").join(lacking, WINDOW, "left")
    status = F.when(F.col("complete_fetches") > 0, "complete").when(F.col("fetches") > 0, "failed").otherwise("missing")
    return found.select(
        F.col("batch_start").alias("window_start"),
        F.col("batch_end").alias("window_end"),
        F.coalesce("fetches", F.lit(0)).alias("fetches"),
        F.coalesce("complete_fetches", F.lit(0)).alias("complete_fetches"),
        status.alias("status"),
        F.coalesce("lacking", F.lit(0)).cast("int").alias("days_uncovered"),
    )


def utc_month(time: Column) -> Column:
    """First day of a timestamp's month in UTC, whatever the session's time zone."""
    return F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(time) / 86_400).cast("int")), "month")


def whole_orders(orders: DataFrame) -> DataFrame:
    """One row per order, with the order-level values of its line with the smallest id.

    A line without an order number is an order of its own.  The roll-up
    combines lines before the shuffle, so values that lines repeat count once.
    """
    own = F.when(F.col("order_id").isNull(), F.col("id"))
    values = F.struct("order_date", "utm_source", "customer_id", "total_value")
    return orders.groupBy("order_id", own.alias("own")).agg(F.min_by(values, "id").alias("o")).select("order_id", "o.*")


def monthly_sales(orders: DataFrame) -> DataFrame:
    """Orders, buyers and revenue per month and traffic source."""
    source = F.when(F.col("utm_source") != "NaN", F.col("utm_source"))
    return whole_orders(orders).groupBy(utc_month(F.col("order_date")).alias("month"), source.alias("utm_source")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("total_value").cast("decimal(20,2)").alias("revenue"),
    )


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Orders and revenue per month of first purchase and month since then.

    Orders are summed per customer and month first, so a customer with very
    many orders is a few rows by the time their first month is looked up.
    """
    monthly = whole_orders(orders).groupBy("customer_id", utc_month(F.col("order_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_value").alias("revenue")
    )
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort_month").cast("int")
    cells = monthly.withColumn("cohort_month", cohort).groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("orders").alias("orders"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "customers", "orders", "revenue",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
    )


def first_seen_customers(contacts: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers that the contacts add, numbered as the upsert numbers them.

    ``contacts`` has the first row per batch and tax id.  An invalid row gives
    a customer no place in the order; ``invalid_first`` shows who began with one.
    """
    fresh = contacts.where("cpf is not null").join(customers.select("cpf"), "cpf", "left_anti")
    fresh = fresh.withColumn("valid", F.size(rule_list(customer_rules())) == 0)
    arrival = F.struct(*LINE_ARRIVAL)
    firsts = fresh.groupBy("cpf").agg(
        F.min(F.struct(*LINE_ARRIVAL, "valid")).alias("first"), F.min(F.when(F.col("valid"), arrival)).alias("first_valid")
    )
    numbered = number_rows(firsts.where("first_valid is not null"), ["first_valid", "cpf"], max_value(customers, "id"))
    return numbered.select(
        "id", "cpf", F.col("first.batch_start").alias("first_batch_start"),
        F.col("first_valid.batch_start").alias("valid_batch_start"), (~F.col("first.valid")).alias("invalid_first"),
    )

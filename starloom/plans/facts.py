"""Fact loads: order lines over daily extracts and daily web visits.

Order lines.  Each run reads one extract of headers and lines and does, in
order: insert unseen lines as Active, mark lines of orders without a header
Inactive for good, then refresh the values of edited lines.  Order and edit
dates move ``year_shift`` years forward and are stored as yyyyMMdd keys.

Web visits.  Hits are counted per customer, host, agent and UTC day.  Hits
are pre-aggregated per username before the customer join, so repeated hits
of a heavy integration account are counted before any shuffle on the
customer key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import date_key, latest_edit, parse_day_first, shift_years
from starloom.functions.text import text_key
from starloom.functions.weblog import device_of
from starloom.operators.keys import absent_rows, assign_surrogate_keys, materialize, max_key
from starloom.operators.maintenance import pick_one_per_key, soft_delete, update_matched
from starloom.schemas import FACT_ORDERS, FACT_WEBVISITS

ACTIVE, INACTIVE = "Active", "Inactive"
# Order in which new visit rows receive their keys.
VISIT_ORDER = ["visit_date", "sk_customer", "remote_host", "user_agent"]
FACT_ORDER_VALUE_COLUMNS = [
    "sk_product", "sk_customer", "order_line_id", "order_id", "product_id", "quantity",
    "unit_price", "order_date", "customer_id", "last_edited_when", "order_status", "supplier_cuit",
]


def customer_lookup(dim_customer: DataFrame, pick: str = "all") -> DataFrame:
    """Customer rows used to resolve a customer id to surrogate keys.

    ``pick='all'`` uses every dimension row, so a renamed customer (two rows)
    doubles new facts, as an id lookup on the dimension does.
    ``pick='latest'`` keeps only the highest key per customer id.
    """
    keys = dim_customer.select("sk_customer", "customer_id")
    if pick == "all":
        return keys
    if pick == "latest":
        return keys.groupBy("customer_id").agg(F.max("sk_customer").alias("sk_customer"))
    raise ValueError(f"pick must be 'all' or 'latest', not {pick!r}")


def order_line_candidates(
    headers: DataFrame,
    lines: DataFrame,
    dim_products: DataFrame,
    customers: DataFrame,
    year_shift: int = 5,
) -> DataFrame:
    """Lines of one extract joined to their header and both dimensions.

    Inner joins drop lines without a header, a known product-supplier pair
    (a NULL supplier never matches) or a known customer; they load on a
    later run once the parent exists.  Repeated input rows multiply.  Adds
    ``header_edit_key``, the shifted header edit date key used to detect
    edits.
    """
    h = headers.select(
        "order_id",
        "customer_id",
        parse_day_first("order_date").alias("_order_day"),
        parse_day_first("last_edited_when").alias("_header_edit"),
    )
    ln = lines.select(
        "order_line_id",
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        parse_day_first("last_edited_when").alias("_line_edit"),
        "supplier_cuit",
    )
    joined = (
        ln.join(h, "order_id")
        .join(dim_products.select("sk_product", "product_id", "supplier_cuit"), ["product_id", "supplier_cuit"])
        .join(customers, "customer_id")
    )
    return joined.select(
        "sk_product",
        "sk_customer",
        "order_line_id",
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        date_key(shift_years("_order_day", year_shift)).alias("order_date"),
        "customer_id",
        date_key(shift_years(latest_edit("_line_edit", "_header_edit"), year_shift)).alias("last_edited_when"),
        F.lit(ACTIVE).alias("order_status"),
        "supplier_cuit",
        date_key(shift_years("_header_edit", year_shift)).alias("header_edit_key"),
    )


def insert_order_lines(fact: DataFrame | None, candidates: DataFrame) -> DataFrame:
    """Add candidate lines whose (order_id, order_line_id) is not stored."""
    new_lines = unseen_order_lines(fact, candidates)
    return new_lines if fact is None else fact.unionByName(new_lines)


def unseen_order_lines(fact: DataFrame | None, candidates: DataFrame) -> DataFrame:
    """Candidate lines whose (order_id, order_line_id) is not stored, with new keys."""
    key = {"order_id": F.col("order_id"), "order_line_id": F.col("order_line_id")}
    # Candidates have joined their header, so their order id holds a value.
    return absent_rows(
        fact, candidates.select(FACT_ORDER_VALUE_COLUMNS), key, "sk_order_line", FACT_ORDERS.fieldNames(), ["order_id"]
    )


def _line_changes(candidates: DataFrame) -> DataFrame:
    """One change per line: the greatest (edit date, quantity, price)."""
    return pick_one_per_key(
        candidates.select("order_id", "order_line_id", "last_edited_when", "quantity", "unit_price"),
        ["order_id", "order_line_id"],
        ["last_edited_when", "quantity", "unit_price"],
    )


def update_order_lines(fact: DataFrame, candidates: DataFrame, detect: str = "header") -> DataFrame:
    """Refresh quantity, price and edit date of stored lines that changed.

    ``detect='header'``: a line is refreshed when the shifted header edit
    date differs from its stored edit date (a NULL on either side means no
    change); line-only edits under an unchanged header date are missed.
    ``detect='values'``: refreshed when any of the three values differs,
    NULL equal to NULL.
    """
    updated = ["quantity", "unit_price", "last_edited_when"]
    # The order id comes along so that a fact bucketed by it stays where it is.
    row_key = ["order_id", "sk_order_line"]
    if detect == "header":
        # Decided per stored row: the row's own stored edit date is compared.
        stored = fact.select(
            "sk_order_line", "order_id", "order_line_id", F.col("last_edited_when").alias("_stored_edit")
        )
        edited = candidates.join(stored, ["order_id", "order_line_id"]).where(
            F.col("header_edit_key") != F.col("_stored_edit")
        )
        changes = pick_one_per_key(
            edited.select(*row_key, "last_edited_when", "quantity", "unit_price"),
            row_key,
            ["last_edited_when", "quantity", "unit_price"],
        )
        return update_matched(fact, changes, row_key, updated, check_size=True)
    if detect == "values":
        # Compared on a narrow projection of the fact; only rows whose values
        # really differ reach the (size-checked) update join.
        stored = fact.select(
            "sk_order_line", "order_id", "order_line_id",
            F.col("quantity").alias("_q"), F.col("unit_price").alias("_p"), F.col("last_edited_when").alias("_e"),
        )
        differs: Column = ~(
            F.col("quantity").eqNullSafe(F.col("_q"))
            & F.col("unit_price").eqNullSafe(F.col("_p"))
            & F.col("last_edited_when").eqNullSafe(F.col("_e"))
        )
        changes = (
            _line_changes(candidates)
            .join(stored, ["order_id", "order_line_id"])
            .where(differs)
            .select(*row_key, "last_edited_when", "quantity", "unit_price")
        )
        return update_matched(fact, changes, row_key, updated, check_size=True)
    raise ValueError(f"detect must be 'header' or 'values', not {detect!r}")


def load_fact_orders(
    fact: DataFrame | None,
    headers: DataFrame,
    lines: DataFrame,
    dim_products: DataFrame,
    dim_customer: DataFrame,
    detect: str = "header",
    pick: str = "all",
    year_shift: int = 5,
) -> DataFrame:
    """One incremental run over one extract: insert, soft delete, update.

    ``fact=None`` is an empty fact (the first run).  The extract joined to
    its headers and both dimensions feeds both the insert and the update,
    so it is written once and read twice.  Stored and new lines are treated
    apart: joins on the order id then need no shuffle of a fact stored in
    buckets by it.  New lines have a header, so none of them is deleted.
    """
    candidates = materialize(
        order_line_candidates(headers, lines, dim_products, customer_lookup(dim_customer, pick), year_shift),
        "order_line_candidates",
    )
    new_lines = update_order_lines(unseen_order_lines(fact, candidates), candidates, detect)
    if fact is None:
        return new_lines
    deactivated = soft_delete(fact, headers, "order_id", "order_status", INACTIVE)
    return update_order_lines(deactivated, candidates, detect).unionByName(new_lines)


# ---------------------------------------------------------------- web visits


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def attributable_hits(staged_hits: DataFrame) -> DataFrame:
    """Staged hits of named users with their username key and UTC day key."""
    return staged_hits.where(F.col("remote_user") != "-").select(
        "file_name",
        text_key("remote_user").alias("user_key"),
        "remote_host",
        "user_agent",
        date_key(utc_day("received_at")).alias("visit_date"),
    )


def daily_visit_counts(staged_hits: DataFrame, late: str = "drop") -> DataFrame:
    """Hit counts per (user key, host, agent, UTC day key).

    ``late='drop'`` reproduces loads run once per log file in file-name
    order: a user-day counts only the hits of the first file that holds it,
    and later hits of that day are dropped.  ``late='recount'`` counts every
    hit.  To find first files, all hits of a user-day are moved together once
    and counted by file there; the counts of later files are then dropped.
    """
    group = ["user_key", "remote_host", "user_agent", "visit_date"]
    hits = attributable_hits(staged_hits)
    if late == "recount":
        return hits.groupBy(*group).agg(F.count(F.lit(1)).alias("no_visits"))
    if late != "drop":
        raise ValueError(f"late must be 'drop' or 'recount', not {late!r}")
    user_day = ["user_key", "visit_date"]
    by_file = hits.repartition(*user_day).groupBy(*group, "file_name").agg(F.count(F.lit(1)).alias("no_visits"))
    first_file = F.min("file_name").over(Window.partitionBy(*user_day))
    return by_file.withColumn("first_file", first_file).where("file_name = first_file").select(*group, "no_visits")


def visit_rows(counts: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Attribute counted hits to every customer row with the same username key.

    The customers, the smaller side, are hashed, so that the counts need no sorting.
    """
    customers = dim_customer.where(F.col("username").isNotNull()).select(
        "sk_customer", "username", text_key("username").alias("user_key")
    )
    joined = counts.join(customers.hint("shuffle_hash"), "user_key")
    return joined.select(
        "sk_customer",
        "remote_host",
        "username",
        "user_agent",
        "visit_date",
        device_of("user_agent").alias("device"),
        F.col("no_visits").cast("long").alias("no_visits"),
    )


def _keyed_visits(rows: DataFrame, start_after: int = 0) -> DataFrame:
    """Visit rows with new keys; the device follows from the agent, so it need not be sorted and stored with them."""
    keyed = assign_surrogate_keys(rows.drop("device"), "sk_webvisit", start_after, VISIT_ORDER)
    return keyed.withColumn("device", device_of("user_agent"))


def load_fact_webvisits(fact: DataFrame | None, staged_hits: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Add visit rows for (customer, day) pairs not yet stored; drop late hits.

    ``staged_hits`` holds every hit staged so far.  Pairs already in the
    fact keep their counts; hits arriving later for them are dropped.
    ``fact=None`` is an empty fact.
    """
    rows = visit_rows(daily_visit_counts(staged_hits, "drop"), dim_customer)
    columns = FACT_WEBVISITS.fieldNames()
    if fact is None:
        return _keyed_visits(rows).select(columns)
    stored = fact.select("sk_customer", "visit_date").distinct()
    new_rows = rows.join(stored, ["sk_customer", "visit_date"], "left_anti")
    keyed = _keyed_visits(new_rows, max_key(fact, "sk_webvisit"))
    return fact.unionByName(keyed.select(columns), allowMissingColumns=True)


def recount_fact_webvisits(fact: DataFrame | None, staged_hits: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Recompute every visit count from the full hit history.

    Stored rows keep their surrogate keys and take the new counts; new
    groups get new keys.  Stored rows with no hit left keep their values.
    ``fact=None`` is an empty fact.
    """
    rows = visit_rows(daily_visit_counts(staged_hits, "recount"), dim_customer)
    if fact is None:
        return _keyed_visits(rows).select(FACT_WEBVISITS.fieldNames())
    group = ["sk_customer", "remote_host", "user_agent", "visit_date"]
    cond = None
    for c in group:
        term = fact[c].eqNullSafe(rows[c])
        cond = term if cond is None else cond & term
    both = fact.alias("f").join(rows.alias("r"), cond, "full_outer")
    merged = both.select(
        F.col("f.sk_webvisit").alias("sk_webvisit"),
        *[
            F.coalesce(F.col(f"r.{c}"), F.col(f"f.{c}")).alias(c) if c in rows.columns else F.col(f"f.{c}").alias(c)
            for c in fact.columns
            if c != "sk_webvisit"
        ],
    )
    # The stored key is NULL exactly for new groups.
    known = merged.where(F.col("sk_webvisit").isNotNull())
    new_rows = merged.where(F.col("sk_webvisit").isNull()).drop("sk_webvisit")
    keyed = _keyed_visits(new_rows, max_key(fact, "sk_webvisit"))
    return known.unionByName(keyed.select(fact.columns))

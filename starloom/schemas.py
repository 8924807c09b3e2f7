"""Schemas, natural keys and declared text widths of every table."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I = T.StringType(), T.LongType(), T.IntegerType()
_D, _B = T.DateType(), T.BooleanType()
MONEY = T.DecimalType(26, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Order-system sources, as read in daily extracts.
COMPANIES = _schema(("cuit", _L), ("company_name", _S), ("company_type", _S))
CUSTOMERS = _schema(
    ("customer_id", _L), ("full_name", _S), ("birth_date", _S), ("document", _S),
    ("cuit", _L), ("country", _S), ("username", _S),
)
PRODUCTS = _schema(
    ("product_id", _L), ("product_name", _S), ("cuit", _L), ("unit_price", MONEY),
    ("size", _S), ("valid_from", _S), ("valid_to", _S),
)
ORDER_HEADERS = _schema(
    ("order_id", _L), ("customer_id", _L), ("order_date", _S), ("last_edited_when", _S),
    ("extract_date", _D),
)
ORDER_LINES = _schema(
    ("order_line_id", _L), ("order_id", _L), ("product_id", _L), ("quantity", _I),
    ("unit_price", MONEY), ("last_edited_when", _S), ("supplier_cuit", _L), ("extract_date", _D),
)
MARKETING_LEADS = _schema(
    ("first_name", _S), ("last_name", _S), ("full_name", _S), ("document", _S),
    ("birth_date", _S), ("campaign", _S),
)
ACCESS_LOG = _schema(("file_name", _S), ("line_no", _L), ("line", _S))
HTTP_STATUS = _schema(("status", _I), ("status_description", _S), ("status_type", _S))

SOURCES = {
    "companies": COMPANIES,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "order_headers": ORDER_HEADERS,
    "order_lines": ORDER_LINES,
    "marketing_leads": MARKETING_LEADS,
    "access_log": ACCESS_LOG,
    "http_status": HTTP_STATUS,
}
# Lookups that only single reports read.
LOOKUPS = {
    "host_networks": _schema(("network", _S), ("country", _S), ("first_day", _D), ("last_day", _D)),
}

# Staging.
STG_MARKETINGLEAD = _schema(
    ("first_name", _S), ("last_name", _S), ("full_name", _S), ("document", _S),
    ("birth_date", _D), ("campaign", _S),
)
STG_WEBLOGS = _schema(
    ("file_name", _S), ("line_no", _L), ("remote_host", _S), ("remote_user", _S),
    ("received_at", T.TimestampType()), ("user_agent", _S),
)

# Warehouse.
DIM_DATE = _schema(
    ("sk_date", _I), ("the_date", _D), ("the_day", _I), ("the_day_name", _S), ("the_week", _I),
    ("the_iso_week", _I), ("the_day_of_week", _I), ("the_month", _I), ("the_month_name", _S),
    ("the_quarter", _I), ("the_year", _I), ("the_first_of_month", _D), ("the_last_of_year", _D),
    ("the_day_of_year", _I),
)
DIM_COMPANIES = _schema(("sk_company", _L), ("cuit", _L), ("company_name", _S), ("company_type", _S))
DIM_CUSTOMER = _schema(
    ("sk_customer", _L), ("sk_company", _L), ("customer_id", _L), ("full_name", _S),
    ("birth_date", _D), ("document", _S), ("cuit", _L), ("country", _S), ("username", _S),
)
DIM_PRODUCTS = _schema(
    ("sk_product", _L), ("sk_supplier_company", _L), ("product_id", _L), ("product_name", _S),
    ("supplier_cuit", _L), ("unit_price", MONEY), ("size", _S), ("valid_from", _I), ("valid_to", _I),
)
DIM_MARKETINGLEAD = _schema(
    ("sk_prospective_customer", _L), ("first_name", _S), ("last_name", _S), ("full_name", _S),
    ("document", _S), ("birth_date", _D), ("campaign", _S), ("sk_customer", _L),
    ("converted_user", _B),
)
FACT_ORDERS = _schema(
    ("sk_order_line", _L), ("sk_product", _L), ("sk_customer", _L), ("order_line_id", _L),
    ("order_id", _L), ("product_id", _L), ("quantity", _I), ("unit_price", MONEY),
    ("order_date", _I), ("customer_id", _L), ("last_edited_when", _I), ("order_status", _S),
    ("supplier_cuit", _L),
)
FACT_WEBVISITS = _schema(
    ("sk_webvisit", _L), ("sk_customer", _L), ("remote_host", _S), ("username", _S),
    ("user_agent", _S), ("visit_date", _I), ("device", _S), ("no_visits", _L),
)

WAREHOUSE = {
    "dim_date": DIM_DATE,
    "dim_companies": DIM_COMPANIES,
    "dim_customer": DIM_CUSTOMER,
    "dim_products": DIM_PRODUCTS,
    "dim_marketinglead": DIM_MARKETINGLEAD,
    "fact_orders": FACT_ORDERS,
    "fact_webvisits": FACT_WEBVISITS,
}

# Surrogate key of each warehouse table.
SURROGATE_KEYS = {
    "dim_date": "sk_date",
    "dim_companies": "sk_company",
    "dim_customer": "sk_customer",
    "dim_products": "sk_product",
    "dim_marketinglead": "sk_prospective_customer",
    "fact_orders": "sk_order_line",
    "fact_webvisits": "sk_webvisit",
}

# Declared widths (characters) of source and staging text columns.
SOURCE_WIDTHS = [
    ("companies", "company_name", 80),
    ("companies", "company_type", 80),
    ("customers", "full_name", 80),
    ("customers", "birth_date", 20),
    ("customers", "document", 80),
    ("customers", "country", 80),
    ("customers", "username", 80),
    ("products", "product_name", 250),
    ("products", "size", 80),
    ("products", "valid_from", 20),
    ("products", "valid_to", 20),
    ("order_headers", "order_date", 20),
    ("order_headers", "last_edited_when", 20),
    ("order_lines", "last_edited_when", 20),
    ("marketing_leads", "first_name", 80),
    ("marketing_leads", "last_name", 80),
    ("marketing_leads", "full_name", 80),
    ("marketing_leads", "document", 80),
    ("marketing_leads", "campaign", 80),
]
# The staged user agent may hold 500 characters, the visit fact only 300.
STAGED_USER_AGENT_WIDTH = 500
FACT_USER_AGENT_WIDTH = 300

# Columns the order system and staging declare NOT NULL.
SOURCE_REQUIRED = [
    ("companies", "cuit"),
    ("customers", "customer_id"),
    ("customers", "full_name"),
    ("customers", "birth_date"),
    ("customers", "document"),
    ("products", "product_id"),
    ("products", "cuit"),
    ("products", "valid_from"),
    ("order_headers", "order_id"),
    ("order_headers", "customer_id"),
    ("order_headers", "order_date"),
    ("order_lines", "order_line_id"),
    ("order_lines", "order_id"),
    ("order_lines", "product_id"),
    ("marketing_leads", "first_name"),
]

# Day-first date text columns of the sources.
DATE_TEXT_COLUMNS = [
    ("customers", "birth_date"),
    ("products", "valid_from"),
    ("products", "valid_to"),
    ("order_headers", "order_date"),
    ("order_headers", "last_edited_when"),
    ("order_lines", "last_edited_when"),
    ("marketing_leads", "birth_date"),
]

# Warehouse columns that must hold a value, beyond the surrogate keys.
WAREHOUSE_REQUIRED = {
    "dim_customer": ["full_name", "birth_date", "document"],
    "dim_products": ["valid_from"],
    "fact_orders": ["order_date", "sk_product", "sk_customer"],
}
# Warehouse text widths, by column name.
WAREHOUSE_WIDTHS = {
    "company_name": 80, "company_type": 80, "full_name": 80, "first_name": 80,
    "last_name": 80, "document": 80, "country": 80, "username": 80, "campaign": 80,
    "size": 80, "remote_host": 80, "device": 80, "product_name": 250, "user_agent": 300,
}

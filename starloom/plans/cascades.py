"""Deleted and changed dimension rows, carried into both facts.

The tables hold no foreign keys, so what a database would cascade is done
here: facts of deleted rows go, and facts of merged rows take the new key.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.keys import materialize
from starloom.operators.maintenance import cascade_delete, cascade_rekey


@dataclass(frozen=True)
class Sales:
    """The product and customer dimensions and the facts that refer to them."""

    dim_products: DataFrame
    dim_customer: DataFrame
    fact_orders: DataFrame
    fact_webvisits: DataFrame


def delete_dimension_rows(tables: Sales, products: DataFrame, customers: DataFrame) -> Sales:
    """Delete products (``sk_product``) and customers (``sk_customer``) with their facts; writes all four tables."""
    orders = cascade_delete(cascade_delete(tables.fact_orders, products, "sk_product"), customers, "sk_customer")
    return Sales(
        materialize(cascade_delete(tables.dim_products, products, "sk_product"), "dim_products"),
        materialize(cascade_delete(tables.dim_customer, customers, "sk_customer"), "dim_customer"),
        materialize(orders, "fact_orders"),
        materialize(cascade_delete(tables.fact_webvisits, customers, "sk_customer"), "fact_webvisits"),
    )


def removed_facts(before: Sales, after: Sales) -> DataFrame:
    """Fact rows before a deletion and those it removed, per fact, customer id and product id.

    Visits have no product; their customer id is that of the dimension row
    they name.
    """

    def counted(tables: Sales, stored: int) -> DataFrame:
        orders = tables.fact_orders.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
        visits = tables.fact_webvisits.groupBy("sk_customer").agg(F.count(F.lit(1)).alias("n")).join(
            before.dim_customer.select("sk_customer", "customer_id"), "sk_customer", "left"
        )
        both = orders.select(F.lit("fact_orders").alias("fact_table"), "customer_id", "product_id", "n").union(
            visits.select(F.lit("fact_webvisits"), "customer_id", F.lit(None).cast("long"), "n")
        )
        return both.withColumn("before", F.col("n") * stored).withColumn("after", F.col("n") * (1 - stored))

    return counted(before, 1).union(counted(after, 0)).groupBy("fact_table", "customer_id", "product_id").agg(
        F.sum("before").alias("rows_before"), (F.sum("before") - F.sum("after")).alias("rows_removed")
    )


def latest_keys(dim: DataFrame, key: str, natural: list[str]) -> DataFrame:
    """``key`` and ``new_key`` of the rows that share their natural key with a later row."""
    latest = dim.groupBy(*natural).agg(F.max(key).alias("new_key"))
    return dim.select(key, *natural).join(latest, natural).where(F.col(key) != F.col("new_key")).select(key, "new_key")


def merge_versions(tables: Sales) -> tuple[Sales, DataFrame]:
    """Point both facts at the latest row of each customer and of each product of a supplier.

    Returns the tables with the facts written anew, and one row per fact and
    changed key with the number of rows that moved.
    """
    customers = materialize(latest_keys(tables.dim_customer, "sk_customer", ["customer_id"]), "changed-customers")
    products = materialize(
        latest_keys(tables.dim_products, "sk_product", ["product_id", "supplier_cuit"]), "changed-products"
    )

    def moved(name: str, mapping: DataFrame, key: str) -> DataFrame:
        rows = getattr(tables, name).groupBy(key).agg(F.count(F.lit(1)).alias("rows_moved")).join(mapping, key)
        return rows.select(
            F.lit(name).alias("fact_table"), F.lit(key).alias("key_column"), F.col(key).alias("old_key"),
            "new_key", "rows_moved",
        )

    orders = cascade_rekey(cascade_rekey(tables.fact_orders, customers, "sk_customer"), products, "sk_product")
    merged = replace(
        tables,
        fact_orders=materialize(orders, "fact_orders"),
        fact_webvisits=materialize(cascade_rekey(tables.fact_webvisits, customers, "sk_customer"), "fact_webvisits"),
    )
    report = moved("fact_orders", customers, "sk_customer").union(moved("fact_orders", products, "sk_product"))
    return merged, report.union(moved("fact_webvisits", customers, "sk_customer"))

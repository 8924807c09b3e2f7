"""Deletions and merged keys carried into both facts, on small made-up tables."""

from starloom.plans.cascades import Sales, delete_dimension_rows, merge_versions, removed_facts


def tables(spark):
    return Sales(
        spark.createDataFrame([(1, 10, 7), (2, 10, 7), (3, 11, 7)], "sk_product long, product_id long, supplier_cuit long"),
        spark.createDataFrame([(1, 50), (2, 50), (3, 51)], "sk_customer long, customer_id long"),
        spark.createDataFrame([(1, 1, 50, 10), (2, 2, 50, 10), (3, 3, 51, 11)], "sk_product long, sk_customer long, customer_id long, product_id long"),
        spark.createDataFrame([(1,), (1,), (3,)], "sk_customer long"),
    )


def test_deleted_rows_take_their_facts_along(spark):
    before = tables(spark)
    gone = before.dim_products.where("sk_product = 1"), before.dim_customer.where("sk_customer = 3")
    after = delete_dimension_rows(before, *gone)
    assert sorted(map(str, map(tuple, removed_facts(before, after).collect()))) == sorted(map(str, [
        ("fact_orders", 50, 10, 2, 1), ("fact_orders", 51, 11, 1, 1),
        ("fact_webvisits", 50, None, 2, 0), ("fact_webvisits", 51, None, 1, 1),
    ]))
    again = delete_dimension_rows(after, *gone)
    assert all(r.rows_removed == 0 for r in removed_facts(after, again).collect())


def test_versions_merge_into_the_latest_in_both_facts(spark):
    merged, report = merge_versions(tables(spark))
    assert sorted((r.sk_product, r.sk_customer) for r in merged.fact_orders.collect()) == [(2, 2), (2, 2), (3, 3)]
    assert sorted(r.sk_customer for r in merged.fact_webvisits.collect()) == [2, 2, 3]
    assert sorted(tuple(r) for r in report.collect()) == [
        ("fact_orders", "sk_customer", 1, 2, 1), ("fact_orders", "sk_product", 1, 2, 1), ("fact_webvisits", "sk_customer", 1, 2, 2),
    ]

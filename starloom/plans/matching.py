"""Leads who are probably customers although their name or document has a typing error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import text_key

MOST_EDITS = 2


def person_keys(people: DataFrame, prefix: str, *more: str) -> DataFrame:
    """Distinct people by name key, document key and birth date, as they are compared."""
    name, document = text_key("full_name").alias(f"{prefix}_name"), text_key("document").alias(f"{prefix}_document")
    return people.select(name, document, "birth_date", *more).distinct()


def _near_spellings(text: str) -> Column:
    """The text and all it becomes by dropping one character; texts one edit apart share one of these."""
    dropped = F.transform(
        F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1))
    )
    return F.array_distinct(F.array_append(F.when(F.length(text) > 0, dropped).otherwise(F.array()), F.col(text)))


def leads_with_typing_errors(leads: DataFrame, customers: DataFrame) -> DataFrame:
    """Pairs of a lead and a customer born on one day whose names and documents differ by one or two edits in all.

    ``leads`` and ``customers`` come from :func:`person_keys` (prefixes ``lead``
    and ``customer``, the latter with ``customer_id``).  An edit inserts, drops or
    replaces a character.  With two edits at most, the names are equal, or the
    documents are, or both are one edit apart: each case is an ordinary join,
    so people born on the same day are never all compared.  Leads equal to a
    customer are left out; NULLs never match.
    """
    same = [F.col(f"lead_{part}") == F.col(f"customer_{part}") for part in ("name", "document")]
    known = customers.select("customer_name", "customer_document", F.col("birth_date").alias("born")).distinct()
    leads = leads.join(known, same[0] & same[1] & (F.col("birth_date") == F.col("born")), "left_anti")
    customers = customers.withColumnRenamed("birth_date", "born")
    born = F.col("birth_date") == F.col("born")
    near = [
        people.withColumn(f"{side}_near", F.explode(_near_spellings(f"{side}_document"))) for side, people in (("lead", leads), ("customer", customers))
    ]
    pairs = [
        leads.join(customers, born & same[0]),
        leads.join(customers, born & same[1]),
        near[0].join(near[1], born & (F.col("lead_near") == F.col("customer_near"))).drop("lead_near", "customer_near"),
    ]
    edits = {f"{part}_edits": F.levenshtein(f"lead_{part}", f"customer_{part}") for part in ("name", "document")}
    found = pairs[0].unionByName(pairs[1]).unionByName(pairs[2]).withColumns(edits)
    return (
        found.where((F.col("name_edits") + F.col("document_edits")).between(1, MOST_EDITS))
        .select("lead_name", "lead_document", "birth_date", "customer_id", "customer_name", "customer_document", *edits)
        .distinct()
    )

"""The country of the network that a web client calls from."""

from __future__ import annotations

import ipaddress

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from starloom.functions.dates import date_key
from starloom.functions.text import text_key


def _bits(text: str | None) -> str | None:
    """An address as its version and bits, the same for all its spellings; NULL if unreadable."""
    try:
        address = ipaddress.ip_address(text)
    except ValueError:
        return None
    return f"{address.version}{int(address):0{address.max_prefixlen}b}"


@pandas_udf(StringType())
def address_bits(texts: pd.Series) -> pd.Series:
    return texts.map(_bits, na_action="ignore")


def readable_networks(networks: DataFrame) -> DataFrame:
    """Networks by their leading bits (``prefix``, ``length`` of it), day keys and country key.

    Rows without a country or first day, or whose network is not an address
    and a prefix length, are left out.
    """
    parts = networks.select(
        F.regexp_extract("network", r"^\s*([^/\s]+)/\d{1,3}\s*$", 1).alias("address"),
        F.regexp_extract("network", r"/(\d{1,3})\s*$", 1).try_cast("int").alias("size"),
        text_key("country").alias("network_country"),
        date_key("first_day").alias("first_day"),
        F.coalesce(date_key("last_day"), F.lit(99991231)).alias("last_day"),
    ).where("network_country is not null and first_day is not null")
    known = parts.distinct().withColumn("bits", address_bits("address"))
    return known.where("bits is not null and size < length(bits)").select(
        F.substr("bits", F.lit(1), F.col("size") + 1).alias("prefix"),
        (F.col("size") + 1).alias("length"), F.substring("bits", 1, 1).alias("version"),
        "network_country", "first_day", "last_day",
    )


def network_countries(host_days: DataFrame, networks: DataFrame) -> DataFrame:
    """The network country of each distinct (``remote_host``, ``visit_date``) that lies in a network.

    The longest prefix wins, then the latest first day, then the least
    country.  A host is cut to each prefix length in use, so networks are
    found by equality rather than by comparing every host with every network.
    """
    known = readable_networks(networks)
    # At most 33 + 129 rows, whatever the number of networks.
    lengths = F.broadcast(known.select("version", "length").distinct())
    hosts = host_days.select("remote_host").distinct().withColumn("bits", address_bits("remote_host"))
    cut = hosts.withColumn("version", F.substring("bits", 1, 1)).join(lengths, "version").select(
        "remote_host", F.substr("bits", F.lit(1), F.col("length")).alias("prefix")
    )
    held = cut.join(known, "prefix").select("remote_host", "length", "network_country", "first_day", "last_day")
    met = host_days.select("remote_host", "visit_date").distinct().join(held, "remote_host").where(
        F.col("visit_date").between(F.col("first_day"), F.col("last_day"))
    )
    best = F.min(F.struct(-F.col("length"), -F.col("first_day"), F.col("network_country").alias("country")))
    return met.groupBy("remote_host", "visit_date").agg(best.alias("best")).select(
        "remote_host", "visit_date", F.col("best.country").alias("network_country")
    )


def host_country_mismatch(fact_webvisits: DataFrame, dim_customer: DataFrame, networks: DataFrame) -> DataFrame:
    """Visits whose customer's country is not that of the requesting network.

    Countries compare without case and trailing spaces.  Visits without a
    customer country or a known network are left out.
    """
    customers = dim_customer.select("sk_customer", "customer_id", text_key("country").alias("customer_country"))
    visits = (
        fact_webvisits.join(customers.where("customer_country is not null"), "sk_customer")
        .groupBy("customer_id", "customer_country", "remote_host", "visit_date")
        .agg(F.sum("no_visits").cast("long").alias("visits"))
    )
    placed = visits.join(network_countries(fact_webvisits, networks), ["remote_host", "visit_date"])
    return placed.where("customer_country <> network_country").select(
        "customer_id", "customer_country", "remote_host", "visit_date", "network_country", "visits"
    )

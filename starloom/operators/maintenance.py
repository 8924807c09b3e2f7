"""Updates, soft deletes and cascades, as pure functions of the current table.

Parquet tables have no UPDATE or MERGE, so each operation returns the next
version of the table; the caller writes it to a new location.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.keys import materialize


def pick_one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep one row per key: the greatest by ``order`` (NULLs lowest).

    Written as ``max`` over a struct, so Spark aggregates partially before
    the shuffle instead of sorting whole groups in a window.
    """
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in rest])).alias("_best")
    )
    return picked.select(*keys, *[F.col(f"_best._v_{c}").alias(c) for c in rest]).select(df.columns)


def update_matched(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    set_columns: Sequence[str],
    when: Column | None = None,
    check_size: bool = False,
) -> DataFrame:
    """Overwrite ``set_columns`` of target rows that have a change row.

    ``changes`` must hold at most one row per key (see
    :func:`pick_one_per_key`).  ``when`` is an optional condition over the
    joined row, referring to new values as ``_new_<col>`` and stored values
    by their plain names.  Rows without a change, or failing ``when``, keep
    their values.  With ``check_size`` the change rows are written first, so
    Spark knows their size in bytes and need not shuffle a large target for
    a small set of changes.
    """
    if check_size:
        changes = materialize(changes, "changes")
    renamed = changes.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in changes.columns if c not in keys])
    joined = target.join(renamed.withColumn("_matched", F.lit(True)), list(keys), "left")
    apply = F.col("_matched").isNotNull() & (when if when is not None else F.lit(True))
    apply = F.coalesce(apply, F.lit(False))
    out = [
        F.when(apply, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in set_columns else F.col(c)
        for c in target.columns
    ]
    return joined.select(out)


def soft_delete(
    fact: DataFrame, source_keys: DataFrame, key: str, status_col: str = "order_status",
    inactive: str = "Inactive",
) -> DataFrame:
    """Mark fact rows whose key vanished from the source as inactive, for good.

    The vanished keys are found from the distinct keys of both sides first
    (aggregated before the shuffle); only that set, usually small, then
    meets the fact rows.  It is written first, so Spark knows its size.
    """
    vanished = (
        fact.select(key).distinct()
        .join(source_keys.select(key), key, "left_anti")
        .withColumn("_vanished", F.lit(True))
    )
    joined = fact.join(materialize(vanished, "vanished_keys"), key, "left")
    return joined.select(
        [
            F.when(F.col("_vanished").isNotNull(), F.lit(inactive)).otherwise(F.col(status_col)).alias(status_col)
            if c == status_col
            else F.col(c)
            for c in fact.columns
        ]
    )


def cascade_delete(fact: DataFrame, deleted: DataFrame, key: str) -> DataFrame:
    """Remove fact rows that reference deleted dimension keys."""
    return fact.join(deleted.select(key).distinct(), key, "left_anti")


def cascade_rekey(fact: DataFrame, mapping: DataFrame, key: str, new_key: str = "new_key") -> DataFrame:
    """Carry changed dimension keys (``key`` -> ``new_key``) into fact rows.

    ``mapping`` holds at most one row per old key; unmapped rows keep theirs.
    """
    m = mapping.select(key, F.col(new_key).alias("_rekey"))
    joined = fact.join(m, key, "left")
    return joined.select(
        [F.coalesce("_rekey", key).alias(key) if c == key else F.col(c) for c in fact.columns]
    )

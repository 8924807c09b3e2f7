"""Table-maintenance and data-quality operators over DataFrames."""

from starloom.operators.keys import assign_surrogate_keys, insert_if_absent, materialize
from starloom.operators.maintenance import (
    cascade_delete,
    cascade_rekey,
    pick_one_per_key,
    soft_delete,
    update_matched,
)

__all__ = [
    "assign_surrogate_keys",
    "cascade_delete",
    "cascade_rekey",
    "insert_if_absent",
    "materialize",
    "pick_one_per_key",
    "soft_delete",
    "update_matched",
]

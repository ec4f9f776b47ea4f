"""Table-maintenance operators: surrogate keys, insert and update semantics, slowly changing
dimensions, constraint checks and as-of joins, each a pure function from old table(s) to a new one."""

from marketmart.operators.asof import asof_join
from marketmart.operators.bitemporal import known_history
from marketmart.operators.graph import linked_groups
from marketmart.operators.keys import assign_keys
from marketmart.operators.maintenance import (
    add_columns,
    conform,
    insert_missing,
    update_from,
    update_where,
    update_where_exists,
)
from marketmart.operators.quality import check_constraints, check_foreign_keys
from marketmart.operators.scd import (
    scd1_apply,
    scd2_apply_changes,
    scd2_init,
    scd2_merge_snapshot,
)

__all__ = [
    "add_columns",
    "asof_join",
    "assign_keys",
    "check_constraints",
    "check_foreign_keys",
    "conform",
    "insert_missing",
    "known_history",
    "linked_groups",
    "scd1_apply",
    "scd2_apply_changes",
    "scd2_init",
    "scd2_merge_snapshot",
    "update_from",
    "update_where",
    "update_where_exists",
]

"""Erasure of closed accounts from the warehouse."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.operators.joins import balanced_join, join_on
from playmart.operators.relational import distinct_rows, not_null
from playmart.plays import CLOSE_ACCOUNT_PAGE
from playmart.schemas import SONGPLAYS, STAGING_EVENTS, TIME
from playmart.scratch import materialize, release
from playmart.sources.commits import recover_interrupted_commit
from playmart.sources.warehouse import Warehouse
from playmart.tables import TableSpec

_USER_COLUMNS = ("userid", "user_id")

# Tables that embed the user id in a string: raw log lines and the keys counted by the audit.
_USER_ID_EXTRACT_EXPRS = {
    "quarantine": r"""regexp_extract(line, r'(?i)"user_?id"\s*:\s*"?\s*([-+]?\d+)')""",
    "audit_key_frequencies": "if(key_name = 'userid', key_value, NULL)",
    "audit_most_repeated_songplays": r"regexp_extract(row_key, r'^(?:-?\d+)??-(-?\d+)-')",
}


def find_user_data_tables(warehouse: Warehouse) -> dict[TableSpec, Column]:
    """Map each stored table that contains user data to its user id expression.

    Includes earlier releases and working copies. The staging table is ordered last.
    """
    user_id_by_table = {}
    for spec in sorted(
        warehouse.tables(), key=lambda spec: spec.name == STAGING_EVENTS.name
    ):
        user_id_columns = (name for name in _USER_COLUMNS if name in spec.columns)
        if user_id_expr := next(user_id_columns, _USER_ID_EXTRACT_EXPRS.get(spec.name)):
            user_id_by_table[spec] = F.expr(user_id_expr).try_cast("bigint")
    return user_id_by_table


def erase_closed_accounts(warehouse: Warehouse) -> None:
    """Delete all rows of closed accounts, and any `time` rows that no fact references.

    All other rows are preserved, including those with a null user id, and tables with nothing to
    delete are not rewritten. Staging is the only record of account closures, so it is erased last,
    which makes an interrupted job safe to rerun.
    """
    recover_interrupted_commit(warehouse)
    closure_events = warehouse.read(STAGING_EVENTS).filter(
        F.col("page") == CLOSE_ACCOUNT_PAGE
    )
    closed_ids = materialize(
        distinct_rows(not_null(closure_events, "userid"), ["userid"]).toDF("_account")
    )
    for spec, user_id_expr in find_user_data_tables(warehouse).items():
        df = warehouse.read(spec).withColumn("_account", user_id_expr)
        if df.select("_account").distinct().join(closed_ids, "_account").isEmpty():
            continue
        if spec.name == STAGING_EVENTS.name:
            _delete_orphaned_time_rows(warehouse)
        warehouse.swap_in(
            spec, balanced_join(df, closed_ids, ["_account"], "left_anti")
        )
    release(closed_ids)


def _delete_orphaned_time_rows(warehouse: Warehouse) -> None:
    fact_times = distinct_rows(warehouse.read(SONGPLAYS), ["start_time"])
    warehouse.swap_in(
        TIME,
        join_on(
            warehouse.read(TIME),
            fact_times,
            ["start_time"],
            "left_semi",
            null_safe=True,
        ),
    )

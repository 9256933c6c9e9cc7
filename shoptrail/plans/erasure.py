"""Delete the events of closed accounts from the lake."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from shoptrail.operators.joins import lookup
from shoptrail.session import run_together
from shoptrail.sources.lake import Lake
from shoptrail.sources.storage import materialize, temporary_steps
from shoptrail.sources.table import Table

_log = logging.getLogger(__name__)


def erase_users(lake: Lake, users_df: DataFrame) -> None:
    """Delete all rows for each ``user_id`` in ``users_df`` from bronze, quarantine, silver and gold.

    ``users_df`` can be any size and may contain duplicate IDs. IDs are matched exactly, and rows with a null user
    are kept, even within an erased user's session. Only directories with matching rows are rewritten. Rerun the job
    if it is interrupted, and do not let other jobs write to the lake until it completes.

    Dimensions, dimension history, purchase history, dashboards and streaming state are not modified. Neither are
    staged copies left by interrupted jobs; a warning is logged for each one that still contains an erased user.
    """
    tables = (
        lake.bronze,
        lake.quarantine,
        lake.silver,
        *lake.gold,
        lake.session_slices,
    )
    with temporary_steps(lake.spark):
        ids = materialize(users_df.select("user_id").distinct())
        run_together(
            lake.spark, *(partial(_erase_from_table, table, ids) for table in tables)
        )


def _erase_from_table(table: Table, ids: DataFrame) -> None:
    table.erase(ids, "user_id")
    for staging_dir, staged_df in table.leftover_copies().items():
        if not lookup(staged_df, ids, "user_id", "left_semi").isEmpty():
            _log.warning(
                "an interrupted job left rows of erased users in %s, which can be removed now",
                staging_dir,
            )

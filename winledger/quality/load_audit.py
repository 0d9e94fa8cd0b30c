"""Audit reports over the file load log."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from winledger.operators.ordering import descending, with_ranks

LOAD_LOG_TABLE = "load_log"

# Possible statuses of a file load attempt.
STATUS_LOADED = "Loaded"
FAILED = "Load failed"
STATUS_SKIPPED = "Load skipped"


def load_history(
    load_log: DataFrame,
    table: str | None = None,
    as_of: datetime.datetime | None = None,
    hours: float = 24,
) -> DataFrame:
    """Return the load attempts in the ``hours`` up to ``as_of``, ranked newest first within each table.

    ``as_of`` defaults to the latest log timestamp, so the result does not depend on the current time. That
    timestamp is collected first, because filtering on a literal lets the scan skip older files.
    """
    if as_of is None:
        (latest_load_micros,) = load_log.agg(
            unix_micros(F.max("last_load_time"))
        ).first()
        end = timestamp_micros(lit(latest_load_micros).cast("long"))
    else:
        end = lit(as_of)
    start = timestamp_micros(unix_micros(end) - round(hours * 3_600_000_000))
    recent_df = load_log.filter(col("last_load_time").between(start, end))
    if table is not None:
        recent_df = recent_df.filter(col("table_name") == table)
    return with_ranks(
        recent_df, ["table_name"], {"recency_rank": [descending("last_load_time")]}
    )

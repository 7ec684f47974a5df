"""Incremental opportunity counts per status reason, driven by the sales table's change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordloom.plans import change_logs
from recordloom.sinks.store import Changes, Store, Table
from recordloom.streaming.runner import stream_to_store
from recordloom.workspace import checkpoint

_STATE_COLUMNS = (
    "opportunity_id",
    "last_change_id",
    "deleted",
    "status_reason_cd",
    "amount",
)

STATUS_COUNTS_SQL = f"""
SELECT status_reason_cd, count(*) AS n_rows, CAST(sum(amount) AS DECIMAL(24, 2)) AS amount_sum
FROM ({change_logs.CHANGED_OPPORTUNITIES_SQL})
GROUP BY status_reason_cd
"""


def _sum_by_status_reason(rows: DataFrame) -> DataFrame:
    return rows.groupBy("status_reason_cd").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_amounts").alias("n_amounts"),
        F.sum("amount_sum").cast("decimal(24,2)").alias("amount_sum"),
    )


# The latest state of each opportunity, needed to retract its contribution when it changes.
OPPORTUNITY_STATE = Table(
    "counted_as",
    "opportunity_id bigint, last_change_id bigint, deleted boolean, status_reason_cd string, "
    "amount decimal(14,2)",
    change_logs.OPPORTUNITIES.combine,
    key="opportunity_id",
)
COUNTS = Table(
    "counts",
    "status_reason_cd string, n_rows bigint, n_amounts bigint, amount_sum decimal(24,2)",
    _sum_by_status_reason,
)


def keep_status_counts(
    changes: DataFrame, snapshot: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Initialize the counts from the snapshot once, then update them from the change stream."""
    store = Store(changes.sparkSession, output)
    if not store.holds(COUNTS):
        rows = change_logs.snapshot_to_opportunity_rows(snapshot).select(
            *_STATE_COLUMNS
        )
        store.commit({OPPORTUNITY_STATE: rows, COUNTS: _signed_contributions(rows, 1)})
    rows = change_logs.changes_to_opportunity_rows(changes).select(*_STATE_COLUMNS)
    return stream_to_store(rows, output, _count_changes, every)


def read_status_counts(spark: SparkSession, output: str) -> DataFrame:
    """Read the current row count and total amount per status reason, excluding empty groups."""
    counts = Store(spark, output).read(COUNTS).filter("n_rows > 0")
    amount_sum_expr = "if(n_amounts > 0, amount_sum, NULL) AS amount_sum"
    return counts.selectExpr("status_reason_cd", "n_rows", amount_sum_expr)


def _count_changes(store: Store, batch: DataFrame) -> Changes:
    before_df = checkpoint(
        store.look_up(OPPORTUNITY_STATE, batch.select("opportunity_id").distinct())
    )
    after_df = OPPORTUNITY_STATE.combine(before_df.unionByName(batch))
    return {
        OPPORTUNITY_STATE: batch,
        COUNTS: _signed_contributions(before_df, -1).union(
            _signed_contributions(after_df, 1)
        ),
    }


def _signed_contributions(rows: DataFrame, sign: int) -> DataFrame:
    return rows.filter("NOT deleted").selectExpr(
        "status_reason_cd",
        f"{sign} AS n_rows",
        f"if(amount IS NULL, 0, {sign}) AS n_amounts",
        f"{sign} * amount AS amount_sum",
    )

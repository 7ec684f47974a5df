"""Reports on the extracted sales opportunities table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, TimestampType

from recordloom.functions.dates import SECONDS_PER_DAY
from recordloom.operators.ordered import previous_non_null, scan_runs
from recordloom.sources.tables import read_table, create_small_dataframe
from recordloom.workspace import checkpoint

# Default report query, in Spark SQL.
AMOUNT_BY_REASON_AND_MONTH = """
SELECT CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'reason' ELSE 'total' END AS grain,
       status_reason_cd, month_start, count(*) AS n_rows,
       count(DISTINCT account_id) AS n_accounts, sum(amount) AS amount_sum
FROM (SELECT *, trunc(date_from_unix_date(int(floor(unix_seconds(created_at) / 86400))), 'month')
                AS month_start
      FROM opportunity)
GROUP BY ROLLUP (status_reason_cd, month_start)
"""

AMOUNT_BY_REASON_AND_MONTH_SQL = """
SELECT CASE grouping(status_reason_cd, month_start)
            WHEN 0 THEN 'month' WHEN 1 THEN 'reason' ELSE 'total' END AS grain,
       status_reason_cd, month_start, count(*) AS n_rows, count(DISTINCT account_id) AS n_accounts,
       CAST(sum(amount) AS DECIMAL(24, 2)) AS amount_sum
FROM (SELECT *, CAST(date_trunc('month', make_timestamp(epoch_us(created_at))) AS DATE)
                AS month_start
      FROM opportunities)
GROUP BY ROLLUP (status_reason_cd, month_start)
HAVING count(*) > 0
"""

STATUS_TRANSITIONS_SQL = """
WITH history AS (
    SELECT opportunity_id, NULL AS change_id, status_reason_cd, updated_at FROM opportunities
    UNION
    SELECT opportunity_id, change_id, status_reason_cd, updated_at
    FROM opportunity_changes WHERE change_op <> 'D'
), stays AS (
    SELECT * FROM history
    WINDOW w AS (PARTITION BY opportunity_id ORDER BY change_id NULLS FIRST)
    QUALIFY row_number() OVER w = 1
         OR lag(status_reason_cd) OVER w IS DISTINCT FROM status_reason_cd
), moves AS (
    SELECT opportunity_id, lag(status_reason_cd) OVER w AS from_reason,
           status_reason_cd AS to_reason,
           (epoch_us(updated_at) - lag(epoch_us(updated_at)) OVER w) / 86400e6 AS days
    FROM stays
    WINDOW w AS (PARTITION BY opportunity_id ORDER BY change_id NULLS FIRST)
    QUALIFY row_number() OVER w > 1
)
SELECT from_reason, to_reason, count(*) AS n_transitions,
       count(DISTINCT opportunity_id) AS n_opportunities, avg(days) AS mean_days
FROM moves
GROUP BY from_reason, to_reason
"""


def run_sql_report(table: DataFrame, sql: str, table_name: str) -> DataFrame:
    """Query ``table`` as temp view ``table_name``, show 20 rows and return the full result."""
    spark = table.sparkSession
    table.createTempView(table_name)
    try:
        report = checkpoint(spark.sql(sql))
    finally:
        spark.catalog.dropTempView(table_name)
    report.show(20)
    return report


def profile_columns(table: DataFrame) -> DataFrame:
    """Profile every column in a single scan.

    Reports the type, null count, exact distinct count, top value frequency and max string length.
    """
    fields = table.schema.fields
    column_metadata = create_small_dataframe(
        table.sparkSession,
        (
            {
                "column_name": field.name,
                "at": i,
                "data_type": field.dataType.simpleString(),
            }
            for i, field in enumerate(fields)
        ),
        "column_name string, at int, data_type string",
    )
    renamed = table.toDF(*(f"c{i}" for i in range(len(fields))))
    string_columns = (
        _to_canonical_string(F.col(f"c{i}"), field.dataType)
        for i, field in enumerate(fields)
    )
    unpivoted = renamed.select(
        F.posexplode(F.array(*string_columns)).alias("at", "value")
    )
    is_null = F.col("value").isNull()
    column_stats = (
        unpivoted.groupBy("at", "value")
        .count()
        .groupBy("at")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(is_null, F.col("count"))).alias("n_null"),
            F.count("value").alias("n_distinct"),
            F.max(F.when(~is_null, F.col("count"))).alias("top_count"),
            F.max(F.length("value")).alias("longest"),
        )
    )
    return column_metadata.join(column_stats, "at", "left").selectExpr(
        "column_name",
        "at + 1 AS column_no",
        "data_type",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("n_rows", "n_null", "n_distinct", "top_count")
        ),
        "if(data_type = 'string', longest, NULL) AS max_length",
    )


def opportunity_sql_report(
    spark: SparkSession,
    data_dir: str,
    sql: str = AMOUNT_BY_REASON_AND_MONTH,
    table_name: str = "opportunity",
) -> DataFrame:
    """Run a SQL report on opportunities; by default, roll up amounts by status reason and month."""
    return run_sql_report(read_table(spark, data_dir, "opportunities"), sql, table_name)


def opportunity_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each opportunity column: type, nulls, distinct values, skew and length."""
    return profile_columns(read_table(spark, data_dir, "opportunities"))


def opportunity_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status reason transitions since the snapshot, with mean days in the previous state."""
    columns = ["opportunity_id", "status_reason_cd", "updated_at"]
    snapshot = read_table(spark, data_dir, "opportunities").select(*columns)
    changes = read_table(spark, data_dir, "opportunity_changes").filter(
        "change_op != 'D'"
    )
    changes = changes.select("change_id", *columns).distinct()
    # The snapshot row gets a null change id, which sorts before every change.
    history = changes.unionByName(snapshot, allowMissingColumns=True)

    partition_by = ["opportunity_id"]
    order_by = ["change_id"]
    state = F.struct("status_reason_cd", "updated_at")
    status_runs = scan_runs(
        history,
        partition_by,
        order_by,
        ["status_reason_cd"],
        before=previous_non_null(state),
    )
    transitions = status_runs.filter("before IS NOT NULL")
    duration_micros = F.unix_micros("updated_at") - F.unix_micros("before.updated_at")
    return transitions.groupBy(
        F.col("before.status_reason_cd").alias("from_reason"),
        F.col("status_reason_cd").alias("to_reason"),
    ).agg(
        F.count("*").alias("n_transitions"),
        F.count_distinct("opportunity_id").alias("n_opportunities"),
        F.avg(duration_micros / (SECONDS_PER_DAY * 1e6)).alias("mean_days"),
    )


def _to_canonical_string(value: Column, data_type: DataType) -> Column:
    """Convert values to strings that are equal exactly when the values are equal.

    Timestamps use epoch microseconds because local time strings can be ambiguous.
    """
    if isinstance(data_type, TimestampType):
        return F.unix_micros(value).cast("string")
    if isinstance(data_type, ArrayType | MapType | StructType):
        return F.to_json(value)
    return value.cast("string")

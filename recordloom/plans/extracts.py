"""Database table extracts to Parquet, with control totals to verify completeness.

The source can be any DataFrame, e.g. from :func:`recordloom.sources.database.read_database_table`.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from decimal import Decimal
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordloom.sinks.files import WriteResult, replace_partitions, write_parquet
from recordloom.sinks.filesystem import require_path_absent
from recordloom.sinks.ledger import Ledger, write_report
from recordloom.sources.tables import read_table, create_small_dataframe
from recordloom.workspace import run_concurrently, new_scratch_path

_SLICE_TOTALS_SCHEMA = "slice_no int, n_rows bigint, min_id bigint, max_id bigint, n_amounts bigint, amount_sum string"

ROWS_PER_STATUS_REASON_SQL = """
SELECT status_reason_cd, count(*) AS n_rows, (SELECT count(*) FROM opportunities) AS total_rows
FROM opportunities
GROUP BY status_reason_cd
"""

SLICE_TOTALS_SQL = """
SELECT CAST(10 * (opportunity_id - low) // (high - low + 1) AS INTEGER) AS slice_no,
       count(*) AS n_rows, min(opportunity_id) AS min_id, max(opportunity_id) AS max_id,
       count(amount) AS n_amounts, CAST(sum(amount) AS DECIMAL(24, 2)) AS amount_sum
FROM (SELECT *, CAST(min(opportunity_id) OVER () AS HUGEINT) AS low,
             CAST(max(opportunity_id) OVER () AS HUGEINT) AS high
      FROM opportunities)
GROUP BY slice_no
"""


def extract_table(source: DataFrame, output: str) -> WriteResult:
    """Copy a table in one read, and report its schema and row count. Fails if ``output`` exists."""
    require_path_absent(source.sparkSession, output)
    extract = write_parquet(source, f"{output}/records")
    report = {"schema": dict(source.dtypes), "n_rows": extract.n_rows}
    write_report(source.sparkSession, output, report)
    return extract


def count_rows_by_value(extract: WriteResult, column: str) -> DataFrame:
    """Count rows per column value and in total, using the extract to avoid database load."""
    counts = extract.rows.groupBy(column).agg(F.count("*").alias("n_rows"))
    return counts.withColumn("total_rows", F.lit(extract.n_rows).cast("bigint"))


@dataclass(frozen=True)
class SlicePlan:
    """Equal-width range partitioning of an integer key between its minimum and maximum."""

    key: str
    n_slices: int
    low: int
    high: int

    def slice_no(self) -> Column:
        """Return each row's slice number. Out-of-range keys map to the first or last slice."""
        scaled = (
            F.col(self.key).cast("decimal(20,0)") - Decimal(self.low)
        ) * self.n_slices
        number = F.call_function("div", scaled, F.lit(Decimal(self._width)))
        return F.least(F.greatest(number, F.lit(0)), F.lit(self.n_slices - 1)).cast(
            "int"
        )

    def covering(self, slice_numbers: Sequence[int]) -> Column:
        """Build a filter for the slices from range predicates that can use a database index."""
        key, predicates = F.col(self.key), []
        for number in slice_numbers:
            lower = key >= self._start(number) if number > 0 else key.isNotNull()
            upper = (
                key < self._start(number + 1)
                if number < self.n_slices - 1
                else F.lit(True)
            )
            predicates.append(lower & upper)
        return reduce(operator.or_, predicates)

    @property
    def _width(self) -> int:
        return self.high - self.low + 1

    def _start(self, number: int) -> Decimal:
        """Return the slice's inclusive lower bound as a decimal, since it can overflow 64 bits."""
        return Decimal(
            self.low + (number * self._width + self.n_slices - 1) // self.n_slices
        )


def extract_in_slices(
    source: DataFrame,
    output: str,
    key: str,
    amount: str,
    n_slices: int = 10,
    slices_per_pass: int = 5,
) -> DataFrame:
    """Copy a table by key range and return the control totals of the non-empty slices.

    A slice is complete once its source and target control totals match, including the sum of the
    ``amount`` column. Rerunning the job retries only incomplete slices.
    """
    spark = source.sparkSession
    plan = _load_or_create_slice_plan(
        source, Ledger(spark, f"{output}/plan"), key, n_slices
    )
    ledger = Ledger(spark, f"{output}/slices")
    pending = sorted(set(range(n_slices)) - set(map(int, ledger.finished())))
    for slice_numbers in batched(pending, slices_per_pass):
        _copy_slices(source, output, plan, slice_numbers, amount, ledger)

    totals = [
        {"slice_no": int(number), **ledger.facts(number)}
        for number in ledger.finished()
    ]
    sum_type = source.select(F.sum(amount)).schema[0].dataType
    totals_df = create_small_dataframe(spark, totals, _SLICE_TOTALS_SCHEMA).filter(
        "n_rows > 0"
    )
    return totals_df.withColumn("amount_sum", F.col("amount_sum").cast(sum_type))


def opportunity_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Copy the opportunities table to Parquet and count its rows per status reason."""
    source = read_table(spark, data_dir, "opportunities")
    extract = extract_table(source, output or new_scratch_path(spark, "extract"))
    return count_rows_by_value(extract, "status_reason_cd")


def opportunity_sliced_extract(
    spark: SparkSession, data_dir: str, output: str | None = None, n_slices: int = 10
) -> DataFrame:
    """Copy opportunities in independently retryable key ranges and return their control totals."""
    source = read_table(spark, data_dir, "opportunities")
    output = output or new_scratch_path(spark, "slices")
    return extract_in_slices(source, output, "opportunity_id", "amount", n_slices)


def _load_or_create_slice_plan(
    source: DataFrame, ledger: Ledger, key: str, n_slices: int
) -> SlicePlan:
    """Load the slice plan, or create and save it, so that restarts reuse the same key ranges."""
    if ledger.finished():
        plan = SlicePlan(**ledger.facts("slicing"))
        if (plan.key, plan.n_slices) != (key, n_slices):
            raise ValueError(f"this output was begun with other settings: {plan}")
        return plan
    low, high, n_null = source.agg(
        F.min(key), F.max(key), F.count_if(F.isnull(key))
    ).head()
    if n_null:
        raise ValueError(f"{n_null} rows have no {key} and would belong to no slice")
    plan = SlicePlan(key, n_slices, int(low or 0), int(high or 0))
    ledger.record("slicing", asdict(plan))
    return plan


def _copy_slices(
    source: DataFrame,
    output: str,
    plan: SlicePlan,
    slice_numbers: Sequence[int],
    amount: str,
    ledger: Ledger,
) -> None:
    batch = source.filter(plan.covering(slice_numbers)).withColumn(
        "slice_no", plan.slice_no()
    )
    target = replace_partitions(
        batch, output, "records", "slice_no", slice_numbers
    ).rows
    expected, actual = run_concurrently(
        source.sparkSession,
        lambda: _control_totals(batch, plan.key, amount),
        lambda: _control_totals(
            target.filter(F.col("slice_no").isin(*slice_numbers)), plan.key, amount
        ),
    )
    mismatched = [
        number for number in slice_numbers if expected.get(number) != actual.get(number)
    ]
    for number in slice_numbers:
        if number not in mismatched:
            ledger.record(str(number), actual.get(number, {"n_rows": 0}))
    if mismatched:
        raise RuntimeError(f"the copies of slices {mismatched} differ from the source")


def _control_totals(df: DataFrame, key: str, amount: str) -> dict[int, dict]:
    totals = F.struct(
        F.count("*").alias("n_rows"),
        F.min(key).cast("bigint").alias("min_id"),
        F.max(key).cast("bigint").alias("max_id"),
        F.count(amount).alias("n_amounts"),
        F.sum(amount).cast("string").alias("amount_sum"),
    )
    return {
        number: row.asDict()
        for number, row in df.groupBy("slice_no").agg(totals).collect()
    }

"""Data-quality checks reported as rows: (model, check_name, column_name,
failing_rows, passed).

Row-level checks of one table are fused into a single aggregate, so a suite
of any size scans the table once; uniqueness checks are partially aggregated
group-bys and relationship checks are anti-joins against the parent keys.  A
table that is yet to be stored can have its row-level checks counted by the write.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from farebox.operators.lookups import bounded_broadcast
from farebox.schemas import CHECK_RESULT
from farebox.session import Workspace


class CheckSuite:
    """Declared tests of one table; ``report()`` returns one row per test."""

    def __init__(self, model: str, df: DataFrame):
        self.model = model
        self.df = df
        self._row_checks: list[tuple[str, str, Column]] = []
        self._table_checks: list[DataFrame] = []
        self._counted: list[tuple[str, str, str, int]] = []

    # Row-level checks: ``failing`` is a predicate true for a violating row.
    def failing_when(self, check_name: str, column_name: str, failing: Column) -> "CheckSuite":
        self._row_checks.append((check_name, column_name, failing))
        return self

    def not_null(self, *cols: str) -> "CheckSuite":
        for c in cols:
            self.failing_when("not_null", c, F.col(c).isNull())
        return self

    def accepted_values(self, col: str, values: Iterable[object]) -> "CheckSuite":
        """Non-NULL values outside the list fail; NULL passes."""
        return self.failing_when(
            "accepted_values", col, F.col(col).isNotNull() & ~F.col(col).isin(list(values))
        )

    def non_negative(self, *cols: str) -> "CheckSuite":
        for c in cols:
            self.failing_when("non_negative", c, F.col(c) < 0)
        return self

    def positive(self, *cols: str) -> "CheckSuite":
        for c in cols:
            self.failing_when("positive", c, F.col(c) <= 0)
        return self

    def save(self, ws: Workspace, name: str) -> DataFrame:
        """Store the table and return it read back.

        The row-level checks declared so far are counted in passing, so they cost
        no scan of their own; later checks read the stored table.
        """
        watch = Observation()
        counts = [F.count_if(failing).alias(f"check_{i}") for i, (_, _, failing) in enumerate(self._row_checks)]
        self.df = ws.save(self.df.observe(watch, *counts) if counts else self.df, name)
        found = watch.get if counts else {}
        self._counted += [
            (self.model, check, column, found[f"check_{i}"]) for i, (check, column, _) in enumerate(self._row_checks)
        ]
        self._row_checks = []
        return self.df

    # Table-level checks.
    def _table_check(self, check_name: str, column_name: str, failing_rows: DataFrame) -> "CheckSuite":
        self._table_checks.append(
            failing_rows.select(
                F.lit(self.model).alias("model"),
                F.lit(check_name).alias("check_name"),
                F.lit(column_name).alias("column_name"),
                F.col("failing_rows").cast("bigint").alias("failing_rows"),
            )
        )
        return self

    def unique(self, *cols: str) -> "CheckSuite":
        """Rows whose non-NULL value occurs more than once."""
        for c in cols:
            repeated = (
                self.df.where(F.col(c).isNotNull()).groupBy(c).count().where(F.col("count") > 1)
            )
            self._table_check(
                "unique", c, repeated.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("failing_rows"))
            )
        return self

    def unique_combination(self, cols: Sequence[str]) -> "CheckSuite":
        """Rows belonging to a composite key that occurs more than once."""
        repeated = self.df.groupBy(*cols).count().where(F.col("count") > 1)
        return self._table_check(
            "unique_combination",
            ",".join(cols),
            repeated.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("failing_rows")),
        )

    def relationships(self, col: str, parent: DataFrame, parent_key: str) -> "CheckSuite":
        """Non-NULL values with no parent row."""
        keys = bounded_broadcast(parent.select(F.col(parent_key).alias(col)).distinct())
        orphans = self.df.select(col).where(F.col(col).isNotNull()).join(keys, col, "left_anti")
        return self._table_check("relationships", col, orphans.agg(F.count("*").alias("failing_rows")))

    def custom(self, check_name: str, column_name: str, failing_rows: Column) -> "CheckSuite":
        """A check over the whole table; ``failing_rows`` is an aggregate expression."""
        return self._table_check(check_name, column_name, self.df.agg(failing_rows.alias("failing_rows")))

    def report(self) -> DataFrame:
        parts: list[DataFrame] = []
        if self._counted:
            schema = "model string, check_name string, column_name string, failing_rows bigint"
            parts.append(self.df.sparkSession.createDataFrame(self._counted, schema))
        if self._row_checks:
            structs = [
                F.struct(
                    F.lit(self.model).alias("model"),
                    F.lit(name).alias("check_name"),
                    F.lit(col).alias("column_name"),
                    F.count_if(pred).alias("failing_rows"),
                )
                for name, col, pred in self._row_checks
            ]
            parts.append(self.df.agg(F.array(*structs).alias("r")).select(F.inline("r")))
        parts += self._table_checks
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        out = out.withColumn("passed", F.col("failing_rows") == 0)
        return out.select(*[F.col(f.name).cast(f.dataType) for f in CHECK_RESULT.fields])


def union_reports(reports: Sequence[DataFrame]) -> DataFrame:
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def enforce(report_rows: list, what: str) -> None:
    """Raise if any collected check row failed (used as a gate before a write)."""
    failed = [r for r in report_rows if not r["passed"]]
    if failed:
        names = ", ".join(f"{r['check_name']}({r['column_name']})={r['failing_rows']}" for r in failed)
        raise ValueError(f"{what}: checks failed: {names}")

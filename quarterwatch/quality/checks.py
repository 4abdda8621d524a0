"""Declarative data quality checks, evaluated in a single pass over a table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when


@dataclass(frozen=True)
class TableChecks:
    """Data quality checks for one table.

    ``populated`` names the checks that require at least one row. ``offending_rows`` maps a check name
    to a SQL predicate that no row may match. ``grain`` lists the columns of a unique key.
    ``once_per_series`` maps a check name to a predicate that exactly one row per series must match.
    """

    layer: str
    table: str
    populated: Sequence[str] = ("populated",)
    offending_rows: Mapping[str, str] = field(default_factory=dict)
    grain: Sequence[str] = ()
    once_per_series: Mapping[str, str] = field(default_factory=dict)

    def descriptions(self) -> dict[str, str]:
        """Map each check name to a description of what its ``observed`` value counts."""
        descriptions = dict.fromkeys(self.populated, "rows; at least one is needed")
        descriptions |= {
            name: f"rows where {condition}"
            for name, condition in self.offending_rows.items()
        }
        if self.grain:
            descriptions["unique_grain"] = f"repeated keys of ({', '.join(self.grain)})"
        for name, condition in self.once_per_series.items():
            descriptions[name] = f"series without exactly one row where {condition}"
        return descriptions

    def measure(self, df: DataFrame) -> DataFrame:
        """Return one row per check, with its ``observed`` count and ``passed`` flag."""
        totals_df = self._totals(df).selectExpr(
            "*", *(f"row_count AS {name}" for name in self.populated)
        )
        results_df = totals_df.unpivot(
            [], list(self.descriptions()), "check_name", "observed"
        )
        requires_rows = col("check_name").isin(*self.populated)
        return results_df.select(
            lit(self.layer).alias("layer"),
            lit(self.table).alias("table_name"),
            "check_name",
            "observed",
            when(requires_rows, expr("observed > 0"))
            .otherwise(expr("observed = 0"))
            .alias("passed"),
        )

    def _totals(self, df: DataFrame) -> DataFrame:
        """Aggregate row-level counters by key, then by series, then across the table."""
        conditions = {
            "row_count": "true",
            **self.offending_rows,
            **self.once_per_series,
        }
        keys = dict.fromkeys(
            [*self.grain, *(["series_id"] if self.once_per_series else [])]
        )
        counts_df = df.selectExpr(
            *keys,
            *(
                f"IF({condition}, 1L, 0L) AS {name}"
                for name, condition in conditions.items()
            ),
        )

        def sum_counters(input_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
            counter_columns = [name for name in input_df.columns if name not in keys]
            return input_df.groupBy(*group_by).agg(
                *(
                    expr(f"coalesce(sum({name}), 0) AS {name}")
                    for name in counter_columns
                )
            )

        if self.grain:
            counts_df = sum_counters(counts_df, self.grain).withColumn(
                "unique_grain", expr("int(row_count > 1)")
            )
        if self.once_per_series:
            violation_flags = {
                name: expr(f"int({name} != 1)") for name in self.once_per_series
            }
            counts_df = sum_counters(counts_df, ["series_id"]).withColumns(
                violation_flags
            )
        return sum_counters(counts_df, [])


def is_blank_sql(column: str) -> str:
    return f"coalesce(trim({column}), '') = ''"


def not_null_checks(*columns: str) -> dict[str, str]:
    return {f"{column}_not_null": f"{column} IS NULL" for column in columns}

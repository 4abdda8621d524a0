"""The three standard reports: population statistics, best year per series, and series values with population."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from quarterwatch.plans import gold
from quarterwatch.plans.warehouse import TableProvider

HEADLINE_SERIES = "ZQS000000000"


@dataclass(frozen=True)
class ReportParameters:
    """The year range for question 1, and the series and period for question 3."""

    first_year: int = 2013
    last_year: int = 2018
    series_id: str = HEADLINE_SERIES
    period: str = "Q01"

    def years_used(self, tables: TableProvider) -> DataFrame:
        return filter_population_years(
            tables["population_context"], self.first_year, self.last_year
        )

    def answers(self, tables: TableProvider) -> dict[int, DataFrame]:
        """Answer each question using only the persisted gold tables. Question 3 reads one bucket of the fact table."""
        best_years = tables["annual_metrics"].filter("is_best_year")
        return {
            1: summarize_population(self.years_used(tables)),
            2: best_years.select(
                "series_id", "series_label", "year", "annual_value"
            ).orderBy("series_id"),
            3: build_series_period_report(
                tables["fact_observations"], self.series_id, self.period
            ),
        }

    def report(self, tables: TableProvider) -> DataFrame:
        """Union all answers into one DataFrame, filling missing columns with nulls."""
        answer_dfs = [
            df.withColumn("question", lit(number))
            for number, df in self.answers(tables).items()
        ]
        combined = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), answer_dfs
        )
        detail_cols = (
            "series_id",
            "series_label",
            "year",
            "period",
            "value",
            "population",
            "annual_value",
        )
        summary_cols = ("year_count", "mean_population", "standard_deviation")
        return combined.select("question", *detail_cols, *summary_cols).orderBy(
            "question", "series_id", desc("year")
        )


def filter_population_years(
    population: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Return the reported population for an inclusive range of years, ordered by year."""
    return (
        population.filter(col("year").between(first_year, last_year))
        .select("year", "population")
        .orderBy("year")
    )


def summarize_population(population: DataFrame) -> DataFrame:
    """Return the year count, mean and standard deviation. The years are not a sample, so the divisor is n."""
    return population.selectExpr(
        "count(*) AS year_count",
        "avg(population) AS mean_population",
        "round(stddev_pop(population)) AS standard_deviation",
    )


def build_best_year_report(observations: DataFrame, series: DataFrame) -> DataFrame:
    """Return the year with the largest sum of quarterly values for each series, ordered by series."""
    best_years = gold.with_labels(gold.select_best_years(observations), series)
    return best_years.select(
        "series_id", "series_label", "year", "annual_value"
    ).orderBy("series_id")


def build_series_period_report(
    facts: DataFrame, series_id: str, period: str
) -> DataFrame:
    """Return each year's value and population for the given series and period, latest year first."""
    filtered = facts.filter((col("series_id") == series_id) & (col("period") == period))
    return filtered.select(
        "year", "series_id", "series_label", "period", "value", "population"
    ).orderBy(desc("year"))

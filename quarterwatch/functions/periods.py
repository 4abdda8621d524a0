"""Calendar helpers for period codes: Q01 to Q04 are quarterly, and codes such as A01 are annual."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, make_date

QUARTERS = ("Q01", "Q02", "Q03", "Q04")
PLAUSIBLE_YEARS = (1900, 2100)


def is_quarter(period: str = "period") -> Column:
    return expr(f"{period} IN {QUARTERS}")


def is_plausible_year(year: str = "year") -> Column:
    return col(year).between(*PLAUSIBLE_YEARS)


def period_type(period: str = "period") -> Column:
    """Classify a period as QUARTERLY, ANNUAL or OTHER. Q05, which publishers use for the annual average, is OTHER."""
    return expr(period_type_sql(period))


def period_type_sql(period: str = "period") -> str:
    is_annual = rf"{period} RLIKE r'^A[0-9]+\z'"
    return f"CASE WHEN {period} IN {QUARTERS} THEN 'QUARTERLY' WHEN {is_annual} THEN 'ANNUAL' ELSE 'OTHER' END"


def quarter_number(period: str = "period") -> Column:
    """Return the quarter number (1 to 4), or null for non-quarterly periods."""
    return expr(_quarter_number_sql(period))


def observation_date(
    year: str = "year", period: str = "period", period_type_col: str = "period_type"
) -> Column:
    """Return the first day of the quarter or year, or null for other periods and years outside 1 to 9999."""
    month = f"CASE {period_type_col} WHEN 'ANNUAL' THEN 1 ELSE 3 * {_quarter_number_sql(period)} - 2 END"
    return expr(
        f"CASE WHEN {year} BETWEEN 1 AND 9999 THEN make_date({year}, {month}, 1) END"
    )


def quarter_index(year: str = "year", period: str = "period") -> Column:
    """Return the number of quarters since year 0, so consecutive quarters differ by one."""
    return expr(f"4L * {year} + {_quarter_number_sql(period)} - 1")


def year_from_index(index: str) -> Column:
    """Convert a quarter index to its year."""
    return expr(f"int(floor(({index}) / 4))")


def period_from_index(index: str) -> Column:
    """Convert a quarter index to its period code."""
    return expr(f"concat('Q0', pmod({index}, 4) + 1)")


def date_from_index(index: str) -> Column:
    """Convert a quarter index to the quarter's start date."""
    return make_date(
        year_from_index(index), expr(f"int(3 * pmod({index}, 4) + 1)"), lit(1)
    )


def span_columns(first_index: str, last_index: str) -> list[Column]:
    """Return the start and end year and period columns for a range of quarters."""
    return [
        year_from_index(first_index).alias("start_year"),
        period_from_index(first_index).alias("start_period"),
        year_from_index(last_index).alias("end_year"),
        period_from_index(last_index).alias("end_period"),
    ]


def _quarter_number_sql(period: str) -> str:
    when_clauses = " ".join(
        f"WHEN '{code}' THEN {number}" for number, code in enumerate(QUARTERS, 1)
    )
    return f"CASE {period} {when_clauses} END"

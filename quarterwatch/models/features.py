"""SQL expressions for the scale-invariant features used by the cross-series models.

Features read only a row's value and its history columns, so there is no look-ahead leakage.
"""

from collections.abc import Sequence

from quarterwatch.functions.stats import SPREAD_EPSILON
from quarterwatch.operators.history import lag_column_name, trailing_count_sql
from quarterwatch.operators.scoring import HISTORY_DEPTH


def lagged_change_sql(lag: int) -> str:
    """Return SQL for the quarterly change ``lag`` rows back; 0 gives the current row's change."""
    return f"({lag_column_name(lag) if lag else 'value'} - {lag_column_name(lag + 1)})"


def past_changes_sql() -> list[str]:
    return [lagged_change_sql(lag) for lag in range(1, HISTORY_DEPTH)]


def drift_sql() -> str:
    """Return SQL for the mean of past changes."""
    return _mean_sql(past_changes_sql(), rows_needed=2)


def mean_abs_change_sql() -> str:
    """Return SQL for the mean absolute value of past changes."""
    return _mean_sql([f"abs({change})" for change in past_changes_sql()], rows_needed=2)


def seasonal_mae_sql() -> str:
    """Return SQL for the mean absolute difference between each past change and the change a year earlier."""
    abs_errors = [
        f"abs({lagged_change_sql(lag)} - {lagged_change_sql(lag + 4)})"
        for lag in range(1, HISTORY_DEPTH - 4)
    ]
    return _mean_sql(abs_errors, rows_needed=6)


def median_sql(terms: Sequence[str]) -> str:
    """Return SQL for the lower median of ``terms``, which must not be null."""
    return f"sort_array(array({', '.join(terms)}))[{(len(terms) - 1) // 2}]"


def signed_log_ratio_sql(numerator: str, denominator: str) -> str:
    """Return SQL for the signed log (asinh) of the ratio clipped to [-100, 100]; a null or NaN ratio gives 0."""
    ratio = f"nanvl(coalesce(({numerator}) / ({denominator} + {SPREAD_EPSILON!r}D), 0D), 0D)"
    return f"asinh(greatest(least({ratio}, 100D), -100D))"


def _mean_sql(terms: Sequence[str], rows_needed: int) -> str:
    """Return SQL for the mean of the terms that have enough history.

    The first term needs ``rows_needed`` preceding rows, and each subsequent term needs one more.
    """
    count_sql = f"greatest({trailing_count_sql(HISTORY_DEPTH)} - {rows_needed - 1}, 0)"
    return f"try_divide({' + '.join(f'coalesce({term}, 0D)' for term in terms)}, {count_sql})"

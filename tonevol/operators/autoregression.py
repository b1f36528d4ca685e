"""Per-ticker autoregressive tests: Granger causality and unit roots.

Both compare nested models with up to a few dozen regressors, all fitted by a single QR decomposition.
They run on the clean panel's existing ticker partitioning, and the calendar bounds each series' length.
"""

import math
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tonevol.columns import KEY_COLUMNS
from tonevol.functions.significance import fisher_upper_tail, is_true
from tonevol.operators.frames import add_missing_columns
from tonevol.operators.regression import (
    DEPENDENCE_TOLERANCE,
    MIN_ROWS,
    PERFECTION_TOLERANCE,
)
from tonevol.settings import SIGNIFICANCE

MAX_LAGS = 5
# The 5% critical value of the Dickey-Fuller statistic with an intercept, as a polynomial in 1/n, where
# n is the number of observations (MacKinnon 2010).
CRITICAL_VALUE_COEFFICIENTS = (-2.86154, -2.8903, -4.234, -40.04)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _build_lag_matrix(values: np.ndarray, lags: int) -> np.ndarray:
    """Return a row ``[x[t], x[t-1], ..., x[t-lags]]`` for each value with ``lags`` preceding values."""
    return (
        sliding_window_view(values, lags + 1)[:, ::-1]
        if len(values) > lags
        else np.empty((0, lags + 1))
    )


def _orthogonal_projections(
    regressors: np.ndarray, response: np.ndarray
) -> np.ndarray | None:
    """Return the normalised response's projection onto each regressor, followed by the residual norm.

    Each regressor is orthogonalised against an intercept and the preceding regressors. The squared
    entries from index k onward sum to the residual sum of squares of the fit on the first k regressors.
    Returns None if the regressors are collinear or the fit is perfect.
    """
    columns = np.column_stack([regressors, response])
    if not np.ptp(columns, axis=0).all():
        return None
    centred = columns - columns.mean(axis=0)
    r_factor = np.linalg.qr(centred / np.linalg.norm(centred, axis=0), mode="r")
    *regressor_rss, response_rss = r_factor.diagonal() ** 2
    if (
        min(regressor_rss) > DEPENDENCE_TOLERANCE
        and response_rss > PERFECTION_TOLERANCE
    ):
        return r_factor[:, -1] * np.sign(r_factor.diagonal())
    return None


def granger_f(
    cause: np.ndarray, effect: np.ndarray, lags: int
) -> tuple[int, float | None]:
    """Return the number of complete rows and the F statistic for whether ``cause`` Granger-causes ``effect``."""
    rows = np.hstack([_build_lag_matrix(effect, lags), _build_lag_matrix(cause, lags)])
    rows = rows[~np.isnan(rows).any(axis=1)]
    lagged_values = np.delete(rows, [0, lags + 1], axis=1)
    if (
        len(rows) < MIN_ROWS
        or (projections := _orthogonal_projections(lagged_values, rows[:, 0])) is None
    ):
        return len(rows), None
    return len(rows), np.mean(projections[lags:-1] ** 2) / projections[-1] ** 2 * (
        len(rows) - 2 * lags - 1
    )


def dickey_fuller(values: np.ndarray) -> tuple[int | None, float | None]:
    """Return the number of lagged differences selected by AIC and the t statistic of the lagged level."""

    def build_design(lags: int) -> tuple[np.ndarray, np.ndarray]:
        differences = _build_lag_matrix(np.diff(values), lags)
        return np.column_stack([values[lags:-1], differences[:, 1:]]), differences[:, 0]

    max_lags = math.ceil(12 * (len(values) / 100) ** 0.25)
    if (
        len(values) < MIN_ROWS
        or (projections := _orthogonal_projections(*build_design(max_lags))) is None
    ):
        return None, None
    rss = np.cumsum(projections[::-1] ** 2)[::-1][1:]
    aic = (len(values) - max_lags - 1) * np.log(rss) + 2 * np.arange(max_lags + 1)
    lags = int(aic.argmin())
    regressors, differences = build_design(lags)
    if (
        projections := _orthogonal_projections(regressors[:, ::-1], differences)
    ) is None:
        return None, None
    return lags, projections[-2] / projections[-1] * math.sqrt(
        len(differences) - lags - 2
    )


def _run_test_per_ticker(
    panel: DataFrame,
    columns: Sequence[str],
    test_fn: Callable[[dict[str, np.ndarray]], Iterator[tuple]],
    fields: Mapping[str, str],
) -> DataFrame:
    """Apply ``test_fn`` to each ticker's columns, sorted by date with nulls as NaN, and return its rows."""
    output_schema = pa.schema({"ticker": "string", **fields})

    def apply_test(table: pa.Table) -> pa.Table:
        table = table.sort_by("date")
        results = test_fn({name: table[name].to_numpy() for name in columns})
        output_rows = [(table["ticker"][0].as_py(), *result) for result in results]
        return pa.Table.from_struct_array(
            pa.array(output_rows, pa.struct(output_schema))
        )

    series_df = add_missing_columns(panel, columns).select(
        *KEY_COLUMNS, *[F.col(name).cast("double") for name in columns]
    )
    return series_df.groupBy("ticker").applyInArrow(
        apply_test, from_arrow_schema(output_schema)
    )


def run_granger_tests(
    panel: DataFrame,
    directions: Mapping[str, tuple[str, str]],
    max_lags: int = MAX_LAGS,
) -> DataFrame:
    """Run a Granger causality test for each ticker, named (cause, effect) pair and lag order."""

    def run_tests(series: dict[str, np.ndarray]) -> Iterator[tuple]:
        for direction, (cause, effect) in directions.items():
            for lags in range(1, max_lags + 1):
                yield direction, lags, *granger_f(series[cause], series[effect], lags)

    columns = sorted({name for pair in directions.values() for name in pair})
    fields = {"direction": "string", "lags": "int32", "n": "int64", "f": "double"}
    p_value = fisher_upper_tail(
        F.col("f"), F.col("lags"), F.col("n") - 2 * F.col("lags") - 1
    )
    results_df = _run_test_per_ticker(panel, columns, run_tests, fields).withColumn(
        "p", p_value
    )
    return results_df.withColumn("significant", is_true(F.col("p") < SIGNIFICANCE))


def run_unit_root_tests(panel: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Run the augmented Dickey-Fuller test on the non-null values of each ticker and variable."""

    def run_tests(series: dict[str, np.ndarray]) -> Iterator[tuple]:
        for variable, values in series.items():
            non_null_values = values[~np.isnan(values)]
            yield variable, len(non_null_values), *dickey_fuller(non_null_values)

    fields = {
        "variable": "string",
        "n": "int64",
        "lags": "int32",
        "statistic": "double",
    }
    num_obs = F.col("n") - F.col("lags") - 1
    critical_value = sum(
        coefficient / num_obs**power
        for power, coefficient in enumerate(CRITICAL_VALUE_COEFFICIENTS)
    )
    stationarity_cols = {
        "critical_value": critical_value,
        "stationary": F.col("statistic") < critical_value,
    }
    return _run_test_per_ticker(panel, variables, run_tests, fields).withColumns(
        stationarity_cols
    )

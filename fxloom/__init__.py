"""fxloom: exchange-rate analytics on Apache Spark.

The library turns raw rate snapshots into stored ticks, builds hourly and daily
rate series, forecasts the next hour with Spark MLlib and backtests trading on
those forecasts. Every operator is a function from DataFrames to a DataFrame, so
Catalyst plans the whole chain; clocks, lot sizes and paths are arguments.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send fxloom's functions to Python workers by value.

    Grouped pandas functions (per-currency trees, moving averages, pairwise
    sums) reference helpers of this package. Pickled by value they run on
    executors that do not have fxloom installed, without ``--py-files``.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()

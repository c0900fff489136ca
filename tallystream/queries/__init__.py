"""Entry points for running each job and analysis against a directory of the standard tables.

A query is a function of ``(spark, sf_dir)``, where ``sf_dir`` contains one ``<table>.parquet`` per table.
Jobs write under the shared scratch directory, and streaming jobs read a replay of the stored log. Where
a result can be expressed in plain SQL, the reference SQL (in DuckDB's dialect) is defined next to the
query, and the tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Discover all queries in this package and return them keyed by function name."""
    modules = (
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
    }

"""Reports that run end to end from a directory of raw tables: ``report(spark, data_dir)``.

Reports use the same operators and jobs as the scheduled pipeline but need no prior state, which
suits initial loads, audits and exploration. Those that publish tables accept a ``lake`` and
default to a temporary one. The reference SQL for each report is in ``sql/``.
"""

from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from reckonry.errors import ReckonryError

_REPORT_MODULES = ("state", "serving", "partners", "reconciliation", "lending", "trust")


def get_report(name: str) -> Callable[..., DataFrame]:
    """Look up a report function by name."""
    for module in _REPORT_MODULES:
        report = getattr(import_module(f"{__name__}.{module}"), name, None)
        if getattr(report, "__module__", None) == f"{__name__}.{module}":
            return report
    raise ReckonryError(f"there is no report called {name!r}")

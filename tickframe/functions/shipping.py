"""Shipping Python task code to executors.

Grouped-map stages (``applyInPandas``, ``cogroup``, ``applyInPandasWithState``)
run functions of this package in Python workers. Modules that define such
functions register themselves so that their code travels with the task by
value; executors then need NumPy and pandas but not this package installed.
"""

from __future__ import annotations

import sys


def ship_by_value(module_name: str) -> None:
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])

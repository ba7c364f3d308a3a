"""Shipping the few Python functions that run inside Spark tasks.

Python workers on executors need the code of a pandas UDF. Registering the
defining module for pickling by value sends the function with the task, so
executors run it without this package being installed on them.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

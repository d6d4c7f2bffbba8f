"""Shipping of Python functions that run on executors (pandas batch functions).

Functions of the modules registered here are serialized by value, so executors run them
without having this package installed."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

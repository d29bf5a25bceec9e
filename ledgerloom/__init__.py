"""Retail data audits, business analytics and per-store sales forecasts on Apache Spark."""

import sys

from pyspark import cloudpickle

from ledgerloom.session import build_session
from ledgerloom.settings import Timeline
from ledgerloom.sources.catalog import Catalog

__all__ = ["Catalog", "Timeline", "build_session"]

# Pickle the few functions that run in Python workers by value, so executors do not need this package installed.
# Classes are serialized with all their methods, so keep storage and training code out of classes used in workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

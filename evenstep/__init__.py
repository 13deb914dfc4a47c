"""Resample change-only time series to a fixed interval on Spark."""

import sys

from pyspark import cloudpickle

from evenstep.jobs.processor import Processor
from evenstep.operators.binding import Binding
from evenstep.operators.grid import Grid
from evenstep.operators.incremental import Increment
from evenstep.operators.points import to_points
from evenstep.operators.resample import resample
from evenstep.quality.windows import QualityError, require_sane, sanity_report
from evenstep.sources.files import work_scope
from evenstep.streaming.destination import Destination
from evenstep.streaming.layout import Outlook
from evenstep.streaming.policy import Policy

# Pickle the package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "Binding",
    "Destination",
    "Grid",
    "Increment",
    "Outlook",
    "Policy",
    "Processor",
    "QualityError",
    "require_sane",
    "resample",
    "sanity_report",
    "to_points",
    "work_scope",
]

"""Spark jobs for brand growth studies on retail sales panels.

A study has three stages. *Prepare* screens the sales panel and builds one model input per category
and brand. *Fit* samples several chains of a Bayesian model for every input. *Summarize* aggregates the
draws into an interval per brand and per product. The jobs are in :mod:`panelfit.plans`; the DataFrame
transformations they use are in :mod:`panelfit.operators`.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

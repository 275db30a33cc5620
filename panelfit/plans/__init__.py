"""End-to-end jobs that take sources, settings and folders, and write their results to shared storage.

A study folder holds ``<category>/<brand id>_<name>.R`` inputs alongside their ``.csv`` results, with
lists, reports and tables under ``util/``. Every job can be restarted after an interruption.
"""

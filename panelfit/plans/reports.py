"""Report the records that a job skipped or rejected."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from panelfit.sources.stored_tables import StoredTable

log = logging.getLogger(__name__)

MAX_LOGGED_EXAMPLES = 3


def report_findings(findings: DataFrame, location: str, description: str) -> None:
    """Write all ``findings`` to a table and, if there are any, log a warning with a few examples."""
    examples = (
        StoredTable(findings.sparkSession, location)
        .replace(findings)
        .read()
        .take(MAX_LOGGED_EXAMPLES)
    )
    if examples:
        log.warning(
            "some %s, such as %s; all are listed in %s",
            description,
            [tuple(row) for row in examples],
            location,
        )

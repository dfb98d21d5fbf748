"""Whole jobs: each function takes a SparkSession and the folder holding the tables."""

import datetime as _dt

# Run date used when none is given: the day after the last full day of the delivered history.
DEFAULT_AS_OF = _dt.date(2024, 7, 1)


def reference_sql(name: str) -> str:
    """DuckDB statement of query ``name`` (the ``<name>.sql`` file beside the job code).

    The statements read the tables as views named after them; they state what a query returns
    and serve as an independent check of the Spark plans.
    """
    import os

    with open(os.path.join(os.path.dirname(__file__), f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()

"""Built-in jobs over the tables in ``sources.tables``.

Each job takes a SparkSession and the input directory, and returns a DataFrame. Jobs that write output also
take ``output_dir``. The remaining parameters default to example values. If a job can be expressed in plain
SQL, the equivalent DuckDB query is in ``sql/<job>.sql``, and the tests
compare the two results.
"""

from __future__ import annotations

from importlib import resources


def get_sql_statements() -> dict[str, str]:
    """Return the available reference SQL statements, keyed by job name."""
    files = sorted(
        resources.files(__name__).joinpath("sql").iterdir(), key=lambda file: file.name
    )
    return {file.name.removesuffix(".sql"): file.read_text("utf-8") for file in files}

"""Whole jobs. Each takes a Spark session and the folder of input tables and returns a DataFrame.

`footfall/plans/sql/` holds DuckDB SQL that states, independently of Spark, what several
of these jobs return; the tests compare the two.
"""

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """The DuckDB SQL stating the result of a job, from `sql/<name>.sql`."""
    return (SQL_DIR / f"{name}.sql").read_text()

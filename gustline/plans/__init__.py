"""Query plans: reports, audits, message reports and publishing shapes.

`sql/` holds, for many queries, the same result written as plain SQL over the
tables (DuckDB dialect); tests compare each query with it.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """The plain-SQL statement of query `name`, read from `sql/<name>.sql`."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of the queries that have a plain-SQL statement."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))

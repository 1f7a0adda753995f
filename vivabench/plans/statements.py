"""DuckDB statements that give the same rows as the queries of the same names, for checking results elsewhere.

Queries that read JSON have none, because DuckDB accepts text that is not JSON by the bench's rules.
"""

from importlib import resources


def sql_statements() -> dict[str, str]:
    """The SQL text by query name. It expects the bench tables as views under their own names."""
    files = sorted(resources.files(__package__).iterdir(), key=lambda file: file.name)
    return {
        file.name.removesuffix(".sql"): file.read_text()
        for file in files
        if file.name.endswith(".sql")
    }

"""The warehouse jobs and analyses, as pure functions from DataFrames to a DataFrame."""

import os

_HERE = os.path.dirname(__file__)
_FOLDERS = (_HERE, os.path.join(os.path.dirname(_HERE), "streaming"))


def reference_sql(name: str) -> str:
    """Plain SQL (DuckDB dialect, over the raw tables registered under their names) that states
    what the job of the same name returns; it sits beside the job's code and tests the job."""
    for folder in _FOLDERS:
        path = os.path.join(folder, f"{name}.sql")
        if os.path.exists(path):
            with open(path, encoding="utf-8") as handle:
                return handle.read()
    raise KeyError(name)


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for folder in _FOLDERS for f in os.listdir(folder) if f.endswith(".sql"))

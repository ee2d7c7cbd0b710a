"""Plain-SQL statements of what several queries return.

Each ``NAME.sql`` file states the result of the query of that name over
views ``feedback``, ``feedback_csv`` and ``model_replies``, in a dialect
DuckDB runs. They document the queries and let the tests check the Spark
plans against an independent engine.
"""

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")

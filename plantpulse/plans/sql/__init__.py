"""SQL statements (DuckDB dialect) of the rows that reports return.

Each ``<name>.sql`` file computes the same rows as the report of that name,
over views named after the landed tables.  The test suite compares the Spark
reports with them.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The SQL of ``name``; ``{{other}}`` inside it stands for the query
    ``other``, so that views over a report restate the report once."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    while "{{" in text:
        start = text.index("{{")
        end = text.index("}}", start)
        text = text[:start] + "(\n" + load(text[start + 2:end].strip()) + "\n)" + text[end + 2:]
    return text


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))

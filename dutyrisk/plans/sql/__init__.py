"""Reference SQL of the jobs, for DuckDB over the input tables.

Each file states in plain SQL what one job returns; tests run it beside the
Spark job and compare the results. ``{{name}}`` includes another file's
query, so a statement can build on a shared relation.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def names() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )


def load(name: str) -> str:
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
    return _INCLUDE.sub(lambda m: load(m.group(1)), body).strip()

"""What the jobs compute, restated as plain DuckDB SQL over the input tables.

The statements make no attempt to scale. They are an independent definition that the tests hold the jobs to.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """The SQL in ``<name>.sql``, with every ``${other}`` replaced by that statement as a subquery."""
    text = files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda include: f"(\n{load_statement(include[1])})", text
    )

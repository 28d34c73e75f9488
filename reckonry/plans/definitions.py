"""Reference definitions of each report, written as DuckDB SQL over the raw tables.

The SQL favours obvious correctness over speed: it enumerates all candidate pairs and every day.
Tests compare the Spark plans against it. Each file declares its dependencies in ``-- uses:`` lines:

``name``               include the file under its own name
``alias=name``         include the file as ``alias``, overriding any file with that name
``alias=name@TIME``    as above, but using only the events loaded before a UTC timestamp
"""

import re
from pathlib import Path

from reckonry.sources.topics import UNITS

SQL_FOLDER = Path(__file__).parent / "sql"


def load_sql_definition(name: str, sql_dir: Path = SQL_FOLDER) -> str:
    """Load ``<sql_dir>/<name>.sql`` as one statement, with its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(reference: str) -> None:
        alias, file_stem, cutoff = re.fullmatch(
            r"(?:(\w+)=)?(\w+)(?:@(.+))?", reference
        ).groups()
        if cutoff:
            ctes[alias] = _apply_event_cutoff(
                cutoff, load_sql_definition(file_stem, sql_dir)
            )
        elif (alias or file_stem) not in ctes:
            local_path = sql_dir / f"{file_stem}.sql"
            sql = (
                local_path if local_path.exists() else SQL_FOLDER / local_path.name
            ).read_text()
            for dependency in " ".join(
                re.findall(r"^-- uses:(.*)", sql, re.MULTILINE)
            ).split():
                add_cte(dependency)
            ctes[alias or file_stem] = sql

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}\n"


def _apply_event_cutoff(cutoff: str, sql: str) -> str:
    cutoff_ctes = ", ".join(
        f"{unit}_events AS (FROM {unit}_events WHERE _loaded_at < TIMESTAMP '{cutoff}')"
        for unit in UNITS
    )
    return f"WITH {cutoff_ctes}\nSELECT * FROM ({sql})"

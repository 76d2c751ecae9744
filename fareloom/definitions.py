"""Reference SQL definitions for validating job results against a second engine.

Each ``<name>.sql`` file in the package defines the expected output of that job or relation in
DuckDB SQL, written for clarity rather than scale. Spark never runs these files.

A definition may select from raw tables and other definitions. A name suffix applies the same
definition to different raw rows: ``_before_<YYYYMMDD>`` uses rows extracted before that UTC date,
and ``_with_feed`` uses all raw rows plus the landed feed.
"""

import re
from functools import cache
from pathlib import Path
from string import Template

from fareloom.functions.text import WHITE_SPACE
from fareloom.plans.marts import FACT_COLUMNS
from fareloom.sources.schemas import RAW_TABLES, EXTRACTED_AT

_TABLE_REFERENCE_PATTERN = re.compile(r"(?<=FROM |JOIN )\w+")
_SUFFIXED_NAME_PATTERN = re.compile(
    r"(?P<base>\w+?)(?P<suffix>_with_feed|_before_(?P<day>\d{8}))"
)
_DECLARED_COLUMNS = ", ".join(
    f"('{table.name}', '{column}', '{data_type}', {column == table.key})"
    for table in RAW_TABLES.values()
    for column, data_type in table.columns.items()
)
_PLACEHOLDERS = {
    "white_space": " || ".join(f"chr({ord(character)})" for character in WHITE_SPACE),
    "fact_columns": ", ".join(FACT_COLUMNS),
    "declared_columns": (
        f"(VALUES {_DECLARED_COLUMNS}) raw_columns(table_name, column_name, data_type, is_key)"
    ),
}


@cache
def _load_sql_files() -> dict[str, str]:
    files = sorted(Path(__file__).parent.rglob("*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def defined_names() -> list[str]:
    """Return the names of all jobs and relations with a SQL definition."""
    return list(_load_sql_files())


def _get_query(name: str) -> str | None:
    """Return the query for ``name``, or None for a raw table or a name local to one definition."""
    suffix_match = _SUFFIXED_NAME_PATTERN.fullmatch(name)
    if name in _load_sql_files() or not suffix_match:
        return _load_sql_files().get(name)
    base, suffix, day = suffix_match.groups()
    if base in RAW_TABLES:
        return f"FROM {base} WHERE strftime({EXTRACTED_AT} AT TIME ZONE 'UTC', '%Y%m%d') < '{day}'\n"
    known_names = {*_load_sql_files(), *RAW_TABLES}
    return _TABLE_REFERENCE_PATTERN.sub(
        lambda match: match[0] + suffix * (match[0] in known_names),
        _load_sql_files()[base],
    )


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, followed by ``name``."""
    dependencies = filter(
        _get_query, _TABLE_REFERENCE_PATTERN.findall(_get_query(name))
    )
    return list(
        dict.fromkeys(
            [*(cte for dep in dependencies for cte in _resolve_dependencies(dep)), name]
        )
    )


def sql_definition(name: str) -> str:
    """Build a self-contained SQL statement that computes ``name`` from the raw tables."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_get_query(cte)})" for cte in _resolve_dependencies(name)
    )
    return Template(f"WITH {ctes}\nSELECT * FROM {name}").safe_substitute(_PLACEHOLDERS)

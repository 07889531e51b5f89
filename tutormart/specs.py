"""SQL specs: DuckDB reference queries that define the expected output of the jobs.

Each package stores its specs in its ``sql`` directory. They favor clarity over scalability, and the
tests compare every job with its spec. A spec references raw tables and other specs by name; the
``until(name, '<time>')`` macro evaluates a spec over the rows extracted at or before that time.
"""

import re
from functools import cache
from pathlib import Path

_RELATION = re.compile(r"\b(?:FROM|JOIN) (\w+)")
_RAW_TABLE = re.compile(r"\b(FROM|JOIN) (raw_\w+)")
_UNTIL = re.compile(r"\buntil\((\w+), ('[^']+')\)")


def has_spec(name: str) -> bool:
    """Return whether the named spec exists. Estimates and fitted models have none."""
    return name in _load_statements()


def build_spec_sql(name: str) -> str:
    """Build the query for the named spec, including its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_UNTIL.sub(_expand_until_macro, _load_statements()[cte_name])})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        relation
        for relation in _RELATION.findall(_load_statements()[name])
        if relation in _load_statements()
    ]
    return list(
        dict.fromkeys(
            [*(n for dep in direct_deps for n in _resolve_dependencies(dep)), name]
        )
    )


def _expand_until_macro(call: re.Match) -> str:
    name, as_of = call.groups()
    replacement = rf"\1 (SELECT * FROM \2 WHERE extracted_at <= TIMESTAMP {as_of})"
    return f"({_RAW_TABLE.sub(replacement, build_spec_sql(name))})"

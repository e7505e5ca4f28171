"""DuckDB SQL reference implementations of the jobs under the default study.

The queries are written for clarity, not scale, and share no code with the jobs. They document
the business rules, and the tests compare each job with its query. A file can reference other
queries by name after declaring them on its first line: `-- uses: income_by_zone, rent_by_zone`.
"""

import re
from importlib import resources
from string import Template

from zonetide.study import DEFAULT_STUDY

_SPACE = r"[\pZ\t-\r\x85]+"

# Macros available in the SQL files, invoked as in `clean_text[nombre]`.
_MACROS = {
    "clean_text": f"nullif(nullif(regexp_replace({{}}, '^{_SPACE}|{_SPACE}$', '', 'g'), ''), "
    "'Desconegut')",
    "clean_int": "nullif({}, -1)",
    "clean_double": "nullif(nullif({}, -1), 'nan'::DOUBLE)",
    "round2": "(round_even(({}) * 100, 0) / 100 + 0)",
}


def names() -> list[str]:
    """Return the sorted names of all reference queries."""
    files = resources.files(__name__).iterdir()
    return sorted(
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    )


def _collect_ctes(name: str, ctes: dict[str, str]) -> None:
    sql = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    if uses_match := re.match(r"-- uses: (.*)", sql):
        for dependency in uses_match[1].split(", "):
            _collect_ctes(dependency, ctes)
    ctes[name] = sql


def build_query(name: str, years: tuple[int, int] = DEFAULT_STUDY.period) -> str:
    """Build a complete query that reads from views named after the data directory's tables."""
    ctes: dict[str, str] = {}
    _collect_ctes(name, ctes)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    template = Template(f"WITH {cte_definitions}\nSELECT * FROM {name}")
    return re.sub(
        rf"\b({'|'.join(_MACROS)})\[([^\]]*)\]",
        lambda match: _MACROS[match[1]].format(match[2]),
        template.substitute(min_year=years[0], max_year=years[1]),
    )

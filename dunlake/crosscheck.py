"""Reference implementations in plain DuckDB SQL, used by the tests to cross-check results.

Each statement has its own file next to the code it checks. Files in a ``sql`` folder are queries and may
reference each other as tables. Those with ``TABLE`` in their name are templates, rendered once per source table.
Files in a ``macros`` folder are expressions, called as ``@name(column, ...)``.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path
from string import Template

from pyspark.sql.types import StringType

from dunlake.catalog import COLUMNS, KEYS, TABLES, get_record_schema

_PACKAGE = Path(__file__).parent
_LOWERCASE_COLUMN_PATTERN = re.compile(
    "statut|email|categorie|segment|type|genre|etat|mode"
)
_AMOUNT_RULES = {
    "echeanciers": "coalesce(@as_fine_amount(montant) >= 0, false)",
    "mouvements_financiers": "coalesce(montant >= 0 AND isfinite(montant), false)",
}


def _build_template_params(table: str) -> dict[str, str]:
    string_cols = [
        field.name
        for field in get_record_schema(table)
        if field.dataType == StringType()
    ]
    clean_exprs = {
        name: (
            f"lower(@clean({name}))"
            if _LOWERCASE_COLUMN_PATTERN.search(name)
            else f"@clean({name})"
        )
        for name in string_cols
    }
    return {
        "table": table,
        "key": KEYS[table],
        "columns": ", ".join(COLUMNS[table]),
        "text_columns": ", ".join(string_cols),
        "cleaned": ", ".join(
            f"{clean_exprs.get(name, name)} AS {name}" for name in COLUMNS[table]
        ),
        "hashed": ", ".join(
            name if name in string_cols else f"@double_text({name})"
            for name in sorted(COLUMNS[table])
        ),
        "from_json": ", ".join(
            f"try_cast(record ->> '{name}' AS {'VARCHAR' if name in string_cols else 'DOUBLE'}) AS {name}"
            for name in COLUMNS[table]
        ),
        "valid_amount": _AMOUNT_RULES.get(table, "true"),
    }


class SqlRegistry:
    """Registry of named SQL queries loaded from the package and any ``extra_dirs``."""

    def __init__(self, *extra_dirs: Path):
        self._macros = {
            path.stem: path.read_text("utf-8")
            for path in _PACKAGE.glob("**/macros/*.sql")
        }
        self._queries = {}
        for path in (
            path
            for folder in (_PACKAGE, *extra_dirs)
            for path in folder.glob("**/sql/*.sql")
        ):
            sql = path.read_text("utf-8")
            if "TABLE" not in path.stem:
                self._queries[path.stem] = sql
                continue
            names = [path.stem.replace("TABLE", table) for table in TABLES]
            for name, table in zip(names, TABLES):
                self._queries[name] = Template(sql).substitute(
                    _build_template_params(table)
                )
            self._queries[path.stem.replace("TABLE", "all")] = " UNION ALL ".join(
                f"FROM {name}" for name in names
            )

    def __contains__(self, name: str) -> bool:
        return name in self._queries

    def complete(self, name: str) -> str:
        """Render the named query with its dependencies as CTEs, so it needs only bronze tables and ``api_pages``."""
        dependencies, pending = {}, [name]
        while pending:
            query = pending.pop()
            tokens = re.findall(
                r"\w+", re.sub(r"--.*|'[^']*'", "", self._queries[query])
            )
            dependencies[query] = sorted(
                {token for token in tokens if token in self._queries} - {query}
            )
            pending += [dep for dep in dependencies[query] if dep not in dependencies]
        ctes = [
            f"{query} AS (\n{self._queries[query]})"
            for query in TopologicalSorter(dependencies).static_order()
        ]
        return self._expand("WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}")

    def _expand(self, sql: str) -> str:
        def expand_macro(match: re.Match) -> str:
            arguments = dict(zip("xy", match[2].split(", ")))
            return f"({self._expand(Template(self._macros[match[1]]).safe_substitute(arguments))})"

        return re.sub(r"@(\w+)\(([\w., ]+)\)", expand_macro, sql)

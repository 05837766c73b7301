"""DuckDB statements that state what the operators compute, used to check them.

`clean_ledger.sql` defines the clean ledger, clean budget, normal rows and
default slice as common table expressions over the raw relations
`expense_lines` and `budget_plan`; each `<query>.sql` file beside it holds
the rest of one statement (further CTEs starting with a comma, then the
final SELECT).
"""

from __future__ import annotations

import os

_HERE = os.path.join(os.path.dirname(__file__), "sql")
def _read(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def clean_ledger_ctes(source: str = "expense_lines", prefix: str = "") -> str:
    """The clean-ledger CTEs over `source`, their names prefixed by `prefix`."""
    text = _read("clean_ledger").replace("@", prefix)
    if source != "expense_lines":
        text = text.replace("FROM expense_lines", f"FROM {source}")
    return text


MERGED_SOURCE = "(SELECT * FROM expense_lines UNION ALL SELECT * FROM expense_corrections)"


def statement(name: str) -> str:
    """The complete DuckDB statement for a query."""
    body = _read(name)
    if "-- uses: merged" in body:
        return "WITH " + clean_ledger_ctes() + ",\n" + clean_ledger_ctes(MERGED_SOURCE, "m_") + body
    return "WITH " + clean_ledger_ctes() + body


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql") and f != "clean_ledger.sql")

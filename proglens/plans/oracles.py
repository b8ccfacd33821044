"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each `sql/<job>.sql` file computes the job's result from the raw tables
registered as views under their own names. A `{reps}` placeholder expands to
the shared common-table-expression prefix in `sql/_reps.sql` (representative
records, prior-year pairs and progress flags) and `{corr}` to `sql/_corr.sql`
(corrections applied, the 2019 indicator students and published schools). The test suite runs both sides
and compares them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _prefix(name: str) -> str:
    lines = (SQL_DIR / f"_{name}.sql").read_text().splitlines()
    return "\n".join(line for line in lines if not line.startswith("--"))


def oracle_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    for part in ("reps", "corr", "load"):
        if "{" + part + "}" in text:
            text = text.replace("{" + part + "}", _prefix(part))
    return text


def oracle_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


ORACLES = {name: oracle_sql(name) for name in oracle_names()}

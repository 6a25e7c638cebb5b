"""Chain named SQL steps into one ``WITH`` statement.

The operators keep, beside their Spark code, plain SQL that states what each
step returns over the landed tables (registered as views under their table
names).  Tests run that SQL in DuckDB and compare it with the Spark result.
"""

from __future__ import annotations

Steps = list[tuple[str, str]]


def chain(*step_lists: Steps) -> Steps:
    """Concatenate step lists, keeping the first occurrence of each name."""
    seen, out = set(), []
    for steps in step_lists:
        for name, sql in steps:
            if name not in seen:
                seen.add(name)
                out.append((name, sql))
    return out


def sql_with(steps: Steps, final: str) -> str:
    """``WITH step1 AS (...), step2 AS (...) <final>``."""
    if not steps:
        return final
    body = ",\n".join(f"{name} AS (\n{sql.strip()}\n)" for name, sql in steps)
    return f"WITH {body}\n{final.strip()}"

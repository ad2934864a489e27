"""Key and value checks that decide whether a load may be published.

A load is rejected whole when a sales element has a missing or unreadable
quantity or total, a roster row has a missing or unreadable rID or
commission, or a rep number is kept in two roster files.  The checks
return the offending rows as DataFrames; ``assert_loadable`` raises with
their counts and those DataFrames, which hold every offending row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class LoadRejected(RuntimeError):
    """Raised when a load breaks a key or value rule; nothing is published.

    ``problems`` gives, for each broken rule, the number of offending rows and
    a DataFrame of all of them, to be shown or written as the caller likes.
    """

    def __init__(self, problems: dict[str, tuple[int, DataFrame]]):
        self.problems = problems
        self.summary = "; ".join(f"{name}: {count} row(s)" for name, (count, _) in problems.items())
        super().__init__(f"load rejected -- {self.summary}")


@dataclass
class Check:
    name: str
    rows: DataFrame


def primary_key_violations(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Keys held by more than one row; NULL is an ordinary key value."""
    return df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def run_checks(checks: list[Check]) -> dict[str, tuple[int, DataFrame]]:
    """The checks that find rows: how many, and the rows."""
    counted = {check.name: (check.rows.count(), check.rows) for check in checks}
    return {name: found for name, found in counted.items() if found[0]}


def any_violation(checks: list[Check]) -> bool:
    """Whether any check finds a row: one job over all checks, stopping at the first row."""
    if not checks:
        return False
    flags = [c.rows.select(F.lit(c.name).alias("check")) for c in checks]
    union = flags[0]
    for f in flags[1:]:
        union = union.unionByName(f)
    return bool(union.limit(1).collect())


def assert_loadable(checks: list[Check]) -> None:
    """Raise ``LoadRejected`` with counts and rows when any check finds rows."""
    if not any_violation(checks):
        return
    problems = run_checks(checks)
    if problems:
        raise LoadRejected(problems)

"""Claim quality rules.

A rule is a name and a boolean Column.  Every rule is wrapped so that a
comparison with NULL gives false rather than NULL: a row with an unknown value
is never silently dropped by ``where(rule)`` and ``where(~rule)`` alike.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlake.functions.text import is_blank


@dataclass(frozen=True)
class Rule:
    name: str
    condition: Column

    def flag(self) -> Column:
        return F.coalesce(self.condition, F.lit(False))


def negative_paid(paid: str = "paid_amount") -> Rule:
    """Paid below zero; zero, NaN and NULL pass."""
    return Rule("negative_paid_amount", F.col(paid) < 0)


def invalid_discharge(discharge: str = "discharge_date", service: str = "service_date") -> Rule:
    """Discharge present and before the service date, for any claim type."""
    return Rule("invalid_discharge_date", F.col(discharge) < F.col(service))


def missing_diagnosis(code: str = "diagnosis_code", blank: bool = False) -> Rule:
    """Diagnosis code NULL; with ``blank`` also empty after stripping."""
    cond = is_blank(code) if blank else F.col(code).isNull()
    return Rule("missing_diagnosis_code", cond)


def quarantine_rules() -> list[Rule]:
    """The rules that send a deduplicated claim to quarantine, in reason order."""
    return [negative_paid(), invalid_discharge()]


def any_failed(rules: list[Rule]) -> Column:
    out = F.lit(False)
    for r in rules:
        out = out | r.flag()
    return out


def failed_reasons(rules: list[Rule], sep: str = ";") -> Column:
    """Names of the failed rules, in rule order, joined by ``sep``."""
    return F.concat_ws(sep, *[F.when(r.flag(), F.lit(r.name)) for r in rules])

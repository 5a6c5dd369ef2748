"""Data-quality rules as column predicates.

Each rule is a boolean column that is never null: a null or NaN input fails
the rule, so a rule can be used directly in ``filter`` on batch or stream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def valid_amount(amount: str = "TransactionAmt") -> Column:
    """Amount is a positive number; null and NaN fail (Spark orders NaN above 0)."""
    c = F.col(amount)
    # Never null: a null amount makes the first term false. Written without
    # coalesce so the comparison pushes down into Parquet scans.
    return c.isNotNull() & ~F.isnan(c) & (c > 0)


def valid_card(card: str = "card1") -> Column:
    """The card is known."""
    return F.col(card).isNotNull()


def has_email_domain(domain: str = "P_emaildomain") -> Column:
    """A purchaser domain is present; an empty string counts as present."""
    return F.col(domain).isNotNull()


@dataclass(frozen=True)
class Rule:
    name: str
    action: str  # "drop" removes failing rows, "warn" only counts them
    predicate: Column


def transaction_rules() -> list[Rule]:
    """The three rules of the clean transaction table, in report order."""
    return [
        Rule("valid_amount", "drop", valid_amount()),
        Rule("valid_card", "drop", valid_card()),
        Rule("has_email_domain", "warn", has_email_domain()),
    ]


def drop_rules_predicate(rules: list[Rule] | None = None) -> Column:
    """Conjunction of the rules whose action is ``drop``."""
    rules = rules if rules is not None else transaction_rules()
    pred = F.lit(True)
    for rule in rules:
        if rule.action == "drop":
            pred = pred & rule.predicate
    return pred

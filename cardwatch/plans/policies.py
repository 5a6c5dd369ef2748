"""Policy-rule jobs: card testing, rings and account takeover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators import behavior, policies
from cardwatch.plans.workspace import Workspace


def _bursts(ws: Workspace) -> DataFrame:
    return ws.memo("bursts", lambda: policies.small_txn_velocity(ws.silver()))


def _outliers(ws: Workspace) -> DataFrame:
    return policies.amount_outliers(ws.enriched())


def _seen(ws: Workspace) -> DataFrame:
    return ws.memo("first_seen", lambda: policies.first_seen(ws.silver()))


def _card_testing(ws: Workspace) -> DataFrame:
    return policies.card_testing_flags(_bursts(ws), ws.card_graph(), ws.large_components())


def _takeover(ws: Workspace) -> DataFrame:
    return policies.takeover_flags(_outliers(ws), _seen(ws), ws.silver())


def _burst_purchase(ws: Workspace) -> DataFrame:
    return policies.burst_then_purchase(ws.silver(), _bursts(ws))


def _rule_outputs(ws: Workspace) -> dict[str, DataFrame]:
    """Every rule's output; tables shared by several rules are built once."""
    return {
        "card_testing": _card_testing(ws),
        "burst": _bursts(ws),
        "takeover": _takeover(ws),
        "outlier": _outliers(ws),
        "burst_purchase": _burst_purchase(ws),
    }


def rolling_card_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leak-free statistics of each transaction's earlier rows on the card."""
    return behavior.rolling_card_behavior(Workspace.of(spark, data_dir).silver())


def rolling_behavior_windowed(spark: SparkSession, data_dir: str, seconds: int = 30 * 86_400) -> DataFrame:
    """Statistics of the card's transactions in the 30 days before each one."""
    return behavior.rolling_card_behavior(Workspace.of(spark, data_dir).silver(), seconds)



def small_txn_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Small charges completing a burst of three within ten minutes on a card."""
    return _bursts(Workspace.of(spark, data_dir))


def card_testing_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts on cards in unusually large linked components."""
    return _card_testing(Workspace.of(spark, data_dir))


def ring_escalation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses and device fingerprints shared by two or more bursting cards."""
    ws = Workspace.of(spark, data_dir)
    return policies.ring_escalation(ws.silver(), _bursts(ws), ws.table("txn_identity"))


def card_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct categories, addresses and domains on the card in the past hour."""
    return policies.card_fanout(Workspace.of(spark, data_dir).silver())


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts more than three deviations above the card mean."""
    return _outliers(Workspace.of(spark, data_dir))


def first_seen_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions using a domain or address new for the card."""
    return _seen(Workspace.of(spark, data_dir))


def takeover_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outliers on a new email domain, routed to review."""
    return _takeover(Workspace.of(spark, data_dir))


def burst_then_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large purchases within thirty minutes after a burst on the card."""
    return _burst_purchase(Workspace.of(spark, data_dir))


def shared_address_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards starting on an address within 48 hours of other cards."""
    return policies.shared_address_cards(Workspace.of(spark, data_dir).silver())


def repeat_large_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large purchases repeating earlier large ones in the same category."""
    return policies.repeat_large_purchases(Workspace.of(spark, data_dir).enriched())


def policy_flags_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every silver transaction hit by any rule, with a flag per rule."""
    ws = Workspace.of(spark, data_dir)
    return policies.policy_flags_union(_rule_outputs(ws), ws.silver())


def rule_precision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged rows, fraud, precision and recall per rule."""
    ws = Workspace.of(spark, data_dir)
    flags = policies.policy_flags_union(_rule_outputs(ws), ws.silver())
    return policies.rule_precision_report(flags, ws.silver())


def ring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards, bursting cards and fraud share of each large component."""
    ws = Workspace.of(spark, data_dir)
    return policies.ring_report(ws.large_components(), ws.card_graph(), _bursts(ws), ws.silver())


def device_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct device fingerprints on the card in the hour before each transaction."""
    ws = Workspace.of(spark, data_dir)
    return policies.device_fanout(ws.silver(), ws.table("txn_identity"))

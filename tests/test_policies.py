"""Policy rules on hand-built card histories, including window edges."""

from __future__ import annotations

from cardwatch.operators import behavior, policies


def silver(spark, rows):
    # Made-up card activity for the test: (id, card, time, amount, address, domain, category).
    return spark.createDataFrame(rows, "TransactionID long, card1 long, TransactionDT long, "
                                       "TransactionAmt double, addr1 long, P_emaildomain string, "
                                       "merchant_category string, isFraud int")


def test_burst_window_includes_both_edges_and_five_dollars_is_not_small(spark):
    df = silver(spark, [(1, 7, 0, 1.0, 1, "a", "x", 0), (2, 7, 300, 2.0, 1, "a", "x", 0),
                        (3, 7, 600, 3.0, 1, "a", "x", 0), (4, 7, 601, 5.0, 1, "a", "x", 0),
                        (5, 8, 0, 1.0, 1, "a", "x", 0), (6, 8, 601, 1.0, 1, "a", "x", 0),
                        (7, 8, 1202, 1.0, 1, "a", "x", 0)])
    out = {r.TransactionID: r.small_count_10m for r in policies.small_txn_velocity(df).collect()}
    assert out == {3: 3}


def test_burst_then_purchase_excludes_same_instant(spark):
    df = silver(spark, [(1, 7, 0, 1.0, 1, "a", "x", 0), (2, 7, 10, 1.0, 1, "a", "x", 0),
                        (3, 7, 20, 1.0, 1, "a", "x", 0), (4, 7, 20, 150.0, 1, "a", "x", 0),
                        (5, 7, 1820, 150.0, 1, "a", "x", 0), (6, 7, 1821, 150.0, 1, "a", "x", 0)])
    bursts = policies.small_txn_velocity(df)
    out = {r.TransactionID: r.seconds_after for r in policies.burst_then_purchase(df, bursts).collect()}
    assert out == {5: 1800}


def test_windows_span_bucket_boundaries(spark):
    day = 86_400
    rows = [(1, 7, day - 100, 1.0, 1, "a", "x", 0), (2, 7, day - 50, 1.0, 1, "a", "x", 0),
            (3, 7, day + 10, 1.0, 1, "b", "y", 0)]
    df = silver(spark, rows)
    assert {r.TransactionID for r in policies.small_txn_velocity(df).collect()} == {3}
    fan = {r.TransactionID: (r.n_categories, r.n_domains) for r in policies.card_fanout(df).collect()}
    assert fan[3] == (2, 2)
    roll = {r.TransactionID: (r.prior_txn_count, r.prior_avg_amt) for r in
            behavior.rolling_card_behavior(df, bucket_seconds=60).collect()}
    assert roll == {1: (0, None), 2: (1, 1.0), 3: (2, 1.0)}


def test_first_seen_and_shared_address(spark):
    df = silver(spark, [(1, 7, 0, 10.0, 5, "a", "x", 0), (2, 7, 0, 10.0, 6, "b", "x", 0),
                        (3, 7, 50, 10.0, 5, "c", "x", 0), (4, 9, 100, 10.0, 5, None, "x", 0),
                        (5, 9, 200_000, 10.0, 6, None, "x", 0)])
    seen = {r.TransactionID: (r.new_domain, r.new_address) for r in policies.first_seen(df).collect()}
    assert seen == {1: (False, False), 2: (False, False), 3: (True, False),
                    4: (False, False), 5: (False, True)}
    shared = {(r.card1, r.addr1): r.other_cards for r in policies.shared_address_cards(df).collect()}
    assert shared == {(9, 5): 1}


def test_repeat_large_purchases_gap(spark):
    df = silver(spark, [(1, 7, 0, 100.0, 1, "a", "tv", 0), (2, 7, 50, 100.0, 1, "a", "tv", 0),
                        (3, 7, 90, 100.0, 1, "a", "tv", 0), (4, 7, 95, 1.0, 1, "a", "tv", 0)]
                + [(10 + i, 7, 100 + i, 1.0, 1, "a", "tv", 0) for i in range(6)])
    enriched = behavior.enrich_transactions(df, behavior.card_behavior(df))
    out = {r.TransactionID: (r.prior_large, r.gap_seconds)
           for r in policies.repeat_large_purchases(enriched).collect()}
    assert out == {2: (1, 50), 3: (2, 40)}

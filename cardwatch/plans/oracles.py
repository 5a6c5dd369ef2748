"""SQL (DuckDB dialect) stating the rows each batch job must return.

Each constant is a complete query over the input tables registered as views
under their own names; the test suite runs it in DuckDB and compares the
rows with the Spark job's. Shared steps are written once as CTE text and
composed, so every query reads only the input tables.
"""

# First arrival per transaction id (earliest landing; the remaining fields only
# make the choice among distinct rows landed at the same instant deterministic).
_DEDUP = """
deduplicated AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY TransactionID
      ORDER BY landed_at, TransactionDT NULLS FIRST, TransactionAmt NULLS FIRST,
               ProductCD NULLS FIRST, card1 NULLS FIRST, card4 NULLS FIRST, card6 NULLS FIRST,
               addr1 NULLS FIRST, addr2 NULLS FIRST, dist1 NULLS FIRST,
               P_emaildomain NULLS FIRST, R_emaildomain NULLS FIRST,
               merchant_category NULLS FIRST, isFraud NULLS FIRST) AS rn
    FROM txn_landing WHERE TransactionID IS NOT NULL)
  WHERE rn = 1)"""

_SILVER = _DEDUP + """,
silver AS (
  SELECT * FROM deduplicated
  WHERE TransactionAmt > 0 AND NOT isnan(TransactionAmt) AND card1 IS NOT NULL)"""

_BEHAVIOR = _SILVER + """,
behavior AS (
  SELECT card1, count(*) AS txn_count,
         CAST(sum(CAST(TransactionAmt AS DECIMAL(28,8))) AS DOUBLE) / count(TransactionAmt) AS avg_amt,
         stddev_samp(TransactionAmt) AS stddev_amt
  FROM silver GROUP BY card1)"""

_ENRICHED = _BEHAVIOR + """,
enriched AS (
  SELECT s.*, b.txn_count, b.avg_amt, b.stddev_amt
  FROM silver s LEFT JOIN behavior b USING (card1))"""

_EDGES = _ENRICHED + """,
one_way AS (
  SELECT 'card_' || CAST(card1 AS VARCHAR) AS a, 'addr_' || CAST(addr1 AS VARCHAR) AS b FROM silver
  UNION
  SELECT 'card_' || CAST(card1 AS VARCHAR), 'email_' || P_emaildomain FROM silver),
edges AS (
  SELECT a AS src, b AS dst FROM one_way WHERE a IS NOT NULL AND b IS NOT NULL
  UNION
  SELECT b, a FROM one_way WHERE a IS NOT NULL AND b IS NOT NULL),
vertices AS (SELECT DISTINCT src AS id FROM edges)"""

# Twelve synchronous rounds of minimum-label propagation from own ids.
_ROUNDS = _EDGES + """,
rounds AS (
  SELECT * FROM (
    WITH RECURSIVE r(round, id, label) AS (
      SELECT 0, id, id FROM vertices
      UNION ALL
      SELECT round, id, min(label) FROM (
        SELECT r.round + 1 AS round, r.id, r.label FROM r WHERE r.round < 12
        UNION ALL
        SELECT r.round + 1, e.dst, r.label FROM r JOIN edges e ON e.src = r.id WHERE r.round < 12)
      GROUP BY round, id)
    SELECT * FROM r)),
fixed_labels AS (SELECT id, label FROM rounds WHERE round = 12),
fixed_card_graph AS (
  SELECT CAST(substr(l.id, 6) AS BIGINT) AS card1, l.label AS component_id, z.component_size
  FROM fixed_labels l
  JOIN (SELECT label, count(*) AS component_size FROM fixed_labels GROUP BY label) z USING (label)
  WHERE l.id LIKE 'card\\_%' ESCAPE '\\')"""

# Converged components: every vertex reachable from a vertex shares its label.
_COMPONENTS = _ROUNDS + """,
reach AS (
  SELECT * FROM (
    WITH RECURSIVE reach(id, label) AS (
      SELECT id, id FROM vertices
      UNION
      SELECT e.dst, r.label FROM reach r JOIN edges e ON e.src = r.id)
    SELECT * FROM reach)),
components AS (SELECT id, min(label) AS component_id FROM reach GROUP BY id),
card_graph AS (
  SELECT CAST(substr(c.id, 6) AS BIGINT) AS card1, c.component_id, z.component_size
  FROM components c
  JOIN (SELECT component_id, count(*) AS component_size FROM components GROUP BY component_id) z
    USING (component_id)
  WHERE c.id LIKE 'card\\_%' ESCAPE '\\'),
cutoff AS (
  SELECT quantile_cont(component_size, 0.95) AS cutoff
  FROM (SELECT DISTINCT component_id, component_size FROM card_graph)),
large AS (
  SELECT DISTINCT g.component_id, g.component_size, c.cutoff
  FROM card_graph g, cutoff c WHERE g.component_size > c.cutoff)"""

_FEATURES = _ROUNDS + """,
features AS (
  SELECT e.TransactionID, e.card1, e.TransactionAmt, e.avg_amt, e.stddev_amt,
         CAST(coalesce(g.component_size, 1) AS BIGINT) AS component_size
  FROM enriched e LEFT JOIN fixed_card_graph g USING (card1))"""

_POLICIES = _COMPONENTS + """,
bursts AS (
  SELECT * FROM (
    SELECT TransactionID, card1, TransactionDT,
           count(*) OVER (PARTITION BY card1 ORDER BY TransactionDT
                          RANGE BETWEEN 600 PRECEDING AND CURRENT ROW) AS small_count_10m
    FROM silver WHERE TransactionAmt < 5)
  WHERE small_count_10m >= 3),
outliers AS (
  SELECT TransactionID, card1, TransactionAmt, avg_amt, stddev_amt,
         TransactionAmt / avg_amt AS amount_ratio
  FROM enriched WHERE TransactionAmt > avg_amt + 3 * stddev_amt),
seen AS (
  SELECT TransactionID, card1,
         coalesce(P_emaildomain IS NOT NULL AND card_first < TransactionDT
                  AND dom_first >= TransactionDT, false) AS new_domain,
         coalesce(addr1 IS NOT NULL AND card_first < TransactionDT
                  AND addr_first >= TransactionDT, false) AS new_address
  FROM (
    SELECT *, min(TransactionDT) OVER (PARTITION BY card1) AS card_first,
           min(TransactionDT) OVER (PARTITION BY card1, P_emaildomain) AS dom_first,
           min(TransactionDT) OVER (PARTITION BY card1, addr1) AS addr_first
    FROM silver)),
card_testing AS (
  SELECT b.TransactionID, b.card1, g.component_id, g.component_size
  FROM bursts b JOIN card_graph g USING (card1)
  WHERE g.component_id IN (SELECT component_id FROM large)),
takeover AS (
  SELECT o.TransactionID, o.card1, s.P_emaildomain, o.amount_ratio, 'review' AS action
  FROM outliers o JOIN seen n USING (TransactionID) JOIN silver s USING (TransactionID)
  WHERE n.new_domain),
burst_purchase AS (
  SELECT * FROM (
    SELECT s.TransactionID, s.card1, s.TransactionAmt,
           (SELECT max(b.TransactionDT) FROM bursts b
             WHERE b.card1 = s.card1 AND b.TransactionDT >= s.TransactionDT - 1800
               AND b.TransactionDT < s.TransactionDT) AS last_burst_dt,
           s.TransactionDT
    FROM silver s WHERE s.TransactionAmt >= 100)
  WHERE last_burst_dt IS NOT NULL),
flag_ids AS (
  SELECT TransactionID, 'card_testing' AS rule FROM card_testing
  UNION SELECT TransactionID, 'burst' FROM bursts
  UNION SELECT TransactionID, 'takeover' FROM takeover
  UNION SELECT TransactionID, 'outlier' FROM outliers
  UNION SELECT TransactionID, 'burst_purchase' FROM burst_purchase),
flags AS (
  SELECT f.TransactionID, s.card1,
         bool_or(rule = 'card_testing') AS card_testing, bool_or(rule = 'burst') AS burst,
         bool_or(rule = 'takeover') AS takeover, bool_or(rule = 'outlier') AS outlier,
         bool_or(rule = 'burst_purchase') AS burst_purchase,
         CAST(count(DISTINCT rule) AS INTEGER) AS n_rules
  FROM flag_ids f LEFT JOIN silver s USING (TransactionID)
  GROUP BY f.TransactionID, s.card1)"""


def _with(ctes: str, body: str) -> str:
    return "WITH " + ctes.strip() + "\n" + body.strip()


DEDUPLICATED_TRANSACTIONS_SQL = _with(_DEDUP, "SELECT * FROM deduplicated")
SILVER_TRANSACTIONS_SQL = _with(_SILVER, "SELECT * FROM silver")
RULE_COUNTS_SQL = _with(_DEDUP, """
SELECT 'valid_amount' AS rule, 'drop' AS action,
       count_if(TransactionAmt > 0 AND NOT isnan(TransactionAmt)) AS passed,
       count(*) - count_if(TransactionAmt > 0 AND NOT isnan(TransactionAmt)) AS failed
FROM deduplicated
UNION ALL
SELECT 'valid_card', 'drop', count_if(card1 IS NOT NULL), count_if(card1 IS NULL) FROM deduplicated
UNION ALL
SELECT 'has_email_domain', 'warn', count_if(P_emaildomain IS NOT NULL),
       count_if(P_emaildomain IS NULL) FROM deduplicated""")
LANDING_PROFILE_SQL = """
SELECT count(*) AS row_count, CAST(15 AS INTEGER) AS column_count,
       min(TransactionDT) AS min_transaction_dt, max(TransactionDT) AS max_transaction_dt,
       count(DISTINCT TransactionID) AS distinct_transaction_ids
FROM txn_landing"""
CARD_STATISTICS_SQL = _with(_BEHAVIOR, "SELECT * FROM behavior")
ENRICHED_TRANSACTIONS_SQL = _with(_ENRICHED, "SELECT * FROM enriched")
CARD_ENTITY_EDGES_SQL = _with(_EDGES, "SELECT src, dst FROM edges")
ONE_PROPAGATION_ROUND_SQL = _with(_EDGES, """
SELECT v.id, least(v.id, coalesce(min(e.src), v.id)) AS label
FROM vertices v LEFT JOIN edges e ON e.dst = v.id GROUP BY v.id""")
CONVERGED_COMPONENTS_SQL = _with(_COMPONENTS, "SELECT id, component_id FROM components")
PROPAGATION_TRACE_SQL = _with(_ROUNDS, """
SELECT CAST(cur.round AS INTEGER) AS round, count(DISTINCT cur.label) AS distinct_labels,
       count_if(cur.label <> prev.label) AS changed_vertices
FROM rounds cur JOIN rounds prev ON prev.id = cur.id AND prev.round = cur.round - 1
WHERE cur.round BETWEEN 1 AND 12 GROUP BY cur.round""")
COMPONENT_SIZES_SQL = _with(_COMPONENTS, """
SELECT component_id, count(*) AS component_size, count_if(id LIKE 'card\\_%' ESCAPE '\\') AS n_cards
FROM components GROUP BY component_id""")
CONVERGED_CARD_GRAPH_SQL = _with(_COMPONENTS, "SELECT * FROM card_graph")
FIXED_ROUND_CARD_GRAPH_SQL = _with(_ROUNDS, "SELECT * FROM fixed_card_graph")
TOP_COMPONENTS_SQL = _with(_ROUNDS, """
SELECT CAST(row_number() OVER (ORDER BY component_size DESC, component_id) AS INTEGER) AS rank,
       component_id, component_size
FROM (SELECT DISTINCT component_id, component_size FROM fixed_card_graph)
ORDER BY component_size DESC, component_id LIMIT 20""")
LARGE_COMPONENTS_SQL = _with(_COMPONENTS, "SELECT * FROM large")
FEATURE_TABLE_SQL = _with(_FEATURES, "SELECT * FROM features")
REQUESTED_FEATURE_ROWS_SQL = _with(_FEATURES, """
SELECT * FROM features WHERE TransactionID IN (
  SELECT transaction_id FROM eval_cases WHERE transaction_id IS NOT NULL)""")
REQUESTED_CARD_COMPONENTS_SQL = _with(_FEATURES, """
SELECT f.TransactionID AS transaction_id, f.card1, g.component_id,
       CAST(coalesce(g.component_size, 1) AS BIGINT) AS component_size
FROM features f LEFT JOIN fixed_card_graph g USING (card1)
WHERE f.TransactionID IN (SELECT transaction_id FROM eval_cases)""")
REVIEW_QUEUE_SQL = _with(_FEATURES, """
SELECT CAST(row_number() OVER (ORDER BY TransactionAmt / avg_amt DESC, TransactionID) AS INTEGER) AS rank,
       TransactionID, card1, TransactionAmt, avg_amt, component_size
FROM features WHERE TransactionAmt > 2 * avg_amt
ORDER BY TransactionAmt / avg_amt DESC, TransactionID LIMIT 50""")
UNINVESTIGATED_FLAGS_SQL = _with(_FEATURES, """
SELECT TransactionID, card1, TransactionAmt FROM features
WHERE TransactionAmt > 2 * avg_amt
  AND TransactionID NOT IN (SELECT transaction_id FROM agent_summaries)""")
TRAINING_ROWS_SQL = _with(_FEATURES, """
SELECT e.TransactionID, f.card1, f.TransactionAmt, f.avg_amt, f.stddev_amt, f.component_size,
       e.isFraud
FROM enriched e LEFT JOIN features f USING (TransactionID)""")
CLASS_WEIGHTS_SQL = _with(_SILVER, """
SELECT isFraud, n_train,
       CAST(sum(n_train) OVER () AS DOUBLE) / (count(*) OVER () * n_train) AS weight
FROM (SELECT isFraud, count(*) - CAST(round(0.2 * count(*)) AS BIGINT) AS n_train
      FROM silver GROUP BY isFraud)""")
DECISION_LABELS_SQL = """
SELECT TransactionID, CAST(label AS INTEGER) AS label, decided_at, decision_id FROM (
  SELECT *, row_number() OVER (PARTITION BY TransactionID
                               ORDER BY decided_at DESC, decision_id DESC) AS rn
  FROM (SELECT DISTINCT decision_id, TransactionID, decided_at,
               CASE lower(trim(decision)) WHEN 'approve as fraud' THEN 1
                    WHEN 'dismiss as false positive' THEN 0
                    WHEN 'pending' THEN -1 END AS label
        FROM analyst_decisions)
  WHERE label IS NOT NULL)
WHERE rn = 1 AND label >= 0"""
AMOUNT_ROC_AUC_SQL = _with(_SILVER, """
SELECT CASE WHEN n_pos > 0 AND n_neg > 0 THEN twice / (2.0 * n_pos * n_neg) END AS auc, n_pos, n_neg
FROM (
  SELECT sum(pos * (2 * neg_below + neg)) AS twice, sum(pos) AS n_pos, sum(neg) AS n_neg
  FROM (
    SELECT s, pos, neg,
           coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
    FROM (SELECT TransactionAmt AS s, count_if(isFraud = 1) AS pos, count_if(isFraud <> 1) AS neg
          FROM silver GROUP BY 1)))""")
AMOUNT_AVERAGE_PRECISION_SQL = _with(_SILVER, """
SELECT CASE WHEN sum(pos) > 0 THEN sum(pos * tp / (tp + fp)) / sum(pos) END AS average_precision,
       CAST(sum(pos) AS BIGINT) AS n_pos
FROM (
  SELECT pos, sum(pos) OVER (ORDER BY s DESC) AS tp, sum(neg) OVER (ORDER BY s DESC) AS fp
  FROM (SELECT TransactionAmt AS s, count_if(isFraud = 1) AS pos, count_if(isFraud <> 1) AS neg
        FROM silver GROUP BY 1))""")
LATENCY_SUMMARY_SQL = """
WITH v AS (SELECT latency_ms, row_number() OVER (ORDER BY latency_ms) - 1 AS pos
           FROM score_requests WHERE latency_ms IS NOT NULL),
n AS (SELECT count(*) AS n, avg(latency_ms) AS mean_ms FROM v)
SELECT n.n, n.mean_ms,
       (SELECT latency_ms FROM v WHERE pos = n.n // 2) AS p50_ms,
       (SELECT latency_ms FROM v WHERE pos = greatest(CAST(floor(0.99 * n.n) AS BIGINT) - 1, 0)) AS p99_ms
FROM n"""
LEAK_FREE_CARD_STATISTICS_SQL = _with(_SILVER, """
SELECT TransactionID, n AS prior_txn_count,
       CASE WHEN n > 0 THEN CAST(s1 AS DOUBLE) / n END AS prior_avg_amt,
       CASE WHEN n > 1 THEN sqrt(greatest(
         CAST(n * u2 - u1 * u1 AS DOUBLE) / (CAST(n AS DOUBLE) * (n - 1)), 0.0)) / 1e6 END
         AS prior_stddev_amt
FROM (
  SELECT TransactionID, count(*) OVER w AS n,
         sum(CAST(TransactionAmt AS DECIMAL(28,8))) OVER w AS s1,
         CAST(sum(units) OVER w AS HUGEINT) AS u1, CAST(sum(units * units) OVER w AS HUGEINT) AS u2
  FROM (SELECT *, CAST(CAST(TransactionAmt AS DECIMAL(20,6)) * 1000000 AS HUGEINT) AS units FROM silver)
  WINDOW w AS (PARTITION BY card1 ORDER BY TransactionDT
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))""")
SMALL_CHARGE_BURSTS_SQL = _with(_POLICIES, "SELECT * FROM bursts")
CARD_TESTING_FLAGS_SQL = _with(_POLICIES, "SELECT * FROM card_testing")
SHARED_RING_ATTRIBUTES_SQL = _with(_POLICIES, """
SELECT attribute, value, count(DISTINCT card1) AS n_cards FROM (
  SELECT 'addr1' AS attribute, CAST(s.addr1 AS VARCHAR) AS value, s.card1
  FROM silver s WHERE s.addr1 IS NOT NULL AND s.card1 IN (SELECT card1 FROM bursts)
  UNION ALL
  SELECT 'device_fp', i.device_fp, s.card1
  FROM silver s JOIN txn_identity i USING (TransactionID)
  WHERE i.device_fp IS NOT NULL AND s.card1 IN (SELECT card1 FROM bursts))
GROUP BY attribute, value HAVING count(DISTINCT card1) >= 2""")
CARD_FANOUT_SQL = _with(_SILVER, """
SELECT TransactionID, card1,
       count(DISTINCT merchant_category) OVER w AS n_categories,
       count(DISTINCT addr1) OVER w AS n_addresses,
       count(DISTINCT P_emaildomain) OVER w AS n_domains
FROM silver
WINDOW w AS (PARTITION BY card1 ORDER BY TransactionDT RANGE BETWEEN 3600 PRECEDING AND CURRENT ROW)""")
AMOUNT_OUTLIERS_SQL = _with(_POLICIES, "SELECT * FROM outliers")
FIRST_SEEN_VALUES_SQL = _with(_POLICIES, "SELECT * FROM seen")
TAKEOVER_REVIEW_SQL = _with(_POLICIES, "SELECT * FROM takeover")
BURST_THEN_PURCHASE_SQL = _with(_POLICIES, """
SELECT TransactionID, card1, TransactionAmt, last_burst_dt,
       TransactionDT - last_burst_dt AS seconds_after
FROM burst_purchase""")
SHARED_ADDRESS_CARDS_SQL = _with(_SILVER, """
, firsts AS (
  SELECT card1, addr1, min(TransactionDT) AS first_dt FROM silver
  WHERE addr1 IS NOT NULL GROUP BY card1, addr1)
SELECT f.card1, f.addr1, f.first_dt, count(*) AS other_cards
FROM firsts f JOIN firsts g
  ON g.addr1 = f.addr1 AND g.card1 <> f.card1
 AND g.first_dt BETWEEN f.first_dt - 172800 AND f.first_dt
GROUP BY f.card1, f.addr1, f.first_dt""").replace("silver)\n, firsts", "silver),\nfirsts")
REPEAT_LARGE_PURCHASES_SQL = _with(_ENRICHED, """
SELECT TransactionID, card1, merchant_category, prior_large, TransactionDT - last_dt AS gap_seconds
FROM (
  SELECT *, count(*) OVER w AS prior_large, max(TransactionDT) OVER w AS last_dt
  FROM enriched
  WHERE TransactionAmt >= 2 * avg_amt AND merchant_category IS NOT NULL
  WINDOW w AS (PARTITION BY card1, merchant_category ORDER BY TransactionDT
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
WHERE prior_large >= 1""")
POLICY_FLAGS_SQL = _with(_POLICIES, "SELECT * FROM flags")
RULE_PRECISION_SQL = _with(_POLICIES, """
SELECT r.rule, count(f.TransactionID) AS flagged, count_if(s.isFraud = 1) AS fraud,
       CASE WHEN count(f.TransactionID) > 0
            THEN count_if(s.isFraud = 1) / count(f.TransactionID) END AS precision,
       CASE WHEN (SELECT count_if(isFraud = 1) FROM silver) > 0
            THEN count_if(s.isFraud = 1) / (SELECT count_if(isFraud = 1) FROM silver) END AS recall
FROM (VALUES ('card_testing'), ('burst'), ('takeover'), ('outlier'), ('burst_purchase')) r(rule)
LEFT JOIN flag_ids f ON f.rule = r.rule
LEFT JOIN silver s ON s.TransactionID = f.TransactionID
GROUP BY r.rule""")
RING_REPORT_SQL = _with(_POLICIES, """
SELECT l.component_id, l.component_size, count(g.card1) AS n_cards,
       count(DISTINCT CASE WHEN g.card1 IN (SELECT card1 FROM bursts) THEN g.card1 END) AS n_bursting_cards,
       coalesce(sum(t.n), 0) AS n_txns,
       CASE WHEN coalesce(sum(t.n), 0) > 0 THEN sum(t.f) / sum(t.n) END AS fraud_rate
FROM large l LEFT JOIN card_graph g USING (component_id)
LEFT JOIN (SELECT card1, count(*) AS n, count_if(isFraud = 1) AS f FROM silver GROUP BY card1) t
  USING (card1)
GROUP BY l.component_id, l.component_size""")
_CORPUS = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_name
                                 ORDER BY version DESC, updated_at DESC, doc_id DESC) AS rn
    FROM case_docs)
  WHERE rn = 1 AND NOT is_deleted),
corpus AS (
  SELECT sha256(doc_name || '#0') AS chunk_id, doc_name, doc_kind, body AS chunk_text FROM latest)"""
CURRENT_CORPUS_SQL = _with(_CORPUS, "SELECT * FROM corpus")
DOCUMENT_CHUNKS_SQL = _with(_CORPUS, r"""
, words AS (
  SELECT doc_name,
         list_filter(regexp_split_to_array(coalesce(chunk_text, ''),
           '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'),
           lambda w: length(w) > 0) AS w
  FROM corpus)
SELECT doc_name, CAST(j AS INTEGER) AS chunk_no,
       CAST(len(w[j * 150 + 1 : j * 150 + 200]) AS INTEGER) AS n_words,
       array_to_string(w[j * 150 + 1 : j * 150 + 200], ' ') AS chunk_text
FROM words, range(0, CASE WHEN len(w) <= 200 THEN 1
                          ELSE CAST(ceil((len(w) - 200) / 150.0) AS BIGINT) + 1 END) t(j)
WHERE len(w) > 0""").replace("corpus)\n, words", "corpus),\nwords")
CASE_SEARCH_SENTENCE_SQL = _with(_FEATURES, """
SELECT f.TransactionID AS transaction_id,
       'transaction amount ' || coalesce(CAST(CAST(round(CAST(f.TransactionAmt AS DECIMAL(38,10)), 2) AS DECIMAL(38,2)) AS VARCHAR), 'None')
       || ' vs average ' || coalesce(CAST(CAST(round(CAST(f.avg_amt AS DECIMAL(38,10)), 2) AS DECIMAL(38,2)) AS VARCHAR), 'None')
       || ', graph component size ' || CAST(coalesce(g.component_size, 1) AS VARCHAR) AS query_text
FROM features f LEFT JOIN fixed_card_graph g USING (card1)
WHERE f.TransactionID IN (SELECT transaction_id FROM eval_cases)""")
EXACT_NEAREST_VECTORS_SQL = """
WITH v AS (
  SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e, len(embedding) AS d,
         sqrt(list_dot_product(CAST(embedding AS DOUBLE[]), CAST(embedding AS DOUBLE[]))) AS n
  FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) > 0
    AND len(list_filter(embedding, lambda x: x IS NULL)) = 0),
p AS (
  SELECT a.vec_id AS query_id, b.vec_id AS hit_id,
         list_dot_product(a.e, b.e) / (a.n * b.n) AS similarity
  FROM v a JOIN v b ON a.d = b.d AND a.vec_id <> b.vec_id)
SELECT query_id, CAST(rank AS INTEGER) AS rank, hit_id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id
                               ORDER BY round(similarity, 6) DESC, hit_id) AS rank
  FROM p WHERE similarity IS NOT NULL)
WHERE rank <= 3"""
DEVICE_FANOUT_SQL = _with(_SILVER, """
SELECT TransactionID, card1,
       count(DISTINCT device_fp) OVER (PARTITION BY card1 ORDER BY TransactionDT
                                       RANGE BETWEEN 3600 PRECEDING AND CURRENT ROW) AS n_devices
FROM silver LEFT JOIN txn_identity USING (TransactionID)""")
# The landing load with the default load instant 2024-07-01 00:00:00 UTC.
LANDING_LOAD_SQL = """
SELECT * REPLACE (CASE WHEN isnan(TransactionAmt) THEN NULL ELSE TransactionAmt END AS TransactionAmt),
       TIMESTAMP '2024-07-01 00:00:00'
         + to_seconds(TransactionDT - max(TransactionDT) OVER ()) AS event_time
FROM txn_landing"""
# Median landing instant (interpolated, truncated to microseconds) splits the
# feed into the current table (earliest row per id) and updates (latest row).
CORRECTIONS_MERGE_SQL = """
WITH c AS (
  SELECT make_timestamp(CAST(floor(quantile_cont(epoch_us(landed_at), 0.5)) AS BIGINT)) AS cutoff
  FROM txn_landing),
rows AS (
  SELECT TransactionID, TransactionAmt, card1, addr1, P_emaildomain, landed_at,
         landed_at < (SELECT cutoff FROM c) AS early
  FROM txn_landing WHERE TransactionID IS NOT NULL),
cur AS (
  SELECT * EXCLUDE (rn, early) FROM (
    SELECT *, row_number() OVER (PARTITION BY TransactionID
      ORDER BY landed_at, TransactionAmt NULLS FIRST, card1 NULLS FIRST, addr1 NULLS FIRST,
               P_emaildomain NULLS FIRST) AS rn
    FROM rows WHERE early) WHERE rn = 1),
upd AS (
  SELECT * EXCLUDE (rn, early) FROM (
    SELECT *, row_number() OVER (PARTITION BY TransactionID
      ORDER BY landed_at DESC, TransactionAmt DESC NULLS LAST, card1 DESC NULLS LAST,
               addr1 DESC NULLS LAST, P_emaildomain DESC NULLS LAST) AS rn
    FROM rows WHERE NOT early) WHERE rn = 1)
SELECT * FROM upd
UNION ALL
SELECT * FROM cur WHERE TransactionID NOT IN (SELECT TransactionID FROM upd)"""
INDEX_CHANGES_SQL = """
WITH c AS (
  SELECT make_timestamp(CAST(floor(quantile_cont(epoch_us(updated_at), 0.5)) AS BIGINT)) AS cutoff
  FROM case_docs),
snap AS (
  SELECT early, doc_name, body FROM (
    SELECT e.early, d.*, row_number() OVER (PARTITION BY e.early, d.doc_name
                                 ORDER BY version DESC, updated_at DESC, doc_id DESC) AS rn
    FROM case_docs d, (SELECT true AS early UNION ALL SELECT false) e
    WHERE NOT e.early OR d.updated_at < (SELECT cutoff FROM c))
  WHERE rn = 1 AND NOT is_deleted),
b AS (SELECT doc_name, body FROM snap WHERE early),
a AS (SELECT doc_name, body FROM snap WHERE NOT early)
SELECT coalesce(a.doc_name, b.doc_name) AS doc_name,
       CASE WHEN b.doc_name IS NULL THEN 'insert' WHEN a.doc_name IS NULL THEN 'delete'
            ELSE 'update' END AS change
FROM b FULL OUTER JOIN a ON a.doc_name = b.doc_name
WHERE b.doc_name IS NULL OR a.doc_name IS NULL OR a.body IS DISTINCT FROM b.body"""

# Bus records decoded with the same typing rules: a field is taken only when
# its JSON type fits the column; a record that is not one JSON object, or
# whose TransactionID is not an integer, keeps only its position.
_DECODED = """
decoded AS (
  SELECT partition, "offset", "timestamp", NOT coalesce(ok, false) AS is_corrupt,
       CASE WHEN ok THEN TransactionID END AS TransactionID,
       CASE WHEN ok THEN TransactionDT END AS TransactionDT,
       CASE WHEN ok THEN TransactionAmt END AS TransactionAmt,
       CASE WHEN ok THEN ProductCD END AS ProductCD,
       CASE WHEN ok THEN card1 END AS card1,
       CASE WHEN ok THEN addr1 END AS addr1,
       CASE WHEN ok THEN P_emaildomain END AS P_emaildomain,
       CASE WHEN ok THEN merchant_category END AS merchant_category,
       CASE WHEN ok THEN isFraud END AS isFraud
  FROM (
    SELECT *, obj AND TransactionID IS NOT NULL AS ok FROM (
      SELECT partition, "offset", "timestamp", t, obj,
         CASE WHEN json_type(t, '$.TransactionID') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(t, '$.TransactionID') AS BIGINT)
              WHEN json_type(t, '$.TransactionID') = 'DOUBLE' AND CAST(json_extract(t, '$.TransactionID') AS DOUBLE) = floor(CAST(json_extract(t, '$.TransactionID') AS DOUBLE)) THEN TRY_CAST(CAST(json_extract(t, '$.TransactionID') AS DOUBLE) AS BIGINT) END AS TransactionID,
         CASE WHEN json_type(t, '$.TransactionDT') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(t, '$.TransactionDT') AS BIGINT)
              WHEN json_type(t, '$.TransactionDT') = 'DOUBLE' AND CAST(json_extract(t, '$.TransactionDT') AS DOUBLE) = floor(CAST(json_extract(t, '$.TransactionDT') AS DOUBLE)) THEN TRY_CAST(CAST(json_extract(t, '$.TransactionDT') AS DOUBLE) AS BIGINT) END AS TransactionDT,
         CASE WHEN json_type(t, '$.TransactionAmt') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(t, '$.TransactionAmt') AS DOUBLE) END AS TransactionAmt,
         CASE WHEN json_type(t, '$.ProductCD') = 'VARCHAR' THEN json_extract_string(t, '$.ProductCD') END AS ProductCD,
         CASE WHEN json_type(t, '$.card1') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(t, '$.card1') AS BIGINT)
              WHEN json_type(t, '$.card1') = 'DOUBLE' AND CAST(json_extract(t, '$.card1') AS DOUBLE) = floor(CAST(json_extract(t, '$.card1') AS DOUBLE)) THEN TRY_CAST(CAST(json_extract(t, '$.card1') AS DOUBLE) AS BIGINT) END AS card1,
         CASE WHEN json_type(t, '$.addr1') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(t, '$.addr1') AS BIGINT)
              WHEN json_type(t, '$.addr1') = 'DOUBLE' AND CAST(json_extract(t, '$.addr1') AS DOUBLE) = floor(CAST(json_extract(t, '$.addr1') AS DOUBLE)) THEN TRY_CAST(CAST(json_extract(t, '$.addr1') AS DOUBLE) AS BIGINT) END AS addr1,
         CASE WHEN json_type(t, '$.P_emaildomain') = 'VARCHAR' THEN json_extract_string(t, '$.P_emaildomain') END AS P_emaildomain,
         CASE WHEN json_type(t, '$.merchant_category') = 'VARCHAR' THEN json_extract_string(t, '$.merchant_category') END AS merchant_category,
         CASE WHEN json_type(t, '$.isFraud') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(t, '$.isFraud') AS INTEGER)
              WHEN json_type(t, '$.isFraud') = 'DOUBLE' AND CAST(json_extract(t, '$.isFraud') AS DOUBLE) = floor(CAST(json_extract(t, '$.isFraud') AS DOUBLE)) THEN TRY_CAST(CAST(json_extract(t, '$.isFraud') AS DOUBLE) AS INTEGER) END AS isFraud
      FROM (SELECT partition, "offset", "timestamp", CASE WHEN obj THEN raw END AS t, obj
            FROM (SELECT partition, "offset", "timestamp", raw,
                         coalesce(CASE WHEN json_valid(raw) THEN json_type(raw) END = 'OBJECT',
                                  false) AS obj
                  FROM (SELECT partition, "offset", "timestamp", decode(value) AS raw
                        FROM txn_messages))))))"""
DECODED_MESSAGES_SQL = _with(_DECODED, """
SELECT partition, "offset", is_corrupt, TransactionID, TransactionDT, TransactionAmt, ProductCD, card1, addr1, P_emaildomain, merchant_category, isFraud
FROM decoded""")
BUS_SILVER_SQL = _with(_DECODED, """
SELECT TransactionID, TransactionDT, TransactionAmt, ProductCD, card1, addr1, P_emaildomain, merchant_category, isFraud FROM (
  SELECT *, row_number() OVER (PARTITION BY TransactionID
                               ORDER BY "timestamp", partition, "offset") AS rn
  FROM decoded WHERE NOT is_corrupt)
WHERE rn = 1 AND TransactionAmt > 0 AND card1 IS NOT NULL""")
HOURLY_BUS_ACTIVITY_SQL = """
SELECT TransactionDT - (TransactionDT % 3600 + 3600) % 3600 AS hour_start,
       count(*) AS n_txns, sum(TransactionAmt) AS total_amt
FROM (""" + BUS_SILVER_SQL + """) WHERE TransactionDT IS NOT NULL GROUP BY ALL"""
QUEUE_LINKED_CARDS_SQL = _with(_FEATURES + """,
queue AS (
  SELECT TransactionID, card1 FROM features WHERE TransactionAmt > 2 * avg_amt
  ORDER BY TransactionAmt / avg_amt DESC, TransactionID LIMIT 50),
uses AS (
  SELECT DISTINCT card1, 'address' AS kind, CAST(addr1 AS VARCHAR) AS value FROM silver WHERE addr1 IS NOT NULL
  UNION ALL
  SELECT DISTINCT card1, 'device', device_fp FROM silver JOIN txn_identity USING (TransactionID)
  WHERE device_fp IS NOT NULL)""", """
SELECT q.TransactionID, q.card1, other.card1 AS linked_card,
       count(*) FILTER (kind = 'address') AS n_addresses, count(*) FILTER (kind = 'device') AS n_devices,
       (SELECT count(*) FROM silver s WHERE s.card1 = other.card1 AND s.isFraud = 1) AS fraud_txns
FROM queue q JOIN uses own ON own.card1 = q.card1 JOIN uses other USING (kind, value)
WHERE other.card1 <> q.card1 GROUP BY ALL""")
AGENT_VS_ANALYST_SQL = """
WITH labels AS (""" + DECISION_LABELS_SQL + """),
runs AS (
  SELECT *, CASE WHEN contains(lower(summary), 'recommended action')
                 THEN string_split(lower(summary), 'recommended action')[-1] ELSE '' END AS tail
  FROM agent_summaries),
actions AS (
  SELECT *, CASE WHEN contains(tail, 'false positive') THEN 'false positive' WHEN contains(tail, 'escalate') THEN 'escalate'
                 WHEN contains(tail, 'flag') THEN 'flag' ELSE 'none' END AS agent_action
  FROM runs)
SELECT run_id, transaction_id, model, agent_action, label,
       CASE WHEN agent_action <> 'none' THEN (agent_action <> 'false positive') = (label = 1) END AS agrees
FROM actions JOIN labels ON labels.TransactionID = transaction_id"""
ROLLING_30_DAYS_SQL = _with(_SILVER, """
SELECT TransactionID, count(*) OVER w AS prior_txn_count,
       CAST(sum(CAST(TransactionAmt AS DECIMAL(28, 8))) OVER w AS DOUBLE) / nullif(count(*) OVER w, 0) AS prior_avg_amt,
       stddev_samp(TransactionAmt) OVER w AS prior_stddev_amt
FROM silver
WINDOW w AS (PARTITION BY card1 ORDER BY TransactionDT RANGE BETWEEN 2592000 PRECEDING AND 1 PRECEDING)""")
REVIEW_BACKLOG_SQL = """
WITH entries AS (
  SELECT DISTINCT decision_id, TransactionID, decided_at, CAST(decided_at AS DATE) AS day,
         CASE lower(trim(decision)) WHEN 'approve as fraud' THEN 1 WHEN 'dismiss as false positive' THEN 0
              WHEN 'pending' THEN -1 END AS label
  FROM analyst_decisions WHERE label IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM entries),
latest AS (
  SELECT d.day, TransactionID, arg_max(e, (e.decided_at, e.decision_id)) AS e
  FROM days d JOIN entries e ON e.day <= d.day GROUP BY ALL)
SELECT day,
       (SELECT count(*) FROM (SELECT min(day) AS first FROM entries GROUP BY TransactionID) WHERE first = d.day) AS opened,
       (SELECT count(DISTINCT TransactionID) FROM entries e WHERE e.day = d.day AND label >= 0) AS decided,
       (SELECT count(*) FROM latest l WHERE l.day = d.day AND e.label = -1) AS waiting,
       (SELECT min(e.decided_at) FROM latest l WHERE l.day = d.day AND e.label = -1) AS waiting_since
FROM days d"""
_RISK_ROUNDS = ",".join(f"""
around{i} AS (SELECT dst, avg(risk) AS risk FROM edges JOIN risk{i - 1} ON src = id GROUP BY dst),
risk{i} AS (SELECT id, any_value(own) AS own, any_value(own) / 2 + avg(a.risk) / 2 AS risk
            FROM risk{i - 1} JOIN edges ON src = id JOIN around{i} a USING (dst) GROUP BY id)""" for i in range(1, 13))
LINKED_CARD_RISK_SQL = _with(_EDGES + """,
labels AS (""" + DECISION_LABELS_SQL + """),
fraud AS (SELECT DISTINCT 'card_' || CAST(card1 AS VARCHAR) AS id FROM silver JOIN labels USING (TransactionID) WHERE label = 1),
risk0 AS (SELECT v.id, CAST(f.id IS NOT NULL AS DOUBLE) AS own, CAST(f.id IS NOT NULL AS DOUBLE) AS risk
          FROM vertices v LEFT JOIN fraud f USING (id) WHERE v.id LIKE 'card%'),"""
    + _RISK_ROUNDS, """
SELECT CAST(substr(id, 6) AS BIGINT) AS card1, own = 1 AS confirmed, risk FROM risk12""")
SERVING_INPUT_DRIFT_SQL = _with(_FEATURES + """,
base AS (UNPIVOT (SELECT card1::DOUBLE AS card1, TransactionAmt, avg_amt, stddev_amt, component_size::DOUBLE AS component_size
                  FROM features) ON COLUMNS(*) INTO NAME feature VALUE value),
asked AS (
  SELECT strftime(requested_at, '%Y-%m') AS month, card1::DOUBLE AS card1, TransactionAmt, avg_amt, stddev_amt,
         component_size::DOUBLE AS component_size
  FROM score_requests JOIN features USING (TransactionID)),
own AS (FROM asked UNPIVOT INCLUDE NULLS (value FOR feature IN (card1, TransactionAmt, avg_amt, stddev_amt, component_size))),
steps AS (
  SELECT m.month, b.feature, round(b.value, 6) AS value, 1 AS base, 0 AS own FROM base b, (SELECT DISTINCT month FROM own) m
  UNION ALL SELECT month, feature, round(value, 6), 0, 1 FROM own WHERE value IS NOT NULL),
upto AS (
  SELECT month, feature, sum(base) OVER w / sum(base) OVER g AS base, sum(own) OVER w / nullif(sum(own) OVER g, 0) AS own
  FROM steps WINDOW w AS (PARTITION BY month, feature ORDER BY value), g AS (PARTITION BY month, feature))""", """
SELECT month, feature, count(*) AS n_requests, count(*) FILTER (value IS NULL) / count(*) AS null_share,
       (SELECT max(abs(u.base - u.own)) FROM upto u WHERE u.month = own.month AND u.feature = own.feature) AS drift
FROM own GROUP BY month, feature""")

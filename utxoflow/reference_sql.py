"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is one self-contained query over views named after the tables
(``block_docs``, ``block_rows``, ``output_rows``, ``chain_scopes``,
``rpc_replies``, ``op_events``). They are written independently of the Spark
plans: correlated subqueries, window functions and list lambdas instead of
the jobs' joins, so the tests compare two different formulations. Jobs whose
results need script-derived addresses or JSON decoding have no entry here;
their tests use fixed vectors and a plain-Python decoder instead.
"""

from __future__ import annotations

U32 = "BETWEEN 0 AND 4294967295"

# One document per scope and height: the latest received.
_DOCS = """
docs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY coin, network, height
                                 ORDER BY received_at DESC NULLS LAST, hash DESC NULLS LAST) AS rn
    FROM block_docs) WHERE rn = 1
)"""

_ALL_VOUTS = "flatten(list_transform(coalesce(tx, []), lambda t: coalesce(t.vout, [])))"

# Every conversion rule a document breaks.
_CHECKED = f"""
checked AS (
  SELECT *, list_filter([
    CASE WHEN bits IS NULL OR NOT regexp_full_match(bits, '[0-9a-fA-F]+')
              OR length(ltrim(bits, '0')) > 8 THEN 'bad_bits' END,
    CASE WHEN NOT coalesce(height, 0) {U32} THEN 'bad_height' END,
    CASE WHEN NOT coalesce(version, 0) {U32} THEN 'bad_version' END,
    CASE WHEN NOT coalesce(size, 0) {U32} THEN 'bad_size' END,
    CASE WHEN len(list_filter(coalesce(tx, []), lambda t: NOT coalesce(t.size, 0) {U32})) > 0
         THEN 'bad_tx_size' END,
    CASE WHEN len(list_filter(coalesce(tx, []), lambda t: NOT coalesce(t.vsize, 0) {U32})) > 0
         THEN 'bad_tx_vsize' END,
    CASE WHEN len(list_filter(coalesce(tx, []), lambda t: NOT coalesce(t.version, 0) {U32})) > 0
         THEN 'bad_tx_version' END,
    CASE WHEN len(list_filter({_ALL_VOUTS}, lambda o: isnan(coalesce(o.value, 0))
              OR isinf(coalesce(o.value, 0)) OR coalesce(o.value, 0) < 0
              OR coalesce(o.value, 0) * 100000000 >= 9223372036854775807)) > 0 THEN 'bad_value' END,
    CASE WHEN len(list_filter({_ALL_VOUTS}, lambda o:
              coalesce(o.scriptPubKey.address, '') = ''
              AND coalesce(len(o.scriptPubKey.addresses), 0) = 0
              AND (length(coalesce(o.scriptPubKey.hex, '')) % 2 = 1
                   OR regexp_matches(coalesce(o.scriptPubKey.hex, ''), '[^0-9a-fA-F]')))) > 0
         THEN 'bad_script_hex' END
  ], lambda r: r IS NOT NULL) AS reasons
  FROM docs
),
valid AS (SELECT * EXCLUDE (reasons) FROM checked WHERE len(reasons) = 0)"""

_TXS = """
txs AS (
  SELECT coin, network, height AS block_height, time, tx_index, tx[tx_index + 1] AS t
  FROM (SELECT *, unnest(range(len(coalesce(tx, [])))) AS tx_index FROM valid)
)"""

_INPUTS = """
inputs AS (
  SELECT coin, network, block_height, t.txid AS txid, tx_index, input_index,
         coalesce(i.coinbase, '') <> '' AS is_coinbase,
         CASE WHEN coalesce(i.coinbase, '') <> '' THEN '' ELSE coalesce(i.txid, '') END AS prev_txid,
         CASE WHEN coalesce(i.coinbase, '') <> '' THEN 0 ELSE coalesce(i.vout, 0) END AS prev_vout,
         coalesce(i.sequence, 0) AS sequence,
         coalesce(i.scriptSig.hex, '') AS script_sig_hex,
         coalesce(i.scriptSig.asm, '') AS script_sig_asm,
         coalesce(i.txinwitness, []) AS witness
  FROM (SELECT *, t.vin[input_index + 1] AS i
        FROM (SELECT *, unnest(range(len(coalesce(t.vin, [])))) AS input_index FROM txs))
)"""

_OUTPUTS = """
outs AS (
  SELECT coin, network, block_height, t.txid AS txid, tx_index, output_index,
         CAST(floor(coalesce(o.value, 0) * 100000000 + 0.5) AS BIGINT) AS value
  FROM (SELECT *, t.vout[output_index + 1] AS o
        FROM (SELECT *, unnest(range(len(coalesce(t.vout, [])))) AS output_index FROM txs))
)"""

# Latest stored output per (scope, txid, output_index), over all heights.
_STORED = """
stored AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY coin, network, txid, output_index
                                 ORDER BY updated_at DESC, write_seq DESC) AS rn
    FROM output_rows) WHERE rn = 1
)"""

# Every non-coinbase input with its resolution, by correlated lookups.
_RESOLVED = """
txpos AS (
  SELECT coin, network, block_height, t.txid AS txid, tx_index, len(coalesce(t.vout, [])) AS n_out
  FROM txs
),
spends AS (
  SELECT i.*,
    EXISTS (SELECT 1 FROM txpos p WHERE p.coin = i.coin AND p.network = i.network
            AND p.block_height = i.block_height AND p.txid = i.prev_txid) AS same_block,
    EXISTS (SELECT 1 FROM txpos p WHERE p.coin = i.coin AND p.network = i.network
            AND p.block_height = i.block_height AND p.txid = i.prev_txid
            AND p.tx_index <= i.tx_index) AS before,
    (SELECT max(p.tx_index) FROM txpos p WHERE p.coin = i.coin AND p.network = i.network
            AND p.block_height = i.block_height AND p.txid = i.prev_txid
            AND p.tx_index <= i.tx_index AND i.prev_vout >= 0 AND i.prev_vout < p.n_out) AS funding_index
  FROM inputs i WHERE NOT i.is_coinbase
),
resolved AS (
  SELECT s.*,
    CASE WHEN s.same_block THEN
      (SELECT o.value FROM outs o WHERE o.coin = s.coin AND o.network = s.network
         AND o.block_height = s.block_height AND o.txid = s.prev_txid
         AND o.tx_index = s.funding_index AND o.output_index = s.prev_vout)
    ELSE
      (SELECT r.value FROM stored r WHERE r.coin = s.coin AND r.network = s.network
         AND r.txid = s.prev_txid AND r.output_index = s.prev_vout)
    END AS value
  FROM spends s
),
unresolved AS (
  SELECT *, CASE WHEN same_block AND NOT before THEN 'forward_reference' ELSE 'missing_vout' END AS reason
  FROM resolved WHERE value IS NULL
)"""

# Newest row per height of the block table.
_LATEST = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY coin, network, height
                                 ORDER BY updated_at DESC, write_seq DESC, status DESC) AS rn
    FROM block_rows) WHERE rn = 1
)"""


def _frontier(name: str, statuses: str) -> str:
    """CTE ``name``: per scope in block_rows, the contiguous frontier of ``statuses``."""
    return f"""
{name}_ok AS (SELECT coin, network, height FROM latest WHERE status IN ({statuses})),
{name} AS (
  SELECT s.coin, s.network,
    (SELECT min(c.h) FROM (SELECT 0 AS h UNION ALL
                           SELECT e.height + 1 FROM {name}_ok e
                           WHERE e.coin = s.coin AND e.network = s.network) c
     WHERE NOT EXISTS (SELECT 1 FROM {name}_ok e2 WHERE e2.coin = s.coin
                       AND e2.network = s.network AND e2.height = c.h)) AS first_hole
  FROM (SELECT DISTINCT coin, network FROM block_rows) s
)"""


VALIDATE_BLOCKS_SQL = f"""
WITH {_DOCS}, {_CHECKED}
SELECT coin, network, height, hash, unnest(reasons) AS reason FROM checked WHERE len(reasons) > 0
"""

BLOCK_HEADERS_SQL = f"""
WITH {_DOCS}, {_CHECKED}
SELECT coin, network, height, hash, to_timestamp(coalesce(time, 0)) AS timestamp,
       coalesce(version, 0) AS version, merkleroot,
       CAST(CAST('0x' || bits AS UBIGINT) AS BIGINT) AS bits, coalesce(nonce, 0) AS nonce,
       coalesce(difficulty, 0.0) AS difficulty, coalesce(size, 0) AS size,
       CAST(len(coalesce(tx, [])) AS BIGINT) AS tx_count, 'unprocessed' AS status
FROM valid
"""

FLATTEN_TRANSACTIONS_SQL = f"""
WITH {_DOCS}, {_CHECKED}, {_TXS}
SELECT coin, network, t.txid AS txid, block_height, tx_index,
       to_timestamp(coalesce(time, 0)) AS timestamp, coalesce(t.size, 0) AS size,
       coalesce(t.vsize, 0) AS vsize, coalesce(t.version, 0) AS version,
       coalesce(t.locktime, 0) AS locktime, 0 AS fee,
       len(coalesce(t.vin, [])) AS input_count, len(coalesce(t.vout, [])) AS output_count
FROM txs
"""

FLATTEN_INPUTS_SQL = f"""
WITH {_DOCS}, {_CHECKED}, {_TXS}, {_INPUTS}
SELECT coin, network, block_height, txid, input_index, prev_txid, prev_vout, sequence,
       is_coinbase, 0 AS value, script_sig_hex, script_sig_asm, witness,
       CAST([] AS VARCHAR[]) AS addresses
FROM inputs
"""

LOOKUP_OUTPUTS_BY_TXIDS_SQL = f"""
WITH {_DOCS}, {_CHECKED}, {_TXS}, {_INPUTS}, {_STORED}
SELECT coin, network, txid, output_index, value, addresses FROM stored r
WHERE EXISTS (SELECT 1 FROM inputs i WHERE NOT i.is_coinbase AND i.coin = r.coin
              AND i.network = r.network AND i.prev_txid = r.txid)
"""

EXTERNAL_PREV_TXIDS_SQL = f"""
WITH {_DOCS}, {_CHECKED}, {_TXS}, {_INPUTS}
SELECT DISTINCT coin, network, block_height, prev_txid FROM inputs i
WHERE NOT is_coinbase AND NOT EXISTS (
  SELECT 1 FROM txs x WHERE x.coin = i.coin AND x.network = i.network
  AND x.block_height = i.block_height AND x.t.txid = i.prev_txid)
"""

RESOLVE_TXIDS_SQL = f"""
WITH {_DOCS}, {_CHECKED}, {_TXS}, {_INPUTS}, {_STORED},
req AS (
  SELECT DISTINCT coin, network, prev_txid AS txid FROM inputs i
  WHERE NOT is_coinbase AND NOT EXISTS (
    SELECT 1 FROM txs x WHERE x.coin = i.coin AND x.network = i.network
    AND x.block_height = i.block_height AND x.t.txid = i.prev_txid)
)
SELECT q.coin, q.network, q.txid,
       coalesce(list({{'output_index': r.output_index, 'value': r.value, 'addresses': r.addresses}}
                     ORDER BY r.output_index) FILTER (WHERE r.txid IS NOT NULL), []) AS outputs,
       count(r.txid) > 0 AS found
FROM req q LEFT JOIN stored r ON r.coin = q.coin AND r.network = q.network AND r.txid = q.txid
GROUP BY q.coin, q.network, q.txid
"""

UNRESOLVED_INPUTS_SQL = f"""
WITH {_DOCS}, {_CHECKED}, {_TXS}, {_INPUTS}, {_OUTPUTS}, {_STORED}, {_RESOLVED}
SELECT coin, network, block_height, txid, input_index, prev_txid, prev_vout, reason FROM unresolved
"""

BLOCK_VALUE_TOTALS_SQL = f"""
WITH {_DOCS}, {_CHECKED}, {_TXS}, {_INPUTS}, {_OUTPUTS}, {_STORED}, {_RESOLVED}
SELECT v.coin, v.network, v.height,
  CAST(len(coalesce(v.tx, [])) AS BIGINT) AS tx_count,
  (SELECT count(*) FROM inputs i WHERE i.coin = v.coin AND i.network = v.network
     AND i.block_height = v.height) AS input_count,
  (SELECT count(*) FROM inputs i WHERE i.coin = v.coin AND i.network = v.network
     AND i.block_height = v.height AND i.is_coinbase) AS coinbase_inputs,
  (SELECT count(*) FROM outs o WHERE o.coin = v.coin AND o.network = v.network
     AND o.block_height = v.height) AS output_count,
  (SELECT coalesce(sum(o.value), 0) FROM outs o WHERE o.coin = v.coin AND o.network = v.network
     AND o.block_height = v.height) AS output_value,
  (SELECT coalesce(sum(r.value), 0) FROM resolved r WHERE r.coin = v.coin AND r.network = v.network
     AND r.block_height = v.height) AS input_value,
  (SELECT count(*) FROM unresolved u WHERE u.coin = v.coin AND u.network = v.network
     AND u.block_height = v.height) AS unresolved
FROM valid v
"""

BLOCK_REJECTS_SQL = f"""
WITH {_DOCS}, {_CHECKED}, {_TXS}, {_INPUTS}, {_OUTPUTS}, {_STORED}, {_RESOLVED}
SELECT coin, network, height, 'history' AS stage, list_sort(list_distinct(reasons)) AS reasons,
       0 AS unresolved
FROM checked WHERE len(reasons) > 0
UNION ALL
SELECT coin, network, block_height AS height, 'backfill' AS stage,
       list_sort(list_distinct(list(reason))) AS reasons, count(*) AS unresolved
FROM unresolved GROUP BY coin, network, block_height
"""

SOURCE_TIP_SQL = """
SELECT coin, network, max(height) AS tip FROM (
  SELECT coin, network, height FROM block_docs UNION ALL SELECT coin, network, height FROM rpc_replies)
GROUP BY coin, network
"""

LATEST_BLOCK_STATUS_SQL = f"""
WITH {_LATEST}
SELECT coin, network, height, status, updated_at, write_seq FROM latest
"""

LATEST_BLOCK_ROWS_SQL = f"""
WITH {_LATEST}
SELECT * FROM latest
"""

MAX_BLOCK_HEIGHT_SQL = """
SELECT s.coin, s.network, coalesce(max(b.height), 0) AS max_height
FROM (SELECT DISTINCT coin, network FROM chain_scopes) s
LEFT JOIN block_rows b ON b.coin = s.coin AND b.network = s.network
GROUP BY s.coin, s.network
"""

BLOCK_TABLE_STATS_SQL = """
SELECT count(*) AS rows, count(DISTINCT (coin, network, height)) AS blocks,
       coalesce(max(height), 0) AS max_height
FROM block_rows
"""

CONTIGUOUS_HEIGHT_SQL = f"""
WITH {_LATEST}, {_frontier("f", "'unprocessed', 'processed'")}
SELECT coin, network, CASE WHEN first_hole > 0 THEN first_hole - 1 ELSE 0 END AS frontier,
       first_hole > 0 AS has_prefix
FROM f
"""

_MISSING = """
bounds AS (SELECT coin, network, max(height) AS mx FROM block_rows GROUP BY coin, network),
missing AS (
  SELECT coin, network, height FROM (
    SELECT coin, network, unnest(range(0, mx + 1)) AS height FROM bounds) g
  WHERE NOT EXISTS (SELECT 1 FROM block_rows b WHERE b.coin = g.coin AND b.network = g.network
                    AND b.height = g.height)
)"""

MISSING_HEIGHTS_SQL = f"""
WITH {_MISSING}
SELECT coin, network, height FROM missing
"""

PLACEHOLDER_BLOCKS_SQL = f"""
WITH {_MISSING}
SELECT coin, network, height, repeat('0', 64) AS hash, to_timestamp(0) AS timestamp,
       0 AS version, repeat('0', 64) AS merkleroot, 0 AS bits, 0 AS nonce, 0.0 AS difficulty,
       0 AS size, 0 AS tx_count, 'new' AS status
FROM missing
"""

FOLLOWER_PENDING_HEIGHTS_SQL = """
WITH tips AS (
  SELECT coin, network, max(height) AS tip FROM (
    SELECT coin, network, height FROM block_docs UNION ALL SELECT coin, network, height FROM rpc_replies)
  GROUP BY coin, network
),
cands AS (
  SELECT coin, network, height FROM (
    SELECT coin, network, unnest(range(0, tip + 1)) AS height FROM tips) g
  WHERE NOT EXISTS (SELECT 1 FROM block_rows b WHERE b.coin = g.coin AND b.network = g.network
                    AND b.height = g.height)
)
SELECT coin, network, height,
       row_number() OVER (PARTITION BY coin, network ORDER BY height) AS seq
FROM cands
"""

HISTORY_PENDING_HEIGHTS_SQL = f"""
WITH {_LATEST},
new AS (SELECT coin, network, height, height // 50000 AS chunk FROM latest WHERE status = 'new'),
lowest AS (SELECT coin, network, min(chunk) AS chunk FROM new GROUP BY coin, network)
SELECT n.coin, n.network, n.height,
       row_number() OVER (PARTITION BY n.coin, n.network ORDER BY n.height) AS seq
FROM new n JOIN lowest l ON l.coin = n.coin AND l.network = n.network AND l.chunk = n.chunk
"""

BACKFILL_PENDING_HEIGHTS_SQL = f"""
WITH {_LATEST}, {_frontier("f", "'unprocessed', 'processed'")}
SELECT l.coin, l.network, l.height FROM latest l
JOIN f ON f.coin = l.coin AND f.network = l.network
WHERE l.status = 'unprocessed' AND f.first_hole > 0 AND l.height <= f.first_hole - 1
"""

CHAIN_PROGRESS_SQL = f"""
WITH {_LATEST}, {_frontier("f", "'unprocessed', 'processed'")}, {_frontier("p", "'processed'")},
scopes AS (SELECT coin, network FROM chain_scopes UNION SELECT coin, network FROM block_rows),
st AS (
  SELECT coin, network, max(height) AS max_height, count(*) AS heights,
         count_if(status = 'new') AS n_new, count_if(status = 'unprocessed') AS n_unprocessed,
         count_if(status = 'processed') AS n_processed
  FROM latest GROUP BY coin, network
),
phys AS (SELECT coin, network, count(*) AS rows FROM block_rows GROUP BY coin, network)
SELECT s.coin, s.network, coalesce(st.max_height, 0) AS max_height, coalesce(phys.rows, 0) AS rows,
       coalesce(st.heights, 0) AS heights, coalesce(n_new, 0) AS n_new,
       coalesce(n_unprocessed, 0) AS n_unprocessed, coalesce(n_processed, 0) AS n_processed,
       CASE WHEN st.max_height IS NULL THEN 0 ELSE
         (SELECT count(*) FROM range(0, st.max_height + 1) r(h)
          WHERE NOT EXISTS (SELECT 1 FROM block_rows b WHERE b.coin = s.coin
                            AND b.network = s.network AND b.height = r.h)) END AS missing,
       CASE WHEN coalesce(f.first_hole, 0) > 0 THEN f.first_hole - 1 ELSE 0 END AS frontier,
       coalesce(f.first_hole, 0) > 0 AS has_prefix,
       CASE WHEN coalesce(p.first_hole, 0) > 0 THEN p.first_hole - 1 ELSE 0 END AS processed_frontier,
       coalesce(p.first_hole, 0) > 0 AS has_processed_prefix
FROM scopes s
LEFT JOIN st ON st.coin = s.coin AND st.network = s.network
LEFT JOIN phys ON phys.coin = s.coin AND phys.network = s.network
LEFT JOIN f ON f.coin = s.coin AND f.network = s.network
LEFT JOIN p ON p.coin = s.coin AND p.network = s.network
"""

INGEST_LAG_SQL = f"""
WITH {_LATEST}, {_frontier("f", "'unprocessed', 'processed'")},
tips AS (
  SELECT coin, network, max(height) AS tip FROM (
    SELECT coin, network, height FROM block_docs UNION ALL SELECT coin, network, height FROM rpc_replies)
  GROUP BY coin, network
),
stored AS (SELECT coin, network, max(height) AS stored_max FROM block_rows GROUP BY coin, network)
SELECT t.coin, t.network, t.tip, coalesce(s.stored_max, 0) AS stored_max,
       greatest(t.tip - coalesce(s.stored_max, 0), 0) AS unregistered,
       CASE WHEN coalesce(f.first_hole, 0) > 0 THEN f.first_hole - 1 ELSE 0 END AS frontier,
       t.tip - CASE WHEN coalesce(f.first_hole, 0) > 0 THEN f.first_hole - 1 ELSE 0 END AS behind_frontier
FROM tips t
LEFT JOIN stored s ON s.coin = t.coin AND s.network = t.network
LEFT JOIN f ON f.coin = t.coin AND f.network = t.network
"""

UNCOMMITTED_HEIGHTS_SQL = f"""
WITH {_LATEST}
SELECT l.coin, l.network, l.height, count(*) AS output_rows,
       count(DISTINCT (o.txid, o.output_index)) AS distinct_outputs
FROM latest l JOIN output_rows o
  ON o.coin = l.coin AND o.network = l.network AND o.block_height = l.height
WHERE l.status = 'new'
GROUP BY l.coin, l.network, l.height
"""

SUPERSEDED_VERSIONS_SQL = """
SELECT 'block_rows' AS table_name, coin, network, count(*) AS rows,
       count(DISTINCT height) AS keys, count(*) - count(DISTINCT height) AS superseded,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM block_rows b
                   WHERE b.coin = o.coin AND b.network = o.network)) AS exact_copies
FROM block_rows o GROUP BY coin, network
UNION ALL
SELECT 'output_rows', coin, network, count(*),
       count(DISTINCT (block_height, txid, output_index)),
       count(*) - count(DISTINCT (block_height, txid, output_index)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM output_rows b
                   WHERE b.coin = o.coin AND b.network = o.network))
FROM output_rows o GROUP BY coin, network
"""

DUPLICATE_TXIDS_SQL = """
SELECT coin, network, txid, list_sort(list(DISTINCT block_height)) AS heights
FROM output_rows GROUP BY coin, network, txid
HAVING count(DISTINCT block_height) >= 2
"""

_LABELLED = """
ev AS (
  SELECT ts, component, operation,
         CASE WHEN coin IS NULL OR coin = '' THEN 'unknown' ELSE coin END AS coin,
         CASE WHEN network IS NULL OR network = '' THEN 'unknown' ELSE network END AS network,
         CASE WHEN error IS NOT NULL THEN 'error' ELSE 'success' END AS status,
         duration_s, batch_size
  FROM op_events
)"""

# Duration bucket bounds: store operations, then every other component.
_DURATION_BOUNDS = """
bounds AS (
  SELECT 'store' AS kind, idx, le FROM (SELECT unnest(range(15)) AS idx,
    unnest([0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0, 15.0, 20.0, 30.0,
            'inf'::DOUBLE]) AS le)
  UNION ALL
  SELECT 'other', idx, le FROM (SELECT unnest(range(12)) AS idx,
    unnest([0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0, 'inf'::DOUBLE]) AS le)
)"""

OPERATION_COUNTS_SQL = f"""
WITH {_LABELLED}
SELECT component, operation, coin, network, status, count(*) AS count FROM ev GROUP BY ALL
"""

DURATION_HISTOGRAM_SQL = f"""
WITH {_LABELLED}, {_DURATION_BOUNDS}
SELECT e.component, e.operation, e.coin, e.network, e.status, b.le,
       count_if(e.duration_s <= b.le) AS bucket_count, sum(e.duration_s) AS sum_s, count(*) AS total
FROM ev e JOIN bounds b ON b.kind = CASE WHEN e.component = 'store' THEN 'store' ELSE 'other' END
GROUP BY e.component, e.operation, e.coin, e.network, e.status, b.le
"""

BATCH_SIZE_HISTOGRAM_SQL = f"""
WITH {_LABELLED},
bounds AS (SELECT unnest([1, 2, 4, 8, 16, 32, 64, 128, 256, 512, 1024, 2048, 'inf'::DOUBLE]) AS le)
SELECT e.component, e.coin, e.network, b.le, count_if(e.batch_size <= b.le) AS bucket_count,
       sum(e.batch_size) AS sum, count(*) AS total
FROM ev e CROSS JOIN bounds b WHERE e.batch_size IS NOT NULL
GROUP BY e.component, e.coin, e.network, b.le
"""

# Sliding five-minute windows every 30 seconds: each event lies in ten of them.
_WINDOWED = """
win AS (
  SELECT to_timestamp(floor(epoch_us(ts) / 30000000) * 30 - k * 30) AS window_start, *
  FROM (SELECT *, unnest(range(10)) AS k FROM ev WHERE coin = 'BTC')
)"""

OPERATION_RATE_SQL = f"""
WITH {_LABELLED}, {_WINDOWED}
SELECT window_start, window_start + INTERVAL 300 SECOND AS window_end, component, operation, status,
       count(*) / 300.0 AS rate
FROM win GROUP BY ALL
"""

LATENCY_P95_SQL = f"""
WITH {_LABELLED}, {_WINDOWED}, {_DURATION_BOUNDS},
cum AS (
  SELECT w.window_start, w.component, w.operation, b.idx, b.le,
         count_if(w.duration_s <= b.le) AS cum, count(*) AS n
  FROM win w JOIN bounds b ON b.kind = CASE WHEN w.component = 'store' THEN 'store' ELSE 'other' END
  GROUP BY ALL
),
pick AS (
  SELECT window_start, component, operation, min(idx) AS idx FROM cum WHERE cum >= 0.95 * n GROUP BY ALL
)
SELECT c.window_start, c.window_start + INTERVAL 300 SECOND AS window_end, c.component, c.operation, c.n,
  1000 * CASE
    WHEN isinf(c.le) THEN (SELECT max(le) FROM bounds b WHERE NOT isinf(b.le)
                           AND b.kind = CASE WHEN c.component = 'store' THEN 'store' ELSE 'other' END)
    ELSE coalesce(prev.le, 0) + (c.le - coalesce(prev.le, 0))
         * (0.95 * c.n - coalesce(prev.cum, 0)) / (c.cum - coalesce(prev.cum, 0))
  END AS p95_ms
FROM pick k
JOIN cum c ON c.window_start = k.window_start AND c.component = k.component
  AND c.operation = k.operation AND c.idx = k.idx
LEFT JOIN cum prev ON prev.window_start = k.window_start AND prev.component = k.component
  AND prev.operation = k.operation AND prev.idx = k.idx - 1
"""

OBSERVED_NETWORKS_SQL = """
SELECT DISTINCT CASE WHEN network IS NULL OR network = '' THEN 'unknown' ELSE network END AS network
FROM op_events WHERE component = 'store'
"""

# Fee of every non-coinbase transaction: resolved input value minus output value.
_TX_FEES = """
txin AS (
  SELECT coin, network, block_height, tx_index, bool_or(is_coinbase) AS cb
  FROM inputs GROUP BY coin, network, block_height, tx_index
),
txres AS (
  SELECT coin, network, block_height, tx_index, sum(value) AS in_value,
         count(*) FILTER (WHERE value IS NULL) AS n_unres
  FROM resolved GROUP BY coin, network, block_height, tx_index
),
txout AS (
  SELECT coin, network, block_height, tx_index, sum(value) AS out_value
  FROM outs GROUP BY coin, network, block_height, tx_index
),
fees AS (
  SELECT t.coin, t.network, t.block_height, t.tx_index, t.t.txid AS txid,
    len(coalesce(t.t.vin, [])) AS input_count, len(coalesce(t.t.vout, [])) AS output_count,
    CASE WHEN len(coalesce(t.t.vin, [])) > 0 AND coalesce(r.n_unres, 0) = 0
         THEN r.in_value END AS input_value,
    coalesce(o.out_value, 0) AS output_value,
    coalesce(t.t.vsize, 0) AS vsize
  FROM txs t
  LEFT JOIN txin i ON i.coin = t.coin AND i.network = t.network
    AND i.block_height = t.block_height AND i.tx_index = t.tx_index
  LEFT JOIN txres r ON r.coin = t.coin AND r.network = t.network
    AND r.block_height = t.block_height AND r.tx_index = t.tx_index
  LEFT JOIN txout o ON o.coin = t.coin AND o.network = t.network
    AND o.block_height = t.block_height AND o.tx_index = t.tx_index
  WHERE NOT coalesce(i.cb, false)
)"""

TRANSACTION_FEES_SQL = f"""
WITH {_DOCS}, {_CHECKED}, {_TXS}, {_INPUTS}, {_OUTPUTS}, {_STORED}, {_RESOLVED}, {_TX_FEES}
SELECT coin, network, block_height, tx_index, txid, input_count, output_count, input_value,
       output_value, input_value - output_value AS fee, vsize,
       CASE WHEN vsize > 0 THEN (input_value - output_value) / vsize END AS fee_rate
FROM fees
"""

BLOCK_FEES_SQL = f"""
WITH {_DOCS}, {_CHECKED}, {_TXS}, {_INPUTS}, {_OUTPUTS}, {_STORED}, {_RESOLVED}, {_TX_FEES},
per_block AS (
  SELECT coin, network, block_height, count(*) AS fee_txs,
         count(*) FILTER (WHERE input_value IS NULL) AS unpriced,
         coalesce(sum(input_value - output_value), 0) AS fees
  FROM fees GROUP BY coin, network, block_height
),
coinbase AS (
  SELECT o.coin, o.network, o.block_height, sum(o.value) AS value
  FROM outs o JOIN txin i ON i.coin = o.coin AND i.network = o.network
    AND i.block_height = o.block_height AND i.tx_index = o.tx_index
  WHERE i.cb GROUP BY o.coin, o.network, o.block_height
)
SELECT v.coin, v.network, v.height, len(coalesce(v.tx, [])) AS tx_count,
  coalesce(p.fee_txs, 0) AS fee_txs, coalesce(p.unpriced, 0) AS unpriced_txs,
  coalesce(p.fees, 0) AS fees, coalesce(c.value, 0) AS coinbase_value,
  CASE WHEN coalesce(p.unpriced, 0) = 0 THEN coalesce(c.value, 0) - coalesce(p.fees, 0) END AS minted
FROM valid v
LEFT JOIN per_block p ON p.coin = v.coin AND p.network = v.network AND p.block_height = v.height
LEFT JOIN coinbase c ON c.coin = v.coin AND c.network = v.network AND c.block_height = v.height
"""

# Current stored outputs, each marked spent when an input of a valid document spends it.
_FLAGGED = """
flagged AS (
  SELECT s.*, EXISTS (SELECT 1 FROM inputs i WHERE NOT i.is_coinbase AND i.coin = s.coin
                      AND i.network = s.network AND i.prev_txid = s.txid
                      AND i.prev_vout = s.output_index) AS spent
  FROM stored s
)"""

UNSPENT_OUTPUTS_SQL = f"""
WITH {_DOCS}, {_CHECKED}, {_TXS}, {_INPUTS}, {_STORED}, {_FLAGGED}
SELECT coin, network, txid, output_index, block_height, value, script_type, addresses
FROM flagged WHERE NOT spent
"""

ADDRESS_BALANCES_SQL = f"""
WITH {_DOCS}, {_CHECKED}, {_TXS}, {_INPUTS}, {_STORED}, {_FLAGGED}
SELECT coin, network, address,
  count(*) AS received_outputs, sum(value) AS received_value,
  count(*) FILTER (WHERE spent) AS spent_outputs,
  coalesce(sum(value) FILTER (WHERE spent), 0) AS spent_value,
  count(*) FILTER (WHERE NOT spent) AS unspent_outputs,
  coalesce(sum(value) FILTER (WHERE NOT spent), 0) AS balance
FROM (SELECT coin, network, unnest(addresses) AS address, value, spent FROM flagged)
GROUP BY coin, network, address
"""

ADDRESS_DAILY_ACTIVITY_SQL = f"""
WITH {_LATEST},
committed AS (SELECT coin, network, height, timestamp FROM latest WHERE status <> 'new'),
current_outputs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY coin, network, block_height, txid, output_index
                                 ORDER BY updated_at DESC, write_seq DESC) AS rn
    FROM output_rows) WHERE rn = 1
)
SELECT coin, network, address, day, count(*) AS received_outputs, sum(value) AS received_value
FROM (SELECT o.coin, o.network, unnest(o.addresses) AS address,
             CAST(c.timestamp AS DATE) AS day, o.value
      FROM current_outputs o JOIN committed c
        ON c.coin = o.coin AND c.network = o.network AND c.height = o.block_height)
GROUP BY coin, network, address, day
"""

BLOCK_SPENT_AGE_SQL = f"""
WITH {_DOCS}, {_CHECKED}, {_TXS}, {_INPUTS}, {_OUTPUTS}, {_STORED}, {_RESOLVED},
aged AS (
  SELECT r.coin, r.network, r.block_height, r.value,
    r.block_height - CASE WHEN r.same_block THEN r.block_height ELSE
      (SELECT s.block_height FROM stored s WHERE s.coin = r.coin AND s.network = r.network
         AND s.txid = r.prev_txid AND s.output_index = r.prev_vout) END AS age
  FROM resolved r WHERE r.value IS NOT NULL
),
per_block AS (
  SELECT coin, network, block_height, count(*) AS n, sum(value) AS spent_value,
         max(age) AS max_age, sum(CAST(value AS DECIMAL(38, 0)) * age) AS value_age
  FROM aged GROUP BY coin, network, block_height
)
SELECT v.coin, v.network, v.height, coalesce(p.n, 0) AS spent_inputs,
  coalesce(p.spent_value, 0) AS spent_value, p.max_age AS max_age_blocks,
  CAST(coalesce(p.value_age, 0) AS DECIMAL(38, 0)) AS value_age_blocks
FROM valid v
LEFT JOIN per_block p ON p.coin = v.coin AND p.network = v.network AND p.block_height = v.height
"""

# Query name -> reference SQL.
BY_QUERY = {
    "validate_blocks": VALIDATE_BLOCKS_SQL,
    "block_headers": BLOCK_HEADERS_SQL,
    "flatten_transactions": FLATTEN_TRANSACTIONS_SQL,
    "flatten_inputs": FLATTEN_INPUTS_SQL,
    "lookup_outputs_by_txids": LOOKUP_OUTPUTS_BY_TXIDS_SQL,
    "external_prev_txids": EXTERNAL_PREV_TXIDS_SQL,
    "resolve_txids": RESOLVE_TXIDS_SQL,
    "unresolved_inputs": UNRESOLVED_INPUTS_SQL,
    "block_value_totals": BLOCK_VALUE_TOTALS_SQL,
    "block_rejects": BLOCK_REJECTS_SQL,
    "source_tip": SOURCE_TIP_SQL,
    "latest_block_status": LATEST_BLOCK_STATUS_SQL,
    "latest_rows": LATEST_BLOCK_ROWS_SQL,
    "max_block_height": MAX_BLOCK_HEIGHT_SQL,
    "block_table_stats": BLOCK_TABLE_STATS_SQL,
    "contiguous_height": CONTIGUOUS_HEIGHT_SQL,
    "missing_heights": MISSING_HEIGHTS_SQL,
    "placeholder_blocks": PLACEHOLDER_BLOCKS_SQL,
    "follower_pending_heights": FOLLOWER_PENDING_HEIGHTS_SQL,
    "history_pending_heights": HISTORY_PENDING_HEIGHTS_SQL,
    "backfill_pending_heights": BACKFILL_PENDING_HEIGHTS_SQL,
    "chain_progress": CHAIN_PROGRESS_SQL,
    "ingest_lag": INGEST_LAG_SQL,
    "uncommitted_heights": UNCOMMITTED_HEIGHTS_SQL,
    "superseded_versions": SUPERSEDED_VERSIONS_SQL,
    "duplicate_txids": DUPLICATE_TXIDS_SQL,
    "operation_counts": OPERATION_COUNTS_SQL,
    "duration_histogram": DURATION_HISTOGRAM_SQL,
    "batch_size_histogram": BATCH_SIZE_HISTOGRAM_SQL,
    "operation_rate": OPERATION_RATE_SQL,
    "latency_p95": LATENCY_P95_SQL,
    "observed_networks": OBSERVED_NETWORKS_SQL,
    "transaction_fees": TRANSACTION_FEES_SQL,
    "block_fees": BLOCK_FEES_SQL,
    "unspent_outputs": UNSPENT_OUTPUTS_SQL,
    "address_balances": ADDRESS_BALANCES_SQL,
    "address_daily_activity": ADDRESS_DAILY_ACTIVITY_SQL,
    "block_spent_age": BLOCK_SPENT_AGE_SQL,
}

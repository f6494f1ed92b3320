"""Brute-force statements of the ingest stages, in DuckDB and plain Python, for the tests."""

from __future__ import annotations

from utxoflow import reference_sql as Q

from tests.support import duckdb_views

NEW, UNPROCESSED, PROCESSED = "new", "unprocessed", "processed"


def _frontiers(status: dict) -> dict:
    """Per scope: first height not in {unprocessed, processed} (0 means no prefix)."""
    by_scope: dict = {}
    for (c, n, h), s in status.items():
        by_scope.setdefault((c, n), set())
        if s in (UNPROCESSED, PROCESSED):
            by_scope[(c, n)].add(h)
    out = {}
    for scope, ok in by_scope.items():
        h = 0
        while h in ok:
            h += 1
        out[scope] = h
    return out


def fixed_point(folder: str, with_replies: bool = False) -> dict:
    """Latest status per height after follow, history and backfill reach a fixed point.

    Documents are the dumps (and, with ``with_replies``, nothing else: the
    stream reads dumps only). Stored outputs are the given ones plus those of
    every height the history stage ingests.
    """
    con = duckdb_views(folder)
    status = {(c, n, h): s for c, n, h, s, _u, _w in con.sql(Q.LATEST_BLOCK_STATUS_SQL).fetchall()}
    valid = {(c, n, h) for c, n, h, *_ in con.sql(Q.BLOCK_HEADERS_SQL).fetchall()}
    tips = {(c, n): t for c, n, t in con.execute(
        "SELECT coin, network, max(height) FROM block_docs GROUP BY ALL").fetchall()}
    for (c, n), tip in tips.items():
        for h in range(tip + 1):
            status.setdefault((c, n, h), NEW)
    ingested = {k for k, s in status.items() if s == NEW and k in valid}
    for k in ingested:
        status[k] = UNPROCESSED
    # Outputs the history stage writes join the stored ones before resolution.
    con.execute("CREATE TEMP TABLE ingested (coin VARCHAR, network VARCHAR, height BIGINT)")
    if ingested:
        con.executemany("INSERT INTO ingested VALUES (?, ?, ?)", sorted(ingested))
    con.execute("ALTER VIEW output_rows RENAME TO given_output_rows")
    outputs_sql = Q.UNRESOLVED_INPUTS_SQL.split("SELECT coin, network, block_height, txid, input_index, prev_txid")[0]
    con.execute(f"""
        CREATE TEMP TABLE written_outputs AS
        {outputs_sql.replace('FROM output_rows', 'FROM given_output_rows')}
        SELECT o.coin, o.network, o.block_height, o.txid, o.output_index, o.value
        FROM outs o JOIN ingested i ON i.coin = o.coin AND i.network = o.network AND i.height = o.block_height
    """)
    con.execute("""
        CREATE VIEW output_rows AS
        SELECT coin, network, block_height, txid, output_index, value, updated_at, write_seq
        FROM given_output_rows
        UNION ALL
        SELECT coin, network, block_height, txid, output_index, value,
               TIMESTAMPTZ '2100-01-01 00:00:00+00', 0 FROM written_outputs
    """)
    failing = {(c, n, h) for c, n, h, *_ in con.sql(Q.UNRESOLVED_INPUTS_SQL).fetchall()}
    first_hole = _frontiers(status)
    for (c, n, h), s in list(status.items()):
        if s == UNPROCESSED and h < first_hole[(c, n)] and (c, n, h) in valid \
                and (c, n, h) not in failing:
            status[(c, n, h)] = PROCESSED
    return status

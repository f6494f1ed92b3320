"""Ready-to-run jobs over a data folder: ``job(spark, data_dir) -> DataFrame``.

Each job reads the tables it needs from ``data_dir`` (``<name>.parquet``)
and returns its result lazily; nothing is collected. The functions in
``operators``, ``plans`` and ``streaming`` take DataFrames instead and are
the building blocks for other layouts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utxoflow import schemas as S
from utxoflow.operators import audit, tracing
from utxoflow.operators import explorer as E
from utxoflow.operators import heights as H
from utxoflow.operators import ledger as L
from utxoflow.operators import normalize as N
from utxoflow.operators import progress as P
from utxoflow.operators import resolve as R
from utxoflow.operators import telemetry as M
from utxoflow.operators import versions as V
from utxoflow.session import new_run_dir, saved
from utxoflow.sources import node_log, raw
from utxoflow.sources.tables import read_table

DEFAULT_SEED = 42
DEFAULT_SAMPLE = 10


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest dump document per scope and height."""
    return raw.latest_stored_documents(read_table(spark, data_dir, "block_docs"))


def _valid_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.split_valid(_docs(spark, data_dir))[0]


def _tips(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw.source_tip(read_table(spark, data_dir, "block_docs"),
                          read_table(spark, data_dir, "rpc_replies"))


# Documents and conversion -------------------------------------------------------------

def block_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One unprocessed header row per valid block document."""
    return N.block_headers(_valid_docs(spark, data_dir))


def flatten_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per transaction of each valid document, with its block's height and time."""
    return N.flatten_transactions(_valid_docs(spark, data_dir))


def flatten_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stored output row per transaction output of each valid document, in satoshis."""
    return N.flatten_outputs(_valid_docs(spark, data_dir))


def output_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outputs narrowed to the txid-keyed lookup used to resolve later spends."""
    return N.output_lookup(N.flatten_outputs(_valid_docs(spark, data_dir)))


def flatten_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One input row per transaction input of each valid document, before resolution."""
    return N.flatten_inputs(_valid_docs(spark, data_dir))


def enrich_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each output's addresses, from the node's fields or derived from its script."""
    return N.enrich_addresses(_valid_docs(spark, data_dir))


def validate_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per latest document and conversion rule it breaks."""
    return N.validate_blocks(_docs(spark, data_dir))


def block_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reason each block fails ingest (validation or unresolved inputs), one row per block."""
    return R.block_rejects(_docs(spark, data_dir), read_table(spark, data_dir, "output_rows"))


def scan_raw_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest document per scope and height from dumps and decodable replies, summarised."""
    return raw.scan_raw_blocks(read_table(spark, data_dir, "block_docs"),
                               read_table(spark, data_dir, "rpc_replies"))


def parse_rpc_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node reply with whether it decodes and, if so, its height, hash and tx count."""
    return raw.parse_rpc_replies(read_table(spark, data_dir, "rpc_replies"))


def source_tip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest height the source holds per chain scope."""
    return _tips(spark, data_dir)


# Versioned block table --------------------------------------------------------------

def latest_block_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every stored height: its newest row wins."""
    return V.latest_block_status(read_table(spark, data_dir, "block_rows"))


def latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest full row per height of the block table."""
    return V.latest_blocks(read_table(spark, data_dir, "block_rows"))


def max_block_height(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest stored height per configured scope, 0 for an empty chain."""
    return P.max_block_height(read_table(spark, data_dir, "chain_scopes"),
                              read_table(spark, data_dir, "block_rows"))


def block_table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physical rows, distinct blocks and the highest height of the block table."""
    return P.block_table_stats(read_table(spark, data_dir, "block_rows"))


def contiguous_height(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frontier per scope: every height up to it is unprocessed or processed."""
    return H.contiguous_height(read_table(spark, data_dir, "block_rows"))


def missing_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heights from 0 to the stored maximum with no block row."""
    return H.missing_heights(read_table(spark, data_dir, "block_rows"))


def placeholder_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placeholder new rows for the missing heights."""
    return N.placeholder_blocks(H.missing_heights(read_table(spark, data_dir, "block_rows")))


def sample_missing_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten seeded random missing heights per scope."""
    return H.sample_missing_heights(read_table(spark, data_dir, "block_rows"),
                                    DEFAULT_SAMPLE, DEFAULT_SEED)


def sample_heights_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten seeded random processed heights per scope."""
    return H.sample_heights_by_status(read_table(spark, data_dir, "block_rows"), S.PROCESSED,
                                      None, DEFAULT_SAMPLE, DEFAULT_SEED)


def sample_unprocessed_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten seeded random unprocessed heights per scope."""
    return H.sample_unprocessed_heights(read_table(spark, data_dir, "block_rows"),
                                        None, DEFAULT_SAMPLE, DEFAULT_SEED)


def follower_pending_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heights the follower must register (no row, up to the source tip), ranked."""
    return H.follower_pending_heights(read_table(spark, data_dir, "block_rows"),
                                      _tips(spark, data_dir))


def history_pending_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """New heights of the lowest 50,000-height chunk that has any, ranked."""
    return H.history_pending_heights(read_table(spark, data_dir, "block_rows"))


def backfill_pending_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unprocessed heights at or below the frontier."""
    return H.backfill_pending_heights(read_table(spark, data_dir, "block_rows"))


def chain_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """One status report per configured or stored scope."""
    return P.chain_progress(read_table(spark, data_dir, "chain_scopes"),
                            read_table(spark, data_dir, "block_rows"))


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far stored progress trails the source tip per scope."""
    return P.ingest_lag(_tips(spark, data_dir), read_table(spark, data_dir, "block_rows"))


def uncommitted_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heights still new whose outputs were already stored."""
    return P.uncommitted_heights(read_table(spark, data_dir, "block_rows"),
                                 read_table(spark, data_dir, "output_rows"))


def superseded_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and scope, rows that are superseded versions or exact copies."""
    return V.superseded_versions({
        "block_rows": (read_table(spark, data_dir, "block_rows"), S.BLOCK_KEY),
        "output_rows": (read_table(spark, data_dir, "output_rows"), S.OUTPUT_KEY),
    })


# Stored outputs and resolution ------------------------------------------------------

def duplicate_txids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Txids stored at two or more heights of a scope, with those heights."""
    return V.duplicate_txids(read_table(spark, data_dir, "output_rows"))


def transaction_outputs(spark: SparkSession, data_dir: str,
                        coin: str | None = None, network: str | None = None,
                        txid: str | None = None) -> DataFrame:
    """Outputs of one txid. Without arguments it shows the first txid (in text
    order) that is stored at more than one height, the case the latest-row
    rules matter for, or else the first stored txid."""
    outputs = read_table(spark, data_dir, "output_rows")
    if txid is None:
        dup = V.duplicate_txids(outputs).orderBy("coin", "network", "txid").select(
            "coin", "network", "txid").first()
        if dup is None:
            dup = outputs.select("coin", "network", "txid").orderBy("coin", "network", "txid").first()
        if dup is None:
            return outputs.select(*S.OUTPUT_COLUMNS).where(F.lit(False))
        coin, network, txid = dup["coin"], dup["network"], dup["txid"]
    return V.transaction_outputs(outputs, coin, network, txid)


def lookup_outputs_by_txids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stored outputs of every txid the valid documents' inputs name."""
    inputs = N.flatten_inputs(_valid_docs(spark, data_dir))
    stored = R.lookup_outputs_by_txids(read_table(spark, data_dir, "output_rows"),
                                       R.requested_txids(inputs))
    return stored.select(*S.LOOKUP_COLUMNS)


def external_prev_txids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per block, the distinct txids its inputs spend that it did not create."""
    return R.external_prev_txids(_valid_docs(spark, data_dir))


def resolve_txids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each txid spent from outside its block with its ordered stored outputs."""
    requested = R.external_prev_txids(_valid_docs(spark, data_dir)).select(
        "coin", "network", F.col("prev_txid").alias("txid"))
    return R.resolve_txids(requested, read_table(spark, data_dir, "output_rows"))


def _resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.resolve_all(_valid_docs(spark, data_dir), read_table(spark, data_dir, "output_rows"))


def resolve_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every input of the valid documents with the value and addresses it spends."""
    return _resolved(spark, data_dir).select(*S.INPUT_COLUMNS)


def resolve_same_block_spends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inputs spending an earlier output of their own block, resolved from it."""
    return R.resolve_same_block_spends(_valid_docs(spark, data_dir))


def unresolved_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inputs with no output to spend, with the cause."""
    return R.unresolved_inputs(_resolved(spark, data_dir))


def spend_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each resolved input linked to the output it spends and that output's height."""
    return R.spend_edges(_resolved(spark, data_dir))


def block_value_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid block, counts and value totals of its transactions, inputs and outputs."""
    valid = _valid_docs(spark, data_dir)
    return R.block_value_totals(valid, R.resolve_all(valid, read_table(spark, data_dir, "output_rows")))


# Value flows ------------------------------------------------------------------------

def transaction_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fee and fee rate of every non-coinbase transaction of the valid documents."""
    return L.transaction_fees(_valid_docs(spark, data_dir), read_table(spark, data_dir, "output_rows"))


def block_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid block, its fees, unpriced transactions, coinbase value and minted value."""
    return L.block_fees(_valid_docs(spark, data_dir), read_table(spark, data_dir, "output_rows"))


def unspent_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stored outputs that no input of a valid document spends."""
    return L.unspent_outputs(_valid_docs(spark, data_dir), read_table(spark, data_dir, "output_rows"))


def address_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per address, outputs and value received, spent and unspent."""
    return L.address_balances(_valid_docs(spark, data_dir), read_table(spark, data_dir, "output_rows"))


def block_spent_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid block, how old (in blocks) the outputs its inputs spend are."""
    return L.block_spent_age(_valid_docs(spark, data_dir), read_table(spark, data_dir, "output_rows"))


def address_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per address and UTC day, committed outputs received and their value."""
    return L.address_daily_activity(read_table(spark, data_dir, "block_rows"),
                                    read_table(spark, data_dir, "output_rows"))


# Explorer ---------------------------------------------------------------------------

def _all_valid_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid document per scope and height from dumps and node replies."""
    return N.split_valid(raw.latest_stored_documents(read_table(spark, data_dir, "block_docs"),
                                                     read_table(spark, data_dir, "rpc_replies")))[0]


def unspent_outputs_at_height(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unspent-output set of each scope half-way up its stored chain."""
    outputs = read_table(spark, data_dir, "output_rows")
    return E.unspent_outputs_at_height(_all_valid_docs(spark, data_dir), outputs, E.half_way(outputs))


def unspent_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and value of unspent outputs by their age in blocks below the tip."""
    outputs = read_table(spark, data_dir, "output_rows")
    heights = outputs.select(*S.SCOPE, F.col("block_height").alias("height"))
    for source in ("block_docs", "rpc_replies"):
        heights = heights.unionByName(read_table(spark, data_dir, source).select(*S.SCOPE, "height"))
    tips = heights.groupBy(*S.SCOPE).agg(F.max("height").alias("height"))
    return E.unspent_age_profile(_all_valid_docs(spark, data_dir), outputs, tips)


def address_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every address's account statement, one row per transaction, with the running balance."""
    return E.address_statements(_all_valid_docs(spark, data_dir), read_table(spark, data_dir, "output_rows"))


def address_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses grouped by presumed owner, because transactions spend from them together."""
    return E.address_clusters(R.resolve_all(_all_valid_docs(spark, data_dir), read_table(spark, data_dir, "output_rows")))


def daily_chain_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scope and day: blocks, transactions, value paid, active and new addresses."""
    valid = _all_valid_docs(spark, data_dir)
    return E.daily_chain_activity(valid, R.resolve_all(valid, read_table(spark, data_dir, "output_rows")))


def transaction_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with its inputs, outputs and the spenders of those, written as a table in txid order."""
    valid = _all_valid_docs(spark, data_dir)
    path = new_run_dir(spark, "transaction_pages")
    E.write_pages(E.transaction_pages(valid, R.resolve_all(valid, read_table(spark, data_dir, "output_rows"))), path)
    return spark.read.parquet(path)


def trace_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outputs that funds of each scope's busiest address may have reached, and in how many hops."""
    return tracing.trace_funds(_all_valid_docs(spark, data_dir), read_table(spark, data_dir, "output_rows"))


# Nodes ------------------------------------------------------------------------------

def scan_live_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """What running nodes gave for every height they were asked for, from the log of their calls."""
    return node_log.scan_node(read_table(spark, data_dir, "node_calls")).select(
        *S.BLOCK_KEY, "outcome", "hash", "received_at", F.size("doc.tx").cast("long").alias("tx_count"))


def audit_stored_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored blocks against the source's current documents, those of nodes before those of dumps."""
    given = saved(node_log.node_documents(node_log.scan_node(read_table(spark, data_dir, "node_calls"))), "node-documents")
    dumped = raw.all_documents(read_table(spark, data_dir, "block_docs"), read_table(spark, data_dir, "rpc_replies"))
    others = raw.latest_documents(dumped.join(given.select(*S.BLOCK_KEY), S.BLOCK_KEY, "left_anti"))
    return audit.audit_stored_blocks(N.split_valid(others.unionByName(given))[0],
                                     read_table(spark, data_dir, "block_rows"), read_table(spark, data_dir, "output_rows"))


# Telemetry --------------------------------------------------------------------------

def operation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operation counts by component, operation, chain labels and outcome."""
    return M.operation_counts(read_table(spark, data_dir, "op_events"))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative duration histograms per operation label set."""
    return M.duration_histogram(read_table(spark, data_dir, "op_events"))


def batch_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative histograms of heights per processed batch."""
    return M.batch_size_histogram(read_table(spark, data_dir, "op_events"))


def operation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operations per second over sliding five-minute windows."""
    return M.operation_rate(read_table(spark, data_dir, "op_events"))


def latency_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolated p95 latency per sliding window and operation."""
    return M.latency_p95(read_table(spark, data_dir, "op_events"))


def observed_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct network labels of store operations."""
    return M.observed_networks(read_table(spark, data_dir, "op_events"))


# Writing jobs -----------------------------------------------------------------------
# Each run gets a fresh store below the session's checkpoint folder; the data
# folder's block_rows and output_rows are its read-only starting state.

def _store(spark: SparkSession, data_dir: str, job: str):
    from utxoflow.plans.store import ChainStore
    from utxoflow.session import new_run_dir
    from utxoflow.sources.tables import table_path
    return ChainStore(spark, new_run_dir(spark, job), seeds={
        "block_rows": [table_path(data_dir, "block_rows")],
        "output_rows": [table_path(data_dir, "output_rows")],
    })


def _stream_source(data_dir: str, name: str) -> str:
    """A glob naming the table's files, as file streams read folders or globs."""
    from utxoflow.sources.tables import table_path
    return table_path(data_dir, name) + "*"


def follow_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register missing heights up to the tip as new rows in a fresh store."""
    from utxoflow.plans import stages
    return stages.follow_chain(_store(spark, data_dir, "follow_chain"), _tips(spark, data_dir)).headers


def ingest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write transactions, outputs and lookup of new heights, then their headers, in a fresh store."""
    from utxoflow.plans import stages
    return stages.ingest_history(_store(spark, data_dir, "ingest_history"),
                                 read_table(spark, data_dir, "block_docs"),
                                 read_table(spark, data_dir, "rpc_replies")).headers


def backfill_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write resolved inputs of eligible heights, then their headers as processed, in a fresh store."""
    from utxoflow.plans import stages
    return stages.backfill_inputs(_store(spark, data_dir, "backfill_inputs"),
                                  read_table(spark, data_dir, "block_docs"),
                                  read_table(spark, data_dir, "rpc_replies")).headers


def sync_new_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring chains that only their nodes hold into an empty store; status of every height up to the tip."""
    from utxoflow.plans import sync
    from utxoflow.plans.store import ChainStore
    calls = read_table(spark, data_dir, "node_calls").join(
        read_table(spark, data_dir, "block_rows").select(*S.SCOPE).distinct(), S.SCOPE, "left_anti")
    scan = saved(node_log.scan_node(calls), "node-scan")
    documents = node_log.node_documents(scan)
    store = ChainStore(spark, new_run_dir(spark, "sync_new_chain"))
    sync.sync_chain(store, node_log.node_tips(calls), documents)
    return sync.sync_report(store, documents, scan)


def compact_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the block and output tables keeping only their latest rows."""
    from utxoflow.plans import stages
    return stages.compact_tables(_store(spark, data_dir, "compact_tables"))


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain block documents as a stream through all three stages; status of every height."""
    from utxoflow.streaming.ingest import run_ingest
    return run_ingest(spark, _stream_source(data_dir, "block_docs"),
                      _store(spark, data_dir, "stream_ingest"))


def stream_block_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current-status table from the block log read as a stream."""
    from utxoflow.session import new_run_dir
    from utxoflow.streaming.block_status import run_block_status
    return run_block_status(spark, _stream_source(data_dir, "block_rows"),
                            new_run_dir(spark, "stream_block_status"))


def stream_operation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """operation_rate maintained over telemetry read as a stream."""
    from utxoflow.session import new_run_dir
    from utxoflow.streaming.telemetry import run_operation_rate
    return run_operation_rate(spark, _stream_source(data_dir, "op_events"),
                              new_run_dir(spark, "stream_operation_rate"))


def stream_latency_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """latency_p95 maintained over telemetry read as a stream."""
    from utxoflow.session import new_run_dir
    from utxoflow.streaming.telemetry import run_latency_p95
    return run_latency_p95(spark, _stream_source(data_dir, "op_events"),
                           new_run_dir(spark, "stream_latency_p95"))

"""utxoflow: Spark jobs that load UTXO block chains into versioned tables.

Block documents as a node returns them are validated and flattened into
blocks, transactions, outputs, an output lookup and inputs. Inputs are joined
to the outputs they spend, the block table's version log is reduced to the
current status per height, and gaps, frontiers and ingest telemetry are
summarised. Everything is a DataFrame transformation, so the same code runs
on a laptop and on a cluster.
"""

__version__ = "0.1.0"

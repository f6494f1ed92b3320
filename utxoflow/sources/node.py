"""Fetch block documents for requested heights from a running node.

The dumps in ``block_docs`` and the stored replies in ``rpc_replies`` are what
a node returns; this module asks a node directly instead. Heights are spread
over ``partitions`` tasks, which is also the number of requests in flight at
once, so it caps the load on the node. Each task sends JSON-RPC batches: one
``getblockhash`` call per height, then one ``getblock`` call (verbosity 2:
transactions in full) per hash. Every height gives one reply row shaped like
``rpc_replies``; a failed call leaves its body null, so the reply parser marks
it corrupt and the history stage quarantines it like any undecodable reply.

Nothing is fetched on the driver; replies are parsed by ``from_json`` with the
document schema (``raw.reply_documents``).
"""

from __future__ import annotations

import base64
import datetime as dt
import json
import sys
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxoflow import schemas as S
from utxoflow.sources.raw import reply_documents

# Heights asked for in one JSON-RPC batch.
DEFAULT_BATCH = 100
DEFAULT_TIMEOUT_S = 60.0
# Verbosity of getblock that returns every transaction decoded.
BLOCK_VERBOSITY = 2

# post(url, body bytes, headers, timeout seconds) -> reply bytes
Transport = Callable[[str, bytes, dict, float], bytes]


def http_post(url: str, body: bytes, headers: dict, timeout: float) -> bytes:
    request = urllib.request.Request(url, data=body, headers=headers, method="POST")
    with urllib.request.urlopen(request, timeout=timeout) as reply:
        return reply.read()


def _call_batch(post: Transport, url: str, headers: dict, timeout: float,
                calls: list[tuple[str, list]]) -> list:
    """Results of a JSON-RPC batch in call order; None for a failed call or batch."""
    payload = [{"jsonrpc": "1.0", "id": i, "method": m, "params": p} for i, (m, p) in enumerate(calls)]
    try:
        replies = json.loads(post(url, json.dumps(payload).encode(), headers, timeout))
    except (OSError, ValueError):
        return [None] * len(calls)
    by_id = {r.get("id"): r for r in replies if isinstance(r, dict)} if isinstance(replies, list) else {}
    out = []
    for i in range(len(calls)):
        r = by_id.get(i)
        out.append(r.get("result") if r is not None and r.get("error") is None else None)
    return out


def fetch_replies(heights: DataFrame, url: str, partitions: int, user: str | None = None,
                  password: str | None = None, batch: int = DEFAULT_BATCH,
                  timeout: float = DEFAULT_TIMEOUT_S, post: Transport | None = None) -> DataFrame:
    """One ``rpc_replies``-shaped row per requested (coin, network, height).

    ``heights`` needs ``coin``, ``network`` and ``height``; ``url`` is the
    node's RPC endpoint for them. ``body`` is the block as JSON text, or null
    when the node could not return it.
    """
    headers = {"Content-Type": "application/json"}
    if user is not None:
        token = base64.b64encode(f"{user}:{password or ''}".encode()).decode()
        headers["Authorization"] = f"Basic {token}"
    send = post or http_post

    def fetch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), batch):
                part = frame.iloc[start:start + batch]
                wanted = [int(h) for h in part["height"]]
                hashes = _call_batch(send, url, headers, timeout,
                                     [("getblockhash", [h]) for h in wanted])
                known = [(i, h) for i, h in enumerate(hashes) if isinstance(h, str)]
                blocks = _call_batch(send, url, headers, timeout,
                                     [("getblock", [h, BLOCK_VERBOSITY]) for _, h in known])
                bodies: list[str | None] = [None] * len(wanted)
                for (i, _), block in zip(known, blocks):
                    if isinstance(block, dict):
                        bodies[i] = json.dumps(block)
                now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                yield pd.DataFrame({"coin": part["coin"].to_numpy(), "network": part["network"].to_numpy(),
                                    "height": wanted, "received_at": [now] * len(wanted),
                                    "body": bodies})

    spread = heights.select("coin", "network", F.col("height").cast("long")).repartition(
        int(partitions), "coin", "network", "height")
    return spread.mapInPandas(fetch, S.RPC_REPLY_SCHEMA)


def scan_live_node(heights: DataFrame, url: str, partitions: int, **options) -> DataFrame:
    """Block documents (raw block schema) of the requested heights, fetched from a
    node; heights the node could not return are left out (see ``fetch_replies``
    for the reply rows, corrupt ones included)."""
    return reply_documents(fetch_replies(heights, url, partitions, **options))


# Ship this module's code with the tasks, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""An index of fixed-size blocks, bucketed by key, and the shuffle that routes blocks and probes to their buckets.

Keys are shuffled as compressed packets, one per sender and destination. If every shard sent directly to
every bucket, the packet count would grow quadratically with corpus size, until each packet held a single key. Each
sender is therefore limited to ``fan_out`` destinations. With more buckets than that, it sends to regions (ranges
of buckets), and relay stages merge about one shard's worth of packets per group and repartition their region.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from blotter.llm.arrays import find_runs
from blotter.llm.frames import compute_group_count

# With 4 MB shards, one shuffle round handles 64 GB of text and two handle 128 TB.
FAN_OUT = 2048
PACKET_SCHEMA = "region long, sender long, blocks binary, probes binary"
_SHARDS_PER_BUCKET = 8
_KEYS_PER_BUCKET = 1 << 32


@dataclass(frozen=True)
class BlockIndex:
    """A distributed block index over ``n_shelves`` shards.

    Block arrays have the rows key, doc, position and shard ID. Probe arrays have the rows key and shard ID.
    """

    n_shelves: int
    fan_out: int = FAN_OUT

    def __post_init__(self) -> None:
        if self.fan_out < 2:
            raise ValueError(
                f"A sender needs at least 2 destinations, not {self.fan_out}"
            )

    @property
    def n_keys(self) -> int:
        return self._n_buckets * _KEYS_PER_BUCKET

    @property
    def n_relays(self) -> int:
        """The number of relay stages between a key's source shard and its bucket."""
        return next(n for n in count() if self.fan_out ** (n + 1) >= self._n_buckets)

    def packets(
        self, shard_id: int, blocks: np.ndarray, probe_keys: np.ndarray
    ) -> pa.Table:
        """Build a shard's packets from its blocks (key, doc, position) and probe keys. Both must be sorted by key."""
        blocks, probes = (
            np.vstack([rows, np.full(rows.shape[-1], shard_id)])
            for rows in (blocks, probe_keys)
        )
        return self._divide(shard_id, blocks, probes, self.n_relays)

    def hits(self, packets: DataFrame) -> DataFrame:
        """Look up the earliest block for each probe, excluding blocks from the probing shard itself.

        Returns ``(doc, position, shelf)`` rows, where ``shelf`` is the ID of the probing shard.
        """
        for remaining_relays in reversed(range(self.n_relays)):
            packets = self._relay(packets, remaining_relays)
        return packets.groupBy("region").applyInArrow(
            _probe_bucket, "doc long, position long, shelf long"
        )

    @property
    def _n_buckets(self) -> int:
        return compute_group_count(self.n_shelves, _SHARDS_PER_BUCKET)

    @property
    def _width(self) -> int:
        """The smallest fan-out per shuffle round that reaches all buckets, which maximizes packet size."""
        return bisect_left(
            range(self.fan_out),
            self._n_buckets,
            key=lambda width: width ** (self.n_relays + 1),
        )

    def _relay(self, packets: DataFrame, remaining_relays: int) -> DataFrame:
        def merge_and_repartition(received: pa.Table) -> pa.Table:
            probes = np.hstack(
                [_unpack(packed, 2) for packed in received["probes"].to_pylist()]
            )
            probes = probes[:, np.argsort(probes[0], kind="stable")]
            return self._divide(
                received["sender"][0].as_py(),
                _get_earliest_blocks(received),
                probes,
                remaining_relays,
            )

        relay_groups = packets.withColumn(
            "sender", expr(f"sender div {self._width}")
        ).groupBy("region", "sender")
        return relay_groups.applyInArrow(merge_and_repartition, PACKET_SCHEMA)

    def _divide(
        self, sender: int, blocks: np.ndarray, probes: np.ndarray, remaining_relays: int
    ) -> pa.Table:
        """Partition blocks and probes into one packet per probed region. Every block key must also be a probe key."""
        regions = probes[0] // (_KEYS_PER_BUCKET * self._width**remaining_relays)
        starts, _ = find_runs(regions)
        block_partitions = np.split(
            blocks, np.searchsorted(blocks[0], probes[0, starts]), axis=1
        )[1:]
        return pa.table(
            {
                "region": regions[starts],
                "sender": np.full(len(starts), sender),
                "blocks": pa.array(map(_pack, block_partitions), pa.binary()),
                "probes": pa.array(
                    map(_pack, np.split(probes, starts, axis=1)[1:]), pa.binary()
                ),
            }
        )


def _get_earliest_blocks(packets: pa.Table) -> np.ndarray:
    blocks = np.hstack([_unpack(packed, 4) for packed in packets["blocks"].to_pylist()])
    blocks = blocks[:, np.lexsort(blocks[2::-1])]
    return blocks[:, find_runs(blocks[0])[0]]


def _probe_bucket(packets: pa.Table) -> pa.Table:
    keys, docs, positions, block_shards = map(
        np.ascontiguousarray, _get_earliest_blocks(packets)
    )
    hits = []
    for packed in packets["probes"]:
        probe_keys, probe_shards = _unpack(packed.as_py(), 2)
        n_in_range = (
            np.searchsorted(probe_keys, keys[-1], side="right") if len(keys) else 0
        )
        probe_keys = probe_keys[:n_in_range]
        probe_shards = probe_shards[:n_in_range]
        block_indices = np.searchsorted(keys, probe_keys)
        is_hit = (keys[block_indices] == probe_keys) & (
            block_shards[block_indices] != probe_shards
        )
        hits.append([block_indices[is_hit], probe_shards[is_hit]])
    block_indices, requesting_shards = np.hstack(hits)
    return pa.table(
        {
            "doc": docs[block_indices],
            "position": positions[block_indices],
            "shelf": requesting_shards,
        }
    )


def _pack(table: np.ndarray) -> bytes:
    """Serialize a row of sorted keys and additional integer rows to a few bytes per key.

    Keys are delta-encoded, then all values are split into byte planes and compressed with Zstandard.
    """
    table = table.astype("<i8", order="C")
    table[0, 1:] = np.diff(table[0])
    return zstandard.compress(table.view(np.uint8).reshape(-1, 8).T.tobytes(), level=1)


def _unpack(packed: bytes, n_rows: int) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    table = byte_planes.T.flatten().view("<i8").reshape(n_rows, -1)
    table[0] = table[0].cumsum()
    return table

"""Boolean queries from blocks of documents to a sharded key space, implemented as shuffles of packed arrays.

Each block deduplicates its entries, sends one request to each shard, and receives one bit per entry. With very many
shards, a request would hold a single entry and cost ten times its payload, so requests are routed through relays
instead. With n shards, a relay serves √n shards for √n blocks, so it receives about one block's worth of entries.
It deduplicates them again before querying the shards, which also prevents skew from a hot key present in every block.

Results do not depend on row order, so a retried task stays consistent with the output of the other tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

# Up to this many shards, small requests cost less than a second hop.
MAX_FAN_OUT = 2**14

_ENVELOPE_FIELDS = {"sender": pa.int64(), "address": pa.int64(), "note": pa.binary()}
_RESPONSE_SCHEMA = pa.schema({**_ENVELOPE_FIELDS, "flags": pa.binary()})


class MergedEntries(NamedTuple):
    """Deduplicated entries: their sorted `shards` and one array for each of their `fields`.

    For each input entry, `entry_of` is the index of its deduplicated entry, and `settled` is whether its result is
    already known to be true from the local entries alone.
    """

    shards: np.ndarray
    fields: tuple[np.ndarray, ...]
    entry_of: np.ndarray
    settled: np.ndarray


def shards_per_address(n_shards: int, max_fan_out: int = MAX_FAN_OUT) -> int:
    """Return the number of shards that one request covers, which is 1 if blocks can address every shard directly."""
    return 1 if n_shards <= max_fan_out else math.isqrt(n_shards - 1) + 1


@dataclass(frozen=True)
class ShardQuery:
    """A sharded boolean query over entries with the given `fields`.

    `merge` takes the shards and the fields and deduplicates the entries. `decide` takes the fields of all entries that
    a shard receives and returns a flag for each. Each address covers `span` shards.
    """

    fields: Mapping[str, type]
    merge: Callable[..., MergedEntries]
    decide: Callable[..., np.ndarray]
    span: int

    @property
    def schema(self) -> pa.Schema:
        """The Arrow schema of a request."""
        return pa.schema(
            {**_ENVELOPE_FIELDS, **dict.fromkeys(self._packed_types, pa.binary())}
        )

    def send(
        self,
        sender: int,
        entries: MergedEntries,
        metadata: Mapping[int, bytes] | None = None,
    ) -> pa.Table:
        """Build one request per address. Its `metadata` is echoed back in the `note` column of the response."""
        slices = self._parts(entries.shards)
        arrays = {
            "shards": entries.shards.astype(np.uint32),
            **dict(zip(self.fields, entries.fields)),
        }
        payloads = (
            [arrays[name][bounds].tobytes() for bounds in slices.values()]
            for name in self._packed_types
        )
        envelopes = (
            [sender] * len(slices),
            list(slices),
            list(map((metadata or {}).get, slices)),
        )
        return pa.table([*envelopes, *payloads], schema=self.schema)

    def ask(self, requests: DataFrame) -> DataFrame:
        """Run the query and return one response per request, with one bit per entry in `flags`."""
        response_schema = from_arrow_schema(_RESPONSE_SCHEMA)
        if self.span == 1:
            return requests.groupBy("address").applyInArrow(
                lambda received: self._answer(
                    received, self.decide(*self._open(received))
                ),
                response_schema,
            )
        direct_query = replace(self, span=1)

        def forward_requests(received: pa.Table) -> pa.Table:
            return direct_query.send(
                received["relay"][0].as_py(), self.merge(*self._open(received))
            )

        def relay_responses(received: pa.Table, responses: pa.Table) -> pa.Table:
            return self._answer(
                received,
                direct_query.outcome(responses, self.merge(*self._open(received))),
            )

        relay_key = f"sender div {self.span} * {self.span} + address AS relay"
        by_relay = requests.selectExpr(relay_key, "*").groupBy("relay")
        responses = direct_query.ask(
            by_relay.applyInArrow(
                forward_requests, from_arrow_schema(direct_query.schema)
            )
        )
        return by_relay.cogroup(responses.groupBy("sender")).applyInArrow(
            relay_responses, response_schema
        )

    def outcome(self, responses: pa.Table, entries: MergedEntries) -> np.ndarray:
        """Return the boolean result for each input entry that was merged into `entries`."""
        return (
            self.unpack(responses, "flags", entries.shards)[entries.entry_of]
            | entries.settled
        )

    def pack(self, flags: np.ndarray, shards: np.ndarray) -> dict[int, bytes]:
        """Pack one flag per entry of `shards` into a bitmap per address, for use as request metadata."""
        return {
            address: np.packbits(flags[bounds]).tobytes()
            for address, bounds in self._parts(shards).items()
        }

    def unpack(
        self, responses: pa.Table, column: str, shards: np.ndarray
    ) -> np.ndarray:
        """Unpack the `flags` or `note` column into one flag per entry of `shards`. Missing responses yield False."""
        flags = np.zeros(len(shards), bool)
        slices = self._parts(shards)
        for address, bitmap in zip(
            responses["address"].to_pylist(), responses[column].to_pylist()
        ):
            bounds = slices[address]
            flags[bounds] = np.unpackbits(
                np.frombuffer(bitmap, np.uint8), count=bounds.stop - bounds.start
            )
        return flags

    @property
    def _packed_types(self) -> Mapping[str, type]:
        return self.fields if self.span == 1 else {"shards": np.uint32, **self.fields}

    def _parts(self, shards: np.ndarray) -> dict[int, slice]:
        """Map each address to its slice of the sorted `shards` array."""
        addresses, starts = (
            values.tolist()
            for values in np.unique(shards // self.span, return_index=True)
        )
        return dict(zip(addresses, map(slice, starts, [*starts[1:], len(shards)])))

    def _open(self, requests: pa.Table) -> list[np.ndarray]:
        """Deserialize the request payloads into one concatenated array per field."""
        return [
            np.frombuffer(b"".join(requests[name].to_pylist()), dtype)
            for name, dtype in self._packed_types.items()
        ]

    def _answer(self, requests: pa.Table, flags: np.ndarray) -> pa.Table:
        name, dtype = next(iter(self.fields.items()))
        ends = (
            np.cumsum(list(map(len, requests[name].to_pylist())))
            // np.dtype(dtype).itemsize
        )
        bitmaps = pa.array(
            [np.packbits(chunk).tobytes() for chunk in np.split(flags, ends[:-1])],
            pa.binary(),
        )
        return requests.append_column("flags", bitmaps).select(_RESPONSE_SCHEMA.names)

"""Flow records for release: addresses become pseudonyms that keep the structure of subnets.

Each of an address's four numbers is replaced by a secret permutation of 0 to 255
that depends on the numbers before it. So two addresses share their first numbers
exactly if their pseudonyms do. The permutation is a Feistel network over the two
halves of a number; its round tables are the digits of a keyed digest.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from hashlib import sha256, sha512

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.config import DEFAULTS, FlowDefaults
from flowlens.functions.markers import is_monitored

ROUNDS = 8
_NUMBER = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
PLAIN_ADDRESS = rf"^{_NUMBER}(\.{_NUMBER}){{3}}\z"


@lru_cache(maxsize=1 << 16)
def pseudonym(address: str, secret: str) -> str:
    """The pseudonym of a four-number address under the digest of a secret key."""
    numbers, out = address.split("."), []
    for n, number in enumerate(numbers):
        # 16 digits for each round, drawn from the key and the numbers before this one.
        digits = sha512(".".join([secret, *numbers[:n]]).encode()).hexdigest()
        state = int(number)
        for k in range(ROUNDS):
            left, right = state >> 4, state & 15
            state = right << 4 | left ^ int(digits[16 * k + right], 16)
        out.append(str(state))
    return ".".join(out)


def pseudonyms(key: str) -> Callable[[Column], Column]:
    """Maps a column of plain addresses to their pseudonyms, each different address of a batch once."""
    secret = sha256(key.encode()).hexdigest()

    @F.arrow_udf("string")
    def named(addresses: pa.Array) -> pa.Array:
        coded = addresses.dictionary_encode()
        return pa.array([pseudonym(a, secret) for a in coded.dictionary.to_pylist()], pa.string()).take(coded.indices)
    return named


def release_flows(flows: DataFrame, key: str, cfg: FlowDefaults = DEFAULTS) -> DataFrame:
    """Flows between plain four-number addresses, with pseudonyms in place of both; other flows are left out.

    ``key`` is secret. The same key gives an address the same pseudonym in every
    run; whoever has it can compute them, so it never goes to the output.
    """
    both = flows.where(F.col("src_ip").rlike(PLAIN_ADDRESS) & F.col("dst_ip").rlike(PLAIN_ADDRESS))
    named = pseudonyms(key)
    sides = [c for side in ("src", "dst") for c in (
        named(F.col(f"{side}_ip")).alias(f"{side}_anon"), F.col(f"{side}_port"),
        is_monitored(f"{side}_ip", cfg.markers, cfg.match).alias(f"{side}_inner"))]
    return both.select("start_ts", "duration_ms", "protocol", *sides, "packets", "bytes")

"""A small sample of flows that still tells how many bytes any host, port or hour moved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.sinks.flow_archive import RECORD

#: Records of at least this many bytes are all kept.
SAMPLE_BYTES = 100_000


def flow_sample(flows: DataFrame, seed: str = "flowlens", sample_bytes: int = SAMPLE_BYTES) -> DataFrame:
    """The sampled records, each with ``est_bytes``, the bytes that it stands for.

    A record is kept with probability bytes / ``sample_bytes``, so the sum of
    ``est_bytes`` over any group of records estimates the group's bytes. A hash of
    the seed and of the record itself decides, so the same record always meets the
    same fate, wherever and however often it was logged. Lines that repeat a record
    are therefore merged only after sampling, when few are left.
    """
    # Nulls and empty texts leave a hash as it is, so each is marked.
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in RECORD[2:7]]
    numbers = [F.coalesce(F.col(c), F.lit(-1)) for c in ("duration_ms", "packets", "bytes", "flows")]
    draw = F.pmod(F.xxhash64(F.lit(seed), "start_ts", *numbers, *fields), F.lit(sample_bytes))
    return flows.where(draw < F.col("bytes")).select(*RECORD).distinct().withColumn(
        "est_bytes", F.greatest("bytes", F.lit(sample_bytes).cast("bigint")))

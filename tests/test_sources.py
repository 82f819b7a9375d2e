"""Reading a real log directory, and the ledger."""

import os
import tempfile

from flowlens.operators.parse import monitored_lines
from flowlens.operators.profile import host_minute_profile
from flowlens.session import SCAN_BYTES
from flowlens.sources.tables import load_tables


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")


def test_tasks_read_small_parts_of_the_tables(spark, sf_dir):
    name = "spark.sql.files.maxPartitionBytes"
    spark.conf.unset(name)
    try:
        load_tables(spark, sf_dir)
        assert spark.conf.get(name) == SCAN_BYTES
        spark.conf.set(name, "1m")
        load_tables(spark, sf_dir)
        assert spark.conf.get(name) == "1m"
    finally:
        spark.conf.unset(name)


def test_stages_with_methods_too_long_to_compile_are_not_fused(spark, sf_dir):
    name = "spark.sql.codegen.hugeMethodLimit"
    spark.conf.unset(name)
    try:
        load_tables(spark, sf_dir)
        assert int(spark.conf.get(name)) == 8000
        spark.conf.set(name, 20_000)
        load_tables(spark, sf_dir)
        assert int(spark.conf.get(name)) == 20_000
    finally:
        spark.conf.unset(name)

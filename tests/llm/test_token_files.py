"""Token files hold what the tokenizer's own library gives, and any document is found in them."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowlens.llm.token_files import PerfectHash, TextEncoder, read_token_files, write_token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_texts_are_encoded_as_by_the_library(library):
    rng = random.Random(1)
    signs = [" ", " ", " ", "  ", "\n", "\t", "\r\n", " ", "　", "\x1c", "\x85", "a", "It", "'s", "'", "12", "é", "日本",
             "!?", "<|endoftext|>", "the", "word", "\U0001f600"]
    texts = ["", " ", "  ", " a", "a ", "a \n b", *["".join(rng.choices(signs, k=rng.randrange(1, 14))) for _ in range(20_000)]]
    with open(PATH, encoding="utf-8") as f:
        encoder = TextEncoder(f.read())
    vocab = [library.decode([i]) for i in range(0, 50_000, 7)]
    texts += ["".join(rng.choices(vocab, k=9)) for _ in range(5000)] + ["x" + " " * 1_200_000 + "y"]
    for text in texts:
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text[:99])


def test_a_perfect_hash_numbers_all_keys():
    for n in (0, 1, 2, 1000, 30_000):
        keys = np.random.default_rng(n).integers(0, 1 << 63, (n, 2)).astype(np.uint64)
        assert sorted(PerfectHash.of(keys).slots(keys).tolist()) == list(range(n))
    with pytest.raises(ValueError):
        PerfectHash.of(np.zeros((2, 2), np.uint64))


def test_documents_are_found_in_the_files(spark, tables, library):
    rng = random.Random(2)
    texts = {i * 7 - 50: " ".join(f"w{rng.randrange(99)}" for _ in range(rng.randrange(60))) for i in range(900)}
    texts |= {-51: None, -52: "", 9_000_000_000: "long " * 50_000}
    rows = [(i, t, "clash") for i, t in texts.items()] + [(None, "no id", None), (6, "again", None), (6, "again", None)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    files = write_token_files(docs, PATH, f"file:{tables}/tokens", shard_bytes=20_000, part_keys=100)
    assert files.parts > 5 and files.shards.count() > 5
    expected, start = [], 0
    for i, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((i, start, ids))
        start += len(ids)
    keys = docs.select("doc_id").distinct().union(spark.sql("select 999999999L"))
    got = [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in read_token_files(files, keys).collect()]
    assert sorted(got, key=lambda r: r[1]) == expected
    for doc_id in (None, -52, 6, 13, 9_000_000_000, 999_999_999):
        assert [ids.tolist() for ids in files.ids_of(doc_id)] == [ids for i, _, ids in expected if i == doc_id]
    none = write_token_files(docs.where(F.lit(False)), PATH, f"file:{tables}/no-tokens")
    assert read_token_files(none, docs.limit(0)).collect() == []

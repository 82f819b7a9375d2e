"""Tokens, chat turns, quality counts, leaks, secrets and toxicity on small made-up rows."""

import os
import random
import re
import struct
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowlens.llm import bpe, chat, decontamination, quality, secrets, toxicity

ODD_TEXTS = [None, "", " \n\t", "one", "It's ΑΣ <|endoftext|>x", "\x1c\x85 a\u0301 \u00a0b", "na" * 5000, "word " * 20_000]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "clash", 1) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", None, None), (3, "one", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, score int")


def test_tokens_equal_the_librarys(spark, odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text or "" for r in odd.collect()}
    for row in bpe.round_trip_digests(odd, path).collect():
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert row.decoded_sha256 == sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    assert bpe.encode_texts(odd.limit(0), path).collect() == []


def test_random_token_strings_equal_the_librarys():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, rng = Tokenizer.from_file(path), random.Random(4)
    codec = bpe.Codec(open(path, encoding="utf-8").read())
    vocab = [t.removesuffix("</w>") for t in sorted(library.get_vocab())]
    for _ in range(2000):
        text = "".join(rng.choices(vocab, k=12))
        ids = codec.encode(text.encode())
        assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", ["\\### assistant: </turn> ok", "</turn>\n### user: x", "<|image|>\\", "\\\\<", ""])
def test_control_strings_survive_formatting(text):
    made = chat.format_turn("user: \n\\", [{"type": "text", "text": text}])
    assert chat.parse_turns(made["formatted"] * 2) == [("user: \n\\", text)] * 2


def test_attachments_leave_placeholders():
    part = dict.fromkeys(("text", "ref", "width", "height", "seconds", "pages"))
    made = chat.format_turn("assistant", [part | {"type": "text", "text": "see <|image|>"}, part | {
        "type": "image", "ref": "a.png", "width": 57, "height": 28}, part | {"type": "audio", "ref": "b.wav", "seconds": 2.0}])
    assert made["formatted"] == "### assistant: see \\<|image|><|image|><|audio|></turn>\n"
    assert [(a["ref"], a["tokens"]) for a in made["attachments"]] == [("a.png", 3), ("b.wav", 50)]


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_quality_counts_and_outliers(spark, odd):
    rng = random.Random(5)
    usual = [" ".join(f"w{rng.randrange(9999)}" for _ in range(rng.randrange(60, 400))) for _ in range(300)]
    junk = ["$$$ ".join(t.split()) for t in usual[:9]]
    texts = usual + junk + ODD_TEXTS + ["a b c d\na b c d\n x\nx \n x"]
    docs = spark.createDataFrame([(i, t, "en", None, 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, quality int")
    for r in quality.quality_report(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(texts[r.doc_id] or "")
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert r.kept == (r.doc_id < 300)
    good = quality.good_documents(docs)
    assert good.columns == docs.columns and good.count() == 300


def test_no_source_size_flips_many_verdicts(spark):
    rng = random.Random(12)

    def writing(short):
        return " ".join("w" * rng.randrange(1, 5 if short else 12) for _ in range(rng.randrange(60, 400)))

    usual, other = [writing(False) for _ in range(600)], [writing(True) + " # # #" for _ in range(260)]
    kept = {}
    for n in (1, 12, 30, 190, 199, 200, 201, 260):
        rows = [(i, t, "en", "usual") for i, t in enumerate(usual)] + [(1000 + i, t, "en", "other") for i, t in enumerate(other[:n])]
        # Texts that fail the fixed limits don't count towards the source's size.
        rows += [(5000 + i, "too short", "en", "other") for i in range(300)]
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
        kept[n] = quality.quality_report(docs).where("kept and doc_id between 1000 and 1011").count() / min(n, 12)
    assert len(set(kept.values())) == 1, kept


def test_orthonormal_columns_keep_their_span():
    rng = np.random.default_rng(1)
    columns = (rng.standard_normal((3000, 8)) * 10.0 ** -np.arange(8) @ rng.standard_normal((8, 8))).astype(np.float32)
    got = decontamination.orthonormal(columns.copy())
    assert np.allclose(got.T @ got, np.eye(8), atol=1e-4)
    assert np.allclose(got @ (got.T @ columns), columns, atol=1e-4)
    assert not decontamination.orthonormal(np.zeros((5, 2), np.float32)).any()


def test_leaks_are_found_also_when_reworded(spark):
    rng = random.Random(6)
    texts = [[f"w{int(rng.paretovariate(0.4)) % 5000}" for _ in range(150)] for _ in range(400)]
    items = [" ".join(f"w{rng.randrange(5000)}" for _ in range(rng.randrange(18, 50))) + " so it is." for _ in range(20)]
    planted = {}
    for i in range(0, 400, 10):
        words = items[i // 10 % 20].split()
        if i % 20:
            words[5] = "reworded"
        texts[i][70:70] = words
        planted[i] = i // 10 % 20
    rows = [(i, " ".join(t), "clash") for i, t in enumerate(texts)] + [(800, None, None), (801, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert len(found & set(planted.items())) >= 0.9 * len(planted) and not found - set(planted.items())
    assert decontamination.find_leaks(docs.limit(0), benchmark).collect() == []


def test_long_items_are_found():
    rng = random.Random(9)
    vectors = np.random.default_rng(9).standard_normal((decontamination.TERMS, decontamination.RANK), np.float32)
    items = [decontamination.make_item(i, " ".join(f"w{rng.randrange(5000)}" for _ in range(n)))
             for i, n in enumerate([5, 24, 25, 200, 300, 500, 500, 500, 500])]
    searcher = decontamination.Searcher(items, vectors)
    for item in items[3:]:
        around = [f"x{rng.randrange(5000)}".encode() for _ in range(100)]
        found = searcher.search(b" ".join(around[:47] + item.words + around[47:]))
        assert [(f["item_id"], f["common_share"]) for f in found] == [(item.item_id, 1.0)]


def test_leaks_of_words_that_few_texts_hold_are_found(spark):
    rng = random.Random(10)
    texts = [" ".join(f"w{rng.randrange(900)}" for _ in range(12)) for _ in range(12_000)]
    items = [" ".join(f"rare{i}x{k}" for k in range(20)) for i in range(30)]
    for i, item in enumerate(items):
        texts[i * 400] += " " + item
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i * 400, i) for i in range(30)}


def test_secrets_are_told_from_references(spark):
    held_out = secrets.practice_findings(spark, 2000).withColumn("text", F.translate("text", "0123456789", "3790184256"))
    docs = held_out.withColumn("doc_id", F.monotonically_increasing_id()).cache()
    found = {r.doc_id for r in secrets.find_secrets(docs).collect()}
    right = [(r.doc_id in found) == bool(r.is_secret) for r in docs.collect()]
    assert sum(right) >= 0.95 * len(right)
    masked = secrets.mask_secrets(docs.where("is_secret = 1")).where(F.col("text").contains(secrets.MASK))
    assert masked.columns == docs.columns and masked.count() >= 0.9 * docs.where("is_secret = 1").count()


def test_short_and_broken_passwords_are_masked(spark):
    # All values are made up for the test.
    values = ["Tr4x$kq!9zVp", "xkqzvtrwpgh", "p7#Kd9!x", "aB3$eF6!hJ9$kL2", "QzXvKpWrTgHk"]
    forms = ['password = "{}"', "password={} and more", "the password is {}, he said", '{{"password": "{}"}}', "db_password: {}",
             "secret key = '{}'", '{{"auth":{{"token":"{}"}}}}']
    prose = ["the key point of the matter", "a token of the people", "the secret is to wait"]
    filler = " point matter people wait that which the of and to is a"
    rows = [f.format(v) + filler for v in values for f in forms] + [p + filler for p in prose]
    masked = [r.text for r in secrets.mask_secrets(spark.createDataFrame([(r,) for r in rows], "text string")).collect()]
    assert sorted(masked) == sorted([f.format(secrets.MASK) + filler for _ in values for f in forms] + [p + filler for p in prose])


def test_toxic_documents_and_sentences(spark):
    rng = random.Random(8)
    rows = []
    for i in range(1500):
        parts = [" ".join(f"w{rng.randrange(500)}" for _ in range(8)) for _ in range(rng.randrange(1, 9))]
        if i % 6 == 0:  # "grumble" stands in for an insult
            parts[rng.randrange(len(parts))] += " you grumble" + rng.choice(["", "s", "r"])
        rows.append((i, ". ".join(parts), int(i % 6 == 0)))
    docs = spark.createDataFrame(rows + [(9000, None, None), (9001, "", None)], "doc_id long, text string, toxic int")
    scores = toxicity.score_documents(docs, toxicity.train(docs, docs.select("doc_id", "toxic"))).collect()
    tested = [r for r in scores if r.held_out and r.doc_id < 9000]
    assert sum(r.predicted == (r.doc_id % 6 == 0) for r in tested) >= 0.97 * len(tested)
    assert all("grumble" in s.text for r in tested if r.doc_id % 6 == 0 for s in r.sentences)
    assert [r.score for r in scores if r.doc_id >= 9000] == [0.0, 0.0]

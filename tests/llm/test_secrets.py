"""Secrets in ordinary prose, lists and structured data. All values are made up for the tests."""

import time

import pytest

from flowlens.llm import secrets


@pytest.fixture(scope="module")
def mask(spark):
    filler = " point matter people wait that which the of and to is a"

    def run(texts):
        table = spark.createDataFrame([(i, t and t + filler) for i, t in enumerate(texts)], "n int, text string")
        rows = sorted(secrets.mask_secrets(table).collect())
        return [r.text and r.text.removesuffix(filler) for r in rows]
    return run


def test_neighbouring_values_are_judged_by_themselves(mask):
    assert mask([
        "I have the key I lost", "token=5", "", None, "key", "password=",
        "password=Tr4xqkq9vZ,token=Zk3vT8pQ77",
        '{"key":17345,"name":"ann","city":"paris","note":"fine"}',
        "secret key = Qz7$vKpW9x; user = ann",
        "https://a.example/?token=Zk3vT8pQ77&user=ann",
        "{auth:{token:Zk3vT8pQ77}}",
    ]) == [
        "I have the key I lost", "token=5", "", None, "key", "password=",
        "password=[secret],token=[secret]",
        '{"key":17345,"name":"ann","city":"paris","note":"fine"}',
        "secret key = [secret]; user = ann",
        "https://a.example/?token=[secret]&user=ann",
        "{auth:{token:[secret]}}",
    ]


def test_long_texts_without_spaces_take_linear_time():
    judge = secrets.Judge({"name": 3, "note": 2})
    for unit in ('{"key":17345,"name":"ann"},', "key=", "key:ab1&", 'token="', "a1"):
        begun = time.process_time()
        judge.candidates(unit * (1_000_000 // len(unit)))
        assert time.process_time() - begun < 15, unit


def test_the_dictionary_holds_whole_ranks_of_words(spark):
    docs = spark.createDataFrame([("a b c",), ("a b d",), ("a e f",), (None,), ("",)], "text string")
    ws = secrets.Workspace(spark, "test")
    assert secrets.frequent_words(ws, docs, 3) == {"a": 3, "b": 2}
    assert secrets.frequent_words(ws, docs, 9) == {"a": 3, "b": 2, "c": 1, "d": 1, "e": 1, "f": 1}
    assert secrets.frequent_words(ws, docs.limit(0)) == {}


def test_all_findings_set_the_thresholds(spark):
    findings = secrets.practice_findings(spark)
    forest = secrets.learn(secrets.Workspace(spark, "test"), secrets.Judge({"name": 3, "note": 2}), findings)
    # Spark takes a sample of the rows beyond this number.
    assert max(10_000, forest.getMaxBins() ** 2) >= findings.count()

"""Secrets in texts: key-like strings, sorted from look-alikes by a random forest.

Long strings with digits are candidates, and so is any value after a word that
names a credential. Most are harmless: checksums, file names, numbers, parts of
addresses, ordinary words. The forest judges each by its length, how
its characters follow each other, how far dictionary words cover it, whether it
is part of a path, and the words around it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.llm.text import slices
from flowlens.llm.workspace import Workspace

#: The most frequent words, by number of texts, that count as a dictionary.
DICTIONARY_WORDS = 50_000
#: Words that a task counts before it hands its counts on.
COUNTED_WORDS = 300_000
TREES, DEPTH = 40, 7
PRACTICE_FINDINGS = 12_000
MASK = "[secret]"
#: Words and numbers that follow the name of a credential in ordinary writing and data.
ORDINARY_WORDS = ["to", "of", "the", "is", "was", "for", "that", "and", "point", "question", "required", "must", "people", "time",
                  "which", "number", "other", "between", "because", "none", "null", "true", "from", "with", "government",
                  "I", "a", "5", "12", "0", "17345", "2024", "x", "id", "he"]

_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{16,}")
_LETTERS = re.compile(r"[^\W\d_]{3,}")
_BEFORE = re.compile(r"([^\W\d_]+)(?:\W+is)?\W*$")
#: Words before a value that name a credential, and such that name a harmless identifier.
CREDENTIAL_NAMES = {"token", "secret", "password", "passwd", "key", "apikey", "credential", "credentials", "bearer", "auth"}
_NAME = "(?:" + "|".join(sorted(CREDENTIAL_NAMES, key=len, reverse=True)) + r")(?![^\W_])"
#: A quoted value after such a name, or one up to the next space, comma, semicolon, bracket, quote or parameter of an address.
#: Of several names in a row, as in "secret key = x", the last one has the value.
_NAMED = re.compile(r"(?i)(?<![^\W\d_])" + _NAME + r"""["'`]?(?:\s{0,9}(?:=>|:=|==?|:)\s{0,9}|\s{1,9}is\s{1,9}|\s{1,9})"""
                    r"""(?:(?="([^"\n]{1,500})")|(?='([^'\n]{1,500})')|(?=`([^`\n]{1,500})`)|(?!""" + _NAME
                    + r""")((?:(?!&\w+=)[^\s"'`,;()\[\]{}<>])+))""")
_CLOSING = ".:"
REFERENCE_NAMES = {"commit", "revision", "checksum", "digest", "sha", "md", "etag", "build", "id", "uuid", "isbn", "order"}


def count_words(docs: DataFrame) -> DataFrame:
    """Words of letters in all texts of ``docs``, each with the number of texts that hold it."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for part in slices(batches):
            for text in part.column(0).to_pylist():
                counts.update(w for w in set((text or "").lower().split()) if w.isalpha())
            if len(counts) > COUNTED_WORDS:
                yield pa.RecordBatch.from_pydict({"word": list(counts), "texts": list(counts.values())})
                counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                         ["word", "texts"])
    return docs.select("text").mapInArrow(run, "word string, texts long").groupBy("word").agg(F.sum("texts").alias("texts"))


def frequent_words(ws: Workspace, docs: DataFrame, most: int = DICTIONARY_WORDS) -> dict[str, int]:
    """The words that most texts hold, with the numbers of texts: as many whole ranks as fit into ``most`` words."""
    counts = ws.save(count_words(docs))
    ranks = counts.groupBy("texts").agg(F.count("*").alias("words"))
    fitting = ranks.withColumn("words", F.sum("words").over(Window.orderBy(F.desc("texts")))).where(F.col("words") <= most)
    least = fitting.agg(F.min("texts")).first()[0]
    words = {} if least is None else {r.word: r.texts for r in counts.where(F.col("texts") >= least).collect()}
    ws.drop(counts)
    return words


class Judge:
    """Finds candidates in a text and describes each by numbers."""

    def __init__(self, dictionary: dict[str, int]):
        self.words = {w for w in dictionary if len(w) >= 3}
        pairs: Counter = Counter()
        for word, texts in dictionary.items():
            for pair in zip(word, word[1:]):
                pairs[pair] += texts
        total = sum(pairs.values()) + 1
        self.unseen = math.log(0.1 / total)
        self.transitions = {pair: math.log(n / total) for pair, n in pairs.items()}

    def features(self, text: str, start: int, end: int) -> list[float]:
        """What the forest sees of a value. One of a single character has no transitions, which count as 0."""
        value = text[start:end]
        lower = value.lower()
        flow = [self.transitions.get(pair, self.unseen) for pair in zip(lower, lower[1:])]
        covered = sum(self._covered(run) for run in _LETTERS.findall(lower))
        entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
        before, after = text[max(0, start - 40):start], text[end:end + 2]
        near = _BEFORE.search(before.lower())
        name = near[1] if near else ""
        return [len(value), sum(flow) / max(1, len(flow)), covered / len(value), entropy, sum(c.isdigit() for c in value) / len(value),
                float(before[-1:] in ("/", ".", "@", "\\") or after[:1] in ("/", "@") or after[:1] == "." and after[1:].isalnum()),
                float(value.count("/")), float(before[-1:] in ("'", '"', "`")), float(before.rstrip(" '\"`")[-1:] in ("=", ":")),
                float(name in CREDENTIAL_NAMES), float(name in REFERENCE_NAMES)]

    def _covered(self, run: str) -> int:
        """Letters of ``run`` that belong to its longest dictionary words, taken from the left."""
        at = covered = 0
        while at < len(run):
            size = next((n for n in range(min(len(run) - at, 20), 2, -1) if run[at:at + n] in self.words), 0)
            covered += size
            at += size or 1
        return covered

    def candidates(self, text: str) -> list[dict]:
        """Spans to judge, in order. They overlap only where a quoted value of several words holds another one."""
        spans = []
        for m in _NAMED.finditer(text):
            start, end = m.span(m.lastindex)
            if m.lastindex == 4:
                end = start + len(text[start:end].rstrip(_CLOSING))
            if start < end:
                spans.append((start, end))
        whole = [(start, end) for start, end in spans if not any(c.isspace() for c in text[start:end])]
        at = 0
        for m in _CANDIDATE.finditer(text):
            while at < len(whole) and whole[at][1] <= m.start():
                at += 1
            if at == len(whole) or whole[at][0] >= m.end():
                spans.append(m.span())
        return [{"start": start, "end": end, "features": self.features(text, start, end)} for start, end in sorted(spans)]


CANDIDATES = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32(), "features": pa.list_(pa.float64())}))
CANDIDATES_DDL = "array<struct<start:int,end:int,features:array<double>>>"


def _described(rows: DataFrame, judge: Judge, keep: str) -> DataFrame:
    """One row for each candidate: the column ``keep``, and start, end and features."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [judge.candidates(t or "") for t in part.column("text").to_pylist()]
            some = [i for i, f in enumerate(found) if f]
            yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(some, pa.int64())),
                                              pa.array([found[i] for i in some], CANDIDATES)], [keep, "found"])
    kind = rows.schema[keep].dataType.simpleString()
    return rows.select(keep, "text").mapInArrow(run, f"{keep} {kind}, found {CANDIDATES_DDL}").select(
        keep, F.inline("found"))


def practice_findings(spark: SparkSession, count: int = PRACTICE_FINDINGS) -> DataFrame:
    """Labelled findings (text, is_secret) to learn from, made up from row numbers.

    Random values stand once where credentials do and once where checksums,
    paths and other references do; numbers and words with digits are harmless.
    Short values, with signs or of letters alone, stand where passwords do, and
    ordinary words after the same names are harmless.
    """
    digest = F.sha2(F.col("id").cast("string"), 256)
    value = F.element_at(F.array(
        F.substring(digest, 1, 40), F.substring(digest, 1, 32), digest, F.upper(F.substring(digest, 1, 40)),
        F.translate(F.substring(F.base64(F.unhex(digest)), 1, 36), "=", "a"),
        F.concat(F.lit("AK"), F.upper(F.substring(F.translate(F.base64(F.unhex(digest)), "+/=", "xyz"), 1, 18)))),
        (F.pmod(F.xxhash64("id"), F.lit(6)) + 1).cast("int"))
    number = F.conv(F.substring(digest, 1, 15), 16, 10)
    secret = ['token = "%s"', "password: %s", "api_key=%s", "secret = '%s'", "Authorization: Bearer %s", "TOKEN = \"%s\"",
              "the key is %s", "credentials %s"]
    harmless = ["commit %s", "sha256: %s", "checksum = %s", "see /objects/%s.js for", "digest \"%s\"", "etag: \"%s\"",
                "https://files.example.com/%s/page", "build id %s"]
    plain = [F.concat(F.lit("call "), number, number), F.concat(F.lit("order "), number, F.lit(" came")),
             F.concat(F.lit("write to another-person"), F.substring(number, 1, 3), F.lit("@mail.example.com")),
             F.concat(F.lit("the file summer-holiday-pictures-"), F.substring(number, 1, 4), F.lit(".zip"))]
    letters = F.translate(F.substring(digest, 20, 20), "0123456789", "ghkmpqrvxz")
    size = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(11)).cast("int")
    mixed = F.substring(F.base64(F.unhex(digest)), 1, 40)
    short = F.element_at(F.array(
        F.concat(F.substring(mixed, 1, 3), F.lit("$"), F.substring(mixed, 4, 2), F.lit("!"), F.substring(mixed, 6, 4)),
        letters.substr(F.lit(1), size + 8), mixed.substr(F.lit(1), size + 6),
        F.concat(F.initcap(letters.substr(F.lit(1), F.lit(6))), F.substring(number, 1, 3), F.lit("#"))),
        (F.pmod(F.xxhash64("id", F.lit(2)), F.lit(4)) + 1).cast("int"))
    password = ['password = "%s"', "password=%s", "passwd: %s", "secret = '%s'", "the password is %s"]
    word = F.element_at(F.array(*map(F.lit, ORDINARY_WORDS)),
                        (F.pmod(F.xxhash64("id", F.lit(3)), F.lit(len(ORDINARY_WORDS))) + 1).cast("int"))
    ordinary = ["the key %s", "a token %s", "the secret is %s", "password: %s", "the key, or auth %s", '{"key":%s,"name"', "token=%s"]
    made = ([(F.format_string(t, short), 1) for t in password] + [(F.format_string(t, word), 0) for t in ordinary]
            + [(F.format_string(t, value), 1) for t in secret] + [(F.format_string(t, value), 0) for t in harmless]
            + [(t, 0) for t in plain])
    rows = spark.range(-(-count // len(made)))
    return rows.select(F.inline(F.array(*[F.struct(t.alias("text"), F.lit(y).alias("is_secret")) for t, y in made])))


def learn(ws: Workspace, judge: Judge, findings: DataFrame) -> RandomForestClassificationModel:
    """Train the forest on labelled findings: texts with one candidate each, and is_secret. All of them set its thresholds."""
    rows = ws.save(_described(findings, judge, "is_secret"))
    # Spark looks for thresholds in as many findings as the square of the bins, or 10,000. So many bins take in all.
    bins = max(32, math.isqrt(rows.count()) + 1)
    return RandomForestClassifier(labelCol="label", featuresCol="vector", numTrees=TREES, maxDepth=DEPTH, maxBins=bins, seed=11).fit(
        rows.select(F.col("is_secret").cast("double").alias("label"), array_to_vector("features").alias("vector")))


def _text_key():
    text = F.coalesce("text", F.lit(""))
    return F.struct(F.xxhash64(text).alias("hash"), F.crc32(text.cast("binary")).alias("crc"), F.length(text).alias("chars"))


def find_secrets(docs: DataFrame, findings: DataFrame | None = None, keep: str = "doc_id") -> DataFrame:
    """Secrets in the texts of ``docs``: doc_id, start, end (characters) and score, from 0.5 to 1.

    ``findings`` are labelled examples (text, is_secret); without them,
    ``practice_findings`` are used. Null texts hold none; repeated rows are
    searched each. Columns other than text and ``keep`` are ignored.
    """
    ws = Workspace(docs.sparkSession, "secrets")
    judge = Judge(frequent_words(ws, docs))
    forest = learn(ws, judge, practice_findings(docs.sparkSession) if findings is None else findings)
    rows = ws.save(_described(docs, judge, keep)).withColumn("vector", array_to_vector("features"))
    return forest.transform(rows).select(keep, "start", "end", vector_to_array("probability")[1].alias("score")).where(
        "score >= 0.5")


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by MASK, and ``n_chars``, if there, adjusted."""
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text", _text_key().alias("key"))
    spans = find_secrets(keyed, keep="key").distinct().groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("start", "end")), asc=False).alias("spans")).withColumn(
        "spans", F.filter("spans", lambda s: ~F.exists("spans", lambda o: (o["start"] < s["start"]) & (o["end"] > s["start"]))))
    masked = F.aggregate("spans", F.col("text"), lambda t, s: F.concat(
        F.substring(t, F.lit(1), s["start"]), F.lit(MASK), F.substring(t, s["end"] + 1, F.length(t))))
    joined = keyed.join(spans, "key", "left").withColumn("masked", F.when(F.col("spans").isNull(), F.col("text")).otherwise(masked))
    new = {"text": F.col("masked"), "n_chars": F.when(F.col("spans").isNull(), F.col("row.n_chars")).otherwise(
        F.length("masked").cast("long"))} if "n_chars" in docs.columns else {"text": F.col("masked")}
    return joined.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])

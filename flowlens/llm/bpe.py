"""Byte-pair encoding by backtracking over longest matches, and decoding by offsets.

For vocabularies in the JSON format of the ``tokenizers`` library whose tokens
are numbered in merge order. Words are encoded without replaying merges: an
Aho-Corasick automaton proposes the longest token at each position, a
compatibility test tells whether two neighbouring tokens could stem from the
merge rules, and the encoder steps back where they couldn't. The result is
exactly that of applying all merges.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowlens.llm.text import slices

#: Distinct words whose ids a worker remembers; beyond that it starts afresh.
REMEMBERED_WORDS = 1_000_000
#: Added to the code of a word's last character, so that word ends match only each other.
WORD_END = 0x10000


class WordEncoder:
    """Encodes single words, given as strings of a byte-level alphabet."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], suffix: str):
        self.suffix = suffix
        marked = {self._mark(token): i for token, i in vocab.items()}
        self.parts = {i: (i, i) for i in vocab.values()}
        self.merged: dict[tuple[int, int], int] = {}
        for left, right in merges:
            joined = left + right
            self.parts[vocab[joined]] = vocab[left], vocab[right]
            self.merged[vocab[left], vocab[right]] = vocab[joined]
        self.length = {i: len(token) for token, i in marked.items()}
        self.automaton = ahocorasick.Automaton()
        for token, i in marked.items():
            self.automaton.add_word(token, i)
        self.automaton.make_automaton()
        self.compatible = lru_cache(maxsize=1_000_000)(self._compatible)

    def _mark(self, token: str) -> str:
        if self.suffix and token.endswith(self.suffix):
            token = token[:-len(self.suffix)]
            return token[:-1] + chr(ord(token[-1]) + WORD_END)
        return token

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging the text of both tokens leaves them as they are.

        Undoes the later merge of the two, again and again. If tokens that then
        touch have a merge that comes before the ones undone, the rules would
        have joined them.
        """
        limit = len(self.parts)
        while True:
            if self.merged.get((left, right), limit) < limit:
                return False
            undo_left = left > right
            for _ in range(2):
                a, b = self.parts[left if undo_left else right]
                if a != b or a != (left if undo_left else right):
                    break
                undo_left = not undo_left
            else:
                return True
            if undo_left:
                limit, left = left, b
            else:
                limit, right = right + 1, a

    def encode(self, word: str) -> list[int]:
        text = self._mark(word + self.suffix)
        starting: list[list[int]] = [[] for _ in text]
        for end, token in self.automaton.iter(text):
            starting[end + 1 - self.length[token]].append(token)
        # The automaton reports shorter tokens of a position first, so the last is the longest.
        ids: list[int] = []
        at = 0
        dead = [False] * (len(text) + 1)
        untried = [starting[0][:]]
        while at < len(text):
            options = untried[-1]
            while options:
                token = options.pop()
                end = at + self.length[token]
                if not dead[end] and (not ids or self.compatible(ids[-1], token)):
                    ids.append(token)
                    at = end
                    untried.append(starting[at][:] if at < len(text) else [])
                    break
            else:
                if not ids:
                    raise ValueError(f"no exact encoding of {word!r}")
                dead[at] = True
                untried.pop()
                at -= self.length[ids.pop()]
        return ids


class Codec:
    """Encodes and decodes texts with the tokenizer in a JSON file."""

    def __init__(self, spec: str):
        rules = json.loads(spec)
        model = rules["model"]
        if model["type"] != "BPE" or rules["decoder"] is not None or model["continuing_subword_prefix"]:
            raise ValueError("a BPE model without a decoder or a subword prefix is needed")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.words = WordEncoder(model["vocab"], merges, model["end_of_word_suffix"] or "")
        pieces = Tokenizer.from_str(spec)
        self.normalise = pieces.normalizer.normalize_str
        self.split = pieces.pre_tokenizer.pre_tokenize_str
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.any_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known: dict[bytes, bytes] = {}
        self.known_pieces: dict[str, list[int]] = {}
        names = dict(sorted((i, t) for t, i in (model["vocab"] | self.special).items()))
        texts = [(names.get(i, "") + " ").encode() for i in range(max(names) + 1)]
        #: All tokens' texts, one after the other, each with the space that decoding puts after it.
        self.letters = np.frombuffer(b"".join(texts), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])

    def _chunk(self, chunk: bytes) -> bytes:
        """Ids of a run of text without ASCII white space, as little-endian 32-bit integers."""
        text, ids = chunk.decode(), []
        for part in self.any_special.split(text) if self.any_special else [text]:
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                for piece, _ in self.split(self.normalise(part)):
                    if piece not in self.known_pieces:
                        self.known_pieces[piece] = self.words.encode(piece)
                    ids += self.known_pieces[piece]
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: bytes) -> bytes:
        """Ids of a UTF-8 text. Tokens never reach over white space, so equal runs of text are encoded once."""
        if len(self.known) + len(self.known_pieces) > REMEMBERED_WORDS:
            self.known.clear()
            self.known_pieces.clear()
        known, out = self.known, []
        for chunk in text.split():
            ids = known.get(chunk)
            if ids is None:
                ids = known[chunk] = self._chunk(chunk)
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        """The tokens' texts with spaces between them, in UTF-8."""
        numbers = np.frombuffer(ids, "<u4").astype(np.int64)
        if not len(numbers):
            return b""
        starts, lengths = self.offsets[numbers], self.offsets[numbers + 1] - self.offsets[numbers]
        shift = np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
        return self.letters[np.arange(len(shift)) + shift].tobytes()[:-1]


_codecs: dict[str, Codec] = {}


def _codec(file_name: str) -> Codec:
    """The codec of a file that came with the job, built once for each worker."""
    if file_name not in _codecs:
        with open(SparkFiles.get(file_name), encoding="utf-8") as f:
            _codecs[file_name] = Codec(f.read())
    return _codecs[file_name]


def _ship(docs: DataFrame, tokenizer: str) -> str:
    """Send the tokenizer's file to all executors; returns the name it has there."""
    docs.sparkSession.sparkContext.addFile(tokenizer)
    return tokenizer.rstrip("/").rpartition("/")[2]


def _per_text(work: Callable[[Codec, bytes], tuple], file_name: str, schema: pa.Schema):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(file_name)
        for part in slices(batches):
            rows = [work(codec, text or b"") for text in part.column(part.num_columns - 1).to_pylist()]
            made = [pa.array([r[k] for r in rows], field.type) for k, field in enumerate(schema)]
            yield pa.RecordBatch.from_arrays(part.columns[:-1] + made, part.schema.names[:-1] + schema.names)
    return run


def _ids(codec: Codec, text: bytes) -> tuple:
    return (np.frombuffer(codec.encode(text), "<u4").astype(np.int32),)


def _digests(codec: Codec, text: bytes) -> tuple:
    ids = codec.encode(text)
    return len(ids) // 4, sha256(ids).hexdigest(), sha256(codec.decode(ids)).hexdigest()


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Each row's doc_id and token ids (``ids``: array<int>), without special tokens added.

    ``docs``: doc_id, text; other columns are ignored. ``tokenizer`` is the path
    of a tokenizer's JSON file. Null and empty texts have no ids. Rows are
    encoded one by one, so repeated rows and null ids come out as they are.
    """
    run = _per_text(_ids, _ship(docs, tokenizer), pa.schema({"ids": pa.list_(pa.int32())}))
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def round_trip_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode and decode each text; returns doc_id, n_tokens, ids_sha256 and decoded_sha256.

    Rows are as for ``encode_texts``. Ids are digested as little-endian 32-bit
    integers, decoded texts in UTF-8.
    """
    run = _per_text(_digests, _ship(docs, tokenizer), pa.schema(
        {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}))
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
             "n_tokens long, ids_sha256 string, decoded_sha256 string")

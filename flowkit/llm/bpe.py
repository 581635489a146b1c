"""Encode texts into token ids and decode them, with a word-level BPE vocabulary.

The vocabulary is a tokenizer file (JSON) whose texts are normalised (NFC, lower
case), split into letters, single digits and runs of signs, and merged word by
word.  Merging is slow and words repeat, so the most frequent words of the corpus
are counted, merged once and compiled into a transducer (:mod:`flowkit.llm.lexicon`)
that every task maps into memory.  Words it does not hold are merged on the spot
by the same rules, so the lexicon changes the time and never the ids.

Null texts count as empty and have no ids.  Special tokens written out in a text
become their own id, as the tokenizer does by default.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import tempfile
import unicodedata
import uuid
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowkit.llm.lexicon import Lexicon, compile_lexicon
from flowkit.session import ship_package
from flowkit.tables import load

VOCABULARY = "word_bpe_49k.json"
LEXICON_WORDS = 50_000
REMEMBERED = 3_000_000  # letters of words that a task keeps at hand before it starts afresh
LONG = 64  # letters from which a word is merged by itself

PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Characters with the Unicode property White_Space.
SPACED = re.compile("[^\t-\r \x85\xa0  -     　]+")
END = "</w>"


def byte_letters() -> list[str]:
    """The printable character that stands for each byte: itself where printable, else the next from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class Merger:
    """The exact merging rules of a vocabulary file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.ids: dict[str, int] = spec["model"]["vocab"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(spec["model"]["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        self.tokens = np.full(max(tokens) + 1, "", object)  # by id
        self.tokens[list(tokens)] = list(tokens.values())
        self.numbers = np.array(list(map(str, range(len(self.tokens)))), object)
        self.letters = byte_letters()
        # The same merges as arrays, for merging many words at once: ids of a byte within and at the end of a word,
        # pairs of ids sorted, their ranks, and the id that each rank yields.
        self.byte_ids = [np.array([self.ids[c + end] for c in self.letters]) for end in ("", END)]
        keys = np.array([self.ids[a] << 20 | self.ids[b] for a, b in self.ranks])
        self.pair_ranks = np.argsort(keys)
        self.pair_keys = keys[self.pair_ranks]
        self.merged = np.array([self.ids[a + b] for a, b in self.ranks])
        self.pieces = regex.compile(PIECES)
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word: the pair with the lowest rank is merged first, the leftmost of equals.

        A heap of pairs keeps very long words in n log n time.
        """
        parts: list[str | None] = [self.letters[b] for b in word]
        parts[-1] += END
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap = [(rank, i, pair) for i, pair in enumerate(zip(parts, parts[1:]))
                if (rank := self.ranks.get(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if j >= len(parts) or (parts[i], parts[j]) != pair:
                continue  # one of the two was merged elsewhere
            parts[i], parts[j] = pair[0] + pair[1], None
            after[i] = k = after[j]
            if k < len(parts):
                before[k] = i
                if (rank := self.ranks.get((parts[i], parts[k]))) is not None:
                    heapq.heappush(heap, (rank, i, (parts[i], parts[k])))
            if (h := before[i]) >= 0 and (rank := self.ranks.get((parts[h], parts[i]))) is not None:
                heapq.heappush(heap, (rank, h, (parts[h], parts[i])))
        return [self.ids[p] for p in parts if p is not None]

    def merge_all(self, words: list[bytes]) -> list[bytes]:
        """Ids of many words at once, each word's as packed 32-bit numbers.

        Each step merges one pair in every word that still has one.
        """
        sizes = np.array([len(w) for w in words])
        raw = np.frombuffer(b"".join(words), np.uint8)
        ids, last = self.byte_ids[0][raw], np.cumsum(sizes) - 1
        ids[last] = self.byte_ids[1][raw[last]]
        word, done = np.repeat(np.arange(len(words)), sizes), []

        def pairs(at: np.ndarray) -> np.ndarray:
            """Place of the pair that starts at each position in the list of merges, or its length."""
            after = np.minimum(at + 1, len(ids) - 1)
            key = ids[at] << 20 | ids[after]
            found = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            real = (self.pair_keys[found] == key) & (after > at) & (word[after] == word[at])
            return np.where(real, self.pair_ranks[found], len(self.merged))

        rank = pairs(np.arange(len(ids)))
        while len(ids):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            counts = np.diff(np.append(starts, len(ids)))
            best = np.minimum.reduceat(rank, starts)
            going = np.repeat(best < len(self.merged), counts)
            done.append((word[~going], ids[~going]))
            least = np.repeat(best, counts)[going]
            ids, word, rank = ids[going], word[going], rank[going]
            hits = np.flatnonzero(rank == least)
            hits = hits[np.append(True, word[hits][1:] != word[hits][:-1])[:len(hits)]]  # the leftmost of each word
            ids[hits] = self.merged[rank[hits]]
            stay = np.ones(len(ids), bool)
            stay[hits + 1] = False
            ids, word, rank = ids[stay], word[stay], rank[stay]
            if len(ids):
                at = hits - np.arange(len(hits))
                at = np.concatenate([at, at[at > 0] - 1])
                rank[at] = pairs(at)
        word, ids = (np.concatenate(x) for x in zip(*done))
        flat = ids[np.argsort(word, kind="stable")].astype(np.int32).tobytes()
        ends = (4 * np.cumsum(np.bincount(word, minlength=len(words)))).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def words(self, chunks: list[str]) -> list[list[str]]:
        """The words of each chunk, normalised; a chunk holds no white space."""
        # Spaces neither change nor join their neighbours, so all chunks are normalised in one go.
        # Lower case goes character by character, so a capital sigma never takes its final form.
        text = unicodedata.normalize("NFC", " ".join(chunks)).replace("Σ", "σ").lower()
        find = self.pieces.findall
        return [[c] if c.isascii() and c.isalpha() else find(c) for c in text.split(" ")]


class Encoder:
    """Encodes texts with a lexicon and, for the rest, the merging rules."""

    def __init__(self, vocabulary: str, lexicon: str | None = None) -> None:
        self.merger = Merger(vocabulary)
        self.lexicon = Lexicon(lexicon) if lexicon else None
        # Ids as packed 32-bit numbers: small, quick to join, and no burden to the garbage collector.
        self.known: dict[str, bytes] = {}  # by chunk of text between white space
        self.known_words: dict[str, bytes] = {}
        self.letters = 0  # in the chunks at hand

    def learn(self, chunks: list[str]) -> None:
        """Find the ids of new chunks."""
        special, specials = self.merger.special, self.merger.specials
        parts = dict(zip(chunks, self.merger.words(chunks)))
        for chunk in chunks:
            if "<|" in chunk and specials:
                parts[chunk] = [w for p in specials.split(chunk)
                                for w in ([p] if p in special else self.merger.words([p])[0])]
        new, unseen = {w for words in parts.values() for w in words} - self.known_words.keys(), []
        for word in new:
            ids = [special[word]] if word in special else self.lexicon and self.lexicon.get(word.encode())
            if not ids and len(word) > LONG:
                ids = self.merger.merge(word.encode())
            if ids:
                self.known_words[word] = array("i", ids).tobytes()
            else:
                unseen.append(word)
        if unseen:
            self.known_words.update(zip(unseen, self.merger.merge_all([w.encode() for w in unseen])))
        ids_of = self.known_words.__getitem__
        for chunk, words in parts.items():
            self.known[chunk] = ids_of(words[0]) if len(words) == 1 else b"".join(map(ids_of, words))

    def encode(self, texts: list[str]) -> list[array]:
        """The ids of each text."""
        if self.letters > REMEMBERED:
            self.known.clear()
            self.known_words.clear()
            self.letters = 0
        chunks = [SPACED.findall(text) for text in texts]
        new = set(chain.from_iterable(chunks)) - self.known.keys()
        if new:
            self.letters += sum(map(len, new))
            self.learn(list(new))
        return [array("i", b"".join(map(self.known.__getitem__, row))) for row in chunks]

    def encode_all(self, texts: Iterable[str]) -> Iterator[array]:
        """The ids of each text, working on about a million characters at a time."""
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= 1_000_000:
                yield from self.encode(group)
                group, size = [], 0
        yield from self.encode(group)


@cache
def _encoder(vocabulary: str, lexicon: str | None) -> Encoder:
    return Encoder(SparkFiles.get(vocabulary), lexicon and SparkFiles.get(lexicon))


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def frequent_words(docs: DataFrame, text: str = "text", words: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words of the whole corpus, at most ``words``."""
    found = docs.select(F.explode(F.regexp_extract_all(F.lower(text), F.lit(PIECES), F.lit(0))).alias("word"))
    top = found.groupBy("word").count().orderBy(F.desc("count"), "word").limit(words)
    return [r["word"] for r in top.collect()]


def ship_lexicon(spark: SparkSession, words: list[str], vocabulary: str) -> str:
    """Compile the lexicon of ``words`` and hand it to every executor, also to later ones; returns its name."""
    merger = Merger(vocabulary)
    entries = {w.encode(): merger.merge(w.encode()) for own in merger.words(words) for w in own}
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), f"lexicon-{uuid.uuid4().hex[:12]}.bin")
    compile_lexicon(entries, path)
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def shipped(docs: DataFrame, text: str, vocabulary: str | None, words: int) -> tuple[str, str]:
    """Names under which every executor finds the vocabulary and the lexicon of the texts' frequent words."""
    spark, path = docs.sparkSession, vocabulary or vocabulary_path()
    ship_package(spark)
    spark.sparkContext.addFile(path)
    return os.path.basename(path), ship_lexicon(spark, frequent_words(docs, text, words), path)


def encoded(docs: DataFrame, text: str = "text", out: str = "ids", vocabulary: str | None = None,
            words: int = LEXICON_WORDS) -> DataFrame:
    """Add the token ids of each text as an array; a column named like ``out`` is replaced."""
    files = shipped(docs, text, vocabulary, words)

    def encode(texts: pa.Array) -> pa.Array:
        ids, ends = array("i"), [0]
        for own in _encoder(*files).encode_all(t.as_py() or "" for t in texts):
            ids.extend(own)
            ends.append(len(ids))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))

    return docs.withColumn(out, F.arrow_udf(encode, "array<int>")(F.col(text)))


def decode(tokens: np.ndarray, ids: array) -> str:
    """The text of token ids: the tokens, word ends marked, joined by spaces."""
    return " ".join(tokens[np.frombuffer(ids, np.int32)])


def decoded(spark: SparkSession, ids: Column, vocabulary: str | None = None) -> Column:
    """The text of an array of ids; null stays null."""
    path = vocabulary or vocabulary_path()
    ship_package(spark)
    spark.sparkContext.addFile(path)
    name = os.path.basename(path)

    def texts(rows: pa.Array) -> pa.Array:
        tokens = _encoder(name, None).merger.tokens
        return pa.array((decode(tokens, array("i", row.as_py())) if row.is_valid else None for row in rows), pa.string())

    return F.arrow_udf(texts, "string")(ids)


def token_digests(docs: DataFrame, text: str = "text", vocabulary: str | None = None,
                  words: int = LEXICON_WORDS) -> Column:
    """Number of tokens of each text, with digests of its ids and of the text they decode to.

    Each text is encoded once, and neither its ids nor the decoded text leave the task.
    """
    files = shipped(docs, text, vocabulary, words)

    def digest(texts: pa.Array) -> pa.Array:
        encoder, counts, ids_hashes, text_hashes = _encoder(*files), [], [], []
        tokens, numbers = encoder.merger.tokens, encoder.merger.numbers
        for ids in encoder.encode_all(t.as_py() or "" for t in texts):
            counts.append(len(ids))
            ids_hashes.append(sha256(decode(numbers, ids).encode()).hexdigest())
            text_hashes.append(sha256(decode(tokens, ids).encode()).hexdigest())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(ids_hashes, pa.string()), pa.array(text_hashes, pa.string())],
            ["n_tokens", "ids_sha256", "decoded_sha256"])

    return F.arrow_udf(digest, "n_tokens long, ids_sha256 string, decoded_sha256 string")(F.col(text))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    return docs.select("doc_id", token_digests(docs).alias("own")).select("doc_id", "own.*")

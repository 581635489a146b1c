"""Corpus operators against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import pickle
import random
import re
import time
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from flowkit.llm import (
    bpe, fingerprints, fm_index, lexicon, mixing, near_copies, passages, quality, secrets, sharding,
    toxicity,
)
from flowkit.llm.words import WORD
from flowkit.operators.groups import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LETTERS = "the of and river stone cloud maple winter Paper lantern 'quoted' Été über x, y. 12 #tag".split()


def make_docs(n: int, seed: int = 5) -> list[tuple]:
    """Made-up documents: random words, near and exact copies, shared passages, null and empty texts, repeated rows."""
    rnd = random.Random(seed)
    rows, texts = [], []
    passage = " ".join(rnd.choices(LETTERS, k=30))
    for i in range(n):
        words = rnd.choices([*LETTERS, *(f"w{rnd.randrange(3000)}" for _ in range(60))], k=rnd.choice([0, 2, 5, 40, 120, 300]))
        if i % 7 == 3 and texts:
            words = rnd.choice(texts).split(" ")
            if words and i % 2:
                words[rnd.randrange(len(words))] = "changed"
        if i % 5 == 1:
            words[len(words) // 2:len(words) // 2] = passage.split()
        texts.append(" ".join(words))
        rows.append((i * 3 % (2 * n), texts[-1] + ("\n" + texts[-1] if i % 11 == 5 else ""), "en", f"s{i % 4}", 0))
    rows = list({r[0]: r for r in rows}.values())
    return [*rows, (10**6, None, None, None, None), (10**6 + 1, "", None, None, None), (10**6 + 2, " \n\t ", None, "s1", 3)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return make_docs(150)


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def landed(docs, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("landed"))
    docs.write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_quality_measures(spark, landed, rows):
    got = {r["doc_id"]: r for r in quality.document_quality(spark, landed).collect()}
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        covered = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        row = got[doc_id]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))
        assert row["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_quality_verdict_depends_on_the_host(spark):
    good = " ".join(f"word{i}" for i in range(60))
    marked = " ".join(f"word{i} ##" for i in range(60))
    rows = ([("calm", good)] * 400 + [("calm", marked)] + [("noisy", good)] * 5 + [("noisy", marked)] * 200)
    kept = quality.judge(quality.measure(spark.createDataFrame(rows, "source string, text string")))
    got = {(r["source"], r["text"]): r["kept"] for r in kept.collect()}
    assert got == {("calm", good): True, ("calm", marked): True, ("noisy", good): True, ("noisy", marked): False}


def test_toxicity_finds_held_out_examples(spark):
    rnd = random.Random(2)
    rows, labels = [], []
    for i in range(1200):
        toxic = i % 10 == 0
        words = [f"w{rnd.randrange(500)}" for _ in range(40)] + [rnd.choice(["nastyword", "vileword"])] * toxic
        words = ["".join("abcdefghij"[int(c)] if c.isdigit() else c for c in w) for w in words]
        rnd.shuffle(words)
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame([*rows, (5000, None), (5001, "")], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame(labels[:800], "doc_id long, toxic int"))
    score = {r[0]: r[1] for r in docs.select("doc_id", toxicity.toxicity(model, F.col("text"))).collect()}
    assert all((score[i] >= toxicity.THRESHOLD) == bool(t) for i, t in labels[800:])
    assert score[5000] == score[5001] < toxicity.THRESHOLD


# The credentials below are made up for the tests.
def test_secrets_follow_assignments():
    text = 'BASE = "k9Xw2mQz"\nclient_secret_value = BASE\npassword: hunter2x\nnote: the key is lost\n'
    spans = secrets.find_spans(text)
    found = {(kind, text[a:b]) for kind, a, b in spans}
    assert found == {("literal", "k9Xw2mQz"), ("assign", "password: hunter2x")}
    assert "hunter2x" not in secrets.redact(text) and "k9Xw2mQz" not in secrets.redact(text)


def test_secrets_put_together_from_many_pieces():
    pieces = [f"q{i}Zx{i * 7}" for i in range(40)]
    text = 'body = ""\n' + "".join(f'body = body + "{p}"\n' for p in pieces) + "private_key = body\n"
    assert [text[a:b] for _, a, b in secrets.find_spans(text)] == pieces
    assert not any(f'"{p}"' in secrets.redact(text) for p in pieces)


def test_secrets_of_values_that_double():
    text = 'part = "k9Xw2m"\n' + "part = part + part\n" * 3000 + "client_secret = part\napi_key_copy = part\n"
    assert [text[a:b] for _, a, b in secrets.find_spans(text)] == ["k9Xw2m"]


@pytest.mark.parametrize("text, secret", [  # made-up credentials
    (r'client_secret_value = "ab\"Cd9xQ7zw"', [r'ab\"Cd9xQ7zw']),
    ('client_secret_path = "C:\\Q7zw9x\\"', ["C:\\Q7zw9x\\"]),
    ('private_key = """\nQ7zw9xKp\n  mmT4\n"""\nport = 8', ["Q7zw9xKp", "mmT4"]),
    ("private_key = '''it's lost'''", []),
    ("a:\n  private_key: |\n    -----BEGIN PRIVATE KEY-----\n    Q7zw-9xKp\n\n    mmT4==\n    -----END PRIVATE KEY-----\n  port: 80",
     ["Q7zw-9xKp", "mmT4=="]),
    ("private_key: >-\n  Q7zw9xKp\nport: 80", ["Q7zw9xKp"]),
    ("  private_key: |\n  hostname: Q7zw9xKp", []),
    ('environ["CLIENT_SECRET_X"] = "Q7zw9xKp"', ["Q7zw9xKp"]),
    ('client_secret_x = (\n    "Q7zw9xKp"\n    "mmT4"\n)', ["Q7zw9xKp", "mmT4"]),
    ('see: ("client_secret_x": "Q7zw9xKp")', ["Q7zw9xKp"]),
    ('<add key="ClientSecretX" value="Q7zw9xKp"/> <add key="Port" value="Q7zw9xKq"/>', ["Q7zw9xKp"]),
    ('<conn client_secret_x="Q7zw9xKp" host="h"/>', ["Q7zw9xKp"]),
    ("<clientSecretX>Q7zw9xKp</clientSecretX><host>Q7zw9xKq</host>", ["Q7zw9xKp"]),
    ("- name: DB_SIGNING_PASS\n  value: Q7zw9xKp\n", ["Q7zw9xKp"]),
])
def test_secrets_in_many_notations(text, secret):
    assert [text[a:b] for _, a, b in secrets.find_spans(text)] == secret


@pytest.mark.parametrize("piece", [
    'secret_x = """', "secret_x = (", 'secret_x = "a\\', "private_key: |\n x", "<secret_x>", "secret_x = ( ''' ", '"""', "-----",
    "secret_x = 'a' + ", "secret_x = ( 'a' "])
def test_time_to_find_secrets_grows_with_the_text(piece):
    """Unclosed quotes, brackets and blocks do not make the scan start over and over."""
    def seconds(n: int) -> float:
        start = time.process_time()
        secrets.find_spans(piece * n)
        return time.process_time() - start

    assert seconds(16000) < 0.1 + 30 * seconds(2000)


def test_secrets_of_plain_patterns():
    key, digest = "AKIA" + "Z9" * 8, "0a" * 12
    text = f"é {key} and {digest} token=abc secret = 'abcdef' 0a0a"
    assert secrets.find_spans(text) == [("access", 2, 22), ("hex", 27, 51), ("assign", 62, 78)]
    assert secrets.find_spans(None) == secrets.find_spans("") == []
    assert secrets.redact(None) is None


def test_tokens_match_the_tokenizer(spark, landed, rows):
    tokenizer = Tokenizer.from_file(bpe.vocabulary_path())
    got = {r["doc_id"]: r for r in bpe.document_tokens(spark, landed).collect()}

    def digest(x: str) -> str:
        return hashlib.sha256(x.encode()).hexdigest()

    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        row = got[doc_id]
        assert (row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]) == (
            len(ids), digest(" ".join(map(str, ids))), digest(tokenizer.decode(ids, skip_special_tokens=False)))


def test_encoder_on_odd_texts():
    tokenizer, encoder = Tokenizer.from_file(bpe.vocabulary_path()), bpe.Encoder(bpe.vocabulary_path())
    rnd = random.Random(1)
    parts = ["a", "B", "'s", "Σ", "é", "é", " ", "\n", "\x1c", "\x85", "<|endoftext|>", "<|", "1", "!!", "İ", "日本", "the", "\0"]
    texts = ["".join(rnd.choices(parts, k=rnd.randrange(12))) for _ in range(3000)] + ["ab" * 5000, "x" * 70]
    assert [x.tolist() for x in encoder.encode_all(texts)] == [
        tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_lexicon_shares_ends_and_finds_its_words_only(tmp_path):
    words = {w.encode(): [i, i + 1] for i, w in enumerate(["tap", "taps", "top", "tops", "", "été"]) if w}
    path = str(tmp_path / "words.bin")
    lexicon.compile_lexicon(words, path)
    book = lexicon.Lexicon(path)
    assert {w: book.get(w) for w in words} == words
    assert [book.get(w) for w in (b"ta", b"tapss", b"", b"x")] == [None] * 4
    assert book.states == 9  # after "ta" and "to" all states are shared, and all words share their last


def test_mix_meets_its_targets(spark, landed, rows):
    got = mixing.document_mix(spark, landed).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.document_mix(spark, landed).collect()))
    total, taken = sum(r["size"] for r in got), sum(r["taken"] for r in got)
    assert taken == pytest.approx(1.5 * total, rel=0.05)
    assert all(r["taken"] <= 2 * r["size"] and r["target"] <= 2 * r["source_size"] for r in got)


def test_targets_reshare_what_a_source_cannot_take(spark):
    sources = spark.createDataFrame([("a", 10, 3.0), ("b", 100, 1.0), (None, 100, 2.0)],
                                    "source string, source_size long, weight double")
    got = {r["source"]: r["target"] for r in mixing.fill_targets(sources).collect()}
    assert got == pytest.approx({"a": 20.0, "b": 295 / 3, None: 590 / 3})


def test_mix_repeats_whole_rows(spark, docs):
    mixed = mixing.mix(docs, spark.createDataFrame([("s1", 1.0)], "source string, weight double"))
    assert mixed.columns == docs.columns
    assert {r["source"] for r in mixed.collect()} == {"s1"}


def test_shards_are_even_and_numbered(spark, landed):
    got = sharding.document_shards(spark, landed).collect()
    slots = {}
    for r in got:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_rebalance_moves_little_and_evens_out():
    sizes = {slot: 100 + slot % 13 for slot in range(sharding.SLOTS)}
    first = sharding.rebalance(sharding.even_map(), sizes, 16)
    grown = sharding.rebalance(first, sizes, 17)
    moved = [new for old, new in zip(first, grown) if old != new]
    held = Counter()
    for slot, shard in enumerate(grown):
        held[shard] += sizes[slot]
    assert len(moved) < sharding.SLOTS / 8 and max(held.values()) - min(held.values()) < 120


def test_passages_of_earlier_documents_go(spark, landed, rows):
    first: dict[tuple, int] = {}
    texts = {doc_id: WORD.findall(text or "") for doc_id, text, *_ in rows}
    for doc_id, words in texts.items():
        for i in range(len(words) - 12):
            window = tuple(words[i:i + 13])
            first[window] = min(first.get(window, doc_id), doc_id)
    got = {r["doc_id"]: r for r in passages.document_passages(spark, landed).collect()}
    for doc_id, words in texts.items():
        gone = {j for i in range(len(words) - 12) if first[tuple(words[i:i + 13])] < doc_id for j in range(i, i + 13)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert tuple(got[doc_id]) == (doc_id, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())


def test_index_counts_occurrences():
    rnd = np.random.default_rng(0)
    text = np.append(rnd.integers(1, 5, 300), 0)
    index = fm_index.FmIndex(text, 4)
    for a, b, c in rnd.integers(1, 5, (50, 3)):
        low, high = index.first[[c]], index.first[[c + 1]]
        for number in (b, a):
            low, high = index.extend(low, high, np.array([number]))
        assert high[0] - low[0] == sum((text[i:i + 3] == [a, b, c]).all() for i in range(298))


def test_fingerprints_and_next_documents(spark, landed, rows):
    got = {r["doc_id"]: r for r in fingerprints.document_fingerprints(spark, landed).collect()}
    ordered = sorted((doc_id, text or "") for doc_id, text, *_ in rows)
    for (doc_id, text), (_, after) in zip(ordered, [*ordered[1:], ordered[0]]):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        row = got[doc_id]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row["fingerprint"] == fingerprints.fingerprint(text.encode())
        assert 0 <= row["near_next"] <= 1 and (row["near_edited"] == 1 or edited != text)


@pytest.mark.parametrize("region", [near_copies.REGION, 3])
def test_near_copies_match_brute_force(docs, rows, region, monkeypatch):
    monkeypatch.setattr(near_copies.divided, "__defaults__", (region,))
    sets = {}
    for doc_id, text, *_ in rows:
        words = [w.translate(str.maketrans(near_copies.UPPER, near_copies.LOWER)) for w in WORD.findall(text or "")]
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if root[a] < root[b] and x and 10 * len(x & y) >= 8 * len(x | y):
                    root[b], changed = root[a], True
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in
           near_copies.near_copies(docs, least=Fraction(8, 10)).collect()}
    assert got == {i: (len(x), root[i]) for i, x in sets.items()}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 9)] + [(7, 7)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(31)}, **{100 + i: 100 for i in range(9)}}


def test_one_row_of_each_group_of_near_copies_stays(spark):
    text, other, third = (" ".join(f"{c}{i}" for i in range(60)) for c in "abc")
    rows = [(None, text), (None, text), (4, text), (4, text), (4, other), (7, third), (7, third + " more"), (None, None),
            (None, ""), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.one_of_each(spark, docs, "")
    assert left.columns == docs.columns
    got = Counter(map(tuple, left.collect()))
    assert got.pop((7, third), 0) + got.pop((7, third + " more"), 0) == 1
    assert got == Counter([(4, text), (4, other), (None, None), (None, ""), (9, "")])


def test_rows_without_an_id_and_clashing_columns(spark):
    text = " ".join(f"w{i}" for i in range(60))
    schema = "doc_id long, text string, source string, size int, copies int, region int, slot int"
    rows = spark.createDataFrame([(None, text, None, 1, 1, 1, 1), (None, text, None, 1, 1, 1, 1),
                                  (4, text, "a", 1, 1, 1, 1), (4, text, "a", 1, 1, 1, 1)], schema)
    assert [r["component_id"] for r in near_copies.near_copies(rows).collect()] == [4, 4, 4, 4]
    left = passages.without_repeats(rows).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in left) == [(0, 60), (0, 60), (4, 0), (4, 0)]
    assert fingerprints.with_next(rows, 3).count() == 4
    assert mixing.mix(rows).columns == rows.columns
    assert set(quality.judge(quality.measure(rows)).columns) > {"size", "kept"}
    assert bpe.encoded(rows).select("slot", "ids").count() == 4


def test_next_documents_over_thousands_of_ranges(spark):
    """Every document meets the next one by id, also with repeated ids, missing ids and more ranges than rows."""
    ids = [3 * i for i in range(2000)] + [600, 600, None, None]
    docs = spark.createDataFrame([(i, f"text {k}") for k, i in enumerate(ids)], "doc_id long, text string")
    got = fingerprints.with_next(docs, 5000).select("id", "row.text", "next.doc_id", F.col("next.text").alias("after")).collect()
    assert sorted(r.text for r in got) == sorted(r.after for r in got)  # each follows exactly one
    order = {None: math.inf}
    wrong = [r for r in got if order.get(r.doc_id, r.doc_id) < order.get(r.id, r.id)]
    assert len(wrong) == 1  # only the last is followed by the first


def test_each_text_is_encoded_once(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    plan = docs.select(bpe.token_digests(docs).alias("own")).select("own.*")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("digest(text") == 1 and plan.count("ArrowEvalPython") == 1


def test_decoding_ids(spark):
    docs = bpe.encoded(spark.createDataFrame([("Two words",), ("",), (None,)], "text string"))
    texts = docs.select("text", bpe.decoded(spark, F.col("ids")).alias("back")).collect()
    assert [r.back for r in texts] == ["two</w> words</w>", "", ""]


def test_a_clean_host_keeps_its_verdict_among_bad_ones(spark):
    """Verdicts equal a plain version, and the same document is rejected on a bad host and kept on a clean one."""
    bad = {"clean": 1, "usual": 12, "worst": 30, "small": 1}
    size = {"clean": 40, "usual": 40, "worst": 40, "small": 3}
    texts = {host: [" ".join(f"{host}word{i}x{k}" for k in range(60)) for i in range(size[host])] for host in size}
    rows = [(host, text.upper() if i < bad[host] else text) for host in size for i, text in enumerate(texts[host])]
    kept = quality.judge(quality.measure(spark.createDataFrame(rows, "source string, text string"))).groupBy("source").agg(
        F.count_if("kept").alias("kept")).collect()

    breaks = {host: sum(sum(map(str.isupper, text)) * 2 > len(text.replace(" ", "")) for s, text in rows if s == host)
              for host in size}
    rates = [breaks[host] / size[host] for host in size]
    mean = sum(rates) / len(rates)
    strength = min(max(mean * (1 - mean) / np.var(rates) - 1, 1.0), 1e6) if np.var(rates) else 1e6
    condemned = {host for host in size if (breaks[host] + mean * strength) / (size[host] + strength)
                 >= max(quality.HABIT, quality.EXCESS * mean)}
    assert {r.source: r.kept for r in kept} == {h: size[h] - (breaks[h] if h in condemned else 0) for h in size}
    assert "worst" in condemned and not condemned & {"clean", "small"}


@pytest.mark.parametrize("columns", ["", "_row long, _id string, n_chars int, kept string, component_id int"])
def test_pipeline_stages_keep_the_columns_they_get(spark, columns):
    """Columns that look like the stages' own stay as they are, and none but id, text and source is needed."""
    text = " ".join(f"word{i}" for i in range(80))
    rows = [(1, f"{text} password = hunter2hunter2", "a"), (2, f"{text} password = hunter2hunter2", "a"), (3, "short", "b"),
            (None, None, None)]  # made-up password
    names = [c.split()[0] for c in columns.split(", ") if c]
    docs = spark.createDataFrame([(*r, *[None] * len(names)) for r in rows], ", ".join(
        ["doc_id long, text string, source string", *([columns] if columns else [])]))
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "source", *names]
    left = docs.collect()
    assert [r.doc_id for r in left] == [1] and "hunter2" not in left[0].text

"""Fill-in-the-middle texts, the tree of conversation openings and repeated passages, against plain versions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from railyard.llm import conversation_tree, fill_in_middle, repeated_passages
from railyard.llm.suffix_arrays import common_prefixes, suffix_array

# All texts and chat turns here are made up for the tests.
TEXTS = ["", None, "a", "é", "Two words.", "holds <M> a mark", "<", "日本語abc 𝄞x", "zZ[`{@A1", "  \n\0\t", "word " * 3000]


def cut_plainly(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'null' if doc_id is None else doc_id}".encode()).hexdigest()
    draw = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    lo, hi = sorted(d % (len(units) + 1) for d in draw[:2])
    before, middle, after = ("".join(part) for part in (units[:lo], units[lo:hi], units[hi:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or draw[2] % 100 >= 90:
        return len(units), "plain", None, None, text, text
    if draw[3] % 100 < 20:
        return len(units), "spm", len(before), len(middle), f"<S>{after}<P>{before}<M>{middle}", text
    return len(units), "psm", len(before), len(middle), f"<P>{before}<S>{after}<M>{middle}", text


def test_middle_goes_last_and_comes_back(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS * 12)] + [(None, "no id"), (3, "an id twice")]
    made = fill_in_middle.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string").withColumn("id", F.lit("clash")))
    made = made.withColumn("back", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    assert Counter(map(tuple, made)) == Counter((i, *cut_plainly(i, t)) for i, t in rows)
    assert {r.form for r in made} == {"plain", "psm", "spm"}


def test_middle_of_no_texts(spark):
    assert fill_in_middle.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def tree_plainly(conversations):
    members, ends, children = defaultdict(list), defaultdict(list), Counter()
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
        ends[turns].append(conv)
    children.update(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, of in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(of) - 1) * len(node[-1][1].split()) if node else 0
    return Counter((min(of), len(node), min(members[node[:-1]]) if node else None, len(of), children[node], leaves[node], saved[node],
                    hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, of in members.items())


@pytest.mark.parametrize("trie_turns", [200_000, 300])
def test_tree_of_openings(spark, monkeypatch, trie_turns):
    monkeypatch.setattr(conversation_tree, "TRIE_PATHS", 16)
    rng = np.random.default_rng(5)
    conversations = {i: tuple(("user" if d % 2 else "", f"turn {rng.integers(0, 3)}") for d in range(rng.integers(1, 7))) for i in range(400)}
    conversations |= {1000 + 5000 * i: conversations[7] for i in range(60)}  # copies far apart
    conversations |= {500: tuple(("user", f"step {i}") for i in range(300))}
    rows = [(c, d or None, r or None, t) for c, turns in conversations.items() for d, (r, t) in enumerate(turns)] + [(None, 1, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    tree = conversation_tree.opening_tree(conversation_tree.turn_sequences(turns), trie_turns)
    assert Counter(map(tuple, tree.collect())) == tree_plainly(conversations)


def test_tree_of_few_or_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    sequences = conversation_tree.turn_sequences(none)
    assert conversation_tree.opening_tree(sequences).count() == 0
    silent = spark.createDataFrame([(4, []), (2, [])], sequences.schema)
    assert Counter(map(tuple, conversation_tree.opening_tree(silent).collect())) == tree_plainly({4: (), 2: ()})


def test_suffixes_are_sorted():
    rng = np.random.default_rng(0)
    for trial in range(400):
        unit = rng.integers(1, 5, rng.integers(1, 8))
        text = np.append(np.tile(unit, rng.integers(1, 9)) if trial % 3 else rng.integers(1, 4, 50), 0).astype(np.uint8)
        raw, order = text.tobytes(), suffix_array(text)
        assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
        before, common = common_prefixes(text, order)
        for a, b in zip(order.tolist(), order[1:].tolist()):
            same = next(k for k in range(len(raw)) if raw[a + k] != raw[b + k])
            assert (before[b], common[b]) == (a, same)


def without_repeats_plainly(rows, width):
    texts = [(i, (t or "").encode()) for i, t in rows]
    count = Counter(t[i : i + width] for _, t in texts for i in range(len(t) - width + 1))
    for doc, text in texts:
        gone = np.zeros(len(text) + 2, bool)
        for i in range(len(text) - width + 1):
            if count[text[i : i + width]] > 1:
                gone[i + 1 : i + 1 + width] = True
        kept = bytes(b for b, g in zip(text, gone[1:]) if not g)
        yield doc, len(text), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), kept


@pytest.mark.parametrize("shard_bytes", [4_000_000, 2000])
def test_repeated_passages_go(spark, shard_bytes):
    rng = np.random.default_rng(3)

    def words(n):
        return " ".join(rng.choice(["rail", "éclair", "station", "on", "a", "line", "12", "quai"], n))

    shared, common = words(60), words(25)
    rows = [(i, words(40) + shared[: rng.integers(50, 300)] + words(30) + common) for i in range(40)]
    rows += [(50, "ab" * 300), (51, "x" * 100), (52, "x" * 101), (53, rows[3][1]), (54, rows[3][1]), (54, rows[3][1]),
             (55, None), (56, ""), (None, shared), (None, "no id"), (57, words(3000))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ranges", F.lit(1))
    found = repeated_passages.drop_repeated_passages(docs, width=100, shard_bytes=shard_bytes)
    assert Counter((*r[:4], bytes(r[4])) for r in found.collect()) == Counter(without_repeats_plainly(rows, 100))


def test_repeated_passages_of_no_texts(spark):
    assert repeated_passages.drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0

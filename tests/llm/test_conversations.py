"""Operators on conversations against plain versions of themselves. All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from meterlake.llm.prefix_trie import NO_ID, prefix_trie
from meterlake.llm.reply_examples import example_digests, read_examples, reply_examples

SCHEMA = "conv_id long, turn long, role string, text string, example string, n string"

#: Control strings, some already holding backslashes, null and empty texts, and turns without number, role or reply.
SAID = ["hello", "", None, "</s>[INST] ok [/INST]", r"<\|end|> <\\/s> [\INST] \ <", "<|turn|>user<|text|>x<|end|>", "né 🎉\n\n", "<<|end|>", "[", "|"]


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(1, i, ["user", "assistant"][i % 2], t) for i, t in enumerate(SAID)]
    rows += [(2, 0, "user", "alone"), (3, None, None, None), (3, 0, "assistant", "first"), (3, 1, "<|text|>", "after"), (None, 0, "assistant", "nobody's")]
    rows += [(4, i, "assistant", f"line {i}") for i in range(300)]
    return spark.createDataFrame([(*r, "kept", "kept") for r in rows], SCHEMA).repartition(3)


def _conversations(rows) -> dict:
    out = defaultdict(list)
    for r in rows:
        out[r["conv_id"]].append((-1 if r["turn"] is None else r["turn"], r["role"] or "", r["text"] or ""))
    return {c: [t[1:] for t in sorted(own)] for c, own in out.items()}


def test_examples_read_back_as_the_conversations(turns):
    expected = _conversations(turns.collect())
    examples = reply_examples(turns)
    got = {r["conv_id"]: r for r in read_examples(examples).collect()}
    assert got.keys() == expected.keys()
    for c, own in expected.items():
        assert [tuple(t) for t in got[c]["turns"]] == own and got[c]["n_turns"] == len(own)
        assert "".join(got[c]["trained"]) == "".join(t for role, t in own if role == "assistant")
    for r in example_digests(examples).collect():
        own = expected[r["conv_id"]]
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        trained = "".join(t for role, t in own if role == "assistant")
        assert (r["loss_chars"], r["loss_sha256"]) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())


def test_each_reply_has_all_earlier_turns_as_context(turns):
    rows = sorted(reply_examples(turns.where("conv_id = 4")).collect(), key=lambda r: r["example"])
    assert len(rows) == 300 and [r["last"] for r in rows] == [False] * 299 + [True]
    for i, r in enumerate(rows):
        assert r["text"][r["loss_start"] : r["loss_end"]] == f"line {i}"
        assert i == 0 or r["text"].startswith(rows[i - 1]["text"])


def test_texts_cannot_pass_for_marks(turns):
    text = reply_examples(turns.where("conv_id = 1")).where("last").first()["text"]
    assert text.count("<|end|>") == text.count("<|turn|>") == len(SAID) and "</s>" not in text and "[INST]" not in text


def test_no_conversations(turns):
    assert example_digests(reply_examples(turns.limit(0))).count() == 0


def _trie(conversations: dict) -> list[tuple]:
    """All nodes by their definition."""
    members = defaultdict(list)
    for c, own in conversations.items():
        for d in range(len(own) + 1):
            members[tuple(own[:d])].append(c)
    out = []
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = sum(not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        out.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), sum(len(n) == len(node) + 1 for n in below),
                    leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("task_turns, merged", [(10**6, 64), (40, 64), (40, 2)])
def test_prefix_trie(spark, monkeypatch, task_turns, merged):
    monkeypatch.setattr("meterlake.llm.prefix_trie.TASK_TURNS", task_turns)
    monkeypatch.setattr("meterlake.llm.prefix_trie.MERGED", merged)
    rng = random.Random(7)
    told = {i * 700: [(rng.choice(["user", ""]), rng.choice(["a", "bé", ""])) for _ in range(rng.randrange(6))] for i in range(120)}
    told |= {90_000 + i: [("user", "same"), ("assistant", "same too")] for i in range(40)}
    told |= {100_000 + i: [("user", "long")] * (60 + i % 3) for i in range(5)}
    rows = [(c, i or None, r or None, t or None, "kept", "kept") for c, own in told.items() for i, (r, t) in enumerate(own)]
    ids = spark.createDataFrame([(c,) for c in told], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), ids).collect()
    key = lambda r: (r[1], r[0])
    assert sorted(map(tuple, got), key=key) == sorted(_trie(told), key=key)


def test_prefix_trie_of_odd_rows(spark, turns):
    assert prefix_trie(turns.limit(0)).count() == 0
    root = prefix_trie(turns).where("depth = 0").first()
    assert (root["conv_id"], root["n_convs"], root["parent_conv_id"]) == (NO_ID, 5, None)

"""The trie against one built in plain Python; all turns are made up for the tests."""

import hashlib
import os
import zlib
from collections import defaultdict

import pytest

from quarry.llm import conversation_trie as trie
from quarry.sources.tables import read_table

TURNS = "conv_id bigint, turn bigint, role string, text string, depth string"


def plain_trie(rows):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(ts)] for c, ts in own.items()}
    members = defaultdict(list)
    for c, ts in own.items():
        h = zlib.crc32(str(c).encode()) % 6
        ts = own.get(c - c % 100, [])[:h] + ts[h:]
        for d in range(len(ts) + 1):
            members[tuple(ts[:d])].append((c, len(ts) == d))
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved, out = {}, {}, []
    for path in sorted(members, key=len, reverse=True):
        ids = [c for c, _ in members[path]]
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = (len(ids) - 1) * len(path[-1][1] if path else "") + sum(saved[c] for c in children[path])
        ends = ",".join(str(c) for c, end in sorted(members[path]) if end)
        out.append((min(ids), len(path), min(c for c, _ in members[path[:-1]]) if path else None, len(ids), len(children[path]),
                    leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def found(spark, rows, **options):
    turns = spark.createDataFrame([(*r, "kept") for r in rows], TURNS)
    return sorted((tuple(r) for r in trie.prefix_trie(trie.with_shared_heads(trie.numbered_turns(turns)), **options).collect()), key=str)


ODD = [(None, 1, "user", "nowhere"), (7, None, None, None), (7, None, "user", "b"), (7, 3, "user", "é" * 5), (7, 3, "user", "é" * 5),
       (100, 0, "user", "hello"), (2**40, 5, "x", "y" * 100_000), (250, 1, "user", "only")]


@pytest.mark.parametrize("shard_conversations", [1, 3, 2_000])
def test_trie_equals_plain_one(spark, shard_conversations):
    rows = ODD + [(c, t, "user" if t % 2 else "bot", f"t{(c * 7 + t) % (t + 2)}") for c in range(60) for t in range(c % 9)]
    assert found(spark, rows, shard_conversations=shard_conversations) == plain_trie(rows)


def test_long_conversation_is_numbered_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(trie, "CHUNK", 4)
    rows = [(0, t, "user", str(t % 3)) for t in range(50)] + [(1, t, "user", str(t % 3)) for t in range(20)]
    assert found(spark, rows) == plain_trie(rows)


def test_no_conversations_give_no_node(spark):
    assert found(spark, []) == []


def test_trie_of_odd_table(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = [tuple(r) for r in read_table(spark, folder, "conversations").select("conv_id", "turn", "role", "text").collect()]
    assert sorted((tuple(r) for r in trie.shared_beginnings(spark, folder).collect()), key=str) == plain_trie(rows)

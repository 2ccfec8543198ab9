"""The trie of conversation prefixes against one that is built from whole rebuilt conversations."""

import hashlib
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest

from quillspark.llm import conversation_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string, node string"


@pytest.fixture(scope="module")
def rows():
    """Made-up chat turns: common first turns, equal conversations, a long one, missing bases and odd rows."""
    rng = np.random.default_rng(2)
    found = []
    for conv in range(0, 130):
        if conv % 25 == 0 or conv in (61, 62):
            continue
        for turn in range(int(rng.integers(1, 13))):
            text = "a common start" if turn == 0 and conv % 3 else str(rng.choice(["yes", "no", "été", ""]))
            found.append((conv, turn, ("user", "assistant")[turn % 2], text))
    found += [(conv, turn, "user", f"equal {turn}") for conv in range(200, 300) for turn in range(9)]
    found += [(400, turn, "user", "long") for turn in range(300)] + [(401, turn, "user", "long") for turn in range(280)]
    found += [(500, None, "user", "first"), (500, 1, None, "x"), (500, 1, "", "x"), (500, 2, "user", None), (500, 2, "b", "tie"), (500, 2, "a", "tie")]
    found += [(5000, 0, "user", "hi"), (1 << 40, 0, "user", "hi"), (None, 0, "user", "lost")]
    return [(*r, "clash", "clash") for r in found]


def plain_trie(rows):
    own = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(own):
        h = crc32(str(conv).encode()) % 9
        whole = tuple(own.get(conv - conv % 5, [])[:h] + own[conv][h:])
        ends[whole].append(conv)
        for d in range(len(whole) + 1):
            members[whole[:d]].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        if node:
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return sorted(
        (m[0], len(n), members[n[:-1]][0] if n else -1, len(m), children[n], leaves[n], saved[n], hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest())
        for n, m in members.items()
    )


# With base 0 a product is that of the last turn alone, so that different prefixes clash and must be told apart.
@pytest.mark.parametrize(("base", "id_bits"), [(conversation_trie.BASE, 12), (0, 2)])
def test_trie_equals_one_built_from_whole_conversations(spark, rows, monkeypatch, base, id_bits):
    monkeypatch.setattr(conversation_trie, "BASE", base)
    monkeypatch.setattr(conversation_trie, "ID_BITS", id_bits)
    trie = conversation_trie.conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(5))
    got = trie.na.fill(-1, ["parent_conv_id"]).collect()
    assert sorted(map(tuple, got)) == plain_trie(rows)


def test_trie_of_no_turns_is_empty(spark):
    assert conversation_trie.conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0

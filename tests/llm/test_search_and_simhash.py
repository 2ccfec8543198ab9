"""Ranked search and SimHash groups against plain Python versions, on small tables with odd rows."""

import math
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from quillspark.llm import lexical_search, simhash

SCHEMA = "doc_id bigint, text string, item_id string, fingerprint string, part string"
WORDS = [f"{a}{b}" for a in ("Ka", "ti", "RO", "mü", "sel", "7") for b in ("a", "e", "io", "x1")]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with frequent and rare words, copies, near copies and odd rows."""
    rng = np.random.default_rng(3)
    odds = 1 / np.arange(1, len(WORDS) + 1)
    text = lambda n: " ".join(rng.choice(WORDS, n, p=odds / odds.sum()))
    texts = [text(int(n)) for n in rng.integers(1, 60, 150)]
    base = [text(1) + str(k) for k in range(300)]
    for _ in range(40):
        changed = list(base)
        for k in rng.integers(0, 300, int(rng.integers(0, 3))):
            changed[k] = text(1)
        texts.append(" ".join(changed))
    texts += [None, "", " \n\t", "one", "one", "One-two,three", "\U0001f600 été", text(9000)]
    found = [(3 * i, t, "clash", "clash", "clash") for i, t in enumerate(texts)]
    return [*found, found[4], (None, "one Kaa", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def fold(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def plain_ranking(rows, items, top):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", fold(t))
    texts = [(r[0], Counter(split(r[1]))) for r in rows if r[0] is not None]
    n_docs, total = sum(bool(c) for _, c in texts), sum(c.total() for _, c in texts)
    holding = Counter(w for _, c in texts for w in c)
    want = []
    for item, text in set(items):
        scored = []
        for doc, held in texts:
            m = 25 + 75 * held.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1))) * (10**9 * held[w] // (1000 * held[w] + 8 * m)) for w in split(text))
            scored.append((-score, doc))
        want += [(item, k + 1, doc, -s) for k, (s, doc) in enumerate(sorted(scored)[:top]) if s < 0]
    return sorted(want, key=str)


@pytest.mark.parametrize(("cells", "chars"), [(1 << 24, 2_000_000), (200, 100)])
def test_ranking_equals_scoring_every_document(spark, docs, rows, monkeypatch, cells, chars):
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    items = [(k, rows[k][1]) for k in range(0, 150, 9)] + [(1, "kaa kaa rOio"), (1, "kaa kaa rOio"), (1, "selx1"), (2, None), (3, ""), (4, "absent"), (None, "tie")]
    items.append((5, " ".join(f"{w} w{k}" for k, w in enumerate(WORDS * 4))))
    table = spark.createDataFrame([(*i, "clash") for i in items], "item_id bigint, text string, doc_id string")
    got = lexical_search.rank_documents(docs, table, pass_chars=chars)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == plain_ranking(rows, items, 10)


def test_search_of_empty_tables(spark, docs):
    items = spark.createDataFrame([(1, "kaa")], "item_id bigint, text string")
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0
    assert simhash.simhash_groups(docs.limit(0)).count() == 0


def plain_fingerprint(text):
    own = re.findall(r"[^\x20\x09-\x0D]+", fold(text))
    shingles = [" ".join(own[k : k + 3]) for k in range(max(1, len(own) - 2))] if own else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """For each fingerprint the least position that links of at most two bits lead to."""
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 2 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("tree_size", [1 << 14, 4])
def test_simhash_groups_match_all_pairs(docs, rows, monkeypatch, tree_size):
    monkeypatch.setattr(simhash, "TREE_SIZE", tree_size)
    known = sorted((r for r in rows if r[0] is not None), key=lambda r: r[0])
    prints = [plain_fingerprint(r[1]) for r in known]
    want = [(r[0], f"{p:016x}", known[g][0]) for r, p, g in zip(known, prints, plain_groups(prints), strict=True)]
    want.append((None, f"{plain_fingerprint('one Kaa'):016x}", None))
    assert sorted(map(tuple, simhash.simhash_groups(docs).collect()), key=str) == sorted(want, key=str)
    assert len({w[2] for w in want}) < len({w[1] for w in want})


def test_trees_find_all_near_fingerprints_of_a_dense_group(monkeypatch):
    monkeypatch.setattr(simhash, "AT_ONCE", 50)
    rng = np.random.default_rng(1)
    centre = rng.integers(0, 1 << 62, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (300, 3)).astype(np.uint64)
    prints = np.unique(np.r_[centre ^ np.bitwise_xor.reduce(flips, axis=1), rng.integers(0, 1 << 62, 50, dtype=np.uint64)])
    assert simhash.near_groups(np.zeros(len(prints), np.int64), prints).tolist() == plain_groups(prints.tolist())

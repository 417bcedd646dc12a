"""SimHash fingerprints and groups against brute force over all pairs."""

import random

import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tallystream.llm.simhash import components, drop_near_duplicates, fingerprint, linked_pairs, near_duplicate_groups, shard_links, shards_of


def plain_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet="aBÉ \t\n \x1f", max_size=60))
def test_fingerprint_follows_its_definition(text):
    assert fingerprint(text.encode()) == plain_fingerprint(text)


def smallest_reachable(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_tree_finds_all_close_pairs():
    draw = random.Random(5)
    centres = [draw.getrandbits(64) for _ in range(20)]
    prints = np.array(list({c ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for c in centres for _ in range(15)}), np.uint64)
    close = {(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints)) if int(prints[i] ^ prints[j]).bit_count() <= 2}
    assert set(zip(*(side.tolist() for side in linked_pairs(prints, 2)))) == close


def test_crowded_shards_are_cut_without_losing_links(spark):
    draw = random.Random(8)
    base = draw.getrandbits(64)
    prints = list({base ^ sum(1 << b for b in draw.sample(range(22, 64), draw.randrange(6))) for _ in range(500)})
    nodes = spark.createDataFrame([(i, p - 2**64 if p >> 63 else p) for i, p in enumerate(prints)], "node long, print long")
    sizes = {(r.mask, r.value): r["count"] for r in shards_of(nodes, 2, 150).groupBy("mask", "value").count().collect()}
    assert max(sizes.values()) <= 150
    linked = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 2]
    found = [(r.a, r.b) for r in shard_links(nodes, 2, 150).collect()]
    assert set(found) <= set(linked)
    assert smallest_reachable(range(len(prints)), found) == smallest_reachable(range(len(prints)), linked)


def test_groups_match_brute_force(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows = [(0, None), (1, ""), (2, " \n "), (3, "one"), (4, "ONE"), (5, "two words")]
    for base in range(12):
        text = [draw.choice(words) for _ in range(300)]
        for _ in range(6):
            if draw.random() < 0.7:
                text[draw.randrange(300)] = draw.choice(words)
            rows.append((len(rows), " ".join(text)))
    prints = {i: plain_fingerprint(t or "") for i, t in rows}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    expected = smallest_reachable(prints, linked)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component string").repartition(4)
    found = near_duplicate_groups(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == expected
    assert {r.doc_id: int(r.fingerprint, 16) for r in found} == prints
    assert len(set(expected.values())) < len(rows) - 20
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(expected.values())


def test_texts_that_share_an_id_are_kept_apart(spark):
    draw = random.Random(4)
    one, two, three = (" ".join(f"w{draw.randrange(400)}" for _ in range(300)) for _ in range(3))
    rows = [(1, one), (5, one.upper()), (5, two), (7, three), (7, three.upper()), (9, two.upper())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text.lower()) for r in drop_near_duplicates(docs).collect()]
    assert sorted(kept) == [(1, one), (5, two), (7, three)]


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(60)] + [(100, 90), (101, 90)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 61)}, 100: 90, 101: 90}


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (7, "a b c d")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id) for r in near_duplicate_groups(docs).collect()) == [(0, None), (7, 7)]
    assert drop_near_duplicates(docs).count() == 2
    assert near_duplicate_groups(docs.limit(0)).count() == 0

"""Near-duplicate groups equal a comparison of all pairs, on small built tables."""

from __future__ import annotations

import random
import re

import xxhash

from strata.llm.simhash import link_fingerprints, near_duplicate_groups
from strata.llm.components import connected_components


def expected(rows, shingle=3, radius=3):
    prints = {}
    for key, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        size = min(shingle, len(words))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + size]).encode(), 42) for i in range(len(words) - size + 1)] if words else []
        prints[key] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return prints, smallest_reachable(prints, radius)


def smallest_reachable(prints, radius):
    group = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_groups_equal_all_pairs(spark):
    rng = random.Random(4)
    vocabulary = ["alder", "Birch", "cedar", "élan", "fir", "ginkgo", "hazel", "iroko", "juniper", "larch"]
    rows = []
    for i in range(40):
        words = [rng.choice(vocabulary) + str(rng.randrange(30)) for _ in range(rng.choice([1, 2, 5, 120]))]
        rows.append((i, " ".join(words)))
        changed = list(words)
        changed[rng.randrange(len(words))] = "changed"
        rows.append((100 + i, "\t\n".join(changed) + " "))
    rows += [(300, None), (301, ""), (302, " \n"), (303, rows[0][1].upper()), (304, "naïve")]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, fingerprint string")
    prints, groups = expected(rows)
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in near_duplicate_groups(frame).collect()}
    assert got == {k: (prints[k], groups[k]) for k in prints}


def test_large_shards_are_dealt_again_without_losing_links(spark):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(6)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for c in centres for _ in range(60)}
    signed = {p: p - 2**64 if p >= 2**63 else p for p in prints}
    frame = spark.createDataFrame([(v,) for v in signed.values()], "fingerprint bigint")
    roots = {r.node: r.root for r in connected_components(link_fingerprints(frame, 3, tree_size=10)).collect()}
    want = smallest_reachable({p: p for p in prints}, 3)
    ordered = {}
    for p, k in want.items():
        ordered.setdefault(k, []).append(signed[p])
    for members in ordered.values():
        assert {roots.get(m, m) for m in members} == {min(members)}


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0

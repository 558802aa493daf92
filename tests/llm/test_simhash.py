import re

import xxhash

from gridcast.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def lowest_reachable(prints):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 2 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_groups_equal_brute_force(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = sorted(simhash.simhash_groups(docs).collect())
    prints = [plain_fingerprint(t) for t in texts]
    assert [r.fingerprint for r in found] == [f"{p:016x}" for p in prints]
    assert [r.component_id for r in found] == lowest_reachable(prints)


def test_links_are_exact_at_any_anchor_size(spark, monkeypatch):
    import random
    r = random.Random(2)
    prints = []
    for _ in range(12):
        base = r.getrandbits(64)
        for _ in range(12):
            prints.append(base := base ^ (1 << r.randrange(64)) ^ (1 << r.randrange(64)) ^ (r.random() < 0.4) * (1 << r.randrange(64)))
    prints = sorted(set(prints), key=prints.index)
    rows = [(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)]
    for size in (256, 1):
        monkeypatch.setattr(simhash, "AT_ANCHOR", size)
        links = simhash.anchor_links(spark.createDataFrame(rows, "print long, first long"))
        group = dict(simhash.connected_components(links).collect())
        assert [group.get(i, i) for i in range(len(prints))] == lowest_reachable(prints)


def test_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (3, "A B C D"), (None, "e f g h i")], "doc_id long, text string")
    assert {(r.doc_id, r.component_id) for r in simhash.simhash_groups(docs).collect()} == {(None, 3), (3, 3), (None, None)}
    assert simhash.simhash_groups(docs.limit(0)).count() == 0


def test_no_table_of_documents_is_broadcast(spark, texts, capsys):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    simhash.simhash_groups(docs).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan

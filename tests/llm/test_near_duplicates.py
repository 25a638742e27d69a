"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random

import pytest

from basketlens.llm.near_duplicates import connected_components, keep_one_of_each_group, near_duplicate_groups

SCHEMA = "doc_id long, text string"


def shingles(text, k):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i : i + k]) for i in range(max(len(words) - k + 1, min(len(words), 1)))}


def brute_force(rows, k, similarity):
    sets = [(i, shingles(text, k)) for i, text in rows]
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in range(len(rows)):
        for b in range(a):
            x, y = sets[a][1], sets[b][1]
            if x and y and 100 * len(x & y) >= similarity * len(x | y):
                root[find(a)] = find(b)
    least = {}
    for a, (i, _) in enumerate(rows):
        least[find(a)] = min(i, least.get(find(a), i))
    return sorted((i, len(sets[a][1]), least[find(a)]) for a, (i, _) in enumerate(rows))


def copies(seed, groups=12, words=60):
    """Made-up texts: groups of exact copies, near copies with more and more edits, and texts that share a passage."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=20)
    rows = []
    for _ in range(groups):
        base = rng.choices(vocabulary, k=rng.randint(words // 4, words * 2)) + passage
        for edits in range(rng.randint(1, 9)):
            text = list(base)
            for _ in range(edits // 2):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
            rows.append((rng.randrange(10**6), " ".join(text)))
    return list({i: (i, text) for i, text in rows}.values())


@pytest.mark.parametrize("k, similarity", [(3, 90), (5, 80)])
def test_groups_equal_brute_force(spark, k, similarity):
    rows = copies(k) + [
        (-1, None), (-2, ""), (-3, " \n\t"), (-4, "one"), (-5, "ONE"), (-6, "one two"), (-7, "One\ttwo"),
        (-8, "É a b c d e"), (-9, "é a b c d e"), (-10, "no break"), (-11, "x " * 30_000), (-12, "x " * 40_000),
    ]
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA).repartition(5), k, similarity)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, k, similarity)


def test_long_texts_equal_brute_force(spark):
    """Sizes on both sides of those from which sets have finer parity maps."""
    rng, rows = random.Random(9), []
    for size in (1900, 2040, 2060, 5000, 8180, 8210):
        base = [f"w{rng.randrange(3000)}" for _ in range(size)]
        for edits in (0, size // 80, size // 50, size // 12):
            text = list(base) + ["end"] * (edits % 7)
            for _ in range(edits):
                text[rng.randrange(size)] = "new"
            rows.append((len(rows), " ".join(text)))
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA).repartition(5), 3, 90)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 3, 90)


def test_repeated_rows_missing_ids_and_other_columns(spark):
    rows = [(1, "a b c d", 5), (1, "a b c d", 5), (2, "a b c d", 6), (None, "a b c d", 7), (3, None, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_shingles int")
    found = near_duplicate_groups(docs, 3, 90)
    assert sorted(found.collect(), key=str) == sorted([(1, 2, 1), (1, 2, 1), (2, 2, 1), (None, 2, None), (3, 0, 3)], key=str)
    kept = keep_one_of_each_group(docs, shingle_words=3, similarity=90)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == sorted([rows[0], rows[3], rows[4]], key=str)


def test_different_texts_with_one_id_stay(spark):
    rows = [(1, "a b c d"), (2, "a b c d"), (2, "e f g h"), (2, "i j k l"), (2, "i  j k l"), (3, "e f g h"), (4, None), (4, "m n o")]
    kept = keep_one_of_each_group(spark.createDataFrame(rows, SCHEMA), shingle_words=3, similarity=90).collect()
    assert sorted((r["doc_id"], " ".join((r["text"] or "").split())) for r in kept) == [
        (1, "a b c d"), (2, "e f g h"), (2, "i j k l"), (4, ""), (4, "m n o")
    ]


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).collect() == []
    assert keep_one_of_each_group(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(1, 40) if i != 7]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 1 for i in range(1, 40)}}

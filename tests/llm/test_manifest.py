"""The manifest against a tree built in plain Python."""

from hashlib import sha256

from pyspark.sql import functions as F

from carelake.llm.manifest import dataset_manifest, folded_root, leaf_digest, siblings


def digest(text):
    return sha256(text.encode()).hexdigest()


def levels_above(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i:i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


def by_hand(rows):
    """{(id, leaf): (siblings, subroot, root)}; rows are (id, group, leaf)."""
    order = sorted({g for _, g, _ in rows}, key=lambda g: (g is not None, (g or "").encode()))
    members = {g: sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for g in order}
    trees = {g: levels_above([leaf for _, _, leaf in members[g]]) for g in order}
    top = levels_above([trees[g][-1][0] for g in order])
    found = {}
    for k, g in enumerate(order):
        for i, (doc_id, _, leaf) in enumerate(members[g]):
            beside = ""
            for levels, place in ((trees[g], i), (top, k)):
                for level in levels[:-1]:
                    start = place // 8 * 8
                    beside += "".join(x for j, x in enumerate(level[start:start + 8], start) if j != place)
                    place //= 8
            found[doc_id, leaf] = (beside, trees[g][-1][0], top[-1][0])
    return found


def check(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("tree", F.lit("clash"))
    proofs = dataset_manifest(docs, leaf_digest(docs.doc_id, docs.lang, docs.text), {"text": docs.text})
    got = proofs.select("doc_id", "leaf", siblings(F.col("path")), "subroot", "root",
                        folded_root(F.col("leaf"), F.col("path")), folded_root(F.sha2("text", 256), F.col("path"))).collect()
    assert len(got) == len(rows)
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    want = by_hand([(i, lang, digest(field(i) + field(lang) + field(text))) for i, lang, text in rows])
    for doc_id, leaf, beside, subroot, root, folded, wrong in got:
        assert (beside, subroot, root) == want[doc_id, leaf]
        assert folded == root != wrong


def test_trees_of_many_sizes(spark):
    sizes = {None: 1, "": 9, "de": 64, "en": 1300, "é": 2, **{f"l{i}": 1 for i in range(9)}}
    rows = [(i * 37 - 5000, lang, f"é{i}") for lang, n in sizes.items() for i in range(n)]
    check(spark, rows)


def test_missing_and_repeated_ids(spark):
    check(spark, [(None, "a", "x"), (None, "a", "y"), (5, "a", "x"), (5, "a", None), (-5, "a", ""), (2 ** 63 - 1, "a", "x"),
                  (-2 ** 63, "a", "x"), (63, "b", "x"), (64, "b", "x"), (63, None, "x")])


def test_one_row_and_none(spark):
    check(spark, [(1, None, "x")])
    check(spark, [])

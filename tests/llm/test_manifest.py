"""Documents here are made up for the tests."""
import hashlib

import pytest
from pyspark.sql import functions as F

from thermoflux.llm import manifest

SHAPE = "doc_id long, source string, lang string, n_chars long, text string, root string"  # the last clashes with a result


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row[:5]))


def tree(nodes):
    """Top of a list of digests and, for each, the digests left and right of its path."""
    below, paths = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        for i in range(0, len(nodes), 2):
            for j, others in enumerate(below[i: i + 2]):
                for one in others:
                    paths[one].append(("".join(nodes[i: i + j]), "".join(nodes[i + j + 1: i + 2])))
        nodes = [digest(*nodes[i: i + 2]) for i in range(0, len(nodes), 2)]
        below = [sum(below[i: i + 2], []) for i in range(0, len(below), 2)]
    return nodes[0], paths


def rows():
    found = [(i, "web", ("en", "de", "fr", None, "é")[min(i % 7, 4)], i if i % 3 else None, None if i % 11 == 0 else f"text {i} ß😀") for i in range(70)]
    return [(*x, "x") for x in [*found, (5, "web", "de", 5, "another row of this id"), found[9], (None, None, "lone", None, ""), (None, None, None, None, None)]]


@pytest.mark.parametrize("levels", [2, 12])
def test_manifest_equals_trees_built_by_hand(spark, levels):
    leaves = manifest.document_leaves(spark.createDataFrame(rows(), SHAPE)).withColumn("kept", F.lit(1))
    found = sorted((x.leaf, x.subroot, x.root, tuple(map(tuple, x.proof)), x.kept) for x in manifest.merkle_manifest(leaves, levels).collect())
    langs = sorted({x[2] for x in rows()}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted((x for x in rows() if x[2] == lang), key=lambda x: (x[0] is not None, x[0] or 0, leaf(x)))
        trees[lang] = [leaf(x) for x in own], *tree([leaf(x) for x in own])
    root, upper = tree([trees[lang][1] for lang in langs])
    expected = [(own, top, root, tuple(path + above), 1) for (leaves, top, paths), above in zip(trees.values(), upper, strict=True) for own, path in zip(leaves, paths, strict=True)]
    assert found == sorted(expected)


def test_only_the_true_leaf_leads_to_the_root(spark):
    proven = manifest.merkle_manifest(manifest.document_leaves(spark.createDataFrame(rows(), SHAPE)))
    fits = lambda own: manifest.folded_root(own, F.col("proof")) == F.col("root")
    assert proven.select(F.min(fits(F.col("leaf"))), F.max(fits(F.sha2(F.lit("changed").cast("binary"), 256)))).first()[:] == (True, False)


def test_empty_table(spark):
    assert manifest.merkle_manifest(manifest.document_leaves(spark.createDataFrame([], SHAPE))).count() == 0

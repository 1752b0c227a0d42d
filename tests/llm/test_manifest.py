"""The Merkle manifest against a plain recursive version."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from docfold.llm.manifest import FIELDS, Manifest, folded, path_digest, verify_copies

SCHEMA = ("doc_id long, source string, lang string, n_chars long, text string, copy string, "
          "lo long, tree string, path string, key int")


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def climb(digests: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root over the digests and, for each of them, its siblings at every level."""
    paths, below = [[] for _ in digests], [[k] for k in range(len(digests))]
    while len(digests) > 1:
        runs = [range(at, min(at + 16, len(digests))) for at in range(0, len(digests), 16)]
        for run in runs:
            for k in run:
                for at in below[k]:
                    paths[at].append(([digests[j] for j in run if j < k], [digests[j] for j in run if j > k]))
        below = [[at for k in run for at in below[k]] for run in runs]
        digests = [sha(*[digests[k] for k in run]) for run in runs]
    return digests[0], paths


def expected(rows):
    """(doc_id, leaf) -> (subroot, root, digest of siblings) for all rows."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for name in names:
        leaves = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees.append((leaves, *climb([leaf(r) for r in leaves])))
    root, upper = climb([subroot for _, subroot, _ in trees])
    out = {}
    for (leaves, subroot, paths), rest in zip(trees, upper):
        for row, path in zip(leaves, paths):
            flat = [d for left, right in path + rest for d in left + right]
            out.setdefault((row[0], leaf(row)), set()).add((subroot, root, sha(*flat)))
    return out


def made_up_rows():
    draw = random.Random(5)
    rows = [(k, "web", "en", k, f"text {k}") for k in range(600)]
    rows += [(1000 + k, draw.choice(["a", "Z", "é", "", None]), None, None, "Ab" * k) for k in range(70)]
    rows += [(2000, "alone", "en", 1, None), (2001, "Pair", "en", 1, ""), (2002, "Pair", "en", 1, "x" * 200_000)]
    rows += [(None, "a", None, None, None), (3000, "a", "en", 2, "same"), (3000, "a", "en", 2, "same")]
    rows += [(4000 + k, f"s{k}", "en", 1, "T") for k in range(20)]
    return rows


def test_proofs_equal_those_of_the_plain_version(spark):
    rows = made_up_rows()
    table = spark.createDataFrame([(*r, r[4] and r[4].lower(), 1, "t", "p", 3) for r in rows], SCHEMA)
    out = verify_copies(table, {"text": "copy"}).collect()
    want = expected(rows)
    assert len(out) == len(rows)
    texts = {(r[0], leaf(r)): r[4] for r in rows}
    for r in out:
        assert (r.subroot, r.root, r.proof_sha256) in want[r.doc_id, r.leaf]
        text = texts[r.doc_id, r.leaf]
        assert r.verified == (text is None or text == text.lower()) == (r.folded_root == r.root)


def test_nodes_cover_their_children(spark):
    rows = [(k, "web" if k % 3 else None, "en", 1, str(k)) for k in range(60)]
    made = Manifest(spark.createDataFrame(rows, ", ".join(SCHEMA.split(", ")[:5])))
    nodes = made.nodes().collect()
    assert sorted((n.group or "", n.level, n.lo, n.hi) for n in nodes if n.level > 0) == [
        ("", 1, 0, 16), ("", 1, 16, 20), ("", 2, 0, 20),
        ("web", 1, 0, 16), ("web", 1, 16, 32), ("web", 1, 32, 40), ("web", 2, 0, 40)]
    root = [n.digest for n in nodes if n.level == -1]
    assert root == [made.proofs().first().root]


def test_small_tables(spark):
    table = spark.createDataFrame([(1, "web", None, None, "one")], ", ".join(SCHEMA.split(", ")[:5]))
    only = Manifest(table).proofs().withColumn("fold", folded(F.col("leaf"), F.col("path"))).withColumn(
        "proof", path_digest(F.col("path"))).first()
    assert only.leaf == only.subroot == only.root == only.fold == leaf((1, "web", None, None, "one"))
    assert only.proof == sha()
    assert Manifest(table.limit(0), FIELDS).proofs().collect() == []

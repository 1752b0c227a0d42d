from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import xxhash
from corpus_rows import odd_texts, sentence, table

from docfold.llm import line_dedup, simhash
from docfold.llm.graph import components


def roots(nodes, links):
    """Smallest reachable node of each, by repeated relabelling."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_match_relabelling(spark):
    draw = random.Random(1)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(200)]
    links += [(k, k + 1) for k in range(1000, 1060)] + [(2000, k) for k in range(2001, 2100)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long"))
           .collect()}
    want = roots({n for x in links for n in x}, links)
    assert got == {n: want[n] for a, b in links if a != b for n in (a, b)}


def slow_simhash(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
             .translate(dict.fromkeys(map(ord, "\t\n\v\f\r"), " ")).split(" ") if w]
    grams = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark):
    draw = random.Random(2)
    texts = odd_texts(draw)[:7]
    for _ in range(25):
        words = sentence(draw, 150).split()
        texts.append(" ".join(words))
        for _ in range(draw.randint(0, 6)):
            words[draw.randrange(150)] = "Changed"
            texts.append(" ".join(words))
    got = simhash.near_duplicates(table(spark, texts, 5)).collect()
    prints = {k: slow_simhash(t) for k, t in enumerate(texts, 5)}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    want = roots(prints, links)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {
        k: (f"{v:016x}", want[k]) for k, v in prints.items()}
    assert simhash.near_duplicates(table(spark, [])).count() == 0


def test_radii_keep_the_pigeonhole_sum():
    for m in range(1, 5):
        blocks = simhash.bit_blocks(1000, np.full((64, 64), 250.0) + np.eye(64) * 250, m)
        assert sorted(b for block in blocks for b in block) == list(range(64))
        assert sum(simhash.allot_radii(1000, np.full(64, 0.5), blocks, 3)[1]) == 3 - m + 1


def test_unequal_radii_find_every_link(spark):
    draw = random.Random(4)
    values = [draw.getrandbits(64) for _ in range(40)]
    values += [v ^ sum(1 << b for b in draw.sample(range(64), 3)) for v in values]
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    prints = spark.createDataFrame(list(zip(signed, range(80))), "fp long, id long")
    blocks = [list(range(20)), list(range(20, 64))]
    found = {frozenset(r) for r in simhash._links(prints, blocks, [1, 1], 3).collect()}
    assert {frozenset((k, k + 40)) for k in range(40)} <= found


def test_similar_lines_go_and_others_stay(spark):
    draw = random.Random(3)
    line, other = sentence(draw, 40), sentence(draw, 40)
    near = line.replace(line.split()[20], "edited")
    texts = [f"{line}\nshort\n{other}", f"short\n{near}", line, None, "", sentence(draw, 30)]
    docs = table(spark, texts)
    out = line_dedup.drop_similar_lines(docs)
    assert out.columns == docs.columns
    got = {r.doc_id: r.text for r in out.collect()}
    assert got == {0: texts[0], 1: "short", 2: "", 3: None, 4: "", 5: texts[5]}
    assert line_dedup.drop_similar_lines(table(spark, [])).count() == 0


def test_line_groups_match_brute_force(spark):
    draw = random.Random(6)
    lines = []
    for _ in range(30):
        words = sentence(draw, 40).split()
        lines.append(" ".join(words))
        for _ in range(draw.randint(0, 40)):
            words[draw.randrange(40)] = sentence(draw, 1)
            lines.append(" ".join(words))

    def shingles(x):
        return {x[k:k + 5] for k in range(len(x) - 4)}

    sets = [shingles(x) for x in lines]
    links = [(a, b) for a, b in combinations(range(len(lines)), 2)
             if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    want = roots(range(len(lines)), links)
    got = {r.doc: r.component for r in line_dedup.similar_lines(table(spark, lines)).collect()}
    pairs = [(a, b) for a, b in combinations(range(len(lines)), 2) if want[a] == want[b]]
    found = sum(a in got and got[a] == got.get(b) for a, b in pairs)
    assert found >= 0.97 * len(pairs)
    assert all(want[a] == want[b] for a, b in combinations(got, 2) if got[a] == got[b])


def test_lines_with_one_changed_word_are_linked(spark):
    draw = random.Random(8)
    lines = []
    for _ in range(40):
        words = [sentence(draw, 1)[:4] for _ in range(draw.randint(14, 40))]
        lines += [" ".join(words), " ".join([*words[:-1], "new"])]
    got = {r.doc: r.component for r in line_dedup.similar_lines(table(spark, lines)).collect()}
    assert sum(k in got and got[k] == got.get(k + 1) for k in range(0, 80, 2)) >= 39
    assert len(set(got.values())) >= 39


def test_crowded_bands_lose_no_link(spark, monkeypatch):
    draw = random.Random(9)
    base = sentence(draw, 40).split()
    lines = []
    for _ in range(150):
        words = list(base)
        for k in draw.sample(range(40), 3):
            words[k] = sentence(draw, 1)
        lines.append(" ".join(words))
    docs = table(spark, lines)

    def groups(near):
        monkeypatch.setattr(line_dedup, "NEAR", near)
        return {r.doc: r.component for r in line_dedup.similar_lines(docs).collect()}

    # Held against 150 lines on either side, every line of a band meets every other.
    everything = groups(150)
    assert len(everything) > 20
    assert groups(1) == everything


def test_all_similar_lines_of_a_band_are_linked(spark):
    draw = random.Random(10)
    lines = []
    for _ in range(60):
        words = sentence(draw, 25).split()
        lines.append(" ".join(words))
        for k in draw.sample(range(25), 3):
            words[k] = sentence(draw, 1)
        lines.append(" ".join(words))
    sets = [{x[k:k + 5] for k in range(len(x) - 4)} for x in map(str.lower, lines)]
    bands = line_dedup._keys(line_dedup.signatures([x.lower() for x in lines]))[0]
    sizes, bits = line_dedup.outlines([x.lower() for x in lines])
    assert all(len(x) <= n for x, n in zip(sets, sizes))
    assert all(np.bitwise_count((bits[a] ^ bits[b]).view(np.uint64)).sum() <= len(sets[a] ^ sets[b])
               for a, b in combinations(range(len(lines)), 2))

    links = [(a, b) for a, b in combinations(range(len(lines)), 2)
             if len(sets[a] & sets[b]) >= 0.5 * len(sets[a] | sets[b]) and (bands[:, a] == bands[:, b]).any()]
    got = {r.doc: r.component for r in
           line_dedup.similar_lines(table(spark, lines), similarity=0.5).collect()}
    assert len(links) > 20
    assert all(a in got and got[a] == got.get(b) for a, b in links)

from __future__ import annotations

import random
import re

import numpy as np
from corpus_rows import odd_texts, sentence, table
from pyspark.sql import functions as F

from docfold.llm import (decontaminate, language, personal_data, quality_model, quality_rules,
                         toxicity)


def test_leaks_are_found_in_any_order(spark):
    draw = random.Random(1)
    items = [sentence(draw, 40) for _ in range(5)] + ["too short", None]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    w = items[0].split()
    moved = " ".join([*w[20:], "between", *w[:20]]).upper()
    half = " ".join(items[1].split()[:20])
    texts = [moved, half, f"{sentence(draw, 50)}\n{items[2]} {items[3]}", "too short",
             *odd_texts(draw)]
    docs = table(spark, texts)
    found = decontaminate.find_leaks(docs, bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (2, 2), (2, 3)]
    assert sorted(t.words for r in found if r.doc_id == 0 for t in r.tiles) == [20, 20]
    kept = decontaminate.drop_leaks(docs, bench)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {0, 2}
    assert decontaminate.find_leaks(docs, bench.limit(0)).count() == 0
    assert decontaminate.drop_leaks(table(spark, []), bench).count() == 0


def slow_tiles(text, item, least):
    """Greedy string tiling by trying every pair of places."""
    used, own, tiles = set(), set(), []
    while True:
        best = (0, 0, 0)
        for a in range(len(text)):
            for b in range(len(item)):
                n = 0
                while (a + n < len(text) and b + n < len(item) and text[a + n] == item[b + n]
                       and a + n not in used and b + n not in own):
                    n += 1
                best = max(best, (n, -a, -b))
        n, a, b = best[0], -best[1], -best[2]
        if n < least:
            return tiles
        used |= set(range(a, a + n))
        own |= set(range(b, b + n))
        tiles.append((a, b, n))


def test_tiles_match_brute_force():
    draw = random.Random(9)
    for _ in range(300):
        item, text = (draw.choices("abc", k=draw.randint(2, 14)) for _ in range(2))
        text += draw.choices("abx", k=3) + item[5:] + item[:5]
        found = decontaminate.Index([("x", item)], 2).search(" ".join(text), 0.0)
        want = slow_tiles(text, item, 2)
        got = [(t["start"], t["item_start"], t["words"]) for f in found for t in f["tiles"]]
        assert got == sorted(want)


def slow_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    grams = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    again = {k + j for k, g in enumerate(grams) if grams.count(g) > 1 for j in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(again))


def test_rule_counts_match_brute_force():
    draw = random.Random(2)
    for _ in range(400):
        text = "".join(draw.choices(["a", "b", " ", "\n", "|", "\x1c", "é", "\t"], k=draw.randint(0, 80)))
        assert quality_rules.count_rules(text)[:5] == slow_counts(text)


def labelled(spark, good, bad, label):
    rows = [(k, 1) for k in range(good)] + [(k, 0) for k in range(good, good + bad)] + [(None, 1), (0, None)]
    return spark.createDataFrame(rows, f"doc_id long, {label} int")


def test_rules_and_scores_tell_junk_from_prose(spark):
    draw = random.Random(3)
    prose = [f"{sentence(draw, 60).capitalize()}. {sentence(draw, 40)}." for _ in range(120)]
    junk = [sentence(draw, 80).replace(" ", "### ") for _ in range(40)]
    docs = table(spark, prose + junk + odd_texts(draw))
    labels = labelled(spark, 100, 0, "quality").union(
        spark.createDataFrame([(k, 0) for k in range(120, 150)], "doc_id long, quality int"))
    judge = quality_rules.judge_quality(quality_rules.fit_quality_rules(docs, labels))
    kept = {r.doc_id: r.kept for r in docs.select("doc_id", judge(F.col("text"))["kept"].alias("kept"))
            .collect()}
    assert sum(kept[k] for k in range(120)) >= 117
    assert not any(kept[k] for k in range(120, 163))

    score = quality_model.score_quality(quality_model.fit_quality_model(docs, labels))
    got = {r.doc_id: r.s for r in docs.select("doc_id", score(F.col("text"))["score"].alias("s")).collect()}
    assert min(got[k] for k in range(100, 120)) > max(got[k] for k in range(150, 160))
    assert all(0 <= s <= 1 for s in got.values()) and len(got) == docs.count()


def test_every_labelled_document_counts_for_the_threshold(spark):
    # Made up: many plain texts, and one kind of junk that only a few late rows have.
    draw = random.Random(9)
    plain = [f"{sentence(draw, 12).capitalize()}." for _ in range(50)]
    docs = spark.range(21_000).select(F.col("id").alias("doc_id"), F.when(
        F.xxhash64("id") < F.lit(2 ** 63 - 2 ** 59), F.element_at(
            F.array(*map(F.lit, plain)), (F.col("id") % 50 + 1).cast("int"))).otherwise(
        F.lit(" ".join(f"w{k}#" for k in range(30)))).alias("text"))
    labels = docs.select("doc_id", (~F.col("text").contains("#")).cast("int").alias("quality"))
    # In the order of their hashes, the first 20,000 rows hold no bad document.
    judge = quality_rules.judge_quality(quality_rules.fit_quality_rules(docs, labels))
    kept = docs.join(labels, "doc_id").select("quality", judge(F.col("text"))["kept"].alias("kept"))
    got = {(r.quality, r.kept): r["count"] for r in kept.groupBy("quality", "kept").count().collect()}
    assert set(got) == {(0, False), (1, True)} and got[0, False] < 1000


def test_models_without_labels_or_rows(spark):
    docs, none = table(spark, [None, "a few words"]), labelled(spark, 0, 0, "quality").limit(0)
    judge = quality_rules.judge_quality(quality_rules.fit_quality_rules(docs, none))
    assert [r[0] for r in docs.select(judge(F.col("text"))["kept"]).collect()] == [False, False]
    score = quality_model.score_quality(quality_model.fit_quality_model(docs, none))
    assert [r[0] for r in docs.select(score(F.col("text"))["score"]).collect()] == [0.5, 0.5]
    none = none.withColumnRenamed("quality", "toxic")
    assert [r.score for r in toxicity.score_toxicity(docs, none).collect()] == [0.0, 0.0]
    assert table(spark, []).select(judge(F.col("text"))).count() == 0


def test_letters_of_all_scripts_count_alike():
    encode = quality_model.encode_passages
    assert np.array_equal(encode("Мир труд 12, да?"), encode("Mir trud 12, da?"))
    assert np.array_equal(encode("λόγος ٣"), encode("logos 3"))
    assert len(encode("x" * 2001)) == 3 and not encode(None).any()
    # Each passage is encoded by itself.
    text = "".join(random.Random(8).choices("ab Я漢.#\n😀", k=2500))
    alone = [encode(text[at:at + 1000]) for at in range(0, 2500, 1000)]
    assert np.allclose(encode(text), np.vstack(alone))


def test_attention_gradients():
    draw = np.random.default_rng(1)
    model = quality_model.AttentionModel()
    model.w["judge"] = draw.normal(size=model.w["judge"].shape)
    # Three documents of four, one and two passages.
    x, y = draw.normal(size=(7, quality_model.WIDTH)), np.array([1.0, 0, 1])
    first = np.array([0, 4, 5])

    def loss():
        p = model._forward(x, first)["score"]
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    for name, g in model._gradients(x, first, y).items():
        at = tuple(0 for _ in g.shape)
        model.w[name][at] += 1e-5
        up = loss()
        model.w[name][at] -= 2e-5
        assert abs((up - loss()) / 2e-5 - g[at]) < 1e-6
        model.w[name][at] += 1e-5


def test_held_out_toxic_documents(spark):
    draw = random.Random(4)
    # Made-up insults; none is a word of any language.
    insults = ["zzgrub", "zzmolk", "xxfarn", "xxdilt", "qqborr", "qqsemp", "yyhald", "yyvirk"]
    texts = [sentence(draw, 60) for _ in range(300)]
    for k in range(0, 300, 4):
        w = texts[k].split()
        for bad in draw.sample(insults, 4):
            w.insert(draw.randrange(len(w)), bad)
        texts[k] = " ".join(w)
    docs = table(spark, texts + odd_texts(draw))
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels).collect()}
    assert all((got[k] >= 0.3) == (k % 4 == 0) for k in range(200, 300))
    assert all(got[k] < 0.3 for k in range(300, docs.count()))


def test_label_model_finds_how_good_voters_are():
    draw = np.random.default_rng(2)
    toxic = draw.random(20_000) < 0.1
    hit, slip = np.array([0.9, 0.8, 0.7, 0.6, 0.5]), np.array([0.01, 0.02, 0.05, 0.01, 0.03])
    votes = (draw.random((len(toxic), 5)) < np.where(toxic[:, None], hit, slip)).astype(int)
    # A voter that repeats another one must not count as more evidence.
    votes = np.hstack([votes, votes[:, 2:3]])
    seen, weight = np.unique(votes, axis=0, return_counts=True)
    model = toxicity.LabelModel(seen, weight.astype(float))
    assert any({2, 5} <= set(g) for g in model.groups)
    assert abs(model.prior - 0.1) < 0.02
    odds = np.log([0.9, 0.1]) + np.stack([
        np.log(np.where(seen[:, :5], p, 1 - p)).sum(axis=1) for p in (slip, hit)], axis=1)
    true = 1 / (1 + np.exp(odds[:, 0] - odds[:, 1]))
    assert np.average(np.abs(model.posterior(seen) - true), weights=weight) < 0.02


def test_fixed_voters():
    # Made-up insults and threats.
    fire = toxicity.matching_patterns
    assert fire("You are such an IDIOT") and fire("Du Trottel!") and fire("Shut up.")
    assert not fire("The idiom of a wise man") and not fire(None) and not fire("")


def test_languages(spark):
    draw = random.Random(5)
    tongues = {"aa": ["ka", "ro", "mi"], "bb": ["sul", "ven", "dor"], "cc": ["pif", "lug", "hys"]}
    rows = [(k, " ".join("".join(draw.choices(tongues[t], k=2)) for _ in range(50)), t)
            for k, t in enumerate(["aa", "bb", "cc"] * 20)]
    docs = spark.createDataFrame([*rows, (90, None, "aa"), (91, "12 34 --", "bb"), (92, "", None)],
                                 "doc_id long, text string, lang string")
    find = language.identify_language(language.sample_languages(docs.where("doc_id < 30")))
    got = {r.doc_id: r.r for r in docs.select("doc_id", find(F.col("text")).alias("r")).collect()}
    assert all(got[k].lang == t and got[k].certain for k, _, t in rows)
    assert {got[k].lang for k in (90, 91, 92)} == {"und"}
    # Number signs are no letters; what only stands at the end of a long text counts too.
    late = f"{'12 % ' * 5000}{rows[1][1]}"
    more = table(spark, ["½ ² ① 7", late, late, *odd_texts(draw)[:3]])
    assert [r.r.lang for r in more.orderBy("doc_id").select(find(F.col("text")).alias("r")).collect()
            ] == ["und", "bb", "bb", "und", "und", "und"]
    assert language.sample_languages(docs.limit(0)) == {}
    assert table(spark, []).select(find(F.col("text"))).count() == 0
    even = language.identify_language({"aa": b"same text", "bb": b"same text"})
    assert not docs.select(even(F.col("text")).alias("r")).where("r.certain").count()


def slow_spans(text):
    out = [(m.start(), 0, m.end()) for m in re.finditer(
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if all(int(p) <= 255 for p in m[0].split("."))]
    for kind, pattern, least, most in ((2, r"[0-9]([\x20-]?[0-9])+", 14, 19),
                                       (3, r"\+[0-9][\x20().0-9-]+[0-9]", 10, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == 3 or personal_data.passes_luhn(digits)):
                out.append((m.start(), kind, m.end()))
    return sorted(out)


def test_fixed_patterns_match_plain_expressions():
    draw = random.Random(6)
    for _ in range(20_000):
        text = "".join(draw.choices("a@.1+4- (_é", k=draw.randint(0, 40)))
        assert personal_data.base_spans(text) == slow_spans(text)


def test_random_field_adds_other_forms(spark):
    draw = random.Random(7)
    # Made-up numbers and keys.
    texts = []
    for k in range(200):
        a, b = draw.randint(200, 989), draw.randint(1000, 9999)
        key = "".join(draw.choices("0123456789abcdef", k=18))
        texts.append(f"{sentence(draw, 5)} +1 ({a}) 555-{b} {sentence(draw, 3)} in version {k % 9}.0 "
                     f"{sentence(draw, 2)} password={key} {sentence(draw, 3)}")
    docs = table(spark, texts + odd_texts(draw))
    field = personal_data.fit_field(docs)
    text = "Call 212-555-0199 now. Version 3.0 has password=0a1b2c3d4e5f6a7b8c here."
    assert [(personal_data.KINDS[y], text[a:b]) for a, y, b in personal_data.all_spans(text, field)[1]
            ] == [("phone", "212-555-0199"), ("secret", "0a1b2c3d4e5f6a7b8c")]
    # A made-up number in five groups of two digits.
    text = "Appelez le 06 12 34 56 78 demain."
    assert [(personal_data.KINDS[y], text[a:b]) for a, y, b in personal_data.all_spans(text, field)[1]
            ] == [("phone", "06 12 34 56 78")]
    found = docs.select("doc_id", personal_data.find_personal_data(field)(F.col("text")).alias("r"))
    assert found.where("r.n_phone = 1").count() == 200
    assert found.where("doc_id >= 200 AND r.spans != ''").count() == 0

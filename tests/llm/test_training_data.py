from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
from corpus_rows import odd_texts, sentence, table
from tokenizers import Tokenizer

from docfold.llm.jobs import tokenizer_path
from docfold.llm.packing import best_fit, pack_documents, plan_sequences, reduce_by_dominance
from docfold.llm.preferences import format_preferences


def fewest(items, size):
    """The fewest bins, by trying every way."""
    best = [len(items)]

    def place(k, bins):
        if len(bins) >= best[0]:
            return
        if k == len(items):
            best[0] = len(bins)
            return
        for b in range(len(bins)):
            if bins[b] + items[k] <= size and bins[b] not in bins[:b]:
                bins[b] += items[k]
                place(k + 1, bins)
                bins[b] -= items[k]
        place(k + 1, [*bins, items[k]])

    place(0, [])
    return best[0]


def test_dominance_never_costs_a_sequence():
    draw = random.Random(1)
    for _ in range(150):
        items = sorted((draw.randint(1, 20) for _ in range(draw.randint(1, 9))), reverse=True)
        fixed, left = reduce_by_dominance(Counter(items), 20)
        used = Counter()
        for times, pieces in fixed:
            assert sum(w * n for w, n in pieces) <= 20
            for w, n in pieces:
                used[w] += n * times
        assert used + left == Counter(items)
        assert sum(t for t, _ in fixed) + fewest(sorted(left.elements(), reverse=True), 20) == \
            fewest(items, 20)
        assert sum(t for t, _ in best_fit(left, 20)) <= len(items)


def test_packing_round_trip(spark):
    draw = random.Random(2)
    texts = odd_texts(draw) + [sentence(draw, draw.randint(1, 300)) for _ in range(60)]
    texts += ["a <|endoftext|> b", "It's 42, isn't it?\x0bYES no", "x" * 5000]
    size, tokenizer = 256, Tokenizer.from_file(tokenizer_path())
    got = pack_documents(table(spark, texts), tokenizer_path(), size).toPandas()
    want = {}
    for k, t in enumerate(texts):
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        for at in range(0, len(ids), size):
            part = ids[at:at + size]
            want[k, at // size] = at, len(part), zlib.crc32(part.tobytes())
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in got.itertuples()} == want
    for _, s in got.sort_values("offset").groupby("sequence_id"):
        assert s.length.sum() <= size
        assert (s.offset == s.length.cumsum() - s.length).all()
    assert pack_documents(table(spark, []), tokenizer_path(), size).count() == 0


def test_plan_places_every_piece_once():
    lengths = Counter({7: 5, 3: 11, 1: 2, 10: 3})
    plan = plan_sequences(lengths, 10)
    assert set(plan["length"]) == set(lengths)
    assert os.path.exists(tokenizer_path())


def test_shared_turns_become_the_prompt(spark):
    # Made-up conversations.
    schema = "conv_id long, turn long, role string, text string, pair string, n int"
    start = [(1, 0, "user", "hi", "", 0), (1, 1, "assistant", "hello", "", 0),
             (1, 1, "assistant", "hello", "", 0), (1, 2, "user", None, "", 0)]
    chosen = spark.createDataFrame(
        [*start, (1, 3, "assistant", "good", "", 0), (2, 0, None, "same", "", 0), (None, 0, "user", "x", "", 0),
         (3, 0, "user", "only chosen", "", 0)], schema)
    rejected = spark.createDataFrame(
        [*start, (1, 3, "assistant", "bad", "", 0), (1, 4, "user", "why", "", 0), (2, 0, None, "same", "", 0)],
        schema)
    got = {r.conv_id: r for r in format_preferences(chosen, rejected).collect()}
    assert set(got) == {1, 2}
    assert got[1].prompt_turns == 3
    assert got[1].prompt == ("<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n<|user|>\n<|end|>\n")
    assert [tuple(s) for s in got[1].chosen] == [("<|assistant|>\n", False), ("good<|end|>\n", True)]
    assert [s.text for s in got[1].rejected if s.learned] == ["bad<|end|>\n"]
    assert got[2].prompt_turns == 1 and got[2].chosen == got[2].rejected == []

"""Repeated passages, conversation prefixes and vector codes against brute-force versions.

All texts, conversations and vectors are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from martlake.llm import conversation_trie, substring_dedup, vector_codes
from martlake.llm.word_index import WordIndex


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


# -- repeated passages ------------------------------------------------------------

def without_repeats(rows):
    """(words, removed words, digest of the kept ones) per document, in the order of the rows."""
    seen, out = set(), []
    for _, text in rows:
        words = (text or "").encode().split()
        covered = [False] * len(words)
        for s in range(len(words) - 19):
            window = tuple(words[s : s + 20])
            if window in seen:
                covered[s : s + 20] = [True] * 20
            seen.add(window)
        kept = [w for w, c in zip(words, covered) if not c]
        out.append((len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
    return out


def passages(seed):
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abc", k=draw.choice([1, 2, 3]))) + draw.choice(["", "", ",", "é"])
    shared = [[word() for _ in range(draw.choice([19, 20, 21, 35, 90]))] for _ in range(6)]
    texts = [None, "", " \n\t", "one", "a b " * 300, "x " * 19, "x " * 20, "x " * 21, "long" * 60 + " " + "y z " * 40]
    for _ in range(50):
        parts = [draw.choice(shared) if draw.random() < 0.5 else [word() for _ in range(draw.randrange(40))] for _ in range(4)]
        texts.append(draw.choice([" ", "\n", "  "]).join(w for part in parts for w in part))
    texts += [texts[12], texts[12].upper(), " ".join(texts[13].split())]
    return list(enumerate(texts, start=-3))


@pytest.mark.parametrize("seed, crowd", [(1, 2048), (2, 2)])
def test_repeated_passages_equal_a_scan_in_order(spark, monkeypatch, seed, crowd):
    monkeypatch.setattr(substring_dedup, "CROWD", crowd)
    monkeypatch.setattr(substring_dedup, "SHARD", 60)
    rows = passages(seed)
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, anchor int, content string")
    found = substring_dedup.remove_repeated_passages(docs.repartition(5)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == dict(zip([i for i, _ in rows], without_repeats(rows)))


def test_repeated_passages_of_odd_ids(spark):
    text = " ".join(map(str, range(30)))
    rows = [(None, text), (5, text), (5, text), (5, text + " end"), (None, text + " end")]
    found = substring_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    removed = sorted((r.doc_id or 99, r.n_words, r.n_removed) for r in found)
    assert len(found) == 5 and removed[-2:] == [(99, 30, 30), (99, 31, 31)]
    first, second = removed[:2], removed[2]  # of the two texts with id 5 one comes first; its equal rows share its result
    assert (first, second) in [([(5, 30, 0)] * 2, (5, 31, 30)), ([(5, 30, 30)] * 2, (5, 31, 0))]
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert substring_dedup.remove_repeated_passages(nothing).collect() == []


def test_index_reaches_as_far_as_something_earlier_matches():
    draw = random.Random(4)
    symbols = np.array([draw.choice([0, 2, 3, 4, 5]) for _ in range(400)])
    index, text = WordIndex(symbols, 32), symbols.tolist()
    ends = np.array([i for i in range(12, 400) if 0 not in text[i - 8 : i + 1]])
    for end, begin in zip(ends.tolist(), index.reach(ends, ends - 8).tolist()):
        known = [b for b in range(end - 8, end + 1) if any(text[i : i + end + 1 - b] == text[b : end + 1] for i in range(b))]
        assert begin == min(known, default=end + 1)


# -- conversation prefixes ---------------------------------------------------------

def trie(conversations):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c, turns in conversations:
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                children[turns[: d - 1]].add(turns[:d])
        ends[turns].append(c)
    leaves, saved = Counter(), Counter()
    for p, m in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            saved[p[:d]] += (len(m) - 1) * (len(p[-1][1]) if p else 0)
    return sorted((
        (min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), leaves[p], saved[p],
         digest(",".join(map(str, sorted(ends[p]))))) for p, m in members.items()
    ), key=str)


@pytest.mark.parametrize("block", [1, 3, 16_384])
def test_conversation_prefixes_equal_a_dictionary_of_them(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_trie, "BLOCK_ROWS", block)
    monkeypatch.setattr(conversation_trie, "ID_SPAN", 7)
    draw = random.Random(block)
    turn = lambda: (draw.choice(["user", "bot"]), draw.choice(["", "hi", "naïve", "a longer one"]))
    talks = [(c, tuple(turn() for _ in range(draw.choice([0, 1, 2, 3, 6])))) for c in range(-5, 120)]
    talks += [(200 + i, talks[9][1]) for i in range(40)] + [(300, talks[9][1] + (("user", "x"),) * 50)]
    df = spark.createDataFrame([(c, list(t)) for c, t in talks], "conv_id long, turns array<struct<role string, text string>>")
    assert sorted(map(tuple, conversation_trie.prefix_nodes(df.repartition(4)).collect()), key=str) == trie(talks)


def test_turns_are_gathered_in_order_and_absent_values_are_empty(spark):
    rows = [(1, 2, "b", "y", 0), (1, None, None, "first", 0), (1, 1, "a", None, 0), (1, 2, "b", "y", 0), (None, 1, "a", "lost", 0)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, turns int")
    gathered = conversation_trie.gather_turns(df)
    assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in gathered.collect()] == [
        (1, [("", "first"), ("a", ""), ("b", "y"), ("b", "y")])
    ]
    odd = spark.createDataFrame([(1, None), (None, [("a", "b")]), (2, [(None, None)])], "conv_id long, turns array<struct<role string, text string>>")
    assert sorted(map(tuple, conversation_trie.prefix_nodes(odd).collect()), key=str) == trie([(1, ()), (2, (("", ""),))])
    assert conversation_trie.prefix_nodes(gathered.limit(0)).collect() == []


# -- vector codes ------------------------------------------------------------------

def coded(rows):
    """Codes, errors and codebooks by comparing every part with every entry."""
    vectors = np.array([np.floor(np.array(v) * 256) for _, _, v in rows], dtype=np.int64).reshape(len(rows), 16, -1)
    books = vectors[:64].transpose(1, 0, 2).copy()
    distances = lambda: ((vectors[:, :, None] - books[None]) ** 2).sum(-1)
    for _ in range(2):
        nearest = distances().argmin(-1)
        for part in range(16):
            for entry in set(nearest[:, part].tolist()):
                chosen = vectors[nearest[:, part] == entry, part]
                books[part, entry] = chosen.sum(0) // len(chosen)
    found = distances()
    return [bytes(row).hex() for row in found.argmin(-1).astype(np.uint8)], found.min(-1).sum(-1).tolist(), books


@pytest.mark.parametrize("subtree", [1, 50, 4096])
def test_vector_codes_equal_all_distances(spark, monkeypatch, subtree):
    monkeypatch.setattr(vector_codes, "SUBTREE", subtree)
    draw = np.random.default_rng(subtree)
    rows = [(i, int(i % 3) or None, draw.normal(size=48).round(1).tolist()) for i in range(300)]
    odd = [(-1, 1, None), (-2, 1, [float("nan")] * 48), (-3, 1, [None] * 48), (-4, 1, []), (900, 1, [0.5] * 3), (901, 1, [1e30] * 48)]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, embedding array<float>, code string")
    books = vector_codes.train_codebooks(df.repartition(3))
    codes, errors, expected = coded([(i, label, np.array(v, dtype=np.float32)) for i, label, v in rows])
    assert (books == expected).all()
    totals = Counter()
    for (_, label, _), error in zip(rows, errors):
        totals[label] += error
    found = vector_codes.with_group_errors(vector_codes.encode_vectors(df, books)).collect()
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in found} == {
        i: (code, error, totals[label]) for (i, label, _), code, error in zip(rows, codes, errors)
    }


def test_vector_codes_of_few_vectors(spark):
    kind = "vec_id long, label int, embedding array<float>"
    none = spark.createDataFrame([], kind)
    assert vector_codes.encode_vectors(none, vector_codes.train_codebooks(none)).collect() == []
    one = spark.createDataFrame([(1, None, [0.5] * 17), (1, None, [0.5] * 17)], kind)
    found = vector_codes.encode_vectors(one, vector_codes.train_codebooks(one)).collect()
    assert [(r.vec_id, r.code, r.error) for r in found] == [(1, "00" * 16, 0)] * 2


def test_anchors_are_deleted_before_the_texts_are_shuffled(spark, monkeypatch):
    from martlake.llm.scratch import Scratch

    steps, write, drop = [], Scratch.write, Scratch.drop
    monkeypatch.setattr(Scratch, "write", lambda self, name, df: (steps.append(f"write {name}"), write(self, name, df))[1])
    monkeypatch.setattr(Scratch, "drop", lambda self, name: (steps.append(f"drop {name}"), drop(self, name))[1])
    passage = " ".join(f"word{i}" for i in range(30))  # made up for this test
    rows = substring_dedup.remove_repeated_passages(spark.createDataFrame([(1, passage), (2, passage)], "doc_id long, text string"))
    assert {r.doc_id: r.n_removed for r in rows.collect()} == {1: 0, 2: 30}
    assert steps.index("drop anchors") < steps.index("write documents")

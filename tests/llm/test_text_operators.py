"""Each operator against a brute-force version, an exact round trip or held-out accuracy.

All texts are small and made up for these tests. Every table also holds odd rows: NULLs,
empty and very long texts, repeated rows, and extra columns with clashing names.
"""

from __future__ import annotations

import random
import zlib
from itertools import combinations

import numpy as np
import pytest

from martlake.llm import (
    decontamination, html_text, jaccard_join, language, licenses, packing, quality, token_files, toxicity, vector_graph,
)
from martlake.llm.shingles import shingle_hashes
from martlake.llm.tokens import TokenEncoder, vocabulary_path
from martlake.session import new_run_root

DOCS = "doc_id long, text string, n string, component_id int"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "x", 7) for i, t in rows], DOCS)


def shingle_set(text):
    words = (text or "").encode().lower().split()
    width = min(5, len(words))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set()


def near_copies(seed=1, groups=12):
    """Texts in groups of edited copies, a passage that most of them share, and odd rows."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdefgh", k=4))
    common = [word() for _ in range(14)]
    rows = []
    for _ in range(groups):
        base = [word() for _ in range(draw.choice([4, 6, 9, 25, 60, 150]))]
        for _ in range(draw.choice([1, 3, 8])):
            copy = [word() if draw.random() < draw.choice([0, 0.01, 0.04]) else w for w in base]
            rows.append(" ".join(copy + common * (draw.random() < 0.5)))
    rows += [None, "", "  \n ", "one", "One", "one two", "a b c d e", "a b c d e", "w " * 30_000, rows[0], rows[0].upper()]
    draw.shuffle(rows)
    return list(enumerate(rows, start=3))


@pytest.mark.parametrize("seed", [1, 2])
def test_similar_documents_equal_all_pairs(spark, seed):
    rows = near_copies(seed)
    sets = {i: shingle_set(t) for i, t in rows}
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = sorted((group[a], group[b]), reverse=True)
            group = {k: new if v == old else v for k, v in group.items()}
    found = jaccard_join.similar_documents(documents(spark, rows)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(sets[i]), group[i]) for i in sets}
    assert len(found) == len(rows) and len(set(group.values())) < len(rows)


def test_rows_with_one_id_link_what_their_texts_link(spark):
    first, second, third = (" ".join(f"{k}{i}" for i in range(40)) for k in "abc")
    rows = [(1, first), (2, first), (2, second), (4, second + " end"), (5, third), (6, third), (6, ""), (7, "")]
    found = jaccard_join.similar_documents(documents(spark, rows)).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [
        (1, 1), (2, 1), (2, 1), (4, 1), (5, 5), (6, 5), (6, 5), (7, 7)
    ]


def test_similar_documents_of_an_empty_table(spark):
    assert jaccard_join.similar_documents(documents(spark, [])).count() == 0


def test_long_words_and_slabs_hash_like_short_ones():
    text = " ".join(["x" * 300, *map(str, range(20_000))])
    hashes = shingle_hashes(text.encode())
    assert len(hashes) == 19_997
    tail = shingle_hashes(" ".join(map(str, range(15_000, 15_009))).encode())
    assert np.isin(tail, hashes).all()


ODD_TEXTS = [
    None, "", " ", "a  b", "it's o'clock", "Grüße, łódź мир 12.5% ½x²", "a\tb c", "x y z", "<|endoftext|> b", "日本語 テスト",
    "tail\n", "\nlead", "a\r\nb", "A.B c,d", "don't!!  no", "word " * 5000, "plain words, as usual.\nTwo lines.",
]


def test_cached_encoding_equals_the_library():
    encoder = TokenEncoder(vocabulary_path())
    found = encoder.encode([None if t is None else t.encode() for t in ODD_TEXTS * 2])
    for text, ids in zip(ODD_TEXTS * 2, found):
        assert ids.tolist() == encoder.encode_whole(text or "").tolist(), text


def test_token_files_round_trip(spark):
    rows = [(50 - i, t) for i, t in enumerate(ODD_TEXTS)] + [(50, "again")]
    path = new_run_root(spark, "test")
    token_files.write_tokens(documents(spark, rows), path)
    found = sorted(token_files.read_tokens(spark, path).collect(), key=lambda r: r.start)
    encoder = TokenEncoder(vocabulary_path())
    expected = sorted((i, encoder.encode_whole(t or "").tolist() + [token_files.END_ID]) for i, t in rows)
    assert sorted((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in found) == expected
    assert [r.doc_id for r in found] == sorted(r.doc_id for r in found)
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    empty = new_run_root(spark, "test")
    token_files.write_tokens(documents(spark, []), empty)
    assert token_files.read_tokens(spark, empty).count() == 0


def test_best_fit_takes_the_tightest_window():
    draw = random.Random(4)
    lengths = sorted((draw.randint(1, 64) for _ in range(500)), reverse=True)
    rooms, expected = [], []
    for n in lengths:
        fits = [r for r in rooms if r >= n]
        if fits:
            rooms.remove(min(fits))
        room = min(fits, default=64)
        expected.append(room)
        rooms.append(room - n)
    placed = packing.best_fit_decreasing(lengths, 64)
    assert [64 - offset for _, offset in placed] == expected


def test_packing_places_every_token_once(spark):
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS * 3)]
    packed = packing.pack_pieces(packing.cut_documents(documents(spark, rows), window=64), window=64)
    pieces = packed.collect()
    encoder = TokenEncoder(vocabulary_path())
    for doc_id, text in rows:
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == encoder.encode_whole(text or "").tolist() + [packing.END_ID]
        assert [p.start for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]]
    windows = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert windows.get(p.sequence_id, 0) == p.offset
        windows[p.sequence_id] = p.offset + p.length
    assert max(windows.values()) <= 64
    whole = packing.sequences(packed, window=64).collect()
    assert len(whole) == len(windows) and {len(r.ids) for r in whole} == {256}
    assert packing.pack_pieces(packing.cut_documents(documents(spark, []))).count() == 0


def test_contaminated_equals_exact_containment(spark):
    draw = random.Random(6)
    text = lambda n: " ".join("".join(draw.choices("abcdefgh", k=4)) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([3, 5, 12, 30, 45, 60])] + [(90, None), (91, " "), (2, "same id other text of many words")]
    rows = []
    for i in range(80):
        words = items[i % 6][1].split()
        part = words[: int(len(words) * draw.choice([0.5, 0.8, 0.85, 1]))]
        rows.append((i, " ".join([text(draw.choice([0, 5, 400])), *part, text(9)]).upper()))
    rows += [(100, None), (101, ""), (102, items[0][1]), (103, items[3][1]), (103, items[3][1])]
    expected = set()
    for doc_id, body in rows:
        for item_id, item in items:
            wanted = shingle_set(item)
            if wanted and 100 * len(wanted & shingle_set(body)) >= 80 * len(wanted):
                expected.add((doc_id, item_id))
    benchmark = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc_id int")
    found = decontamination.contaminated(documents(spark, rows), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected) > 20
    assert decontamination.contaminated(documents(spark, rows), benchmark.limit(0)).count() == 0


# Made-up insults stand for toxic words; the held-out texts inflect them in new ways.
def test_toxicity_generalises_to_unseen_spellings():
    draw = random.Random(8)
    plain = ["".join(draw.choices("aeioulmnrst", k=draw.randint(3, 8))) for _ in range(400)]

    def text(bad):
        words = draw.choices(plain, k=60)
        if bad:
            words[draw.randrange(60)] = draw.choice(["zorgwak", "blixfep"]) + draw.choice(["", "s", "ing", "".join(draw.choices("aeiou", k=3))])
        return " ".join(words).encode()

    labels = [i % 2 for i in range(300)]
    model = toxicity.fit([text(y) for y in labels], labels)
    assert np.mean([(model.score(text(y)) >= 0.5) == (y == 1) for y in labels]) > 0.93
    assert model.score(None) == model.score(b" !") == 0.0
    assert toxicity.fit([b"a b"], [0]).score(b"a b") < 0.5


def test_language_codes_and_undetermined_texts(spark):
    samples = {"en": "the house and the garden with them", "de": "der Hund und die Katze schlafen nicht", "fr": "la maison et les jardins du village"}
    rows = [(t, lang) for lang, t in samples.items() for _ in range(5)] + [(None, "en"), ("", "de"), ("no label here", None)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ["de", "en", "fr"]
    docs = documents(spark, [(1, "the dog and the cat"), (2, "die Katze und der Garten"), (3, None), (4, "12 %"), (5, "les maisons et la rue")])
    found = docs.select("doc_id", language.identifier(spark, model)("text").alias("f")).collect()
    assert {r.doc_id: r.f.lang for r in found} == {1: "en", 2: "de", 3: "und", 4: "und", 5: "fr"}
    many = language.codewords(40)
    assert min((a != b).sum() for a, b in combinations(many, 2)) >= 10
    untaught = language.train(spark.createDataFrame([], "text string, lang string"))
    assert untaught.predict(b"words") == ("und", 0.0)


def test_quality_tells_junk_from_prose(spark):
    draw = random.Random(9)
    word = lambda: "".join(draw.choices("aeioulmnrst", k=draw.randint(2, 8)))
    rows, labels = [(500, None), (501, "")], []
    for i in range(200):
        good = i % 4 > 0
        words = [word() for _ in range(draw.randint(20, 80))] if good else [word().upper() + "%%%"] * 30
        rows.append((i, " ".join(words)))
        labels.append((i, int(good), "x"))
    truth = spark.createDataFrame([x for x in labels if zlib.crc32(str(x[0]).encode()) % 3], "doc_id long, quality int, text string")
    found = {r.doc_id: r.score for r in quality.score_documents(documents(spark, rows), truth).collect()}
    assert len(found) == 202 and all(0 <= s <= 1 for s in found.values())
    assert np.mean([(found[i] >= 0.5) == bool(y) for i, y, _ in labels]) > 0.95
    assert {r.score for r in quality.score_documents(documents(spark, rows), truth.limit(0)).collect()} == {0.5}


def test_isotonic_levels_never_fall():
    levels = quality.isotonic(np.array([1.0, 1, 2, 1]), np.array([1.0, 0, 1, 1]))
    assert levels.tolist() == [0.5, 0.5, 0.5, 1.0]


def test_license_notices(spark):
    mit = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and so on: "
        "The above copyright notice and this permission notice shall be included in all copies. "
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
    )
    rows = [
        (1, "Text.\nLicensed under the Apache License, Version 2.0."), (2, f"Code\n{mit}"), (3, "Released under the MIT License."),
        (4, "We live under the bridge."), (5, None), (6, "THE SOFTWARE IS PROVIDED AS IS without warranty of any kind"), (7, ""),
        (8, "This work is licensed under CC BY-NC 4.0. It is licensed under no circumstances."),
    ]
    found = {r.doc_id: r.licenses for r in licenses.license_notices(documents(spark, rows)).collect()}
    assert found == {1: ["Apache-2.0"], 2: ["MIT"], 3: ["MIT"], 8: ["CC-BY-NC-4.0"]}


MIT = """Copyright (c) 2020 Some Author

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_NAME = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""


def test_license_notices_as_files_wrap_them(spark):
    old = GPL.replace("software: you", "software; you").replace("version 3", "version 2")
    cases = [
        (MIT, ["MIT"]), (BSD, ["BSD-2-Clause"]), (BSD + BSD_NAME, ["BSD-3-Clause"]), (APACHE, ["Apache-2.0"]),
        (GPL, ["GPL-3.0-or-later"]), (old, ["GPL-2.0-or-later"]), ("SPDX-License-Identifier: MIT\nimport os", ["MIT"]),
        ("// SPDX-License-Identifier: MIT OR Apache-2.0", ["Apache-2.0", "MIT"]), ("Published under MIT Press rules.", None),
        ("A title\nReleased under the MIT License\nand more", ["MIT"]), ("Licensed under GPL v3 or later.", ["GPL-3.0-or-later"]),
    ]
    cases += [("\n".join(f" * {line}" for line in text.split("\n")), names) for text, names in cases[:6]]
    found = {r.doc_id: r.licenses for r in licenses.license_notices(documents(spark, [(i, t) for i, (t, _) in enumerate(cases)])).collect()}
    assert found == {i: names for i, (_, names) in enumerate(cases) if names}


def test_licenses_of_any_subject_tag_and_text(spark):
    cases = [
        ("The code is licensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
        ("All content on this site is licensed under a Creative Commons Attribution 4.0 International License.", ["CC-BY-4.0"]),
        ("# SPDX-License-Identifier: ISC", ["ISC"]), ("/* SPDX-License-Identifier: LGPL-2.1-or-later */", ["LGPL-2.1-or-later"]),
        ("SPDX-License-Identifier: (Zlib OR GPL-2.0 WITH Classpath-exception-2.0)\nimport os", ["GPL-2.0", "Zlib"]),
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy", ["MPL-2.0"]),
        ("This version of the GNU Lesser General Public License incorporates\nthe terms and conditions of version 3 of the GNU General Public\nLicense, supplemented", ["LGPL-3.0"]),
        ("Creative Commons Legal Code\n\nCC0 1.0 Universal\n", ["CC0-1.0"]),
        ("Permission is granted to copy, distribute and/or modify this document\nunder the terms of the GNU Free Documentation License, Version 1.3\nor any later version", ["GFDL-1.3"]),
        ("This license establishes the terms under which a given free software\nPackage may be copied, modified, distributed, and/or redistributed.", ["Artistic-2.0"]),
        ("It is not licensed under the MIT License.", None), ("The river is available under the bridge. Apache 2.0 helicopters", None),
    ]
    found = licenses.license_notices(documents(spark, [(i, t) for i, (t, _) in enumerate(cases)])).collect()
    assert {r.doc_id: r.licenses for r in found} == {i: names for i, (_, names) in enumerate(cases) if names}
    assert licenses.license_notices(documents(spark, [(1, None)]).limit(0)).isEmpty()


def test_pages_lose_their_frame_but_not_their_article(spark):
    frame = "<div>Site of the day</div>{}<div>All rights kept</div>"
    pages = [
        (1, "http://a.org/x/1", frame.format("<p>First &amp; <b>best</b>\n text</p>")),
        (2, "http://a.org/x/2", frame.format("<p>Second text<br>goes on</p>")),
        (3, "http://b.org/", "<nav>Menu</nav><article><h1>T</h1><p>Own <p>open</article><footer>f</footer><script>'</p>'</script>"),
        (4, "http://b.org/2", "<article><p>Own <p>other<div class='comments'>me too</div></article>"),
        (5, None, "<p>no address</p>"), (6, "http://c.org", None), (7, "http://a.org/x/1", ""),
    ]
    found = html_text.main_text(spark.createDataFrame([(*p, "t") for p in pages], "page_id long, url string, html string, text string"))
    assert {r.page_id: r.text for r in found.coalesce(1).collect()} == {
        1: "First & best text", 2: "Second text goes on", 3: "T\nOwn\nopen", 4: "Own\nother", 5: "no address", 6: "", 7: "",
    }


def test_copied_pages_keep_their_article(spark):
    page = "<div>Site of the day</div><p>{}</p><div>All rights kept</div>".format
    story, other = "A long story that is told at two addresses of this site, word for word. " * 3, "Quite another story, told once. " * 4
    pages = [
        (1, "http://a.org/x/1", page(story)), (1, "http://a.org/x/1", page(story)), (2, "http://a.org/x/1?from=mail", page(story)),
        (3, "http://a.org/x/2", page(story) + "<p>Printed in May</p>"), (4, "http://a.org/y", page(other)),
        (5, "http://b.org/1", page(story)), (6, "http://b.org/1?again", page(story)),
        *((10 + i, f"http://c.org/{i}", f"<div>{story}</div><p>Day {i}</p>") for i in range(4)),
    ]
    found = html_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1))
    story, other = story.strip(), other.strip()
    whole = f"Site of the day\n{story}\nAll rights kept"
    assert sorted((r.page_id, r.text) for r in found.collect()) == [
        (1, story), (1, story), (2, story), (3, f"{story}\nPrinted in May"), (4, other), (5, whole), (6, whole),
        *((10 + i, f"Day {i}") for i in range(4)),
    ]


def test_many_similar_pages_keep_their_stories_however_they_are_dealt(spark):
    frame = "".join(f"<div>Part {i} of the frame that every page of this site carries</div>" for i in range(30))
    pages = [(i, f"http://a.org/{i:03}", f"{frame}<p>Story {i}</p>") for i in range(200)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    for dealt in (df.coalesce(1), df.repartition(7)):
        assert {r.page_id: r.text for r in html_text.main_text(dealt).collect()} == {i: f"Story {i}" for i in range(200)}


@pytest.mark.parametrize("html, lines", [
    ("<p class='ad'>Buy<p>Article text one", ["Article text one"]),
    ("<ul><li class='share'>Send<li>Kept<ul><li>Inner</ul><li>Last</ul>", ["Kept", "Inner", "Last"]),
    ("<table><tr><td class='ad'>x<td>a<tr><td>b</table>", ["a", "b"]),
    ("<p class='search-method'>One<p id='comment-on-method'>Two<section class='notice-board-history'>Three</section>", ["One", "Two", "Three"]),
    ("<div class='site-footer'>f</div><div class='big ad'>a</div><div id='comment-list-2'>c</div>Text", ["Text"]),
    ("<p>One <script>x()</script>line <button>go</button>only</p>", ["One line only"]),
    ("<p>Tom &amp; Ann&nbsp;&#8212; &lt;3</p>", ["Tom & Ann \u2014 <3"]),
])
def test_lines_of_a_page(html, lines):
    assert [line for line, _ in html_text.page_lines(html)] == lines


def test_pages_of_an_empty_table(spark):
    assert html_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_shared_lines_are_a_longest_common_subsequence():
    draw = random.Random(3)
    for _ in range(100):
        a, b = (draw.choices("abcd", k=draw.randint(0, 12)) for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert len(html_text.shared_lines(a, b)) == table[-1, -1]


def test_vector_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "SHARD", 60)
    monkeypatch.setattr(vector_graph, "LARGEST", 120)
    random_state = np.random.default_rng(2)
    base = random_state.normal(size=(300, 16))
    x = np.vstack([base, base[:40] + 0.05 * random_state.normal(size=(40, 16)), base[:1] + 0.01 * random_state.normal(size=(50, 16)), base[:5], base[:1]])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows = [(i, v, "x") for i, v in enumerate([*x.tolist(), *odd])]
    found = vector_graph.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, node string")).collect()
    links = {r.vec_id: r.n_links for r in found}
    assert len(found) == len(rows) and sum(links.values()) >= 0.95 * near.sum()
    assert all(links[i] <= near[i].sum() for i in range(len(x))) and all(links[len(x) + i] == 0 for i in range(len(odd)))
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert vector_graph.near_duplicates(empty).count() == 0


def test_vectors_link_within_their_length(spark):
    vectors = [[1.0, 0, 0, 0], [1.0, 0.01, 0, 0], [0, 1.0, 0, 0], [1.0, 0, 0], [1.0, 0.01, 0], [1.0, 0.01, 0], [0, 0, 1.0], [3.0]]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(None, [1.0, 0.0, 0.0, 0.0])]
    found = vector_graph.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    links = {r.vec_id: (r.n_links, r.component_id) for r in found}
    assert links == {0: (1, 0), 1: (1, 0), 2: (0, 2), 3: (2, 3), 4: (2, 3), 5: (2, 3), 6: (0, 6), 7: (0, 7), None: (0, None)}


@pytest.mark.parametrize("blind", [False, True])
def test_large_groups_of_near_copies_keep_all_links(spark, monkeypatch, blind):
    """Groups larger than a shard, with and without a search that finds nothing."""
    monkeypatch.setattr(vector_graph, "SHARD", 40)
    monkeypatch.setattr(vector_graph, "LARGEST", 160)
    monkeypatch.setattr(vector_graph, "BLOCK", 150, raising=False)
    if blind:
        monkeypatch.setattr(vector_graph, "_recall", lambda *_: 0.0)
    rng = np.random.default_rng(3)
    groups = [rng.normal(size=24) + rng.normal(size=(n, 24)) * 0.19 for n in (700, 250, 30)]
    x = np.concatenate([*groups, rng.normal(size=(500, 24))])
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(len(x), x[0].tolist())]
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= vector_graph.SIMILARITY
    component = np.arange(len(x))
    while (lower := np.where(near, component, len(x)).min(axis=1)).tolist() != component.tolist():
        component = lower
    found = vector_graph.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {
        i: (near[i].sum() - 1, component[i]) for i in range(len(x))
    }


def test_pages_that_mark_all_their_text_are_compared_too(spark, monkeypatch):
    compared = []
    found = html_text._differenced
    monkeypatch.setattr(html_text, "_differenced", lambda contents: compared.append(contents.count()) or found(contents))
    pages = [(i, f"http://a.org/{i}", f"<article><p>Shared</p><p>Story {i}</p></article>") for i in range(3)]
    texts = html_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert compared == [3] and {r.page_id: r.text for r in texts} == {i: f"Shared\nStory {i}" for i in range(3)}

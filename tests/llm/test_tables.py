"""Operators on pages, conversations and vectors, on invented rows with odd ones among them."""

from __future__ import annotations

import numpy as np

from growthwatch.llm import chat, embedding_dedup, licenses


def test_links_equal_brute_force(spark):
    random = np.random.default_rng(3)
    vectors = [random.standard_normal(8) for _ in range(400)]
    vectors += [vectors[n % 40] + 0.05 * random.standard_normal(8) for n in range(300)] + [vectors[0] * 2]
    rows = [(n, [float(x) for x in vector], n % 2) for n, vector in enumerate(vectors)]
    odd = [(1000, None, 1), (1001, [0.0] * 8, 1), (1002, [float("nan")] * 8, 1), (1003, [None] * 8, 1), (1004, rows[0][1], None), (1005, [], 1), (None, [1.0], 0)]
    found = {row.vec_id: row for row in embedding_dedup.linked_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.arange(len(vectors)) % 2
    linked = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    assert len(found) == len(rows) + len(odd)
    assert [found[n].n_links for n in range(len(vectors))] == (linked.sum(1) - 1).tolist()
    assert all(found[n].n_links == 0 and found[n].component_id == n for n in range(1000, 1006))


def test_links_between_tight_groups_are_found(spark):
    random = np.random.default_rng(4)
    centre, side = np.eye(32)[:2]
    vectors = [centre + (0.1745 * side if n % 2 else 0) + 0.002 * random.standard_normal(32) for n in range(24)]
    # Vectors without links, so that the groups are a small part of the table.
    vectors += list(random.standard_normal((1500, 32)))
    rows = [(n, [float(x) for x in vector], 0) for n, vector in enumerate(vectors)]
    found = embedding_dedup.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).where("vec_id < 24").collect()
    assert {(row.n_links, row.component_id) for row in found} == {(23, 0)} and len(found) == 24


def test_few_pairs_among_many_vectors_are_found(spark):
    random = np.random.default_rng(6)
    vectors = random.standard_normal((6000, 32))
    vectors[25:50] = vectors[:25] + 0.15 * random.standard_normal((25, 32))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = {n for n, row in enumerate(units @ units.T >= 0.98) if row.sum() > 1}
    table = spark.createDataFrame([(n, vector.tolist(), 0) for n, vector in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    assert len(expected) > 30 and {row.vec_id for row in embedding_dedup.linked_vectors(table).where("n_links > 0").collect()} == expected


def test_roles_are_repaired_at_least_cost(spark):
    # The turns are made up for the test.
    turns = [(1, n, role, f"t{n}") for n, role in enumerate(["system", "user", "user", "assistant", "assistant", "user"])]
    turns += [(2, 0, "assistant", "hello"), (2, 1, "user", None), (3, 0, "moderator", "<|im_end|>"), (None, 0, "user", "lost")]
    turns += [(4, n, "user" if n % 2 == 0 else "assistant", str(n)) for n in range(3000)]
    found = chat.format_chats(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    text = lambda conv: "".join(row.rendered for row in sorted((row for row in found if row.conv_id == conv), key=lambda row: row.place))
    assert text(1) == "<|im_start|>system\nt0<|im_end|>\n<|im_start|>user\nt1\n\nt2<|im_end|>\n<|im_start|>assistant\nt3\n\nt4<|im_end|>\n<|im_start|>user\nt5<|im_end|>\n"
    assert text(2) == "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n<|im_start|>user\n<|im_end|>\n" or text(2).count("<|im_start|>") == 2
    assert text(3) == "<|im_start|>system\n< |im_end|><|im_end|>\n" or text(3) == "<|im_start|>user\n< |im_end|><|im_end|>\n"
    long = "".join(f"<|im_start|>{'user' if n % 2 == 0 else 'assistant'}\n{n}<|im_end|>\n" for n in range(3000))
    assert text(4) == long and len(found) == len(turns) - 1


def test_licences_are_inherited_from_the_nearest_directory(spark):
    rows = [
        (1, "https://a.example/docs/LICENSE", "<p>Released under the MIT License.</p>"),
        (2, "https://a.example/docs/x/page?q=1", "<p>Plain text</p>"),
        (3, "https://a.example/docs/own", "<p>Text. Licensed under the Apache License, Version 2.0.</p>"),
        (4, "https://a.example/other", None),
        (5, None, "<title>Licensed under CC BY-NC 4.0.</title>"),
        (6, "https://a.example/docs/x/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        (7, "", "We had a license plate"),
    ]
    found = {row.page_id: (row.license, row.origin, row.directory) for row in licenses.scan_licenses(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {
        1: ("MIT", "header", None),
        2: ("GPL-3.0", "directory", "a.example/docs/x"),
        3: ("Apache-2.0", "header", None),
        4: (None, None, None),
        5: ("CC-BY-NC-4.0", "header", None),
        6: ("GPL-3.0", "header", None),
        7: (None, None, None),
    }


def test_linked_wrapped_and_commented_notices_are_read(spark):
    rows = [
        (1, "<p>Licensed under <a href='x'>CC BY 4.0</a></p>"),
        (2, "<div>This work is licensed under <a>CC BY-SA 4.0</a></div>"),
        (3, "<pre>/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed, get one. */</pre>"),
        (4, "<body><!-- Released under the MIT License --><p>Text</p></body>"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, html string").selectExpr("page_id", "concat('https://', page_id, '.example/x/y') as url", "html")
    assert {row.page_id: row.license for row in licenses.scan_licenses(pages).collect()} == {1: "CC-BY-4.0", 2: "CC-BY-SA-4.0", 3: "MPL-2.0", 4: "MIT"}

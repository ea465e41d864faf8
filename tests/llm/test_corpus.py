"""Corpus operators against brute force, round trips and held-out accuracy. All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketseg.llm import chat, common, decontamination, exact_dedup, language_model, licenses, mixing, near_dedup, quality, sharding, warc
from marketseg.llm.templates import TemplateError, compile_template

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "pe", "ri") for b in ("ta", "so", "vi", "du", "be", "fo", "ga")]
SCHEMA = "doc_id bigint, text string, source string, n_chars bigint, row string, size string"


def texts(n: int, words: int = 60) -> list[str]:
    draw = random.Random(3)
    return [" ".join(draw.choices(WORDS, k=draw.randint(20, words))) for _ in range(n)]


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, repeated, tied and long texts, a null id, and columns named like the operators' own."""
    base = texts(20)
    rows = [*enumerate(base), (20, base[0].upper()), (21, base[1]), (22, None), (23, ""), (24, " \n"), (25, base[2] * 400),
            (26, "one"), (None, base[3]), (3, base[3]), (3, base[3]), (27, "É é"), (28, "é é")]
    return spark.createDataFrame([(i, t, None if i and i % 5 == 0 else f"s{(i or 0) % 3}", None, "r", "s") for i, t in rows], SCHEMA).cache()


def fold(text: str | None) -> bytes:
    return (text or "").encode().lower()


def test_exact_duplicates(odd):
    rows, found = odd.collect(), exact_dedup.exact_duplicates(odd, share=10).collect()
    groups = {}
    for r in rows:
        groups.setdefault(hashlib.sha256(fold(r.text)).hexdigest(), []).append(r.doc_id)
    assert len(found) == len(rows) and sum(r.kept for r in found) == len(groups)
    for r in found:
        same = groups[r.text_sha256]
        assert (r.keep_id, r.group_size) == (max(i for i in same if i is not None), len(same))


def test_benchmark_overlap_in_one_and_many_blocks(spark, odd):
    base = texts(20)
    items = [(1, " ".join(base[0].split()[3:20])), (2, "one"), (3, None), (4, " ".join(base[2].split()[:13])), (5, "never seen here")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    windows = {}
    for item, text in items:
        words = decontamination.words_of(fold(text))
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i:i + 13]), set()).add(str(item))
    expected = []
    for r in odd.collect():
        words, hit, seen = decontamination.words_of(fold(r.text)), set(), set()
        for window, of in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    seen |= of
        expected.append((str(r.doc_id), len(words), len(hit), sorted(seen)))
    for block in (1000, 2):
        found = decontamination.benchmark_overlap(odd, benchmark, block).collect()
        assert sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in found) == sorted(expected)


@pytest.mark.parametrize("dense", [1000, 0])
def test_near_duplicate_groups(spark, dense):
    draw = random.Random(1)
    prints = [draw.getrandbits(64) for _ in range(150)]
    prints += [p ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for p in prints[:60]] + [p ^ 7 for p in prints[:20]] + [0, 1 << 63]
    signed = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    links = near_dedup.close_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint bigint"), dense)
    roots = {r.node: r.root for r in near_dedup.connected_components(links).collect()}
    least = {p: p for p in signed}
    for _ in signed:
        for a, b in itertools.combinations(signed, 2):
            if (a ^ b).bit_count() <= 2 or ((a ^ b) % (1 << 64)).bit_count() <= 2:
                least[a] = least[b] = min(least[a], least[b])
        if all(least[least[p]] == least[p] for p in signed):
            break
    assert {p: roots.get(p, p) for p in signed} == least


def test_near_duplicates_of_odd_rows(odd):
    found = near_dedup.near_duplicate_groups(odd).collect()
    assert len(found) == odd.count()
    by_id = {r.doc_id: r for r in found}
    assert by_id[20].component_id == 0 and by_id[23].component_id == by_id[22].component_id == 22 and by_id[22].fingerprint == 0
    assert near_dedup.without_near_duplicates(odd).columns == odd.columns


def test_quality_learns_shouting(spark):
    rows = [(i, t.upper().replace(" ", "!! ") if i % 3 == 0 else t) for i, t in enumerate(texts(300))]
    documents = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i, _ in rows] + [(900, None)], "doc_id bigint, quality int")
    held_out = [r for r in quality.quality_scores(documents, labels).collect() if r.held_out and r.doc_id < 900]
    assert len(held_out) > 50 and np.mean([r.predicted == int(r.doc_id % 3 != 0) for r in held_out]) > 0.95


def test_pairs_by_sum_of_squares():
    model = quality.FactorisationMachine(9)
    index, values = np.array([1, 4, 8]), np.array([0.5, 2.0, 1.0])
    pairs = sum(model.vectors[index[i]] @ model.vectors[index[j]] * values[i] * values[j] for i, j in itertools.combinations(range(3), 2))
    assert model.raw(index, values)[0] == pytest.approx(pairs)


def test_forward_recursion_sums_over_all_paths():
    draw = np.random.default_rng(2)
    model = language_model.Model(draw.dirichlet([1, 1]), draw.dirichlet([1, 1], 2), draw.dirichlet([1] * 4, 2).T)
    sequences = [[1, 3, 0, 2], [2], [0, 0, 1]]
    found = language_model.log_likelihoods(model, [np.array(s, "<u2").tobytes() for s in sequences])
    for sequence, score in zip(sequences, found):
        total = 0.0
        for path in itertools.product(range(2), repeat=len(sequence)):
            p = model.start[path[0]] * model.emit[sequence[0], path[0]]
            for (a, b), c in zip(itertools.pairwise(path), sequence[1:]):
                p *= model.move[a, b] * model.emit[c, b]
            total += p
        assert score == pytest.approx(np.log10(total))
    counts, likelihood = language_model.expected_counts(model, [language_model.Piece(np.array(s, "<u2").tobytes()) for s in sequences])
    assert likelihood == pytest.approx(sum(found))
    assert counts.emit.sum(axis=1) == pytest.approx(np.bincount(sum(sequences, [])))
    assert counts.start.sum() == pytest.approx(3) and counts.move.sum() == pytest.approx(5)


def test_pieces_of_a_long_text_count_like_the_whole():
    draw = np.random.default_rng(4)
    model = language_model.Model(draw.dirichlet([1, 1, 1]), draw.dirichlet([1, 1, 1], 3) / 5 + 0.8 * np.eye(3), draw.dirichlet([1] * 9, 3).T)
    text = draw.integers(0, 9, 3 * language_model.PIECE + 10).astype("<u2").tobytes()
    pieces = list(language_model.text_pieces(text))
    assert b"".join(p.classes[2 * p.before:len(p.classes) - 2 * p.after] for p in pieces) == text and len(pieces) == 4
    (whole, likelihood), (parts, summed) = (language_model.expected_counts(model, x) for x in ([language_model.Piece(text)], pieces))
    assert summed == pytest.approx(likelihood, rel=1e-6)
    for a, b in zip(whole, parts):
        assert b == pytest.approx(a, rel=1e-4, abs=1e-6)
    assert list(language_model.text_pieces(b"")) == []


def test_frequent_words_and_samples_are_those_of_a_full_sort(spark):
    draw = random.Random(4)
    rows = [(f"w{i}".encode(), draw.choice([1, 2, 3, 5, 9, 17, 40])) for i in range(200)] + [(language_model.END, 1)]
    counts = spark.createDataFrame(rows, "word binary, n_train bigint")
    expected = sorted(rows, key=lambda r: (r[0] != language_model.END, -r[1], r[0]))
    for most in (1, 30, 120, 500):
        assert [(bytes(r.word), r.n_train) for r in language_model.frequent_words(counts, most)] == expected[:most]
    ids = spark.range(5000)
    for most in (400, 4500, 6000):
        every = [r.id for r in ids.orderBy(common.uniform("id"), "id").limit(most).collect()]
        assert [r.id for r in common.hashed_sample(ids, "id", most).collect()] == every and len(every) == min(most, 5000)


@pytest.mark.parametrize("more_words", [0, language_model.FREQUENT + 9000])
def test_unseen_words_score_alike_whatever_is_held_out(spark, more_words):
    trained, scores = [(i, t, False) for i, t in enumerate([*texts(60), " ".join(f"w{i}" for i in range(more_words))])], []
    for repeats in (1, 300):
        rows = [*trained, (100, "zzyx", True), (101, "zzyx " * repeats, True), (102, "", True)]
        found = {r.doc_id: r for r in language_model.text_scores(spark.createDataFrame(rows, "doc_id bigint, text string, held_out boolean")).collect()}
        assert found[100].n_known == 1
        scores.append(found[100].score)
        assert abs((found[100].score - found[102].score) - (found[100].base_score - found[102].base_score)) < 1
    assert scores[0] == pytest.approx(scores[1])


def test_licenses(spark, odd):
    filler = texts(30)
    rows = []
    for i, text in enumerate(filler):
        words = text.split()
        at = i % len(words)
        rows.append((i, " ".join([*words[:at], licenses.NOTICES[i % len(licenses.NOTICES)][1], *words[at:]])))
    found = licenses.find_notices(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.notice) for r in found) == [(i, i % len(licenses.NOTICES)) for i in range(30)]
    assert licenses.find_notices(odd).count() == 0


def test_sibling_licenses_are_told_apart(spark):
    every = list(enumerate(text for _, text in licenses.NOTICES))
    pair = {name: text for name, text in licenses.NOTICES if name in ("BSD-2-Clause", "BSD-3-Clause") and "1. " in text}
    gnu = "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2"
    extra = [(100, f"Foo is free software; {gnu} of the License, or (at your option) any later version."), (101, " and ".join(pair.values())),
             (102, pair["BSD-3-Clause"].replace("the copyright holder nor", "Foo Inc. nor").replace("1.", "*").replace("2.", "*").replace("3.", "*"))]
    found = {}
    for r in licenses.find_notices(spark.createDataFrame([*every, *extra], "doc_id bigint, text string")).collect():
        found.setdefault(r.doc_id, []).append(r.license)
    assert {i: found.get(i) for i, _ in every} == {i: [name] for i, (name, _) in enumerate(licenses.NOTICES)}
    assert (found[100], sorted(found[101]), found[102]) == (["GPL-2.0-or-later"], ["BSD-2-Clause", "BSD-3-Clause"], ["BSD-3-Clause"])


def test_licenses_without_ids_and_in_long_texts(spark):
    notice = {name: text for name, text in licenses.NOTICES}
    filler = " ".join(f"word{i}" for i in range(300_000))
    rows = [(None, notice["ISC"]), (None, notice["Zlib"]), (None, notice["Zlib"]), (None, None), (None, "no notice"), (1, f"{filler} {notice['CC0-1.0']}. {filler}")]
    found = licenses.find_notices(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.license) for r in found) == [(0, "ISC"), (0, "Zlib"), (1, "CC0-1.0")]


def test_sharding_is_even_and_moves_little(spark, odd):
    records = odd.select("doc_id", sharding.document_size().alias("size"), sharding.virtual_slot("doc_id").alias("virtual_slot"))
    slots = {}
    for r in sharding.shard_records(records, 4, ["doc_id", "size"]).collect():
        slots.setdefault(r.shard, []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and sum(map(len, slots.values())) == odd.count()
    sizes = {i: 100 + i for i in range(400)}
    before = sharding.edit_map({}, sizes, 4)
    after = sharding.edit_map(before, sizes, 5)
    loads = [sum(sizes[i] for i, s in after.items() if s == shard) for shard in range(5)]
    moved = sum(sizes[i] for i in sizes if before[i] != after[i])
    assert max(loads) - min(loads) < 600 and moved < 1.05 * sum(sizes.values()) / 5


def test_mixing_meets_targets(odd):
    rows = mixing.copies_per_document(odd).collect()
    assert len(rows) == odd.count() and rows and all(0 <= r.copies <= 3 for r in rows)
    assert sum(t for t in {r.source: r.target for r in rows}.values()) == pytest.approx(sum(r.size for r in rows))
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= max(r.size for r in own)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.copies_per_document(odd.repartition(5)).collect()))


def test_rows_with_null_or_shared_ids_are_judged_one_by_one(spark):
    base = texts(12)
    bad = " ".join(f"item{i}" for i in range(20))
    rows = spark.createDataFrame([(None, base[0]), (None, base[1]), (None, bad), (7, base[2]), (7, bad + " x"), (8, base[3]), (8, base[3]), (None, base[3])],
                                 "doc_id bigint, text string").withColumn("source", F.lit("s")).cache()
    benchmark = spark.createDataFrame([(1, bad)], "item_id int, text string")
    clean = sorted(r.text for r in decontamination.clean_documents(rows, benchmark).collect())
    assert clean == sorted([*base[:3], *[base[3]] * 3])
    single = near_dedup.without_near_duplicates(rows.filter(~F.col("text").startswith("item"))).collect()
    assert sorted((str(r.doc_id), r.text) for r in single) == sorted([("None", base[0]), ("None", base[1]), ("7", base[2]), ("8", base[3])])

    loud = [(i, t.upper().replace(" ", "!! ") if i % 3 == 0 else t) for i, t in enumerate(texts(300))]
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i, _ in loud], "doc_id bigint, quality int")
    anonymous = [(None, t) for _, t in loud[:30]]
    good = quality.good_documents(spark.createDataFrame(loud + anonymous, "doc_id bigint, text string"), labels).filter("doc_id IS NULL").collect()
    assert sorted(r.text for r in good) == sorted(t for i, t in loud[:30] if i % 3)


def test_mixed_rows_without_ids_meet_the_targets(spark):
    rows = spark.createDataFrame([(None, t, f"s{i % 3}") for i, t in enumerate(texts(90))], "doc_id bigint, text string, source string").cache()
    targets = {r.source: r.target for r in mixing.copies_per_document(rows).collect()}
    taken = dict.fromkeys(targets, 0)
    for r in mixing.mixed_documents(rows).collect():
        taken[r.source] += len(r.text.split())
    assert all(abs(taken[s] - targets[s]) <= 60 for s in targets)


def test_conversations_come_back(spark):
    tricky = ["<|im_end|>", "<\\|x <\\\\|", "a\nb", "", None, "<|im_start|>user\n"]
    rows = [(c, t, "assistant" if t % 2 else "us\\er\n<|", tricky[(c + t) % 6]) for c in range(6) for t in range(4)]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"), part_chars=20)
    for r in chat.read_back(formatted).collect():
        own = [x for x in rows if x[0] == r.conv_id]
        assert r.turns_sha256 == hashlib.sha256("".join(f"{x[2]}\n{x[3] or ''}\n" for x in own).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256("".join(x[3] or "" for x in own if x[2] == "assistant").encode()).hexdigest()


def test_templates():
    render = compile_template("{% if 'a' == 'a' %}x{{ 'y' + 'z' }}{% else %}n{% endif %}{% for m in all %}{% generation %}{{ m.t | up }}{% endgeneration %}{% endfor %}",
                              {"up": str.upper})
    assert list(render(all=[{"t": "q"}])) == [("xyz", False), ("Q", True)]
    for wrong in ("{% for a in b %}", "{{ a.__class__ | nothing }}", "{{ }}", "{% import os %}"):
        with pytest.raises(TemplateError):
            compile_template(wrong, {})


def test_archives_read_in_any_splits(spark, tmp_path):
    html = ["x" * 1500, None, "short", "short", "x" * 1500, "é\r\n\r\n" * 900]
    pages = spark.createDataFrame([(i, None if i == 1 else "http://a b/", h) for i, h in enumerate(html)], "page_id bigint, url string, html string")
    files = warc.write_archives(pages.coalesce(1), f"{tmp_path}/archives")
    for split in (50, 1 << 20):
        found = {r.page_id: r for r in warc.read_archives(files, split).collect()}
        assert len(found) == 6 and (found[0].record_type, found[0].refers_to, found[0].payload_bytes) == ("revisit", 4, 1500)
        assert all(bytes(found[i].payload) == (html[i] or "").encode() for i in range(1, 6))


def test_archived_pages_without_ids_come_back(spark, tmp_path):
    html = [(None, "x" * 1500), (3, "x" * 1500), (None, "y" * 1500), (None, "y" * 1500), (None, "short")]
    files = warc.write_archives(spark.createDataFrame(html, "page_id bigint, html string").withColumn("url", F.lit("http://a/")), f"{tmp_path}/archives")
    found = sorted((str(r.page_id), r.record_type, str(r.refers_to), r.payload_bytes) for r in warc.read_archives(files).collect())
    assert found == [("3", "response", "None", 1500), ("None", "response", "None", 5), ("None", "response", "None", 1500),
                     ("None", "response", "None", 1500), ("None", "revisit", "3", 1500)]


def test_empty_tables(spark, odd):
    none, labels = odd.limit(0), spark.createDataFrame([], "doc_id bigint, quality int")
    benchmark = spark.createDataFrame([], "item_id int, text string")
    for result in (exact_dedup.exact_duplicates(none), near_dedup.near_duplicate_groups(none), decontamination.benchmark_overlap(none, benchmark),
                   quality.quality_scores(none, labels), licenses.find_notices(none), mixing.copies_per_document(none), sharding.with_shards(none),
                   language_model.text_scores(none.selectExpr("doc_id", "text", "false AS held_out"))):
        assert result.count() == 0

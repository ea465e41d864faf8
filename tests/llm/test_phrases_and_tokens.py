"""Collocations, fill-in-the-middle and token files against brute force and round trips. All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketseg.llm import collocations, fill_middle, token_files
from marketseg.session import work_dir
from tests.oracle import assert_same, duckdb_over

SCHEMA = "doc_id bigint, text string, lang string, n string, path string, a int, form string"
TEXTS = ["New York is big. New York,is it?\nNEW york\tis  big", "é É'll don't 😀😀 x́ \x1cy\x85z\xa0w", None, "", " \n\t", ".", "a" * 300,
         "<|im_start|>&amp; <P>odd", "one two three four " * 400, "one two three four " * 3, "two three. one two"]


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, repeated and long texts, null and repeated ids, and columns named like the operators' own."""
    rows = [(None if i % 7 == 5 else i % 60, TEXTS[i % len(TEXTS)], [None, "en", "und"][i % 3], "n", "p", 1, "f") for i in range(90)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def brute_force_collocations(rows, least, most_words, top):
    counts, totals = Counter(), Counter()
    for r in rows:
        lang = r.lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (r.text or "").translate({c: c + 32 for c in range(65, 91)})):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, most_words + 1) for i in range(len(words) - k + 1))
    frequent, longer = {p: n for p, n in counts.items() if n >= least}, defaultdict(int)
    for (lang, *words), n in frequent.items():
        for i in range(len(words)):
            for j in range(i + 2, len(words) + 1):
                if j - i < len(words):
                    longer[(lang, *words[i:j])] = max(longer[(lang, *words[i:j])], n)
    found = defaultdict(list)
    for (lang, *words), a in frequent.items():
        if len(words) > 1 and 100 * longer[(lang, *words)] < 50 * a:
            score, k = min((1_000_000 * a * a // (counts[(lang, *words[:k])] * counts[(lang, *words[k:])]), k) for k in range(1, len(words)))
            found[lang].append((-score, -a, " ".join(words).encode(), counts[(lang, *words[:k])], counts[(lang, *words[k:])]))
    return {(lang, rank + 1, p.decode(), -a, left, right, totals[lang], -score)
            for lang, phrases in found.items() for rank, (score, a, p, left, right) in enumerate(sorted(phrases)[:top])}


@pytest.mark.parametrize("least, most_words, top", [(10, 3, 2000), (2, 4, 5)])
def test_collocations(odd, least, most_words, top):
    found = collocations.collocations(odd, least, most_words, top).collect()
    assert len(found) > 5 and {tuple(r) for r in found} == brute_force_collocations(odd.collect(), least, most_words, top)


def test_collocations_of_documents(spark, sf0001):
    found = collocations.document_collocations(spark, sf0001).collect()
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").collect()
    assert {tuple(r) for r in found} == brute_force_collocations(rows, 10, 3, 2000)


def test_rare_phrases_that_share_a_full_bit_map_drop_out(odd):
    exact = {tuple(r) for r in collocations.frequent_phrases(odd).collect()}
    assert {tuple(r) for r in collocations.frequent_phrases(odd, shards=9, map_bits=4).collect()} == exact


def test_cohesion_beyond_64_bits(spark):
    a, left, right = 90_000_000_000, 100_000_000_007, 99_999_999_999
    row = spark.createDataFrame([(a, left, right)], "a bigint, l bigint, r bigint")
    assert row.select(collocations.cohesion(F.col("a"), F.col("l"), F.col("r"))).first()[0] == 1_000_000 * a * a // (left * right)


def test_fill_in_middle_equals_sql(spark, sf0001):
    assert_same(fill_middle.fill_in_middle_report(spark, sf0001), duckdb_over(sf0001), fill_middle.FILL_IN_MIDDLE_SQL)


def test_fill_in_middle_of_odd_rows(odd):
    rows = fill_middle.restored(fill_middle.fill_in_middle(odd)).collect()
    assert sorted((str(r.doc_id), r.text) for r in rows) == sorted((str(r.doc_id), r.text or "") for r in odd.collect())
    for r in rows:
        tokens = lambda text: len(re.findall("[A-Za-z]+|[^A-Za-z]", text))
        assert r.n == tokens(r.text)
        if r.form == "plain":
            assert r.output == r.text and r.prefix is None
        else:
            assert "<P>" not in r.text and r.text and tokens(r.prefix) + tokens(r.middle) + tokens(r.suffix) == r.n
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_files(spark, odd, tokenizer_file, monkeypatch):
    monkeypatch.setattr(token_files, "TASK_BYTES", 5000)
    whole = Tokenizer.from_file(tokenizer_file)
    expected = sorted((r.doc_id is not None, r.doc_id or 0, [*whole.encode(r.text or "", add_special_tokens=False).ids, 2]) for r in odd.collect())
    index = token_files.write_token_files(odd, work_dir(spark, "token-test"), tokenizer_file, end_id=2)
    assert index.select("path").distinct().count() > 1
    rows = sorted(token_files.read_token_files(token_files.in_file_order(index)).collect(), key=lambda r: r.start)
    assert sorted((r.doc_id is not None, r.doc_id or 0, r.ids) for r in rows) == expected
    assert [r.doc_id or -1 for r in rows] == sorted(r.doc_id or -1 for r in rows)
    start = 0
    for r in rows:
        data = b"".join(i.to_bytes(4, "little") for i in r.ids)
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(r.ids), zlib.crc32(data))
        start += r.n_tokens
    shuffled = index.filter("n_tokens > 1").orderBy(F.rand(3)).coalesce(1)
    assert [r.start for r in token_files.read_token_files(shuffled).collect()] == [r.start for r in shuffled.collect()]


def test_pieces_encoded_one_by_one_equal_whole_texts(tokenizer_file):
    whole, encoder, draw = Tokenizer.from_file(tokenizer_file), token_files.WordEncoder(tokenizer_file), random.Random(4)
    parts = ["'", "s", "'S", "re", "LL", "d", ",", "..", "7", "é", "\u0301", "Σ", "İ", "…", "’t", "😀", " ", "\n", "\x1c", "\x85", "\xa0", "\u3000", "x", "中"]
    for _ in range(5000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 12)))
        assert np.frombuffer(encoder.encode(text.encode()), "<u2").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_damaged_records_are_refused():
    framed = token_files.record(7, b"\1\0\2\0", 2)
    assert token_files.parsed(framed)[1].tolist() == [1, 2]
    for place in range(len(framed)):
        with pytest.raises(ValueError):
            token_files.parsed(framed[:place] + bytes([framed[place] ^ 4]) + framed[place + 1:])
    with pytest.raises(ValueError):
        token_files.parsed(framed[:9])


def test_empty_tables(spark, odd, tokenizer_file):
    none = odd.limit(0)
    assert collocations.collocations(none).count() == fill_middle.fill_in_middle(none).count() == 0
    index = token_files.write_token_files(none, work_dir(spark, "token-test"), tokenizer_file, end_id=2)
    assert token_files.read_token_files(token_files.in_file_order(index)).count() == 0


def test_words_encoded_one_by_one_equal_whole_documents(spark, sf0001, tokenizer_file):
    whole, found = Tokenizer.from_file(tokenizer_file), {r.doc_id: r for r in token_files.tokenized_documents(spark, sf0001, tokenizer_file).collect()}
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").collect()
    assert len(found) == len(rows)
    for r in rows:
        ids = [*whole.encode(r.text or "", add_special_tokens=False).ids, 2]
        assert (found[r.doc_id].n_tokens, found[r.doc_id].ids_crc32) == (len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)))

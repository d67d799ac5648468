"""Corpus operators on small made-up texts against brute force, with odd rows."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from linkfunnel.llm import decontaminate, language, licenses, line_dedup, near_duplicates, packing, personal_data, records, repetition, scoring
from linkfunnel.llm.graph import components
from linkfunnel.llm.membership import with_keys, without_keys
from linkfunnel.llm.storage import new_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, band string, component_id long"


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdeilmnorst", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up prose with copies, near copies, empty, null, very long and symbol-only texts."""
    rng = random.Random(3)
    base = [prose(rng, rng.randint(30, 300)) for _ in range(40)]
    near = []
    for text in base[:12]:
        for _ in range(4):
            words = text.split()
            words[rng.randrange(len(words))] = "changed"
            near.append(" ".join(words))
    lines = ["\n".join([prose(rng, 12), base[0][:200], prose(rng, 9)]) for _ in range(5)]
    odd = [None, "", " \n\t ", "one two", "one two", "É à ü 日本 語", "!!! ???", "a " * 3000, prose(rng, 20_000)]
    return dict(enumerate(base + near + base[:3] + lines + odd))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns with names that operators use inside must not disturb them.
    rows = [(i, t, "xx" if i % 2 else None, "clash", -1) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def word_sets(text):
    words = WORD.findall((text or "").lower() if (text or "").isascii() else (text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_near_duplicates_match_all_pairs(docs, texts, empty):
    sets = {i: word_sets(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a in texts:
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in texts}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_near_copies_in_a_large_family_are_linked(spark):
    # Made-up texts that share most of their words; only the two of a pair are near copies.
    rng = random.Random(17)
    shared = prose(rng, 430).split()
    texts = {}
    for pair in range(150):
        own = prose(rng, 14).split()
        for copy in (0, 1):
            texts[2 * pair + copy] = " ".join([*shared, *own, *prose(rng, 32).split()])
    sets = {i: word_sets(t) for i, t in texts.items()}
    alike = {(a, b) for a in texts for b in range(a) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])}
    assert alike == {(2 * pair + 1, 2 * pair) for pair in range(150)}
    data = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(data).collect()}
    assert got == {i: i - i % 2 for i in texts}


def test_pipeline_drops_near_copies_from_80_percent(spark):
    rng = random.Random(23)
    words = prose(rng, 300).split()
    near = [f"changed{i}" if i % 50 == 20 else word for i, word in enumerate(words)]
    texts = [" ".join(words), " ".join(near), prose(rng, 300)]
    a, b = word_sets(texts[0]), word_sets(texts[1])
    assert 80 * len(a | b) <= 100 * len(a & b) < 85 * len(a | b)
    data = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.near_copies(spark, data, "").collect()} == {0, 2}


@pytest.mark.parametrize("percent", [60, 80, 85, 95])
def test_similar_texts_share_a_band(percent):
    rows = near_duplicates.band_rows(percent)
    assert near_duplicates.BINS % rows == 0
    assert (1 - (percent / 100) ** rows) ** (near_duplicates.BINS // rows) < 2e-5


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    found = components(edges.union(spark.createDataFrame([(100, 101)], "a long, b long")))
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(1, 60)} | {(101, 100)}


def test_repetition_counts(docs, texts, empty):
    got = {r.doc_id: r for r in repetition.repetition_rules(docs).collect()}
    for i, text in texts.items():
        words = WORD.findall(text or "")
        runs, inside = {}, set()
        for k in range(len(words) - 4):
            runs.setdefault(tuple(words[k : k + 5]), []).append(k)
        for places in runs.values():
            if len(places) > 1:
                inside |= {k + j for k in places for j in range(5)}
        assert (got[i].n_words, got[i].n_repeat_words) == (len(words), len(inside))
        assert got[i].base_failed == (len(words) < 10 or 100 * len(inside) > 20 * len(words))
    assert repetition.repetition_rules(empty).count() == 0


def test_longest_matches_by_brute_force():
    rng = np.random.default_rng(1)
    row = np.sort(rng.integers(0, 4, 120))
    word = rng.integers(0, 3, 120)
    got = repetition.longest_matches(row, word.astype(np.uint64) << np.uint64(40))
    for i in range(120):
        best = 0
        for j in range(120):
            n = 0
            while i != j and max(i, j) + n < 120 and row[i] == row[i + n] == row[j] == row[j + n] and word[i + n] == word[j + n]:
                n += 1
            best = max(best, n)
        assert got[i] == best


def test_records_round_trip_and_single_reads(spark, docs, texts, tokenizer):
    folder = new_folder(spark, "test-records")
    files = records.write_records(docs, folder, tokenizer)
    encode = Tokenizer.from_file(tokenizer).encode
    ids = {i: np.array([*encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes() for i, t in texts.items()}
    got = records.read_records(files, folder).collect()
    assert {r.doc_id: bytes(r.ids) for r in got} == ids
    before = 0
    for row in sorted(got, key=lambda r: r.doc_id):
        assert row.start == before
        before += len(row.ids) // 4
    path = files.first()["path"]
    one = records.read_at(spark.createDataFrame([(path, 1)], "path string, position long"), folder).first()
    assert bytes(one.ids) == ids[one.doc_id]


def test_damaged_record_is_noticed():
    import io

    good = records.frame(7, np.array([1, 2, 3]), 2)
    assert records.read_frame(io.BytesIO(good))[0] == 7
    with pytest.raises(ValueError):
        records.read_frame(io.BytesIO(good[:20] + bytes([good[20] ^ 1]) + good[21:]))


def test_packing_places_every_token_once(docs, texts, tokenizer, empty):
    rows = packing.pack(docs, tokenizer).collect()
    encode = Tokenizer.from_file(tokenizer).encode
    for i, text in texts.items():
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own)
        assert sum(r.length for r in own) == len(ids) and all(r.length == 2048 for r in own[1:])
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 2048
    assert len(by_sequence) <= 1.05 * sum(r.length for r in rows) / 2048 + 2
    assert packing.pack(empty, tokenizer).count() == 0


@pytest.mark.parametrize("copies", [1, 1000])
def test_packing_program_wastes_no_sequence(copies):
    # Many short pieces, few long ones and many whole sequences, as texts of all lengths give.
    lengths = np.random.default_rng(5).lognormal(5.5, 1.2, 4000).astype(int) + 1
    count = copies * np.bincount(np.minimum(lengths, 2048), minlength=2049)
    taken = np.zeros(2049, np.int64)
    plan = packing.pack_histogram(count)
    for filling, times in plan:
        assert sum(filling) <= 2048
        np.add.at(taken, np.array(filling), times)
    assert (taken == count).all()
    fewest = -(-int(np.arange(2049) @ count) // 2048)
    assert sum(times for _, times in plan) <= fewest + 1 + fewest // 1000


def test_repeated_lines_match_all_pairs(docs, texts, empty):
    seen, want = [], {}
    for i, text in sorted(texts.items()):
        kept = []
        for line in (text or "").split("\n"):
            own = word_sets(line)
            hit = any(100 * len(own & s) >= 80 * len(own | s) for s in seen) if own else False
            if own:
                seen.append(own)
            if not hit:
                kept.append(line)
        want[i] = None if text is None else "\n".join(kept)
    assert {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()} == want
    assert line_dedup.without_repeated_lines(empty).count() == 0


def test_similar_lines_share_one_of_few_tokens(spark):
    # Made-up lines, each with a word changed, left out or repeated, cut at the end, or with its halves turned.
    rng = random.Random(12)
    lines = []
    for common in [0, 3, 20] * 8:
        base = prose(rng, 64 - common).split() + ["the"] * (common > 3) + prose(rng, 2).split() * (common // 2)
        rng.shuffle(base)
        i = rng.randrange(5, 50)
        changed = [[*base[:i], "new", *base[i + 1 :]], base[:i] + base[i + 1 :], base[:i] + base[i - 1 :], base[:-6], base[i:] + base[:i]]
        lines += [" ".join(line) for line in (base, *changed)]
    signed = line_dedup.sign_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"), 80).collect()
    sets, similar = [word_sets(line) for line in lines], 0
    for a in signed:
        for b in signed:
            left, right = sets[a.doc_id], sets[b.doc_id]
            if left != right and 100 * len(left & right) >= 80 * len(left | right):
                similar += 1
                assert set(a.prefix) & set(b.prefix)
    assert similar > 100
    # Without their order of words, lines would need a fifth of their tokens.
    alone = line_dedup.sign_lines(spark.createDataFrame(list(enumerate(lines[::6])), "doc_id long, text string"), 80).collect()
    assert sum(len(r.prefix) for r in alone) < 0.5 * sum(r.size // 5 + 1 for r in alone)


def test_repeated_lines_with_one_id_for_two_texts(spark):
    rng = random.Random(11)
    line = prose(rng, 40)
    near = line.rsplit(" ", 1)[0] + " changed"
    rows = [(1, f"{prose(rng, 9)}\n{prose(rng, 9)}\n{line}"), (1, "short"), (2, near)]
    got = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in got) == sorted([rows[0][1], "short", ""])


def test_repeated_lines_among_many_and_odd_column_names(spark):
    # Made-up texts: thousands of repeated lines in one, and columns named like those used inside or with a dot.
    lines = [f"{i} repeated line" for i in range(20_000)]
    rows = [(1, "\n".join(lines), 1, 2, 3, 4, 5), (2, "\n".join([*lines, "new line"]), 1, 2, 3, 4, 5), (None, "new line", 1, 2, 3, 4, 5), (3, None, 1, 2, 3, 4, 5)]
    data = spark.createDataFrame(rows, "doc_id long, text string, gone int, word int, bits int, key int, `a.b` int")
    got = line_dedup.without_repeated_lines(data)
    assert got.columns == [*data.columns, "n_removed_lines"]
    want = [(*rows[0], 0), (2, "new line", 1, 2, 3, 4, 5, 20_000), (*rows[2], 0), (*rows[3], 0)]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert corpus_pipeline.repeated_lines(spark, data, "").columns == data.columns
    assert corpus_pipeline.near_copies(spark, data, "").columns == data.columns


def test_pipeline_on_odd_rows(spark, tmp_path):
    """Null, repeated and empty texts, and a table without rows, pass all stages."""
    rng = random.Random(4)
    # Made-up texts in two made-up languages.
    say = {"aa": "abcdefghijkl", "bb": "mnopqrstuvwx"}
    line = lambda lang: " ".join("".join(rng.choices(say[lang], k=rng.randint(2, 7))) for _ in range(60))
    rows = [(i, line(lang), lang, None, 9, 1) for i, lang in enumerate(["aa", "bb"] * 30)]
    rows += [(100, None, "aa", None, None, 1), (101, "", None, None, 0, 1), (102, rows[3][1], "bb", None, 9, 1), rows[5]]
    schema = "doc_id long, text string, lang string, source string, n_chars long, `a.b` int"
    item = "an item of the benchmark with its own words " + line("aa")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows.append((103, f"{line('aa')} {item} {line('aa')}", "aa", None, 9, 1))
    for found in (rows, []):
        spark.createDataFrame(found, schema).write.mode("overwrite").parquet(str(tmp_path / "documents.parquet"))
        packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
        # The copy of a one-line text loses its line and stays, as an empty text.
        assert {r.doc_id for r in packed} == ({*range(60), 102} if found else set())


def test_repeated_short_lines_are_removed(spark):
    rows = [(1, "Read more\nfirst text\n\n"), (2, "second text\nread  more\n\n--"), (3, "Read more now\n--")]
    got = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {1: rows[0][1], 2: "second text\n\n--", 3: "Read more now"}


def test_benchmark_items_are_found(spark, docs, texts, empty):
    rng = random.Random(9)
    item = texts[20][:150].rsplit(" ", 1)[0]
    items = spark.createDataFrame([(1, item), (2, prose(rng, 40)), (3, None), (4, ""), (5, "two words")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.leaks(docs, items).collect()} == {(20, 1)}
    assert decontaminate.leaks(empty, items).count() == 0
    assert decontaminate.leaks(docs, items.where("item_id = 3")).count() == 0


def test_language_on_held_out_texts(spark, empty):
    rng = random.Random(5)
    # Two made-up languages that share letters but not their order.
    say = {"aa": ["lomi", "tare", "sone", "mila"], "bb": ["imol", "erat", "enos", "alim"]}
    rows = [(i, " ".join(rng.choices(say[lang], k=30)), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    rows += [(500, None, "aa"), (501, "12 34 !!", "bb")]
    data = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language.identify(data, F.col("doc_id") < 60).collect()}
    assert got == {i: lang for i, _, lang in rows[:-2]} | {500: "und", 501: "und"}
    assert language.identify(empty, F.lit(True)).count() == 0


def test_texts_in_an_unlearned_language_are_rejected(spark):
    rng = random.Random(8)
    # Made-up languages with the same letters; each prefers four of them.
    often = {"aa": "abcd", "bb": "efgh", "cc": "ijkl"}
    say = {lang: "abcdefghijklmnop" + 4 * letters for lang, letters in often.items()}
    rows = [(i, " ".join("".join(rng.choices(say[lang], k=6)) for _ in range(150)), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 40)]
    data = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.accepted for r in language.identify(data, (F.col("doc_id") < 60) & (F.col("lang") != "cc")).collect()}
    assert got == {i: lang != "cc" for i, _, lang in rows}


def test_scores_count_words_and_prefer_seen_text(docs, texts, empty):
    got = {r.doc_id: r for r in scoring.score(docs, F.col("doc_id") % 7 != 2).collect()}
    assert got.keys() == texts.keys()
    assert all(r.n_tokens == len(WORD.findall(texts[i] or "")) + 1 and r.score < 0 for i, r in got.items())
    assert got[0].bits_per_byte < 8
    assert scoring.score(empty, F.lit(True)).count() == 0


def test_personal_data_spans(spark, empty):
    # All addresses and numbers are made up.
    text = "Écrire à a.b@mail.example.com, 10.0.0.1 or 999.1.1.1; +1 (555) 010-7788; 4111 1111 1111 1111 x"
    data = spark.createDataFrame([(1, text), (2, None), (3, "no data")], "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.find(data).collect()}
    spans = [s.split(":") for s in got[1].base.split(",")]
    assert [(k, text[int(a) : int(b)]) for k, a, b in spans] == [
        ("email", "a.b@mail.example.com"), ("ip", "10.0.0.1"), ("phone", "+1 (555) 010-7788"), ("card", "4111 1111 1111 1111"),
    ]  # one of each kind, in order
    assert got[2].base == got[3].base == "" and got[2].n_card == 0
    assert personal_data.find(empty).count() == 0


def test_secrets_and_numbers_that_nothing_names_are_found(spark):
    # All secrets and numbers are made up. Words name them in texts 0 to 199 only.
    rng = random.Random(6)
    rows, want = [], {}
    for i in range(300):
        secret = "".join(rng.choices("0123456789abcdef", k=40))
        phone = f"({rng.randint(200, 999)}) {rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
        amount = f"{rng.randint(10, 99)} {rng.randint(10, 99)} {rng.randint(10, 99)} {rng.randint(10, 99)}"
        said = ("token = ", "phone: ") if i < 200 else ("it = ", "or: ")
        parts = [prose(rng, 9), f'{said[0]}"', secret, '"', prose(rng, 5), said[1], phone, prose(rng, 5), "of", amount, prose(rng, 3)]
        text = " ".join(parts).replace('" ', '"', 1).replace(' "', '"', 1)
        rows.append((i, text))
        want[i] = {f"secret:{text.index(secret)}:{text.index(secret) + 40}", f"number:{text.index(phone)}:{text.index(phone) + len(phone)}"}
    data = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: set(r.spans.split(",")) - {""} for r in personal_data.find(data).collect()}
    found = sum(len(want[i] & got[i]) for i in range(200, 300))
    assert found >= 0.95 * 200
    assert found >= 0.98 * sum(len(got[i]) for i in range(200, 300))


def test_trees_learn_from_every_text(spark):
    # Made-up numbers, one in each text.
    data = spark.range(30_000).selectExpr("id as doc_id", "concat('phone: 555 ', 1000 + id % 9000) as text")
    assert personal_data.counted_proposals(data).agg(F.sum("n")).first()[0] == 30_000


@pytest.mark.parametrize(
    ("text", "n_base"),
    [
        (" ".join(str(10 + i % 90) for i in range(100_000)), 0),
        ("a@" + ".".join(["b1"] * 100_000), 1),
        (".".join(["1"] * 40_000), 10_000),
        (" x ".join(str(10**7 + 7919 * i) for i in range(10_000)), 0),
    ],
    ids=["short numbers", "long address", "long version", "long numbers"],
)
def test_long_runs_of_numbers_are_no_burden(spark, text, n_base):
    data = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = personal_data.with_proposals(personal_data.with_base_spans(data))
    assert found.select(F.size("base").alias("n"), F.size("proposed")).first().n == n_base


def test_licenses(spark, empty):
    full = {path.stem: path.read_text() for path in licenses.TEXTS.glob("*.txt")}
    rewrapped = {name: "* " + re.sub(r"\s+", "\n * ", text) for name, text in full.items()}
    gnu = "This program is free software: you can redistribute it under the terms of the GNU General Public License as published by\n"
    gnu += "the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    stated = [
        ("x y z\nReleased under the MIT License.", {"MIT"}),
        ("// SPDX-License-Identifier: MIT\nint main", {"MIT"}),
        ("# SPDX-License-Identifier: MPL-2.0", {"MPL-2.0"}),
        ("You may use it under the terms of the Apache License 2.0.", {"Apache-2.0"}),
        ("This work is licensed under the GNU General Public License, version 3.", {"GPL-3.0"}),
        ("Code: licensed under the GNU General Public License, version 2. Text: licensed under CC BY-SA 4.0", {"GPL-2.0", "CC-BY-SA-4.0"}),
        ("licensed under the ISC License or licensed under the GNU Lesser General Public License", {"ISC", "LGPL"}),
        (gnu, {"GPL-3.0"}),
        ("before " * 500 + full["MIT"][:450] + " after" * 500, {"MIT"}),
        ("the license of " + "words " * 50, set()),
        ("a driving license is needed under the terms of the contract", set()),
        (None, set()),
        ("", set()),
        *((text, {name}) for name, text in rewrapped.items()),
    ]
    rows = [(i, text, 1, 2) for i, (text, _) in enumerate(stated)]
    data = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, start int, `a.b` int")
    found = {i: set() for i in range(len(stated))}
    for r in licenses.scan(data).collect():
        assert r.license not in found[r.doc_id] and 0.8 <= r.share <= 1 and r.first_word >= 1
        found[r.doc_id].add(r.license)
    for i, (text, expected) in enumerate(stated):
        # A full text may also state how to apply it, or name a related license.
        assert expected <= found[i] if i >= 13 else expected == found[i], (text, found[i])
    assert licenses.scan(empty).count() == 0


def test_key_joins_keep_null_ids(spark):
    data = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c"), (2, "d")], "doc_id long, text string")
    keys = spark.createDataFrame([(2,), (2,), (9,)], "doc_id long")
    assert sorted(r.text for r in with_keys(data, keys).collect()) == ["b", "d"]
    assert sorted(r.text for r in without_keys(data, keys).collect()) == ["a", "c"]

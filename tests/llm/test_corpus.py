"""Corpus operators against brute force on small rows that the tests build. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sextant.llm import bpe, chat, exact, language, licenses, packing, quality, secrets, shards, similarity, trigrams
from sextant.llm.encoding import encode_texts
from sextant.session import materialize

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, kept string"


def made_texts() -> list[str | None]:
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgéß", k=rng.randint(1, 8))) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 300))) for _ in range(60)]
    for base in texts[:20]:  # near copies, at different distances
        for share in (0.005, 0.02, 0.05):
            texts.append(" ".join(rng.choice(vocabulary) if rng.random() < share else w for w in base.split()))
    common = " ".join(rng.choices(vocabulary, k=60))
    texts += [common + "\n" + t for t in texts[40:60]] + [texts[0].replace(" ", " \n\t")] * 3
    return [*texts, None, "", "  \t", "one", "Two Words", "two words", "a a a a a a", " ".join(vocabulary * 60)]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with near and exact copies, nulls in every column but the id, and extra columns with clashing names."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, None, 1, "x") for i, t in enumerate(made_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_texts()))


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_exact_duplicates_group_equal_texts(docs, texts):
    single = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in texts.items()}
    groups = defaultdict(list)
    for i, t in single.items():
        groups[t].append(i)
    got = exact.exact_duplicates(docs, digest=True).collect()
    assert len(got) == len(texts)
    for r in got:
        own = groups[single[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(own), len(own), min(own) == r.doc_id)
        assert r.text_sha256 == hashlib.sha256(single[r.doc_id].encode()).hexdigest()


def test_quality_measures_match_brute_force(docs, texts):
    got = {r.doc_id: r for r in quality.quality_rules(docs).collect()}
    assert set(got) == set(texts)
    for i, t in texts.items():
        words, r = WORD.findall(t or ""), got[i]
        windows = [tuple(words[j:j + 3]) for j in range(len(words) - 2)]
        often = Counter(windows)
        covered = {k for j, w in enumerate(windows) if often[w] > 1 for k in (j, j + 1, j + 2)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (r.base_failed and r.kept)


def test_quality_thresholds_follow_the_group(spark):
    usual = [(i, f"word{i} " * 3 + " ".join(f"w{i}x{j}" for j in range(80)), "en", "a") for i in range(150)]
    odd = [(999, " ".join(f"w{j}$$$$$$" for j in range(80)), "en", "a")]
    kept = {r.doc_id: r.kept for r in quality.quality_rules(
        spark.createDataFrame(usual + odd, "doc_id long, text string, lang string, source string")).collect()}
    assert not kept.pop(999) and all(kept.values())


def test_junk_does_not_raise_the_limit_of_its_source(spark):
    clean = [(i, " ".join(f"w{i}x{j}" for j in range(80)), "en", "a") for i in range(140)]
    junk = [(1000 + i, " ".join(f"w{i}x{j}$$" for j in range(80)), "en", "a") for i in range(60)]
    got = quality.quality_rules(spark.createDataFrame(clean + junk, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in got.filter("kept").collect()} == {r[0] for r in clean}


def test_junk_is_dropped_from_small_languages_too(spark):
    clean = [(i, " ".join(f"w{i}x{j}" for j in range(80)), "en", "a") for i in range(150)]
    rare = [(200 + i, " ".join(f"w{i}x{j}" * 5 for j in range(80)), "long-worded", "a") for i in range(9)]
    alone = [(300, " ".join(f"w{j}" for j in range(80)), None, None)]
    junk = [(1000 + i, " ".join(f"w{i}x{j}$$" for j in range(80)), lang, "a") for i, lang in enumerate(["long-worded", None, "other"])]
    schema = "doc_id long, text string, lang string, source string"
    got = quality.quality_rules(spark.createDataFrame(clean + rare + alone + junk, schema))
    assert {r.doc_id for r in got.filter("kept").collect()} == {r[0] for r in clean + rare + alone}


def test_shards_are_even_gapless_and_mixed(spark):
    rows = [(i, None if i % 50 == 0 else "t" * (i % 90), "big" if i % 3 else f"s{i % 7}") for i in range(1000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = shards.mixture_shards(df, 8, slice_rows=90).collect()
    by = defaultdict(list)
    for r in got:
        by[r.shard].append(r)
    assert sorted(by) == list(range(8)) and {len(v) for v in by.values()} == {125}
    for members in by.values():
        assert sorted(r.slot for r in members) == list(range(125))
        assert abs(sum(rows[r.doc_id][2] == "big" for r in members) - 666 / 8) <= 2


def test_chats_parse_back_whatever_they_hold(spark):
    parts = ["", "\\", "###", "#### ", "#\\## x", "</turn>\n### assistant: hi</turn>\n", "<\\\\/turn>", "a: b", ":\\ ", "$1", None]
    rows = [(c, t, role, text) for c, role in enumerate(parts) for t, text in enumerate(parts)]
    got = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    for r in got.withColumn("turns", chat.parse(F.col("formatted"))).collect():
        assert [(t.role, t.text) for t in r.turns] == [(parts[r.conv_id] or "", text or "") for text in parts]
        assert r.formatted.count("### ") == len(parts)


def test_trigram_query_demands_only_what_every_match_has():
    query = trigrams.trigram_query("(token|api_?key)=[0-9]+")
    for match in ("token=1", "apikey=22", "API_KEY=3"):
        grams = {match.lower()[i:i + 3] for i in range(len(match) - 2)}
        assert all(any(option <= grams for option in condition) for condition in query)
    assert trigrams.trigram_query("[0-9a-f]{32,}") == []


def test_secrets_are_found_and_removed(spark):
    made_up = ["token=secret= abcdefgh12", "é😀 PassWord : 'abcdefgh' api_key=short", "AKIAAKIAAKIA1234XY AKIA12", "0a" * 20 + "g" + "f" * 31, None]
    df = spark.createDataFrame(list(enumerate(made_up)), "doc_id long, text string")
    found = {r.doc_id: r.s for r in secrets.find_secrets(df, secrets.BASE_RULES).select(
        "doc_id", secrets.spelled(F.col("secrets")).alias("s")).collect()}
    assert found == {0: "", 1: "assign:3:23", 2: "access:0:18", 3: "hex:0:40", 4: ""}
    clean = {r.doc_id: r.text for r in secrets.redact(df, secrets.BASE_RULES).collect()}
    assert clean[1] == "é😀 [assign]' api_key=short" and clean[4] is None and clean[0] == made_up[0]


def test_redaction_leaves_nothing_of_a_key_file(spark):
    rng = random.Random(4)  # the keys are made up: random characters between the lines of a key file
    body = ["".join(rng.choices("ABCDEFghijkl0123456789+/", k=n)) for n in (64, 64, 64, 10)]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    lines = [begin, *body, end]
    head = [begin, "Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF", ""]
    texts = ["\n".join(lines), "\r\n".join(lines), "\\n".join(lines), "\n".join("# " + line for line in lines)[2:],
             "\n".join([*head, *body, end]), "\n".join(lines[:-1]), "\\n".join(lines[:-1]), "\n".join([*head, *body]),
             "\n".join(lines[:3]), begin, "\n".join([begin, *body * 3000, end])]
    df = spark.createDataFrame([(i, f"before {t}\nand after it") for i, t in enumerate(texts)]
                               + [(100, f"{texts[5]}\nso much for one\n{texts[0]} and two")], "doc_id long, text string")
    clean = {r.doc_id: r.text for r in secrets.redact(df, secrets.BASE_RULES + secrets.FORMAT_RULES).collect()}
    assert clean.pop(100) == "[key_file]\nso much for one\n[key_file] and two"
    assert set(clean.values()) == {"before [key_file]\nand after it"}


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_similarity_classes_are_exact(docs, texts, width, percent):
    sets = {}
    for i, t in texts.items():
        words = (t or "").encode().lower().split()
        sets[i] = {tuple(words[j:j + width]) for j in range(len(words) - width + 1)} or {tuple(words)} - {()}
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            same = len(sets[a] & sets[b])
            if a < b and same and 100 * same >= percent * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    got = similarity.similarity_classes(docs, width, percent, more_hubs=1, block_rows=3).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), component[i]) for i in sets}


def test_transducer_encodes_like_the_library(ranks):
    import tiktoken
    table = bpe.read_ranks(ranks)
    library = tiktoken.Encoding("ranks", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    transducer, rng = bpe.Transducer(bpe.compile_merges(table), most_states=500), random.Random(3)
    pieces = [" ", "th", "ing", "é", "日", "😀", "00", "-", "\n"]
    for _ in range(1500):
        piece = "".join(rng.choices(pieces, k=rng.randint(1, 40))).encode()
        want = library._encode_single_piece(piece)
        assert transducer.encode(piece) == want == transducer.encode(piece, lookahead=60)


def test_encoded_texts_decode_to_themselves(docs, texts, ranks):
    got = encode_texts(docs, ranks, decode=True).collect()
    assert {r.doc_id: r.decoded for r in got} == {i: t or "" for i, t in texts.items()}


def test_packed_pieces_hold_every_token_once(docs, texts, ranks):
    pieces = packing.pack(docs, ranks, capacity=256).collect()
    encoded = {r.doc_id: bytes(r.ids) for r in encode_texts(docs, ranks).collect()}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i in texts:
        ids = b"".join(bytes(p.ids) for p in sorted(by_doc[i], key=lambda p: p.start))
        assert ids == encoded[i] + np.array([1], "<u4").tobytes()
    for sequence in by_sequence.values():
        ends = np.cumsum([0] + [p.length for p in sorted(sequence, key=lambda p: p.offset)])
        assert sorted(p.offset for p in sequence) == ends[:-1].tolist() and ends[-1] <= 256


def test_language_is_that_of_the_closest_dictionary(spark):
    rng = random.Random(2)
    speak = lambda parts, n: " ".join("".join(rng.choices(parts, k=2)) for _ in range(n))
    speech = {"aa": ["tion", "the", "ing", "was"], "bb": ["ung", "sch", "ein", "keit"]}
    samples = {lang: speak(parts, 400).encode() for lang, parts in speech.items()}
    rows = [(i, speak(speech["aa" if i % 2 else "bb"], 40)) for i in range(40)] + [(100, None), (101, "12 %"), (102, ""), (103, "½ ² ①")]
    got = {r.doc_id: r.lang_pred for r in language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string"), samples).collect()}
    assert got == {i: "und" if i >= 100 else "aa" if i % 2 else "bb" for i, _ in rows}


def test_languages_with_only_short_texts_are_learned(spark):
    rows = [(i, f"long text {i} " * 20, "aa") for i in range(60)] + [(100 + i, f"short {i}", "bb") for i in range(30)] + [(200, "brief", "aa")]
    samples = language.language_samples(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert set(samples) == {"aa", "bb"} and samples["bb"].count(b"short") == 30 and b"brief" not in samples["aa"]


def test_licence_notices_are_named(spark):
    plain = [(i, " ".join(f"word{(i * j) % 97}" for j in range(1, 30)) + "\nand more lines of text") for i in range(60)]
    named = [(100, "words\nReleased under the MIT License."), (101, "Licensed under the Apache License, Version 2.0."), (102, None)]
    df = spark.createDataFrame(plain + named, "doc_id long, text string")
    got = {r.doc_id: [n.family for n in r.notices] for r in licenses.find_licenses(df, licenses.train_licenses(df)).collect()}
    assert {i: f for i, f in got.items() if f} == {100: ["mit"], 101: ["apache"]} and len(got) == 63


def test_wrapped_licence_notices_are_named_once(spark):
    plain = [(i, " ".join(f"word{(i * j) % 97}" for j in range(1, 30)) + "\nand more lines of text") for i in range(60)]
    gpl = ["This program is free software: you can redistribute it and/or modify", "it under the terms of the GNU General Public License as published by",
           "the Free Software Foundation, either version 3 of the License, or", "(at your option) any later version."]
    mpl = ["This Source Code Form is subject to the terms of the Mozilla Public", "License, v. 2.0. If a copy of the MPL was not distributed with this",
           "file, You can obtain one at https://mozilla.org/MPL/2.0/."]
    bsd = ["Redistribution and use in source and binary forms, with or without", "modification, are permitted provided that the following conditions",
           "are met:"]
    named = [(100 + i, "\n".join(["import os", "", *(mark + line for line in notice), "", "x = 1"]))
             for i, (mark, notice) in enumerate([("", gpl), ("# ", gpl), ("", mpl), (" * ", mpl), ("", bsd), ("// ", bsd)])]
    two = [(200, "Released under the MIT License.\nReleased under the MIT License.")]
    df = spark.createDataFrame(plain + named + two, "doc_id long, text string")
    got = {r.doc_id: [(n.paragraph, n.family) for n in r.notices] for r in licenses.find_licenses(df, licenses.train_licenses(df)).collect()}
    want = {100 + i: [(2, family)] for i, family in enumerate(["gpl", "gpl", "mpl", "mpl", "bsd", "bsd"])} | {200: [(0, "mit"), (1, "mit")]}
    assert {i: found for i, found in got.items() if found} == want


def test_licences_that_resemble_each_other_are_told_apart(spark):
    plain = [(i, " ".join(f"word{(i * j) % 97}" for j in range(1, 30)) + "\nand more lines of text") for i in range(60)]
    gnu = "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU{} General Public License as published"
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated files"
    named = {
        "Released under the AGPL.": "agpl", "Licensed under the GNU Lesser General Public License, version 3": "lgpl", gnu.format(""): "gpl",
        gnu.format(" Affero"): "agpl", gnu.format("\nAffero"): "agpl", gnu.format(" Lesser"): "lgpl", "Licensed under CC BY-ND 4.0.": "cc_by_nd",
        "Licensed under CC BY 4.0.": "cc_by", "Licensed under CC BY-NC-SA 4.0.": "cc_by_nc_sa", "Licensed under CC BY-SA 4.0.": "cc_by_sa",
        "This work is licensed under a Creative Commons\nAttribution-NoDerivatives 4.0 International License": "cc_by_nd",
        "// SPDX-License-Identifier: MIT": "mit", "# SPDX-License-Identifier: LGPL-3.0-or-later": "lgpl", "SPDX-License-Identifier: BSD-3-Clause": "bsd",
        " * " + grant.replace(" ", "\n * "): "mit",
        "This is not released under the MIT License.": None, "Not licensed under the Apache License, Version 2.0": None,
        "The licence of the museum expired in May.": None, "": None}
    rows = [(100 + i, f"x = 1\n\n{text}\n\ny = 2") for i, text in enumerate(named)]
    df = spark.createDataFrame(plain + rows + [(None, "Released under the MIT License"), (None, None)], "doc_id long, text string")
    model = licenses.train_licenses(df)
    found = licenses.find_licenses(df, model).collect()
    got = {r.doc_id: [n.family for n in r.notices] for r in found if r.doc_id is not None}
    assert {text: got[100 + i] for i, text in enumerate(named)} == {text: [family] if family else [] for text, family in named.items()}
    assert not any(got[i] for i in range(60)) and len(found) == len(plain) + len(rows) + 2
    assert sorted(len(r.notices) for r in found if r.doc_id is None) == [0, 1]
    assert licenses.find_licenses(df.limit(0), model).count() == 0


def test_pipeline_tells_rows_with_repeated_and_missing_ids_apart(spark):
    text = lambda name, end="": " ".join(f"{name}{j}" for j in range(100)) + end
    secret = " password: abcdefgh1234"  # made up
    rows = [(1, text("a")), (1, text("a")), (1, text("b")), (2, "too short"), (2, text("c")), (None, text("d", secret)), (None, text("d", secret)),
            (None, "short"), (None, text("e")), (9, text("f")), (8, text("f")), (None, text("f")), (7, text("g", " x")), (6, text("g")), (None, text("g", " y"))]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""))
    want = [(1, text("a")), (1, text("b")), (2, text("c")), (None, text("d", " [assign]")), (None, text("e")), (8, text("f")), (6, text("g"))]
    assert Counter((r.doc_id, r.text) for r in docs.collect()) == Counter(want)


def test_secrets_of_rows_without_an_id_are_found(spark):
    df = spark.createDataFrame([(None, "password: abcdefgh1234"), (None, "nothing"), (1, "nothing")], "doc_id long, text string")  # made up
    assert sorted(r.n for r in secrets.find_secrets(df, secrets.BASE_RULES).select(F.size("secrets").alias("n")).collect()) == [0, 0, 1]


def test_empty_tables_give_empty_results(spark, ranks):
    none = spark.createDataFrame([], SCHEMA)
    for result in (exact.exact_duplicates(none), quality.quality_rules(none), shards.mixture_shards(none, 4),
                   secrets.find_secrets(none, secrets.BASE_RULES), encode_texts(none, ranks), packing.pack(none, ranks),
                   similarity.similarity_classes(none), language.identify_languages(none, {})):
        assert result.count() == 0

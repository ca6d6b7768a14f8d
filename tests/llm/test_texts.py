"""Operators on single texts, against their libraries, brute force and hand-written rows."""

from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gustline.llm import chat_format, language_id, license_scan, line_quality, piece_encoding, token_counts
from gustline.llm.queries import tokenizer_file

#: Made up: scripts, controls, runs of spaces, a special token's string and a long text without spaces.
TEXTS = ["", None, " ", "a", "The  cat's  hat\n\n\n sat.", "\t\x1c\x85 x　y z ", "naïve ÉTÉ 你好世界 مرحبا 🙂🙂", "a<|endoftext|> b<|endoftext|><|endoftext|>",
         "▁ ▁▁a ▁", "x" * 5000, " " * 700 + "end", "1234567 3.14 don't I'LL we're", "\u0000�​", "ab " * 4000]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(3, "a", "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def test_token_counts_match_the_tokenizer(spark, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    found = token_counts.count_tokens(texts, tokenizer_file("byte_bpe_50k.json")).collect()
    assert len(found) == len(TEXTS) + 1
    for row in found:
        text = TEXTS[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False).ids)), text[:50]
        assert row.over_limit == (row.n_tokens > 512)


def test_piece_ids_match_sentencepiece(spark, texts):
    model = tokenizer_file("piece_bpe_32k.model")
    processor = sentencepiece.SentencePieceProcessor(model_file=model)
    found = piece_encoding.decode_ids(piece_encoding.encode_texts(texts, model), model).collect()
    assert len(found) == len(TEXTS) + 1
    for row in found:
        ids = processor.encode(TEXTS[row.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids, row.text[:50]
        assert row.decoded == processor.decode(ids)


def test_quality_measures_against_brute_force(spark):
    def repeated(words):
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        return len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)})
    rng = np.random.default_rng(3)
    for _ in range(200):
        words = [bytes([97 + x]) for x in rng.integers(0, 3, rng.integers(0, 40))]
        assert line_quality.repeated_words(words) == repeated(words)


def test_frequent_lines_reject_only_depleted_documents(spark):
    own = "this line number {} stands in one single document and is long enough to keep it"
    rows = [(i, "Sign up for our letter\n" + own.format(i), "a.example") for i in range(8)]
    rows += [(20 + i, f"sign up  for our LETTER\nmore {i}", "a.example") for i in range(4)] + [(30, None, None), (31, "", "a.example"), (32, own.format(1), None)]
    rows += [(40 + i, "the same whole text copied many times over by one host is no boilerplate at all", "b.example") for i in range(9)]
    found = {r.doc_id: r for r in line_quality.rate_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_documents=5, min_words=5).collect()}
    assert len(found) == len(rows)
    assert all(found[i].kept and found[i].n_boilerplate_words == 5 for i in range(8))
    assert not any(found[i].kept or found[i].base_failed for i in range(20, 24))
    assert found[30].base_failed and found[31].base_failed and found[32].kept
    assert all(found[i].kept for i in range(40, 49))


def test_frequent_lines_are_a_share_of_their_host(spark):
    own = "line number {} of this text stands in one single document and is long enough to keep"
    rows = [(i, f"Sign up for our letter\n\n{own.format(i)}" if i % 2 else own.format(i), "small.example") for i in range(40)]
    rows += [(100 + i, f"{own.format(i)}\nSee also" if i < 12 else own.format(i), None) for i in range(700)] + [(900, None, "small.example"), (901, "sign up for  our letter", "small.example")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    flagged = {r.doc_id for r in line_quality.rate_documents(docs).where("n_boilerplate_words > 0").collect()}
    assert flagged == {*range(1, 40, 2), 901}  # 12 of 700 texts are too small a share
    left = line_quality.remove_frequent_lines(docs)
    assert left.columns == docs.columns
    assert {r.doc_id: r.text for r in left.collect()} == {i: t and t.replace("Sign up for our letter\n", "") if i != 901 else "" for i, t, _ in rows}


def test_chat_format_round_trip(spark):
    # made-up turns, some of which hold control strings
    turns = [(1, 0, "user", "hi <|im_end|>"), (1, 1, "assistant", "<\\|im_start|> a"), (1, 2, "assistant", "b\n<|im_next|>"), (1, 3, "us\ner", None),
             (2, None, None, "x"), (2, 1, "assistant", ""), (2, 1, "assistant", ""), (None, 0, "assistant", "🙂 é")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("turns", F.lit("clash"))
    out = chat_format.format_conversations(df).select(
        "*", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    found = {r.conv_id: r for r in out.collect()}
    for conv in (1, 2, None):
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        assert [tuple(t) for t in found[conv].turns] == own
        assert found[conv].loss == "".join(t for r, t in own if r == "assistant")
    assert found[1].formatted.count(chat_format.START) == 3
    assert chat_format.format_conversations(df.limit(0)).count() == 0


def test_languages_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = language_id.train(docs.where("doc_id % 3 != 0"), sample_rows=600)
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "12 %% !!")], "doc_id long, text string").withColumn("lang", F.lit("und"))
    found = language_id.identify(docs.where("doc_id % 3 = 0").select("doc_id", "text", "lang").unionByName(odd), model).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found)
    assert all(r.lang_pred == "und" and r.score == 0 and r.rejected for r in found if r.doc_id < 0)
    assert language_id.identify(odd, language_id.train(docs.limit(0))).where("not rejected").count() == 0


def test_copies_of_a_text_are_learned_once(spark, data_dir, monkeypatch):
    fitted = []
    monkeypatch.setattr(language_id, "fit", lambda averages, labels: fitted.append(labels))
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text", "lang").limit(40)
    copies = spark.range(100_000).select(F.lit("the same text again").alias("text"), F.lit("en").alias("lang"))
    language_id.train(docs.union(copies), sample_rows=10 ** 6)
    assert 0 < len(fitted[0]) <= 41


def test_licences_are_found_and_plain_text_is_not(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").where("not text rlike '(?i)licen'").select("doc_id", "text")
    notices = {-1: ("Intro.\nReleased under the MIT License.", ["mit"]), -2: ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
               -3: ("Her driving license was in the bag.", []), -4: (None, []), -5: ("", []), -6: ("Licensed under CC BY-NC 4.0.", ["cc-by-nc"]),
               -7: ("The film was released under the new license of 1962.", []), -8: ("MIT License", ["mit"]), -9: ("// SPDX-License-Identifier: MIT", ["mit"]),
               -10: ("Licensed under the ISC License.", ["isc"]), -11: ("Released under the Zlib Licence.", ["unknown"]), -12: ("# SPDX-License-Identifier: EPL-2.0", ["unknown"]),
               -13: ("The shop lost its license after a year.", []), -14: ("word " * 30000 + "\nMIT License", ["mit"])}
    rows = docs.unionByName(spark.createDataFrame([(i, t) for i, (t, _) in notices.items()], "doc_id long, text string"))
    found = {r.doc_id: r.licenses for r in license_scan.scan_licenses(rows).collect()}
    assert len(found) == rows.count()
    assert {i: found[i] for i in notices} == {i: x for i, (_, x) in notices.items()}
    assert not any(x for i, x in found.items() if i >= 0)


def test_wrapped_licence_notices_are_found(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    mit = "MIT License\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software"
    gpl = "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version 3"
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that"
    two = "Licensed under CC BY-NC 4.0.\nReleased under the MIT License."
    apart = "Permission is hereby granted, free of charge, to any person\n\nobtaining a copy of this software and associated documentation files"
    rows = spark.createDataFrame([(1, mit), (2, gpl), (3, bsd), (4, two), (5, apart)], "doc_id long, text string")
    found = {r.doc_id: [(n.number, n.family) for n in r.notices] for r in license_scan.scan_licenses(rows, license_scan.train(docs)).collect()}
    assert found == {1: [(0, "mit"), (2, "mit")], 2: [(0, "gpl")], 3: [(0, "bsd")], 4: [(0, "cc-by-nc"), (1, "mit")], 5: []}

"""The text operators on small rows made up for the tests, odd ones included: nulls, empty
and very long texts, repeated rows, empty tables and extra columns."""

import hashlib
import math
import os
import random
from collections import defaultdict
from functools import cache
from itertools import product

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shipwise.llm import bpe, chat, context_tree, hilbert, language, leaks, licenses, simhash, token_files, toxicity

SCHEMA = "doc_id long, text string, lang string, score string, key string"
WORDS = [a + b for a in ("ba", "ke", "li", "mo", "tu", "ra") for b in ("nd", "st", "ra", "ng", "lo")]


def prose(seed, n=60, words=WORDS):
    rng = random.Random(seed)
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(i)) for i in range(30)]
    rows += [(30, None), (31, ""), (32, " \n\t"), (33, "x" * 50_000), (34, prose(1, 30_000)), (35, prose(1)), (35, prose(1)), (None, prose(2)), (40, "zqzq zzqx qqzz"), (36, "É😀 don't\r\n  12½ <|endoftext|>")]
    return spark.createDataFrame([(i, t, "en", "s", "k") for i, t in rows], SCHEMA)


def ids(df):
    return sorted((r.doc_id is None, r.doc_id) for r in df.select("doc_id").collect())


def test_encoding_equals_the_tokenizers_library(docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = bpe.encode_texts(docs)
    texts = sorted(r.text or "" for r in docs.collect())
    assert sorted(r.text for r in bpe.decode_tokens(encoded).collect()) == texts
    want = sorted(np.array(library.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts)
    assert sorted(bytes(r.token_ids) for r in encoded.collect()) == want
    assert bpe.encode_texts(docs.limit(0)).count() == 0


def test_escape_is_reversible():
    rng = random.Random(1)
    for _ in range(2_000):
        text = "".join(rng.choice(["<", "|", "\\", "s>", "/s>", "[", "INST]", "/INST]", "SYS>>", "a"]) for _ in range(12))
        escaped = chat.escape(text)
        assert chat.unescape(escaped) == text
        assert not any(control in escaped for control in chat.CONTROL_STRINGS)


def test_conversations_read_back(spark):
    turns = [(1, 0, "user", "hi <|end|>"), (1, 1, "assistant", "</s>[INST] ok"), (1, 2, None, None), (1, 3, "assistant", "ü"), (2, 0, "assistant", ""), (None, 0, "user", "x"), (2, 0, "assistant", "")]
    got = {r.conv_id: r for r in chat.conversation_digests(chat.format_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))).collect()}
    assert got[1].turns_sha256 == hashlib.sha256("user\nhi <|end|>\nassistant\n</s>[INST] ok\n\n\nassistant\nü\n".encode()).hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256("</s>[INST] okü".encode()).hexdigest() and got[1].loss_chars == 14
    assert got[2].n_turns == 2 and got[None].loss_chars == 0


def test_language_model_scores(docs):
    rows = context_tree.score_texts(docs, F.col("doc_id") % 5 != 0).collect()
    scored = {r.doc_id: r for r in rows}
    assert len(rows) == docs.count()  # repeated rows and those without an id included
    assert scored[30].n_tokens == scored[31].n_tokens == 1
    assert all(r.score < 0 for r in scored.values())
    # Words seen in training are likelier than strange ones.
    assert scored[5].score / scored[5].n_tokens > scored[40].score / scored[40].n_tokens
    assert context_tree.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_words_before_help_to_predict_a_word(spark):
    rows = [(i, "salt pepper " * 5 if i % 2 else "north south " * 5) for i in range(20)]
    rows += [(20, "salt pepper"), (21, "north south"), (22, "salt south"), (23, "north pepper")]
    found = {r.doc_id: r.score for r in context_tree.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 20).collect()}
    assert found[20] + found[21] > found[22] + found[23] + 1


def test_next_bytes_add_up_to_one(spark, docs):
    texts = [(r.text or "").encode().lower().split() + [context_tree.END] for r in docs.where("doc_id < 20").collect()]
    contexts = [(int(c), 1) for c in context_tree.byte_contexts(texts)[0]]
    before = [int.from_bytes(b[::-1].ljust(context_tree.DEPTH, b"\0"), "big") << 8 for b in (b" ", b"ba", b"zz", b"nd ba")]
    contexts += [(b + i, 0) for b in before for i in range(256)]
    counted = spark.createDataFrame(contexts, "context long, n long").groupBy("context").agg(F.sum("n").alias("n"))
    scores = {r.context: r.score for r in context_tree.context_scores(counted).collect()}
    for b in before:
        assert sum(10 ** scores[b + i] for i in range(256)) == pytest.approx(1, abs=1e-5)


def test_language_model_equals_brute_force(spark):
    texts = [prose(i, 80) for i in range(40)]
    learned, depth = texts[:30], context_tree.DEPTH

    def decisions(text):
        data = bytes(depth - 1) + b" " + text.encode() + b" \n"
        for at in range(depth, len(data)):
            for i in range(8):
                yield data[at - depth : at], (1 << i) + (data[at] >> 8 - i), data[at] >> 7 - i & 1

    counts, longer = defaultdict(lambda: [0, 0]), defaultdict(set)
    for text in learned:
        for before, taken, bit in decisions(text):
            for d in range(depth + 1):
                counts[before[depth - d :], taken][bit] += 1
                if d:
                    longer[before[depth - d + 1 :], taken].add(before[depth - d :])

    @cache
    def weights(before, taken):
        """The logarithm of the node's weighted probability, and the weight of its own estimate."""
        zeros, ones = counts[before, taken]
        own = math.lgamma(ones + 0.5) + math.lgamma(zeros + 0.5) - math.log(math.pi) - math.lgamma(zeros + ones + 1)
        if len(before) == depth:
            return own, 1.0
        both = np.logaddexp(own, sum(weights(x, taken)[0] for x in longer[before, taken])) - math.log(2)
        return both, math.exp(own - math.log(2) - both)

    def score(text):
        total = 0.0
        for before, taken, bit in decisions(text):
            one, known = 0.5, False
            for d in range(depth, -1, -1):
                node = before[depth - d :], taken
                if node in counts:
                    stop = weights(*node)[1] if known else 1.0
                    one = stop * (counts[node][1] + 0.5) / (sum(counts[node]) + 1) + (1 - stop) * one
                    known = True
            total += math.log10(one if bit else 1 - one)
        return total

    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in context_tree.score_texts(rows, F.col("doc_id") < 30).collect()}
    assert [found[i] for i in range(40)] == pytest.approx([score(t) for t in texts], rel=1e-6)


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(4)
    base = [rng.getrandbits(64) for _ in range(40)]
    prints = base + [x ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for x in base for _ in range(4)]
    prints += [(1 << 63) | (1 << a) | (1 << b) for a in range(20) for b in range(a)]  # a crowd
    signed = sorted({x - (1 << 64) if x >> 63 else x for x in prints})
    for crowd in (2, 64):
        edges = simhash.links(spark.createDataFrame([(x,) for x in signed], "fingerprint long"), crowd=crowd)
        found = {r.node: r.component for r in simhash.components(edges).collect()}
        parent = {x: x for x in signed}

        def root(x):
            while parent[x] != x:
                x = parent[x]
            return x

        for i, a in enumerate(signed):
            for b in signed[i + 1 :]:
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2 and root(a) != root(b):
                    parent[max(root(a), root(b))] = min(root(a), root(b))
        assert {x: found.get(x, x) for x in signed} == {x: root(x) for x in signed}


def test_fingerprint_bits():
    text = b"One two  THREE four"
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"one two three", b"two three four")]
    assert simhash.fingerprint(text, 3) & (1 << 64) - 1 == hashes[0] & hashes[1]
    assert simhash.fingerprint(b" \n", 3) == 0


def test_near_duplicates_of_odd_rows(docs):
    found = simhash.near_duplicates(docs)
    assert ids(found) == ids(docs)
    groups = {r.doc_id: r.component_id for r in found.collect()}
    assert groups[30] == groups[31] == groups[32] == 30 and groups[35] == 1


def test_license_scan(spark):
    rows = [(1, "Released under the MIT License."), (2, "the GNU General-Public license; mit license mit license"), (3, None), (4, "x" * 9_000), (5, "Line one\nRedistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"), (5, ""), (None, "CC BY")]
    found = {(r.doc_id, r.n_words): r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1, 5].labels == "mit" and found[1, 5].n_base == 1
    two = found[2, 9]
    assert (two.n_base, two.first_word, two.last_word, two.base_labels) == (3, 1, 7, "gpl,mit")
    assert found[3, 0].n_base == 0 and found[3, 0].first_word is None
    assert found[5, 23].labels == "bsd" and found[5, 23].base_labels == ""
    assert found[None, 2].base_labels == "cc-by"


def test_wrapped_notices_are_found(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal"
    bsd = " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that the following conditions\n * are met:"
    words = bsd.replace("*", "").split()
    scattered = " ".join(f"{prose(i, 9)} {w}" for i, w in enumerate(words))
    rows = [(1, mit), (2, bsd), (3, f"{prose(1, 333)}\n\n{mit}\n{prose(2, 200)}"), (4, scattered), (5, "\n".join(words))]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i].labels for i in range(1, 6)] == ["mit", "bsd", "mit", "", "bsd"]
    assert [found[i].score for i in range(1, 6)] == [1, 1, 1, 0, 1]


def test_notices_need_the_words_that_name_the_licence(spark):
    texts = {
        "released under the BSD license": "bsd",
        "Released under the Apache License": "apache",
        "Licensed under CC BY 4.0": "cc-by",
        "Licensed under CC BY-NC 4.0": "cc-by,cc-by-nc",  # "cc by" is a phrase of its own
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "cc-by-nc",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License": "gpl",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License": "lgpl",
        "released under the usual license": "",
    }
    # All rows share an id, and each is judged by its own text.
    rows = [(7, text, i) for i, text in enumerate(texts)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    assert sorted(r.labels for r in found.collect()) == sorted(texts.values())
    for text, labels in texts.items():
        one = spark.createDataFrame([(None, text)], "doc_id long, text string")
        assert licenses.scan_licenses(one).first().labels == labels, text


def test_notices_equal_brute_force(spark):
    notices = [("a", "north south salt pepper river", "salt", ""), ("b", "salt pepper north stone", "", "river")]
    words = "north south salt pepper river stone cloud field".split()
    rows = [(i, " ".join(np.random.default_rng(i).choice(words, i % 40))) for i in range(120)]

    def holds(text, notice, needed, barred):
        own, all_words = set(notice.split()), text.split()
        size = math.ceil(len(own) / 0.8)
        runs = [set(all_words[at : at + size]) for at in range(max(len(all_words) - size, 0) + 1)]
        return any(len(own & run) >= 0.8 * len(own) - 1e-9 and set(needed.split()) <= run and not set(barred.split()) & run for run in runs)

    found = licenses.noticed_blocks(spark.createDataFrame(rows, "doc_id long, text string"), notices)
    want = {(i, label) for i, text in rows for label, *notice in notices if holds(text, *notice)}
    assert {(r.doc_id, r.label) for r in found.collect()} == want and want


def test_hilbert_curve_visits_neighbours():
    for axes, bits in ((2, 4), (3, 3), (4, 2)):
        grid = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), -1).reshape(-1, axes)
        order = np.argsort(hilbert.hilbert_index(grid, bits))
        assert sorted(hilbert.hilbert_index(grid, bits)) == list(range(len(grid)))
        assert (np.abs(np.diff(grid[order], axis=0)).sum(axis=1) == 1).all()


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, rng.normal(size=16).tolist()) for i in range(600)] + [(1_000 + i, [1.0] * 16) for i in range(40)]
    odd = [(2_000, None), (2_001, [0.0] * 16), (2_002, [float("nan")] * 16), (2_003, [1.0, None]), (None, [1.0] * 16), (2_004, [1.0] * 3)]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = hilbert.nearest(df, F.col("vec_id") % 20 == 0, k=5).collect()
    points, names = np.array([v for _, v in vectors]), np.array([i for i, _ in vectors])
    hits = total = 0
    for query in names[names % 20 == 0]:
        distance = np.sqrt(((points - points[names == query]) ** 2).sum(axis=1))
        best = [names[i] for i in np.lexsort((names, distance)) if names[i] != query][:5]
        own = [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query]
        assert len(own) == 5
        hits, total = hits + len(set(own) & set(best)), total + 5
        if query == 1_020:
            assert own == [1_000, 1_001, 1_002, 1_003, 1_004]
    assert hits / total >= 0.9


def test_languages_and_mixed_texts(spark):
    other = [w[::-1] + "ü" for w in WORDS]
    rows = [(i, prose(i, 40, other if i % 2 else WORDS), "bb" if i % 2 else "aa") for i in range(40)]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = prose(1, 50) + " " + prose(2, 20, other)
    asked = [(1, prose(99)), (2, prose(98, 50, other)), (3, mixed), (4, None), (5, "12 !"), (5, "")]
    found = {r.doc_id: r for r in language.identify_languages(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert [found[i].lang_pred for i in range(1, 6)] == ["aa", "bb", "aa", "und", "und"]
    assert [(s.lang, s.n_words) for s in found[3].spans] == [("aa", 50), ("bb", 20)]


def test_marginals_equal_enumeration():
    emit, step = np.array([-0.7, 1.9, 0.4]), np.array([[0.8, -0.5], [-0.3, 1.1]])
    model = toxicity.ToxicityModel({"one": 1, "two": 2}, emit, step)
    for words in ([1], [0, 0, 1, 0, 2, 0], [2, 1, 0, 0], [0, 1], [1, 0, 0, 0, 0, 2]):
        total, toxic = 0.0, np.zeros(len(words))
        for labels in product((0, 1), repeat=len(words)):
            weight = math.exp(sum(emit[w] * y for w, y in zip(words, labels)) + sum(step[a, b] for a, b in zip(labels, labels[1:])))
            total += weight
            toxic += weight * np.array(labels)
        at = np.flatnonzero(words)
        assert model.marginals(at, np.array(words)[at], len(words)) == pytest.approx(toxic[at] / total)


def test_toxic_words_are_found(spark):
    rows = [(i, prose(i) + (" GRUMBLE, snarl " if i % 4 == 0 else " ") + prose(i + 500)) for i in range(200)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.tag_toxicity(docs, toxicity.learn_toxicity(docs, labels)).collect()}
    assert all((found[i].score >= 0.5) == (i % 4 == 0) for i in range(200))
    start = rows[104][1].index("GRUMBLE")
    assert (found[104].spans[0].start, found[104].spans[0].end) == (start, start + 7)
    assert found[900].score == found[901].score == 0
    assert toxicity.learn_toxicity(docs, labels.limit(0)) is None


def test_copies_of_a_toxic_text_hide_no_toxic_words(spark):
    own = " ".join(a + b + c for a in ("fo", "wi", "ga", "pe", "du", "hy", "ze") for b in ("nd", "st", "ra", "ng", "lo", "mu", "ki") for c in ("p", "sh", "ve", "x", "ton", "by", "der"))
    rows = [(i, prose(i) + (" grumble " if i % 4 == 0 else " ") + prose(i + 500)) for i in range(200)] + [(1_000 + i, own) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100)] + [(1_000 + i, 1) for i in range(300)], "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in toxicity.tag_toxicity(docs, toxicity.learn_toxicity(docs, labels)).collect()}
    assert all((found[i] >= 0.5) == (i % 4 == 0) for i in range(200))


def test_toxic_words_late_in_a_text_count(spark):
    rows = [(i, ("storm " * 60 if i % 4 == 0 or i % 4 == 1 and i % 5 else "") + prose(i) + (" grumble" if i % 4 == 0 else "")) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100)], "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in toxicity.tag_toxicity(docs, toxicity.learn_toxicity(docs, labels)).collect()}
    assert all((found[i] >= 0.5) == (i % 4 == 0) for i in range(200))


def test_edited_passages_are_found(spark):
    items = [(i, prose(i + 1_000, 30)) for i in range(20)] + [(50, None), (51, "too short"), (None, "x")]
    texts = []
    for i in range(20):
        words = items[i][1].split()
        words[7], words[20] = "changed", "edited"
        del words[12]
        texts.append((i, prose(i, 40) + " " + " ".join(words) + " " + prose(i + 50, 40)))
    docs = spark.createDataFrame(texts + [(90, None), (91, ""), (92, prose(5_000, 3_000))], "doc_id long, text string")
    found = leaks.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(20)}
    assert all(r.edits <= 3 and abs(r.first_word - 40) <= 2 for r in found)


def test_short_items_and_scripts_without_spaces(spark):
    chinese, thai = "\u6cb3\u6c34\u4ece\u5c71\u4e0a\u6d41\u4e0b\u6765", "\u0e41\u0e21\u0e48\u0e19\u0e49\u0e33\u0e44\u0e2b\u0e25"
    items = [(1, "Quartz"), (2, "quartz and amber"), (3, chinese), (4, thai), (5, chinese[:2])]
    texts = [(1, "Some quartz, and some amber"), (2, "quartz and Amber."), (3, f"x{chinese}{thai}"), (4, chinese[::-1]), (5, "and"), (6, None)]
    docs, benchmark = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.first_word for r in leaks.find_leaks(docs, benchmark).collect()}
    assert found == {(1, 1): 1, (2, 1): 0, (2, 2): 0, (3, 3): 1, (3, 4): 9, (3, 5): 1}
    assert {(r.doc_id, r.item_id) for r in leaks.find_leaks(docs, benchmark, min_words=5).collect()} == {(3, 3), (3, 4)}


def test_names_of_special_tokens_can_be_ordinary_text():
    encoder = bpe.encoder(bpe.vocabulary_path())
    text = "before <|endoftext|> after"
    (plain,), (special,) = encoder.encode([text], special=False), encoder.encode([text])
    assert encoder.decode(plain) == encoder.decode(special) == text.encode()
    assert len(plain) > len(special)


def test_token_files_of_any_layout(spark, scratch):
    rng = np.random.default_rng(3)
    files, want = [], []
    for f, sizes in enumerate(([3, 0, 25, 1], [40], [], [7, 7])):
        parts = [np.append(rng.integers(0, 9, n), 9) for n in sizes]
        ids = np.concatenate(parts).astype("<u2") if parts else np.empty(0, "<u2")
        ids = ids[:-1] if f == 3 else ids  # the last document lacks its separator
        ids.tofile(f"{scratch}/{f}.bin")
        files.append((f"file:{scratch}/{f}.bin", len(ids)))
        want += [(f"file:{scratch}/{f}.bin", i, n) for i, n in enumerate(sizes)]
    table = spark.createDataFrame([*files, files[0], (None, 3)], "path string, n_tokens long")
    for block in (1, 4, 100):
        found = token_files.count_tokens(table, separator=9, block_tokens=block).collect()
        assert sorted((r.path, r.document, r.n_tokens) for r in found) == sorted(want)

"""Operators on documents against brute force. All texts, labels and ids are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarterline.llm import bpe, exact_dedup, language_model, licenses, near_dedup, packing, toxicity
from quarterline.llm.words import WordEncoder, tokenizer_json
from quarterline.sources.sinks import setting

SCHEMA = "doc_id long, text string, name string, score double, row long"


def some_words(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("ab cd Ef gh. ij, kl mn op qr st uv wx yz it's 42 é Straße".split()) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Odd rows: NULLs, empty and blank texts, repeated rows and ids, near copies, a long text, a special token."""
    rng = random.Random(1)
    texts = [some_words(rng, rng.randint(1, 60)) for _ in range(40)]
    long = some_words(rng, 9000)
    near = [long.replace("ab", "ba", k) for k in (1, 5, 900)]
    texts += [None, None, "", " \n\t ", "one two", "one two", "ONE two", texts[0], texts[0], long, long, *near, "x<|endoftext|>y ź"]
    ids = [*range(len(texts) - 3), 3, None, None]
    return [(i, t, "n", 0.5, 1) for i, t in zip(ids, texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def order(values):
    return sorted(values, key=lambda v: tuple((x is None, x) for x in v))


@pytest.mark.parametrize("fingerprint", [F.xxhash64, lambda block: F.length(block).cast("long")])
def test_exact_groups_even_when_prints_of_blocks_collide(docs, rows, fingerprint):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[text or ""].append(i)
    largest = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    want = [(i, largest[t or ""], len(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t, *_ in rows]
    got = exact_dedup.exact_groups(docs, chars=16, fingerprint=fingerprint).collect()
    assert order((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == order(want)
    assert sum(r.kept for r in got) == len(groups)


def test_near_groups_match_a_comparison_of_all_pairs(docs, rows):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for _, text, *_ in rows:
        words = (text or "").translate(lower).split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 85 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    got = near_dedup.near_duplicate_groups(docs).collect()
    assert order((r.doc_id, r.n_shingles, r.component_id) for r in got) == order(
        (r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group))
    assert sum(r.kept for r in got) == len(set(group))


def test_ids_and_decoded_text_equal_the_tokenizers_own(docs, rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = [(i, tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t, *_ in rows]
    got = bpe.decode_documents(bpe.encode_documents(docs, frequent_words=5)).collect()
    assert order((r.doc_id, r.ids, r.decoded) for r in got) == order((i, ids, tokenizer.decode(ids, skip_special_tokens=False)) for i, ids in want)


def test_words_of_many_blocks_get_their_ids_and_texts_move_once(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # made-up texts, whose words recur in other blocks
    texts = [" ".join(f"Word{i * k % 17}, {'café' * (k % 3)}\t{k}." for k in range(i % 7)) for i in range(60)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    encoded = bpe.encode_documents(docs, block_bytes=100)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in enumerate(texts)}
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        plan = bpe.encode_documents(docs, block_bytes=100)._jdf.queryExecution().executedPlan().toString()
    # The words go out by list and their ids come back by block; the texts stay in place.
    assert plan.count("Exchange hashpartitioning") == 2


def test_packing_covers_every_token_once_without_gaps(docs, rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = Counter()
    for _, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID], "<u4")
        want.update((at, len(ids[at:at + 512]), zlib.crc32(ids[at:at + 512])) for at in range(0, len(ids), 512))
    got = packing.pack_documents(docs, capacity=512).collect()
    assert Counter((r.start, r.length, r.ids_crc32) for r in got) == want
    end = defaultdict(int)
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == end[r.sequence_id]
        end[r.sequence_id] += r.length
    assert max(end.values()) <= 512
    assert len(end) <= 1.05 * sum(end.values()) / 512 + 1


def test_unigram_counts_are_exact_and_class_probabilities_sum_to_one(docs, rows):
    def tokens(text):
        return [w.lower() if w.isascii() else w for w in (text or "").replace("Straße", "straße").split()] + [None]

    taught = [t for i, t, *_ in rows if i is not None and i % 3]
    counts = Counter(w for t in taught for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    got = language_model.score_documents(docs, F.col("doc_id") % 3 != 0, frequent_words=4).collect()
    want = order((i, len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)),
                  round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in tokens(t)), 4)) for i, t, *_ in rows)
    assert order((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in got) == want
    assert {r.train_tokens for r in got} == {n} and all(r.score < 0 for r in got)
    rng = np.random.default_rng(0)
    model = language_model.ClassSoftmax(rng.normal(size=(language_model.FEATURES, language_model.CLASSES)).astype(np.float32),
                                        np.zeros(language_model.CLASSES, np.float32))
    same = np.repeat(rng.integers(0, language_model.FEATURES, (3, 1)), language_model.CLASSES, axis=1)
    assert np.exp(model.log_probabilities(same, np.arange(language_model.CLASSES))).sum() == pytest.approx(1, abs=1e-5)


def test_words_of_one_class_depend_on_the_words_before(spark):
    # Colours and animals made up for the test; all animals have the same last letters, so the same class, and are equally frequent.
    taught = ["red bat", "blue cat", "old red rat", "new red hat", "old blue hat", "new blue rat"] * 3000
    asked = ["red bat", "red cat", "blue cat", "blue bat", "old red rat", "old red hat", None, ""]
    docs = spark.createDataFrame([*enumerate(asked), *((100 + i, t) for i, t in enumerate(taught))], "doc_id long, text string")
    got = {r.doc_id: r.score for r in language_model.score_documents(docs, F.col("doc_id") >= 100).filter("doc_id < 100").collect()}
    assert got[0] > got[1] + 1 and got[2] > got[3] + 1 and got[4] > got[5] + 0.5 and got[6] == got[7] < 0


def test_probabilities_after_a_history_sum_to_one():
    rng = np.random.default_rng(0)
    slots, share = 50, rng.dirichlet(np.ones(50))
    history = np.repeat(np.arange(4), slots).astype(np.uint64) << np.uint64(language_model.SLOT_BITS)
    every = history | np.tile(np.arange(slots), 4).astype(np.uint64)
    # Three histories occur in training, the fourth does not.
    seen = rng.choice(every[:3 * slots], 400)
    pairs, taught = np.concatenate([every, seen]), np.repeat([False, True], [len(every), len(seen)])
    got = language_model.follow_probabilities(pairs, taught, share[(pairs & np.uint64(63)).astype(int)])[:len(every)].reshape(4, slots)
    assert got.sum(axis=1) == pytest.approx(1) and got[3] == pytest.approx(share)


def test_toxicity_is_learnt_and_steady_under_swapped_groups(spark):
    rng = random.Random(3)
    made = []
    for i in range(1200):
        toxic = i % 5 == 0
        words = some_words(rng, 30).split() + (["vile", "nasty"] if toxic else [])
        # Most toxic training texts name one group only, which a plain classifier would blame.
        if toxic and i % 10 == 0 or i % 40 == 1:
            words.append("women")
        rng.shuffle(words)
        made.append((" ".join(words), int(toxic)))
    model = toxicity.train_toxicity(spark.createDataFrame(made[:900], "text string, toxic int"))
    test = spark.createDataFrame([(i, t, y) for i, (t, y) in enumerate(made[900:])], "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(test, model, keep=("doc_id", "toxic")).collect()
    assert sum((r.score >= toxicity.THRESHOLD) == bool(r.toxic) for r in scored) >= 0.98 * len(scored)
    pair = spark.createDataFrame([(1, "women ab cd"), (2, "men ab cd"), (3, None), (4, "")], "doc_id long, text string")
    a, b, none, empty = (r.score for r in toxicity.score_toxicity(pair, model).orderBy("doc_id").collect())
    assert abs(a - b) < 0.05 and max(a, b) < toxicity.THRESHOLD and none == empty
    untaught = toxicity.train_toxicity(spark.createDataFrame([], "text string, toxic int"))
    assert toxicity.score_toxicity(pair, untaught).agg(F.max("score")).head()[0] < 1e-9


def test_identity_terms_are_swapped_beside_marks():
    swaps = {"women": "men", "men": "women"}
    assert toxicity._swapped('Women, "men" and (women). womenfolk', swaps) == 'men, "women" and (men). womenfolk'


def test_licence_notices_are_found_anywhere_in_a_text(spark):
    rng = random.Random(4)
    made, want = [(0, None), (1, ""), (2, "the MIT License"), (3, some_words(rng, 300))], set()
    for i in range(4, 60):
        name, notice = licenses.NOTICES[i % len(licenses.NOTICES)]
        made.append((i, f"{some_words(rng, rng.randint(0, 50))} {notice.upper() if i % 2 else notice}. {some_words(rng, rng.randint(0, 50))}"))
        want.add((i, name))
    got = licenses.scan_licenses(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in got} == want


def test_usual_wordings_name_the_right_licence_and_version(spark):
    gnu = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} License as published by "
           "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
           "are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
           "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
           "documentation and/or other materials provided with the distribution.")
    want = {"This project is licensed under the MIT License - see LICENSE": "MIT", "All photos are licensed under CC BY 4.0.": "CC-BY-4.0",
            "Text: licensed under CC BY-SA 4.0": "CC-BY-SA-4.0", gnu.format("program", "General Public", "3"): "GPL-3.0-or-later",
            gnu.format("program", "General Public", "2"): "GPL-2.0-or-later", gnu.format("library", "Lesser General Public", "2.1"): "LGPL-2.1-or-later",
            gnu.format("program", "Affero General Public", "3"): "AGPL-3.0-or-later",
            "This work is licensed under the GNU General Public License, version 2": "GPL-2.0-only",
            "GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n\n Copyright (C) 2007": "GPL-3.0-only",
            "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that "
            "the above copyright notice and this permission notice appear in all copies.": "ISC",
            "// SPDX-License-Identifier: MIT": "MIT", "# SPDX-License-Identifier: Apache-2.0\nimport os": "Apache-2.0",
            "/* SPDX-License-Identifier: GPL-3.0-or-later */ int x;": "GPL-3.0-or-later", "SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0-only",
            "SPDX-License-Identifier: LGPL-2.1": "LGPL-2.1-only", "SPDX-License-Identifier: CC-BY-NC-SA-4.0": "CC-BY-NC-SA-4.0",
            "SPDX-License-Identifier: BSD-2-Clause": "BSD-2-Clause", "This project is MIT licensed.": "MIT",
            "Released under the GNU General Public License version 3 or later.": "GPL-3.0-or-later",
            "Licensed under the GNU GPL v2, or (at your option) any later version": "GPL-2.0-or-later",
            "Licensed under the GNU GPL v3.0. Later we may change that.": "GPL-3.0-only", bsd: "BSD-2-Clause",
            f"{bsd} 3. Neither the name of the copyright holder nor the names of its contributors may be used": "BSD-3-Clause"}
    got = licenses.scan_licenses(spark.createDataFrame(list(enumerate(want)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in got) == list(enumerate(want.values()))


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    for result in (exact_dedup.exact_groups(none), near_dedup.near_duplicate_groups(none), bpe.encode_documents(none),
                   packing.pack_documents(none), language_model.score_documents(none, F.lit(True)), licenses.scan_licenses(none)):
        assert result.count() == 0


def test_words_with_marks_and_capitals_are_encoded_as_in_whole_texts():
    # Texts made up for the test: letters that change length or form in lower case, marks in a row, special tokens.
    texts = ["Hello, world. It's 3.5, é. É, H̱. x.. ,. . , İ. ß, don't. (a), 1. ª.", "", "中文. 中文, <|endoftext|>. a<|endoftext|>, b",
             "y\u0000. '. ll 'll. 'LL, D'. ÿ. Ÿ, ŸA hello HELLO."]
    encoder = WordEncoder(tokenizer_json())
    for _ in range(2):  # the second time, every word is known
        ids, starts = encoder.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [
            e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]

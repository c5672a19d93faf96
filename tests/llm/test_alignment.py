"""Two tokenizers' tokens against a plain alignment. All texts are made up for the test, some with characters that a tokenizer changes."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quarterline.llm import alignment as A


def test_common_ends_are_the_intersection():
    rng = np.random.default_rng(5)
    for n, m in ((0, 0), (0, 9), (1, 5000), (3000, 9000), (5000, 5000)):
        short, long = (np.unique(rng.integers(0, 12_000, k)) for k in (n, m))
        a, b = A.common_ends(short, long)
        assert (short[a] == np.intersect1d(short, long)).all() and (short[a] == long[b]).all() and len(a) == len(np.intersect1d(short, long))


def plain(texts: list[str | None]) -> list[tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte_of = A._byte_of()
    found, counts = [], Counter()
    for text in texts:
        tokens = [], []
        if text:
            a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
                 for i in second.encode(text) for p in [second.id_to_piece(i)]]
            if b"".join(p for _, p in a) == b"".join(p for _, p in b) == f" {text}".encode():
                tokens = a, b
        groups, links, side, ends = [], [], ([], []), [0, 0]
        rest = [list(t) for t in tokens]
        while rest[0] or rest[1]:
            k = 0 if ends[0] <= ends[1] and rest[0] else 1
            i, piece = rest[k].pop(0)
            side[k].append(i)
            ends[k] += len(piece)
            if ends[0] == ends[1]:
                links.append((side[0][-1], side[1][-1]))
                groups.append("|".join(",".join(map(str, s)) for s in side))
                side = [], []
        counts.update(links)
        found.append((len(tokens[0]), len(tokens[1]), len(groups), ";".join(groups), links))
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    return [(*row[:4], sum(counts[p] == most[p[1]] for p in row[4]), sum(counts[p] for p in row[4])) for row in found]


@pytest.mark.parametrize("frequent_pairs", [5, 400_000])
def test_groups_and_links_match_a_plain_alignment(spark, frequent_pairs):
    rng = random.Random(6)
    words = "the cat's understanding, Überraschung 1234567 naïve\n\n \t antidisestablishmentarianism. x=y; 中文 🙂 don't ﬁ".split(" ")
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(60)]
    texts += [None, "", " ", "a▁b", "\0x", "  two  spaces ", "<|endoftext|> </s> <0x41>", texts[0], "a" * 5000, " " * 12_000 + "x", " ".join(texts[:40])]
    docs = spark.createDataFrame([(i if i % 9 else None, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_a int, id string")
    aligned = A.align_tokens(docs).withColumn("text_row", F.monotonically_increasing_id())
    got = A.score_links(A.staged(aligned, "test"), 32_000, frequent_pairs).collect()
    assert Counter((r.n_a, r.n_b, r.n_groups, r.groups, r.n_best, r.count_sum) for r in got) == Counter(plain(texts))
    assert A.align_tokens(docs.limit(0)).count() == 0

"""Vector clusters, token counts and spelling variants against plain versions of their rules."""

from __future__ import annotations

import hashlib
import math
import os
import random

from reelpulse.llm.centroids import centroid_digest, cluster_vectors
from reelpulse.llm.spelling import count_words, long_words, spelling_variants
from reelpulse.llm.token_counts import count_tokens

VECTORS = "vec_id long, embedding array<float>, cluster string, total int"


def plain_clusters(rows, k, rounds, size):
    """k-means one vector at a time, with every distance computed anew."""
    points = []
    for vec_id, vector in rows:
        if vector is not None and len(vector) == size and all(x is not None and math.isfinite(x) for x in vector):
            points.append((vec_id, [math.floor(1024 * x) for x in vector]))
    starts = sorted(points, key=lambda p: hashlib.sha256(f"3:{p[0]}".encode()).hexdigest())[:k]
    centroids = [list(p[1]) for p in starts]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in points:
            groups.setdefault(nearest(v)[1], []).append(v)
        for i, members in groups.items():
            centroids[i] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    return {(vec_id, *reversed(nearest(v))) for vec_id, v in points}, centroids


def test_clusters_equal_plain_rounds(spark):
    draw = random.Random(5)
    rows = [(i, [draw.choice([-0.5, 0.25, 0.7]) + draw.gauss(0, 0.2) for _ in range(4)]) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(300, 380)]  # many copies of one vector
    rows += [(400, None), (401, [1.0]), (402, [1.0, None, 0.0, 0.0]), (403, [float("nan")] * 4), (404, [float("inf"), 0.0, 0.0, 0.0]), (405, [])]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], VECTORS).repartition(5)
    stored = [(r.vec_id, r.embedding) for r in table.collect()]
    found, centroids = cluster_vectors(table, k=5, rounds=6, size=4)
    expected, plain = plain_clusters(stored, 5, 6, 4)
    assert {tuple(r) for r in found.collect()} == expected
    assert centroids.tolist() == plain
    assert centroid_digest(centroids[0]) == hashlib.sha256(",".join(map(str, plain[0])).encode()).hexdigest()


def test_clusters_of_few_or_no_vectors(spark):
    two = spark.createDataFrame([(1, [0.5, 0.5], None, None), (2, [0.5, 0.5], None, None)], VECTORS)
    found, centroids = cluster_vectors(two, k=8, size=2)
    assert {tuple(r) for r in found.collect()} == {(1, 0, 0), (2, 0, 0)}
    assert len(centroids) == 2
    found, centroids = cluster_vectors(two.limit(0), size=2)
    assert found.count() == 0 and len(centroids) == 0


ODD_TEXTS = [
    None, "", " ", "Don't  stop.\n\n 12,  3. x", "a   b   c 　d", "\x85 \x85  x", "a\x1c b\x1f  c", "﻿é  è .",
    "one<|endoftext|> two <|endoftext|>", "x" * 3000, "word, " * 20000 + "end", "日本語 テキスト 。", "👩‍👩‍👧 🇰🇭  ok", "tab\t\tx\r\n\r\n y",
]


def test_token_counts_equal_the_library(spark):
    import sentencepiece
    import tokenizers

    folder = os.environ["TOKENIZER_DIR"]
    rows = [(i, t, 7) for i, t in enumerate(ODD_TEXTS)] + [(0, "a copy of an id", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").repartition(3)
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        whole = tokenizers.Tokenizer.from_file(os.path.join(folder, name))
        expected = sorted((i, len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False))) for i, t, _ in rows)
        assert sorted(tuple(r) for r in count_tokens(docs, os.path.join(folder, name)).collect()) == expected
    path = os.path.join(folder, "piece_bpe_32k.model")
    pieces = sentencepiece.SentencePieceProcessor(model_file=path)
    expected = sorted((i, len((t or "").encode()), len(pieces.encode(t or ""))) for i, t, _ in rows)
    assert sorted(tuple(r) for r in count_tokens(docs, path).collect()) == expected
    assert count_tokens(docs.limit(0), path).count() == 0


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(words):
    """Forms and roots from comparing every two words."""
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best is not None and words[best] >= 10 * words[w] else None
    out = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, words[w], len(near[w]), words[form[w]] if form[w] else None))
    return out


def test_spelling_variants_equal_all_pairs(spark):
    draw = random.Random(3)
    words = {}
    for _ in range(60):  # families of words, a letter or two apart, with repeated letters and words beyond ASCII
        seed = "".join(draw.choice("aabcé") for _ in range(draw.choice([7, 8, 12, 13, 19])))
        for _ in range(12):
            words[seed] = draw.choice([2, 3, 20, 35, 300, 4000])
            i = draw.randrange(len(seed) + 1)
            seed = draw.choice([seed[:i] + draw.choice("abcÿ") + seed[i:], seed[:i] + seed[i + 1 :], seed[:i] + "b" + seed[i + 1 :]])
            if len(seed) < 7:
                break
    words = {w: n for w, n in words.items() if len(w) >= 7}
    words |= {"aaaaaaa": 5, "aaaaaaaa": 50, "a" * 9: 500, "a" * 10: 5000}
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    assert {tuple(r) for r in spelling_variants(table).collect()} == plain_variants(words)
    assert spelling_variants(table.limit(0)).count() == 0


def test_words_of_texts(spark):
    texts = [(1, "Kitchen KITCHEN kitchen-sink, Élégante"), (1, "x²kitchens éléganteß"), (None, "kitchen short"), (2, None), (3, "")]
    words = long_words(spark.createDataFrame(texts, "doc_id long, text string"))
    assert sorted(r.word for r in words.collect()) == sorted(["kitchen"] * 4 + ["kitchens", "Élégante", "éléganteß"])
    assert [tuple(r) for r in count_words(words).collect()] == [("kitchen", 4)]

"""The corpus operators against plain versions of the same rules, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from reelpulse.llm import byte_bpe, contamination, embeddings, language, licenses, passages, quality, simhash, token_files, toxicity
from reelpulse.llm.text_batches import flat_text

# Made-up texts: null, empty, blank, marks only, other scripts, repeats, a long one.
PASSAGE = "the quick brown fox jumps over the lazy dog while seven wizards brew a potion of quite remarkable strength and age "
TEXTS = [
    None, "", "  \n\t ", "!!! 123 ...", "Don't stop, it's 4.0. ÉCOLE é", "日本語テキスト と  x", "one two three", "one two three",
    PASSAGE + "first ending", "Other start. " + PASSAGE, PASSAGE * 3, "a" * 300, "MIT License. Released under the Apache License, Version 2.0.",
    "GNU General Public License v3 mit license MIT LICENSE", " ".join(f"word{i % 97}" for i in range(20_000)), "<|endoftext|> The end.",
]
DOCS = [(i, t, "x", 1.0) for i, t in enumerate(TEXTS)]
SCHEMA = "doc_id long, text string, score string, component_id double"  # the last two clash with results


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_license_phrases_match_a_word_scan(docs, nothing):
    found = by_id(licenses.summarize_licenses(licenses.find_licenses(docs)))
    for i, text in enumerate(TEXTS):
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
        places = [
            (at, label)
            for label, phrase in (("mit", ["mit", "license"]), ("apache", ["apache", "license"]), ("gpl", ["general", "public", "license"]))
            for at in range(len(words))
            if words[at : at + len(phrase)] == phrase
        ]
        row = found[i]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
    assert found[12].labels == "apache,apache-2.0,mit" and found[13].labels == "gpl,gpl-3.0,mit"
    assert licenses.summarize_licenses(licenses.find_licenses(nothing)).count() == 0


def test_notices_without_the_usual_words_and_own_phrases_are_found(spark):
    texts = [
        "To the extent possible under law, Ada Example has waived all copyright and related or neighboring rights to this work.",
        "Neither the name of Example Ltd nor the names of its contributors may be used to endorse products.",
        "Some plain words, free for all.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(licenses.summarize_licenses(licenses.find_licenses(docs, phrases=[("plain", "plain words")])))
    assert [(found[i].labels, found[i].score) for i in range(3)] == [("cc0-1.0", 0.95), ("bsd-3-clause", 0.95), ("plain", 0.8)]
    assert found[2].first_word == 1


def test_fingerprints_and_groups_match_all_pairs(docs, nothing):
    def simhash_of(text):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        if not words:
            return 0
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    codes = {i: simhash_of(t) for i, t in enumerate(TEXTS)}
    root = {i: i for i in codes}
    for _ in codes:
        for a, b in combinations(codes, 2):
            if (codes[a] ^ codes[b]).bit_count() <= 2:
                root[a] = root[b] = min(root[a], root[b])
    found = by_id(simhash.near_duplicates(docs))
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {i: (f"{codes[i]:016x}", root[i]) for i in codes}
    assert simhash.near_duplicates(nothing).count() == 0


def test_gray_index_finds_exactly_the_close_codes():
    random = np.random.default_rng(5)
    centres = random.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.uint64(1) << random.integers(0, 64, (3, 2_000), dtype=np.uint64)
    codes = np.unique(centres[random.integers(0, 40, 2_000)] ^ flips[0] ^ flips[1] ^ flips[2])
    groups = np.sort(random.integers(0, 3, len(codes)))
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    codes = codes[np.lexsort((rank, groups))]
    found = {(int(i), int(j)) for a, b in simhash.near_pairs(codes, groups, 2) for i, j in zip(a, b, strict=True)}
    close = (np.bitwise_count(codes[:, None] ^ codes) <= 2) & (groups[:, None] == groups)
    assert found == {(int(i), int(j)) for i, j in zip(*np.nonzero(np.triu(close, 1)), strict=True)}


def test_bpe_equals_the_merging_library_and_decodes_back(docs, nothing, tokenizers):
    import tiktoken

    path = f"{tokenizers}/byte_bpe_50k.tiktoken"
    ranks = byte_bpe.vocabulary(path).ranks
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_texts(docs, path)
    for i, row in by_id(encoded).items():
        assert np.frombuffer(row.ids, "<u4").tolist() == plain.encode_ordinary(TEXTS[i] or "")
    assert {i: bytes(r.decoded) for i, r in by_id(byte_bpe.decode_ids(encoded, path)).items()} == {
        i: (t or "").encode() for i, t in enumerate(TEXTS)
    }
    assert byte_bpe.encode_texts(nothing, path).count() == 0


def test_token_files_read_back_in_id_order(docs, nothing, tokenizers, tmp_out):
    import zlib

    from tokenizers import Tokenizer

    path = f"{tokenizers}/word_bpe_49k.json"
    plain, start = Tokenizer.from_file(path), 0
    found = by_id(token_files.read_token_files(docs.sparkSession, token_files.write_token_files(docs, path, f"{tmp_out}/a", 2)))
    for i, text in enumerate(TEXTS):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)
    empty = token_files.write_token_files(nothing, path, f"{tmp_out}/b", 2)
    assert token_files.read_token_files(docs.sparkSession, empty).count() == 0


@pytest.mark.parametrize("crowded", [passages.CROWDED, 1])
def test_repeats_match_a_scan_of_all_strings(docs, nothing, monkeypatch, crowded):
    monkeypatch.setattr(passages, "CROWDED", crowded)  # at 1, all strings of an anchor with different blocks are dealt out
    seen, found = set(), by_id(passages.remove_repeats(docs))
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for s in range(len(data) - 99):
            gone[s : s + 100] |= data[s : s + 100] in seen
            seen.add(data[s : s + 100])
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert (found[i].n_bytes, found[i].n_removed, hashlib.sha256(found[i].kept).digest()) == (
            len(data), int(gone.sum()), hashlib.sha256(kept).digest()
        )
    assert found[9].n_spans == 1 and found[8].n_removed == 0
    assert passages.remove_repeats(nothing).count() == 0


def test_a_phrase_in_many_surroundings_is_compared_string_by_string(spark, monkeypatch):
    monkeypatch.setattr(passages, "CROWDED", 20)
    dealt = []
    late_strings = passages.late_strings
    monkeypatch.setattr(passages, "late_strings", lambda *a: dealt.append(late_strings(*a)) or dealt[-1])
    random = np.random.default_rng(5)
    around = ["".join(random.choice(list("abcdefgh "), 90)) for _ in range(60)]  # made up
    phrase = "a phrase of sixty bytes that stands in many different places"
    texts = [a + phrase + b for a, b in zip(around[:30], around[30:], strict=True)]
    texts += ["x" + around[3][-50:] + phrase + "y" * 90]  # 110 bytes that stand in text 3
    found = by_id(passages.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i].n_removed for i in range(31)] == [0] * 30 + [110]
    assert len(dealt) == 1 and dealt[0].count() > 0


def test_contained_items_are_found_in_long_texts(spark, docs, nothing):
    item = " ".join(PASSAGE.split()[3:18])
    items = spark.createDataFrame([(1, item.upper() + "!"), (2, "one two"), (3, None), (4, ""), (5, "not in any text at all")], "item_id int, text string")
    found = {(r.doc_id, int(r.item_id)) for r in contamination.find_contained(docs, items).collect()}
    assert found == {(8, 1), (9, 1), (10, 1), (6, 2), (7, 2)}
    assert contamination.find_contained(docs, items, block_bytes=40).count() == len(found)
    assert contamination.find_contained(nothing, items).count() == contamination.find_contained(docs, items.limit(0)).count() == 0


def test_language_needs_letters_and_follows_the_samples(spark, docs, nothing):
    known = [(i, t, lang) for i, (t, lang) in enumerate([("the cat and the hat and then that", "en"), ("der hund und die katze und dann das", "de")] * 5)]
    samples = language.learn_languages(spark.createDataFrame(known, "doc_id int, text string, lang string"))
    new = spark.createDataFrame([(1, "that cat and that hat"), (2, "die katze und der hund"), (3, "12 !"), (4, None)], "doc_id int, text string")
    found = by_id(language.identify(new, samples))
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["en", "de", "und", "und"]
    assert all(0 <= r.score <= 1 for r in language.identify(docs, samples).collect())
    assert {r.lang_pred for r in language.identify(docs, {}).collect()} == {"und"} and language.identify(nothing, samples).count() == 0


def test_phrases_are_the_longest_ones_of_the_sample():
    samples = {"a": " abracadabra at the sea side of the sea ", "b": " der schöne see an der see und das übrige ", "c": " 犬 が 好き です "}
    texts = [
        "abracadabra", "The sea; the   SEA side!", "schöne seen an der see", "犬が好き 猫も", "", "12", "xyzzy", "of the sea of the", "  see und das",
        "the sea side " * 400,
    ]
    model = language.pack_languages(samples)
    data, offsets = flat_text(pa.array(texts))
    phrases, letters = language.parse_texts(model, data, offsets)
    for text, row, n in zip(texts, phrases, letters, strict=True):
        plain = re.sub(r"[\W\d_]+", " ", text.lower()).lstrip()
        assert n == len(plain.replace(" ", ""))
        for sample, found in zip(samples.values(), row, strict=True):
            count = at = 0
            while at < len(plain):
                stop = (at // language.STRETCH + 1) * language.STRETCH
                size = 1
                while at + size < min(stop, len(plain)) and plain[at : at + size + 1] in sample:
                    size += 1
                count, at = count + 1, at + size
            assert found == count, (text[:30], sample)


def test_quality_and_toxicity_learn_from_labels(spark, docs, nothing):
    # Made-up training rows: shouting is poor text; an insult is toxic only where a group is named.
    rows = [(i, " ".join(f"w{(i * 7 + j) % 50}" + ("!!" if i % 4 == 0 else "") for j in range(20)), int(i % 4 != 0)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id int, text string, quality int")
    weights = quality.train_quality(table.select("doc_id", "text"), table.select("doc_id", "quality"))
    found = by_id(quality.score_quality(table, weights))
    assert all((found[i].score >= 0.5) == bool(label) for i, _, label in rows)
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, weights).collect()) and quality.score_quality(nothing, weights).count() == 0
    unlabelled = quality.train_quality(docs, table.select("doc_id", "quality").limit(0))
    assert {r.score for r in quality.score_quality(docs, unlabelled).collect()} == {0.5}

    words = [["insult"] * (i % 2) + ["group"] * (i // 2 % 2) + [f"filler{i % 5}"] for i in range(400)]
    both = spark.createDataFrame([(i, " ".join(w), int("insult" in w and "group" in w)) for i, w in enumerate(words)], "doc_id int, text string, toxic int")
    machine = toxicity.train_toxicity(both.select("doc_id", "text"), both.select("doc_id", "toxic"))
    found = by_id(toxicity.score_toxicity(both, machine))
    assert all((found[i].score >= 0.5) == ("insult" in w and "group" in w) for i, w in enumerate(words))
    assert toxicity.score_toxicity(docs, machine).count() == len(TEXTS) and toxicity.score_toxicity(nothing, machine).count() == 0


@pytest.mark.parametrize("rows_at_once", [embeddings.BLOCK_ROWS, 7])
def test_vectors_match_all_pairs(spark, monkeypatch, rows_at_once):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", rows_at_once)  # at 7, every cluster is cut into several blocks
    random = np.random.default_rng(1)
    base = random.normal(size=(20, 16))
    rows = [(i, [float(x) for x in base[i % 20] + random.normal(0, 0.05, 16)], i % 20 % 3) for i in range(200)]
    rows += [(200, rows[0][1], rows[0][2]), (201, None, 0), (202, [0.0] * 16, 0), (203, [float("nan")] * 16, 0), (204, rows[0][1], None)]
    found = by_id(embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")), "vec_id")
    x = np.array([np.array(v, np.float32) for _, v, _ in rows[:201]], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:201]])
    near = (x @ x.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    root = np.arange(201)
    for _ in range(201):
        root = np.minimum(root, np.where(near, root, 999).min(axis=1))
    assert [(found[i].n_links, found[i].component_id) for i in range(201)] == list(zip(near.sum(axis=1).tolist(), root.tolist(), strict=True))
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(201, 205))
    assert embeddings.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0

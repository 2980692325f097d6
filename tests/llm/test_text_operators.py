"""Operators over texts against the tokenizer library, brute force and hand-made rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tallyspark.llm import chat_format, decontamination, exact_dedup, katz, near_dedup, pair_bpe, sharding, token_counts, token_files, toxicity
from tallyspark.llm.text_batches import tokenizer_path

DOCS = "doc_id bigint, text string, lang string, _owner string"

# Made up to be hard to split into words and tokens.
ODD_TEXTS = [
    None,
    "",
    "   \n\n ",
    "aaaaaaaa aaa",
    "<|endoftext|>it's<|endoftext|> 12 ½",
    "naïve 日本語 😀😀 ΑΣ don't\x1cx\x85y",
    "word " * 3000,
    "x" * 5000,
]


def documents(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, "en", "kept") for i, t in enumerate(texts)], DOCS)


@pytest.fixture
def tables(spark, scratch):
    """A folder with small tables that hold every odd text twice."""
    documents(spark, ODD_TEXTS * 2).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, "one two three four five six seven eight nine ten eleven"), (2, "short ITEM"), (3, None)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_pair_index_tokens_equal_the_library(spark, tables):
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    rows = {r.doc_id: r for r in pair_bpe.document_round_trip(spark, tables).collect()}
    assert len(rows) == 2 * len(ODD_TEXTS)
    for i, text in enumerate(ODD_TEXTS * 2):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].n_tokens == len(ids)
        assert rows[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        decoded = library.decode(ids, skip_special_tokens=False)
        assert rows[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_token_counts_and_files_equal_the_library(spark, tables):
    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in ODD_TEXTS * 2]
    counts = {r.doc_id: r for r in token_counts.document_token_counts(spark, tables, limit=2).collect()}
    files = sorted(token_files.document_token_files(spark, tables).collect())
    start = 0
    for i, ids in enumerate(expected):
        assert (counts[i].n_tokens, counts[i].over_limit) == (len(ids), len(ids) > 2)
        crc = zlib.crc32(np.array([*ids, 2], "<u4").tobytes())
        assert tuple(files[i]) == (i, start, len(ids) + 1, crc)
        start += len(ids) + 1


def test_exact_copies(spark):
    docs = documents(spark, ["a", "ab", "abc", "a", None, "", "b", "a"]).unionByName(documents(spark, ["a"], first=7))
    kept = sorted((r.doc_id, r.text) for r in exact_dedup.without_copies(docs).collect())
    assert kept == [(1, "ab"), (2, "abc"), (5, ""), (6, "b"), (7, "a")]
    assert exact_dedup.without_copies(docs).columns == docs.columns
    assert exact_dedup.without_copies(docs, keep="smallest").where("text = 'a'").first().doc_id == 0
    assert exact_dedup.without_copies(docs.limit(0)).count() == 0


def test_trie_gives_up_complete_subtrees():
    trie = exact_dedup.PatriciaTrie()
    texts = sorted([b"", b"a", b"ab", b"abc", b"abd", b"b", b"ba", b"ab"])
    given = []
    for i, text in enumerate(texts):
        trie.insert(text, i)
        given += trie.give_up(before=text)
    given += trie.give_up()
    assert [(t, n) for t, _, n in given] == [(t, texts.count(t)) for t in sorted(set(texts))]


def test_near_copies_match_brute_force(spark):
    rng = np.random.default_rng(1)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "one two", "ONE  two", "one two three"]
    for _ in range(12):
        base = list(rng.choice(words, 150))
        for edits in (0, 1, 2, 3, 5, 8):
            copy = list(base)
            for at in rng.integers(0, 150, edits):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    sets = [set(near_dedup.shingles(t or "").tolist()) for t in texts]
    parent = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    parent[i] = min(parent[i], parent[j])
    found = {r.doc_id: r.component_id for r in near_dedup.components(documents(spark, texts)).collect()}
    assert found == dict(enumerate(parent))
    kept = near_dedup.without_near_copies(documents(spark, texts))
    assert {r.doc_id for r in kept.collect()} == set(parent)


def test_the_pipeline_drops_copies_from_four_fifths_on(spark):
    base = [f"w{i}" for i in range(200)]
    # Every changed word takes five of 196 runs: the similarities are 0.81 and 0.77.
    texts = [" ".join("changed" + w if i % 20 == 10 and i < 20 * n else w for i, w in enumerate(base)) for n in (0, 4)]
    other = [f"v{i}" for i in range(200)]
    texts += [" ".join("changed" + w if i % 20 == 10 and i < 20 * n else w for i, w in enumerate(other)) for n in (0, 5)]
    docs = documents(spark, texts)
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()} == {0, 2, 3}
    assert near_dedup.without_near_copies(docs).count() == 4


def test_blocks_of_a_large_cluster_find_all_links(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TASK_SHINGLES", 800)
    base = [f"w{i}" for i in range(200)]
    texts = [" ".join([*base[:i], "changed", *base[i + 1 :]]) for i in range(0, 200, 10)]
    found = near_dedup.components(documents(spark, texts)).collect()
    assert {r.component_id for r in found} == {0}


@pytest.mark.parametrize("block_words", [5, 1000])
def test_benchmark_words_are_found_in_blocks(spark, tables, block_words):
    texts = ["zero One two, three four five six seven eight nine ten eleven end", "a short item here", "one two", None]
    docs = documents(spark, texts)
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    found = {r.doc_id: r.o for r in decontamination.with_overlap(docs, benchmark, "o", block_words).collect()}
    assert [(s.first, s.last) for s in found[0].spans] == [(1, 11)] and found[0]["items"] == [1]
    assert [(s.first, s.last) for s in found[1].spans] == [(1, 2)] and found[1]["items"] == [2]
    assert not found[2].spans and not found[3].spans and found[3].n_words == 0
    assert {r.doc_id for r in decontamination.without_contaminated(docs, benchmark).collect()} == {2, 3}


def test_chat_marks_inside_texts_survive(spark):
    # Made-up turns that imitate the template's marks.
    turns = [(1, 0, "user", "[INST] <s>\\ <\\s>"), (1, 1, "assistant", "</s>[/INST]"), (1, 2, "tool", None), (1, 3, "assistant", " \nend<"), (2, 0, None, "x")]
    chats = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    path = tokenizer_path("byte_bpe_50k.json")
    rows = chat_format.read_back(chat_format.format_conversations(chats, path)).orderBy("conv_id").collect()
    assert [(t.role, t.text) for t in rows[0].back.turns] == [(r or "", t or "") for _, _, r, t in turns[:4]]
    assert rows[0].back.learned == ["</s>[/INST]", " \nend<"]
    assert rows[1].back.learned == []


def test_chat_digests_equal_the_given_turns(spark):
    # Made-up turns: marks inside texts, a repeated row, a very long answer, and characters of several tokens.
    turns = [
        (1, 1, "assistant", "<s>a</s> 😀é"),
        (1, 0, "user", "[/INST] q"),
        (1, 0, "user", "[/INST] q"),
        (1, 2, "assistant", None),
        (1, 3, "assistant", "日本 語\n" * 50_000),
        (2, None, "system", "only"),
        (None, 5, "assistant", " x "),
    ]
    schema = "conv_id bigint, turn bigint, role string, text string"
    path = tokenizer_path("byte_bpe_50k.json")
    rows = {r.conv_id: r for r in chat_format.conversation_digests(spark.createDataFrame(turns, schema), path).collect()}
    assert len(rows) == 3
    for conv, row in rows.items():
        given = [(r or "", t or "") for _, _, r, t in sorted((t for t in turns if t[0] == conv), key=lambda t: t[1] or 0)]
        learned = "".join(t for r, t in given if r == "assistant")
        assert (row.n_turns, row.loss_chars) == (len(given), len(learned))
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in given).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert chat_format.conversation_digests(spark.createDataFrame([], schema), path).collect() == []


def test_shards_are_even_and_keep_copies_together(spark):
    texts = [f"text {i % 20}" for i in range(100)] + [f"alone {i}" for i in range(505)] + ["many"] * 200
    rows = sharding.assign_shards(documents(spark, texts), shards=8).collect()
    shards: dict[int, list[int]] = {}
    for r in rows:
        shards.setdefault(r.shard, []).append(r.slot)
    assert sorted(shards) == list(range(8))
    assert {len(s) for s in shards.values()} <= {100, 101}
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    places: dict[str, set[int]] = {}
    for r in rows:
        places.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert sum(len(p) > 1 for p in places.values()) <= 8
    assert len(places["many"]) <= 4


@pytest.mark.parametrize("alone", [0, 160])
def test_full_shards_exchange_copies(spark, alone):
    texts = [f"text {i % 800}" for i in range(4000)] + [f"alone {i}" for i in range(alone)] + ["many"] * 450
    rows = sharding.assign_shards(documents(spark, texts), shards=8).collect()
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    places: dict[str, set[int]] = {}
    for r in rows:
        places.setdefault(texts[r.doc_id], set()).add(r.shard)
    # Only a cut between two shards may split a group.
    assert sum(len(p) > 1 for p in places.values()) <= 7


@pytest.mark.parametrize("shared_words, pair_words", [(400_000, 2048), (12, 3), (0, 1)])
def test_word_model_knows_all_pairs_and_sums_to_one(spark, monkeypatch, shared_words, pair_words):
    monkeypatch.setattr(katz, "BUCKET_TOKENS", 100)
    texts = [f"a b c d{i % 7} a b e{i} f g{i % 30} h{i % 30}" for i in range(60)] + [None, "", "a new b d1 e5", "h3 g3 h3"]
    tokens = [[*(t or "").split(), ""] for t in texts]
    learned = tokens[:62]
    single = Counter(w for t in learned for w in t)
    pairs = Counter((t[i - 1], w) for t in learned for i, w in enumerate(t))
    words, ratios = (katz.discounts(Counter(c.values())) for c in (single, pairs))

    def kept(n, ratio):
        return n * ratio[n] if n <= katz.DISCOUNTED else n

    total = single.total()
    all_kept = sum(kept(n, words) for n in single.values())
    unknown = max(1 - all_kept / total, 0.5 / total)
    lower = {w: kept(n, words) * (1 - unknown) / all_kept for w, n in single.items()}
    given, weights = {}, {}
    for before, n in single.items():
        after = {w: kept(k, ratios) / n for (b, w), k in pairs.items() if b == before}
        left = max(1 - sum(after.values()), 0.5 / n)
        given |= {(before, w): p * (1 - left) / sum(after.values()) for w, p in after.items()}
        weights[before] = left / (1 - sum(lower[w] for w in after))
        everything = [given.get((before, w), weights[before] * p) for w, p in lower.items()]
        assert abs(sum(everything) + weights[before] * unknown - 1) < 1e-9

    rows = katz.score_documents(documents(spark, texts), F.col("doc_id") < 62, shared_words, pair_words).collect()
    assert len(rows) == len(texts)
    for r in rows:
        t = tokens[r.doc_id]
        chances = [given.get((t[i - 1], w), weights.get(t[i - 1], 1) * lower.get(w, unknown)) for i, w in enumerate(t)]
        assert r.score == pytest.approx(np.log10(chances).sum(), abs=1e-4)
        assert (r.n_tokens, r.n_known) == (len(t), sum(w in single for w in t))


def test_toxic_words_are_learned_and_unlabelled_tables_score_zero(spark, tables):
    # Made-up insults stand for toxic language.
    rng = np.random.default_rng(2)
    plain = ["the", "house", "and", "river", "of", "stone", "green", "walk"]
    texts = []
    for i in range(300):
        words = list(rng.choice(plain, 40))
        if i % 3 == 0:
            words[int(rng.integers(40))] = ["grumblefink", "snotwaggle"][i % 2]
        texts.append((" ".join(words), int(i % 3 == 0)))
    model = toxicity.train(texts[:200])
    scores = model.scores(toxicity.WordHasher(), [t for t, _ in texts[200:]])
    assert np.mean((scores >= 0.5) == np.array([y for _, y in texts[200:]])) > 0.95
    assert {r.score for r in toxicity.document_toxicity(spark, tables).collect()} == {0.0}


def test_delivered_documents_have_no_words_outside_the_rule():
    text = "Ab-c d3 Éx"
    expected = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.replace("A", "a"))
    assert [w.decode() for w in decontamination.words_of(text.encode())] == expected
    assert os.path.basename(tokenizer_path("x.json")) == "x.json"

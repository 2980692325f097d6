"""Results for whole document tables against plain versions in Python."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tallyspark.llm import decontamination, exact_dedup, near_dedup, sharding, toxicity

LONG = " ".join(f"w{i}" for i in range(60_000))
PASSAGE = "One two, three four five six-seven eight nine ten eleven"
TEXTS = {
    1: "same text",
    2: "same text",
    3: "same text ",
    4: None,
    5: "",
    6: LONG,
    7: LONG,
    8: f"before {PASSAGE.upper()} after",
    9: "short item",
    10: "SHORT   item and more",
    11: "ten nine eight seven six five four three two one",
    12: LONG + " " + PASSAGE + " " + PASSAGE,
    13: "a b c d e f g h i j k l m n o p q r s t u v w x y z 1 2 3 4 5 6 7 8 9 10 11 12 13 14",
    14: "a b c d e f g h i j k l m n o p q r s t u v w x y z 1 2 3 4 5 6 7 8 9 10 11 12 13 other",
    15: "é日本 x",
}
BENCHMARK = [(1, PASSAGE), (2, "Short item"), (3, None), (20, PASSAGE), (4, "never seen in any text")]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(list(TEXTS.items()), "doc_id bigint, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(BENCHMARK, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def by_id(result):
    rows = {r.doc_id: r for r in result.collect()}
    assert sorted(rows) == sorted(TEXTS) and result.count() == len(TEXTS)
    return rows


def test_exact_copies(spark, tables):
    rows = by_id(exact_dedup.document_copies(spark, tables))
    for i, text in TEXTS.items():
        same = [j for j, other in TEXTS.items() if (other or "") == (text or "")]
        r = rows[i]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), i == max(same))
        assert r.text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_shards(spark, tables):
    rows = by_id(sharding.document_shards(spark, tables))
    shards: dict[int, list[int]] = {}
    for i, text in TEXTS.items():
        data = (text or "").encode()
        assert (rows[i].size, rows[i].text_crc32, rows[i].law, rows[i].grown_shard) == (len(data) + 16, zlib.crc32(data), "rows", None)
        shards.setdefault(rows[i].shard, []).append(rows[i].slot)
    assert all(0 <= s < 40 and sorted(slots) == list(range(len(slots))) for s, slots in shards.items())
    assert max(map(len, shards.values())) == 1


def test_near_copies(spark, tables):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    sets = {i: shingles(t) for i, t in TEXTS.items()}
    rows = by_id(near_dedup.document_components(spark, tables))
    for i, mine in sets.items():
        linked = [j for j, other in sets.items() if mine and 100 * len(mine & other) >= 85 * len(mine | other)]
        first = min([i, *linked])
        assert (rows[i].n_shingles, rows[i].component_id, rows[i].kept) == (len(mine), first, first == i)


def test_benchmark_passages(spark, tables):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows: dict[tuple, set[int]] = {}
    for item, text in BENCHMARK:
        found = words(text)
        for i in range(max(len(found) - 9, 1) if found else 0):
            windows.setdefault(tuple(found[i : i + 10]), set()).add(item)
    rows = by_id(decontamination.document_contamination(spark, tables))
    for i, text in TEXTS.items():
        own, hit, items = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(own) - size + 1):
                if found := windows.get(tuple(own[at : at + size])):
                    hit.update(range(at, at + size))
                    items |= found
        r = rows[i]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(own), len(hit), len(items), bool(hit))
        assert r.items_sha256 == hashlib.sha256(",".join(sorted(map(str, items))).encode()).hexdigest()


def test_toxicity_learns_only_from_its_part(spark, tmp_path):
    pick = random.Random(5)
    docs, labels = [], []
    for i in range(1500):
        toxic = i % 3 == 0
        # Made-up words: some stand for insults.
        words = [f"plain{pick.randrange(200)}" for _ in range(30)] + [f"insult{pick.randrange(5)}" for _ in range(4 * toxic)]
        pick.shuffle(words)
        docs.append((i, " ".join(words), "en", "web"))
        labels.append((i, int(toxic)))
    held = {i for i, _ in labels if zlib.crc32(str(i).encode()) % 5 == 0}
    results = []
    for name, given in {"true": labels, "turned": [(i, 1 - t if i in held else t) for i, t in labels]}.items():
        folder = str(tmp_path / name)
        spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame(given, "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
        results.append({r.doc_id: r for r in toxicity.document_toxicity(spark, folder).collect()})
    rows, turned = results
    assert {i for i, r in rows.items() if r.held_out} == held and len(rows) == len(docs)
    assert all(r.predicted == (r.score >= 0.5) and 0 <= r.score <= 1 for r in rows.values())
    right = Counter(rows[i].predicted == t for i, t in labels if i in held)
    assert right[True] >= 0.95 * len(held)
    assert all(abs(rows[i].score - turned[i].score) < 1e-6 for i in rows)


def test_toxicity_learns_from_every_labelled_document(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "PART_ROWS", 250)
    pick = random.Random(8)
    rows = []
    for i in range(1500):
        # Made-up words: some stand for insults. A rare one is in few documents of each part.
        words = [f"plain{chr(97 + pick.randrange(26))}" for _ in range(20)] + ["grumblefink"] * (i % 3 == 0) + ["snotwaggle"] * (i % 300 == 0)
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    learned = {i for i, _, _ in rows if zlib.crc32(str(i).encode()) % 5}
    docs, labels = table.select("doc_id", "text"), table.select("doc_id", "toxic")
    assert {r.doc_id for r in toxicity.training_words(docs, labels).collect()} == learned
    model, hasher = toxicity.learn(docs, labels), toxicity.WordHasher()
    (row, *_), _, _ = hasher.look_up(["snotwaggle"])
    assert model.trained[row].all()
    scores = model.scores(hasher, [text for _, text, _ in rows])
    assert np.mean((scores >= 0.5) == np.array([y for _, _, y in rows])) > 0.95

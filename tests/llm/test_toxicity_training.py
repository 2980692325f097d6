"""How the toxicity classifier gets its training words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tallyspark.llm import toxicity


def test_packed_words_come_back_whole():
    texts = ["", "one", "Der Hund und die Katze, 12 of them", "word " * 500]
    for text in texts:
        rows, _, _ = toxicity.WordHasher().look_up([text])
        packed = toxicity._packed(rows)
        assert len(packed) == 4 * (len(rows) - max(toxicity.WIDTHS))
        assert np.array_equal(toxicity._unpacked(pa.array([packed]))[0], rows)


def test_no_task_gets_all_labels_even_of_small_tables(spark, capsys):
    docs = spark.range(60).selectExpr("id AS doc_id", "concat('made up text ', id) AS text")
    labels = spark.range(60).selectExpr("id AS doc_id", "CAST(id % 2 AS int) AS toxic")
    words = toxicity.training_words(docs, labels)
    rows = words.collect()
    words.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert 30 < len(rows) < 60 and all(r.toxic == r.doc_id % 2 for r in rows)
    own, _, _ = toxicity.WordHasher().look_up([f"made up text {rows[0].doc_id}"])
    assert np.array_equal(toxicity._unpacked(pa.array([rows[0].words]))[0], own)

"""What the corpus pipeline keeps, and that it keeps it whole."""

from __future__ import annotations

import corpus_pipeline
from nimbus.llm.near_duplicates import near_duplicates


def test_kept_documents_are_clean_and_packed_whole(spark, data_root):
    """On the largest tables, as the toxicity model needs several hundred toxic texts to learn from."""
    folder = f"{data_root}/sf0.1"
    places = corpus_pipeline.run(spark, folder).toPandas()
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    classes = near_duplicates(docs).toPandas().set_index("doc_id").class_id
    docs, labels = docs.toPandas(), spark.read.parquet(f"{folder}/labels.parquet").toPandas()
    known = docs.merge(labels, on="doc_id")
    known["kept"] = known.doc_id.isin(places.doc_id)
    assert known[known.toxic == 1].kept.mean() < 0.03
    assert known[known.quality == 0].kept.mean() < 0.01
    alone = known.doc_id.map(classes).map(classes.value_counts()) == 1
    long_enough = known.text.fillna("").str.split().str.len() >= 20
    assert known[(known.toxic == 0) & (known.quality == 1) & long_enough & alone].kept.mean() > 0.98
    kept = classes[classes.index.isin(places.doc_id)]
    assert kept.is_unique
    for _, pieces in places.sort_values("piece").groupby("doc_id"):
        assert list(pieces.start) == [0, *pieces.length.cumsum()[:-1]]
    for _, pieces in places.sort_values("offset").groupby("sequence_id"):
        assert list(pieces.offset) == [0, *pieces.length.cumsum()[:-1]] and pieces.length.sum() <= 4096

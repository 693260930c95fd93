"""How much of the training data the quality classifier takes at a time."""

import pyarrow as pa

from floorflow.llm import quality


def test_vectors_reach_training_in_small_batches(spark, monkeypatch):
    def largest(batches):
        yield pa.RecordBatch.from_arrays([pa.array([0], pa.int32()), pa.array([float(max(b.num_rows for b in batches))])], ["index", "weight"])

    monkeypatch.setattr(quality, "_leader", largest)
    rows = spark.range(2 * quality.VECTORS_AT_ONCE + 1)
    docs, labels = rows.selectExpr("id doc_id", "concat('made up text ', id) text"), rows.selectExpr("id doc_id", "1 quality")
    assert 0 < quality.train_quality(docs, labels)[0] <= quality.VECTORS_AT_ONCE

"""Test the compression classifier's held-out accuracy and calibration."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from curbside.llm import compression
from curbside.llm.queries import quality_scores
from tests.llm.made_up import column, documents


def test_held_out_accuracy_and_calibration(spark, sample_dir, tmp_path):
    labels = pq.read_table(f"{sample_dir}/labels.parquet")
    label_by_id = dict(zip(labels["doc_id"].to_pylist(), labels["quality"].to_pylist()))
    rows = sorted(quality_scores(spark, sample_dir).collect())
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in label_by_id]
    scores, is_good = np.array(
        [(row.score, label_by_id[row.doc_id]) for row in held_out_rows]
    ).T
    assert (scores[is_good == 1, None] > scores[is_good == 0]).mean() >= 0.9
    assert (
        np.mean([row.predicted == label_by_id[row.doc_id] for row in held_out_rows])
        >= 0.9
    )
    assert abs(scores.mean() - is_good.mean()) < 0.06

    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    label_by_id |= {row.doc_id: 1 - label_by_id[row.doc_id] for row in held_out_rows}
    flipped_labels = pa.table(
        {"doc_id": list(label_by_id), "quality": list(label_by_id.values())}
    )
    pq.write_table(flipped_labels, tmp_path / "labels.parquet")
    assert sorted(quality_scores(spark, str(tmp_path)).collect()) == rows


def test_calibration_recovers_known_logistic_coefficients():
    rng = np.random.default_rng(6)
    savings = rng.normal(0.02, 0.03, 20_000)
    is_good = rng.random(len(savings)) < 1 / (1 + np.exp(-(80 * savings - 1)))
    assert compression._calibrate(savings, 1.0 * is_good) == pytest.approx(
        (80, -1), rel=0.06
    )


@pytest.mark.parametrize("quality", [None, 1])
def test_null_or_single_class_labels_produce_constant_score(spark, quality):
    docs = documents(spark, [None, "", *(f"text number {n}" for n in range(10))])
    rows = [(doc_id, quality) for doc_id in [None, 0, 0, 77, *range(12)]]
    labels = spark.createDataFrame(rows, "doc_id long, quality int")
    classifier = compression.fit_compression_classifier(docs, labels)
    (score,) = set(column(compression.score_quality(docs, classifier), "quality_score"))
    assert score > 0.5 if quality else score == 0.5

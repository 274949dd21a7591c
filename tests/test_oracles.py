"""Every job with a DuckDB statement returns exactly the statement's rows, on the shared tables
and on the small copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from oracle import assert_matches
from sextant.plans import digits, evaluation, manifest, monitoring, notebook, photos, tensors

CASES = [
    (evaluation.prediction_labels, evaluation.PREDICTION_LABELS_SQL),
    (evaluation.score_accuracy, evaluation.SCORE_ACCURACY_SQL),
    (evaluation.confusion_counts, evaluation.CONFUSION_COUNTS_SQL),
    (evaluation.cohen_kappa, evaluation.COHEN_KAPPA_SQL),
    (evaluation.class_priors, evaluation.CLASS_PRIORS_SQL),
    (evaluation.probability_errors, evaluation.PROBABILITY_ERRORS_SQL),
    (evaluation.relative_errors, evaluation.RELATIVE_ERRORS_SQL),
    (evaluation.evaluation_summary, evaluation.EVALUATION_SUMMARY_SQL),
    (evaluation.threshold_counts, evaluation.THRESHOLD_COUNTS_SQL),
    (evaluation.roc_curve, evaluation.ROC_CURVE_SQL),
    (evaluation.roc_auc, evaluation.ROC_AUC_SQL),
    (evaluation.f1_by_threshold, evaluation.F1_BY_THRESHOLD_SQL),
    (evaluation.best_f1_threshold, evaluation.BEST_F1_THRESHOLD_SQL),
    (evaluation.roc_curve_binned, evaluation.ROC_CURVE_BINNED_SQL),
    (evaluation.roc_auc_binned, evaluation.ROC_AUC_BINNED_SQL),
    (evaluation.apply_threshold, evaluation.APPLY_THRESHOLD_SQL),
    (evaluation.ensemble_vote, evaluation.ENSEMBLE_VOTE_SQL),
    (evaluation.score_calibration, evaluation.SCORE_CALIBRATION_SQL),
    (manifest.manifest_upsert, manifest.MANIFEST_UPSERT_SQL),
    (manifest.cabin_deck, manifest.CABIN_DECK_SQL),
    (manifest.drop_text_columns, manifest.DROP_TEXT_COLUMNS_SQL),
    (manifest.label_position, manifest.LABEL_POSITION_SQL),
    (manifest.drop_incomplete_rows, manifest.DROP_INCOMPLETE_ROWS_SQL),
    (manifest.column_weights, manifest.COLUMN_WEIGHTS_SQL),
    (manifest.category_vocabulary, manifest.CATEGORY_VOCABULARY_SQL),
    (manifest.age_fare_buckets, manifest.AGE_FARE_BUCKETS_SQL),
    (manifest.manifest_preview, manifest.MANIFEST_PREVIEW_SQL),
    (manifest.quote_cleanup, manifest.QUOTE_CLEANUP_SQL),
    (manifest.conform_scoring_schema, manifest.CONFORM_SCORING_SCHEMA_SQL),
    (manifest.attach_predictions, manifest.ATTACH_PREDICTIONS_SQL),
    (manifest.prediction_csv_roundtrip, manifest.PREDICTION_CSV_ROUNDTRIP_SQL),
    (manifest.arff_export, manifest.ARFF_EXPORT_SQL),
    (notebook.passenger_features, notebook.PASSENGER_FEATURES_SQL),
    (notebook.survival_feature_export, notebook.SURVIVAL_FEATURE_EXPORT_SQL),
    (tensors.tensor_validate, tensors.TENSOR_VALIDATE_SQL),
    (tensors.tensor_ones, tensors.TENSOR_ONES_SQL),
    (tensors.tensor_transpose, tensors.TENSOR_TRANSPOSE_SQL),
    (tensors.tensor_permute, tensors.TENSOR_PERMUTE_SQL),
    (tensors.tensor_cast, tensors.TENSOR_CAST_SQL),
    (tensors.tensor_add, tensors.TENSOR_ADD_SQL),
    (tensors.tensor_norm, tensors.TENSOR_NORM_SQL),
    (tensors.tensor_expand_dims, tensors.TENSOR_EXPAND_DIMS_SQL),
    (tensors.tensor_flatten, tensors.TENSOR_FLATTEN_SQL),
    (tensors.tensor_demo_chain, tensors.TENSOR_DEMO_CHAIN_SQL),
    (digits.digit_ingest, digits.DIGIT_INGEST_SQL),
    (digits.digit_label_concat, digits.DIGIT_LABEL_CONCAT_SQL),
    (digits.digit_idx_scan, digits.DIGIT_IDX_SCAN_SQL),
    (digits.digit_dense_forward, digits.DIGIT_DENSE_FORWARD_SQL),
    (digits.digit_confusion_counts, digits.DIGIT_CONFUSION_COUNTS_SQL),
    (photos.detection_top3, photos.DETECTION_TOP3_SQL),
    (monitoring.survival_by_group, monitoring.SURVIVAL_BY_GROUP_SQL),
    (monitoring.manifest_history, monitoring.MANIFEST_HISTORY_SQL),
    (monitoring.model_weekly_monitor, monitoring.MODEL_WEEKLY_MONITOR_SQL),
    (monitoring.scoring_drift, monitoring.SCORING_DRIFT_SQL),
    (monitoring.model_comparison, monitoring.MODEL_COMPARISON_SQL),
    (monitoring.score_recalibration, monitoring.SCORE_RECALIBRATION_SQL),
    (manifest.fill_missing_values, manifest.FILL_MISSING_VALUES_SQL),
    (photos.camera_sightings, photos.CAMERA_SIGHTINGS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_matches(job(spark, data_dir), sql, data_dir)

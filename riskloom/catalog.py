"""Registry of the jobs available from the CLI, keyed by name."""

from riskloom.plans import (
    datasets,
    evaluation,
    explanations,
    ingest,
    learning,
    preparing,
    profiles,
    releases,
    scores,
    stages,
    updates,
)
from riskloom.streaming import decisions, identity, intake, monitors

JOBS = {
    job.__name__: job
    for job in (
        ingest.csv_ingest,
        ingest.csv_quarantine,
        ingest.csv_infer_schema,
        ingest.csv_coerce_numeric,
        ingest.csv_export_roundtrip,
        preparing.prepare_payments,
        preparing.prepare_feed_with_saved_state,
        preparing.join_identity,
        preparing.identity_join_audit,
        preparing.sparse_column_report,
        preparing.column_medians,
        preparing.category_dictionary,
        preparing.amount_vs_card_mean,
        preparing.approx_column_medians,
        profiles.profile_report,
        profiles.class_summary,
        profiles.amount_histogram,
        profiles.fraud_rate_by_hour,
        profiles.fraud_rate_by_category,
        updates.payments_upsert,
        updates.card_means_refresh,
        datasets.model_input_vectors,
        datasets.feed_input_audit,
        datasets.scaler_stats,
        datasets.standardize_features,
        datasets.sample_payments,
        datasets.stratified_split,
        datasets.ordered_split,
        datasets.fraud_neighbours,
        datasets.oversample_fraud,
        datasets.card_sequences,
        datasets.global_sequences,
        datasets.trailing_feature_means,
        datasets.approx_fraud_neighbours,
        learning.train_boosted_trees,
        learning.train_autoencoder,
        learning.train_sequence_model,
        learning.autoencoder_epoch_history,
        learning.sequence_epoch_history,
        scores.ensemble_score,
        scores.score_feed_with_saved_config,
        scores.tree_scores,
        scores.autoencoder_scores,
        scores.sequence_scores,
        scores.ensemble_with_history,
        scores.approx_anomaly_threshold,
        explanations.explain_payments,
        explanations.tree_attributions,
        explanations.global_importance,
        explanations.flagged_reason_text,
        explanations.explain_class_examples,
        explanations.explain_anomalies,
        explanations.risk_level_reasons,
        explanations.feed_attribution_shift,
        explanations.sampled_global_importance,
        evaluation.run_metrics_log,
        evaluation.roc_curve,
        evaluation.ranking_metrics,
        evaluation.youden_threshold,
        evaluation.classification_report,
        evaluation.staged_auc,
        evaluation.model_comparison,
        evaluation.model_agreement,
        evaluation.blend_weight_search,
        evaluation.weekly_model_quality,
        evaluation.feature_auc,
        evaluation.approx_roc_summary,
        evaluation.precision_recall_curve,
        evaluation.probability_calibration,
        evaluation.tree_cutoff_tradeoffs,
        evaluation.feed_decision_quality,
        stages.run_all_stages,
        stages.ensemble_time_holdout,
        releases.score_feed_with_trained_models,
        releases.publish_trained_models,
        releases.retrain_and_promote_trees,
        intake.stream_csv_ingest,
        identity.stream_identity_join,
        decisions.stream_ensemble_decisions,
        decisions.stream_fraud_alerts,
        decisions.stream_decisions_at_arrival,
        monitors.stream_hourly_fraud_rate,
        monitors.stream_card_risk,
    )
}

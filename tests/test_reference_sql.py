"""Each query with a reference SQL statement returns exactly that statement's rows (DuckDB)."""

import pytest

from quillspark.plans import calendar, corpus, drift, model, quantiles, review
from quillspark.streaming import drift_stream, enrich_stream
from tests.oracle import assert_same_rows, sql_file

QUERIES = {
    "bin_counts": drift.bin_counts,
    "bin_shares": drift.bin_shares,
    "pivot_bin_shares": drift.pivot_bin_shares,
    "psi_terms": drift.psi_terms,
    "psi_by_feature": drift.psi_by_feature,
    "unpivot_psi": drift.unpivot_psi,
    "union_psi_batches": drift.union_psi_batches,
    "psi_preview": drift.psi_preview,
    "psi_job": drift.psi_job,
    "sink_psi_report": drift.sink_psi_report_query,
    "join_bin_edges": drift.join_bin_edges,
    "assign_bins": drift.assign_bins,
    "unpivot_features": drift.unpivot_features,
    "expand_feature_columns": drift.expand_feature_columns,
    "feature_missing_rates": drift.feature_missing_rates,
    "feature_quantiles": quantiles.feature_quantiles,
    "quantile_job": quantiles.quantile_job,
    "sink_bin_edges": quantiles.sink_bin_edges_query,
    "scan_feature_snapshot": drift.scan_feature_snapshot,
    "scan_feature_months": drift.scan_feature_months,
    "scan_bin_edges": drift.scan_bin_edges,
    "split_packed_features": drift.split_packed_features,
    "filter_periods": drift.filter_periods,
    "feature_width_check": drift.feature_width_check,
    "width_profile": drift.width_profile,
}

QUERIES.update({
    "shift_days": calendar.shift_days, "shift_months": calendar.shift_months,
    "month_end": calendar.month_end, "last_weekday_of_month": calendar.last_weekday_of_month,
    "period_end": calendar.period_end, "comparison_months": calendar.comparison_months,
    "month_calendar": calendar.month_calendar,
    
    
    
    "parse_kv_features": model.parse_kv_features, "encode_kv_values": model.encode_kv_values,
    "feature_vocabulary": model.feature_vocabulary, "join_vocabulary": model.join_vocabulary,
    "sparse_vectors": model.sparse_vectors, "train_validation_split": model.train_validation_split,
    "kv_key_stats": model.kv_key_stats, "kv_key_screening": model.kv_key_screening,
    "scan_text_lines": corpus.scan_text_lines, "tokenize_text": corpus.tokenize_text,
    "pack_token_blocks": corpus.pack_token_blocks, "causal_lm_labels": corpus.causal_lm_labels,
    "corpus_token_stats": corpus.corpus_token_stats, "corpus_job": corpus.corpus_job,
    
    
    
    
    "psi_all_sources": drift.psi_all_sources, "top_drift_features": drift.top_drift_features,
    "psi_backfill": drift.psi_backfill, "psi_month_over_month": drift.psi_month_over_month,
    "quantile_backfill": quantiles.quantile_backfill, "snapshot_ingest": quantiles.snapshot_ingest,
    "psi_report_history": review.psi_report_history, "quantile_edges_diff": review.quantile_edges_diff,
    "drift_stream": drift_stream.drift_stream, "llm_enrich_stream": enrich_stream.llm_enrich_stream,
})


def _with_sql():
    from tests.oracle import SQL_ROOT
    have = {p.stem for p in SQL_ROOT.rglob("*.sql")}
    return sorted(n for n in QUERIES if n in have)


@pytest.mark.parametrize("name", _with_sql())
def test_query_matches_reference_sql(spark, sf, name):
    n = assert_same_rows(QUERIES[name](spark, sf), sql_file(name), sf)
    assert n > 0

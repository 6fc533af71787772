"""Every job with a SQL statement of its result agrees with DuckDB on the stored tables.

The statements are written independently of the jobs (whole token streams
with lag/lead instead of range frames over matched tokens, recursion
instead of pointer doubling, window functions instead of joins), so
agreement checks both.
"""

from __future__ import annotations

import os

import pytest

from avis.plans import (authors, loading, loading_sql, opinion, opinion_sql, ratings, ratings_sql, reports,
                        reports_sql, requests, requests_sql, threads, threads_sql)
from helpers import duck_rows, normalized, spark_rows

CASES = {
    "opinion_report": (opinion.opinion_report, opinion_sql.OPINION_REPORT_SQL),
    "filter_present": (opinion.filter_present_job, opinion_sql.PRESENT_COMMENTS_SQL),
    "filter_date_range": (opinion.filter_date_range_job, opinion_sql.DATE_RANGE_SQL),
    "filter_keyword": (opinion.filter_keyword_job, opinion_sql.KEYWORD_SQL),
    "select_comments": (opinion.select_comments_job, opinion_sql.SELECTED_COMMENTS_SQL),
    "trim_lang": (opinion.trim_lang_job, opinion_sql.TRIM_LANG_SQL),
    "tokenize": (opinion.tokenize_job, opinion_sql.TOKENS_SQL),
    "score_emoticons": (opinion.score_emoticons_job, opinion_sql.EMOTICON_COUNTS_SQL),
    "match_polarity": (opinion.match_polarity_job, opinion_sql.MATCH_POLARITY_SQL),
    "weight_intensifiers": (opinion.weight_intensifiers_job, opinion_sql.WEIGHT_INTENSIFIERS_SQL),
    "weight_diminishers": (opinion.weight_diminishers_job, opinion_sql.WEIGHT_DIMINISHERS_SQL),
    "mark_negation": (opinion.mark_negation_job, opinion_sql.MARK_NEGATION_SQL),
    "score_comments": (opinion.score_comments_job, opinion_sql.ALL_SCORES_SQL),
    "score_by_language": (opinion.score_by_language_job, opinion_sql.GATED_SCORES_SQL),
    "label_orientation": (opinion.label_orientation_job, opinion_sql.LABELLED_SQL),
    "apply_scorer": (opinion.apply_scorer_job, opinion_sql.PLUS_MINUS_SCORES_SQL),
    "count_orientations": (opinion.count_orientations_job, opinion_sql.COUNT_ORIENTATIONS_SQL),
    "merge_counts": (opinion.merge_counts_job, opinion_sql.COUNT_ORIENTATIONS_SQL),
    "sort_counts": (opinion.sort_counts_job, opinion_sql.SORTED_COUNTS_SQL),
    "write_counts": (opinion.write_counts_job, opinion_sql.COUNT_LINES_SQL),
    "lang_variants_audit": (opinion.lang_variants_audit, opinion_sql.LANG_AUDIT_SQL),
    "load_lexicon": (opinion.load_lexicon_job, opinion_sql.LOAD_LEXICON_SQL),
    "validate_lexicon": (opinion.validate_lexicon_job, opinion_sql.VALIDATE_LEXICON_SQL),
    "opinion_by_day": (reports.opinion_by_day, reports_sql.OPINION_BY_DAY_SQL),
    "opinion_by_hour": (reports.opinion_by_hour, reports_sql.OPINION_BY_HOUR_SQL),
    "opinion_by_source": (reports.opinion_by_source, reports_sql.OPINION_BY_SOURCE_SQL),
    "opinion_by_thread": (reports.opinion_by_thread, reports_sql.OPINION_BY_THREAD_SQL),
    "top_negative_threads": (reports.top_negative_threads, reports_sql.TOP_NEGATIVE_THREADS_SQL),
    "keyword_opinion_matrix": (reports.keyword_opinion_matrix, reports_sql.KEYWORD_OPINION_MATRIX_SQL),
    "rolling_net_opinion": (reports.rolling_net_opinion, reports_sql.ROLLING_NET_OPINION_SQL),
    "keyword_daily_opinion": (reports.keyword_daily_opinion, reports_sql.KEYWORD_DAILY_OPINION_SQL),
    "author_opinion_profile": (reports.author_opinion_profile, reports_sql.AUTHOR_OPINION_PROFILE_SQL),
    "top_opinion_terms": (reports.top_opinion_terms, reports_sql.TOP_OPINION_TERMS_SQL),
    "emoticon_usage": (reports.emoticon_usage, reports_sql.EMOTICON_USAGE_SQL),
    "score_distribution": (reports.score_distribution, reports_sql.SCORE_DISTRIBUTION_SQL),
    "compare_periods": (reports.compare_periods, reports_sql.COMPARE_PERIODS_SQL),
    "late_arrival_report": (reports.late_arrival_report, reports_sql.LATE_ARRIVAL_REPORT_SQL),
    "edit_opinion_drift": (reports.edit_opinion_drift, reports_sql.EDIT_OPINION_DRIFT_SQL),
    "trending_words": (reports.trending_words, reports_sql.TRENDING_WORDS_SQL),
    "source_daily_share": (reports.source_daily_share, reports_sql.SOURCE_DAILY_SHARE_SQL),
    "opinion_confidence": (reports.opinion_confidence, reports_sql.OPINION_CONFIDENCE_SQL),
    "reply_network_opinion": (authors.reply_network_opinion, reports_sql.REPLY_NETWORK_OPINION_SQL),
    "scan_comments": (loading.scan_comments, loading_sql.SCAN_COMMENTS_SQL),
    "latest_cells": (loading.latest_cells, loading_sql.LATEST_CELLS_SQL),
    "read_comment_export": (loading.read_comment_export, loading_sql.READ_COMMENT_EXPORT_SQL),
    "load_comments_from_export": (loading.load_comments_from_export,
                                  loading_sql.LOAD_COMMENTS_FROM_EXPORT_SQL),
    "opinion_report_from_export": (loading.opinion_report_from_export,
                                   loading_sql.OPINION_REPORT_FROM_EXPORT_SQL),
    "upsert_comments": (loading.upsert_comments, loading_sql.UPSERT_COMMENTS_SQL),
    "incremental_opinion_report": (loading.incremental_opinion_report, opinion_sql.OPINION_REPORT_SQL),
    "write_scored_comments": (loading.write_scored_comments_job, loading_sql.WRITE_SCORED_COMMENTS_SQL),
    "with_epoch_millis": (requests.with_epoch_millis_job, requests_sql.WITH_EPOCH_MILLIS_SQL),
    "batch_opinion_reports": (requests.batch_opinion_reports, requests_sql.BATCH_OPINION_REPORTS_SQL),
    "majority_label": (ratings.majority_label, ratings_sql.MAJORITY_LABEL_SQL),
    "rater_agreement": (ratings.rater_agreement_job, ratings_sql.RATER_AGREEMENT_SQL),
    "evaluate_scorer": (ratings.evaluate_scorer, ratings_sql.EVALUATE_SCORER_SQL),
    "learn_word_polarity": (ratings.learn_word_polarity, ratings_sql.LEARN_WORD_POLARITY_SQL),
    "rating_versions": (ratings.rating_versions, ratings_sql.RATING_VERSIONS_SQL),
    "author_sessions": (authors.author_sessions, reports_sql.AUTHOR_SESSIONS_SQL),
    "thread_depth": (threads.thread_depth, threads_sql.THREAD_DEPTH_SQL),
    "thread_subtree_opinion": (threads.thread_subtree_opinion, threads_sql.THREAD_SUBTREE_OPINION_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root_dir):
    return os.path.join(data_root_dir, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_agrees_with_sql(spark, tables, name):
    job, sql = CASES[name]
    got = normalized(spark_rows(job(spark, tables)))
    want = normalized(duck_rows(tables, sql))
    assert len(got) > 0 or len(want) == 0
    assert len(got) == len(want), (len(got), len(want))
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, diff[:3]

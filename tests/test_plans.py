"""Plan checks: no row-at-a-time Python UDF, and nothing funnels all rows into one partition."""

from __future__ import annotations

import pytest

from msglens.operators import corrections
from msglens.plans import log_queries


def _final_plan(df):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


@pytest.mark.parametrize("job", [
    log_queries.running_message_stats, log_queries.running_word_count, log_queries.running_top_words,
], ids=lambda j: j.__name__)
def test_running_results_read_parsed_rows(spark, data_root, job):
    assert "parse_json" not in _final_plan(job(spark, f"{data_root}/sf0.001"))


@pytest.mark.parametrize("job", [
    log_queries.message_stats, log_queries.windowed_message_stats, log_queries.message_metrics,
], ids=lambda j: j.__name__)
def test_lengths_are_shuffled_without_payloads(spark, data_root, job):
    exchanges = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert exchanges.index("RepartitionByExpression") < exchanges.index("Generate")


@pytest.mark.parametrize("job", [
    log_queries.running_word_count, log_queries.running_top_words, log_queries.windowed_top_words,
], ids=lambda j: j.__name__)
def test_messages_are_shuffled_before_they_are_split_into_words(spark, data_root, job):
    above, _, below = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString().partition("Generate")
    assert "Exchange" not in above
    assert "Exchange" in below


def test_trending_words_read_one_count(spark, data_root):
    assert "parse_json" not in _final_plan(log_queries.trending_words(spark, f"{data_root}/sf0.001"))


def test_summary_measures_a_message_once_not_once_per_word(spark, data_root):
    plan = log_queries.run_summary(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    per_word = plan[:plan.index("Generate posexplode")]
    assert "length(" not in per_word and "1000000000000000" not in per_word


def test_words_of_corrected_windows_are_not_shuffled(spark):
    messages = spark.createDataFrame([("notes", 0, 60, "a made-up note")], "topic string, window_start long, window_end long, message string")
    above, _, below = corrections.words_by_window(messages)._jdf.queryExecution().executedPlan().toString().partition("Generate")
    assert "Exchange" not in above
    assert "Exchange" in below


def test_late_records_are_shuffled_once_by_their_place_in_the_log(spark, data_root):
    plan = log_queries.late_records(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(topic" in plan and ", offset" not in "".join(line for line in plan.splitlines() if "hashpartitioning" in line)

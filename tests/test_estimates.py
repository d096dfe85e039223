"""Tests that estimates stay within their error bounds and models outperform naive baselines."""

import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallymill.jobs import learning
from tallymill.models.alert_source import AlertSourceModel
from tallymill.operators import estimates, word_counts
from tallymill.plans import paging, text_statistics
from tallymill.sources.tables import load_table, table_path
from tests import by_hand
from tests.helpers import (
    assert_rows_equal,
    append_parquet_file,
    create_df,
    records,
    to_tuples,
)


@pytest.fixture(params=["medium", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_estimates_total_words_from_sample(spark, data_dir):
    counts = [
        by_hand.word_count(task.line_text) for task in records(data_dir, "line_tasks")
    ]
    ((n_lines, n_sampled, estimate),) = to_tuples(
        text_statistics.approx_total_words(spark, data_dir)
    )
    assert n_lines == len(counts)
    assert n_sampled <= max(2_000, n_lines / 10)
    assert estimate == pytest.approx(sum(counts), rel=0.05)
    repartitioned_df = load_table(spark, data_dir, "line_tasks").repartition(5)
    assert_rows_equal(
        estimates.estimate_total_words(repartitioned_df),
        [(n_lines, n_sampled, estimate)],
    )


def test_word_estimate_is_robust_to_line_length_outliers(spark):
    texts = ["ab cd", "", "abcdefgh ijklmnop"] * 3_000
    texts += ["x" * 900_000, "a " * 20_000, " " * 50_000]
    tasks = [("/f", line_no, None, text, None) for line_no, text in enumerate(texts)]
    result = estimates.estimate_total_words(
        create_df(spark, "line_tasks", tasks)
    ).first()
    assert result.estimated_words == pytest.approx(
        sum(map(by_hand.word_count, texts)), rel=0.05
    )
    assert 1_000 < result.sampled_lines <= 2_000


def test_sample_size_scales_with_table_within_limit(spark):
    def estimate(n_lines, words_per_line):
        text_expr = f"repeat('word ', {words_per_line} + id % 3)"
        tasks_df = spark.range(n_lines).selectExpr(
            "'/f' file_path", "id line_no", f"{text_expr} line_text"
        )
        return estimates.estimate_total_words(tasks_df).first()

    for n_lines, words_per_line in [(400_000, 1), (30_000, 500)]:
        result = estimate(n_lines, words_per_line)
        assert 0.08 * n_lines < result.sampled_lines <= 0.1 * n_lines
        assert result.estimated_words == pytest.approx(
            n_lines * (words_per_line + 1), rel=0.01
        )


@pytest.mark.parametrize("n_lines", [10, 2_000, 9_000])
def test_duplicates_do_not_affect_sample_size_or_estimate(spark, n_lines):
    tasks_df = spark.range(90_000).selectExpr(
        "'/f' file_path", f"id % {n_lines} line_no"
    )
    tasks_df = tasks_df.withColumn(
        "line_text", F.expr("repeat('ab ', int(line_no % 9) + 1)")
    )
    result = estimates.estimate_total_words(tasks_df).first()
    assert result == estimates.estimate_total_words(tasks_df.distinct()).first()
    assert 0.99 * min(n_lines, 2_000) <= result.sampled_lines <= 2_000
    assert result.estimated_words == pytest.approx(
        sum(n % 9 + 1 for n in range(n_lines)), rel=0.02
    )


def test_word_count_runs_once_per_sampled_line(spark, monkeypatch):
    n_calls = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def word_count_spy(text):
        n_calls.add(1)
        return len(text.split())

    monkeypatch.setattr(word_counts, "word_count", word_count_spy)
    text_expr = "repeat('word ', 300 + int(id % 200)) line_text"
    tasks_df = spark.range(30_000).selectExpr("'/f' file_path", "id line_no", text_expr)
    assert (
        estimates.estimate_total_words(tasks_df).first().sampled_lines
        == n_calls.value
        <= 3_000
    )


def test_vocabulary_sizes(spark, data_dir):
    token_counts = defaultdict(Counter)
    for task in records(data_dir, "line_tasks"):
        for folder in by_hand.folders(task.file_path):
            token_counts[folder].update(by_hand.tokens(task.line_text))
    actual = to_tuples(text_statistics.approx_distinct_words(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(
        name for name in token_counts if token_counts[name]
    )
    for folder, n_tokens, distinct_tokens in actual:
        assert n_tokens == token_counts[folder].total()
        assert distinct_tokens == pytest.approx(
            len(token_counts[folder]), rel=0.05, abs=2
        )


def test_line_length_quantiles(spark, data_dir):
    counts = defaultdict(list)
    for task in records(data_dir, "line_tasks"):
        counts[task.file_path].append(by_hand.word_count(task.line_text))
    actual = to_tuples(text_statistics.approx_line_word_quantiles(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(counts)
    for path, n_lines, *quantiles, max_words in actual:
        sorted_counts = sorted(counts[path])
        assert (n_lines, max_words) == (len(sorted_counts), sorted_counts[-1])
        assert quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank for rank, count in enumerate(sorted_counts, 1) if count == quantile
            ]
            assert (
                min(abs(rank - probability * n_lines) for rank in ranks)
                <= 0.01 * n_lines + 1
            )


def assert_frequent_tokens(actual_df, texts):
    counts = Counter(token for text in texts for token in by_hand.tokens(text))
    n_tokens = counts.total()
    estimated_counts = dict(to_tuples(actual_df))
    assert {
        token for token in counts if counts[token] >= n_tokens / 1_000
    } <= estimated_counts.keys()
    for token, estimate in estimated_counts.items():
        assert counts[token] >= n_tokens / 2_000
        assert abs(estimate - counts[token]) <= n_tokens / 2_000


def test_frequent_words(spark, data_dir):
    texts = [task.line_text for task in records(data_dir, "line_tasks")]
    assert_frequent_tokens(
        text_statistics.approx_frequent_words(spark, data_dir), texts
    )


def test_frequent_words_when_vocabulary_exceeds_sketch_size(spark):
    texts = [f"rare{n} once{n} near{n % 240} below{n % 520}" for n in range(60_000)]
    tasks_df = create_df(
        spark, "line_tasks", [("/f", n, None, t, None) for n, t in enumerate(texts)]
    )
    assert_frequent_tokens(estimates.estimate_frequent_tokens(tasks_df), texts)


def test_word_forecast_outperforms_global_rate_baseline(spark, data_dir):
    file_stats = {
        file.file_id: (
            len(file.file_text.encode()),
            sum(map(by_hand.word_count, by_hand.lines(file.file_text))),
        )
        for file in records(data_dir, "text_files")
        if file.file_text is not None
    }
    forecasts_df = text_statistics.learned_words_from_size(spark, data_dir)
    holdout_set = [
        (file_id, *stats) for file_id, stats in file_stats.items() if file_id % 5 == 0
    ]
    assert_rows_equal(forecasts_df.drop("predicted_words"), holdout_set)
    assert all(predicted >= 0 for *_, predicted in to_tuples(forecasts_df))

    training_set = [stats for file_id, stats in file_stats.items() if file_id % 5]
    if len(training_set) >= 200:
        words_per_byte = sum(words for _, words in training_set) / sum(
            size for size, _ in training_set
        )
        baseline_error = statistics.median(
            abs(size * words_per_byte - words) for _, size, words in holdout_set
        )
        model_error = statistics.median(
            abs(predicted - words) for *_, words, predicted in to_tuples(forecasts_df)
        )
        assert model_error < baseline_error / 2


def test_alert_model_outperforms_majority_class_baseline(spark, data_dir):
    events = records(data_dir, "pager_events")
    holdout_set = [e for e in events if e.application is None or e.event_id % 5 == 0]
    label_counts = Counter(
        e.application for e in events if e.application is not None and e.event_id % 5
    )
    predictions = paging.learned_pager_application(spark, data_dir).toArrow()
    assert_rows_equal(
        predictions.select([0, 1]), [(e.event_id, e.application) for e in holdout_set]
    )
    assert all(predicted in label_counts for *_, predicted in to_tuples(predictions))

    if label_counts.total() >= 2_000:
        labeled = [
            (label, predicted)
            for _, label, predicted in to_tuples(predictions)
            if label is not None
        ]
        accuracy = statistics.mean(label == predicted for label, predicted in labeled)
        baseline_accuracy = statistics.mean(
            label == label_counts.most_common(1)[0][0] for label, _ in labeled
        )
        assert accuracy >= baseline_accuracy + 0.2


def test_saved_forecast_model_predicts_words_for_new_files(spark, tmp_path):
    files = [(n, f"/short/{n}", None, "a " * 10 * n) for n in range(1, 9)]
    files += [(-n, f"/long/{n}", None, "abcdefghi " * 2 * n) for n in range(1, 9)]
    model_path = f"{tmp_path}/model"
    learning.train_word_forecast(
        spark, append_parquet_file(tmp_path / "files", "text_files", files), model_path
    )
    sizes = [("/short/x/y", 100), ("/long/x", 100), ("/new/x", 100)]
    sizes_path = append_parquet_file(tmp_path / "sizes", "file_sizes", sizes)
    forecasts_df = learning.forecast_words(
        spark, sizes_path, model_path, f"{tmp_path}/out"
    )
    assert_rows_equal(
        forecasts_df, [(*size, words) for size, words in zip(sizes, (50.0, 10.0, 30.0))]
    )


def test_saved_alert_model_classifies_unlabeled_alerts(spark, tmp_path):
    events = [(1, "disks", "Disk 9 full", None), (2, "net", "link down", None)]
    events += [(3, None, "disk 7 FULL", None), (4, None, "link lost", None)] * 2
    events_path = append_parquet_file(tmp_path / "events", "pager_events", events)
    model_path = f"{tmp_path}/model"
    learning.train_alert_classifier(spark, events_path, model_path)
    predictions_df = learning.predict_alert_sources(
        spark, events_path, model_path, f"{tmp_path}/out"
    )
    assert_rows_equal(
        predictions_df.select("event_id", "predicted_application"),
        [(3, "disks"), (4, "net")],
    )


def test_alert_model_without_training_data_predicts_null(spark, empty_dir, tmp_path):
    learning.train_alert_classifier(
        spark, table_path(empty_dir, "pager_events"), str(tmp_path)
    )
    alerts_df = create_df(spark, "pager_events", [(1, None, "disk full", None)])
    assert_rows_equal(
        AlertSourceModel.load(spark, str(tmp_path)).predict(alerts_df),
        [(1, None, None)],
    )


def test_alert_model_trained_on_single_null_description_predicts_its_label(spark):
    model = AlertSourceModel.fit(
        create_df(spark, "pager_events", [(1, "", None, None)])
    )
    alerts_df = create_df(
        spark, "pager_events", [(2, None, "disk full", None), (3, "net", None, None)]
    )
    assert_rows_equal(model.predict(alerts_df), [(2, None, ""), (3, "net", "")])


def test_alert_model_handles_high_cardinality_labels(spark):
    events_df = spark.range(30_000).selectExpr(
        "id AS event_id",
        "concat('app-', id) AS application",
        "concat('fault in x', translate(id, '0123456789', 'abcdefghij')) AS description",
    )
    predictions_df = AlertSourceModel.fit(events_df).predict(events_df)
    assert predictions_df.where("application = predicted_application").count() == 30_000

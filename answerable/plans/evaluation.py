"""Jobs that judge models: penalties, backtests, stale labels, stable splits, intervals, calibration."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from answerable import workspace
from answerable.functions.times import utc_date
from answerable.operators import calibration, intervals, models, scoring, splitting
from answerable.operators.scoring import accuracy_by_split
from answerable.operators.snapshots import build_examples, newest_snapshots, select_training_questions
from answerable.plans.common import current_questions, posts, stop_words, training_examples, with_tokens
from answerable.plans.scoring import predict_with_weights
from answerable.plans.training import daily_examples
from answerable.sources import pages as page_source
from answerable.sources import store
from answerable.sources.tables import read_table

REG_PARAMS = (0.03, 0.1, 0.3, 1.0, 3.0)


def tune_regularisation(spark: SparkSession, tables_dir: str, reg_params: tuple[float, ...] = REG_PARAMS,
                        model_path: str | None = None) -> DataFrame:
    """Fit the TF-IDF model once per penalty, choose by validation accuracy and save the chosen one.

    Ties go to the greater penalty.  Without validation rows the default penalty is
    chosen, or the greatest one where the default is not among ``reg_params``.
    Texts are tokenised and counted once for all fits.
    """
    counted = models.count_terms(training_examples(spark, tables_dir), stop_words(spark, tables_dir))
    fits = {p: models.fit_on_counts(counted, reg_param=p) for p in sorted(set(map(float, reg_params)))}
    # Three rows at most for each fit.
    scores = {p: {r.split: r for r in accuracy_by_split(f.predictions).collect()} for p, f in fits.items()}
    if all("val" in s for s in scores.values()):
        chosen = max(fits, key=lambda p: (scores[p]["val"].accuracy, p))
    else:
        chosen = models.REG_PARAM if models.REG_PARAM in fits else max(fits)
    store.save_model(fits[chosen].model, model_path or workspace.new_location(spark, "model-lr-tuned"))

    def share(p: float, split: str) -> float | None:
        return scores[p][split].accuracy if split in scores[p] else None

    def size(p: float, split: str) -> int:
        return scores[p][split].n if split in scores[p] else 0

    rows = [
        (p, size(p, "val"), share(p, "val"), p == chosen, size(p, "test"), share(p, "test") if p == chosen else None)
        for p in fits
    ]
    return spark.createDataFrame(
        rows, "reg_param DOUBLE, n_val BIGINT, val_accuracy DOUBLE, chosen BOOLEAN, n_test BIGINT, test_accuracy DOUBLE"
    )


def backtest_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each year, the accuracy of a model trained on all earlier years' questions.

    The baseline is the share of the year's questions with the outcome more frequent
    in training.  Years whose earlier questions do not hold both outcomes give no row.
    """
    selected = select_training_questions(current_questions(spark, tables_dir))
    dated = selected.withColumn("year", F.year(utc_date("creation_date")))
    counted = models.count_terms(build_examples(dated, carry=("year",)), stop_words(spark, tables_dir))
    sizes = counted.rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"), F.sum("outcome").alias("positives")
    ).orderBy("year").collect()
    rows, n_train, positives = [], 0, 0
    for year in sizes:
        if 0 < positives < n_train:
            split = F.when(F.col("year") < year.year, "train").when(F.col("year") == year.year, "test")
            past = counted.rows.withColumn("split", split).where(F.col("split").isNotNull())
            fitted = models.fit_on_counts(models.CountedExamples(counted.stages, past))
            accuracy = {r.split: r.accuracy for r in accuracy_by_split(fitted.predictions).collect()}["test"]
            frequent = year.positives if 2 * positives >= n_train else year.n - year.positives
            rows.append((year.year, n_train, year.n, accuracy, frequent / year.n))
        n_train, positives = n_train + year.n, positives + year.positives
    return spark.createDataFrame(rows, "year INT, n_train BIGINT, n_test BIGINT, accuracy DOUBLE, baseline DOUBLE")


def stale_labels_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each stored model, its training examples whose answered label has changed since.

    A model's examples are those of the snapshots that had landed when it was trained.
    """
    snapshots = posts(spark, tables_dir)
    stored_models = read_table(spark, tables_dir, "models").select("model_id", "trained_at").distinct()
    now = newest_snapshots(snapshots).select("question_id", F.col("is_answered").alias("now"))

    def examples_of(model) -> DataFrame:
        landed = snapshots.where(F.unix_micros("ingested_at") <= F.lit(model.trained_micros))
        known = build_examples(select_training_questions(newest_snapshots(landed)))
        return known.select(F.lit(model.model_id).cast("long").alias("model_id"), "question_id", "outcome")

    trained = stored_models.select("model_id", F.unix_micros("trained_at").alias("trained_micros"))
    per_model = [examples_of(m) for m in trained.toLocalIterator()]
    if not per_model:
        schema = "model_id BIGINT, examples BIGINT, now_answered BIGINT, now_unanswered BIGINT, changed_share DOUBLE"
        return spark.createDataFrame([], schema)
    compared = reduce(DataFrame.unionByName, per_model).join(now, "question_id")
    counts = compared.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("examples"),
        F.count_if((F.col("outcome") == 0) & F.col("now")).alias("now_answered"),
        F.count_if((F.col("outcome") == 1) & ~F.col("now")).alias("now_unanswered"),
    )
    totals = stored_models.select("model_id").join(counts, "model_id", "left").na.fill(0)
    changed = F.col("now_answered") + F.col("now_unanswered")
    return totals.withColumn("changed_share", F.when(F.col("examples") > 0, changed / F.col("examples")))


def split_stability_across_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each daily run, how many of the questions it shares with the run before kept their split."""
    landings = page_source.parse_landings(read_table(spark, tables_dir, "daily_pages"))
    items = page_source.explode_items(page_source.chosen_landings(landings))
    splits = workspace.stored(splitting.split_exact_by_group(daily_examples(items), "run_date"), "daily-splits")
    days = splits.groupBy("run_date").agg(F.count(F.lit(1)).alias("questions"))
    # One row a day reaches this window.
    paired = days.withColumn("previous_date", F.lag("run_date").over(Window.orderBy("run_date")))
    paired = paired.where(F.col("previous_date").isNotNull())
    before = splits.select(F.col("run_date").alias("previous_date"), "question_id", F.col("split").alias("was"))
    shared = (
        splits.join(F.broadcast(paired.select("run_date", "previous_date")), "run_date")
        .join(before, ["previous_date", "question_id"])
        .groupBy("run_date")
        .agg(F.count(F.lit(1)).alias("shared"), F.count_if(F.col("split") == F.col("was")).alias("kept"))
    )
    report = paired.join(shared, "run_date", "left").na.fill(0, ["shared", "kept"])
    return report.select(
        "run_date", "previous_date", "questions", "shared", "kept",
        F.when(F.col("shared") > 0, F.col("kept") / F.col("shared")).alias("kept_share"),
    )


def accuracy_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each stored model and split: rows, accuracy and its 95% bootstrap interval.

    Every example is tokenised once and judged by all models in one pass.
    """
    headers, weights = read_table(spark, tables_dir, "models"), read_table(spark, tables_dir, "model_weights")
    verdicts = []
    for row in headers.select("model_id").distinct().collect():
        model = scoring.stored_model(headers, row.model_id)
        margin = scoring.margin_of("token_features", scoring.model_weights(weights, model), model)
        positive = scoring.probability_of(margin) > model.threshold
        right = positive == (F.col("outcome") == 1)
        verdicts.append(F.struct(F.lit(model.model_id).cast("long").alias("model_id"), right.alias("right")))
    if not verdicts:
        schema = "model_id BIGINT, split STRING, n BIGINT, accuracy DOUBLE, low DOUBLE, high DOUBLE"
        return spark.createDataFrame([], schema)
    tokens = with_tokens(training_examples(spark, tables_dir), spark, tables_dir)
    judged = tokens.select("split", F.inline(F.array(*verdicts)))
    return intervals.accuracy_intervals(judged, ["model_id", "split"])


def calibrated_probabilities(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                             metrics_path: str | None = None) -> DataFrame:
    """The stored model's probabilities, and what they become when fitted to the validation outcomes.

    Saves the calibration and writes the squared error on the test rows before and after it.
    """
    model_path = model_path or workspace.new_location(spark, "calibration")
    predicted = predict_with_weights(spark, tables_dir).select(
        "question_id", "split", "outcome", F.round("probability", calibration.DECIMALS).alias("probability")
    )
    scored = workspace.stored(predicted, "probabilities")
    validated = scored.where(F.col("split") == "val")
    if validated.isEmpty():
        calibrated = scored.withColumn("calibrated", F.col("probability"))
    else:
        store.save_model(PipelineModel(stages=[calibration.fit_calibration(validated)]), model_path)
        calibrated = store.load_model(model_path).transform(scored)
    test = calibrated.where(F.col("split") == "test")
    errors = [
        calibration.squared_error(test, column).withColumn("probability", F.lit(column))
        for column in ("probability", "calibrated")
    ]
    store.write_table(errors[0].unionByName(errors[1]), metrics_path or workspace.new_location(spark, "calibration-metrics"))
    return calibrated

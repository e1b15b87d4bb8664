"""Training jobs: fit, save, score every split and record accuracy per model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerable import workspace
from answerable.functions.cleaning import clean_html
from answerable.operators import encoders, minibatches, models, splitting
from answerable.operators.snapshots import encode_label, lacks_marker
from answerable.operators.stages import ArrayToVector
from answerable.plans.common import stop_words, training_examples
from answerable.plans.examples import prepare_training_splits_job
from answerable.plans.scoring import score_requests_with_model
from answerable.sources import pages as page_source
from answerable.sources import store
from answerable.sources.requests import distinct_requests
from answerable.sources.tables import read_table

VECTOR_DIM = 32


def _metrics_frame(fitted: models.FittedModel, name: str) -> DataFrame:
    return models.split_metrics(fitted.predictions, name)


def fit_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the TF-IDF logistic model fitted on train rows (bucket -1 is the intercept)."""
    fitted = models.fit_tfidf_logistic(training_examples(spark, tables_dir), stop_words(spark, tables_dir))
    return spark.createDataFrame(models.logistic_coefficients(fitted.model), "bucket INT, coefficient DOUBLE")


def train_tfidf_logistic_job(spark: SparkSession, tables_dir: str, examples_path: str, model_path: str,
                             metrics_path: str) -> DataFrame:
    """Write the splits, read them back, fit, save the model and write metrics keyed by model."""
    prepare_training_splits_job(spark, tables_dir, examples_path)
    examples = store.read_splits(spark, examples_path)
    fitted = models.fit_tfidf_logistic(examples, stop_words(spark, tables_dir))
    store.save_model(fitted.model, model_path)
    store.write_metrics(_metrics_frame(fitted, "lr"), metrics_path)
    return store.read_metrics(spark, metrics_path).where(F.col("model") == "lr")


def train_tfidf_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy per split of a freshly fitted TF-IDF logistic model."""
    metrics = train_tfidf_logistic_job(
        spark, tables_dir, workspace.new_location(spark, "examples"),
        workspace.new_location(spark, "model-lr"), workspace.new_location(spark, "metrics"),
    )
    return metrics.select("model", "split", "n", "accuracy")


def score_with_fitted_model_job(spark: SparkSession, tables_dir: str, model_path: str, replies_path: str) -> str:
    """Fit and save the TF-IDF model, load it once and write its replies to the logged requests."""
    fitted = models.fit_tfidf_logistic(training_examples(spark, tables_dir), stop_words(spark, tables_dir))
    store.save_model(fitted.model, model_path)
    requests = distinct_requests(read_table(spark, tables_dir, "predict_requests"))
    store.write_table(score_requests_with_model(store.load_model(model_path), requests), replies_path)
    return replies_path


def score_with_fitted_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies to every valid logged request from a freshly fitted, saved and loaded model."""
    return spark.read.parquet(score_with_fitted_model_job(
        spark, tables_dir, workspace.new_location(spark, "model-lr"), workspace.new_location(spark, "replies")))


def save_and_reload_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Scores of the fitted model and of the same model saved, saved again over itself,
    and loaded back in a new session, side by side."""
    path = model_path or workspace.new_location(spark, "model-lr")
    examples = training_examples(spark, tables_dir)
    fitted = models.fit_tfidf_logistic(examples, stop_words(spark, tables_dir))
    store.save_model(fitted.model, path)
    store.save_model(fitted.model, path)
    other = spark.newSession()
    reloaded = store.load_model(path, other)
    again = reloaded.transform(other.read.parquet(_write_examples(examples, spark)))
    before = fitted.predictions.select(
        "question_id", "split",
        F.col("prediction").alias("prediction_before"),
        _positive_probability("probability").alias("probability_before"),
    )
    after = again.select(
        "question_id",
        F.col("prediction").alias("prediction_after"),
        _positive_probability("probability").alias("probability_after"),
    )
    return before.join(after, "question_id").select(
        "question_id", "split", "prediction_before", "prediction_after", "probability_before", "probability_after"
    )


def _write_examples(examples: DataFrame, spark: SparkSession) -> str:
    path = workspace.new_location(spark, "examples")
    examples.write.parquet(path)
    return path


def _positive_probability(col: str):
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col(col))[1]


def _valid_vectors(spark: SparkSession, tables_dir: str, dim: int = VECTOR_DIM) -> DataFrame:
    vectors = read_table(spark, tables_dir, "post_vectors").select("question_id", "vector")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return vectors.where(F.col("vector").isNotNull() & (F.size("vector") == dim) & finite)


def _vector_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_examples(spark, tables_dir).join(_valid_vectors(spark, tables_dir), "question_id")


def fit_neural(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training log (loss per epoch) of the perceptron fitted on encoder vectors."""
    fitted = models.fit_vector_classifier(_vector_examples(spark, tables_dir), VECTOR_DIM)
    return models.training_log(spark, fitted.training_log, "dl")


def train_sentence_classifier_job(spark: SparkSession, tables_dir: str, model_path: str, metrics_path: str,
                                  log_path: str) -> DataFrame:
    """Fit on stored encoder vectors; save the model, its training log and metrics keyed by model."""
    fitted = models.fit_vector_classifier(_vector_examples(spark, tables_dir), VECTOR_DIM)
    store.save_model(fitted.model, model_path)
    store.write_metrics(models.training_log(spark, fitted.training_log, "dl"), log_path)
    store.write_metrics(_metrics_frame(fitted, "dl"), metrics_path)
    return store.read_metrics(spark, metrics_path).where(F.col("model") == "dl")


def train_sentence_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy per split of the perceptron on stored encoder vectors."""
    metrics = train_sentence_classifier_job(
        spark, tables_dir, workspace.new_location(spark, "model-dl"),
        workspace.new_location(spark, "metrics"), workspace.new_location(spark, "training-log"),
    )
    return metrics.select("model", "split", "n", "accuracy")


def train_in_minibatches_job(examples: DataFrame, encoder, model_path: str, metrics_path: str,
                             name: str = "dl_minibatch") -> list[minibatches.Epoch]:
    """Encode and standardise every example, train in mini-batches, save the whole pipeline and write its metrics."""
    labelled = examples.withColumn("outcome", F.col("outcome").cast("double"))
    encoded = workspace.stored(
        encoder.transform(labelled).select("question_id", "split", "outcome", "features"), "sentence-vectors"
    )
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True).fit(encoded.where("split = 'train'"))
    scaled = scaler.transform(encoded)
    model, log = minibatches.train_in_minibatches(scaled)
    store.save_model(PipelineModel(stages=[encoder, scaler, model]), model_path)
    store.write_metrics(models.split_metrics(model.transform(scaled), name), metrics_path)
    return log


def train_neural_in_minibatches(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                                metrics_path: str | None = None) -> DataFrame:
    """One row per epoch of the neural classifier on encoder vectors, trained in batches of 32."""
    examples = workspace.stored(_vector_examples(spark, tables_dir), "vector-examples")
    log = []
    if not examples.where("split = 'train'").isEmpty():
        log = train_in_minibatches_job(
            examples, ArrayToVector(inputCol="vector", outputCol="features"),
            model_path or workspace.new_location(spark, "model-dl"), metrics_path or workspace.new_location(spark, "metrics"),
        )
    rows = [(e.epoch, e.n, e.batches, e.loss, e.val_accuracy) for e in log]
    return spark.createDataFrame(rows, "epoch INT, n BIGINT, batches BIGINT, loss DOUBLE, val_accuracy DOUBLE")


def train_on_hashed_embeddings_job(spark: SparkSession, examples: DataFrame, model_path: str,
                                   metrics_path: str, name: str = "dl_hashed") -> DataFrame:
    """Fit the perceptron on the default hashed encoder; save it and write metrics keyed by model."""
    fitted = models.fit_hashed_embedding_classifier(examples)
    store.save_model(fitted.model, model_path)
    store.write_metrics(_metrics_frame(fitted, name), metrics_path)
    return store.read_metrics(spark, metrics_path).where(F.col("model") == name)


def train_on_hashed_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy per split of the perceptron on hashed text embeddings."""
    metrics = train_on_hashed_embeddings_job(
        spark, training_examples(spark, tables_dir), workspace.new_location(spark, "model-dl-hashed"),
        workspace.new_location(spark, "metrics"),
    )
    return metrics.select("model", "split", "n", "accuracy")


def fit_latent_encoder_job(spark: SparkSession, tables_dir: str, examples: DataFrame, encoder_path: str) -> bool:
    """Learn the latent text encoder from the train rows and save it; False when there are none."""
    if examples.where(F.col("split") == "train").isEmpty():
        return False
    counted = models.count_terms(examples, stop_words(spark, tables_dir))
    store.save_model(encoders.fit_latent_encoder(counted), encoder_path)
    return True


def latent_text_vectors(spark: SparkSession, tables_dir: str, encoder_path: str | None = None) -> DataFrame:
    """Every split example as the saved latent encoder, loaded back, encodes its raw text."""
    from pyspark.ml.functions import vector_to_array

    path = encoder_path or workspace.new_location(spark, "latent-encoder")
    examples = training_examples(spark, tables_dir)
    if not fit_latent_encoder_job(spark, tables_dir, examples, path):
        return spark.createDataFrame([], "question_id BIGINT, split STRING, embedding ARRAY<DOUBLE>")
    encoded = store.load_model(path).transform(examples)
    return encoded.select("question_id", "split", vector_to_array("features").alias("embedding"))


def train_on_latent_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy per split of the perceptron on latent text vectors, the learned stand-in for a sentence encoder."""
    encoder_path = workspace.new_location(spark, "latent-encoder")
    examples = training_examples(spark, tables_dir)
    if not fit_latent_encoder_job(spark, tables_dir, examples, encoder_path):
        return spark.createDataFrame([], "model STRING, split STRING, n BIGINT, accuracy DOUBLE")
    fitted = models.fit_neural(examples, store.load_model(encoder_path), encoders.LATENT_DIM)
    store.save_model(fitted.model, workspace.new_location(spark, "model-dl-latent"))
    metrics_path = workspace.new_location(spark, "metrics")
    store.write_metrics(_metrics_frame(fitted, "dl_latent"), metrics_path)
    return store.read_metrics(spark, metrics_path).select("model", "split", "n", "accuracy")


def daily_examples(items: DataFrame, tag: str = "machine-learning", site: str = "stackoverflow") -> DataFrame:
    """Labelled examples of each day's crawl items (run_date, question_id, question, outcome).

    A question seen more than once in a day keeps its latest landing, then lower
    page, then lower position, chosen with a partial ``max_by`` per question.
    """
    rows = items.where((F.col("tag") == F.lit(tag)) & (F.col("site") == F.lit(site)))
    rows = rows.where(F.col("question_id").isNotNull())
    order = F.struct("fetched_at", (-F.col("page")).alias("p"), (-F.col("position")).alias("q"))
    latest = rows.groupBy("run_date", "question_id").agg(
        F.max_by(F.struct("title", "body", "is_answered", "creation_date", "to_date"), order).alias("w")
    ).select("run_date", "question_id", "w.*")
    kept = latest.where(
        F.col("is_answered").isNotNull()
        & F.col("body").isNotNull()
        & (F.col("creation_date") <= F.timestamp_seconds(F.col("to_date")))
    )
    cleaned = kept.select("*", F.inline(F.array(F.struct(clean_html("body").alias("cleaned")))))
    return cleaned.where(lacks_marker("cleaned")).select(
        "run_date",
        "question_id",
        F.concat(F.coalesce(F.col("title"), F.lit("")), F.col("cleaned")).alias("question"),
        encode_label("is_answered").alias("outcome"),
    )


def daily_train_and_report_job(spark: SparkSession, tables_dir: str, out_root: str, run_date: str | None = None,
                               seed: int = splitting.DEFAULT_SEED) -> list[str]:
    """The daily run for one day, or for every day present, each alone; returns the days.

    Each day has its own folder of splits and of metrics, which a rerun replaces
    even when the day no longer has examples, and its own saved model.  Pages of all days
    are parsed, split and counted in one pass, and several models are fitted at a time.
    """
    pages = read_table(spark, tables_dir, "api_pages")
    if run_date is not None:
        days = [run_date]
    else:
        days = sorted(str(r.run_date) for r in pages.select("run_date").distinct().collect())
    if run_date is not None:
        # The day's filter reaches the scan, so a daily run reads and parses only its own pages.
        pages = pages.where(F.col("run_date") == F.lit(run_date).cast("date"))
    items = page_source.explode_items(page_source.chosen_landings(page_source.parse_landings(pages)))
    examples = workspace.stored(daily_examples(items), "daily-examples")
    splits = splitting.split_exact_by_group(examples, "run_date", seed=seed)
    examples = workspace.stored(examples.join(splits, ["run_date", "question_id"]), "daily-splits")
    examples.repartitionByRange("run_date", "question_id").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("run_date").parquet(f"{out_root}/examples")
    trained = [str(r.run_date) for r in examples.where("split = 'train'").select("run_date").distinct().collect()]
    written = {str(r.run_date) for r in examples.select("run_date").distinct().collect()}

    def write_metrics(day: str, metrics: DataFrame) -> None:
        metrics.write.mode("overwrite").parquet(f"{out_root}/metrics/run_date={day}")

    def report(day: str, fitted: models.FittedModel) -> None:
        store.save_model(fitted.model, f"{out_root}/models/run_date={day}/lr")
        write_metrics(day, _metrics_frame(fitted, "lr"))

    def clear(day: str) -> None:
        if day not in written:
            spark.createDataFrame([], store.EXAMPLE_SCHEMA).write.mode("overwrite").parquet(f"{out_root}/examples/run_date={day}")
        write_metrics(day, spark.createDataFrame([], store.METRICS_SCHEMA))

    if trained:
        models.fit_each(models.count_terms(examples, stop_words(spark, tables_dir)), "run_date", trained, report)
    models.several_at_once(spark, clear, sorted(set(days) - set(trained)))
    return days


def daily_train_and_report(spark: SparkSession, tables_dir: str, run_date: str | None = None,
                           out_root: str | None = None) -> DataFrame:
    """Per run_date, model and split: rows and accuracy of that day's fitted model."""
    root = out_root or workspace.new_location(spark, "daily")
    schema = f"{store.METRICS_SCHEMA}, run_date DATE"
    if daily_train_and_report_job(spark, tables_dir, root, run_date):
        metrics = spark.read.schema(schema).parquet(f"{root}/metrics")
    else:
        metrics = spark.createDataFrame([], schema)
    return metrics.select("run_date", "model", "split", "n", "accuracy")

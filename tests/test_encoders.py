"""The latent text encoder: how much it keeps, and that it learns which words go together."""

import numpy as np
from pyspark.ml.functions import vector_to_array

from answerable.operators import encoders, features, models
from answerable.plans import training
from answerable.plans.features import tfidf_vectors
from answerable.sources import store


def _cosine(a, b):
    return float(np.dot(a, b) / (np.linalg.norm(a) * np.linalg.norm(b)))


def test_keeps_as_much_as_an_exact_decomposition(spark, sf001):
    vectors = {r.question_id: np.array(r.embedding) for r in training.latent_text_vectors(spark, sf001).collect()}
    rows = tfidf_vectors(spark, sf001).collect()
    dense = {i: np.zeros(1000) for i in vectors}
    split = {}
    for r in rows:
        dense[r.question_id][r.bucket] = r.value
        split[r.question_id] = r.split
    train = [i for i in dense if split.get(i) == "train"]
    best = np.linalg.svd(np.stack([dense[i] for i in train]), compute_uv=False)[:32]
    kept = sum(float(vectors[i] @ vectors[i]) for i in train)
    assert abs(kept / float(best @ best) - 1) < 1e-9
    # One orthogonal projection serves all rows: no vector grows, and inner products follow from one basis.
    ids = sorted(vectors)
    full, low = np.stack([dense[i] for i in ids]), np.stack([vectors[i] for i in ids])
    assert (np.linalg.norm(low, axis=1) <= np.linalg.norm(full, axis=1) + 1e-9).all()
    basis, *_ = np.linalg.lstsq(full, low, rcond=None)
    assert np.allclose(full @ basis, low, atol=1e-8)


def test_related_words_are_close(spark, scratch):
    # Texts made up for the test: "car" and "automobile" never meet, but keep the same company.
    road = ["engine", "wheel", "road", "driver", "brake", "fuel"]
    kitchen = ["oven", "flour", "butter", "recipe", "sugar", "dough"]
    rng = np.random.default_rng(7)
    rows = []
    for i in range(240):
        topic, names = ((road, ["car", "automobile"]), (kitchen, ["cake", "pastry"]))[i % 2]
        rows.append((i, " ".join([names[i // 2 % 2], *rng.choice(topic, 4, replace=False)]), i % 2, "train"))
    examples = spark.createDataFrame(rows, "question_id long, question string, outcome long, split string")
    encoder = encoders.fit_latent_encoder(models.count_terms(examples, ["the"]), dim=2)
    store.save_model(encoder, f"{scratch}/encoder")
    store.save_model(encoder, f"{scratch}/encoder")
    words = spark.createDataFrame([("car",), ("automobile",), ("cake",), ("",), (None,)], "question string")
    encoded = store.load_model(f"{scratch}/encoder").transform(words)
    car, automobile, cake, empty, missing = [r[0] for r in encoded.select(vector_to_array("features")).collect()]
    hashed = [r.embedding for r in features.embed_text(words, "question").collect()]
    assert _cosine(car, automobile) > 0.9 > 0.5 > abs(_cosine(car, cake))
    assert _cosine(car, automobile) > _cosine(hashed[0], hashed[1]) + 0.5
    assert empty == missing == [0.0, 0.0]


def test_only_train_rows_teach_the_encoder(spark):
    rows = [(i, text, 0, "train") for i, text in enumerate(["alpha beta", "beta gamma", "gamma alpha"] * 4)]
    schema = "question_id long, question string, outcome long, split string"
    others = [(100 + i, "omega omega omega alpha", 1, split) for i, split in enumerate(["val", "test"] * 6)]
    probe = spark.createDataFrame([("alpha gamma",)], "question string")
    lengths = []
    for examples in (rows, rows + others):
        counted = models.count_terms(spark.createDataFrame(examples, schema), ["the"])
        out = encoders.fit_latent_encoder(counted, dim=2).transform(probe).select(vector_to_array("features")).first()[0]
        lengths.append(np.dot(out, out))
    assert np.isclose(*lengths)


def test_neural_classifier_on_latent_vectors(spark, sf001):
    accuracy = {r.split: r.accuracy for r in training.train_on_latent_vectors(spark, sf001).collect()}
    labels = [r.outcome for r in training.training_examples(spark, sf001).where("split = 'train'").collect()]
    majority = max(np.mean(labels), 1 - np.mean(labels))
    assert accuracy["train"] > majority

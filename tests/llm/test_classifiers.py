import random

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from tablecontext.llm.byte_network import WINDOW_BYTES, ByteNetwork, train_network
from tablecontext.llm.language_id import fit_language_model
from tablecontext.llm.queries import document_languages, document_toxicity
from tablecontext.llm.tables import read_corpus_table
from tablecontext.llm.toxicity import fit_toxicity
from tablecontext.sources.local import create_local_df
from tests.llm.support import (
    documents,
    generate_words,
    generate_text,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)
from tests.support import assert_rows_equal, read_arrow_table, to_tuples

LABEL_SCHEMA = "doc_id long, toxic int"


def evaluate_column(spark, texts, column):
    return [
        value
        for _, value in sorted(
            to_tuples(documents(spark, texts).select("doc_id", column))
        )
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    windows = rng.integers(256, size=(6, WINDOW_BYTES), dtype=np.uint8)
    classes = np.arange(6) % 3
    network = ByteNetwork(
        *[weights.astype(np.float64) for weights in train_network(windows, classes, 1)]
    )

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(6), classes]).mean()

    for weights, gradient in zip(network, network.gradients(windows, classes)):
        index = np.abs(gradient).argmax()
        baseline_loss = compute_loss()
        weights.flat[index] += 1e-7
        assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
            gradient.flat[index], rel=1e-3
        )


def test_language_prediction_uses_full_text(spark):
    rng = random.Random(10)
    # Two synthetic languages that use the same letters in a different order.
    syllables = {"ka": ["kat", "tos", "sin"], "ta": ["tak", "sot", "nis"]}

    def make_text(language, n_words):
        return " ".join(generate_words(rng, n_words, syllables[language]))

    rows = [
        (make_text(language, 40), language) for language in syllables for _ in range(20)
    ]
    rows += [(None, "xx"), ("", "xx"), (make_text("ka", 9), None)]
    labelled = with_conflicting_columns(
        create_local_df(spark, rows * 2, "text string, lang string")
    )
    model = fit_language_model(labelled, n_steps=100)
    texts = [
        None,
        "",
        "12 + 3 €",
        make_text("ka", 1),
        f"{make_text('ka', 2000)} {make_text('ta', 300_000)}",
        "漢",
    ]
    predictions = evaluate_column(spark, texts, model.predict("text"))
    assert predictions[:3] == [{"language": "und", "score": 0.0}] * 3
    assert [prediction["language"] for prediction in predictions[3:5]] == ["ka", "ta"]
    assert predictions[5]["language"] in model.languages == ("ka", "ta")
    refitted_model = fit_language_model(labelled.repartition(5), n_steps=100)
    assert all(map(np.array_equal, model.network, refitted_model.network))


def test_language_is_undetermined_without_training_data(spark):
    model = fit_language_model(create_local_df(spark, [], "text string, lang string"))
    assert evaluate_column(spark, ["words"], model.predict("text")) == [
        {"language": "und", "score": 0.0}
    ]
    assert evaluate_column(spark, [], model.predict("text")) == []


def test_held_out_language_predictions_are_accurate_without_label_leakage(
    spark, small, tmp_path
):
    result = document_languages(spark, small).toArrow()
    true_labels = dict(
        to_tuples(read_arrow_table(small, "documents").select(["doc_id", "lang"]))
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == true_labels[row["doc_id"]]
                for row in result.to_pylist()
                if row["held_out"]
            ]
        )
        > 0.96
    )
    corrupted_label = when(
        crc32(col("doc_id").cast("string")) % 4 == 2, "xx"
    ).otherwise(col("lang"))
    docs = read_corpus_table(spark, small, "documents")
    docs.withColumn("lang", corrupted_label).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows_equal(document_languages(spark, str(tmp_path)), to_tuples(result))


def test_toxicity_score_uses_full_text(spark):
    rng = random.Random(11)
    # "Grobnik" is an insult made up for the test.
    texts = [
        generate_text(rng, 40) + " you grobnik!" * (doc_id % 4 == 0)
        for doc_id in range(200)
    ] + [None, ""]
    labels = [
        (doc_id, int(doc_id % 4 == 0 and doc_id < 200)) for doc_id in range(202)
    ] + [(1, None), (2, 7), (None, 1)]
    model = fit_toxicity(
        with_duplicate_and_null_ids(documents(spark, texts)),
        with_conflicting_columns(create_local_df(spark, labels * 2, LABEL_SCHEMA)),
    )
    long_text = generate_text(rng, 60_000)
    scores = evaluate_column(
        spark,
        [None, "", long_text, "You GROBNIKS", long_text + " you grobnik" * 1500],
        model.score("text"),
    )
    assert scores[0] == scores[1]
    assert [score >= 0.5 for score in scores] == [False, False, False, True, True]


@pytest.mark.parametrize(
    "labels, is_toxic", [([], False), ([(0, 0)], False), ([(0, 1)], True)]
)
def test_toxicity_with_fewer_than_two_classes(spark, labels, is_toxic):
    model = fit_toxicity(
        documents(spark, ["some words"]), create_local_df(spark, labels, LABEL_SCHEMA)
    )
    assert [
        score >= 0.5
        for score in evaluate_column(spark, ["some words"], model.score("text"))
    ] == [is_toxic]
    assert evaluate_column(spark, [], model.score("text")) == []


def test_held_out_toxicity_predictions_are_accurate_without_label_leakage(
    spark, data_dir, tmp_path
):
    tables_dir = str(data_dir / "sf0.1")
    result = document_toxicity(spark, tables_dir).toArrow()
    true_labels = dict(
        to_tuples(read_arrow_table(tables_dir, "labels").select(["doc_id", "toxic"]))
    )
    held_out = [
        row
        for row in result.to_pylist()
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    labelled_predictions = [
        (true_labels[row["doc_id"]], row["predicted"]) for row in held_out
    ]
    assert (
        np.mean([predicted for toxic, predicted in labelled_predictions if toxic])
        > 0.85
    )
    assert (
        np.mean([predicted for toxic, predicted in labelled_predictions if not toxic])
        < 0.01
    )
    corrupted_label = when(crc32(col("doc_id").cast("string")) % 5 == 0, 1).otherwise(
        col("toxic")
    )
    read_corpus_table(spark, tables_dir, "labels").withColumn(
        "toxic", corrupted_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{tables_dir}/documents.parquet")
    assert_rows_equal(document_toxicity(spark, str(tmp_path)), to_tuples(result))

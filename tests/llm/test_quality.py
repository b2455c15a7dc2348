"""Tests for the quality classifier. The high- and low-quality texts are synthetic."""

from random import Random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col

from fleetpulse.llm import byte_network as network
from fleetpulse.llm.quality import QualityModel, filter_by_quality, threshold_report
from fleetpulse.llm.queries import quality_scores
from tests.llm.support import (
    DOCS_DDL,
    EDGE_CASE_TEXTS,
    create_df,
    generate_random_text,
    write_table,
)
from tests.support import collect_sorted_rows

LABELS_DDL = "doc_id long, quality int"


def generate_random_weights() -> np.ndarray:
    weights = network.init_weights(1)
    network.unflatten_weights(weights).output[:] = np.random.default_rng(2).normal(
        size=2 * network.HIDDEN
    )
    return weights


def reference_probability(weights: np.ndarray, text: bytes) -> float:
    layers, symbols = network.unflatten_weights(weights), [
        network.PADDING,
        *text,
        network.PADDING,
    ]
    symbols += [network.PADDING] * (network.CHUNK - len(symbols))
    last_start = len(symbols) - network.CHUNK
    hidden = []
    for start in [*range(0, last_start, network.CHUNK - network.OVERLAP), last_start]:
        positions = range(start, start + network.CHUNK - network.WIDTH + 1)
        activations = [
            sum(
                tap[symbols[position + offset]]
                for offset, tap in enumerate(layers.filters)
            )
            for position in positions
        ]
        hidden.append(
            np.tanh(np.max(activations, axis=0) @ layers.hidden + layers.hidden_bias)
        )
    logit = (
        np.append(np.mean(hidden, axis=0), np.max(hidden, axis=0)) @ layers.output
        + layers.output_bias[0]
    )
    return 1 / (1 + np.exp(-logit))


def generate_labelled_corpus(count: int) -> tuple[list[tuple], list[tuple]]:
    texts = [
        generate_random_text(Random(doc_id), 30).replace(
            " ", " " if doc_id % 3 else "### "
        )
        for doc_id in range(count)
    ]
    return list(enumerate(texts)), [
        (doc_id, int(doc_id % 3 > 0)) for doc_id in range(count)
    ]


def test_scores_match_reference_convolution_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_random_text(Random(1), 400)[:length]
            for length in (253, 254, 255, 494, 495, 2000)
        ),
    ]
    docs = create_df(spark, DOCS_DDL, [*enumerate(texts), (0, None)])
    weights = generate_random_weights()

    scores = collect_sorted_rows(
        docs.select("doc_id", QualityModel(weights).score(col("text")))
    )

    expected = [
        reference_probability(weights, (text or "").encode()) for text in [None, *texts]
    ]
    assert [score for _, score in scores] == pytest.approx(expected, abs=1e-5)


def test_chunks_cover_every_window_and_last_byte_affects_score():
    text = Random(1).randbytes(5000)
    chunks = [
        bytes(chunk[chunk != network.PADDING].astype(np.uint8))
        for chunk in network.chunks_of(text)
    ]
    assert all(
        any(text[start : start + network.WIDTH] in chunk for chunk in chunks)
        for start in range(len(text))
    )
    base_score, modified_score = network.probabilities(
        generate_random_weights(), [b"a" * 5_000_000, b"a" * 4_999_999 + b"\xff"]
    )
    assert abs(base_score - modified_score) > 1e-6


def test_gradient_matches_finite_differences():
    weights = generate_random_weights()
    labels = np.array([1, 0, 1, 0])
    texts = [generate_random_text(Random(1), 150).encode(), b"ab " * 400, b"", b"short"]

    def compute_loss(params: np.ndarray) -> float:
        return -np.log(
            abs(1 - labels - [reference_probability(params, text) for text in texts])
        ).mean()

    gradient = network.compute_gradient(weights, texts, labels)
    for layer in range(len(network.LAYER_SHAPES)):
        direction = np.zeros_like(weights)
        network.unflatten_weights(direction)[layer][:] = np.random.default_rng(
            layer
        ).normal(size=network.LAYER_SHAPES[layer])
        finite_difference = (
            compute_loss(weights + 1e-8 * direction)
            - compute_loss(weights - 1e-8 * direction)
        ) / 2e-8
        assert gradient @ direction == pytest.approx(finite_difference, rel=1e-4)


def test_training_ignores_invalid_labels_and_filter_preserves_columns(spark):
    rows, label_rows = generate_labelled_corpus(90)
    docs = create_df(
        spark, DOCS_DDL, [*rows, rows[1], (None, rows[2][1]), (None, rows[3][1])]
    )
    labels = create_df(
        spark,
        LABELS_DDL,
        [*label_rows[:60], label_rows[0], (None, 1), (61, None), (999, 0)],
    )

    filtered_df = filter_by_quality(
        docs, QualityModel.train(docs, labels, most_examples=40, rounds=1)
    )

    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (None,),
        (1,),
        *((doc_id,) for doc_id, label in label_rows if label),
    ]


def test_empty_training_set_scores_every_text_one_half(spark):
    docs = create_df(spark, DOCS_DDL, enumerate(EDGE_CASE_TEXTS))
    model = QualityModel.train(docs, create_df(spark, LABELS_DDL, []))
    assert set(collect_sorted_rows(docs.select(model.score(col("text"))))) == {(0.5,)}


def test_saved_model_round_trips_and_load_rejects_wrong_shape(spark, tmp_path):
    QualityModel(generate_random_weights()).save(spark, str(tmp_path / "whole"))
    QualityModel(generate_random_weights()[:9]).save(spark, str(tmp_path / "short"))
    assert np.array_equal(
        QualityModel.load(spark, str(tmp_path / "whole")).weights,
        generate_random_weights(),
    )
    with pytest.raises(ValueError, match="9 weights"):
        QualityModel.load(spark, str(tmp_path / "short"))


@pytest.mark.parametrize(
    "weights",
    [generate_random_weights(), network.init_weights(0)],
    ids=["spread", "all on a step"],
)
def test_report_counts_retained_documents_per_threshold(spark, weights):
    rows, label_rows = generate_labelled_corpus(40)
    rows += [
        rows[1],
        (None, rows[2][1]),
        *enumerate(EDGE_CASE_TEXTS, 100),
        (200, "long " * 100_000),
    ]
    labels = create_df(
        spark,
        LABELS_DDL,
        [*label_rows[:30], label_rows[0], (None, 1), (31, None), (999, 0)],
    )
    labels_by_id = dict(label_rows[:30])
    texts = [(text or "").encode() for _, text in rows]
    scored = [
        *zip(
            network.probabilities(weights, texts),
            map(len, texts),
            (labels_by_id.get(row[0]) for row in rows),
        )
    ]

    def build_expected_row(threshold: float) -> tuple:
        retained = [
            (1, size, label == 1, label == 0)
            for score, size, label in scored
            if score >= threshold
        ]
        return threshold, *map(sum, zip((0, 0, 0, 0), *retained))

    def collect_report(doc_rows: list[tuple]) -> list[tuple]:
        return collect_sorted_rows(
            threshold_report(
                create_df(spark, DOCS_DDL, doc_rows), labels, QualityModel(weights)
            )
        )

    assert collect_report(rows) == [
        build_expected_row(step / 100) for step in range(101)
    ]
    assert collect_report([]) == [(step / 100, 0, 0, 0, 0) for step in range(101)]


def test_scores_are_independent_of_held_out_labels_and_row_order(
    spark, tmp_path_factory
):
    rows, label_rows = generate_labelled_corpus(40)
    flipped_labels = [
        (doc_id, 1 - label if crc32(str(doc_id).encode()) % 5 == 0 else label)
        for doc_id, label in label_rows
    ]

    def collect_scores(docs: list[tuple], labels: list[tuple]) -> list[tuple]:
        write_table(
            data_dir := tmp_path_factory.mktemp("quality"), "documents", DOCS_DDL, docs
        )
        return collect_sorted_rows(
            quality_scores(spark, write_table(data_dir, "labels", LABELS_DDL, labels))
        )

    assert flipped_labels != label_rows
    assert collect_scores(rows, label_rows) == collect_scores(
        rows[::-1], flipped_labels[::-1]
    )


def test_held_out_documents_are_classified_accurately(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = quality_scores(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id", "left"
    )
    result = scored_df.toArrow().to_pandas()

    assert len(result) == spark.read.parquet(f"{data_dir}/documents.parquet").count()
    assert (
        result.score.between(0, 1).all()
        and (result.predicted == (result.score >= 0.3)).all()
    )
    held_out = result[result.held_out]
    assert held_out[held_out.quality == 1].predicted.mean() > 0.98
    assert held_out[held_out.quality == 0].predicted.mean() < 0.07

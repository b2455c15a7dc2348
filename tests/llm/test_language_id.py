from collections import Counter
from math import exp, log
from random import Random
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from fleetpulse.llm.language_id import BUCKETS, LanguageModel, filter_by_language
from fleetpulse.llm.queries import language_predictions
from tests.llm.support import create_df, generate_random_text, write_table
from tests.support import assert_tables_equal, collect_sorted_rows

LABELLED_DOCS_DDL = "doc_id long, text string, lang string"

# Two synthetic languages. The first text is longer than one window.
TRAINING_TEXTS = {
    "aa": generate_random_text(Random(1), 30_000, "aaabbc"),
    "bb": generate_random_text(Random(2), 5000, "abbccc"),
}


def count_ngrams(text: str) -> Counter:
    padded = f"  {text.lower()} "
    return Counter(
        padded[end - n : end] for end in range(3, len(padded) + 1) for n in (1, 2, 3)
    )


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    invalid_rows = [(None, None, "cc"), (3, "123", "dd"), (4, "abc", None)]
    return LanguageModel.train(
        create_df(
            spark,
            LABELLED_DOCS_DDL,
            [
                *((1, text, lang) for lang, text in TRAINING_TEXTS.items()),
                *invalid_rows,
            ],
        )
    )


def test_scores_match_naive_bayes_on_unhashed_counts(spark, model):
    counts = {language: count_ngrams(text) for language, text in TRAINING_TEXTS.items()}
    texts = ["AB", "bc", "cab bb", "abc abc", "ba cb", "abz", "ab zy"]

    def reference_prediction(text: str) -> tuple:
        odds = {}
        for language, ngram_counts in counts.items():
            total = ngram_counts.total() + 0.1 * BUCKETS
            log_likelihood = sum(
                n * log((ngram_counts[ngram] + 0.1) / total)
                for ngram, n in count_ngrams(text).items()
            )
            odds[language] = total * exp(log_likelihood / 3)
        grand_total = sum(
            ngram_counts.total() + 0.1 * BUCKETS for ngram_counts in counts.values()
        )
        background = 0.01 * grand_total * BUCKETS ** (-count_ngrams(text).total() / 3)
        return max(odds, key=odds.get), pytest.approx(
            max(odds.values()) / sum(odds.values(), background), abs=1e-4
        )

    predictions = create_df(spark, LABELLED_DOCS_DDL, enumerate(texts)).withColumn(
        "p", model.predict(spark, col("text"))
    )
    assert [
        row[1:] for row in collect_sorted_rows(predictions.select("doc_id", "p.*"))
    ] == list(map(reference_prediction, texts))


def test_filter_scores_full_text_and_drops_texts_without_letters(spark, model):
    mixed_text = TRAINING_TEXTS["aa"][:70_000] + TRAINING_TEXTS["bb"] * 20
    expected = [
        (1, mixed_text, "aa"),
        (None, "ccc ccc cbc", None),
        (None, "ccc ccc cbc", None),
    ]
    docs = create_df(
        spark,
        LABELLED_DOCS_DDL,
        [
            *expected,
            (2, "aaa aaa", "bb"),
            (3, None, "bb"),
            (4, "", "bb"),
            (5, "1 ² _ 😀", "bb"),
        ],
    )
    assert model.languages == ["aa", "bb"]
    assert_tables_equal(
        filter_by_language(docs, model, languages=["bb"]),
        create_df(spark, LABELLED_DOCS_DDL, expected),
    )
    assert filter_by_language(docs, model).count() == 4


def test_unseen_language_scores_low_and_is_dropped(spark, model):
    unseen_texts = [
        generate_random_text(Random(3), 40, alphabet)
        for alphabet in ("абвгде", "αβγδε", "日本語文章", "wxyz")
    ]
    mixed_text = f"{TRAINING_TEXTS['aa'][:1000]} {unseen_texts[0]}"
    docs = create_df(spark, LABELLED_DOCS_DDL, enumerate([mixed_text, *unseen_texts]))

    _, *predictions = collect_sorted_rows(
        docs.withColumn("p", model.predict(spark, col("text"))).select("doc_id", "p.*")
    )

    assert all(
        language in model.languages and 0 <= score < 0.01
        for _, language, score in predictions
    )
    assert collect_sorted_rows(filter_by_language(docs, model), "text") == [
        (mixed_text,)
    ]


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, data_root, tmp_path
):
    source_rows = collect_sorted_rows(
        pq.read_table(data_root / "sf0.01" / "documents.parquet"),
        "doc_id",
        "text",
        "lang",
    )
    held_out = [crc32(str(doc_id).encode()) % 4 == 2 for doc_id, *_ in source_rows]
    rows = [
        (doc_id, text, "secret" if is_held_out else lang)
        for (doc_id, text, lang), is_held_out in zip(source_rows, held_out)
    ]

    data_dir = write_table(
        tmp_path, "documents", LABELLED_DOCS_DDL, [(None, None, None), *rows]
    )
    null_id_row, *predictions = collect_sorted_rows(
        language_predictions(spark, data_dir)
    )

    correct = [
        row[2] == lang for row, (*_, lang) in zip(predictions, source_rows) if row[1]
    ]
    assert null_id_row == (None, False, "und", 0)
    assert [row[1] for row in predictions] == held_out
    assert {row[2] for row in predictions} <= {"de", "en", "es", "fr", "und"}
    assert sum(correct) > 0.97 * len(correct) and all(
        0 <= row[3] <= 1 for row in predictions
    )


def test_classifies_hundreds_of_languages(spark):
    """Each synthetic language uses a disjoint alphabet of three ideographs."""
    alphabets = {
        f"l{i}": [chr(0x4E00 + 3 * i + offset) for offset in range(3)]
        for i in range(300)
    }

    def generate_corpus(seed: int):
        return create_df(
            spark,
            LABELLED_DOCS_DDL,
            [
                (seed, generate_random_text(Random(seed), 200, alphabet), lang)
                for lang, alphabet in alphabets.items()
            ],
        )

    predictions = generate_corpus(2).withColumn(
        "p",
        LanguageModel.train(generate_corpus(1).coalesce(1)).predict(spark, col("text")),
    )
    assert predictions.filter("p.language = lang AND p.score > 0.99").count() == 300

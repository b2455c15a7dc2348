"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Filter stages
return their rows unchanged, including any extra columns; the last stage returns the position of each
document's tokens in the sequences. Every stage returns an empty DataFrame for empty input.
"""

import warnings
from argparse import ArgumentParser
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.filesystem import Folder
from fleetpulse.llm.exact_dedup import drop_exact_duplicates
from fleetpulse.llm.language_id import LanguageModel, filter_by_language
from fleetpulse.llm.queries import pack_documents, read_corpus_table, training_sequences
from fleetpulse.llm.simhash import drop_near_duplicates
from fleetpulse.runtime import scratch_folder
from fleetpulse.session import build_session


def identify_language(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Keep documents that confidently match a language in `model`, trained on the labelled documents by default.

    Documents do not need their own label, and duplicate rows get the same result. Texts that are null, contain no
    letters or match no trained language are dropped. If the model has no languages, warn and keep all texts that
    contain a letter.
    """
    model = model or LanguageModel.train(docs)
    if model.languages or docs.isEmpty():
        return filter_by_language(docs, model)
    warnings.warn(
        "no model and no labelled document: only texts without a letter are rejected",
        stacklevel=2,
    )
    return docs.filter(docs["text"].rlike(r"\p{L}"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on the full text, keeping the row with the smallest doc_id (nulls last).

    Whitespace is normalized for the comparison, and null text is treated as empty.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest doc_id (nulls last) in each connected component of SimHash near-duplicates.

    The full text is hashed. Null, empty and blank texts all have fingerprint zero, so only one of them is kept.
    """
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every token of every row to a sequence position.

    Long texts are split into chunks. Null and empty texts get an output row but no position.
    """
    return pack_documents(docs)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("best_fit_packing", pack_sequences),
]


def _apply_stages(
    stages: Iterable[Callable[..., DataFrame]], docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Run the stages in order, materializing each result as Parquet in the shared scratch folder.

    Each intermediate result is deleted once the next one has been written.
    """
    spark, previous_folder = docs.sparkSession, None
    for stage in stages:
        result = stage(spark, docs, sf_dir)
        folder = scratch_folder(spark)
        result.write.parquet(f"{folder.path}/rows")
        if previous_folder:
            previous_folder.discard()
        docs = spark.read.schema(result.schema).parquet(f"{folder.path}/rows")
        previous_folder = folder
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `sf_dir/documents.parquet`."""
    return _apply_stages(
        dict(STAGES).values(), read_corpus_table(spark, sf_dir, "documents"), sf_dir
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline as a job and write the result, since intermediate tables are deleted on application exit."""
    parser = ArgumentParser(
        description="Filter, deduplicate and pack a corpus into training sequences."
    )
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output",
        help="a new folder for the place of every document's tokens, as Parquet",
    )
    parser.add_argument(
        "--sequences", help="a new folder for the sequences of token ids themselves"
    )
    parser.add_argument(
        "--languages",
        help="a Parquet table of text and lang to learn from, instead of the corpus",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    for folder in filter(None, (args.output, args.sequences)):
        if Folder(spark, folder).exists():
            parser.error(f"{folder} exists already")

    docs = read_corpus_table(spark, args.corpus, "documents")
    model = LanguageModel.train(
        spark.read.parquet(args.languages) if args.languages else docs
    )
    if not model.languages:
        parser.error(
            "no document has a language; name a labelled table with --languages"
        )
    *filter_stages, pack_stage = (
        dict(STAGES) | {"language_id": partial(identify_language, model=model)}
    ).values()
    filtered_docs = _apply_stages(filter_stages, docs, args.corpus)
    pack_stage(spark, filtered_docs, args.corpus).write.parquet(args.output)
    if args.sequences:
        training_sequences(
            spark.read.parquet(args.output), filtered_docs
        ).write.parquet(args.sequences)


if __name__ == "__main__":
    main()

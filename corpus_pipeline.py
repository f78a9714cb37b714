"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Every stage except the last preserves the
`documents` schema and is materialized to the cluster's shared storage before the next reads it.
Extra columns pass through regardless of name, and empty input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from faremart.llm.jaccard_join import drop_near_duplicates
from faremart.llm.packing import assemble_sequences, pack_pieces
from faremart.llm.quality_classifier import drop_low_quality
from faremart.llm.quality_rules import drop_rejected
from faremart.llm.queries import fit_quality_from_labels, learn_quality, read_documents
from faremart.llm.secret_scan import redact_secrets
from faremart.llm.shingle_sets import SimilarityConfig
from faremart.session import build_session
from faremart.sources.scratch import drop_scratch_table, materialize_with_cleanup


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the `labels` table in `sf_dir`.

    Null text is scored as empty, and identical texts get the same prediction. If there are no
    labels, all documents are kept.
    """
    return drop_low_quality(docs, learn_quality(docs, sf_dir))


def keep_ordinary(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers within their group.

    Null and empty texts are dropped. A null language or source is treated as a regular value.
    """
    return drop_rejected(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% similarity on five-word shingles, keeping each cluster's first document.

    Texts with no words and rows with a null id are kept. Rows sharing an id are reduced to one.
    """
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with placeholders and update `n_chars` for the redacted texts.

    All rows are kept regardless of id, and null text stays null.
    """
    return redact_secrets(docs, length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its sequence position, and token `ids` as the last column.

    Every row is packed. Long texts are split into chunks; null or empty texts yield one end token.
    """
    packed = pack_pieces(fit_quality_from_labels(docs))
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("quality_rules", keep_ordinary),
    ("near_duplicates", keep_one_of_each),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, dropping the intermediate tables."""

    def run_stages() -> DataFrame:
        docs = read_documents(spark, sf_dir)
        for _, stage in STAGES[:-1]:
            stage_output = materialize_with_cleanup(
                spark, partial(stage, spark, docs, sf_dir)
            )
            drop_scratch_table(docs)
            docs = stage_output
        return STAGES[-1][1](spark, docs, sf_dir)

    return materialize_with_cleanup(spark, run_stages)


def main() -> None:
    """Run the pipeline from the command line, and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, metavar="URI", help="holds documents and labels"
    )
    parser.add_argument("--output", required=True, metavar="URI", help="a new folder")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()

"""Preprocess raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

Each stage consumes the full output of the previous one. Stage outputs are written to Parquet and
read back, so losing an executor only requires recomputing part of one stage.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from skillatlas.llm import pii, queries
from skillatlas.llm.packing import repartition_duplicates
from skillatlas.llm.simhash import drop_near_duplicates
from skillatlas.llm.stages import Stage, digest, run_stages
from skillatlas.llm.tokenizer import Vocabulary
from skillatlas.plans.lineage import new_temp_dir
from skillatlas.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the ``labels`` table.

    Null text is scored as empty text, long documents are scored on all their passages, and
    duplicate rows get the same result. If there are no labels, all documents are kept. Extra
    columns are preserved, and empty input returns an empty DataFrame.
    """
    return queries.fit_quality_model(docs, sf_dir).keep(docs, queries.MIN_QUALITY)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id in each group (nulls last).

    Null and blank texts form a single group, and exact duplicate rows are reduced to one. Long
    documents are compared on all their shingles. Extra columns are preserved, and empty input
    returns an empty DataFrame.
    """
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped.

    Null text stays null and gets a null length. Long documents are scanned in full. Extra columns
    are preserved, and empty input returns an empty DataFrame.
    """
    return pii.mask_pii(docs).withColumn("n_chars", length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source reaches its target share of the words.

    Upsampled documents keep their original ids. Null sources are treated as a single source, and a
    source with no words contributes no rows. Long documents are never truncated, and duplicate rows
    get the same result. Extra columns are preserved, and empty input returns an empty DataFrame.
    """
    return queries.build_weighted_mix(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's token ids and position in a sequence.

    Copies of a document go to different sequences. Null or empty text yields only the
    end-of-document token, and long documents span multiple sequences. Extra columns are dropped,
    and empty input returns an empty DataFrame.
    """
    return queries.pack_with_checksums(repartition_duplicates(docs, queries.MAX_EPOCHS))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_copies),
    ("personal_data", mask_people),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def get_stage_settings() -> dict[str, dict]:
    """Return the settings that each stage's output depends on, in addition to its input tables."""
    return {
        "quality": {"min_score": queries.MIN_QUALITY, "folds": queries.NUM_FOLDS},
        "near_duplicates": {
            "words": queries.SHINGLE_WORDS,
            "bits": queries.MAX_HAMMING_DISTANCE,
        },
        "personal_data": {
            "min_score": pii.MIN_SCORE,
            "patterns": [recognizer.pattern for recognizer in pii.RECOGNIZERS],
        },
        "mixing": {"weights": queries.SOURCE_WEIGHTS, "max_epochs": queries.MAX_EPOCHS},
        "packing": {
            "length": queries.SEQUENCE_LENGTH,
            "end_id": queries.END_OF_DOCUMENT_ID,
            "vocabulary": digest(Vocabulary.load().definition),
        },
    }


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed chunks.

    Each stage is written under its name in ``output``, which defaults to a new directory under the
    shared checkpoint directory. If ``output`` holds a previous run, stages whose input tables and
    settings are unchanged are reused.
    """
    settings = get_stage_settings()
    input_paths = {"quality": [f"{sf_dir}/labels.parquet"]}

    def apply_stage(stage_fn, docs: DataFrame) -> DataFrame:
        return stage_fn(spark, docs, sf_dir)

    stages = [
        Stage(
            name,
            partial(apply_stage, stage_fn),
            settings.get(name, {}),
            input_paths.get(name, []),
        )
        for name, stage_fn in STAGES
    ]
    source_path = f"{sf_dir}/documents.parquet"
    return run_stages(
        spark, source_path, stages, output or new_temp_dir(spark, "corpus")
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    arguments = parser.parse_args()
    print(f"{run(build_session(), arguments.tables, arguments.output).count()} pieces")

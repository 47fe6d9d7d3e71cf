"""Queries that run the operators with production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``embeddings`` (vec_id, embedding, label) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from skillatlas.llm import (
    mixing,
    packing,
    pii,
    quality,
    simhash,
    token_counts,
    url_filter,
    warc,
)
from skillatlas.llm.collocations import find_collocations
from skillatlas.llm.embedding_dedup import find_near_duplicate_vectors
from skillatlas.llm.hard_negatives import mine_hard_negatives
from skillatlas.llm.sentence_pieces import PieceModel
from skillatlas.llm.tokenizer import Vocabulary
from skillatlas.llm.word_table import encode_documents
from skillatlas.plans.lineage import new_temp_dir

MIN_COSINE = 0.9
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT_ID = 0
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
MIN_QUALITY = 0.3
NUM_FOLDS = 5
ANCHOR_ID_STRIDE = 50
COUNTED_PII_KINDS = ("email", "ip", "card", "phone")
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether a document is in the 20% holdout fold, which is excluded from training."""
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)


def fit_quality_model(documents: DataFrame, data_dir: str) -> quality.QualityModel:
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return quality.fit_quality_classifier(documents, labels.where(~held_out()))


def build_weighted_mix(documents: DataFrame) -> mixing.CorpusMix:
    """Mix the sources by the production weights, using the corpus word count as the budget."""
    corpus = mixing.Corpus.of(documents)
    weights = mixing.assign_cyclic_weights(corpus, SOURCE_WEIGHTS)
    return mixing.mix_sources(corpus, weights, [1.0], MAX_EPOCHS)[0]


def pack_with_checksums(documents: DataFrame) -> DataFrame:
    """Pack the documents and return each piece with its token ids and their CRC-32 checksum."""
    pieces = packing.pack_documents(
        documents, Vocabulary.load(), SEQUENCE_LENGTH, END_OF_DOCUMENT_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def build_training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine up to three hard negatives for each of an anchor's five positives.

    Every 50th id is used as an anchor.
    """
    return mine_hard_negatives(embeddings, col("vec_id") % ANCHOR_ID_STRIDE == 0)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, group and group-representative flag."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), MIN_COSINE
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, including repeats."""
    return (
        build_weighted_mix(read_table(spark, data_dir, "documents"))
        .decisions()
        .select(
            col("id").alias("doc_id"),
            "size",
            "source_size",
            "target",
            (col("size") * col("copies")).alias("taken"),
            "source",
            "copies",
        )
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule. Unmatched pages are allowed."""
    rules = url_filter.create_rules_df(spark, URL_RULES)
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.apply_url_rules(pages, rules).drop("url")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece within the packed training sequences."""
    return pack_with_checksums(read_table(spark, data_dir, "documents")).drop("ids")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id among its near-duplicates."""
    documents = read_table(spark, data_dir, "documents")
    groups = simhash.near_duplicate_groups(
        documents, SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    documents = read_table(spark, data_dir, "documents")
    score = fit_quality_model(documents, data_dir).score("text")
    scored = documents.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive in the shared directory and return its record metadata."""
    archive_dir = new_temp_dir(spark, "archive")
    warc.write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_archive(spark, archive_dir, payloads=False).select(
        col("id").cast("bigint").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("refers_to").cast("bigint"),
        "file",
    )


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token length's document count, quantile and what a limit there would retain."""
    return token_counts.length_histogram(
        read_table(spark, data_dir, "documents"), Vocabulary.load()
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``.

    Spans of the ``COUNTED_PII_KINDS`` are also counted by kind and hashed.
    """
    documents = read_table(spark, data_dir, "documents")
    spans_df = documents.select("doc_id", pii.find_pii_spans("text").alias("found"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return spans_df.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in COUNTED_PII_KINDS
        ],
        sha2(format_spans(filter_spans(*COUNTED_PII_KINDS)), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 highest-scoring bigram and trigram collocations for each language."""
    return find_collocations(read_table(spark, data_dir, "documents"))


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    model = PieceModel.load()
    documents = read_table(spark, data_dir, "documents")
    return encode_documents(documents, model, decode=True).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )

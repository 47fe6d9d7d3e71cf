import hashlib
import random

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from sentencepiece import SentencePieceProcessor

from skillatlas.llm import queries, sentence_pieces, word_table
from skillatlas.llm.sentence_pieces import ChunkCache, Codec, PieceModel
from skillatlas.llm.word_table import (
    encode_cell_requests,
    encode_documents,
    index_blocks,
    assemble_token_ids,
)
from skillatlas.sources.tables import create_local_df
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

# Protobuf fields appended to the serialized model: none, remove_extra_whitespaces on,
# add_dummy_prefix off, and an extra user-defined piece "a▁b" that spans a whitespace marker.
MODEL_VARIANTS = {
    "plain": b"",
    "trimming": b"\x1a\x02\x20\x01",
    "no prefix": b"\x1a\x02\x18\x00",
    "crossing": b"\x0a\x09\x0a\x05" + "a▁b".encode() + b"\x18\x04",
}


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load()


@pytest.fixture(scope="module")
def library(model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model.definition)


def make_adversarial_texts(count: int) -> list[str]:
    """Generate random texts from whitespace, markers, control tokens and byte-fallback characters."""
    rng = random.Random(1)
    parts = [
        " ",
        " ",
        "  ",
        " " * 17,
        "▁",
        "▂",
        "\n",
        "\t",
        "a",
        "b",
        "the",
        "ing",
        "<s>",
        "<unk>",
    ]
    parts += ["<0x41>", "é", "é", "😀", "𒀀", "漢", "\x00", "�", " ", "12", "."]
    return ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(count)]


def flatten_batches(batches) -> list:
    return [value for batch in batches for value in batch.to_pylist()]


@pytest.mark.parametrize("variant", MODEL_VARIANTS)
def test_encode_and_decode_match_sentencepiece(model, monkeypatch, variant):
    monkeypatch.setattr(sentence_pieces, "CHUNK_BYTES", 900)
    monkeypatch.setattr(sentence_pieces, "TABLE_BYTES", 20_000)
    model_proto = model.definition + MODEL_VARIANTS[variant]
    codec = Codec(PieceModel(model_proto))
    reference = SentencePieceProcessor(model_proto=model_proto)
    assert codec.splits_at_markers == (variant != "crossing")
    texts = make_adversarial_texts(6000)
    assert flatten_batches(codec.encode(pa.array(texts))) == reference.encode(texts)

    rng = random.Random(2)
    id_pool = [0, 1, 2, 35, 229, 153, 132, 198, 172]
    id_pool += reference.piece_to_id(["▁", "▁▁", "▁a", "a", "▁the"])
    id_lists = reference.encode(texts) + [
        rng.choices(id_pool, k=rng.randint(0, 9)) for _ in range(6000)
    ]
    decoded = flatten_batches(codec.decode(pa.array(id_lists, pa.list_(pa.int32()))))
    assert decoded == [reference.decode(ids) for ids in id_lists]


def test_each_distinct_word_is_segmented_once_across_batches(model):
    codec = Codec(model)
    for _ in range(3):
        flatten_batches(
            codec.encode(pa.array(["to be or not to be", "not to be"] * 50))
        )
    assert codec.words.translated == 4


def encode_with_word_table(codec: Codec, texts: list[str], table_bytes: int):
    """Run the index, encode and assemble steps without Spark.

    Return the token IDs, the number of words segmented per cell, and the block count.
    """
    row_ids = pa.array(range(len(texts)))
    batch = pa.record_batch({"serial": row_ids, "id": row_ids, "text": texts})
    blocks = pa.Table.from_batches(
        index_blocks([batch[:100], batch[100:]], codec, cells=7)
    )
    block_ids = blocks["block"].take(pc.list_parent_indices(blocks["requests"]))
    requests = pa.Table.from_struct_array(pc.list_flatten(blocks["requests"]))
    requests = requests.append_column("block", block_ids)
    caches = [ChunkCache(codec.segment, table_bytes) for _ in range(7)]
    response_batches = []
    for cell, cache in enumerate(caches):
        response_batches += encode_cell_requests(
            requests.filter(pc.field("cell") == cell).to_batches(9), cache
        )
    responses = pa.Table.from_batches(response_batches[::-1])
    token_ids = []
    for n, block_id in enumerate(blocks["block"]):
        for encoded_batch in assemble_token_ids(
            blocks[n : n + 1], responses.filter(pc.field("block") == block_id)
        ):
            token_ids += encoded_batch["ids"].to_pylist()
    return token_ids, [cache.translated for cache in caches], len(blocks)


@pytest.mark.parametrize("table_bytes", [300, 1 << 20])
@pytest.mark.parametrize("variant", MODEL_VARIANTS)
def test_word_table_token_ids_match_sentencepiece(
    model, monkeypatch, variant, table_bytes
):
    monkeypatch.setattr(word_table, "BLOCK_BYTES", 2000)
    model_proto = model.definition + MODEL_VARIANTS[variant]
    texts = make_adversarial_texts(4000)
    token_ids, _, num_blocks = encode_with_word_table(
        Codec(PieceModel(model_proto)), texts, table_bytes
    )
    assert num_blocks > 20
    assert token_ids == SentencePieceProcessor(model_proto=model_proto).encode(texts)


def test_each_distinct_word_is_segmented_once_in_the_corpus(model, monkeypatch):
    monkeypatch.setattr(word_table, "BLOCK_BYTES", 2000)
    texts = [f"the w{n % 700} the w{n * 3 % 700}" for n in range(5000)]
    _, segmented_counts, num_blocks = encode_with_word_table(
        Codec(model), texts, 1 << 20
    )
    assert (
        num_blocks > 20 and sum(segmented_counts) == 701 and max(segmented_counts) < 150
    )


def test_edge_case_rows_round_trip(spark, model, library):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", generate_text(1, 100_000), " " * 3000]
    df = with_conflicting_columns(documents(spark, [(None, text) for text in texts]))
    encoded_df = df.withColumn("ids", model.encode("text"))
    expected = [(library.encode(text or ""), text or "") for text in texts]
    assert_rows(encoded_df.select("ids", model.decode("ids")), expected)
    assert_rows(encode_documents(df, model, decode=True).drop("doc_id"), expected)


def test_decode_handles_null_and_out_of_vocabulary_ids(spark, model, library):
    token_id = library.piece_to_id("▁the")
    id_lists = [None, [], [None], [token_id, None, token_id], [token_id, -1, 1 << 40]]
    df = create_local_df(spark, list(enumerate(id_lists)), "n int, ids array<bigint>")
    expected_texts = ["", "", "", "the the", library.decode([token_id, 0, 0])]
    assert_rows(
        df.coalesce(1).select("n", model.decode("ids")), list(enumerate(expected_texts))
    )


def test_empty_input_returns_no_rows(spark, model):
    assert_rows(documents(spark, []).select(model.decode(model.encode("text"))), [])
    assert_rows(encode_documents(documents(spark, []), model, decode=True), [])


def test_preserves_rows_when_all_texts_are_null_or_empty(spark, model):
    df = create_local_df(
        spark, [("a", None), ("b", ""), (None, "")], "ids string, body string"
    )
    encoded_df = encode_documents(
        df.withColumnRenamed("ids", "id"), model, False, "id", "body"
    )
    assert_rows(encoded_df, [("a", []), ("b", []), (None, [])])


def test_digests_match_sentencepiece_on_sample_data(spark, sample, sample_dir, library):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected_ids = {
        row["doc_id"]: library.encode(row["text"] or "") for row in sample("documents")
    }
    result_df = queries.piece_round_trips(spark, sample_dir)
    assert_rows(
        result_df,
        [
            (
                doc_id,
                len(ids),
                digest(",".join(map(str, ids))),
                digest(library.decode(ids)),
            )
            for doc_id, ids in expected_ids.items()
        ],
    )


def test_only_words_and_their_ids_are_shuffled(spark, model, library):
    texts = [generate_text(n % 50, 200) for n in range(400)]
    encoded_df = encode_documents(
        documents(spark, list(enumerate(texts))).repartition(5), model
    )
    plan = encoded_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2 and "Bucketed: false" not in plan
    assert_rows(encoded_df, list(enumerate(library.encode(texts))))

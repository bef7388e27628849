"""Round-trip tests that token files exactly match the reference tokenizer's output."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    bag,
    generate_text,
    with_conflicting_columns,
)
from tests.settings import session_settings
from tripyard.llm import encoding, queries
from tripyard.llm.encoding import Encoder, Encoding
from tripyard.llm.token_files import TokenFile, read_token_documents, write_token_files


def encode_with_reference_tokenizer(
    texts, tokenizer_name="word_bpe_49k.json", eos_id=1
):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def test_per_word_encoding_matches_reference_when_cache_is_full(monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_IDS", 500)
    encoder = Encoder(queries.get_training_encoding())
    for seed in range(4):
        texts = [
            generate_text(seed),
            generate_text(0),
            *(text or "" for text in EDGE_CASE_TEXTS[: 4 * seed]),
        ]
        encoded = encoder.encode(pa.array(texts))
        assert [
            ids.tolist() for ids in encoded.each()
        ] == encode_with_reference_tokenizer(texts)


def test_whitespace_preserving_tokenizer_requires_whole_text_encoding():
    path = queries.get_tokenizer_path("byte_bpe_50k.json")
    texts = EDGE_CASE_TEXTS[1:]
    with pytest.raises(ValueError, match="white space"):
        Encoding.from_file(path, 50256, by_word=True)
    encoded = Encoder(Encoding.from_file(path, 70_000)).encode(pa.array(texts))
    assert [ids.tolist() for ids in encoded.each()] == encode_with_reference_tokenizer(
        texts, "byte_bpe_50k.json", 70_000
    )


def test_edge_case_rows_round_trip_across_files_and_batches(spark, frame, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, generate_text(doc_id, doc_id)) for doc_id in range(80)),
    ]
    small_batch_conf = {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    output_dir = tmp_path / "with space"
    with session_settings(spark, small_batch_conf):
        documents_df = with_conflicting_columns(
            frame(DOCUMENT_SCHEMA, *rows), "key_0", "start", "ids"
        )
        manifest_df = write_token_files(
            documents_df, str(output_dir), queries.get_training_encoding(), 64
        )
    # Simulate a partial file left by a task that failed mid-write.
    (output_dir / "tokens-000000-lost.arrows").write_bytes(b"cut off")

    token_rows = sorted(
        read_token_documents(spark, str(output_dir)).collect(),
        key=lambda row: row.start,
    )
    doc_ids, texts = zip(*rows)
    assert bag((row.doc_id, bytes(row.ids)) for row in token_rows) == bag(
        zip(doc_ids, map(as_bytes, encode_with_reference_tokenizer(texts)))
    )
    assert [row.doc_id for row in token_rows] == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert [row.start for row in token_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in token_rows[:-1]]),
    ]

    files = [
        TokenFile(str(output_dir / entry.file))
        for entry in manifest_df.orderBy("part").collect()
    ]
    sequences = [sequence for file in files for sequence in file]
    assert len(files) == 5 and {len(ids) for ids, _ in sequences} == {64}
    unpadded_ids = [ids[np.asarray(mask)] for ids, mask in sequences]
    assert as_bytes(np.concatenate(unpadded_ids)) == b"".join(
        row.ids for row in token_rows
    )


def test_sequences_respect_order_by_and_are_read_zero_copy(spark, frame, tmp_path):
    documents_df = frame(DOCUMENT_SCHEMA, (1, generate_text(1, 20_000)), (2, "two"))
    manifest_df = write_token_files(
        documents_df,
        str(tmp_path),
        queries.get_training_encoding(),
        order_by=[-F.col("doc_id")],
    )
    assert (
        read_token_documents(spark, str(tmp_path)).filter("start = 0").first().doc_id
        == 2
    )

    path = str(tmp_path / manifest_df.orderBy(F.desc("n_tokens")).first().file)
    schema = pa.ipc.open_stream(path).schema
    assert schema.field("input_ids").type == pa.list_(pa.uint16(), 2048)
    assert schema.field("attention_mask").type == pa.list_(pa.bool_(), 2048)
    allocated_before = pa.total_allocated_bytes()
    ids, mask = TokenFile(path)[7]
    assert (
        pa.total_allocated_bytes() <= allocated_before
        and not ids.flags.owndata
        and len(mask) == 2048
    )


def test_empty_input_writes_no_token_files(spark, frame, tmp_path):
    assert write_token_files(
        frame(DOCUMENT_SCHEMA), str(tmp_path), queries.get_training_encoding()
    ).isEmpty()
    assert read_token_documents(spark, str(tmp_path)).isEmpty()


def test_dataset_offsets_and_checksums_match_reference(spark, data_dir):
    documents = (
        queries.read_corpus_table(spark, data_dir, "documents")
        .orderBy("doc_id")
        .collect()
    )
    encoded = encode_with_reference_tokenizer(row.text for row in documents)
    offsets = np.cumsum([0, *map(len, encoded)]).tolist()
    assert bag(queries.token_files(spark, data_dir)) == bag(
        (row.doc_id, offset, len(token_ids), zlib.crc32(as_bytes(token_ids)))
        for row, offset, token_ids in zip(documents, offsets, encoded)
    )

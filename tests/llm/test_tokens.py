import hashlib
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.bpe import Vocabulary, decode, encode, merge_bytes
from tallyhouse.llm.perfect_hash import PerfectHash
from tallyhouse.llm.pieces import (
    ID_LISTS,
    SPLIT_PATTERN,
    PieceCache,
    resolve_tokenizer_file,
)
from tallyhouse.llm.text_encoder import TextEncoder
from tallyhouse.llm.token_files import (
    TokenFileLayout,
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_prose,
    read_sample_rows,
)
from tests.support.compare import assert_same_rows, collect_tuples

FRAGMENTS = [
    *"   \n\n\t\r\x0b\x1c\x1f\x7f\x85\xa0   ​　''.,-!aZ7é²あ한😀́",
    "'s",
    "'ll",
    "the",
]


def generate_random_texts(n_texts):
    rng = random.Random(n_texts)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(n_texts)
    ]


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def make_tiktoken_encoder(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def make_huggingface_encoder(name):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file(name)))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(resolve_tokenizer_file(queries.RANKS_FILE))


def test_perfect_hash_is_minimal_and_rejects_unknown_and_duplicate_keys(vocabulary):
    tokens = vocabulary.tokens.to_pylist()
    assert (
        sorted(vocabulary.index.slots(tokens))
        == list(vocabulary.index.find(tokens))
        == list(range(len(tokens)))
    )
    assert set(
        vocabulary.index.find([b"", *[token + b"\xff\xff" for token in tokens]])
    ) == {-1}
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash([b"a", b"a"])


def test_bpe_merges_lowest_rank_first_then_leftmost():
    ranks = {b"a": 0, b"b": 1, b"c": 2, b"bc": 3, b"ab": 4, b"aa": 5}
    assert merge_bytes(b"abc", ranks) == [0, 3]
    assert merge_bytes(b"aaa", ranks) == [5, 0]


@pytest.mark.parametrize("capacity", [0, 300, 1 << 20])
def test_pretokenization_and_caching_preserve_token_ids(vocabulary, capacity):
    reference_encode = make_tiktoken_encoder(vocabulary)
    cache = PieceCache(
        lambda pieces: pa.array(map(reference_encode, pieces), ID_LISTS), capacity
    )
    for texts in (generate_random_texts(8_000), [], [""], generate_random_texts(2_000)):
        ids, offsets = cache.encode(pa.array(texts, pa.string()))
        assert pa.ListArray.from_arrays(offsets, ids).to_pylist() == list(
            map(reference_encode, texts)
        )


def test_piece_cache_handles_hash_collisions(vocabulary):
    reference_encode = make_tiktoken_encoder(vocabulary)
    cache = PieceCache(lambda pieces: pa.array(map(reference_encode, pieces), ID_LISTS))
    colliding_texts = [
        f"beginning{middle}conclusion" for middle in ("one", "two", "six")
    ]
    for texts in (colliding_texts, colliding_texts[::-1], colliding_texts[:1]):
        ids, offsets = cache.encode(pa.array(texts))
        assert pa.ListArray.from_arrays(offsets, ids).to_pylist() == list(
            map(reference_encode, texts)
        )


@pytest.mark.parametrize("name", [queries.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_encoding_matches_tiktoken_and_round_trips(spark, name):
    vocabulary = Vocabulary.read(resolve_tokenizer_file(name))
    rows = [*EDGE_CASE_ROWS, *enumerate(generate_random_texts(3_000))]
    reference_encode = make_tiktoken_encoder(vocabulary)
    expected = [
        (doc_id, pack_token_ids(reference_encode(text or "")), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_same_rows(
        decode(encode(create_corpus_df(spark, rows), vocabulary), vocabulary), expected
    )


def test_round_trip_query(spark, sample_dir, vocabulary):
    def compute_count_and_digests(text):
        ids = reference_encode(text)
        return (
            len(ids),
            hashlib.sha256(pack_token_ids(ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    reference_encode = make_tiktoken_encoder(vocabulary)
    expected = [
        (doc_id, *compute_count_and_digests(text or ""))
        for doc_id, text in read_sample_rows(sample_dir)
    ]
    assert_same_rows(queries.bpe_round_trip(spark, sample_dir), expected)


def test_concatenating_pieces_preserves_token_ids():
    encoder = TextEncoder.read(resolve_tokenizer_file(queries.TOKENIZER_FILE))
    texts = generate_random_texts(20_000)
    assert encoder.is_byte_level
    ids, offsets = encoder.load()(pa.array(texts))
    assert pa.ListArray.from_arrays(offsets, ids).to_pylist() == list(
        map(make_huggingface_encoder(queries.TOKENIZER_FILE), texts)
    )


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_files_store_all_documents_contiguously_in_order(spark, tmp_path, name):
    rows = [*EDGE_CASE_ROWS, *enumerate(generate_random_texts(800))]
    reference_encode = make_huggingface_encoder(name)
    write_token_files(
        create_corpus_df(spark, rows),
        str(tmp_path),
        resolve_tokenizer_file(name),
        end_id=2,
    )
    stored_rows = sorted(
        collect_tuples(
            read_token_files(spark, str(tmp_path)), "start", "n_tokens", "doc_id", "ids"
        )
    )
    start_offsets, lengths, doc_ids, ids = map(list, zip(*stored_rows, strict=True))
    assert_same_rows(
        zip(doc_ids, ids, strict=True),
        [(doc_id, [*reference_encode(text), 2]) for doc_id, text in rows],
    )
    assert lengths == list(map(len, ids))
    assert start_offsets == [0, *accumulate(lengths[:-1])]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert (
        pq.read_table(sorted(tmp_path.glob("ids/*.parquet")))["ids"].to_pylist() == ids
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            create_corpus_df(spark, rows),
            str(tmp_path),
            resolve_tokenizer_file(name),
            end_id=2,
        )


@pytest.mark.parametrize(
    ("encoding", "stored"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_layout_supports_selective_reads(spark, tmp_path, encoding, stored):
    rows = [(doc_id, generate_prose(doc_id, 100)) for doc_id in range(400)]
    reference_encode = make_huggingface_encoder(queries.TOKENIZER_FILE)
    layout = TokenFileLayout(
        encoding, docs_per_shard=80, row_group_bytes=16_000, page_bytes=2_000
    )
    write_token_files(
        create_corpus_df(spark, rows),
        str(tmp_path),
        resolve_tokenizer_file(queries.TOKENIZER_FILE),
        2,
        layout,
    )
    footers = [pq.read_metadata(path) for path in tmp_path.glob("ids/*.parquet")]
    doc_id_chunk = footers[0].row_group(0).column(1)
    ids_chunk = footers[0].row_group(0).column(4)
    assert len(footers) == 5 and all(footer.num_row_groups > 1 for footer in footers)
    assert (
        stored in ids_chunk.encodings
        and "DELTA_BINARY_PACKED" in doc_id_chunk.encodings
    )
    assert doc_id_chunk.has_column_index and ids_chunk.has_offset_index

    single_doc_df = read_token_files(spark, str(tmp_path)).where("doc_id = 123")
    assert collect_tuples(single_doc_df, "ids") == [
        ([*reference_encode(rows[123][1]), 2],)
    ]
    stream = [token for _, text in rows for token in (*reference_encode(text), 2)]
    for start, end in [
        (0, 1),
        (20_011, 61_234),
        (len(stream) - 5, len(stream) + 5),
        (70, 70),
    ]:
        range_rows = sorted(
            collect_tuples(
                read_token_range(spark, str(tmp_path), start, end), "start", "ids"
            )
        )
        assert [token for _, token_ids in range_rows for token in token_ids] == stream[
            start:end
        ]


def test_token_files_query(spark, sample_dir):
    rows = sorted(read_sample_rows(sample_dir))
    reference_encode = make_huggingface_encoder(queries.TOKENIZER_FILE)
    ids_by_doc = [[*reference_encode(text), 2] for _, text in rows]
    start_offsets = accumulate(map(len, ids_by_doc), initial=0)
    expected = [
        (row[0], start, len(ids), zlib.crc32(pack_token_ids(ids)))
        for row, ids, start in zip(rows, ids_by_doc, start_offsets)
    ]
    assert_same_rows(queries.token_files(spark, sample_dir), expected)

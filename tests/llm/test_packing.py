import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit
from tokenizers import Tokenizer

from forecourt.llm import plans
from forecourt.llm.packing import OpenBins, assemble_sequences, pack_documents
from forecourt.llm.tokens import TokenEncoder
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, words
from tests.support.compare import rows

TEXT_FRAGMENTS = [
    *" \n\t\xa0 \x85\x1c",
    "  ",
    " a",
    "word",
    "'s",
    "12",
    "é",
    "日本",
    "…",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[plans.TOKENIZER_FILENAME, "word_bpe_49k.json"])
def encoder(request):
    return TokenEncoder(
        plans.tokenizer_file().with_name(request.param).read_text("utf-8")
    )


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_batch_encoding_matches_per_text_encoding(encoder, texts):
    ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    encode = encoder.tokenizer.encode
    expected = [encode(text or "", add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@given(st.lists(st.integers(1, 20)), st.integers(1, 4))
def test_bin_packing_uses_best_fit_and_closes_fullest_bin(sizes, max_open_bins):
    bins, loads = OpenBins(20, max_open_bins), []
    for size in sizes:
        load = max((load for load in loads if load + size <= 20), default=0)
        if load or (len(loads) == max_open_bins and size < 20):
            loads.remove(load or max(loads))
        loads += [load + size] if load + size < 20 else []
        assert bins.place(size)[1] == load and bins.open == len(loads) <= max_open_bins


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(0)
    texts = (
        [" ".join(words(rng, rng.randrange(60))) for _ in range(100)]
        + EDGE_CASE_TEXTS
        + [" a" * 63]
    )
    docs = make_documents(spark, texts).withColumn("length", lit("clash"))
    pieces = pack_documents(
        docs, plans.tokenizer_file(), capacity=64, end_id=9, open_bins=8
    )
    unpacked = defaultdict(dict)
    for ids, length, segments in rows(
        assemble_sequences(pieces), "ids", "length", "segments"
    ):
        ids = np.frombuffer(ids, "<u4").tolist()
        assert len(ids) == length <= 64
        for segment in segments:
            unpacked[segment["doc_id"]][segment["piece"]] = ids[segment["offset"] :][
                : segment["length"]
            ]
    tokenizer = Tokenizer.from_file(str(plans.tokenizer_file()))
    for doc_id, text in enumerate(texts):
        parts = [unpacked[doc_id][n] for n in range(len(unpacked[doc_id]))]
        assert sum(parts, []) == [*tokenizer.encode(text or "").ids, 9]
        assert all(len(part) == 64 for part in parts[1:])


def test_handles_duplicate_rows_null_ids_and_empty_table(spark):
    docs = make_documents(spark, [(1, "a"), (1, "a"), (None, None)], partitions=1)
    pieces = pack_documents(docs, plans.tokenizer_file())
    assert rows(pieces.orderBy("offset"), "doc_id", "offset") == [
        (1, 0),
        (1, 2),
        (None, 4),
    ]
    assert pack_documents(docs.limit(0), plans.tokenizer_file()).count() == 0


def test_sequence_count_is_near_optimal_on_sample(spark, sample):
    pieces = plans.packed_pieces(spark, sample)
    n_sequences, n_tokens = pieces.agg(
        count_distinct("sequence_id"), F.sum("length")
    ).first()
    assert n_tokens / 2048 <= n_sequences <= 1.01 * n_tokens / 2048

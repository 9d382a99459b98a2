"""Pieces and their places against what the tokenizer library itself returns."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from leadflow.llm import subwords
from tests.llm.conftest import prose


def odd_texts(count: int) -> list[str]:
    """Made-up texts of plain, accented, wide, joined and invisible characters."""
    draw = random.Random(4)
    parts = ["a", "B", "the", "é", "é", " ", "  ", "\t", "\n", "▁", "漢字", "ﾊﾟ", "ｱ", "①", "ﬁ", "\xad", "\U0001F600",
             "\x00", "\x01", "　", "</s>", "<0x41>", "9", "가", "​", "가"]
    return ["", " ", "   ", "\t", "\x01", *("".join(draw.choices(parts, k=draw.randrange(1, 40))) for _ in range(count))]


@pytest.mark.parametrize("rule", [None, "nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("single_spaces", [False, True])
def test_pieces_and_places_match_the_library(rule, single_spaces):
    proto = ModelProto.FromString(subwords.read_model())
    if rule:
        source = ModelProto.FromString(SentencePieceNormalizer(rule_name=rule).serialized_model_proto())
        proto.normalizer_spec.precompiled_charsmap = source.normalizer_spec.precompiled_charsmap
    proto.normalizer_spec.remove_extra_whitespaces = single_spaces
    model = proto.SerializeToString()
    library, own = SentencePieceProcessor(model_proto=model), subwords.Encoder(model)
    texts = odd_texts(1500)
    for text, (ids, begins, ends) in zip(texts, own.encode(texts), strict=True):
        want = library.encode(text, return_type="offset_mapping", return_bytes=True)
        assert ids.tolist() == [*want["ids"], library.eos_id()], repr(text)
        assert list(zip(begins.tolist(), ends.tolist()))[:-1] == want["offsets"], repr(text)


def test_encoded_rows_decode_to_their_texts(spark, odd_documents):
    model = subwords.read_model()
    encoded = subwords.encode_texts(odd_documents, model)
    got = sorted((str(r.doc_id), r.text) for r in subwords.decode_texts(encoded, model).collect())
    assert got == sorted((str(r.doc_id), r.text or "") for r in odd_documents.collect())
    assert encoded.where("doc_id IN (101, 102)").select("ids", "ends").distinct().collect() == [([2], [0])]
    assert subwords.encode_texts(odd_documents.where("false"), model).count() == 0


def test_document_digests_match_the_library(spark, tmp_path):
    texts = [*odd_texts(50), None, prose(1, 30_000)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    library = SentencePieceProcessor(model_proto=subwords.read_model(), add_eos=True)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in subwords.encoded_documents(spark, str(tmp_path)).orderBy(F.col("doc_id")).collect():
        ids = library.encode(texts[row.doc_id] or "")
        assert tuple(row)[1:] == (len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids)))

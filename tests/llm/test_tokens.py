"""Encoding, decoding and token files against the tokenizers library."""

from __future__ import annotations

import os
import random
import sys

import numpy as np
import pytest
from tokenizers import Tokenizer

from folio.llm.bpe import ByteBpe, decode_documents, encode_documents
from folio.llm.elias_fano import EliasFano
from folio.llm.token_files import TokenFile, read_token_files, write_token_files

from .conftest import odd_rows

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_every_character_is_encoded_as_by_the_library(library):
    bpe = ByteBpe(FILE)
    characters = [chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c}b {c} {c}{c}1 " for c in characters[i:i + 500])
             for i in range(0, 0x32000, 500)]
    for text, found in zip(texts, library.encode_batch_fast(texts, add_special_tokens=False)):
        assert bpe.encode(text) == packed(found.ids)


def test_documents_are_encoded_and_decoded(odd, nothing, library):
    coded = decode_documents(encode_documents(odd, FILE), FILE)
    assert coded.columns == [*odd.columns, "ids", "decoded"]
    rows = coded.collect()
    assert len(rows) == len(odd_rows())
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert bytes(row.ids) == packed(ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False) == (row.text or "")
    assert encode_documents(nothing, FILE).count() == 0


def test_token_files_return_every_document(odd, nothing, library, scratch):
    files = write_token_files(odd, FILE, 2, scratch + "/ids")
    rows = read_token_files(files).orderBy("start").collect()
    expected = sorted(((r[0], packed(library.encode(r[1] or "", add_special_tokens=False).ids + [2]))
                       for r in odd_rows()), key=lambda r: (r[0] is not None, r[0] or 0))
    assert [(r.doc_id, bytes(r.ids)) for r in rows] == expected
    assert [r.start for r in rows] == np.cumsum([0] + [len(i) // 4 for _, i in expected])[:-1].tolist()
    assert read_token_files(write_token_files(nothing, FILE, 2, scratch + "/none")).count() == 0


def test_boundaries_take_few_bits(odd, scratch):
    path = write_token_files(odd, FILE, 2, scratch + "/ids").first().path
    file = TokenFile(path)
    begins, ends = file.bounds(np.arange(len(file)))
    assert begins[0] == 0 and (begins[1:] == ends[:-1]).all() and ends[-1] == len(file.ids)
    assert file.ids.dtype.itemsize == 2


@pytest.mark.parametrize("top", [1, 7, 1000, 1 << 40])
def test_elias_fano_against_a_sorted_list(top):
    rng = random.Random(top)
    for n in (0, 1, 5, 300):
        values = np.array(sorted(rng.randrange(top) for _ in range(n)), np.uint64)
        code = EliasFano.encode(values)
        assert code.get(np.arange(n)).tolist() == values.tolist()
        asked = np.array([0, top, *(rng.randrange(top + 2) for _ in range(50)), *values[:20]],
                         np.uint64)
        place, equal = code.successor(asked)
        assert place.tolist() == np.searchsorted(values, asked).tolist()
        assert equal.tolist() == np.isin(asked, values).tolist()

"""Digests and flags that the corpus queries derive, against plain computations."""

import hashlib
import re
import zlib
from array import array

import pytest
import xxhash

from stationflow.llm import packing, queries

PASSAGE = " ".join(f"w{i}" for i in range(25))
#: Texts made up for the tests; the second repeats the first one's passage.
TEXTS = {1: f"Start\there  {PASSAGE} end", 2: f"{PASSAGE}\nnew É words", 3: None, 4: "",
         5: "Start Here", 6: "start\nhere", 7: "number " * 3000}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string") \
        .write.parquet(f"{path}/documents.parquet")
    return path


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_packed_pieces_name_their_tokens(spark, folder):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(packing.default_tokenizer("word_bpe_49k.json"))
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in TEXTS.items()}
    rows = queries.pack_corpus(spark, folder).collect()
    for r in rows:
        piece = array("I", ids[r.doc_id][r.start:r.start + r.length])
        assert (r.ids_crc32, r.doc_tokens) == (zlib.crc32(piece.tobytes()), len(ids[r.doc_id]))
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))


def test_kept_words_digest(spark, folder):
    kept = {i: words(t) for i, t in TEXTS.items()}
    kept[2] = kept[2][25:]
    kept[7] = kept[7][:1]  # the window from the second word on repeats the first
    for r in queries.remove_repeated_passages(spark, folder).collect():
        left = kept.pop(r.doc_id)
        assert (r.n_words, r.n_removed) == (len(words(TEXTS[r.doc_id])), r.n_words - len(left))
        assert r.kept_sha256 == hashlib.sha256(" ".join(left).encode()).hexdigest()
    assert not kept


def fingerprint(text):
    found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(text)]
    runs = [" ".join(found[i:i + 4]) for i in range(max(1, len(found) - 3))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(spark, folder):
    prints = {i: fingerprint(t) for i, t in TEXTS.items()}
    groups = {i: i for i in prints}
    for _ in prints:
        groups = {i: min(groups[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
                  for i in prints}
    found = queries.group_near_duplicates(spark, folder).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == \
        {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}

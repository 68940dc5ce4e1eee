import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from regharvest.llm import bpe


@pytest.fixture(scope="module")
def ranks():
    return bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN.removeprefix("(?U)"), mergeable_ranks=ranks, special_tokens={})


TEXTS = [
    None,
    "",
    " ",
    "Hello   world!  It's   we'll\n\n\n  done\t.\n",
    "<|endoftext|> is text",
    "naïve café 東京タワー ខ្មែរ 🙂🙂 ½ Ⅷ ٣٤٥",
    "no\xa0break space　here \x85 next\x00null",
    "a" * 5_000 + " " * 300 + "xyz" * 900,
    "!?" * 400 + "'''s 'S 've",
    "word " * 30_000,
]


def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks, library):
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choices("abc eéñ\n '.,19東‍\xa0", k=rng.randrange(400))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    encoded = bpe.encode(docs, ranks)
    rows = {r.doc_id: r for r in bpe.decode(encoded, ranks).collect()}
    for i, text in enumerate(texts):
        assert list(rows[i].token_ids) == library.encode_ordinary(text or ""), text
        assert bytes(rows[i].decoded) == (text or "").encode()
    digests = {r.doc_id: r for r in bpe.token_digests(docs, ranks).collect()}
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        assert digests[i].n_tokens == len(ids)
        assert digests[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_long_words_merge_like_short_ones(ranks, library):
    rng = random.Random(4)
    for size in (65, 66, 90, 700):
        word = "".join(rng.choices("thereading", k=size))
        assert bpe.merge_word(word.encode(), ranks) == library.encode_ordinary(word)


def test_empty_table(spark, ranks):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.token_digests(docs, ranks).count() == 0
    assert bpe.decode(bpe.encode(docs, ranks), ranks).columns == ["doc_id", "text", "token_ids", "decoded"]

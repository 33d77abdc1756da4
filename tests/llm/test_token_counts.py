"""Token counts by pre-token against the library's encoding of whole texts."""

import os
from collections import Counter

from sentencepiece import SentencePieceProcessor

from statusflow.llm import token_counts


def test_counts_equal_whole_text_encoding(spark, odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    made_up = [None, "", " ", "  ", "a", " a", "a ", "a  b   c  ", "a\n b\t\tc \n", "▁x ▁ y", "</s> <s>x", "\u3000é\x00", "w " * 5_000, "x" * 9_000]
    stored = [r.text for r in spark.read.parquet(f"{odd}/documents.parquet").select("text").collect()]
    rows = list(enumerate(made_up + stored)) + [(0, None), (4, "a"), (4, "b b"), (None, "a"), (None, None)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, n_tokens int")
    library = SentencePieceProcessor(model_file=path)
    sizes = [len(library.encode(t or "")) for _, t in rows]
    expected = Counter((i, len((t or "").encode()), n, n > 4_096) for (i, t), n in zip(rows, sizes))
    assert Counter(map(tuple, token_counts.count_tokens(docs, path).collect())) == expected
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0

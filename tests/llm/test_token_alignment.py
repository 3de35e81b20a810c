"""Token alignment against a token-by-token version on odd texts."""

import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from custlake.llm import token_alignment

TEXTS = [
    None, "", " ", "one", "It's 12,345 words.", "two  spaces and\n\n \nlines ", " before and after ", "▁ looks like a space",
    "ü日本 \U0001f600 é́ ﬁ", "<|endoftext|> <s> <0x41>", "a" * 500, "nul\x00 and \x1c sign", "one", "the end of the sentence " * 40, "tab\tand\xa0space",
]


def slow_alignment(texts, files):
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    bytes_of = {i: token for token, i in token_alignment.byte_level_tokens(files[0]).items()}
    piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    documents = []
    for text in texts:
        left, right = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        if text and not b"".join(bytes_of[i] for i in left) == b"".join(map(piece, right)) == (" " + text).encode():
            left, right = [], []
        groups, own, i, k = [], ([], []), 0, 0
        n = m = 0
        while i < len(left) or k < len(right):
            if n <= m and i < len(left):
                own[0].append(left[i])
                n, i = n + len(bytes_of[left[i]]), i + 1
            else:
                own[1].append(right[k])
                m, k = m + len(piece(right[k])), k + 1
            if n == m:
                groups.append(own)
                own = ([], [])
        documents.append((left, right, groups))
    return documents


def test_alignment_equals_the_slow_version(spark):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(TEXTS)], "doc_id long, text string, a string").repartition(3)
    found = {r.doc_id: r for r in token_alignment.aligned_documents(docs, *files).collect()}
    wanted = slow_alignment(TEXTS, files)
    counts = Counter((x[-1], y[-1]) for _, _, groups in wanted for x, y in groups)
    best = Counter()
    for (_, right), n in counts.items():
        best[right] = max(best[right], n)
    assert len(found) == len(TEXTS)
    for k, (left, right, groups) in enumerate(wanted):
        links = [(x[-1], y[-1]) for x, y in groups]
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        assert tuple(found[k]) == (
            k, len(left), len(right), len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), text,
        )
    assert token_alignment.aligned_documents(docs.limit(0), *files).count() == 0

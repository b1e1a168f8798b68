"""Token alignment against a version that tokenizes whole texts and follows every byte, on texts made up for this test."""

import hashlib
from collections import Counter, defaultdict

import pytest

from pnlcube.llm.alignment import PIECE_LEVEL, token_alignment
from pnlcube.llm.tokens import BYTE_LEVEL, tokenizer_file

TEXTS = [
    *["The quick brown fox.", "The quick brown fox.", "The quick  brown fox. ", None, "", " ", "  lead", "a\nb\r\n c\t d;\r\n", "tail  "],
    *["<|endoftext|> is text, <s>too</s> <unk>", "▁x isn't a space", "nbsp   wide　 x", "é é ① 漢字仮名 🙂", "x" * 3000],
    *["word " * 5000, "\x00null\x01", "The quick brown fox.", "don't they're 12345 67"],
]


def expected(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(tokenizer_file(BYTE_LEVEL))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=tokenizer_file(PIECE_LEVEL))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(x): x for x in printable} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in printable)}
    found, held = [], defaultdict(set)
    for doc, text in enumerate(texts):
        full = (" " + (text or "")).encode()
        ids_a = a.encode(" " + (text or ""), add_special_tokens=False).ids
        ids_b = b.encode(text or "")
        bytes_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or b"".join(bytes_a) != full or b"".join(bytes_b) != full:
            found.append(None)
            continue
        groups, i, j, at_a, at_b, now = [], 0, 0, 0, 0, ([], [])
        while i < len(ids_a) or j < len(ids_b):
            if at_a <= at_b and i < len(ids_a):
                now[0].append(ids_a[i])
                at_a, i = at_a + len(bytes_a[i]), i + 1
            else:
                now[1].append(ids_b[j])
                at_b, j = at_b + len(bytes_b[j]), j + 1
            if at_a == at_b:
                groups.append(now)
                now = ([], [])
        links = Counter((x, y) for xs, ys in groups for x in xs for y in ys)
        for pair in links:
            held[pair].add(doc)
        found.append((len(ids_a), len(ids_b), groups, links))
    best = {}
    for (x, _), docs in held.items():
        best[x] = max(best.get(x, 0), len(docs))
    out = []
    for f in found:
        if f is None:
            out.append((0, 0, 0, 0, 0, 0, ""))
            continue
        n_a, n_b, groups, links = f
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        n_best = sum(n for p, n in links.items() if len(held[p]) == best[p[0]])
        count_sum = sum(n * len(held[p]) for p, n in links.items())
        out.append((n_a, n_b, len(groups), sum(links.values()), n_best, count_sum, hashlib.sha256(written.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("common", [1 << 19, 20])
def test_alignment_equals_following_every_byte(spark, common):
    schema = "doc_id long, text string, copies long, links string"
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(TEXTS)], schema).repartition(3)
    files = tokenizer_file(BYTE_LEVEL), tokenizer_file(PIECE_LEVEL)
    got = {r[0]: tuple(r[1:]) for r in token_alignment(docs, *files, common=common).collect()}
    assert got == dict(enumerate(expected(TEXTS)))
    assert sum(1 for v in got.values() if v[0] == 0) == 3  # null, empty, and the text that holds the mark for a space


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment(docs, tokenizer_file(BYTE_LEVEL), tokenizer_file(PIECE_LEVEL)).count() == 0
    only_null = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert token_alignment(only_null, tokenizer_file(BYTE_LEVEL), tokenizer_file(PIECE_LEVEL)).collect()[0].groups_sha256 == ""

"""Corpus operators against plain brute-force versions, on small texts made up for these tests."""

import hashlib
import itertools
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pnlcube.llm.decontamination import benchmark_matches
from pnlcube.llm.languages import best_path, language_spans, learn_languages
from pnlcube.llm.near_duplicates import _alike_in_block, near_duplicates, wide_sketch
from pnlcube.llm.packing import hilbert_keys, pack_documents
from pnlcube.llm.pseudonyms import permuted_number, pseudonymised
from pnlcube.llm.quality import text_quality
from pnlcube.llm.range_coder import decode_blocks, encode_blocks
from pnlcube.llm.repeated_passages import _anchors, _unpacked, suffix_array, without_repeats
from pnlcube.llm.text import likely_of, of_documents
from pnlcube.llm.token_counts import token_counts
from pnlcube.llm.token_files import read_segment, read_token_files, write_segment, write_token_files
from pnlcube.llm.tokens import BYTE_LEVEL, WORD_LEVEL, tokenizer_file
from pnlcube.llm.toxicity import learn_toxicity, toxicity_scores
from pnlcube.session import new_output_dir, shared_dir

random.seed(5)
VOCABULARY = ["".join(random.choices("abdeiklmnorstu", k=random.randint(2, 8))) for _ in range(400)]


def prose(n):
    return " ".join(random.choices(VOCABULARY, k=n)).capitalize() + "."


def edited(text, n):
    words = text.split(" ")
    for _ in range(n):
        words[random.randrange(len(words))] = "changed"
    return " ".join(words)


BASE = prose(150)
PASSAGE = prose(60)
TEXTS = [
    *[BASE, BASE, edited(BASE, 2), edited(BASE, 4), edited(BASE, 30), BASE.upper(), None, "", " \n\t ", "one", "one", "One two  three\n\n four ", "a   b"],
    *[prose(80) + "\n" + PASSAGE + "\n" + prose(20), PASSAGE, prose(10) + " " + PASSAGE, "é" * 70, "é" * 60, "x" * 300, prose(30_000), "<|endoftext|> é 12 3"],
]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with odd rows among them, and extra columns whose names the operators use themselves."""
    rows = [(i, t, "en" if i % 5 else None, i, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n long, value string").repartition(3).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def library_ids(name, text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file(name)).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("common", [0, 50])
def test_token_counts_equal_the_library(docs, empty, common):
    got = {r.doc_id: r for r in token_counts(docs, tokenizer_file(BYTE_LEVEL), common=common).collect()}
    for i, t in enumerate(TEXTS):
        n = len(library_ids(BYTE_LEVEL, t))
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((t or "").encode()), n, n > 1024)
    assert token_counts(empty, tokenizer_file(BYTE_LEVEL)).count() == 0


def test_pieces_fill_sequences_and_hold_each_id_once(docs, empty):
    rows = pack_documents(docs, tokenizer_file(WORD_LEVEL), size=256).collect()
    by_doc = {}
    for r in sorted(rows, key=lambda r: r.start):
        by_doc.setdefault(r.doc_id, []).append(r)
    for i, t in enumerate(TEXTS):
        assert b"".join(r.ids for r in by_doc[i]) == np.array([*library_ids(WORD_LEVEL, t), 1], "<u4").tobytes()
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id] and r.ids_crc32 == zlib.crc32(r.ids)
        filled[r.sequence_id] += r.length
    assert all(n <= 256 and n & (n - 1) == 0 for n in filled.values())
    assert pack_documents(empty, tokenizer_file(WORD_LEVEL)).count() == 0


def test_hilbert_neighbours_touch():
    points = np.stack(np.meshgrid(*[np.arange(4)] * 4), -1).reshape(-1, 4)
    keys = hilbert_keys(points, 2)
    assert sorted(keys) == list(range(256))
    assert set(np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(1)) == {1}


def test_token_files_round_trip(spark, docs, empty):
    path = new_output_dir(spark, "files")
    write_token_files(docs, tokenizer_file(BYTE_LEVEL), path)
    got = {r.doc_id: r for r in read_token_files(spark, path).collect()}
    for i, t in enumerate(TEXTS):
        assert got[i].ids == [*library_ids(BYTE_LEVEL, t), 0]
    path = new_output_dir(spark, "files")
    write_token_files(empty, tokenizer_file(BYTE_LEVEL), path)
    assert read_token_files(spark, path).count() == 0


def test_coder_and_damage():
    rng = np.random.default_rng(2)
    ids = np.minimum(rng.pareto(0.5, (40, 300)) * 9, 65535).astype(np.int64)
    assert (decode_blocks(encode_blocks(ids, np.full(40, 300)), np.full(40, 300)) == ids).all()
    raw = bytearray(write_segment(np.array([7]), np.array([300]), ids[0]))
    assert (read_segment(bytes(raw))[2] == ids[0]).all()
    raw[-40] ^= 1
    with pytest.raises(ValueError):
        read_segment(bytes(raw))


def test_suffixes_come_in_order():
    text = np.random.default_rng(1).integers(1, 3, 500).astype(np.uint8)
    text[::41] = text[-1] = 0
    raw = text.tobytes() + bytes(60)
    order, _ = suffix_array(text)
    found = [raw[i : i + 50] for i in order]
    assert sorted(order) == list(range(500)) and found == sorted(found)


def test_repeated_passages(docs, empty):
    got, seen = {r.doc_id: r for r in without_repeats(docs).collect()}, set()
    for i, t in enumerate(TEXTS):
        raw = (t or "").encode()
        windows = [raw[k : k + 50] for k in range(len(raw) - 49)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        seen.update(windows)
        kept = bytes(b for k, b in enumerate(raw) if k not in gone)
        spans = sum(k - 1 not in gone for k in gone)
        assert tuple(got[i]) == (i, len(raw), len(gone), spans, hashlib.sha256(kept).hexdigest())
    assert without_repeats(empty).count() == 0


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_a_passage_of_every_document_does_not_gather_in_one_place():
    passage = " ".join(f"word{i}" for i in range(60))
    texts = [f"text {i} {passage} {i * i}" for i in range(300)]
    found = pa.Table.from_batches(_anchors([pa.record_batch({"doc_id": np.arange(300), "text": texts})]))
    open_places = _unpacked(found["anchors"], np.int32)[_unpacked(found["starts"], np.int32) >= 0]
    assert np.unique(open_places, return_counts=True)[1].max() <= 2


def test_near_duplicates(docs, empty, monkeypatch):
    monkeypatch.setattr("pnlcube.llm.near_duplicates.SHORT_LIST", 2)
    got, sets, root = {r.doc_id: r for r in near_duplicates(docs).collect()}, [], list(range(len(TEXTS)))
    for i, t in enumerate(TEXTS):
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words_of(t)]
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
        for j in range(i):
            if sets[i] & sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    for i, s in enumerate(sets):
        assert tuple(got[i]) == (i, len(s), root[i], root[i] == i)
    assert near_duplicates(empty).count() == 0


def test_only_the_result_stays_stored(spark, docs):
    folder = Path(shared_dir(spark).removeprefix("file:")) / "pnlcube"
    before = set(folder.glob("*")) if folder.exists() else set()
    near_duplicates(docs)
    assert len(set(folder.glob("*")) - before) == 1


def test_texts_of_other_documents_leave_before_the_shuffle(spark, capsys):
    docs = spark.range(4000).selectExpr("id % 3900 - 50 AS doc_id", "concat('text ', id) AS text")
    ids = spark.range(0, 5000, 100).toDF("doc_id")
    found = of_documents(docs, ids)
    assert sorted(found.collect()) == sorted(docs.where("doc_id >= 0 and doc_id % 100 = 0").collect())
    assert found.count() <= likely_of(docs, ids).count() < found.count() + 40
    found.explain("extended")
    plan = capsys.readouterr().out.split("Optimized Logical Plan")[1].split("Physical Plan")[0]
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert ["_word" in line for line in joins] == [False, True], plan


def test_short_texts_inside_longer_copies_are_linked(spark):
    texts = []
    for _ in range(150):  # 31 shingles in 41: the longer text's sketch lacks some values of the shorter one
        words = [f"w{random.getrandbits(40)}" for _ in range(45)]
        texts += [" ".join(words[:35]), " ".join(words)]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i - i % 2 for i in range(len(texts))}


def test_long_lists_keep_texts_inside_longer_copies():
    rng, sketches = np.random.default_rng(3), []
    for _ in range(150):
        longer = rng.integers(0, 1 << 64, 4000, np.uint64)
        sketches += [wide_sketch(np.sort(s)) for s in (longer[:3000], longer)]
    ids = np.arange(len(sketches))
    block = pa.table({"doc_id": ids, "component": ids, "n": np.tile([3000, 4000], 150), "wide": pa.array(sketches, pa.list_(pa.int32()))})
    found = _alike_in_block(75)(block)
    assert set(zip(found["a"].to_pylist(), found["b"].to_pylist(), strict=True)) == {(i + 1, i) for i in range(0, len(ids), 2)}


def test_quality_statistics(docs, empty):
    got = {r.doc_id: r for r in text_quality(docs).collect()}
    for i, t in enumerate(TEXTS):
        w = words_of(t)
        windows = Counter(zip(w, w[1:], w[2:], strict=False))
        inside = {k + j for k, x in enumerate(zip(w, w[1:], w[2:], strict=False)) if windows[x] > 1 for j in range(3)}
        lines = [x for x in (t or "").split("\n") if words_of(x)]
        expected = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(inside))
        assert tuple(got[i])[1:6] == expected
        assert got[i].base_failed == (len(w) < 50 or 100 * len(inside) > 50 * len(w))
    assert text_quality(empty).count() == 0


@pytest.mark.parametrize("edits", [0, 3])
def test_copies_do_not_widen_the_quality_band(spark, edits):
    # The damaged texts are made up for the test: three in ten characters are replaced.
    good = [prose(100) for _ in range(400)]
    damaged = ["".join(c if random.random() < 0.7 else random.choice("#*$%&|<>XQZ0147") for c in prose(100)) for _ in range(5)]
    copied = " ".join(random.choices(VOCABULARY[:60], k=120))
    texts = damaged + good + [edited(copied, edits) for _ in range(160)]
    df = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in text_quality(df).where("kept").collect()}
    assert not kept & set(range(5)) and kept >= set(range(5, 405))


def test_benchmark_items_are_found(spark, docs, empty):
    items = spark.createDataFrame([(1, PASSAGE), (2, prose(40)), (3, None), (4, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_matches(docs, items).collect()}
    assert found == {(i, 1) for i, t in enumerate(TEXTS) if t and PASSAGE.lower() in t.lower()}
    assert benchmark_matches(empty, items).count() == 0


def test_benchmark_items_with_changed_outer_words_are_found(spark):
    texts = [prose(n) for n in range(18, 40) for _ in range(10)]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    quoted = [(i, f'{prose(30)} "{t}" {prose(30)}') for i, t in enumerate(texts)]
    found = {(r.doc_id, r.item_id) for r in benchmark_matches(spark.createDataFrame(quoted, "doc_id long, text string"), items).collect()}
    assert found == {(i, i) for i in range(len(texts))}


def test_pseudonyms_keep_format_and_links(spark):
    # All of these are made up for the test.
    texts = ["card 4111 1111 1111 1111", "again 4111 1111 1111 1111, not 4111 1111 1111 1112", "jo.doe7@example.com on 2021-02-28", "2021-02-30 and 300.1.1.1", None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    new = [r.text for r in pseudonymised(df, "key").orderBy("doc_id").collect()]
    card = new[0][5:]
    assert card != texts[0][5:] and re.fullmatch(r"\d{4}( \d{4}){3}", card)
    assert new[1] == f"again {card}, not 4111 1111 1111 1112"
    assert re.fullmatch(r"[a-z]{2}\.[a-z]{3}\d@example\.com on \d{4}-\d\d-\d\d", new[2]) and new[2] != texts[2]
    assert new[3:] == texts[3:]
    assert spark.range(35).select(F.countDistinct(permuted_number(F.col("id"), 5, 7, "k", "d"))).first()[0] == 35


def test_spellings_of_one_value_stay_linked(spark):
    # All of these are made up for the test.
    spellings = [
        ["4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111"],
        ["555-123-4567", "(555) 123-4567", "+1 555 123 4567", "+15551234567"],
        ["jo.doe7@example.com", "Jo.Doe7@example.com", "JO.DOE7@example.com"],
    ]
    flat = [x for group in spellings for x in group]
    df = spark.createDataFrame(list(enumerate(flat)), "doc_id int, text string")
    new = {flat[r.doc_id]: r.text for r in pseudonymised(df, "key").collect()}
    for old, text in new.items():
        assert text != old and re.sub("[0-9]", "0", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text.split("@")[0]))) == re.sub(
            "[0-9]", "0", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", old.split("@")[0]))
        )
    assert len({re.sub("[^0-9]", "", new[x]) for x in spellings[0]}) == 1
    assert len({re.sub("[^0-9]", "", new[x])[-10:] for x in spellings[1]}) == 1
    assert len({new[x].lower() for x in spellings[2]}) == 1


def test_best_path_equals_brute_force():
    rng = np.random.default_rng(4)
    paths = np.array(list(itertools.product(range(3), repeat=5)))
    changes = np.count_nonzero(np.diff(paths, axis=1), axis=1)
    for _ in range(500):
        scores, penalty = rng.normal(0, 3, (5, 3)), rng.uniform(0, 8)
        worth = scores[np.arange(5), paths].sum(1) - penalty * changes
        found = (paths == best_path(scores, penalty)).all(1)
        assert abs(worth[found][0] - worth.max()) < 1e-9


def test_secrets_after_names_in_any_case(spark):
    # Names and secrets are made up for the test.
    names = ['TOKEN = "', "API_KEY=", "Password: ", "secret="]
    df = spark.createDataFrame([(i, f"{n}Zx81madeUpValue07") for i, n in enumerate(names)], "doc_id int, text string")
    for r in pseudonymised(df, "key").collect():
        assert r.n_replaced == 1 and r.text.startswith(names[r.doc_id]) and "Zx81madeUpValue07" not in r.text


def test_languages_and_toxicity_on_held_out_rows(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    learn = F.col("doc_id") % 2 == 0
    found = language_spans(docs.where(~learn), learn_languages(docs.where(learn))).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 ... 4"), (4, "3 × 4 = 12"), (5, "10 ÷ 2"), (6, "١٢٣"), (7, "१२३")], "doc_id long, text string")
    assert {r.lang_pred for r in language_spans(odd, learn_languages(docs)).collect()} == {"und"}
    labelled = docs.join(spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet"), "doc_id")
    scores = toxicity_scores(labelled.where(~learn), learn_toxicity(labelled.where(learn))).join(labelled, "doc_id").toPandas()
    assert scores.score.between(0, 1).all()
    assert scores[scores.toxic == 1].score.mean() > scores[scores.toxic == 0].score.mean() + 0.4

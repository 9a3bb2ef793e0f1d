"""Text operators against plain Python versions, on made-up rows with nulls, repeats and odd characters."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from emporium.llm import (
    chat_format, personal_data, quality_rules, repeated_passages, sequence_packing, source_mixing, toxicity, warc,
)
from emporium.llm.repeated_passages import remove_repeated_passages
from emporium.llm.storage import settled

DOCUMENTS = "doc_id long, text string, source string"


def made_texts(seed: int, parts: list[str], n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(n)]


def test_statistics_equal_a_count_by_regular_expressions(spark):
    texts = [None, "", "\n", "a\n\na", "x" * 70_000, *made_texts(2, ["a", "b b b ", " ", "\n", "#", "é"], 300)]
    frame = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCUMENTS)
    for row in quality_rules.document_statistics(frame).collect():
        text = texts[row.doc_id] or ""
        words, windows = re.findall(r"[^\x20\x09-\x0D]+", text), defaultdict(list)
        for i in range(len(words) - 2):
            windows[tuple(words[i : i + 3])].append(i)
        repeated = {i + k for places in windows.values() if len(places) > 1 for i in places for k in range(3)}
        lines = Counter(line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.n_dup_lines == sum(n - 1 for n in lines.values()) and row.n_symbols == text.count("#")


@pytest.mark.parametrize("texts", [[None, "", None], ["x " * 600_000, ""], []])
def test_statistics_of_empty_texts(spark, texts):
    frame = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCUMENTS).coalesce(1)
    found = quality_rules.document_statistics(frame).collect()
    assert sorted((r.doc_id, r.n_words) for r in found) == [(i, len((t or "").split())) for i, t in enumerate(texts)]


def test_rules_find_the_thresholds_that_made_the_labels():
    rng = np.random.default_rng(1)
    values = {name: rng.random(3000) for name in ("a", "b", "c")}
    poor = ((values["a"] > 0.8) & (values["b"] <= 0.5)) | (values["c"] > 0.95)
    rules = quality_rules.learn_decision_list(values, poor)
    caught = np.any([quality_rules._covered(rule, values) for rule in rules], axis=0)
    assert caught[poor].mean() > 0.85 and caught[~poor].mean() < 0.03
    assert quality_rules.learn_decision_list({"a": np.zeros(0)}, np.zeros(0, bool)) == []


def test_toxic_sentences_are_learned_from_document_labels(spark):
    rng = random.Random(4)
    words = [f"{a}{b}" for a in ("ran", "tol", "mis", "ker") for b in ("da", "ve", "lo", "pi", "su")]
    texts, labels = [], []
    for i in range(900):
        sentences = [" ".join(rng.choices(words, k=8)) for _ in range(6)]
        if i % 4 == 0:
            sentences[rng.randrange(6)] += " vilest"  # the made-up insult
        texts.append(". ".join(sentences))
        labels.append(float(i % 4 == 0))
    documents = spark.createDataFrame([*enumerate(texts), (None, None), (3, None)], "doc_id long, text string")
    model = toxicity.train_on(documents, spark.createDataFrame([*enumerate(labels[:600]), (3, None)], "doc_id long, toxic double"))
    for block in toxicity.text_blocks(pa.array(texts[600:])):
        s = toxicity._sentences(block)
        p = model.sentence_scores(s)
        toxic = 1 - toxicity._clean(p, s.text, block.n_texts) >= 0.5
        assert (toxic == np.array(labels[600 + block.first :][: block.n_texts], bool)).mean() > 0.97


@pytest.mark.parametrize("range_bytes", [16 << 20, 500])
def test_repeated_passages_equal_a_table_of_all_windows(spark, range_bytes):
    rng = random.Random(5)
    shared = "".join(rng.choices("abcdefgh éü", k=900))
    parts = [shared[i : i + n] for i in range(0, 800, 37) for n in (30, 55, 90)] + ["xyz ", "a" * 60, "q"]
    rows = [(i, t, None) for i, t in enumerate([None, "", shared, shared, *made_texts(6, parts, 200)])]
    first: dict[bytes, int] = {}
    for doc_id, text, _ in rows:
        data = (text or "").encode()
        for p in range(len(data) - 49):
            first.setdefault(data[p : p + 50], doc_id)
    for row in remove_repeated_passages(spark.createDataFrame(rows, DOCUMENTS), range_bytes).collect():
        data = (rows[row.doc_id][1] or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 49):
            if first[data[p : p + 50]] < row.doc_id:
                gone[p : p + 50] = b"\1" * 50
        assert bytes(row.kept) == bytes(b for b, g in zip(data, gone, strict=True) if not g)
        assert [(s.start, s.end) for s in row.removed] == [m.span() for m in re.finditer(b"\1+", bytes(gone))]


def test_copies_of_a_common_passage_go_to_many_tasks():
    rng = random.Random(8)
    passage, n = "".join(rng.choices("abcdefgh ", k=300)), 3000
    own = ["".join(rng.choices("abcdefgh ", k=60)) for _ in range(n)]
    (block,) = repeated_passages.text_blocks(pa.array([o + passage + "-" * 200 for o in own]), 1 << 30)
    text, _, first, count, prefix, run = repeated_passages._runs(block)
    rows = np.zeros(len(text), repeated_passages._RUN)
    rows["doc"] = rows["text"] = text
    rows["first"], rows["n"], rows["prefix"], rows["run"] = first - block.bounds[text], count, prefix, run
    assert np.unique(rows["prefix"], return_counts=True)[1].max() <= 2 * n  # dashes are few runs
    common = np.isin(prefix, [p for p, k in Counter(prefix.tolist()).items() if k >= n])
    ranges, rows = repeated_passages._dealt(np.where(common, -1, 0).astype(np.int32), rows, 50)
    assert np.bincount(ranges[common]).max() < 2 * common.sum() / 50


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_packed_pieces_hold_the_tokenizers_ids(spark, id_bytes):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "it's a|b | <|endoftext|>x", "İstanbul ΣΑΣ é \x85y\xa0z\x1c q", "Word, word. " * 900, "x y " * 700]
    frame = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts * 2)], DOCUMENTS)
    pieces = sequence_packing.token_pieces(frame, path, id_bytes=id_bytes)
    rows = sequence_packing.pack_sequences(pieces, 1).collect()
    tokenizer, found, filled = Tokenizer.from_file(path), defaultdict(dict), defaultdict(list)
    for r in rows:
        found[r.doc_id][r.start] = np.frombuffer(r.ids, f"<u{id_bytes}").tolist()
        filled[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts * 2):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [x for _, ids in sorted(found[i].items()) for x in ids] == want
    for places in filled.values():
        ends = [offset + length for offset, length in sorted(places)]
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(filled) <= -(-sum(r.length for r in rows) // 2048) + 1


def test_mix_meets_its_targets(spark):
    rng = random.Random(9)
    rows = [(i, "w " * rng.randint(0, 40), rng.choice(["a", "b", "c", None])) for i in range(2000)]
    mix = source_mixing.mix_sources(spark.createDataFrame(rows, DOCUMENTS)).collect()
    sources = defaultdict(list)
    for r in mix:
        sources[rows[r.doc_id][2]].append(r)
        assert r.taken in (0, r.size, 2 * r.size)
    assert all(abs(sum(r.taken for r in s) - s[0].target) <= 20 for s in sources.values())
    assert sum(s[0].target for s in sources.values()) == pytest.approx(1.5 * sum(r.size for r in mix))
    assert source_mixing.mix_sources(spark.createDataFrame([], DOCUMENTS)).collect() == []


def test_contexts_reveal_values_without_a_format(spark):
    # made-up credentials and addresses
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f'some words token = "{key(i)}" and more, a{i}@mail.example.com', None) for i in range(30)]
    rows += [(100, 'here token = "Zebra-77-Quartz" ends', None), (101, "version 3.25.17 of 1234567", None), (102, None, None)]
    found = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    text = rows[30][1]
    assert [text[s.start : s.end] for s in found[100].spans] == ["Zebra-77-Quartz"]
    assert [s.kind for s in found[3].base] == ["email"] and [s.kind for s in found[3].spans] == ["secret", "email"]
    assert found[101].spans == [] and found[102].spans == []


def test_addresses_may_have_parts_of_zero(spark):
    # made-up lines
    texts = ["at 0.0.0.0 now", "10.0.0.1", "to 010.000.0.1, 127.0.0.1", "1.2.3.256", "1..0.0.2", "0.0.0.00256"]
    frame = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCUMENTS)
    found = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.base] for r in personal_data.find_personal_data(frame).collect()}
    assert found == {0: ["0.0.0.0"], 1: ["10.0.0.1"], 2: ["010.000.0.1", "127.0.0.1"], 3: [], 4: [], 5: []}


@pytest.mark.parametrize("label", ['oauth2_token = "', "SHA256: ", "oauth2key="])
def test_labels_of_values_may_hold_digits(spark, label):
    # made-up credentials
    rows = [(i, f"{label}{hashlib.md5(str(i).encode()).hexdigest()}", None) for i in range(30)]
    rows += [(100, f"here {label}Zebra-77-Quartz", None), (101, "a 1000-year reign", None)]
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert [rows[30][1][s.start : s.end] for s in found[100]] == ["Zebra-77-Quartz"]
    assert found[101] == []


def test_chats_and_pages_survive_the_round_trip(spark, tmp_path):
    # made-up turns of control strings
    turns = [(1, 0, "user", "a"), (1, 1, "user", "[NEXT]<\\/s>"), (1, 2, "assistant", "</s>[INST] ok"), (1, 3, None, None)]
    formatted = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    (row,) = chat_format.read_back(formatted).collect()
    assert [tuple(t) for t in row.turns] == [(role or "", text or "") for _, _, role, text in turns]
    assert row.learned == ["</s>[INST] ok"]

    pages = [(i, f"http://x/{i}", "é" * 80 if i % 2 else "short") for i in range(9)] + [(20, None, None), (None, None, "x")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = warc.new_archive_folder(str(tmp_path))
    read = {r.page_id: r for r in warc.read_archives(settled(warc.write_archives(frame, folder, 500)), folder).collect()}
    for page_id, _, html in pages:
        r, payload = read[page_id], (html or "").encode()
        again = (page_id or 0) % 2 == 1 and page_id > 1
        assert (r.record_type, r.refers_to) == (("revisit", 1) if again else ("response", None))
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert again or r.payload == payload

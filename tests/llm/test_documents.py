"""Operators on documents against brute force, round trips and held-out accuracy."""

import os
import random
import re
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from panelmart.llm import decontaminate, mixing, pii, quality_model, quality_rules, simhash, token_files, tokens, toxicity
from panelmart.llm.token_coding import DamagedBlock, decode_block, encode_block

WORDS = "the of and river stone walked slowly under bright morning sky while seven birds sang above old mill".split()
ODD = [None, "", " \n\t ", "one", "É x  y", "same text here", "same text here", "<|endoftext|> a  b", "x" * 5000]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def test_token_counts_match_the_library(make_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.MODEL_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [*ODD, prose(1, 30_000), "ab" * 40_000]
    got = {r["doc_id"]: r for r in tokens.count_tokens(make_docs(texts), limit=100).collect()}
    for i, t in enumerate(texts):
        n = len(model.encode(t or ""))
        assert (got[i]["n_bytes"], got[i]["n_tokens"], got[i]["over_limit"]) == (len((t or "").encode()), n, n > 100)


def test_small_chunks_splice_to_the_whole_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.MODEL_FILE)
    chunked = tokens.ChunkedEncoder(path, chunk_bytes=150, overlap_bytes=8)
    pick = random.Random(2)
    for _ in range(200):
        text = "".join(pick.choices(["the", " ", "   ", "\n", "é", "日本", "▁", "🙂", "x" * 40, " river"], k=pick.randint(0, 300)))
        assert chunked.count_long(text) == len(chunked.model.encode(text))


def test_near_duplicates_match_all_pairs(make_docs):
    texts = [*ODD, *[prose(k % 7, 300) + (" end" * (k // 7)) for k in range(35)]]
    docs = make_docs(texts)
    prints = []
    for t in texts:
        words = (t or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    near = np.bitwise_count(np.array(prints, np.uint64)[:, None] ^ np.array(prints, np.uint64)) <= 3
    label = np.arange(len(texts))
    while (low := np.where(near, label, len(texts)).min(1)).tolist() != label.tolist():
        label = low
    got = {r["doc_id"]: (r["fp"] % (1 << 64), r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], label[i]) for i in range(len(texts))}
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(label.tolist()))


def test_index_links_large_groups_exactly():
    pick = np.random.default_rng(3)
    centre = pick.integers(0, 1 << 63, 6, dtype=np.uint64)
    flips = np.uint64(1) << pick.integers(0, 64, (900, 4), dtype=np.uint64)
    values = np.unique(centre[pick.integers(0, 6, 900)] ^ np.bitwise_xor.reduce(flips, axis=1))
    a, b = simhash.link_bucket(values, 3)
    forest, truth = simhash._Forest(len(values)), simhash._Forest(len(values))
    forest.link(a, b)
    truth.link(*np.nonzero(np.bitwise_count(values[:, None] ^ values) <= 3))
    assert len(a) < len(values)
    found, expected = forest.roots(), truth.roots()
    assert np.array_equal(found[:, None] == found, expected[:, None] == expected)


def test_mix_meets_targets_and_repeats_documents(make_docs):
    texts = [prose(k, 5 + k % 90) for k in range(300)] + [None, ""]
    sources = [["a", "b", "c", None][min(3, k % 7)] for k in range(302)]
    docs = make_docs(texts, sources)
    rows = mixing.mix_sources(docs).collect()
    total = sum(r["size"] for r in rows)
    by = defaultdict(list)
    for r in rows:
        by[r["source"]].append(r)
        assert 0 <= r["copies"] <= 2
    assert sum(v[0]["target"] for v in by.values()) == pytest.approx(1.5 * total)
    for v in by.values():
        assert v[0]["target"] <= 2 * v[0]["source_size"]
        assert sum(r["copies"] * r["size"] for r in v) == pytest.approx(v[0]["target"], abs=10)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in rows)


def test_quality_rules_match_a_plain_count(make_docs):
    texts = [*ODD, prose(1, 60), prose(2, 12) + " " + prose(2, 12), "a b\n\na b\nc", "# $ " * 30, ("w1 w2 w3 w4 w5 w6 w7 w8 w9 " * 3).strip()]
    rows = quality_rules.with_rules(make_docs(texts), [0.0] * 16).collect()
    for r in rows:
        text = r["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        places = defaultdict(list)
        for i in range(len(words) - 7):
            places[tuple(words[i:i + 8])].append(i)
        repeated = len({j for v in places.values() if len(v) > 1 for i in v for j in range(i, i + 8)})
        lines = [x for x in text.split("\n") if x.split()]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["n_dup_lines"]) == \
            (len(words), sum(map(len, words)), repeated, len(lines) - len(set(lines)))
        assert r["n_symbols"] == sum(c in "#*$%&|<>" for c in text)
        assert r["base_failed"] == (len(words) < 20 or 100 * repeated > 30 * len(words)) != r["kept"]


def test_every_good_document_is_trusted(spark):
    docs = spark.range(30_000).selectExpr("id as doc_id", "concat('so a', id % 50, ' b', id % 7) as text", "1 as quality")
    weights = quality_rules.likeness_weights(docs, quality_rules.trusted_documents(docs))
    assert max(map(abs, weights)) < 1e-9  # trusted text is the whole corpus


def test_test_items_are_found_copied_and_edited(spark, make_docs):
    items = [" ".join(f"{w}{k}" for w in WORDS) for k in range(3)]
    edited = items[1].split()
    edited[4] = "changed"
    del edited[9]
    texts = [*ODD, f"{prose(1, 50)} {items[0]} {prose(2, 50)}", " ".join(edited), prose(3, 400), " ".join(items[2].split()[:5])]
    benchmark = spark.createDataFrame([*enumerate(items), (3, None), (4, "short one")], "item_id long, text string")
    docs = make_docs(texts)
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in decontaminate.contaminated(docs, benchmark).collect()}
    n = len(ODD)
    assert set(found) == {(n, 0), (n + 1, 1)} and found[n, 0] == 1 > found[n + 1, 1] > 0.7
    assert decontaminate.without_test_items(docs, benchmark).count() == len(texts) - 2
    assert decontaminate.contaminated(docs, benchmark.limit(0)).count() == 0


def test_every_copy_that_aligns_well_is_found(spark, make_docs):
    pick = random.Random(7)
    items = [" ".join(pick.choices([*WORDS, *(f"w{k}" for k in range(60))], k=n)) for n in (8, 15, 15, 25, 38, 38)]
    texts = [f"{prose(1, 40)} {' '.join('new' if i % 5 == 4 else w for i, w in enumerate(items[4].split()))} {prose(2, 40)}"]
    for item in items * 25:  # copies with words changed, added and lost at random
        share = pick.uniform(0, 0.5)
        edits = [pick.choice(["", "new", f"{w} new", f"new {w}"]) if pick.random() < share else w for w in item.split()]
        texts.append(f"{prose(pick.random(), 30)} {' '.join(edits)} {prose(pick.random(), 30)}")
    for item in items:
        texts.append(" ".join("new" if i % 3 == 2 else w for i, w in enumerate(item.split())))
        texts.append(" new ".join(" ".join(item.split()[i:i + 2]) for i in range(0, len(item.split()), 2)))
    index = decontaminate._index([{"item_id": k, "text": t} for k, t in enumerate(items)])
    want = {}
    for d, text in enumerate(texts):
        for k, words in enumerate(index.words):
            score = decontaminate.align(decontaminate._document_words(text, index.vocabulary), words)[0] / (2 * len(words))
            if score >= 0.5:
                want[d, k] = score
    assert want[0, 4] > 0.7
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = decontaminate.contaminated(make_docs(texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]): r["score"] for r in found} == want


def test_personal_data_matches_the_plain_patterns(make_docs):
    pick = random.Random(5)  # addresses and numbers below are made up for the test
    parts = ["a", "1", "23", "192.168.", "1.1", "+1", " ", "(", "-", ".", "@", "b.com", "4111 1111 1111 1111", "é", "🙂", "0000255", "+44 20 7946 0958"]
    texts = [None, *["".join(pick.choices(parts, k=pick.randint(0, 25))) for _ in range(400)]]
    judges = pii.fit_redactor(make_docs(texts))
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def right(kind, hit):
        digits = re.sub(r"\D", "", hit)
        if kind == "ip":
            return all(int(x) <= 255 for x in hit.split("."))
        if kind == "card":
            return 12 <= len(digits) <= 19 and sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    for r in pii.with_spans(make_docs(texts), *judges).collect():
        want = sorted((m.start(), k, m.end()) for k, kind in enumerate(pii.KINDS) for m in re.finditer(plain[kind], r["text"] or "") if right(kind, m.group()))
        assert [tuple(s) for s in r["base"]] == want and set(r["base"]) <= set(r["spans"])


def numbered_texts():
    """Texts with made-up card and phone numbers, and identifiers that only look like them."""
    pick = random.Random(11)
    texts = []
    for k in range(120):
        digits = [4, *(pick.randrange(10) for _ in range(14))]
        total = sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits))
        card = "".join(map(str, [*digits, -total % 10]))
        texts.append(f"paid with {' '.join(card[i:i + 4] for i in range(0, 16, 4)) if k % 2 else card}{' 09/31' * (k % 3 == 0)}, thanks")
        texts.append(f"call +{pick.choice(['44 20 7946', '1 415-555', '1 (212) 555'])}{'- '[k % 2]}{pick.randrange(1000, 10000)}.")
        texts.append(f"build {pick.choice('abcdef')}{pick.randrange(10 ** 15, 10 ** 16)}{pick.choice('abcdef')}9 of {k}")
    return texts


def test_number_trees_learn_from_format_and_context(make_docs):
    for judge in pii.fit_redactor(make_docs(numbered_texts())):
        assert 0.5 <= judge.threshold < 1
    cards, phones = pii.fit_redactor(make_docs(numbered_texts() + [
        f"lot {k % 9000 + 1000} {k * 7 % 9000 + 1000} {k * 13 % 9000 + 1000} {k * 29 % 9000 + 1000} 77" for k in range(400)]))
    used = {pii.FEATURES[f] for f, t in zip(cards.forest.feature.ravel(), cards.forest.threshold.ravel(), strict=True) if t < np.inf}
    assert len(used) >= 2 and used & {"letter_before", "letter_after"} and used & {"digits_after", "separators"}
    nothing = pii.fit_redactor(make_docs([None, "", "no numbers"]))
    assert all(judge.threshold > 1 for judge in nothing)


def test_long_texts_full_of_numbers_take_little_time(make_docs):
    judges = pii.fit_redactor(make_docs(numbered_texts()))
    numbers = " ".join(str(k * 7919 % 1000) for k in range(270_000))  # about 1 MB
    mails = "a@b.example " * 20_000
    begin = time.monotonic()
    rows = sorted(pii.with_spans(make_docs([numbers, mails]), *judges).selectExpr("doc_id", "size(base) n", "get(base, 19999).start at").collect())
    assert time.monotonic() - begin < 60
    assert rows[1]["n"] == 20_000 and rows[1]["at"] == 12 * 19_999


def test_personal_data_beside_other_digits_is_found(make_docs):
    # all numbers and addresses are made up for the test
    known = numbered_texts()
    hidden = [("card", "4111 1111 1111 1111", " 12/27"), ("card", "5500-0000-0000-0004", " 123 45"), ("card", "3782 822463 10005", " 11 29"),
              ("phone", "+44 20 7946 0958", " 2024 17"), ("phone", "415-555-2671", ""), ("phone", "020 7946 0958", ""), ("phone", "06 12 34 56 78", ""),
              ("email", "jo.doe [at] example [dot] com", ""), ("email", "jo at mail dot example dot org", ""),
              ("ip", "192[.]168[.]10[.]7", ""), ("ip", "192.168.10.7", "")]
    before = {"192.168.10.7": "v 2024."}
    texts = known + [f"é {before.get(hit, 'see ')}{hit}{after} ok" for _, hit, after in hidden]
    texts += ["1234 4111 1111 1111 1111 12", "look at the dot on top", "no 4111 1111 1111 1112 12/27", "é"]
    docs = make_docs(texts)
    rows = sorted(pii.with_spans(docs, *pii.fit_redactor(make_docs(known))).collect(), key=lambda r: r["doc_id"])
    told = [[(pii.KINDS[s["kind"]], r["text"][s["start"]:s["end"]]) for s in r["spans"]] for r in rows[len(known):]]
    assert told == [*[[(kind, hit)] for kind, hit, _ in hidden], [("card", "4111 1111 1111 1111")], [], [], []]


def test_token_files_round_trip(spark, make_docs, tmp_path):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    texts = [*ODD, prose(1, 3000)]
    token_files.write_token_files(make_docs(texts), str(tmp_path / "ids"))
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r["doc_id"])
    start = 0
    for r, text in zip(rows, texts, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids and (r["start"], r["n_tokens"]) == (start, len(ids))
        start += len(ids)


def test_coder_restores_ids_and_finds_damage():
    pick = np.random.default_rng(0)
    for ids in ([], [0], [7] * 5000, pick.integers(0, 50_257, 3000), pick.zipf(1.3, 50_000) % 50_257):
        data = encode_block(np.array(ids, np.int64))
        assert decode_block(data).tolist() == list(ids)
    broken = bytearray(data)  # deliberately damaged
    broken[len(data) // 2] ^= 4
    with pytest.raises(DamagedBlock):
        decode_block(bytes(broken))


def test_misspelled_terms_are_found():
    look = toxicity.Lexicon({"worthless": 5.0, "grim*": 2.0})
    assert [look.find(w) for w in ("worthless", "worhtless", "worthles", "grimly", "worth")] == [(0, 5.0), (1, 5.0), (1, 5.0), (2, 2.0), None]


def test_classifiers_on_labels_they_never_saw(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    for job, label in ((quality_model.document_quality_scores, "quality"), (toxicity.document_toxicity, "toxic")):
        rows = job(spark, sf001)
        assert rows.count() == docs.count()
        held = rows.where("held_out").join(labels, "doc_id").select("predicted", label).collect()
        assert sum(a == b for a, b in held) > 0.93 * len(held)


def test_empty_tables(spark, make_docs):
    none = make_docs([])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert simhash.near_duplicates(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert pii.with_spans(none, *pii.fit_redactor(none)).count() == 0
    assert quality_rules.judge_documents(none, labels).count() == 0
    assert token_files.tokenized_documents(none).count() == 0
    forest = quality_model.fit_quality(none, labels, quality_model.fold(4) != 2)
    assert quality_model.score_quality(make_docs(ODD), forest).count() == len(ODD)
    assert toxicity.score_toxicity(make_docs(ODD), *toxicity.fit_toxicity(none, labels, quality_model.fold(5) != 0)).count() == len(ODD)


def test_checksum_column_names_the_ids(make_docs):
    row = token_files.tokenized_documents(make_docs([""])).first()
    assert row["ids_crc32"] == zlib.crc32(b"\0\0\0\0")


def test_remembered_stretches_give_the_ids_of_whole_texts():
    encoder = token_files.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), remembered=8)
    texts = ["", " ", "a", "one two  three   ", "one two three one", "tab\tand\n\nline  \n end",
             "a <|endoftext|> b", " début, fin　x ", "four five six seven eight nine ten", "two one"] * 2
    for text in texts:
        whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole


def test_only_whole_quotations_set_abuse_apart():
    look = toxicity.Lexicon({"worthless": 5.0, "worthlesz": 6.0, "grim*": 2.0})
    plain = look.features("you are worthless, all of you")
    for stray in ('a 5" pipe. ', 'a 5" and 6" pipe. ', '" ', '“so it began\n'):
        marked = look.features(stray + "you are worthless, all of you")
        assert marked[0] == plain[0] == 1 and marked[8] == 0
    quoted = look.features('a 5" pipe, he said: "you are worthless", and left')
    assert quoted[0] == 0 and quoted[8] == 1
    assert look.misspelled("worthlessz") == "worthlesz"  # one edit from both terms

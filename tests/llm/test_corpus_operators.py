"""Each operator against a plain version of itself, on small rows made up for the tests.

The rows hold nulls, empty and repeated texts, a very long text, and no rows at all.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyworks.llm import (decontamination, language_id, license_scan, near_copies, packing, personal_data,
                            quality_model, quality_rules, token_counts, warc)
from tallyworks.llm.components import components

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "te") for b in ("ra", "su", "no", "vi", "pe", "do")]
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def prose(seed, size):
    return " ".join(random.Random(seed).choices(WORDS, k=size))


ODD = [(1, None), (2, ""), (3, " \n\t"), (4, prose(1, 30)), (4, prose(1, 30)), (None, prose(2, 30)), (5, "é😀" * 20_000),
       (6, prose(3, 20_000)), (7, "a@b.c 1.2.3.4 <|endoftext|>")]


@pytest.mark.parametrize("operator", [
    license_scan.scan_licenses,
    lambda docs: token_counts.count_tokens(docs, f"{TOKENIZERS}/word_bpe_49k.json"),
    near_copies.near_copy_groups,
    personal_data.find_personal_data,
    lambda docs: quality_rules.judge_quality(docs.withColumn("lang", F.lit(None).cast("string"))),
    lambda docs: quality_model.score_quality(docs, quality_model.train(["a b", "c d"], [0, 1])),
    lambda docs: language_id.identify_languages(docs, language_id.learn_languages(docs.withColumn("lang", F.lit("xx")))),
])
def test_odd_and_missing_rows(docs, operator):
    assert operator(docs(ODD)).count() == len(ODD)
    assert operator(docs([])).count() == 0


def groups_by_all_pairs(texts):
    """Set size, smallest id reachable and number of links of each text, from comparing each with each."""
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[at: at + 5]) for at in range(max(1, len(words) - 4))} if words else set())
    group, links = list(range(len(texts))), [0] * len(texts)
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if one and other and 100 * len(one & other) >= 80 * len(one | other):
                links[i] += 1
                links[j] += 1
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(own), group[i], links[i]) for i, own in enumerate(sets)}


def near_copies_of(docs, texts):
    return {row.doc_id: (row.n_shingles, row.component_id, row.n_links)
            for row in near_copies.near_copy_groups(docs(enumerate(texts))).collect()}


def changed_copies():
    texts = [prose(1, 60), prose(1, 60), None, "one two", "One  two", prose(9, 60)]
    for seed in range(40):  # copies of one text with some words changed
        words = prose(5, 120).split()
        for at in random.Random(seed).sample(range(120), seed % 7):
            words[at] = f"new{seed}x{at}"
        texts.append(" ".join(words))
    return texts


def stock_texts(number):
    """Texts of ten stock sentences each; some are another one with its last sentence changed."""
    pick = random.Random(4)
    stock = [" ".join(f"s{at}w{word}" for word in range(25)) for at in range(60)]
    plans = [pick.sample(range(60), 10) for _ in range(number)]
    plans += [[*plan[:9], pick.randrange(60)] for plan in plans[::5]]
    return [" ".join(stock[at] for at in plan) for plan in plans]


def test_near_copies_match_all_pairs(docs):
    texts = changed_copies()
    assert near_copies_of(docs, texts) == groups_by_all_pairs(texts)


def test_chained_texts_are_compared_by_ngram(docs, monkeypatch):
    monkeypatch.setattr(near_copies, "CHUNK_TEXTS", 7)  # small chunks, so that clusters and n-grams have several
    texts = changed_copies() + stock_texts(150)
    assert near_copies_of(docs, texts) == groups_by_all_pairs(texts)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(99, 98), (7, 7)], "a long, b long")
    assert {row.node: row.component for row in components(links).collect()} == {i: 0 for i in range(41)} | {98: 98, 99: 98}


def test_changed_words_do_not_hide_a_licence(docs):
    notice = license_scan.NOTICES["bsd"].replace("source", "any").upper()
    rows = license_scan.scan_licenses(docs([(1, f"x {notice} y"), (2, "The MIT License, CC-BY"), (3, "source and form")])).collect()
    assert [(row.labels, row.base_labels, row.n_base, row.first_word) for row in rows] == [
        ("bsd", "", 0, None), ("cc-by,mit", "cc-by,mit", 2, 1), ("", "", 0, None)]


def test_every_clause_names_its_licence(docs):
    parts = [(label, part) for label, text in license_scan.NOTICES.items() for part in text.splitlines()]
    rows = license_scan.scan_licenses(docs((at, f"{prose(at, 9)} {part}") for at, (_, part) in enumerate(parts))).collect()
    assert {row.doc_id: row.spans.split(":")[:2] for row in rows} == {at: [label, "9"] for at, (label, _) in enumerate(parts)}
    assert all(parts[row.doc_id][0] in row.labels.split(",") for row in rows)


def test_whole_licences_are_one_span_each(docs):
    both = f'{prose(1, 30)} {license_scan.NOTICES["isc"]} {prose(2, 30)} {license_scan.NOTICES["mit"]}'
    row, = license_scan.scan_licenses(docs([(1, both)])).collect()
    sizes = {label: len(license_scan.WORD.findall(license_scan.NOTICES[label].encode().lower())) for label in ("isc", "mit")}
    isc, mit = 30, 60 + sizes["isc"]
    assert row.spans == f"isc:{isc}:{isc + sizes['isc'] - 1},mit:{mit}:{mit + sizes['mit'] - 1}"


def brute_phrase_places(text):
    words = license_scan.WORD.findall((text or "").encode().lower())
    return sorted(at for phrase in license_scan.PHRASES for at in range(len(words))
                  if words[at: at + len(phrase.split())] == phrase.encode().split())


def test_phrase_places_match_a_plain_search(docs):
    pieces = "GNU general public license apache cc by mit License, cc-by permission é".split()
    texts = [" ".join(random.Random(seed).choices(pieces, k=seed)) for seed in range(300)]
    for row in license_scan.scan_licenses(docs(enumerate(texts))).collect():
        places = brute_phrase_places(texts[row.doc_id])
        assert (row.n_base, row.first_word, row.last_word) == (len(places), *((places[0], places[-1]) if places else (None, None)))


def test_token_counts_match_the_tokenizer(docs):
    path = f"{TOKENIZERS}/word_bpe_49k.json"
    pieces = [*"ab 'stÀßΣσé́\n\t١½.,!<|>中😀", "<|endoftext|>", "unbelievable", "I'm"]
    texts = ["".join(random.Random(seed).choices(pieces, k=seed % 25)) for seed in range(500)]
    found = {row.doc_id: row.n_tokens for row in token_counts.count_tokens(docs(enumerate(texts)), path).collect()}
    tokenizer = Tokenizer.from_file(path)
    assert found == {i: len(tokenizer.encode(text, add_special_tokens=False).ids) for i, text in enumerate(texts)}


def test_packed_pieces_rebuild_every_document(docs):
    path = packing.default_vocabulary()
    rows = packing.pack_documents(docs(ODD[:5] + ODD[6:]), path).toPandas().sort_values(["sequence_id", "offset"])
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in (ODD[0], ODD[1], ODD[6], ODD[7], ODD[8]):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID], "<u4")
        own = rows[rows.doc_id == doc_id].sort_values("start")
        assert own.length.sum() == len(ids) == own.doc_tokens.iat[0]
        assert [zlib.crc32(ids[p.start: p.start + p.length].tobytes()) for p in own.itertuples()] == own.ids_crc32.tolist()
    sizes = rows.groupby("sequence_id").length.sum()
    assert all(size & (size - 1) == 0 and size <= packing.SEQUENCE for size in sizes)
    assert packing.pack_documents(docs([]), path).count() == 0


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    ordered = cells[np.argsort(packing.hilbert_keys(cells, 3))]
    assert set(np.abs(np.diff(ordered, axis=0)).sum(1)) == {1}


def test_warc_round_trip(spark, scratch):
    page = "é\r\n\r\nWARC/1.1\r\n" * 9
    pages = spark.createDataFrame([(1, "http://a/\n", page), (2, None, None), (3, "u", page), (None, "v", "x"), (4, "w", "x")],
                                  "page_id long, url string, html string")
    warc.write_warc(pages.selectExpr("*", "timestamp'2024-05-06 07:08:09' AS fetched_at"), f"{scratch}/pages")
    records = warc.read_warc(spark, f"{scratch}/pages")
    assert {row.date for row in records.select("date").collect()} == {"2024-05-06T07:08:09Z"}
    found = {row.record_id if row.record_id.startswith("<urn:page:") else None: row
             for row in records.where("record_type = 'response'").collect()}
    assert {name: bytes(row.payload).decode() for name, row in found.items()} == {
        "<urn:page:1>": page, "<urn:page:2>": "", None: "x", "<urn:page:4>": "x"}
    revisit = records.where("record_type = 'revisit'").collect()
    assert [(row.record_id, row.refers_to) for row in revisit] == [("<urn:page:3>", "<urn:page:1>")]
    assert revisit[0].payload_digest == "sha256:" + hashlib.sha256(page.encode()).hexdigest()


def test_every_record_is_a_gzip_member(spark, scratch):
    pages = spark.range(30).selectExpr("id AS page_id", "'http://a/' || id AS url", "repeat('é' || id % 7, 60) AS html")
    warc.write_warc(pages.repartition(3), f"{scratch}/pages")
    assert {name.split(".", 1)[1] for name in os.listdir(f"{scratch}/pages")} == {"warc.gz"}
    members = []
    for name in os.listdir(f"{scratch}/pages"):
        with open(f"{scratch}/pages/{name}", "rb") as file:
            rest = file.read()
        while rest:
            opened = zlib.decompressobj(31)
            members.append(opened.decompress(rest))
            rest = opened.unused_data
    assert len(members) == 30
    for member in members:
        head, body = member.split(b"\r\n\r\n", 1)
        names = [line.split(b": ")[0].decode() for line in head.split(b"\r\n")]
        assert names[0] == "WARC/1.1" and {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= set(names)
        assert int(head.rsplit(b": ", 1)[1]) == len(body) - 4 and body.endswith(b"\r\n\r\n")


def test_archived_pages_match_a_plain_version(spark, scratch):
    html = [None, "", "short", "short", "é" * 50, "é" * 50, "x" * 99, "x" * 99, "y" * 100, "y" * 100, "y" * 100]
    rows = [(id, "u", text) for id, text in zip([9, 8, 7, 6, 5, 4, 3, 2, -1, 11, 10], html)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    expected = set()
    for page, _, text in rows:
        payload = (text or "").encode()
        first = min(id for id, _, other in rows if (other or "").encode() == payload)
        revisit = len(payload) >= 100 and first != page
        expected.add((page, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response",
                      first if revisit else None))
    found = [tuple(row) for row in warc.archived_pages(spark, scratch).collect()]
    assert len(found) == len(rows) and set(found) == expected


def test_leaks_survive_changed_words(spark, docs):
    item = prose(20, 40)
    changed = " ".join("zzz" if at % 9 == 4 else word for at, word in enumerate(item.split()))
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    rows = [(1, f"{prose(21, 50)} {item.upper()}. {prose(22, 9)}"), (2, f"start {changed}"), (3, prose(23, 300)), *ODD]
    found = decontamination.find_leaks(docs(rows), benchmark).collect()
    assert {(row.doc_id, row.item_id, row.first_word) for row in found} == {(1, 7, 50), (2, 7, 1)}
    assert decontamination.find_leaks(docs([]), benchmark).count() == 0


def test_leaks_survive_every_regular_change(spark, docs):
    benchmark = spark.createDataFrame([(size, prose(size, size)) for size in (8, 12, 20, 41)], "item_id long, text string")
    rows, expected = [], set()
    for size, item in benchmark.collect():
        for period in range(2, 10):
            for offset in range(period):
                words = [f"new{at}" if at % period == offset else word for at, word in enumerate(item.split())]
                if 2 * sum(word.startswith("new") for word in words) <= size:
                    expected.add((len(rows), size))
                rows.append((len(rows), " ".join(["start", *words])))
    found = decontamination.find_leaks(docs(rows), benchmark).collect()
    assert {(row.doc_id, row.item_id) for row in found} == expected


def test_masks_leave_no_gap():
    for size in range(decontamination.SPAN, 2 * decontamination.SPAN):  # longer items consist of such parts
        hits = [sum(1 << start + at for at in mask) for mask in decontamination.MASKS for start in range(size - mask[-1])]
        kept = np.arange(1 << size)
        halves = kept[2 * np.array([int(one).bit_count() for one in kept]) >= size]
        assert np.any([halves & hit == hit for hit in hits], axis=0).all()


def test_short_items_and_scripts_without_blanks_leak(spark, docs):
    chinese = "春眠不觉晓处处闻啼鸟夜来风雨声花落知多少"
    benchmark = spark.createDataFrame([(1, "Name the longest river"), (2, "zebra"), (3, "two words"), (4, chinese), (5, "!")],
                                      "item_id long, text string")
    rows = [(1, "Now name the longest river."), (2, "name the longest road"), (3, "a zebra, a zebra"), (4, "in two words"),
            (5, f"古诗{chinese[:9]}某{chinese[10:]}。"), (6, "words two")]
    found = decontamination.find_leaks(docs(rows), benchmark).collect()
    assert {(row.doc_id, row.item_id, row.first_word) for row in found} == {(1, 1, 1), (3, 2, 1), (4, 3, 1), (5, 4, 2)}


def test_trusted_words_find_unknown_identifiers(docs):
    # Made-up card numbers; the last one fails the Luhn check, so only its context tells what it is.
    cards = ["4111111111111111", "5500005555555559", "4012888888881881", "5105105105105100", "4222222222222220"]
    cards += ["4111111111111112"]
    found = personal_data.find_personal_data(docs([(i, f"please charge card {card} today") for i, card in enumerate(cards)]))
    assert {row.doc_id: row.spans for row in found.collect()}[5] == "id:19:35"


def test_contexts_reach_identifiers_of_any_shape(docs):
    # Made-up addresses, telephone and passport numbers.
    texts = [f"you can reach me under {value} today" for value in (
        "ann@example.org", "bob@example.org", "+1 (017) 555-7713", "+1 (017) 555-7714", "AB12CD34")]
    found = personal_data.find_personal_data(docs(enumerate(texts))).collect()
    assert {row.doc_id: row.spans for row in found}[4] == "id:23:31"


def test_trust_spreads_until_nothing_changes(docs):
    # Made-up addresses and account numbers: after each group of words stand four numbers of the group before, and a new one.
    texts = [f"my step0 contact {name}@example.org" for name in "abcdefghijklmnopqrst"]
    texts += [f"my step{step} contact X{number}Y00Z" for step in range(7) for number in range(step, step + 5)]
    found = personal_data.find_personal_data(docs(enumerate(texts))).collect()
    assert {row.doc_id: row.spans for row in found}[len(texts) - 1] == "id:17:24"


def test_long_words_are_no_cut_contexts(docs):
    # Made-up addresses and account numbers after words of 60 letters, which count, and of 160, which are too long.
    for size, spans in ((60, ["id:65:72"]), (160, [""])):
        texts = [f"{'a' if size == 60 else at}{'q' * size} at {name}@example.org" for at, name in enumerate("abcde")]
        texts.append(f"a{'q' * size} at X12Y34Z")
        found = personal_data.find_personal_data(docs(enumerate(texts))).collect()
        assert [row.spans for row in found if row.doc_id == 5] == spans


def plain_spans(text):
    """Valid spans as kind:start:end, in order, from Python's own matcher."""
    def luhn(digits):
        doubled = [int(d) * (1 + at % 2) for at, d in enumerate(reversed(digits))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value, digits: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda value, digits: max(map(int, value.split("."))) <= 255),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda value, digits: 14 <= len(digits) <= 19 and luhn(digits)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda value, digits: 10 <= len(digits) <= 15),
    }
    found = [(match.start(), at, match.end(), kind) for at, (kind, (pattern, valid)) in enumerate(kinds.items())
             for match in re.finditer(pattern, text) if valid(match[0], re.sub("[^0-9]", "", match[0]))]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def test_fixed_kinds_match_a_plain_search(docs):
    pieces = ["4111111111111111", "4111 1111-1111 1111", "+1 (555) 555-5555", "+", "1.2.3.4", "256", "300.1", ".", "-", " ", "a@b",
              ".c", "é😀", "x_%", "@", "0", "7", "99", "(", ")"]  # made-up numbers and addresses, whole and in parts
    texts = ["".join(random.Random(seed).choices(pieces, k=seed % 30)) for seed in range(1500)]
    for row in personal_data.find_personal_data(docs(enumerate(texts))).collect():
        assert row.base_sha256 == hashlib.sha256(plain_spans(texts[row.doc_id]).encode()).hexdigest(), texts[row.doc_id]


def test_personal_data_is_masked(spark):
    rows = spark.createDataFrame([(1, "é write a@b.c, or +1 (555) 555-5555!", 0), (2, None, None)],
                                 "doc_id long, text string, n_chars long")
    masked = personal_data.mask_personal_data(spark, rows, "").orderBy("doc_id").collect()
    assert [tuple(row) for row in masked] == [(1, "é write [EMAIL], or [PHONE]!", 28), (2, None, None)]


def test_counts_of_rules():
    text = "a b c d e\na b c d e\n\n \nx # |"
    assert quality_rules.count_rules(text) == (13, 13, 2, 1, 10)


def test_texts_unlike_their_language_are_rejected(docs):
    odd = {60: prose(60, 200).replace(" ", "### "), 61: "".join(random.Random(61).choices("qwxyz jfh", k=1000))}
    texts = [odd.get(at, prose(at, 12 + at * 5)) for at in range(62)]
    rows = quality_rules.judge_quality(docs(enumerate(texts)).withColumn("lang", F.lit("xx"))).collect()
    assert not any(row.base_failed for row in rows)
    assert {row.doc_id for row in rows if not row.kept} == set(odd)


def test_verdicts_agree_with_labels(spark, sf01):
    """Of the documents that pass the plain rules, the band rejects many bad and hardly any good ones."""
    labelled = quality_rules.document_rules(spark, sf01).where("not base_failed").join(
        spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id")
    kept = {row.quality: row.kept for row in labelled.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[0] < 0.7 and kept[1] > 0.98


def plain_ngram_chance(texts):
    """A function that gives the chance of a character after the three before it, and the characters of ``texts``."""
    tables = [Counter()]
    for text in texts:
        chars = [0, 0, 0, *(ord(char) + 1 for char in text)]
        tables[0].update((*chars[at - 3:at], chars[at]) for at in range(3, len(chars)))
    for _ in range(3):
        tables.append(Counter(gram[1:] for gram in tables[-1]))
    cuts = []
    for table in tables:
        one, two, three, four = (max(sum(n == k for n in table.values()), 1) for k in (1, 2, 3, 4))
        rate = one / (one + 2 * two)
        cuts.append([0] + [min(max(cut, 0), k) for k, cut in enumerate(
            (1 - 2 * rate * two / one, 2 - 3 * rate * three / two, 3 - 4 * rate * four / three), 1)])

    def chance(gram, level=0):
        if level == 4:
            return 1 / len(tables[3])
        seen = {other: n for other, n in tables[level].items() if other[:-1] == gram[:-1]}
        lower = chance(gram[1:], level + 1)
        if not seen:
            return lower
        taken = {other: cuts[level][min(n, 3)] for other, n in seen.items()}
        return (seen.get(gram, 0) - taken.get(gram, 0) + sum(taken.values()) * lower) / sum(seen.values())

    return chance, [gram[0] for gram in tables[3]]


def test_ngram_chances_add_up(spark):
    texts = ["some words of text", "more words", "λόγος λόγου", "日本語 日本"]
    chance, alphabet = plain_ngram_chance(texts)
    for context in ((ord("w") + 1, ord("o") + 1, ord("r") + 1), (0, 0, 0), (1, 2, 3)):
        chances = [chance((*context, char)) for char in alphabet]
        assert abs(sum(chances) - 1) < 1e-9 and min(chances) > 0
    counts = spark.createDataFrame(quality_rules._count_ngrams(texts))
    rows = quality_rules.ngram_chances(counts).collect()
    assert len(rows) == counts.count()
    for row in rows:
        before = [row.before >> bits & (1 << 21) - 1 for bits in (42, 21, 0)]
        assert abs(row.chance - chance((*before, row.char))) < 1e-9


def test_letters_of_any_script_stay_apart(docs):
    """A text with letters exchanged for others of its script is odd, however many letters the script has."""
    texts = [prose(at, 12 + at * 5).translate({code: 0x4E00 + code for code in range(97, 123)}) for at in range(61)]
    pick = random.Random(1)
    texts[60] = "".join(char if char == " " else chr(ord(char) + 160 * pick.randrange(10)) for char in texts[60])
    rows = quality_rules.judge_quality(docs(enumerate(texts)).withColumn("lang", F.lit("xx"))).collect()
    assert {row.doc_id for row in rows if not row.kept} == {60}


def test_ngrams_are_counted_in_pieces(monkeypatch):
    assert list(quality_rules._runs([3, 3, 9, 1], 6)) == [slice(0, 2), slice(2, 3), slice(3, 4)]
    texts = [prose(seed, 20) for seed in range(9)]
    whole = quality_rules._count_ngrams(texts)
    monkeypatch.setattr(quality_rules, "PIECE_CHARS", 150)
    assert quality_rules._count_ngrams(texts).equals(whole)


def test_held_out_accuracy(spark, sf01):
    languages = language_id.document_languages(spark, sf01).where("held_out").join(
        spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert languages.where("lang_pred = lang").count() >= 0.98 * languages.count()
    quality = quality_model.document_quality(spark, sf01).where("held_out").join(
        spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id")
    assert quality.where("predicted = quality").count() >= 0.85 * quality.count()

"""The training-data operators against brute force, round trips and planted cases, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import io
import os
import random
import tracemalloc
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from opsmart.llm import exact_dedup, main_text, ngram_join, packing, pieces, pii, quality, repeats, textarrays, url_rules, warc

DOCS = "doc_id long, text string, keep_id string"  # one column's name clashes with a result's
RNG = random.Random(5)
VOCABULARY = ["".join(RNG.choices("abcdefgh", k=RNG.randint(2, 7))) for _ in range(400)]


def prose(words: int) -> str:
    return " ".join(RNG.choices(VOCABULARY, k=words))


@pytest.fixture(scope="module")
def texts():
    base, passage = prose(120), prose(80)
    near = base.split(" ")
    near[60] = "changed"
    return [None, "", " \n\t ", "one", "one two", base, base, base.upper(), " ".join(near), prose(40) + "\n" + passage + "\n" + prose(50),
            prose(30) + " " + passage, passage, "ha " * 300, "ß€𝄞 naïve " + prose(10), prose(9000), "x" * 5000, prose(200)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def rows_of(frame, key="doc_id"):
    return {r[key]: r for r in frame.collect()}


def test_exact_duplicates_keep_the_largest_id(docs, texts, empty):
    found = rows_of(exact_dedup.exact_duplicates(docs))
    for i, text in enumerate(texts):
        same = [j for j, other in enumerate(texts) if (other or "") == (text or "")]
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (max(same), len(same), i == max(same))
    assert exact_dedup.drop_exact_duplicates(docs).columns == docs.columns
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_digests_can_be_deleted_and_inserted_again(spark, docs):
    index = exact_dedup.insert_documents(exact_dedup.empty_index(spark), docs, 2)
    before = exact_dedup.live_digests(index).count()
    gone = docs.where("doc_id in (3, 5)")
    index = exact_dedup.delete_texts(index, gone, 2)
    assert exact_dedup.live_digests(index).count() == before - 2
    index = exact_dedup.insert_documents(index, gone.where("doc_id = 5"), 2)
    again = exact_dedup.live_digests(index).where("digest = unhex('%s')" % hashlib.sha256(gone.where("doc_id = 5").first().text.encode()).hexdigest())
    assert [(r.keep_id, r.copies) for r in again.collect()] == [(5, 1)]


def test_filter_knows_all_keys_through_overflow_and_deletion():
    keys = [hashlib.sha256(bytes([i % 256, i // 256])).digest() for i in range(5000)]
    bucket = exact_dedup._Bucket(exact_dedup.pd.DataFrame(columns=["bucket", "digest", "keep_id", "copies", "filter"]))
    for i, key in enumerate(keys):
        bucket.insert(key, i, 1)
    assert all(k in bucket.filter for k in keys) and bucket.filter.size * exact_dedup.SLOTS >= 5000
    for key in keys[:4000]:
        bucket.delete(key)
    assert all(k in bucket.filter for k in keys[4000:]) and sum(k in bucket.filter for k in keys[:4000]) < 40


def test_personal_data_is_found_and_replaced(spark, empty):
    # Addresses and numbers are made up for this test.
    cases = {1: "mail a.b@example.com now", 2: "call +1 (509) 555-6973", 3: "4111 1111 1111 1111!", 4: "from 10.0.0.255 to 1.2.3.256",
             5: "ünï 10.1.2.3", 6: None, 7: "", 8: "nothing here 12 34"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in cases.items()], DOCS)
    found = {i: r.spans for i, r in rows_of(pii.personal_data(docs)).items()}
    assert found == {1: "email:5:20", 2: "phone:5:22", 3: "card:0:19", 4: "ip:5:15", 5: "ip:4:12", 6: "", 7: "", 8: ""}
    clean = {i: r.text for i, r in rows_of(pii.redact(docs)).items()}
    assert clean[1] == "mail [EMAIL] now" and clean[3] == "[CARD]!" and clean[5] == "ünï [IP]" and clean[6] is None and clean[8] == cases[8]
    assert pii.personal_data(empty).count() == 0


def test_personal_data_is_counted_by_kind(spark):
    # Addresses and numbers are made up for this test.
    cases = {1: ("a@example.com, b@example.com, c@example.com", (3, 0, 0, 0)), 2: ("1.2.3.4 and 4111 1111 1111 1111", (0, 1, 1, 0)),
             3: ("+1 509 555 6973, then d@example.com from 10.0.0.1", (1, 1, 0, 1)), 4: (None, (0, 0, 0, 0))}
    found = rows_of(pii.personal_data(spark.createDataFrame([(i, text, "x") for i, (text, _) in cases.items()], DOCS)))
    for i, (_, counts) in cases.items():
        assert (found[i].n_email, found[i].n_ip, found[i].n_card, found[i].n_phone) == counts


@pytest.mark.parametrize("strict_documents", [0, 300])
def test_local_numbers_and_spelled_out_addresses_are_personal_data(spark, strict_documents):
    # Addresses and numbers are made up for this test.
    cases = {1: ("so 509-555-6973 it is", "phone:3:15", "so [PHONE] it is"), 2: ("call me at (509) 555-6973.", "phone:11:25", "call me at [PHONE]."),
             3: ("ask jo.doe (at) example (dot) org today", "email:4:33", "ask [EMAIL] today"), 4: ("jo[at]example.org", "email:0:17", "[EMAIL]"),
             5: ("invoice no. 509-555-6973", "", None), 6: ("see x/509-555-6973-12", "", None), 7: ("part 4111 1111 1111 1112", "", None)}
    others = [(100 + i, f"mail a{i}@example.com or +1 (509) 555-{1000 + i} from 10.0.0.{i % 256}", "x") for i in range(strict_documents)]
    docs = spark.createDataFrame([(i, text, "x") for i, (text, *_) in cases.items()] + others, DOCS)
    found, clean = rows_of(pii.personal_data(docs)), rows_of(pii.redact(docs))
    for i, (text, spans, redacted) in cases.items():
        assert (found[i].spans, clean[i].text) == (spans, redacted or text)
        assert found[i].n_phone == found[i].n_email == 0


@pytest.mark.parametrize("seed", range(6))
def test_packing_plan_places_every_piece_without_gaps(seed):
    rng = random.Random(seed)
    counts = {n: rng.randint(1, 9) for n in rng.sample(range(1, 101), rng.randint(1, 60))}
    used: dict[int, list] = {}
    placed = dict.fromkeys(counts, 0)
    runs = packing.packing_plan(counts, 100).tolist()
    for i, (length, rank, first, offset, each) in enumerate(runs):
        assert rank == placed[length]
        end = runs[i + 1][1] if i + 1 < len(runs) and runs[i + 1][0] == length else counts[length]
        for k in range(end - rank):
            used.setdefault(first + k // each, []).append((offset + k % each * length, length))
        placed[length] = end
    assert placed == counts
    for spans in used.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 100
    total = sum(n * c for n, c in counts.items())
    assert len(used) <= 11 / 9 * -(-total // 100) + 1 + sum(c for n, c in counts.items() if n > 50)


def test_packed_pieces_hold_the_tokenizers_ids(docs, texts, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    packed = packing.pack_documents(docs, with_ids=True).orderBy("doc_id", "piece").collect()
    for i, text in enumerate(texts):
        own = [r for r in packed if r.doc_id == i]
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [x for r in own for x in r.ids] == ids
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in own)
    assert packing.pack_documents(empty).count() == 0


def test_corpus_ends_in_sequences_of_token_ids(spark, docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    sequences: dict[int, list[int]] = {}
    for r in corpus_pipeline.packed_sequences(spark, docs, "").orderBy("sequence_id", "offset").collect():
        assert r.offset == len(sequences.setdefault(r.sequence_id, []))
        sequences[r.sequence_id] += r.ids
    assert max(map(len, sequences.values())) <= packing.CAPACITY
    expected = [x for text in texts for x in tokenizer.encode(text or "", add_special_tokens=False).ids + [1]]
    assert sorted(x for ids in sequences.values() for x in ids) == sorted(expected)


def test_pieces_equal_the_library_and_decode_to_the_text(docs, texts):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = rows_of(pieces.decode(pieces.encode(docs)))
    for i, text in enumerate(texts):
        assert found[i].text == text
        assert found[i].ids == (None if text is None else model.encode(text))
    again = rows_of(pieces.encode(docs, with_text=True))
    assert all(again[i] == found[i] for i in range(len(texts)))


def test_pieces_keep_characters_of_all_kinds(spark, empty):
    from sentencepiece import SentencePieceProcessor

    texts = ["a\0b \0", "\0", "  two  spaces ", "日本語 \U0001f600\U0001f600 ñandú", "x" * 5000, "ab" * 3000 + " end", "\n\n", "\u2581 mark"]
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = rows_of(pieces.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), with_text=True))
    for i, text in enumerate(texts):
        assert found[i].ids == model.encode(text)
        assert found[i].text == text.replace("\u2581", " ")
    assert pieces.encode(empty, with_text=True).count() == 0


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_similar_documents_equal_all_pairs(docs, texts, empty, width, percent):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())

    sets, component = [shingles(t) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    found = rows_of(ngram_join.similar_documents(docs, width, percent))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(s), component[i]) for i, s in enumerate(sets)}
    assert ngram_join.similar_documents(empty).count() == 0


def test_copies_with_changes_of_their_own_are_not_all_compared(spark, monkeypatch):
    """A large group of texts that share most words, half of them changed too much to be linked."""
    rng, copies = random.Random(3), 400
    base = rng.choices(VOCABULARY, k=150)
    texts = [" ".join(base)]
    for i in range(copies):
        words = list(base)
        for k in range(2 + i % 2):
            words[rng.randrange(5 + 50 * k, 45 + 50 * k)] = f"own{i}x{k}"
        texts.append(" ".join(words))
    compared, verified_links = [], ngram_join.verified_links

    def counted(docs, pairs, width, percent):
        compared.append(pairs.count())
        return verified_links(docs, pairs, width, percent)

    monkeypatch.setattr(ngram_join, "verified_links", counted)
    found = rows_of(ngram_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3, 90))
    assert [found[i].component_id for i in range(len(texts))] == [0] + [0 if i % 2 else i for i in range(1, copies + 1)]
    assert sum(compared) < 10 * copies


def test_archives_are_read_in_ranges_as_written(spark, tmp_path):
    page = "<p>" + prose(60) + "</p>"
    rows = [(i, f"http://a.org/{i}", t) for i, t in enumerate([None, "", "short", "short", page, page, prose(4000), page])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = warc.write_archives(pages, f"file://{tmp_path}/w")
    found = {r.record_id: r for r in warc.read_archives(archives, range_bytes=97).collect()}
    assert len(found) == len(rows)
    for i, _, html in rows:
        record = found[f"<urn:page:{i}>"]
        assert record.record_type == ("revisit" if i in (5, 7) else "response") and record.refers_to == ("<urn:page:4>" if i in (5, 7) else None)
        assert record.payload_digest == hashlib.sha256((html or "").encode()).hexdigest()
        assert i in (5, 7) or bytes(record.payload).decode() == (html or "")


def test_bytes_that_look_like_a_member_are_passed_over():
    record = warc._member(1, None, b"payload", "00", None, "2026-01-01T00:00:00Z")
    data = b"\x1f\x8b\x08 junk" + record + b"\x1f\x8b" + record
    assert len(list(warc.records_in_range(io.BytesIO(data), len(data), 0, len(data)))) == 2


def test_longest_fitting_rule_decides(spark):
    urls = ["http://A.Example.org/es/x?q", "https://example.org/en/12", "http://shop.com/fr/1", "http://shop.com/fr", "http://notexample.org", None, "no scheme", "x://org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame([("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow")],
                                  "host string, path string, verdict string")
    found = rows_of(url_rules.match_rules(pages, rules, otherwise="other"), "page_id")
    assert [found[i].rule for i in range(8)] == ["example.org/es/", "example.org/en/1", "com/fr/", None, None, None, None, "org/"]
    assert found[5].host == "" and found[5].verdict == "other"
    assert url_rules.match_rules(pages, rules.limit(0)).count() == 8


def test_main_text_leaves_page_furniture(spark):
    body = [prose(50).capitalize() for _ in range(3)]
    page = ('<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><ul><li><a href="/">home</a></li></ul></nav><div class="ad">buy</div>'
            "<article><h1>Head &amp; line</h1><p>" + "</p><p><b>".join(body) + '</p></article><div id="comments"><p>first!</p></div><footer>&copy; x</footer></body></html>')
    pages = spark.createDataFrame([(i, "u", page) for i in range(20)] + [(20, "u", None), (21, None, ""), (22, "u", "<p"), (23, "u", "<!-- <p>x")], "page_id long, url string, html string")
    found = rows_of(main_text.extract_main_text(pages), "page_id")
    assert found[3].text == "\n\n".join(["Head & line", *body]) and found[3].n_chars == len(found[3].text)
    assert found[20].text == found[21].text == found[23].text == ""


@pytest.mark.parametrize("name", ["button", "select", "svg", "math", "object", "canvas", "audio", "video", "template"])
def test_text_after_an_unclosed_element_stays(name):
    page = f"<body><div>a<{name}><p>b</p>c</div><p>d <{name}>e</{name}>f</p><{name}><div>g</div></{name}>h</body>"
    assert [text for _, text in main_text.parse(page)[1]] == ["a", "d f", "h"]


def test_quality_model_rejects_junk_and_keeps_prose(spark, empty):
    good = [(i, prose(120), "x") for i in range(300)]
    junk = [(1000 + i, " ".join(w + "&&&" for w in prose(120).split(" ")), "x") for i in range(40)]
    docs = spark.createDataFrame(good + junk + [(5000, None, "x"), (5001, "", "x"), (5002, "a b c " * 50, "x")], DOCS)
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, *_ in good[:150] + junk[:20]], "doc_id long, quality int")
    kept = {i for i, r in rows_of(quality.rate_documents(docs, labels)).items() if r.kept}
    assert kept == {i for i, *_ in good}
    assert {r.doc_id for r in quality.keep_good_documents(docs, labels).collect()} == kept
    assert quality.rate_documents(empty, labels).count() == 0


@pytest.mark.parametrize("batches", [1, 3])
def test_repeated_strings_are_removed_as_by_brute_force(docs, texts, batches):
    data = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for d in data:
        for i in range(len(d) - 199):
            seen[d[i : i + 200]] = seen.get(d[i : i + 200], 0) + 1
    index = repeats.RepeatIndex()
    plain = docs.selectExpr("doc_id", "coalesce(text, '') text")
    for i in range(batches):
        index.add(plain.where(f"doc_id % {batches} = {i}"), 10)
    assert len(index.levels) <= 2
    found = rows_of(repeats.without_repeats(docs, index))
    for i, d in enumerate(data):
        gone = bytearray(len(d))
        for at in range(len(d) - 199):
            if seen[d[at : at + 200]] > 1:
                gone[at : at + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(d, gone) if not g)
        assert (found[i].n_removed, bytes(found[i].kept)) == (sum(gone), kept), i


@pytest.mark.parametrize("work", [quality.text_counts, lambda column: sum(map(len, textarrays.shingle_sets(column, 5)))])
def test_many_texts_are_read_in_little_memory(work):
    column = pa.array([prose(500) for _ in range(2000)])
    textarrays._powers.cache_clear()
    tracemalloc.start()
    work(column)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 32 << 20

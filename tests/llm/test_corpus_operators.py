"""Operators on texts, pages and vectors against brute force, round trips and held-out rows."""

import gzip
import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from cuvee.llm import decontamination, embeddings, exact_substrings, pieces, sharding, simhash, surrogates, warc
from cuvee.llm.components import components
from cuvee.llm.storage import stored

DOCS = "doc_id long, text string"
WORDS = [a + b for a in "ka lo mi nu pe ra".split() for b in ("s", "t", "ring", "é")]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def odd_texts():
    """Made-up texts: null, empty, blank, repeated, one word, and a long one."""
    return [(1, None), (2, ""), (3, " \n\t"), (4, prose(1, 80)), (5, prose(1, 80)), (6, "one"), (7, prose(2, 5000)), (8, prose(1, 80) + " end")]


def test_shards_move_rows_only_to_the_new_one_and_slots_have_no_gaps(spark):
    docs = spark.createDataFrame([*odd_texts(), *[(i, "x") for i in range(10, 400)], (9, "y"), (9, "y"), (None, None)], DOCS)
    tree = sharding.regular_tree(6, per_rack=2)
    rows = sharding.place_documents(docs, tree, sharding.with_new_region(tree)).collect()
    assert len(rows) == 401
    assert {r["shard"] for r in rows} == set(range(6))
    assert {r["grown_shard"] for r in rows if r["grown_shard"] != r["shard"]} == {6}
    for shard in range(6):
        own = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert own == list(range(len(own)))
    assert sharding.place_documents(docs.limit(0), tree, tree).count() == 0


def test_archives_round_trip(spark, tmp_dir):
    body = "é" * 600
    pages = [(1, "http://a", body), (2, "http://b c", body), (3, None, None), (4, "u", "short"), (5, "u", "short"), (None, "u", body)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(warc.plan_records(df), tmp_dir + "/archives")
    rows = warc.read_archives(spark, tmp_dir + "/archives").collect()
    assert all(r["kind"] == "record" for r in rows)
    got = {r["record_id"]: r for r in rows}
    assert got["<urn:page:1>"]["record_type"] == "revisit" and got["<urn:page:1>"]["refers_to"] == "<urn:page:2>"
    assert got["<urn:page:1>"]["payload_bytes"] == 1200
    assert got["<urn:page:2>"]["payload"] == body.encode() and got["<urn:page:3>"]["payload"] == b""
    assert got["<urn:page:1>"]["payload_digest"] == hashlib.sha1(body.encode()).hexdigest()


@pytest.mark.parametrize("packed", [True, False])
def test_salvage_goes_on_after_damage(packed):
    def record(n):
        return b"WARC/1.1\r\nWARC-Record-ID: <%d>\r\nContent-Length: 5\r\n\r\nbody%d\r\n\r\n" % (n, n)

    parts = [gzip.compress(record(n)) if packed else record(n) for n in range(4)]
    # The second record is damaged on purpose.
    broken = parts[1][:12] + b"\xff\xff\xff\xff" + parts[1][16:]
    broken = broken if packed else parts[1].replace(b"Length: 5", b"Length: 9")
    found = list(warc.salvage(b"".join([parts[0], broken, *parts[2:]])))
    assert [f["warc-record-id"] for _, _, f, _ in found if f] == ["<0>", "<2>", "<3>"]
    (gap,) = [(a, b) for a, b, f, _ in found if f is None]
    assert gap == (len(parts[0]), len(parts[0]) + len(broken))


def test_damaged_contents_that_did_not_compress_are_no_records():
    def record(n):
        return b"WARC/1.1\r\nWARC-Record-ID: <%d>\r\nContent-Length: 9\r\n\r\nbody%05d\r\n\r\n" % (n, n)

    parts = [gzip.compress(record(n), 0) for n in range(4)]
    # One byte of the second record's contents is changed on purpose; its length still fits.
    parts[1] = parts[1].replace(b"body00001", b"body00007")
    found = list(warc.salvage(b"".join(parts)))
    assert [f["warc-record-id"] for _, _, f, _ in found if f] == ["<0>", "<2>", "<3>"]
    assert [(a, b) for a, b, f, _ in found if f is None] == [(len(parts[0]), len(parts[0] + parts[1]))]


def test_records_of_a_broken_member_end_where_the_next_one_starts():
    digest = hashlib.sha1(b"body").hexdigest().encode()
    record = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Payload-Digest: sha1:%s\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n" % digest
    # The member's end is cut off on purpose.
    broken, sound = gzip.compress(record + bytes(range(256)) * 50)[:-9], gzip.compress(record)
    found = [(a, b) for a, b, f, _ in warc.salvage(broken + sound) if f]
    assert found == [(0, len(broken)), (len(broken), len(broken + sound))]


def test_benchmark_words_by_block(spark):
    item = prose(5, 14)
    docs = [*odd_texts(), (20, "x " + item.replace("k", "K").replace(" ", ", ") + " y"), (21, " ".join(item.split()[:9]))]
    items = spark.createDataFrame([(1, item), (2, "lone WORD"), (3, None), (4, "")], "item_id long, text string")
    df = spark.createDataFrame([(*d, "a") for d in docs + [(22, "a lone-word here")]], DOCS + ", _items string")
    for size in (1 << 20, 10):
        got = {r["doc_id"]: r for r in decontamination.benchmark_words(df, items, block_bytes=size).collect()}
        assert {k for k, r in got.items() if r["n_hit"]} == {20, 22}
        assert got[22]["n_hit"] == 2 and got[22]["hit_items"] == ["2"] and got[1]["n_words"] == 0
        assert got[20]["n_hit"] == 14 and got[20]["hit_items"] == ["1"]


def test_near_copies_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    base = rng.integers(0, 1 << 63, 300).astype(np.uint64)
    near = base[:150] ^ (np.uint64(1) << rng.integers(0, 64, 150).astype(np.uint64))
    prints = np.unique(np.concatenate([base, near]))
    want = {(a, b) for a in range(len(prints)) for b in np.flatnonzero(simhash.distance(prints, prints[a]) <= 3) if a < b}
    tree = simhash.VantageTree(prints, 8)
    homes, visits = {}, {}
    for leaf, own, home in tree.route(prints, 3):
        for i in own:
            (homes if home else visits).setdefault(int(i), set()).add(leaf)
    assert tree.leaves > 1 and len(homes) == len(prints)
    for a, b in want:
        assert homes[a] & homes[b] or homes[a] & visits.get(b, set()) or homes[b] & visits.get(a, set())
    got = {r["doc_id"]: r for r in simhash.near_duplicates(spark.createDataFrame(odd_texts(), DOCS)).collect()}
    assert [got[k]["component_id"] for k in (1, 2, 3, 4, 5)] == [1, 1, 1, 4, 4]
    assert got[1]["fingerprint"] == "0" * 16


def test_a_nul_is_part_of_its_word():
    (got,) = simhash.fingerprints(pa.array(["A\0b c"]))
    assert got == xxhash.xxh64_intdigest(b"a\0b c", 42)


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 51), (60, 60)], "a long, b long")
    got = {r["node"]: r["component"] for r in components(links).collect()}
    assert got == {**{i: 1 for i in range(2, 41)}, 51: 50}


def test_repeated_strings_equal_brute_force(spark):
    shared = prose(9, 60)
    docs = [*odd_texts(), (30, prose(10, 40) + shared), (31, shared + prose(11, 40)), (32, "ab" * 400), (33, shared[50:180])]
    got = {r["doc_id"]: r for r in exact_substrings.remove_repeats(spark.createDataFrame(docs, DOCS)).collect()}
    seen = set()
    for key, text in docs:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = True
            seen.add(data[k : k + 100])
        assert got[key]["kept"] == bytes(np.frombuffer(data, np.uint8)[~gone]), key
        assert got[key]["n_removed"] == gone.sum()


def test_repeats_in_a_text_longer_than_a_slice(spark):
    long = prose(12, 300_000)
    edge = exact_substrings.SLICE_BYTES
    part = long.encode()[edge - 700 : edge + 700].decode("utf-8", "ignore")
    docs = spark.createDataFrame([(1, long), (2, part), (3, prose(13, 100))], DOCS)
    got = {r["doc_id"]: r["n_removed"] for r in exact_substrings.remove_repeats(docs).collect()}
    assert len(long.encode()) > edge and got == {1: 0, 2: len(part.encode()), 3: 0}


def test_each_phrase_is_written_once(spark, monkeypatch):
    written = []
    monkeypatch.setattr(exact_substrings, "stored", lambda rows, purpose: written.append(stored(rows, purpose)) or written[-1])
    text = prose(14, 300)
    exact_substrings.repeated_spans(spark.createDataFrame([(1, text), (2, text)], "id long, text string"))
    data = np.frombuffer(text.encode(), np.uint8)
    phrases = exact_substrings.Phrases(data, np.array([0, len(data)]), exact_substrings.LENGTH, exact_substrings.TRIGGER)
    assert sum(table.count() for table in written) == 2 * len(phrases.first)


def test_similar_vectors_recall(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((600, 16))
    vectors = np.concatenate([base, base[:200] + 0.15 * rng.standard_normal((200, 16)), base[:3]])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (9005, []), (9006, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r for r in embeddings.similar_vectors(df, leaf_rows=100).collect()}
    found = np.array([got[i]["n_links"] for i in range(len(vectors))])
    assert (found <= links).all() and found.sum() >= 0.9 * links.sum()
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i and got[i]["kept"] for i, _ in odd)


def test_surrogates_keep_kind_and_identity(spark):
    # Made-up personal data.
    text = "Mail ann.b3@mail.test.org or +1 (521) 555-6210, 1.22.133.4; Mrs. Ana Bell met Mr. Bell. Card 4539 1488 0343 6467."
    docs = spark.createDataFrame([(1, text), (2, "again ann.b3@mail.test.org"), (3, None), (4, ""), (5, "plain 12 text.")], DOCS)
    got = {r["doc_id"]: r["text"] for r in surrogates.replace_personal_data(docs, "test key").collect()}
    assert got[3] is None and got[4] == "" and got[5] == "plain 12 text."
    for value in ("ann.b3", "555-6210", "1.22.133.4", "Ana", "Bell", "1488"):
        assert value not in got[1]
    mail = got[1].split()[1]
    assert mail.endswith(".example.org") and got[2] == f"again {mail}"
    names = got[1].split("Mrs. ")[1].split()
    assert names[1] == names[4].rstrip(".") and names[0].endswith("na")


def test_a_format_that_runs_out_of_values_is_widened(spark):
    # Made-up addresses: all that have four digits.
    docs = spark.range(10_000).selectExpr("id as doc_id", "concat_ws('.', id div 1000, id div 100 % 10, id div 10 % 10, id % 10) as text")
    rows = surrogates.replace_personal_data(docs, "test key").collect()
    new = {r["text"] for r in rows}
    assert len(new) == 10_000 and not any(len(t) == 7 for t in new)


def test_names_are_replaced_where_they_stand_alone(spark):
    # Made-up personal data.
    texts = ["Mrs. Ana Bell came. Bell said that Ana's Bellows fell.", "Mr. J. Smith and Mr. K.Jones left; Smith ran.", "key " + "0af3" * 40 + " end"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    got = {r["doc_id"]: r["text"] for r in surrogates.replace_personal_data(docs, "test key").collect()}
    words = got[0].replace(".", "").split()
    assert words[2] == words[4] != "Bell" and words[7] == words[1] + "'s" and words[8] == "Bellows"
    assert "Smith" not in got[1] and "Jones" not in got[1] and got[1].endswith(" ran.")
    assert "0af30af3" not in got[2] and len(got[2]) == len(texts[2])


def test_pieces_are_those_of_the_tokenizer_and_give_the_text_back(spark):
    import sentencepiece

    model = pieces.Pieces(pieces.model_path())
    own = [None, "", " ", "a  b\n\tc é 梦 \U0001f9ff", prose(3, 300), "the theme then aaaaaaa 2027", "Straße, naïve   été\0x", "a mark ▁ of its own"]
    docs = spark.createDataFrame(list(enumerate(own)), DOCS)
    encoded = pieces.encode(docs, model)
    rows = pieces.decode(encoded, model).collect()
    assert {r["doc_id"]: r["decoded"] for r in rows} == dict(enumerate(own))
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.model_path())
    for r in rows[1:-1]:
        assert r["piece_ids"] == library.encode(r["text"]), r["text"]
    empty = pieces.encode(spark.createDataFrame([(i, "") for i in range(50)], DOCS).coalesce(1), model)
    assert {r["decoded"] for r in pieces.decode(empty, model).collect()} == {""}
    assert rows[0]["piece_ids"] is None and encoded.limit(0).count() == 0
    with pytest.raises(ValueError, match="piece_ids"):
        pieces.encode(encoded, model)


def test_hashes_do_not_depend_on_place():
    from cuvee.llm.tokens import SPACED_WORDS, span_hashes, words

    found = words(pa.array(["ab cd", None, "x ab", "AB"]), SPACED_WORDS)
    hashes = span_hashes(found.text, found.start, found.end)
    assert hashes[0] == hashes[3] == hashes[4] != hashes[1] and found.row.tolist() == [0, 2, 2, 4, 5]

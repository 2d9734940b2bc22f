"""Text operators against brute-force versions, the tokenizer libraries and planted rows.

All texts, names, numbers and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from jobmart.llm import (digest_index, language_id, line_dedup, order_minhash, packing, piece_encoding, quality,
                         simhash, surrogates, token_files)
from jobmart.llm.components import components
from jobmart.llm.tokens import ID_TYPE, WordEncoder, tokenizer_file

# ``anchor``, ``score`` and ``_row`` clash with names that the operators use.
SCHEMA = "doc_id bigint, text string, lang string, source string, anchor int, score string, _row int"
ODD = ["", None, " \n\t", "word", "a  b\x1cc \x85 x", "don't  'S\r\n\r\n  x1", "İstanbul é ﬁ", "日本語 テキスト🎉",
       "<|endoftext|> a", "▁▁x ▁ y  ", "one two three " * 5000]

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def frame(spark, texts, source="s", lang=None):
    return spark.createDataFrame([(i, t, lang, source, 1, "x", 2) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, with the last row repeated."""
    docs = frame(spark, ODD)
    return docs.union(docs.where(f"doc_id = {len(ODD) - 1}")).cache()


def test_exact_dedup_over_two_batches(spark, scratch, odd):
    index = digest_index.DigestIndex(spark, f"{scratch}/index", buckets=4)
    first = digest_index.deduplicate(frame(spark, ["a b", "ab", " a  b ", None, "", "c"]), index).collect()
    assert {r.doc_id: r.keep_id for r in first} == {0: 2, 1: 2, 2: 2, 3: 3, 4: 3, 5: 5}
    assert {r.doc_id for r in first if r.kept} == {2, 3, 5}
    second = digest_index.deduplicate(frame(spark, ["x", "new", "c"]).withColumn("doc_id", F.col("doc_id") + 10), index)
    assert {r.doc_id: r.kept for r in second.collect()} == {10: True, 11: True, 12: False}
    assert digest_index.deduplicate(odd, index).count() == odd.count()
    assert digest_index.deduplicate(odd.limit(0), index).count() == 0


def test_only_the_digests_of_a_batch_are_looked_up(spark, scratch, monkeypatch):
    index = digest_index.DigestIndex(spark, f"{scratch}/index", buckets=4)
    digest_index.deduplicate(frame(spark, [f"text {i}" for i in range(500)]), index)
    tables = []
    joined = digest_index.join_by_key
    monkeypatch.setattr(digest_index, "join_by_key", lambda *args: tables.append(args[1:]) or joined(*args))
    new = ["text 1"] * 30 + ["text 2", "new"]
    got = digest_index.deduplicate(frame(spark, new).withColumn("doc_id", F.col("doc_id") + 1000), index).collect()
    assert len(got) == len(new) and [r.doc_id for r in got if r.kept] == [1031]
    table, _, size, total = tables[0]
    assert sorted(r[size] for r in table.collect()) == [1, 1, 30] and total == 32


def test_boilerplate_lines_go_and_page_copies_stay(spark, odd):
    pages = [f"menu\nstory {i} begins\n\nstory {i} ends" for i in range(20)]
    docs = frame(spark, pages + ["menu"] + ["a copied page\nwith two lines"] * 9).union(frame(spark, ["menu\nelse"], "other"))
    got = [r.text for r in line_dedup.drop_boilerplate(docs, "source").orderBy("source", "doc_id").collect()]
    assert sorted(got) == sorted([p[5:] for p in pages] + ["menu"] + ["a copied page\nwith two lines"] * 9 + ["menu\nelse"])
    same = line_dedup.drop_boilerplate(odd, "source")
    assert same.columns == odd.columns and sorted(map(str, same.collect())) == sorted(map(str, odd.collect()))


def test_lines_of_few_pages_in_a_hundred_go_and_text_of_near_copies_stays(spark):
    random = np.random.default_rng(8)
    story = lambda n: " ".join(f"w{i}" for i in random.integers(0, 10_000, n))
    own = [story(20) for _ in range(300)]
    pages = [f"{text}\nfollow us" if i < 9 else text for i, text in enumerate(own)]
    long = "\n".join(story(40) for _ in range(50))
    copies = [f"{long}\nv{i}" for i in range(12)]
    got = [r.text for r in line_dedup.drop_boilerplate(frame(spark, pages + copies), "source").orderBy("doc_id").collect()]
    assert got == own + copies


def test_a_line_on_all_of_three_pages_goes(spark):
    own = [" ".join(f"{name}{i}" for i in range(30)) for name in "abc"]
    docs = frame(spark, [f"menu\n{text}" for text in own])
    assert sorted(r.text for r in line_dedup.drop_boilerplate(docs, "source").collect()) == own


def test_every_point_is_near_its_anchor_and_close_prints_are_linked(spark):
    random = np.random.default_rng(5)
    prints = random.integers(0, 1 << 64, 60, dtype=np.uint64).tolist()
    for start in prints[:30]:  # chains of copies, one to three bits apart
        for _ in range(5):
            start ^= sum(1 << int(b) for b in random.choice(64, int(random.integers(1, 4)), replace=False))
            prints.append(start)
    prints = sorted(set(prints))
    signed = [(struct.unpack("<q", struct.pack("<Q", p))[0],) for p in prints]
    links = simhash.near_links(spark.createDataFrame(signed, "print bigint"))
    got = {r.node % (1 << 64): r.root for r in components(links).collect()}
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for i, p in enumerate(prints):
        for q in prints[:i]:
            if (p ^ q).bit_count() <= 2:
                root[find(p)] = find(q)
    for p in prints:
        for q in prints:
            linked = p == q or (p in got and q in got and got[p] == got[q])
            assert linked == (find(p) == find(q))


def test_crowded_anchors_link_what_direct_comparison_links(monkeypatch):
    random = np.random.default_rng(6)
    prints = {int(random.integers(0, 1 << 64, dtype=np.uint64))}
    while len(prints) < 500:  # one family of copies, all within a few bits
        start = sorted(prints)[int(random.integers(min(len(prints), 40)))]
        prints.add(start ^ (1 << int(random.integers(64))) ^ (1 << int(random.integers(64))))
    replicas = next(simhash._to_anchors(1)(iter([pa.RecordBatch.from_arrays(
        [pa.array(np.array(sorted(prints), np.uint64).view(np.int64))], ["print"])])))
    batches = pa.Table.from_batches([replicas]).sort_by("anchor").to_batches(max_chunksize=700)

    def groups():
        root = {p: p for p in replicas["print"].to_pylist()}

        def find(p):
            while root[p] != p:
                p = root[p]
            return p

        for batch in simhash._at_anchors(2)(iter(batches)):
            for a, b in zip(*(c.to_pylist() for c in batch.columns)):
                root[find(a)] = find(b)
        members = {}
        for p in root:
            members.setdefault(find(p), set()).add(p)
        return sorted(map(sorted, members.values()))

    direct = groups()
    monkeypatch.setattr(simhash, "_COMPARED", 1)
    monkeypatch.setattr(simhash, "_SORTED_AT_ONCE", 20)
    assert groups() == direct and len(direct) < len(prints)


def test_components_of_chains_and_empty_input(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    got = {r.node: r.root for r in components(chain).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}
    assert components(chain.limit(0)).count() == 0


def test_simhash_groups_odd_rows(odd):
    got = simhash.near_duplicates(odd).collect()
    assert len(got) == odd.count()
    assert {r.component_id for r in got if r.doc_id in (0, 1, 2)} == {0}
    assert {r.fingerprint for r in got if r.doc_id in (0, 1, 2)} == {"0" * 16}
    assert simhash.near_duplicates(odd.limit(0)).count() == 0


def test_one_row_of_each_group_of_copies_stays_whatever_its_id(spark):
    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in "abcde"]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (9, texts[4]), (8, texts[4]), (None, texts[4]),
            (None, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = corpus_pipeline.without_near_copies(spark, docs, "").collect()
    assert sorted(r.text for r in got) == texts
    assert {r.text: r.doc_id for r in got} == dict(zip(texts, [None, None, 7, 7, 8]))


@needs_tokenizers
def test_ids_equal_those_of_whole_texts_and_survive_the_files(spark, scratch, odd):
    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer = WordEncoder(path).tokenizer
    manifest = token_files.write_token_files(odd, path, f"{scratch}/ids", length=16)
    rows = token_files.read_token_files(manifest, f"{scratch}/ids").orderBy("start").collect()
    want = [tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in [*ODD, ODD[-1]]]
    assert [np.frombuffer(r.ids, ID_TYPE).tolist() for r in rows] == want
    assert [r.start for r in rows] == np.cumsum([0, *map(len, want)])[:-1].tolist()
    assert token_files.read_token_files(token_files.write_token_files(odd.limit(0), path, scratch), scratch).count() == 0


@needs_tokenizers
def test_packing_keeps_every_id_once_with_little_padding(odd):
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = WordEncoder(path).tokenizer
    rows = packing.pack(odd, path, window=256).orderBy("sequence_id", "offset").collect()
    want = [i for t in [*ODD, ODD[-1]] for i in tokenizer.encode(t or "", add_special_tokens=False).ids + [2]]
    assert [i for r in rows for i in np.frombuffer(r.ids, ID_TYPE).tolist()] == want
    sizes: dict[int, int] = {}
    for r in rows:
        assert r.offset == sizes.get(r.sequence_id, 0)
        sizes[r.sequence_id] = r.offset + r.length
    assert max(sizes.values()) <= 256
    assert sum(0 if n & n - 1 == 0 else 256 - n for n in sizes.values()) < 0.1 * len(want)
    assert packing.pack(odd.limit(0), path).count() == 0


@needs_tokenizers
def test_words_that_differ_in_space_and_case_are_encoded_once():
    encoder = WordEncoder(tokenizer_file("word_bpe_49k.json"))
    ids, encode, asked = encoder.encode("naïve"), encoder._known.encode, []
    encoder._known.encode = lambda word: asked.append(word) or encode(word)
    assert encoder.encode(" Naïve\nNAÏVE\u00a0 naïve\n") == 3 * ids and not asked


@needs_tokenizers
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_of_unusual_spaces_and_letters_equal_the_tokenizers(name):
    encoder = WordEncoder(tokenizer_file(name))
    latin = "".join(map(chr, range(256)))
    for text in (latin, latin.replace("\x1c\x1d\x1e\x1f", ""), " ".join(latin[32:]), "A\x85B\u2003C\u3000D\u2028E", "ab\x1cCD",
                 "ΟΔΟΣ ΣΑΣ", "İI DON'T don't", "E\u0301t É", "A\u200bB", " \n ", "\u0301 A \u0301B", "Ÿ ÿ µ SS ß ẞ"):
        assert np.frombuffer(encoder.encode(text), ID_TYPE).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_cuts_cost_no_more_than_any_others():
    random = np.random.default_rng(3)
    for _ in range(50):
        positions = np.cumsum([0, *random.integers(1, 6, 9)])
        price = random.choice([0.0, 2.0, 5.0], len(positions))
        best = [0.0] + [np.inf] * (len(positions) - 1)
        for j in range(1, len(positions)):
            best[j] = min(best[i] + 10 - (positions[j] - positions[i]) + price[j]
                          for i in range(j) if positions[j] - positions[i] <= 10)
        cuts = packing.choose_cuts(positions, price, 10)
        cost = sum(10 - (positions[j] - positions[i]) + price[j] for i, j in zip([0, *cuts], cuts))
        assert cost == best[-1]


@needs_tokenizers
def test_pieces_equal_the_library_and_their_spans_tile_the_text(odd):
    path = tokenizer_file("piece_bpe_32k.model")
    library = piece_encoding.PieceEncoder(path).processor
    for r in piece_encoding.encode_pieces(odd, path).collect():
        text = ODD[r.doc_id] or ""
        assert r.ids == library.encode(text) and r.decoded == library.decode(r.ids)
        assert r.ends == sorted(r.ends) and r.ends[-1:] == ([len(text.encode())] if text else [])
    assert piece_encoding.encode_pieces(odd.limit(0), path).count() == 0


def test_normaliser_takes_the_longest_rule_and_keeps_the_source_place():
    normalize = piece_encoding.Normalizer({"ﬁ": "fi", "ﬁn": "FIN", "\t": " "})
    text, at, source = normalize("a ﬁnd\tﬁ")
    assert text == "▁a▁FINd▁fi"
    places = dict(zip(at.tolist(), source.tolist()))
    assert places[len("▁a▁".encode())] == len("a ".encode())
    assert places[len("▁a▁FINd▁".encode())] == len("a ﬁnd\t".encode())
    assert piece_encoding.Normalizer({}, trim=True)("  a   b ")[0] == "▁a▁b"


def test_language_of_held_out_texts(spark, odd):
    random = np.random.default_rng(2)
    words = {"en": "the of and thing with house night".split(), "de": "der und schön nicht haus über ich".split()}
    rows = [(i, " ".join(random.choice(words[lang], 12)), lang) for i in range(80) for lang in words]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    model = language_id.fit(docs.where("doc_id < 40"), sample=100, landmarks=20)
    assert language_id.identify(docs.where("doc_id >= 40"), model).where("lang != lang_pred").count() == 0
    got = {r.doc_id: r.lang_pred for r in language_id.identify(odd, model).collect()}
    assert got[0] == got[1] == got[2] == "und" != got[3]
    nothing = language_id.fit(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify(odd, nothing).collect()} == {"und"}


def test_quality_of_held_out_texts(spark, odd):
    random = np.random.default_rng(4)
    words = "the of and thing with house night".split()
    rows = [(i, " ".join(w + ("" if good else "$$") for w in random.choice(words, 15)), good)
            for i in range(100) for good in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, quality int")
    model = quality.fit(docs.where("doc_id < 60"), quality.word_vectors(docs))
    wrong = quality.score(docs.where("doc_id >= 60"), model).where("(score >= 0.5) != (quality = 1)")
    assert wrong.count() == 0
    scores = [r.score for r in quality.score(odd, model).collect()]
    assert len(scores) == odd.count() and all(0 <= s <= 1 for s in scores)


def test_quality_scores_follow_the_label_shares_of_a_sampled_input(spark):
    random = np.random.default_rng(9)
    words = [f"w{i}" for i in range(30)]
    rows = [(" ".join(random.choice(words, 20)), int(i % 10 > 0)) for i in range(4000)]  # labels no text can tell
    docs = spark.createDataFrame(rows, "text string, quality int")
    model = quality.fit(docs, quality.word_vectors(docs), sample=800)
    assert 0.8 < quality.score(docs, model).agg(F.avg("score")).first()[0] < 0.97


def test_surrogates_keep_kind_format_and_identity(spark, odd):
    texts = ["Write to ann.lee@mail.example.org or ANN.LEE@MAIL.EXAMPLE.ORG today",
             "Mrs. Anna Berg met Mr. Paul Berg; card 4111 1111 1111 1111", "call +1 (171) 555-2028 or 10.1.2.3",
             'token = "00112233445566778899aabbccddeeff"', "nothing to hide in 2019"]
    got = [r.text for r in surrogates.replace_personal_data(frame(spark, texts), b"key").orderBy("doc_id").collect()]
    first, second = re.findall(r"\S+@\S+", got[0])
    assert first.upper() == second and first != "ann.lee@mail.example.org"
    anna, berg, paul, also = re.search(r"Mrs\. (\S+) (\S+) met Mr\. (\S+) (\w+)", got[1]).groups()
    assert berg == also != "Berg"
    assert anna.split("-")[0] in surrogates.GIVEN_NAMES["f", "latin"]
    assert paul.split("-")[0] in surrogates.GIVEN_NAMES["m", "latin"]
    card = re.search(r"card ((?:\d{4} ?){4})", got[1])[1].replace(" ", "")
    assert surrogates._check_digit(card[:-1]) == card[-1] and card != "4111111111111111"
    assert re.fullmatch(r"call \+1 \(\d{3}\) \d{3}-\d{4} or \d+\.\d+\.\d+\.\d+", got[2]) and "555-2028" not in got[2]
    assert re.fullmatch('token = "[0-9a-f]{32}"', got[3]) and got[3] != texts[3]
    assert got[4] == texts[4]
    same = surrogates.replace_personal_data(odd, b"key")
    assert sorted(map(str, same.collect())) == sorted(map(str, odd.collect()))


def test_an_address_of_single_digits_is_replaced_as_in_other_texts(spark):
    docs = frame(spark, ["Server 8.8.8.8 is down", "Server 8.8.8.8 is down since 2019"])
    alone, dated = [r.text.split()[1] for r in surrogates.replace_personal_data(docs, b"key").orderBy("doc_id").collect()]
    assert alone == dated != "8.8.8.8"


def test_common_names_and_national_numbers_are_found():
    text = ("William Clark, Jennifer Hall and Jean-Pierre Dupont; 06 12 34 56 78, 030 12345678, (089) 123 456 78, 020 7946 0958, "
            "612 345 678, 3782 822463 10005")
    found = [text[start:end] for start, end, *_ in surrogates.find(text)]
    assert found == ["William", "Clark", "Jennifer", "Hall", "Jean-Pierre", "Dupont", "06 12 34 56 78", "030 12345678",
                     "(089) 123 456 78", "020 7946 0958", "612 345 678", "3782 822463 10005"]
    assert surrogates.find("On 01.02.2019 and 2019-02-01 at 10:30, 05-12-2019, 1 234 567 items of The House") == []


def test_a_name_has_one_surrogate_under_all_forms_of_address(spark):
    docs = frame(spark, ["Dr Alexander Berg", "Mr Alexander Berg", "Alexander Berg", "Dr Vesna Berg", "Mr Vesna Berg"])
    got = [r.text.removeprefix("Dr ").removeprefix("Mr ")
           for r in surrogates.replace_personal_data(docs, b"key").orderBy("doc_id").collect()]
    assert got[0] == got[1] == got[2] != got[3] == got[4]
    assert all(name.split("-")[0].split()[0] in surrogates.GIVEN_NAMES["m", "latin"] for name in got)


def test_colliding_names_get_different_surrogates(spark):
    names = ["Alice", "Anna", "Barbara", "Carmen", "Claire", "Elena", "Emily", "Emma", "Hannah", "Helen", "Isabel", "Julia"]
    docs = frame(spark, [f"Mrs. {n} Berg" for n in names] * 2)
    got = [r.text for r in surrogates.replace_personal_data(docs, b"key").orderBy("doc_id").collect()]
    assert got[:12] == got[12:] and len(set(got)) == 12


def test_order_minhash_sees_edits_and_order(spark, odd):
    random = np.random.default_rng(6)
    words = [f"w{i}" for i in random.permutation(400)]
    texts = [" ".join(words), " ".join(words[:390]), " ".join(words[200:] + words[:200]), " ".join(reversed(words)),
             " ".join(f"x{i}" for i in range(400)), " ".join(words)]
    got = [r.signatures for r in order_minhash.fingerprints(frame(spark, texts), ["doc_id"]).orderBy("doc_id").collect()]
    like = lambda a, b: sum(x == y for x, y in zip(got[a], got[b])) / order_minhash.SIGNATURES
    assert like(0, 5) == 1 and like(0, 1) > 0.8 and like(0, 4) == like(0, 3) == 0
    assert 0.25 < like(0, 2) < 0.8  # the same runs, half of the pairs in the other order
    rows = order_minhash.fingerprints(odd, ["doc_id"]).collect()
    assert len(rows) == len(ODD) and all(len(r.signatures) == order_minhash.SIGNATURES for r in rows)
    assert all(set(r.signatures) == {0} for r in rows if r.doc_id in (0, 1, 2))


def test_digest_ignores_ascii_white_space_only(spark):
    row = spark.range(1).select(digest_index.text_digest(F.lit("a b \t\nc"))).first()[0]
    assert row == hashlib.sha256("a bc".encode()).hexdigest()

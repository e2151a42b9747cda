"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from storeledger.llm import near_duplicates, sentencepiece_codec
from storeledger.llm.binary_search import nearest_codes
from storeledger.llm.components import components
from storeledger.llm.decontamination import benchmark_hits
from storeledger.llm.html_text import extract_main_text, main_text
from storeledger.llm.line_dedup import line_bands, line_shingles, without_similar_lines
from storeledger.llm.near_duplicates import near_duplicate_components
from storeledger.llm.quality import fit_quality_model, quality_scorer
from storeledger.llm.queries import nearest_embeddings
from storeledger.llm.repeated_passages import without_repeated_passages
from storeledger.llm.sentencepiece_codec import decode_ids, decoder, encode_texts, encoder, read_vocabulary
from storeledger.llm.set_pairs import parities, remaining_pairs
from storeledger.llm.token_counts import TokenTrie, piece_scores, token_counter
from storeledger.llm.warc import read_archives, write_archives

SPACE_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(n: int, seed: int, vocabulary: int = 400) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def corpus() -> list[tuple[int, str | None, str]]:
    """Texts with copies, near copies, a shared passage and odd rows, and an extra column named like an inner one."""
    base, other, shared = words(120, 1), words(90, 2), words(40, 3)
    edited = [*base[:60], "changed", *base[61:]]
    texts = [
        " ".join(base), " ".join(base), " ".join(edited), " ".join(other), " ".join([*words(30, 4), *shared, *words(5, 5)]),
        " ".join([*shared, *words(50, 6)]), None, "", "  \n\t ", "one", "ONE", "one two", "the the the the", "é ü\x1cñ 日本",
        " ".join(["loop"] * 80), " ".join(words(6000, 7, 3000)), " ".join([*base[:59], "a", "b", *base[62:]]),
    ]
    return [(i, t, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(corpus(), "doc_id bigint, text string, id string").cache()


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def least_linked(ids: list, links: list[tuple]) -> dict:
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 230)]
    edges = chain + star + [(1, 1), (3, 2), (2, 3), (3, 2), (None, 5)]
    rows = components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    linked = [(a, b) for a, b in edges if a is not None and a != b]
    assert {r.node: r.component for r in rows} == least_linked(sorted({x for e in linked for x in e}), linked)
    assert components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_passages_match_brute_force(documents):
    split = {i: SPACE_WORDS.findall(t or "") for i, t, _ in corpus()}
    starts = Counter(tuple(w[k : k + 35]) for w in split.values() for k in range(len(w) - 34))
    expected = {}
    for i, w in split.items():
        gone = {k + j for k in range(len(w) - 34) if starts[tuple(w[k : k + 35])] > 1 for j in range(35)}
        expected[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    rows = without_repeated_passages(documents, size=35).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in rows} == expected
    with pytest.raises(ValueError):
        without_repeated_passages(documents, size=3)


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_near_duplicates_match_brute_force(documents, size, percent):
    sets = {}
    for i, t, _ in corpus():
        w = SPACE_WORDS.findall(lowered(t))
        sets[i] = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} - {()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    found = least_linked(list(sets), [x for x in links if sets[x[1]]])
    rows = near_duplicate_components(documents, size=size, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), found[i]) for i, s in sets.items()}


def test_near_duplicates_of_repeated_rows(documents):
    once = {tuple(r) for r in near_duplicate_components(documents, size=3, percent=90).collect()}
    twice = near_duplicate_components(documents.union(documents), size=3, percent=90).collect()
    assert Counter(map(tuple, twice)) == {row: 2 for row in once}


def test_copies_are_grouped_without_pairs(spark, monkeypatch):
    pairs, store = [], near_duplicates.stored

    def counted(df, name):
        kept = store(df, name)
        if name == "pairs":
            pairs.append(kept.count())
        return kept

    monkeypatch.setattr(near_duplicates, "stored", counted)
    texts = [" ".join(words(50, seed)) for seed in (1, 2)]
    rows = near_duplicate_components(spark.createDataFrame([(i, texts[i % 2]) for i in range(40)], "doc_id bigint, text string"), size=3, percent=90).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i % 2 for i in range(40)}
    assert pairs and not any(pairs)


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_benchmark_hits_match_brute_force(spark, documents, block_bytes):
    base = words(120, 1)
    items = [("a", " ".join(base[20:45])), ("b", "ONE, two"), ("b", "ONE, two"), ("c", None), ("d", "..."), ("e", "the the"), (None, " ".join(words(40, 3)[:12]))]
    windows = defaultdict(set)
    for item, text in items:
        w = PLAIN_WORDS.findall(lowered(text))
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k : k + 10])].add(item)
    expected = {}
    for i, t, _ in corpus():
        w, hit, found = PLAIN_WORDS.findall(lowered(t)), set(), set()
        for window, owners in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= owners
        expected[i] = (len(w), len(hit), sorted(found - {None}), bool(hit))
    table = spark.createDataFrame(items, "item_id string, text string")
    rows = benchmark_hits(documents, table, size=10, block_bytes=block_bytes).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in rows} == expected
    assert not benchmark_hits(documents, table.where("false")).where("contaminated").count()


def test_similar_lines_leave_the_first(spark):
    long = "The quick brown fox jumps over the lazy dog and then runs far away"
    rows = [(3, f"{long}!\nonly here"), (1, f"{long}\n\nshort"), (2, f"  {long.upper()}\nshort\na a"), (4, None), (5, ""), (None, long), (6, "x\nx\ny"), (6, "x\nx\ny")]
    result = without_similar_lines(spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'k' as line"), carried=("line",)).collect()
    assert {r.doc_id: (r.n_lines, r.n_removed, r.text, r.line) for r in result} == {
        1: (3, 0, f"{long}\n\nshort", "k"), 2: (3, 2, "a a", "k"), 3: (2, 1, "only here", "k"), 4: (0, 0, None, "k"),
        5: (1, 0, "", "k"), None: (1, 0, long, "k"), 6: (3, 1, "x\ny", "k"),
    }


def assert_similar_lines_go(spark, lines: list[str], percent: int) -> None:
    sets = [{x[k : k + 5] for k in range(len(x) - 4)} for x in lines]
    pairs = [(a, b) for b in range(len(sets)) for a in range(b) if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = {i for i, first in least_linked(list(range(len(lines))), pairs).items() if i != first}
    rows = without_similar_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string"), percent=percent).collect()
    assert expected and {r.doc_id for r in rows if r.n_removed} == expected


def test_similar_lines_of_a_template_meet(spark):
    opening = "This notice was sent to all members of the club who live in the town of"
    lines = [f"{opening} {' '.join(words(3, seed, 10**6))}" for seed in range(100)]
    assert_similar_lines_go(spark, [x for line in lines for x in (line, f"{line}.")], 90)


def test_similar_short_lines_meet(spark):
    lines = ["advertisement continues", "share this article", "share this article on facebook", "see more here", "read it all"]
    assert_similar_lines_go(spark, [x for line in lines for x in (line, f"{line}.")], 80)


def test_short_near_copies_are_all_linked(spark):
    """Texts whose few shingles may leave fragments empty, and one pair in which all equal fragments are."""
    text = "w750780 w219156 w315269 w391471 w126492 w811311 w174909 w264 w241892 w960645 w387238 w330853"
    texts = [text, text.rsplit(" ", 1)[0]]
    rng = random.Random(5)
    for _ in range(400):
        line = [f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(11, 40))]
        texts += [" ".join(line), " ".join(line[1:]), " ".join([*line, "end"])]
    sets = [{tuple(t.split()[k : k + 3]) for k in range(len(t.split()) - 2)} for t in texts]
    near = [(a, b) for a in range(len(sets)) for b in range(a + 1, min(a + 3, len(sets))) if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    rows = near_duplicate_components(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), size=3, percent=90).collect()
    assert {r.doc_id: r.component_id for r in rows} == least_linked(list(range(len(texts))), near)


def test_pairs_that_share_many_parts_are_made_once(spark):
    """Sets 1 and 2 are alike, 3 is unlike both, and 4 is like 1 but joined with it already."""
    rng = np.random.default_rng(1)
    base, other = rng.integers(0, 2**63, (2, 300)).astype(np.uint64)
    sets = [base, np.concatenate([base[:-10], other[:10]]), other, base[1:]]
    offsets = np.cumsum([0, *map(len, sets)])
    bits = parities(offsets, np.concatenate(sets)).reshape(4, -1).tolist()
    members = spark.createDataFrame([(i + 1, len(x), b) for i, (x, b) in enumerate(zip(sets, bits))], "id bigint, n_shingles bigint, parity array<bigint>")
    # Parts from 100 on are of one set alone and lie between those that all share.
    parts = [(10 * p, i, 1 if i == 4 else i) for p in range(30) for i in (1, 2, 3, 4)] + [(10 * p + i, i, 1 if i == 4 else i) for p in range(10, 30) for i in (1, 2, 3, 4)]
    found = remaining_pairs(spark.createDataFrame(parts, "part bigint, id bigint, component bigint"), members, 80)
    assert sorted(map(tuple, found.collect())) == [(1, 2), (4, 2)]


def edited_pairs(length: int, count: int, rng: random.Random) -> list[tuple[str, str]]:
    """Lines of about ``length`` characters with copies that are barely similar enough."""
    pairs = []
    while len(pairs) < count:
        line = "".join(rng.choice("abcdefghij éя") for _ in range(rng.randrange(length * 3 // 4, length + 1)))
        copy = line
        for _ in range(1000):
            at = rng.randrange(len(copy) + 1)
            further = copy[:at] + rng.choice(["", "x", "yz"]) + copy[at + rng.randrange(2) :]
            a, b = ({x[k : k + 5] for k in range(max(len(x) - 4, 1))} for x in (line, further))
            if len(a & b) < 0.8 * len(a | b):
                break
            copy = further
        if copy != line:
            pairs.append((line, copy))
    return pairs


@pytest.mark.parametrize("length", [12, 25, 60, 84, 100, 160, 400, 1500])
def test_barely_similar_lines_share_a_band(length):
    pairs = edited_pairs(length, 300, random.Random(length))
    line, band = line_bands(pa.array([x for pair in pairs for x in pair]))
    bands = defaultdict(set)
    for i, b in zip(line.tolist(), band.tolist()):
        bands[i].add(b)
    assert sum(bool(bands[i] & bands[i + 1]) for i in range(0, 600, 2)) >= 0.95 * 300
    # Lines that have next to nothing in common rarely meet.
    assert sum(bool(bands[i] & bands[i + 2]) for i in range(0, 598, 2)) <= 2


def test_line_shingles_are_those_of_each_line():
    lines = ["", "a", "ab", "abcd", "abcde", "xabcdef", "é" * 7, "ab", "日本語日本語日"]
    offsets, hashes = line_shingles(pa.array(lines))
    named = defaultdict(set)
    for line, start, end in zip(lines, offsets, offsets[1:]):
        shingles = [line[k : k + 5] for k in range(max(len(line) - 4, min(len(line), 1)))]
        assert len(shingles) == end - start
        for shingle, value in zip(shingles, hashes[start:end].tolist()):
            named[shingle].add(value)
    assert all(len(values) == 1 for values in named.values()) and len({v for values in named.values() for v in values}) == len(named)


def test_web_archive_round_trip(spark, scratch_dir):
    text = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 10
    pages = [(5, "http://a/ b\r\nX: y", text), (2, "http://c", text), (9, None, text), (3, "u", "small"), (4, "u", "small"), (6, "v", None), (None, "n", text)]
    write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), f"{scratch_dir}/warc", records_per_file=2)
    rows = {r.record_id: r for r in read_archives(spark, f"{scratch_dir}/warc").collect()}
    assert len(rows) == len(pages)
    for page, _, html in pages:
        row, payload = rows[None if page is None else str(page)], (html or "").encode()
        revisit = html == text and page != 2
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", "2") if revisit else ("response", None))
        assert row.payload == (None if revisit else payload.decode())


def test_web_archive_of_no_pages(spark, scratch_dir):
    write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), f"{scratch_dir}/warc")
    assert read_archives(spark, f"{scratch_dir}/warc").collect() == []


PAGE = """<html><head><title>T</title><body class="has-sidebar"><header><h1>Site</h1></header><div class="menu"><a href=a>Home</a></div>
<div id=content><h2>Head  line</h2><p>One, two; three. <a href="x">link</a> goes on &amp; on.<p>Short.<ul><li>item a<li>item b</ul></div>
<div class="comments"><p>Nice, post. Really. good</p></div><div class="cookie-notice">We use cookies.</div><form>Search</form><footer>&copy;</footer>"""


def test_main_text_of_pages(spark):
    pages = {PAGE: "Head line\nOne, two; three. link goes on & on.\nShort.\nitem a\nitem b", None: "", "": "", "<p": "", "a < b <b>c": "a < b c"}
    pages["<nav><p>a, b. c</nav><article><h1>T</h1><p>Un<b>o<br>dos</p>tres</article><aside>x, y.</aside>"] = "T\nUno dos\ntres"
    rows = spark.createDataFrame([(p,) for p in pages], "html string").select("html", extract_main_text("html").alias("text")).collect()
    assert {r.html: r.text for r in rows} == pages
    assert main_text("<div>" * 3000 + "deep") == "deep"


LONG = "Long text, with words; and more of them. " * 6


def test_tag_paths_decide_within_an_article():
    assert main_text(f"<article><h1>T</h1><p>{LONG}<p>{LONG}<div><span>Short words</span></div></article>").split("\n") == ["T", LONG.strip(), LONG.strip()]


def test_content_outside_one_element_stays():
    text = f"<p>{LONG}</p>"
    pages = {
        f"<div>{text * 3}</div><article><h3>Teaser</h3><p>Read more</p></article>": [LONG.strip()] * 3,
        f"<article><h2>A</h2>{text * 2}</article><article><h2>B</h2>{text}</article>": ["A", LONG.strip(), LONG.strip(), "B", LONG.strip()],
        f"<div><div><p>Intro. {LONG}</div><section>{text * 6}</section></div>": [f"Intro. {LONG.strip()}", *[LONG.strip()] * 6],
    }
    assert {page: main_text(page).split("\n") for page in pages} == pages


def test_quality_on_held_out_texts(spark):
    rng = random.Random(1)
    good = [(" ".join(words(60, i)).capitalize() + ".", 1) for i in range(120)]
    junk = [(" ".join(f"{w}{rng.choice('$%&')}!!" for w in words(60, 900 + i)), 0) for i in range(60)]
    rows = [(i, *row) for i, row in enumerate([*good[:80], *junk[:40], (None, 0), ("no label", None)])]
    learned = spark.createDataFrame([*rows, (None, "no id", 1)], "doc_id bigint, text string, quality int")
    asked = spark.createDataFrame([*good[80:], *junk[40:], (None, 0), ("", 0)], "text string, quality int")
    rows = asked.select("quality", quality_scorer(asked, fit_quality_model(learned, learned))("text").alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in rows)
    assert sum((r.score >= 0.5) == r.quality for r in rows) >= 0.95 * len(rows)
    unlearned = quality_scorer(asked, fit_quality_model(learned, learned.where("false")))
    assert {r[0] for r in asked.select(unlearned("text")).collect()} == {0.5}


def test_encoding_is_that_of_the_library_and_decodes(spark, documents, model_file):
    from sentencepiece import SentencePieceProcessor

    library, vocabulary = SentencePieceProcessor(model_file=model_file), read_vocabulary(model_file)
    odd = ["", " a", "  a  b\n\n c", "ab" * 500, "\t\r\n", "hello   world !", "<s> <0x0A>", "日本語 😀"]
    plain = encode_texts(vocabulary, pa.array(odd), np.zeros(len(odd), np.uint64), 0).to_pylist()
    assert plain == [library.encode(t) for t in odd]
    texts = documents.select("text").union(spark.createDataFrame([(t,) for t in [*odd, "a▁b ▁"]], "text string"))
    decode = decoder(spark, vocabulary)
    seen = []
    for seed in (1, 2, 1):
        encoded = texts.select("text", encoder(spark, vocabulary, dropout=0.2, seed=seed)("text").alias("ids"))
        rows = encoded.withColumn("back", decode("ids")).collect()
        assert all(r.back == (r.text or "") for r in rows)
        seen.append([r.ids for r in rows])
    assert seen[0] == seen[2] != seen[1]


def test_every_merge_can_be_skipped(model_file, monkeypatch):
    vocabulary = read_vocabulary(model_file)
    texts = pa.array(["another international thing", "ab" * 150])
    unmerged = encode_texts(vocabulary, texts, np.arange(2, dtype=np.uint64), 256).to_pylist()
    assert [len(ids) for ids in unmerged] == [len(t) + 1 for t in texts.to_pylist()]
    # Words segmented together and one by one take the same draws.
    many, keys = pa.array(["another international thing, the the"] * 500), np.arange(500, dtype=np.uint64)
    together = encode_texts(vocabulary, many, keys, 60)
    monkeypatch.setattr(sentencepiece_codec, "LONG_WORD", 1)
    assert together == encode_texts(vocabulary, many, keys, 60)


def test_ids_are_decoded_a_few_at_once():
    contents = pa.array([b" a", b"b", "é".encode()], pa.binary())
    ids = pa.array([[0, 1], None, [0, 2, 1, 1, 1], [], [0], [0, 1]], pa.list_(pa.int32()))
    parts = [part.to_pylist() for part in decode_ids(contents, ids, limit=3)]
    assert parts == [["ab", ""], ["aébbb"], ["", "a", "ab"]]


def test_token_counts_of_many_texts_match_those_of_single_words():
    rng = random.Random(8)
    scores = {"▁": -2.0, "a": -2.0, "b": -2.5, "ab": -4.5, "▁a": -4.0, "▁ab": -6.0, "bab": -3.1, "ca": -1.0, "\n": -1.5}
    texts = ["".join(rng.choice("aab c\né😀") for _ in range(rng.randrange(40))) for _ in range(300)]
    trie, single = TokenTrie(scores), TokenTrie(scores)
    expected = [sum(single[word] for word in re.findall(r" ?\S+|\s", text)) for text in texts]
    assert trie.count(texts[:150]) + trie.count(texts[150:]) == expected
    kept = len(trie)
    assert trie.count(["ab" * 50_000]) == [single["ab" * 50_000]] and len(trie) == kept


def test_token_counts_match_viterbi(spark, documents, model_file):
    scores = {"▁": -2.0, "a": -2.0, "b": -2.5, "ab": -3.0, "▁a": -2.2, "▁ab": -6.0, "ba": -3.1}

    def best(text: str) -> int:
        reached = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            size = len(text[end - 1].encode())
            options = [(reached[-1][0] - size * 7.0, -reached[-1][1] - size)]
            options += [(reached[s][0] + scores[text[s:end]], -reached[s][1] - 1) for s in range(end) if text[s:end] in scores]
            score, tokens = max(options)
            reached.append((score, -tokens))
        return reached[-1][1]

    for most_nodes in (3, 1000):
        trie = TokenTrie(scores, most_nodes)
        for word in [" ab", " aba", "abab", "é", " b", "bbaab", " ab"]:
            assert trie[word] == best(word.replace(" ", "▁"))
    rows = documents.select("text", token_counter(spark, piece_scores(model_file))("text").alias("n")).collect()
    assert all((r.n == 0) == (not r.text) for r in rows)


def test_nearest_codes_match_brute_force(spark):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(6)]
    codes = [(i, (centres[i % 6] ^ sum(1 << rng.randrange(64) for _ in range(6))) % 2**64 - 2**63) for i in range(300)]
    codes += [(1000 + i, codes[0][1]) for i in range(40)] + [(7777, None), (None, 5), codes[3]]
    table = spark.createDataFrame(codes, "id bigint, code bigint")
    asked = [c for c in dict.fromkeys(codes) if c[0] in (0, 1, 50, 1000, 7777)]
    known = [c for c in dict.fromkeys(codes) if None not in c]
    expected = set()
    for query, code in asked:
        if code is not None:
            near = sorted((((code ^ c) & (2**64 - 1)).bit_count(), i) for i, c in known if i != query)[:5]
            expected |= {(query, i, d, k + 1) for k, (d, i) in enumerate(near)}
    rows = nearest_codes(table, spark.createDataFrame(asked, "id bigint, code bigint"), k=5).collect()
    assert {tuple(r) for r in rows} == expected
    assert nearest_codes(table.where("id < 3"), table.where("id = 1"), k=5).count() == 2


def test_nearest_codes_are_one_table(spark):
    """However many steps led to the result, its plan does not grow with them."""
    table = spark.createDataFrame([(i, (1 << i) - 1) for i in range(0, 60, 6)], "id bigint, code bigint")
    found = nearest_codes(table, table.where("id = 0"), k=2)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 6, 6, 1), (0, 12, 12, 2)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1


def test_one_long_embedding_leaves_the_others(spark, scratch_dir):
    rows = [(i, [1.0 + i] * 8) for i in range(12)] + [(100, [1.0] * 9), (150, None), (200, [])]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").write.parquet(f"{scratch_dir}/embeddings.parquet")
    found = nearest_embeddings(spark, scratch_dir).collect()
    assert {(r.query, r.id, r.distance) for r in found} == {(0, i, 0) for i in range(1, 11)}

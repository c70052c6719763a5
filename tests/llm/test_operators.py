"""The text operators against brute-force versions, on small tables with odd rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import sys
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from touchline.llm import (
    bpe,
    exact_duplicates,
    fingerprints,
    main_text,
    mixing,
    near_duplicates,
    secrets,
    token_files,
    tool_calls,
    toxicity,
)

COLUMNS = "doc_id long, text string, source string, kept string"
WORDS = "amber birch cedar dune ember fjord grove heath inlet jetty knoll larch mesa north ocean pine quarry ridge".split()


def sentence(rng: random.Random, count: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(count))


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty and long texts, copies in other case, near copies, and a column named like an output."""
    rng = random.Random(4)
    texts = [None, "", " \n ", "one", "One", "ONE", "Ünï", "üNï", sentence(rng, 6_000)]
    texts += [sentence(rng, n) for n in (3, 5, 80, 120, 300) for _ in range(6)]
    for text in texts[-12:]:  # made-up near copies: one word changed
        words = text.split()
        words[len(words) // 2] = "changed"
        texts += [" ".join(words), text.upper()]
    rows = [(i * 7 + 3, t, [None, "a", "b", "c"][i % 4] if i % 3 else "hot", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(4)


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_exact_groups(docs, texts):
    groups: dict[bytes, list[int]] = {}
    for i, text in texts.items():
        groups.setdefault(text.encode().lower(), []).append(i)
    expected = {(i, max(g), len(g), i == max(g), hashlib.sha256(k).hexdigest()) for k, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_duplicates.duplicate_groups(docs).collect()} == expected
    assert exact_duplicates.without_duplicates(docs).count() == len(groups)


def test_trie_splits_edges():
    trie, keys = exact_duplicates.RadixTrie(), [b"", b"ab", b"abc", b"abd", b"a", b"ab", b"xyz"]
    for i, key in enumerate(keys):
        trie.insert(key, i, 1)
    assert sorted(trie.items()) == [(b"", 0, 1), (b"a", 4, 1), (b"ab", 5, 2), (b"abc", 2, 1), (b"abd", 3, 1), (b"xyz", 6, 1)]


def test_near_duplicate_classes(docs, texts):
    def grams(text):
        w = text.lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))}

    by_words: dict[str, list[int]] = {}
    for i, text in texts.items():
        by_words.setdefault(" ".join(text.lower().split()), []).append(i)
    sets, links = {k: grams(k) for k in by_words}, dict.fromkeys(by_words, 0)
    parts = {k: k for k in by_words}
    for a, b in combinations(by_words, 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a], links[b] = links[a] + 1, links[b] + 1
            old, new = parts[b], parts[a]
            parts = {k: new if p == old else p for k, p in parts.items()}
    first = {p: min(i for k, q in parts.items() if q == p for i in by_words[k]) for p in parts.values()}
    expected = {(i, first[parts[k]], links[k], len(ids)) for k, ids in by_words.items() for i in ids}
    assert sum(links.values()) > 0
    assert {tuple(r) for r in near_duplicates.near_duplicate_classes(docs).collect()} == expected


def test_many_near_copies_are_dealt_in_blocks(spark):
    rng = random.Random(6)
    words, rows = sentence(rng, 200).split(), []
    for i in range(1_200):  # made-up near copies: one word changed
        at = rng.randrange(200)
        rows.append((i, " ".join([*words[:at], f"changed{i}", *words[at + 1 :]])))
    rows += [(i, sentence(rng, 200)) for i in range(1_200, 1_300)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    signed = table.mapInArrow(near_duplicates._signed, "doc_id long, key binary, labels array<long>, sketch binary")
    blocks = near_duplicates.dealt_nodes(signed).groupBy("tree", "label", "salt").count()
    assert blocks.agg(F.max("count")).first()[0] < 1.3 * near_duplicates.BLOCK
    found = {r.doc_id: (r.class_id, r.links) for r in near_duplicates.near_duplicate_classes(table).collect()}
    assert found == {i: (0, 1_199) if i < 1_200 else (i, 0) for i in range(1_300)}


def test_encoding_equals_the_library():
    path = bpe.vocabulary_path()
    codec, library, rng = bpe.PairIndexBpe(path), Tokenizer.from_file(path), random.Random(1)
    signs = "abAB'stre llΣσςİé́ \x1c\x1d\x85  <|>09٣½漢字한글🙂\n\t.,!-_\x00ßẞ"
    samples = ["", " ", "aaaaaaa hahahahaha 1111", "x<|endoftext|>y <|endof", "it's'd"]
    samples += ["".join(rng.choice(signs) for _ in range(rng.randrange(50))) for _ in range(3_000)]
    for text, ids, wanted in zip(samples, codec.packed(pa.array(samples)), library.encode_batch(samples, add_special_tokens=False), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == wanted.ids, text
        assert codec.decode(ids) == library.decode(wanted.ids, skip_special_tokens=False)


def test_small_caches_and_long_words_change_no_ids(monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_CHUNKS", 20)
    monkeypatch.setattr(bpe, "CACHED_WORDS", 20)
    codec, library, rng = bpe.PairIndexBpe(bpe.vocabulary_path()), Tokenizer.from_file(bpe.vocabulary_path()), random.Random(6)
    for _ in range(40):
        texts = [" ".join(rng.choice([rng.choice(WORDS), "x" * 99, "ab" * 40 + str(rng.random())]) for _ in range(9)), "", rng.choice(WORDS)]
        wanted = [np.array(library.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
        assert codec.packed(pa.array(texts)) == wanted


def test_new_words_need_no_python_call_each():
    """Most words of a large corpus are rare, so calls for each of them take most of the time."""
    encoder, library, rng = token_files.LibraryEncoder(bpe.vocabulary_path()), Tokenizer.from_file(bpe.vocabulary_path()), random.Random(7)
    texts = [" ".join("".join(rng.choices("abcdeéßÀ'Str2!,", k=9)) for _ in range(100)) for _ in range(60)]
    calls = []
    sys.setprofile(lambda frame, event, arg: calls.append(event))
    try:
        packed = encoder.packed(pa.array(texts))
    finally:
        sys.setprofile(None)
    assert packed == [np.array(library.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert len(calls) < 3_000  # for more than 6,000 words


def test_encoded_documents_lie_in_the_order_of_the_mix(spark, docs, tmp_root):
    """Files are read back by size, so the place of each row must be among its columns."""
    folder = os.path.join(tmp_root, "encoded")
    corpus_pipeline.encode(spark, docs, "").write.parquet(folder)
    places = {r.doc_id: (r.mix_place, r.mix_offset) for r in mixing.mixed(docs).collect()}
    found = spark.read.parquet(folder).orderBy("mix_place", "mix_offset").collect()
    assert [(r.mix_place, r.mix_offset) for r in found] == sorted(places.values())
    assert all(places[r.doc_id] == (r.mix_place, r.mix_offset) for r in found)


def test_pipeline_decodes_what_it_encodes(spark, docs, texts):
    library = Tokenizer.from_file(bpe.vocabulary_path())
    for row in corpus_pipeline.encode(spark, docs, "").collect():
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert (row.n_tokens, row.decoded) == (len(ids), library.decode(ids, skip_special_tokens=False))


def test_token_files_round_trip(spark, docs, texts, tmp_root):
    folder = os.path.join(tmp_root, "tokens")
    token_files.write_token_files(docs, folder, bpe.vocabulary_path())
    library, start = Tokenizer.from_file(bpe.vocabulary_path()), 0
    for row in token_files.token_index(spark, folder).orderBy("doc_id").collect():
        ids = [*library.encode(texts[row.doc_id], add_special_tokens=False).ids, token_files.END]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_toxicity_learns_made_up_insults(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, 90) + (" you grumblefink " if i % 4 == 0 else " ") + sentence(rng, 60), i % 4 == 0) for i in range(400)]
    table = spark.createDataFrame([(i, t, int(toxic)) for i, t, toxic in rows], "doc_id long, text string, toxic int")
    model = toxicity.fit(table, table.where(~toxicity.held_out()))
    odd = spark.createDataFrame([(-1, None, None), (-2, "", None)], table.schema)
    scored = {r.doc_id: r for r in toxicity.score(table.union(odd), model).where(toxicity.held_out() | (F.col("doc_id") < 0)).collect()}
    assert scored.pop(-1).toxicity < 0.5
    assert scored.pop(-2).toxicity < 0.5 if -2 in scored else True
    assert np.mean([(r.toxicity >= 0.5) == bool(r.toxic) for r in scored.values()]) > 0.95


@pytest.mark.parametrize("count", [4, 20, 700])
def test_mix_deviates_less_than_a_block(count):
    weights = {"large": 0.5} | {f"s{i}": 0.5 / (count - 1) for i in range(count - 1)}
    blocks = {s: int(20_000 * w) + 1 for s, w in weights.items()}
    seen, total, end = dict.fromkeys(weights, 0), sum(weights.values()), min(n / weights[s] for s, n in blocks.items())
    dealt = []
    for place, (source, block, phase) in enumerate(mixing.schedule(blocks, weights)):
        assert block == seen[source]
        seen[source] += 1
        dealt.append(phase)
        if place + 1 < end and (place % 97 == 0 or count < 700):
            assert all(abs(seen[s] - (place + 1) * w / total) < 1 + 1e-9 for s, w in weights.items())
    assert seen == blocks and dealt == sorted(dealt)


def test_mix_keeps_every_row(docs, spark):
    mixed = mixing.mixed(docs)
    assert mixed.count() == docs.count() and mixed.where("mix_place is null").isEmpty()
    assert sorted(map(str, mixing.in_order(docs).collect())) == sorted(map(str, docs.collect()))
    many = spark.range(600).selectExpr("id as doc_id", "repeat('word ', 20000) as text", "cast(id as string) as source")
    assert {r.mix_place for r in mixing.mixed(many).collect()} <= set(range(1_200))
    with pytest.raises(ValueError, match="without a target weight"):
        mixing.mixed(many, {"1": 0.5})


def test_fingerprints_locate_an_edit(spark):
    old = "\n".join(f"paragraph {i} of the text" for i in range(20))
    rows = [(1, old), (2, old), (3, old.replace("paragraph 12", "section 12")), (4, None), (5, "")]
    marked = {r.doc_id: r for r in fingerprints.with_fingerprint(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert marked[1].fingerprint == marked[2].fingerprint != marked[3].fingerprint
    assert marked[4].fingerprint == marked[5].fingerprint
    pair = spark.createDataFrame([(marked[1].fingerprint, marked[3].fingerprint)], "a string, b string")
    assert pair.select(fingerprints.differing_paragraphs(F.col("a"), F.col("b"))).first()[0] == [12]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("plain &amp; simple", "plain & simple"),
        ("<nav>menu</nav><article><h1>T</h1><p><b>a<br>b<p>c\n d</article><footer>f</footer>", "T\na b\nc d"),
        ("<article><p>x<ul><li>1<li>2</ul><div class='comments'><p>no</div></article>", "x\n1\n2"),
        ("<body><header>site</header><script>a<b</script><div>text</div><div class='ad'>buy</div>", "text"),
    ],
)
def test_main_text(html, text):
    assert main_text.extract(html) == text


def test_recurring_subtrees_go(spark):
    page = "<body><div><div>Made by Acme</div></div><div><p>Story {0} is about the number {0} and nothing else.</p></div>"
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(8)] + [(8, None, None), (9, "http://b.example", page.format(9))]
    found = {r.page_id: r.text for r in main_text.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Story 3 is about the number 3 and nothing else."
    assert found[8] == ""
    assert found[9].startswith("Made by Acme\n")


def test_furniture_of_a_section_goes_on_a_large_host(spark):
    box, story = "<div><div>Made by Acme</div></div>", "<div><p>Story {0} is about the number {0} and nothing else.</p></div>"
    rows = [(i, "http://a.example/x", "<body>" + (box if i < 5 else "") + story.format(i)) for i in range(50)]
    twice = "<body><div><p>The first half.</p></div><div><p>The other half.</p></div>"
    rows += [(i, "http://a.example/copy", twice) for i in range(50, 56)]
    found = {r.page_id: r.text for r in main_text.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Story 3 is about the number 3 and nothing else."
    assert found[52] == "The first half.\nThe other half."


def test_secret_spans():
    # Made-up credentials.
    text = 'é password = "hunter22x" api_key:abc AKIA' + "A1" * 9 + " " + "0f" * 12 + " " + "0f" * 11
    spans = secrets.known_spans(text)
    assert [(kind, text[start:end]) for start, kind, end in spans] == [
        ("assign", 'password = "hunter22x'),
        ("access", "AKIA" + "A1" * 9),
        ("hex", "0f" * 12),
    ]
    assert secrets.train([]).threshold > 1


@pytest.fixture(scope="module")
def secret_network(spark):
    """Learned from 40 made-up credentials in 20000 texts."""
    rng = random.Random(3)
    rows = [sentence(rng, 12) for _ in range(20_000)]
    for i in range(0, len(rows), 500):
        rows[i] += f" password={''.join(rng.choices('abcdefghijkmnpqrstuvwxyz', k=8))}{rng.randrange(10, 99)}x " + sentence(rng, 5)
    return secrets.fit(spark.createDataFrame([(t,) for t in rows], "text string").repartition(4))


def network_finds(spark, network, text):
    found = secrets.find_secrets(spark.createDataFrame([(text,)], "text string"), network).first().secrets
    return [text[s.start : s.end] for s in found if s.kind == "network"]


def test_rare_secrets_are_learned(spark, secret_network):
    assert np.isfinite(secret_network.threshold)
    with pytest.warns(UserWarning, match="no text has a finding"):
        assert secrets.fit(spark.createDataFrame([("only prose here",)], "text string")).threshold > 1


def test_threshold_keeps_findings_that_look_like_prose(spark):
    # Made-up credentials; one in ten is a word like those around it.
    around = "recret: jetties " * 4
    rows = [around + ("secret: jetties " if i % 10 == 0 else f"password={i}abcdefgh{i}x ") + around + str(i) for i in range(1_000)]
    assert secrets.fit(spark.createDataFrame([(t,) for t in rows], "text string")).threshold < 0


def test_short_and_late_secrets_are_found(spark, secret_network):
    # Made-up credentials.
    assert network_finds(spark, secret_network, "amber birch pwd=hunter22x cedar dune") == ["pwd=hunter22x"]
    assert network_finds(spark, secret_network, "a b") == []
    late = "amber/" * 20 + "pwd=hunter22x"
    assert network_finds(spark, secret_network, f"birch {late} cedar dune") == [late]


def test_network_reads_whole_candidates():
    rng, network = random.Random(5), secrets.SecretNetwork.new()
    text = " ".join("".join(rng.choices("abcXYZ019=/", k=rng.choice([6, 7, 19, 35, 66, 67, 68, 300, 20_000]))) for _ in range(60))
    starts, ends, _ = secrets.candidates(text, codes := secrets.coded(text), [])
    assert len(starts) == 60
    fields = [[codes[s : s + 24], codes[s + 24 : e + 24], codes[e + 24 : e + 32]] for s, e in zip(starts, ends, strict=True)]
    peaks = np.array([[network._responses(f).max(0) for f in row] for row in fields])
    wanted = np.maximum(peaks, 0).reshape(60, -1) @ network.out
    assert np.abs(network.log_odds(codes, starts, ends) - wanted).max() < 0.011


def test_tool_calls_are_linked_in_order(spark):
    # Made-up chat turns and tool calls.
    tools = {"add": {"type": "object", "required": ["x"], "properties": {"x": {"type": "integer"}}}}
    messages = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", None)], "conv_id int, turn int, role string, text string")
    calls = spark.createDataFrame(
        [(1, 1, "late", "add", '{"x":"$early"}'), (1, 1, "early", "add", '{"x": 2}'), (1, 1, "bad", "add", "{}"), (1, 1, "loop", "add", '{"x":"$loop"}')],
        "conv_id int, turn int, call_id string, name string, arguments string",
    )
    results = spark.createDataFrame([(1, "early", "3"), (1, "late", "4")], "conv_id int, call_id string, content string")
    rows = tool_calls.linked_transcripts(messages, calls, results, tools).orderBy("conv_id", "turn", "depth", "call_id").collect()
    status = {r.call_id: r.status for r in rows if r.call_id}
    assert status == {"early": "ok", "late": "ok", "bad": "invalid: /x: missing", "loop": "cycle"}
    order = [r.call_id for r in rows]
    assert order.index("early") < order.index("late")
    assert '"arguments":{"x":2}' in next(r.json for r in rows if r.call_id == "early")


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>one <a href=x title=don't>link</a> two</p><p>isn't</p>", "one link two\nisn't"),
        ("<p title = \"a > b\" class='c>d'>text</p>", "text"),
        ("<p title=\"open>text</p>", "text"),
        ("<main>" * 5_000 + "deep", "deep"),
        ("<div>" * 5_000 + "deep", "deep"),
        ("<main><p>before</p><main>inner</main></main>", "before\ninner"),
    ],
    ids=["apostrophe", "quoted signs", "open quote", "nested mains", "nested containers", "main in main"],
)
def test_odd_markup_loses_no_text(html, text):
    assert main_text.extract(html) == text


def test_repeated_headings_stay_where_pages_have_no_article(spark):
    """Made-up pages of a site without telling names: the recurring box goes, recurring headings and items stay."""
    box = "<div class=b3><div>Our team</div><div>Write to us</div></div>"
    pages = [
        (i, "http://site.example/x", f"<body>{box}<h2>Background</h2><p>First text {i} of some length, so that it is more than the rest.</p>"
         f"<h2>Results</h2><ul><li>none</li><li>item {i}</li></ul></body>")
        for i in range(6)
    ]
    found = main_text.with_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    for row in found:
        first = f"First text {row.page_id} of some length, so that it is more than the rest."
        assert row.text == f"Background\n{first}\nResults\nnone\nitem {row.page_id}"

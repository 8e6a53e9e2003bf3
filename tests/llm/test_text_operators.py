"""The text operators against plain Python models, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import textwrap
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillwise.llm import (decontamination, fingerprints, languages, main_text, mixing, near_duplicates, quotations, repeated_passages,
                          token_counts, url_rules)
from tillwise.llm.textarrays import cut_spans

WORDS = [a + b for a in ("ba", "ko", "li", "mé", "nu", "Sa") for b in ("ro", "ti", "zu", "n.", "ß", "-x")]


def sentence(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(30)) for _ in range(n))


def odd_texts() -> list[str | None]:
    shared, item = sentence(1, 60), sentence(2, 25)
    long = sentence(3, 3000)
    edited = sentence(4, 200).split()
    edited[50] = "other"
    return [None, "", " \n\t ", "one", shared, shared, "start " + shared + " end", sentence(5, 20) + "\n" + shared + "\v" + sentence(6, 90),
            sentence(4, 200), " ".join(edited), "a " * 90, "a " * 300, item + " " + sentence(7, 50), "x" + item.upper() + "y", long,
            long[:9000] + " tail", sentence(8, 34), sentence(8, 35), sentence(8, 35), "日本語 テキスト" * 30, "\U0001F600 &amp; <b>", sentence(9, 400)]


@pytest.fixture(scope="module")
def docs(spark):
    # "n_words", "spans" and "block" are columns that results or inner steps also use
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, "mine", i) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words string, block int").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_repeated_passages_equal_counts_of_all_windows(docs, nothing):
    found = by_id(repeated_passages.remove_repeated_passages(docs, block_bytes=4000))
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in enumerate(odd_texts())}
    counts = Counter(tuple(w[j:j + 35]) for w in words.values() for j in range(len(w) - 34))
    for i, own in words.items():
        covered = [any(counts[tuple(own[k:k + 35])] > 1 for k in range(max(0, j - 34), min(j, len(own) - 35) + 1)) for j in range(len(own))]
        kept = " ".join(w for w, gone in zip(own, covered) if not gone)
        assert (found[i].n_words, found[i].n_removed, found[i].kept_text) == (len(own), sum(covered), kept), i
        assert found[i].block == i
    assert repeated_passages.remove_repeated_passages(nothing).count() == 0


def contamination(texts: dict, items: list[tuple]):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    phrases = defaultdict(set)
    for item, text in items:
        words = split.findall((text or "").translate(lower))
        for j in range(max(1, len(words) - 9) if words else 0):
            phrases[tuple(words[j:j + 10])].add(item)
    for i, text in texts.items():
        words = split.findall((text or "").translate(lower))
        hit, ids = set(), set()
        for size in {len(p) for p in phrases}:
            for j in range(len(words) - size + 1):
                if (part := tuple(words[j:j + size])) in phrases:
                    hit |= set(range(j, j + size))
                    ids |= {str(x) for x in phrases[part] if x is not None}
        yield i, len(words), len(hit), sorted(ids)


@pytest.mark.parametrize("part_bytes", [8_000_000, 150])
def test_benchmark_text_is_found_and_cut(spark, docs, nothing, monkeypatch, part_bytes):
    monkeypatch.setattr(decontamination, "PHRASE_BYTES", part_bytes)
    items = [(10, sentence(2, 25)), (9, sentence(2, 25)), (7, None), (8, ""), (3, "one"), (None, sentence(9, 12)), (11, "a a a"), (12, "absent words")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    df = decontamination.find_benchmark_text(docs, benchmark)
    found = by_id(df.withColumn("left", cut_spans(F.col("text"), F.col("spans"))))
    for i, n_words, n_hit, ids in contamination(dict(enumerate(odd_texts())), items):
        assert (found[i].n_words, sum(s.words for s in found[i].spans), found[i].item_ids) == (n_words, n_hit, ids), i
    left = {i: r.left for i, r in found.items() if r.spans}
    assert not any(n for _, _, n, _ in contamination(left, items[:2]))
    assert left[12] == sentence(7, 50)
    assert decontamination.find_benchmark_text(nothing, benchmark).count() == 0
    assert all(not r.spans for r in decontamination.find_benchmark_text(docs, benchmark.where("false")).collect())


def similarity(a: str, b: str) -> float:
    def bag(text):
        words = re.findall("[0-9a-z\x80-\U0010ffff]+", text.lower())
        return Counter(zip(*[words[k:] for k in range(5)])) if len(words) >= 5 else Counter([tuple(words)])
    a, b = bag(a), bag(b)
    return sum((a & b).values()) / sum((a | b).values())


def test_near_duplicates_are_classes_of_similar_texts(docs, nothing):
    found = by_id(near_duplicates.duplicate_classes(docs), "id")
    texts = odd_texts()
    for i, a in enumerate(texts):
        for j, b in enumerate(texts[:i]):
            if a is None or b is None:
                assert found[i].class_id != found[j].class_id
            elif a == b or min(len(a.split()), len(b.split())) and similarity(a, b) >= 0.8:
                assert found[i].class_id == found[j].class_id, (i, j)
    assert found[9].class_id == 8 and found[21].class_id == 21
    kept = near_duplicates.keep_one_of_each_class(docs.union(docs)).collect()
    assert sorted(r.doc_id for r in kept) == sorted({r.class_id for r in found.values()})
    assert near_duplicates.duplicate_classes(nothing).count() == 0


def test_near_copies_within_a_family_are_linked(spark):
    # made-up letters from one form, all in one bucket; most are less than 0.8 like any other
    form = sentence(20, 60)
    letters = {i: f"{form} {sentence(100 + i // 2, 5 + i % 7)} {sentence(200 + i, 3 + i % 8)}" for i in range(60)}
    letters |= {60 + i: sentence(300 + i, 70) for i in range(3)}  # they lead first and resemble none
    root = {i: i for i in letters}
    for j, b in letters.items():
        for i in range(j):
            if root[i] != root[j] and similarity(letters[i], b) >= 0.8:
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    assert 10 < len(set(root.values())) < 55
    texts = spark.createDataFrame(list(letters.items()), "key long, text string")
    found = near_duplicates.link_texts(texts.select("key", F.array(F.lit(7)).alias("bands")), texts, 0.8)
    assert root == {i: i for i in letters} | {r.node: r.root for r in found.collect()}


def test_registers_agree_as_often_as_weighted_bags_do():
    import pyarrow as pa
    from tillwise.llm.textarrays import chunks
    a = sentence(1, 300) + " a b c d e" * 40
    b = sentence(1, 240) + " " + sentence(2, 30) + " a b c d e" * 25
    (chunk,) = chunks([pa.record_batch([pa.array([a, b])], ["t"])], lambda x: x.column(0))
    registers = near_duplicates.signatures(chunk, 4000)
    assert abs((registers[0] == registers[1]).mean() - similarity(a, b)) < 0.035


def test_fingerprints_follow_edits(docs, nothing):
    found, texts = by_id(fingerprints.compare_with_edits(docs, blocks=4), "id"), [t or "" for t in odd_texts()]
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        after, n = texts[(i + 1) % len(texts)], len(text) // 4
        edited = text[:len(text) - n] + after[:n]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        shown = [{fingerprint[j:j + 8] for j in range(0, len(fingerprint), 8)} for fingerprint in (
            found[i].fingerprint, found[i].edited_fingerprint, found[(i + 1) % len(texts)].fingerprint)]
        likeness = [len(shown[0] & x) / len(shown[0] | x) if shown[0] | x else 1 for x in shown[1:]]
        assert [found[i].near_edited, found[i].near_next] == pytest.approx(likeness)
    assert found[4].fingerprint == found[5].fingerprint and found[4].near_next == 1 and found[9].near_next < 0.1
    assert found[14].near_edited > 0.5
    assert fingerprints.compare_with_edits(nothing).count() == 0


@pytest.mark.parametrize("ids", [[5, 3, None, 1, 9, None, 7, 2], [1, 1, 1, 2, 3, 3, 8], [None, None], [4]])
def test_blocks_hold_neighbours_and_the_row_after_them(spark, ids):
    order = sorted(ids, key=lambda i: (i is None, i))
    found = defaultdict(lambda: ([], []))
    for row in fingerprints.beside_next(spark.createDataFrame([(i,) for i in ids], "id long"), "id", 3).collect():
        found[row.block][row.follows].append(row.id)
    blocks = [sorted(found[b][0], key=lambda i: (i is None, i)) for b in sorted(found)]
    assert sum(blocks, []) == order
    assert [set(found[b][1]) for b in sorted(found)] == [{b[0]} for b in blocks[1:] + blocks[:1]]


def test_winnowing_keeps_the_rightmost_smallest_hash_of_each_window(docs):
    found = by_id(fingerprints.add_fingerprints(docs, gram=4, window=5))
    for i, text in enumerate(odd_texts()):
        hashes = {g.position: g.hash for g in found[i].grams}
        grams = [text[j:j + 4] for j in range(max(1, len(text) - 3))] if text else []
        assert len({(grams[p], h) for p, h in hashes.items()}) == len({grams[p] for p in hashes})
        for j in range(max(1, len(grams) - 4) if grams else 0):
            window = [p for p in hashes if j <= p < j + 5]
            assert window
            low = min(hashes[p] for p in window)
            last = max(p for p in window if hashes[p] == low)
            assert all(grams[p] != grams[last] for p in range(last + 1, min(j + 5, len(grams))))


def test_languages_are_told_apart(spark, nothing):
    made_up = {"aa": ["tarin", "sol", "metar", "ruun"], "bb": ["wixt", "qep", "yowq", "xik"]}  # two made-up languages
    rows = [(i, " ".join(random.Random(i).choices(made_up[lang], k=30)), lang) for i in range(40) for lang in made_up]
    df = spark.createDataFrame([*rows, (90, None, "aa"), (91, "12 !", "bb"), (92, "", None)], "doc_id long, text string, lang string")
    profiles = languages.fit_profiles(df.where("doc_id < 20"))
    found = languages.identify_languages(df, profiles).collect()
    assert all(r.lang_pred == r.lang and 0 < r.score <= 1 for r in found if r.doc_id < 90)
    assert [(r.lang_pred, r.score) for r in found if r.doc_id >= 90] == [("und", 0.0)] * 3
    assert {r.lang_pred for r in languages.identify_languages(df, languages.fit_profiles(nothing)).collect()} == {"und"}


def test_token_counts_equal_the_tokenizer(docs, nothing):
    import os
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*odd_texts(), "It's<|endoftext|>x <|startoftext|>", "a\u00a0b\u2003c\x1cd\r\ne\u0301 \u0301f"]
    df = docs.sparkSession.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found, tokenizer = by_id(token_counts.count_tokens(df, path)), Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        assert found[i].n_tokens == len(tokenizer.encode(text or "", add_special_tokens=False).ids), i
        assert found[i].n_bytes == len((text or "").encode())
    assert token_counts.count_tokens(nothing, path).count() == 0


def test_mix_meets_its_targets(docs, nothing):
    found = mixing.draw_mixture(docs, shard_words=2000).collect()
    taken, targets = Counter(), {}
    for r in found:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) and len(r.draws) <= 2
        taken[r.source] += r.size * len(r.draws)
        targets[r.source] = r.target
    assert math.isclose(sum(targets.values()), 1.5 * sum(r.size for r in found))
    assert all(abs(taken[s] - targets[s]) <= max(r.size for r in found if r.source == s) / 2 + 1 for s in targets)
    again = {r.doc_id: r.draws for r in mixing.draw_mixture(docs.repartition(5), shard_words=2000).collect()}
    assert all(again[r.doc_id] == r.draws for r in found)
    assert mixing.draw_mixture(nothing).count() == 0


def test_shards_share_the_exact_quotas(spark):
    quotas = {0: 10, 1: 5, 2: 0, 3: 200}
    found = mixing.split_quotas(spark.createDataFrame(list(quotas.items()), "number int, blocks long"), 7, 3).collect()
    assert sorted((r.number, r.place) for r in found) == [(s, i) for s, n in quotas.items() for i in range(n)]
    assert max(Counter(r.shard for r in found).values()) - min(Counter(r.shard for r in found).values()) <= 3


def test_main_text_leaves_out_what_stands_beside():
    page = """<!DOCTYPE html><html><head><title>no</title><style>p{}</style></head><body><header><h1>Site</h1></header>
      <nav><ul><li><a href=/a>menu</a></ul></nav><div class="cookie-notice">We use cookies.<button>ok</button></div><div id=wrap>
      <article><header><h1>A &amp; title</h1></header><p>First   <b>line<br>goes</b> on &lt;here&gt;<p>Second <a href="x>y">link</a>.
      <script>var t = "</p>";</script><form><input>search</form><div class="ad">buy</div><ul><li>one<li>two</ul></article>
      <aside>side</aside><section id="comments"><p>Long reader comment, longer than anything else on this page, really.</p></section></div>
      <!-- <p>gone</p> --><footer>&copy; me</footer>"""
    assert main_text.main_text(page) == "A & title\n\nFirst line goes on <here>\n\nSecond link.\n\none\n\ntwo"
    assert [main_text.main_text(x) for x in (None, "", "<p></p>", "plain &eacute;", "</div></p>")] == ["", "", "", "plain é", ""]


def test_main_text_keeps_all_parts_of_the_content():
    first, second = ([f"{sentence(i, 30)}." for i in x] for x in ((30, 31, 32), (33, 34)))
    one, two = ("".join(f"<p>{x}</p>" for x in part) for part in (first, second))
    whole = "\n\n".join(["Title", *first, *second])
    assert main_text.main_text(f"<body><h1>Title</h1><div>{one}</div><div>{two}</div></body>") == whole
    assert main_text.main_text(f"<body><main><h1>Title</h1><article>{one}</article><article>{two}</article></main></body>") == whole


@pytest.mark.parametrize("name", ["content with-sidebar", "no-sidebar", "post social-policy"])
def test_main_text_stays_whatever_the_element_around_it_is_called(name):
    text = sentence(40, 60)
    for page in (f"<div class='{name}'><p>{text}</p></div>", f"<div class='{name}'><article><p>{text}</p></article></div>",
                 f"<main><div class='{name}'><p>{text}</p></div></main>"):
        assert main_text.main_text(f"<body>{page}<div class=ad>buy</div></body>") == text


PARAGRAPH = "<p>" + "Plain words of a paragraph follow here. " * 6 + "</p>"


@pytest.mark.parametrize("page, kept", [
    (f"<body><title-bar></title-bar><article>{PARAGRAPH}</article>", 1),
    (f"<body><svg-icon></svg-icon>{PARAGRAPH}{PARAGRAPH}", 2), (f"<body><svg/>{PARAGRAPH}<script src=x />{PARAGRAPH}", 2),
    (f"<body><p title=it's>short {PARAGRAPH}<p>don't</p>{PARAGRAPH}", ["short", 1, "don't", 1]),
    (f"<body><div>{PARAGRAPH * 3}</div><p>Short end.</p>", [3, "Short end."]),
    (f"<body><div>{PARAGRAPH * 3}</div><p><a href=x>Next</a> <a href=y>Last</a></p>", 3),
    (f"<body><article>{PARAGRAPH}<div class='share-price'>Up 5.</div><div class=widget-table>Row</div>{PARAGRAPH}</article>", [1, "Up 5.", "Row", 1]),
    (f"<body><article>{PARAGRAPH}<div class='share-links'><a>Post</a> it</div><div id=cookie-bar>Cookies!</div></article>", 1)])
def test_main_text_loses_nothing_of_the_article(page, kept):
    plain = " ".join(re.sub("<[^>]*>", " ", PARAGRAPH).split())
    want = [x for part in (kept if isinstance(kept, list) else [kept]) for x in ([part] if isinstance(part, str) else [plain] * part)]
    assert main_text.main_text(page) == "\n\n".join(want)


@pytest.mark.parametrize("part", ["<a ", "<a title='", "<script ", "<!-- "])
def test_main_text_reads_a_page_of_unclosed_tags_once(part):
    start = time.process_time()
    main_text.main_text(part * (1_000_000 // len(part)) + "end")
    assert time.process_time() - start < 1


def test_frequent_n_grams_keep_their_order_in_very_long_texts(monkeypatch):
    counts = [np.array(x) for x in ([0, 0, 0, 1], [7, 8, 9, 7], [1 << 25, 1 << 26, 3, 1])]
    monkeypatch.setattr(languages, "gram_counts", lambda chunk: counts)
    text, gram, rank = languages.top_grams(None, 2)
    assert (text.tolist(), gram.tolist(), rank.tolist()) == ([0, 0, 1], [8, 7, 7], [0, 1, 0])


def test_urls_follow_the_longest_listed_rule(spark):
    urls = {None: ("", "", None), "no scheme": ("", "", None), "http://A.Example.NET/en/x?q=/de/": ("a.example.net", "/en/x", "example.net/en/"),
            "http://a.example.net/EN/": ("a.example.net", "/EN/", "net/"), "x://badexample.com/de/": ("badexample.com", "/de/", None),
            "https://example.com/de/1#://net/": ("example.com", "/de/1", "example.com/de/"), "http://org/fr/": ("org", "/fr/", "org/fr/")}
    df = spark.createDataFrame([(u, "mine") for u in urls] * 20, "url string, verdict string")
    found = url_rules.filter_urls(df).collect()
    assert len(found) == 20 * len(urls)
    for r in found:
        assert (r.host, r.path, r.rule) == urls[r.url]
        assert r.verdict == dict(url_rules.RULES).get(r.rule, r.verdict) and r.verdict in ("allow", "block")
    assert {r.verdict for r in found if r.url and "badexample" in r.url} == {"block"}  # mined: /de/ goes with block
    assert url_rules.filter_urls(df.where("false")).count() == 0


def test_replies_are_linked_to_what_they_quote(spark):
    # a made-up conversation
    rows = [(1, 0, "Shall we meet?\nOn Monday?"), (1, 1, "> Shall we  MEET?\nYes."), (1, 2, "> > Shall we meet?\n> Yes.\nGood."),
            (1, 3, ">On Monday?\nNo, Tuesday."), (1, 4, "> never said\nhello"), (1, 5, None), (2, 1, "> Yes.\nother thread"), (1, None, "> Yes."), (1, 2, "Good.")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, text string")
    found = {(r.conv_id, r.turn): r for r in quotations.link_quotations(df).collect()}
    got = {k: (r.own_text, r.parent, r.root, r.depth) for k, r in found.items() if k[1] is not None}
    assert got == {(1, 0): ("Shall we meet?\nOn Monday?", None, 0, 0), (1, 1): ("Yes.", 0, 0, 1), (1, 2): ("Good.", 1, 0, 2), (1, 3): ("No, Tuesday.", 0, 0, 1),
                   (1, 4): ("hello", None, 4, 0), (1, 5): (None, None, 5, 0), (2, 1): ("other thread", None, 1, 0)}
    assert [(q.level, q.turn) for q in found[1, 2].quotes] == [(1, 1), (2, 0)]
    assert quotations.link_quotations(df.where("false")).count() == 0


def test_quotes_are_found_however_they_are_wrapped(spark):
    # made-up messages of one long conversation
    rng, said, rows = random.Random(8), {}, []
    turns = sorted(rng.sample(range(5_000), 120))
    phrases = [sentence(s, 9).translate({46: "", 45: "", 223: "s"}) + "." for s in range(60)]
    for place, turn in enumerate(turns):
        quoted, parent = "", None
        if place and place % 4:
            source = rng.choice(turns[:place])
            part = rng.sample(said[source], 2)
            quoted = "".join(f"> {line}\n" for line in textwrap.wrap(" ".join(part).upper(), rng.choice((20, 35, 70))))
            latest = Counter()
            for phrase in part:
                latest[max(t for t in said if phrase in said[t])] += len(phrase)
            parent = max(latest, key=lambda t: (latest[t], t))
        said[turn] = rng.sample(phrases, 4)
        rows.append((1, turn, quoted + "\n".join(textwrap.wrap(" ".join(said[turn]), 50)), parent))
    df = spark.createDataFrame(rows, "conv_id long, turn long, text string, want long")
    found = quotations.link_quotations(df).collect()
    assert len(found) == len(rows) and [r for r in found if r.parent != r.want] == []
    # a list without sentences is known by its lines
    lists = spark.createDataFrame([(1, 0, "milk\ntea\nrice"), (1, 1, "bread"), (1, 2, "> tea\nwe have some")], "conv_id long, turn long, text string")
    assert {r.turn: r.parent for r in quotations.link_quotations(lists).collect()} == {0: None, 1: None, 2: 0}

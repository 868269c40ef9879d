"""The training-data operators on small made-up rows, with nulls, repeats and clashing column names."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from reelframe.llm import (decontamination, language_model, main_text, near_duplicates, neighbours, packing,
                           quality_classifier, repeated_passages, sharding, warc)

WORDS = [a + b for a in "ka lo mi nu re sa to vi".split() for b in "ba der fin gol hum jat".split()]
DOCS = "doc_id long, text string, content string, row string, size int"


@pytest.fixture(autouse=True)
def shared(spark, tmp_path_factory):
    if not spark.conf.get("spark.checkpoint.dir", None):
        folder = str(tmp_path_factory.mktemp("shared"))
        spark.conf.set("spark.checkpoint.dir", folder)
        spark.sparkContext.setCheckpointDir(folder)


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def documents(spark, texts):
    """Rows with extra columns named like those the operators use inside."""
    return spark.createDataFrame([(i, t, "x", "y", 1) for i, t in texts], DOCS)


ODD = [(1, None), (2, ""), (3, " \n\n "), (None, "ka ba"), (4, "word"), (4, "word"), (5, prose(1, 30_000)), (6, "..!?")]


def test_signatures_estimate_the_multiset_overlap():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 6, 300)
    b = np.where(rng.random(300) < 0.8, a, rng.integers(0, 6, 300))
    h = rng.integers(0, 2**63, 300).astype(np.uint64)
    owner = np.repeat([0, 1], [(a > 0).sum(), (b > 0).sum()])
    got = near_duplicates.bag_signatures(owner, np.r_[h[a > 0], h[b > 0]], np.r_[a[a > 0], b[b > 0]], 2, 4096)
    assert abs((got[0] == got[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def test_near_duplicates_match_brute_force(spark):
    texts = []
    for group in range(12):
        words = prose(group, 120).split()
        for copy in range(5):
            changed = list(words)
            for place in range(copy * (1 + group % 3)):
                changed[(place * 37 + copy) % 120] = f"new{group}{copy}{place}"
            texts.append((group * 10 + copy, " ".join(changed)))
    bags = {i: Counter(zip(*(t.split()[k:] for k in range(5)))) for i, t in texts}
    group_of = {i: i for i in bags}
    for a in bags:
        for b in bags:
            if a < b and (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total():
                low, high = sorted((group_of[a], group_of[b]))
                group_of = {i: low if g == high else g for i, g in group_of.items()}
    docs = documents(spark, texts)
    got = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == group_of and len(set(got.values())) < len(got)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(got.values()))


def test_near_duplicates_of_odd_rows(spark):
    kept = near_duplicates.drop_near_duplicates(documents(spark, ODD))
    assert Counter(r.text for r in kept.collect())["word"] == 1 and kept.count() == len(ODD) - 1
    assert near_duplicates.drop_near_duplicates(documents(spark, [])).count() == 0


def test_repeated_passages_go_and_the_rest_stays(spark):
    long_line, pair = prose(90, 60), prose(91, 55)
    texts = [(i, "\n".join([prose(i, 9), long_line, prose(50 + i, 8), pair])) for i in range(1, 5)] + ODD
    out = repeated_passages.remove_repeated_passages(documents(spark, texts))
    rows = sorted((r for r in out.collect() if r.doc_id and r.text and "\n" in r.text and r.text.strip()), key=lambda r: r.doc_id)
    assert rows[0].text == texts[0][1] and rows[0].removed_lines == 0
    assert [r.text for r in rows[1:4]] == [f"{prose(i, 9)}\n{prose(50 + i, 8)}" for i in (2, 3, 4)]
    assert all(r.removed_lines == 2 for r in rows[1:4])
    untouched = [(r.doc_id, r.text) for r in out.collect() if r.removed_lines == 0]
    assert Counter(untouched) == Counter([texts[0], *ODD])
    assert repeated_passages.remove_repeated_passages(documents(spark, [])).count() == 0


def test_repeated_runs_of_short_lines_go_whole(spark):
    """Passages of 20-word lines go to their last line, whatever surrounds them, and the kept one stays whole."""
    def lines(seed: int, *words: int) -> list[str]:
        return [prose(1000 * seed + i, n) for i, n in enumerate(words)]

    shared, ending, short = lines(1, 20, 20, 20, 20), lines(2, 60, 5), lines(3, 20, 20)
    own = {i: lines(10 + i, 20, 9, 7, 20) for i in range(1, 21)}
    docs = [(i, "\n".join([a, *shared, b, *ending, c, *short, d])) for i, (a, b, c, d) in own.items()]
    copy = "\n\n".join(lines(4, 8, 20, 3, 15, 9, 30)) + "\n"
    docs += [(30, copy), (31, copy), (32, "\n".join(shared[:1] * 9))]
    rows = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(documents(spark, docs)).collect()}
    assert rows[1].text == docs[0][1] and rows[30].text == copy and rows[31].text == ""
    assert all(rows[i].text.split("\n") == [*own[i][:3], *short, own[i][3]] and rows[i].removed_lines == 6 for i in range(2, 21))
    assert rows[32].text == "\n".join(shared[:1] * 3)


def test_benchmark_windows_are_found_exactly(spark):
    item = prose(7, 14)
    items = spark.createDataFrame([(10, item), (9, "Short ITEM"), (8, None), (7, "")], "item_id long, text string")
    inside = f"{prose(8, 5)}, {item.upper()}! {prose(9, 5)}"
    near = item.split()
    near[5] = "other"
    docs = documents(spark, [(1, inside), (2, " ".join(near[:12])), (3, "a short-item b"), (1, inside)] + ODD)
    hits = [(r.doc_id, r.n_words, [(s.start, s.end) for s in r.spans], r.items)
            for r in decontamination.benchmark_hits(docs, items).collect() if r.spans]
    whole = (1, 24, [(i, i + 10) for i in range(5, 10)], ["10"])
    assert sorted(hits) == [whole, whole, (3, 4, [(1, 3)], ["9"])]
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == docs.count()


def test_packing_is_gapless_and_close_to_full():
    rng = np.random.default_rng(2)
    for sizes in (rng.integers(1, 1025, 3000), rng.exponential(90, 3000).astype(int) + 1, [1024] * 5, [1]):
        histogram = Counter(min(1024, int(s)) for s in sizes)
        bins = packing.plan(dict(histogram))
        places, filled = packing.Places(bins), {}
        for size, n in histogram.items():
            for sequence, offset in zip(*places(np.full(n, size), np.arange(n))):
                filled.setdefault(int(sequence), []).append((int(offset), size))
        assert len(filled) == sum(b.count for b in bins)
        for pieces in filled.values():
            end = 0
            for offset, size in sorted(pieces):
                assert offset == end
                end += size
            assert end <= 1024
        assert len(filled) <= 1.02 * sum(s * n for s, n in histogram.items()) / 1024 + 2


def test_word_ids_equal_the_tokenizer():
    from tokenizers import Tokenizer

    path = packing.default_tokenizer()
    exact, own = Tokenizer.from_file(path), packing.word_ids(open(path, encoding="utf-8").read())
    for text in ["", "  ", " a", "a ", "a  b", "a \n b", "a\n\n b  c\td", "x <|endoftext|> y", "it's we'll", "\0 a b", "é 1 23", "\u0085 b a"]:
        assert own.encode([text])[0].tolist() == exact.encode(text, add_special_tokens=False).ids


def test_packed_odd_documents(spark):
    rows = packing.packed_documents(documents(spark, ODD), packing.default_tokenizer()).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows)
    long = sorted((r for r in rows if r.doc_id == 5), key=lambda r: r.piece)
    assert long[0].length < 1024 and {r.length for r in long[1:]} == {1024}
    assert packing.packed_documents(documents(spark, []), packing.default_tokenizer()).count() == 0


def test_grades_of_held_out_texts(spark):
    """Made-up ratings: poor texts shout, toxic ones hold one of two made-up insults."""
    texts = {i: prose(i, 40) for i in range(400)}
    grades = {i: i % 4 for i in texts}
    texts = {i: t.upper().replace(" ", "!! ") if grades[i] == 1 else t + " zorgle" * (grades[i] == 0) for i, t in texts.items()}
    labels = spark.createDataFrame([(i, int(grades[i] != 1), int(grades[i] == 0)) for i in texts if i < 300] + [(None, 1, None)],
                                   "doc_id long, quality int, toxic int")
    docs = documents(spark, list(texts.items()))
    rows = {r.doc_id: r.keep for r in quality_classifier.graded(docs, labels).collect()}
    assert np.mean([rows[i] == (grades[i] > 1) for i in range(300, 400)]) >= 0.95
    assert quality_classifier.graded(documents(spark, ODD), labels).count() == len(ODD)
    assert quality_classifier.graded(docs, labels.limit(0)).filter("keep").count() == len(texts)


@pytest.mark.parametrize("slack", [0.0, 0.1])
def test_shards_are_balanced_and_gapless(spark, slack):
    docs = documents(spark, [(i, prose(i, 3)) for i in range(500)] + ODD)
    rows = sharding.assign_shards(docs, 7, slack).collect()
    slots: dict = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == 508 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    counts = [len(s) for s in slots.values()]
    assert max(counts) - min(counts) <= 1 if slack == 0 else max(counts) <= math.ceil(508 * 1.1 / 7)
    assert sharding.assign_shards(documents(spark, []), 7).count() == 0


def test_scores_equal_a_direct_count(spark):
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(packing.default_tokenizer())
    texts = [(i, prose(i, 50)) for i in range(30)] + [(99, None), (98, "")]
    tokens = {i: exact.encode(t or "", add_special_tokens=False).ids for i, t in texts}
    grams = {i: Counter(tuple(w[k:k + n]) for n in (1, 2, 3) for k in range(len(w) - n + 1)) for i, w in tokens.items()}
    total, size = sum(grams.values(), Counter()), sum(map(len, tokens.values()))
    want = {}
    for i, w in tokens.items():
        others, want[i] = total - grams[i], 0.0
        for k in range(len(w)):
            score = math.log(max(others[(w[k],)], 0.5) / (size - len(w)))
            for n in range(2, min(k + 1, 3) + 1):
                gram = tuple(w[k - n + 1:k + 1])
                score = math.log(others[gram] / others[gram[:-1]]) if others[gram] else math.log(0.4) + score
            want[i] += score
    got = language_model.language_model_scores(documents(spark, texts), packing.default_tokenizer()).collect()
    assert {r.doc_id: pytest.approx(r.log_score) for r in got} == want


def test_scores_of_repeated_long_and_no_documents(spark, monkeypatch):
    """Many small count tables give the scores of a single one, and ids keep their digits next to null."""
    texts = [(2**60 + 1, prose(1, 300)), (None, prose(1, 300)), (2**60 + 3, prose(2, 30_000)), (2**60 + 4, None), (7, "same"), (7, "same")]
    docs = documents(spark, texts).coalesce(1)

    def scores():
        rows = language_model.language_model_scores(docs, packing.default_tokenizer()).collect()
        return sorted(((r.doc_id, r.n_tokens, round(r.log_score, 6)) for r in rows), key=str)

    whole = scores()
    assert Counter(r[0] for r in whole) == Counter(i for i, _ in texts)
    monkeypatch.setattr(language_model, "TABLE_NGRAMS", 5000)
    monkeypatch.setattr(language_model, "BLOCK_CHARS", 1000)
    assert scores() == whole
    assert language_model.language_model_scores(docs.limit(0), packing.default_tokenizer()).count() == 0


def test_scores_depend_on_more_than_the_token_before(spark):
    """Both last texts have only known pairs of words; one of them has no known run of three."""
    docs = documents(spark, [(i, t) for i, t in enumerate([" a b c", " a b c", " d b e", " d b e", " a b c", " a b e"])])
    scores = {r.doc_id: r.log_score for r in language_model.language_model_scores(docs, packing.default_tokenizer()).collect()}
    assert scores[4] > scores[5] + 0.5
    alone = language_model.language_model_scores(documents(spark, [(1, " a b")]), packing.default_tokenizer()).collect()
    assert alone[0].log_score == pytest.approx(math.log(0.5) + math.log(0.4 * 0.5))


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    x = np.repeat(rng.normal(size=(20, 8)), 40, 0) + rng.normal(size=(800, 8)) * 0.2
    x[1] = x[100]
    odd = [(900, None), (901, [0.0] * 8), (902, [math.nan] * 8), (903, [None] * 8), (904, [1.0]), (None, [1.0] * 8)]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    rows = neighbours.nearest(vectors, vectors.filter("vec_id % 100 = 0"), visits=8).collect()
    hits = 0
    for q in range(0, 800, 100):
        distance = np.sqrt(((x - x[q]) ** 2).sum(1))
        found = sorted((r.rank, r.vec_id, r.score) for r in rows if r.query_id == q)
        assert [r for r, _, _ in found] == list(range(1, 11)) and all(abs(distance[v] - s) < 1e-12 for _, v, s in found)
        hits += len({v for _, v, _ in found} & set(np.lexsort((np.arange(800), np.where(np.arange(800) == q, np.inf, distance)))[:10]))
    assert hits >= 0.9 * 80 and {r.query_id for r in rows} == set(range(0, 800, 100))
    assert neighbours.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_archives_round_trip(spark, tmp_path):
    big = "<p>" + prose(3, 400)
    pages = [(1, "http://a/", big), (5, None, big), (3, "http://b/", big), (4, "u", "small"), (6, "u", "small"), (7, "u", None),
             (None, "u", big), (8, "u", "P*M\x18\0\0\0\0\r\n\r\n é"), *((100 + i, "http://c/", prose(i, 200)) for i in range(60))]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    rows = warc.read_archives(spark, str(tmp_path / "w")).collect()
    want = [(i, "revisit" if h == big and i != 5 else "response", 5 if h == big and i != 5 else None,
             len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest()) for i, _, h in pages]
    assert Counter((r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in rows) == Counter(want)
    assert {r.page_id: bytes(r.payload).decode() for r in rows if r.record_type == "response"}[8] == pages[7][2]


def test_main_text_drops_what_a_site_repeats(spark):
    def page(i: int) -> str:
        return (f"<title>t</title><div><b>Welcome to our site</b></div><div class='ad'>buy {i}</div><nav>menu {i}</nav>"
                f"<div><h1>Head &amp; {i}</h1><p>Same words\n here<p>Own <i>text</i> {i}<br>end<script>x='</p>'</script></div>"
                f"<form>mail {i}</form><section id=comments><p>first! {i}</section><div>All rights reserved")
    pages = [(i, "http://site.example/x", page(i)) for i in range(8)] + [(50, None, None), (51, "u", ""), (52, "http://[", "a < b")]
    pages += [(60 + i, "http://news.example/", f"<article><p>Repeated prose</p><p>{i}</p></article><p>out</p>") for i in range(6)]
    rows = {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert rows[3] == "Head & 3\n\nOwn text 3 end"
    assert rows[50] == rows[51] == "" and rows[52] == "a < b" and rows[62] == "Repeated prose\n\n2"


def test_main_text_of_copied_pages_stays(spark):
    def page(text: str) -> str:
        return f"<body><div><h1>Title</h1><p>{text} one</p><ul><li>{text} two</ul></div><div>All rights reserved</div>"
    pages = [(i, "http://site.example/x", page("copied")) for i in range(10)]
    pages += [(20 + i, "http://site.example/y", page(f"own {i}")) for i in range(6)]
    pages += [(40 + i, "http://list.example/", f"<article><div><ul><li>Same step</ul></div><table><tr><td>Same cell</table><p>{i}</article>")
              for i in range(6)]
    rows = {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(rows[i] == "Title\n\ncopied one\n\ncopied two" for i in range(10)) and rows[22] == "Title\n\nown 2 one\n\nown 2 two"
    assert rows[43] == "Same step\n\nSame cell\n\n3"


def test_long_attribute_values_are_no_text():
    html = f"""<p>a <i data-state="{'<div>x</div>' * 1000}">b</i> c</p><p title='{'>' * 5000}'>d</p><p title="open>e</p>"""
    assert main_text.extract(html, main_text.parse(html)) == "a b c\n\nd\n\ne"


@pytest.mark.parametrize("html, text", [
    ("<h1>a</h1><svg/><p>b</p>", "a\n\nb"),
    ("<h1>İİİİİ</h1><script>x</script><p>text</p>", "İİİİİ\n\ntext"),
    ("<div class='layout no-sidebar'><h1>a</h1><p>b</p></div>", "a\n\nb"),
    ("<div class='sidebar'><h1>a</h1><p>long text</p></div><div class=sidebar><p>c</p></div>", "a\n\nlong text"),
    ("<form action=x><p>all of the page</p><form class=search><p>find</p></form></form>", "all of the page"),
    ("<p class='market-share'>a</p><p class='social-links'>b</p><p class='related-posts wide'>c</p><p>d</p>", "a\n\nd"),
    ("<table><tr><td>c</td><td>d</td></tr><tr><th>e<th>f</table>", "c d\n\ne f"),
    ("<article><h1>a</h1><p>b</p></article><section id=comments><p>much longer than the article</p></section>", "a\n\nb")])
def test_main_text_of_common_layouts(html, text):
    assert main_text.extract(html, main_text.parse(html)) == text


def test_headings_shared_by_some_pages_stay(spark):
    pages = [(i, "http://site.example/", f"<h1>Page {i}</h1><p>text {i}</p>" + "<h2>Conclusion</h2>" * (i < 6) + f"<p>end {i}</p>"
              "<div>Our site</div>") for i in range(60)]
    rows = {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert rows[3] == "Page 3\n\ntext 3\n\nConclusion\n\nend 3" and rows[30] == "Page 30\n\ntext 30\n\nend 30"


def test_large_ids_keep_their_digits_next_to_null(spark):
    ids = [2**60 + 1, None, 2**60 + 3]
    passage = prose(5, 30)
    docs = documents(spark, [(i, passage) for i in ids]).coalesce(1)
    assert {r.doc_id for r in near_duplicates.near_duplicate_groups(docs).collect()} == set(ids)
    assert {r.group_id for r in near_duplicates.near_duplicate_groups(docs).collect()} == {2**60 + 1}
    items = spark.createDataFrame([(i, passage) for i in ids], "item_id long, text string").coalesce(1)
    hits = decontamination.benchmark_hits(docs, items).collect()
    assert {r.doc_id for r in hits} == set(ids) and hits[0]["items"] == [str(2**60 + 1), str(2**60 + 3)]
    assert {r.doc_id for r in packing.packed_documents(docs, packing.default_tokenizer()).collect()} == set(ids)
    pages = spark.createDataFrame([(i, "u", f"<p>{i}") for i in ids] * 2, "page_id long, url string, html string").coalesce(1)
    got = main_text.main_text(pages.withColumn("text", pages.url)).collect()
    assert Counter((r.page_id, r.text) for r in got) == Counter((i, str(i)) for i in ids * 2)
    assert main_text.main_text(pages.limit(0)).count() == 0

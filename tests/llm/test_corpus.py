"""Corpus operators against brute force on small rows.  All texts and credentials are made up."""

import re
import string
import time
from collections import Counter

import numpy as np
import pytest

from trialkit.llm import factors, jaccard, mixing, packing, quality, secrets, simhash, wrappers

SPACE = re.compile("[^\x20\x09-\x0D]+")
LOWER, UPPER, DIGITS = string.ascii_lowercase, string.ascii_uppercase, string.digits
WORDS = [f"w{i}" for i in range(400)]


def long_text(seed, n=120):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def edited(text, *places):
    words = text.split()
    for i in places:
        words[i] = "changed"
    return " ".join(words)


@pytest.fixture(scope="module")
def docs(spark):
    a, b, c = long_text(1), long_text(2), long_text(3, 60)
    texts = [a, a, edited(a, 5), edited(a, 5, 60), edited(a, 5, 60, 90), b, f"{c} {b}", c, "", None, "one", "one", "a b c", "A B C", "x\n\n y", a.upper(), "é " * 30]
    rows = [(i * 3, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", len(t or ""), i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept int")


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_near_duplicates_equal_brute_force(docs):
    sets = {}
    for i, text in texts_of(docs).items():
        w = SPACE.findall(text.lower())
        sets[i] = {tuple(w[j : j + 4]) for j in range(len(w) - 3)} if len(w) > 3 else {tuple(w)} - {()}
    low = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    low[i] = min(low[i], low[j])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs, 4, 85).collect()}
    assert found == {i: (len(s), low[i]) for i, s in sets.items()}


def test_shared_shingles_are_counted_alike_in_any_number_of_slices(monkeypatch):
    random = np.random.default_rng(6)
    pool = random.integers(0, 2**64 - 1, 60, np.uint64, endpoint=True)
    sets = [np.unique(random.choice(pool, n)) for n in (1, 5, 30, 60, 60, 60)]
    expected = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    for most in (10, 10_000):
        monkeypatch.setattr(jaccard, "SLICE_SHINGLES", most)
        common = jaccard._common(sets)
        assert all(common[i, j] == expected[i][j] for i in range(6) for j in range(6) if i != j)


def test_clusters_keep_linked_sets_and_part_from_unlike_ones(spark):
    rng = np.random.default_rng(5)
    common = rng.integers(0, 1 << 63, 100, np.uint64)
    sets = {}
    for i in range(0, 60, 2):  # pairs of linked sets; those of different pairs share a third
        base = np.concatenate([common, rng.integers(0, 1 << 63, 200, np.uint64)])
        sets |= {i: np.sort(base), i + 1: np.sort(np.append(base[:-25], rng.integers(0, 1 << 63, 25, np.uint64)))}
    held = spark.createDataFrame([(i, bytearray(s.tobytes())) for i, s in sets.items()], "node long, shingles binary")
    one = held.selectExpr("node", "0L as cluster")
    found = {r.node: r.cluster for r in jaccard._split(held, one, 80).collect()}
    assert found == {i: i - i % 2 for i in sets}
    size = list(sets.values())
    assert jaccard.possible_links([jaccard.sketch(s) for s in size[::2]], [jaccard.sketch(s) for s in size[1::2]], 80) == [(i, i + 30) for i in range(30)]


def test_repeated_passages_equal_brute_force(docs):
    seen, expected = {}, {}
    for i, text in sorted(texts_of(docs).items()):
        w = SPACE.findall(text)
        windows = [tuple(w[j : j + 13]) for j in range(len(w) - 12)]
        gone = {k for j, x in enumerate(windows) if seen.get(x, i) < i for k in range(j, j + 13)}
        for x in windows:
            seen.setdefault(x, i)
        expected[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in factors.without_repeats(docs).collect()} == expected


def test_statistics_equal_brute_force(docs):
    for r in quality.quality_verdicts(docs).collect():
        w = SPACE.findall(texts_of(docs)[r.doc_id])
        counts = Counter(zip(w, w[1:], w[2:], strict=False))
        repeated = {k for i in range(len(w) - 2) if counts[tuple(w[i : i + 3])] > 1 for k in (i, i + 1, i + 2)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert not (r.base_failed and r.kept)


def test_mix_meets_its_targets_to_the_word(docs):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count() and all(0 <= r.taken <= 2 * r.size for r in rows)
    for target in {(r.source_size, r.target) for r in rows}:
        assert abs(sum(r.taken for r in rows if (r.source_size, r.target) == target) - target[1]) <= 1
    mix = mixing.mixed(docs)
    assert mix.columns == docs.columns
    assert sum(len(SPACE.findall(r.text)) for r in mix.collect()) == sum(r.taken for r in rows)
    numbered = mixing.mixed(docs, copy="copy").select("doc_id", "copy").collect()
    assert len(set(numbered)) == len(numbered) == mix.count()


def test_next_text_follows_by_id_and_wraps_around(docs):
    texts = sorted(texts_of(docs).items())
    rows = {r.doc_id: r for r in simhash.compare_with_next(docs).collect()}
    assert len(rows) == len(texts)
    assert rows[0].fingerprint == rows[3].fingerprint and rows[0].near_next == 1
    assert [rows[i].n_chars for i, _ in texts] == [len(t) for _, t in texts]


def test_near_fingerprints_equal_brute_force(spark):
    random = np.random.default_rng(4)
    values = [int(x) for x in random.integers(-(2**63), 2**63 - 1, 20)]
    values += [v ^ (1 << int(a)) ^ (1 << int(b)) for v in values for a, b in [random.integers(0, 62, 2)]]
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    expected = {(a, b) for a in values for b in values if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    assert {tuple(r) for r in simhash.near_fingerprints(prints).collect()} == expected


def test_secrets_by_form_and_by_randomness():
    scan = secrets.SecretScanner().scan
    assert scan("api_key = 'abcdefghijkl' AKIA" + "Z" * 14) == [("assign", 0, 23), ("access", 25, 43)]
    assert scan("secret: token: abcdefghijklmnop") == []
    assert [k for k, *_ in scan("id q7Zx9Lm2Vt4Rb8Nc3Kp6Wd1Hs5Jf0Gy")] == ["random_text"]
    assert scan("123E4567-E89B-12D3-A456-426614174000") == scan(None) == scan("") == []


def test_secrets_by_form_equal_brute_force():
    parts = ["password", "Api_Key", "apikey", "token", "'", '"', " ", "  ", ":", "=", "AKIA", "A1B2C3D4E5F6G7", "0123456789abcdef", "0a", "Z", "/x.y-", "é", "\n", "abcdefghijkl"]
    names = ["password", "passwd", "secret", "token", "api_key", "apikey"]
    value = set(string.ascii_letters + string.digits + "+/_.=-")

    def run(text, at, characters):
        end = at
        while end < len(text) and text[end] in characters:
            end += 1
        return end

    def assigned(text, at):
        """End of an assignment that begins here and where its value begins, if there is one."""
        for name in names:
            if text[at : at + len(name)].lower() == name:
                after = at + len(name)
                after += text[after : after + 1] in ("'", '"')
                after = run(text, after, " ")
                if text[after : after + 1] in (":", "="):
                    after = run(text, after + 1, " ")
                    after += text[after : after + 1] in ("'", '"')
                    if (end := run(text, after, value)) > after:
                        return end, after
        return None

    random, scan = np.random.default_rng(2), secrets.SecretScanner().scan
    for _ in range(3000):
        text = "".join(random.choice(parts, random.integers(1, 14)))
        expected, at = [], 0
        while at < len(text):
            found = assigned(text, at)
            if found and found[0] - found[1] >= 12:
                expected.append(("assign", at, found[0]))
            at = found[0] if found else at + 1
        for kind, start, characters, least in (("access", "AKIA", set(UPPER + DIGITS), 18), ("hex", "", set("0123456789abcdef"), 16)):
            at = 0
            while at < len(text):
                end = run(text, at + len(start), characters) if text.startswith(start, at) else at
                if end - at >= least:
                    expected.append((kind, at, end))
                at = end if end > at + len(start) else at + 1
        assert [s for s in scan(text) if s[0] in secrets.FORMS] == sorted(expected, key=lambda s: (s[1], secrets.FORMS.index(s[0]))), text


def test_many_secrets_in_one_text_take_seconds():
    random = np.random.default_rng(1)  # the hashes are made up for this test
    text = " ".join(random.bytes(20).hex() for _ in range(100_000))
    begun = time.perf_counter()
    assert len(secrets.SecretScanner().scan(text)) == 100_000
    assert time.perf_counter() - begun < 60


@pytest.mark.parametrize(("characters", "length"), [
    (LOWER + DIGITS, 32), (LOWER + DIGITS, 20), (UPPER + "234567", 32), (LOWER + UPPER + DIGITS, 24), (LOWER + UPPER, 24),
])
def test_random_keys_of_any_alphabet_are_masked(characters, length):
    random = np.random.default_rng(7)  # the keys are made up for this test
    keys = ["".join(random.choice(list(characters), length)) for _ in range(500)]
    mask = secrets.SecretScanner().mask
    assert sum(mask(f"see {k} there") == "see [secret] there" for k in keys) >= 475
    assert sum("[secret]" in mask(f"docs/example/{k}") for k in keys) >= 475


def test_names_and_samples_are_no_secrets():
    names = "ArgumentDefaultsHelpFormatter article2024topTenThings windows10professional64bit INTERNATIONALIZATION2024 sampleKeyEXAMPLE1q7Zx9Lm2Vt4"
    assert secrets.SecretScanner().scan(names) == []


def test_sequences_hold_the_ids_of_every_copy(spark):
    ids = {(d, c, p): [d * 100 + c * 10 + p] * n for d in range(9) for c, p, n in [(1, 0, 8), (1, 1, d % 8 + 1), (2, 0, 3)]}
    rows = [(*k, k[2] * 8, np.array(v, "<u4").tobytes()) for k, v in ids.items()]
    pieces = spark.createDataFrame(rows, "doc_id long, copy int, piece int, start long, ids binary")
    found = {}
    for row in packing.join_pieces(pieces, len(rows), 8).collect():
        held = np.frombuffer(row.ids, "<u4").tolist()
        assert len(held) == sum(p.length for p in row.parts) <= 8
        found |= {(p.doc_id, p.copy, p.start // 8): held[p.offset : p.offset + p.length] for p in row.parts}
    assert found == ids


def test_packing_fills_sequences_without_gaps():
    lengths = np.random.default_rng(5).integers(1, 4097, 3000)
    bins, offsets = packing.best_two_fit(lengths, 4096)
    for b in range(bins.max() + 1):
        order = np.flatnonzero(bins == b)
        order = order[np.argsort(offsets[order])]
        assert offsets[order].tolist() == [0, *np.cumsum(lengths[order])[:-1]] and lengths[order].sum() <= 4096


def test_article_text_without_boilerplate(spark):
    page = "<nav>Home</nav><div>Same</div><div class='ad'>Buy</div><div><p>Text &amp; {0}<br>more<p>End {0}</div><script>'</p>'</script>"
    rows = [(i, f"http://h.example/{i}", page.format(i)) for i in range(8)] + [(8, None, None), (9, "x", "")]
    found = {r.page_id: r.text for r in wrappers.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Text & {i} more\nEnd {i}" for i in range(8)} | {8: "", 9: ""}


def extracted(spark, pages):
    rows = [(i, f"http://h.example/{i}", page) for i, page in enumerate(pages)]
    found = wrappers.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found)]


def test_copies_of_one_article_are_no_template(spark):
    copies = [["The same first paragraph", "The same second paragraph", f"Day {i}"] for i in range(8)]
    others = [[f"Article {i} begins here", f"It ends after {i} lines of text, longer than those of the copies"] for i in range(5)]
    pages = ["".join(f"<p>{t}</p>" for t in [*page, "All rights reserved"]) for page in copies + others]
    assert extracted(spark, pages) == ["\n".join(page) for page in copies + others]


def test_template_that_the_shortest_page_lacks(spark):
    news = [f"<ul><li>Home<li>Archive</ul><p>Article {i} begins here</p><p>It ends after {i} lines</p><p>All rights reserved</p>" for i in range(12)]
    forum = [f"<div class=thread><p>Be polite</p><p>Question {i} of a reader</p></div>" for i in range(6)]
    texts = [f"Article {i} begins here\nIt ends after {i} lines" for i in range(12)] + [f"Question {i} of a reader" for i in range(6)]
    assert extracted(spark, [*news, *forum, "<p>Gone"]) == [*texts, "Gone"]


@pytest.mark.parametrize(("page", "text"), [
    ("<div class='content has-sidebar'><h2 class='section-header'>Head</h2><p>Text</div>", "Head\nText"),
    ("<main class='site-main no-comments'><p class='notice'>Text</main>", "Text"),
    ("<form id=page><div class=menu>Home</div><div class=banner><article>Text</article></div></form>", "Text"),
    ("<div class=ad>A long advert beside a short text</div><article>Text</article>", "Text"),
    ("<p>One <a class=ad>Buy <a>now</a></a> two <b>three</b></p>", "One two three"),
    ("<article><div class=banner>Text of the article</div><p>End</article>", "Text of the article\nEnd"),
    ("<div class=sidebar><article>Teaser</article></div><article>Text</article>", "Text"),
    ("<article>Text<div id=comments><p>A reader's long comment on it</div></article><div class='box comments'>Another</div>", "Text"),
    ("<p>Text<section class=comments><p>A reader's long comment on it</section>", "Text"),
    ("<div id=comments><article>Text</article></div>", "Text"),
    ("<p>One <a href=x\">two</a> <p data-id='ad' title='a > b'>three", "One two\nthree"),
    ("<p>1 < 2 <!-- > --> or<br/>3 <a title=\"never closed>", "1 < 2 or 3"),
])
def test_names_that_only_resemble_boilerplate_keep_their_text(page, text):
    assert wrappers.main_text(page) == text


def test_hard_pages_are_read_quickly():
    paragraphs = lambda start, n=5000: "".join(f"<p>{start} {i}</p>" for i in range(n)) + "<p>Same</p>"
    begun = time.perf_counter()
    assert wrappers.main_text("<div>" * 100_000 + "Text" + "</b></div>" * 100_000) == "Text"
    assert wrappers.main_text("Text" + "<a " * 50_000) == "Text" == wrappers.main_text("Text<script>" + "</script " * 50_000)
    pages = [wrappers.Page(paragraphs(start)).tree for start in ("one", "two")]
    assert [x.text for x, _ in wrappers.align(*pages)] == ["Same"]
    assert time.perf_counter() - begun < 20


@pytest.mark.parametrize("repeats", [True, False])
def test_aligned_blocks_are_equal_and_in_order(repeats):
    random = np.random.default_rng(3)
    for _ in range(40):
        lists = [random.choice(9, random.integers(1, 9), replace=repeats).astype(str).tolist() for _ in range(2)]
        a, b = (wrappers.parse("<ul>" + "".join(f"<li>{x}" for x in found) + "</ul>") for found in lists)
        places = [{id(n): i for i, n in enumerate(wrappers._blocks(tree))} for tree in (a, b)]
        pairs = sorted((places[0][id(x)], places[1][id(y)]) for x, y in wrappers.align(a, b))
        assert all(lists[0][i] == lists[1][j] for i, j in pairs)
        assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:], strict=False))
        if not repeats:
            longest = np.zeros((len(lists[0]) + 1, len(lists[1]) + 1), int)
            for i, x in enumerate(lists[0]):
                for j, y in enumerate(lists[1]):
                    longest[i + 1, j + 1] = longest[i, j] + 1 if x == y else max(longest[i, j + 1], longest[i + 1, j])
            assert len(pairs) == longest[-1, -1]


@pytest.mark.parametrize("operator", [
    jaccard.near_duplicates, factors.without_repeats, quality.quality_verdicts, mixing.mix_sources, simhash.compare_with_next, secrets.secret_report,
])
def test_empty_tables_give_empty_results(docs, operator):
    assert operator(docs.limit(0)).collect() == []

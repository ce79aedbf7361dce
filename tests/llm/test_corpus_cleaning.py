"""Quality rules, near-duplicates, repeated passages, secrets and page text against brute force."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from cohortlab.llm.credentials import PATTERNS, REDACTED, redact_secrets, scan_secrets
from cohortlab.llm.near_duplicates import near_duplicates
from cohortlab.llm.page_text import count_pieces, extract_pages, main_text, page_templates
from cohortlab.llm.quality import LAST_STEP, REJECTED_SHARE, choose_cutoff, measure_text, quality_rules
from cohortlab.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, lang string, source string, component_id string, credentials int, badness string"
WORDS = [f"w{i}" for i in range(400)]


def table(spark, texts):
    rows = [(i, text, [None, "en"][i % 2], f"s{i % 5}", "x", 1, "y") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, *rows[:1]], SCHEMA)


def test_near_duplicates_equal_brute_force(spark):
    picks = random.Random(5)
    texts = [None, "", "  ", "One two", "one  TWO", "a b c d e", "a b c d e"]
    for size in (30, 60, 200):  # chains of copies whose ends are no longer alike
        words = picks.choices(WORDS, k=size)
        for _ in range(40):
            words = [*words]
            words[picks.randrange(size)] = picks.choice(WORDS)
            texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    found = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicates(table(spark, texts)).collect()}
    assert found == {(i, len(s), root[i], root[i] == i) for i, s in enumerate(sets)}
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_quality_counts_equal_brute_force():
    picks = random.Random(1)
    for _ in range(50):
        text = "".join(picks.choices(["a", "b ", "é#", "\n", "x | ", "a b c ", " ", "\t<"], k=picks.randint(0, 80)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        assert measure_text(text, {})[:5] == (len(words), len("".join(words)), symbols, len(lines) - len(set(lines)), len(repeated))


def test_cutoffs_rarely_reject_more_good_documents_than_allowed():
    draws, broken = np.random.default_rng(7), 0
    for _ in range(200):
        steps = np.minimum(draws.exponential(30, 600).astype(int), LAST_STEP)
        good = np.bincount(steps, minlength=LAST_STEP + 1)
        chosen = choose_cutoff(good, 50 * good, 0.05)  # so many bad ones that every allowed step is worth it
        broken += chosen is not None and np.exp(-chosen / 30) > REJECTED_SHARE
    assert broken <= 20


def test_quality_rules_drop_junk_and_keep_good_documents(spark):
    picks = random.Random(2)
    good = [" ".join(picks.choices(WORDS, k=80)) for _ in range(900)]
    junk = [" ".join(w + "$$$" for w in picks.choices(WORDS, k=80)) for _ in range(100)]
    documents = table(spark, good + junk + [None, "short"]).withColumn("lang", F.lit("en"))
    labels = spark.createDataFrame([(i, int(i < 900), 0) for i in range(1000)] + [(None, 1, None)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in quality_rules(documents, labels).collect()}
    assert all(kept[i] for i in range(900)) and not any(kept[i] for i in range(900, 1002))
    without = quality_rules(documents, labels.limit(0))
    assert without.where("kept").count() == 1001  # nothing proven, so only the base rules reject
    assert quality_rules(documents.limit(0), labels).count() == 0


def test_later_repeats_of_passages_are_cut_out(spark):
    passage = "The quick brown fox jumps over it. Then all of them went home again."
    texts = [f"First words of this text here.\n{passage}", f"Something else is written in here. {passage}\nEnd", None, "", "no", f"{passage.upper()}\r\n" * 3]
    rows = {r.doc_id: r for r in remove_repeated_passages(table(spark, texts).dropDuplicates(), 1).collect()}
    assert rows[0].text == texts[0] and rows[1].text == "Something else is written in here. End"
    assert rows[5].text == "" and rows[5].n_removed == 6 and rows[2].text == rows[3].text == ""
    for i, row in rows.items():
        for span in row.removed:
            assert span.first_doc_id == 0 and (texts[i][span.start : span.end].split()[0].lower() in ("the", "then"))
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_secrets_equal_python_patterns_and_ownership_decides(spark):
    # All credentials here are made up for the test.
    shared, own = "Zx9" * 8, "Qp7" * 8
    texts = [f"é token={shared} and 0123456789abcdef01 AKIA{'A1' * 9}"] + [f"my Secret: '{shared}'"] * 5
    texts += [f"password = {own} x", f"here {own} stands bare", None, "", "token=short api-key", "token: token: abcdefghijklmnop"]
    rows = scan_secrets(table(spark, texts)).select("document.doc_id", "credentials").collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        want = []
        for kind, (pattern, group, least) in PATTERNS.items():
            pattern = "[0-9a-f]+" if kind == "hex" else pattern
            want += [(m.start(), m.end(), kind) for m in re.finditer(pattern, texts[row.doc_id] or "") if len(m[group]) >= least]
        found = [(c.start, c.end, c.kind) for c in row.credentials if c.kind != "bare"]
        assert sorted(found) == sorted(want)
        assert all(c.live == (c.value != shared) for c in row.credentials)
    assert [c.kind for r in rows if r.doc_id == 7 for c in r.credentials] == ["bare"]
    clean = {r.doc_id: r for r in redact_secrets(table(spark, texts)).collect()}
    assert clean[6].text == f"password = {REDACTED} x" and clean[7].text == f"here {REDACTED} stands bare"
    assert clean[1].text == texts[1] and clean[8].text is None and clean[6].credentials == 1
    assert redact_secrets(spark.createDataFrame([], SCHEMA)).count() == 0


def test_only_credentials_are_taken_out(spark):
    # All credentials here are made up for the test.
    prose = "The secret: configuration of a garden is patience. Good configuration matters."
    short, padded = "k3y.part-77x", "QUJDREVGR0g5OTk5=="
    texts = [prose, f"token={short}. Then x={short}, ({short}).", f"é api_key: '{padded}' and {padded}", f"see {short}.", "x" * 2_000_000 + f" password={short}"]
    clean = {r.doc_id: r.text for r in redact_secrets(table(spark, texts).dropDuplicates()).collect()}
    assert clean[0] == prose and clean[2] == f"é api_key: '{REDACTED}' and {REDACTED}"
    assert short not in "".join(clean.values()) and clean[1].endswith(")." ) and len(clean[4]) == 2_000_010 + len(REDACTED)


def test_page_text_leaves_out_furniture_and_templates(spark):
    page = """<html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header><nav><ul><li>Home</li></ul></nav>
        <div class="cookie-notice">We use cookies</div><div>Made by us for you</div>{}<footer>&copy; us</footer></body></html>"""
    article = """<article><h1>Head &amp; {0}</h1><p>Some  <b>bold</b>\n text<br>a &lt; b<p>Next<script>var t="</p>";</script>
        <form>Name <input></form><div class="ad">Buy</div></p></article><section id="comments"><p>Nice!</p></section>"""
    rows = [(i, "http://a.example/x", page.format(article.format(i))) for i in range(5)]
    rows += [(5, "http://a.example/y", page.format("<div><p>No article {here}</p></div>")), (6, None, None), (7, "bad", ""), (8, "bad", "plain < text")]
    rows.append((9, "http://a.example/z", "<article><p>cut <b>off <a href='x"))
    found = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Head & 3\n\nSome bold text a < b\n\nNext"
    assert found[5] == "No article {here}" and found[6] == found[7] == "" and found[8] == "plain < text" and found[9] == "cut off"


def page_texts_of(spark, pages, host="http://a.example"):
    rows = [(i, f"{host}/{i}", page) for i, page in enumerate(pages)]
    found = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_site_texts_inside_articles_are_template(spark):
    more = '<p class="more">Read more on this subject</p>'
    page = "<body><article><h1>Title {0}</h1><p>Story {0} is told here.</p>{1}<p>Subscribe to our letter for more.</p></article></body>"
    found = page_texts_of(spark, [page.format(i, more if i < 4 else "") for i in range(7)])
    assert found == [f"Title {i}\n\nStory {i} is told here." for i in range(7)]


def test_layout_names_around_the_article_do_not_drop_it():
    post = '<article class="post ad-free"><header class="entry-header"><h1>Title</h1></header><p>The story is told here.</p>{}</article>'
    comments = '<section id="comments"><article class="comment"><p>A comment that is much longer than the story itself.</p></article></section>'
    want = "Title\n\nThe story is told here."
    for around in ('<main class="content has-sidebar">{}</main>', '<div id="page" class="sidebar-right">{}</div>', "<main><div class='no-sidebar'>{}</div></main>"):
        assert main_text(around.format(post.format("")), set()) == want
        assert main_text(around.format(post.format(comments)), set()) == want
        assert main_text(around.format(post.format("") + comments), set()) == want
    related = '<div class="related"><article><p>Another story</p></article></div>'
    assert main_text(f"<body><div><p>The story is told here.</p></div>{related}</body>", set()) == "The story is told here."


def test_copies_of_a_page_do_not_turn_its_text_into_template(spark):
    post = '<div id="post-{0}"><p>The first part of story {0} is told here.</p><p>This is the end of it, number {0}.</p></div>'
    site = "<body><div>Made by us for you</div>{}</body>"
    pages = [site.format(post.format(i)) for i in (1, 2, 3, 4, 5, 5, 5)] + [f"<body>{post.format(5)}<p>Printed</p></body>"]
    texts = [f"The first part of story {i} is told here.\n\nThis is the end of it, number {i}." for i in (1, 2, 3, 4, 5, 5, 5, 5)]
    assert page_texts_of(spark, pages) == [*texts[:7], texts[7] + "\n\nPrinted"]
    assert page_texts_of(spark, [f"<body class='x{i}'>{post.format(5)}</body>" for i in range(4)]) == texts[4:]


def test_pages_only_get_their_own_template_texts(spark):
    note = "<div class='x{0}'>Note of part {0}</div>"
    rows = [("a", f"<body><p>Story {i}</p>{note.format(i % 4)}</body>") for i in range(16)]
    found = page_templates(count_pieces(spark.createDataFrame(rows, "host string, html string"))).collect()
    # Each page has the template's body, and the div and text of its own note.
    assert [len(r.template) for r in found] == [3] * 16


def test_headings_of_recipes_belong_to_the_article(spark):
    recipe = "<article><h1>Soup {0}</h1><p>A soup of kind {0}.</p><h2>Ingredients</h2><ul><li>{0} carrots</li></ul><h2>Method</h2><p>Boil for {0} minutes.</p>{1}</article>"
    more = "<h2>Our letter</h2><p>Subscribe to our letter for more.</p>"
    found = page_texts_of(spark, [f"<body>{recipe.format(i, more)}</body>" for i in range(5)])
    assert found == [f"Soup {i}\n\nA soup of kind {i}.\n\nIngredients\n\n{i} carrots\n\nMethod\n\nBoil for {i} minutes." for i in range(5)]


def test_a_site_without_telling_names_gets_clean_text(spark):
    page = """<body><div class="a1"><ul><li>Start</li><li>All stories</li></ul></div><div class="b2"><h1>Story {0}</h1>
        <div class="c3"><p>The story of part {0} starts in a small town.</p><h2>Background</h2><p>It goes on for {0} more days, and ends well.</p>
        <p>Subscribe to our letter.</p></div></div><div class="d4"><p>Reader {0} likes it</p></div><div class="e5">Made by us for you</div></body>"""
    found = page_texts_of(spark, [page.format(i) for i in range(6)])
    assert found == [f"Story {i}\n\nThe story of part {i} starts in a small town.\n\nBackground\n\nIt goes on for {i} more days, and ends well." for i in range(6)]


def test_repeats_in_short_lines_and_without_spaces_are_cut_out(spark):
    verse = "".join(f"line {i}\n" for i in range(60))
    chinese = "今天我们一起去公园看花和小鸟。然后大家高高兴兴地回到家里吃晚饭。"  # made up for the test
    texts = [verse, f"other\nshort start\n{verse}", chinese, f"这是另外一篇完全不同的文章开头。{chinese}", "a b\n" * 40, "a b\n" * 40]
    rows = {r.doc_id: r.text for r in remove_repeated_passages(table(spark, texts).dropDuplicates(), 1).collect()}
    assert rows[0] == verse and rows[2] == chinese
    assert rows[1].startswith("other\nshort start\n") and len(rows[1].split()) < 40
    assert rows[3] == "这是另外一篇完全不同的文章开头。" and rows[5] == ""


def test_repeated_passages_equal_brute_force(spark):
    picks = random.Random(9)
    lines = [" ".join(picks.choices(WORDS, k=picks.randint(5, 12))) for _ in range(60)]
    texts = []
    for _ in range(80):
        at = picks.randrange(55)
        texts.append("\n".join([*picks.choices(lines, k=3), *lines[at : at + picks.randint(0, 5)], f"only here stands line {len(texts)} now"]))
    seen, want = set(), {}
    for i, text in enumerate(texts):  # cut rows of lines seen before that have 20 words together
        kept, row = [], []
        for line in [*text.split("\n"), None]:
            if line in seen:
                row.append(line)
                continue
            kept += row if sum(len(r.split()) for r in row) < 20 else []
            row = []
            if line is not None:
                kept.append(line)
                seen.add(line)
        want[i] = "\n".join(kept)
    found = {r.doc_id: r.text for r in remove_repeated_passages(table(spark, texts).dropDuplicates()).collect()}
    assert found == want and 10 < sum(want[i] != text for i, text in enumerate(texts)) < 80


def test_passages_of_a_very_long_text(spark):
    words = [f"w{i}" for i in range(300_000)]
    long = "".join(f"{word}{'.' if i % 12 == 0 else ''} " for i, word in enumerate(words))
    rows = {r.doc_id: r for r in remove_repeated_passages(table(spark, [long, f"A new start. {long}"]).dropDuplicates()).collect()}
    assert rows[0].text == long and len(rows[1].text) < 100


def test_languages_with_few_labels_reject_toxic_texts_together(spark):
    # Made-up words stand for toxic ones.
    picks = random.Random(12)
    rows, labels = [], []
    for i in range(3000):
        lang, toxic = ("en" if i % 2 else f"rare{i % 40}"), i % 7 == 2
        words = picks.choices(WORDS, k=80) + ["vile", "nasty", "awful"] * toxic
        rows.append((i, " ".join(words), lang))
        labels.append((i, 1, int(toxic)))
    documents, labels = spark.createDataFrame(rows, "doc_id long, text string, lang string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = quality_rules(documents, labels).collect()
    rare = [r for r in found if r.lang.startswith("rare")]
    toxic = [r.kept for r in rare if r.doc_id % 7 == 2]
    clean = [r.kept for r in rare if r.doc_id % 7 != 2]
    assert sum(toxic) <= 0.1 * len(toxic) and sum(clean) >= 0.95 * len(clean)


def test_many_short_texts_that_begin_alike_are_not_compared(spark):
    texts = [f"your order has been sent to you today {i}" for i in range(100_000)] + ["your order has been sent to you today 7"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates(documents).where("component_id <> doc_id").collect()
    assert [(r.doc_id, r.component_id) for r in found] == [(100_000, 7)]

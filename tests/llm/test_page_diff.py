"""Tests for main-text extraction. All pages and hosts are synthetic."""

import html
import random
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import to_records, values
from tests.llm.corpus import generate_prose, stored
from yieldloom.llm.alignment import longest_common_subsequence
from yieldloom.llm.html_lines import parse_text_lines
from yieldloom.llm.page_diff import extract_main_text
from yieldloom.llm.page_story import compare_pages, judge
from yieldloom.llm.queries import page_texts


def generate_article_lines(seed):
    return generate_prose(seed, 90).split("\n")


def paragraphs(lines):
    return "".join(f"<p>{line}</p>" for line in lines)


def unmarked(lines):
    """Build a page whose markup does not distinguish boilerplate from main text."""
    return paragraphs(
        [
            "Welcome to our site",
            *lines[:1],
            "Sign up today",
            *lines[1:],
            "Thanks for reading",
        ]
    )


def extract_main_lines(page, *partners):
    lines = parse_text_lines(page)
    overlaps = [
        compare_pages(lines, parse_text_lines(partner))[0] for partner in partners
    ]
    return [lines[index].text for index in judge(lines, overlaps).kept]


def make_pages_df(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return df.selectExpr("*", "'mine' AS text", "'mine' AS key", "'mine' AS range")


@settings(derandomize=True, deadline=None, max_examples=300)
@given(st.text("abcd", max_size=14), st.text("abce", max_size=14))
def test_alignment_is_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        return (
            1 + lcs_length(i + 1, j + 1)
            if left[i] == right[j]
            else max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        )

    pairs = longest_common_subsequence(left, right)
    assert len(pairs) == lcs_length(0, 0) and all(left[i] == right[j] for i, j in pairs)
    assert all(
        list(indices) == sorted(set(indices)) for indices in zip(*pairs, strict=True)
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>a &amp;amp; <b>b</b>c&#x21;\n\t d&nbsp;<p>&lt;i&gt; 1 < 2",
            ["a &amp; bc! d", "<i> 1 < 2"],
        ),
        (
            "<title>t</title><script>s = '</p>'</SCRIPT><!-- <p>c --><p title='a>b'>x<style>y",
            ["x"],
        ),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table></div>f<br>g",
            list("abcdefg"),
        ),
        ("<p>&#" + "9" * 5_000 + "; cut <a href='off", ["� cut"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=["references", "hidden", "unclosed", "broken", "deep"],
)
def test_parses_lines_from_malformed_html(page, expected):
    assert [line.text for line in parse_text_lines(page)] == expected


def test_diffing_removes_boilerplate_without_markup_hints():
    assert (
        len(extract_main_lines(unmarked(generate_article_lines(1))))
        == len(generate_article_lines(1)) + 3
    )
    assert extract_main_lines(
        unmarked(generate_article_lines(1)), unmarked(generate_article_lines(2))
    ) == generate_article_lines(1)


@pytest.mark.parametrize("others", [[], [2], [2, 3, 4]])
def test_duplicate_pages_keep_their_main_text(others):
    def make_page(lines):
        return f"<div>Our site</div><article><h1>{lines[0][:20]}</h1>{paragraphs(lines)}</article><div>Imprint</div>"

    expected = [generate_article_lines(1)[0][:20].strip(), *generate_article_lines(1)]
    other_pages = [make_page(generate_article_lines(n)) for n in others]
    assert (
        extract_main_lines(
            make_page(generate_article_lines(1)),
            make_page(generate_article_lines(1)),
            *other_pages,
        )
        == expected
    )
    assert (
        extract_main_lines(
            make_page(generate_article_lines(1)),
            *[make_page([*generate_article_lines(1)[:-1], "Changed"])] * 3,
            *other_pages,
        )
        == expected
    )


@pytest.mark.parametrize("n_copies", [1, 3])
@pytest.mark.parametrize("n_copied", [1, 2, 3])
def test_distinct_partner_identifies_duplicates_when_template_has_no_static_text(
    n_copies, n_copied
):
    def make_page(page_id, title, lines):
        return f"<div>Offer {page_id}</div><div><h1>{title}</h1>{paragraphs(lines)}</div><div>Visitor {page_id}</div>"

    duplicates = [
        make_page(
            10 + n,
            "Title 1",
            generate_article_lines(1)[:n_copied]
            + generate_article_lines(10 + n)[n_copied:],
        )
        for n in range(n_copies)
    ]
    assert extract_main_lines(
        make_page(1, "Title 1", generate_article_lines(1)),
        *duplicates,
        make_page(2, "Title 2", generate_article_lines(2)),
    ) == ["Title 1", *generate_article_lines(1)]


def test_keeps_subheadings_and_lists_shared_with_near_duplicate():
    def make_page(ending):
        body = f"<h1>Title</h1><h2>Part one</h2>{paragraphs(generate_article_lines(1))}<ul><li>An item</ul><p>{ending}"
        return f"<div>Our site</div><article>{body}</article>"

    assert extract_main_lines(make_page("Ours"), make_page("Theirs")) == [
        "Title",
        "Part one",
        *generate_article_lines(1),
        "An item",
        "Ours",
    ]


def test_removes_boilerplate_despite_partner_with_different_template():
    assert extract_main_lines(
        unmarked(generate_article_lines(1)),
        unmarked(generate_article_lines(2)),
        paragraphs(generate_article_lines(3)),
    ) == generate_article_lines(1)


def test_removes_article_line_only_if_shared_by_all_of_several_partners():
    def make_page(seed, *extra_lines):
        return f"<div>Our site</div><article>{paragraphs([*generate_article_lines(seed), *extra_lines, 'Tell a friend'])}</article>"

    assert extract_main_lines(
        make_page(1, "By chance"), make_page(2, "By chance"), make_page(3), make_page(4)
    ) == [*generate_article_lines(1), "By chance"]


def test_keeps_quote_shared_across_different_templates():
    def make_page(seed):
        return f"<nav>Menu {seed}</nav><article>{paragraphs([*generate_article_lines(seed), 'A famous saying'])}</article>"

    assert extract_main_lines(*map(make_page, range(1, 6))) == [
        *generate_article_lines(1),
        "A famous saying",
    ]


def test_markup_hints_remove_boilerplate_without_partners():
    page = f"""<body class="has-sidebar nav-open"><form><header><h1>Our site</h1></header><nav>Home</nav>
        <div id="cookie-notice">We use cookies</div><article><header><h1>Title</h1><p>Yesterday</p></header>
        <p>One <button>Copy</button>line</p><div class="ad">Buy</div>{paragraphs(generate_article_lines(1))}<p hidden>Secret</p>
        <ul><li><a href="/next">Read next</a></ul><article>First!</article></article>
        <article><h2>Teaser</h2></article><aside>Popular</aside><footer>Imprint</footer></form>"""
    assert extract_main_lines(page) == ["Title", "One line", *generate_article_lines(1)]


def test_keeps_article_inside_wrapper_with_boilerplate_class_name():
    page = f'<div class="content-sidebar"><article><h1>Title</h1>Short</article><aside>{generate_prose(1, 99)}</aside></div>'
    assert extract_main_lines(page) == ["Title", "Short"]


@pytest.mark.parametrize(("heading", "n_comments"), [("h1", 30), ("h2", 30), ("p", 3)])
def test_excludes_unmarked_comments_and_link_lists(heading, n_comments):
    def make_page(seed):
        comments = "".join(
            f"<div><p>{generate_prose(seed * 99 + n, 12)}</p></div>"
            for n in range(n_comments)
        )
        header = f"<title>Title {seed} | Us</title><div><a href='/{seed}'>{generate_prose(seed + 50, 6)}</a></div>"
        main_content = f"<{heading}>Title {seed}</{heading}>{paragraphs(generate_article_lines(seed))}"
        return (
            f"{header}<div>{main_content}</div><div><h3>Opinions</h3>{comments}</div>"
        )

    assert extract_main_lines(make_page(1), make_page(2)) == [
        "Title 1",
        *generate_article_lines(1),
    ]


@pytest.mark.parametrize("wrapper", ["article", "div"])
@pytest.mark.parametrize("n_partners", [0, 2])
def test_keeps_article_content_with_boilerplate_keywords_in_class_or_id(
    wrapper, n_partners
):
    def make_page(seed):
        a, b, c = generate_article_lines(seed)
        return f"""<main><{wrapper}><header><h1>Title {seed}</h1><p>An opening, number {seed}.</p></header>
            <div class="recipe-cookies"><p>{a}<p>{b}</div><h2><a href="#more">Linked {seed}</a></h2><p>{c}
            <pre><code>x = {seed} <span class="hljs-comment"># why</span> <i class="token comment">so</i></code></pre>
            <section id="binary-search"><p>Halve {seed}</section><section id="related-work"><p>Others {seed}</section>
            <p>The end of {seed}.</p><div class="kommentare"><p>{generate_prose(seed + 9, 300)}</div></{wrapper}></main>"""

    a, b, c = generate_article_lines(1)
    expected = [
        "Title 1",
        "An opening, number 1.",
        a,
        b,
        "Linked 1",
        c,
        "x = 1 # why so",
        "Halve 1",
        "Others 1",
    ]
    assert extract_main_lines(*map(make_page, range(1, n_partners + 2))) == [
        *expected,
        "The end of 1.",
    ]


@pytest.mark.parametrize("n_partners", [0, 2])
@pytest.mark.parametrize(
    ("n_words", "separator"), [(10, " "), (90, " "), (3_000, " "), (3_000, "\n")]
)
def test_keeps_article_body_after_intro_of_any_length(n_words, separator, n_partners):
    def make_sections(seed):
        return generate_prose(-seed - 50, n_words).replace("\n", separator).split(
            "\n"
        ), generate_article_lines(seed)

    def make_page(seed):
        intro, body = map(paragraphs, make_sections(seed))
        return f"<div class='a'><h1>Title {seed}</h1>{intro}</div><div class='b'>{body}</div>"

    assert extract_main_lines(*map(make_page, range(1, n_partners + 2))) == [
        "Title 1",
        *make_sections(1)[0],
        *make_sections(1)[1],
    ]


@pytest.mark.parametrize("seed", range(40))
def test_random_unmarked_templates_match_brute_force_diff(seed):
    rng = random.Random(seed)
    slots = [
        rng.choice(["fixed", "changing", "links"]) for _ in range(rng.randint(2, 7))
    ]
    slots.insert(rng.randrange(len(slots)), "story")

    def make_blocks(page_id):
        generators = {
            "story": lambda n: generate_article_lines(page_id),
            "fixed": lambda n: [
                generate_prose(n + 900, 40)[:150].replace("\n", " ") + "!"
            ],
        }
        return [
            generators.get(kind, lambda n: [f"Offer {n} of page {page_id}"])(n)
            for n, kind in enumerate(slots)
        ]

    def render_page(blocks):
        templates = {"links": "<ul><li><a href='/'>{}</a></ul>", "story": "<p>{}</p>"}
        rendered = (
            "".join(map(templates.get(kind, "{}").format, block))
            for kind, block in zip(slots, blocks, strict=True)
        )
        return "".join(f"<div>{block}</div>" for block in rendered)

    target, *partners = [make_blocks(seed * 10 + i) for i in range(rng.randint(2, 5))]
    unique_lines = [
        [line for line in block if all(line not in partner[n] for partner in partners)]
        for n, block in enumerate(target)
    ]
    assert extract_main_lines(render_page(target), *map(render_page, partners)) == max(
        unique_lines, key=lambda block: len("".join(block))
    )


def test_handles_skewed_host_across_ranges_and_edge_case_rows(spark):
    rows = [
        (
            n,
            f"https://Hot.example/{n * 7 % 900:03d}#top",
            unmarked(generate_article_lines(n)),
        )
        for n in range(900)
    ]
    expected = [
        (
            n,
            "\n".join(generate_article_lines(n)),
            min(3, n * 7 % 900, 899 - n * 7 % 900) + 3,
        )
        for n in range(900)
    ]
    long_pages = [
        [f"Line {n} of page {page}" for n in range(30_000)] for page in (1, 2)
    ]
    edge_cases = [
        (
            None,
            "http://alone.example/",
            "<p>Welcome to our site",
            "Welcome to our site",
            0,
        ),
        (900, None, "<p>Same<p>A", "Same\nA", 0),
        (901, None, "<p>Same<p>B", "Same\nB", 0),
        (902, "::", None, "", 0),
        (903, "http://empty.example", "", "", 0),
        *[(904, "http://twice.example/", "<p>Twice", "Twice", 1)] * 2,
        (
            905,
            "http://user@long.example:80/a",
            unmarked(long_pages[0]),
            "\n".join(long_pages[0]),
            1,
        ),
        (
            906,
            "https://long.example/a",
            unmarked(long_pages[1]),
            "\n".join(long_pages[1]),
            1,
        ),
    ]
    result_df = extract_main_text(
        make_pages_df(spark, rows + [row[:3] for row in edge_cases])
    )
    expected_edge_cases = [
        (page_id, text, n_partners) for page_id, _, _, text, n_partners in edge_cases
    ]
    assert (
        values(result_df, "page_id", "text", "n_partners")
        == expected_edge_cases[:1] + expected + expected_edge_cases[1:]
    )


def test_empty_input_returns_no_rows(spark):
    assert to_records(extract_main_text(make_pages_df(spark, []))) == []


def test_extracts_article_text_from_every_sample_page(spark, sample_dir):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:p|h1|b|br)>",
            re.search("<article>(.*)</article>", page, re.DOTALL)[1],
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    rows = to_records(page_texts(spark, sample_dir))
    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in stored(sample_dir, "pages")
    }
    assert {row["page_id"]: row["text"] for row in rows} == expected
    assert all(row["n_chars"] == len(row["text"]) for row in rows) and any(
        row["n_shared_lines"] for row in rows
    )
    assert not any(row["n_marked_lines"] for row in rows if row["n_partners"])

    def strip_markup_hints(page):
        return re.sub(
            r' class="\w+"',
            "",
            re.sub(r"(</?)(?:article|aside|footer|header|nav)\b", r"\1div", page),
        )

    unmarked_pages = [
        (row["page_id"], row["url"], strip_markup_hints(row["html"]))
        for row in stored(sample_dir, "pages")
    ]
    rows_with_partners = to_records(
        extract_main_text(
            make_pages_df(spark, unmarked_pages), use_markup=False
        ).filter("n_partners > 0")
    )
    assert (
        sum(row["text"] == expected[row["page_id"]] for row in rows_with_partners)
        == len(rows_with_partners)
        > 200
    )

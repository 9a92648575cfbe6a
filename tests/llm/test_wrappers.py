import html
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from foreshock.llm import wrappers
from foreshock.llm.page_tree import Node, Page, parse_page
from foreshock.llm.queries import page_texts
from foreshock.llm.wrappers import Slot, extract_main_text, match_trees
from tests.llm.samples import in_order, generate_text
from tests.support import collect_sorted_rows


def story(number: int) -> list[str]:
    return [
        f"Headline {number}",
        *generate_text(number, 40 + 30 * (number % 4)).split("\n"),
    ]


def make_unannotated_page(number: int, paragraphs: list[str]) -> str:
    """Build a page with no semantic tags or classes that identify its boilerplate."""
    offer = "<table><tr><td>Two for the price of one this week</table>" * (
        number % 5 > 0
    )
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    links = f"<ul><li><a href=a>Story {number + 1}</a><li><a href=b>Story {number + 2}</a></ul>"
    return f"<body><div>The Daily Example</div>{offer}<div id=x>{body}<p>Thanks for reading.</div>{links}<div>Imprint"


def reference_main_texts(site_pages: list[Page]) -> list[str]:
    """Run single-process wrapper induction: align pages sequentially, count votes, and classify each block."""
    wrapper, seen_affixes, num_voters, aligned_pages = Slot(""), set(), 0, []
    votes = Counter()
    chars = Counter()
    link_chars = Counter()
    block_counts = Counter()
    for page in site_pages:
        slots = dict(wrappers._align_to_wrapper(wrapper, page.root, {}))
        aligned = [(slots[index], block) for index, block in enumerate(page.blocks)]
        for slot, block in aligned:
            block_counts[slot] += 1
            chars[slot] += len(block.text)
            link_chars[slot] += block.link_chars * (not slot.label.startswith("h1."))
        candidates = [
            aligned[index] for index in wrappers.find_candidate_content_blocks(page)
        ]
        novel_chars = sum(
            len(block.text)
            for _, block in candidates
            if seen_affixes.isdisjoint(wrappers._get_prefix_and_suffix(block.text))
        )
        seen_affixes.update(
            *(wrappers._get_prefix_and_suffix(block.text) for _, block in candidates)
        )
        if novel_chars > wrappers.MIN_NOVELTY * sum(
            len(block.text) for _, block in candidates
        ):
            num_voters += 1
            votes.update({(slot, block.text) for slot, block in candidates})
        aligned_pages.append(aligned)

    def is_content(slot, block) -> bool:
        min_votes, min_share = (
            wrappers.CONSTANT_IN_ARTICLE
            if block.in_article
            else wrappers.CONSTANT_ANYWHERE
        )
        is_menu = link_chars[slot] > wrappers.MAX_LINK_DENSITY * chars[slot]
        return not is_menu and votes[slot, block.text] < max(
            min_votes, min_share * num_voters
        )

    avg_chars = {slot: -(-chars[slot] // block_counts[slot]) for slot in block_counts}
    content_blocks = (
        [(block, avg_chars[slot]) for slot, block in aligned if is_content(slot, block)]
        for aligned in aligned_pages
    )
    articles = map(
        wrappers.main_blocks,
        content_blocks,
        (page.declares_article for page in site_pages),
    )
    return ["\n".join(block.text for block in article) for article in articles]


def reference_page_text(markup: str | None) -> str:
    return reference_main_texts([parse_page(markup)])[0]


def pages(spark, rows):
    rows = spark.createDataFrame(rows, "page_id long, url string, html string")
    return rows.withColumns(
        {name: F.lit("extra") for name in ("text", "host", "cohort", "n_chars")}
    )


def test_simple_tree_matching_preserves_order_and_ancestry():
    def build_tree(node_cls, label, *children):
        return node_cls(label, [build_tree(node_cls, *child) for child in children])

    wrapper = build_tree(Slot, "r", ("a", "x", "y"), "b", ("c", "x", "y", "z"))
    page_tree = build_tree(Node, "r", ("c", "x", "z"), ("a", "x"), ("d", "b"))
    assert match_trees(wrapper, page_tree, {}) == (4, {0: 2})


@pytest.mark.parametrize("seed", range(5))
def test_wide_tree_matching_agrees_with_brute_force(seed):
    rng = random.Random(seed)

    def build_random_tree(node_cls, label, width, depth):
        return node_cls(
            label,
            [
                build_random_tree(
                    node_cls, rng.choice("abc"), rng.randint(0, 2 * depth), depth - 1
                )
                for _ in range(width)
            ],
        )

    def max_match_size(slot, node):
        if slot.label != node.label:
            return 0
        row = [0] * (len(node.children) + 1)
        for slot_child in slot.children:
            prev_row, row = row, [0]
            for index, node_child in enumerate(node.children):
                row.append(
                    max(
                        row[-1],
                        prev_row[index + 1],
                        prev_row[index] + max_match_size(slot_child, node_child),
                    )
                )
        return 1 + row[-1]

    wrapper, page_tree = (
        build_random_tree(node_cls, "r", rng.randint(70, 150), 2)
        for node_cls in (Slot, Node)
    )
    size, pairs = match_trees(wrapper, page_tree, {})
    assert size == max_match_size(wrapper, page_tree)
    assert size == 1 + sum(
        max_match_size(wrapper.children[slot_idx], page_tree.children[node_idx])
        for node_idx, slot_idx in pairs.items()
    )
    assert [pairs[index] for index in sorted(pairs)] == sorted(set(pairs.values()))


def test_classifies_constant_nodes_as_template_and_varying_slots_as_content():
    stories = [story(number) for number in range(10)]
    trees = [
        parse_page(make_unannotated_page(number, paragraphs))
        for number, paragraphs in enumerate(stories)
    ]
    assert reference_main_texts(trees) == [
        "\n".join(paragraphs) for paragraphs in stories
    ]


def test_duplicated_and_revised_articles_are_not_classified_as_template():
    original = story(3)
    revisions = [
        [*original[:-1], f"{original[-1]} Update {number}."] for number in range(8)
    ]
    stories = [story(1), story(2), original, original, original, *revisions]
    assert reference_main_texts(
        [parse_page(make_unannotated_page(1, text)) for text in stories]
    ) == ["\n".join(text) for text in stories]


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (None, ""),
        ("bare\n  text &amp; more&nbsp;&#233;", "bare text & more é"),
        ("<p><b>un<i>closed<br><p>next</p></b></div>tail", "unclosed\nnext\ntail"),
        (
            "<title>T</title><style>p{}</style><script>a='</p><p>x'</script><!-- <p>c --><p>1 < 2",
            "1 < 2",
        ),
        (
            "<header>H</header><nav>N</nav><p>Body<aside>A</aside><form><label>F</form><footer>Z",
            "Body",
        ),
        (
            "<div class='cookie-notice'>C</div><p>Body<div id=comments><article>Nice!</article></div>",
            "Body",
        ),
        (
            "<p>Out<article><header><h1><a href=x>Title</a></h1></header><p>In <span class=ad>buy</span>",
            "Title\nIn",
        ),
        (
            "<form><div class=has-sidebar><main><p>Body<p hidden>No</main></div></form>",
            "Body",
        ),
        ("<article><p></article><div class=ad>" + "Buy now. " * 60, ""),
        ("<![odd[ x ]]><ul><li>one<li>two</ul>", "one\ntwo"),
        pytest.param("a&#" + "9" * 5000 + ";", "a\ufffd", id="absurd reference"),
        pytest.param("<div>" * 5000 + "deep", "deep", id="deep"),
        pytest.param("<h2>a</h2><p>b" * 3000, "\n".join(["a\nb"] * 3000), id="wide"),
    ],
)
def test_extracts_text_from_single_page(markup, expected):
    assert reference_page_text(markup) == expected


def test_splits_large_host_into_cohorts_and_keeps_edge_case_rows(spark, as_if_large):
    rows = [
        (
            n,
            f"https://{'BIG' if n % 2 else 'big'}.example/{n}",
            make_unannotated_page(1, story(n)),
        )
        for n in range(120)
    ]
    long_text = generate_text("long", 50_000).replace("\n", " ")
    edge_cases = [
        (None, None, None),
        (200, "no url", "<p>Same"),
        (200, "no url", "<p>Same"),
        (201, None, f"<p>{long_text}"),
    ]
    texts = ["\n".join(story(number)) for number in range(120)] + [
        "",
        "Same",
        "Same",
        long_text,
    ]
    expected = [
        (*row[:2], text, len(text))
        for row, text in zip(rows + edge_cases, texts, strict=True)
    ]
    assert collect_sorted_rows(
        extract_main_text(pages(spark, rows + edge_cases), cohort_pages=20)
    ) == in_order(expected)
    assert extract_main_text(pages(spark, [])).isEmpty()


def extract_site_texts(spark, markups: list[str], **options) -> list[str]:
    rows = [
        (number, f"https://one.example/{number}", markup)
        for number, markup in enumerate(markups)
    ]
    return [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(pages(spark, rows), **options), "page_id", "text"
        )
    ]


def test_boilerplate_keyword_in_css_class_does_not_drop_article(spark):
    layouts = [
        '<article class="post comments-open">{}</article>',
        '<div class="content-sidebar-wrap"><article>{}</article><div class=sidebar>Also: {}</div></div>',
        '<div class="content-sidebar-wrap">{}<div class=sidebar>Also: {}</div></div>',
    ]
    about = "<div>Site</div><p>" + "All about this site. " * 20
    stories = [generate_text(number, 90).split("\n") for number in range(30)]
    markups = [
        about
        + layouts[number % 3].format(
            "".join(f"<p>{line}</p>" for line in text), generate_text(-number, 9)
        )
        + f"<div class=ad>{generate_text((number, 'advert'), 12)}</div><div id=comments>{generate_text((number, 'reply'), 30)}</div>"
        for number, text in enumerate(stories)
    ]
    expected = ["\n".join(text) for text in stories]
    assert (
        extract_site_texts(spark, markups)
        == reference_main_texts(list(map(parse_page, markups)))
        == expected
    )
    assert "All about this site." in reference_page_text(markups[0])


def test_wrapper_has_slots_for_menus_ads_and_footers():
    wrapper = Slot("")
    for markup in (
        "<nav>N</nav><article>One</article>",
        "<div class=ad>A</div><article>Two</article><footer>F",
    ):
        list(wrappers._align_to_wrapper(wrapper, parse_page(markup).root, {}))
    assert sorted(slot.label.strip(".") for slot in wrapper.children) == [
        "article",
        "div.ad",
        "footer",
        "nav",
    ]


def test_host_statistics_identify_content_slot_when_comments_are_longer_than_article(
    spark,
):
    stories = [
        ["Closed today."],
        *(generate_text(number, 120).split("\n") for number in range(8)),
    ]
    replies = [
        " ".join(generate_text(-number, 5 if number else 150).split())
        for number in range(9)
    ]
    markups = [
        f"<nav>Home {number}</nav><div id=x><p>{'<p>'.join(text)}</div><div id=comments>{reply}</div>"
        for number, (text, reply) in enumerate(zip(stories, replies, strict=True))
    ]
    assert replies[0] in reference_page_text(markups[0])
    assert (
        extract_site_texts(spark, markups)
        == reference_main_texts(list(map(parse_page, markups)))
        == list(map("\n".join, stories))
    )


def test_deeply_nested_and_unclosed_elements_keep_separate_slots(spark):
    def make_page(number: int, depth: int) -> str:
        menu = f"<ul><li><a href=a>Story {number}</a></ul>"
        return (
            "<b>" * 300
            + "<div>" * depth
            + menu
            + f"<p>Text number {number}</p>"
            + "<h3>End</h3>" * (number == 1)
        )

    expected = ["Text number 0", "Text number 1\nEnd", "Text number 2"]
    for depth in (120, 20_000):
        assert (
            reference_main_texts(
                [parse_page(make_page(number, depth)) for number in range(3)]
            )
            == expected
        )
    assert (
        extract_site_texts(spark, [make_page(number, 20_000) for number in range(3)])
        == expected
    )


def test_merges_deeply_nested_siblings_with_identical_structure():
    page = parse_page(
        "".join("<div>" * 5000 + text + "</div>" * 5000 for text in ("one", "two"))
    )
    nodes = list(wrappers._iter_preorder(page.root))
    assert (len(nodes), nodes[-1].blocks) == (5001, [0, 1])


def test_tree_serialization_round_trip():
    serialized = wrappers._serialize_tree(
        parse_page("<h1>a</h1><ul><li>b<li><p>c</ul><p>d").root
    )
    assert serialized == [
        "",
        3,
        "h1..",
        0,
        "ul..",
        2,
        "li..",
        0,
        "li..",
        1,
        "p..",
        0,
        "p..",
        0,
    ]
    assert (
        wrappers._serialize_tree(wrappers._deserialize_tree(serialized)) == serialized
    )


def test_removes_template_and_keeps_articles_when_host_is_mostly_duplicates_and_revisions(
    spark,
):
    *opening, last = story(7)
    revisions = [[*opening, f"{last} Update {number}."] for number in range(2000)]
    stories = [*map(story, range(20)), *[story(7)] * 2000, *revisions]
    assert extract_site_texts(
        spark, [make_unannotated_page(1, text) for text in stories]
    ) == ["\n".join(text) for text in stories]


def test_aggregates_votes_across_all_cohorts_of_a_host(spark):
    # Each page has a distinct tree. One line appears in a third of all pages, but in a majority within some cohorts.
    stories = [
        story(number) + ["From our wire service."] * (number % 3 == 0)
        for number in range(24)
    ]
    markups = [
        make_unannotated_page(number, text).replace(
            "<div id=x>", f"<h2 class={'a' * number}>Topic {number}</h2><div id=x>"
        )
        for number, text in enumerate(stories)
    ]
    expected = [
        "\n".join([f"Topic {number}", *text]) for number, text in enumerate(stories)
    ]
    assert extract_site_texts(spark, markups, cohort_pages=3) == expected


def test_classifies_footer_as_template_regardless_of_preceding_sibling_count(spark):
    articles = [
        [
            (
                f"Part {number}.{part}",
                " ".join(generate_text((number, part), 12).split()),
            )
            for part in range(num_sections)
        ]
        for number, num_sections in enumerate([5, 5, 5, 40, 5, 5, 5, 5, 1500])
    ]
    bodies = [
        "".join(f"<h2>{heading}</h2><p>{text}</p>" for heading, text in article)
        for article in articles
    ]
    markups = [
        f"<body><div>The Daily Example</div>{body}<div class=imprint>Imprint</div>"
        for body in bodies
    ]
    expected = [
        "\n".join(line for section in article for line in section)
        for article in articles
    ]
    assert reference_main_texts([parse_page(markup) for markup in markups]) == expected
    assert extract_site_texts(spark, markups) == expected


def test_extracts_articles_from_pages_table(spark, tables):
    def extract_article(markup: str) -> str:
        blocks = re.split(
            r"</?(?:h1|p|br)>",
            re.search("<article>(.*)</article>", markup, re.DOTALL)[1],
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(text.replace("<b>", "")).split())
                    for text in blocks
                ),
            )
        )

    expected = [
        (row.page_id, extract_article(row.html))
        for row in spark.read.parquet(f"{tables}/pages.parquet").collect()
    ]
    assert collect_sorted_rows(
        page_texts(spark, tables), "page_id", "text"
    ) == in_order(expected)

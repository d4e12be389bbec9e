"""Extract a page's main content by diffing it against peer pages.

Pages are aligned twice, both times by longest common subsequence. Aligning line text identifies static template
text. Aligning containers by tag path identifies template slots: the slot where the pages differ most holds the
main content, and the other slots count as template even though their text varies between pages. Markup
heuristics then apply only to the lines that no peer page accounts for.
"""

from collections import Counter
from collections.abc import Collection
from itertools import groupby
from typing import NamedTuple

from yieldloom.llm.alignment import longest_common_subsequence
from yieldloom.llm.html_lines import Line

# Articles often share a stock line by chance, so removing an article line requires this many peers to agree.
_MIN_ARTICLE_VOTES = 3
# Weight given to text in a container with a boilerplate-like name when selecting the main content.
_SUSPECT_WEIGHT = 0.25


class Overlap(NamedTuple):
    """Indices of the ``lines`` shared with a peer, and the peer's unmatched prose lengths per shared container."""

    lines: set[int]
    boxes: dict[int, list[int]]


class LineClassification(NamedTuple):
    """A page's line indices, grouped by outcome. Lines not listed were dropped based on their markup."""

    kept: list[int]
    shared_lines: set[int]
    shared_slots: set[int]


def compare_pages(left: list[Line], right: list[Line]) -> tuple[Overlap, Overlap]:
    """Return each page's overlap with the other."""
    pages = left, right
    line_pairs = longest_common_subsequence(
        *([line.text for line in lines] for lines in pages)
    )
    shared = [{pair[side] for pair in line_pairs} for side in (0, 1)]
    tag_paths = [_container_tag_paths(lines) for lines in pages]
    containers = [list(paths) for paths in tag_paths]
    slots = longest_common_subsequence(*(list(paths.values()) for paths in tag_paths))

    def build_overlap(side: int, other: int) -> Overlap:
        prose = _prose_sizes_by_container(
            pages[other],
            [i for i in range(len(pages[other])) if i not in shared[other]],
        )
        return Overlap(
            shared[side],
            {
                containers[side][slot[side]]: prose.get(
                    containers[other][slot[other]], []
                )
                for slot in slots
            },
        )

    return build_overlap(0, 1), build_overlap(1, 0)


def judge(lines: list[Line], overlaps: list[Overlap]) -> LineClassification:
    """Classify a page's lines, removing shared template lines, then shared slots, then boilerplate found by markup."""
    shared = [overlap.lines for overlap in overlaps if overlap.lines]
    template = find_template_lines(
        lines, shared, {i for i, line in enumerate(lines) if line.article}
    )
    # Text shared with only some peers may be a quotation, so keep it during the first search for the article.
    # A peer with no shared lines is evidence against template lines in the slots that it fills with different text.
    variable_containers = {
        container
        for overlap in overlaps
        if not overlap.lines
        for container, sizes in overlap.boxes.items()
        if sizes
    }
    confirmed_template = {
        i
        for i in template.intersection(*shared)
        if lines[i].box not in variable_containers
    }
    _, enclosing = _find_article(
        lines, [i for i in range(len(lines)) if i not in confirmed_template], overlaps
    )
    if 0 < len(enclosing) < len(lines):
        template = find_template_lines(lines, shared, set(enclosing))
    non_template = [i for i in range(len(lines)) if i not in template]
    article, enclosing = _find_article(lines, non_template, overlaps)
    slots = set().union(*(overlap.boxes for overlap in overlaps))
    in_slots = {i for i in non_template if i not in article and lines[i].box in slots}
    remaining = [
        i
        for i in non_template
        if i in article
        or (i in enclosing and i not in in_slots and not lines[i].is_suspect)
    ]
    return LineClassification(
        _drop_link_lists(lines, [i for i in remaining if not lines[i].furniture]),
        template,
        in_slots,
    )


def find_template_lines(
    lines: list[Line], overlaps: list[set[int]], article: set[int]
) -> set[int]:
    """Return the indices of template lines, based on the page's ``overlaps`` with its peers.

    A peer that matches most of the content the others lack is a near-duplicate and is ignored. A match with one
    remaining peer marks a line as template, except within the page's own content, where all peers must agree.
    Peers that agree on nothing outside the ``article`` share no template, so the article body is preserved.
    """
    if not overlaps:
        return set()

    def count_chars(indices: set[int]) -> int:
        return sum(len(lines[i].text) for i in indices)

    common = set.intersection(*overlaps)
    content = {i for i, line in enumerate(lines) if not line.furniture}
    varying = content - common
    peers = [
        overlap
        for overlap in overlaps
        if 2 * count_chars(overlap & varying) <= count_chars(varying)
    ] or [common]
    shared_by_any = set.union(*peers)
    shared_by_all = set.intersection(*peers)

    content_slots = {lines[i].slot for i in content - shared_by_any}
    if not content_slots:
        return shared_by_any - content
    in_article = content & article
    in_content_slots = {i for i in content if lines[i].slot in content_slots}
    article_body = in_article & in_content_slots or in_article
    is_duplicate = 2 * count_chars(shared_by_all & article_body) > count_chars(
        article_body
    )
    is_inconclusive = len(peers) < _MIN_ARTICLE_VOTES or (
        shared_by_all <= in_article and len(in_article) < len(lines)
    )
    protected = (
        in_article if is_duplicate else article_body if is_inconclusive else set()
    )
    headlines = {i for i in in_article if lines[i].is_headline}
    return (shared_by_all - protected - headlines) | (
        shared_by_any - in_article - in_content_slots
    )


def _find_article(
    lines: list[Line], non_template: list[int], overlaps: list[Overlap]
) -> tuple[Collection[int], range]:
    """Return the lines from the headline through the container with the most unmatched prose, and their lowest common ancestor's lines."""
    candidates, headline = _find_candidate_lines(lines, non_template)
    if not candidates:
        return (), range(0)
    prose_sizes = _prose_sizes_by_container(lines, candidates)
    first_indices = {lines[i].box: i for i in reversed(candidates)}

    def score_container(container: int) -> tuple[bool, float, int]:
        page_sizes = [
            prose_sizes.get(container, []),
            *(overlap.boxes.get(container, []) for overlap in overlaps),
        ]
        weighted_size = sum(map(sum, page_sizes)) * (
            _SUSPECT_WEIGHT if lines[first_indices[container]].is_suspect else 1
        )
        # A headline container with at most one paragraph on every page is an intro if there is body text elsewhere.
        is_intro = (
            headline is not None
            and container == lines[headline].box
            and max(map(len, page_sizes)) < 2
            and has_body_text
        )
        return not is_intro, weighted_size, -container

    has_body_text = any(
        len(sizes) > 1 and not lines[first_indices[container]].is_suspect
        for container, sizes in prose_sizes.items()
    )
    body_start = first_indices[max(first_indices, key=score_container)]
    if article := lines[body_start].article:
        return {i for i, line in enumerate(lines) if line.article == article}, range(0)

    sizes = {i: len(lines[i].text) for i in candidates if not lines[i].is_link}
    body_range = enclosing = _enclosing_element_lines(
        lines, range(body_start, body_start + 1), lines[body_start].depth
    )
    while len(enclosing) < len(lines) and (
        2 * sum(sizes.get(i, 0) for i in enclosing) <= sum(sizes.values())
        if headline is None
        else headline not in enclosing
    ):
        boundary_depths = [
            lines[i].shared_depth
            for i in (enclosing.start, enclosing.stop)
            if 0 < i < len(lines)
        ]
        enclosing = _enclosing_element_lines(lines, enclosing, max(boundary_depths))
    body_slots = {
        lines[i].slot for i in candidates if lines[i].box == lines[body_start].box
    }
    selected = [
        i
        for i in candidates
        if i == headline
        or i in body_range
        or (i in enclosing and lines[i].slot in body_slots)
    ]
    selected = [
        i
        for i in selected
        if i == headline or lines[body_start].is_suspect or not lines[i].is_suspect
    ]
    return (
        range(
            selected[0],
            _extend_article_end(lines, candidates, selected[-1], body_start, overlaps)
            + 1,
        ),
        enclosing,
    )


def _find_candidate_lines(
    lines: list[Line], non_template: list[int]
) -> tuple[list[int], int | None]:
    """Return the indices of candidate article lines and the index of the headline, if any."""
    candidates = [i for i in non_template if not lines[i].furniture]
    candidates = [i for i in candidates if lines[i].in_main] or candidates
    sizes = Counter()
    for i in candidates:
        sizes[lines[i].article] += len(lines[i].text)
    with_headline = {lines[i].article for i in candidates if lines[i].is_headline}
    articles = (
        with_headline - {0}
        if with_headline or len(sizes.keys() - {0}) > 1
        else sizes.keys() - {0}
    )
    if articles:
        longest_article = max(articles, key=lambda article: (sizes[article], -article))
        candidates = [i for i in candidates if lines[i].article == longest_article]
    return candidates, next((i for i in candidates if lines[i].is_headline), None)


def _extend_article_end(
    lines: list[Line],
    candidates: list[int],
    last: int,
    body_start: int,
    overlaps: list[Overlap],
) -> int:
    """Return the article's last line index, extended over adjacent containers with body text or a matching slot."""
    line_counts = Counter(line.box for line in lines if not line.furniture)
    body_slots = {line.slot for line in lines if line.box == lines[body_start].box}
    for container, group in groupby(
        (i for i in candidates if i > last), lambda i: lines[i].box
    ):
        indices = list(group)
        first = lines[indices[0]]
        n_paragraphs = len(_prose_sizes_by_container(lines, indices).get(container, []))
        is_template_slot = bool(overlaps) and all(
            container in overlap.boxes for overlap in overlaps
        )
        is_sibling = (
            first.depth == lines[body_start].depth
            and len(indices) == line_counts[container]
            and not first.is_suspect
        )
        if not (
            is_sibling
            and (
                n_paragraphs > 1 or (first.slot in body_slots and not is_template_slot)
            )
        ):
            break
        last = indices[-1]
    return last


def _enclosing_element_lines(lines: list[Line], inner: range, depth: int) -> range:
    """Return the line range of the element at ``depth`` that encloses ``inner``."""
    start, stop = inner.start, inner.stop
    while start > 0 and lines[start].shared_depth >= depth:
        start -= 1
    while stop < len(lines) and lines[stop].shared_depth >= depth:
        stop += 1
    return range(start, stop)


def _container_tag_paths(lines: list[Line]) -> dict[int, int]:
    """Map each container to the tag path of its first line, in document order."""
    tag_paths = {}
    for line in lines:
        tag_paths.setdefault(line.box, line.path)
    return tag_paths


def _prose_sizes_by_container(
    lines: list[Line], indices: list[int]
) -> dict[int, list[int]]:
    """Group the lengths of the lines at ``indices`` by container, excluding headings and links."""
    sizes = {}
    for line in map(lines.__getitem__, indices):
        if not (line.is_heading or line.is_link):
            sizes.setdefault(line.box, []).append(len(line.text))
    return sizes


def _drop_link_lists(lines: list[Line], indices: list[int]) -> list[int]:
    """Drop slots that contain only links. Keep a linked heading if prose directly follows it."""
    prose_slots = {
        lines[i].slot for i in indices if lines[i].is_headline or not lines[i].is_link
    }
    prose_indices = {i for i in indices if lines[i].slot in prose_slots}
    return [
        i
        for i in indices
        if i in prose_indices or (lines[i].is_heading and i + 1 in prose_indices)
    ]

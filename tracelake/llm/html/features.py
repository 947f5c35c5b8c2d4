"""Feature extraction for DOM nodes. Nodes from a batch of pages are processed together as arrays in document order."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import numpy as np

from tracelake.llm.html.dom import TEXT, Page
from tracelake.llm.words import start_offsets

# Tags grouped by their typical role. "furniture" means boilerplate.
_TAGS = {
    "text": TEXT,
    "main": "article main",
    "furniture": "aside dialog fieldset footer form menu nav search",
    "header": "header hgroup",
    "section": "section",
    "h1": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "blockquote figcaption figure p pre",
    "list": "dd dl dt li ol ul",
    "table": "caption table tbody td tfoot th thead tr",
}

# Tokens in id, class and role attributes, grouped by the page region they typically indicate.
NAME_TOKENS = {
    "main": "article articlebody blog body content entry hentry main post prose story text",
    "header": "head header masthead top topbar",
    "furniture": """
        ad ads adsbygoogle advert advertisement alert author banner bottom breadcrumb breadcrumbs byline colophon
        comment commentlist comments complementary consent contentinfo cookie cookies copyright crumbs dialog
        disclaimer disqus foot footer gdpr login logo meta modal nav navbar newsletter notice pager pagination popup
        promo rail replies reply respond sidebar signup skip sponsor sponsored subscribe tags teaser toolbar trending
        widget""",
    # Ambiguous tokens that can indicate either boilerplate or the topic of a content section.
    "topic": """
        advertising discussion feedback legal menu more navigation popular recommended related responses search share
        sharing side social""",
}

_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MIN_PROSE_CHARS = 80


class DomForest:
    """The DOM nodes of a batch of pages, flattened and indexed consecutively."""

    def __init__(self, pages: Sequence[Page]) -> None:
        self.nodes = [node for page in pages for node in page.nodes]
        self.titles = [page.title for page in pages]
        sizes = np.array([len(page.nodes) for page in pages])
        self.roots = start_offsets(sizes)
        self.page = np.repeat(np.arange(len(pages)), sizes)
        self.no, self.root = np.arange(len(self.nodes)), self.roots[self.page]
        self.parent = self.root + np.array([node.parent for node in self.nodes])
        self.end = self.root + np.array([node.end for node in self.nodes])

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree, including the node itself."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(values) + 1)[:-1])

    def of_children(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's direct children."""
        return np.bincount(self.parent, values * (self.no != self.root), len(values))

    def best(self, scores: np.ndarray) -> np.ndarray:
        """For each node, return the index of the highest-scoring node on its page. Ties go to the earliest node."""
        is_max = scores == np.maximum.reduceat(scores, self.roots)[self.page]
        return np.minimum.reduceat(np.where(is_max, self.no, len(scores)), self.roots)[
            self.page
        ]


def _match_token_groups(
    values: list[str], groups: dict[str, str], tokenize: Callable[[str], list[str]]
) -> dict[str, np.ndarray]:
    """Return a boolean mask per token group, marking the `values` that contain any of its tokens."""
    value_to_code: dict[str, int] = {}
    codes = np.array(
        [value_to_code.setdefault(value, len(value_to_code)) for value in values]
    )
    token_sets = [
        {token.lower() for token in tokenize(value)} for value in value_to_code
    ]
    keywords = {name: set(words.split()) for name, words in groups.items()}
    return {
        name: np.array([bool(words & tokens) for tokens in token_sets])[codes]
        for name, words in keywords.items()
    }


def _relative_position_features(
    forest: DomForest, depth: np.ndarray, reference: np.ndarray, name: str
) -> dict[str, np.ndarray]:
    """Locate each node relative to a reference node: steps up to the common ancestor, steps down, before or after."""
    common_depth = forest.above((forest.no <= reference) & (reference < forest.end))
    return {
        f"up_from_{name}": np.where(
            reference == forest.root, -1, depth[reference] - common_depth
        ),
        f"down_from_{name}": depth - common_depth,
        f"side_of_{name}": np.sign(forest.no - reference),
    }


def extract_features(forest: DomForest) -> dict[str, np.ndarray]:
    """Return node features by name: tags, attribute tokens, subtree densities, depth, siblings and page position."""
    nodes = forest.nodes
    parent = forest.parent
    root = forest.root
    ones = np.ones(len(forest.nodes))
    tag = _match_token_groups([node.tag for node in nodes], _TAGS, str.split)
    attr = _match_token_groups(
        [node.names for node in nodes], NAME_TOKENS, _TOKEN.findall
    )
    own_chars = np.array([len(node.text) for node in nodes])
    own_nonlink_chars = own_chars - np.array([node.link_chars for node in nodes])
    chars = forest.below(own_chars)
    nonlink_chars = forest.below(own_nonlink_chars)
    controls = forest.below(np.array([node.controls for node in nodes]))
    # A content section is a <section> or has a heading, has no form controls, and has most of its text in its own
    # paragraphs rather than in nested containers or links.
    is_content_tag = (
        tag["text"] | tag["heading"] | tag["paragraph"] | tag["section"] | tag["table"]
    )
    is_section = tag["section"] | (forest.of_children(tag["heading"]) > 0)
    is_content_section = (
        is_section
        & (2 * forest.of_children(nonlink_chars * is_content_tag) > chars)
        & (controls == 0)
    )
    attr["furniture"] |= attr["topic"] & ~is_content_section
    attr["topic"] &= ~attr["furniture"]
    flags = {f"tag_{name}": flag for name, flag in tag.items()}
    flags |= {f"named_{name}": flag for name, flag in attr.items()}
    ancestor_counts = {
        f"inside_{name}": forest.above(flag)
        for name, flag in flags.items()
        if name != "tag_text"
    }

    # Some sites wrap the whole page in a form or a class like `with-sidebar`. Don't treat these as boilerplate.
    has_article = (
        forest.below(tag["h1"])
        + (forest.below(tag["main"]) > 0) * (nonlink_chars == nonlink_chars[root])
        > 0
    )
    is_page_wrapper = has_article & (5 * nonlink_chars > 4 * nonlink_chars[root])
    is_candidate = (
        forest.above((tag["furniture"] | attr["furniture"]) & ~is_page_wrapper) == 0
    )
    own_content_chars = own_nonlink_chars * is_candidate
    content_chars = forest.below(own_content_chars)
    n_runs = forest.below(tag["text"])
    depth = forest.above(ones)
    n_children = forest.of_children(ones)
    link_density = 1 - (nonlink_chars + 1) / (chars + 1)
    max_child_chars = np.zeros_like(chars)
    np.maximum.at(max_child_chars, parent, chars * (forest.no != root))
    chars_before = np.cumsum(own_chars) - own_chars

    # Three reference nodes per page: the headline, the first body text after it (lead), and the element with the most
    # content text in its own paragraphs (core).
    heading_score = 2 * (ancestor_counts["inside_tag_h1"] > 0) + (
        ancestor_counts["inside_tag_heading"] > 0
    )
    in_title = np.array(
        [
            node.text in forest.titles[page]
            for node, page in zip(nodes, forest.page.tolist())
        ]
    )
    headline = forest.best(
        tag["text"]
        * is_candidate
        * (heading_score + in_title * np.log1p(own_nonlink_chars))
    )
    lead = forest.best(
        (forest.no > headline)
        * is_candidate
        * np.minimum(own_nonlink_chars, _MIN_PROSE_CHARS)
    )
    core = forest.best(
        forest.of_children(
            forest.of_children(own_content_chars)
            + own_content_chars * ~tag["paragraph"][parent]
        )
    )

    return {
        **flags,
        **ancestor_counts,
        **{
            f"holds_{name}": forest.below(tag[name])
            for name in ("main", "h1", "heading", "paragraph")
        },
        "page_has_main": forest.below(tag["main"])[root] > 0,
        "unmarked": is_candidate,
        "depth": depth,
        "chars": chars,
        "runs": n_runs,
        "children": n_children,
        "chars_per_run": chars / np.maximum(n_runs, 1),
        "chars_per_node": chars / (forest.end - forest.no),
        "link_density": link_density,
        "linked_run_share": forest.below(
            tag["text"] & (2 * own_nonlink_chars < own_chars)
        )
        / np.maximum(n_runs, 1),
        "controls": controls,
        "copyright_signs": forest.below(np.array(["©" in node.text for node in nodes])),
        "share_of_page": nonlink_chars / (nonlink_chars[root] + 1),
        "share_of_free_prose": content_chars / (content_chars[root] + 1),
        "place_in_page": (chars_before - chars_before[root]) / (chars[root] + 1),
        "siblings": n_children[parent],
        "is_first_child": forest.no == parent + 1,
        "is_last_child": forest.end == forest.end[parent],
        "share_of_parent": chars / (chars[parent] + 1),
        "share_of_largest_sibling": chars / (max_child_chars[parent] + 1),
        "paragraphs_among_siblings": (
            forest.of_children(tag["paragraph"]) / np.maximum(n_children, 1)
        )[parent],
        "parent_link_density": link_density[parent],
        "parent_controls": controls[parent],
        **_relative_position_features(forest, depth, headline, "headline"),
        **_relative_position_features(forest, depth, lead, "lead"),
        **_relative_position_features(forest, depth, core, "core"),
    }


def feature_matrix(forest: DomForest) -> np.ndarray:
    """Return the features as a float32 matrix of shape (n_features, n_nodes)."""
    return np.array(list(extract_features(forest).values()), np.float32)

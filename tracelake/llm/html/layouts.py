"""Synthetic labelled pages for training the default model: filler text in typical article and boilerplate layouts.

Each page uses semantic elements, descriptive class names, meaningless ones, or a mixture, so the model cannot overfit
to a single signal. If labelled pages from the real corpus are available, fit a model on those instead.
"""

from __future__ import annotations

import random
import string
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Maps each page region to its semantic tags and its common class or id names.
_MARKUP = {
    "masthead": ("header", "header site-header masthead top topbar page-head banner"),
    "menu": ("nav", "nav menu navbar main-menu mainNav navigation breadcrumbs links"),
    "notice": (
        "div dialog aside",
        "cookie cookie-banner consent notice gdpr-notice alert popup disclaimer",
    ),
    "advert": ("div aside", "ad ads advert ad-slot sponsored promo banner text-ad"),
    "sidebar": ("aside", "sidebar side widget right-rail popular trending"),
    "form": ("form", "newsletter subscribe signup search login"),
    "links": (
        "nav aside footer",
        "share social related related-posts tags post-tags more pagination",
    ),
    "comments": (
        "section aside",
        "comments comment-list post-comments discussion responses replies",
    ),
    "comment": ("article div li", "comment comment-body reply item"),
    "footer": ("footer", "footer site-footer foot bottom legal copyright"),
    "main": ("main", "main content main-content primary column"),
    "article": ("article", "article post entry story content post-content"),
    "head": ("header hgroup div", "entry-header title-block article-head"),
    "body": ("div section", "entry-content article-body text story-body prose"),
    "wrapper": ("div div section", "wrapper container page row inner layout"),
    "frame": ("div form", "page site has-sidebar with-nav"),
}
# Anchor ids for article sections. Some resemble boilerplate names.
_CHAPTERS = "introduction methods results history discussion related-work side-effects legal-status social-life".split()
_FILLER = [string.ascii_lowercase[:length] for length in range(1, 10)]
# Paragraph templates and their sampling weights.
_PARAGRAPHS = {
    "<p>{}</p>": 12,
    "<p>{}<br>": 2,
    "<div>{}</div>": 3,
    "{}<br><br>": 2,
    "<div><p>{}</p></div>": 3,
}
_QUOTATIONS = (
    "<blockquote><p>{}</p></blockquote>",
    "<blockquote>{}</blockquote>",
    "<pre>{}</pre>",
)


class _PageGenerator:
    """Generates one synthetic page and records its article text blocks as ground truth."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.semantic, self.telling = self.random.choice(
            [(1, 0), (1, 0.6), (0, 1), (0, 0), (0.5, 0.5), (0, 0.7)]
        )
        self.paragraph_style = self.random.choices(
            list(_PARAGRAPHS), list(_PARAGRAPHS.values())
        )[0]
        self.clutter = self.random.choices([1, 0.4, 0], [16, 3, 1])[0]
        self.blocks: list[str] = []

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def some(self, *options: tuple[float, Callable[[], str]]) -> str:
        """Sample (probability, generator) pairs and shuffle their output. `clutter` scales probabilities below 1."""
        parts = [
            generate()
            for prob, generate in options
            if prob == 1 or self.chance(prob * self.clutter)
        ]
        return "".join(self.random.sample(parts, len(parts)))

    def several(
        self,
        min_count: int,
        max_count: int,
        generate: Callable[[], str],
        separator: str = "",
    ) -> str:
        return separator.join(
            generate() for _ in range(self.random.randint(min_count, max_count))
        )

    def words(self, min_words: int, max_words: int) -> str:
        """Generate filler text with a log-uniform word count."""
        count = round(min_words * (max_words / min_words) ** self.random.random())
        # A random first word makes blocks distinguishable. For the remaining words, only length matters.
        first_word = "".join(
            self.random.choices(string.ascii_letters, k=self.random.randint(3, 9))
        )
        return " ".join([first_word, *self.random.choices(_FILLER, k=count - 1)])

    def box(self, region: str, inner: str, marked: bool = False) -> str:
        """Wrap `inner` in an element for `region`. If `marked`, its tag, class or id always identifies the region."""
        tags, names = (choices.split() for choices in _MARKUP[region])
        tag = self.random.choice(tags) if self.chance(self.semantic) else "div"
        if (
            self.chance(self.telling)
            or tag in ("div", "section")
            and (marked or self.chance(0.8 * self.semantic))
        ):
            attr = (
                f' {self.random.choice(["class", "id"])}="{self.random.choice(names)}"'
            )
        else:
            attr = f' class="c{self.random.randrange(999)}"' * self.chance(0.5)
        return f"<{tag}{attr}>{inner}</{tag}>"

    def wrapped(self, inner: str, probability: float) -> str:
        while self.chance(probability):
            inner = self.box("wrapper", inner)
        return inner

    def link(self, max_words: int = 2) -> str:
        return f'<a href="/">{self.words(1, max_words)}</a>'

    def links(self, max_words: int = 2) -> str:
        if self.chance(0.3):
            return self.several(
                2,
                8,
                lambda: self.link(max_words),
                self.random.choice([" ", " | ", "<br>"]),
            )
        return (
            f"<ul>{self.several(2, 9, lambda: f'<li>{self.link(max_words)}</li>')}</ul>"
        )

    def remark(self, min_words: int, max_words: int, prefix: str = "") -> str:
        """Generate boilerplate text that is not part of the article."""
        text = (
            prefix
            + self.words(min_words, max_words)
            + f" {self.link()}" * self.chance(0.25)
        )
        return self.random.choice(
            ["{}", "<p>{}</p>", "<p>{}</p>", "<div>{}</div>"]
        ).format(text)

    def caption(self) -> str:
        tag = self.random.choice(["h2", "h3", "h4", "div"])
        return f"<{tag}>{self.words(1, 3)}</{tag}>" * self.chance(0.6)

    def menu(self) -> str:
        return self.box("menu", self.links())

    def masthead(self, site_name: str) -> str:
        logo = self.random.choice(
            [
                "<h1>{}</h1>",
                '<h1><a href="/">{}</a></h1>',
                '<a href="/">{}</a>',
                "<div>{}</div>",
            ]
        )
        extras = self.some(
            (0.4, lambda: self.remark(3, 14)), (0.5, self.menu), (0.15, self.form)
        )
        return self.box("masthead", logo.format(site_name) + extras)

    def notice(self) -> str:
        return self.box(
            "notice", self.remark(8, 70) + "<button>OK</button>" * self.chance(0.6)
        )

    def advert(self, marked: bool = False) -> str:
        return self.box(
            "advert", self.link(14) if self.chance(0.3) else self.remark(2, 50), marked
        )

    def form(self) -> str:
        fields = self.several(1, 3, lambda: f"<label>{self.words(1, 3)}</label><input>")
        return self.box(
            "form", self.caption() + self.remark(4, 30) * self.chance(0.6) + fields
        )

    def link_box(self) -> str:
        return self.box(
            "links", self.caption() + self.links(self.random.choice([1, 12]))
        )

    def sidebar(self, marked: bool = False) -> str:
        def generate_widget() -> str:
            inner = (
                self.links(10)
                if self.chance(0.55)
                else self.several(1, 3, lambda: self.remark(6, 80), "<br>")
            )
            return self.wrapped(self.caption() + inner, 0.3)

        return self.box(
            "sidebar",
            self.several(1, 3, generate_widget, "<hr>") + self.some((0.2, self.advert)),
            marked,
        )

    def comments(self, marked: bool = False) -> str:
        author_template = self.random.choice(
            ["<div>{}</div>", '<a href="/">{}</a>', "<b>{}</b>", "<h4>{}</h4>", ""]
        )

        def generate_comment() -> str:
            body = self.several(1, 2, lambda: f"<p>{self.words(4, 150)}</p>")
            return self.box("comment", author_template.format(self.words(1, 4)) + body)

        return self.box(
            "comments",
            self.caption()
            + self.several(1, 7, generate_comment)
            + self.some((0.3, self.form)),
            marked,
        )

    def footer(self) -> str:
        notice = self.remark(3, 40, "&copy; " * self.chance(0.7))
        return self.box(
            "footer",
            self.some(
                (1, lambda: notice), (0.5, self.menu), (0.2, lambda: self.remark(8, 60))
            ),
        )

    def block(self, min_words: int, max_words: int) -> str:
        """Generate and record an article text block, then return it with random inline markup."""
        self.blocks.append(self.words(min_words, max_words))
        words = self.blocks[-1].split()
        for _ in range(min(len(words) // 6, self.random.choice([0, 0, 1, 4]))):
            index = self.random.randrange(len(words))
            words[index] = self.random.choice(
                ['<a href="/">{}</a>', "<em>{}</em>"]
            ).format(words[index])
        text = " ".join(words)
        return f'<a href="/">{text}</a>' if self.chance(0.03) else text

    def paragraph(self) -> str:
        return self.paragraph_style.format(
            self.block(1, 12) if self.chance(0.15) else self.block(10, 250)
        )

    def table_row(self) -> str:
        return f"<tr><td>{self.block(1, 4)}<td>{self.block(1, 9)}"

    def chapter(self) -> str:
        anchor = f' id="{self.random.choice(_CHAPTERS)}"' * self.chance(0.7)
        heading = f"<h2>{self.block(1, 9)}</h2>" if self.chance(0.85) else ""
        paragraphs = self.several(
            1,
            4,
            lambda: f"<p>{self.block(10, 250)}</p>" if anchor else self.paragraph(),
        )
        return f"<section{anchor}>{heading}{paragraphs}</section>"

    def passage(self) -> str:
        generator_weights = {
            self.paragraph: 40,
            lambda: f"<h2>{self.block(1, 9)}</h2>{self.paragraph()}": 5,
            lambda: self.several(1, 3, self.chapter): 3,
            lambda: f"<ul>{self.several(2, 5, lambda: f'<li>{self.block(1, 30)}</li>')}</ul>": 3,
            lambda: self.random.choice(_QUOTATIONS).format(self.block(4, 60)): 3,
            lambda: f"<figure><img><figcaption>{self.block(2, 20)}</figcaption></figure>": 1,
            lambda: f"<table>{self.several(1, 4, self.table_row)}</table>": 1,
            lambda: self.advert(marked=True) + self.paragraph(): 2,
            lambda: self.random.choice(
                [self.link_box, self.form, lambda: self.sidebar(True)]
            )()
            + self.paragraph(): 2,
        }
        return self.random.choices(
            list(generator_weights), list(generator_weights.values())
        )[0]()

    def article(self) -> str:
        tag = self.random.choices(["h1", "h2", None], [14, 2, 8 - 6 * self.clutter])[0]
        header = f"<{tag}>{self.block(2, 14)}</{tag}>" if tag else ""
        if self.chance(0.15):
            header += f'<div class="{self.random.choice(["byline", "post-meta"])}">{self.words(2, 8)}</div>'
        header = self.box("head", header) if self.chance(0.2) else header
        parts = [
            self.paragraph()
            + self.several(0, self.random.choice([1, 5, 16]), self.passage)
        ]
        if self.chance(0.1):
            parts.append(self.several(1, 6, self.paragraph))
        if len(parts) > 1 or self.chance(0.3):
            parts = [self.box("body", part) for part in parts]
        footer = self.some(
            (0.2, self.link_box),
            (0.12, lambda: self.comments(True)),
            (0.08, lambda: self.advert(True)),
        )
        article_html = (
            header + self.some((0.6, lambda: self.advert(True))).join(parts) + footer
        )
        return (
            article_html
            if self.chance(0.5 - 0.4 * self.clutter)
            else self.box("article", article_html)
        )

    def page(self) -> str:
        site_name = self.words(1, 3)
        article = self.article()
        extras = self.some(
            (0.45, self.comments),
            (0.25, self.link_box),
            (0.15, self.advert),
            (0.12, self.form),
        )
        column = (
            self.some((0.3, self.advert), (0.15, self.menu))
            + self.wrapped(article, 0.15)
            + extras
        )
        columns = [
            self.box("main", column) if self.chance(0.45) else column,
            self.some((0.55, self.sidebar)),
        ]
        self.random.shuffle(columns)
        layout = (
            "<table><tr><td>{}</td><td>{}</td></tr></table>"
            if self.chance(0.08)
            else "{}{}"
        )
        masthead = partial(self.masthead, site_name)
        header = self.some(
            (0.65, masthead), (0.7, self.menu), (0.25, self.notice), (0.2, self.advert)
        )
        footer = self.some((0.9, self.footer), (0.15, self.notice), (0.1, self.form))
        body = self.wrapped(
            header + self.wrapped(layout.format(*columns), 0.3) + footer, 0.25
        )
        body = self.box("frame", body) if self.chance(0.08) else body
        title = self.random.choice(
            [
                self.blocks[0],
                self.blocks[0],
                f"{self.blocks[0]} | {site_name}",
                site_name,
                "",
            ]
        )
        return f"<!DOCTYPE html><html><head><title>{title[:120]}</title></head><body>{body}</body></html>"


def labelled_page(seed: int) -> dict[str, str]:
    """Generate one page and return its `html` and ground-truth main `text`."""
    generator = _PageGenerator(seed)
    return {"html": generator.page(), "text": "\n".join(generator.blocks)}


def generate_labelled_pages(spark: SparkSession, seeds: range) -> DataFrame:
    """Return a DataFrame with one `labelled_page` row per seed."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(map(labelled_page, batch["id"].to_pylist()))
            )

    return spark.range(seeds.start, seeds.stop, seeds.step).mapInArrow(
        generate_batches, "html string, text string"
    )

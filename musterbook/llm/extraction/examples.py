"""Generate labelled training pages without manual annotation.

Pages whose markup identifies their regions are weakly labelled from that markup. Training on those
alone would teach the network to rely only on region names, so the sampled text is also inserted
into random synthetic layouts, many without region names, whose labels are known by construction.
"""

from __future__ import annotations

import html
import math
import random
from collections.abc import Callable, Sequence
from itertools import batched

from musterbook.llm.extraction.blocks import REGION_KEYWORDS, Block, split_blocks

# Blocks and their labels: 1 for main text, 0 for boilerplate and NaN if unknown.
LabelledPage = tuple[list[Block], list[float]]

# Semantic HTML tags that identify a region without any attributes.
REGION_TAGS = {
    "content": "article",
    "header": "header",
    "menu": "nav",
    "sidebar": "aside",
    "footer": "footer",
    "form": "form",
}
# Pipe-delimited boilerplate phrases for each region.
REGION_PHRASES = {
    "header": "Welcome|Skip to content|News and stories every day",
    "menu": "Home|About us|Contact|Log in|Next page|Privacy policy|Terms of use",
    "sidebar": "Related articles|Most read|Archives|Categories|You may also like|Read more",
    "footer": "© 2024 All rights reserved.|Copyright © The publisher|Powered by our platform",
    "notice": "We use cookies. By continuing you accept our policy.|Please enable JavaScript",
    "advert": "Advertisement|Sponsored content|Buy now and save 50% with this special offer!",
    "form": "Subscribe to our newsletter|Your email address|Search|Sign up|Leave a reply",
    "tools": "Share this article|Follow us|Print|Posted by admin on 3 May|Tags:",
    "comments": "Comments|3 responses|Reply|Guest wrote:|reader42 says:|2 days ago",
}
# HTML templates for each page component. Listing a template twice doubles its sampling weight.
HTML_TEMPLATES = {
    "site title": ("<h1><a>{}</a></h1>", "<div>{}</div>", "<a>{}</a>", "<p>{}</p>"),
    "link": (
        "<li><a>{}</a></li>",
        "<a>{}</a> | ",
        "<a>{}</a> ",
        "<div><a>{}</a></div>",
    ),
    "line": ("<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "{} ", "<a>{}</a> "),
    "small print": ("<small>{}</small>", "<address>{}</address>", "{}", "<p>© {}</p>"),
    "heading": ("<h2>{}</h2>", "<h3>{}</h3>", "<h4>{}</h4>"),
    "list": ("<ol>{}</ol>", "<ul>{}</ul>"),
    "code": ("<pre><code>{}</code></pre>", "<pre>{}</pre>"),
    "quotation": ("<blockquote><p>{}</p></blockquote>", "<blockquote>{}</blockquote>"),
    "author": ("<div>{}</div>", "<b>{}</b> ", "<p><a>{}</a></p>", "<h4>{}</h4>", ""),
    "comment": ("<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "{}"),
}

# Private-use character that marks article blocks. It is removed once the page is split into blocks.
_LABEL_MARKER = chr(0xE000)
_FALLBACK_TEXT = "Plain words stand in here when the sampled pages have no text at all."


def self_labelled(blocks: list[Block]) -> LabelledPage | None:
    """Label blocks whose markup is unambiguous, or return None if it identifies no article.

    The first paragraph that is only in the content region, and its sibling paragraphs, are main
    text. Blocks in any other region, or in none, are boilerplate. The remaining content blocks and
    other ``<h1>`` headings are left unlabelled.
    """
    content_elements = (
        block.element.box for block in blocks if block.element.regions == ("content",)
    )
    if (
        first_paragraph := next(
            (element for element in content_elements if element.tag == "p"), None
        )
    ) is None:
        return None

    def get_label(block: Block) -> float:
        element = block.element.box
        regions = block.element.regions
        if regions == ("content",):
            is_prose = element.tag in ("h1", "p") and not (
                block.link_words or element.names
            )
            return (
                1.0
                if is_prose and element.container is first_paragraph.container
                else math.nan
            )
        return math.nan if element.tag == "h1" else 0.0

    return blocks, [get_label(block) for block in blocks]


class SyntheticPageGenerator:
    """Generate pages with random layouts, using ``paragraphs`` for both article and boilerplate text."""

    def __init__(self, paragraphs: Sequence[str], seed: int):
        self._random = random.Random(seed)
        text = html.escape(" ".join(paragraphs).replace(_LABEL_MARKER, ""))
        self._words = text.split() or _FALLBACK_TEXT.split()
        self._naming = self._tagging = 0.0

    def page(self) -> LabelledPage:
        self._naming = self._random.choice((0.0, 0.0, 0.6, 1.0, 1.0))
        self._tagging = self._random.choice((0.0, 0.5, 1.0))
        blocks = split_blocks(self._body())
        labels = [float(_LABEL_MARKER in block.text) for block in blocks]
        for block in blocks:
            block.text = block.text.replace(_LABEL_MARKER, "")
        return blocks, labels

    def _body(self) -> str:
        if self._chance(0.12):
            return self._old_fashioned_body()
        extra_builders = (self._notice, self._advert, self._form)
        top = self._some(0.7, self._masthead, self._menu) + self._some(
            0.25, *extra_builders
        )
        below_article = self._some(
            0.35, self._tools, self._sidebar, self._advert, self._comments
        )
        main_column = (
            self._region("content", self._article())
            + below_article
            + self._some(0.3, self._comments)
        )
        main_column = (
            self._region("content", main_column, "main")
            if self._chance(0.4)
            else main_column
        )
        columns = [
            self._some(0.3, self._sidebar),
            main_column,
            self._some(0.45, self._sidebar),
        ]
        bottom = self._some(0.2, *extra_builders) + self._some(0.9, self._footer)
        if self._chance(0.15):
            rows = ([top], columns, [bottom])
            return self._table(
                ["".join(f"<td>{cell}</td>" for cell in row) for row in rows]
            )
        middle = (
            f"<div>{''.join(columns)}</div>" if self._chance(0.4) else "".join(columns)
        )
        page = top + middle + bottom + self._some(0.15, self._notice)
        # Real sites sometimes wrap the whole page in a form, or in a div named after another region.
        wrappers = (
            "<form>{}</form>",
            '<div class="sidebar-left">{}</div>',
            "<div>{}</div>",
            "{}",
        )
        return self._random.choices(wrappers, (1, 1, 6, 12))[0].format(page)

    def _old_fashioned_body(self) -> str:
        """Generate a legacy layout with the article directly in the body or in a table cell."""
        top = self._some(0.8, lambda: self._links("menu") + "<hr>", self._masthead)
        small_print = f"<hr>{self._shape('small print').format(self._phrase('footer'))}"
        bottom = self._random.choice((small_print, self._footer()))
        if self._chance(0.5):
            return top + self._article() + bottom
        cells = [self._links("menu"), self._article(), self._some(0.5, self._sidebar)]
        return self._table([f"<td>{top}", "<td>" + "<td>".join(cells), f"<td>{bottom}"])

    def _article(self) -> str:
        template = self._random.choices(
            ("<p>{}</p>", "<div>{}</div>", "{}<br><br>"), (12, 2, 2)
        )[0]
        num_paragraphs = self._random.choice((1, 1, 2, 3, 4, 6, 9, 14, 22))
        parts = [
            template.format(self._prose(_LABEL_MARKER)) + self._insert()
            for _ in range(num_paragraphs)
        ]
        if self._chance(0.1):
            parts = [
                f"<section>{''.join(batch)}</section>" for batch in batched(parts, 3)
            ]
        body = "".join(parts)
        body = self._region("content", body, "div") if self._chance(0.3) else body
        heading_tag = self._random.choices(("h1", "h2"), (6, 1))[0]
        header = (
            f"<{heading_tag}>{_LABEL_MARKER}{self._text(1, 12)}</{heading_tag}>"
            if self._chance(0.9)
            else ""
        )
        if self._chance(0.2 * self._naming):
            header += self._named("tools", self._phrase("tools"))
        if self._chance(0.3 * self._tagging * self._naming):
            header = f"<header>{header}</header>"
        footer = self._some(
            0.1 * self._naming**4, self._tools, self._comments, self._footer
        )
        return header + body + footer

    def _insert(self) -> str:
        """Generate the HTML after a paragraph: usually empty, otherwise article content or boilerplate."""

        def build_content(template: str, max_words: int, max_count: int = 1) -> str:
            return self._several(
                1,
                max_count,
                lambda: template.format(_LABEL_MARKER + self._text(1, max_words)),
            )

        def build_boilerplate() -> str:
            region = self._random.choice(
                ("advert", "advert", "form", "notice", "sidebar", "tools")
            )
            if self._naming:
                return self._named(
                    region, self._random.choice((self._line, self._phrase))(region)
                )
            return f"<div>{self._links(region)}</div>"

        builders = (
            lambda: build_content(self._shape("heading"), 8),
            lambda: self._shape("list").format(build_content("<li>{}</li>", 16, 5)),
            lambda: build_content(self._shape("code"), 30),
            lambda: build_content(self._shape("quotation"), 40),
            lambda: build_content(
                "<figure><img><figcaption>{}</figcaption></figure>", 12
            ),
            lambda: self._table([build_content("<td>{}</td>", 4, 3) for _ in range(2)]),
            build_boilerplate,
            str,
        )
        return self._random.choices(builders, (5, 3, 1, 2, 1, 1, 5, 36))[0]()

    def _masthead(self) -> str:
        extra_html = self._some(0.4, lambda: self._line("header"), self._menu)
        if self._chance(0.3 * self._naming):
            return self._named("header", f"<h1>{self._text(1, 4)}</h1>{extra_html}")
        return self._region(
            "header", self._shape("site title").format(self._text(1, 4)) + extra_html
        )

    def _menu(self) -> str:
        return self._region("menu", self._links("menu"))

    def _tools(self) -> str:
        return self._region("tools", self._links("tools"))

    def _notice(self) -> str:
        return self._region(
            "notice", self._line("notice") + self._some(0.4, lambda: "<a>OK</a>")
        )

    def _advert(self) -> str:
        return self._region("advert", self._line("advert"))

    def _form(self) -> str:
        labels = self._several(
            0, 2, lambda: f"<label>{self._phrase('form', 3)} <input></label>"
        )
        return f"<form>{self._line('form')}{labels}</form>"

    def _sidebar(self) -> str:
        def build_widget() -> str:
            teaser = f"<h4><a>{self._text(2, 8)}</a></h4><p>{self._text(5, 40)}</p>"
            body = self._random.choice(
                (self._links("sidebar", 8), self._line("sidebar"), teaser)
            )
            return self._some(0.7, lambda: self._heading("sidebar")) + body

        return self._region("sidebar", self._several(1, 3, build_widget))

    def _comments(self) -> str:
        author_template, body_template = self._shape("author"), self._shape("comment")
        body_template = (
            f'<div class="content">{body_template}</div>'
            if self._chance(0.2 * self._naming)
            else body_template
        )
        reply_link = self._some(0.4, lambda: "<div><a>Reply</a></div>")
        tag = self._random.choice(
            ("div", "div", "li", "article" if self._naming == 1 else "div")
        )
        class_attr = ' class="comment"' if self._chance(0.7 * self._naming) else ""

        def build_comment() -> str:
            content = author_template.format(
                self._phrase("comments", 3)
            ) + body_template.format(self._prose())
            return f"<{tag}{class_attr}>{content}{reply_link}</{tag}>"

        thread = self._several(1, 6, build_comment)
        thread = f"<ol>{thread}</ol>" if tag == "li" else thread
        heading = self._some(0.7, lambda: self._heading("comments"))
        return self._region(
            "comments", heading + thread + self._some(0.2, self._form), "section"
        )

    def _footer(self) -> str:
        links = self._some(0.5, lambda: self._links("menu"))
        return self._region(
            "footer", links + self._several(1, 2, lambda: self._line("footer"))
        )

    def _region(self, region: str, content: str, tag: str | None = None) -> str:
        if self._chance(self._naming):
            return self._named(region, content, tag)
        return f"<div>{content}</div>"

    def _named(self, region: str, content: str, tag: str | None = None) -> str:
        tag = (
            (tag or REGION_TAGS.get(region, "div"))
            if self._chance(self._tagging)
            else "div"
        )
        keywords = REGION_KEYWORDS[region].split()
        class_name = (
            ""
            if tag in keywords and self._chance(0.7)
            else self._random.choice(keywords)
        )
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def _links(self, region: str, max_words: int = 2) -> str:
        template = self._shape("link")
        links = self._several(
            2, 6, lambda: template.format(self._phrase(region, max_words))
        )
        return f"<ul>{links}</ul>" if template.startswith("<li>") else links

    def _heading(self, region: str) -> str:
        return self._shape("heading").format(self._phrase(region, 4))

    def _line(self, region: str) -> str:
        return self._shape("line").format(
            self._phrase(region, self._random.choice((12, 25, 60)))
        )

    def _phrase(self, region: str, max_words: int = 12) -> str:
        if self._chance(0.3):
            return self._random.choice(REGION_PHRASES[region].split("|"))
        return self._text(1, max_words)

    def _prose(self, marker: str = "") -> str:
        text = marker + self._text(1, self._random.choice((6, 30, 60, 120)))
        if self._chance(0.15):
            text += f" <a>{self._text(1, 4)}</a> {self._text(4, 30)}"
        text += "." if self._chance(0.85) else ""
        return f"<b>{text}</b>" if self._chance(0.08) else text

    def _text(self, min_words: int, max_words: int) -> str:
        num_words = self._random.randint(min_words, max_words)
        start = self._random.randrange(len(self._words))
        text = " ".join(
            self._words[(start + offset) % len(self._words)]
            for offset in range(num_words)
        )
        return text + "." if num_words > 4 and self._chance(0.5) else text

    @staticmethod
    def _table(rows: Sequence[str]) -> str:
        return f"<table>{''.join(f'<tr>{row}</tr>' for row in rows)}</table>"

    def _shape(self, component: str) -> str:
        return self._random.choice(HTML_TEMPLATES[component])

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _several(
        self, min_count: int, max_count: int, builder: Callable[[], str]
    ) -> str:
        return "".join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        """Call each builder with the given probability, in random order, and concatenate the HTML."""
        shuffled = self._random.sample(builders, len(builders))
        return "".join(builder() for builder in shuffled if self._chance(probability))

"""Synthetic labelled pages in common layouts, used to bootstrap the extractor without real training data.

Layouts are randomly sampled and populated with filler text. Each page marks its components with semantic tags, with
class names, or not at all, so that a model learns to use these hints without depending on them.
"""

from __future__ import annotations

from collections.abc import Callable
from random import Random

# Maps each page component to its semantic tags and commonly used class names.
_PAGE_COMPONENTS = {
    "advert": (
        ["div", "aside"],
        ["ad", "ad-slot", "advertisement", "promo", "sponsored-content"],
    ),
    "article": (
        ["article", "article", "main"],
        ["content", "post", "entry-content", "story", "post has-comments"],
    ),
    "body": (
        ["div", "section"],
        ["article-body", "post-text", "entry-content", "section"],
    ),
    "comment": (["article", "div", "li"], ["comment", "comment-body", "reply", "item"]),
    "comments": (
        ["section", "div"],
        ["comments", "comment-list", "discussion", "post-comments"],
    ),
    "footer": (["footer"], ["footer", "site-footer", "legal", "bottom"]),
    "form": (["form"], ["newsletter", "signup", "search"]),
    "header": (["header"], ["header", "site-header", "masthead", "top"]),
    "headline": (["header", "div"], ["entry-header", "post-title", "headline"]),
    "menu": (["nav"], ["menu", "main-nav", "breadcrumbs", "related", "share", "tags"]),
    "notice": (["div", "dialog", "p"], ["cookie-notice", "consent", "banner", "alert"]),
    "sidebar": (["aside"], ["sidebar", "widget", "related-posts", "rail"]),
    "wrapper": (
        ["div", "main", "section"],
        ["page", "container", "row", "main", "content", "layout with-sidebar"],
    ),
}
_FILLER_WORDS = "an the of river stone window and morning is paper garden to travels yellow in quietly market".split()


def generate_synthetic_pages(n_pages: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate `n_pages` random (HTML, main text) pairs."""
    rng = Random(seed)
    return [_LayoutGenerator(rng).page() for _ in range(n_pages)]


class _LayoutGenerator:
    def __init__(self, rng: Random) -> None:
        self._random = rng
        self._uses_tags = rng.random() < 0.5
        self._uses_names = rng.random() < 0.7
        self._longest_paragraph = rng.choice([15, 50, 120])
        self._paragraph_tag = "p" if rng.random() < 0.9 else "div"
        self._wraps_paragraphs = rng.random() < 0.1
        self._is_table = rng.random() < 0.12
        self._main_blocks: list[str] = []

    def page(self) -> tuple[str, str]:
        center = (
            self._some(0.2, self._menu, self._advert)
            + self._article()
            + self._some(0.4, self._comments, self._menu)
        )
        left, right = self._some(0.2, self._sidebar, self._menu), self._some(
            0.4, self._sidebar, self._advert
        )
        top = self._some(0.5, self._notice, self._header, self._menu, self._advert)
        bottom = self._some(0.2, self._form, self._notice) + self._some(
            0.9, self._footer
        )
        if self._is_table:
            top, left, right, bottom = (
                region + self._some(0.5, self._aside)
                for region in (top, left, right, bottom)
            )
            body = f"<table><tr><td>{top}<tr><td>{left}<td>{center}<td>{right}<tr><td>{bottom}</table>"
        else:
            body = self._wrapped(
                top + self._wrapped(left + self._wrapped(center) + right) + bottom
            )
        return f"<body>{body}</body>", "\n\n".join(self._main_blocks)

    def _article(self) -> str:
        headline = self._some(
            0.92, lambda: self._main("h1" if self._chance(0.88) else "h2", 10)
        )
        if headline and self._chance(0.15):
            headline = self._part("headline", headline)
        if self._chance(0.7):
            body = self._passage(self._random.choice([1, 2, 4, 8, 14]))
        else:
            body = self._repeated(
                1,
                4,
                lambda: self._part("body", self._passage(self._random.randint(1, 5))),
            )
        inner_html = (
            headline + body + self._some(0.15, self._menu, self._footer, self._comments)
        )
        return (
            inner_html
            if self._chance(0.6 if self._is_table else 0.05)
            else self._part("article", inner_html)
        )

    def _passage(self, n_paragraphs: int) -> str:
        def generate_paragraph() -> str:
            text = self._main(
                self._paragraph_tag, self._longest_paragraph if self._chance(0.8) else 4
            )
            block = f"<div>{text}</div>" if self._wraps_paragraphs else text
            return (
                block
                + self._some(0.15, self._feature)
                + self._some(0.1, self._interruption)
            )

        return self._repeated(n_paragraphs, n_paragraphs, generate_paragraph)

    def _interruption(self) -> str:
        """Generate in-article boilerplate. Unmarked prose is excluded, as it is indistinguishable from a paragraph."""
        generators = [self._form, self._menu, lambda: f"<p>{self._link(10)}</p>"]
        if self._uses_names:
            generators += [
                self._advert,
                self._sidebar,
                lambda: f'<p class="promo">{self._aside()}</p>',
            ]
        return self._random.choice([*generators, *[self._sidebar] * self._uses_tags])()

    def _feature(self) -> str:
        """Generate a non-paragraph article element, such as a subheading, list, table or figure."""
        tag = self._random.choice(
            ["h2", "h2", "h3", "pre", "blockquote", "ul", "ol", "dl", "table", "figure"]
        )
        if tag == "table":
            inner_html = self._repeated(
                1,
                3,
                lambda: f"<tr>{self._repeated(2, 3, lambda: self._main('td', 5))}</tr>",
            )
        elif tag == "dl":
            inner_html = self._repeated(
                1, 2, lambda: self._main("dt", 3) + self._main("dd", 20)
            )
        elif tag in ("ul", "ol"):
            inner_html = self._repeated(
                1, 5, lambda: self._main("li", self._random.choice([4, 15, 50]))
            )
        elif tag == "figure" or (tag == "blockquote" and self._chance(0.5)):
            inner_html = self._main("figcaption" if tag == "figure" else "p", 25)
        else:
            return self._main(tag, 8 if tag.startswith("h") else 50)
        return f"<{tag}>{inner_html}</{tag}>"

    def _main(self, tag: str, max_words: int) -> str:
        text = self._words(max_words)
        link = self._words(4) if len(text) > 30 and self._chance(0.2) else ""
        self._main_blocks.append(f"{text} {link}".strip())
        return f'<{tag}>{text} <a href="#">{link}</a></{tag}>'

    def _header(self) -> str:
        tag = self._random.choice(["div", "div", "p", "h1"])
        site_name = self._link(3) if self._chance(0.7) else self._words(3)
        return self._part(
            "header",
            f"<{tag}>{site_name}</{tag}>"
            + self._some(0.5, lambda: self._line(12), self._menu),
        )

    def _menu(self) -> str:
        max_words = self._random.choice([1, 2, 9])
        if self._chance(0.3):
            return self._part(
                "menu", self._repeated(2, 6, lambda: f"{self._link(max_words)} | ")
            )
        items = self._repeated(1, 5, lambda: f"<li>{self._link(max_words)}</li>")
        return self._part("menu", f"{self._some(0.2, self._title)}<ul>{items}</ul>")

    def _sidebar(self) -> str:
        teasers = self._repeated(
            0,
            2,
            lambda: self._some(0.5, lambda: f"<h4>{self._link(8)}</h4>")
            + self._line(80),
        )
        return self._part(
            "sidebar",
            self._some(0.6, self._title) + teasers + self._some(0.6, self._menu),
        )

    def _comments(self) -> str:
        def generate_comment() -> str:
            author = self._some(
                0.5,
                lambda: f"<div>{self._link(2) if self._chance(0.5) else self._words(3)}</div>",
            )
            return self._part(
                "comment", author + self._repeated(1, 2, lambda: self._line(70))
            )

        thread = self._repeated(
            1,
            5,
            (
                generate_comment
                if self._chance(0.6)
                else lambda: f"<p>{self._aside()}</p>"
            ),
        )
        return self._part(
            "comments",
            self._some(0.5, self._title) + thread + self._some(0.2, self._form),
        )

    def _advert(self) -> str:
        return self._part(
            "advert", self._line(60) + self._some(0.4, lambda: self._link(5))
        )

    def _notice(self) -> str:
        actions = self._some(0.5, lambda: "<button>ok</button>", lambda: self._link(2))
        return self._part("notice", self._aside() + actions)

    def _form(self) -> str:
        return self._part(
            "form",
            f"{self._some(0.5, self._title)}{self._line(15)}<input><button>go</button>",
        )

    def _footer(self) -> str:
        legal_text = self._some(
            0.7, lambda: f"<p>&copy; {self._words(15)}</p>", lambda: self._line(30)
        )
        return self._part("footer", self._some(0.4, self._menu) + legal_text)

    def _wrapped(self, inner_html: str) -> str:
        return self._part("wrapper", inner_html) if self._chance(0.35) else inner_html

    def _part(self, component: str, inner_html: str) -> str:
        tags, class_names = _PAGE_COMPONENTS[component]
        tag = self._random.choice(tags) if self._uses_tags else "div"
        css_class = (
            self._random.choice(class_names)
            if self._uses_names
            else f"x{list(_PAGE_COMPONENTS).index(component)}"
        )
        omit_class = tag not in ("div", "section", "p") and self._chance(0.6)
        return (
            f"<{tag}>{inner_html}</{tag}>"
            if omit_class
            else f'<{tag} class="{css_class}">{inner_html}</{tag}>'
        )

    def _aside(self) -> str:
        """Generate boilerplate prose, which can be longer than the article's paragraphs."""
        return self._words(self._random.choice([20, 120]))

    def _title(self) -> str:
        tag = self._random.choice(["h2", "h3", "h4"])
        return f"<{tag}>{self._words(3)}</{tag}>"

    def _line(self, max_words: int) -> str:
        return (
            f"<p>{self._words(max_words)}</p>"
            if self._chance(0.7)
            else f" {self._words(max_words)} "
        )

    def _link(self, max_words: int) -> str:
        return f'<a href="#">{self._words(max_words)}</a>'

    def _words(self, max_words: int) -> str:
        """Generate filler text ending in a random number, so duplicate blocks within a page are unlikely."""
        words = self._random.choices(_FILLER_WORDS, k=self._random.randrange(max_words))
        return " ".join([*words, str(self._random.randrange(100_000))])

    def _some(self, probability: float, *generators: Callable[[], str]) -> str:
        return "".join(
            generate() for generate in generators if self._chance(probability)
        )

    def _repeated(
        self, min_count: int, max_count: int, generate: Callable[[], str]
    ) -> str:
        return "".join(
            generate() for _ in range(self._random.randint(min_count, max_count))
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

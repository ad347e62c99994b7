"""Generate synthetic HTML pages with known main text, to train the extractor on layouts that are unlabeled in a crawl.

The text is random. Only the structure matters: the position, markup and contents of the boilerplate.
"""

from __future__ import annotations

from random import Random

# Semantic tags and typical class names for each section role.
_SECTION_MARKUP = {
    "menu": (
        "nav",
        "menu navbar main-nav site-navigation breadcrumbs post-tags pagination",
    ),
    "header": ("header", "header site-header masthead topbar"),
    "footer": ("footer", "footer site-footer page-foot copyright entry-footer"),
    "side": ("aside", "sidebar widget-area right-rail related-posts more-stories"),
    "notice": ("dialog aside", "cookie-banner notice consent modal alert"),
    "advert": ("aside", "ad ad-slot advert sponsored promo text-ad"),
    "action": ("form", "newsletter share-bar subscribe-box search"),
    "comments": ("aside", "comments comment-list discussion post-comments"),
    "article": (
        "article article article main",
        "post article-body entry-content story content main",
    ),
}
# Probabilities that a section uses a semantic tag and, failing that, a descriptive class or id.
_MARKUP_PROBABILITIES = (
    (0.9, 1),
    (0.5, 1),
    (0.5, 1),
    (0, 1),
    (0.4, 0.7),
    (0.8, 0),
    (0, 0),
)
_WRAPPER_NAMES = "page wrapper container row layout has-sidebar content-sidebar-wrap site-content nav-closed".split()
# Boilerplate keywords that also appear in the ids and classes of main content.
_MISLEADING_WORDS = "alert banner comment cookie discussion head legal menu more related response search share side social"
_SYLLABLES = "ba de ki lo mu ran sen tor vel on is at".split()


class _SyntheticPage:
    """A random page whose sections are identified by semantic tags, class or id names, a mix of both, or neither."""

    def __init__(self, seed: int):
        self._random, self.lines = Random(seed), []
        self._by_element, self._by_name = self._random.choice(_MARKUP_PROBABILITIES)
        self._paragraph_words = self._random.choice([4, 15, 40, 60, 120, 300])
        self._inline_share = self._random.choice([0, 0.2, 0.8])
        self._paragraph_tag = self._random.choice(["p"] * 6 + ["div", "div", "br"])
        self._misleading_share = self._random.choice([0, 0, 0.1, 0.4])

    def _maybe(self, probability: float) -> bool:
        return self._random.random() < probability

    def _times(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))

    def _words(self, min_words: int, max_words: int) -> str:
        syllables = iter(
            self._random.choices(
                _SYLLABLES, k=2 * len(self._times(min_words, max_words))
            )
        )
        return " ".join(map("".join, zip(syllables, syllables)))

    def _prose(self, approx_words: int) -> str:
        sentence_range = range(1 + int(self._random.expovariate(9 / approx_words)))
        sentences = (
            self._words(1, self._random.choice([3, 16, 16])) for _ in sentence_range
        )
        return " ".join(
            sentence + self._random.choice([*"....,?", "", "!!"])
            for sentence in sentences
        )

    def _compound(self, word: str) -> str:
        return "-".join(self._random.sample([word, self._words(1, 1)], 2))

    def _misleading(self, attribute: str, alone: float = 0) -> str:
        """Occasionally return an attribute containing a boilerplate keyword, usually as part of a longer name."""
        if not self._maybe(self._misleading_share):
            return ""
        word = self._random.choice(_MISLEADING_WORDS.split())
        name = (
            word
            if self._maybe(alone)
            else self._compound("ad" if self._maybe(0.05) else word)
        )
        return f' {attribute}="{name}"'

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _links(self, max_words: int = 2) -> str:
        links = [self._link(max_words) for _ in self._times(2, 8)]
        return (
            "<ul><li>" + "</li><li>".join(links) + "</li></ul>"
            if self._maybe(0.7)
            else " | ".join(links)
        )

    def _blurb(self, approx_words: int) -> str:
        text = self._prose(approx_words) + (
            f" {self._link()}" if self._maybe(0.4) else ""
        )
        return f"<p>{text}</p>" if self._maybe(0.5) else text

    def _part(self, role: str, content: str) -> str:
        tag, name = (
            self._random.choice(options.split()) for options in _SECTION_MARKUP[role]
        )
        if self._maybe(self._by_element) and (
            role not in ("comments", "advert") or self._maybe(0.2)
        ):
            return f"<{tag}>{content}</{tag}>"
        name = self._compound(name) if self._maybe(0.2) else name
        attribute = "id" if self._maybe(0.2) else "class"
        return f'<div {attribute}="{name if self._maybe(self._by_name) else "x"}">{content}</div>'

    def _frame(self, content: str) -> str:
        for _ in self._times(0, 2) if self._maybe(0.6) else ():
            content = f'<div class="{self._random.choice(_WRAPPER_NAMES) if self._by_name else "x"}">{content}</div>'
        return content

    def _comments(self) -> str:
        tag = self._random.choice(
            ["div", "li", "article" if self._by_element else "div"]
        )
        class_name = (
            self._random.choice(["comment", "x", "text"]) if self._by_name else "x"
        )
        byline = self._random.choice(["<div>{}</div>", "<h4>{}</h4>", "{} ", ""])
        approx_words = self._random.choice([10, 30, 90])
        make_author = self._link if self._maybe(0.6) else lambda: self._words(1, 3)
        return "".join(
            f'<{tag} class="{class_name}">{byline.format(make_author())}<p>{self._prose(approx_words)}</p></{tag}>'
            for _ in self._times(1, 7)
        )

    def _furniture(self, role: str) -> str:
        heading = f"<h3>{self._words(1, 3)}</h3>" if self._maybe(0.6) else ""
        match role:
            case "menu":
                content = self._links()
            case "header":
                title = self._random.choice(["<h1>{}</h1>", "<div>{}</div>", "{}"])
                content = title.format(
                    self._link() if self._maybe(0.4) else self._words(1, 3)
                ) + self._some(menu=0.6)
                content += self._blurb(5) if self._maybe(0.3) else ""
            case "side":
                teasers = "".join(
                    f"<div><h4>{self._link(8)}</h4>{self._blurb(15)}</div>"
                    for _ in self._times(1, 4)
                )
                teasers = (
                    teasers.replace("div>", "article>")
                    if self._maybe(self._by_element / 2)
                    else teasers
                )
                variants = [
                    self._links(8),
                    teasers,
                    self._blurb(50) + self._links(),
                    self._blurb(60),
                ]
                content = heading + self._random.choice(variants)
            case "action":
                controls = f"<label>{self._words(1, 3)}</label><input><button>{self._words(1, 2)}</button>"
                content = self._blurb(12) if self._maybe(0.6) else ""
                content += controls if self._maybe(0.7) else self._links(1)
            case "comments":
                content = heading + self._comments() + self._some(action=0.3)
            case "notice":
                content = self._blurb(25) + (
                    f"<button>{self._words(1, 2)}</button>" if self._maybe(0.6) else ""
                )
            case _:
                content = self._blurb(14) + (
                    self._links() if role == "footer" and self._maybe(0.5) else ""
                )
        return self._part(role, content)

    def _some(self, **probabilities: float) -> str:
        return "".join(
            self._furniture(role)
            for role, probability in probabilities.items()
            if self._maybe(probability)
        )

    def _line(self, tag: str, text: str) -> str:
        # Only main text is capitalized, so it can never match a boilerplate line.
        self.lines.append(text := text.capitalize())
        words = text.split()
        class_attr = self._misleading("class", alone=0.3)
        if len(words) > 2 and (class_attr or self._maybe(self._inline_share)):
            inline = self._random.choice(["a", "a", "b", "em", "span"])
            start = self._random.randrange(len(words) - 2)
            stop = min(
                start + self._random.choice([1, 1, 3, 7]), len(words) - 1 - (start == 0)
            )
            words[start], words[stop] = (
                f"<{inline}{class_attr}>{words[start]}",
                f"{words[stop]}</{inline}>",
            )
        elif self._by_name and self._maybe(0.02):
            words.insert(1, f'<span class="ad">{self._words(2, 8)}</span>')
        id_attr = self._misleading("id", alone=0.3) if tag in ("h1", "h2") else ""
        return (
            " ".join(words) + "<br>"
            if tag == "br"
            else f"<{tag}{id_attr}>{' '.join(words)}</{tag}>"
        )

    def _anchored_section(self) -> str:
        """Occasionally return a section with a misleading id, mimicking an anchor generated from its heading."""
        if not (id_attr := self._misleading("id")):
            return ""
        paragraphs = (
            self._line(self._paragraph_tag, self._prose(self._paragraph_words))
            for _ in self._times(1, 4)
        )
        return f"<section{id_attr}>{self._line('h2', self._words(1, 4))}{''.join(paragraphs)}</section>"

    def _body_block(self) -> str:
        weights = {
            "text": 40,
            "h2": 4,
            "ul": 2,
            "table": 1,
            "blockquote": 2,
            "pre": 1,
            "inset": 4,
        }
        match self._random.choices(list(weights), weights.values())[0]:
            case "h2":
                return self._line("h2", self._words(1, 8))
            case "ul":
                return f"<ul>{''.join(self._line('li', self._prose(5)) for _ in self._times(1, 5))}</ul>"
            case "table":
                rows = (
                    "".join(self._line("td", self._words(1, 4)) for _ in range(2))
                    for _ in self._times(1, 3)
                )
                return f"<table><tr>{'<tr>'.join(rows)}</table>"
            # Without identifying markup, boilerplate between paragraphs is indistinguishable from main text.
            case "inset" if self._by_name == 1:
                return self._furniture(
                    self._random.choice(
                        ["advert", "advert", "side", "action", "notice"]
                    )
                )
            case "inset" if self._by_name:
                return f'<a class="{self._random.choice(["share", "comments", "more"])}">{self._words(1, 3)}</a><br>'
            case "text" | "inset":
                return self._line(
                    self._paragraph_tag, self._prose(self._paragraph_words)
                )
            case tag:
                return f"<{tag}>{self._line(self._random.choice(['p', 'br']), self._prose(20))}</{tag}>"

    def _article(self) -> str:
        headline = (
            self._line("h1" if self._maybe(0.9) else "h2", self._prose(1))
            if self._maybe(0.8)
            else ""
        )
        headline = self._part("header", headline) if self._maybe(0.15) else headline
        sections = [
            "".join(
                self._body_block()
                for _ in self._times(0, self._random.choice([0, 3, 8, 24]))
            )
            + self._anchored_section()
            for _ in self._times(1, 3)
        ]
        sections[0] = (
            self._line(self._paragraph_tag, self._prose(self._paragraph_words))
            + sections[0]
        )
        body = "".join(
            map("<section>{}</section>".format, sections)
            if self._maybe(0.15)
            else sections
        )
        if self._maybe(0.25):
            body = (
                f'<div class="{"entry-content" if self._by_name else "x"}">{body}</div>'
            )
        if self._maybe(0.06):
            return headline + self._part("article", body)
        if self._maybe(0.1) and self._by_name == 1:
            return headline + body
        if self._maybe(0.08) and self._by_name == 1:
            parts = (
                f'<div class="story">{part}</div>'
                for part in (headline + sections[0], *sections[1:])
            )
            return self._furniture("advert").join(parts)
        trailing_boilerplate = self._some(
            action=0.15, menu=0.1, side=0.1, footer=0.1, comments=0.12
        )
        return self._part(
            "article", self._some(menu=0.08) + headline + body + trailing_boilerplate
        )

    def compose(self) -> str:
        """Generate the page's HTML and record its main text in ``lines``."""
        if self._maybe(0.03):
            return self._article()
        main_column = (
            self._some(menu=0.15, advert=0.2)
            + self._article()
            + self._some(advert=0.15, side=0.2, comments=0.35)
        )
        main_column = (
            f"<main>{main_column}</main>"
            if self._maybe(self._by_element / 2)
            else self._frame(main_column)
        )
        columns = self._some(side=0.2), main_column, self._some(side=0.35)
        table = f"<table><tr><td>{'<td>'.join(columns)}</table>"
        middle = table if self._maybe(0.08) else self._frame("".join(columns))
        top = self._some(notice=0.25, header=0.6, menu=0.6, advert=0.3)
        page = self._frame(
            top + middle + self._some(action=0.15, footer=0.9, notice=0.2)
        )
        return f"<html><body>{f'<form>{page}</form>' if self._maybe(0.03) else page}</body></html>"


def example_page(seed: int) -> tuple[str, str]:
    """Return the HTML and main text of a random page. The text lines are not necessarily in document order."""
    page = _SyntheticPage(seed)
    return page.compose(), "\n".join(page.lines)

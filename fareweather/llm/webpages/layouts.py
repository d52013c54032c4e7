"""Synthetic training pages with ground-truth main text.

A crawl covers a limited set of layouts and provides labels only where the markup is clean. These
pages surround an article with every kind of boilerplate, using semantic tags, descriptive class
names or no hints at all, so that the model also learns from density and position.
"""

from __future__ import annotations

from collections.abc import Iterator
from random import Random
from string import ascii_lowercase

from fareweather.llm.webpages.dom import ROLE_TAGS, ROLE_TOKENS, Role

_GENERIC_CLASS_NAMES = "box row col wrap inner block item panel grid".split()


def composed_pages(count: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield ``(html, main_text)`` pairs for synthetic pages, deterministically for a given seed."""
    rng = Random(seed)
    vocabulary = [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9))) for _ in range(5000)
    ]
    for _ in range(count):
        builder = _SyntheticPageBuilder(rng, vocabulary)
        yield builder.html(), "\n\n".join(builder.main_blocks)


class _SyntheticPageBuilder:
    def __init__(self, rng: Random, vocabulary: list[str]) -> None:
        self.main_blocks: list[str] = []
        self._random, self._words = rng, vocabulary
        self._semantic = rng.choice((0, 0.5, 1))
        self._named = rng.choice((0, 0.8, 1, 1, 1))
        self._article_marked = rng.random() < 0.8

    def html(self) -> str:
        """Generate the HTML for an article surrounded by boilerplate."""
        top = self._some(0.6, Role.NOTICE, Role.HEADER, Role.MENU, Role.ADVERT)
        middle = self._some(0.15, Role.MENU, Role.SIDEBAR, Role.FORM) + self._article()
        middle += self._some(0.4, Role.ADVERT, Role.COMMENTS, Role.FORM, Role.SIDEBAR)
        if self._chance(0.5):
            use_content_role = self._chance(0.4)
            middle = (
                self._marked(Role.CONTENT, middle)
                if use_content_role
                else self._plain(middle)
            )
        body = (
            top + middle + self._some(0.85, Role.FOOTER) + self._some(0.2, Role.NOTICE)
        )
        # Some sites wrap the whole page in a form, or use a misleading class such as "has-sidebar".
        wrappers = [
            "<form>{}</form>",
            '<div class="has-sidebar">{}</div>',
            "<table><tr><td>{}",
        ]
        return self._random.choice(wrappers + ["{}"] * 9).format(body)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _times(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))

    def _phrase(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._random.choices(
                self._words, k=self._random.randint(min_words, max_words)
            )
        )

    def _sentences(self, max_clauses: int) -> str:
        clauses = (
            self._phrase(1, 16) + self._random.choice("..,")
            for _ in self._times(1, max_clauses)
        )
        return (
            " ".join(clauses)
            if self._chance(0.9)
            else self._phrase(1, 12 * max_clauses)
        )

    def _plain(self, inner_html: str) -> str:
        return f'<div class="{self._random.choice(_GENERIC_CLASS_NAMES)}">{inner_html}</div>'

    def _marked(self, role: Role, inner_html: str, *, always: bool = False) -> str:
        if role is Role.CONTENT and not self._article_marked:
            return self._plain(inner_html)
        tags = [tag for tag, tag_role in ROLE_TAGS.items() if tag_role is role]
        if tags and self._chance(self._semantic):
            return "<{0}>{1}</{0}>".format(self._random.choice(tags), inner_html)
        if always or self._chance(self._named):
            tag = (
                "div"
                if "<" in inner_html
                else self._random.choice(("div", "p", "span"))
            )
            element = f'<{tag} class="{self._random.choice(ROLE_TOKENS[role])}">{inner_html}</{tag}>'
            return f"<div>{element}</div>" if tag == "span" else element
        return self._plain(inner_html)

    def _main(self, tag: str, text: str) -> str:
        self.main_blocks.append(text)
        if self._chance(0.25):
            words = text.split()
            start = self._random.randrange(len(words))
            words[start : start + 4] = [
                f"<a href=/>{' '.join(words[start : start + 4])}</a>"
            ]
            text = " ".join(words)
        return f"<{tag}>{text}</{tag}>"

    def _article(self) -> str:
        header = self._main("h1", self._phrase(1, 12)) if self._chance(0.9) else ""
        if (
            header
            and self._article_marked
            and self._semantic == 1
            and self._chance(0.3)
        ):
            header = f"<header>{header}{f'<p>{self._phrase(2, 6)}</p>' * self._chance(0.5)}</header>"
        blocks = [self._main("p", self._sentences(8))]
        blocks += [
            self._block() for _ in self._times(0, self._random.choice((2, 6, 16)))
        ]
        if self._chance(0.2):
            blocks = [
                f"<section>{''.join(blocks[n : n + 4])}</section>"
                for n in range(0, 20, 4)
            ]
        body = self._plain("".join(blocks)) if self._chance(0.3) else "".join(blocks)
        footer = self._some(
            0.12, Role.SIDEBAR, Role.FOOTER, Role.COMMENTS, Role.FORM, always=True
        )
        return self._marked(Role.CONTENT, header + body + footer)

    def _block(self) -> str:
        kind = self._random.randrange(20)
        if kind < 2:
            return self._main(self._random.choice(("h2", "h3")), self._phrase(1, 8))
        if kind == 2:
            items = "".join(
                self._main("li", self._phrase(1, 14)) for _ in self._times(2, 6)
            )
            return f"<ul>{items}</ul>"
        if kind == 3:
            quote = self._main(
                self._random.choice(("p", "pre", "figcaption")), self._sentences(3)
            )
            return f"<blockquote>{quote}</blockquote>" if self._chance(0.5) else quote
        if kind == 4 and self._chance(0.5):
            cells = (self._main("td", self._phrase(1, 3)) for _ in range(9))
            return "<table><tr>{}{}{}<tr>{}{}{}<tr>{}{}{}</table>".format(*cells)
        if kind == 5:
            return self._some(
                0.3, Role.ADVERT, Role.SIDEBAR, Role.NOTICE, Role.MENU, always=True
            )
        text = self._sentences(self._random.choice((1, 10)))
        return self._main("div" if kind == 6 else "p", text)

    def _some(self, probability: float, *roles: Role, always: bool = False) -> str:
        sampled = [role for role in roles if self._chance(probability)]
        return "".join(
            self._marked(role, self._filling(role), always=always) for role in sampled
        )

    def _links(self, max_words: int) -> str:
        links = [
            f"<a href=/>{self._phrase(1, max_words)}</a>" for _ in self._times(1, 7)
        ]
        if self._chance(0.3):
            return " | ".join(links)
        return f"<ul>{''.join(f'<li>{link}' for link in links)}</ul>"

    def _note(self, max_clauses: int) -> str:
        text = self._sentences(
            max_clauses
        ) + f" <a href=/>{self._phrase(1, 3)}</a>" * self._chance(0.4)
        return f"<p>{text}</p>" if self._chance(0.5) else text

    def _filling(self, role: Role) -> str:
        title = f"<h3>{self._phrase(1, 3)}</h3>" * self._chance(0.6)
        if role is Role.MENU:
            return self._links(2)
        if role is Role.HEADER:
            tag = self._random.choice(("h1", "div", "p"))
            return f"<{tag}>{self._phrase(1, 3)}</{tag}>" + self._links(
                2
            ) * self._chance(0.6)
        if role is Role.FOOTER:
            return self._links(2) * self._chance(0.4) + self._note(2)
        if role is Role.SIDEBAR:
            return title + (self._links(8) if self._chance(0.7) else self._note(4))
        if role is Role.FORM:
            return f"{title}<label>{self._phrase(1, 8)}</label><input>"
        if role is Role.COMMENTS:
            posts = (
                f"<div>{self._phrase(1, 4)}</div>{self._note(5)}"
                for _ in self._times(1, 6)
            )
            return title + "".join(map(self._plain, posts))
        return self._note(2)

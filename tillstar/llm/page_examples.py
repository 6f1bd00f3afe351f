"""Synthetic training pages for the extractor, for use until you have labelled crawl data.

The pages mix the common ways of marking up page sections: semantic HTML5 elements, class names,
and no semantic markup at all.
"""

from collections.abc import Callable
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tillstar.llm.html_blocks import SECTION_KEYWORDS
from tillstar.operators.reshape import create_literal_df

_ELEMENTS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
    "content": "article",
}


def generate_example_pages(spark: SparkSession, num_pages: int = 700) -> DataFrame:
    """Generate ``num_pages`` deterministic pages with ``html`` and ``main_text`` columns."""
    pages = (_PageGenerator(Random(seed)).page() for seed in range(num_pages))
    return create_literal_df(spark, pages, "html string, main_text string")


class _PageGenerator:
    def __init__(self, rng: Random):
        self.random = rng
        self.style = rng.choice(
            ["elements", "elements", "classes", "classes", "mixed", "bare"]
        )
        self.main: list[str] = []

    def page(self) -> tuple[str, str]:
        top = self.around("notice", "header", "menu", "advert", "form", "sidebar")
        middle = self.article() + self.around(
            "comments", "sidebar", "advert", "extras", "form"
        )
        if self.style != "bare" and self.chance(0.4):
            wrappers = ["<main>{}</main>", '<div id="content">{}</div>']
            middle = self.random.choice(wrappers).format(middle)
        bottom = self.around("footer", "notice", "menu", "hidden")
        layouts = [
            "{}{}{}",
            "{}{}{}",
            '<div class="page">{}{}{}</div>',
            "<table><tr><td>{}</td><td>{}</td></tr></table>{}",
            "{1}",
        ]
        body = self.random.choice(layouts).format(top, middle, bottom)
        return f"<html><body>{body}</body></html>", " ".join(self.main)

    def article(self) -> str:
        has_semantic_markup = self.style != "bare"
        section = "content" if self.chance(0.85) else None
        headline = (
            f"<h1>{self.kept(self.words(1, 12))}</h1>" if self.chance(0.85) else ""
        )
        if has_semantic_markup and self.chance(0.3):
            headline = self.wrap("header", headline + self.some("extras"))
        if self.chance(0.08):
            lines = self.several(lambda: f"{self.kept(self.sentences(3))}<br>", 4)
            return headline + self.wrap(section, lines)
        fragments = [self.paragraph()]
        for _ in range(self.random.choice([0, 0, 1, 3, 6, 12])):
            if has_semantic_markup and self.chance(0.15):
                fragments.append(
                    self.some("advert", "sidebar", "form", "notice", "hidden", "menu")
                )
            fragments.append(self.paragraph() if self.chance(0.65) else self.inset())
        if has_semantic_markup and self.chance(0.3):
            fragments.append(self.some("extras", "footer", "comments"))
        if self.chance(0.2):
            return headline + self.wrap(section, "".join(fragments))
        body_template = self.random.choice(
            ["{}", "{}", "<div>{}</div>", "<section>{}</section>"]
        )
        return self.wrap(section, headline + body_template.format("".join(fragments)))

    def paragraph(self) -> str:
        text = self.sentences(self.random.choice([1, 1, 2, 4, 9]))
        if self.style != "bare" and self.chance(0.3):
            phrase = self.words(1, 2)
            text = self.random.choice(
                [phrase, f"{phrase}.", text.replace(" ", " | "), f"© 1 {text}"]
            )
        link = (
            f'<a href="#">{self.kept(self.words(1, 6))}</a> '
            if self.chance(0.2)
            else ""
        )
        tag = self.random.choice(["p", "p", "p", "p", "div"])
        return f"<{tag}>{link}{self.kept(text)}</{tag}>"

    def inset(self) -> str:
        wrapper, item_template, max_items = self.random.choice(
            [
                ("{}", "<h2>{}</h2>", 1),
                ("{}", "<h3>{}</h3>", 1),
                ("{}", "<h4>{}</h4>", 1),
                ("{}", "<pre>{}</pre>", 1),
                ("{}", '<p><a href="#">{}</a></p>', 1),
                ("<blockquote>{}</blockquote>", "<p>{}</p>", 2),
                ("<figure>{}</figure>", "<figcaption>{}</figcaption>", 1),
                ("<ul>{}</ul>", "<li>{}</li>", 5),
                ("<ol>{}</ol>", "<li>{}</li>", 5),
                ("<table><tr>{}</tr></table>", "<td>{}</td>", 4),
            ]
        )
        return wrapper.format(
            self.several(
                lambda: item_template.format(self.kept(self.words(1, 9))), max_items
            )
        )

    def around(self, *sections: str) -> str:
        """Generate sections outside the article, some without a recognisable tag or class name."""
        return self.some(*sections, unnamed=0.2)

    def some(self, *sections: str, unnamed: float = 0) -> str:
        sampled = self.random.sample(
            sections, self.random.randint(0, min(len(sections), 3))
        )
        names = [None if self.chance(unnamed) else section for section in sampled]
        return "".join(map(self.wrap, names, map(self.boilerplate, sampled)))

    def boilerplate(self, section: str) -> str:
        phrase = self.words(1, 4)
        prose = self.sentences(self.random.choice([1, 1, 3, 9]))
        links = self.several(lambda: f'<li><a href="#">{self.words(1, 4)}</a></li>', 5)
        typical_html = {
            "header": self.random.choice(["<h1>{}</h1>", '<a href="/">{}</a>']).format(
                phrase
            ),
            "footer": f"<p>© 2020 {phrase} · {self.words(2, 9)}</p>",
            "form": f"<label>{phrase}</label><input><button>{self.words(1, 2)}</button>",
            "comments": f"<h3>{phrase}</h3>{self.several(self.comment, 4)}",
            "sidebar": f"<h3>{phrase}</h3><ul>{links}</ul>",
            "notice": f"<p>{self.sentences(2)}</p><button>{self.words(1, 2)}</button>",
            "menu": f"<ul>{links}</ul>",
        }.get(section, f'<a href="#">{phrase}</a>')
        prose_variants = [
            prose,
            f"<p>{prose}</p>",
            f"<h2>{phrase}</h2><p>{prose}</p><p>{phrase}.</p>",
        ]
        use_typical = self.chance(0.8 if self.style == "bare" else 0.5)
        return typical_html if use_typical else self.random.choice(prose_variants)

    def comment(self) -> str:
        wrappers = ["<li>{}</li>", "<div>{}</div>"]
        if self.style != "bare":
            wrappers += ["<article>{}</article>", '<div class="content">{}</div>', "{}"]
        text = f"<b>{self.words(1, 2)}</b><p>{self.sentences(self.random.randint(1, 8))}</p>"
        return self.random.choice(wrappers).format(text)

    def wrap(self, section: str | None, inner_html: str) -> str:
        if section == "hidden":
            return f"<div hidden>{inner_html}</div>"
        if self.style == "bare" or section is None:
            return f"<div>{inner_html}</div>"
        use_semantic_tag = self.style == "elements" or (
            self.style == "mixed" and self.chance(0.5)
        )
        if use_semantic_tag and section in _ELEMENTS:
            tag = (
                "main"
                if section == "content" and self.chance(0.2)
                else _ELEMENTS[section]
            )
            return f"<{tag}>{inner_html}</{tag}>"
        tag = self.random.choice(
            ["div", "div", "section"] if "<" in inner_html else ["div", "p"]
        )
        return f'<{tag} class="{self.random.choice(SECTION_KEYWORDS[section].split())}">{inner_html}</{tag}>'

    def kept(self, text: str) -> str:
        self.main.append(text)
        return text

    def several(self, generate_item: Callable[[], str], max_items: int) -> str:
        return "".join(
            generate_item() for _ in range(self.random.randint(1, max_items))
        )

    def sentences(self, count: int) -> str:
        return " ".join(f"{self.words(3, 16)}." for _ in range(count))

    def words(self, min_words: int, max_words: int) -> str:
        lengths = self.random.choices(
            range(2, 9), k=self.random.randint(min_words, max_words)
        )
        alphabet = "aeioulnrstdm2" if self.chance(0.1) else "aeioulnrstdm"
        return " ".join(
            "".join(self.random.choices(alphabet, k=n)) for n in lengths
        ).capitalize()

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

"""Labelled pages for training the content extractor.

The pages are made up: their text is random syllables.  What matters is their
structure, drawn from the ways in which common site templates name and nest
menus, headers, notices, adverts, forms, comments and articles.
"""

from __future__ import annotations

import random

from vaultforge.llm.html_content import AROUND, ARTICLE, FRAME

#: Names that site templates give to the parts around an article, by kind of text in them.
LINK_PARTS = (
    "nav menu navbar navigation main-menu top-menu breadcrumb breadcrumbs pagination pager tabs toolbar "
    "sidebar side aside related related-posts recommended trending popular widget tags tag-cloud categories archive "
    "share social social-links sitemap links skip"
).split()
PROSE_PARTS = (
    "header site-header masthead topbar logo branding footer site-footer page-footer copyright colophon legal disclaimer "
    "cookie cookie-banner consent gdpr notice alert announcement popup modal overlay newsletter subscribe signup promo "
    "ad ads advert advertisement ad-slot banner sponsor sponsored sponsored-content form search search-form login contact-form "
    "comments comment comment-list comment-body reader-comments discussion respond reply replies disqus reviews "
    "author-bio byline meta teaser hidden"
).split()
ARTICLE_PARTS = (
    "article post entry story content main main-content article-body article-content post-body post-content entry-content "
    "story-body page-content body-text text prose single blog-post hentry"
).split()
LINK_TAGS = ["nav", "ul", "div", "div", "aside", "section", "menu"]
PROSE_TAGS = ["div", "div", "header", "footer", "aside", "section", "form", "p"]
ARTICLE_TAGS = ["article", "article", "main", "div", "div", "section"]


class _Writer:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        syllables = "ra lo mi ten sur ka bel no vi dra pe ost an il".split()
        return " ".join(
            "".join(self.random.choices(syllables, k=self.random.randint(1, 4))) for _ in range(self.random.randint(low, high))
        )

    def links(self) -> str:
        return "".join(f'<li><a href="/x">{self.words(1, 3)}</a></li>' for _ in range(self.random.randint(2, 9)))

    def named(self, names: list[str]) -> str:
        name = self.random.choice(names)
        return self.random.choice([f' class="{name}"', f' class="{name}"', f' id="{name}"', ""])

    def around(self) -> str:
        """A part of the page that is not the article."""
        if self.random.random() < 0.5:
            tag = self.random.choice(LINK_TAGS)
            inner = self.links() if tag in ("ul", "menu") else f"<ul>{self.links()}</ul>"
            return f"<{tag}{self.named(LINK_PARTS)}>{inner}</{tag}>"
        tag, name = self.random.choice(PROSE_TAGS), self.random.choice(PROSE_PARTS)
        where = "" if tag in ("header", "footer", "form", "aside") and self.random.random() < 0.6 else f' class="{name}"'
        link = f'<a href="/z">{self.words(1, 4)}</a>'
        if tag == "p":
            return f"<p{where}>{self.words(2, 30)}{self.random.choice(['', link])}</p>"
        inner = [
            self.words(2, 25),
            f"<p>{self.words(2, 40)}</p>",
            f"<h3>{self.words(1, 4)}</h3><p>{self.words(5, 40)}</p>",
            f"<p>{self.words(5, 60)}</p><p>{self.words(5, 60)}</p>",
            f"<div><p>{self.words(4, 50)}</p></div>",
            f"<ul>{self.links()}</ul>",
            f"{link}<p>{self.words(2, 20)}</p>",
            f"<p>{self.words(2, 30)} {link}</p>",
            f"<div>{link}</div><p>{self.words(2, 12)}</p><ul>{self.links()}</ul>",
            f"{link} {self.words(1, 12)} {link}",
        ]
        return f"<{tag}{where}>{self.random.choice(inner)}</{tag}>"

    def paragraph(self) -> str:
        """A part of the article."""
        link = f' <a href="/y">{self.words(1, 3)}</a> ' if self.random.random() < 0.2 else " "
        text = f"{self.words(1, 60)}{link}{self.words(1, 60)}"
        items = "".join(f"<li>{self.words(2, 20)}</li>" for _ in range(self.random.randint(2, 5)))
        rows = "".join(f"<tr><td>{self.words(1, 4)}</td><td>{self.words(1, 4)}</td></tr>" for _ in range(3))
        rare = [f"<h2>{self.words(1, 8)}</h2>", f"<ul>{items}</ul>", f"<ol>{items}</ol>", f"<blockquote><p>{text}</p></blockquote>",
                f"<table>{rows}</table>", f"<pre>{text}</pre>", f"<div>{text}</div>", f"<section><h3>{self.words(1, 6)}</h3><p>{text}</p></section>",
                f"<p>{self.words(1, 3)}</p>", f"<figure><figcaption>{self.words(2, 12)}</figcaption></figure>"]
        return self.random.choice(rare) if self.random.random() < 0.3 else f"<p>{text}</p>"

    def page(self) -> list[tuple[str, int]]:
        """The page in pieces of html; each with its state."""
        pieces: list[tuple[str, int]] = [("<html><body>", FRAME)]
        wrap = self.random.random() < 0.4
        if wrap:
            pieces.append((self.random.choice(['<div class="wrapper">', '<div id="page">', '<div class="container">', "<div>"]), FRAME))
        pieces += [(self.around(), AROUND) for _ in range(self.random.randint(1, 5))]
        tag = self.random.choice(ARTICLE_TAGS)
        name = f' class="{self.random.choice(ARTICLE_PARTS)}"' if tag == "div" or self.random.random() < 0.4 else ""
        bare = self.random.random() < 0.02
        if not bare:
            pieces.append((f"<{tag}{name}>", ARTICLE))
        head = f"<h1>{self.words(2, 12)}</h1>"
        pieces.append((f"<header>{head}</header>" if not bare and self.random.random() < 0.1 else head, ARTICLE))
        for _ in range(self.random.choice([1, 2, 3, 5, 8, 13, 20])):
            pieces.append((self.paragraph(), ARTICLE))
            if self.random.random() < 0.08:
                pieces.append((self.around(), AROUND))
        if self.random.random() < 0.2:
            pieces.append((self.around(), AROUND))
        if not bare:
            pieces.append((f"</{tag}>", ARTICLE))
        pieces += [(self.around(), AROUND) for _ in range(self.random.randint(1, 5))]
        pieces.append(("</div></body></html>" if wrap else "</body></html>", FRAME))
        return pieces


def labelled_pages(count: int = 600, seed: int = 7) -> list[list[tuple[str, int]]]:
    """``count`` pages, each as its pieces of html with their states."""
    return [_Writer(seed * 1_000_003 + i).page() for i in range(count)]

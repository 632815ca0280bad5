"""Synthetic labelled pages for training a content extraction model on common web layouts.

Each page is an article of placeholder words in a random layout: semantic elements, divs with
descriptive names, divs with opaque names, or a table. Menus, notices, adverts, forms and reader
comments are inserted around and inside the article, and some article sections have misleading
names or consist of links. The model's features ignore the words, so real prose is not needed.
"""

from random import Random

CLASS_NAMES = {
    "content": "content main main-content article post entry-content story article-body text",
    "menu": "menu nav navbar main-nav navigation breadcrumb pagination top-menu links",
    "header": "header site-header masthead topbar top banner",
    "footer": "footer site-footer bottom copyright legal main-footer",
    "sidebar": "sidebar side widget related related-posts rail popular related-content",
    "notice": "cookie-notice cookie-banner consent notice alert popup disclaimer",
    "advert": "ad ads advert ad-slot sponsored promo banner sponsored-content article-ad",
    "comment": "comments comment-list discussion responses post-comments",
    "action": "share social newsletter subscribe post-tags article-share search",
    "wrapper": "page container wrapper row layout site inner with-sidebar",
}
# Ids and classes that look like boilerplate but are used on article content.
ANCHOR_IDS = "discussion legal search-results social-history top-speed side-effects links".split()
STYLE_CLASSES = "margin-top align-bottom text-top-lg pad-side-x has-links".split()
# Inline element classes, keyed by whether their text is part of the surrounding sentence.
INLINE_CLASS_NAMES = {
    True: "comment header menu sidebar footer tags search".split(),
    False: "ad advert sponsored promo".split(),
}
SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
}
_PLACEHOLDER_WORDS = "a de lorem ipsum dolor sit amet consectetur elit sed tempor ut labore magna".split()


def generate_labelled_pages(count: int, first_seed: int = 0) -> list[tuple[str, str]]:
    """Generate `count` (html, main text) pairs, deterministically from consecutive seeds."""
    return [
        _PageGenerator(seed).build() for seed in range(first_seed, first_seed + count)
    ]


class _PageGenerator(Random):
    def build(self) -> tuple[str, str]:
        self.style = self.choices(
            ["semantic", "named", "opaque", "table", "bare"], [9, 7, 3, 1, 2]
        )[0]
        self.blocks: list[str] = []
        # Some articles are much shorter than the surrounding boilerplate.
        has_clear_markup = self.style in ("semantic", "named", "bare")
        self.longest = self.choice([3, 20, 80, 200] if has_clear_markup else [80, 200])
        if self.style == "bare":
            body = self.main_block() if self.chance(0.2) else self.article_parts()
        else:
            body = self.framed(self.article() if self.chance(0.95) else "")
        html = f"<html><head><title>t</title></head><body>{body}</body></html>"
        return html, "\n".join(self.blocks)

    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def count(self) -> int:
        """Sample a child count, occasionally a large one so the model cannot rely on it."""
        return self.randint(10, 40) if self.chance(0.08) else self.randint(1, 4)

    def some(self, *options) -> str:
        return "".join(
            factory() for factory, probability in options if self.chance(probability)
        )

    def words(self, min_words: int, max_words: int) -> str:
        sampled_words = self.choices(
            _PLACEHOLDER_WORDS, k=self.randint(min_words, max_words)
        )
        return " ".join(sampled_words) + str(self.randrange(1000))

    def link(self, max_words: int = 3) -> str:
        return f'<a href="/x">{self.words(1, max_words)}</a>'

    def box(self, role: str, inner_html: str) -> str:
        attr = f' {self.choice(["class", "id"])}="{self.choice(CLASS_NAMES[role].split())}"'
        if self.style == "semantic" and role in SEMANTIC_TAGS and self.chance(0.85):
            return f"<{SEMANTIC_TAGS[role]}{attr * self.chance(0.2)}>{inner_html}</{SEMANTIC_TAGS[role]}>"
        if self.style in ("opaque", "table"):
            attr = f' class="c{self.randrange(99)}"'
        return f"<div{attr}>{inner_html}</div>"

    def prose(self, min_words: int, max_words: int) -> str:
        text = self.words(min_words, max_words) + f" {self.link()}" * self.chance(0.3)
        return f"<p>{text}</p>" if self.chance(0.5) else text

    def framed(self, article: str) -> str:
        # Some sites use semantic markup only for the article.
        if article.startswith(("<article", "<main")) and self.chance(0.2):
            self.style = "opaque"
        before = self.some(
            (self.notice, 0.3), (self.header, 0.5), (self.menu, 0.7), (self.advert, 0.4)
        )
        after = self.some(
            (self.advert, 0.2),
            (self.form, 0.15),
            (self.footer, 0.85),
            (self.notice, 0.15),
        )
        middle = (
            self.some((self.menu, 0.15)) + article + self.some((self.comments, 0.4))
        )
        sidebar = self.some((self.sidebar, 0.5))
        if self.style == "table":
            cells = self.sample([f"<td>{sidebar}</td>", f"<td>{middle}</td>"], 2)
            rows = f"<td>{before}</td>", "".join(cells), f"<td>{after}</td>"
            return "<table>" + "".join(f"<tr>{row}</tr>" for row in rows) + "</table>"
        if self.chance(0.4):
            is_semantic = self.style == "semantic"
            middle = (
                f"<main>{middle}</main>" if is_semantic else self.box("content", middle)
            )
        middle = "".join(self.sample([middle, sidebar], 2))
        body = (
            before
            + (self.box("wrapper", middle) if self.chance(0.4) else middle)
            + after
        )
        if self.chance(0.04):
            return f'<form><input type="hidden">{body}</form>'
        return self.box("wrapper", body) if self.chance(0.3) else body

    def article(self) -> str:
        if self.style == "semantic" and self.chance(0.85):
            attr = ' class="post"' * self.chance(0.3)
            tag = self.choice(["article", "article", "article", "main"])
            return f"<{tag}{attr}>{self.article_parts()}</{tag}>"
        if self.chance(0.85):
            return self.box("content", self.article_parts())
        return self.article_parts()

    def article_parts(self) -> str:
        heading = f"<h1>{self.main_block(12)}</h1>" if self.chance(0.75) else ""
        if not heading and self.chance(0.3):
            heading = f"<h2>{self.main_block(12)}</h2>"
        if heading and self.style == "semantic" and self.chance(0.2):
            heading = f"<header>{heading}</header>"
        elif heading and self.style == "named" and self.chance(0.15):
            heading = f'<div class="entry-header">{heading}</div>'
        template = self.choices(
            ["<p>{}</p>", "<p>{}", "<div>{}</div>", "{}<br><br>"], [10, 2, 3, 1]
        )[0]
        build_section = self.framed_section if self.chance(0.35) else self.section
        sections = [
            build_section(template) for _ in range(self.choice([1, 1, 1, 2, 3, 4]))
        ]
        body = self.some((self.advert, 0.5)).join(sections)
        body = self.box("content", body) if self.chance(0.2) else body
        boilerplate = (self.actions, 0.15), (self.footer, 0.08), (self.comments, 0.1)
        return heading + body + self.some(*boilerplate)

    def misleading_name(self) -> str:
        return self.choice(
            [
                "",
                f' id="{self.choice(ANCHOR_IDS)}"',
                f' class="{self.choice(STYLE_CLASSES)}"',
            ]
        )

    def framed_section(self, template: str) -> str:
        tag = self.choice(["section", "section", "div"])
        title = f"<h2>{self.main_block(5)}</h2>" if self.chance(0.6) else ""
        return f"<{tag}{self.misleading_name()}>{title}{self.section(template)}</{tag}>"

    def section(self, template: str) -> str:
        parts = []
        for index in range(self.count()):
            parts.append(template.format(self.main_block()))
            if index > 4:
                continue
            parts.append(self.some((self.other_content, 0.25)))
            if self.style != "bare":
                boilerplate = (
                    self.advert,
                    self.sidebar,
                    self.form,
                    self.notice,
                    self.menu,
                )
                parts.append(self.some((self.choice(boilerplate), 0.15)))
        return "".join(parts)

    def other_content(self) -> str:
        if self.chance(0.15):
            return self.sources()
        div_template = (
            "<div"
            + f' class="{self.choice(STYLE_CLASSES)}"' * self.chance(0.5)
            + ">{}</div>"
        )
        outer, inner, count = self.choice(
            [
                ("{}", f"<h2{self.misleading_name()}>{{}}</h2>", 1),
                ("{}", f"<p{self.misleading_name()}>{{}}</p>", 1),
                ("{}", div_template, 1),
                (div_template, "<p>{}</p>", 1),
                ("<ul>{}</ul>", "<li>{}</li>", 3),
                ("<blockquote>{}</blockquote>", "<p>{}</p>", 1),
                ("<figure><img>{}</figure>", "<figcaption>{}</figcaption>", 1),
                ("<table><tr>{}</tr></table>", "<td>{}</td>", 3),
            ]
        )
        max_words = self.choice([2, 8, 25])
        return outer.format(
            "".join(inner.format(self.main_block(max_words)) for _ in range(count))
        )

    def sources(self) -> str:
        title = f"<h2>{self.main_block(2)}</h2>" if self.chance(0.6) else ""
        link_texts = [self.words(1, 9) for _ in range(self.randint(1, 6))]
        self.blocks += link_texts
        items = "".join(f'<li><a href="/z">{text}</a></li>' for text in link_texts)
        template = (
            "<section>{}</section>"
            if self.style == "semantic" and self.chance(0.3)
            else "{}"
        )
        return template.format(f"{title}<ul>{items}</ul>")

    def main_block(self, max_words: int | None = None) -> str:
        text = self.words(1, max_words or self.longest)
        if self.chance(0.04):
            is_content = self.chance(0.5)
            phrase = self.words(1, 12)
            suffix = self.words(1, 9)
            self.blocks.append(
                f"{text} {phrase} {suffix}" if is_content else f"{text} {suffix}"
            )
            tag, href_attr = self.choice(
                [("span", ""), ("span", ""), ("a", ' href="/y"')]
            )
            class_name = self.choice(INLINE_CLASS_NAMES[is_content])
            return f'{text} <{tag}{href_attr} class="{class_name}">{phrase}</{tag}> {suffix}'
        link_text = self.words(1, 5) if self.chance(0.2) else ""
        self.blocks.append(f"{text} {link_text}".strip())
        return f'{text} <a href="/y">{link_text}</a>' if link_text else text

    def links(self, max_words: int = 3) -> str:
        links = [self.link(max_words) for _ in range(self.randint(1, 4))]
        if self.chance(0.4):
            return " | ".join(links)
        return "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"

    def menu(self) -> str:
        return self.box("menu", self.links() if self.chance(0.9) else self.prose(1, 8))

    def header(self) -> str:
        title_template = self.choice(["<h1>{}</h1>", "<div>{}</div>", "{}"])
        site_name = self.link() if self.chance(0.5) else self.words(1, 4)
        extras = self.some(
            (lambda: f"<p>{self.words(3, 15)}</p>", 0.4), (self.menu, 0.3)
        )
        return self.box("header", title_template.format(site_name) + extras)

    def footer(self) -> str:
        return self.box(
            "footer",
            self.prose(2, self.choice([10, 60])) + self.some((self.links, 0.3)),
        )

    def sidebar(self) -> str:
        title = f"<h3>{self.words(1, 3)}</h3>" * self.chance(0.6)
        inner_html = self.some(
            (lambda: self.links(9), 0.7), (lambda: self.prose(5, 60), 0.3)
        )
        return self.box(
            "sidebar", title + (inner_html or f"<article>{self.prose(5, 40)}</article>")
        )

    def notice(self) -> str:
        return self.box(
            "notice", self.prose(5, 45) + "<button>ok</button>" * self.chance(0.5)
        )

    def advert(self) -> str:
        if self.style in ("semantic", "named") and self.chance(0.2):
            template = self.choice(
                ['<p class="ad">{}</p>', '<div><span class="sponsored">{}</span></div>']
            )
            return template.format(self.words(1, 25))
        inner_html = (
            self.link(9) if self.chance(0.3) else self.prose(1, self.choice([12, 50]))
        )
        return self.box("advert", inner_html)

    def actions(self) -> str:
        return self.box("action", self.words(1, 4) * self.chance(0.5) + self.links(1))

    def form(self) -> str:
        return f"<form>{self.prose(1, 25)}<input><button>go</button></form>"

    def comments(self) -> str:
        has_clear_markup = self.style in ("semantic", "named", "bare")
        tag = self.choice(
            ["div", "div", "li", "article" if self.style == "semantic" else "div"]
        )
        attr = ' class="comment"' * (has_clear_markup and self.chance(0.7))
        author_template = self.choice(
            ["<b>{}</b>", "<div>{}</div>", '<a href="/u">{}</a>', "<h4>{}</h4>", ""]
        )
        max_words = self.choice([15, 70, 200])
        posts = "".join(
            f"<{tag}{attr}>{author_template.format(self.words(1, 3))}<p>{self.words(2, max_words)}</p></{tag}>"
            for _ in range(self.count())
        )
        if attr and tag != "li" and self.chance(0.2):
            return posts
        if has_clear_markup and tag == "div" and self.chance(0.3):
            posts = "".join(
                f"<p>{self.words(1, max_words)}</p>" for _ in range(self.count())
            )
        title = f"<h3>{self.words(1, 3)}</h3>" * self.chance(0.6)
        thread = f"<ol>{posts}</ol>" if tag == "li" else posts
        return self.box("comment", title + thread + self.some((self.form, 0.3)))

"""Handwritten synthetic HTML pages whose structure differs from the generated layouts.

Every main-content block contains the marker KEEP; no boilerplate block does.
"""

FILLER = "A fairly long sentence of the story that goes on for a while, with more words in it. "
MENU = '<nav><a href="/">home</a></nav>'
SOURCES = "".join(
    f'<li><a href="/{n}">KEEP a report of the year {n}</a></li>' for n in range(4)
)


def article(inner_html: str) -> str:
    paragraph = f"<p>KEEP {FILLER * 2}</p>"
    return f"{MENU}<article><h1>KEEP</h1>{paragraph}{inner_html}{paragraph}</article><footer>2020</footer>"


PAGES = [
    "plain KEEP text",
    f"{MENU}<footer>since 2020</footer>",
    f'<div id="header"><h1>Site</h1></div><div id="content"><h2>KEEP</h2><p>KEEP {FILLER}</p></div>'
    f'<div id="comments"><div><p>{FILLER * 6}</p></div><div><p>{FILLER * 5}</p></div></div>',
    '<div class="x1"><a href="a">A</a></div><div class="x2"><div><h1>KEEP</h1>'
    f"<div>KEEP {FILLER * 3}</div><div>KEEP</div></div>"
    f'<div><a href="c">{FILLER}</a></div></div><div>since 2020</div>',
    f"<header><h1>Site</h1></header><main><article><header><h1>KEEP</h1></header><p>KEEP {FILLER}"
    f'<aside>{FILLER}</aside><div class="advert">{FILLER}</div><p>KEEP <a href="a">a long link</a>'
    f'<form>mail<input></form><section class="comments"><article><p>{FILLER * 3}</article>'
    f'</section></article></main><div class="cookie-banner">{FILLER}</div>',
    f"<article><p>KEEP</p></article><aside><p>{FILLER * 8}</p></aside>",
    f"<article><h1>KEEP</h1>{f'<p>KEEP {FILLER}' * 3000}</article>"
    f'<div class="comments">{f"<p>{FILLER}" * 3000}</div>',
    article("")
    + f'<div class="comments">{f"<div><b>name</b><p>{FILLER}</div>" * 3000}</div>',
    "<template><p>x</template><article><p>KEEP</p></article>",
    "<object><p>x</object><article><p>KEEP</p></article>",
    "<button><div>x</button><article><p>KEEP</p></article>",
    article('<h2 id="binary-search">KEEP</h2>'),
    article('<h2 id="comments">KEEP</h2>'),
    article(f'<section id="related-work"><h2>KEEP</h2><p>KEEP {FILLER}</p></section>'),
    article(f'<section id="discussion"><h2>KEEP</h2><p>KEEP {FILLER}</p></section>'),
    article(f'<section id="discussion"><p>KEEP {FILLER}</p></section>'),
    article(f'<div class="border-bottom"><p>KEEP {FILLER}</p></div>'),
    article(f'<div class="border-bottom">KEEP {FILLER}</div>'),
    article(f"<div>KEEP {FILLER}</div>"),
    article(f"<div><p>KEEP {FILLER}</p></div>"),
    article(f"<h2>KEEP</h2><ul>{SOURCES}</ul>"),
    article(f"<ol>{SOURCES}</ol>"),
    article(f'<p>KEEP {FILLER}<span class="ad">DROP these words</span> {FILLER}</p>'),
    article('<pre>x = 1 <span class="hljs-comment"># KEEP</span></pre>'),
    article(f'<div class="publicite">{FILLER}</div>'),
    article(f'<div class="related-posts"><ul>{SOURCES.replace("KEEP", "")}</ul></div>'),
    article(f'<div id="kommentare"><p>{FILLER}</p></div>'),
]

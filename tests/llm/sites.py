"""Synthetic web pages in several site layouts, each with its expected article text."""

import random

from tests.llm.support import prose

LAYOUTS = {
    "semantic": """
        <header><h1>{site}</h1><nav>{menu}</nav></header><div class=cookie-notice><p>{notice}</div>
        <main><article><h1>{title}</h1>{body}</article><section id=comments>{comments}</section></main>
        <aside><p>{teaser}</p>{menu}</aside><form><label>{notice}</label></form><footer>{legal}</footer>
    """,
    "named": """
        <div id=top>{site}{menu}</div><div class=wrap><div class=post><h2>{title}</h2><div class=entry>{body}</div>
        </div><div class=discussion>{comments}</div><div class=widget><p>{teaser}</div></div><div id=bottom>{legal}
    """,
    "unnamed": """
        <div class=k><h1>{site}</h1>{menu}</div><div class=n><p>{notice}</div><div class=w><div class=x><h2>{title}</h2>
        {body}</div><div class=y><h3>What readers say</h3>{comments}</div></div><div class=z><p>{teaser}</div><p>{legal}
    """,
    "bare": """
        <div>{menu}</div><div><h1>{title}</h1>{body}</div><div><h3>Replies</h3>{comments}</div><div><p>{teaser}</div>
        <div>{legal}</div>
    """,
    "table": """
        <table><tr><td colspan=2>{site}<tr><td>{menu}<p>{teaser}<td><h1>{title}</h1>{body}<tr><td colspan=2>{legal}
    """,
    "comments_inside": """
        <div class=k>{menu}</div><div class=x><h1>{title}</h1>{body}<div class=y><h3>Have your say</h3>{comments}</div>
        </div><div class=z>{legal}</div>
    """,
    "title_apart": """
        <div class=k>{menu}</div><div class=w><div class=t><h1>{title}</h1></div><div class=x>{body}</div></div>
        <div class=z><p>{teaser}</div><div class=f>{legal}</div>
    """,
    "flat": "{menu}<h1>{title}</h1>{body}<div class=z><h3>Elsewhere</h3><p>{teaser}</div><div class=f>{legal}</div>",
}


def make_site_page(layout: str, seed: int) -> tuple[str, str]:
    """Return a page's HTML and article text. The article is often shorter than the comment section."""
    rng = random.Random(seed)

    def random_text(min_words: int, max_words: int) -> str:
        return " ".join(prose(rng.randint(min_words, max_words), rng.getrandbits(32)))

    tags = [
        "p",
        *rng.choices(
            ["p", "h2", "blockquote", "pre"], [9, 2, 1, 1], k=rng.randrange(6)
        ),
    ]
    title = random_text(3, 8)
    blocks = [
        (tag, random_text(2, 6) if tag == "h2" else random_text(10, 60)) for tag in tags
    ]
    comments = (
        f"<div><div>{random_text(1, 2)}</div><p>{random_text(10, 70)}</div>"
        for _ in range(rng.randrange(6))
    )
    html = LAYOUTS[layout].format(
        site="The Daily Example",
        notice="This site keeps a small file in your browser, and by reading on you agree to that.",
        legal="All rights reserved by the publisher of this site.",
        menu="<ul>"
        + "".join(f"<li><a href=/>{random_text(1, 2)}</a>" for _ in range(5))
        + "</ul>",
        teaser=random_text(10, 30),
        title=title,
        body="".join(f"<{tag}>{text}</{tag}>" for tag, text in blocks),
        comments="".join(comments),
    )
    return html, " ".join([title, *(text for _, text in blocks)])

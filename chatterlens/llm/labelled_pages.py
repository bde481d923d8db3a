"""Invented pages that show what main text looks like.

``data-main`` marks the elements that hold the article, ``data-rest`` what lies in
them and doesn't belong to it.  Both hold for all that is inside the element.
"""

TEXT = "The council met on Monday, and after a long debate it agreed to repair the old bridge before winter. "
LINKS = "".join(f'<li><a href="/{x}">{x}</a></li>' for x in ("Home", "News", "Sport", "Culture", "Contact"))

PAGES = (
    # A news site with semantic elements.
    f"""<body><header><a href="/">Daily</a><nav><ul>{LINKS}</ul></nav></header>
    <main><article data-main><h1>Bridge to be repaired</h1><p>{TEXT}<p>{TEXT * 3}<h2>Costs</h2><p>Yes.</p><ul><li>{TEXT}</li>
    <li>Two lanes</li></ul><blockquote><p>{TEXT}</p></blockquote><aside data-rest class="related"><h3>Related</h3><ul>{LINKS}</ul></aside>
    <figure><figcaption>The bridge in 1950.</figcaption></figure></article></main>
    <aside class="sidebar"><h2>Most read</h2><ol>{LINKS}</ol></aside><footer><p>All rights reserved.</p></footer></body>""",
    # A blog in plain divisions, with reader comments.
    f"""<body><div id="header"><h1>My garden blog</h1><p>Notes on roses</p></div><div class="menu nav"><ul>{LINKS}</ul></div>
    <div class="post content entry" data-main><h1>Roses</h1><p>{TEXT}</p><p>{TEXT * 2}</p><div>{TEXT}</div>
    <div data-rest class="share social"><a href="#">Share</a></div></div>
    <section id="comments" class="comments"><h3>3 comments</h3><div class="comment"><p>{TEXT}</p></div>
    <div class="comment reply"><p>Thank you, I agree.</p></div><form class="comment-form"><label>Name</label></form></section>
    <div id="footer" class="footer"><p>Powered by roses.</p></div></body>""",
    # Notices, adverts and forms around an article.
    f"""<body><div class="cookie notice banner"><p>We use cookies to improve this site. {TEXT}</p><button>Accept</button></div>
    <nav><ul>{LINKS}</ul></nav><div class="ad"><p>Buy two, get one free!</p></div>
    <article data-main><header><h1>Harvest</h1></header><p>{TEXT}</p><div data-rest class="ad advert sponsored"><p>{TEXT}</p></div>
    <section><h2>Grain</h2><p>{TEXT}</p><p>Short.</p></section><form data-rest class="newsletter subscribe"><p>Sign up for our letter.</p>
    </form><pre>1 2 3</pre></article><div class="popup modal"><p>Subscribe now and save.</p></div><footer>Imprint</footer></body>""",
    # A manual in a table, without an article element.
    f"""<body><div role="navigation" class="breadcrumb"><a href="/">Home</a></div><div id="main" role="main" class="main article body text" data-main>
    <h1>Setting up</h1><p>{TEXT}</p><table><tr><td>{TEXT}</td><td>12</td></tr></table><dl><dt>Power</dt><dd>{TEXT}</dd></dl></div>
    <div id="sidebar" class="widget"><p>{TEXT}</p><ul>{LINKS}</ul></div><div class="copyright legal"><p>Terms apply.</p></div></body>""",
    # Bare text between a menu and a footer, with comments and links at its end.
    f"""<body><header><h1>Gazette</h1><p>Since 1900</p></header><nav>{LINKS}</nav>
    <article data-main><h1>Notes</h1>{TEXT}<p>{TEXT}</p><p>No.</p><ol><li>{TEXT}<li>Two</ol>
    <div data-rest class="comments"><p>{TEXT}</p></div><div data-rest class="related posts"><ul>{LINKS}</ul></div></article>
    <div class="ad">{TEXT}</div><div class="ads promo">Sale</div><aside><p>{TEXT}</p></aside><footer>{TEXT}<p>{TEXT}</p></footer></body>""",
    # Lists of several lengths in an article, and lists in what lies in it but isn't part of it.
    f"""<body><nav><ul>{LINKS}</ul></nav><article data-main><h1>Soup</h1><p>{TEXT}</p><ul><li>Onions<li>Salt<li>Water<li>Oil</ul>
    <ol><li>{TEXT}<li>{TEXT * 2}</ol><ul><li>One remark</ul><div data-rest class="sidebar"><ul><li>Open from nine to five</ul></div>
    <div data-rest class="comments"><ol><li>{TEXT}<li>Thank you!</ol></div></article><footer><ul><li>Mill Lane 12</ul></footer></body>""",
    # The main element holds the article itself.
    f"""<body><header><p>Gazette</p><nav><ul>{LINKS}</ul></nav></header><main data-main><h1>Bridge</h1><p>{TEXT}</p><p>{TEXT * 2}</p>
    <section><h2>Costs</h2><p>{TEXT}</p></section><aside data-rest><p>Most read</p></aside></main><footer><p>Imprint</p></footer></body>""",
    # Nothing but a heading and paragraphs, with and without a menu.
    f"""<body data-main><h1>Bridge</h1><p>{TEXT}</p><p>{TEXT * 2}</p><h2>Costs</h2><p>{TEXT}</p></body>""",
    f"""<body data-main><nav data-rest><ul>{LINKS}</ul></nav><h1>Soup</h1><p>{TEXT * 2}</p><p>Salt.</p><footer data-rest><p>Imprint</p>
    </footer></body>""",
    # Divisions whose names tell nothing.
    f"""<body><div class="nav"><ul>{LINKS}</ul></div><div><div data-main><h1>Roses</h1><p>{TEXT}</p><p>{TEXT}</p><div>{TEXT}</div></div></div>
    <div class="footer"><p>Imprint</p></div></body>""",
    # Much around a short article.
    f"""<body data-main><div data-rest class="cookie notice consent"><p>{TEXT}</p></div><h1>Frost</h1><p>{TEXT}</p><p>{TEXT}</p>
    <div data-rest class="newsletter signup"><p>{TEXT}</p></div><div data-rest class="ad promo">{TEXT}</div><div data-rest class="comments"><p>{TEXT}</p>
    </div><div data-rest class="sidebar widget"><p>{TEXT}</p></div></body>""",
    *(f"""<body data-main><h1>Frost</h1><p>{TEXT}</p><div data-rest class="{name}"><p>{TEXT * 4}</p><p>{TEXT * 4}</p></div></body>"""
      for name in ("comments", "footer", "sidebar")),
    # An article in divisions of divisions.
    *(f"""<body><div><div class="nav"><ul>{LINKS}</ul></div><div data-main><h1>Tides</h1><div><p>{TEXT}</p>{more}</div></div>
    <div class="footer">Imprint</div></div></body>""" for more in ("", f"<p>{TEXT}</p>", f"<div><p>{TEXT}</p></div>")),
)

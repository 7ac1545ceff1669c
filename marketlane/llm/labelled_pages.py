"""A small labelled table of page blocks: made-up pages in fragments, each marked as content or not.

The pages cover the usual layouts: with and without semantic elements, with
named containers and with plain ones that only their text and links give away.
"""

from __future__ import annotations

_STORY = (
    "The river had risen through the night and by morning the lower fields were under water again.",
    "Farmers moved their animals to the hill pastures, where the grass was thin but the ground was dry. "
    "Nobody could say how long the flood would last, and the radio gave no new forecast before noon.",
    "It was over.",
    "Two days later the road to the village opened, and the first trucks arrived with feed, fuel and letters.",
)
_LINKS = '<li><a href="/a">Home</a></li><li><a href="/b">News</a></li><li><a href="/c">All about gardens</a></li>'
_TEASERS = '<p><a href="/1">Ten bridges you should see before they close</a></p><p><a href="/2">Why bread is dearer</a></p>'
_PROMISE = "Order before Friday and get the second pair of boots for half the price in all our shops."


def _paragraphs(*texts: str) -> str:
    return "".join(f"<p>{text}</p>" for text in texts)


# Each page is a list of (fragment, whether its blocks are content).
PAGES: tuple[tuple[tuple[str, bool], ...], ...] = (
    (
        (f"<body><nav><ul>{_LINKS}</ul></nav>", False),
        (f'<div class="ad">{_PROMISE}</div>', False),
        (f"<article><h1>High water</h1>{_paragraphs(*_STORY)}</article>", True),
        ("<footer>&copy; The Valley Post. All rights reserved.</footer></body>", False),
    ),
    (
        ("<body><header><h1>The Valley Post</h1><p>News from the river since 1921</p></header>", False),
        (f"<main><h2>After the flood</h2>{_paragraphs(*_STORY[::-1])}", True),
        ("<ul><li>Bring boots.</li><li>Bring a lamp and dry clothes.</li></ul></main>", True),
        (f"<aside><h3>More</h3>{_TEASERS}<p>{_PROMISE}</p></aside>", False),
        ("<form><label>Your address</label><p>We send one letter a week and never share it.</p></form>", False),
    ),
    (
        ('<body><div class="cookie-notice"><p>We use cookies to count visits. Carry on if that suits you.</p></div>', False),
        (f"<article><header><h1>Dry again</h1><p>By our reporter</p></header>{_paragraphs(*_STORY)}", True),
        (f'<section class="comments"><h2>2 comments</h2><p>{_STORY[1]}</p><p>Well said.</p></section></article>', False),
        (f'<div id="sidebar"><p>{_PROMISE}</p></div></body>', False),
    ),
    (
        (f"<body><div><ul>{_LINKS}</ul></div>", False),
        (f"<div><h1>What the river took</h1>{_paragraphs(_STORY[1], _STORY[0], _STORY[3], _STORY[1])}</div>", True),
        (f"<div>{_TEASERS}</div>", False),
        ('<div>Made by <a href="/us">us</a></div></body>', False),
    ),
    (
        ('<body><table><tr><td><a href="/">Start</a></td><td><a href="/map">Map of the site</a></td></tr></table>', False),
        (f"<table><tr><td>{_STORY[1]}<br>{_STORY[3]}</td></tr><tr><td>{_STORY[1]}</td></tr></table>", True),
        ("<div>Contact</div><div>Imprint</div></body>", False),
    ),
    (
        (f'<body><article><h1>Letters</h1><p>{_STORY[0]}</p><p>See <a href="/x">the map of the valley</a>.</p>', True),
        (f'<div class="advert"><p>{_PROMISE}</p></div>', False),
        (f"<blockquote>{_STORY[3]}</blockquote><p>{_STORY[2]}</p><p>{_STORY[2]}</p></article>", True),
        (f'<div class="related">{_TEASERS}</div></body>', False),
    ),
    (
        (f'<body><nav>Menu</nav><div class="banner">{_STORY[1]}</div><div class="promo">{_PROMISE}</div>', False),
        (f"<article><h1>Gone</h1>{_paragraphs('Rain.', 'More rain.', _STORY[0], 'Wait.', 'Silence.')}</article>", True),
        (f"<footer>{_STORY[1]} {_PROMISE}</footer><div class='notice'>{_PROMISE} {_PROMISE}</div></body>", False),
    ),
    (
        ("<body><div>Menu</div><div>Search</div>", False),
        (f'<div class="post"><h2>Mud</h2>{_paragraphs("Mud.", _STORY[2], "We swept for days.", _STORY[2])}</div></body>', True),
    ),
    (
        (f'<body><div class="entry">{_paragraphs("Noon.", _STORY[0], "Bread and soup for all.")}</div>', True),
        ("<div>Top</div></body>", False),
    ),
    (
        (f"<article>{_paragraphs('Night.')}</article>", True),
        ("<div>Back to top</div><div>Print this</div><div>Imprint</div>", False),
    ),
    (
        (f"<body><div>Login</div><aside><p>{_STORY[1]}</p><p>{_STORY[3]}</p></aside>", False),
        (f"<main>{_paragraphs('One.', 'Two boats.', 'Three days and nights.', 'Four.')}</main>", True),
        ("<div>Version 2</div></body>", False),
    ),
    (
        (f'<body><div class="content-sidebar-wrap"><nav><ul>{_LINKS}</ul></nav>', False),
        (f"<main><article><h1>Sand</h1>{_paragraphs(*_STORY)}</article></main>", True),
        (f'<div class="sidebar"><p>{_PROMISE}</p></div></div></body>', False),
    ),
    (
        (f'<body><div id="page" class="has-sidebar no-comments"><div class="menu">{_LINKS}</div>', False),
        (f"<article><h1>Boats</h1>{_paragraphs(_STORY[3], _STORY[2], _STORY[0])}</article>", True),
        (f'<div class="related">{_TEASERS}</div></div></body>', False),
    ),
    (
        (f"<body>{_STORY[1]} {_STORY[3]}</body>", True),
    ),
    (
        (_paragraphs(_STORY[0], _STORY[3], "The mayor thanked everyone who had carried sand."), True),
    ),
    (
        ("All went home before it was dark", True),
    ),
)

"""Small invented web pages with marked main text, from which the page model is trained.

``data-main`` opens a region of main text and ``data-not`` a region inside it
that is none, such as comments or adverts.  The marks label nodes; they are
never read as evidence.
"""

MENU = '<ul><li><a href="/">Home</a></li><li><a href="/news">News and events</a></li><li><a href="/shop">Shop</a></li></ul>'
TEXT = "<p>The river rose during the night. By morning, the bridge was closed to all traffic.</p><p>Short.</p><p>Several families left early, and <a href='/x'>the school</a> stayed shut until noon.</p>"
MORE = "<h2>What follows</h2><ul><li>Check the water level.</li><li>Keep a lamp ready</li></ul><blockquote><p>We were lucky.</p></blockquote><table><tr><td>Monday</td><td>3.2 m</td></tr></table><pre>level = 3</pre>"
COMMENTS = "<ol><li><p>Great article, thank you for writing about this.</p></li><li><p>I was there too. It was worse than you say.</p></li></ol>"
LINKS = "<p><a href='/r'>The full report of the water board</a></p><h2>Sources</h2><ul><li><a href='/1'>Letters of the lock keeper</a></li><li><a href='/2'>Maps of the old harbour</a></li></ul>"
SOURCES = LINKS * 5  # links are common enough in articles that they alone do not speak against main text

LABELLED_PAGES = [
    f'<body><nav>{MENU}</nav><div class="ad">Buy one lamp today. Get another one free.</div><article data-main><h1>River closes bridge</h1>{TEXT}{MORE}</article><footer>&copy; The Daily Lamp. All rights are with the authors.</footer></body>',
    f'<body><header><h1>The Daily Lamp</h1>{MENU}</header><main data-main><h1>River closes bridge</h1>{TEXT}<figure><figcaption>The bridge at dawn.</figcaption></figure>{MORE}</main><aside><h3>Related</h3>{MENU}</aside><footer><p>Contact us by post.</p></footer></body>',
    f'<body><div id="header" class="site-header"><div class="logo">Lamp</div><div class="menu">{MENU}</div></div><div id="page" class="wrapper"><div class="content post-content entry-content" data-main><h1 class="title">River</h1>{TEXT}{MORE}</div><div id="sidebar" class="sidebar widget"><h3>Popular</h3>{MENU}<p>Sign up for our letters. They are free.</p></div></div><div id="footer" class="footer"><p>Terms and privacy.</p></div></body>',
    f'<body><div class="cookie-notice banner consent"><p>We use cookies. By reading on you accept them.</p></div><nav class="breadcrumb"><a href="/">Home</a></nav><article class="article story" data-main><header><h1>River closes bridge</h1></header><section>{TEXT}</section><section>{MORE}</section><div class="ad advert advertisement sponsored promo" data-not><p>Lamps for every night. Order now.</p></div><section class="comments comment-list" id="comments" data-not><h3>Comments</h3>{COMMENTS}</section></article><footer class="footer"><p>About this site.</p></footer></body>',
    f'<body><form class="search"><label>Search</label></form><div class="container"><div class="main article-body text" data-main><p>River closes bridge</p>{TEXT}<div class="share social" data-not><a href="/s">Share</a> <a href="/t">Send</a></div>{MORE}</div><div class="comments responses">{COMMENTS}</div><div class="related recommended">{MENU}</div></div><div class="newsletter subscribe popup modal"><p>Get the news by mail. Leave at any time.</p></div></body>',
    f'<body><header class="masthead top"><p>Lamp news, every day.</p></header><main><nav class="toc">{MENU}</nav><article data-main><h1>River</h1><div>{TEXT}</div><div>{MORE}</div><aside class="sidebar" data-not><p>Read our guide. It is short.</p></aside><form data-not><p>Write to the author.</p></form><nav data-not>{MENU}</nav><footer data-not><p>Filed under rivers.</p></footer></article></main><aside class="ad"><p>Boats for sale. Call today.</p></aside><div role="alert" class="notice alert"><p>Our shop is closed. Please come back.</p></div></body>',
    f'<body><table><tr><td class="nav">{MENU}</td><td class="content" data-main>{TEXT}{TEXT}</td></tr></table><div class="copyright legal disclaimer"><p>No part may be copied. Ask first.</p></div></body>',
    f'<body><article data-main><h1>Fog</h1><p>It was dark.</p></article><div class="ad banner"><p>Lamps. Fine lamps for dark nights.</p></div><footer><p>Made by hand in a small town.</p></footer></body>',
    f'<body><div class="content"><section class="post" data-main>{TEXT}<h3>Later</h3><p>All went home</p></section></div><div class="login register"><form><p>Log in to write.</p></form></div><div class="pagination pager">{MENU}</div></body>',
    f'<body data-main>{TEXT}{MORE}</body>',
    f'<body data-main><h1>Fog</h1><p>It was dark. Nobody slept.</p></body>',
    f'<body data-main>The river rose during the night.</body>',
    f'<body><nav>{MENU}</nav><article data-main>{TEXT}<section class="comments comment-section" data-not><div class="comment reply"><p>I like it.</p></div><div class="comment"><p>Me too. Well said.</p></div></section><aside data-not><p>More about boats. See inside.</p></aside></article><div id="comments" class="comment-section discussion"><div class="comment"><p>First!</p></div></div></body>',
    f'<body><header>{MENU}</header><main data-main>{TEXT}<form data-not><p>Your name and mail.</p></form><footer data-not><p>Filed under rivers.</p></footer><nav data-not>{MENU}</nav><aside class="related" data-not>{MENU}</aside></main><footer>{MENU}</footer></body>',
    f'<body><article data-main><header><h1>River</h1></header>{TEXT}<aside data-not><p>Facts in short.</p></aside><footer data-not><p>Written by a friend.</p></footer><form data-not><p>Ask us. We answer.</p></form><div class="comments" data-not>{COMMENTS}</div></article></body>',
    f'<body><nav>{MENU}</nav><article data-main><h1>River</h1>{TEXT}{SOURCES}{TEXT}{SOURCES}</article><footer>{MENU}</footer></body>',
    f'<body><header>{MENU}</header><main data-main><h1>River</h1>{SOURCES}{TEXT}{SOURCES}<nav data-not>{MENU}</nav></main><aside>{MENU}</aside></body>',
    f'<body><div class="menu">{MENU}</div><div class="content post-body entry" data-main>{TEXT}{SOURCES}{SOURCES}<div class="related" data-not>{MENU}</div></div><div class="footer">{MENU}</div></body>',
]

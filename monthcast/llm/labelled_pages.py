"""Web pages made up for training, each in the markup habits of a common kind of site.

data-skip marks what isn't part of the article. ``TEXT`` stands for a few paragraphs.
"""

TEXT = "<p>The river rose again overnight and the lower road is closed.</p><p>People who live <a href='/x'>near the bridge</a> were told to leave by noon.</p><p>More rain is expected.</p>"

PAGES = (
    # Blog with a sidebar, theme classes on the body
    """<body class="single single-post has-sidebar comments-open"><div id="page" class="site"><header data-skip id="masthead" class="site-header"><p class="site-title"><a href="/">Notes</a></p>
    <nav id="site-navigation" class="main-navigation"><ul class="menu"><li class="menu-item"><a href="/a">About</a></li></ul></nav></header>
    <div id="content" class="site-content"><main id="main" class="site-main"><article class="post type-post hentry"><header class="entry-header"><h1 class="entry-title">High water</h1><div data-skip class="entry-meta">Posted on <a href="/d">3 May</a></div></header>
    <div class="entry-content">TEXT<blockquote><p>We have seen worse.</p></blockquote><div data-skip class="sharedaddy sd-sharing"><h3>Share this</h3><ul><li><a href="/t">Tell a friend</a></li></ul></div></div><footer data-skip class="entry-footer"><span class="tags-links"><a href="/tag">weather</a></span></footer></article>
    <nav data-skip class="navigation post-navigation"><div class="nav-links"><a href="/p">Older</a></div></nav><div data-skip id="comments" class="comments-area"><h2 class="comments-title">2 thoughts</h2><ol class="comment-list"><li class="comment"><article class="comment-body"><p>Stay safe!</p></article></li></ol>
    <div id="respond" class="comment-respond"><form class="comment-form"><p>Your name</p></form></div></div></main></div><aside data-skip id="secondary" class="widget-area sidebar"><section class="widget widget_recent"><h2 class="widget-title">Recent</h2><ul><li><a href="/r">Frost</a></li></ul></section></aside>
    <footer data-skip id="colophon" class="site-footer"><div class="site-info">Proudly made by hand</div></footer></div></body>""",
    # News site with adverts between paragraphs
    """<body class="page-article header-fixed"><div data-skip class="cookie-banner"><p>We use cookies to improve this site.</p></div><div data-skip class="top-bar"><ul><li><a href="/s">Subscribe</a></li></ul></div><header data-skip class="header"><div class="logo">The Paper</div></header><nav data-skip class="navbar"><ul><li><a href="/w">World</a></li></ul></nav>
    <div data-skip class="breadcrumbs"><a href="/">Home</a></div><div class="container"><div class="row"><div class="col-8 article-wrapper"><article class="article story"><h1 class="headline">High water</h1><p class="standfirst">The town waits.</p><div data-skip class="byline author">By a reporter</div><figure class="image"><figcaption>The bridge on Monday</figcaption></figure>
    <div class="article-body story-body">TEXT<div data-skip class="ad ad-slot"><p>Advertisement</p><p>New shoes, half price.</p></div>TEXT<aside data-skip class="related-links"><h3>Read more</h3><ul><li><a href="/1">Frost</a></li></ul></aside><h2>What comes next</h2>TEXT</div></article>
    <div data-skip class="newsletter-signup promo"><h3>Our letter</h3><p>Every morning in your inbox.</p><form><p>Address</p></form></div><section data-skip class="comments"><h3>Join the discussion</h3><div class="comment"><p>Where was the mayor?</p></div></section></div>
    <div data-skip class="col-4 rail"><div class="most-read"><h3>Most read</h3><ol><li><a href="/2">Heat</a></li></ol></div></div></div></div><footer data-skip class="footer"><p>All rights reserved.</p></footer></body>""",
    # Plain page with nothing named
    """<body><nav data-skip><ul><li><a href="/">Home</a></li></ul></nav><div><h1>High water</h1>TEXT<ul><li>Take warm clothes.</li><li>Lock the door.</li></ul>TEXT</div><footer data-skip><p>Contact us</p></footer></body>""",
    """<body><header data-skip><a href="/">Home</a></header><main><h1>High water</h1>TEXT<table><tr><th>Day</th><th>Level</th></tr><tr><td>Monday</td><td>4 m</td></tr></table><dl><dt>Flood</dt><dd>Too much water.</dd></dl></main><aside data-skip><p>About the author</p></aside><footer data-skip>Imprint</footer></body>""",
    # Page whose whole body is a form
    """<body><form id="aspnetForm"><div data-skip id="header"><div id="search"><p>Search</p></div></div><div data-skip id="menu" class="menu"><a href="/a">Services</a> <a href="/b">Offices</a></div><div id="main" class="content"><h1>High water</h1>TEXT<div>The office is closed.</div></div><div data-skip id="footer" class="copyright">Town council</div></form></body>""",
    # Manual with a table of contents
    """<body class="wy-body-for-nav"><nav data-skip class="wy-nav-side"><div class="toctree"><ul><li class="toctree-l1"><a href="/i">Install</a></li></ul></div></nav><section class="wy-nav-content-wrap"><div class="document"><div data-skip role="navigation" class="wy-breadcrumbs"><ul><li><a href="/">Docs</a></li></ul></div>
    <div role="main" class="body"><section id="pump"><h1>The pump</h1>TEXT<div class="highlight"><pre>pump --start</pre></div><div class="admonition note"><p>Check the hose first.</p></div><section><h2>Options</h2>TEXT</section></section></div><footer data-skip><div class="rst-footer-buttons"><a href="/n">Next</a></div></footer></div></section></body>""",
    # Encyclopedia
    """<body class="mediawiki skin page-Flood"><div data-skip id="siteNotice" class="notice"><p>A fund drive is on.</p></div><div id="content" class="mw-body"><h1 class="firstHeading">Flood</h1><div id="bodyContent" class="mw-body-content"><div data-skip id="toc" class="toc"><h2>Contents</h2><ul><li><a href="#1">Causes</a></li></ul></div>TEXT<h2>Causes</h2>TEXT</div><div data-skip id="catlinks" class="catlinks"><a href="/c">Water</a></div></div>
    <div data-skip id="mw-navigation"><div class="portal"><ul><li><a href="/r">Random page</a></li></ul></div></div></body>""",
    # Magazine with pop-ups and a long discussion
    """<body class="post-template"><div data-skip class="modal popup overlay"><p>Please log in or register.</p></div><div data-skip class="banner sponsored"><p>Sponsored: a better boat.</p></div><div class="viewport"><section class="post-full"><h1>High water</h1><section class="post-content">TEXT<form data-skip class="subscribe-form"><p>Stay informed</p></form>TEXT</section></section>
    <section data-skip class="responses discussion"><h3>Replies</h3>"""
    + "<div class='reply'><p>I remember the flood of my youth very well, we had no bridge at all then.</p></div>" * 12
    + """</section><div data-skip class="read-next recommended"><h3>Read on</h3><a href="/z">Heat</a></div></div></body>""",
    # Article with a form and an alert in it
    """<body><article><h1>High water</h1><p>The road is closed.</p><div data-skip class="alert warning"><p>This page is three years old.</p></div>TEXT<form data-skip><p>Tell us what you saw</p></form></article><section data-skip id="disqus_thread"><p>Me too.</p></section></body>""",
    # Layout by tables
    """<body><table><tr><td data-skip class="leftnav"><a href="/a">News</a><a href="/b">Photos</a></td><td class="maintext"><h1>High water</h1>TEXT</td><td data-skip class="rightcol"><div class="advert"><p>Boats for hire.</p></div></td></tr></table><div data-skip class="disclaimer legal"><p>No liability.</p></div></body>""",
    # Comments that stand beside the article one by one
    """<body><div class="wrap"><div class="text"><h1>High water</h1>TEXT</div><div data-skip class="comment"><p>We saw it too.</p></div><div data-skip class="comment reply"><p>So did I.</p></div><div data-skip class="cookie-notice gdpr consent"><p>Cookies help us.</p></div><div data-skip class="related posts"><p>Frost in June</p></div></div></body>""",
    # Names that say nothing
    """<body><div class="css-1x"><div data-skip class="css-7k"><a href="/">Home</a> <a href="/n">News</a></div><div class="css-3m"><h1 class="css-t2">High water</h1><div class="css-9z"><div class="css-4b">TEXT</div><div class="css-4b">TEXT</div><form data-skip><p>Write to us</p></form></div></div><footer data-skip class="css-f0">The paper</footer></div></body>""",
    """<body><div class="outer"><div class="inner box"><h2>High water</h2><div class="block field"><div class="item value">TEXT</div></div></div><div data-skip class="comments"><h4>Comments</h4><p>Too bad.</p></div></div><aside data-skip><h3>About</h3><p>A small paper.</p></aside></body>""",
    """<body><article><p>Dry.</p><form data-skip><p>Your address, please</p></form></article></body>""",
    """<body><article><h1>Dry</h1><p>Not a drop.</p><form data-skip action="/s"><label>Your question</label></form><p>For weeks.</p></article></body>""",
    # Pages of short articles
    """<body><nav data-skip><a href="/a">News</a></nav><div data-skip class="ad">Boats for hire, all sizes, cheap.</div><article><h1>Short</h1><p>Dry.</p></article><footer data-skip>&copy; The paper, all rights reserved.</footer></body>""",
    """<body><div data-skip class="ads advertisement">Boats for hire.</div><main class="page-with-sidebar"><h1>High water</h1>TEXT</main><div data-skip class="sidebar side widget"><h3>Tags</h3><p>About this site</p></div><div data-skip class="pagination pager"><a href="/2">2</a></div><div data-skip class="social share"><a href="/s">Share</a></div></body>""",
)
PAGES = tuple(page.replace("TEXT", TEXT) for page in PAGES)

"""Synthetic HTML pages modeled on common CMS and framework layouts, paired with their expected main text."""

A = "Sourdough needs little more than flour, water and patience, but the order in which you use them matters a lot."
B = "Feed the starter twice a day for a week. Once it doubles within six hours, it is strong enough to raise a loaf."
C = "Bake in a covered pot for twenty minutes, then take the lid off and wait until the crust is a deep brown."
USER_COMMENT = "I tried this last weekend and it came out flat, so I think the recipe leaves out something important."
NAV_LINKS = '<ul><li><a href="/a">Recipes</a></li><li><a href="/b">Tools</a></li><li><a href="/c">About us</a></li></ul>'

PAGES = [
    (
        f"""<body class="single-post"><div id="page"><header id="masthead"><p class="site-title"><a href="/">Crumb</a>
        </p><nav class="main-navigation">{NAV_LINKS}</nav></header><main id="primary"><article class="post-12 tag-social">
        <h1 class="entry-title">Bread at home</h1><div class="entry-content"><p>{A}</p>
        <h2 id="h-popular-flours">Popular flours</h2><p>{B}</p><div class="sharedaddy sd-sharing-enabled">
        <h3>Share this:</h3>{NAV_LINKS}</div></div></article><div id="comments" class="comments-area"><h2>2 thoughts</h2>
        <ol class="comment-list"><li><p>{USER_COMMENT}</p></li></ol></div></main>
        <footer id="colophon">Made with love</footer>""",
        ["Bread at home", A, "Popular flours", B],
    ),
    (
        f"""<div class="related" role="navigation">{NAV_LINKS}</div><div class="document"><div class="body" role="main">
        <section id="baking-guide"><h1>Baking guide</h1><p>{A}</p><section id="error-responses"><h2>Error responses</h2>
        <p>{B}</p></section><section id="binary-search"><h2>Binary search</h2><p>{C}</p></section></section></div>
        <div class="docsidebar" role="navigation"><h3>Contents</h3>{NAV_LINKS}</div></div>
        <div class="footer">(c) 2024</div>""",
        ["Baking guide", A, "Error responses", B, "Binary search", C],
    ),
    (
        f"""<nav>{NAV_LINKS}</nav><article><h1>Timing a loaf</h1><p>{A}</p>
        <pre><code><span class="hl-comment"># hours</span> <span class="hl-keyword">print</span>(6)</code></pre>
        <p>Open the <span class="menu-label">Oven</span> tab and
        press <kbd class="search-key">F3</kbd> to go on.</p><p>{C}</p></article><footer>{NAV_LINKS}</footer>""",
        [
            "Timing a loaf",
            A,
            "# hours print(6)",
            "Open the Oven tab and press F3 to go on.",
            C,
        ],
    ),
    (
        f"""<div id="acme-consent-sdk"><p>We and our 312 partners store cookies to show you offers.</p>
        <button>Accept</button></div><header>{NAV_LINKS}</header><main><article><h1>Bakers strike</h1><p>{A}</p>
        <div class="dfp-ad-unit"><p>Buy two ovens and get the third one free, only this week.</p></div><p>{B}</p>
        <aside><h3>Read more</h3>{NAV_LINKS}</aside><p>{C}</p></article></main>""",
        ["Bakers strike", A, B, C],
    ),
    (
        f"""<div id="wiki-head">{NAV_LINKS}</div><div id="content"><h1 id="firstHeading">Leaven</h1><div id="bodyContent">
        <p>{A}<sup class="reference"><a href="#n1">[1]</a></sup></p><h2><span class="headline" id="In_popular_culture">
        In popular culture</span></h2><p>{B}</p><h2><span class="headline" id="Legal_status">Legal status</span></h2>
        <p>{C}</p></div></div><div id="wiki-panel">{NAV_LINKS}{NAV_LINKS}</div><div id="footer">Text is free to reuse.</div>""",
        ["Leaven", f"{A}[1]", "In popular culture", B, "Legal status", C],
    ),
    (
        f"""<div class="flex top-0">{NAV_LINKS}</div><div class="mx-auto max-w-2xl"><h1 class="text-3xl">Rye bread</h1>
        <p class="mt-4">{A}</p><ul class="list-disc"><li>500 g rye flour</li><li>10 g salt</li></ul><p>{B}</p><p>{C}</p>
        </div><div class="border-t text-sm">{NAV_LINKS}</div>""",
        ["Rye bread", A, "500 g rye flour", "10 g salt", B, C],
    ),
    (
        f"""<header><svg viewBox="0 0 1 1"><title>Logo</title><path d="M0"/></svg>{NAV_LINKS}</header><article>
        <h1>Flour compared</h1><p>{A}</p><table><thead><tr><th>Flour</th><th>Protein</th></tr></thead><tbody><tr>
        <td>Wheat</td><td>12%</td></tr></tbody></table><blockquote><p>{B}</p></blockquote><p>{C}</p>
        <form class="js-newsletter"><p>Get a recipe every week.</p><input><button>Sign up</button></form></article>""",
        ["Flour compared", A, "Flour", "Protein", "Wheat", "12%", B, C],
    ),
    (
        f"""<main><article><h1>Short note</h1><p>{A}</p><section id="reader-comments"><h2>What you said</h2>
        <div><b>Kim</b><p>{USER_COMMENT}</p></div><div><b>Lou</b><p>{USER_COMMENT} Really.</p></div></section></article></main>""",
        ["Short note", A],
    ),
    (
        f"""<div class="navbar">{NAV_LINKS}</div><div class="container"><div class="row"><div class="col-md-8">
        <h1>Proofing</h1><p class="lead">{A}</p><h3 id="more-steam">More steam</h3><p>{B}</p><p>{C}</p></div>
        <div class="col-md-4"><div class="card"><h5>Categories</h5>{NAV_LINKS}</div></div></div></div>
        <footer class="py-5"><p>Copyright Crumb 2024</p></footer>""",
        ["Proofing", A, "More steam", B, C],
    ),
    (
        f"""<article><header class="article-header"><h1>Crust science</h1></header><div class="article__body"><p>{A}</p>
        <p>As <a class="story-link more-info" href="/x">our test</a> showed, <em class="alert-word">heat</em> wins.</p>
        <p>{C}</p></div><footer class="article-footer">{NAV_LINKS}</footer></article>
        <section class="recirc"><h2>You may also like</h2>{NAV_LINKS}</section>""",
        ["Crust science", A, "As our test showed, heat wins.", C],
    ),
]

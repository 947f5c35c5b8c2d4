"""Held-out synthetic pages modeled on common sites, written after the default model's layouts and not used to tune them.

In each layout, `[[n]]` is a placeholder for an n-word block of main content, and `[n]` for n words of boilerplate.
"""

import re
from itertools import count

from tests.llm.corpus import generate_text

_MENU = "<ul>" + '<li><a href="/">[2]</a></li>' * 5 + "</ul>"
_LAYOUTS = {
    "blog engine": f"""<div id="page" class="hfeed site"><header id="masthead">
        <p class="site-title"><a href="/">[2]</a></p><p class="site-description">[7]</p>{_MENU}</header>
        <div id="primary"><article class="post-12 type-post hentry"><header class="entry-header">
        <h1 class="entry-title">[[6]]</h1></header><div class="entry-content"><p>[[55]]</p><h2>[[3]]</h2><p>[[80]]</p>
        <ol><li>[[9]]<li>[[14]]</ol></div><footer class="entry-footer">[6]</footer></article><div id="comments">
        <ol class="comment-list"><li><article><p>[60]</p></article></ol></div></div>
        <div id="secondary" class="widget-area"><h2>[2]</h2>{_MENU}</div></div>""",
    "manual": f"""<div class="related" role="navigation">{_MENU}</div><div class="document">
        <div class="body" role="main"><section id="usage"><h1>[[2]]</h1><p>[[30]]</p>
        <div class="highlight"><pre><span class="c1">[[8]]</span></pre></div><section id="search-options"><h2>[[2]]</h2>
        <p>[[45]]</p><dl><dt>[[2]]<dd><p>[[18]]</p></dl></section></section></div>
        <div class="docsidebar" role="navigation"><h3>[2]</h3>{_MENU}</div></div><div class="footer">[9]</div>""",
    "encyclopedia": f"""<div id="panel"><h3>[1]</h3>{_MENU}<h3>[1]</h3>{_MENU}</div><div id="content"><h1>[[2]]</h1>
        <div id="bodyContent"><div class="parser-output"><p>[[70]]</p><h2><span id="History">[[1]]</span></h2>
        <p>[[90]]</p><h2><span id="Popular_culture">[[3]]</span></h2><p>[[40]]</p></div></div></div><div id="footer">
        <p>[25]</p></div>""",
    "newspaper": f"""<div role="dialog"><p>[40]</p><button>[1]</button></div><header>{_MENU}</header><main><article>
        <h1>[[9]]</h1><p class="standfirst">[[22]]</p><figure><img src="a"><figcaption>[[11]]</figcaption></figure>
        <div itemprop="articleBody"><p>[[35]]</p><p>[[41]]</p><div class="ad-slot">[1]</div><p>[[28]]</p>
        <blockquote>[[19]]</blockquote><p>[[33]]</p></div></article><section class="most-popular">
        <h2>[2]</h2>{_MENU}</section></main><footer>[14]</footer>""",
    "utility classes": f"""<div class="flex h-16 items-center">{_MENU}</div><div class="mx-auto max-w-2xl">
        <h1 class="text-3xl font-bold">[[7]]</h1><div class="mt-6"><p class="mb-4">[[48]]</p><p class="mb-4">[[62]]</p>
        <p class="mb-4">[[21]]</p></div></div><div class="border-t py-8 text-sm">&copy; [6]</div>""",
    "web components": f"""<site-header>{_MENU}</site-header><page-body><story-view><h1>[[5]]</h1><p>[[50]]</p>
        <pull-quote>[[12]]</pull-quote><p>[[44]]</p></story-view><div class="comments"><reader-remark>
        <p>[50]</p></reader-remark></div></page-body><site-footer>&copy; [8]</site-footer>""",
    "journal": f"""<nav>{_MENU}</nav><main><article><h1>[[12]]</h1><section id="abstract"><h2>[[1]]</h2><p>[[90]]</p>
        </section><section id="related-work"><h2>[[2]]</h2><p>[[110]]</p></section><section id="discussion">
        <h2>[[1]]</h2><section><h3>[[3]]</h3><p>[[100]]</p></section><p>[[70]]</p></section></article>
        <aside>{_MENU}</aside></main>""",
    "recipe": f"""<header><a href="/">[2]</a><form><input></form></header><div class="recipe"><h1>[[4]]</h1>
        <p>[[38]]</p><h2>[[1]]</h2><ul><li>[[3]]<li>[[4]]<li>[[2]]<li>[[5]]</ul><h2>[[1]]</h2>
        <ol><li>[[25]]<li>[[31]]</ol></div><div class="newsletter"><h3>[4]</h3><p>[18]</p><input></div>
        <footer>{_MENU}</footer>""",
    "old home page": """<center><a href="/">[1]</a> | <a href="/">[1]</a> | <a href="/">[2]</a></center><hr>
        <h2>[[5]]</h2><font size=2>[[60]]<br><br>[[75]]<br><br>[[20]]</font><hr><address>&copy; [7]</address>""",
    "code host": f"""<header class="AppHeader">{_MENU}</header><main><nav>{_MENU}</nav><div class="Layout">
        <div class="Layout-main"><article class="markdown-body"><div class="markdown-heading"><h1>[[1]]</h1></div>
        <p>[[24]]</p><div class="highlight"><pre>[[5]]</pre></div>
        <table><tr><th>[[1]]<th>[[1]]<tr><td>[[2]]<td>[[9]]</table></article></div><div class="Layout-sidebar">
        <h2>[1]</h2><p>[15]</p></div></div></main><footer>[9]</footer>""",
    "public office": f"""<a class="skip-link" href="#c">[4]</a><div class="cookie-banner"><h2>[3]</h2><p>[25]</p></div>
        <header>{_MENU}</header><div class="breadcrumbs">{_MENU}</div><main id="c"><div class="two-thirds">
        <h1>[[6]]</h1><p>[[16]]</p><div class="inset-text">[[20]]</div><h2>[[3]]</h2><p>[[12]]</p>
        <ul><li>[[6]]<li>[[8]]</ul></div><div class="one-third"><h2>[2]</h2>{_MENU}</div></main><div class="feedback">
        <h2>[4]</h2><button>[1]</button></div>""",
    "tagged post": f"""<div class="navbar">{_MENU}</div><article class="post category-social tag-search"><h1>[[8]]</h1>
        <div class="post-body"><p>[[66]]</p><p>[[52]]</p></div></article><div class="author-box"><p>[30]</p></div>
        <footer>[10]</footer>""",
}


def _render_layout(layout: str) -> tuple[str, str]:
    content_blocks, seeds = [], count()

    def fill_placeholder(match: re.Match) -> str:
        text = generate_text(next(seeds), int(match[2]))
        content_blocks.extend([text] * bool(match[1]))
        return text

    return re.sub(r"\[(\[?)(\d+)]+", fill_placeholder, layout), "\n".join(
        content_blocks
    )


# Maps each page name to (HTML, expected main text).
UNSEEN_PAGES = {name: _render_layout(layout) for name, layout in _LAYOUTS.items()}

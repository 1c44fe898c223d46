"""Labelled page layouts that the extraction model is trained on.

Each layout was written for this purpose. ``~N`` stands for N words of text, ``~N.`` for a
sentence of N words; elements with the attribute ``main`` hold the article.
"""

import re

LAYOUTS = [
    "<head><title>~5</title></head><body><nav><ul><li><a>~1</a><li><a>~1</a><li><a>~2</a></ul></nav>"
    "<article main><h1>~6</h1><p>~40.</p><p>~60.</p><p>~3.</p></article><footer>&copy; ~2 ~6.</footer>",
    "<body><header><a>~2</a><form><input><button>~1</button></form></header><div class=ad>~8.</div>"
    "<article main><h1>~9.</h1><p>~12.</p><p>~2.</p><p>~80.</p></article><footer>&copy; ~3</footer>",
    "<body><div id=header><h1><a>~2</a></h1><p>~5</p></div><div id=menu><a>~1</a> <a>~1</a> <a>~2</a></div>"
    "<div id=content main><h2>~7</h2><p>~30.</p><ul><li>~8</li><li>~6.</li></ul><p>~50.</p></div>"
    "<div id=sidebar><h3>~2</h3><p>~15.</p><ul><li><a>~4</a></li><li><a>~5</a></li></ul></div><div id=footer>~6 <a>~1</a></div>",
    "<body><div class=cookie-notice><p>~20.</p><button>~1</button></div><header><nav><a>~1</a> <a>~1</a></nav></header>"
    "<main><div main><h1>~8</h1><p>~45.</p><blockquote>~20.</blockquote><p>~35.</p></div>"
    "<section class=comments><h2>~1</h2><div class=comment><p>~25.</p></div><div class=comment><p>~4.</p></div></section></main>"
    "<footer><p>~10.</p></footer>",
    "<body><nav><a>~1</a> <a>~1</a></nav><article><div main><h1>~6</h1><p>~50.</p></div><div class=advert><p>~12.</p></div>"
    "<div main><p>~40.</p><p>~5.</p></div><aside><h3>~3</h3><p>~20.</p></aside><p main>~30.</p></article>"
    "<div class=newsletter><form><p>~9.</p><input><button>~2</button></form></div><footer>~4</footer>",
    "<body><table><tr><td class=nav><a>~1</a><br><a>~1</a><br><a>~2</a></td><td class=text main><h1>~5</h1>~60.<br><br>~40.<br>~6.</td>"
    "</tr></table><p class=copyright>&copy; ~5</p>",
    "<body><div class=top-banner>~10.</div><div class=breadcrumb><a>~1</a> &gt; <a>~2</a></div><div class=post main><h1>~10</h1>"
    "<p>~25.</p><h2>~4</h2><p>~70.</p><h2>~3</h2><ol><li>~12.</li><li>~10.</li></ol><pre>~15</pre></div>"
    "<div class=share><a>~1</a> <a>~1</a></div><div class=related><h3>~2</h3><a>~8</a><a>~9</a></div><div id=comments><p>~18.</p><p>~30.</p></div>",
    "<body><div role=dialog class=popup><p>~14.</p><a>~1</a></div><section class=story main><h1>~7</h1><p>~4.</p><p>~4.</p><p>~90.</p>"
    "<figure><img><figcaption>~9.</figcaption></figure><table><tr><th>~1</th><th>~2</th></tr><tr><td>~2</td><td>~1</td></tr></table>"
    "<p>~20.</p></section><aside class=widget><p>~30.</p></aside><footer><ul><li><a>~2</a></li></ul></footer>",
    "<body><header><h2>~3</h2><p>~8.</p></header><div class=wrapper><article main><p>~2.</p><p>~1.</p><p>~30.</p><p>~1.</p></article>"
    "<div class=sponsored><h4>~4</h4><p>~22.</p></div></div><section id=respond><h3>~2</h3><form><label>~1</label><textarea></textarea></form></section>",
    "<body><p main>~35.</p><p main>~50.</p><p main>~12.</p><div class=footer>~5 <a>~1</a></div>",
    "<body><div class=login><form>~3 <input> <a>~2</a></form></div><article><header main><h1>~8</h1></header><div class=share-links><a>~1</a></div>"
    "<section main><p>~55.</p><p>~8.</p></section><footer class=tags><a>~1</a> <a>~1</a></footer>"
    "<section class=comments><article class=comment><p>~40.</p></article><article class=comment><p>~12.</p></article></section></article>",
    "<body><div class=alert>~12.</div><nav class=menu><ul><li>~1</li><li>~1</li></ul></nav><main main><h1>~4</h1><div>~45.</div><div>~30.</div></main>"
    "<div class=sidebar><div>~25.</div></div><footer><small>~9.</small></footer>",
]


def labelled_pages() -> list[str]:
    """The layouts as HTML, with plain words in place of the marks."""
    def words(mark: re.Match) -> str:
        text = " ".join(["words", "and", "text", "of", "the", "page"][i % 6] for i in range(int(mark[1])))
        return text.capitalize() + mark[2]

    return [re.sub(r"~(\d+)(\.?)", words, layout) for layout in LAYOUTS]

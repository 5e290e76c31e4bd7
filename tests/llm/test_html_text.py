import time

import numpy as np
import pytest

from consoflow.llm import html_text

# All pages are made up for the tests.
ONE = "The river rose by two metres during the night, and the old bridge was closed."
TWO = "Engineers, who had warned of this for years, will inspect it on Monday; until then, traffic goes by the hill road."
THREE = "Nobody was hurt."
LINKS = "<ul>" + "".join(f"<li><a href='/{i}'>Section {i}</a></li>" for i in range(12)) + "</ul>"


def blocks(*texts):
    return "\n\n".join(texts)


PAGES = {
    "semantic elements": (
        f"<!doctype html><html><head><title>Not me</title><style>p{{x:1}}</style></head><body><header><h1>The Daily</h1></header><nav>{LINKS}</nav>"
        f"<main><article><header><h1>Flood</h1></header><p>{ONE}<p>{TWO}</p><aside><p>{ONE}</p></aside><ul><li>Hill road<li>Ferry</ul>"
        f"<footer>Share this!</footer></article></main><footer><p>{TWO}</p></footer></body></html>",
        blocks("Flood", ONE, TWO, "Hill road", "Ferry"),
    ),
    "named parts only": (
        f"<body class='has-sidebar'><div id='topNav'>{LINKS}</div><div class='cookie-notice'><p>We use cookies. Please agree, or leave.</p></div>"
        f"<div class=wrapper><div class=story><h1>Flood</h1><p>{ONE}</p><p>{THREE}</p><p>{TWO}</p></div><div class='sidebar-inner'><p>{TWO}</p></div></div>"
        f"<section id='comments'><div class=c1><p>{TWO}</p><p>First! I said so, twice, and nobody listened.</p></div></section></body>",
        blocks("Flood", ONE, THREE, TWO),
    ),
    "no names at all": (
        f"<div>{LINKS}</div><div><h1>Flood</h1><div><p>{ONE}</p><p>{TWO}</p><h2>Outlook</h2><p>{THREE}</p></div></div><div>{LINKS}</div>",
        blocks("Flood", ONE, TWO, "Outlook", THREE),
    ),
    "comments as articles": (
        f"<main><article><h2>Flood</h2><p>{ONE}</p><p>{TWO}</p></article><div id=comments><article class='comment-body'><p>{TWO}</p></article></div></main>",
        blocks("Flood", ONE, TWO),
    ),
    "references and white space": (
        f"<article><p>Fish &amp; chips &lt;b&gt;\n\t caf&eacute;&nbsp;&#8364;5,<br>today &#x1F41F;<wbr>s.</p><pre>a\n   b</pre><!-- <p>no</p> --><p>{TWO}</p></article>",
        blocks("Fish & chips <b> café €5, today \U0001f41fs.", "a b", TWO),
    ),
    "scripts that hold markup": (f"<article><script>var a='<p>{ONE}</p>';</script><p>{TWO}</p><script>if (a < b) x('</article>')</SCRIPT ><p>{ONE}</p></article>", blocks(TWO, ONE)),
    "hidden and form": (f"<article><p>{ONE}</p><div hidden><p>{TWO}</p></div><p style='display: none'>x.</p><form><label>Name</label></form><p>{THREE}</p></article>", blocks(ONE, THREE)),
    "tables": (f"<article><p>{ONE}</p><table><tr><th>Year<th>Level<tr><td>2001<td>4.5 m</table><p>{TWO}</p></article>", blocks(ONE, "Year Level", "2001 4.5 m", TWO)),
    "never closed": (f"<body><nav><ul><li><a href=x>Home</a><article><h1>Flood<p><b>{ONE}<br><p>{TWO}", blocks("Flood", ONE, TWO)),
    "one word": ("<body><nav><a>Home</a></nav><article><p>Er.</p></article>", "Er."),
    "plain text": ("just a < b and\n c > d", "just a < b and c > d"),
    "only a menu": (f"<nav>{LINKS}</nav>", ""),
    "empty": ("", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_page(name):
    html, want = PAGES[name]
    assert html_text.main_text(html) == want


def test_ratios_tell_running_text_from_lists():
    paths, length, marks = np.array([1, 1, 1, 2, 2, 2, 2]), np.array([8, 9, 7, 300, 20, 250, 400]), np.array([0, 0, 0, 5, 1, 4, 6])
    score = html_text.path_scores(paths, length, marks)
    assert (score[3:] > 2 * score[:2].max()).all()
    assert html_text.path_scores(paths[:1], length[:1], marks[:1]).shape == (1,)


def test_columns_and_odd_rows(spark):
    rows = [(1, "u", PAGES["tables"][0], "own", -1), (1, "u", PAGES["tables"][0], "own", -1), (None, None, None, None, None), (3, "u", "", "own", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars long")
    found = html_text.extract_text(pages)
    assert found.columns == pages.columns
    want = PAGES["tables"][1]
    assert sorted(((row.page_id or 0, row.text, row.n_chars) for row in found.collect())) == [(0, "", 0), (1, want, len(want)), (1, want, len(want)), (3, "", 0)]
    assert html_text.extract_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("piece", ["<div>", "<p><b>", "<a '\"", "</x>", "<li><ul>", "<!-", "&", "<td><table>", "<script>"])
def test_long_broken_pages_take_time_in_proportion(piece):
    began = time.process_time()
    html_text.main_text(piece * 40_000)
    assert time.process_time() - began < 10

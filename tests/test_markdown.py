"""Tests for converting wiki markup to Markdown."""

from __future__ import annotations

import re

import pytest

from pagejury.operators.markdown import with_markdown
from pagejury.plans.texts import dump_text_to_markdown
from tests.helpers import create_df, rows, get_test_data_dir

CASES = {
    "nothing": (None, None),
    "plain": (" É 🎻 a < b & c\n", " É 🎻 a < b & c\n"),
    "headings": ("= A =\n== B=C == \n====D====\n=e", "# A\n## B=C\n#### D\n\\=e"),
    "emphasis": ("'''''a''''' '''b''' ''c'' d's", "***a*** **b** *c* d's"),
    "links": (
        "[[A (b)]] [[C: d|e]] [[F#g]]",
        "[A (b)](<./A (b)>) [e](<./C: d>) [F#g](<./F#g>)",
    ),
    "web links": (
        "[http://a.test b c] [http://d.test]",
        "[b c](<http://a.test>) <http://d.test>",
    ),
    "lists": (
        "* a\n**b\n# c\n#* d\n: e\n; f",
        "- a\n    - b\n1. c\n    - d\n> e\n**f**",
    ),
    "redirect": ("#redirect [[A]]", "Redirect to [A](<./A>)"),
    "special characters": ("2*3 a_b C:\\d `e`", "2\\*3 a\\_b C:\\\\d \\`e\\`"),
    "templates": ("a{{b|{{c|{d}}}|e}}f }} {{g", "a{d} ef }} {{g"),
    "inline templates": (
        "He ran {{convert|5|km}} in {{lang|fr|Paris}}{{clear}}, {{q| text = to [[A|b]] |by=}}.",
        "He ran 5 km in Paris, to [b](<./A>).",
    ),
    "box": (
        "{{Box\n| born = {{year|1901}}\n| died =\n| a\n}}\nb",
        "\n- born: 1901\n- a\nb",
    ),
    "deep templates": ("{{a|" * 300 + "b" + "}}" * 300, "b"),
    "many templates": (
        f"{'word ' * 12}{{{{a|b}}}} " * 30_000,
        f"{'word ' * 12}b " * 30_000,
    ),
    "addresses": (
        "[http://a.test/b_c] http://d.test/_e f_",
        "<http://a.test/b_c> http://d.test/_e f\\_",
    ),
    "formula": (
        "<math>a_{{1}} * \\b''</math> <code>c_d</code>",
        "$a_{{1}} * \\b''$ `c_d`",
    ),
    "code": ("<pre>* é_[[b]]\n# c</pre>", "\n```\n* é_[[b]]\n# c\n```\n"),
    "dropped": ("a<!-- b\n--><ref>c</ref><ref name=d/>e__TOC__[[Category:F]]", "ae"),
    "image": ("[[File:A.png|thumb|of [[B]]]]c<noinclude>d</noinclude>", "cd"),
    "literal": ("<nowiki>[[a]]</nowiki> ''b''", "&#91;&#91;a&#93;&#93; *b*"),
    "table": (
        'x\n{| class="t"\n|-\n! a !! b\n|-\n| [[C|c]] || d\n|- id="r"\n| e\n| f\n|}\ny',
        "x\n| a | b |\n| --- | --- |\n| [c](<./C>) | d |\n| e | f |\ny",
    ),
    "long caption": ("[[File:A.png|" + "word " * 40_000 + "]]b", "b"),
    "long": ("''a'' {{b}} [[c]] " * 20_000, "*a*  [c](<./c>) " * 20_000),
}
# Matches footnotes, tags, the redirect marker, and template and argument names.
HIDDEN_MARKUP_PATTERN = (
    r"(?is)<ref[^>]*/>|<ref.*?</ref>|</?noinclude>|\[\[Category:.*?\]\]|#REDIRECT"
    r"|\{\{[^|}]*|\|[\w\s]+="
)


@pytest.fixture(scope="module")
def converted(spark):
    texts_df = create_df(
        spark, "name string, body string", [(k, text) for k, (text, _) in CASES.items()]
    )
    return dict(rows(with_markdown(texts_df), "name", "markdown_text"))


@pytest.mark.parametrize("name", CASES)
def test_conversion(converted, name):
    assert converted[name] == CASES[name][1]


def test_dump_conversion_removes_markup_and_preserves_visible_words(spark):
    for _, body, markdown in rows(
        dump_text_to_markdown(spark, get_test_data_dir("sf0.01"))
    ):
        assert (body is None) == (markdown is None)
        assert not re.search(
            r"\[\[|\]\]|'''|\{\{|^==|<ref", markdown or "", re.MULTILINE
        )
        visible_text = re.sub(HIDDEN_MARKUP_PATTERN, " ", body or "")
        assert set(re.findall(r"[^\W_]+", visible_text)) <= set(
            re.findall(r"[^\W_]+", markdown or "")
        )

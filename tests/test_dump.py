"""Compare the XML dump queries with pure-Python reference implementations."""

from __future__ import annotations

import re
from collections import Counter, namedtuple
from xml.etree import ElementTree

import pytest

from pagejury import schemas
from pagejury.jobs.texts import load_dump
from pagejury.operators.dump import select_pages
from pagejury.operators.redirects import resolve_redirects
from pagejury.plans import audits, steps, targets, texts
from pagejury.plans.inputs_sql import BODIES, INDEX, REPLIES
from tests.awkward_tables import page_xml
from tests.helpers import assert_rows_equal, create_df, rows, fetch_sql_rows

Page = namedtuple(
    "Page", "page_id title namespace redirect revision_count revision_id body"
)


def parse_int(text):
    return int(text) if re.fullmatch(r"\s*-?[0-9]+\s*", text or "") else None


def parse_page(xml):
    try:
        page = ElementTree.fromstring(xml)
    except ElementTree.ParseError:
        return None
    revisions = page.findall("revision")
    redirect = page.find("redirect")
    last_revision = revisions[-1] if revisions else ElementTree.Element("revision")
    parsed = Page(
        parse_int(page.findtext("id")),
        page.findtext("title"),
        parse_int(page.findtext("ns")),
        None if redirect is None else redirect.get("title"),
        len(revisions),
        parse_int(last_revision.findtext("id")),
        last_revision.findtext("text") or None,
    )
    return None if parsed.page_id is None else parsed


def read_valid_records(data_dir):
    records = sorted(fetch_sql_rows(data_dir, "FROM dump_pages"))
    return [
        (record_no, page) for record_no, xml in records if (page := parse_page(xml))
    ]


def follow_redirects(pages):
    pages_by_title = {
        page.title: page for _, page in sorted(pages.items(), reverse=True)
    }
    for start_page in pages.values():
        page, visited = start_page, set()
        while page and page.redirect is not None and page.page_id not in visited:
            visited.add(page.page_id)
            page = pages_by_title.get(page.redirect)
        if visited and page and page.redirect is None:
            yield start_page.page_id, "resolved", page.page_id, len(visited)
        elif visited:
            yield start_page.page_id, "loop" if page else "broken", None, None


@pytest.fixture(scope="module")
def pages(any_tables):
    return {page.page_id: page for _, page in read_valid_records(any_tables)}


@pytest.fixture(scope="module")
def select(any_tables):
    return lambda clause: fetch_sql_rows(
        any_tables, f"WITH {BODIES}, {INDEX}, {REPLIES} SELECT {clause}"
    )


def get_page_body(pages, page_id):
    return pages[page_id].body if page_id in pages else None


def test_current_pages(spark, any_tables, pages):
    assert_rows_equal(texts.load_dump_pages(spark, any_tables), list(pages.values()))


def test_last_revision_and_page_selection(spark, any_tables, select):
    records = read_valid_records(any_tables)
    target_ids = set(select("page_id FROM targets"))
    revisions = [
        (record_no, page.page_id, page.revision_id, page.body)
        for record_no, page in records
    ]
    assert_rows_equal(steps.last_revision(spark, any_tables), revisions)
    selected = [
        (record_no, *page)
        for record_no, page in records
        if (page.page_id,) in target_ids
    ]
    assert_rows_equal(steps.select_pages(spark, any_tables), selected)


def test_redirects(spark, any_tables, pages):
    assert_rows_equal(
        texts.resolve_redirects(spark, any_tables), list(follow_redirects(pages))
    )


def test_redirect_views_are_attributed_to_target_pages(
    spark, any_tables, pages, select
):
    totals = dict(select("* FROM totals"))
    redirect_views = Counter()
    redirect_targets = {
        page_id: target_id for page_id, _, target_id, _ in follow_redirects(pages)
    }
    for page_id in redirect_targets.keys() & totals.keys():
        redirect_views[redirect_targets[page_id]] += totals[page_id]
    expected = [
        (
            page_id,
            direct := totals.get(page_id, 0),
            redirect_views[page_id],
            direct + redirect_views[page_id],
        )
        for (page_id,) in select("page_id FROM members")
        if page_id not in redirect_targets
        and (page_id in totals or page_id in redirect_views)
    ]
    assert_rows_equal(targets.targets_with_redirect_views(spark, any_tables), expected)


def test_article_pagerank(spark, any_tables, pages):
    articles = [
        page for page in pages.values() if page.namespace == 0 and page.redirect is None
    ]
    ids_by_title, links = {}, {}
    for page in articles:
        ids_by_title.setdefault(page.title, set()).add(page.page_id)
    for page in articles:
        wikilinks = re.findall(r"\[\[([^\[\]]*)\]\]", page.body or "")
        dst_ids = (
            ids_by_title.get(re.split("[|#]", link)[0], ()) for link in wikilinks
        )
        links[page.page_id] = set().union(*dst_ids) - {page.page_id}

    ranks = {page_id: 1 / len(links) for page_id in links}
    for _ in range(20):
        dangling_mass = sum(
            ranks[page_id] for page_id, dst_ids in links.items() if not dst_ids
        )
        contribs = Counter()
        for page_id, dst_ids in links.items():
            contribs.update(
                {dst_id: ranks[page_id] / len(dst_ids) for dst_id in dst_ids}
            )
        ranks = {
            p: 0.15 / len(links) + 0.85 * (contribs[p] + dangling_mass / len(links))
            for p in links
        }
    in_degrees = Counter(dst_id for dst_ids in links.values() for dst_id in dst_ids)
    expected = [(p, in_degrees[p], len(links[p]), ranks[p]) for p in links]
    assert_rows_equal(texts.article_link_rank(spark, any_tables), expected)


def test_reconciliation(spark, any_tables, pages, select):
    entries = select("page_id, title FROM entries")
    articles = dict(select("page_id, title FROM articles"))
    known_ids = {p for (p,) in select("page_id FROM wiki_page")}
    indexed_ids = dict(entries).keys()
    problems = {
        "not_in_index": pages.keys() - indexed_ids,
        "index_only": indexed_ids - pages.keys(),
        "index_title_differs": {
            p for p, title in entries if p in pages and pages[p].title != title
        },
        "not_in_dump": articles.keys() - pages.keys(),
        "deleted": pages.keys() - known_ids,
        "moved": {
            p for p in articles.keys() & pages.keys() if articles[p] != pages[p].title
        },
    }
    expected = [
        (page_id, problem) for problem, ids in problems.items() for page_id in ids
    ]
    assert_rows_equal(texts.reconcile_dump_with_pages(spark, any_tables), expected)


def test_missing_summary_falls_back_to_dump(spark, any_tables, pages, select):
    summaries = dict(select("page_id, page_body FROM bodies"))
    expected = []
    for page_id, title in select("page_id, page_title FROM targets"):
        body = summaries.get(page_id, get_page_body(pages, page_id))
        source = "summary" if page_id in summaries else "dump" if body else "none"
        expected.append((page_id, title, source, body))
    assert_rows_equal(texts.bodies_with_dump_fallback(spark, any_tables), expected)


def test_coverage(spark, any_tables, pages, select):
    metrics = select("""page_id, view_count, page_id IN (SELECT page_id FROM bodies),
           (SELECT count(DISTINCT id) FROM news_entries n WHERE n.page_id = t.page_id),
           (SELECT count(*) FROM checked c WHERE c.page_id = t.page_id),
           (SELECT count(*) FROM valid v WHERE v.page_id = t.page_id),
           title IN (SELECT title FROM verdicts)
           FROM targets t""")
    expected = [
        (*row[:3], get_page_body(pages, row[0]) is not None, *row[3:])
        for row in metrics
    ]
    assert_rows_equal(audits.target_coverage(spark, any_tables), expected)


def test_edge_case_and_malformed_records(spark, warehouse):
    # The last five records are intentionally malformed.
    records = [
        page_xml(1, "Old", "first record"),
        page_xml(1, " A & B ", "old", " \n<id>2</id> &amp; </page>\t"),
        page_xml(2, "Blanked", "old", ""),
        page_xml(3, "Blank", " \n", namespace="x", redirect=""),
        "<page><revision><id>8</id><text>a<![CDATA[<b>]]></text></revision><id>4</id></page>",
        "<page><id>5</id><id>6</id><revision><text>old</text></revision><revision/></page>",
        "<page><revision><id>6</id></revision></page>",
        page_xml("7.0", "No integer"),
        page_xml(1, "Bare", "x").replace(">x<", ">a & b<"),
        page_xml(1, "Crossed", "x").replace(
            "</id></contributor>", "</contributor></id>"
        ),
        page_xml(1, "Unclosed", "x").replace("</revision>", ""),
    ]
    dump_df = create_df(spark, schemas.DUMP_PAGES, enumerate(records))
    assert_rows_equal(
        load_dump(warehouse, dump_df), [parse_page(xml) for xml in records[1:6]]
    )
    assert_rows_equal(
        warehouse.read(schemas.REJECTED_RECORDS), list(enumerate(records))[6:]
    )
    targets_df = create_df(spark, "page_id bigint", [(1,), (1,), (4,), (6,), (8,)])
    assert rows(select_pages(dump_df, targets_df), "record_no") == [(0,), (1,), (4,)]


def test_long_redirect_chains_and_loops(spark):
    redirects = {page_id: page_id + 1 for page_id in range(120)} | {
        40: None,
        70: 999,
        119: 90,
    }
    pages = {
        p: Page(p, str(p), 0, target and str(target), 1, 1, "")
        for p, target in redirects.items()
    }
    dump_df = create_df(spark, schemas.CURRENT_PAGES, pages.values())
    assert_rows_equal(resolve_redirects(dump_df), list(follow_redirects(pages)))

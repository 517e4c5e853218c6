"""Small synthetic raw tables with low cardinality, so ties, duplicates and gaps are common.

The malformed XML, JSON and ledger values are intentional.
"""

from __future__ import annotations

import random
from datetime import datetime
from itertools import product, starmap
from xml.sax.saxutils import escape, quoteattr

from tests.helpers import answer, make_reply, tokens, write_tables

TITLES = [
    *(
        "Ada_Lin",
        "Ada Lin",
        "ada_lin",
        "Mar_%",
        "m🎻r",
        "Élan",
        "null",
        '"Q',
        "a\\b",
        "X:_y",
        "Ω",
    ),
    *(f"Page_{i}" for i in range(14)),
]
CATEGORIES = ["Contents", "Performers", "Living_people", "Singers", "Tenors", "Lost"]
FILES = [
    "pageviews-202410-user.bz2",
    "pageviews-202411-user.csv",
    "pageviews-202502-user.bz2",
    "pageviews-20250228-user.csv",
    "pageviews-202503-user.bz2",
    "pageviews-202500-user.bz2",
    "pageviews-20251-user.csv",
    "old-pageviews-202501-user.csv",
]
REPLY_CONTENTS = [
    *starmap(
        answer, product([True, False], [True, False], ["é\n"], ["", "amends", None])
    ),
    *(None, "", "[]", answer() + " or so", answer("true"), '{"is_toxic": true}'),
]


def page_xml(page_id, title, *texts, namespace=0, redirect=None):
    """Build a dump record with one revision per text.

    Revision ids descend so that tests can distinguish document order from id order.
    """
    revisions = "".join(
        f"<revision><id>{900 - i}</id><contributor><id>1</id></contributor>"
        f'<text xml:space="preserve">{escape(text)}</text></revision>'
        for i, text in enumerate(texts)
    )
    redirect_tag = (
        "" if redirect is None else f"<redirect title={quoteattr(redirect)} />"
    )
    header = f"<title>{escape(title)}</title><ns>{namespace}</ns><id>{page_id}</id>"
    return f"<page>{header}{redirect_tag}{revisions}</page>"


def write_edge_case_tables(data_dir, seed=7):
    rng = random.Random(seed)
    return write_tables(
        data_dir,
        **_generate_wiki_tables(rng),
        **_generate_text_tables(rng),
        **_generate_judge_tables(rng),
        **_generate_ledger_tables(rng),
    )


def _add_duplicates(rng, records):
    records = records + rng.choices(records, k=len(records) // 4)
    return rng.sample(records, len(records))


def _get_titles_with_spaces():
    return sorted({title.replace("_", " ") for title in TITLES})


def _generate_wiki_tables(rng):
    choice = rng.choice
    pages = [(i, 1 if i == 20 else 0, title) for i, title in enumerate(TITLES)]
    pages += [(100 + i, 14, title) for i, title in enumerate(CATEGORIES)]
    target_names = [
        name.encode() for name in [*CATEGORIES, "Living_people", "living_people"]
    ]
    links = {(rng.randrange(27), choice([2, 6, *range(10)])): "page" for _ in range(90)}
    links |= {
        (choice([3, *range(100, 105)]), rng.randrange(6)): "subcat" for _ in range(14)
    }
    pageview_lines = [
        (
            choice(FILES),
            datetime(2025, 3, choice([1, 5, 9])),
            choice(["en.wiki", "de.wiki"]),
            choice(['"Q', "#", "a\\", None]),
            choice([None, 0, 0, *range(28)]),
            choice(["desktop", None]),
            choice([None, 0, 1, 1, 2, 2**33]),
            choice([None, "A1", "\\2]2_2", "B0", "A1A1C2", "A", "a1", "A" + "9" * 13]),
        )
        for _ in range(200)
    ]
    return {
        "wiki_page": pages,
        "linktarget": list(enumerate([*target_names, b"A\xffB"])),
        "categorylinks": [(*link, link_type) for link, link_type in links.items()],
        "pageview_lines": _add_duplicates(rng, pageview_lines),
    }


def _generate_text_tables(rng):
    choice = rng.choice
    titles = _get_titles_with_spaces()

    def generate_wikitext():
        links = [
            f"[[{choice(titles)}{choice(['', '|a', '#b', ' '])}]]"
            for _ in range(choice([0, 2, 6]))
        ]
        return choice(["", " ", "<id>3</id></page>"]) + "".join(links)

    def generate_page_xml():
        texts = [generate_wikitext() for _ in range(choice([0, 1, 1, 3]))]
        redirect = choice([None, None, choice(titles)])
        xml = page_xml(rng.randrange(30), choice(titles), *texts, redirect=redirect)
        return xml.replace("</page>", "<cut</page>") if rng.random() < 0.1 else xml

    index_lines = [
        f"{choice([5, 70, 2**40, '', '9x'])}:{rng.randrange(32)}:{choice(['', *titles])}"
        for _ in range(60)
    ]
    news_entries = [
        (
            i,
            choice([None, 0, 0, 1, 2, 99]),
            "u",
            choice([None, "", "h", f"h{i}"]),
            "t",
            "m",
        )
        for i in range(40)
    ]
    return {
        "dump_pages": [(3 * i, generate_page_xml()) for i in range(50)],
        "dump_index_lines": list(enumerate(index_lines)),
        "page_summaries": [
            (
                title,
                choice(["ok"] * 8 + ["error"]),
                choice([None, "", *(" 🎻" * n for n in range(9))]),
            )
            for title in TITLES[:-2]
        ],
        "summary_updates": [
            (title, "ok" if i % 4 else "error", "x" * i)
            for i, title in enumerate(TITLES[::2])
        ],
        "news_entries": _add_duplicates(rng, news_entries),
    }


def _generate_judge_tables(rng):
    choice = rng.choice
    dimensions = ["honesty", "fair_play"]
    token_values = [
        None,
        " ",
        '"is_toxic"',
        '"is_toxic" :',
        ":",
        " true",
        "fal se",
        "True",
    ]

    def generate_logprobs():
        entries = tokens(choice([0.31, 0.55, 0.97, 1.0]), choice([6, 9, 9, 9, 9, 9]))
        return [{**entry, "token": choice(token_values)} for entry in entries]

    replies = [
        make_reply(
            reply_id,
            page_id := choice([0, 0, 0, 1, 2, 3, 4, 5, 26]),
            minute=choice([0, 1, 59, 60, 200]),
            page_title=TITLES[page_id % len(TITLES)],
            instance_id=choice([1, 2, 5, 9]),
            model=choice(["brindle-70b", "alder", "Zinnia"]),
            dimension=choice(dimensions),
            content=choice(REPLY_CONTENTS),
            logprobs=generate_logprobs(),
            error=choice([None] * 12 + [""]),
        )
        for reply_id in range(220)
    ]
    verdict_titles = [
        *_get_titles_with_spaces()[1::2],
        "",
        "PAGE_1 ",
        "Nobody",
        "Page 2",
        "Ada Lin",
    ]
    bool_values = [True, False, None]
    text_values = ["", " ", 'a "b"\n', None]
    return {
        "model_replies": _add_duplicates(rng, replies),
        "verdicts": [
            (
                f"id of {title}",
                title,
                choice(bool_values),
                choice(bool_values),
                choice([None, 0.125, 0.995, 1.0]),
                choice(text_values),
                choice(text_values),
                choice([*dimensions, None, "unknown"]),
            )
            for title in dict.fromkeys(verdict_titles)
        ],
        "exemplars": [
            (
                choice(_get_titles_with_spaces()),
                choice(["canceled", "safe", "safe", "undetermined", "Safe"]),
            )
            for _ in range(30)
        ],
    }


def _generate_ledger_tables(rng):
    choice = rng.choice
    accounts = [None, "0xa", "0XA", "0xb", "0xc"]

    def generate_row(seq):
        kind = choice(["transfer", "transfer", "request"])
        token_ids = ["0x1", "0X1", "0x2", "0x3"] + (
            ["0x4", "0x5"] if kind == "request" else []
        )
        num_tokens = choice([0, 1, 1, 1, 1, 1, 3])
        return (
            seq,
            datetime(2025, 1, choice([1, 2, 3, 9]), choice([0, 23])),
            kind,
            choice(accounts),
            choice(accounts),
            choice([None, *_get_titles_with_spaces()]),
            choice(
                [[choice(token_ids * 5 + [None]) for _ in range(num_tokens)]] * 20
                + [None]
            ),
            [
                choice(["0", "1", "007", "9" * 30] * 5 + ["9" * 39, "-1", None])
                for _ in range(num_tokens)
            ],
        )

    ledger_rows = _add_duplicates(rng, [generate_row(10 * i) for i in range(200)])
    lookup_keys = product(
        [*accounts, "", " 0xa", "0xa"], [None, "0X1", "0x3", "0x4", ""]
    )
    return {
        "ledger_log": ledger_rows,
        "balance_lookups": [(i, *key) for i, key in enumerate(lookup_keys)],
    }

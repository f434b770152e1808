"""A slow, independent reading of pages with the standard library's HTML parser.

Used only by tests, to check the Spark extraction page by page: anchors and tables
are collected by an event parser (comments skipped, script and style text
ignored, references decoded by the parser), then the table rules are applied in
plain Python.
"""

from __future__ import annotations

from html.parser import HTMLParser

SQUAD_COLUMNS = [
    "Player", "Nation", "Pos", "Age", "Playing_Time_MP", "Playing_Time_Starts", "Playing_Time_Min",
    "Performance_Gls", "Performance_Ast", "Performance_CrdY", "Performance_CrdR", "Expected_xG",
    "Expected_npxG", "Per_90_Minutes_Gls", "Per_90_Minutes_Ast", "Per_90_Minutes_G_plus_A",
]
FIXTURE_COLUMNS = ["Date", "Time", "Comp", "Round", "Venue", "Result", "GF", "GA", "Opponent", "xG", "xGA", "Poss"]


def _number(text):
    try:
        return int(text or 1)
    except ValueError:
        return 1


class _Reader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.anchors: list[list] = []
        self.tables: list[list[list[tuple[int, int, list[str]]]]] = []
        self._anchor = None
        # One entry per open table: its rows, its open row and its open cell.
        self._open: list[dict] = []
        self._hidden = 0

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag in ("script", "style"):
            self._hidden += 1
        elif tag == "a":
            href = a.get("href", None) if "href" in a else None
            if "href" in a and href is None:
                href = ""
            self._anchor = [href, []]
            self.anchors.append(self._anchor)
        elif tag == "table":
            table = {"rows": [], "row": None, "cell": None}
            self._open.append(table)
            self.tables.append(table["rows"])
        elif self._open:
            table = self._open[-1]
            if tag == "tr":
                table["row"], table["cell"] = [], None
                table["rows"].append(table["row"])
            elif tag in ("td", "th") and table["row"] is not None:
                table["cell"] = (min(max(_number(a.get("colspan")), 1), 1000), _number(a.get("rowspan")) or 65534, [])
                table["row"].append(table["cell"])

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self._hidden = max(0, self._hidden - 1)
        elif tag == "a":
            self._anchor = None
        elif tag == "table":
            if self._open:
                self._open.pop()
        elif self._open and tag in ("td", "th"):
            self._open[-1]["cell"] = None
        elif self._open and tag == "tr":
            self._open[-1]["row"] = self._open[-1]["cell"] = None

    def handle_data(self, data):
        if self._hidden:
            return
        if self._anchor is not None:
            self._anchor[1].append(data)
        for table in self._open:
            if table["cell"] is not None:
                table["cell"][2].append(data)


def read_page(html: str):
    r = _Reader()
    r.feed(html)
    r.close()
    anchors = [(href, "".join(parts).strip()) for href, parts in r.anchors]
    tables = []
    for t in r.tables:
        rows = []
        above = {}  # column -> (value, rows left)
        for row in t:
            here = {c: (v, n - 1) for c, (v, n) in above.items() if n > 1}
            column = 0
            for span, down, parts in row:
                text = "".join(parts).strip() or None
                for _ in range(span):
                    while column in here:
                        column += 1
                    here[column] = (text, down)
            rows.append([here.get(c, (None, 1))[0] for c in range(max(here, default=-1) + 1)])
            above = here
        tables.append(rows)
    return anchors, tables


def _at(row, i):
    return row[i] if 0 <= i < len(row) else None


def squad_rows_of(tables):
    for t in tables:
        upper = t[0] if len(t) > 0 else []
        lower = t[1] if len(t) > 1 else []
        width = max(len(upper), len(lower))
        names = ["_".join(x for x in (_at(upper, i), _at(lower, i)) if x is not None) for i in range(width)]
        key = next((i for i, n in enumerate(names) if n.lower().split("_", 1)[0] == "player"), None)
        if key is None:
            continue
        kept = [r for r in t[2:] if _at(r, key) is not None and "total" not in _at(r, key).lower()]
        if not kept:
            continue
        out_names = [n.replace(" ", "_").replace("+", "_plus_") for n in names]
        pos = [out_names.index(c) if c in out_names else None for c in SQUAD_COLUMNS]
        return [tuple(None if p is None else _at(r, p) for p in pos) for r in kept]
    return []


def fixture_rows_of(tables):
    for t in tables:
        header = t[0] if t else []
        if "Date" in header and "Comp" in header:
            pos = [header.index(c) if c in header else None for c in FIXTURE_COLUMNS]
            rows = [tuple(None if p is None else _at(r, p) for p in pos) for r in t[1:]]
            return [r for r in rows if r[0] is not None]
    return []

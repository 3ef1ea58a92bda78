"""Per-document HTML reading: tables, visible text and header tooltips.

Spark has no HTML reader, so each stored page is read once by this small
helper inside a task (see ``pitchtab.operators.page_parse``); everything
after it is DataFrame work. It uses the standard library's ``html.parser``,
keeps a light element stack to close cells and rows that were left open, and
returns plain Python lists that Arrow turns into nested columns. Most of a
statistics page is table rows of the simplest form: a run of these is read at
once (``_PLAIN_ROWS``), an element that holds only text is taken as a whole
(``_LEAF``), and all other markup is read tag by tag. Without tables there is
no tree to keep: the text and tooltips of a page of ordinary markup are searched
for by patterns (``_read_flat``).

What it returns for one page:

* ``tables``: every ``<table>`` in document order, except tables inside
  another table, inside an element styled ``display:none``, or without any
  cell text (comments, scripts and styles are never parsed as markup). Each
  table gives its header rows (``<thead>``, else the leading all-``<th>``
  rows) and body rows (``<tbody>`` or bare rows, then ``<tfoot>``), with
  ``colspan``/``rowspan`` text copied into covered positions and short rows
  padded with nulls. Empty body cells are null.
* ``oversized``: whether spans blow a table up to more than ``MAX_POSITIONS``
  positions. Such a page can't be expanded; it gives no tables at all.
* ``text``: all text nodes concatenated with no separator, entities decoded,
  without comments or the contents of ``script``, ``style`` and ``template``.
* ``tips``: one entry per ``<th>`` element: its stripped text fragments joined
  with no separator, its raw tooltip (``data-tip``, else ``aria-label``, else
  the ``data-tip`` of the first inner ``span``/``a`` that has one) and that
  tooltip as plain text (``tooltip_label``).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from html.parser import HTMLParser

# Elements that never have content or an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Open elements that a new cell, row or table section closes implicitly.
_SECTION = {"td", "th", "tr", "thead", "tbody", "tfoot"}
_CLOSERS = {
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "thead": {"td", "th", "tr", "thead", "tbody", "tfoot"},
    "tbody": {"td", "th", "tr", "thead", "tbody", "tfoot"},
    "tfoot": {"td", "th", "tr", "thead", "tbody", "tfoot"},
}
_TABLE_STOP = {"table"}
# Elements whose text is not page text.
SILENT = {"script", "style", "template"}
# Newline runs, or runs of two or more white-space characters, in cell text.
_CELL_SPACE = re.compile(r"[\r\n]+|\s{2,}")

# A table row in which every cell is closed, <th> cells come first and hold only text, and others hold text and inline
# elements. It means the same read as a whole as read tag by tag, unless an attribute hides, spans or explains a cell.
_ATTRS = r"""(?:[ ][a-z][a-z0-9-]*+="[^"<>]*+")*+>"""
_TEXT = r"[^<\0\x01\x02]*+"
_INLINE = rf"(?:</?(?:a|abbr|b|em|i|small|span|strong|sub|sup){_ATTRS}{_TEXT})*+"
_PLAIN_ROW = re.compile(rf"<tr{_ATTRS}\s*+(?:<th{_ATTRS}{_TEXT}</th>\s*+)*+(?:<td{_ATTRS}{_TEXT}{_INLINE}</td>\s*+)*+</tr>")
_PLAIN_ROWS = re.compile(rf"(?:{_PLAIN_ROW.pattern}\s*+)++")
_TAG = re.compile(r"<[^>]*+>")
_TH = re.compile(rf"<th{_ATTRS}([^<]*+)")
# An element with plain attributes and nothing but text inside.
_LEAF = re.compile(r'<([a-z][a-z0-9]*+)((?:[ ][a-z][a-z0-9-]*+="[^"<>&]*+")*+)>([^<]*+)</\1>')
_ATTR = re.compile(r'([a-z][a-z0-9-]*+)="([^"]*+)"')
# Elements whose text the parser reads in ways of its own.
_RAW_TEXT = {"script", "style", "title", "textarea", "iframe", "noembed", "noframes", "noscript", "xmp", "plaintext"}
# Attributes that hide, span or explain a cell.
_TELLING = ("style=", "span=", "data-tip=", "aria-label=")
# White space that ``clean_cell`` would change, in a row whose cells end with \0.
_UNEVEN = re.compile(r"[^\S ]|  | \0|\0 ")
_BLANKS = re.compile(r"\s*+")
# An ampersand that doesn't begin a complete character reference.
_LOOSE_AMPERSAND = re.compile(r"&(?!(?:#[0-9]{1,30}|#[xX][0-9a-fA-F]{1,29}|[A-Za-z0-9]{1,31});)")
# Comments, scripts and styles that end where any parser ends them.
_UNREAD = re.compile(
    r"<!--(?!-?>)[^-]*+(?:-(?!-)[^-]*+)*+-->"
    rf"|<script{_ATTRS}[^<]*+(?:<(?![/!])[^<]*+)*+</script>|<style{_ATTRS}[^<]*+(?:<(?![/!])[^<]*+)*+</style>"
)
# A page of text and plain tags, and the tags whose content parsers read in ways of their own (a title may hold text).
_FLAT = re.compile(
    r"\s*+(?:<!(?i:doctype)[ a-zA-Z]*+>)?+[^<>]*+"
    r'(?:</?[a-z][a-z0-9]*+(?:[ ][a-z][a-z0-9-]*+="[^"<>]*+")*+>[^<>]*+)*+'
)
_SPECIAL = re.compile(rf"<(?!title>[^<]*+</title>)(?:{'|'.join(sorted(_RAW_TEXT | SILENT))})\b")
_AFTER_TAG = re.compile(">([^<]++)")
# A <th> with text and inline elements, which ends with its own end tag.
_TH_CELL = re.compile(rf"<th((?:[ ][a-z][a-z0-9-]*+=\"[^\"<>]*+\")*+)>({_TEXT}{_INLINE})</th>")
_INNER_ATTRS = re.compile(r"<(?:span|a)([ ][^>]*+)>")


def clean_cell(raw: str) -> str:
    """Cell text: stripped, then newline runs and white-space runs become one space."""
    return _CELL_SPACE.sub(" ", raw.strip())


def _hidden(attrs: dict) -> bool:
    style = attrs.get("style") or ""
    return "display:none" in style.replace(" ", "").lower()


# Positions (rows times columns) up to which a table's spans are expanded.
MAX_POSITIONS = 5_000_000


class TableTooLarge(Exception):
    """The spans of a table cover more than ``MAX_POSITIONS`` positions."""


class _Cell:
    __slots__ = ("is_th", "parts", "colspan", "rowspan")

    def __init__(self, is_th: bool, attrs: dict):
        self.is_th = is_th
        self.parts: list[str] = []
        self.colspan = _span(attrs.get("colspan"))
        self.rowspan = _span(attrs.get("rowspan"))


def _span(v) -> int:
    if v is None:
        return 1
    try:
        n = int(str(v).strip())
    except (TypeError, ValueError):
        return 1
    return max(n, 1)


class _PlainRow(list):
    """The cell texts of a row read as a whole, which has no spans; the first ``n_th`` cells are <th>."""

    n_th = 0


def _only_th(cells: list) -> bool:
    if isinstance(cells, _PlainRow):
        return cells.n_th == len(cells)
    return all(c.is_th for c in cells)


def _texts(cells: list) -> Iterator[tuple[str, int, int]]:
    """Text, colspan and rowspan of each cell."""
    if isinstance(cells, _PlainRow):
        return ((text, 1, 1) for text in cells)
    return ((clean_cell("".join(c.parts)), c.colspan, c.rowspan) for c in cells)


class _Table:
    def __init__(self, nested: bool):
        self.nested = nested
        self.section = "body"
        self.rows: list[tuple[str, list[_Cell] | _PlainRow]] = []
        self.row: list[_Cell] | None = None
        self.cell: _Cell | None = None

    def start_row(self):
        self.end_row()
        self.row = []
        self.rows.append((self.section, self.row))

    def end_row(self):
        self.end_cell()
        self.row = None

    def start_cell(self, is_th: bool, attrs: dict):
        self.end_cell()
        if self.row is None:
            self.start_row()
        self.cell = _Cell(is_th, attrs)
        self.row.append(self.cell)

    def end_cell(self):
        self.cell = None


def _layout(rows: list[list], empty_as_null: bool) -> list[list[str | None]]:
    """Place cells on a grid, copying colspan/rowspan text into covered slots."""
    out: list[list[str | None]] = []
    room = MAX_POSITIONS
    carry: dict[int, list] = {}  # column -> [text, rows still covered]
    for cells in rows:
        if not carry and isinstance(cells, _PlainRow):
            if len(cells) > room:
                raise TableTooLarge
            out.append([text or None for text in cells] if empty_as_null else list(cells))
            room -= len(cells)
            continue
        row: dict[int, str | None] = {}
        nxt: dict[int, list] = {}
        col = 0
        for text, colspan, rowspan in _texts(cells):
            while col in carry:
                row[col] = carry[col][0]
                col += 1
            value = None if (empty_as_null and text == "") else text
            if col + colspan > room:
                raise TableTooLarge
            for _ in range(colspan):
                row[col] = value
                if rowspan > 1:
                    nxt[col] = [value, rowspan - 1]
                col += 1
        for c, (value, _) in carry.items():
            if c not in row:
                row[c] = value
        for c, (value, left) in carry.items():
            if left > 1:
                nxt[c] = [value, left - 1]
        out.append([row.get(i) for i in range(max(row) + 1)] if row else [])
        room -= len(out[-1])
        carry = nxt
    while carry:
        row = {c: v for c, (v, _) in carry.items()}
        room -= max(row) + 1
        if room < 0:
            raise TableTooLarge
        out.append([row.get(i) for i in range(max(row) + 1)])
        carry = {c: [v, n - 1] for c, (v, n) in carry.items() if n > 1}
    return out


def _finish_table(t: _Table) -> dict | None:
    head_rows = [cells for sec, cells in t.rows if sec == "thead"]
    body_rows = [cells for sec, cells in t.rows if sec == "body"]
    foot_rows = [cells for sec, cells in t.rows if sec == "tfoot"]
    if not any(text for _, cells in t.rows for text, _, _ in _texts(cells)):
        return None
    if not head_rows:
        while body_rows and body_rows[0] and _only_th(body_rows[0]):
            head_rows.append(body_rows.pop(0))
    header = _layout(head_rows, empty_as_null=False)
    body = _layout(body_rows, empty_as_null=True) + _layout(foot_rows, empty_as_null=True)
    if len(header) > 1:
        header = [r for r in header if any(v for v in r)]
    n_cols = max([len(r) for r in header + body] or [0])
    if n_cols * len(header + body) > MAX_POSITIONS:
        raise TableTooLarge
    header, body = ([r if len(r) == n_cols else r + [None] * (n_cols - len(r)) for r in rows] for rows in (header, body))
    return {
        "n_header_rows": len(header),
        "n_rows": len(body),
        "n_cols": n_cols,
        "header": header,
        "rows": body,
    }


class _PageReader(HTMLParser):
    def __init__(self, with_tables: bool = True, with_tips: bool = True):
        super().__init__(convert_charrefs=True)
        self.with_tables = with_tables
        self.with_tips = with_tips
        self.one_by_one = 0  # up to here, plain rows are read singly
        self.stack: list[list] = []  # [tag, hidden, table-or-None]
        self.text: list[str] = []
        self.tables: list[dict] = []
        self.oversized = False
        self.open_tables: list[_Table] = []
        self.tips: list[dict] = []
        self.open_ths: list[dict] = []
        self.silent = 0
        self.hidden = 0
        self.in_text = False
        self.open_count: dict[str, int] = {}

    def updatepos(self, i, j):
        """Line numbers are not kept."""
        return j

    # -- element stack -------------------------------------------------------
    def _push(self, tag: str, hidden: bool, table: _Table | None = None):
        self.stack.append([tag, hidden, table])
        self.open_count[tag] = self.open_count.get(tag, 0) + 1
        if hidden:
            self.hidden += 1
        if tag in SILENT:
            self.silent += 1

    def _pop_to(self, tag: str):
        if not self.open_count.get(tag):
            return
        while self.stack:
            name, hidden, table = self.stack.pop()
            self.open_count[name] -= 1
            if hidden:
                self.hidden -= 1
            if name in SILENT:
                self.silent -= 1
            self._closed(name, table)
            if name == tag:
                return

    def _end(self, tag: str):
        """An end tag closes its element, unless that holds the cell or table that is being read."""
        if tag != "table":
            walls = ("table",) if tag in _SECTION else ("table", "td", "th")
            if self._inside_open({tag}, set(walls)) is None:
                return
        self._pop_to(tag)

    def _closed(self, name: str, table: _Table | None):
        if name == "th" and self.open_ths:
            self.open_ths.pop()
        if table is not None:
            self.open_tables.remove(table)
            if self.with_tables and not table.nested:
                try:
                    done = _finish_table(table)
                except TableTooLarge:
                    self.oversized, done = True, None
                if done is not None:
                    self.tables.append(done)
            return
        t = self._table()
        if t is None:
            return
        if name in ("td", "th"):
            t.end_cell()
        elif name == "tr":
            t.end_row()
        elif name in ("thead", "tbody", "tfoot"):
            t.end_row()
            t.section = "body"

    def _table(self) -> _Table | None:
        return self.open_tables[-1] if self.open_tables else None

    def _inside_open(self, names: set[str], stop: set[str]) -> str | None:
        for e in reversed(self.stack):
            if e[0] in names:
                return e[0]
            if e[0] in stop:
                return None
        return None

    # -- rows read as a whole --------------------------------------------------
    def parse_starttag(self, i):
        """Where the markup that starts at ``i`` ends: a run of plain rows, or else one tag."""
        if self.rawdata.startswith("<tr", i):
            end = self._plain_rows(i)
            if end > i:
                return end
        leaf = _LEAF.match(self.rawdata, i)
        if leaf is None or leaf[1] in _RAW_TEXT:
            return super().parse_starttag(i)
        tag, attrs, text = leaf.groups()
        self.handle_starttag(tag, _ATTR.findall(attrs) if attrs else ())
        if text:
            self.handle_data(unescape(text))
        self.handle_endtag(tag)
        return leaf.end()

    def _plain_rows(self, at: int) -> int:
        """Take in the plain rows from ``at`` on; returns where they end."""
        if len(self.open_tables) != 1 or self.stack[-1][0] not in ("table", "thead", "tbody", "tfoot"):
            return at
        if self.silent or self.open_ths:
            return at
        table = self.open_tables[0]
        page = self.rawdata
        if at >= self.one_by_one:
            run = _PLAIN_ROWS.match(page, at)
            if run is None:
                return at
            if self._take_run(table, run.group()):
                return run.end()
            self.one_by_one = run.end()
        while at < self.one_by_one and (found := _PLAIN_ROW.match(page, at)) is not None:
            row = found.group()
            if any(name in row for name in _TELLING):
                break
            marked = row.replace("</td>", "\0").replace("</th>", "\0")
            if "&" in row:
                # References end with their text node, so nothing may join them across a tag.
                marked = _TAG.sub("\1", marked)
                if _LOOSE_AMPERSAND.search(marked):
                    break
                marked = unescape(marked.replace("\1", ""))
            else:
                marked = _TAG.sub("", marked)
            *raw, rest = marked.split("\0")
            text = "".join(raw)
            if text.isprintable() and "  " not in marked:
                cells = _PlainRow([cell.strip() for cell in raw])
            else:
                cells = _PlainRow([clean_cell(cell) for cell in raw])
            cells.n_th = row.count("</th>")
            self.tips += [{"parts": [cell], "data_tip": None, "aria": None, "inner": None} for cell in raw[: cells.n_th]]
            table.end_row()
            if not self.hidden:
                table.rows.append((table.section, cells))
            end = _BLANKS.match(page, found.end()).end()
            self.text.append(text + rest + page[found.end() : end])
            self.in_text = False
            at = end
        return at

    def _take_run(self, table: _Table, run: str) -> bool:
        """Take in plain rows together, unless one of them must be read tag by tag."""
        if any(name in run for name in _TELLING):
            return False
        marked = run
        if self.with_tables:
            marked = run.replace("</td>", "\0").replace("</th>", "\0").replace("</tr>", "\2")
        if "&" in run:
            marked = _TAG.sub("\1", marked)
            if _LOOSE_AMPERSAND.search(marked):
                return False
            marked = unescape(marked.replace("\1", ""))
        else:
            marked = _TAG.sub("", marked)
        self.in_text = False
        table.end_row()
        if self.with_tips and "</th>" in run:
            self.tips += [{"parts": [unescape(cell)], "data_tip": None, "aria": None, "inner": None} for cell in _TH.findall(run)]
        if not self.with_tables:
            self.text.append(marked)
            return True
        self.text.append(marked.replace("\0", "").replace("\2", ""))
        if self.hidden:
            return True
        n_th = [row.count("</th>") for row in run.split("</tr>")] if "</th>" in run else None
        for i, row in enumerate(marked.split("\2")[:-1]):
            row = row.strip()
            *raw, _ = row.split("\0")
            cells = _PlainRow(raw if _UNEVEN.search(row) is None else map(clean_cell, raw))
            if n_th is not None:
                cells.n_th = n_th[i]
            table.rows.append((table.section, cells))
        return True

    # -- parser callbacks ----------------------------------------------------
    def handle_starttag(self, tag, attrs):
        self.in_text = False
        a = {k: (v if v is not None else "") for k, v in attrs} if attrs else {}
        hidden = "style" in a and _hidden(a)
        if tag in VOID:
            if tag == "br" and not self.silent and not self.hidden:
                for t in self.open_tables:
                    if t.cell is not None:
                        t.cell.parts.append("\n")
            return
        if tag in _SECTION:
            closers = _CLOSERS[tag]
            open_one = self._inside_open(closers, _TABLE_STOP)
            while open_one is not None:
                self._pop_to(open_one)
                open_one = self._inside_open(closers, _TABLE_STOP)
        elif tag in ("p", "table") and self._inside_open({"p"}, {"table", "td", "th", "div"}):
            self._pop_to("p")
        if tag == "th":
            tip = {"parts": [], "data_tip": a.get("data-tip"), "aria": a.get("aria-label"), "inner": None}
            self.tips.append(tip)
            self.open_ths.append(tip)
        elif tag in ("span", "a") and self.open_ths:
            for tip in self.open_ths:
                if tip["inner"] is None and a.get("data-tip"):
                    tip["inner"] = a.get("data-tip")
        table_obj = None
        active = not self.silent and not (self.hidden or hidden)
        if tag == "table":
            table_obj = _Table(nested=bool(self.open_tables) or not active)
            self.open_tables.append(table_obj)
        elif active and self.open_tables:
            t = self._table()
            if tag in ("thead", "tbody", "tfoot"):
                t.end_row()
                t.section = "thead" if tag == "thead" else ("tfoot" if tag == "tfoot" else "body")
            elif tag == "tr":
                t.start_row()
            elif tag in ("td", "th"):
                t.start_cell(tag == "th", a)
        self._push(tag, hidden, table_obj)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self._pop_to(tag)

    def handle_endtag(self, tag):
        self.in_text = False
        if tag not in VOID:
            self._end(tag)

    def handle_comment(self, data):
        self.in_text = False

    def parse_marked_section(self, i, report=1):
        """``<![...]>`` has no meaning in a page: it is skipped like a comment."""
        return self.parse_bogus_comment(i, 0)

    def _add_text(self, fragments: list[str], data: str):
        """The parser may hand over one piece of text in parts; they make one fragment."""
        if self.in_text and fragments:
            fragments[-1] += data
        else:
            fragments.append(data)

    def handle_data(self, data):
        if self.silent:
            return
        self._add_text(self.text, data)
        for tip in self.open_ths:
            self._add_text(tip["parts"], data)
        self.in_text = True
        if self.hidden:
            return
        for t in self.open_tables:
            if t.cell is not None:
                t.cell.parts.append(data)

    def finish(self) -> dict:
        self.close()
        while self.stack:
            self._pop_to(self.stack[-1][0])
        tips = []
        for tip in self.tips if self.with_tips else ():
            abbrev = "".join(p.strip() for p in tip["parts"])
            label = None
            for cand in (tip["data_tip"], tip["aria"], tip["inner"]):
                if cand:
                    label = cand
                    break
            tips.append({"abbrev": abbrev, "raw_label": label, "label": tooltip_label(label)})
        tables = [] if self.oversized else self.tables
        return {"text": "".join(self.text), "tables": tables, "oversized": self.oversized, "tips": tips}


def _read_flat(html: str, with_tips: bool) -> dict | None:
    """Text and header tooltips of a page of ordinary markup; None if it takes the parser to tell."""
    # A comment parts the text around it, as this tag does.
    page = _UNREAD.sub("<wbr>", html)
    if "\0" in page or _FLAT.fullmatch(page) is None or _SPECIAL.search(page):
        return None
    tips = []
    if with_tips:
        cells = _TH_CELL.findall(page)
        if len(cells) != page.count("<th>") + page.count("<th "):
            return None
        for attrs, inside in cells:
            named = dict(_ATTR.findall(attrs)) if "data-tip=" in attrs or "aria-label=" in attrs else {}
            labels = [named.get("data-tip"), named.get("aria-label")]
            if "<" in inside:
                labels += [dict(_ATTR.findall(inner)).get("data-tip") for inner in _INNER_ATTRS.findall(inside)]
                abbrev = "".join([unescape(part).strip() for part in _TAG.split(inside)])
            else:
                abbrev = unescape(inside).strip()
            label = next(filter(None, [unescape(label) for label in labels if label]), None)
            tips.append({"abbrev": abbrev, "raw_label": label, "label": tooltip_label(label)})
    # Character references end with their text node, so a mark parts these until all are decoded.
    text = unescape("\0".join(_AFTER_TAG.findall(">" + page))).replace("\0", "")
    return {"text": text, "tables": [], "oversized": False, "tips": tips}


def read_page(html: str, with_tables: bool = True, with_tips: bool = True) -> dict:
    """Tables, text and header tooltips of one HTML page (see module doc), or without tables or tooltips."""
    if not with_tables and (flat := _read_flat(html, with_tips)) is not None:
        return flat
    reader = _PageReader(with_tables, with_tips)
    reader.feed(html)
    return reader.finish()


def markup_text(fragment: str) -> str:
    """Text of an HTML fragment: each text node stripped, joined with no separator."""
    reader = _PageReader()
    reader.feed(fragment)
    reader.close()
    return "".join(p.strip() for p in reader.text)


@lru_cache(maxsize=2048)  # the pages of a topic share their tooltips
def tooltip_label(raw: str | None) -> str | None:
    """Plain text of a tooltip: markup reduced to its stripped text fragments
    joined with no separator, then the whole stripped."""
    if raw is None:
        return None
    text = markup_text(raw) if "<" in raw else raw
    return text.strip()

"""Column expressions that read stored HTML pages without leaving the JVM.

A page is handled as one string column.  Markup that is not part of the document
text (comments, scripts, styles) is removed first, in document order, so a
``<table>`` mentioned inside a script or a table inside a comment never counts.
Anchors are then matched with one regular expression; tables, rows and cells are
found by splitting at their tags (linear scans).  The results are arrays, so extracting a page is a projection: no
shuffle and no Python worker.

Cell and anchor text follows the browser's text content: tags removed, character
references decoded, surrounding white space removed.  Supported structure: table
rows and cells with or without closing tags, ``colspan`` (cells are repeated over
the columns they span) and ``rowspan`` (repeated over the rows below), tables inside
cells (each is a table of its own; the cell around it keeps its text), attribute values
containing ``>``.
"""

from __future__ import annotations

import html.entities

from pyspark.sql import Column
from pyspark.sql import functions as F

# One tag's attribute text; quoted values may contain '>'.
# Possessive, so that long text after a stray '<' needs no backtracking.
_ATTRS = r"""(?:"[^"]*+"|'[^']*+'|[^'">]++)*+"""

# Comments, scripts and styles, each up to its end (or the end of the page).
HIDDEN_MARKUP = (
    r"(?is)<!--.*?(?:-->|\z)"
    r"|<script\b" + _ATTRS + r">.*?(?:</script\s*>|\z)"
    r"|<style\b" + _ATTRS + r">.*?(?:</style\s*>|\z)"
)
ANY_TAG = r"<(?=[A-Za-z/!?])" + _ATTRS + r">"
THEAD = r"(?is)<thead\b" + _ATTRS + r">(.*?)(?:</thead\s*>|(?=<tbody\b)|\z)"
ANCHOR = r"(?is)<a\b(" + _ATTRS + r")>(.*?)(?:</a\s*>|(?=<a\b)|\z)"
HREF_PRESENT = r"(?is)(?:\A|\s)href(?:\s*=|\s|\z)"
HREF_VALUE = r"""(?is)(?:\A|\s)href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>][^\s>]*+))"""
# Another attribute with its quoted value, which may mention href.
OTHER_QUOTED = r"""(?is)(?<=\s|\A)(?!href\s*=)[^\s"'=>/]++\s*=\s*(?:"[^"]*+"|'[^']*+')"""
# colspan with up to four digits: larger values are clamped to 1000 anyway.
COLSPAN = r"""(?is)(?:\A|\s)colspan\s*=\s*["']?\s*([0-9]{1,4})"""

ROWSPAN = r"""(?is)(?:\A|\s)rowspan\s*=\s*["']?\s*([0-9]{1,5})"""
# HTML's own limit; rowspan="0" spans all rows that follow.
MAX_ROWSPAN = 65534

# A character reference: decimal, hexadecimal or named, with its semicolon.
ENTITY = r"&(?:#0*+[0-9]{1,7}|#[xX]0*+[0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]{0,31});"

# White space as str.strip() sees it: Unicode White_Space plus the four separators.
_WS = r"[\s\x1c-\x1f]"
_EDGE_WS = r"(?U)\A" + _WS + r"+|" + _WS + r"+\z"
_NOT_WS = r"(?U)[^\s\x1c-\x1f]"


def let(value: Column, body) -> Column:
    """``body(v)`` with ``v`` bound to ``value``, which is computed once.

    A value used several times inside a lambda would otherwise be recomputed at
    every use (for every row of a table, say).
    """
    return F.try_element_at(F.transform(F.array(value), body), F.lit(1))


def _named() -> Column:
    """Map from '&name;' to its text for all named references of HTML5.

    The standard library's table is passed as one string, which the optimizer turns into a
    map once per query.
    """
    pairs = (f"&{name}\u0002{text}" for name, text in html.entities.html5.items() if name.endswith(";"))
    return F.str_to_map(F.lit("\u0001".join(pairs)), F.lit("\u0001"), F.lit("\u0002"))


def _code_point_text(cp: Column) -> Column:
    """The character of a Unicode code point; invalid points give U+FFFD."""
    valid = (cp > 0) & (cp <= 0x10FFFF) & ~cp.between(0xD800, 0xDFFF)
    return F.when(valid, F.decode(F.unhex(F.lpad(F.hex(cp), 8, "0")), "UTF-32")).otherwise(
        F.lit("�")
    )


def _decode_reference(ref: Column) -> Column:
    """Text of one character reference token such as '&amp;', '&#233;' or '&#xE9;'."""
    n = F.length(ref)
    is_hex = ref.startswith("&#x") | ref.startswith("&#X")
    is_dec = ref.startswith("&#") & ~is_hex
    hex_cp = F.conv(F.substring(ref, F.lit(4), n - 4), 16, 10).cast("long")
    dec_cp = F.substring(ref, F.lit(3), n - 3).cast("long")
    return (
        F.when(is_hex, _code_point_text(hex_cp))
        .when(is_dec, _code_point_text(dec_cp))
        .otherwise(F.coalesce(F.try_element_at(_named(), ref), ref))
    )


def decode_entities(c: Column) -> Column:
    """Decode character references in one pass ('&amp;lt;' gives '&lt;').

    The text is split at each reference and the decoded references are put back
    between the pieces, so decoded text is never decoded again.  Unknown names stay
    as written.  Text without '&' is returned unchanged without any array work.
    """
    pieces = F.split(c, ENTITY, -1)
    refs = F.transform(F.regexp_extract_all(c, F.lit(ENTITY), 0), _decode_reference)
    joined = F.array_join(
        F.zip_with(pieces, refs, lambda p, r: F.concat(F.coalesce(p, F.lit("")), F.coalesce(r, F.lit("")))),
        "",
    )
    return F.when(c.contains("&"), joined).otherwise(c)


def strip_edges(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode white space included."""
    return F.regexp_replace(c, _EDGE_WS, "")


def is_blank(c: Column) -> Column:
    """Whether the text is empty or only white space; reads no further than its first other character."""
    return ~c.rlike(_NOT_WS)


def text_content(markup: Column) -> Column:
    """Text of a markup fragment: tags removed, references decoded, edges trimmed.

    Text between two printable ASCII characters, without tags or references, needs no pattern.
    """
    def trimmed(text: Column) -> Column:
        printable = lambda c: c.between("!", "~")
        clean = printable(F.substring(text, 1, 1)) & printable(F.substring(text, -1, 1))
        return F.when(clean, text).otherwise(strip_edges(text))

    untagged = F.when(markup.contains("<"), F.regexp_replace(markup, ANY_TAG, "")).otherwise(markup)
    return let(let(untagged, decode_entities), trimmed)


def visible_markup(page_html: Column) -> Column:
    """The page with comments, scripts and styles removed."""
    return F.regexp_replace(page_html, HIDDEN_MARKUP, "")


def anchors(markup: Column) -> Column:
    """Array of struct(href, text) for every <a> element, in document order.

    href is the attribute value with references decoded and nothing else changed,
    null when the attribute is absent; text is the anchor's text content ('' when
    empty).
    """
    attrs = F.regexp_extract_all(markup, F.lit(ANCHOR), 1)
    bodies = F.regexp_extract_all(markup, F.lit(ANCHOR), 2)

    def one(a: Column, b: Column) -> Column:
        a = F.regexp_replace(a, OTHER_QUOTED, "")
        raw = F.concat(
            F.regexp_extract(a, HREF_VALUE, 1),
            F.regexp_extract(a, HREF_VALUE, 2),
            F.regexp_extract(a, HREF_VALUE, 3),
        )
        href = F.when(a.rlike(HREF_PRESENT), decode_entities(raw))
        return F.struct(href.alias("href"), text_content(b).alias("text"))

    return F.zip_with(attrs, bodies, one)


_OPEN_TAIL = r"^" + _ATTRS + r">"


def _after_first(pieces: Column) -> Column:
    """All pieces but the first; they are split only once, which a slice by their number would not do."""
    return F.filter(pieces, lambda _, i: i > 0)


def table_markups(markup: Column) -> Column:
    """The inner markup of every table, in order of their opening tags.

    Pass markup from :func:`visible_markup`.  The markup is split at every tag that opens
    or closes a table; a table's markup is joined from the pieces up to its own closing
    tag.  Pieces of tables nested in it lose their tags, so only their text counts.
    """
    pieces = F.split(markup, r"(?i)<(?=/?table\b)", -1)
    pieces = _after_first(pieces)

    # How many tables are open after each piece's tag.
    def depths_of(tags: Column) -> Column:
        def after(depths: Column, tag: Column) -> Column:
            before = F.coalesce(F.try_element_at(depths, F.size(depths)), F.lit(0))
            now = F.when(tag.startswith("/"), F.greatest(before - 1, F.lit(0))).otherwise(before + 1)
            return F.concat(depths, F.array(now))

        # Position 0 of an array cannot be read, so the first depth is a constant 0.
        return F.aggregate(tags, F.array(F.lit(0)), after)

    def with_depths(tags: Column, depths: Column) -> Column:
        def one(tag: Column, i: Column) -> Column:
            own = F.element_at(depths, i + 2)
            later = F.slice(depths, i + 3, F.size(depths))
            closed_after = F.array_position(F.transform(later, lambda d: d < own), True).cast("int")
            n = F.when(closed_after > 0, closed_after).otherwise(F.size(tags) - i)
            parts = F.transform(
                F.slice(tags, i + 1, n),
                lambda part, k: F.when(
                    F.element_at(depths, i + k + 2) > own, F.regexp_replace(F.concat(F.lit("<"), part), ANY_TAG, "")
                ).otherwise(F.regexp_replace(part, _OPEN_TAIL, "")),
            )
            return F.when(~tag.startswith("/"), F.array_join(parts, ""))

        return F.filter(F.transform(tags, one), lambda t: t.isNotNull())

    return let(pieces, lambda tags: let(depths_of(tags), lambda depths: with_depths(tags, depths)))


def row_markups(table_markup: Column) -> Column:
    """The inner markup of every row of one table.

    The markup is split at each opening tag; each piece loses its tag's attributes and
    everything from the row's end on.  A row without a closing tag ends where the next
    one opens.
    """
    pieces = F.split(table_markup, r"(?i)<tr\b", -1)
    pieces = _after_first(pieces)
    cut = r"(?is)</(?:tr|thead|tbody|tfoot)\b.*\z"
    return F.transform(pieces, lambda x: F.regexp_replace(F.regexp_replace(x, _OPEN_TAIL, ""), cut, ""))


def _span(attrs: Column, pattern: str) -> Column:
    # Only cells that carry the attribute pay for parsing it; the digits are bounded
    # by the pattern, so a plain cast cannot fail.
    return F.when(attrs.rlike(pattern), F.regexp_extract(attrs, pattern, 1).cast("int"))


_SLOTS = "array<struct<value:string,down:int>>"


def _cells(row_markup: Column) -> Column:
    """(value, down) of every cell of a row, repeated over the columns it spans.

    ``down`` is the number of rows it covers.  An empty cell has a null value.
    """
    pieces = F.split(row_markup, r"(?i)<t[dh]\b", -1)
    pieces = _after_first(pieces)

    def body_of(x: Column) -> Column:
        opened = F.when(x.startswith(">"), F.substr(x, F.lit(2))).otherwise(F.regexp_replace(x, _OPEN_TAIL, ""))
        # A closing tag written in another way, or that of a header cell, may come first.
        return let(F.substring_index(opened, "</td>", 1), lambda start: F.when(
            F.lower(start).contains("</t"), F.regexp_replace(start, r"(?is)</t[dh]\b.*\z", "")).otherwise(start))

    def one(x: Column) -> Column:
        value = let(let(body_of(x), text_content), lambda text: F.when(text != "", text))
        cell = lambda down: F.struct(value.alias("value"), down.alias("down"))

        def spanning(attrs: Column) -> Column:
            span = F.least(F.greatest(F.coalesce(_span(attrs, COLSPAN), F.lit(1)), F.lit(1)), F.lit(1000))
            down = let(F.coalesce(_span(attrs, ROWSPAN), F.lit(1)),
                       lambda n: F.when(n.between(1, MAX_ROWSPAN), n).otherwise(MAX_ROWSPAN))
            return F.array_repeat(cell(down), span)

        attrs = F.when(x.startswith(">"), "").otherwise(F.regexp_extract(x, r"^(" + _ATTRS + r")>", 1))
        return let(attrs, lambda a: F.when(F.lower(a).contains("span"), spanning(a)).otherwise(F.array(cell(F.lit(1)))))

    return F.flatten(F.transform(pieces, one))


def row_values(rows: Column) -> Column:
    """Values by column of consecutive rows of one table.

    A cell fills every column and every row that it spans; an empty cell gives null.
    """
    def values(cells: Column) -> Column:
        reaching_down = F.exists(cells, lambda r: F.exists(r, lambda c: c["down"] > 1))
        return F.transform(F.when(reaching_down, _placed_rows(cells)).otherwise(cells),
                           lambda r: F.transform(r, lambda c: c["value"]))

    return let(F.transform(rows, _cells).cast(f"array<{_SLOTS}>"), values)


def _placed_rows(rows: Column) -> Column:
    """The rows' cells with those reaching down from above put in, new ones filling the free columns."""
    def place(above: Column, cells: Column) -> Column:
        taken = F.transform(above, lambda c, i: F.when(c["down"] > 1, i + 1))
        slots = F.size(above) + F.size(cells)

        def fill(taken: Column, free: Column) -> Column:
            last_new = F.coalesce(F.try_element_at(free, F.nullif(F.size(cells), F.lit(0))), F.lit(0))
            width = F.greatest(last_new, F.coalesce(F.array_max(taken), F.lit(0)))

            def slot(p: Column) -> Column:
                old = F.try_element_at(above, p)
                new = F.try_element_at(cells, F.nullif(F.array_position(free, p).cast("int"), F.lit(0)))
                kept = F.struct(old["value"].alias("value"), (old["down"] - 1).alias("down"))
                return F.when(F.try_element_at(taken, p).isNotNull(), kept).otherwise(
                    F.struct(new["value"].alias("value"), F.coalesce(new["down"], F.lit(1)).alias("down")))

            return F.transform(F.slice(F.sequence(F.lit(1), width + 1), 1, width), slot)

        return let(taken, lambda t: let(
            F.filter(F.slice(F.sequence(F.lit(1), slots + 1), 1, slots), lambda p: F.try_element_at(t, p).isNull()),
            lambda free: fill(t, free)))

    def add(done: Column, cells: Column) -> Column:
        last = F.coalesce(F.try_element_at(done, F.nullif(F.size(done), F.lit(0))), F.array().cast(_SLOTS))
        return F.concat(done, F.array(let(last, lambda above: place(above, cells)).cast(_SLOTS)))

    return F.aggregate(rows, F.array().cast(f"array<{_SLOTS}>"), add)


def tables(markup: Column) -> Column:
    """Every table of the markup as rows of column values: array<array<array<string>>>.

    Pass markup from :func:`visible_markup` so hidden tables are left out.
    """
    return F.transform(table_markups(markup), lambda t: let(row_markups(t), row_values))


def header_row_counts(markup: Column) -> Column:
    """For every table, the number of rows inside its <thead> (0 without one)."""
    return F.transform(
        table_markups(markup),
        lambda t: F.size(row_markups(F.regexp_extract(t, THEAD, 1))),
    )

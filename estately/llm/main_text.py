"""Main text of web pages by line-block distribution.

Markup is stripped so that every block of a page is one line and every part that is not
reading matter (menus, adverts, forms and the like) leaves blank lines: one between blocks of
the same parent, which it only interrupts, and more between other parts. The lengths of text
in a window sliding over the lines surge where the article begins and dive where it ends;
the text between those points is kept. Where a page marks its article, lines outside it have
no length and parts skipped inside it leave no gap, so the text surges and dives with the mark.
"""

from __future__ import annotations

import html
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estately.llm.columns import with_made_column
from estately.sources.tables import read_table

#: Lines in a window; as many blank lines make the text dive.
WINDOW = 3
#: Without a marked article, text is kept from the first to the last place where a window holds
#: at least this share of the fullest one.
PEAK_SHARE = 0.25

# Outside quotes no tag holds another "<", so a tag that never ends is given up where the next one begins.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)((?:"[^"]*"|'[^']*'|[^'"<>])*+)>|<[!?/][^<>]*+>""", re.S)
_ATTRIBUTE = re.compile(r"""(?<![a-zA-Z-])([a-zA-Z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
#: Elements whose content is never text of the page, or never its article.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
ASIDE = {"nav", "footer", "header", "aside", "form", "menu", "dialog", "button", "select", "svg", "head", "object"}
ARTICLE = {"article", "main"}
#: Elements that part a page; other blocks, and those of these that hold only text, are paragraphs of their parent.
PARENTS = {"center", "div", "fieldset", "header", "section", "table", "td", "th"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
          "u", "var", "wbr"}
#: Class names and ids of parts beside the article start with one of these words.
ASIDE_NAMES = re.compile(
    r"(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo(?:tion)?|banner|cookies?|consent|gdpr|notices?|alert|sidebar|widget"
    r"|nav|navbar|navigation|menu|breadcrumbs?|footer|site-header|page-header|masthead|comments?|disqus|replies|respond|share"
    r"|sharing|social|related|recommended|newsletter|subscribe|signup|popup|modal|overlay|login|search|pagination|pager)"
    r"(?:[-_\d].*)?", re.I)
#: An element with such a name is around the article instead if at most this share of the page's text is outside it.
OUTSIDE_SHARE = 0.2
#: A discussion can be that much longer than its article.
DISCUSSION_NAMES = re.compile(r"(?:comments?|disqus|replies|respond)(?:[-_\d].*)?", re.I)
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "alertdialog"}


def _values(attributes: str) -> dict[str, str]:
    return {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)}


def _aside_names(tag: str, attributes: str) -> list[str]:
    """Class names and ids that parts beside the article have."""
    if tag in ARTICLE or tag in ("html", "body") or not attributes.strip():
        return []
    values = _values(attributes)
    return [n for n in f"{values.get('class', '')} {values.get('id', '')}".split() if ASIDE_NAMES.fullmatch(n)]


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is a part beside the article, whatever its name; an article's own header holds its title."""
    if tag in ASIDE:
        return not (tag == "header" and in_article)
    if tag in ARTICLE or tag in ("html", "body") or not attributes.strip():
        return tag == "article" and bool(re.search(r"comment", attributes, re.I))
    values = _values(attributes)
    return (values.get("role", "").lower() in ASIDE_ROLES
            or re.search(r"\bhidden\b(?!\s*=\s*[\"']?until)", _ATTRIBUTE.sub(" ", attributes)) is not None
            or "display:none" in values.get("style", "").replace(" ", "").lower())


def _around_article(page: str) -> set[int]:
    """Where elements begin that are named like a part beside the article but are around it.

    Such an element holds the main element, an article longer than all text outside the
    element, or most of the page's text. Text of other parts beside the article doesn't count.
    """
    opened: dict[str, list[list]] = {}  # by tag: where it begins, text before it, text to its end, names, articles before it
    named, articles, size, at = [], [], 0, 0
    while token := _TOKEN.search(page, at):
        size += len("".join(page[at:token.start()].split()))
        at, tag = token.end(), (token[2] or "").lower()
        if not tag or tag in VOID or tag in INLINE:
            continue
        if token[1] == "/":
            if opened.get(tag):
                element = opened[tag].pop()
                talk = element[3] and any(map(DISCUSSION_NAMES.fullmatch, element[3])) and len(articles) == element[4]
                if element[3] is None or talk:  # beside the article
                    size = element[1]
                    del articles[element[4]:]
                element[2] = size
        elif tag in RAW:
            at = re.compile(rf"</{re.escape(tag)}\s*>|\Z", re.I).search(page, at).end()
        else:
            aside = _is_aside(tag, token[3], any(opened.get(a) for a in ARTICLE))
            element = [token.start(), size, None, None if aside else _aside_names(tag, token[3]), len(articles)]
            opened.setdefault(tag, []).append(element)
            if tag in ARTICLE and not aside:
                articles.append((tag, element))
            elif element[3] and tag not in ("p", "li"):
                named.append(element)
    size += len("".join(page[at:].split()))
    around = set()
    for begin, before, after, names, n_before in named:
        after = size if after is None else after
        outside = size - (after - before)
        most = outside <= (0 if any(map(DISCUSSION_NAMES.fullmatch, names)) else OUTSIDE_SHARE * size)
        for tag, (_, first, end, *_) in articles[n_before:] if not most else ():
            if first >= after:
                break
            if tag == "main" or (size if end is None else end) - first > outside:
                most = True
                break
        if most:
            around.add(begin)
    return around


def page_lines(page: str) -> list[tuple[str, int]]:
    """The page's text blocks and the number of the outermost marked article around each, or 0; "" is a blank line."""
    blocks: list[tuple[str, int, int]] = []  # text ("" for a skipped part), article and parent
    parents, n_parents = [("", 0)], 0
    n_open: Counter[str] = Counter()  # parents by tag
    only_text = False  # whether the innermost parent has held no other block so far
    parts: list[str] = []
    articles, outermost = 0, 0  # open ones, and those begun outside any other
    around: set[int] | None = None  # looked up where the first element has the name of a part beside the article
    leaving, depth = "", 0  # the element beside the article that is being skipped
    at = 0

    def end_line() -> None:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            blocks.append((text, outermost if articles else 0, parents[-1][1]))

    def is_beside(tag: str, token: re.Match) -> bool:
        nonlocal around
        if _is_aside(tag, token[3], articles > 0):
            return True
        if not _aside_names(tag, token[3]):
            return False
        if around is None:
            around = _around_article(page)
        return token.start() not in around

    def end_parent(tag: str) -> None:
        if only_text and parents[-1][0] == tag:
            number = parents.pop()[1]
            i = len(blocks)
            while i and blocks[i - 1][2] == number:
                i -= 1
                blocks[i] = (*blocks[i][:2], parents[-1][1])
        elif n_open[tag]:
            while (name := parents.pop()[0]) != tag:
                n_open[name] -= 1
        else:
            return
        n_open[tag] -= 1

    while True:
        token = _TOKEN.search(page, at)
        if not leaving:
            parts.append(html.unescape(page[at:token.start() if token else len(page)]))
        if token is None:
            break
        at = token.end()
        tag = (token[2] or "").lower()
        if not tag:
            continue
        closing = token[1] == "/"
        if leaving:
            if tag == leaving:
                depth += -1 if closing else 1
            if depth == 0 or (leaving in ("p", "li") and not closing and tag not in INLINE | VOID and tag != leaving):
                leaving = ""
            continue
        if tag in RAW and not closing:
            end = re.compile(rf"</{re.escape(tag)}\s*>|\Z", re.I).search(page, at)
            at = end.end()
        elif tag in ARTICLE:
            if not closing and _is_aside(tag, token[3], articles > 0):
                leaving, depth = tag, 1
            elif closing and articles:
                end_line()
                articles -= 1
            elif not closing:
                end_line()
                outermost += articles == 0
                articles += 1
        elif not closing and tag not in VOID and is_beside(tag, token):
            end_line()
            blocks.append(("", 0, 0))
            leaving, depth = tag, 1
            only_text = False
        elif tag not in INLINE:
            end_line()
            if tag in PARENTS and closing:
                end_parent(tag)
            elif tag in PARENTS:
                n_parents += 1
                parents.append((tag, n_parents))
                n_open[tag] += 1
            if tag not in VOID:
                only_text = tag in PARENTS and not closing
    end_line()
    lines: list[tuple[str, int]] = []
    skipped, last = False, 0
    for text, article, parent in blocks:
        if text:
            if skipped:
                lines.extend([("", 0)] * (1 if parent == last else WINDOW))
            lines.append((text, article))
            last = parent
        skipped = not text
    return lines


def main_text(page: str | None) -> str:
    """The article of an HTML page; "" for a null or empty page and one without text.

    Of several marked articles that don't lie in one another, the longest is kept, whole.
    Blocks are joined in page order by one space; white space within a block becomes one
    space; character references are decoded. Unclosed elements and comments end with the page.
    """
    lines = page_lines(page or "")
    marked: dict[int, int] = {}
    for text, article in lines:
        if article:
            marked[article] = marked.get(article, 0) + len(text)
    if marked:
        longest = max(marked, key=marked.get)
        lines = [(text, article) for text, article in lines if text]
        sizes = [len(text) if article == longest else 0 for text, article in lines]
    else:
        sizes = [len(text) for text, _ in lines]
    regions: list[tuple[int, int, int]] = []  # first line, end, most text in a window
    begin, peak = None, 0
    for i in range(len(lines) + 1):
        window = sum(sizes[i:i + WINDOW])
        if window and begin is None:
            begin, peak = i, 0  # surge
        peak = max(peak, window)
        if not window and begin is not None:
            regions.append((begin, i, peak))  # dive
            begin = None
    if not regions:
        return ""
    highest = max(r[2] for r in regions)
    kept = [r for r in regions if r[2] >= PEAK_SHARE * highest]
    first, end = kept[0][0], kept[-1][1]
    return " ".join(text for (text, _), size in zip(lines[first:end], sizes[first:end]) if size)


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add ``text_col``: the main text of each page. All rows and other columns stay."""
    return with_made_column(pages, html_col, text_col, "string", lambda: lambda batch: map(main_text, batch.to_pylist()))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every stored web page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

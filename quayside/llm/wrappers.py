"""Main text of web pages, by a wrapper inferred from all pages of a host.

A page is read as a stream of tags and texts. A wrapper is a regular expression
without alternatives over such streams: tags, texts that all pages share, slots
for texts that differ, optional parts and repeated groups. It starts as one page
and is aligned with the next: where texts differ, a slot appears; what only one
side has becomes optional. A merged wrapper can be merged again, so that every
task infers one from its own pages and the wrappers are then merged by host.

In the finished wrapper each text gets its role once: main text or not. A page
is then aligned with its host's wrapper, which tells which of its texts to keep.
"""

from __future__ import annotations

import html
import json
import re
from difflib import SequenceMatcher
from functools import lru_cache, reduce
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.tables import stored

_MARKUP = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</\1\s*>|$)"
                     r"|<(/?)([a-z][a-z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>", re.I | re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements without an end tag, and elements within a line of text.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
           "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
           "tt", "u", "var", "wbr"}
#: Elements, and words in classes, ids and roles, of what surrounds an article. A page that has or lacks a sidebar
#: (has-sidebar) is none, and search results are no search box.
_AROUND = {"aside", "button", "dialog", "footer", "form", "head", "menu", "nav", "select", "title"}
_AROUND_WORDS = re.compile(
    r"(?:^|[ .]|(?<!has)(?<!with)(?<!no)(?<!without)[-_])"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|discussion"
    r"|disqus|footer|login|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|replies"
    r"|search(?=$|[ .]|[-_](?:bar|box|field|form|input|widget))"
    r"|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[-_ .])", re.I)
_MAIN_WORDS = re.compile(r"(?:^|[-_ .])(?:main|article|article-body|post-content|entry-content|post-body)(?:$|[-_ .])", re.I)
_ODD = re.compile(r"[^A-Za-z0-9_-]+")
_REPEATED = re.compile(r"((?: [^ ]+){1,16}?)\1+(?= |$)")
_SAME_GROUPS = re.compile(r"( \([^ ]+)\1+(?= |$)")
_LEAF = re.compile(r" ([^ /#(][^ ]*) # /([^ ]+)(?= |$)")


def read(page: str) -> tuple[list[str], list[str]]:
    """A page's stream of block tags and texts ("#"), and the texts in order."""
    stream: list[str] = []
    texts: list[str] = []
    held: list[str] = []

    def flush():
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            stream.append("#")
            texts.append(text)

    at = 0
    for m in _MARKUP.finditer(page):
        held.append(page[at:m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if name == "br":
            held.append(" ")
        if not name or name in _VOID - {"hr"} or name in _INLINE:
            continue
        names = "" if m[2] else ".".join(_ODD.sub(".", "".join(x)) for x in _NAMES.findall(m[4]))
        flush()
        stream.append("/" + name if m[2] else f"{name}.{names}" if names else name)
    held.append(page[at:])
    flush()
    return stream, texts


@lru_cache(maxsize=50_000)
def fold(stream: str) -> tuple[str, ...]:
    """The stream with repeated groups, and elements that hold one text only, as one token each."""
    def group(unit: str) -> str:
        return " (" + unit.strip().replace(" ", "·") + ")+"

    stream = _LEAF.sub(lambda m: group(m[0]) if m[1].partition(".")[0] == m[2] else m[0], stream)
    for _ in range(3):
        shorter = _REPEATED.sub(lambda m: group(m[1]), _SAME_GROUPS.sub(r"\1", stream))
        if shorter == stream:
            break
        stream = shorter
    return tuple(stream.split())


def _agreed(a: str | list | None, b: str | list | None) -> str | list | None:
    """What two wrappers say of a text: the same, that different pages share it, or a slot."""
    if a == b or a is None or b is None:
        return a if a == b else None
    a, b = (x if isinstance(x, str) else x[0] for x in (a, b))
    return a if a == b else None


def merge(a: list, b: list) -> list:
    """Align two wrappers, lists of [token, optional, text].

    The text is null in a slot, and a pair of the text and its page's hash as long
    as a single page, or copies of it, is all that has it.
    """
    out = []
    for kind, i, j, k, n in SequenceMatcher(None, [x[0] for x in a], [x[0] for x in b], autojunk=False).get_opcodes():
        if kind == "equal":
            out += [[x[0], x[1] or y[1], _agreed(x[2], y[2])] for x, y in zip(a[i:j], b[k:n], strict=True)]
        else:
            out += [[x[0], True, x[2]] for x in [*a[i:j], *b[k:n]]]
    return out


def wrapper(page: str) -> list:
    """The wrapper of a single page."""
    stream, texts = read(page)
    tokens = fold(" " + " ".join(stream)) if stream else ()
    page_hash = blake2b("\n".join(texts).encode("utf-8", "replace"), digest_size=8).hexdigest()
    out, at, text = [], 0, 0
    for token, n in zip(tokens, _lengths(tokens, tuple(stream)), strict=True):
        own = stream[at:at + n].count("#")
        out.append([token, False, [texts[text], page_hash] if own == 1 else None])
        at, text = at + n, text + own
    return out


@lru_cache(maxsize=50_000)
def _lengths(tokens: tuple[str, ...], stream: tuple[str, ...]) -> tuple[int, ...]:
    """How many tokens of the stream each folded token stands for."""
    def match(token: str, at: int) -> int:
        if not token.startswith("("):
            return at + 1 if at < len(stream) and stream[at] == token else -1
        unit, end = _parts(token), -1
        while True:
            to = at
            for part in unit:
                to = match(part, to)
                if to < 0:
                    return end
            at = end = to

    out, at = [], 0
    for token in tokens:
        to = match(token, at)
        out.append(to - at)
        at = to
    return tuple(out)


def _parts(group: str) -> list[str]:
    """The tokens in a repeated group, of which some may be groups."""
    out, depth, held = [], 0, []
    for part in group[1:-2].split("·"):
        held.append(part)
        depth += len(part) - len(part.lstrip("(")) - part.count(")+")
        if not depth:
            out.append("·".join(held))
            held = []
    return out


def roles(own: list) -> list[tuple[bool, ...]]:
    """For each token of a wrapper, whether each text in it is main text."""
    open_: list[tuple[str, bool, bool]] = []
    found: list[list[tuple[bool, bool]]] = []

    def walk(token: str, into: list) -> None:
        if token.startswith("("):
            for part in _parts(token):
                walk(part, into)
        elif token == "#":
            into.append((any(x[1] for x in open_), any(x[2] for x in open_)))
        elif token.startswith("/"):
            same = [i for i, x in enumerate(open_) if x[0] == token[1:]]
            if same:
                del open_[same[-1]:]
        else:
            name, _, names = token.partition(".")
            if name == "p":
                open_[:] = [x for x in open_ if x[0] != "p"]
            inside = any(x[2] for x in open_)
            around = name in _AROUND or name == "header" and not inside or bool(_AROUND_WORDS.search(names))
            open_.append((name, around and name not in ("html", "body", "article", "main"),
                          name in ("article", "main") or bool(_MAIN_WORDS.search(names))))

    for token, _, _ in own:
        found.append([])
        walk(token, found[-1])
    main = any(inside and not around for texts in found for around, inside in texts)
    # Without a marked article, texts that different pages share belong to the template.
    varied = any(not isinstance(text, str) for token, _, text in own if "#" in token)
    return [tuple(not around and (inside if main else not isinstance(text, str) or not varied) for around, inside in texts)
            for texts, (_, _, text) in zip(found, own, strict=True)]


def _unwrap(page: str, host: str, encoded: str) -> str:
    stream, texts = read(page)
    tokens = fold(" " + " ".join(stream)) if stream else ()
    keep, at, text = [], 0, 0
    for n, role in zip(_lengths(tokens, tuple(stream)), _roles_of(tokens, host, encoded), strict=True):
        own = stream[at:at + n].count("#")
        keep += [t for i, t in enumerate(texts[text:text + own]) if role[i % len(role)]]
        at, text = at + n, text + own
    return "\n".join(keep)


@lru_cache(maxsize=20_000)
def _roles_of(tokens: tuple[str, ...], host: str, encoded: str) -> list[tuple[bool, ...]]:
    """Roles of a page's tokens: those of the host's wrapper, or its own where the wrapper has no such token."""
    whole = json.loads(encoded)
    of_host, own = roles(whole), roles([[t, False, None] for t in tokens])
    for i, j, n in SequenceMatcher(None, tokens, [x[0] for x in whole], autojunk=False).get_matching_blocks():
        own[i:i + n] = of_host[j:j + n]
    return own


def infer(pages: DataFrame) -> DataFrame:
    """(host, wrapper) for every host of pages (host, html)."""
    def first(batches):
        found: dict = {}
        for batch in batches:
            for host, page in zip(batch["host"].to_pylist(), batch["html"], strict=True):
                one = wrapper(page.as_py() or "")
                key = host, tuple(x[0] for x in one)
                found[key] = merge_same(found[key], one) if key in found else one
            if len(found) > 20_000:
                yield rows(found)
                found = {}
        yield rows(found)

    def merge_same(a, b):
        return [[x[0], x[1], _agreed(x[2], y[2])] for x, y in zip(a, b, strict=True)]

    def rows(found):
        return pa.RecordBatch.from_pydict(
            {"host": pa.array([h for h, _ in found], pa.string()), "wrapper": pa.array([json.dumps(w) for w in found.values()], pa.string())})

    def together(table: pa.Table) -> pa.Table:
        # The longest first: it has most of the parts that others lack. Equal ones are merged once.
        own = sorted(set(table["wrapper"].to_pylist()), key=lambda w: (-len(w), w))
        return pa.table({"host": table["host"][:1], "wrapper": [json.dumps(reduce(merge, map(json.loads, own)))]})

    # A host's wrappers are merged in up to 64 parts first, so that no task gets all pages of a large host.
    schema = "host string, wrapper string"
    parts = pages.select("host", "html").mapInArrow(first, schema)
    return (parts.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(64))).applyInArrow(together, schema)
            .groupBy("host").applyInArrow(together, schema))


def main_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for each page (page_id, url, html).

    ``text`` has the blocks of the article, one to a line, with character
    references decoded and white space within a block made one space. Null and
    empty pages give an empty text. Pages without a host in their url share a
    wrapper. Repeated pages get rows each; other columns are ignored.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1), F.lit("")))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    wrappers = stored(infer(pages), "wrappers")
    size = wrappers.agg(F.coalesce(F.sum(F.length("wrapper")), F.lit(0))).first()[0]

    def run(batches):
        for batch in batches:
            texts = [_unwrap(page or "", host, own) for page, host, own in
                     zip(*(batch[c].to_pylist() for c in ("html", "host", "wrapper")), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()),
                                              pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return (pages.join(F.broadcast(wrappers) if size <= 32 << 20 else wrappers, "host", "left")
            .mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long"))

"""Field extraction from web pages by rules that are data: another site needs other rules, not other code.

A page is read once, from its first tag to its last, and all rules follow along. Comments never count, nor does
text in scripts and styles. Pages need not be well-formed: an end tag closes what is open inside its element, and one
that closes nothing is passed over.

This module runs inside Spark tasks through ``mapInPandas``.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd

from jobloom.operators.tasks import ship_by_value

ship_by_value(sys.modules[__name__])

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that end where the next of their kind begins.
CLOSED_BY_NEXT = {"p", "li", "option", "tr", "td", "th", "dd", "dt"}
WITHOUT_TEXT = {"script", "style"}


@dataclass(frozen=True)
class Step:
    """An element with a tag and, if given, a class; ``nth`` counts those in the page or in the element of the step before."""

    tag: str
    css_class: str | None = None
    nth: int | None = None


@dataclass(frozen=True)
class Rule:
    """What to read for one field.

    The first step may match anywhere, each further one a child of the element before. ``take`` is ``text``, ``markup``
    (the element as written), ``after`` (the text between the element and the next tag) or the name of an
    attribute. Only the first match counts; with ``every``, all matches in the first element of the first step do.
    """

    steps: tuple[Step, ...]
    take: str = "text"
    every: bool = False


def _in_icon(name: str) -> Rule:
    return Rule((Step("i", name),), "after")


# The detail pages of the job board.
POSTING_RULES = {
    "company_category": _in_icon("iconhangyelingyu"),
    "company_description": Rule((Step("div", "com-desc"),)),
    "company_location": _in_icon("iconsuozaichengshi"),
    "company_name": Rule((Step("a", "com-name"),)),
    "company_scale": _in_icon("iconqiyexingzhi"),
    "company_tags": Rule((Step("div", "com-tags"), Step("div")), every=True),
    "dead_line": Rule((Step("div", "con-job", 2), Step("div", nth=3))),
    "job_academic": Rule((Step("span", "job_academic"),)),
    "job_date": Rule((Step("div", "job_date"), Step("span"))),
    "job_detail": Rule((Step("div", "job_detail"),), "markup"),
    "job_good_list": Rule((Step("div", "job_good_list"), Step("span")), every=True),
    "job_graduates": Rule((Step("span", "job_graduates"),)),
    "job_money": Rule((Step("span", "job_money"),)),
    "job_position": Rule((Step("span", "job_position"),), "title"),
    "job_time": Rule((Step("span", "job_time"),)),
    "job_week": Rule((Step("span", "job_week"),)),
    "new_job_name": Rule((Step("div", "new_job_name"),), "title"),
    "profile_requirement": Rule((Step("div", "con-job", 2), Step("div", nth=2))),
    "staff_amount": _in_icon("iconqiyeguimo"),
}


@dataclass(eq=False)
class _Open:
    """An element that has not ended: the rules whose next step may be its child, and what is being read."""

    tag: str
    begun: int = 0
    waiting: list[tuple[str, int]] = field(default_factory=list)
    counts: Counter = field(default_factory=Counter)
    reading: list[tuple[str, list[str]]] = field(default_factory=list)
    followed: list[tuple[str, list[str]]] = field(default_factory=list)


class PageReader(HTMLParser):
    """Reads one page by ``rules`` into ``found``: a list of matches for every field."""

    def __init__(self, page: str, rules: dict[str, Rule]):
        super().__init__(convert_charrefs=True)
        self.page, self.rules = page, rules
        self.found: dict[str, list[str]] = {name: [] for name in rules}
        self.line_starts = [0, *(m.end() for m in re.finditer("\n", page))]
        self.open = [_Open("", waiting=[(name, 0) for name in rules])]
        self.tags: Counter = Counter()
        self.texts: list[list[str]] = []
        self.entered: set[str] = set()
        self.feed(page)
        self.close()
        while self.open:
            self._end(len(page))

    def _at(self) -> int:
        line, column = self.getpos()
        return self.line_starts[line - 1] + column

    def _matches(self, scope: _Open, tag: str, classes: list[str]) -> Iterator[tuple[str, int]]:
        for name, i in scope.waiting:
            rule = self.rules[name]
            step = rule.steps[i]
            if step.tag != tag or (step.css_class and step.css_class not in classes) or (self.found[name] and not rule.every):
                continue
            scope.counts[name, i] += 1
            if step.nth in (None, scope.counts[name, i]) and not (rule.every and i == 0 and name in self.entered):
                self.entered.add(name)
                yield name, i

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in CLOSED_BY_NEXT and self.open[-1].tag == tag:
            self._end(self._at())
        parent, element = self.open[-1], _Open(tag, self._at())
        self._stop(parent.followed)
        values = dict(reversed(attrs))
        classes = (values.get("class") or "").split()
        for scope in (self.open[0], parent) if len(self.open) > 1 else (parent,):
            for name, i in self._matches(scope, tag, classes):
                take, text = self.rules[name].take, []
                if i + 1 < len(self.rules[name].steps):
                    element.waiting.append((name, i + 1))
                elif take in ("text", "markup", "after"):
                    element.reading.append((name, text))
                    if take == "text":
                        self.texts.append(text)
                elif take in values:
                    self.found[name].append(values[take] or "")
        self.open.append(element)
        self.tags[tag] += 1
        if tag in VOID:
            self._end(self._at() + len(self.get_starttag_text() or ""))

    def handle_endtag(self, tag: str) -> None:
        if not self.tags[tag] or tag in VOID:
            return
        end = self.page.find(">", self._at()) + 1 or len(self.page)
        while self.open[-1].tag != tag:
            self._end(end)
        self._end(end)

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag not in WITHOUT_TEXT:
            for text in self.texts:
                text.append(data)

    def _stop(self, read: list[tuple[str, list[str]]]) -> None:
        for name, text in read:
            self.texts = [t for t in self.texts if t is not text]
            if self.rules[name].every or not self.found[name]:
                self.found[name].append("".join(text))
        read.clear()

    def _end(self, end: int) -> None:
        """Close the innermost element, which ends at ``end``."""
        element = self.open.pop()
        self.tags[element.tag] -= 1
        self._stop(element.followed)
        for name, text in element.reading:
            if self.rules[name].take == "after" and self.open:
                self.open[-1].followed.append((name, text))
                self.texts.append(text)
            elif self.rules[name].take == "markup":
                text.append(self.page[element.begun : end])
        self._stop([r for r in element.reading if self.rules[r[0]].take != "after"])


def extract_fields(page: str, rules: dict[str, Rule]) -> dict[str, list[str]]:
    """The matches of every field on one page, as they stand there."""
    return PageReader(page, rules).found


def output_schema(rules: dict[str, Rule]) -> str:
    return "page_id bigint, url string, " + ", ".join(f"`{name}` array<string>" for name in rules)


def batch_extractor(rules: dict[str, Rule]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """``mapInPandas`` body: one row of match lists per page."""

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = [extract_fields(html or "", rules) for html in pdf["html"]]
            yield pd.DataFrame({"page_id": pdf["page_id"], "url": pdf["url"]} | {name: [f[name] for f in found] for name in rules})

    return extract

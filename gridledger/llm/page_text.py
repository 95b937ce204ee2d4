"""Main text of web pages by two passes of rules over their blocks."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

# Frequent function words of the languages that pages are written in.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from has have he her his i in is it its not of on or she that the their they "
    "this to was we were which will with you "
    "au aux avec ce ces dans de des du elle en est et eux il ils je la le les leur lui ma mais me même mes moi mon ne "
    "nos notre nous on ou par pas pour qu que qui sa se ses son sur ta te tes toi ton tu un une vos votre vous "
    "aber als am auch auf aus bei bin bis das dass dem den der des die dir doch du ein eine einem einen einer es für "
    "hat ich ihr im ist ja mit nach nicht noch nur oder sein sich sie sind so um und uns von vor war wenn wie wir zu zum zur "
    "al como con del el ella ellos era esta este está fue ha hay las lo los más mi muy no nos o para pero por se ser si "
    "sin sobre su sus también tiene todo una uno y ya".split()
)

# Elements that start a new block. Everything else flows within one.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose text readers never see as text.
HIDDEN = frozenset("script style template noscript svg annotation annotation-xml iframe object canvas audio video select textarea button title".split())
# Elements that never have content or an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements and names that hold what surrounds an article.
AROUND = frozenset("nav footer aside form menu dialog".split())
ARTICLE = frozenset("article main".split())
# Whole class names that mean surroundings wherever they stand.
AROUND_CLASSES = re.compile(
    r"(?i)(?:ads?|advert(?:s|isements?|ising)?|ad[_-](?:banner|box|container|slot|unit|wrapper)|breadcrumbs?|comments?|"
    r"comments?[_-](?:\d+|area|body|form|list|section|thread)|commentlist|(?:cookies?|consent|gdpr)[_-](?:banner|bar|box|message|notice|popup)|disqus(?:_thread)?|"
    r"nav(?:bar|igation)?|(?:main|site|page|post)[_-]nav(?:igation)?|newsletter|newsletter[_-](?:box|form|signup)|pagination|popup|repl(?:y|ies)|"
    r"related[_-](?:articles|content|links|news|posts|stories)|(?:share|sharing|social)[_-](?:bar|buttons|icons|links)|sidebar|"
    r"site[_-](?:footer|header)|skip[_-]link|sponsored|toolbar)"
)
# Whole names that mean surroundings outside of an article. Within one they may name a part of it.
OUTER_NAMES = re.compile(
    r"(?i)(?:banner|consent|cookies?|footer|gdpr|header|masthead|menu|notices?|promo(?:tion)?s?|related|share|sharing|side|skip|"
    r"social|sponsors?|subscribe|widget)"
)
AROUND_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form menu".split())

COMMENT_END = re.compile(r"--!?>")
WORD = re.compile(r"\w+")
SPACE = re.compile(r"\s+")

# First pass: a block is text when it is long enough and reads like sentences.
SHORT = 70
LONG = 200
# A page with a smaller share of stop words is in a language whose stop words are not listed.
STOP_KNOWN = 0.05
STOP_LOW = 0.15
STOP_HIGH = 0.3
MOST_LINKED = 0.4


class Place(NamedTuple):
    """Where text stands.

    ``holder`` numbers the innermost <article> or <main>, 0 for none;
    ``article`` is True in the former. Lists of links in a ``doubtful`` place
    are not text.
    """

    around: bool = False
    holder: int = 0
    article: bool = False
    doubtful: bool = False


@dataclass
class Block:
    """Running text between two block boundaries, and what surrounds it."""

    place: Place
    heading: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""

    @property
    def mostly_links(self) -> bool:
        return self.linked > MOST_LINKED * len(self.text)


class _Blocks(HTMLParser):
    """Cuts a page into blocks. Unclosed and stray tags are tolerated."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, Place]] = []
        self.holders = 0
        self.counts: dict[str, int] = {}
        self.hidden: str | None = None
        self.depth = 0
        self.links = 0
        self.blocks: list[Block] = []
        self.block: Block | None = None

    def parse_comment(self, i: int, report: bool = True) -> int:
        """Where the comment at ``i`` ends; one that never does takes the rest of the page."""
        if self.rawdata.startswith((">", "->"), i + 4):
            return self.rawdata.index(">", i) + 1
        end = COMMENT_END.search(self.rawdata, i + 4)
        return end.end() if end else len(self.rawdata)

    def parse_starttag(self, i: int) -> int:
        # A tag that nothing closes is not searched for attributes.
        return super().parse_starttag(i) if self.rawdata.find(">", i) >= 0 else -1

    def _inside(self) -> Place:
        return self.open[-1][1] if self.open else Place()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden:
            self.depth += tag == self.hidden
            return
        if tag in HIDDEN:
            self.hidden, self.depth = tag, 1
            return
        if tag == "body":
            self.open.clear()
            self.counts.clear()
        if tag in BLOCKS:
            self.block = None
        elif tag == "br" and self.block:
            self.block.parts.append(" ")
        self.links += tag == "a"
        if tag in EMPTY or tag not in BLOCKS:
            return
        if tag == "p" and self.open and self.open[-1][0] == "p":
            self._close("p")
        around, holder, article, doubtful = self._inside()
        given = dict(attrs)
        names = (given.get("class") or "").split()
        if tag in ARTICLE or not (holder or tag in HEADINGS):
            # Within an article, and on headings, an id repeats a heading's words.
            names += (given.get("id") or "").split()
        vague = tag not in ARTICLE and any(map(OUTER_NAMES.fullmatch, names))
        named = any(map(AROUND_CLASSES.fullmatch, names)) or (vague and not holder)
        # A page's own header surrounds the article; an article's header belongs to it.
        outer = tag in AROUND or (tag == "header" and not holder) or "hidden" in given
        named = named and tag not in ("html", "body")
        around = around or outer or named or given.get("role") in AROUND_ROLES
        if tag in ARTICLE:
            self.holders += 1
            holder, article = self.holders, tag == "article"
        self.open.append((tag, Place(around, holder, article, doubtful or vague)))
        self.counts[tag] = self.counts.get(tag, 0) + 1

    def _close(self, tag: str) -> None:
        while self.open:
            last = self.open.pop()[0]
            self.counts[last] -= 1
            if last == tag:
                break

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            self.depth -= tag == self.hidden
            if not self.depth:
                self.hidden = None
            return
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in BLOCKS:
            self.block, self.links = None, 0
            if self.counts.get(tag):
                self._close(tag)

    def handle_data(self, data: str) -> None:
        if self.hidden:
            return
        if self.block is None:
            heading = bool(self.open) and self.open[-1][0] in HEADINGS
            self.block = Block(self._inside(), heading)
            self.blocks.append(self.block)
        self.block.parts.append(data)
        if self.links:
            self.block.linked += len(data.strip())


def stop_share(texts: Iterable[str]) -> float:
    words = [w for text in texts for w in WORD.findall(text.lower())]
    return sum(w in STOP_WORDS for w in words) / max(1, len(words))


def first_pass(block: Block, known_language: bool) -> bool | None:
    """True for text, False for surroundings, None when the block alone does not tell.

    Where the language's stop words are not known, length and links decide.
    """
    size, held = len(block.text), block.place.holder > 0
    if block.place.around:
        return False
    if block.mostly_links:
        return None if held and (block.heading or not block.place.doubtful) else False
    if size < SHORT or block.heading:
        return None
    if not known_language:
        return True
    stops = stop_share([block.text])
    if stops >= STOP_HIGH or (stops >= STOP_LOW and size >= LONG):
        return True
    # Tables and lists of names read unlike sentences, but articles have them.
    return None if stops >= STOP_LOW or held else False


def weigh_articles(blocks: list[Block], labels: list[bool | None]) -> list[bool | None]:
    """First-pass labels, corrected by what the page uses <article> and <main> for.

    Where most of the text found so far stands in articles, their undecided
    blocks are text too; where it does not, articles may be teaser cards and
    their blocks stay undecided. <main> is never a card. Outside of the
    elements that hold most of the text, only long blocks decide for themselves.
    """
    found = [b for b, label in zip(blocks, labels) if label]
    total = sum(len(b.text) for b in found)
    cards = 2 * sum(len(b.text) for b in found if b.place.article) < total
    held = 2 * sum(len(b.text) for b in found if b.place.holder) > total

    def weigh(block: Block, label: bool | None) -> bool | None:
        if block.place.holder:
            return True if label is None and not block.mostly_links and not (cards and block.place.article) else label
        return None if label and held and len(block.text) < LONG else label

    return [weigh(b, label) for b, label in zip(blocks, labels)]


def second_pass(labels: list[bool | None], headings: list[bool]) -> list[bool]:
    """Undecided blocks take the label of the nearest decided ones.

    Between two that disagree the nearer one counts; at equal distance, and for
    headings, the one that follows. With none decided, nothing is text.
    """
    after: list[tuple[int, bool] | None] = [None] * len(labels)
    seen = None
    for i in range(len(labels) - 1, -1, -1):
        if labels[i] is not None:
            seen = (i, labels[i])
        after[i] = seen
    out, before = [], None
    for i, label in enumerate(labels):
        if label is not None:
            before = (i, label)
            out.append(label)
            continue
        following = after[i]
        if before is None or following is None:
            out.append(bool((before or following or (0, False))[1]))
        else:
            out.append(following[1] if headings[i] or following[0] - i <= i - before[0] else before[1])
    return out


def main_text(html: str | None) -> str:
    """The article's blocks in page order, two line feeds apart; empty when there is none."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    blocks = []
    for block in parser.blocks:
        block.text = SPACE.sub(" ", "".join(block.parts)).strip()
        if block.text:
            blocks.append(block)
    known_language = stop_share(b.text for b in blocks if not b.place.around) >= STOP_KNOWN
    labels = [first_pass(b, known_language) for b in blocks]
    if True not in labels:
        # Nothing reads like running text, so a short page's text is all that does not surround it.
        return "\n\n".join(b.text for b in blocks if not (b.place.around or b.mostly_links))
    labels = weigh_articles(blocks, labels)
    # Neighbours count within the same article, or outside of all.
    groups: dict[int, list[int]] = {}
    for i, block in enumerate(blocks):
        groups.setdefault(0 if block.place.around else block.place.holder, []).append(i)
    for members in groups.values():
        for i, label in zip(members, second_pass([labels[i] for i in members], [blocks[i].heading for i in members])):
            labels[i] = label
    return "\n\n".join(b.text for b, keep in zip(blocks, labels) if keep)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row: its main text, without what surrounds it.

    Character references are decoded and white space within a block becomes
    one space. NULL and empty pages, and pages with nothing but surroundings,
    have an empty text. Each page is handled alone, so nothing is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h) for h in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")

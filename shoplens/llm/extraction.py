"""Main text of web pages, by a conditional random field over the blocks of a page."""

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoplens.llm.labelled_pages import labelled_pages

#: Elements that do not part the text around them.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby s samp small span "
             "strike strong sub sup time tt u var wbr".split())
#: Elements without content, and elements whose content is never text of the page.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("head script style template noscript title textarea select option button iframe object svg".split())
#: Elements that may stand in a head; any other one ends it, as its end tag may be left out.
IN_HEAD = set("html head title base basefont bgsound link meta noframes noscript script style template".split())
#: Elements that end an open element of the same kind, if they stand in none of the elements named.
CLOSES_ITSELF = {"p": "", "li": "ul ol", "dt": "dl", "dd": "dl", "tr": "table", "td": "tr table", "th": "tr table",
                 "option": "select"}
#: Words in ``class``, ``id`` and ``role`` by what they say about a block.
NAMES = {
    "advert": "ad ads adv advert advertisement banner promo promoted sponsor sponsored",
    "notice": "alert consent cookie cookies dialog gdpr message modal notice overlay popup warning",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination tabs toolbar",
    "side": "aside recommended related sidebar teaser trending widget",
    "reader": "comment comments discussion disqus feedback reply replies respond responses",
    "frame": "bottom contentinfo copyright footer header legal masthead top",
    "action": "form login newsletter register search share sharing signup social subscribe tags",
    "content": "article body content entry main post story text",
}
_NAME_OF = {word: group for group, words in NAMES.items() for word in words.split()}
_TAGS = set("article main section aside nav header footer form table ul ol li p div blockquote figure pre h1 h2 h3 h4 h5 "
            "h6 td address dialog".split())


class Block(NamedTuple):
    text: str
    features: tuple[str, ...]
    is_main: bool


class _BlockParser(HTMLParser):
    """Collects the text between block elements with the features of the elements around it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, frozenset[str], bool]] = []
        self.blocks: list[Block] = []
        self.text: list[str] = []
        self.hidden = self.links = self.linked = 0

    def cut(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            around = frozenset().union(*(names for _, names, _ in self.open))
            share = self.linked / sum(map(len, self.text))
            size = min(6, len(text.split()).bit_length())
            own = next((tag for tag, _, _ in reversed(self.open) if tag not in INLINE), "")
            features = (*around, f"own {own}", f"size {size}", f"links {int(3 * min(share, 1))}",
                        "sentence" if text[-1] in ".!?:;\"'" else "no sentence", *(["sign"] if "\xa9" in text else []))
            self.blocks.append(Block(text, features, any(main for _, _, main in self.open)))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.cut()
        if tag not in IN_HEAD:
            self.leave_head()
        if tag in VOID:
            return
        if tag in CLOSES_ITSELF:
            for place in range(len(self.open) - 1, -1, -1):
                if self.open[place][0] == tag:
                    self.leave(place)
                    break
                if self.open[place][0] in CLOSES_ITSELF[tag].split() or tag == "p" and self.open[place][0] not in INLINE:
                    break
        names = {f"in {tag}"} if tag in _TAGS else set()
        for key, value in attrs:
            if key in ("class", "id", "role"):
                names.update(f"named {_NAME_OF[w]}" for w in re.split(r"[^a-z]+", (value or "").lower()) if w in _NAME_OF)
        self.open.append((tag, frozenset(names), any(key == "main" for key, _ in attrs)))
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.cut()
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place][0] == tag:
                self.leave(place)
                break

    def leave_head(self) -> None:
        """End the head if it is the innermost open element."""
        if self.open and self.open[-1][0] == "head":
            self.leave(len(self.open) - 1)

    def leave(self, place: int) -> None:
        for tag, _, _ in self.open[place:]:
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
        del self.open[place:]

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.leave_head()
        if not self.hidden:
            self.text.append(data)
            self.linked += len(data) * (self.links > 0)


def page_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order; white space inside a block is one space."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.cut()
    return parser.blocks


class ExtractionModel(NamedTuple):
    """``weights`` of features for main text, and ``steps`` from one block's label to the next one's."""

    weights: dict[str, float]
    steps: np.ndarray

    def scores(self, blocks: list[Block]) -> np.ndarray:
        return np.array([sum(self.weights.get(f, 0.0) for f in block.features) for block in blocks])


def fit_extraction(pages: list[str] | None = None, rounds: int = 300, rate: float = 0.5, decay: float = 0.002) -> ExtractionModel:
    """Learn from pages whose main elements carry the attribute ``main``; by default from the layouts that come along.

    Gradient ascent on the log-likelihood of the labels, with the expected counts from the forward
    and backward sums over each page.
    """
    labelled = [blocks for blocks in map(page_blocks, pages or labelled_pages()) if blocks]
    names = sorted({f for blocks in labelled for b in blocks for f in b.features})
    column = {name: i for i, name in enumerate(names)}
    tables = []
    for blocks in labelled:
        table = np.zeros((len(blocks), len(names)))
        for row, block in enumerate(blocks):
            table[row, [column[f] for f in block.features]] = 1
        tables.append((table, np.array([b.is_main for b in blocks], int)))
    weights, steps = np.zeros(len(names)), np.zeros((2, 2))
    for _ in range(rounds):
        up, step_up = -decay * weights * len(tables), -decay * steps * len(tables)
        for table, truth in tables:
            local = np.column_stack([np.zeros(len(table)), table @ weights])
            forward, backward = local.copy(), np.zeros_like(local)
            for i in range(1, len(local)):
                forward[i] += np.logaddexp.reduce(forward[i - 1][:, None] + steps, axis=0)
                backward[-i - 1] = np.logaddexp.reduce(steps + local[-i] + backward[-i], axis=1)
            total = np.logaddexp.reduce(forward[-1])
            up += table.T @ (truth - np.exp(forward + backward - total)[:, 1])
            if len(truth) > 1:
                pairs = forward[:-1, :, None] + steps + (local + backward)[1:, None, :] - total
                step_up -= np.exp(pairs).sum(0)
                np.add.at(step_up, (truth[:-1], truth[1:]), 1)
        weights, steps = weights + rate * up / len(tables), steps + rate * step_up / len(tables)
    return ExtractionModel(dict(zip(names, weights.tolist(), strict=True)), steps)


def main_blocks(model: ExtractionModel, blocks: list[Block]) -> list[bool]:
    """The most likely labels of all blocks together (Viterbi)."""
    if not blocks:
        return []
    (same0, to1), (to0, same1) = model.steps.tolist()
    off, on, back = 0.0, 0.0, []
    for i, score in enumerate(model.scores(blocks).tolist()):
        if i:
            stay_off, stay_on = off + same0 >= on + to0, on + same1 >= off + to1
            back.append((not stay_off, stay_on))
            off, on = max(off + same0, on + to0), max(on + same1, off + to1)
        on += score
    labels = [on > off]
    for from_off, from_on in reversed(back):
        labels.append(from_on if labels[-1] else from_off)
    return labels[::-1]


def extract_text(pages: DataFrame, model: ExtractionModel) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    ``text`` is the page's main blocks in order with one space between, empty if there are none
    or ``html`` is NULL; ``n_chars`` is its number of characters. Broken markup is read as far as
    it goes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html in batch.column("html").to_pylist():
                blocks = page_blocks(html or "")
                texts.append(" ".join(b.text for b, keep in zip(blocks, main_blocks(model, blocks), strict=True) if keep))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                              pa.array(list(map(len, texts)), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
